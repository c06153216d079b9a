"""Helpers for writing files from tasks to shared storage in formats Spark has no writer for.

Each task attempt writes uniquely named files and returns their names as rows. Spark commits those
rows as the directory's *manifest*, so files from failed or speculative attempts are never listed.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_MANIFEST = "manifest"


def qualify_path(spark: SparkSession, directory: str) -> str:
    """Return the fully qualified URI, so that tasks resolve the path the same way Spark does."""
    path = spark._jvm.org.apache.hadoop.fs.Path(directory)
    file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system.makeQualified(path).toUri().toASCIIString()


def attempt_file_name(file_index: int, suffix: str) -> str:
    """Return a file name unique to this task attempt. Names sort by partition, then file index."""
    task_context = TaskContext.get()
    return f"{task_context.partitionId():08d}-{file_index:05d}-{task_context.taskAttemptId()}{suffix}"


def create_file(uri: str) -> pa.NativeFile:
    file_system, path = _resolve_filesystem(uri)
    file_system.create_dir(path.rpartition("/")[0])
    return file_system.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random access."""
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_file(path)


def commit_manifest(files: DataFrame, directory: str) -> None:
    """Run the write tasks and commit their rows as the manifest. Fails if one already exists."""
    files.write.parquet(f"{directory}/{_MANIFEST}")


def read_manifest(spark: SparkSession, directory: str, schema_ddl: str) -> DataFrame:
    """Read the manifest and add each file's fully qualified ``path``, built from its ``name``."""
    files = spark.read.schema(schema_ddl).parquet(f"{directory}/{_MANIFEST}")
    return files.withColumn(
        "path", F.concat(F.lit(f"{qualify_path(spark, directory)}/"), "name")
    )


def repartition_by_file(files: DataFrame) -> DataFrame:
    """Repartition a file list evenly. It is so small that Spark would otherwise use one task."""
    return files.repartitionByRange(max(files.count(), 1), "path")


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
