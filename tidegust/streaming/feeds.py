"""Read input tables as file streams, from live folders or by replaying a stored table."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidegust.sources.tables import TableFolder, Tables

# By default, Spark skips files that are much older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


def read_file_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from a folder."""
    reader = spark.readStream.schema(schema).option("maxFileAge", _MAX_FILE_AGE)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def read_live_feeds(
    tables: TableFolder, table_names: Sequence[str], files_per_batch: int | None = None
) -> Tables:
    """Open a stream per table. Each table is a Parquet folder that keeps receiving new files."""
    return {
        name: read_file_stream(
            tables.spark, tables.path(name), tables.schema(name), files_per_batch
        )
        for name in table_names
    }


def replay_table(tables: TableFolder, name: str) -> DataFrame:
    """Replay a stored table as a stream, validating its schema unless it has no files yet."""
    path = tables.path(name)
    schema = tables.schema(name)
    if tables.spark.read.schema(schema).parquet(path).inputFiles():
        schema = tables[name].schema.toDDL()
    return replay_files(tables.spark, path, schema)


def replay_files(
    spark: SparkSession, path: str, schema: str, num_batches: int = 3
) -> DataFrame:
    """Replay a Parquet table in about ``num_batches`` micro-batches, without splitting files."""
    files = spark.read.schema(schema).parquet(path).inputFiles()
    if len(files) == 1 and files[0].endswith("/" + path.rpartition("/")[2]):
        # The file stream source only accepts a single file through a glob pattern.
        path = f"{path[:-1]}[{path[-1]}]"
    return read_file_stream(
        spark, path, schema, max(math.ceil(len(files) / num_batches), 1)
    )
