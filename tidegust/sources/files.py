"""Text file I/O: line-delimited Spark datasets and small metadata files stored next to a table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegust.functions.text import to_single_line
from tidegust.runtime import materialize


def write_lines(df: DataFrame, column: str, path: str) -> None:
    """Write a column as UTF-8 text files, one line per row. ``path`` must not already exist."""
    df.select(to_single_line(F.col(column))).write.text(path)


def export_lines(df: DataFrame, path: str) -> DataFrame:
    """Write the ``line`` column as text and return ``df``, materialized to avoid recomputation."""
    df = materialize(df)
    write_lines(df, "line", path)
    return df


def read_lines(spark: SparkSession, path: str, column: str) -> DataFrame:
    """Read a directory of text files into one row per line."""
    return spark.read.text(path).toDF(column)


class Folder:
    """A directory on any Hadoop-compatible file system. Never deletes files."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        if not self._files.exists(self._path):
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def read(self, name: str) -> str:
        stream = self._files.open(self._hadoop.Path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, text: str) -> None:
        """Atomically create a file. Raises ``FileExistsError`` if it already exists."""
        target_path = self._hadoop.Path(self._path, name)
        temp_path = self._hadoop.Path(self._path, f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(target_path.toString())
