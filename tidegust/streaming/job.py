"""Base class and shared lifecycle for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidegust.catalog import Catalog
from tidegust.operators.joins import null_safe_join
from tidegust.sources.files import Folder
from tidegust.sources.snapshots import Progress, SnapshotTable
from tidegust.sources.tables import Tables


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in one folder.

    Changing a row rewrites its whole time partition, so ``period`` should suit a batch's time span.
    """

    def __init__(
        self, spark: SparkSession, folder: str, catalog: Catalog, period: str = "day"
    ):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.checkpoint = f"{self.folder}/checkpoint"
        self.catalog = catalog
        self.period = period

    @property
    def inputs(self) -> list[str]:
        """The names of the tables that the job reads as streams."""
        return self.catalog.table_names

    @abstractmethod
    def source(self, streams: Tables) -> DataFrame:
        """Combine the input streams into the single streaming DataFrame that the job consumes."""

    @abstractmethod
    def apply(self, batch: DataFrame, progress: Progress) -> None:
        """Apply a micro-batch to the job's tables.

        Spark replays the last batch after a restart, so each step must either be idempotent or
        be committed atomically with ``progress``.
        """

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the currently stored result."""

    def table(
        self, name: str, schema: str, time_col: Column | str | None = None
    ) -> SnapshotTable:
        return SnapshotTable(
            self.spark, f"{self.folder}/{name}", schema, time_col, self.period
        )

    def last_batch(self) -> int:
        """Return the ID of the last committed batch, which Spark will not replay, or -1 if none."""
        names = Folder(self.spark, f"{self.checkpoint}/commits").names()
        return max((int(name) for name in names if name.isdigit()), default=-1)

    def start(self, streams: Tables, **trigger) -> StreamingQuery:
        """Start or resume the job. The default ``availableNow`` trigger stops once caught up."""
        return (
            self.source(streams)
            .writeStream.foreachBatch(
                lambda df, batch_id: self.apply(df, {"stream": batch_id})
            )
            .option("checkpointLocation", self.checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    def drain(self, streams: Tables) -> DataFrame:
        """Process all available input and return the stored result."""
        if self.inputs:
            self.start(streams).awaitTermination()
        return self.read()


def compute_partition_updates(
    table: SnapshotTable, periods: set[str], keys: DataFrame, new_rows: DataFrame
) -> tuple[set[str], DataFrame]:
    """Find the partitions that change when ``new_rows`` replace the rows matching ``keys``.

    Only ``periods`` are scanned for old rows. Returns the changed partitions and the rows to pass
    to ``replace`` for them.
    """
    old_rows = null_safe_join(table.read(periods), keys, keys.columns, "left_semi")
    counts = (
        old_rows.unionByName(new_rows.select(*table.columns))
        .groupBy(*table.columns)
        .count()
    )
    changed_periods = table.partitions_of(counts.filter(F.col("count") == 1))
    unmatched_rows = null_safe_join(
        table.read(changed_periods), keys, keys.columns, "left_anti"
    )
    return changed_periods, unmatched_rows.unionByName(new_rows.select(*table.columns))
