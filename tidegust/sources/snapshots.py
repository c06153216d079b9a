"""Parquet tables with atomic, snapshot-based commits.

Overwriting partitions in place can lose rows if the job fails midway, and cannot empty a
partition. Instead, Spark writes each update to a new folder, then commits a small numbered
snapshot file that lists the folders in each partition::

    <table>/data/<write_id>/part=2024-01-01/*.parquet
    <table>/data/<write_id>/part=2024-01-01/bucket=3/*.parquet    (bucketed table)
    <table>/snapshots/0000000007.json

An update rewrites only the affected partitions. Files are never modified or deleted, so a
DataFrame read before an update remains valid afterwards. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidegust.functions.times import TimeRange, period_start, utc_period
from tidegust.runtime import ObservedMetrics, create_local_dataframe, materialize
from tidegust.sources.files import Folder

# The last committed step of each writer, such as ``{"stream": 41}``. It is committed atomically
# with the data, so a restarted writer knows exactly which steps have been applied.
Progress = Mapping[str, int]

_PERIOD, _BUCKET = "part", "bucket"

# Merges within these limits (source rows, Parquet bytes) never need to split a partition.
_LIGHT_ROWS, _LIGHT_BYTES = 1_000_000, 32 << 20


@dataclass(frozen=True)
class _Snapshot:
    period: str
    number: int = 0
    writes_by_partition: dict[str, list[str]] = field(default_factory=dict)
    progress: dict[str, int] = field(default_factory=dict)
    buckets: int = 1


@dataclass(frozen=True)
class StagedBatch:
    """Materialized rows staged for a write, with their row count and target partitions."""

    rows: DataFrame
    count: int
    partitions: set[str]

    def __add__(self, other: StagedBatch) -> StagedBatch:
        union_df = self.rows.unionByName(other.rows, allowMissingColumns=True)
        return StagedBatch(
            union_df, self.count + other.count, self.partitions | other.partitions
        )


class SnapshotTable:
    """A table with a declared schema. Reads see the snapshot at open time plus its own writes.

    The table is partitioned by the UTC ``period`` of ``time``, if ``time`` is given. Each period is
    split into ``buckets`` by a hash of the ``bucket_by`` columns. The period and bucket count are
    fixed by the first write, and default to a month and ``DEFAULT_BUCKETS``. Each file contains at
    most ``rows_per_file`` rows.
    """

    DEFAULT_BUCKETS = 1

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        time: Column | str | None = None,
        period: str | None = None,
        *,
        bucket_by: Sequence[str] = (),
        buckets: int | None = None,
        rows_per_file: int | None = None,
    ):
        if any(
            setting is not None and setting < 1 for setting in (buckets, rows_per_file)
        ):
            raise ValueError("buckets and rows per file must be at least 1")
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self._snapshots = Folder(spark, f"{self.path}/snapshots")
        self._current = _Snapshot(
            period or "month", buckets=buckets or self.DEFAULT_BUCKETS
        )
        if snapshot_files := [
            name for name in self._snapshots.names() if name.endswith(".json")
        ]:
            self._current = _Snapshot(
                **json.loads(self._snapshots.read(max(snapshot_files)))
            )
        if period not in (None, self._current.period):
            raise ValueError(
                f"{self.path} is partitioned by {self._current.period}, not {period}"
            )
        if buckets not in (None, self._current.buckets):
            raise ValueError(
                f"{self.path} has {self._current.buckets} buckets, not {buckets}"
            )
        first_day = (
            F.lit("all") if time is None else utc_period(time, self._current.period)
        )
        self._period = first_day.cast("string")
        self._bucket_by = bucket_by
        self._file_limit = {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}

    @property
    def partitions(self) -> set[str]:
        """The non-empty partitions, each named by its period start date and bucket, if any."""
        return set(self._current.writes_by_partition)

    @property
    def partition(self) -> Column:
        """A column expression for each row's partition name."""
        return F.concat_ws(
            f"/{_BUCKET}=", *self._levels(self._current.buckets).values()
        )

    @property
    def progress(self) -> dict[str, int]:
        """The last committed step of each writer."""
        return dict(self._current.progress)

    def has_reached(self, progress: Progress) -> bool:
        """Return whether all of the given writer steps are already committed."""
        committed = self._current.progress
        return all(
            writer in committed and committed[writer] >= step
            for writer, step in progress.items()
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        return self._read(
            self._folders(self.partitions if partitions is None else partitions)
        )

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition names of the rows in ``df``."""
        return {row[0] for row in df.select(self.partition).distinct().collect()}

    def partitions_within(self, time_range: TimeRange) -> set[str]:
        """Return the partitions that overlap a time range, pruning by partition name only."""
        first, last = (
            instant and period_start(instant, self._current.period).isoformat()
            for instant in (time_range.start, time_range.end)
        )
        start_dates = {name: name.partition("/")[0] for name in self.partitions}
        return {
            name
            for name, day in start_dates.items()
            if (first or day) <= day <= (last or day)
        }

    def incoming(self, df: DataFrame) -> StagedBatch:
        """Materialize ``df``, collecting its row count and target partitions in the same job."""
        metrics = ObservedMetrics(
            count=F.count("*"), partitions=F.collect_set(self.partition)
        )
        return StagedBatch(
            materialize(metrics.on(df)), metrics["count"], set(metrics["partitions"])
        )

    def append(
        self,
        df: DataFrame,
        progress: Progress | None = None,
        metrics: ObservedMetrics | None = None,
    ) -> DataFrame:
        """Append ``df`` without rewriting existing data, and read back the appended rows."""
        return self._read(self.rewrite((), df, progress, metrics))

    def append_in_place(self, df: DataFrame) -> None:
        """Append ``df`` without a shuffle. Each task writes a file per table partition it holds."""
        self._write(self._current, df.withColumns(self._levels(self._current.buckets)))

    def replace(
        self,
        partitions: Collection[str],
        df: DataFrame,
        progress: Progress | None = None,
    ) -> None:
        """Overwrite the given partitions with the rows of ``df`` that belong to them."""
        self.rewrite(
            partitions, df.filter(self.partition.isin(list(partitions))), progress
        )

    def overwrite(self, df: DataFrame, progress: Progress | None = None) -> DataFrame:
        """Overwrite the whole table with ``df``, and read back the written rows."""
        return self._read(self.rewrite(self.partitions, df, progress))

    def merge(
        self,
        source: DataFrame | StagedBatch,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        progress: Progress | None = None,
        metrics: ObservedMetrics | None = None,
        also: Collection[str] = (),
    ) -> None:
        """Rewrite the partitions affected by ``source``, plus those in ``also``, using ``combine``.

        ``combine`` receives their existing rows and the source rows. An unstaged DataFrame is
        evaluated twice, unless the table is empty.
        """
        if isinstance(source, StagedBatch):
            source, affected, is_small = (
                source.rows,
                source.partitions,
                source.count <= _LIGHT_ROWS,
            )
        else:
            affected = self.partitions_of(source) if self.partitions else set()
            is_small = _estimate_input_bytes(source) <= _LIGHT_BYTES
        affected = affected.union(also)
        parallelism = self.spark.sparkContext.defaultParallelism
        existing_df = self.read(affected)
        is_small = is_small and _estimate_input_bytes(existing_df) <= _LIGHT_BYTES
        num_tasks = min(len(affected) or parallelism, parallelism) if is_small else 0
        self._add(
            self._without(affected, progress),
            combine(existing_df, source),
            metrics,
            num_tasks,
        )

    def rewrite(
        self,
        partitions_to_drop: Collection[str],
        df: DataFrame,
        progress: Progress | None = None,
        metrics: ObservedMetrics | None = None,
    ) -> list[str]:
        """Atomically drop the given partitions and append ``df``. Return the new data folders.

        ``metrics`` are collected by the write tasks and may use columns outside the table schema.
        """
        return self._add(self._without(partitions_to_drop, progress), df, metrics)

    def rebucket(self, buckets: int) -> None:
        """Rewrite the whole table with a new bucket count, once it outgrows the current one."""
        self._add(
            replace(self._current, writes_by_partition={}, buckets=buckets), self.read()
        )

    def compact(
        self,
        max_folders: int = 32,
        combine: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Compact partitions with more than ``max_folders`` folders, applying ``combine``."""
        writes = self._current.writes_by_partition
        fragmented = {
            partition for partition in writes if len(writes[partition]) > max_folders
        }
        if fragmented:
            self.rewrite(fragmented, combine(self.read(fragmented)))

    def unused_folders(self) -> list[str]:
        """List unreferenced data folders. Only delete those older than every running job."""
        used = set(self._folders(self.partitions))
        unused = []
        for write_id in Folder(self.spark, f"{self.path}/data").names():
            folders = {
                self._folder(write_id, name)
                for name in self._written_partitions(write_id)
            }
            unused += (
                folders - used if folders & used else [f"{self.path}/data/{write_id}"]
            )
        return sorted(unused)

    def _levels(self, buckets: int) -> dict[str, Column]:
        """Return the partition columns, outermost first."""
        if buckets == 1:
            return {_PERIOD: self._period}
        key_hash = F.xxhash64(*self._bucket_by)
        return {_PERIOD: self._period, _BUCKET: F.pmod(key_hash, F.lit(buckets))}

    def _without(
        self, partitions_to_drop: Collection[str], progress: Progress | None
    ) -> _Snapshot:
        writes = self._current.writes_by_partition
        retained = {
            name: writes[name] for name in writes if name not in partitions_to_drop
        }
        progress = {**self._current.progress, **(progress or {})}
        return replace(self._current, writes_by_partition=retained, progress=progress)

    def _add(
        self,
        base: _Snapshot,
        df: DataFrame,
        metrics: ObservedMetrics | None = None,
        num_tasks: int = 0,
    ) -> list[str]:
        """Write ``df`` and commit it on top of the ``base`` snapshot.

        Rebalancing writes one file per small partition and splits large partitions across tasks.
        It would coalesce a small write into one task that writes its files sequentially, so small
        writes can set ``num_tasks`` instead.
        """
        partition_cols = self._levels(base.buckets)
        df = df.withColumns(partition_cols)
        shuffled_df = (
            df.repartition(num_tasks, *partition_cols)
            if num_tasks
            else df.hint("rebalance", *partition_cols)
        )
        return self._write(base, shuffled_df, metrics)

    def _write(
        self, base: _Snapshot, df: DataFrame, metrics: ObservedMetrics | None = None
    ) -> list[str]:
        write_id = uuid.uuid4().hex
        partition_cols = self._levels(base.buckets)
        writer = (
            (metrics.on(df) if metrics else df)
            .select(*self.columns, *partition_cols)
            .write
        )
        writer.options(**self._file_limit).partitionBy(*partition_cols).parquet(
            f"{self.path}/data/{write_id}"
        )

        written = self._written_partitions(write_id)
        writes_by_partition = dict(base.writes_by_partition)
        for partition in written:
            writes_by_partition[partition] = [
                *writes_by_partition.get(partition, []),
                write_id,
            ]
        self._publish(replace(base, writes_by_partition=writes_by_partition))
        return [self._folder(write_id, partition) for partition in written]

    def _publish(self, snapshot: _Snapshot) -> None:
        if snapshot == self._current:
            return
        snapshot = replace(snapshot, number=snapshot.number + 1)
        try:
            self._snapshots.publish(
                f"{snapshot.number:010d}.json", json.dumps(asdict(snapshot))
            )
        except FileExistsError as error:
            raise RuntimeError(
                f"another writer changed {self.path}; run the job again"
            ) from error
        self._current = snapshot

    def _written_partitions(self, write_id: str) -> list[str]:
        def list_partition_values(folder: str, column: str) -> list[str]:
            names = Folder(self.spark, folder).names()
            return [
                name.partition("=")[2]
                for name in names
                if name.startswith(f"{column}=")
            ]

        periods = list_partition_values(f"{self.path}/data/{write_id}", _PERIOD)
        if not periods or not list_partition_values(
            self._folder(write_id, periods[0]), _BUCKET
        ):
            return periods
        return [
            f"{period}/{_BUCKET}={bucket}"
            for period in periods
            for bucket in list_partition_values(self._folder(write_id, period), _BUCKET)
        ]

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_local_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def _folders(self, partitions: Collection[str]) -> list[str]:
        return [
            self._folder(write_id, partition)
            for partition in sorted(partitions)
            for write_id in self._current.writes_by_partition.get(partition, [])
        ]

    def _folder(self, write_id: str, partition: str) -> str:
        return f"{self.path}/data/{write_id}/{_PERIOD}={partition}"


def _estimate_input_bytes(df: DataFrame) -> int:
    """Estimate input size from plan statistics. Files are already listed; unknown sizes are huge."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
