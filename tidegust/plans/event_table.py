"""The event table: one current record per event, partitioned by time and bucketed by series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegust import schemas
from tidegust.functions.times import TimeRange, utc_date
from tidegust.operators.events import merge_events
from tidegust.operators.joins import null_safe_join
from tidegust.runtime import ObservedMetrics
from tidegust.sources.snapshots import StagedBatch, Progress, SnapshotTable

_INITIAL_LOAD_MARKER = {"initial_load": 1}


class EventTable(SnapshotTable):
    """A table of events with their UTC date and their source rule or streamed point, if any.

    Changing an event rewrites one bucket of its period. Rows are bucketed by measure and series,
    so correcting one device affects one bucket regardless of how many of its days and rules
    change. Choose ``buckets`` so that each holds about one file's worth of events.
    """

    SCHEMA = (
        f"{schemas.EVENTS_SCHEMA}, event_date date, rule_id bigint, point_id bigint"
    )
    DEFAULT_BUCKETS = 4

    def __init__(
        self, spark: SparkSession, path: str, period: str | None = None, **layout
    ):
        super().__init__(
            spark,
            path,
            self.SCHEMA,
            "time",
            period,
            bucket_by=schemas.SERIES_KEY,
            **layout,
        )

    def load(self, history: DataFrame) -> None:
        """Initialize the table with the current events in ``history``. Later calls are no-ops."""
        if not self.has_reached(_INITIAL_LOAD_MARKER):
            self.upsert(history, _INITIAL_LOAD_MARKER)

    def upsert(
        self,
        events: DataFrame | StagedBatch,
        progress: Progress | None = None,
        metrics: ObservedMetrics | None = None,
    ) -> None:
        """Upsert events, keeping the highest version of each.

        ``metrics`` observes all rows in the rewritten buckets, as returned by ``merge_events``.
        """
        self.merge(
            events,
            lambda old, new: merge_events(old, _with_event_date(new)),
            progress,
            metrics,
        )

    def swap(
        self,
        time_range: TimeRange,
        is_stale: Column,
        events: StagedBatch,
        metrics: ObservedMetrics | None = None,
    ) -> None:
        """Atomically delete stale events in a time range and insert new events.

        A new event is skipped if a retained event has the same key. Only the periods in the range
        and the buckets of the new events are read.
        """
        is_stale &= time_range.contains(F.col("time"))
        other_partitions = self.partitions_within(time_range) - events.partitions
        stale_partitions = (
            self.partitions_of(self.read(other_partitions).filter(is_stale))
            if other_partitions
            else ()
        )

        def replace_stale_events(existing: DataFrame, new: DataFrame) -> DataFrame:
            retained = existing.filter(~is_stale)
            inserts = null_safe_join(
                _with_event_date(new), retained, schemas.EVENT_KEY, "left_anti"
            )
            return retained.unionByName(inserts, allowMissingColumns=True)

        self.merge(events, replace_stale_events, metrics=metrics, also=stale_partitions)


def _with_event_date(events: DataFrame) -> DataFrame:
    return events.withColumn("event_date", utc_date("time"))
