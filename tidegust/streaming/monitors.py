"""Monitoring jobs that track out-of-band alerts and the latest reading of each series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidegust.catalog import Catalog
from tidegust.functions.times import (
    ALL_TIME,
    Duration,
    Instant,
    TimeRange,
    timestamp_literal,
    parse_duration,
    parse_instant,
    add_duration,
    time_bin,
    utc_period,
)
from tidegust.operators.inventory import classify_bands
from tidegust.operators.joins import null_safe_join
from tidegust.runtime import create_local_dataframe, materialize
from tidegust.schemas import READINGS_SCHEMA, SERIES_KEY
from tidegust.sources.readings import scan_measures
from tidegust.sources.snapshots import Progress
from tidegust.sources.tables import Tables
from tidegust.streaming.job import StreamJob, compute_partition_updates

_ALERT_GROUP_KEY = (*SERIES_KEY, "band")
_ALERTS_SCHEMA = (
    "measure string, series_id string, band string, start_time timestamp, last_time timestamp, "
    "reading_count bigint, worst_value double"
)


class AlertStream(StreamJob):
    """Sessionizes each series' low or high readings into alerts, split by gaps over ``max_gap``.

    A batch is pre-aggregated to one span per ``max_gap`` time bin, then merged with overlapping or
    nearby stored alerts. A late reading can therefore extend an alert or merge two.

    Alerts are partitioned by end time. The ``extents`` table records the earliest start period of
    each partition's alerts, so a batch reads only the partitions that it may overlap and rewrites
    only those that it changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        catalog: Catalog,
        max_gap: Duration = "90m",
        period: str = "day",
    ):
        super().__init__(spark, folder, catalog, period)
        self.max_gap = parse_duration(max_gap)
        self.alerts = self.table("alerts", _ALERTS_SCHEMA, "last_time")
        self.extents = self.table("extents", "last string, first string")

    def source(self, streams: Tables) -> DataFrame:
        return scan_measures(streams, self.catalog).drop("ingested_at")

    def apply(self, batch: DataFrame, progress: Progress) -> None:
        if self.alerts.has_reached(progress):
            return
        spans = materialize(self._spans(batch))
        bounds = [
            add_duration("start_time", -self.max_gap),
            add_duration("last_time", self.max_gap),
        ]
        batch_extents = self._extents_of(spans, *bounds)
        extents = dict(self.extents.read().collect())
        if not batch_extents:
            return
        periods = {
            period
            for period in self.alerts.partitions
            for last, first in batch_extents.items()
            if first <= period and extents.get(period, period) <= last
        }
        keys = spans.select(*_ALERT_GROUP_KEY).distinct()
        stored = null_safe_join(
            self.alerts.read(periods), keys, _ALERT_GROUP_KEY, "left_semi"
        )
        merged = materialize(self._merged(stored.unionByName(spans)))
        # Write the extents first, so an interruption at worst leaves them wider than necessary.
        self._widen(extents, self._extents_of(merged, "start_time", "last_time"))
        self.alerts.replace(
            *compute_partition_updates(self.alerts, periods, keys, merged), progress
        )

    def read(self) -> DataFrame:
        return self.alerts.read()

    def _extents_of(
        self, spans: DataFrame, start: Column | str, end: Column | str
    ) -> dict[str, str]:
        """Map each end period to the earliest start period of the spans that end in it."""
        first, last = (
            utc_period(time, self.period).cast("string") for time in (start, end)
        )
        return dict(spans.groupBy(last).agg(F.min(first)).collect())

    def _widen(self, extents: dict[str, str], new: dict[str, str]) -> None:
        updates = {
            last: first
            for last, first in new.items()
            if first < extents.get(last, last)
        }
        if updates:
            rows = list((extents | updates).items())
            self.extents.overwrite(
                create_local_dataframe(self.spark, rows, self.extents.schema)
            )

    def _spans(self, readings: DataFrame) -> DataFrame:
        out_of_band = classify_bands(readings, self.catalog).filter(
            F.col("band") != "normal"
        )
        return _merge_spans(
            out_of_band.withColumns(
                {
                    "start_time": F.col("time"),
                    "last_time": F.col("time"),
                    "reading_count": F.lit(1),
                    "worst_value": F.col("value"),
                }
            ),
            time_bin("time", self.max_gap),
        )

    def _merged(self, spans: DataFrame) -> DataFrame:
        """Merge overlapping and nearby spans. A series has at most two spans per ``max_gap``."""
        window = Window.partitionBy(*_ALERT_GROUP_KEY).orderBy(
            "start_time", "last_time"
        )
        prev_end = F.max("last_time").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new = F.when(
            F.col("start_time") <= add_duration(prev_end, self.max_gap), 0
        ).otherwise(1)
        alert_id = F.sum("opens").over(window)
        sessionized = spans.withColumn("opens", is_new).withColumn("alert", alert_id)
        return _merge_spans(sessionized, F.col("alert"))


def _merge_spans(spans: DataFrame, group_key: Column) -> DataFrame:
    worst = F.when(F.col("band") == "low", F.min("worst_value")).otherwise(
        F.max("worst_value")
    )
    return (
        spans.groupBy(*_ALERT_GROUP_KEY, group_key.alias("_group"))
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("last_time").alias("last_time"),
            F.sum("reading_count").alias("reading_count"),
            worst.alias("worst_value"),
        )
        .drop("_group")
    )


class LatestReadingStream(StreamJob):
    """Keeps each series' latest reading, breaking ties by latest ingestion, then highest value."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        catalog: Catalog,
        time_range: TimeRange = ALL_TIME,
    ):
        super().__init__(spark, folder, catalog)
        self.time_range = time_range
        self.board = self.table("board", READINGS_SCHEMA)

    def source(self, streams: Tables) -> DataFrame:
        return scan_measures(streams, self.catalog, self.time_range)

    def apply(self, batch: DataFrame, progress: Progress) -> None:
        latest = F.max(F.struct("time", "ingested_at", "value")).alias("newest")
        candidates = self.board.read().unionByName(batch)
        self.board.overwrite(
            candidates.groupBy(*SERIES_KEY).agg(latest).select(*SERIES_KEY, "newest.*")
        )

    def read(self, as_of: Instant = None, silent_after: Duration = "24h") -> DataFrame:
        """Return the latest readings with their units and a ``silent`` flag for stale series."""
        stale_cutoff = parse_instant(as_of or self.time_range.end) - parse_duration(
            silent_after
        )
        return self.catalog.attach(
            self.board.read().drop("ingested_at"), "units"
        ).withColumn("silent", F.col("time") < timestamp_literal(stale_cutoff))
