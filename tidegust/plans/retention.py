"""Tiered retention: keep recent readings raw and roll older ones up into hourly aggregates.

A time *boundary* separates the two tables. The archive holds all loaded readings before it and the
live table holds the rest. A sweep first commits the archive, together with the new boundary and
each measure's ingestion watermark. The live table is then synced to the same state, so the next
sweep knows exactly where to resume an interrupted one.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegust.catalog import Catalog
from tidegust.functions.exact import Total, six_places
from tidegust.functions.times import (
    EPOCH,
    Duration,
    Instant,
    TimeRange,
    timestamp_literal,
    to_micros,
    parse_duration,
    parse_instant,
)
from tidegust.operators.bins import BinGrid, aggregate_bins, merge_totals
from tidegust.runtime import materialize
from tidegust.schemas import BIN_TOTALS_SCHEMA, READINGS_SCHEMA, SERIES_KEY
from tidegust.sources.readings import scan_measures
from tidegust.sources.snapshots import Progress, SnapshotTable
from tidegust.sources.tables import Tables

log = logging.getLogger(__name__)

# Progress keys committed with the data. Times are epoch microseconds, and values never decrease.
_BOUNDARY = "boundary"
_ARCHIVED = "archived_readings"
_LOADED = "loaded_until:"

_ONE_MICROSECOND = timedelta(microseconds=1)


@dataclass(frozen=True)
class SweepReport:
    """Counts of the readings a sweep loaded, archived and retained in the live table."""

    as_of: datetime
    loaded: int
    archived: int
    kept: int


class ReadingStore:
    """Tiered storage: readings are hot up to age ``hot_for``, cold to ``cold_for``, then archived.

    ``archive_period`` is the archive's partition granularity, which determines how much data is
    rewritten for one late-arriving reading.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        hot_for: Duration = "24h",
        cold_for: Duration = "7d",
        archive_period: str = "week",
    ):
        self.hot_for = parse_duration(hot_for)
        self.cold_for = parse_duration(cold_for)
        if self.hot_for > self.cold_for:
            raise ValueError("readings cannot stay hot for longer than they are kept")
        self.live = SnapshotTable(
            spark, f"{base_dir}/live", READINGS_SCHEMA, "time", "day"
        )
        self.archive = SnapshotTable(
            spark, f"{base_dir}/archive", BIN_TOTALS_SCHEMA, "bin_start", archive_period
        )

    def sweep(
        self, tables: Tables, catalog: Catalog, as_of: Instant = None
    ) -> SweepReport:
        """Load the readings ingested up to ``as_of`` and archive the expired ones.

        The source tables must already contain every row with ``ingested_at`` up to that time; they
        are not modified. A measure newly added to the catalog is loaded in full. Repeating a sweep
        or running an older one is a no-op, and extending retention does not restore archived
        readings. An interrupted sweep is completed first and included in this report.
        """
        as_of = parse_instant(as_of)
        live_before, archived_before = self._counts()
        self._follow_archive(tables, catalog)
        self._extend_archive(tables, catalog, as_of)
        self._follow_archive(tables, catalog)

        live_after, archived_after = self._counts()
        archived = archived_after - archived_before
        report = SweepReport(
            as_of, archived + live_after - live_before, archived, live_after
        )
        log.info("swept %s: %s", self.live.path, report)
        return report

    def read(self, as_of: Instant = None) -> DataFrame:
        """Return count, sum, min, max and ``tier`` per archived hour and live timestamp."""
        is_hot = F.col("bin_start") >= timestamp_literal(
            parse_instant(as_of) - self.hot_for
        )
        timestamp_totals = aggregate_bins(
            self._live_readings(), BinGrid(_ONE_MICROSECOND)
        )
        live_df = timestamp_totals.withColumn(
            "tier", F.when(is_hot, "hot").otherwise("cold")
        )
        archive_df = self.archive.read().withColumn("tier", F.lit("archive"))
        return archive_df.unionByName(live_df).select(
            "tier",
            *SERIES_KEY,
            F.col("bin_start").alias("time"),
            "reading_count",
            six_places(Total.stored().sum()).alias("sum_value"),
            "min_value",
            "max_value",
        )

    def hourly_totals(self) -> DataFrame:
        """Return hourly totals across both tables, to feed detectors via ``steps_from_totals``."""
        return _merged(self.archive.read(), aggregate_bins(self._live_readings()))

    def _extend_archive(
        self, tables: Tables, catalog: Catalog, as_of: datetime
    ) -> None:
        """Merge expired readings into the archive. Those expired on arrival skip the live table."""
        committed = self.archive.progress
        requested = {
            _LOADED + measure: to_micros(as_of - EPOCH) for measure in catalog.names
        }
        requested[_BOUNDARY] = to_micros(as_of - self.cold_for - EPOCH)
        if self.archive.has_reached(requested):
            return
        target = committed | {
            k: max(v, committed.get(k, v)) for k, v in requested.items()
        }

        boundary = _micros_to_datetime(target[_BOUNDARY])
        expired = self._unsettled(
            tables, catalog, target, TimeRange(end=boundary - _ONE_MICROSECOND)
        )
        totals = materialize(aggregate_bins(expired))
        (expired_count,) = totals.agg(F.sum("reading_count")).first()
        target[_ARCHIVED] = committed.get(_ARCHIVED, 0) + (expired_count or 0)
        self.archive.merge(totals, _merged, target)

    def _follow_archive(self, tables: Tables, catalog: Catalog) -> None:
        """Atomically drop archived readings from the live table and add the remaining new ones."""
        target = self.archive.progress
        if not self.live.has_reached(target):
            boundary = _micros_to_datetime(target[_BOUNDARY])
            retained = self._unsettled(
                tables, catalog, target, TimeRange(start=boundary)
            )
            self.live.rewrite(self._expiring_days(target), retained, target)
            self.live.compact()

    def _unsettled(
        self, tables: Tables, catalog: Catalog, target: Progress, time_range: TimeRange
    ) -> DataFrame:
        """Return readings in ``time_range`` that are in expiring partitions or not yet loaded."""
        committed = self.live.progress
        measures_by_range = defaultdict(list)
        for key, watermark in target.items():
            if key.startswith(_LOADED) and committed.get(key) != watermark:
                start = (
                    _micros_to_datetime(committed[key]) + _ONE_MICROSECOND
                    if key in committed
                    else None
                )
                ingest_range = TimeRange(start, _micros_to_datetime(watermark))
                measures_by_range[ingest_range].append(key.removeprefix(_LOADED))
        ingested_at = F.col("ingested_at")
        incremental_dfs = (
            scan_measures(tables, catalog.only(*measures), time_range).filter(
                ingest_range.contains(ingested_at)
            )
            for ingest_range, measures in measures_by_range.items()
        )
        existing_df = self.live.read(self._expiring_days(target)).filter(
            time_range.contains(F.col("time"))
        )
        return reduce(DataFrame.unionByName, incremental_dfs, existing_df)

    def _expiring_days(self, target: Progress) -> set[str]:
        last_day = (
            (_micros_to_datetime(target[_BOUNDARY]) - _ONE_MICROSECOND)
            .date()
            .isoformat()
        )
        return {day for day in self.live.partitions if day <= last_day}

    def _live_readings(self) -> DataFrame:
        """Read the live table, excluding archived rows that remain between a sweep's commits."""
        progress = self.archive.progress
        live_range = TimeRange(
            _micros_to_datetime(progress[_BOUNDARY]) if progress else None
        )
        return self.live.read().filter(live_range.contains(F.col("time")))

    def _counts(self) -> tuple[int, int]:
        """Return the live and archived reading counts as of the last completed sweep."""
        live_count = self.live.read().count() if self.live.partitions else 0
        return live_count, self.live.progress.get(_ARCHIVED, 0)


def _merged(stored: DataFrame, added: DataFrame) -> DataFrame:
    return merge_totals(stored.unionByName(added))


def _micros_to_datetime(epoch_micros: int) -> datetime:
    return EPOCH + epoch_micros * _ONE_MICROSECOND
