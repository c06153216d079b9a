"""Onboard a measure from its catalog entry alone, with no code changes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegust.catalog import Catalog, Measure
from tidegust.functions.times import Instant, parse_instant
from tidegust.operators.joins import null_safe_join
from tidegust.operators.rules import Rule
from tidegust.plans.event_table import EventTable
from tidegust.plans.schedule import refresh_events, build_run_response
from tidegust.plans.writes import WriteMetrics
from tidegust.schemas import (
    EVENT_COLUMNS,
    EVENT_KIND,
    MEASURE_CATALOG_SCHEMA,
    SERIES_KEY,
)
from tidegust.sources.readings import validate_source
from tidegust.sources.snapshots import SnapshotTable
from tidegust.sources.tables import Tables


class CatalogTable(SnapshotTable):
    """A writable catalog that falls back to ``initial`` until an entry is registered."""

    def __init__(self, spark: SparkSession, path: str, initial: Catalog = Catalog([])):
        super().__init__(spark, path, MEASURE_CATALOG_SCHEMA)
        self._initial = initial

    def catalog(self) -> Catalog:
        return Catalog.from_frame(self.read()) if self.partitions else self._initial

    def register(self, entry: Measure) -> Catalog:
        """Upsert one entry and return the stored catalog."""
        current = self.catalog()
        updated = current.with_entry(entry)
        if self.partitions and list(updated) == list(current):
            return current
        return Catalog.from_frame(self.overwrite(updated.to_frame(self.spark)))


@dataclass(frozen=True)
class OnboardingResult:
    """The result of ``onboard_measure``. Neither DataFrame rescans a sensor table."""

    # The stored entry, including its position in the catalog.
    entry: Measure
    report: WriteMetrics
    # One network-wide chart document or, for the rate detector, one per series that has events.
    charts: DataFrame
    # The rule's stored events, with units, title, is_lowest and is_highest.
    events: DataFrame


def onboard_measure(
    tables: Tables,
    entry: Measure,
    rule: Rule,
    catalog_table: CatalogTable,
    target: EventTable,
    as_of: Instant = None,
) -> OnboardingResult:
    """Register a measure, backfill its events using the rule, and build their charts.

    An entry whose table or columns do not exist is rejected before anything is written. The job
    is idempotent, even after an interruption. If a later run redefines the measure, events within
    the lookback that only the old definition produced are deleted.
    """
    if rule.measure != entry.measure:
        raise ValueError(f"the rule is for {rule.measure!r}, not for {entry.measure!r}")
    as_of = parse_instant(as_of)
    validate_source(tables, entry)

    catalog = catalog_table.register(entry).only(entry.measure)
    metrics = refresh_events(tables, catalog, [rule], target, as_of)
    charts = build_run_response(metrics, rule, catalog, or_empty=True)
    events = catalog.attach(_get_rule_events(rule, target), "units", "title")
    return OnboardingResult(
        catalog[entry.measure], metrics, charts, _with_min_max_flags(events, charts)
    )


def _get_rule_events(rule: Rule, table: EventTable) -> DataFrame:
    events = table.read().select(*EVENT_COLUMNS)
    for column, value in zip(EVENT_KIND, rule.event_kind):
        events = events.filter(F.col(column) == value)
    return events


def _with_min_max_flags(events: DataFrame, charts: DataFrame) -> DataFrame:
    extrema = charts.select(*SERIES_KEY, "lowest_x", "highest_x")
    event_millis = F.unix_millis("time")
    return null_safe_join(events, extrema, SERIES_KEY, "left").select(
        *events.columns,
        event_millis.eqNullSafe(F.col("lowest_x")).alias("is_lowest"),
        event_millis.eqNullSafe(F.col("highest_x")).alias("is_highest"),
    )
