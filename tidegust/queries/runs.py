"""Batch rule runs. Those that write events return the event table, read back from ``output_dir``.

With ``own_catalog``, the standard rules resolve wind and rain from the catalog table in
``data_dir``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tidegust.catalog import Measure
from tidegust.functions.times import Duration, Instant, parse_instant
from tidegust.operators import rules
from tidegust.operators.rules import STANDARD_RULES, Rule, Run
from tidegust.plans import onboarding, schedule
from tidegust.plans.event_table import EventTable
from tidegust.queries.inputs import AS_OF, WIND_THRESHOLD, resolve_catalog
from tidegust.runtime import resolve_output_dir
from tidegust.schemas import EVENT_COLUMNS
from tidegust.sources.tables import TableFolder

# Stations report gusts, which the standard catalog does not list.
GUST_ENTRY = {
    "measure": "gust",
    "table_name": "weather_data",
    "series_column": "source",
    "measure_name": "gust",
    "value_column": "value_varchar",
    "units": "mph",
    "title": "Wind gust",
    "low_threshold": 0,
    "high_threshold": 50,
    "domain_low": 0,
    "domain_high": 90,
}


def scheduled_run(
    spark: SparkSession,
    data_dir: str,
    as_of: Instant = AS_OF,
    output_dir: str | None = None,
    own_catalog: bool = False,
    reply: bool = False,
) -> DataFrame:
    """Run the scheduled job, writing sustained wind and rain bursts as labelled, versioned events.

    With ``reply``, return each station's rain chart instead, built from this run's events.
    """
    tables = TableFolder(spark, data_dir)
    event_table = _open_event_table(spark, output_dir)
    catalog = resolve_catalog(tables, own_catalog)
    (report,) = schedule.run_rules(tables, catalog, STANDARD_RULES, event_table, as_of)
    if reply:
        return schedule.build_run_response(report, STANDARD_RULES[-1], catalog)
    return event_table.read().select(*EVENT_COLUMNS, "event_date")


def preview_events(
    spark: SparkSession,
    data_dir: str,
    as_of: Instant = AS_OF,
    own_catalog: bool = False,
) -> DataFrame:
    """Dry-run the scheduled job and return the wind and rain events it would write."""
    tables = TableFolder(spark, data_dir)
    run = Run(parse_instant(as_of))
    events = rules.detect_events(
        tables, resolve_catalog(tables, own_catalog), STANDARD_RULES, [run]
    )
    return events.select(*EVENT_COLUMNS)


def run_rules(
    spark: SparkSession,
    data_dir: str,
    as_of: Instant = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Run every valid rule in the rule table and write the detected events."""
    tables = TableFolder(spark, data_dir)
    event_table = _open_event_table(spark, output_dir)
    schedule.run_rule_table(
        tables, tables.catalog(), tables["detection_rules"], event_table, as_of
    )
    return event_table.read().select("rule_id", *EVENT_COLUMNS)


def weekly_runs(
    spark: SparkSession,
    data_dir: str,
    first_run: Instant = "2024-01-03T00:00:00Z",
    every: Duration = "7d",
    as_of: Instant = AS_OF,
    output_dir: str | None = None,
    own_catalog: bool = False,
) -> DataFrame:
    """Backfill the weekly schedule, limiting each run to the rows ingested by its run time."""
    event_table = _open_event_table(spark, output_dir)
    run_times = schedule.scheduled_run_times(first_run, as_of, every)
    tables = TableFolder(spark, data_dir)
    schedule.backfill_runs(
        tables,
        resolve_catalog(tables, own_catalog),
        STANDARD_RULES,
        event_table,
        run_times,
    )
    return event_table.read().select(*EVENT_COLUMNS, "event_date")


def refresh_events(
    spark: SparkSession,
    data_dir: str,
    as_of: Instant = AS_OF,
    output_dir: str | None = None,
    own_catalog: bool = False,
) -> DataFrame:
    """Refresh the stored events, deleting those no longer detected in the readings."""
    tables = TableFolder(spark, data_dir)
    event_table = _open_event_table(spark, output_dir)
    event_table.load(tables["stored_events"])
    catalog = resolve_catalog(tables, own_catalog)
    schedule.refresh_events(tables, catalog, STANDARD_RULES, event_table, as_of)
    return event_table.read().select(*EVENT_COLUMNS)


def onboard_measure(
    spark: SparkSession,
    data_dir: str,
    entry: Mapping[str, object] = GUST_ENTRY,
    detector: str = "sustained",
    bin_width: Duration = "1h",
    lookback: Duration = "365d",
    threshold: float | str = WIND_THRESHOLD,
    event_type: str = "threshold",
    event_classification: str = "high",
    as_of: Instant = AS_OF,
    output_dir: str | None = None,
    reply: bool = False,
) -> DataFrame:
    """Add a measure to a copy of the catalog and backfill its events.

    The events at the chart's minimum and maximum are flagged. With ``reply``, return the
    measure's chart instead, built from this run's events.
    """
    tables = TableFolder(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    measure = Measure.from_settings(entry)
    labels = (event_type, event_classification)
    rule = Rule(0, detector, measure.measure, bin_width, lookback, threshold, *labels)
    catalog_table = onboarding.CatalogTable(
        spark, f"{output_path}/measure_catalog", tables.catalog()
    )
    event_table = _open_event_table(spark, output_path)
    result = onboarding.onboard_measure(
        tables, measure, rule, catalog_table, event_table, as_of
    )
    return result.charts if reply else result.events


def validate_rules(
    spark: SparkSession, data_dir: str, as_of: Instant = AS_OF
) -> DataFrame:
    """Validate the rule table and resolve each valid rule's durations, threshold and time range."""
    tables = TableFolder(spark, data_dir)
    return rules.validate_rules(
        tables["detection_rules"], tables.catalog(), as_of
    ).select(
        "rule_id",
        "status",
        "bin_seconds",
        "lookback_seconds",
        "threshold_value",
        "range_start",
    )


def late_data_impact(
    spark: SparkSession,
    data_dir: str,
    prompt_within: Duration = "1h",
    as_of: Instant = AS_OF,
    own_catalog: bool = False,
) -> DataFrame:
    """Return the wind and rain events added, removed or changed by late-arriving readings."""
    tables = TableFolder(spark, data_dir)
    catalog = resolve_catalog(tables, own_catalog)
    impact = rules.late_data_impact(
        tables, catalog, STANDARD_RULES, as_of, prompt_within
    )
    return impact.drop("event_type", "event_classification")


def _open_event_table(spark: SparkSession, output_dir: str | None) -> EventTable:
    return EventTable(spark, f"{resolve_output_dir(spark, output_dir)}/events")
