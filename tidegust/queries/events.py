"""Queries that write chart points as events and report on stored events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegust.operators import events, points
from tidegust.plans import writer
from tidegust.plans.event_table import EventTable
from tidegust.queries.inputs import load_catalog_readings, load_current_events
from tidegust.runtime import resolve_output_dir
from tidegust.schemas import EVENT_COLUMNS, EVENT_KEY
from tidegust.sources.tables import TableFolder


def write_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rows_per_file: int | None = None,
) -> DataFrame:
    """Write the valid pending points as event records with batch numbers."""
    records, _ = _write_pending_points(spark, data_dir, output_dir, rows_per_file)
    return records


def ingest_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pending points and return processed, ingested and rejected counts per write."""
    return points.summarize_ingest(*_write_pending_points(spark, data_dir, output_dir))


def rejected_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid pending points and return them with their rejection reasons."""
    tables = TableFolder(spark, data_dir)
    rejects = writer.reject_table(
        spark, f"{resolve_output_dir(spark, output_dir)}/rejects"
    )
    writer.set_aside(
        points.validate_points(tables["pending_points"], tables.catalog()), rejects
    )
    return rejects.read().select("point_id", "write_id", "measure", "x", "y", "reason")


def upsert_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Upsert the pending points into the stored events and return each event's merge outcome."""
    tables = TableFolder(spark, data_dir)
    base_dir = resolve_output_dir(spark, output_dir)
    table = EventTable(spark, f"{base_dir}/events", buckets=buckets)
    table.load(tables["stored_events"])
    before_df = table.read()
    rejects = writer.reject_table(spark, f"{base_dir}/rejects")
    writer.upsert_points(tables["pending_points"], tables.catalog(), table, rejects)
    return events.with_merge_outcomes(table.read().select(*EVENT_COLUMNS), before_df)


def attach_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the current events with their measure's display settings."""
    current_events = load_current_events(spark, data_dir).select(
        *EVENT_KEY, F.unix_millis("time").alias("x"), "value", "version"
    )
    metadata_cols = (
        "units",
        "title",
        "low_threshold",
        "high_threshold",
        "domain_low",
        "domain_high",
    )
    return TableFolder(spark, data_dir).catalog().attach(current_events, *metadata_cols)


def event_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the event history to actual changes, each with its effective version range."""
    return events.event_revisions(TableFolder(spark, data_dir)["stored_events"])


def event_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that would collide in a store whose key omits series and logical measure."""
    return events.find_event_key_collisions(load_current_events(spark, data_dir))


def event_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the current events of each kind by month, by year and overall."""
    return events.count_events_by_period(load_current_events(spark, data_dir))


def top_events(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the strongest current events per event kind and month."""
    return events.top_events(load_current_events(spark, data_dir), count)


def event_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the readings around each current event, to identify events that have none."""
    readings, _ = load_catalog_readings(spark, data_dir)
    return events.event_evidence(load_current_events(spark, data_dir), readings)


def _write_pending_points(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    rows_per_file: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Write the pending points and return the stored records and rejects."""
    tables = TableFolder(spark, data_dir)
    base_dir = resolve_output_dir(spark, output_dir)
    records = writer.record_table(
        spark, f"{base_dir}/records", rows_per_file=rows_per_file
    )
    rejects = writer.reject_table(spark, f"{base_dir}/rejects")
    writer.write_points(tables["pending_points"], tables.catalog(), records, rejects)
    return records.read(), rejects.read()
