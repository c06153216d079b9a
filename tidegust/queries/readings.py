"""Queries that load, validate, profile and expire sensor readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidegust.functions.times import (
    Duration,
    Instant,
    TimeRange,
    parse_duration,
    parse_instant,
)
from tidegust.operators import inventory
from tidegust.plans.imports import row_quarantine_table
from tidegust.plans.retention import ReadingStore
from tidegust.queries.inputs import AS_OF, load_catalog_readings, load_standard_readings
from tidegust.runtime import resolve_output_dir
from tidegust.sources import readings as sensors
from tidegust.sources.tables import TableFolder


def scan_measures(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Return numeric readings for the given measures, or for all catalog measures by default."""
    tables = TableFolder(spark, data_dir)
    catalog = tables.catalog() if measures is None else tables.catalog().only(*measures)
    return sensors.scan_measures(tables, catalog, strict=strict)


def scan_measure(
    spark: SparkSession,
    data_dir: str,
    measure: str = "wind",
    lookback: Duration = "30d",
    as_of: Instant = AS_OF,
) -> DataFrame:
    """Return one measure's readings in the lookback window, exactly as a detector receives them."""
    return load_standard_readings(
        spark, data_dir, measure, within=TimeRange.trailing(lookback, as_of)
    )


def list_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the measures in catalog order, with each one's source and data volume."""
    return inventory.list_measures(*load_catalog_readings(spark, data_dir))


def quarantine_readings(
    spark: SparkSession,
    data_dir: str,
    strict: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Write invalid sensor rows to the quarantine table with their rejection reason.

    With ``strict``, malformed text fails the job and nothing is written.
    """
    tables = TableFolder(spark, data_dir)
    quarantine_table = row_quarantine_table(
        spark, f"{resolve_output_dir(spark, output_dir)}/quarantine"
    )
    return quarantine_table.overwrite(
        sensors.unusable_rows(tables, tables.catalog(), strict=strict)
    )


def dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate repeated, resent and corrected readings to one value per series and timestamp."""
    readings, _ = load_catalog_readings(spark, data_dir)
    return inventory.dedupe_readings(readings)


def classify_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each reading as low, normal or high, and flag values outside the chart domain."""
    return inventory.classify_bands(*load_catalog_readings(spark, data_dir)).drop(
        "ingested_at"
    )


def retention_tiers(
    spark: SparkSession, data_dir: str, as_of: Instant = AS_OF
) -> DataFrame:
    """Count each device's rows by retention tier: hot (24 hours), cold (7 days) or expired."""
    sensor_rows = sensors.scan_sensor_rows(TableFolder(spark, data_dir))
    return inventory.summarize_retention_tiers(
        inventory.with_retention_tier(sensor_rows, as_of)
    )


def expire_readings(
    spark: SparkSession,
    data_dir: str,
    as_of: Instant = AS_OF,
    hot_for: Duration = "24h",
    cold_for: Duration = "7d",
    sweeps: int = 2,
    every: Duration = "7d",
    output_dir: str | None = None,
) -> DataFrame:
    """Keep recent readings in a live table and roll up expired ones into an hourly archive.

    Runs ``sweeps`` scheduled retention sweeps, the last at ``as_of``, then reads both tables back.
    """
    if sweeps < 1:
        raise ValueError("there must be at least one sweep")
    tables = TableFolder(spark, data_dir)
    as_of = parse_instant(as_of)
    store = ReadingStore(
        spark, resolve_output_dir(spark, output_dir), hot_for, cold_for
    )
    catalog = tables.catalog()
    for remaining_sweeps in reversed(range(sweeps)):
        store.sweep(tables, catalog, as_of - remaining_sweeps * parse_duration(every))
    return store.read(as_of)


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly quantiles per measure, for tuning bands and thresholds."""
    readings, _ = load_catalog_readings(spark, data_dir)
    return inventory.estimate_value_quantiles(readings)


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ingestion lag per feed, for tuning the lookback window and the schedule."""
    return inventory.summarize_arrival_lag(
        sensors.scan_sensor_rows(TableFolder(spark, data_dir))
    )


def approx_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each measure's series and series-hour counts per day, per month and overall."""
    readings, _ = load_catalog_readings(spark, data_dir)
    return inventory.estimate_coverage(readings)
