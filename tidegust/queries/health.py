"""Sensor health checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidegust.functions.times import Duration, Instant
from tidegust.operators import health
from tidegust.queries.inputs import AS_OF, load_catalog_readings, load_standard_readings
from tidegust.sources.readings import scan_sensor_rows
from tidegust.sources.tables import TableFolder


def reporting_gaps(
    spark: SparkSession,
    data_dir: str,
    longer_than: Duration = "2h",
    as_of: Instant = AS_OF,
) -> DataFrame:
    """Find past and ongoing outages in each series. The detectors silently span these gaps."""
    readings, _ = load_catalog_readings(spark, data_dir)
    return health.reporting_gaps(readings, as_of, longer_than)


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sensors stuck at one value, which can cause false or missed sustained events."""
    readings, _ = load_catalog_readings(spark, data_dir, levels_only=True)
    return health.stuck_sensors(readings)


def rolling_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours that are outliers relative to the preceding day of the same series."""
    readings, _ = load_catalog_readings(spark, data_dir, levels_only=True)
    return health.detect_rolling_anomalies(readings)


def logger_probe_agreement(
    spark: SparkSession, data_dir: str, within: Duration = "60m"
) -> DataFrame:
    """Compare real-time probe and logger temperatures per sensor float and day."""
    probe_readings = load_standard_readings(spark, data_dir, "watertemprt")
    logger_readings = load_standard_readings(spark, data_dir, "watertemp")
    comparison_df = health.compare_instruments(probe_readings, logger_readings, within)
    return comparison_df.withColumnRenamed("series_id", "sensorid")


def clock_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect devices whose clock ran ahead or was reset, which puts readings in the wrong bins."""
    return health.clock_faults(scan_sensor_rows(TableFolder(spark, data_dir)))


def series_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find misspelled device IDs. Each creates a sparse series that can trigger false events."""
    return health.series_aliases(scan_sensor_rows(TableFolder(spark, data_dir)))
