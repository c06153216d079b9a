"""Event detection queries: the two core detectors, their variants and threshold tuning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegust.functions.times import Duration, Instant, TimeRange
from tidegust.operators import detectors, rainfall, spells, tuning
from tidegust.operators.bins import BinGrid, bin_steps
from tidegust.queries.inputs import (
    AS_OF,
    RAIN_THRESHOLD,
    WIND_THRESHOLD,
    load_catalog_readings,
    load_measure_readings,
    load_standard_readings,
    load_standard_bin_steps,
)


def sustained_threshold_events(
    spark: SparkSession,
    data_dir: str,
    measure: str = "wind",
    bin_width: Duration = "1h",
    lookback: Duration = "30d",
    threshold: float | str = WIND_THRESHOLD,
    as_of: Instant = AS_OF,
    own_catalog: bool = False,
) -> DataFrame:
    """Return days when wind exceeded the threshold for two consecutive observed hours.

    Results are merged across stations and sorted by time. An unknown measure or a malformed
    argument raises ``ValueError``. With ``own_catalog``, the measure is looked up in the
    ``measure_catalog`` table in ``data_dir``.
    """
    time_range = TimeRange.trailing(lookback, as_of)
    readings = load_measure_readings(spark, data_dir, measure, time_range, own_catalog)
    daily_events = detectors.sustained_threshold_events(
        readings, threshold, bin_width, lookback, time_range.end
    )
    return detectors.sort_and_number_days(daily_events).drop("measure")


def rate_of_change_events(
    spark: SparkSession,
    data_dir: str,
    measure: str = "rain",
    bin_width: Duration = "1h",
    lookback: Duration = "365d",
    threshold: float | str = RAIN_THRESHOLD,
    as_of: Instant = AS_OF,
    own_catalog: bool = False,
) -> DataFrame:
    """Return the days per station when the rain gauge's hourly increase exceeded the threshold.

    An unknown measure or a malformed argument raises ``ValueError``.
    With ``own_catalog``, the measure is looked up in the ``measure_catalog`` table in ``data_dir``.
    """
    time_range = TimeRange.trailing(lookback, as_of)
    readings = load_measure_readings(spark, data_dir, measure, time_range, own_catalog)
    daily_events = detectors.rate_of_change_events(
        readings, threshold, bin_width, lookback, time_range.end
    )
    return daily_events.drop("measure")


def sustained_bins(
    spark: SparkSession,
    data_dir: str,
    measure: str = "wind",
    lookback: Duration = "30d",
    threshold: float = WIND_THRESHOLD,
    as_of: Instant = AS_OF,
) -> DataFrame:
    """Return the hourly bins per station that contribute to sustained events.

    Each row includes the current and previous means and the duration attributed to the bin.
    """
    steps, grid = load_standard_bin_steps(
        spark, data_dir, measure, lookback=lookback, as_of=as_of
    )
    return detectors.sustained_bins(steps, grid, threshold).select(
        "series_id",
        "bin_start",
        "avg_value",
        "previous_avg",
        "previous_qualifying_bin",
        "duration_seconds",
    )


def rising_bins(
    spark: SparkSession,
    data_dir: str,
    measure: str = "rain",
    lookback: Duration = "365d",
    threshold: float = RAIN_THRESHOLD,
    as_of: Instant = AS_OF,
) -> DataFrame:
    """Return the hourly bins per station that contribute to rate-of-change events.

    Each row includes the increase and the time gap used to compute the rate.
    """
    steps, _ = load_standard_bin_steps(
        spark, data_dir, measure, lookback=lookback, as_of=as_of
    )
    rising_df = steps.filter(detectors.is_rising(threshold)).withColumnRenamed(
        "gap_bins", "gap_hours"
    )
    return rising_df.select(
        "series_id", "bin_start", "min_value", "change", "gap_hours", "rate"
    )


def sustained_events_by_series(
    spark: SparkSession,
    data_dir: str,
    measure: str = "wind",
    lookback: Duration = "365d",
    threshold: float = WIND_THRESHOLD,
    as_of: Instant = AS_OF,
) -> DataFrame:
    """Detect sustained wind per station and day, counting adjacent hours only."""
    steps, _ = load_standard_bin_steps(
        spark, data_dir, measure, lookback=lookback, as_of=as_of
    )
    return spells.adjacent_sustained_days(steps, threshold).drop("measure")


def sustained_episodes(
    spark: SparkSession,
    data_dir: str,
    measure: str = "wind",
    threshold: float = WIND_THRESHOLD,
) -> DataFrame:
    """Find each station's continuous high-wind episodes, with start, end and peak."""
    readings = load_standard_readings(spark, data_dir, measure)
    return spells.sustained_episodes(readings, threshold).drop("measure")


def sustained_low_events(
    spark: SparkSession,
    data_dir: str,
    lookback: Duration = "30d",
    as_of: Instant = AS_OF,
) -> DataFrame:
    """Return days when a series stayed below its measure's low threshold, e.g. during a frost."""
    time_range = TimeRange.trailing(lookback, as_of)
    readings, catalog = load_catalog_readings(spark, data_dir, time_range)
    steps = catalog.attach(
        bin_steps(readings, BinGrid.over(time_range)), "low_threshold"
    )
    return spells.sustained_low_days(steps, F.col("low_threshold"))


def rapid_drop_events(
    spark: SparkSession,
    data_dir: str,
    measure: str = "salinity",
    lookback: Duration = "365d",
    threshold: float = -500,
    as_of: Instant = AS_OF,
) -> DataFrame:
    """Return days when salinity dropped rapidly at a probe."""
    steps, _ = load_standard_bin_steps(
        spark, data_dir, measure, lookback=lookback, as_of=as_of
    )
    return spells.rapid_drop_days(steps, threshold).drop("measure")


def threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    thresholds: Sequence[int] = range(5, 51, 5),
    lookback: Duration = "365d",
    as_of: Instant = AS_OF,
) -> DataFrame:
    """Count the hours, stations and days the wind and rain detectors would flag per threshold."""
    steps, _ = load_standard_bin_steps(
        spark, data_dir, "wind", "rain", lookback=lookback, as_of=as_of
    )
    return tuning.threshold_sweep(
        steps, {"wind": "sustained", "rain": "rate"}, thresholds
    )


def tune_wind_thresholds(
    spark: SparkSession,
    data_dir: str,
    lookback: Duration = "365d",
    as_of: Instant = AS_OF,
) -> DataFrame:
    """Find each station's lowest wind threshold that would alert on at most 10% of its days."""
    steps, _ = load_standard_bin_steps(
        spark, data_dir, "wind", lookback=lookback, as_of=as_of
    )
    return (
        tuning.tune_sustained_thresholds(steps, WIND_THRESHOLD)
        .withColumnRenamed("usual_alert_days", f"alert_days_at_{WIND_THRESHOLD}")
        .drop("measure")
    )


def daily_rain_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily rainfall in inches per station from cumulative gauge counts that can reset."""
    return rainfall.daily_rain_totals(load_standard_readings(spark, data_dir, "rain"))


def storm_days(
    spark: SparkSession,
    data_dir: str,
    lookback: Duration = "365d",
    as_of: Instant = AS_OF,
) -> DataFrame:
    """Return the days per station with a rain burst within three hours of sustained wind."""
    steps, _ = load_standard_bin_steps(
        spark, data_dir, "wind", "rain", lookback=lookback, as_of=as_of
    )
    return rainfall.storm_days(steps, WIND_THRESHOLD, RAIN_THRESHOLD)


def salinity_after_rain(
    spark: SparkSession,
    data_dir: str,
    lookback: Duration = "365d",
    as_of: Instant = AS_OF,
) -> DataFrame:
    """Compare each probe's salinity on the days before and after rain bursts in the network."""
    time_range = TimeRange.trailing(lookback, as_of)
    rain_events = rate_of_change_events(
        spark, data_dir, lookback=lookback, as_of=time_range.end
    )
    salinity = load_standard_readings(spark, data_dir, "salinity")
    return rainfall.salinity_after_rain(rain_events, salinity, time_range)
