"""Queries that return chart-ready results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegust.functions.numbers import parse_threshold
from tidegust.functions.times import Duration, Instant, TimeRange
from tidegust.operators import charts, detectors
from tidegust.operators.bins import BinGrid, bin_steps
from tidegust.queries.detection import rate_of_change_events
from tidegust.queries.inputs import (
    AS_OF,
    RAIN_THRESHOLD,
    WIND_THRESHOLD,
    load_catalog_readings,
)
from tidegust.queries.text import parse_chart_points
from tidegust.schemas import SERIES_KEY
from tidegust.sources.readings import scan_measures
from tidegust.sources.tables import TableFolder

_EXTREMA_COLUMNS = ("lowest_x", "lowest_y", "highest_x", "highest_y")


def chart_envelope(
    spark: SparkSession,
    data_dir: str,
    bin_width: Duration = "1h",
    lookback: Duration = "30d",
    thresholds: Mapping[str, float | str] | None = None,
    as_of: Instant = AS_OF,
    measure: str | None = None,
) -> DataFrame:
    """Build a chart document per measure with sustained event days, extrema and display settings.

    Unless overridden in ``thresholds``, wind uses ``WIND_THRESHOLD`` and other measures use their
    catalog ``high_threshold``. If ``measure`` is set, only that measure is scanned and charted.
    """
    tables = TableFolder(spark, data_dir)
    time_range = TimeRange.trailing(lookback, as_of)
    catalog = tables.catalog().only(measure) if measure else tables.catalog()
    readings = scan_measures(tables, catalog, time_range)
    grid = BinGrid.over(time_range, bin_width)
    steps = catalog.attach(bin_steps(readings, grid), "high_threshold")
    threshold = F.col("high_threshold")
    for name, override in {"wind": WIND_THRESHOLD, **(thresholds or {})}.items():
        threshold = F.when(
            F.col("measure") == name, parse_threshold(override)
        ).otherwise(threshold)
    points = detectors.aggregate_sustained_days(
        detectors.sustained_bins(steps, grid, threshold), ["measure"]
    )
    measures = catalog.to_frame(spark).select("measure")
    datasets = measures.join(
        charts.build_chart_datasets(points, ["measure"]), "measure", "left"
    )
    return charts.build_chart_envelopes(datasets, catalog).select(
        "measure",
        "point_count",
        *_EXTREMA_COLUMNS,
        "measure_name",
        "units",
        "title",
        "low_threshold",
        "high_threshold",
        "domain_low",
        "domain_high",
        "envelope",
    )


def rain_chart_envelope(
    spark: SparkSession,
    data_dir: str,
    measure: str = "rain",
    bin_width: Duration = "1h",
    lookback: Duration = "365d",
    threshold: float | str = RAIN_THRESHOLD,
    as_of: Instant = AS_OF,
    own_catalog: bool = False,
) -> DataFrame:
    """Build a chart document per station with rain bursts, extrema and display settings."""
    points = rate_of_change_events(
        spark, data_dir, measure, bin_width, lookback, threshold, as_of, own_catalog
    )
    datasets = charts.build_chart_datasets(
        points.withColumn("measure", F.lit(measure)), SERIES_KEY
    )
    return charts.build_chart_envelopes(
        datasets, TableFolder(spark, data_dir).catalog()
    ).select(
        "series_id",
        "point_count",
        "first_x",
        "last_x",
        *_EXTREMA_COLUMNS,
        "units",
        "title",
        "envelope",
    )


def extreme_hints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum points of each saved detector result."""
    return charts.extreme_hints(
        parse_chart_points(spark, data_dir), "result_id", "line_id"
    )


def daily_chart_points(
    spark: SparkSession,
    data_dir: str,
    lookback: Duration = "365d",
    as_of: Instant = AS_OF,
) -> DataFrame:
    """Downsample each series to its first, last, minimum and maximum readings per day."""
    readings, _ = load_catalog_readings(
        spark, data_dir, TimeRange.trailing(lookback, as_of)
    )
    return charts.daily_chart_points(readings)


def simplify_series(
    spark: SparkSession,
    data_dir: str,
    lookback: Duration = "365d",
    as_of: Instant = AS_OF,
) -> DataFrame:
    """Return hourly means, flagging those needed to keep line error within 1% of chart height."""
    time_range = TimeRange.trailing(lookback, as_of)
    readings, catalog = load_catalog_readings(spark, data_dir, time_range)
    return charts.simplify_series(readings, catalog, BinGrid.over(time_range))
