"""Time-series queries: binned means, rates of change, packed cells, interpolation and smoothing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegust.catalog import STANDARD_CATALOG
from tidegust.functions.times import Duration, Instant, TimeRange
from tidegust.operators import bins, series
from tidegust.operators.bins import BinGrid
from tidegust.queries.inputs import AS_OF, load_catalog_readings
from tidegust.schemas import SERIES_KEY
from tidegust.sources.tables import TableFolder

_CELL_KEY = ("cell_id", *SERIES_KEY)


def binned_average(
    spark: SparkSession, data_dir: str, bin_width: Duration = "1h"
) -> DataFrame:
    """Return each series' rounded mean per bin, along with that of its previous non-empty bin."""
    readings, _ = load_catalog_readings(spark, data_dir)
    return bins.bin_steps(readings, BinGrid.over(TimeRange(), bin_width)).select(
        *SERIES_KEY,
        "bin_start",
        "reading_count",
        "avg_value",
        "previous_bin",
        "previous_avg",
    )


def bin_rollups(
    spark: SparkSession,
    data_dir: str,
    widths: Sequence[str] = ("15m", "1h", "1d", "7d"),
) -> DataFrame:
    """Aggregate each series at several bin widths to support different zoom levels."""
    readings, _ = load_catalog_readings(spark, data_dir)
    return bins.bin_rollups(readings, widths)


def linear_derivative(
    spark: SparkSession,
    data_dir: str,
    lookback: Duration = "365d",
    as_of: Instant = AS_OF,
) -> DataFrame:
    """Return each series' hourly minimum and its change per hour since the previous minimum."""
    time_range = TimeRange.trailing(lookback, as_of)
    readings, _ = load_catalog_readings(spark, data_dir, time_range)
    return bins.bin_steps(readings, BinGrid.over(time_range)).select(
        *SERIES_KEY,
        "bin_start",
        "min_value",
        F.col("gap_bins").alias("gap_hours"),
        "rate",
    )


def collect_series(
    spark: SparkSession,
    data_dir: str,
    lookback: Duration = "365d",
    as_of: Instant = AS_OF,
    bin_width: Duration = "1h",
    max_points: int = series.MAX_CELL_POINTS,
) -> DataFrame:
    """Collect each series' per-bin minima (hourly by default) into one time-series cell.

    Continuation columns are included only if the bin grid allows more than ``max_points`` points.
    """
    time_range = TimeRange.trailing(lookback, as_of)
    readings, _ = load_catalog_readings(spark, data_dir, time_range)
    grid = BinGrid.over(time_range, bin_width)
    cells = series.collect_series(readings, grid, max_points)
    return (
        cells.drop(*series.CONTINUATION_COLUMNS)
        if grid.has_at_most(max_points)
        else cells
    )


def unnest_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode packed time-series cells into one row per point."""
    points = series.unnest_series(
        TableFolder(spark, data_dir)["series_cells"], _CELL_KEY
    )
    return points.select("cell_id", "point_no", *SERIES_KEY, "time", "value")


def packed_derivative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly rates of change from packed time-series cells."""
    return series.packed_derivative(
        TableFolder(spark, data_dir)["series_cells"], _CELL_KEY
    )


def interpolate_gaps(
    spark: SparkSession, data_dir: str, max_missing: int = 6
) -> DataFrame:
    """Resample each series to an hourly grid, filling short gaps by linear interpolation."""
    readings, _ = load_catalog_readings(spark, data_dir)
    return series.interpolate_gaps(readings, max_missing=max_missing)


def hourly_conditions(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str] = tuple(STANDARD_CATALOG.names),
) -> DataFrame:
    """Pivot readings to one row per device and hour, with a column for each measure."""
    readings, _ = load_catalog_readings(spark, data_dir)
    return series.pivot_measures(readings, measures)


def smoothed_series(
    spark: SparkSession, data_dir: str, half_life: Duration = "6h"
) -> DataFrame:
    """Return hourly means with an exponential moving average that decays by elapsed time."""
    readings, _ = load_catalog_readings(spark, data_dir)
    return series.smoothed_series(readings, half_life)
