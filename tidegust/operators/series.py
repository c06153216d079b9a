"""Time series transformations: packing and unpacking cells, gap filling, pivoting and smoothing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidegust.functions.numbers import is_finite
from tidegust.functions.times import (
    HOUR,
    Duration,
    to_micros,
    micros_between,
    parse_duration,
    add_duration,
    time_bin,
)
from tidegust.operators.bins import (
    HOURLY,
    BinGrid,
    compute_bin_means,
    bin_steps,
    aggregate_bins,
)
from tidegust.operators.blocks import (
    shift_to_adjacent_block,
    repartition_by_block,
    union_boundary_rows,
)
from tidegust.operators.sequences import with_previous, with_total_before
from tidegust.schemas import SERIES_KEY

# Maximum number of points in one packed cell.
MAX_CELL_POINTS = 1_000_000

# Columns that link a continuation cell to the preceding cells.
CONTINUATION_COLUMNS = ("cell_no", "points_before", "previous_point")

# After this many half-lives, a value's weight is under 1e-240, far below double precision.
_HALF_LIVES_PER_BLOCK = 800


def collect_series(
    readings: DataFrame, grid: BinGrid, max_points: int = MAX_CELL_POINTS
) -> DataFrame:
    """Collect each series' bin minima into cells, each holding a time-ordered ``points`` array.

    A series with more than ``max_points`` observed bins overflows into *continuation cells*, and
    only its last cell may be partially filled. Each cell has a one-based ``cell_no``, a
    ``points_before`` count and a ``previous_point``, which let ``unnest_series`` and
    ``packed_derivative`` treat the cells as one series without a shuffle. Ranking is skipped when
    the grid guarantees that a series fits in one cell.
    """
    if max_points < 1:
        raise ValueError("a cell must hold at least one point")
    point = F.struct(
        F.col("bin_start").alias("time"), F.col("min_value").alias("value")
    )
    bins = aggregate_bins(readings, grid).select(
        *grid.keys, "bin_start", point.alias("point")
    )
    if grid.has_at_most(max_points):
        null_point = F.lit(None).cast(bins.schema["point"].dataType)
        bins = bins.withColumns(
            {"rank": F.lit(0).cast("bigint"), "previous": null_point}
        )
    else:
        bins = with_previous(
            bins, grid.keys, "bin_start", {"previous": "point"}, grid.block
        )
        bins = with_total_before(
            bins, grid.keys, "bin_start", "rank", F.lit(1), grid.block
        )
    index_in_cell = F.col("rank") % max_points
    return (
        bins.groupBy(*grid.keys, (F.col("rank") - index_in_cell).alias("points_before"))
        .agg(
            F.count("*").cast("int").alias("point_count"),
            F.min("bin_start").alias("first_time"),
            F.max("bin_start").alias("last_time"),
            F.sort_array(F.collect_list("point")).alias("points"),
            F.max(F.when(index_in_cell == 0, F.col("previous"))).alias(
                "previous_point"
            ),
        )
        .withColumn("cell_no", (F.col("points_before") / max_points + 1).cast("int"))
    )


def unnest_series(
    cells: DataFrame, keys: Sequence[str], column: str = "points"
) -> DataFrame:
    """Explode cells into one row per point, numbered from 1 in array order.

    Empty cells produce no rows. Numbering in a continuation cell is offset by ``points_before``.
    """
    start_no = (
        F.col("points_before") + 1 if "points_before" in cells.columns else F.lit(1)
    )
    points = cells.select(
        *keys, start_no.alias("_first"), F.posexplode(column).alias("_at", "_point")
    )
    point_no = (F.col("_first") + F.col("_at")).alias("point_no")
    return points.select(*keys, point_no, "_point.time", "_point.value")


def packed_derivative(
    cells: DataFrame, keys: Sequence[str], unit: Duration = HOUR, column: str = "points"
) -> DataFrame:
    """Compute the rate of change per ``unit`` between consecutive points, without a shuffle.

    Points without a timestamp or a finite value are skipped. For duplicate timestamps, the
    smallest value is used. A continuation cell starts from its ``previous_point``, so rates
    across cell boundaries are included.
    """
    unit_micros = to_micros(parse_duration(unit))
    points = F.col("_points")

    def compute_rate(previous: Column, current: Column) -> Column:
        elapsed_units = micros_between(previous["time"], current["time"]) / unit_micros
        delta = current["value"] - previous["value"]
        return F.struct(
            current["time"].alias("time"), (delta / elapsed_units).alias("rate")
        )

    packed = F.col(column)
    if "previous_point" in cells.columns:
        packed = F.array_prepend(packed, F.col("previous_point"))
    valid_points = F.filter(
        packed, lambda point: point["time"].isNotNull() & is_finite(point["value"])
    )
    deduplicated_points = F.filter(
        points,
        lambda point, index: ~point["time"].eqNullSafe(
            F.get(points, index - 1)["time"]
        ),
    )
    num_pairs = F.greatest(F.size(points) - 1, F.lit(0))
    rates = F.zip_with(
        F.slice(points, 1, num_pairs), F.slice(points, 2, num_pairs), compute_rate
    )
    return (
        cells.select(*keys, F.sort_array(valid_points).alias("_points"))
        .withColumn("_points", deduplicated_points)
        .select(*keys, F.inline(rates))
    )


def interpolate_gaps(
    readings: DataFrame, grid: BinGrid = HOURLY, max_missing: int = 6
) -> DataFrame:
    """Return bin means, linearly interpolating gaps of at most ``max_missing`` bins."""
    gap = F.col("gap_bins")
    offset = F.col("_back")
    mean = F.col("avg_value")
    bins_to_fill = F.when(gap - 1 <= max_missing, gap - 1).otherwise(0)
    interpolated_value = (mean * (gap - offset) + F.col("previous_avg") * offset) / gap
    return (
        bin_steps(readings, grid)
        .withColumn(
            "_back", F.explode(F.sequence(F.lit(0).cast("bigint"), bins_to_fill))
        )
        .select(
            *grid.keys,
            F.timestamp_micros(F.unix_micros("bin_start") - offset * grid.step).alias(
                "bin_start"
            ),
            F.when(offset > 0, interpolated_value).otherwise(mean).alias("value"),
            (offset > 0).alias("interpolated"),
        )
    )


def pivot_measures(
    readings: DataFrame, measures: Sequence[str], grid: BinGrid = HOURLY
) -> DataFrame:
    """Pivot to one row per device and bin, with a column for each measure's rounded mean."""
    columns = [
        F.max(F.when(F.col("measure") == measure, F.col("avg_value"))).alias(measure)
        for measure in measures
    ]
    return (
        compute_bin_means(readings, grid)
        .groupBy("series_id", "bin_start")
        .agg(*columns)
    )


def smoothed_series(readings: DataFrame, half_life: Duration = "6h") -> DataFrame:
    """Return hourly means with an exponentially weighted moving average in ``smoothed``.

    The average follows ``level = w * previous level + (1 - w) * mean``, where ``w`` halves with
    every elapsed ``half_life``. With a gain that doubles every half-life, this recurrence equals a
    running sum of ``mean * (gain - previous gain)`` divided by the gain. The sum is computed in
    blocks short enough for the gain to fit in a double, each seeded with the final level of the
    series' previous block.
    """
    half_life = parse_duration(half_life)
    block_length = half_life * _HALF_LIVES_PER_BLOCK
    block_window = Window.partitionBy(*SERIES_KEY, "_block").orderBy("bin_start")
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    block_end = add_duration("_block", block_length)

    def with_smoothed_level(df: DataFrame) -> DataFrame:
        gain = F.col("_gain")
        weighted_value = F.col("avg_value") * (
            gain - F.lag(gain, 1, 0.0).over(block_window)
        )
        return (
            df.withColumn(
                "_gain",
                F.pow(
                    2.0, micros_between(block_end, "bin_start") / to_micros(half_life)
                ),
            )
            .withColumn("_share", weighted_value)
            .withColumn(
                "_level", F.try_divide(F.sum("_share").over(running_window), gain)
            )
        )

    means = repartition_by_block(
        compute_bin_means(readings), SERIES_KEY, time_bin("bin_start", block_length)
    )
    final_levels = (
        with_smoothed_level(means)
        .groupBy(*SERIES_KEY, "_block")
        .agg(
            F.max("bin_start").alias("bin_start"),
            F.max_by("_level", "bin_start").alias("avg_value"),
        )
    )
    level = F.col("_level")
    return (
        with_smoothed_level(
            union_boundary_rows(
                means, shift_to_adjacent_block(final_levels, SERIES_KEY), SERIES_KEY
            )
        )
        .filter(~F.col("_guest"))
        .select(
            *SERIES_KEY,
            "bin_start",
            "avg_value",
            F.when(F.abs(level) < 1e-6, 0.0).otherwise(level).alias("smoothed"),
        )
    )
