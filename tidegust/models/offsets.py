"""Estimate each station's bias relative to the network, controlling for its reporting hours."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegust.functions.times import TimeRange, timestamp_literal, epoch_hour
from tidegust.operators.bins import BINS_PER_BLOCK, BinGrid, compute_bin_means
from tidegust.runtime import materialize


def fit_station_offsets(
    readings: DataFrame, time_range: TimeRange, num_iterations: int = 10
) -> DataFrame:
    """Fit ``hourly mean = hourly network level + series offset`` for one measure's readings.

    Each iteration re-estimates the levels and then the offsets, using only hours observed by at
    least two series. The final offsets are centred on zero. Each series is collected into one row
    to avoid joins: an iteration passes the levels to the executors as a literal, one value per
    hour of the bounded range, and aggregates the same number of partial sums.
    """
    grid = BinGrid.over(time_range, keys=["series_id"])
    grid.require_at_most(BINS_PER_BLOCK)
    hour_index = (
        (epoch_hour("bin_start") - epoch_hour(timestamp_literal(time_range.start)))
        .cast("int")
        .alias("slot")
    )
    series = materialize(
        compute_bin_means(readings.filter(time_range.contains(F.col("time"))), grid)
        .groupBy("series_id")
        .agg(F.collect_list(F.struct(hour_index, "avg_value")).alias("hours"))
    )

    fitted = series.withColumn("offset", F.lit(0.0))
    for _ in range(num_iterations):
        hourly_levels = (
            fitted.select("offset", F.inline("hours"))
            .groupBy("slot")
            .agg(F.when(F.count("*") > 1, F.avg(F.col("avg_value") - F.col("offset"))))
        )
        level_by_hour = dict(hourly_levels.collect())
        residuals = _residuals(
            [level_by_hour.get(hour) for hour in range(grid.max_bins)]
        )
        residual_sum = F.aggregate(
            "residuals", F.lit(0.0), lambda acc, residual: acc + residual
        )
        fitted = series.withColumn("residuals", residuals).withColumn(
            "offset", F.try_divide(residual_sum, F.size("residuals"))
        )

    mean_offset = fitted.agg(F.avg("offset")).first()[0]
    return fitted.filter(F.col("offset").isNotNull()).select(
        "series_id",
        F.size("residuals").cast("bigint").alias("hour_count"),
        (F.col("offset") - mean_offset).alias("offset"),
    )


def _residuals(levels: list[float | None]) -> Column:
    """Return a series' hourly means minus the network levels, skipping hours with no level."""
    levels_array = F.from_json(F.lit(json.dumps(levels)), "array<double>")
    return F.array_compact(
        F.transform(
            "hours", lambda hour: hour["avg_value"] - F.get(levels_array, hour["slot"])
        )
    )
