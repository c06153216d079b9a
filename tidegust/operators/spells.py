"""Variants of the core detectors: contiguous episodes, sustained lows and rapid drops."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegust.functions.exact import Total
from tidegust.functions.times import day_millis, seconds_between
from tidegust.operators.bins import HOURLY, BinGrid, compute_bin_means
from tidegust.operators.detectors import is_sustained
from tidegust.operators.sequences import merge_runs
from tidegust.schemas import SERIES_KEY


def adjacent_sustained_days(steps: DataFrame, threshold: float) -> DataFrame:
    """Aggregate sustained hits per series and day, counting only adjacent bins.

    A bin counts only if it and the immediately preceding bin both exceed the threshold, so data
    gaps and periods below the threshold do not add to ``duration_seconds``.
    """
    return (
        steps.filter(is_sustained(threshold) & (F.col("gap_bins") == 1))
        .groupBy(*SERIES_KEY, day_millis("bin_start").alias("x"))
        .agg(
            Total.of(F.col("avg_value")).mean().alias("y"),
            F.max("avg_value").alias("peak"),
            F.sum(seconds_between("previous_bin", "bin_start")).alias(
                "duration_seconds"
            ),
        )
    )


def sustained_low_days(steps: DataFrame, threshold: float | Column) -> DataFrame:
    """Aggregate, per series and day, bins whose mean and previous mean are below the threshold."""
    return (
        steps.filter(
            (F.col("avg_value") < threshold) & (F.col("previous_avg") < threshold)
        )
        .groupBy(*SERIES_KEY, day_millis("bin_start").alias("x"))
        .agg(
            Total.of(F.col("avg_value")).mean().alias("y"),
            F.min("avg_value").alias("lowest"),
            F.count("*").alias("hour_count"),
        )
    )


def rapid_drop_days(steps: DataFrame, threshold: float) -> DataFrame:
    """Aggregate, per series and day, bins whose rate of change is below a negative threshold."""
    return (
        steps.filter(F.col("rate") < threshold)
        .groupBy(*SERIES_KEY, day_millis("bin_start").alias("x"))
        .agg(
            F.count("*").alias("hour_count"),
            F.sum("rate").alias("rate_sum"),
            F.min("rate").alias("steepest_rate"),
        )
    )


def sustained_episodes(
    readings: DataFrame, threshold: float, grid: BinGrid = HOURLY, min_bins: int = 2
) -> DataFrame:
    """Return each maximal run of adjacent bins with means above the threshold, with its peak."""
    mean = F.col("avg_value")
    intervals = (
        compute_bin_means(readings, grid)
        .filter(mean > threshold)
        .select(
            *grid.keys,
            F.col("bin_start").alias("start_time"),
            F.timestamp_micros(F.unix_micros("bin_start") + grid.step).alias(
                "end_time"
            ),
            *Total.single(mean).columns(),
            mean.alias("peak_value"),
            "bin_start",
        )
    )
    earliest_peak = F.min_by("bin_start", F.struct(-F.col("peak_value"), "bin_start"))
    runs = merge_runs(
        intervals,
        grid.keys,
        block=F.lit(0) if grid.block is None else grid.block,
        continues=lambda previous: previous("end_time") == F.col("start_time"),
        summaries=[
            *Total.merged().columns(),
            F.max("peak_value").alias("peak_value"),
            earliest_peak.alias("bin_start"),
        ],
        keep=Total.stored().count >= min_bins,
    )
    return runs.select(
        *grid.keys,
        "start_time",
        "end_time",
        Total.stored().count.alias("hour_count"),
        Total.stored().mean().alias("avg_value"),
        "peak_value",
        F.col("bin_start").alias("peak_time"),
    )
