"""Per-series baseline statistics, with spikes and fault codes removed by iterative sigma clipping."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegust.operators.joins import join_summaries, split_by_group_size
from tidegust.runtime import batch_udf, materialize
from tidegust.schemas import SERIES_KEY

_RESULT_FIELDS = {
    "reading_count": "bigint",
    "kept_count": "bigint",
    "round_count": "int",
    "mean_value": "double",
    "stddev_value": "double",
    "min_value": "double",
    "max_value": "double",
}

# Widens the bounds to allow for floating-point error, so a reading exactly on a bound is kept.
_TOLERANCE = 1e-14


def compute_clipped_baselines(
    readings: DataFrame,
    n_sigma: float = 3,
    max_iterations: int = 10,
    values_per_task: int = 100_000,
) -> DataFrame:
    """Sigma-clip each series and return summary statistics for the remaining readings.

    Each iteration drops values more than ``n_sigma`` sample standard deviations from the current
    mean; ``round_count`` is the number of iterations that dropped a value. Readings are first
    aggregated into value counts. Low-cardinality series, by far the most common, are then clipped
    within a single task; the rest use one distributed aggregation per iteration.
    """
    histogram = materialize(
        readings.groupBy(*SERIES_KEY, "value").agg(F.count("*").alias("copies"))
    )
    small_groups, large_groups = split_by_group_size(
        histogram, SERIES_KEY, values_per_task
    )
    baselines = _sigma_clip_local(small_groups, n_sigma, max_iterations)
    if large_groups is None:
        return baselines
    return baselines.unionByName(
        _sigma_clip_distributed(large_groups, n_sigma, max_iterations)
    )


def _sigma_clip_local(
    histogram: DataFrame, n_sigma: float, max_iterations: int
) -> DataFrame:
    @batch_udf(
        ", ".join(f"{name} {data_type}" for name, data_type in _RESULT_FIELDS.items())
    )
    def clip(values: pd.Series, counts: pd.Series) -> pd.DataFrame:
        rows = [
            _sigma_clip(*series, n_sigma, max_iterations)
            for series in zip(values, counts)
        ]
        return pd.DataFrame(rows, columns=list(_RESULT_FIELDS))

    return (
        histogram.groupBy(*SERIES_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("value", "copies"))).alias("bars"))
        .select(*SERIES_KEY, clip("bars.value", "bars.copies").alias("baseline"))
        .select(*SERIES_KEY, "baseline.*")
    )


def _sigma_clip(
    values: np.ndarray, counts: np.ndarray, n_sigma: float, max_iterations: int
) -> tuple:
    reading_count = counts.sum()
    for iteration in range(max_iterations + 1):
        kept_count = counts.sum()
        pivot = values[len(values) // 2]
        mean = pivot + np.average(values - pivot, weights=counts)
        stddev = np.sqrt((counts * (values - mean) ** 2).sum() / max(kept_count - 1, 1))
        threshold = n_sigma * stddev
        is_outlier = np.abs(values - mean) > threshold + _TOLERANCE * (
            abs(mean) + threshold
        )
        if iteration == max_iterations or not is_outlier.any():
            break
        values = values[~is_outlier]
        counts = counts[~is_outlier]
    return (
        reading_count,
        kept_count,
        iteration,
        mean,
        stddev if kept_count > 1 else None,
        values[0],
        values[-1],
    )


def _sigma_clip_distributed(
    histogram: DataFrame, n_sigma: float, max_iterations: int
) -> DataFrame:
    """Sigma-clip by narrowing each series' bounds, since retained values always form an interval."""
    value, frequency = F.col("value"), F.col("copies")
    bounds = histogram.groupBy(*SERIES_KEY).agg(
        F.sum(frequency).alias("reading_count"),
        F.percentile_approx(value, 0.5).alias("pivot"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    )

    # Shift values by an approximate median to avoid catastrophic cancellation in the variance.
    offset = value - F.col("pivot")
    count = F.sum(frequency)
    raw_sum_squares = (
        F.sum(frequency * offset * offset) - F.sum(frequency * offset) ** 2 / count
    )
    sum_squares = F.when(
        F.min(value) < F.max(value), F.greatest(raw_sum_squares, F.lit(0.0))
    ).otherwise(0.0)
    aggregations = [
        count.alias("kept_count"),
        (F.col("pivot") + F.sum(frequency * offset) / count).alias("mean_value"),
        F.sqrt(F.try_divide(sum_squares, count - 1)).alias("stddev_value"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.percentile_approx(value, 0.5).alias("middle"),
    ]
    mean = F.col("mean_value")
    threshold = n_sigma * F.coalesce("stddev_value", F.lit(0.0))
    threshold += _TOLERANCE * (F.abs(mean) + threshold)
    next_bounds = {
        "low": F.greatest("min_value", mean - threshold),
        "high": F.least("max_value", mean + threshold),
        "pivot": F.col("middle"),
    }
    has_converged = (next_bounds["low"] == F.col("min_value")) & (
        next_bounds["high"] == F.col("max_value")
    )

    results = []
    for iteration in range(max_iterations + 1):
        stats = materialize(
            join_summaries(histogram, bounds, SERIES_KEY, "reading_count")
            .where(value.between(F.col("low"), F.col("high")))
            .groupBy(*SERIES_KEY, "reading_count", "pivot")
            .agg(*aggregations, F.lit(iteration).alias("round_count"))
        )
        unconverged = stats.where(~has_converged)
        if iteration == max_iterations or unconverged.isEmpty():
            results.append(stats)
            break
        results.append(stats.where(has_converged))
        bounds = unconverged.withColumns(next_bounds).select(*bounds.columns)
    return reduce(DataFrame.unionByName, results).select(*SERIES_KEY, *_RESULT_FIELDS)
