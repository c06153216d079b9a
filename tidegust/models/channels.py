"""Cross-channel models for each probe: linear calibration and multivariate outlier detection.

Both models are fitted from moments that Spark aggregates in parallel, and are then joined back
to the reports, so a probe's full history is never collected into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegust.models.moments import (
    comoment_column_name,
    regression_coefficient,
    eliminate_variables,
)
from tidegust.operators.joins import join_summaries
from tidegust.runtime import materialize

# The 99.9th percentile of the chi-squared distribution with four degrees of freedom.
OUTLIER_SCORE = 18.47

# A matrix is treated as singular if the other channels leave at most this fraction of a channel's
# variance unexplained.
_SINGULARITY_TOLERANCE = 1e-12


def align_measures(readings: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Pivot to one row per series and timestamp with each measure's minimum; drop incomplete rows."""
    measure_columns = [
        F.min(F.when(F.col("measure") == measure, F.col("value"))).alias(measure)
        for measure in measures
    ]
    return (
        readings.groupBy("series_id", "time")
        .agg(*measure_columns)
        .dropna(subset=list(measures))
    )


def fit_calibration(
    readings: DataFrame, x: str, y: str, min_pairs: int = 20
) -> DataFrame:
    """Fit a least-squares linear regression of measure ``y`` on measure ``x`` for each series."""
    pairs = materialize(align_measures(readings, [x, y]).drop("time"))
    models = (
        pairs.groupBy("series_id")
        .agg(
            F.count("*").alias("pair_count"),
            F.regr_slope(y, x).alias("slope"),
            F.regr_intercept(y, x).alias("intercept"),
            F.var_pop(y).alias("variance"),
            ((F.min(x) < F.max(x)) & (F.min(y) < F.max(y))).alias("varies"),
        )
        .filter((F.col("pair_count") >= min_pairs) & F.col("varies"))
    )
    # Use the residuals directly: an MSE derived from moments suffers cancellation for a close fit.
    mse = F.avg((F.col(y) - F.col("slope") * F.col(x) - F.col("intercept")) ** 2)
    return (
        join_summaries(pairs, models, ["series_id"], "pair_count")
        .groupBy("series_id", "pair_count", "slope", "intercept")
        .agg(
            F.sqrt(mse).alias("rmse"), (1 - mse / F.max("variance")).alias("r_squared")
        )
    )


def detect_multivariate_outliers(
    readings: DataFrame,
    measures: Sequence[str],
    min_reports: int = 50,
    min_score: float = OUTLIER_SCORE,
) -> DataFrame:
    """Return reports whose squared Mahalanobis distance from the series mean exceeds ``min_score``.

    Series with fewer than ``min_reports`` reports or a singular covariance matrix are skipped.
    """
    reports = materialize(align_measures(readings, measures))
    channel_indices = range(len(measures))
    moments = reports.groupBy("series_id").agg(
        F.count("*").alias("report_count"),
        *(F.avg(measures[i]).alias(f"mean_{i}") for i in channel_indices),
        *(
            F.covar_samp(measures[i], measures[j]).alias(comoment_column_name(i, j))
            for i, j in combinations_with_replacement(channel_indices, 2)
        ),
    )
    models = _factorize_covariance(
        moments.filter(F.col("report_count") >= min_reports), len(measures)
    )

    # `surprise_j` is channel j's residual: its deviation from the mean, minus the part predicted
    # by the residuals of earlier channels.
    scored = join_summaries(reports, models, ["series_id"], "report_count")
    for j in channel_indices:
        predicted = sum(
            regression_coefficient(i, j) * F.col(f"surprise_{i}") for i in range(j)
        )
        scored = scored.withColumn(
            f"surprise_{j}", F.col(measures[j]) - F.col(f"mean_{j}") - predicted
        )
    score = sum(
        F.col(f"surprise_{j}") ** 2 / F.col(comoment_column_name(j, j))
        for j in channel_indices
    )
    return scored.select("series_id", "time", *measures, score.alias("score")).filter(
        F.col("score") > min_score
    )


def _factorize_covariance(moments: DataFrame, n_channels: int) -> DataFrame:
    """Factorize each row's covariance matrix and drop rows where it is singular."""
    variance_floors = {
        f"floor_{j}": F.col(comoment_column_name(j, j)) * _SINGULARITY_TOLERANCE
        for j in range(n_channels)
    }
    models = eliminate_variables(
        moments.withColumns(variance_floors), n_channels, pivots=n_channels - 1
    )
    for j, floor_column in enumerate(variance_floors):
        models = models.filter(
            F.nanvl(comoment_column_name(j, j), F.lit(0.0)) > F.col(floor_column)
        )
    return models.drop(*variance_floors)
