"""Short-term forecasts of water temperature and the onset of sustained wind.

To avoid data leakage, both models train only on data available before a cutoff. They predict each
hour from the cutoff onward using no data later than that hour.
"""

from __future__ import annotations

import logging
import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidegust.functions.exact import Total
from tidegust.functions.times import (
    HOUR,
    Instant,
    timestamp_literal,
    epoch_hour,
    parse_instant,
)
from tidegust.operators.bins import (
    BINS_PER_BLOCK,
    HOURLY_PER_DEVICE,
    bin_steps,
    aggregate_bins,
)
from tidegust.operators.blocks import with_overlapping_blocks
from tidegust.operators.detectors import is_sustained
from tidegust.operators.joins import join_summaries
from tidegust.runtime import materialize

log = logging.getLogger(__name__)

# Prior strength: with this many training hours, a series' own data and the network-wide prior
# have equal weight.
_PRIOR_HOURS = 12


def forecast_daily_cycle(
    readings: DataFrame, train_until: Instant, hours_ahead: int = 6
) -> DataFrame:
    """Forecast one measure's hourly mean for series with daily seasonality.

    The seasonal change is the network's median change for each hour of the day. Each series scales
    it by a fitted gain, which defaults to 1 for a new series. Returns series_id, bin_start,
    current_value, actual_value and forecast_value.
    """
    cutoff = parse_instant(train_until)
    means = aggregate_bins(readings, HOURLY_PER_DEVICE).select(
        "series_id",
        "bin_start",
        epoch_hour("bin_start").alias("hour"),
        Total.stored().mean().alias("current_value"),
    )
    is_training = F.col("bin_start") <= timestamp_literal(
        cutoff - (hours_ahead + 1) * HOUR
    )
    hourly_df = materialize(
        with_overlapping_blocks(means, F.col("hour"), BINS_PER_BLOCK, ahead=hours_ahead)
        .withColumn(
            "actual_value",
            F.max("current_value").over(_hour_range_window(hours_ahead, hours_ahead)),
        )
        .filter("is_own")
        .withColumns(
            {
                "hour_of_day": F.pmod("hour", 24).cast("int"),
                "change": F.when(
                    is_training, F.col("actual_value") - F.col("current_value")
                ),
            }
        )
    )

    medians = dict(
        hourly_df.groupBy("hour_of_day")
        .agg(F.percentile_approx("change", 0.5))
        .collect()
    )
    changes_by_hour = [medians.get(hour) or 0.0 for hour in range(24)]
    seasonal_change = F.get(F.lit(changes_by_hour), F.col("hour_of_day"))
    max_change = max(map(abs, changes_by_hour))
    prior_weight = (
        _PRIOR_HOURS
        * sum(change**2 for change in changes_by_hour)
        / len(changes_by_hour)
    )

    # Clamp the residuals so that a spike cannot dominate the fit.
    residual = _clamp(F.col("change") - seasonal_change, -max_change, max_change)
    weight = (
        F.sum(F.when(residual.isNotNull(), seasonal_change * seasonal_change))
        + prior_weight
    )
    gains = hourly_df.groupBy("series_id").agg(
        (
            1
            + F.coalesce(
                F.try_divide(F.sum(seasonal_change * residual), weight), F.lit(0.0)
            )
        ).alias("gain"),
        F.count("*").alias("hour_count"),
    )
    inference_df = hourly_df.filter(F.col("bin_start") >= timestamp_literal(cutoff))
    return join_summaries(inference_df, gains, ["series_id"], "hour_count").select(
        "series_id",
        "bin_start",
        "current_value",
        "actual_value",
        (F.col("current_value") + F.col("gain") * seasonal_change).alias(
            "forecast_value"
        ),
    )


def predict_sustained(
    readings: DataFrame, threshold: float, train_until: Instant, hours_ahead: int = 3
) -> DataFrame:
    """Predict the probability of sustained wind within the next ``hours_ahead`` hours.

    Only hours averaging at most ``threshold``, which must be positive, are scored. The model is a
    logistic regression on the series' recent level and trend, the time of day and the network-wide
    level in the same hour. Returns series_id, bin_start, avg_value, outcome and probability; the
    outcome is null if there are no observations within the forecast horizon.
    """
    cutoff = parse_instant(train_until)
    calm_hours = materialize(
        _build_wind_features(readings, threshold, hours_ahead).filter(
            F.col("avg_value") <= threshold
        )
    )
    is_training = F.col("bin_start") <= timestamp_literal(
        cutoff - (hours_ahead + 1) * HOUR
    )
    training_df = calm_hours.filter(is_training & F.col("outcome").isNotNull())

    features = F.col("features")
    if training_df.select("outcome").distinct().count() == 2:
        model = LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4).fit(
            training_df.select(
                array_to_vector(features).alias("features"),
                F.col("outcome").cast("double").alias("label"),
            )
        )
        weights = model.coefficients.toArray().tolist()
        log_odds = (
            sum(weight * features[i] for i, weight in enumerate(weights))
            + model.intercept
        )
    else:
        # Training needs both classes. Fall back to a fixed curve that reaches 0.5 at the threshold.
        log.warning(
            "training hours before %s lack an outcome; using a fixed curve", cutoff
        )
        log_odds = 8 * (features[0] - 1)
    inference_df = calm_hours.filter(F.col("bin_start") >= timestamp_literal(cutoff))
    return inference_df.withColumn("probability", 1 / (1 + F.exp(-log_odds))).drop(
        "features"
    )


def _build_wind_features(
    readings: DataFrame, threshold: float, hours_ahead: int
) -> DataFrame:
    """Build hourly ``features`` and ``outcome`` labels. The first feature is the current level."""
    hourly_df = materialize(
        bin_steps(readings, HOURLY_PER_DEVICE).select(
            "series_id",
            "bin_start",
            "avg_value",
            epoch_hour("bin_start").alias("hour"),
            # Normalize by the threshold, and clamp to limit the effect of fault codes and spikes.
            _clamp(F.col("avg_value") / threshold, 0.0, 2.0).alias("level"),
            is_sustained(threshold).eqNullSafe(True).alias("qualifies"),
        )
    )
    network_stats = hourly_df.groupBy("hour").agg(
        F.avg("level").alias("network_level"), F.count("*").alias("series_count")
    )
    hourly_df = join_summaries(hourly_df, network_stats, ["hour"], "series_count")

    level = F.col("level")
    network_level = F.col("network_level")
    angle = F.pmod("hour", 24) * (2 * math.pi / 24)
    features = F.array(
        level,
        level * level,
        level - F.avg(level).over(_hour_range_window(-1, 0)),
        level - F.avg(level).over(_hour_range_window(-5, 0)),
        F.max(level).over(_hour_range_window(-5, 0)),
        F.avg(level).over(_hour_range_window(-23, 0)),
        network_level,
        network_level - F.avg(network_level).over(_hour_range_window(-2, 0)),
        F.sin(angle),
        F.cos(angle),
    )
    return (
        with_overlapping_blocks(
            hourly_df, F.col("hour"), BINS_PER_BLOCK, behind=23, ahead=hours_ahead
        )
        .withColumns(
            {
                "features": features,
                "outcome": F.max("qualifies").over(_hour_range_window(1, hours_ahead)),
            }
        )
        .filter("is_own")
        .select("series_id", "bin_start", "avg_value", "outcome", "features")
    )


def _hour_range_window(start: int, end: int) -> WindowSpec:
    return (
        Window.partitionBy("series_id", "block")
        .orderBy("hour")
        .rangeBetween(start, end)
    )


def _clamp(value: Column, low: float, high: float) -> Column:
    return F.when(value < low, low).when(value > high, high).otherwise(value)
