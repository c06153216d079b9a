"""Estimate sensor drift caused by biofouling and correct salinity readings for it.

Growth on the cell makes a probe's readings drift downward until a cleaning restores them in one
upward step. Each probe's history is split into *segments* (the ``stretch`` column) at these steps
and at long outages. Its fouling rate is a precision-weighted average of three estimates:

* the response recovered by a cleaning, divided by the time since the previous cleaning;
* the downward trend within segments, controlling for rainfall and the other probes;
* the network-wide rate, which acts as a prior for probes with little history.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegust.functions.times import hour_start
from tidegust.models.moments import comoment_column_name, eliminate_variables
from tidegust.models.steps import level_traces, own_steps, trace_hours
from tidegust.operators.bins import BINS_PER_BLOCK
from tidegust.operators.joins import null_safe_join, join_summaries
from tidegust.operators.sequences import with_next, with_total_before
from tidegust.runtime import materialize, run_concurrently

_PROBE_KEY = ["series_id"]
_SEGMENT_KEY = ["series_id", "stretch"]

# An outage longer than this many hours may contain an undetected cleaning.
_MAX_OUTAGE = 24

# Time constant of the exponential runoff decay, in hours. Truncated after five time constants.
_RUNOFF_HOURS = 20

# Variances used for precision weighting: of a step's relative size, of the hourly deviation
# (inflated, because deviations are autocorrelated over days), and of the hourly rate across probes.
_STEP_VARIANCE = 0.01**2
_DEVIATION_VARIANCE = 48 * 0.02**2
_RATE_VARIANCE = 0.00015**2

# An hour's regression weight is halved when its distance from the clean level is this multiple of
# the median level's distance. That cutoff is clamped to a level ratio between 1.5 and 3.
_STRAY_MULTIPLE = 3.0
_MIN_REACH = 0.5
_MAX_REACH = 2.0

# Trend regression columns: two control variables, then time, then the dependent variable.
_REGRESSION_TERMS = ("runoff", "others", "hour", "departure")
_TIME, _DEPARTURE = 2, 3


def estimate_fouling(
    salinity: DataFrame, rainfall: DataFrame, min_score: float = 4.5
) -> DataFrame:
    """Estimate ``response`` and ``corrected_salinity`` for each probe and observed hour.

    ``rainfall`` is the network's hourly rainfall. Hours with only fault codes count as unobserved.
    ``cleaned`` flags the hour of a cleaning and ``loss_per_day`` is the probe's fouling rate. If a
    segment neither starts nor ends with a cleaning, ``anchored`` is false and only the loss since
    its start is corrected. Corrections are not capped, but hours with an estimated loss of 100% or
    more are not ``correctable``, and have a null response and corrected salinity.
    """
    hourly_df, rainfall = run_concurrently(
        salinity.sparkSession,
        [
            lambda: _assign_segments(level_traces(salinity, min_score)),
            lambda: materialize(rainfall),
        ],
    )
    segments = materialize(
        _summarize_segments(_with_control_variables(hourly_df, rainfall))
    )
    segments = join_summaries(
        segments, _estimate_fouling_rates(segments), _PROBE_KEY, "stretch_count"
    ).select(
        *_SEGMENT_KEY,
        "hour_count",
        "first_hour",
        "end_hour",
        "starts_clean",
        "final_loss",
        "rate",
    )

    elapsed = F.col("hour") - F.col("first_hour")
    remaining = F.col("end_hour") - F.col("hour")
    final_loss = F.col("final_loss")
    rate = F.col("rate")
    starts_clean = F.col("starts_clean")
    loss = (
        F.when(final_loss.isNull(), rate * elapsed)
        .when(starts_clean, final_loss * elapsed / (elapsed + remaining))
        .otherwise(F.greatest(final_loss - rate * remaining, F.lit(0.0)))
    )
    response = F.when(loss < 1, 1 - loss)
    return join_summaries(hourly_df, segments, _SEGMENT_KEY, "hour_count").select(
        "series_id",
        hour_start("hour").alias("bin_start"),
        F.col("value").alias("salinity"),
        F.col("regained").isNotNull().alias("cleaned"),
        F.when(starts_clean, elapsed).alias("hours_since_cleaning"),
        (starts_clean | final_loss.isNotNull()).alias("anchored"),
        (rate * 24).alias("loss_per_day"),
        response.alias("response"),
        (F.col("value") / response).alias("corrected_salinity"),
        response.isNotNull().alias("correctable"),
    )


def _assign_segments(traces: DataFrame) -> DataFrame:
    """Number each probe's segments and add the fraction of response ``regained`` at each cleaning."""
    shift = F.col("shift")
    level_before = F.col("level_before")
    cleanings = (
        own_steps(traces)
        .filter((shift > 0) & (level_before > 0))
        .select("series_id", "hour", (shift / (level_before + shift)).alias("regained"))
    )
    hourly_levels = trace_hours(traces).select(
        "series_id", "hour", "value", "level", "gap"
    )
    hourly_df = materialize(
        null_safe_join(hourly_levels, cleanings, ["series_id", "hour"], "left")
    )
    is_segment_start = (
        F.col("regained").isNotNull()
        | F.col("gap").isNull()
        | (F.col("gap") > _MAX_OUTAGE)
    )
    block = F.floor(F.col("hour") / BINS_PER_BLOCK)
    numbered = with_total_before(
        hourly_df, _PROBE_KEY, "hour", "stretch", is_segment_start, block
    )
    return materialize(
        numbered.withColumn("stretch", F.col("stretch") + is_segment_start.cast("int"))
    )


def _with_trend_weights(hourly_df: DataFrame) -> DataFrame:
    """Add the relative deviation from the clean level (``departure``) and a regression ``weight``.

    The weight decays with the fourth power of the distance, which suppresses outliers such as hours
    spent out of the water, in a river plume or reporting implausible values.
    """

    def distance_from_clean(level: Column) -> Column:
        ratio = F.try_divide(level, clean_level)
        return F.when(ratio > 0, F.greatest(ratio, F.try_divide(F.lit(1), ratio)) - 1)

    # A probe reads highest when clean, so use the 90th percentile as its clean level.
    percentiles = F.percentile_approx("level", [0.5, 0.9], 1000).alias("usual")
    probe_stats = hourly_df.groupBy(*_PROBE_KEY).agg(
        percentiles, F.count("*").alias("rows")
    )
    median = F.col("usual")[0]
    clean_level = F.col("usual")[1]
    cutoff = F.greatest(
        _STRAY_MULTIPLE * distance_from_clean(median), F.lit(_MIN_REACH)
    )
    weight = 1 / (
        1
        + (distance_from_clean(F.col("level")) / F.least(cutoff, F.lit(_MAX_REACH)))
        ** 4
    )
    deviation = F.when(F.col("weight") > 0, F.try_divide("level", clean_level) - 1)
    return (
        join_summaries(hourly_df, probe_stats, _PROBE_KEY, "rows")
        .withColumn("weight", F.coalesce(F.nanvl(weight, F.lit(0.0)), F.lit(0.0)))
        .withColumn("departure", deviation.otherwise(0.0))
    )


def _with_control_variables(hourly_df: DataFrame, rainfall: DataFrame) -> DataFrame:
    """Add trend weights, ``runoff`` and the other probes' weighted mean deviation (``others``)."""
    hourly_df = _with_trend_weights(hourly_df)
    weight = F.col("weight")
    deviation = F.col("departure")
    delay = F.col("delay")
    lagged_rainfall = rainfall.withColumn(
        "delay", F.explode(F.sequence(F.lit(0), F.lit(5 * _RUNOFF_HOURS)))
    )
    lagged_rainfall = lagged_rainfall.filter(F.col("rain") > 0).select(
        (F.col("hour") + delay).alias("hour"),
        (F.col("rain") * F.exp(-delay / _RUNOFF_HOURS)).alias("wash"),
    )
    network_stats = (
        hourly_df.select("hour", weight, deviation)
        .unionByName(lagged_rainfall, allowMissingColumns=True)
        .groupBy("hour")
        .agg(
            F.sum(weight * deviation).alias("departures"),
            F.sum(weight).alias("weights"),
            F.count(deviation).alias("probes"),
            F.coalesce(F.sum("wash"), F.lit(0.0)).alias("runoff"),
        )
    )
    # Shrink the mean toward zero when the other probes' total weight is below 1.
    peer_weight = F.greatest(F.col("weights") - weight, F.lit(1.0))
    peer_deviation = (F.col("departures") - weight * deviation) / peer_weight
    return join_summaries(hourly_df, network_stats, ["hour"], "probes").withColumn(
        "others", peer_deviation
    )


def _summarize_segments(hourly_df: DataFrame) -> DataFrame:
    """Compute each segment's time range, co-moments and loss recovered by the cleaning that ends it."""
    weight = F.col("weight")
    terms = [F.col(term) for term in _REGRESSION_TERMS]

    def weighted_comoment(x: Column, y: Column) -> Column:
        mean_y = F.try_divide(F.sum(weight * y), F.sum(weight))
        return F.sum(weight * x * y) - F.sum(weight * x) * mean_y

    segments = hourly_df.groupBy(*_SEGMENT_KEY).agg(
        F.count("*").alias("hour_count"),
        F.min("hour").alias("first_hour"),
        (F.max("hour") + 1).alias("end_hour"),
        F.max("regained").alias("regained"),
        *(
            weighted_comoment(terms[i], terms[j]).alias(comoment_column_name(i, j))
            for i, j in combinations_with_replacement(range(len(terms)), 2)
        ),
    )
    block = F.floor(F.col("stretch") / BINS_PER_BLOCK)
    return with_next(
        segments, _PROBE_KEY, "stretch", {"final_loss": "regained"}, block
    ).withColumn("starts_clean", F.col("regained").isNotNull())


def _estimate_fouling_rates(segments: DataFrame) -> DataFrame:
    """Estimate each probe's loss of response per hour."""
    is_full_cycle = F.col("starts_clean") & F.col("final_loss").isNotNull()
    cycle_hours = F.when(is_full_cycle, F.col("end_hour") - F.col("first_hour"))
    moment_columns = [
        comoment_column_name(i, j)
        for i, j in combinations_with_replacement(range(len(_REGRESSION_TERMS)), 2)
    ]
    probe_stats = (
        segments.groupBy(*_PROBE_KEY)
        .agg(
            F.count("*").alias("stretch_count"),
            F.sum(cycle_hours * cycle_hours / _STEP_VARIANCE).alias("cycle_weight"),
            F.sum(cycle_hours * F.col("final_loss") / _STEP_VARIANCE).alias(
                "cycle_evidence"
            ),
            *(F.sum(name).alias(name) for name in moment_columns),
        )
        .fillna(0.0)
    )
    precision = (
        F.col("cycle_weight")
        + F.col(comoment_column_name(_TIME, _TIME)) / _DEVIATION_VARIANCE
    )
    weighted_sum = (
        F.col("cycle_evidence")
        - F.col(comoment_column_name(_TIME, _DEPARTURE)) / _DEVIATION_VARIANCE
    )
    probe_stats = eliminate_variables(probe_stats, len(_REGRESSION_TERMS), pivots=_TIME)
    pooled_rate = F.sum(weighted_sum) / (F.sum(precision) + 1 / _RATE_VARIANCE)
    network_rate = probe_stats.agg(pooled_rate).first()[0] or 0.0
    rate = (weighted_sum + network_rate / _RATE_VARIANCE) / (
        precision + 1 / _RATE_VARIANCE
    )
    return probe_stats.select(
        *_PROBE_KEY, "stretch_count", F.greatest(rate, F.lit(0.0)).alias("rate")
    )
