"""Tune thresholds by backtesting them against historical data.

A bin is a hit for every threshold below its *score*: its sustained level or its rate. The
detectors therefore run only once, regardless of how many thresholds are evaluated.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidegust.functions.times import utc_date
from tidegust.operators.detectors import sustained_level
from tidegust.runtime import create_local_dataframe
from tidegust.schemas import SERIES_KEY


def threshold_sweep(
    steps: DataFrame, detectors: Mapping[str, str], thresholds: Sequence[int]
) -> DataFrame:
    """Count hits, series, days and series-days per measure and threshold, including zero counts.

    ``detectors`` maps each measure to ``'sustained'`` or ``'rate'``.
    """
    scores = {"sustained": sustained_level(), "rate": F.col("rate")}
    score = F.coalesce(
        *(
            F.when(F.col("measure") == name, scores[kind])
            for name, kind in detectors.items()
        )
    )
    series_days = (
        steps.filter(score > min(thresholds))
        .withColumn("threshold", F.explode(F.lit(list(thresholds))))
        .filter(score > F.col("threshold"))
        .groupBy(*SERIES_KEY, "threshold", utc_date("bin_start").alias("day"))
        .count()
    )
    counts = series_days.groupBy("measure", "threshold").agg(
        F.sum("count").alias("hit_count"),
        F.count_distinct(F.struct("series_id")).alias("series_count"),
        F.count_distinct("day").alias("day_count"),
        F.count("*").alias("series_day_count"),
    )
    param_grid = create_local_dataframe(
        steps.sparkSession,
        [(measure, threshold) for measure in detectors for threshold in thresholds],
        "measure string, threshold int",
    )
    return param_grid.join(counts, ["measure", "threshold"], "left").fillna(0)


def tune_sustained_thresholds(
    steps: DataFrame, baseline_threshold: float, days_per_alert: int = 10
) -> DataFrame:
    """Find each series' lowest non-negative integer threshold that meets a target alert rate.

    At most one in ``days_per_alert`` observed days may alert. If that allows k days, the threshold
    is the series' (k + 1)-th highest daily level, rounded up. ``alert_days`` counts the days that
    alert at that threshold, and ``usual_alert_days`` those that alert at ``baseline_threshold``.
    """
    daily_levels = steps.groupBy(*SERIES_KEY, utc_date("bin_start")).agg(
        F.max(sustained_level()).alias("level")
    )
    level = F.col("level")
    window = Window.partitionBy(*SERIES_KEY)
    rank = F.row_number().over(window.orderBy(level.desc_nulls_last()))
    ranked = daily_levels.withColumn(
        "must_be_quiet", rank * days_per_alert > F.count("*").over(window)
    )
    max_non_alert_level = F.max(F.when(F.col("must_be_quiet"), level)).over(window)
    return (
        ranked.withColumn(
            "threshold", F.greatest(F.ceil(max_non_alert_level), F.lit(0))
        )
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("observed_days"),
            F.max("threshold").alias("threshold"),
            F.count_if(level > F.col("threshold")).alias("alert_days"),
            F.count_if(level > baseline_threshold).alias("usual_alert_days"),
        )
    )
