"""Sensor health checks: outages, stuck values, outliers, mismatches, clock faults and id aliases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidegust.functions.exact import MILLION, Total, to_millionths
from tidegust.functions.times import (
    SECOND,
    Duration,
    Instant,
    timestamp_literal,
    epoch_hour,
    to_micros,
    micros_between,
    parse_duration,
    parse_instant,
    seconds_between,
    time_bin,
    utc_date,
)
from tidegust.operators.bins import BINS_PER_BLOCK, BinGrid, compute_bin_means
from tidegust.operators.blocks import with_overlapping_blocks, with_time_blocks
from tidegust.operators.joins import null_safe_join
from tidegust.operators.sequences import merge_runs, with_last_known, with_next
from tidegust.schemas import SERIES_KEY

# Z-scores this close to the threshold are checked with integer arithmetic, not floating point.
_TIE_TOLERANCE = 1e-6


def reporting_gaps(
    readings: DataFrame, as_of: Instant = None, longer_than: Duration = "2h"
) -> DataFrame:
    """Find gaps in each series that exceed ``longer_than``; ongoing gaps have a null ``gap_end``.

    Such a gap cannot fit inside a bin of width ``longer_than``, so only each bin's first and last
    timestamps are shuffled.
    """
    cutoff = timestamp_literal(parse_instant(as_of))
    grid = BinGrid(parse_duration(longer_than))
    bin_bounds = (
        readings.filter(F.col("time") <= cutoff)
        .groupBy(*SERIES_KEY, time_bin("time", grid.width).alias("bin_start"))
        .agg(F.min("time").alias("first_time"), F.max("time").alias("gap_start"))
    )
    effective_gap_end = F.coalesce("gap_end", cutoff)
    return (
        with_next(
            bin_bounds, SERIES_KEY, "bin_start", {"gap_end": "first_time"}, grid.block
        )
        .filter(micros_between("gap_start", effective_gap_end) > grid.step)
        .select(
            *SERIES_KEY,
            "gap_start",
            "gap_end",
            seconds_between("gap_start", effective_gap_end).alias("gap_seconds"),
        )
    )


def stuck_sensors(
    readings: DataFrame,
    min_readings: int = 6,
    min_span: Duration = "3h",
    max_gap: Duration = "2h",
) -> DataFrame:
    """Find long runs of a constant non-zero value, using the minimum for duplicate timestamps."""

    def deduplicate_by_time(df: DataFrame) -> DataFrame:
        return df.groupBy(*SERIES_KEY, "block", "time").agg(
            F.min("value").alias("value")
        )

    deduplicated = with_time_blocks(readings, SERIES_KEY, deduplicate_by_time)
    spans = deduplicated.withColumns(
        {
            "start_time": F.col("time"),
            "end_time": F.col("time"),
            "instant_count": F.lit(1),
        }
    )
    max_gap_micros = to_micros(parse_duration(max_gap))
    min_span_micros = to_micros(parse_duration(min_span))
    return merge_runs(
        spans,
        SERIES_KEY,
        block=F.col("block"),
        continues=lambda previous: (previous("value") == F.col("value"))
        & (micros_between(previous("end_time"), "start_time") <= max_gap_micros),
        summaries=[
            F.min("value").alias("value"),
            F.sum("instant_count").alias("instant_count"),
        ],
        keep=(F.col("value") != 0)
        & (F.col("instant_count") >= min_readings)
        & (micros_between("start_time", "end_time") >= min_span_micros),
    )


def detect_rolling_anomalies(
    readings: DataFrame,
    baseline_hours: int = 24,
    min_baseline: int = 12,
    z_threshold: int = 3,
) -> DataFrame:
    """Find hourly means more than ``z_threshold`` standard deviations from a trailing baseline."""
    hourly_means = compute_bin_means(readings).withColumn(
        "hour", epoch_hour("bin_start")
    )
    baseline_window = (
        Window.partitionBy(*SERIES_KEY, "block")
        .orderBy("hour")
        .rangeBetween(-baseline_hours, -1)
    )
    z_score = F.try_divide(
        F.col("avg_value") - F.col("baseline_mean"), "baseline_stddev"
    )
    excess = F.abs(z_score) - z_threshold
    exact_check = F.when(
        F.abs(excess) < _TIE_TOLERANCE, _exceeds_exact_zscore(z_threshold)
    )
    return (
        with_overlapping_blocks(
            hourly_means, F.col("hour"), BINS_PER_BLOCK, behind=baseline_hours
        )
        .withColumns(
            {
                "baseline_count": F.count("avg_value").over(baseline_window),
                "baseline_mean": F.avg("avg_value").over(baseline_window),
                "baseline_stddev": F.stddev_samp("avg_value").over(baseline_window),
                "baseline": F.collect_list("avg_value").over(baseline_window),
            }
        )
        .filter(F.col("is_own") & (F.col("baseline_count") >= min_baseline))
        .filter(F.coalesce(exact_check, excess > 0))
        .withColumn("z_score", z_score)
        .drop("hour", "block", "is_own", "baseline")
    )


def _exceeds_exact_zscore(z_threshold: int) -> Column:
    """Test the z-score on integer hundredths, rearranged to avoid square roots and division."""
    decimal_type = "decimal(38,0)"
    deltas = F.transform(
        "baseline",
        lambda mean: F.rint((mean - F.col("avg_value")) * 100).try_cast(decimal_type),
    )
    zero = F.lit(0).cast(decimal_type)
    total = F.aggregate(deltas, zero, F.try_add)
    sum_squares = F.aggregate(
        deltas, zero, lambda acc, x: F.try_add(acc, F.try_multiply(x, x))
    )
    count = F.col("baseline_count")
    lhs = F.try_multiply(F.try_multiply(total, total), count * (z_threshold**2 + 1) - 1)
    return lhs > F.try_multiply(sum_squares, count * count * z_threshold**2)


def compare_instruments(
    probe_readings: DataFrame, logger_readings: DataFrame, tolerance: Duration = "60m"
) -> DataFrame:
    """Summarise differences between probe readings and the latest logger values by device and day.

    This as-of join unions both instruments into one timeline per device and forward-fills the
    logger value, avoiding a pairwise join. Duplicate logger timestamps use the minimum value.
    """
    combined = (
        probe_readings.select("series_id", "time", F.col("value").alias("probe"))
        .unionByName(
            logger_readings.select("series_id", "time", F.col("value").alias("logger")),
            allowMissingColumns=True,
        )
        .filter(F.col("series_id").isNotNull())
    )

    def deduplicate_with_counts(df: DataFrame) -> DataFrame:
        return df.groupBy("series_id", "block", "time", "probe").agg(
            F.count("probe").alias("copies"), F.min("logger").alias("logger")
        )

    timeline = with_time_blocks(combined, ["series_id"], deduplicate_with_counts)
    fill_columns = {"logged": "logger", "logged_at": "time"}
    is_recent = micros_between("logged_at", "time") <= to_micros(
        parse_duration(tolerance)
    )
    difference = F.when(
        is_recent, to_millionths(F.col("probe") - F.col("logged")) / MILLION
    )
    matched = with_last_known(
        timeline,
        ["series_id"],
        "time",
        F.col("probe").isNull(),
        fill_columns,
        F.col("block"),
    ).withColumn("difference", difference)
    difference_total = Total.of(F.col("difference"), copies=F.col("copies"))
    return (
        matched.groupBy("series_id", utc_date("time").alias("reading_date"))
        .agg(
            F.sum("copies").alias("probe_count"),
            difference_total.count.alias("matched_count"),
            difference_total.mean().alias("mean_difference"),
            F.max(F.abs("difference")).alias("max_abs_difference"),
        )
        .filter(F.col("matched_count") > 0)
    )


def clock_faults(
    df: DataFrame, max_lead: Duration = "1m", max_delay: Duration = "365d"
) -> DataFrame:
    """Summarise clock faults per device by comparing event time with ingestion time.

    A row is ``ahead`` if its event time leads by more than ``max_lead``, or ``reset`` if it lags by
    more than ``max_delay``. ``worst_seconds`` is the maximum absolute difference among those rows.
    """
    delay = micros_between("time", "ingested_at")
    fault = F.when(-delay > to_micros(parse_duration(max_lead)), "ahead").when(
        delay > to_micros(parse_duration(max_delay)), "reset"
    )
    return (
        df.filter(fault.isNotNull())
        .groupBy("table_name", "series_id", fault.alias("fault"))
        .agg(
            F.count("*").alias("row_count"),
            F.min("ingested_at").alias("first_seen"),
            F.max("ingested_at").alias("last_seen"),
            (F.max(F.abs(delay)) / to_micros(SECOND)).alias("worst_seconds"),
        )
    )


def series_aliases(df: DataFrame) -> DataFrame:
    """Find case or space-padding variants of a device id's most frequent form, ``usual_id``."""
    id_variants = (
        df.filter(F.col("series_id").isNotNull())
        .groupBy("table_name", "series_id")
        .agg(F.count("*").alias("row_count"))
        .withColumn("plain", F.lower(F.trim("series_id")))
    )
    canonical_ids = id_variants.groupBy("table_name", "plain").agg(
        F.max_by("series_id", F.struct("row_count", "series_id")).alias("usual_id"),
        F.max("row_count").alias("usual_row_count"),
    )
    return (
        null_safe_join(id_variants, canonical_ids, ["table_name", "plain"])
        .filter(F.col("series_id") != F.col("usual_id"))
        .drop("plain")
    )
