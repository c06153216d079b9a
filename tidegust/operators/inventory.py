"""Sensor table profiling: measure usage, deduplication, bands, retention and approximate stats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegust.catalog import Catalog
from tidegust.functions.times import (
    DAY,
    SECOND,
    Duration,
    Instant,
    timestamp_literal,
    epoch_hour,
    to_micros,
    micros_between,
    parse_duration,
    parse_instant,
    utc_date,
    utc_period,
)
from tidegust.schemas import SERIES_KEY

# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# 2**14 buckets give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def list_measures(readings: DataFrame, catalog: Catalog) -> DataFrame:
    """List the catalog's measures in order, with their storage location and usage statistics."""
    series_stats = readings.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("readings"),
        F.min("time").alias("first"),
        F.max("time").alias("last"),
    )
    measure_stats = series_stats.groupBy("measure").agg(
        F.sum("readings").alias("reading_count"),
        F.count("*").alias("series_count"),
        F.min("first").alias("first_time"),
        F.max("last").alias("last_time"),
    )
    return (
        catalog.to_frame(readings.sparkSession)
        .select("measure", "ordinal", "table_name", "series_column", "measure_name")
        .join(measure_stats, "measure", "left")
        .fillna(0, ["reading_count", "series_count"])
        .orderBy("ordinal", "measure")
    )


def dedupe_readings(readings: DataFrame) -> DataFrame:
    """Keep the last ingested reading per series and timestamp, breaking ties by highest value."""
    value_counts = readings.groupBy(*SERIES_KEY, "time", "value").agg(
        F.count("*").alias("copies"), F.max("ingested_at").alias("ingested_at")
    )
    latest = F.max(F.struct("ingested_at", "value"))
    # This is a sort-based aggregate, which is fastest with the highest-cardinality key first.
    deduped = value_counts.groupBy("time", *SERIES_KEY).agg(
        latest.alias("latest"),
        F.sum("copies").alias("copies"),
        F.count("*").alias("distinct_values"),
    )
    return deduped.select(
        *SERIES_KEY,
        "time",
        "latest.value",
        "latest.ingested_at",
        "copies",
        "distinct_values",
    )


def classify_bands(readings: DataFrame, catalog: Catalog) -> DataFrame:
    """Label readings ``low``, ``normal`` or ``high``, and flag values outside the chart domain."""
    value = F.col("value")
    band = (
        F.when(value < F.col("low_threshold"), "low")
        .when(value > F.col("high_threshold"), "high")
        .otherwise("normal")
    )
    is_out_of_domain = (value < F.col("domain_low")) | (value > F.col("domain_high"))
    limit_columns = ("low_threshold", "high_threshold", "domain_low", "domain_high")
    return (
        catalog.attach(readings, "units", *limit_columns)
        .withColumns({"band": band, "out_of_domain": is_out_of_domain})
        .drop(*limit_columns)
    )


def with_retention_tier(
    df: DataFrame,
    as_of: Instant = None,
    hot_retention: Duration = "24h",
    cold_retention: Duration = "7d",
) -> DataFrame:
    """Add a ``tier`` of ``hot``, ``cold`` or ``expired`` based on each row's age at ``as_of``."""
    as_of = parse_instant(as_of)
    time = F.col("time")
    return df.withColumn(
        "tier",
        F.when(time >= timestamp_literal(as_of - parse_duration(hot_retention)), "hot")
        .when(time >= timestamp_literal(as_of - parse_duration(cold_retention)), "cold")
        .otherwise("expired"),
    )


def summarize_retention_tiers(tiered_df: DataFrame) -> DataFrame:
    """Return the row count and time range per device and retention tier."""
    return tiered_df.groupBy("table_name", "series_id", "tier").agg(
        F.count("*").alias("row_count"),
        F.min("time").alias("oldest_time"),
        F.max("time").alias("newest_time"),
    )


def estimate_value_quantiles(
    readings: DataFrame, percentiles: Sequence[int] = (1, 5, 50, 95, 99)
) -> DataFrame:
    """Estimate monthly quantiles for each measure, using sketches that merge across tasks."""
    probabilities = [pct / 100 for pct in percentiles]
    monthly_stats = readings.groupBy(
        "measure", utc_period("time", "month").alias("month_start")
    ).agg(
        F.count("*").alias("reading_count"),
        F.percentile_approx("value", probabilities, QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    quantiles = F.map_from_arrays(F.lit(list(percentiles)), "quantiles")
    return monthly_stats.select(
        "*", F.explode(quantiles).alias("pct", "quantile_value")
    ).select("measure", "month_start", "pct", "reading_count", "quantile_value")


def summarize_arrival_lag(df: DataFrame) -> DataFrame:
    """Summarize ingestion lag in seconds per table and ingestion month."""
    lag_seconds = micros_between("time", "ingested_at") / to_micros(SECOND)
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        lag_seconds, [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    return df.groupBy(
        "table_name", utc_period("ingested_at", "month").alias("month_start")
    ).agg(
        F.count("*").alias("row_count"),
        *(
            F.count_if(lag_seconds > days * DAY / SECOND).alias(f"over_{days}_days")
            for days in (7, 30)
        ),
        F.max(lag_seconds).alias("max_lag"),
        *(
            quantiles[index].alias(f"lag_p{pct}")
            for index, pct in enumerate(percentiles)
        ),
    )


def estimate_coverage(readings: DataFrame) -> DataFrame:
    """Estimate distinct series and series-hours per measure by day, month and overall (``'all'``).

    HyperLogLog sketches are built once per day and unioned for the longer periods.
    """

    def build_hll_sketch(*extra_keys: Column | str) -> Column:
        key_hash = F.xxhash64(F.col("series_id").isNull(), "series_id", *extra_keys)
        return F.hll_sketch_agg(key_hash, _SKETCH_BITS)

    daily_sketches = readings.groupBy("measure", utc_date("time").alias("day")).agg(
        F.count("*").alias("readings"),
        build_hll_sketch().alias("series"),
        build_hll_sketch(epoch_hour("time")).alias("series_hours"),
    )
    periods = F.array(
        F.col("day").cast("string"), F.date_format("day", "yyyy-MM"), F.lit("all")
    )
    return (
        daily_sketches.withColumn("period", F.explode(periods))
        .groupBy("measure", "period")
        .agg(
            F.sum("readings").alias("reading_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"{name}_estimate")
                for name in ("series", "series_hours")
            ),
        )
    )
