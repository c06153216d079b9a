"""Compute the hits and durations that cross block boundaries within a series.

Evaluating a block's first bin and the duration of its first hit requires data from earlier blocks.
Both are derived from block summaries: one row per block, with its first and last bin and its first
and last hit. These rows are sufficient however long a series goes without readings or hits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidegust.functions.exact import slope
from tidegust.operators.detectors import is_rising, is_sustained
from tidegust.operators.joins import null_safe_join
from tidegust.operators.rules import by_detector
from tidegust.sources.snapshots import SnapshotTable

_RULE_SERIES_KEY = ("rule_id", "series_id")


class BlockSummaryTable(SnapshotTable):
    """Block summaries versioned by batch and bucketed by series. The latest version is current."""

    DEFAULT_BUCKETS = 4

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        edge = "struct<bin: bigint, value: double, outer_hit: bigint>"
        schema = f"rule_id long, series_id string, block long, first {edge}, last {edge}, batch long"
        super().__init__(spark, path, schema, bucket_by=["series_id"], buckets=buckets)


def extract_block_summaries(changes: DataFrame, batch_id: int) -> DataFrame:
    """Extract the block summaries that a batch changed from its rows with ``sign`` 0."""
    edge = F.struct("bin", "value", "outer_hit")
    return (
        changes.filter(F.col("sign") == 0)
        .groupBy(*_RULE_SERIES_KEY, "block")
        .agg(F.min(edge).alias("first"), F.max(edge).alias("last"))
        .withColumn("batch", F.lit(batch_id).cast("bigint"))
    )


def latest_outlines(versions: DataFrame, *keys: str) -> DataFrame:
    latest = F.max(F.struct("batch", "first", "last")).alias("newest")
    keys = (*_RULE_SERIES_KEY, *keys, "block")
    return versions.groupBy(*keys).agg(latest).select(*keys, "newest.*")


def compute_boundary_changes(
    stored: DataFrame, updates: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return the signed hits that updated block summaries add or retract at block boundaries.

    Boundaries are evaluated before and after the updates, and unchanged hits cancel out. A row
    with a null value only supplies the duration of a hit that its block has already emitted.
    """
    old = null_safe_join(
        stored, updates.select(*_RULE_SERIES_KEY), _RULE_SERIES_KEY, "left_semi"
    )
    versions = old.withColumn("sign", F.explode(F.lit([-1, 1]))).unionByName(
        updates.withColumn("sign", F.lit(1))
    )
    window = Window.partitionBy(*_RULE_SERIES_KEY, "sign").orderBy("block")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    first = F.col("first")
    prev_last = F.lag("last").over(window)
    threshold = F.col("threshold")
    detector_inputs = {
        "avg_value": first["value"],
        "previous_avg": prev_last["value"],
        "rate": slope(
            first["value"] - prev_last["value"], first["bin"] - prev_last["bin"]
        ),
    }
    value = by_detector(F.col("avg_value"), F.col("rate"))
    is_hit = by_detector(is_sustained(threshold), is_rising(threshold))
    last_hit = F.last(
        F.coalesce("last.outer_hit", "opening_hit"), ignorenulls=True
    ).over(preceding)
    hits = F.array(
        _build_hit_struct(F.col("opening_hit"), value, F.col("earlier_hit")),
        _build_hit_struct(
            first["outer_hit"], F.lit(None), F.coalesce("opening_hit", "earlier_hit")
        ),
    )
    return (
        latest_outlines(versions.repartition(*_RULE_SERIES_KEY), "sign")
        .join(rules, "rule_id")
        .withColumns(detector_inputs)
        .withColumn("opening_hit", F.when(is_hit, first["bin"]))
        .withColumn("earlier_hit", last_hit)
        .select(*_RULE_SERIES_KEY, "sign", F.inline(hits))
        .filter(
            F.col("bin").isNotNull() & (F.col("value").isNotNull() | (F.col("gap") > 0))
        )
        .groupBy(*_RULE_SERIES_KEY, "bin", "value", "gap")
        .agg(F.sum("sign").cast("int").alias("sign"))
        .filter(F.col("sign") != 0)
    )


def _build_hit_struct(hit_bin: Column, value: Column, prev_hit_bin: Column) -> Column:
    gap = F.coalesce(by_detector(hit_bin - prev_hit_bin, F.lit(None)), F.lit(0))
    return F.struct(
        hit_bin.alias("bin"), value.cast("double").alias("value"), gap.alias("gap")
    )
