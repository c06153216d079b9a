"""Skew handling: split groups that may be too large for one task into blocks.

A window partitioned by key alone sends a whole group to one task. A *block* is a contiguous range
of the group's sort order, such as a day. Partitioning by key and block limits each window
partition to that range. A block expression must be non-decreasing in the ordering column.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidegust.functions.times import DAY, MINUTE, time_bin
from tidegust.operators.joins import (
    null_safe_join,
    broadcast_if_small,
    split_by_group_size,
)
from tidegust.runtime import materialize, choose_num_partitions

# A group, or one day of a group, with more rows than this is split across several tasks.
ROWS_PER_BLOCK = 50_000

_MAX_QUANTILE_BLOCKS = 10_000


def apply_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    transform: Callable[[DataFrame, Column | None], DataFrame],
) -> DataFrame:
    """Apply ``transform(df, block)``, splitting only the large groups into blocks.

    Block boundaries are quantiles of the numeric ``order`` column, so blocks are balanced
    regardless of its distribution. For small groups, ``block`` is ``None``.
    """
    small_groups, large_groups = split_by_group_size(df, keys, ROWS_PER_BLOCK)
    if large_groups is None:
        return transform(small_groups, None)
    large_groups = materialize(large_groups)
    num_blocks = min(large_groups.count() // ROWS_PER_BLOCK + 1, _MAX_QUANTILE_BLOCKS)
    discretizer = QuantileDiscretizer(
        numBuckets=num_blocks,
        relativeError=0.1 / num_blocks,
        inputCol=order,
        outputCol="_quantile",
    )
    large_result = transform(
        discretizer.fit(large_groups).transform(large_groups),
        F.col("_quantile").cast("int"),
    )
    return transform(small_groups, None).unionByName(large_result.drop("_quantile"))


def with_time_blocks(
    df: DataFrame, keys: Sequence[str], deduplicate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add ``block``, apply ``deduplicate`` within each block, and repartition by key and block.

    ``block`` is the row's time truncated to the day, or to the minute on a group's skewed days.
    The partition count scales with the row count, so per-task memory does not grow with the input.
    """
    block_keys = [*keys, "block"]
    block_size = F.col("count")
    daily = df.withColumn("block", time_bin("time", DAY))
    is_skewed = block_size > ROWS_PER_BLOCK
    block_sizes = materialize(daily.groupBy(*block_keys).count())
    row_count, skewed_count = block_sizes.agg(
        F.sum(block_size), F.count_if(is_skewed)
    ).first()
    num_partitions = choose_num_partitions(df.sparkSession, row_count or 0)
    if not skewed_count:
        # Every block is small, so all downstream per-block operations can reuse this shuffle.
        return deduplicate(daily.repartition(num_partitions, *block_keys))

    skewed_blocks = broadcast_if_small(
        block_sizes.filter(is_skewed).select(*block_keys)
    )
    regular_rows, skewed_rows = (
        null_safe_join(daily, skewed_blocks, block_keys, how)
        for how in ("left_anti", "left_semi")
    )
    # Even one minute can hold any number of duplicates, so deduplicate before repartitioning.
    minute_blocks = deduplicate(
        skewed_rows.withColumn("block", time_bin("time", MINUTE))
    )
    return deduplicate(regular_rows.repartition(num_partitions, *block_keys)).union(
        minute_blocks.repartition(num_partitions, *block_keys)
    )


def repartition_by_block(
    df: DataFrame, keys: Sequence[str], block: Column
) -> DataFrame:
    """Add ``_block`` and repartition by key and block, the only shuffle these rows need."""
    return df.withColumn("_block", block).repartition(*keys, "_block")


def union_boundary_rows(
    partitioned: DataFrame, boundary_rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add a few rows, flagged ``_guest``, to their target blocks without reshuffling the rest."""
    missing_columns = {
        field.name: F.lit(None).cast(field.dataType)
        for field in partitioned.schema
        if field.name not in boundary_rows.columns
    }
    aligned_rows = boundary_rows.repartition(*keys, "_block").withColumns(
        {**missing_columns, "_guest": F.lit(True)}
    )
    return partitioned.withColumn("_guest", F.lit(False)).unionByName(aligned_rows)


def shift_to_adjacent_block(
    block_rows: DataFrame, keys: Sequence[str], step: int = 1
) -> DataFrame:
    """Reassign one row per block to the group's next non-empty block (previous if ``step=-1``)."""
    target_block = F.lead("_block", step).over(
        Window.partitionBy(*keys).orderBy("_block")
    )
    return block_rows.withColumn("_block", target_block).filter(
        F.col("_block").isNotNull()
    )


def with_overlapping_blocks(
    df: DataFrame, position: Column, size: int, behind: int = 0, ahead: int = 0
) -> DataFrame:
    """Assign rows to blocks of ``size`` positions, for windows with a fixed lookback or lookahead.

    A row within another block's lookback or lookahead is replicated into it, with ``is_own`` false.
    Partition the window by key and ``block``, then filter on ``is_own``.
    """

    def get_block_id(pos: Column) -> Column:
        return F.call_function("div", pos - F.pmod(pos, size), F.lit(size))

    if not behind and not ahead:
        return df.withColumns({"block": get_block_id(position), "is_own": F.lit(True)})
    block_ids = F.sequence(
        get_block_id(position - ahead), get_block_id(position + behind)
    )
    return df.withColumn("block", F.explode(block_ids)).withColumn(
        "is_own", F.col("block") == get_block_id(position)
    )
