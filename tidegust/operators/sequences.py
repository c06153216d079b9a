"""Ordered operations on groups of any size: lag/lead, running totals, as-of matches and runs.

Each operator works within blocks and passes only one or two rows per block across block
boundaries. Results do not depend on where those boundaries fall.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidegust.operators.blocks import (
    shift_to_adjacent_block,
    repartition_by_block,
    union_boundary_rows,
)


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    column_map: Mapping[str, str],
    block: Column | None = None,
) -> DataFrame:
    """Add columns from the previous row in each group, regardless of the gap between rows.

    ``column_map`` maps each new column to its source column. ``order_col`` must be unique within
    a group. Omit ``block`` only when the groups are known to be small.
    """
    return _with_neighbour(df, keys, order_col, column_map, block, step=1)


def with_next(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    column_map: Mapping[str, str],
    block: Column | None = None,
) -> DataFrame:
    """Add columns from the next row in each group. See ``with_previous``."""
    return _with_neighbour(df, keys, order_col, column_map, block, step=-1)


def with_last_known(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    known: Column,
    column_map: Mapping[str, str],
    block: Column,
) -> DataFrame:
    """Add columns from the group's latest ``known`` row at or before each row (an as-of match).

    Among a group's known rows, ``order_col`` must be unique and the source columns non-null.
    """
    partitioned = repartition_by_block(df.withColumn("_known", known), keys, block)
    value_cols = [name for name in partitioned.columns if name not in (*keys, "_block")]
    is_known = F.col("_known")
    prior_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    boundary_rows = (
        partitioned.groupBy(*keys, "_block")
        .agg(
            *(
                F.max_by(name, F.when(is_known, F.col(order_col))).alias(name)
                for name in value_cols
            )
        )
        .withColumns(
            {
                name: F.last(name, ignorenulls=True).over(prior_blocks)
                for name in value_cols
            }
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(order_col, is_known.desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    last_known_cols = {
        name: F.last(F.when(is_known, F.col(column)), ignorenulls=True).over(
            running_window
        )
        for name, column in column_map.items()
    }
    return (
        union_boundary_rows(partitioned, boundary_rows, keys)
        .withColumns(last_known_cols)
        .filter(~F.col("_guest"))
        .drop("_block", "_guest", "_known")
    )


def with_total_before(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    output_col: str,
    weight: Column,
    block: Column | None = None,
) -> DataFrame:
    """Add the running sum of ``weight`` over each group's preceding rows (0 for the first row)."""
    weighted = df.withColumn("_weight", weight.cast("bigint"))
    if block is None:
        return weighted.withColumn(
            output_col, _sum_preceding_weights(keys, order_col)
        ).drop("_weight")

    offsets = (
        weighted.groupBy(*keys, block.alias("_block"))
        .agg(F.sum("_weight").alias("_weight"))
        .withColumn("_weight", _sum_preceding_weights(keys, "_block"))
    )
    # An offset row has a null sort key, so it sorts before the other rows in its block.
    return (
        union_boundary_rows(repartition_by_block(weighted, keys, block), offsets, keys)
        .withColumn(output_col, _sum_preceding_weights([*keys, "_block"], order_col))
        .filter(~F.col("_guest"))
        .drop("_block", "_guest", "_weight")
    )


def merge_runs(
    intervals: DataFrame,
    keys: Sequence[str],
    block: Column,
    continues: Callable[[Callable[[str], Column]], Column],
    summaries: Sequence[Column],
    keep: Column,
) -> DataFrame:
    """Merge each group's consecutive intervals into maximal runs and filter them by ``keep``.

    Intervals have a ``start_time`` and an ``end_time`` and must not overlap. ``continues`` takes
    an accessor for the previous interval's columns and returns whether the current interval
    extends it. ``summaries`` are the aggregations for a run. They must keep their input column
    names because they are applied twice: within blocks, then to merge runs at block boundaries.
    """

    def assign_run_ids(df: DataFrame, scope_col: str, predicate: Callable) -> DataFrame:
        window = Window.partitionBy(*keys, scope_col).orderBy("start_time")
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        is_continuation = predicate(lambda column: F.lag(column).over(window))
        return df.withColumn(
            "_opens", F.when(is_continuation, 0).otherwise(1)
        ).withColumns(
            {
                "_run": F.sum("_opens").over(running_window),
                "_closes": F.lead("_opens").over(window),
            }
        )

    time_bounds = [
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
    ]
    is_boundary = (F.col("_run") == 1) | F.col("_closes").isNull()
    is_singleton = F.col("_opens") + F.col("_closes") == 2
    block_runs = (
        assign_run_ids(intervals.withColumn("_block", block), "_block", continues)
        .filter(is_boundary | ~is_singleton | keep)
        .groupBy(*keys, "_block", "_run")
        .agg(*time_bounds, *summaries, F.max(is_boundary).alias("_at_edge"))
    )

    # Interior runs are final and stay partitioned by block. Only a group's boundary runs are
    # brought into a shared window partition.
    candidates = block_runs.filter(F.col("_at_edge") | keep).withColumn(
        "_scope", F.when(~F.col("_at_edge"), F.col("_block"))
    )

    def continues_across_blocks(previous: Callable[[str], Column]) -> Column:
        return (previous("_block") != F.col("_block")) & continues(previous)

    return (
        assign_run_ids(candidates, "_scope", continues_across_blocks)
        .groupBy(*keys, "_scope", "_run")
        .agg(*time_bounds, *summaries)
        .filter(keep)
        .drop("_scope", "_run")
    )


def _sum_preceding_weights(keys: Sequence[str], order_col: str) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum("_weight").over(window), F.lit(0))


def _with_neighbour(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    column_map: Mapping[str, str],
    block: Column | None,
    step: int,
) -> DataFrame:
    def build_lag_columns(*partition_cols: str) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        return {
            name: F.lag(column, step).over(window)
            for name, column in column_map.items()
        }

    if block is None:
        return df.withColumns(build_lag_columns(*keys))

    # Copy each block's boundary row to the nearest non-empty block. Copying every column gives
    # both sides of the union the same projection, so Spark computes their shared input only once.
    partitioned = repartition_by_block(df, keys, block)
    boundary_agg = F.max_by if step > 0 else F.min_by
    boundary_rows = partitioned.groupBy(*keys, "_block").agg(
        *(
            boundary_agg(name, order_col).alias(name)
            for name in df.columns
            if name not in keys
        )
    )
    return (
        union_boundary_rows(
            partitioned, shift_to_adjacent_block(boundary_rows, keys, step), keys
        )
        .withColumns(build_lag_columns(*keys, "_block"))
        .filter(~F.col("_guest"))
        .drop("_block", "_guest")
    )
