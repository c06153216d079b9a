"""Null-safe and skew-aware equi-joins, with a size check before every broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegust.runtime import materialize

MAX_BROADCAST_BYTES = 64 << 20

# After isolating this many of the most frequent keys, no other key has over 1/10,000 of the rows.
HEAVY_KEYS = 10_000

_BYTES_PER_CELL = 16


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join that treats null keys as equal."""
    right_key_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_key_aliases), conditions, how).drop(
        *right_key_aliases.values()
    )


def measure_size_bytes(df: DataFrame) -> int:
    """Measure the size in bytes of a DataFrame of scalar columns. Triggers a Spark job."""
    row_bytes = F.lit(_BYTES_PER_CELL * len(df.columns)).cast("bigint")
    for name, data_type in df.dtypes:
        if data_type in ("string", "binary"):
            row_bytes += F.coalesce(F.octet_length(name), F.lit(0))
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def fits_broadcast(size_in_bytes: int) -> bool:
    return size_in_bytes <= MAX_BROADCAST_BYTES


def with_join_hint(df: DataFrame, broadcast: bool) -> DataFrame:
    """Add a broadcast or sort-merge hint so Spark does not broadcast on an underestimated size."""
    return df.hint("broadcast" if broadcast else "merge")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if the materialized DataFrame fits, otherwise a sort-merge join."""
    return with_join_hint(df, fits_broadcast(measure_size_bytes(df)))


def join_summaries(
    df: DataFrame,
    summaries: DataFrame,
    keys: Sequence[str],
    count_column: str,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join ``df`` to one summary row per key, handling key skew.

    Broadcast all summaries if they fit. Otherwise broadcast only those of the hot keys, ranked by
    ``count_column``, so their rows avoid a shuffle and the remaining rows partition evenly.
    """
    summaries = materialize(summaries)
    if fits_broadcast(measure_size_bytes(summaries)):
        return null_safe_join(df, F.broadcast(summaries), keys, how)
    hot_summaries = materialize(
        summaries.orderBy(F.desc(count_column), *keys).limit(HEAVY_KEYS)
    )
    shuffled_summaries = with_join_hint(summaries, broadcast=False)
    if not fits_broadcast(measure_size_bytes(hot_summaries)):
        return null_safe_join(df, shuffled_summaries, keys, how)
    remaining_df = null_safe_join(df, F.broadcast(hot_summaries), keys, "left_anti")
    hot_joined_df = null_safe_join(df, F.broadcast(hot_summaries), keys)
    return hot_joined_df.unionByName(
        null_safe_join(remaining_df, shuffled_summaries, keys, how)
    )


def prefilter_by_keys(large_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter a large table before a shuffle with a broadcast semi join on ``keys_df``.

    This only helps if the keys can be broadcast. Otherwise the table is returned unfiltered, so the
    caller must not depend on the filter. ``keys_df`` is evaluated twice.
    """
    if not fits_broadcast(measure_size_bytes(keys_df)):
        return large_df
    return null_safe_join(large_df, F.broadcast(keys_df), keys_df.columns, "left_semi")


def anti_join_large_table(
    df: DataFrame, large_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of the materialized ``df`` whose key is absent from a much larger table."""
    existing_keys = prefilter_by_keys(large_df.select(*keys), df.select(*keys))
    return null_safe_join(df, existing_keys.distinct(), keys, "left_anti")


def find_skewed_keys(
    df: DataFrame, keys: Sequence[str], max_group_size: int
) -> DataFrame | None:
    """Return keys with over ``max_group_size`` rows, with a join hint, or ``None`` if none exist."""
    group_sizes = df.groupBy(*keys).agg(F.count("*").alias("group_size"))
    skewed_keys = materialize(group_sizes.filter(F.col("group_size") > max_group_size))
    size_in_bytes = measure_size_bytes(skewed_keys)
    if size_in_bytes == 0:
        return None
    return with_join_hint(skewed_keys, fits_broadcast(size_in_bytes))


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], max_group_size: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups of at most ``max_group_size`` rows and larger groups, if any.

    This lets a job process each small group in one task and add shuffles only for the large ones.
    """
    skewed_keys = find_skewed_keys(df, keys, max_group_size)
    if skewed_keys is None:
        return df, None
    return null_safe_join(df, skewed_keys, keys, "left_anti"), null_safe_join(
        df, skewed_keys, keys, "left_semi"
    )
