"""Order a saved query's pages by following their pagination tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegust.operators.joins import join_summaries
from tidegust.operators.pages import dedupe_pages
from tidegust.runtime import materialize, materialize_as_table
from tidegust.sources.pages import filter_valid_pages


def order_pages(parsed_pages: DataFrame) -> DataFrame:
    """Number each query's pages along its token chain, and flag whether the chain is complete.

    Returns page_id, query_id, row_count, page_no, rows_before and complete. Unreachable pages have
    a null page_no. Chains may be of any length and contain cycles: they are traversed by pointer
    doubling, which takes O(log n) joins for n pages and never collects a query's pages in one place.
    """
    links = materialize(
        dedupe_pages(
            filter_valid_pages(parsed_pages).select(
                "query_id",
                "request_token",
                "page_id",
                F.nullif(F.col("page.NextToken"), F.lit("")).alias("next_token"),
                F.size("page.Rows").alias("row_count"),
            )
        )
    )
    state = materialize(_init_pointers(links))
    stride = 1
    while not state.filter(F.col("page_no") == stride).isEmpty():
        state = materialize_as_table(_double_pointers(state, stride))
        stride = 2 * stride

    numbered_pages = materialize(links.join(state, "page_id", "left"))
    query_summaries = numbered_pages.groupBy("query_id").agg(
        F.bool_or(F.col("page_no").isNotNull() & F.col("next_token").isNull()).alias(
            "complete"
        ),
        F.count("*").alias("page_count"),
    )
    return join_summaries(
        numbered_pages, query_summaries, ["query_id"], "page_count"
    ).select(
        "page_id",
        "query_id",
        "row_count",
        F.col("page_no").cast("int"),
        "rows_before",
        "complete",
    )


def _init_pointers(links: DataFrame) -> DataFrame:
    """Point every page at its successor, and number the first page of each query."""
    successors = links.select(
        "query_id",
        F.col("request_token").alias("next_token"),
        F.col("page_id").alias("target"),
    )
    pointers = _join_pointer_targets(
        links, successors, ["query_id", "next_token"]
    ).select(
        "page_id", "target", F.col("row_count").cast("bigint").alias("rows_passed")
    )
    first_pages = links.filter(F.col("request_token").isNull()).select(
        "page_id",
        F.lit(1).cast("bigint").alias("page_no"),
        F.lit(0).cast("bigint").alias("rows_before"),
    )
    return _merge_page_state(first_pages, pointers)


def _double_pointers(state: DataFrame, stride: int) -> DataFrame:
    """Number the pages ``stride`` after those already numbered, and double each pointer's stride."""
    pointers = state.filter(F.col("target").isNotNull())
    reached_pages = pointers.filter(F.col("page_no").isNotNull()).select(
        F.col("target").alias("page_id"),
        (F.col("page_no") + stride).alias("page_no"),
        (F.col("rows_before") + F.col("rows_passed")).alias("rows_before"),
    )
    next_pointers = pointers.select(
        F.col("page_id").alias("target"),
        F.col("target").alias("far_target"),
        F.col("rows_passed").alias("far_rows"),
    )
    doubled_pointers = _join_pointer_targets(
        pointers, next_pointers, ["target"]
    ).select(
        "page_id",
        F.col("far_target").alias("target"),
        (F.col("rows_passed") + F.col("far_rows")).alias("rows_passed"),
    )
    numbered_pages = state.filter(F.col("page_no").isNotNull()).select(
        *reached_pages.columns
    )
    return _merge_page_state(numbered_pages.union(reached_pages), doubled_pointers)


def _join_pointer_targets(
    pointers: DataFrame, targets: DataFrame, keys: list[str]
) -> DataFrame:
    """Join each pointer to its single target, handling skew when many share the same target."""
    pointers = pointers.dropna(subset=keys)
    referenced_targets = targets.join(
        pointers.groupBy(*keys).agg(F.count("*").alias("pointers")), keys
    )
    return join_summaries(pointers, referenced_targets, keys, "pointers")


def _merge_page_state(numbered_pages: DataFrame, pointers: DataFrame) -> DataFrame:
    """Merge each page's position and pointer, keeping the lowest position if a cycle revisits it."""
    combined = numbered_pages.unionByName(pointers, allowMissingColumns=True)
    return combined.groupBy("page_id").agg(
        *(F.min(name).alias(name) for name in combined.columns[1:])
    )
