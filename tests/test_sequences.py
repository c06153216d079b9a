"""Block-partitioned windows and size-aware joins match single-task reference results."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    executed_plan,
    group_rows,
    collect_records,
    sql_records,
    collect_tuples,
)
from tidegust.operators import bins, blocks, joins, sequences
from tidegust.operators.page_chains import order_pages
from tidegust.queries import all_queries
from tidegust.queries.sql import load_query_sql
from tidegust.runtime import create_local_dataframe
from tidegust.sources.pages import parse_pages

BLOCK_SIZES = [1, 7, 1000]


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame with a hot key, a sparse null key and a single-row key."""
    rng = random.Random(3)
    positions = {
        "hot": rng.sample(range(-100, 200), 250),
        None: [-90, 3, 4, 150],
        "lone": [5],
    }
    data = [
        (key, position, rng.choice([1, 1, 1, 2]))
        for key in positions
        for position in positions[key]
    ]
    return create_local_dataframe(spark, data, "key string, place bigint, value bigint")


def collect_sorted_groups(df):
    return [
        sorted(group, key=lambda row: row["place"])
        for group in group_rows(collect_records(df), "key").values()
    ]


@pytest.mark.parametrize("size", BLOCK_SIZES)
def test_lag_lead_running_total_and_forward_fill_cross_block_boundaries(rows, size):
    block = F.floor(F.col("place") / size)
    result_df = sequences.with_previous(
        rows, ["key"], "place", {"before": "place"}, block
    )
    result_df = sequences.with_next(
        result_df, ["key"], "place", {"after": "value"}, block
    )
    result_df = sequences.with_total_before(
        result_df, ["key"], "place", "total", F.col("value"), block
    )
    is_two = F.col("value") == 2
    result_df = sequences.with_last_known(
        result_df, ["key"], "place", is_two, {"two": "place"}, block
    )
    expected = [
        {
            **row,
            "before": group[i - 1]["place"] if i else None,
            "after": group[i + 1]["value"] if i + 1 < len(group) else None,
            "total": sum(prior_row["value"] for prior_row in group[:i]),
            "two": max(
                (r["place"] for r in group[: i + 1] if r["value"] == 2), default=None
            ),
        }
        for group in collect_sorted_groups(rows)
        for i, row in enumerate(group)
    ]
    assert_same_rows(collect_records(result_df), expected)


@pytest.mark.parametrize("size", BLOCK_SIZES)
def test_runs_merge_across_block_boundaries(rows, size):
    result_df = sequences.merge_runs(
        rows.withColumns(
            {"start_time": F.col("place"), "end_time": F.col("place"), "n": F.lit(1)}
        ),
        ["key"],
        block=F.floor(F.col("place") / size),
        continues=lambda previous: previous("value") == F.col("value"),
        summaries=[F.min("value").alias("value"), F.sum("n").alias("n")],
        keep=F.col("n") >= 3,
    )
    runs = [
        list(run)
        for group in collect_sorted_groups(rows)
        for _, run in groupby(group, lambda row: row["value"])
    ]
    expected = {
        (run[0]["key"], run[0]["place"], run[-1]["place"], run[0]["value"], len(run))
        for run in runs
        if len(run) >= 3
    }
    assert set(collect_tuples(result_df)) == expected and result_df.count() == len(
        expected
    )


@pytest.mark.parametrize("limit", [0, 50, 10_000])
def test_join_summaries_is_consistent_with_full_partial_or_no_broadcast(
    rows, monkeypatch, limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    monkeypatch.setattr(joins, "HEAVY_KEYS", 1)
    joined_df = joins.join_summaries(
        rows, rows.groupBy("key").count(), ["key"], "count"
    )
    expected = [
        {**row, "count": len(group)}
        for group in collect_sorted_groups(rows)
        for row in group
    ]
    assert_same_rows(collect_records(joined_df), expected)
    assert ("Union" in executed_plan(joined_df)) == (limit == 50)


def test_split_by_group_size_isolates_only_large_groups(rows):
    small_df, large_df = joins.split_by_group_size(rows, ["key"], 3)
    assert (small_df.count(), large_df.count()) == (1, 254)
    assert joins.split_by_group_size(rows, ["key"], 250)[1] is None


@pytest.mark.parametrize(
    "name",
    [
        "sustained_threshold_events",
        "sustained_episodes",
        "reporting_gaps",
        "stuck_sensors",
        "logger_probe_agreement",
        "write_events",
        "event_revisions",
        "event_evidence",
        "backfill_page_readings",
    ],
)
def test_query_matches_sql_when_all_groups_are_treated_as_large(
    spark, odd_dir, monkeypatch, name
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(bins, "BINS_PER_BLOCK", 3)
    monkeypatch.setattr(blocks, "ROWS_PER_BLOCK", 3)
    actual = collect_records(all_queries()[name](spark, odd_dir))
    assert_same_rows(actual, sql_records(odd_dir, load_query_sql(name)))


@pytest.mark.parametrize("name", ["event_evidence", "stuck_sensors"])
def test_data_over_size_limit_is_not_broadcast(spark, odd_dir, monkeypatch, name):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(blocks, "ROWS_PER_BLOCK", 3)
    assert "Broadcast" not in executed_plan(all_queries()[name](spark, odd_dir))


def test_order_pages_handles_long_pagination_chain(spark):
    page_count = 100_000
    next_token = F.when(F.col("id") < page_count, F.col("id").cast("string")).otherwise(
        ""
    )
    body = F.format_string(
        '{"ColumnInfo":[],"Rows":[{},{}],"NextToken":"%s"}', next_token
    )
    pages_df = spark.range(1, page_count + 1).select(
        (F.col("id") * 7919 % 1_000_003).alias("page_id"),
        F.lit(1).alias("query_id"),
        F.nullif(F.col("id") - 1, F.lit(0)).cast("string").alias("request_token"),
        body.alias("body"),
    )
    correctly_ordered_df = order_pages(parse_pages(pages_df)).filter(
        "complete AND page_id = page_no * 7919 % 1000003 AND rows_before = 2 * (page_no - 1)"
    )
    assert correctly_ordered_df.count() == page_count


def test_order_pages_handles_many_orphan_pages_with_same_next_token(spark, monkeypatch):
    """The size limit allows broadcasting only the target page for the hottest join key."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100)
    monkeypatch.setattr(joins, "HEAVY_KEYS", 1)
    page_id = F.col("id")
    next_token = F.when(page_id < 2, page_id + 1).when(page_id > 2, 1).cast("string")
    body_template = '{"ColumnInfo":[],"Rows":[{}],"NextToken":"%s"}'
    pages_df = spark.range(5000).select(
        page_id.alias("page_id"),
        F.lit(1).alias("query_id"),
        F.nullif(page_id, F.lit(0)).cast("string").alias("request_token"),
        F.format_string(body_template, F.coalesce(next_token, F.lit(""))).alias("body"),
    )
    actual = collect_tuples(
        order_pages(parse_pages(pages_df)), "page_id", "page_no", "complete"
    )
    assert actual == [(i, i + 1 if i < 3 else None, True) for i in range(5000)]


def test_event_evidence_matches_sql_when_only_hashes_fit_broadcast_limit(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 8000)
    result_df = all_queries()["event_evidence"](spark, odd_dir)
    assert "LeftSemi" in executed_plan(result_df)
    assert_same_rows(
        collect_records(result_df),
        sql_records(odd_dir, load_query_sql("event_evidence")),
    )
