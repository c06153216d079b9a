"""Tests for every query against its reference SQL, if any, and on empty and extreme input."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.odd_network import make_edge_case_tables
from tests.support import assert_same_rows, collect_records, sql_records, write_tables
from tidegust.queries import all_queries
from tidegust.queries.sql import list_sql_queries, load_query_sql

DOCS = (Path(__file__).parents[1] / "docs" / "queries.md").read_text("utf-8")

# These queries report on the catalog, the rules or a fixed grid, so they return rows for empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "list_measures": 9,
    "chart_envelope": 9,
    "threshold_sweep": 20,
    "validate_rules": 15,
}


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    config_tables = ("measure_catalog", "detection_rules")
    tables = {
        name: rows if name in config_tables else []
        for name, rows in make_edge_case_tables().items()
    }
    return write_tables(tmp_path_factory.mktemp("empty"), **tables)


@pytest.fixture(scope="module")
def results(request, spark):
    """Map each selected case to a future of (columns, rows). The queries are small, so they run concurrently."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    queries = all_queries()

    def run_query(name, input_dir):
        df = queries[name](spark, input_dir)
        return df.columns, collect_records(df)

    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["folder"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["folder"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list_sql_queries())
@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_query_matches_reference_sql(request, results, folder, name):
    expected = sql_records(request.getfixturevalue(folder), load_query_sql(name))
    _, rows = results[name, folder].result()
    assert expected
    assert_same_rows(rows, expected)


@pytest.mark.parametrize("name", all_queries())
@pytest.mark.parametrize("folder", ["empty_dir"])
def test_empty_input_returns_documented_columns(results, folder, name):
    columns, rows = results[name, folder].result()
    returns_doc = re.search(rf"### {name}\n.*?\nReturns (.*?)\.", DOCS, re.DOTALL)[1]
    assert columns == re.findall(r"`(\w+)`", returns_doc)
    assert len(rows) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize("name", all_queries())
@pytest.mark.parametrize("folder", ["wild_dir"])
def test_query_tolerates_extreme_values_from_one_device(results, folder, name):
    assert results[name, folder].exception() is None
