"""Test helpers for building small tables and comparing results."""

import io
import math
import re
from collections import defaultdict
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timezone
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidegust.queries.sql import with_shared_views
from tidegust.runtime import create_local_dataframe
from tidegust.schemas import INPUT_TABLE_SCHEMAS, READINGS_SCHEMA
from tidegust.sources.files import Folder
from tidegust.sources.snapshots import SnapshotTable


def utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def jan(day, hour=0, minute=0):
    return datetime(2024, 1, day, hour, minute, tzinfo=timezone.utc)


def readings_frame(spark, readings, measure="wind"):
    """Build a readings DataFrame from (series_id, time, value) tuples, with no ingestion delay."""
    rows = [
        (measure, series_id, time, float(value), time)
        for series_id, time, value in readings
    ]
    return create_local_dataframe(spark, rows, READINGS_SCHEMA)


def write_rows(path, table_name, rows):
    """Write tuples as one Parquet file with an input table's schema."""
    schema = to_arrow_schema(StructType.fromDDL(INPUT_TABLE_SCHEMAS[table_name]))
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder, **tables):
    for name, rows in tables.items():
        write_rows(Path(folder) / f"{name}.parquet", name, rows)
    return str(folder)


def collect_records(df):
    """Collect a DataFrame's rows as dicts, with timestamps in UTC."""
    return _arrow_to_records(df.toArrow())


def collect_tuples(df, *columns):
    """Collect the given columns (all by default) as sorted tuples."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        (tuple(row.values()) for row in collect_records(selected_df)), key=_sort_key
    )


def group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def executed_plan(df):
    """Execute a DataFrame and return its final plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def shuffled_columns(plan):
    """Return the input column names of each shuffle exchange in a formatted, executed plan."""
    exchange_ids = re.findall(
        r"[-:] Exchange \((\d+)\)", plan.split("== Initial Plan ==")[0]
    )
    inputs = (
        re.search(rf"\({exchange_id}\) Exchange\nInput.*", plan)[0]
        for exchange_id in exchange_ids
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


@contextmanager
def new_files(folder):
    """Yield a list of new table files, filled on exit with sorted (table, partition, row count)."""
    existing_paths = set(folder.rglob("*.parquet"))
    written_files = []
    yield written_files
    for path in set(folder.rglob("*.parquet")) - existing_paths:
        if match := re.search(r"(\w+)/data/\w+/part=(.*)/", str(path)):
            written_files.append((*match.groups(), pq.read_metadata(path).num_rows))
    written_files.sort()


@contextmanager
def partitions_read():
    """Record the stored partitions read within the context as (table, partition) pairs."""
    original_read = SnapshotTable.read
    accessed_partitions = set()

    def spy_read(table, partitions=None):
        selected_partitions = (
            table.partitions
            if partitions is None
            else table.partitions & set(partitions)
        )
        accessed_partitions.update(
            (Path(table.path).name, partition) for partition in selected_partitions
        )
        return original_read(table, partitions)

    with patch.object(SnapshotTable, "read", spy_read):
        yield accessed_partitions


@contextmanager
def actions(spark):
    """Yield a list filled on exit with the plans of DataFrame actions run within the context."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_recent_execution(offset=0):
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList(
            status_store.executionsCount() - 1 - offset, 1
        ).head()

    spark.range(1).collect()
    baseline_id = get_recent_execution().executionId()
    yield plans
    while (execution := get_recent_execution(len(plans))).executionId() > baseline_id:
        plans.insert(0, execution.physicalPlanDescription())


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


@contextmanager
def stopping_at(commit, after=False):
    """Simulate a crash just before or after a job's n-th table snapshot commit."""
    original_publish = Folder.publish
    commit_counter = count(1)

    def publish_with_crash(folder, name, text):
        should_crash = name.endswith(".json") and next(commit_counter) == commit
        if after or not should_crash:
            original_publish(folder, name, text)
        if should_crash:
            raise SimulatedCrash

    with patch.object(Folder, "publish", publish_with_crash):
        yield


def sql_records(data_dir, sql):
    """Run DuckDB SQL against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in INPUT_TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return _arrow_to_records(connection.sql(sql).to_arrow_table())


def view_records(data_dir, sql):
    """Run DuckDB SQL that may use the shared views, such as ``readings`` and ``hours``."""
    return sql_records(data_dir, with_shared_views(sql))


def assert_same_rows(actual, expected):
    """Assert that two lists of dicts match, ignoring row order and floating-point error."""
    if actual and expected:
        assert list(actual[0]) == list(expected[0])
    actual, expected = (
        sorted(rows, key=lambda row: _sort_key(row.values()))
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"\n   found {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(expected)


def _arrow_to_records(table):
    return [_to_utc(row) for row in table.to_pylist()]


def _to_utc(value):
    if isinstance(value, datetime):
        return value.astimezone(timezone.utc)
    if isinstance(value, dict):
        return {name: _to_utc(item) for name, item in value.items()}
    return [_to_utc(item) for item in value] if isinstance(value, list) else value


def _sort_key(values):
    """Build a sort key with floats last, so rows align even if their floats differ slightly."""
    scalars = [value for value in values if not isinstance(value, (list, dict))]
    exact_keys = [
        (0,) if value is None or isinstance(value, float) else (1, value)
        for value in scalars
    ]
    floats = [value for value in scalars if isinstance(value, float)]
    return exact_keys, [math.inf if math.isnan(value) else value for value in floats]


def _is_close(found, wanted):
    if isinstance(found, dict) and isinstance(wanted, dict):
        return found.keys() == wanted.keys() and all(
            _is_close(found[k], wanted[k]) for k in found
        )
    if isinstance(found, list) and isinstance(wanted, list):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and wanted is not None:
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-8)
    return found == wanted
