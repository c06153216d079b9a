"""Snapshot table commits are atomic."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import collect_tuples
from tidegust.runtime import create_local_dataframe
from tidegust.sources.snapshots import SnapshotTable

SCHEMA = "day int, note string"
DAY_1, DAY_2 = "1970-01-01", "1970-01-02"


@pytest.fixture
def open_table(spark, tmp_path):
    time_col = F.timestamp_seconds((F.col("day") - 1) * 86400)
    return lambda period="day": SnapshotTable(
        spark, f"{tmp_path}/table", SCHEMA, time_col, period
    )


@pytest.fixture
def notes(spark):
    return lambda *rows: create_local_dataframe(spark, rows, SCHEMA)


def test_merge_rewrites_only_affected_partitions(open_table, notes):
    table = open_table()
    table.append(notes((1, "a"), (2, "b")))
    pre_merge_df = table.read()
    day_1_files = table.read({DAY_1}).inputFiles()
    table.merge(notes((2, "c"), (3, "d")), DataFrame.union)

    assert collect_tuples(open_table().read()) == [
        (1, "a"),
        (2, "b"),
        (2, "c"),
        (3, "d"),
    ]
    assert table.read({DAY_1}).inputFiles() == day_1_files
    assert collect_tuples(pre_merge_df) == [(1, "a"), (2, "b")]
    assert [folder.rsplit("/", 1)[1] for folder in table.unused_folders()] == [
        f"part={DAY_2}"
    ]


def test_replace_can_empty_a_partition(open_table, notes):
    table = open_table()
    table.append(notes((1, "a"), (2, "b")))
    table.replace({DAY_2}, notes((3, "outside the replaced partitions")))
    assert collect_tuples(open_table().read()) == [(1, "a")]


def test_compaction_rewrites_only_fragmented_partitions(open_table, notes):
    table = open_table()
    table.append(notes((1, "a"), (2, "b")), {"job": 1})
    table.append(notes((2, "b")))
    day_1_files = table.read({DAY_1}).inputFiles()
    table.compact(max_folders=1)

    assert collect_tuples(table.read()) == [(1, "a"), (2, "b"), (2, "b")]
    assert (
        table.read({DAY_1}).inputFiles() == day_1_files
        and len(table.read({DAY_2}).inputFiles()) == 1
    )
    assert open_table().has_reached({"job": 1})


def test_failed_write_leaves_table_unchanged(open_table, notes):
    table = open_table()
    table.append(notes((1, "a")), {"job": 1})
    failing_df = table.read().withColumn(
        "note", F.raise_error("disk on fire").cast("string")
    )
    with pytest.raises(Exception, match="disk on fire"):
        table.overwrite(failing_df, {"job": 2})

    reopened_table = open_table()
    assert collect_tuples(reopened_table.read()) == [(1, "a")]
    assert reopened_table.has_reached({"job": 1})
    assert not reopened_table.has_reached(
        {"job": 2}
    ) and not reopened_table.has_reached({"other": 0})


def test_concurrent_write_is_rejected(open_table, notes):
    first_writer = open_table()
    second_writer = open_table()
    first_writer.append(notes((1, "first")))
    with pytest.raises(RuntimeError, match="another writer"):
        second_writer.append(notes((1, "second")))
    assert collect_tuples(open_table().read()) == [(1, "first")]


def test_partition_period_is_immutable_after_first_write(open_table, notes):
    open_table().append(notes((1, "a")))
    assert open_table(None).partitions_of(notes((2, "b"))) == {DAY_2}
    with pytest.raises(ValueError, match="partitioned by day, not month"):
        open_table("month")


def test_empty_append_creates_no_snapshot(open_table, notes, tmp_path):
    assert collect_tuples(open_table().append(notes())) == []
    assert not [*tmp_path.rglob("*.json"), *tmp_path.rglob("*.parquet")]
    assert open_table().unused_folders() == [
        str(path) for path in tmp_path.glob("table/data/*")
    ]
