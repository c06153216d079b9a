"""Tests that writes scan and rewrite only affected partitions and count rows without extra jobs."""

from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import actions, jan, new_files, partitions_read, collect_tuples, utc
from tidegust.catalog import STANDARD_CATALOG
from tidegust.functions.times import TimeRange, period_start, utc_period
from tidegust.operators.rules import STANDARD_RULES
from tidegust.plans import schedule, writer
from tidegust.plans.event_table import EventTable
from tidegust.queries import events as queries
from tidegust.runtime import create_local_dataframe
from tidegust.schemas import EVENTS_SCHEMA, STATION_ROWS_SCHEMA
from tidegust.sources.tables import TableFolder

WIND_RULES = STANDARD_RULES[:1]


def event_frame(spark, event_keys, version=1):
    labels = ("threshold", "high", "wind")
    return create_local_dataframe(
        spark,
        [(*labels, *key, "wind", 30.0, "1", "0", version) for key in event_keys],
        EVENTS_SCHEMA,
    )


def make_high_wind_tables(spark):
    rows = [(jan(20, hour), "a", "wind", "30", jan(20, hour)) for hour in (1, 2)]
    return {"weather_data": create_local_dataframe(spark, rows, STATION_ROWS_SCHEMA)}


@pytest.fixture
def table(spark, tmp_path):
    """Create an event table with 40 series, each with a mid-month event in five months."""
    months = ["2021-06", "2023-11", "2023-12", "2024-01", "2024-03"]
    events = EventTable(spark, f"{tmp_path}/events")
    event_keys = [(f"s{n}", utc(f"{month}-15")) for n in range(40) for month in months]
    events.load(event_frame(spark, event_keys))
    return events


def test_single_event_upsert_rewrites_one_bucket(spark, tmp_path, table):
    def upsert_event(version):
        with new_files(
            tmp_path
        ) as written_files, partitions_read() as scanned_partitions:
            table.upsert(event_frame(spark, [("s7", jan(15))], version))
        ((_, partition, row_count),) = written_files
        assert scanned_partitions == {("events", partition)} and partition.startswith(
            "2024-01-01/bucket="
        )
        return row_count

    assert upsert_event(2) < 20
    table.rebucket(16)
    assert upsert_event(3) < 7
    reopened = EventTable(spark, table.path)
    assert Counter(collect_tuples(reopened.read(), "version")) == {(1,): 199, (3,): 1}
    assert not {*reopened.unused_folders()} & {*reopened._folders(reopened.partitions)}
    with pytest.raises(ValueError, match="16 buckets, not 4"):
        EventTable(spark, table.path, buckets=4)


def test_refresh_scans_only_partitions_within_lookback(spark, table):
    with partitions_read() as scanned_partitions, actions(spark) as plans:
        report = schedule.refresh_events(
            make_high_wind_tables(spark), STANDARD_CATALOG, WIND_RULES, table, jan(25)
        )
    assert {partition[:7] for _, partition in scanned_partitions} == {
        "2023-12",
        "2024-01",
    }
    _detect_plan, find_stale_plan, _write_plan = plans
    assert (
        "GreaterThanOrEqual(time,2023-12-2" in find_stale_plan
        and "(measure,wind)" in find_stale_plan
    )
    assert (report.processed, report.ingested, table.read().count()) == (1, 1, 161)


@pytest.mark.parametrize("period", ["day", "week", "month", "quarter", "year"])
def test_partition_pruning_and_writes_use_same_periods(spark, period):
    times = [utc("1969-12-01T23:30") + timedelta(days=n * 47) for n in range(500)]
    df = create_local_dataframe(spark, [(time,) for time in times], "time timestamp")
    assert collect_tuples(df.select("time", utc_period("time", period))) == [
        (time, period_start(time, period)) for time in times
    ]


def test_time_range_includes_start_and_end_partitions(table):
    def get_partition_months(start, end):
        return sorted(
            {name[:7] for name in table.partitions_within(TimeRange(start, end))}
        )

    assert get_partition_months(utc("2023-11-30T23:59"), jan(1)) == [
        "2023-11",
        "2023-12",
        "2024-01",
    ]
    assert get_partition_months(None, utc("2023-10-31")) == ["2021-06"]
    assert get_partition_months(utc("2024-02-01"), None) == ["2024-03"]


def test_run_rules_triggers_one_detection_and_one_write(spark, table):
    with actions(spark) as plans:
        (report,) = schedule.run_rules(
            make_high_wind_tables(spark), STANDARD_CATALOG, WIND_RULES, table, jan(25)
        )
    assert (len(plans), report.processed, report.ingested_per_rule) == (2, 1, {1: 1})


def test_points_superseded_by_newer_event_are_not_counted_as_ingested(spark, table):
    table.upsert(event_frame(spark, [("s1", jan(15))], version=2**60))
    points = event_frame(spark, [("s1", jan(15)), ("s2", jan(15))]).withColumns(
        {"x": F.unix_millis("time"), "y": F.lit(40.0)}
    )
    with actions(spark) as plans:
        report = writer.upsert_detected_events(
            points, STANDARD_CATALOG["wind"], "threshold", "high", table
        )
    assert (len(plans), report.processed, report.ingested) == (2, 2, 1)


def test_write_points_runs_no_extra_count_jobs(spark, odd_dir, tmp_path):
    points = TableFolder(spark, odd_dir)["pending_points"]
    records = writer.record_table(spark, f"{tmp_path}/records")
    rejects = writer.reject_table(spark, f"{tmp_path}/rejects")
    with actions(spark) as plans:
        report = writer.write_points(points, STANDARD_CATALOG, records, rejects)
    # Five actions: validation, two checks for writes too large for one task, and two inserts.
    assert len(plans) == 5 and sum("CollectMetrics" in plan for plan in plans) == 2
    assert (report.ingested, report.rejected) == (
        records.read().count(),
        rejects.read().count(),
    )


def test_rows_per_file_limit_does_not_change_results(spark, odd_dir, tmp_path):
    with new_files(tmp_path) as default_files:
        expected = collect_tuples(
            queries.write_events(spark, odd_dir, f"{tmp_path}/free")
        )
    with new_files(tmp_path) as limited_files:
        actual = collect_tuples(
            queries.write_events(spark, odd_dir, f"{tmp_path}/cut", rows_per_file=25)
        )
    max_row_counts = [
        max(n for name, _, n in files if name == "records")
        for files in (limited_files, default_files)
    ]
    assert actual == expected and 25 == max_row_counts[0] < max_row_counts[1]
