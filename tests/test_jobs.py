"""Tests for write jobs: reports, crash recovery and idempotent reruns."""

import logging
from dataclasses import astuple, replace

import pytest

from tests.odd_network import UNPARSEABLE_BODIES
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    jan,
    collect_records,
    sql_records,
    stopping_at,
    collect_tuples,
    write_tables,
)
from tidegust.catalog import STANDARD_CATALOG
from tidegust.functions.times import epoch_millis
from tidegust.operators.rules import STANDARD_RULES
from tidegust.plans import schedule, writer
from tidegust.plans.event_table import EventTable
from tidegust.plans.imports import PageImport
from tidegust.queries import all_queries, charts, detection, pages, runs
from tidegust.queries.sql import load_query_sql
from tidegust.runtime import create_local_dataframe
from tidegust.schemas import STATION_ROWS_SCHEMA
from tidegust.sources.tables import TableFolder

HIGH_WIND_ROWS = [
    (jan(20, 1), "a", "wind", "30", jan(20, 1)),
    (jan(20, 2), "a", "wind", "40", jan(20, 2)),
]


def make_weather_tables(spark, rows):
    return {"weather_data": create_local_dataframe(spark, rows, STATION_ROWS_SCHEMA)}


@pytest.fixture
def events(spark, tmp_path):
    return EventTable(spark, f"{tmp_path}/events", period="day")


@pytest.mark.parametrize(
    ("name", "failing_commit"),
    [
        ("scheduled_run", 1),
        ("weekly_runs", 3),
        ("refresh_events", 2),
        ("write_events", 2),
        ("import_page_events", 3),
        ("onboard_measure", 2),
        ("expire_readings", 4),
    ],
)
def test_job_recovers_from_crash_and_is_idempotent(
    spark, odd_dir, tmp_path, name, failing_commit
):
    def run_job():
        return collect_records(
            all_queries()[name](spark, odd_dir, output_dir=str(tmp_path))
        )

    with stopping_at(failing_commit), pytest.raises(SimulatedCrash):
        run_job()
    expected = sql_records(odd_dir, load_query_sql(name))
    assert_same_rows(run_job(), expected)
    assert_same_rows(run_job(), expected)


def test_upsert_recovers_from_crash_and_rerun_is_noop(spark, odd_dir, tmp_path):
    def run_upsert():
        return collect_records(
            all_queries()["upsert_events"](spark, odd_dir, output_dir=str(tmp_path))
        )

    with stopping_at(3), pytest.raises(SimulatedCrash):
        run_upsert()
    expected = sql_records(odd_dir, load_query_sql("upsert_events"))
    assert_same_rows(run_upsert(), expected)
    assert_same_rows(run_upsert(), [{**row, "outcome": "kept"} for row in expected])


def test_run_reports_counts_per_rule_and_timing(spark, events):
    (report,) = schedule.run_rules(
        make_weather_tables(spark, HIGH_WIND_ROWS),
        STANDARD_CATALOG,
        STANDARD_RULES,
        events,
        jan(31),
    )
    assert (report.processed, report.ingested, report.ingested_per_rule) == (
        1,
        1,
        {1: 1, 2: 0},
    )
    assert report.start_time < report.end_time and report.elapsed_ms > 0


def test_long_rule_list_runs_in_batches(spark, events, monkeypatch):
    monkeypatch.setattr(schedule, "MAX_DETECTIONS", 2)
    rules = [
        replace(STANDARD_RULES[0], rule_id=n, event_classification=str(n))
        for n in range(3)
    ]
    reports = schedule.run_rules(
        make_weather_tables(spark, HIGH_WIND_ROWS),
        STANDARD_CATALOG,
        rules,
        events,
        jan(31),
    )
    assert [report.ingested for report in reports] == [2, 1]
    assert collect_tuples(events.read(), "rule_id") == [(0,), (1,), (2,)]


def test_backfill_and_refresh_have_no_rule_limit(spark, events):
    wind_rule = STANDARD_RULES[0]
    rules = [
        replace(wind_rule, rule_id=n, event_classification=str(n)) for n in range(5001)
    ]
    run_times = [jan(17), jan(24)]
    reports = schedule.backfill_runs(
        make_weather_tables(spark, HIGH_WIND_ROWS),
        STANDARD_CATALOG,
        rules,
        events,
        run_times,
    )
    assert [report.ingested for report in reports] == [0, 5001]

    rules = [replace(rule, threshold=30) for rule in rules]
    rules += [replace(wind_rule, rule_id=-n, event_type=str(n)) for n in range(1, 5001)]
    schedule.refresh_events(
        make_weather_tables(spark, HIGH_WIND_ROWS),
        STANDARD_CATALOG,
        rules,
        events,
        jan(31),
    )
    assert collect_tuples(events.read(), "rule_id") == [(n,) for n in range(-5000, 0)]


def test_custom_measure_is_detected_charted_and_written(spark, events, tmp_path):
    gust = replace(
        STANDARD_CATALOG["wind"], measure="gust", measure_name="gst", ordinal=10
    )
    # The two water tables are omitted, so any attempt to scan them fails.
    input_dir = write_tables(
        tmp_path / "tables",
        measure_catalog=[astuple(entry) for entry in (*STANDARD_CATALOG, gust)],
        weather_data=[(*row[:2], "gst", *row[3:]) for row in HIGH_WIND_ROWS],
    )
    with pytest.raises(ValueError, match="unknown measure"):
        detection.sustained_threshold_events(spark, input_dir, "gust")
    envelope_df = charts.chart_envelope(
        spark, input_dir, measure="gust", thresholds={"gust": 20}
    )
    assert collect_tuples(envelope_df, "measure", "point_count", "highest_y") == [
        ("gust", 1, 40)
    ]

    points_df = detection.sustained_threshold_events(
        spark, input_dir, "gust", own_catalog=True
    )
    report = writer.upsert_detected_events(
        points_df, gust, "threshold", "severe", events, jan(31)
    )
    assert (report.processed, report.ingested) == (1, 1)
    columns = (
        "event_classification",
        "measure_name",
        "series_id",
        "time",
        "value",
        "version",
    )
    assert collect_tuples(events.read(), *columns) == [
        ("severe", "gst", None, jan(20), 40, epoch_millis(jan(31)))
    ]


def test_scheduled_run_response_does_not_rescan_input(spark, odd_dir):
    response_df = runs.scheduled_run(spark, odd_dir, reply=True)
    expected_df = charts.rain_chart_envelope(spark, odd_dir)
    assert response_df.inputFiles() == []
    assert_same_rows(
        collect_records(response_df.select(expected_df.columns)),
        collect_records(expected_df),
    )


def test_stale_run_does_not_overwrite_newer_version(spark, events):
    corrected_rows = [*HIGH_WIND_ROWS, (jan(20, 2), "a", "wind", "60", jan(25))]
    schedule.run_rules(
        make_weather_tables(spark, corrected_rows),
        STANDARD_CATALOG,
        STANDARD_RULES,
        events,
        jan(31),
    )
    (report,) = schedule.run_rules(
        make_weather_tables(spark, HIGH_WIND_ROWS),
        STANDARD_CATALOG,
        STANDARD_RULES,
        events,
        jan(24),
    )
    assert (report.processed, report.ingested) == (1, 0)
    assert collect_tuples(events.read(), "value", "version") == [
        (50.0, epoch_millis(jan(31)))
    ]


def test_backfill_skips_completed_runs(spark, events):
    def backfill_until(day):
        run_times = schedule.scheduled_run_times(jan(17), jan(day))
        return schedule.backfill_runs(
            make_weather_tables(spark, HIGH_WIND_ROWS),
            STANDARD_CATALOG,
            STANDARD_RULES,
            events,
            run_times,
        )

    assert [report.ingested for report in backfill_until(30)] == [0, 1]
    assert len(backfill_until(31)) == 1
    assert backfill_until(31) == []


def test_refresh_deletes_only_event_in_day_partition(spark, events):
    schedule.run_rules(
        make_weather_tables(spark, HIGH_WIND_ROWS),
        STANDARD_CATALOG,
        STANDARD_RULES,
        events,
        jan(24),
    )
    updated_tables = make_weather_tables(
        spark, [*HIGH_WIND_ROWS, (jan(20, 2, 30), "a", "wind", "0", jan(25))]
    )
    schedule.refresh_events(
        updated_tables, STANDARD_CATALOG, STANDARD_RULES, events, jan(31)
    )
    assert collect_tuples(events.read()) == []


def test_invalid_rules_are_logged_and_valid_rules_run(spark, odd_dir, events, caplog):
    rules_df = TableFolder(spark, odd_dir)["detection_rules"].filter(
        "rule_id in (1, 7, 10)"
    )
    with caplog.at_level(logging.WARNING, "tidegust"):
        (report,) = schedule.run_rule_table(
            make_weather_tables(spark, HIGH_WIND_ROWS),
            STANDARD_CATALOG,
            rules_df,
            events,
            jan(31),
        )
    assert sorted(caplog.messages) == [
        "skipping rule 10: bad_bin_width",
        "skipping rule 7: duplicate_key",
    ]
    assert report.ingested_per_rule == {1: 1}


def test_write_report_matches_stored_row_counts(spark, odd_dir, tmp_path):
    points_df = TableFolder(spark, odd_dir)["pending_points"]
    record_table = writer.record_table(spark, f"{tmp_path}/records")
    reject_table = writer.reject_table(spark, f"{tmp_path}/rejects")
    first_report, retry_report = (
        writer.write_points(points_df, STANDARD_CATALOG, record_table, reject_table)
        for _ in range(2)
    )

    assert (first_report.ingested, first_report.rejected) == (
        record_table.read().count(),
        reject_table.read().count(),
    )
    assert (
        first_report.processed
        == retry_report.processed
        == first_report.ingested + first_report.rejected
        == 700
    )
    assert retry_report.ingested == 0
    assert reject_table.read().drop("reason").subtract(points_df).isEmpty()


def test_page_backfill_is_idempotent(spark, odd_dir, tmp_path):
    inserted_rows = collect_tuples(
        pages.backfill_page_readings(spark, odd_dir, str(tmp_path))
    )
    assert inserted_rows and not collect_tuples(
        pages.backfill_page_readings(spark, odd_dir, str(tmp_path))
    )
    assert (
        collect_tuples(PageImport(spark, str(tmp_path)).readings.read())
        == inserted_rows
    )


def test_import_versions_records_and_quarantines_invalid_input(
    spark, odd_dir, tmp_path
):
    pages.import_page_events(spark, odd_dir, jan(31), str(tmp_path))
    page_import = PageImport(spark, str(tmp_path))
    assert set(collect_tuples(page_import.events.read(), "version")) == {
        (epoch_millis(jan(31)),)
    }
    quarantined_bodies = {
        row["body"] for row in collect_records(page_import.unreadable_pages.read())
    }
    assert quarantined_bodies > set(UNPARSEABLE_BODIES)
    assert collect_tuples(page_import.unusable_rows.read(), "row_no", "reason") == [
        *((malformed_row_no, "bad_time") for malformed_row_no in (1, 2, 3)),
        (4, "bad_time"),
        (5, "bad_time"),
        (6, "bad_value"),
        (7, "bad_value"),
        (8, "bad_time"),
    ]
