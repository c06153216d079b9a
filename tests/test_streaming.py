"""Tests for streaming jobs with late-arriving data and restarts."""

import random

import pytest

from tests.odd_network import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    jan,
    readings_frame,
    collect_records,
    collect_tuples,
    write_rows,
)
from tidegust.catalog import STANDARD_CATALOG
from tidegust.functions.times import epoch_millis
from tidegust.operators.detectors import (
    rate_of_change_events,
    sustained_threshold_events,
)
from tidegust.plans.event_table import EventTable
from tidegust.sources.tables import TableFolder
from tidegust.streaming.detectors import RateStream, SustainedStream
from tidegust.streaming.feeds import read_live_feeds
from tidegust.streaming.ingest import PointStream
from tidegust.streaming.monitors import AlertStream, LatestReadingStream


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that adds a file to a feed, restarts the job and processes all available input."""

    def append_and_run(job_type, job_args, table_name, rows):
        feed_dir = tmp_path / f"{table_name}.parquet"
        write_rows(
            feed_dir / f"{len(list(feed_dir.glob('*')))}.parquet", table_name, rows
        )
        job = job_type(spark, f"{tmp_path}/job", *job_args)
        return job.drain(read_live_feeds(TableFolder(spark, str(tmp_path)), job.inputs))

    return append_and_run


@pytest.fixture
def report(deliver):
    def ingest_readings(job_type, measure, readings, *job_args):
        rows = [
            (time, series, measure, str(value), jan(31))
            for series, time, value in readings
        ]
        return deliver(
            job_type, (STANDARD_CATALOG.only(measure), *job_args), "weather_data", rows
        )

    return ingest_readings


@pytest.fixture(scope="module")
def split_dir(spark, tmp_path_factory):
    """Write the edge-case dataset with three files per table, so it replays as three micro-batches."""
    dataset_dir = tmp_path_factory.mktemp("split")
    for table_name, rows in make_edge_case_tables().items():
        for part in range(3):
            write_rows(
                dataset_dir / f"{table_name}.parquet" / f"{part}.parquet",
                table_name,
                rows[part::3],
            )
    return str(dataset_dir)


def jan_millis(day):
    return epoch_millis(jan(day))


def test_late_wind_reading_retracts_event_and_updates_next_duration(report):
    def run_batch(*readings):
        return collect_tuples(
            report(SustainedStream, "wind", readings, 20), "x", "y", "duration_seconds"
        )

    station_b_readings = [("b", jan(5, 0), 50), ("b", jan(5, 1), 50)]
    station_a_readings = [
        ("a", jan(day, hour), 30)
        for day, hour in [(1, 0), (1, 1), (2, 0), (5, 0), (5, 1)]
    ]
    assert run_batch(*station_a_readings, *station_b_readings) == [
        (jan_millis(1), 30, None),
        (jan_millis(2), 30, 23 * 3600),
        (jan_millis(5), 110 / 3, 73 * 3600),
    ]
    assert run_batch(("a", jan(2, 0, 30), 0)) == [
        (jan_millis(1), 30, None),
        (jan_millis(5), 40, 96 * 3600),
    ]


def test_late_rain_reading_updates_both_adjacent_rates(report):
    def run_batch(*readings):
        return collect_tuples(
            report(RateStream, "rain", readings, 15), "series_id", "x", "y"
        )

    spike_readings = [
        (series, time, value)
        for series in (None, "b")
        for time, value in [(jan(1, 22), 0), (jan(2), 40)]
    ]
    assert run_batch(*spike_readings) == [
        (None, jan_millis(2), 0.2),
        ("b", jan_millis(2), 0.2),
    ]
    assert run_batch((None, jan(1, 23), 30)) == [
        (None, jan_millis(1), 0.3),
        ("b", jan_millis(2), 0.2),
    ]


def test_late_reading_merges_two_alerts(report):
    def run_batch(*readings):
        alerts_df = report(AlertStream, "wind", readings)
        return collect_tuples(
            alerts_df, "start_time", "last_time", "reading_count", "worst_value"
        )

    separate_alerts = run_batch(
        ("a", jan(1, 22), 60), ("a", jan(1, 23), 10), ("a", jan(2, 1), 70)
    )
    assert separate_alerts == [
        (jan(1, 22), jan(1, 22), 1, 60),
        (jan(2, 1), jan(2, 1), 1, 70),
    ]
    assert run_batch(("a", jan(1, 23, 30), 55)) == [(jan(1, 22), jan(2, 1), 3, 70)]
    assert run_batch(("a", jan(1, 22, 1), 80)) == [(jan(1, 22), jan(2, 1), 4, 80)]


def test_older_reading_does_not_overwrite_latest_reading(report):
    report(LatestReadingStream, "wind", [("a", jan(9), 5), ("b", jan(1), 6)])
    latest_df = report(LatestReadingStream, "wind", [("a", jan(8), 7)])
    assert collect_tuples(latest_df, "series_id", "value") == [("a", 5), ("b", 6)]


def test_highest_point_id_breaks_ties_across_batches(spark, tmp_path, deliver):
    def submit_point(point_id, submitted_at):
        point = (
            point_id,
            1,
            "threshold",
            "high",
            "wind",
            None,
            0,
            str(point_id),
            "1",
            "0",
            submitted_at,
        )
        job_args = (STANDARD_CATALOG, EventTable(spark, f"{tmp_path}/events"))
        return collect_tuples(
            deliver(PointStream, job_args, "pending_points", [point]), "value"
        )

    assert submit_point(5, jan(2)) == [(5,)]
    assert submit_point(7, jan(2)) == [(7,)]
    assert submit_point(6, jan(2)) == [(7,)]
    assert submit_point(9, jan(1)) == [(7,)]


@pytest.mark.parametrize(
    ("job_type", "detector"),
    [
        (SustainedStream, sustained_threshold_events),
        (RateStream, rate_of_change_events),
    ],
)
def test_stream_matches_batch_result_after_each_micro_batch(
    spark, report, job_type, detector
):
    rng, all_readings = random.Random(5), []
    for days in [(10, 11), (20,), (15, 21), (2, 11)]:
        new_readings = [
            (
                rng.choice(["a", "b", None]),
                jan(rng.choice(days), rng.randrange(24)),
                value,
            )
            for value in rng.choices([0, 25, 60, 300], k=25)
        ]
        all_readings += new_readings
        expected = collect_records(
            detector(readings_frame(spark, all_readings), 20, as_of=jan(31))
        )
        assert expected
        assert_same_rows(
            collect_records(report(job_type, "wind", new_readings, 20)), expected
        )
