"""A micro-batch reads and writes only the data it affects, regardless of history size."""

from itertools import count
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from tests.support import (
    jan,
    new_files,
    partitions_read,
    readings_frame,
    collect_tuples,
    utc,
    write_rows,
)
from tidegust.catalog import STANDARD_CATALOG
from tidegust.queries import streams
from tidegust.schemas import SENSOR_TABLES
from tidegust.sources.snapshots import SnapshotTable
from tidegust.sources.tables import TableFolder
from tidegust.streaming.bins import BinStream
from tidegust.streaming.feeds import read_live_feeds
from tidegust.streaming.ingest import ReadingStream
from tidegust.streaming.job import StreamJob
from tidegust.streaming.monitors import AlertStream

# Each of three stations triggers a rate-of-change event, a sustained event and an alert every day.
HISTORY = [
    (series, jan(day, hour), value)
    for series in "abc"
    for day in range(1, 21)
    for hour, value in [(9, 0), (10, 60), (11, 60)]
]
CLOCK_RESET_READING = ("new", utc("2000-01-01"), 5)


@pytest.fixture
def follow(spark, tmp_path, monkeypatch):
    """Return a factory that seeds a job with history and returns it with a micro-batch runner.

    Each runner call applies one micro-batch and returns the January days read and the files written.
    """
    original_read = SnapshotTable.read
    batch_ids = count()
    days_read = set()

    def spy_read(table, partitions=None):
        requested_partitions = table.partitions if partitions is None else partitions
        days_read.update(table.partitions.intersection(requested_partitions))
        return original_read(table, partitions)

    def create_job(job_type, *job_args, history=HISTORY):
        job = job_type(spark, str(tmp_path), STANDARD_CATALOG.only("wind"), *job_args)

        def run_batch(*readings):
            days_read.clear()
            existing_files = set(tmp_path.rglob("*.parquet"))
            job.apply(readings_frame(spark, readings), {"stream": next(batch_ids)})
            written_files = [
                (
                    path.parents[3].name,
                    path.parent.name[5:],
                    pq.read_metadata(path).num_rows,
                )
                for path in set(tmp_path.rglob("*.parquet")) - existing_files
            ]
            january_days_read = [
                int(day[-2:]) for day in days_read if day.startswith("2024")
            ]
            return sorted(january_days_read), sorted(written_files)

        run_batch(*history)
        return job, run_batch

    monkeypatch.setattr(SnapshotTable, "read", spy_read)
    return create_job


def test_bin_stream_is_append_only(follow):
    job, run_batch = follow(BinStream)
    assert run_batch(("a", jan(5, 10), 0)) == ([], [("bins", "2024-01-05", 1)])
    assert collect_tuples(job.read().filter("reading_count > 1"), "avg_value") == [
        (30,)
    ]


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a function that adds a file to the feed and resumes a streaming query.

    The function returns the partitions read, the files written and the (updated, total) state row counts.
    """

    def append_and_resume(query_fn, measure, *readings, **options):
        feed_dir = tmp_path / "weather_data.parquet"
        rows = [
            (time, series, measure, str(value), jan(31))
            for series, time, value in readings
        ]
        write_rows(
            feed_dir / f"{len(list(feed_dir.glob('*')))}.parquet", "weather_data", rows
        )
        original_start = StreamJob.start
        started_queries = []

        def spy_start(job, feeds):
            started_queries.append(original_start(job, feeds))
            return started_queries[0]

        with patch.object(StreamJob, "start", spy_start), new_files(
            tmp_path
        ) as written_files:
            with partitions_read() as scanned_partitions, patch.object(
                StreamJob, "drain", drain_without_read
            ):
                query_fn(spark, str(tmp_path), output_dir=f"{tmp_path}/job", **options)
        (state_metrics,) = started_queries[0].lastProgress.stateOperators
        return (
            sorted(scanned_partitions),
            written_files,
            (state_metrics.numRowsUpdated, state_metrics.numRowsTotal),
        )

    def drain_without_read(job, feeds):
        job.start(feeds).awaitTermination()
        return spark.range(0)

    return append_and_resume


def test_late_wind_reading_updates_only_its_series_its_day_and_next_event_day(arrive):
    arrive(streams.stream_sustained_events, "wind", *HISTORY)
    partitions = [("events", "2024-01-05"), ("events", "2024-01-06")]
    assert arrive(
        streams.stream_sustained_events,
        "wind",
        ("a", jan(5, 11), -60),
        CLOCK_RESET_READING,
    ) == (partitions, [(*partition, 1) for partition in partitions], (1, 3))


def test_late_rain_reading_updates_only_its_state_block_and_day_partition(arrive):
    old_readings = [(series, utc("2023-04-01"), 0) for series in "abc"]
    arrive(streams.stream_rate_events, "rain", *HISTORY, *old_readings)
    assert arrive(streams.stream_rate_events, "rain", ("a", jan(5, 10), 99)) == (
        [],
        [],
        (0, 9),
    )
    zero_readings = [("a", jan(5, hour), 0) for hour in (10, 11)]
    assert arrive(streams.stream_rate_events, "rain", *zero_readings) == (
        [("events", "2024-01-05")],
        [("events", "2024-01-05", 2)],
        (1, 9),
    )


def test_alert_is_updated_in_its_end_time_partition(follow):
    gale_readings = [
        ("gale", jan(day, hour), 70) for day in range(3, 11) for hour in range(24)
    ]
    job, run_batch = follow(AlertStream, history=[*HISTORY, *gale_readings])
    assert run_batch(("new", utc("2000-01-01"), 60)) == (
        [],
        [("alerts", "2000-01-01", 1)],
    )
    assert run_batch(("gale", jan(5, 12), 80)) == (
        [5, 10],
        [("alerts", "2024-01-10", 4)],
    )
    gale_alerts_df = job.read().filter("series_id = 'gale'")
    assert collect_tuples(gale_alerts_df, "reading_count", "worst_value") == [
        (len(gale_readings) + 1, 80)
    ]


def test_ingest_reads_each_feed_once(spark, tmp_path):
    for table_name in SENSOR_TABLES:
        value = "1" if table_name == "weather_data" else 1.0
        rows = [(jan(1), "a", measure, value, jan(1)) for measure in ("wind", "tempf")]
        write_rows(tmp_path / f"{table_name}.parquet" / "0.parquet", table_name, rows)
    job = ReadingStream(spark, f"{tmp_path}/job", STANDARD_CATALOG)
    query = job.start(read_live_feeds(TableFolder(spark, str(tmp_path)), job.inputs))
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 6
    assert (job.read().count(), job.quarantine.read().count()) == (3, 3)
