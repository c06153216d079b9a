"""Streaming jobs, run over a replay of the stored tables.

Each job consumes all available input and returns its stored result. Rerunning with the same
``output_dir`` resumes from the checkpoint. ``feeds`` maps table names to custom streams that
replace those tables' files. The detectors partition their events by day. The other jobs write
every row or bin, and a replayed batch spans months, so here they partition by month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidegust.functions.times import Duration, Instant, TimeRange, parse_instant
from tidegust.plans.event_table import EventTable
from tidegust.queries.inputs import (
    AS_OF,
    RAIN_THRESHOLD,
    WIND_THRESHOLD,
    resolve_catalog,
)
from tidegust.runtime import resolve_output_dir
from tidegust.sources.tables import TableFolder, Tables
from tidegust.streaming.bins import BinStream
from tidegust.streaming.detectors import RateStream, RuleStream, SustainedStream
from tidegust.streaming.feeds import replay_table
from tidegust.streaming.ingest import PointStream, ReadingStream
from tidegust.streaming.job import StreamJob
from tidegust.streaming.monitors import AlertStream, LatestReadingStream

_PERIOD = "month"


def stream_sustained_events(
    spark: SparkSession,
    data_dir: str,
    measure: str = "wind",
    bin_width: Duration = "1h",
    lookback: Duration = "30d",
    threshold: float | str = WIND_THRESHOLD,
    as_of: Instant = AS_OF,
    own_catalog: bool = False,
    period: str = "day",
    output_dir: str | None = None,
    feeds: Tables | None = None,
) -> DataFrame:
    """Incrementally update sustained-wind events as readings arrive."""
    tables = TableFolder(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    detector_args = (
        resolve_catalog(tables, own_catalog).only(measure),
        threshold,
        bin_width,
        lookback,
    )
    job = SustainedStream(
        spark, output_path, *detector_args, as_of=as_of, period=period
    )
    return _run_stream_job(job, tables, feeds).drop("measure")


def stream_rate_events(
    spark: SparkSession,
    data_dir: str,
    measure: str = "rain",
    bin_width: Duration = "1h",
    lookback: Duration = "365d",
    threshold: float | str = RAIN_THRESHOLD,
    as_of: Instant = AS_OF,
    own_catalog: bool = False,
    period: str = "day",
    buckets: int | None = None,
    output_dir: str | None = None,
    feeds: Tables | None = None,
) -> DataFrame:
    """Incrementally update each station's rain-burst events as readings arrive."""
    tables = TableFolder(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    detector_args = (
        resolve_catalog(tables, own_catalog).only(measure),
        threshold,
        bin_width,
        lookback,
    )
    job = RateStream(
        spark, output_path, *detector_args, as_of=as_of, period=period, buckets=buckets
    )
    return _run_stream_job(job, tables, feeds).drop("measure")


def stream_rules(
    spark: SparkSession,
    data_dir: str,
    as_of: Instant = AS_OF,
    period: str = "day",
    buckets: int | None = None,
    output_dir: str | None = None,
    feeds: Tables | None = None,
    forget_after: Duration | None = None,
    retune: bool = False,
) -> DataFrame:
    """Run the live service, updating events for every valid rule across all sensor feeds."""
    tables = TableFolder(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    catalog = tables.catalog()
    rules = tables["detection_rules"]
    job = RuleStream(
        spark, output_path, catalog, rules, as_of, period, buckets, forget_after, retune
    )
    return _run_stream_job(job, tables, feeds)


def stream_ingest_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feeds: Tables | None = None,
) -> DataFrame:
    """Merge the three sensor feeds into one validated table, deduplicating resent readings."""
    tables = TableFolder(spark, data_dir)
    job = ReadingStream(
        spark, resolve_output_dir(spark, output_dir), tables.catalog(), _PERIOD
    )
    return _run_stream_job(job, tables, feeds)


def stream_hourly_bins(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feeds: Tables | None = None,
) -> DataFrame:
    """Maintain the hourly means, minima and maxima of the live water probes."""
    tables = TableFolder(spark, data_dir)
    probe_catalog = tables.catalog().stored_in("water_quality")
    job = BinStream(
        spark, resolve_output_dir(spark, output_dir), probe_catalog, period=_PERIOD
    )
    return _run_stream_job(job, tables, feeds)


def stream_upsert_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feeds: Tables | None = None,
) -> DataFrame:
    """Upsert a stream of chart points into the event table, keeping the highest version per key."""
    tables = TableFolder(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    event_table = EventTable(spark, f"{output_path}/events")
    event_table.load(tables["stored_events"])
    return _run_stream_job(
        PointStream(spark, output_path, tables.catalog(), event_table), tables, feeds
    )


def stream_band_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feeds: Tables | None = None,
) -> DataFrame:
    """Group the live feeds' out-of-band readings into alerts."""
    tables = TableFolder(spark, data_dir)
    live_catalog = tables.catalog().stored_in("weather_data", "water_quality")
    job = AlertStream(
        spark, resolve_output_dir(spark, output_dir), live_catalog, period=_PERIOD
    )
    return _run_stream_job(job, tables, feeds)


def stream_latest_readings(
    spark: SparkSession,
    data_dir: str,
    as_of: Instant = AS_OF,
    output_dir: str | None = None,
    feeds: Tables | None = None,
) -> DataFrame:
    """Maintain the latest reading per series and flag series that have stopped reporting."""
    tables = TableFolder(spark, data_dir)
    time_range = TimeRange(end=parse_instant(as_of))
    job = LatestReadingStream(
        spark, resolve_output_dir(spark, output_dir), tables.catalog(), time_range
    )
    return _run_stream_job(job, tables, feeds)


def _run_stream_job(
    job: StreamJob, tables: TableFolder, feeds: Tables | None
) -> DataFrame:
    streams = dict(feeds or {})
    for table_name in set(job.inputs) - set(streams):
        streams[table_name] = replay_table(tables, table_name)
    return job.drain(streams)
