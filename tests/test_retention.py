"""Tests for retention sweeps: each reading is counted exactly once despite late arrivals and crashes."""

from dataclasses import astuple

import pytest

from tests.odd_network import MICROSECOND
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    jan,
    collect_records,
    stopping_at,
    collect_tuples,
    utc,
)
from tidegust.catalog import STANDARD_CATALOG
from tidegust.operators.bins import bin_steps, steps_from_totals
from tidegust.plans.retention import ReadingStore
from tidegust.runtime import create_local_dataframe
from tidegust.schemas import STATION_ROWS_SCHEMA
from tidegust.sources.readings import scan_measures

WIND = STANDARD_CATALOG.only("wind")
CLOCK_RESET_TIME = utc("2000-01-01")

# (event time, station, value, ingestion time)
REPORTS = [
    (jan(10, 5, 10), "a", "0.1", jan(10, 6)),
    (jan(10, 5, 20), "a", "0.2", jan(24) + MICROSECOND),
    (jan(20, 1), None, "7", jan(24)),
    (jan(20, 1), None, "7", jan(24)),
    (jan(24) - MICROSECOND, "a", "1", jan(24)),
    (jan(24), "a", "2", jan(24)),
    (jan(30) - MICROSECOND, "a", "3", jan(30)),
    (jan(30), "a", "4", jan(30)),
    (jan(30), "a", "5", jan(31)),
    (jan(30), "a", "6", jan(31) + MICROSECOND),
    (jan(30), "a", "calm", jan(30)),
    (jan(31, 9), "a", "8", jan(23)),
    (CLOCK_RESET_TIME + MICROSECOND, "a", "9", jan(29)),
]
ROWS_AFTER_SWEEP = [
    ("archive", "wind", None, jan(20, 1), 2, 14, 7, 7),
    ("archive", "wind", "a", CLOCK_RESET_TIME, 1, 9, 9, 9),
    ("archive", "wind", "a", jan(10, 5), 2, 0.3, 0.1, 0.2),
    ("archive", "wind", "a", jan(23, 23), 1, 1, 1, 1),
    ("cold", "wind", "a", jan(24), 1, 2, 2, 2),
    ("cold", "wind", "a", jan(30) - MICROSECOND, 1, 3, 3, 3),
    ("hot", "wind", "a", jan(30), 2, 9, 4, 5),
    ("hot", "wind", "a", jan(31, 9), 1, 8, 8, 8),
]


@pytest.fixture(scope="module")
def tables(spark):
    rows = [
        (time, station, "wind", value, ingested_at)
        for time, station, value, ingested_at in REPORTS
    ]
    rows += [(jan(day), "a", "temp", "40", jan(day)) for day in (2, 29)]
    return {"weather_data": create_local_dataframe(spark, rows, STATION_ROWS_SCHEMA)}


@pytest.fixture
def open_store(spark, tmp_path):
    return lambda **retention: ReadingStore(spark, str(tmp_path), **retention)


def counts(report):
    return astuple(report)[1:]


def test_sweeps_archive_expired_and_late_readings_as_hourly_rollups(tables, open_store):
    assert counts(open_store().sweep(tables, WIND, jan(24))) == (6, 1, 5)
    assert counts(open_store().sweep(tables, WIND, jan(31))) == (5, 5, 5)
    store = open_store()
    assert collect_tuples(store.read(jan(31))) == ROWS_AFTER_SWEEP
    assert collect_tuples(store.live.read(), "value") == [(2,), (3,), (4,), (5,), (8,)]

    ingested_df = scan_measures(tables, WIND).filter("value != 6")
    assert_same_rows(
        collect_records(steps_from_totals(store.hourly_totals())),
        collect_records(bin_steps(ingested_df)),
    )


def test_single_sweep_matches_incremental_sweeps_and_is_idempotent(
    tables, open_store, tmp_path
):
    assert counts(open_store().sweep(tables, WIND, jan(31))) == (11, 6, 5)
    files_before = set(tmp_path.rglob("*"))
    for as_of in (jan(31), jan(24)):
        assert counts(open_store().sweep(tables, WIND, as_of)) == (0, 0, 5)
    assert set(tmp_path.rglob("*")) == files_before
    assert collect_tuples(open_store().read(jan(31))) == ROWS_AFTER_SWEEP


@pytest.mark.parametrize("stopped_time", [jan(31), jan(29, 12)])
def test_crash_between_archive_and_delete_does_not_double_count(
    tables, open_store, stopped_time
):
    open_store().sweep(tables, WIND, jan(24))
    with stopping_at(2), pytest.raises(SimulatedCrash):
        open_store().sweep(tables, WIND, stopped_time)
    after_crash_df = open_store().read(stopped_time).filter("series_id IS NULL")
    assert collect_tuples(after_crash_df, "tier", "reading_count") == [("archive", 2)]

    assert counts(open_store().sweep(tables, WIND, jan(31))) == (5, 5, 5)
    assert collect_tuples(open_store().read(jan(31))) == ROWS_AFTER_SWEEP


def test_new_measure_is_fully_backfilled(tables, open_store):
    store = open_store()
    store.sweep(tables, WIND, jan(31))
    assert counts(
        store.sweep(tables, STANDARD_CATALOG.only("wind", "temp"), jan(31))
    ) == (2, 1, 6)
    backfilled_df = store.read(jan(31)).filter("measure = 'temp'")
    assert collect_tuples(backfilled_df, "tier", "time") == [
        ("archive", jan(2)),
        ("cold", jan(29)),
    ]
    # Weekly archive partitions with no new rows are not rewritten.
    assert store.archive.unused_folders() == []


def test_retention_periods_can_change(tables, open_store):
    open_store().sweep(tables, WIND, jan(31))
    assert counts(open_store(cold_for="30d").sweep(tables, WIND, jan(31))) == (0, 0, 5)
    short_retention_store = open_store(hot_for="1h", cold_for="1470m")
    assert counts(short_retention_store.sweep(tables, WIND, jan(31))) == (0, 1, 4)
    assert collect_tuples(
        short_retention_store.read(jan(31)).filter("tier = 'hot'"), "time"
    ) == [(jan(31, 9),)]
    with pytest.raises(ValueError, match="hot for longer"):
        open_store(hot_for="8d")
