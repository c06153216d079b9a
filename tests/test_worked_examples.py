"""Hand-computed test cases for ties, null ids and range boundaries. No SQL is involved."""

from dataclasses import astuple
from datetime import date, timedelta

import pytest

from tests.odd_network import (
    UNPARSEABLE_BODIES,
    make_cell,
    make_column_info,
    make_result_page,
)
from tests.support import jan, collect_tuples, utc, write_tables
from tidegust.catalog import STANDARD_CATALOG
from tidegust.functions.times import DAY, HOUR, MINUTE, epoch_millis
from tidegust.queries import all_queries
from tidegust.schemas import INPUT_TABLE_SCHEMAS

MICROSECOND = timedelta(microseconds=1)


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on the given tables, with the standard catalog and all other tables empty."""
    defaults = dict.fromkeys(INPUT_TABLE_SCHEMAS, [])
    defaults["measure_catalog"] = [astuple(entry) for entry in STANDARD_CATALOG]

    def run_query(name, *columns, **tables):
        data_dir = write_tables(tmp_path, **defaults | tables)
        return collect_tuples(all_queries()[name](spark, data_dir), *columns)

    return run_query


def make_sensor_rows(series_id, measure_name, *readings):
    """Build sensor rows from (time, value) pairs, with no ingestion delay."""
    return [(time, series_id, measure_name, value, time) for time, value in readings]


def make_hourly_rows(series_id, measure_name, start, *values):
    """Build hourly station rows. ``None`` leaves an hour without a valid reading."""
    return make_sensor_rows(
        series_id,
        measure_name,
        *((start + n * HOUR, f"{value}") for n, value in enumerate(values)),
    )


def make_event(series_id, value, version, measure="wind"):
    return (
        "threshold",
        "high",
        measure,
        series_id,
        jan(5),
        "tempf",
        value,
        "1",
        "0",
        version,
    )


def saved(page_id, body):
    return (page_id, 1, "series", "wind", None, body)


def test_cells_map_to_columns_by_position(run):
    columns = ["x", make_column_info(ArrayColumnInfo=make_column_info())]
    body = make_result_page(columns, [['a"b', {"ArrayValue": []}, "too many"], [None]])
    pages = [
        saved(1, body),
        saved(1, body),
        *map(saved, range(2, 99), UNPARSEABLE_BODIES),
    ]
    assert run("read_result_pages", result_pages=pages) == [
        (1, 1, 1, 1, "x", "scalar", 'a"b'),
        (1, 1, 1, 2, None, "array", None),
        (1, 1, 2, 1, "x", "null", None),
    ]


@pytest.mark.parametrize(
    "name", ["render_result_rows", "order_result_pages", "decode_series_pages"]
)
def test_unparseable_pages_return_no_rows(run, name):
    assert run(name, result_pages=list(map(saved, range(99), UNPARSEABLE_BODIES))) == []


def test_unparseable_series_points_keep_their_position(run):
    points = [
        {"Time": "2024-01-05 01:00:00.000001999", "Value": make_cell("1e1")},
        {"Time": "2024-02-30 00:00:00.000000000", "Value": make_cell("NaN")},
    ]
    columns = [
        make_column_info("v", TimeSeriesMeasureValueColumnInfo=make_column_info()),
        "source",
    ]
    body = make_result_page(columns, [[None, "a"], [{"TimeSeriesValue": points}]])
    assert run("decode_series_pages", result_pages=[saved(7, body)] * 2) == [
        (7, 2, 1, 1, "wind", None, jan(5, 1) + MICROSECOND, 10.0),
        (7, 2, 1, 2, "wind", None, None, None),
    ]


def test_chart_points_parse_leading_numbers(run):
    lines = [
        "x=17.9, y=1, y=12.5mph, eventParm1=-2.5",
        f"x={2**63}, Y=1, eventParm1=1e999",
        None,
    ]
    rows = [(line_no, 9, "wind", line) for line_no, line in enumerate(lines)]
    assert run("parse_chart_points", result_lines=rows * 2) == [
        (0, 9, 17, 12.5, "-3", "0"),
        (1, 9, None, None, "NaN", "0"),
        (2, 9, None, None, None, None),
    ]


def test_min_max_hints_break_ties_by_first_line(run):
    lines = [
        (1, "x=9, y=2"),
        (1, "x=1, y=2"),
        (1, "x=8, y=1"),
        (1, "x=2, y=1"),
        (1, "y=99"),
    ]
    lines += [(2, "x=5, y=5"), (3, "x=5")]
    rows = [
        (line_no, result_id, None, line)
        for line_no, (result_id, line) in enumerate(lines)
    ]
    assert run(
        "extreme_hints", "result_id", "hint", "x", "point_count", result_lines=rows * 2
    ) == [(1, "max", 9, 4), (1, "min", 8, 4), (2, "max", 5, 1), (2, "min", 5, 1)]


def test_metadata_is_looked_up_by_logical_measure(run):
    history = [
        make_event(None, 1.0, 1, "watertemprt"),
        *[make_event(None, 2.0, 2, "watertemprt")] * 2,
    ]
    history.append(make_event("a", 3.0, 1, "Wind"))
    assert run(
        "attach_metadata", "series_id", "x", "value", "title", stored_events=history
    ) == [
        (None, 1704412800000, 2.0, "Water Temperature (Real-Time)"),
        ("a", 1704412800000, 3.0, None),
    ]


def test_band_and_chart_domain_bounds_are_inclusive(run):
    rows = make_hourly_rows(
        None, "temp", jan(1), -0.1, 0, 37.999999, 38, 100, 120, 120.1, "NaN"
    )
    bands = run("classify_bands", "time", "band", "out_of_domain", weather_data=rows)
    assert [row[1:] for row in bands] == [
        ("low", True),
        *[("low", False)] * 2,
        *[("normal", False)] * 2,
        ("high", False),
        ("high", True),
    ]


def test_retention_tier_lower_bound_is_inclusive(run):
    times = [
        jan(24) - MICROSECOND,
        jan(24),
        jan(30) - MICROSECOND,
        jan(30),
        jan(30),
        jan(31, 5),
    ]
    assert run(
        "retention_tiers",
        temp_logger=make_sensor_rows(None, "odd", *((t, None) for t in times)),
    ) == [
        ("temp_logger", None, "cold", 2, jan(24), jan(30) - MICROSECOND),
        (
            "temp_logger",
            None,
            "expired",
            1,
            jan(24) - MICROSECOND,
            jan(24) - MICROSECOND,
        ),
        ("temp_logger", None, "hot", 3, jan(30), jan(31, 5)),
    ]


def test_storm_window_spans_exactly_three_hours_across_midnight(run):
    rows = make_hourly_rows(None, "wind", jan(4, 21), 40, 35, 25) + make_hourly_rows(
        "b", "rain", jan(5), 0, 50
    )
    rows += make_hourly_rows(None, "rain", jan(5), 0, 25, 50, 150)
    assert run("storm_days", weather_data=rows) == [
        (None, date(2024, 1, 5), 2, 0.5, 35.0)
    ]


def test_compares_salinity_on_days_before_and_after_rain(run):
    rain = make_hourly_rows("a", "rain", jan(5), 0, 25) + make_hourly_rows(
        None, "rain", jan(5), 0, 75
    )
    salinity = make_sensor_rows(
        None, "salinity", (jan(4), 10.0), (jan(5) - MICROSECOND, 10.01)
    )
    salinity += make_sensor_rows(None, "salinity", (jan(6), 9.0), (jan(7), 1.0))
    salinity += make_sensor_rows("b", "salinity", (jan(5), 3.0)) + make_sensor_rows(
        "c", "salinity", (jan(4) - MICROSECOND, 3.0)
    )
    assert run("salinity_after_rain", weather_data=rain, water_quality=salinity) == [
        (date(2024, 1, 5), None, 2, 0.5, 10.01, 9.0, -1.01),
        (date(2024, 1, 5), "b", 2, 0.5, None, None, None),
    ]


def test_sweep_excludes_values_equal_to_threshold(run):
    rows = make_hourly_rows(
        None, "wind", jan(30, 22), 10, 11, 15, 99
    ) + make_hourly_rows("b", "wind", jan(30), 6, 6)
    sweep = run(
        "threshold_sweep",
        weather_data=rows + make_hourly_rows("b", "rain", jan(9), 0, None, 20),
    )
    assert len(sweep) == 20
    assert [row for row in sweep if any(row[2:])] == [
        ("rain", 5, 1, 1, 1, 1),
        ("wind", 5, 3, 2, 2, 3),
        ("wind", 10, 1, 1, 1, 1),
    ]


def test_tuned_threshold_allows_alerts_on_exactly_ten_percent_of_days(run):
    daily_speeds = enumerate([30, 21.5, *[0] * 8], 1)
    rows = [
        row
        for day, speed in daily_speeds
        for row in make_hourly_rows(None, "wind", jan(day), speed, speed)
    ]
    rows += make_hourly_rows("b", "wind", jan(1), 20, 20)
    thresholds = run("tune_wind_thresholds", weather_data=rows)
    assert thresholds == [(None, 10, 22, 1, 2), ("b", 1, 20, 0, 0)]


def test_row_is_late_only_when_delay_exceeds_one_hour(run):
    rows = [
        row
        for series_id in "abc"
        for row in make_hourly_rows(series_id, "rain", jan(5), 0, 50)
    ]
    rows += make_hourly_rows(None, "rain", jan(5), 0) + [
        (jan(5, 1), "a", "rain", "25", jan(5, 2))
    ]
    late_readings = [("b", "15"), ("c", "25"), (None, "75")]
    rows += [
        (jan(5, 1), series_id, "rain", value, jan(5, 2) + MICROSECOND)
        for series_id, value in late_readings
    ]
    columns = ("series_id", "prompt_value", "final_value", "status")
    assert run("late_data_impact", *columns, weather_data=rows) == [
        (None, None, 0.75, "added"),
        ("a", 0.25, 0.25, "same"),
        ("b", 0.5, None, "removed"),
        ("c", 0.5, 0.25, "changed"),
    ]


def test_episode_spans_midnight_but_ends_at_missing_hour(run):
    rows = make_hourly_rows(None, "wind", jan(4, 22), 20.004, 21, 30, 30, None, 50)
    assert run("sustained_episodes", weather_data=rows) == [
        (None, jan(4, 23), jan(5, 2), 3, 27.0, 30.0, jan(5))
    ]


def test_stuck_sensor_requires_six_readings_over_three_hours(run):
    def make_constant_rows(series_id, value, *minutes):
        return make_sensor_rows(
            series_id,
            "tempf",
            *((jan(5) + minute * MINUTE, value) for minute in minutes),
        )

    rows = make_constant_rows(
        None, 7.0, 0, 0, 15, 30, 45, 60, 180
    ) + make_constant_rows(None, 8.0, 30)
    rows += make_constant_rows(
        "short", 7.0, 0, 15, 30, 45, 60, 179
    ) + make_constant_rows("gap", 7.0, 0, 1, 2, 3, 59, 180)
    rows += make_constant_rows("few", 7.0, 0, 0, 30, 45, 60, 180) + make_constant_rows(
        "zero", 0.0, 0, 15, 30, 45, 60, 180
    )
    stuck = run("stuck_sensors", temp_logger=rows)
    assert stuck == [("watertemp", None, jan(5), jan(5, 3), 7.0, 6)]


def test_exactly_two_hours_is_not_a_reporting_gap(run):
    rows = make_hourly_rows(None, "wind", jan(30, 17), 1, None, 1, "calm", None, 1)
    rows += make_sensor_rows(
        "b", "wind", (jan(30, 22) - MICROSECOND, "1"), (jan(31) + MICROSECOND, "1")
    )
    assert run("reporting_gaps", weather_data=rows) == [
        ("wind", None, jan(30, 19), jan(30, 22), 10800),
        ("wind", "b", jan(30, 22) - MICROSECOND, None, 7200),
    ]


def test_probe_matches_latest_logger_row_within_one_hour(run):
    logger = make_sensor_rows("a", "tempf", (jan(5, 1), 51.0), (jan(5, 1), 50.0))
    logger += make_sensor_rows(None, "tempf", (jan(5), 1.0))
    probe = [
        (jan(5, 1) - MICROSECOND, 0.0),
        (jan(5, 1), 51.0),
        (jan(5, 2), 47.0),
        (jan(5, 2) + MICROSECOND, 0.0),
    ]
    probe = make_sensor_rows("a", "tempf", *probe) + make_sensor_rows(
        None, "tempf", (jan(5), 1.0)
    )
    assert run("logger_probe_agreement", temp_logger=logger, water_quality=probe) == [
        ("a", date(2024, 1, 5), 4, 2, -1.0, 3.0)
    ]


def test_reverting_to_earlier_value_creates_new_revision(run):
    history = [
        make_event(None, *state)
        for state in [(1.0, 1), (1.0, 1), (1.0, 2), (2.0, 5), (1.0, 9)]
    ]
    columns = ("revision_no", "value", "from_version", "to_version", "write_count")
    assert run("event_revisions", *columns, stored_events=history) == [
        (1, 1.0, 1, 5, 2),
        (2, 2.0, 5, 9, 1),
        (3, 1.0, 9, None, 1),
    ]


def test_evidence_window_spans_hour_before_to_day_after_end_exclusive(run):
    history = [
        make_event(series_id, 1.0, epoch_millis(jan(5, 12)))
        for series_id in (None, "a", "silent")
    ]
    boundary_readings = [
        (jan(4, 23) - MICROSECOND, "0"),
        (jan(4, 23), "1"),
        (jan(6) - MICROSECOND, "2"),
        (jan(6), "9"),
    ]
    rows = make_sensor_rows("a", "wind", *boundary_readings) + make_sensor_rows(
        None, "wind", (jan(5, 12) + MICROSECOND, "3")
    )
    columns = ("series_id", "reading_count", "late_count", "min_value", "max_value")
    assert run(
        "event_evidence", *columns, stored_events=history, weather_data=rows
    ) == [(None, 3, 1, 1.0, 3.0), ("a", 2, 1, 1.0, 2.0), ("silent", 0, 0, None, None)]


def test_clock_skew_tolerance_is_one_minute_ahead_and_one_year_behind(run):
    clock_offsets = [MINUTE, 2 * MINUTE, -365 * DAY, utc("2023-01-04") - jan(5)]
    rows = [(jan(5) + offset, None, "wind", None, jan(5)) for offset in clock_offsets]
    columns = ("series_id", "fault", "row_count", "worst_seconds")
    assert run("clock_faults", *columns, weather_data=rows) == [
        (None, "ahead", 1, 120),
        (None, "reset", 1, 366 * 86400),
    ]


def test_aliases_differ_only_in_case_or_surrounding_spaces(run):
    series_ids = ["ab", "ab", "AB", "ab ", "a b", "c", "C", None, None]
    rows = [(jan(5), series_id, "wind", "1", jan(5)) for series_id in series_ids]
    assert run(
        "series_aliases", "series_id", "usual_id", "usual_row_count", weather_data=rows
    ) == [("AB", "ab", 2), ("C", "c", 1), ("ab ", "ab", 2)]
