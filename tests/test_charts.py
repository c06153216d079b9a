"""Test chart documents, trend lines and downsampling against brute-force implementations."""

import json
from dataclasses import asdict
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import (
    assert_same_rows,
    group_rows,
    collect_records,
    collect_tuples,
    view_records,
)
from tidegust.functions.times import ALL_TIME
from tidegust.operators.bins import BinGrid
from tidegust.operators.charts import build_chart_datasets, simplify_line
from tidegust.operators.series import (
    MAX_CELL_POINTS,
    collect_series,
    packed_derivative,
    unnest_series,
)
from tidegust.queries import charts, series
from tidegust.runtime import create_local_dataframe
from tidegust.schemas import SERIES_KEY
from tidegust.sources.tables import TableFolder

SUSTAINED_POINTS_SQL = """
    SELECT measure, day_no * 86400000::BIGINT AS x, avg(cents) / 100 AS y,
           coalesce((sum(duration) // 24)::VARCHAR, 'NaN') AS eventParm1, '0' AS eventParm2
    FROM (
        SELECT *, hour_no - lag(hour_no) OVER (PARTITION BY measure, series_id ORDER BY hour_no)
                  AS duration
        FROM hours JOIN measure_catalog USING (measure)
        WHERE span = 30 AND gap IS NOT NULL
          AND least(cents, previous_cents) > 100 * if(measure = 'wind', 20, high_threshold)
    )
    GROUP BY measure, day_no
"""
RAIN_POINTS_SQL = (
    "SELECT series_id, x, y, '1' AS eventParm1, '0' AS eventParm2 FROM rain_days"
)


def assert_chart(row, points, catalog_entry):
    points = sorted(
        (dict(list(point.items())[1:]) for point in points), key=lambda p: p["x"]
    )
    document = json.loads(row["envelope"])
    assert document["metadata"] == asdict(catalog_entry)
    assert (row["units"], row["title"]) == (catalog_entry.units, catalog_entry.title)
    assert row["point_count"] == len(points)
    assert [point["x"] for point in document["dataset"]] == [
        point["x"] for point in points
    ]
    assert_same_rows(document["dataset"], points)
    if not points:
        assert (
            document["hints"] == []
            and row["lowest_x"] is None
            and row["highest_y"] is None
        )
        return
    extremes = [("max", max, "highest"), ("min", min, "lowest")]
    for hint, (hint_type, agg_func, prefix) in zip(
        document["hints"], extremes, strict=True
    ):
        extreme = agg_func(points, key=lambda point: round(point["y"], 6))
        assert hint["type"] == hint_type
        assert_same_rows([hint[hint_type]], [extreme])
        assert (row[f"{prefix}_x"], row[f"{prefix}_y"]) == (
            extreme["x"],
            pytest.approx(extreme["y"]),
        )


def test_builds_one_chart_per_measure(spark, data_dir):
    catalog = TableFolder(spark, data_dir).catalog()
    points = group_rows(view_records(data_dir, SUSTAINED_POINTS_SQL), "measure")
    rows = collect_records(charts.chart_envelope(spark, data_dir))
    assert sorted(row["measure"] for row in rows) == sorted(catalog.names)
    for row in rows:
        assert_chart(row, points[row["measure"],], catalog[row["measure"]])


def test_builds_one_chart_per_station_with_rain(spark, data_dir):
    rain_entry = TableFolder(spark, data_dir).catalog()["rain"]
    points = group_rows(view_records(data_dir, RAIN_POINTS_SQL), "series_id")
    rows = collect_records(charts.rain_chart_envelope(spark, data_dir))
    assert len(rows) == len(points)
    for row in rows:
        days = [point["x"] for point in points[row["series_id"],]]
        assert (row["first_x"], row["last_x"]) == (min(days), max(days))
        assert_chart(row, points[row["series_id"],], rain_entry)


def test_ties_at_six_decimals_resolve_to_earliest_point(spark):
    rows = [
        ("wind", x, y, "1", "0") for x, y in [(3, 0.3 - 1e-9), (1, 0.3), (2, 0.1 + 0.2)]
    ]
    points_df = create_local_dataframe(
        spark,
        rows,
        "measure string, x long, y double, event_parm1 string, event_parm2 string",
    )
    (chart,) = collect_records(build_chart_datasets(points_df, ["measure"]))
    assert chart["lowest"]["x"] == chart["highest"]["x"] == 1


def assert_downsampled(times, values, keep_mask, tolerance):
    def max_error(first, last):
        interpolated = np.interp(
            times[first:last],
            [times[first], times[last]],
            [values[first], values[last]],
        )
        return np.abs(values[first:last] - interpolated).max()

    kept_indices = np.flatnonzero(keep_mask)
    assert keep_mask[0] and keep_mask[-1]
    assert all(
        max_error(first, last) <= tolerance + 1e-6
        for first, last in pairwise(kept_indices)
    )
    assert all(
        max_error(first, last) > tolerance - 1e-6
        for first, last in zip(kept_indices, kept_indices[2:])
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 5), st.integers(-4, 4)), min_size=1, max_size=60)
)
def test_downsampling_drops_all_redundant_points_within_tolerance(deltas):
    times, values = np.cumsum(deltas, axis=0).T
    assert_downsampled(
        times, values, simplify_line(times, values.astype(float), 1.5), 1.5
    )


def test_simplified_series_stay_within_error_bound(spark, data_dir):
    catalog = TableFolder(spark, data_dir).catalog()
    rows = collect_records(charts.simplify_series(spark, data_dir).orderBy("bin_start"))
    for (measure, _), series_rows in group_rows(rows, *SERIES_KEY).items():
        times = np.array([row["bin_start"].timestamp() for row in series_rows])
        values = np.array([row["avg_value"] for row in series_rows])
        tolerance = (catalog[measure].domain_high - catalog[measure].domain_low) / 100
        assert_downsampled(
            times, values, [row.pop("kept") for row in series_rows], tolerance
        )
    means_sql = (
        "SELECT measure, series_id, bin_start, avg_value FROM hours WHERE span = 365"
    )
    assert_same_rows(rows, view_records(data_dir, means_sql))


@pytest.mark.parametrize("half_life_minutes", [360, 2])
def test_smoothing_matches_ewma_recurrence(spark, data_dir, half_life_minutes):
    means_sql = (
        "SELECT measure, series_id, bin_start, avg_value FROM hours WHERE span = 0"
    )
    expected = sorted(
        view_records(data_dir, means_sql), key=lambda row: row["bin_start"]
    )
    for series_rows in group_rows(expected, *SERIES_KEY).values():
        ewma = series_rows[0]["avg_value"]
        previous_time = series_rows[0]["bin_start"]
        for bin_row in series_rows:
            weight = 0.5 ** (
                (bin_row["bin_start"] - previous_time).total_seconds()
                / 60
                / half_life_minutes
            )
            ewma = weight * ewma + (1 - weight) * bin_row["avg_value"]
            previous_time = bin_row["bin_start"]
            bin_row["smoothed"] = ewma if abs(ewma) >= 1e-6 else 0.0
    assert_same_rows(
        collect_records(
            series.smoothed_series(spark, data_dir, f"{half_life_minutes}m")
        ),
        expected,
    )


def test_packed_and_unpacked_series_match(spark, odd_dir):
    cells_df = series.collect_series(spark, odd_dir)
    hourly_df = series.linear_derivative(spark, odd_dir)
    hourly_df = hourly_df.withColumnsRenamed(
        {"bin_start": "time", "min_value": "value"}
    )
    points_df = unnest_series(cells_df, SERIES_KEY).drop("point_no")
    assert_same_rows(
        collect_records(points_df),
        collect_records(hourly_df.select(*points_df.columns)),
    )
    rates_df = packed_derivative(cells_df, SERIES_KEY)
    assert_same_rows(
        collect_records(rates_df),
        collect_records(hourly_df.select(*rates_df.columns).dropna(subset="rate")),
    )


def test_continuation_cells_unpack_as_one_series(spark, odd_dir):
    unsplit_df = series.collect_series(spark, odd_dir, bin_width="1m")
    split_df = series.collect_series(spark, odd_dir, bin_width="1m", max_points=7)
    for unpack in (unnest_series, packed_derivative):
        assert collect_tuples(unpack(split_df, SERIES_KEY)) == collect_tuples(
            unpack(unsplit_df, SERIES_KEY)
        )
    for cells in group_rows(
        collect_records(split_df.orderBy("cell_no")), *SERIES_KEY
    ).values():
        assert [cell["cell_no"] for cell in cells] == list(range(1, len(cells) + 1))
        assert all(cell["point_count"] == 7 for cell in cells[:-1])


def test_splits_series_exceeding_max_cell_points(spark):
    readings_df = spark.range(MAX_CELL_POINTS + 5).selectExpr(
        "'wind' AS measure",
        "'a' AS series_id",
        "timestamp_seconds(id) AS time",
        "id / 2 AS value",
    )
    cells_df = collect_series(readings_df, BinGrid.over(ALL_TIME, "1s"))
    assert collect_tuples(
        cells_df, "cell_no", "points_before", "point_count", "previous_point.value"
    ) == [
        (1, 0, MAX_CELL_POINTS, None),
        (2, MAX_CELL_POINTS, 5, (MAX_CELL_POINTS - 1) / 2),
    ]
