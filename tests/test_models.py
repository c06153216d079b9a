"""Tests for models, using brute-force references or accuracy on held-out data."""

import random
import statistics
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    jan,
    readings_frame,
    collect_records,
    collect_tuples,
)
from tidegust.functions.times import HOUR, MINUTE, TimeRange, timestamp_literal
from tidegust.models import baselines, channels, forecasts, light
from tidegust.queries.inputs import load_standard_readings
from tidegust.runtime import create_local_dataframe
from tidegust.schemas import READINGS_SCHEMA, SERIES_KEY

CHANNELS = ["watertemprt", "tds", "salinity", "ec"]


def reference_sigma_clip(values):
    """Sigma-clip values given in millionths using exact integer arithmetic and return summary statistics."""
    retained, iterations = values, 0
    while iterations < 10:
        n, total, sum_squares = (
            len(retained),
            sum(retained),
            sum(value * value for value in retained),
        )
        limit = 9 * n * (n * sum_squares - total * total)
        inliers = [
            value for value in retained if (n * value - total) ** 2 * (n - 1) <= limit
        ]
        if len(inliers) == n:
            break
        retained, iterations = inliers, iterations + 1
    return {
        "reading_count": len(values),
        "kept_count": len(retained),
        "round_count": iterations,
        "mean_value": float(Fraction(sum(retained), len(retained) * 10**6)),
        "stddev_value": statistics.stdev(retained) / 1e6 if len(retained) > 1 else None,
        "min_value": min(retained) / 1e6,
        "max_value": max(retained) / 1e6,
    }


@pytest.mark.parametrize("values_per_task", [0, 1000])
def test_sigma_clipping_edge_cases(spark, values_per_task):
    centre = 27_051_290_000
    series = {
        "single": [centre],
        "equal": [100_000] * 7,
        "exactly three deviations": [centre] * 17 + [centre - 10_000, centre + 10_000],
        "never settles": [0, 1] * 20 + [10**power for power in range(2, 15)],
    }
    readings_df = readings_frame(
        spark, [(name, jan(1), v / 1e6) for name in series for v in series[name]]
    )
    expected = [
        {"measure": "wind", "series_id": name, **reference_sigma_clip(series[name])}
        for name in series
    ]
    assert [row["round_count"] for row in expected] == [0, 0, 0, 10]
    assert_same_rows(
        collect_records(
            baselines.compute_clipped_baselines(
                readings_df, values_per_task=values_per_task
            )
        ),
        expected,
    )


def test_singular_series_is_skipped_and_exact_fit_has_zero_rmse(spark):
    rng, rows = random.Random(2), []
    for minute in range(80):
        a = 9000.0 if minute == 0 else round(rng.gauss(15000, 300), 2)
        b_by_series = {
            "free": rng.gauss(5, 1),
            "constant": 0.1,
            "tied": round(0.7 * a + 3, 6),
        }
        for series_id, b in b_by_series.items():
            time = jan(1) + minute * MINUTE
            rows += [("a", series_id, time, a, time), ("b", series_id, time, b, time)]
    readings_df = create_local_dataframe(spark, rows, READINGS_SCHEMA)
    outliers_df = channels.detect_multivariate_outliers(readings_df, ["a", "b"])
    assert collect_tuples(outliers_df, "series_id", "a") == [("free", 9000.0)]
    fits = {
        row["series_id"]: row
        for row in collect_records(channels.fit_calibration(readings_df, "a", "b"))
    }
    assert fits.keys() == {"free", "tied"}
    assert fits["tied"]["rmse"] < 1e-9 and fits["tied"]["slope"] == pytest.approx(0.7)


@pytest.mark.parametrize(
    ("measure", "predict", "column"),
    [
        (
            "watertemprt",
            lambda df: forecasts.forecast_daily_cycle(df, jan(24)),
            "forecast_value",
        ),
        (
            "wind",
            lambda df: forecasts.predict_sustained(df, 20, jan(24)),
            "probability",
        ),
    ],
)
def test_predictions_do_not_leak_future_data(
    spark, sample_dir, measure, predict, column
):
    readings_df = load_standard_readings(spark, sample_dir, measure)
    full, truncated = (
        dict(
            collect_tuples(
                predict(df).where(F.col("bin_start") == timestamp_literal(jan(24))),
                "series_id",
                column,
            )
        )
        for df in (
            readings_df,
            readings_df.where(F.col("time") < timestamp_literal(jan(24) + HOUR)),
        )
    )
    assert full and full == pytest.approx(truncated, rel=1e-6)


def test_predictions_handle_cold_start(spark):
    readings_df = readings_frame(spark, [("new", jan(25), 5), ("new", jan(25, 1), 19)])
    forecast_df = forecasts.forecast_daily_cycle(readings_df, jan(24))
    assert collect_tuples(forecast_df, "forecast_value") == [(5,), (19,)]
    predictions_df = forecasts.predict_sustained(readings_df, 20, jan(24))
    (_, low_wind_prob), (_, high_wind_prob) = collect_tuples(
        predictions_df, "bin_start", "probability"
    )
    assert 0 < low_wind_prob < high_wind_prob < 1


@pytest.mark.parametrize(
    "levels", [[0.1] * 3, [0.1, 0.1, 7.0], [0.0] * 50 + [1e-3, 1e3, 1e6, 1e9]]
)
def test_clusters_are_never_empty(spark, levels):
    profiles_df = create_local_dataframe(
        spark, [([level] * 8,) for level in levels], "profile array<double>"
    )
    labels = {
        label
        for (label,) in collect_tuples(
            light.cluster_profiles(profiles_df), "cluster_no"
        )
    }
    assert labels == set(range(min(4, len(set(levels)))))
