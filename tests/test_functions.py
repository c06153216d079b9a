"""Test column functions against Python's exact arithmetic."""

import math
import random
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import jan, collect_records, collect_tuples, utc
from tidegust.functions import numbers, times
from tidegust.functions.exact import Total, six_places, slope
from tidegust.runtime import create_local_dataframe


def evaluate(spark, column_func, values, data_type="string"):
    df = create_local_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    result_df = df.select(column_func(F.col("value")).alias("result"))
    return [row["result"] for row in collect_records(result_df)]


def assert_cases(spark, column_func, cases, data_type="string"):
    assert dict(zip(cases, evaluate(spark, column_func, cases, data_type))) == cases


BAD_DURATIONS = [
    "0h",
    "-7d",
    "1 hour",
    "1H",
    "1.5h",
    "100000d",
    "1h\n",
    " 1h",
    "１h",
    "",
    None,
]


def test_duration_parsing_matches_in_python_and_spark(spark):
    valid_cases = {"1800s": 1800, "15m": 900, "001h": 3600, "99999d": 99999 * 86400}
    assert {
        text: times.parse_duration(text).total_seconds() for text in valid_cases
    } == valid_cases
    assert_cases(
        spark, times.duration_seconds, valid_cases | dict.fromkeys(BAD_DURATIONS)
    )


@pytest.mark.parametrize("duration", [*BAD_DURATIONS, 5, timedelta(0)])
def test_rejects_malformed_duration(duration):
    with pytest.raises(ValueError, match="duration"):
        times.parse_duration(duration)


def test_parse_instant_assumes_utc_without_timezone():
    assert times.parse_instant("2024-01-31") == jan(31)
    assert times.parse_instant(datetime(2024, 1, 31)) == jan(31)
    assert times.parse_instant("2024-01-31T02:00+02:00") == jan(31)
    assert times.parse_instant("now") > jan(31)


def test_bins_are_left_closed_and_epoch_aligned(spark):
    weekly_cases = {
        jan(4): jan(4),
        utc("2024-01-03 23:59:59.999999"): utc("2023-12-28"),
        utc("1969-12-31 23:00"): utc("1969-12-25"),
    }
    assert_cases(
        spark,
        lambda time: times.time_bin(time, 7 * times.DAY),
        weekly_cases,
        "timestamp",
    )
    date_cases = {
        jan(2): date(2024, 1, 2),
        utc("1969-12-31 23:59:59.5"): date(1969, 12, 31),
    }
    assert_cases(spark, times.utc_date, date_cases, "timestamp")


def test_time_range_limits_bin_count():
    assert times.TimeRange.trailing("30d", jan(31)).max_bins(times.HOUR) == 721
    assert times.TimeRange(jan(1, 23), jan(2, 1)).max_bins(times.DAY) == 2
    assert times.ALL_TIME.max_bins(times.HOUR) is None


def test_to_number_requires_full_match_and_finite_value(spark):
    valid_cases = {" 21 ": 21.0, "+3.5": 3.5, "1.2e+01": 12.0, "5.": 5.0, "-.5": -0.5}
    invalid_inputs = [
        "",
        ".",
        "NaN",
        "Infinity",
        "41F",
        "5d",
        "7,5",
        "２１",
        "1e999",
        "0x10",
        "\t1",
        "1\n",
        None,
    ]
    assert_cases(spark, numbers.to_number, valid_cases | dict.fromkeys(invalid_inputs))


def test_parses_leading_numbers(spark):
    decimal_cases = {
        "0.4in": 0.4,
        " -1e2x": -100.0,
        "3e": 3.0,
        "1.2.3": 1.2,
        "~3": None,
        "1e999": None,
    }
    assert_cases(spark, numbers.leading_number, decimal_cases)
    integer_cases = {"17.9": 17, "-3x": -3, "+007": 7, str(2**63): None, ".5": None}
    assert_cases(spark, numbers.leading_integer, integer_cases)
    rounding_cases = {
        "2 13:00": "2",
        "2.5": "3",
        "-2.5": "-3",
        "-0.4": "0",
        "1e40": "1" + "0" * 40,
    }
    edge_cases = {"1e-99999999": "0", "1e99999999": "NaN", "NULL": "NaN", None: "NaN"}
    assert_cases(spark, numbers.rounded_integer_text, rounding_cases | edge_cases)
    digits = "1234567890" * 4
    high_precision_cases = {
        f"+00{digits}1.49x": f"{digits}1",
        f"-{digits}99.5": f"-{digits[:-1]}100",
        "9" * 40 + ".5": "1" + "0" * 40,
        f".{digits}5e40": f"{digits[:-1]}1",
        f"{digits}449E-2": f"{digits}4",
    }
    assert_cases(spark, numbers.rounded_integer_text, high_precision_cases)


@pytest.mark.parametrize("threshold", ["steep", "1e999", math.nan, None, True])
def test_rejects_malformed_threshold(threshold):
    with pytest.raises(ValueError, match="threshold"):
        numbers.parse_threshold(threshold)


def test_values_round_half_away_from_zero_to_six_places(spark):
    cases = {0.0000005: 0.000001, -1.2345675: -1.234568, 20.1: 20.1, 1e305: 1e305}
    assert_cases(spark, six_places, cases, "double")
    assert str(evaluate(spark, six_places, [-0.0, -1e-9], "double")) == "[0.0, 0.0]"


def test_rate_at_threshold_compares_equal_despite_float_error(spark):
    assert (0.4 - 0.1) / 3 > 0.1
    assert evaluate(
        spark, lambda value: slope(value - 0.1, F.lit(3)), [0.4], "double"
    ) == [0.1]


def rounded_means(spark, groups):
    rows = [
        (group_id, float(value))
        for group_id, group in enumerate(groups)
        for value in group
    ]
    df = create_local_dataframe(spark, rows, "number int, value double")
    means_df = df.groupBy("number").agg(Total.of(F.col("value")).rounded_mean())
    return [mean for _, mean in collect_tuples(means_df)]


def decimal_means(groups):
    return [
        float((sum(group) / len(group)).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for group in groups
    ]


def test_rounded_mean_rounds_half_away_from_zero(spark):
    rng = random.Random(1)
    groups = [
        [
            Decimal(rng.randint(-(10**digits), 10**digits)) / 200
            for _ in range(rng.randint(1, 4))
        ]
        for digits in range(12)
        for _ in range(300)
    ]
    assert rounded_means(spark, groups) == decimal_means(groups)


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(st.lists(st.decimals(-(10**8), 10**8, places=6), min_size=1), min_size=5)
)
def test_rounded_mean_matches_decimal_arithmetic(spark, groups):
    assert rounded_means(spark, groups) == decimal_means(groups)


def test_rounded_mean_preserves_precision_over_millions_of_readings(spark):
    for delta, expected in [(0, 30000.01), (-0.000001, 30000.0)]:
        value = F.when(F.col("id") == 0, 30000.005 + delta).otherwise(30000.005)
        assert (
            spark.range(3_000_000).agg(Total.of(value).rounded_mean()).first()[0]
            == expected
        )


def test_extreme_values_lose_precision_instead_of_failing(spark):
    assert rounded_means(spark, [[1e307, 3e307], [1e30]]) == pytest.approx(
        [2e307, 1e30]
    )
