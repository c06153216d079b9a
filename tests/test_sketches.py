"""Approximate aggregations stay within their documented error bounds."""

from tests.support import group_rows, collect_records, view_records
from tidegust.queries import readings

MONTH_START_SQL = (
    "date_trunc('month', make_timestamp(epoch_us({})))::DATE AS month_start"
)


def assert_quantile(estimate, values, probability, relative_error):
    assert estimate in values
    assert (
        sum(value < estimate for value in values)
        <= (probability + relative_error) * len(values) + 1
    )
    assert (
        sum(value <= estimate for value in values)
        >= (probability - relative_error) * len(values) - 1
    )


def test_approx_value_quantiles_within_error_bounds(spark, data_dir):
    exact_rows = view_records(
        data_dir,
        f"SELECT measure, {MONTH_START_SQL.format('time')}, value FROM readings",
    )
    exact_groups = group_rows(exact_rows, "measure", "month_start")
    approx_groups = group_rows(
        collect_records(readings.approx_value_quantiles(spark, data_dir)),
        "measure",
        "month_start",
    )
    assert approx_groups.keys() == exact_groups.keys()
    for group_key, rows in approx_groups.items():
        values = [row["value"] for row in exact_groups[group_key]]
        assert sorted(row["pct"] for row in rows) == [1, 5, 50, 95, 99]
        for row in rows:
            assert row["reading_count"] == len(values)
            assert_quantile(row["quantile_value"], values, row["pct"] / 100, 0.001)


def test_approx_arrival_lag_within_error_bounds(spark, data_dir):
    lag_sql = "(epoch_us(ingested_at) - epoch_us(time)) / 1e6 AS lag"
    exact_rows = view_records(
        data_dir,
        f"SELECT table_name, {MONTH_START_SQL.format('ingested_at')}, {lag_sql} FROM sensor_rows",
    )
    exact_groups = group_rows(exact_rows, "table_name", "month_start")
    approx_rows = collect_records(readings.approx_arrival_lag(spark, data_dir))
    assert len(approx_rows) == len(exact_groups)
    for row in approx_rows:
        lags = [
            record["lag"]
            for record in exact_groups[row["table_name"], row["month_start"]]
        ]
        assert (row["row_count"], row["max_lag"]) == (len(lags), max(lags))
        for days in (7, 30):
            assert row[f"over_{days}_days"] == sum(lag > days * 86400 for lag in lags)
        for percentile in (50, 90, 99):
            assert_quantile(row[f"lag_p{percentile}"], lags, percentile / 100, 0.005)


def test_approx_coverage_within_error_bounds(spark, data_dir):
    exact_sql = """
        SELECT measure, period, count(*) AS readings, count(DISTINCT [series_id]) AS series,
               count(DISTINCT (series_id, hour_no)) AS series_hours
        FROM (SELECT *, (DATE '1970-01-01' + day_no)::VARCHAR AS date,
                     unnest([date, date[:7], 'all']) AS period FROM readings)
        GROUP BY ALL
    """
    exact_groups = group_rows(view_records(data_dir, exact_sql), "measure", "period")
    approx_rows = collect_records(readings.approx_coverage(spark, data_dir))
    assert len(approx_rows) == len(exact_groups)
    for row in approx_rows:
        (expected,) = exact_groups[row["measure"], row["period"]]
        assert row["reading_count"] == expected["readings"]
        for metric in ("series", "series_hours"):
            assert row[f"{metric}_estimate"] >= 1
            assert abs(row[f"{metric}_estimate"] - expected[metric]) <= max(
                2, 0.05 * expected[metric]
            )
