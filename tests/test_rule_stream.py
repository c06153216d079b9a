"""Tests for parity between the streaming and scheduled batch jobs with late data, restarts and invalid config."""

import logging
import random
from dataclasses import replace
from datetime import timedelta

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    jan,
    collect_records,
    sql_records,
    collect_tuples,
    write_rows,
    write_tables,
)
from tidegust.catalog import STANDARD_CATALOG
from tidegust.cli import main
from tidegust.functions.exact import Total, rounded_means
from tidegust.operators.rules import STANDARD_RULES, Rule, Run, detect_events
from tidegust.plans.event_table import EventTable
from tidegust.plans.writes import now
from tidegust.queries import detection, streams
from tidegust.queries.sql import load_query_sql
from tidegust.runtime import create_local_dataframe
from tidegust.sources.tables import TableFolder
from tidegust.streaming import hits
from tidegust.streaming.detectors import RuleStream
from tidegust.streaming.feeds import read_live_feeds

WIND_RULE = STANDARD_RULES[0]


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that appends wind readings to the source, restarts the job and returns its events."""

    def append_and_run(rules, *readings, as_of=jan(31), **options):
        source_dir = tmp_path / "weather_data.parquet"
        rows = [
            (time, series_id, "wind", str(value), jan(31))
            for series_id, time, value in readings
        ]
        write_rows(
            source_dir / f"{len(list(source_dir.glob('*')))}.parquet",
            "weather_data",
            rows,
        )
        job = RuleStream(
            spark, f"{tmp_path}/job", STANDARD_CATALOG, rules, as_of, **options
        )
        return job.drain(read_live_feeds(TableFolder(spark, str(tmp_path)), job.inputs))

    return append_and_run


def test_stream_output_matches_scheduled_job(spark, data_dir, caplog):
    with caplog.at_level(logging.WARNING, "tidegust"):
        actual = collect_records(streams.stream_rules(spark, data_dir))
    expected = sql_records(data_dir, load_query_sql("run_rules"))
    assert all(row.pop("version") for row in actual + expected)
    assert_same_rows(actual, expected)
    assert any(message.endswith("bad_bin_width") for message in caplog.messages)


def test_stream_matches_batch_after_each_append(spark, tmp_path, deliver, monkeypatch):
    """Use five bins per state block so that most steps and durations cross a block boundary."""
    monkeypatch.setattr(hits, "BINS_PER_STATE", 5)
    rules = [
        WIND_RULE,
        replace(WIND_RULE, rule_id=2, threshold=59.99, event_classification="severe"),
        Rule(3, "rate", "wind", "1h", "20d", 5, "rateofchange", "high"),
        Rule(4, "sustained", "wind", "7h", "500h", 30, "threshold", "slow"),
    ]
    rng, previous = random.Random(8), {}
    for days in [(10, 11), (20, 11), (15, 21, 10), (2, 11, 20)]:
        new_readings = [
            (
                rng.choice(["a", "b", None]),
                jan(rng.choice(days), rng.randrange(24)),
                value,
            )
            for value in rng.choices([0, 20, 25.005, 60, 300], k=50)
        ]
        events_df = deliver(rules, *new_readings, buckets=2)
        tables = TableFolder(spark, str(tmp_path))
        batch_df = detect_events(tables, STANDARD_CATALOG, rules, [Run(jan(31))])
        assert_same_rows(
            collect_records(events_df.drop("version")),
            collect_records(batch_df.drop("version", "run_no")),
        )

        current = {
            (row["rule_id"], row["series_id"], row["time"]): row
            for row in collect_records(events_df)
        }
        for key in current.keys() & previous.keys():
            assert (
                current[key] == previous[key]
                or current[key]["version"] > previous[key]["version"]
            )
        previous = current


@pytest.fixture
def state_in_rocksdb(spark):
    config_key = "spark.sql.streaming.stateStore.providerClass"
    package = "org.apache.spark.sql.execution.streaming.state"
    spark.conf.set(config_key, f"{package}.RocksDBStateStoreProvider")
    yield
    spark.conf.unset(config_key)


def test_retracting_extreme_hit_does_not_lose_precision(deliver, state_in_rocksdb):
    normal_readings = [("a", jan(5, hour), 20.25) for hour in (1, 2)]
    extreme_readings = [("b", jan(5, 1), 30), ("b", jan(5, 2), 1e300)]
    assert collect_tuples(
        deliver([WIND_RULE], *normal_readings, *extreme_readings), "value"
    ) == [(pytest.approx(5e299),)]
    assert collect_tuples(deliver([WIND_RULE], ("b", jan(5, 1), 0)), "value") == [
        (20.25,)
    ]
    reclassified_df = deliver(
        [replace(WIND_RULE, event_classification="fresh")], retune=True
    )
    assert collect_tuples(reclassified_df, "event_classification", "value") == [
        ("fresh", 20.25)
    ]


def test_restart_with_changed_config_is_rejected(spark, tmp_path):
    def get_stream_as_of(rules, as_of):
        return RuleStream(spark, str(tmp_path), STANDARD_CATALOG, rules, as_of).as_of

    assert (
        get_stream_as_of([WIND_RULE], None)
        == get_stream_as_of([WIND_RULE], "now")
        < now()
    )
    for rules, as_of in [
        ([replace(WIND_RULE, threshold=21)], None),
        ([WIND_RULE], jan(31)),
    ]:
        with pytest.raises(ValueError, match="other rules"):
            get_stream_as_of(rules, as_of)


@pytest.mark.parametrize("options", [[], ["--forget-after", "7d"]])
def test_cli_follow_uses_current_time_and_tolerates_empty_source(
    spark, tmp_path, options
):
    rule_rows = [
        (1, "sustained", "wind", "1h", "2d", "20", "threshold", "high"),
        (2, "rate", "salinity", "1h", "2d", "450", "rateofchange", "high"),
    ]
    catalog_rows = collect_tuples(STANDARD_CATALOG.to_frame(spark))
    base_dir = write_tables(
        tmp_path, measure_catalog=catalog_rows, detection_rules=rule_rows
    )
    (tmp_path / "water_quality.parquet").mkdir()
    wind_by_offset = {-100: "90", -99: "90", -3: "25", 1: "35"}
    rows = [
        (now() + timedelta(hours=offset), "a", "wind", wind_by_offset[offset], now())
        for offset in wind_by_offset
    ]
    write_rows(tmp_path / "weather_data.parquet" / "0.parquet", "weather_data", rows)
    main(
        ["follow", "rules", "--data", base_dir, "--output", f"{base_dir}/job", *options]
    )
    assert collect_tuples(
        EventTable(spark, f"{base_dir}/job/events").read(), "rule_id", "value"
    ) == [(1, 35)]


def test_streaming_query_accepts_detector_settings(spark, odd_dir):
    settings = {
        "measure": "watertemprt",
        "bin_width": "90m",
        "lookback": "500h",
        "threshold": 0.1,
    }
    expected = collect_records(
        detection.rate_of_change_events(spark, odd_dir, **settings)
    )
    assert expected
    assert_same_rows(
        collect_records(streams.stream_rate_events(spark, odd_dir, **settings)),
        expected,
    )


def test_streaming_mean_rounding_matches_batch(spark):
    rng = random.Random(3)
    totals = [
        (
            rng.randint(1, 8),
            float(rng.randint(-50, 50) * magnitude),
            float(rng.randint(-99, 99) * 5000),
        )
        for magnitude in (0, 1, 10**9, 10**30)
        for _ in range(500)
    ]
    schema = "reading_count long, sum_whole double, sum_millionths double"
    totals_df = create_local_dataframe(spark, totals, schema)
    spark_means = (
        totals_df.select(Total.stored().rounded_mean()).toArrow()[0].to_pylist()
    )
    assert rounded_means(*np.array(totals).T).tolist() == spark_means
