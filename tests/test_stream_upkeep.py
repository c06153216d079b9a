"""Tests for updating a streaming job's rules without a replay, and for state eviction."""

import random
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    jan,
    collect_records,
    stopping_at,
    collect_tuples,
    write_rows,
)
from tidegust.catalog import STANDARD_CATALOG
from tidegust.functions.times import timestamp_literal
from tidegust.operators.rules import STANDARD_RULES, Rule, Run, detect_events
from tidegust.sources.tables import TableFolder
from tidegust.streaming import hits
from tidegust.streaming.detectors import RuleStream
from tidegust.streaming.feeds import read_live_feeds
from tidegust.streaming.settings import StreamSettings

WIND_RULE = STANDARD_RULES[0]
GUST_RULE = Rule(3, "rate", "wind", "1h", "20d", 5, "rateofchange", "high")


class StreamHarness:
    """Test harness that writes a wind feed and restarts the streaming job for each run."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder

    def add(self, readings):
        feed_dir = self.folder / "weather_data.parquet"
        rows = [
            (time, series, "wind", str(value), jan(31))
            for series, time, value in readings
        ]
        write_rows(
            feed_dir / f"{len(list(feed_dir.glob('*')))}.parquet", "weather_data", rows
        )

    def job(self, rules, as_of=jan(31), **options):
        job_dir = f"{self.folder}/job"
        return RuleStream(
            self.spark, job_dir, STANDARD_CATALOG, rules, as_of, **options
        )

    def run(self, rules, **options):
        """Process all available input and return the events and each micro-batch's progress."""
        job = self.job(rules, **options)
        query = job.start(
            read_live_feeds(TableFolder(self.spark, str(self.folder)), job.inputs)
        )
        query.awaitTermination()
        return job.read(), query.recentProgress

    def assert_like_batch(self, events_df, rules):
        tables = TableFolder(self.spark, str(self.folder))
        batch_df = detect_events(tables, STANDARD_CATALOG, rules, [Run(jan(31))])
        assert_same_rows(
            collect_records(events_df.drop("version")),
            collect_records(batch_df.drop("version", "run_no")),
        )


@pytest.fixture
def service(spark, tmp_path, monkeypatch):
    """Return a harness with five-bin state blocks, so most deltas and durations cross a block boundary."""
    monkeypatch.setattr(hits, "BINS_PER_STATE", 5)
    return StreamHarness(spark, tmp_path)


def random_wind_readings(seed, days):
    rng = random.Random(seed)
    return [
        (rng.choice(["a", "b", None]), jan(rng.choice(days), rng.randrange(24)), value)
        for value in rng.choices([0, 20, 25.005, 60, 300], k=60)
    ]


def test_retuned_rules_apply_retroactively_without_replay(service):
    removed_rule = replace(
        WIND_RULE, rule_id=4, threshold=5, event_classification="breeze"
    )
    service.add(random_wind_readings(1, [12, 13, 20]))
    initial_df, _ = service.run([WIND_RULE, GUST_RULE, removed_rule])

    added_rule = replace(
        GUST_RULE, rule_id=0, threshold=100, event_classification="severe"
    )
    rules = [
        added_rule,
        replace(WIND_RULE, threshold=50, event_classification="gale"),
        GUST_RULE,
    ]
    retuned_df, recent_progress = service.run(rules, retune=True)
    assert sum(progress.numInputRows for progress in recent_progress) == 0
    service.assert_like_batch(retuned_df, rules)
    ((initial_version,),) = collect_tuples(initial_df.select("version").distinct())
    version_changes = collect_tuples(
        retuned_df.select("rule_id", retuned_df.version > initial_version).distinct()
    )
    assert version_changes == [(0, True), (1, True), (3, False)]

    service.add(random_wind_readings(2, [13, 15]))
    service.assert_like_batch(service.run(rules)[0], rules)


@pytest.mark.parametrize("finished_batches", [0, 1])
def test_retune_rolls_back_incomplete_batch_and_recovers_from_crash(
    service, finished_batches
):
    if finished_batches:
        service.add(random_wind_readings(3, [12, 13]))
        service.run([WIND_RULE])
    service.add(random_wind_readings(4, [13, 14]))
    with stopping_at(1, after=True), pytest.raises(StreamingQueryException):
        service.run([WIND_RULE])
    previous_max_version = max(
        collect_tuples(service.job([WIND_RULE]).read(), "version")
    )

    rules = [replace(WIND_RULE, threshold=50, event_classification="gale")]
    with stopping_at(2), pytest.raises(SimulatedCrash):
        service.run(rules, retune=True)
    events_df, _ = service.run(rules)
    service.assert_like_batch(events_df, rules)
    assert min(collect_tuples(events_df, "version")) > previous_max_version


def test_retune_rejects_rules_that_need_bins_missing_from_state(service):
    assert service.job([WIND_RULE]).as_of == jan(31)
    for rules in [
        [WIND_RULE, GUST_RULE],
        [replace(WIND_RULE, bin_width="2h")],
        [replace(WIND_RULE, lookback="31d")],
    ]:
        with pytest.raises(ValueError, match="bins for other rules"):
            service.job(rules, retune=True).start({})
    for options in [{"as_of": jan(31)}, {"as_of": None, "retune": True}]:
        with pytest.raises(ValueError, match="a job that forgets"):
            service.job([WIND_RULE], forget_after="1d", **options)


def test_evicting_expired_bins_preserves_events_and_durations(service, monkeypatch):
    monkeypatch.setattr(StreamSettings, "first_start", lambda *_: jan(3))

    def run_on_day(day):
        monkeypatch.setattr(hits, "batch_time", lambda: timestamp_literal(jan(day)))
        events_df, recent_progress = service.run(
            [replace(WIND_RULE, lookback="2d")], as_of=None, forget_after="3d"
        )
        dropped_count = recent_progress[0].observedMetrics["forgotten"]["readings"]
        return (
            events_df,
            dropped_count,
            recent_progress[-1].stateOperators[0].numRowsTotal,
        )

    service.add([(series, jan(2, hour), 30) for series in "ab" for hour in (1, 2)])
    assert run_on_day(3)[1:] == (0, 2)
    # This reading is outside the lookback window but still within the state retention period.
    service.add([("b", jan(2, 2), 50)])
    assert run_on_day(6)[1:] == (0, 2)
    service.add([("a", jan(19, 2), 40)])
    events_df, *counts = run_on_day(20)
    assert counts == [0, 1]
    service.assert_like_batch(events_df, [WIND_RULE])
    daily_events = collect_tuples(events_df, "time", "value", "event_parm1")
    assert daily_events == [(jan(2), 35, "NaN"), (jan(19), 40, "17")]

    service.add([("a", jan(2, hour), 90) for hour in (1, 2)])
    final_events_df, *counts = run_on_day(20)
    assert counts == [2, 1] and collect_tuples(final_events_df) == collect_tuples(
        events_df
    )
