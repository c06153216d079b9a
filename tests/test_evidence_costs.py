"""Test the shuffle cost of joining events to readings when events exceed the broadcast limit."""

import pytest

from tests.support import (
    executed_plan,
    jan,
    readings_frame,
    shuffled_columns,
    collect_tuples,
)
from tidegust.functions.times import epoch_millis
from tidegust.operators import joins
from tidegust.operators.events import event_evidence
from tidegust.runtime import create_local_dataframe

EVENT_SCHEMA = (
    "event_type string, event_classification string, measure string, series_id string, "
    "time timestamp, version bigint"
)


@pytest.mark.parametrize("limit", [300, 1000])
def test_shuffles_readings_only_for_per_series_events(spark, monkeypatch, limit):
    """The network-wide event fits both broadcast limits; the station-day hashes fit only one."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    series_days = [(None, 2), *(("a", day) for day in range(2, 30))]
    event_rows = [
        ("threshold", "high", "wind", series_id, jan(day), epoch_millis(jan(2)))
        for series_id, day in series_days
    ]
    times = [jan(1, 22, 59), jan(1, 23), jan(2), jan(2, 23, 59), jan(3)]
    readings = [
        (series_id, time, i)
        for series_id in ("a", "b", None)
        for i, time in enumerate(times)
    ]
    summary_df = event_evidence(
        create_local_dataframe(spark, event_rows, EVENT_SCHEMA),
        readings_frame(spark, readings),
    )

    assert collect_tuples(
        summary_df.drop("event_type", "event_classification", "measure")
    ) == [
        (None, jan(2), 9, 3, 1, 3),
        ("a", jan(2), 3, 1, 1, 3),
        ("a", jan(3), 2, 2, 3, 4),
        *(("a", jan(day), 0, 0, None, None) for day in range(4, 30)),
    ]
    plan = executed_plan(summary_df)
    assert "LeftSemi" in plan
    assert [
        columns for columns in shuffled_columns(plan) if "ingested_at" in columns
    ] == [{"measure", "series_id", "block", "read_at", "value", "ingested_at"}]
