"""Test the shuffle cost of ingesting a batch of readings."""

import pytest

from tests.support import actions, jan, readings_frame, shuffled_columns, collect_tuples
from tidegust import runtime
from tidegust.catalog import STANDARD_CATALOG
from tidegust.operators import joins
from tidegust.streaming.ingest import ReadingStream


@pytest.mark.parametrize("limit", [0, 100, 10_000])
def test_deduplicates_batch_with_one_shuffle(spark, tmp_path, monkeypatch, limit):
    """The limits allow broadcasting nothing, network-wide hour keys, or per-device hour keys."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 4, raising=False)
    initial_rows = [
        (series_id, jan(1, hour), 1)
        for series_id in (None, "a", "b")
        for hour in (0, 12, 23)
    ]
    new_rows = [("b", jan(1, 23), 2), ("c", jan(2), 1)]
    job = ReadingStream(spark, str(tmp_path), STANDARD_CATALOG)
    job._store(readings_frame(spark, initial_rows))
    with actions(spark) as plans:
        job._store(readings_frame(spark, [*initial_rows[::2], *new_rows, *new_rows]))

    assert (
        collect_tuples(job.read(), "series_id", "time", "value")
        == initial_rows + new_rows
    )
    assert (
        sum("value" in columns for plan in plans for columns in shuffled_columns(plan))
        == 1
    )
