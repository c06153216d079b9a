"""Time-block processing scales with the input by adding tasks rather than increasing task size."""

import re

import pytest

from tests.support import executed_plan, jan, readings_frame, collect_tuples
from tidegust import runtime
from tidegust.operators import blocks
from tidegust.operators.health import stuck_sensors


@pytest.mark.parametrize("rows_per_block", [1000, 30])
def test_partition_count_scales_with_row_count_with_or_without_skew(
    spark, monkeypatch, rows_per_block
):
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 4, raising=False)
    monkeypatch.setattr(blocks, "ROWS_PER_BLOCK", rows_per_block)
    readings = [("a", jan(day, hour), 5) for day in (1, 2, 2, 3) for hour in range(24)]
    stuck_sensors_df = stuck_sensors(readings_frame(spark, readings))

    assert collect_tuples(stuck_sensors_df) == [
        ("wind", "a", jan(1), jan(3, 23), 5, 72)
    ]
    partition_counts = re.findall(
        r"block#\d+, (\d+)\), REPARTITION_BY_NUM", executed_plan(stuck_sensors_df)
    )
    assert partition_counts and min(map(int, partition_counts)) >= len(readings) / 4
