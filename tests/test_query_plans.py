"""Tests for the structure of physical query plans, which determines how the queries scale."""

import re
from dataclasses import replace

import pytest

from tests.support import executed_plan, jan
from tidegust.catalog import STANDARD_CATALOG
from tidegust.operators import rules
from tidegust.queries import all_queries
from tidegust.sources.tables import TableFolder


def parse_plan_operators(plan):
    return re.findall(
        r"[-:] (?:\* )?(\w[\w ]*?) +\(\d+\)", plan.split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize(
    ("name", "scans", "shuffles"),
    [
        ("scan_measures", 3, 0),
        ("packed_derivative", 1, 0),
        ("rate_of_change_events", 1, 2),
        ("sustained_bins", 1, 2),
        ("tune_wind_thresholds", 1, 2),
        ("preview_events", 1, 3),
        ("storm_days", 1, 4),
        ("event_revisions", 1, 1),
        ("stuck_sensors", 3, 2),
        ("event_evidence", 3, 1),
        ("rain_chart_envelope", 1, 2),
        ("classify_bands", 3, 0),
        ("bin_rollups", 3, 2),
        ("parse_kv_lines", 1, 1),
        # Two of these shuffles exchange only one row per block of a series.
        ("binned_average", 3, 4),
        ("interpolate_gaps", 3, 4),
        ("smoothed_series", 3, 4),
        ("reporting_gaps", 3, 4),
        ("daily_rain_totals", 1, 5),
        ("logger_probe_agreement", 2, 4),
    ],
)
def test_plan_has_expected_scans_and_shuffles_and_no_slow_operators(
    spark, odd_dir, name, scans, shuffles
):
    operators = parse_plan_operators(executed_plan(all_queries()[name](spark, odd_dir)))
    assert (operators.count("Scan parquet"), operators.count("Exchange")) == (
        scans,
        shuffles,
    )
    assert not [
        op for op in operators if re.search("Python|Pandas|Cartesian|NestedLoop", op)
    ]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, odd_dir):
    plan = executed_plan(all_queries()["sustained_threshold_events"](spark, odd_dir))
    pushed_filters = re.search("PushedFilters: (.*)", plan)[1]
    assert all(
        predicate in pushed_filters
        for predicate in (
            "measure_name,wind",
            "GreaterThanOrEqual(time",
            "LessThanOrEqual(time",
        )
    )
    assert "ingested_at" not in re.search("ReadSchema: (.*)", plan)[1]


def test_readings_are_binned_once_for_multiple_thresholds(spark, odd_dir, monkeypatch):
    input_counts = []
    original_bin_steps = rules.bin_steps

    def spy_bin_steps(readings_df, grid):
        input_counts.append(readings_df.count())
        return original_bin_steps(readings_df, grid)

    monkeypatch.setattr(rules, "bin_steps", spy_bin_steps)
    wind_rule = rules.STANDARD_RULES[0]
    threshold_rules = [
        replace(wind_rule, rule_id=n, threshold=n, event_classification=f"{n}")
        for n in range(50)
    ]
    for selected_rules in (threshold_rules[:1], threshold_rules):
        tables = TableFolder(spark, odd_dir)
        rules.detect_events(
            tables, STANDARD_CATALOG, selected_rules, [rules.Run(jan(31))]
        )
    assert input_counts[0] == input_counts[1] > 0


def test_top_events_are_limited_before_shuffle(spark, odd_dir):
    plan = executed_plan(all_queries()["top_events"](spark, odd_dir))
    assert re.search(r"row_number\(\), 10, Partial", plan)
