"""Run detection rules on a schedule and keep the event table in sync with the readings.

Each run recomputes a lookback window that overlaps the previous run, to pick up late-arriving
readings. A run's version is its as-of time, so reruns are idempotent and an older run never
overwrites a newer one.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import reduce
from itertools import batched
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegust.catalog import Catalog
from tidegust.functions.times import (
    EPOCH,
    Duration,
    Instant,
    TimeRange,
    timestamp_literal,
    to_micros,
    parse_duration,
    parse_instant,
)
from tidegust.operators.charts import build_chart_datasets, build_chart_envelopes
from tidegust.operators.rules import (
    MAX_DETECTIONS,
    Rule,
    Run,
    detect_events,
    require_distinct_kinds,
    iter_valid_rules,
)
from tidegust.plans.event_table import EventTable
from tidegust.plans.writes import WriteMetrics, now
from tidegust.runtime import ObservedMetrics, create_local_dataframe, materialize
from tidegust.schemas import EVENT_KIND, SERIES_KEY
from tidegust.sources.snapshots import StagedBatch
from tidegust.sources.tables import Tables

_RUNS_PER_SCAN = 10


def run_rules(
    tables: Tables,
    catalog: Catalog,
    rules: Iterable[Rule],
    target: EventTable,
    as_of: Instant = None,
) -> list[WriteMetrics]:
    """Detect events for the rules, upsert them into ``target`` and return metrics per write.

    Each batch of up to ``MAX_DETECTIONS`` rules shares one scan and one atomic write.
    """
    run = Run(parse_instant(as_of))
    reports = []
    for rule_batch in batched(rules, MAX_DETECTIONS):
        tracker = _RunWrite(rule_batch, run)
        (events,) = _detect_events_per_run(tables, catalog, rule_batch, [run], target)
        target.upsert(events, metrics=tracker.metrics)
        reports.append(tracker.report(events).logged(target))
    return reports


def run_rule_table(
    tables: Tables,
    catalog: Catalog,
    rules: DataFrame,
    target: EventTable,
    as_of: Instant = None,
) -> list[WriteMetrics]:
    """Run the rules in a manually maintained table. Invalid rules are logged and skipped."""
    return run_rules(tables, catalog, iter_valid_rules(rules, catalog), target, as_of)


def build_run_response(
    report: WriteMetrics, rule: Rule, catalog: Catalog, or_empty: bool = False
) -> DataFrame:
    """Build chart documents for one rule's events in a run, without rescanning the readings.

    With ``or_empty``, a rule with no events produces a single empty chart.
    """
    points = report.events.filter(F.col("rule_id") == rule.rule_id).withColumns(
        {"x": F.unix_millis("time"), "y": F.col("value")}
    )
    datasets = build_chart_datasets(points, SERIES_KEY)
    if or_empty and points.isEmpty():
        placeholder_df = create_local_dataframe(
            points.sparkSession, [(rule.measure,)], "measure string"
        )
        datasets = datasets.unionByName(placeholder_df, allowMissingColumns=True)
    return build_chart_envelopes(datasets, catalog)


def scheduled_run_times(
    start: Instant, end: Instant = None, every: Duration = "7d"
) -> list[datetime]:
    """Return the run times from ``start`` to ``end`` inclusive, at intervals of ``every``."""
    start, every = parse_instant(start), parse_duration(every)
    return [start + i * every for i in range((parse_instant(end) - start) // every + 1)]


def backfill_runs(
    tables: Tables,
    catalog: Catalog,
    rules: Sequence[Rule],
    target: EventTable,
    run_times: Iterable[Instant],
) -> list[WriteMetrics]:
    """Backfill the scheduled runs not yet committed to ``target``, oldest first.

    Each run reads only rows ingested by its as-of time. Several runs share one scan, but each is
    committed separately, so an interrupted job resumes from the first uncommitted run.
    """
    runs = [
        Run(time, F.col("ingested_at") <= timestamp_literal(time))
        for time in sorted(map(parse_instant, run_times))
    ]
    pending_runs = [
        run for run in runs if not target.has_reached({"schedule": run.version})
    ]
    reports = []
    for run_batch in batched(pending_runs, _RUNS_PER_SCAN):
        for run, events in zip(
            run_batch, _detect_events_per_run(tables, catalog, rules, run_batch, target)
        ):
            tracker = _RunWrite(rules, run)
            target.upsert(events, {"schedule": run.version}, tracker.metrics)
            reports.append(tracker.report(events).logged(target))
    return reports


def refresh_events(
    tables: Tables,
    catalog: Catalog,
    rules: Sequence[Rule],
    target: EventTable,
    as_of: Instant = None,
) -> WriteMetrics:
    """Recompute each rule's lookback, replacing older events and deleting any no longer detected.

    A lookback only partly covers its oldest day, so existing events on that day are preserved, as
    are events written by a later run. Partitions outside the lookbacks are never read.
    """
    run = Run(parse_instant(as_of))
    tracker = _RunWrite(rules, run)
    (events,) = _detect_events_per_run(tables, catalog, rules, [run], target)
    time_range = TimeRange.trailing(max(rule.lookback for rule in rules), run.as_of)
    is_stale = _in_recompute_scope(rules, run) & (F.col("version") < run.version)
    target.swap(time_range, is_stale, events, tracker.metrics)
    return tracker.report(events).logged(target)


class _RunWrite:
    """Track the start time and per-rule written event counts for one run's write.

    A histogram with one bin per rule gives exact counts in one aggregate for any number of rules.
    """

    def __init__(self, rules: Sequence[Rule], run: Run):
        self.started = now()
        self.rule_ids = [rule.rule_id for rule in rules]
        id_array = F.from_json(F.lit(json.dumps(self.rule_ids)), "array<bigint>")
        position = F.when(
            F.col("version") == run.version,
            F.array_position(id_array, F.col("rule_id")),
        )
        self.metrics = ObservedMetrics(
            bars=F.histogram_numeric(position * 1.0, F.lit(len(rules) + 2))
        )

    def report(self, events: StagedBatch) -> WriteMetrics:
        counts_by_rule = dict.fromkeys(self.rule_ids, 0)
        for position, count in self.metrics["bars"] or ():
            if round(position):
                counts_by_rule[self.rule_ids[round(position) - 1]] += round(count)
        return WriteMetrics(
            processed=events.count,
            ingested=sum(counts_by_rule.values()),
            start_time=self.started,
            ingested_per_rule=counts_by_rule,
            events=events.rows,
        )


def _detect_events_per_run(
    tables: Tables,
    catalog: Catalog,
    rules: Sequence[Rule],
    runs: Sequence[Run],
    target: EventTable,
) -> list[StagedBatch]:
    """Detect and materialize each run's events, batching rules into as few passes as possible."""
    if not rules:
        raise ValueError("there are no rules to run")
    require_distinct_kinds(rules)
    run_filters = [F.col("run_no") == run_no for run_no in range(len(runs))]
    counts = F.array(*map(F.count_if, run_filters))
    partitions = F.array(
        *(F.collect_set(F.when(in_run, target.partition)) for in_run in run_filters)
    )
    pass_results = []
    for rule_batch in batched(rules, max(MAX_DETECTIONS // len(runs), 1)):
        metrics = ObservedMetrics(counts=counts, partitions=partitions)
        events = materialize(
            metrics.on(detect_events(tables, catalog, rule_batch, runs))
        )
        run_stats = zip(run_filters, metrics["counts"], metrics["partitions"])
        pass_results.append(
            [
                StagedBatch(events.filter(in_run), n, set(names))
                for in_run, n, names in run_stats
            ]
        )
    return [reduce(add, staged_batches) for staged_batches in zip(*pass_results)]


def _in_recompute_scope(rules: Sequence[Rule], run: Run) -> Column:
    """Build a predicate for events that match a rule's kind and fall after its lookback start.

    One constant map lookup handles any number of rules. The measure filter is pushed down.
    """
    lookback_starts = {}
    for rule in rules:
        by_classification = lookback_starts.setdefault(rule.event_type, {})
        by_measure = by_classification.setdefault(rule.event_classification, {})
        by_measure[rule.measure] = to_micros(run.as_of - rule.lookback - EPOCH)
    start = F.from_json(
        F.lit(json.dumps(lookback_starts)),
        "map<string, map<string, map<string, bigint>>>",
    )
    for col_name in EVENT_KIND:
        start = F.try_element_at(start, col_name)
    is_rule_measure = F.col("measure").isin(sorted({rule.measure for rule in rules}))
    return is_rule_measure & (F.unix_micros("time") > start).eqNullSafe(True)
