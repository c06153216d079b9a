"""Validate detection rules and evaluate multiple rules in a single pass over the readings."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegust.catalog import Catalog
from tidegust.functions.exact import Total
from tidegust.functions.numbers import parse_threshold, to_number
from tidegust.functions.times import (
    DAY,
    SECOND,
    Duration,
    Instant,
    TimeRange,
    timestamp_literal,
    duration_seconds,
    epoch_millis,
    to_micros,
    parse_duration,
    parse_instant,
    add_duration,
    time_bin,
)
from tidegust.operators import detectors
from tidegust.operators.bins import BinGrid, bin_steps
from tidegust.runtime import create_local_dataframe
from tidegust.schemas import EVENT_COLUMNS, EVENT_KIND
from tidegust.sources.readings import scan_measures
from tidegust.sources.tables import Tables

log = logging.getLogger(__name__)

DETECTORS = ("sustained", "rate")

# Maximum number of (rule, run) pairs per pass, which bounds the broadcast size.
MAX_DETECTIONS = 10_000

# Rules that differ only in detector, threshold or labels share a binning configuration.
_BINNING_SCHEMA = (
    "binning int, run_no int, measure string, step bigint, range_start timestamp, "
    "range_end timestamp"
)
_DETECTION_SCHEMA = (
    "detection int, binning int, run_no int, rule_id bigint, measure string, is_rate boolean, "
    "threshold double, event_type string, event_classification string, measure_name string, "
    "version bigint"
)


@dataclass(frozen=True)
class Rule:
    """A detection rule and its event labels. Durations and the threshold may be strings."""

    rule_id: int
    detector: str
    measure: str
    bin_width: Duration
    lookback: Duration
    threshold: float | str
    event_type: str
    event_classification: str

    def __post_init__(self) -> None:
        if self.detector not in DETECTORS:
            raise ValueError(f"rule {self.rule_id}: unknown detector {self.detector!r}")
        if not self.event_type or not self.event_classification:
            raise ValueError(
                f"rule {self.rule_id}: an event type and classification are required"
            )
        object.__setattr__(self, "bin_width", parse_duration(self.bin_width))
        object.__setattr__(self, "lookback", parse_duration(self.lookback))
        object.__setattr__(self, "threshold", parse_threshold(self.threshold))

    @property
    def event_kind(self) -> tuple[str, str, str]:
        """The event key fields determined by this rule."""
        return self.event_type, self.event_classification, self.measure

    def time_range(self, as_of: Instant) -> TimeRange:
        return TimeRange.trailing(self.lookback, as_of)


# Rules for the scheduled job: sustained wind above 20 mph, and rainfall above 15 hundredths of
# an inch per hour.
STANDARD_RULES = (
    Rule(1, "sustained", "wind", "1h", "30d", 20, "threshold", "high"),
    Rule(2, "rate", "rain", "1h", "365d", 15, "rateofchange", "high"),
)


@dataclass(frozen=True)
class Run:
    """One evaluation of the rules: the lookback end time and an optional filter on readings."""

    as_of: datetime
    sees: Column | None = None

    @property
    def version(self) -> int:
        return epoch_millis(self.as_of)


def validate_rules(
    rules: DataFrame, catalog: Catalog, as_of: Instant = None
) -> DataFrame:
    """Add a ``status`` column to a rule table: ``'ok'``, or the name of the first failed check.

    If several valid rules produce the same event kind, only the one with the lowest ID is ok.
    Rules that are ok also get ``bin_seconds``, ``lookback_seconds``, ``threshold_value`` and
    ``range_start``.
    """
    lookback = duration_seconds("lookback")
    parsed_columns = {
        "bin_seconds": duration_seconds("bin_width"),
        "lookback_seconds": lookback,
        "threshold_value": to_number(F.col("threshold")),
        "range_start": F.timestamp_micros(
            F.unix_micros(timestamp_literal(parse_instant(as_of)))
            - lookback * to_micros(SECOND)
        ),
    }
    checks = {
        "unknown_detector": F.col("detector").isin(*DETECTORS),
        "unknown_measure": F.col("measure").isin(catalog.names),
        "bad_bin_width": parsed_columns["bin_seconds"].isNotNull(),
        "bad_lookback": lookback.isNotNull(),
        "bad_threshold": parsed_columns["threshold_value"].isNotNull(),
        "missing_label": (F.col("event_type") != "")
        & (F.col("event_classification") != ""),
    }
    error = F.coalesce(
        *(F.when(~passed.eqNullSafe(True), name) for name, passed in checks.items())
    )
    first_rule_per_kind = (
        rules.filter(error.isNull())
        .groupBy(*EVENT_KIND)
        .agg(F.min("rule_id").alias("rule_id"))
        .select("rule_id", F.lit("ok").alias("status"))
    )
    is_ok = F.col("status") == "ok"
    return (
        rules.join(first_rule_per_kind, "rule_id", "left")
        .withColumn("status", F.coalesce("status", error, F.lit("duplicate_key")))
        .withColumns(
            {name: F.when(is_ok, value) for name, value in parsed_columns.items()}
        )
    )


def iter_valid_rules(rules: DataFrame, catalog: Catalog) -> Iterator[Rule]:
    """Yield the valid rules from a manually maintained table, logging why others are skipped."""
    for row in validate_rules(rules, catalog).toLocalIterator():
        if row.status != "ok":
            log.warning("skipping rule %s: %s", row.rule_id, row.status)
            continue
        yield Rule(
            row.rule_id,
            row.detector,
            row.measure,
            row.bin_seconds * SECOND,
            row.lookback_seconds * SECOND,
            row.threshold_value,
            row.event_type,
            row.event_classification,
        )


def detect_events(
    tables: Tables, catalog: Catalog, rules: Sequence[Rule], runs: Sequence[Run]
) -> DataFrame:
    """Detect events for every rule and run, tagged with a zero-based ``run_no`` and ``rule_id``.

    Rules are joined to the readings as rows, so each table is scanned once and the query plan
    does not grow with the number of rules. Readings are binned once per measure, bin width and
    time range, and thresholds are applied only to the resulting bins.
    """
    if not 0 < len(rules) * len(runs) <= MAX_DETECTIONS:
        raise ValueError(f"one pass takes 1 to {MAX_DETECTIONS} pairs of rule and run")
    require_distinct_kinds(rules)

    run_times = [run.as_of for run in runs]
    readings = scan_lookback_readings(
        tables, catalog, rules, min(run_times), max(run_times)
    )
    binnings, detections = (
        F.broadcast(create_local_dataframe(readings.sparkSession, rows, schema))
        for rows, schema in zip(
            _build_rule_settings(catalog, rules, runs),
            (_BINNING_SCHEMA, _DETECTION_SCHEMA),
        )
    )

    is_visible = F.col("time").between(F.col("range_start"), F.col("range_end"))
    for run_no, run in enumerate(runs):
        if run.sees is not None:
            is_visible &= (F.col("run_no") != run_no) | run.sees
    max_bins = max(
        rule.time_range(run.as_of).max_bins(rule.bin_width)
        for rule in rules
        for run in runs
    )
    grid = BinGrid("step", ("binning", "step", "series_id"), max_bins)
    steps = bin_steps(readings.join(binnings, "measure").filter(is_visible), grid)

    threshold = F.col("threshold")
    hits = steps.join(detections, "binning").filter(
        by_detector(detectors.is_sustained(threshold), detectors.is_rising(threshold))
    )
    detection_grid = replace(grid, keys=(*grid.keys, "detection"))
    return _aggregate_daily_events(detectors.with_durations(hits, detection_grid))


def require_distinct_kinds(rules: Sequence[Rule]) -> None:
    if len({rule.event_kind for rule in rules}) < len(rules):
        raise ValueError(
            "two rules with the same labels and measure would overwrite each other"
        )


def late_data_impact(
    tables: Tables,
    catalog: Catalog,
    rules: Sequence[Rule],
    as_of: Instant = None,
    allowed_lateness: Duration = "1h",
    tolerance: float = 1e-6,
) -> DataFrame:
    """Compare events detected from on-time rows with events detected from all rows.

    ``status`` indicates whether late-arriving rows ``added``, ``removed`` or ``changed`` an event,
    or left it the ``same``.
    """
    as_of = parse_instant(as_of)
    is_on_time = F.col("ingested_at") <= add_duration(
        "time", parse_duration(allowed_lateness)
    )
    events = detect_events(tables, catalog, rules, [Run(as_of, is_on_time), Run(as_of)])

    def value_for_run(run_no: int, column: str) -> Column:
        return F.max(F.when(F.col("run_no") == run_no, F.col(column)))

    comparison = events.groupBy(*EVENT_KIND, "series_id", "time").agg(
        value_for_run(0, "value").alias("prompt_value"),
        value_for_run(1, "value").alias("final_value"),
        value_for_run(0, "event_parm1").alias("prompt_parm1"),
        value_for_run(1, "event_parm1").alias("final_parm1"),
    )
    value_changed = F.abs(F.col("final_value") - F.col("prompt_value")) > tolerance
    return comparison.withColumn(
        "status",
        F.when(F.col("prompt_value").isNull(), "added")
        .when(F.col("final_value").isNull(), "removed")
        .when(
            value_changed | (F.col("prompt_parm1") != F.col("final_parm1")), "changed"
        )
        .otherwise("same"),
    )


def by_detector(sustained: Column, rate: Column) -> Column:
    """Return ``rate`` for rows where ``is_rate`` is true, and ``sustained`` otherwise."""
    return F.when(F.col("is_rate"), rate).otherwise(sustained)


def _aggregate_daily_events(hits: DataFrame) -> DataFrame:
    """Aggregate hits into daily events: network-wide for sustained hits, per series for rate."""
    value = by_detector(
        Total.of(F.col("avg_value")).mean(), F.sum("rate") * detectors.RATE_SCALE
    )
    event_parm = by_detector(
        detectors.duration_parm(F.sum("duration_seconds")), F.lit(detectors.RATE_PARM)
    )
    return (
        hits.groupBy(
            "run_no",
            "rule_id",
            "is_rate",
            *EVENT_KIND,
            "measure_name",
            "version",
            by_detector(F.lit(None), F.col("series_id")).alias("series_id"),
            time_bin("bin_start", DAY).alias("time"),
        )
        .agg(value.alias("value"), event_parm.alias("event_parm1"))
        .withColumn("event_parm2", F.lit(detectors.SPARE_PARM))
        .select("run_no", "rule_id", *EVENT_COLUMNS)
    )


def scan_lookback_readings(
    tables: Tables,
    catalog: Catalog,
    rules: Sequence[Rule],
    min_as_of: datetime,
    max_as_of: datetime | None,
) -> DataFrame:
    """Scan each table over its rules' lookbacks for all runs from ``min_as_of`` to ``max_as_of``."""
    rules_by_table = defaultdict(list)
    for rule in rules:
        rules_by_table[catalog[rule.measure].table_name].append(rule)
    scans = [
        scan_measures(
            tables,
            catalog.only(*(rule.measure for rule in table_rules)),
            TimeRange(
                min_as_of - max(rule.lookback for rule in table_rules), max_as_of
            ),
        )
        for table_rules in rules_by_table.values()
    ]
    return reduce(DataFrame.unionByName, scans)


def _build_rule_settings(
    catalog: Catalog, rules: Sequence[Rule], runs: Sequence[Run]
) -> tuple[list, list]:
    """Build the distinct binning rows and one detection row per (rule, run) pair."""
    binning_ids, detections = {}, []
    for run_no, run in enumerate(runs):
        for rule in rules:
            time_bounds = (run.as_of - rule.lookback, run.as_of)
            binning = (run_no, rule.measure, to_micros(rule.bin_width), *time_bounds)
            detections.append(
                (
                    len(detections),
                    binning_ids.setdefault(binning, len(binning_ids)),
                    run_no,
                    rule.rule_id,
                    rule.measure,
                    rule.detector == "rate",
                    rule.threshold,
                    rule.event_type,
                    rule.event_classification,
                    catalog[rule.measure].measure_name,
                    run.version,
                )
            )
    return [
        (binning_id, *binning) for binning, binning_id in binning_ids.items()
    ], detections
