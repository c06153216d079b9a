"""Detection rules on streams: the streaming counterpart of the scheduled batch job.

``hits`` keeps bins in Spark's keyed state store and emits the hits that each micro-batch adds or
retracts. ``seams`` adds the changes at block boundaries, and ``tallies`` aggregates them all into
the event table. A late row therefore updates one state value of its own series, and only days whose
events change are rewritten. After every micro-batch, the events match those of the batch detectors.

The state stores bins, not detection results, so thresholds can change without replaying a feed.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import astuple
from datetime import datetime
from functools import cached_property, partial
from operator import attrgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidegust.catalog import Catalog
from tidegust.functions.times import (
    Duration,
    Instant,
    epoch_millis,
    to_micros,
    parse_duration,
    parse_instant,
)
from tidegust.operators.joins import null_safe_join
from tidegust.operators.rules import (
    MAX_DETECTIONS,
    Rule,
    scan_lookback_readings,
    require_distinct_kinds,
    iter_valid_rules,
)
from tidegust.runtime import ObservedMetrics, create_local_dataframe, materialize
from tidegust.schemas import EVENT_COLUMNS
from tidegust.sources.snapshots import StagedBatch, Progress
from tidegust.sources.tables import Tables
from tidegust.streaming import seams
from tidegust.streaming.hits import (
    Binnings,
    build_binnings,
    compute_hit_changes,
    read_hits_from_state,
)
from tidegust.streaming.job import StreamJob
from tidegust.streaming.settings import StreamSettings
from tidegust.streaming.tallies import AggregatedEventTable, retallied, with_event_key

# The maximum supported duration.
WHOLE_HISTORY = "99999d"

_RULES_SCHEMA = (
    "rule_id bigint, is_rate boolean, step bigint, threshold double, event_type string, "
    "event_classification string, measure string, measure_name string"
)
_BLOCK_SUMMARY_VERSIONS = 8


class RuleStream(StreamJob):
    """Streaming job that maintains a single event table for a list of rules.

    ``rules`` may be a manually maintained table, whose invalid rows are logged and skipped. Lookback
    windows end at ``as_of``. By default they are open-ended: their start is computed from the job's
    first run, and all later readings are included. Event versions start at the as-of time in epoch
    milliseconds and increase whenever the event is rewritten.

    With open-ended windows, state grows without bound. ``forget_after`` sets a state TTL: bins are
    evicted that long after leaving their rule's lookback, and equally old readings are dropped.
    Their events are retained. Set it longer than any job outage.

    Restarting with different rules fails unless ``retune`` is set. The stored bins are then
    re-evaluated, so rules can be added or removed, and thresholds and labels can change. The rule
    set must still use the same measures, detectors, bin widths and lookbacks, and ``forget_after``
    must not be set.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        catalog: Catalog,
        rules: DataFrame | Iterable[Rule],
        as_of: Instant = None,
        period: str = "day",
        buckets: int | None = None,
        forget_after: Duration | None = None,
        retune: bool = False,
    ):
        rules = (
            iter_valid_rules(rules, catalog) if isinstance(rules, DataFrame) else rules
        )
        self.rules = sorted(rules, key=lambda rule: rule.rule_id)
        require_distinct_kinds(self.rules)
        if len({rule.rule_id for rule in self.rules}) < len(self.rules):
            raise ValueError("two rules have the same id")
        if len(self.rules) > MAX_DETECTIONS:
            raise ValueError(
                f"one job follows at most {MAX_DETECTIONS} rules; start several"
            )
        super().__init__(
            spark, folder, catalog.only(*(r.measure for r in self.rules)), period
        )

        self.end = None if as_of in (None, "now") else parse_instant(as_of)
        self.forget_after = (
            None if forget_after is None else parse_duration(forget_after)
        )
        if self.forget_after and (self.end or retune):
            raise ValueError(
                "a job that forgets must follow the present, and cannot be retuned"
            )
        self.retune = retune
        self.events = AggregatedEventTable(
            spark, f"{self.folder}/events", period, buckets=buckets
        )
        self.outlines = seams.BlockSummaryTable(
            spark, f"{self.folder}/outlines", buckets
        )

    @property
    def as_of(self) -> datetime:
        """The reference time for the lookback windows."""
        return self._settled[0]

    def start(self, streams: Tables, **trigger) -> StreamingQuery:
        revision = self._settled[1]
        if revision and not self.outlines.has_reached({"rules": revision}):
            self._judge_again({"stream": self.last_batch(), "rules": revision})
        return super().start(streams, **trigger)

    def source(self, streams: Tables) -> DataFrame:
        readings = scan_lookback_readings(
            streams, self.catalog, self.rules, self.as_of, self.end
        )
        return compute_hit_changes(readings, self._binnings)

    def apply(self, batch_df: DataFrame, progress: Progress) -> None:
        is_hit = F.col("sign") != 0
        batch_no = max(progress.values())
        summary_metrics = ObservedMetrics(
            buckets=F.collect_set(F.when(~is_hit, self.outlines.partition))
        )
        event_partitions = F.collect_set(F.when(is_hit, self.events.partition))
        hit_metrics = ObservedMetrics(count=F.count_if(is_hit), days=event_partitions)
        # Evaluating the batch commits its state, so replayed batches must be materialized too.
        changes = self._adopted(
            materialize(
                hit_metrics.on(
                    with_event_key(summary_metrics.on(batch_df), self._rules)
                )
            )
        )
        summaries = seams.extract_block_summaries(
            changes.withColumn("series_id", F.col("device")), batch_no
        )

        if not self.events.has_reached(progress):
            hits = StagedBatch(
                changes.filter(is_hit), hit_metrics["count"], set(hit_metrics["days"])
            )
            if summary_metrics["buckets"]:
                existing_summaries = self.outlines.read(summary_metrics["buckets"])
                boundary_changes = seams.compute_boundary_changes(
                    existing_summaries, summaries, self._rules
                )
                hits += self.events.incoming(
                    with_event_key(boundary_changes, self._rules)
                )
            if hits.count:
                version = self._version(batch_no)
                self.events.merge(
                    hits, partial(retallied, self._rules, version), progress
                )

        # Commit block summaries last, so a retry after a failure can still diff against the old ones.
        if summary_metrics["buckets"] and not self.outlines.has_reached(progress):
            self.outlines.append(summaries, progress)
            self.outlines.compact(_BLOCK_SUMMARY_VERSIONS, seams.latest_outlines)

    def read(self) -> DataFrame:
        return self.events.read().select("rule_id", *EVENT_COLUMNS)

    def _judge_again(self, progress: Progress) -> None:
        """Rebuild the event and block summary tables from the last committed batch's state.

        This also rolls back any uncommitted batch, which Spark then replays. Unchanged events keep
        their version. Block summaries are committed last and mark the rebuild as complete.
        """
        batch_no = progress["stream"]
        changes = materialize(
            read_hits_from_state(self.spark, self.checkpoint, batch_no, self._binnings)
        )
        summaries = seams.extract_block_summaries(changes, batch_no)
        boundary_changes = seams.compute_boundary_changes(
            self.outlines.read(()), summaries, self._rules
        )
        hits = changes.filter(F.col("sign") != 0).unionByName(
            boundary_changes, allowMissingColumns=True
        )
        version = self._version(batch_no)
        empty_events = self.events.read(())
        events = retallied(
            self._rules, version, empty_events, with_event_key(hits, self._rules)
        )

        existing_events = self.events.read().select("rule_id", *EVENT_COLUMNS)
        join_keys = [name for name in existing_events.columns if name != "version"]
        joined_df = null_safe_join(
            events.drop("version"), existing_events, join_keys, "left"
        )
        versioned_df = joined_df.withColumn(
            "version", F.coalesce("version", F.lit(version))
        )
        self.events.overwrite(versioned_df, progress)
        self.outlines.overwrite(summaries, progress)

    def _version(self, batch_no: int) -> int:
        """Return the event version. A rule revision adds 2 to supersede an uncommitted batch too."""
        as_of, revision = self._settled
        return epoch_millis(as_of) + batch_no + 2 * revision

    @cached_property
    def _settled(self) -> tuple[datetime, int]:
        """The as-of time persisted on the first run, and the current rule revision number."""
        source_key = attrgetter(
            "measure", "table_name", "series_column", "measure_name", "value_column"
        )
        binning_key = attrgetter("measure", "detector", "bin_width", "lookback")
        state_config = [
            *sorted(set(map(binning_key, self.rules))),
            *sorted(map(source_key, self.catalog)),
        ]
        settings = StreamSettings(self.spark, self.folder)
        as_of = settings.first_start(
            [self.end, self.forget_after, *state_config], parse_instant(self.end)
        )
        return as_of, settings.revision(
            [astuple(rule) for rule in self.rules], self.retune
        )

    @property
    def _binnings(self) -> Binnings:
        return build_binnings(self.rules, self.as_of, self.end, self.forget_after)

    @cached_property
    def _rules(self) -> DataFrame:
        rows = [
            (
                rule.rule_id,
                rule.detector == "rate",
                to_micros(rule.bin_width),
                rule.threshold,
                *rule.event_kind,
                self.catalog[rule.measure].measure_name,
            )
            for rule in self.rules
        ]
        return F.broadcast(create_local_dataframe(self.spark, rows, _RULES_SCHEMA))

    def _adopted(self, df: DataFrame) -> DataFrame:
        """Rebind ``df`` to the job's session, since a stateful stream's session disables AQE."""
        return create_local_dataframe(self.spark, [], df.schema.toDDL()).union(df)


class _DetectorStream(RuleStream):
    """Base job that runs one detector on every catalog measure and reads events as chart points."""

    DETECTOR: str
    EVENT_TYPE: str
    COLUMNS: tuple[str, ...]

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        catalog: Catalog,
        threshold: float | str,
        bin_width: Duration = "1h",
        lookback: Duration = WHOLE_HISTORY,
        **options,
    ):
        rule_args = (bin_width, lookback, threshold, self.EVENT_TYPE, "high")
        rules = [
            Rule(rule_id, self.DETECTOR, measure, *rule_args)
            for rule_id, measure in enumerate(catalog.names, 1)
        ]
        super().__init__(spark, folder, catalog, rules, **options)

    def read(self) -> DataFrame:
        points = self.events.read().withColumns(
            {"x": F.unix_millis("time"), "y": F.col("value")}
        )
        return points.select(*self.COLUMNS, "event_parm1", "event_parm2")


class SustainedStream(_DetectorStream):
    """Streaming job for network-wide sustained events. Also accepts ``RuleStream`` options."""

    DETECTOR, EVENT_TYPE = "sustained", "threshold"
    COLUMNS = ("measure", "x", "y", "duration_seconds")


class RateStream(_DetectorStream):
    """Streaming job for per-series rate-of-change events. Also accepts ``RuleStream`` options."""

    DETECTOR, EVENT_TYPE = "rate", "rateofchange"
    COLUMNS = ("measure", "series_id", "x", "y")
