"""Maintain per-series bins in Spark's keyed state store and emit a changelog of hits.

A *hit* is a bin that exceeds a rule's threshold, by level for the sustained detector or by rate of
change for the rate detector. The output stream retracts every hit that a micro-batch invalidates
and adds every new one. There is no watermark on reading timestamps, so late rows are included. Bins
are evicted only if they have a TTL (``Binning.memory``), measured against the batch timestamp.

State is keyed by series and *block*, a fixed-size range of bins. Each row therefore updates one
bounded state value regardless of history length, and a high-volume series' history is spread across
tasks. Logic that depends on the previous block is handled by ``seams``, using *block summaries*.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from tidegust.functions.exact import MILLION, Total, rounded_means
from tidegust.functions.times import EPOCH, TimeRange, to_micros
from tidegust.operators.rules import Rule
from tidegust.runtime import create_local_dataframe, add_package_to_worker_path

# Caps a state value at 32 KB while fitting a month of hourly bins in one block.
BINS_PER_STATE = 1024

# ``sign`` is 1 for an added hit and -1 for a retraction. ``value`` is the bin's mean or rate. ``gap``
# is the number of bins since the block's previous hit, or 0 if there is none or it is not needed.
# A block summary is two rows with sign 0: the block's first and last bin, each with its mean or
# minimum, and with the bin of the block's first or last hit in ``outer_hit``.
HIT_CHANGES_SCHEMA = (
    "series_id string, block bigint, rule_id bigint, sign int, bin bigint, value double, "
    "gap bigint, outer_hit bigint"
)

_STATE_KEY = ["binning", "series_id", "block"]
_PARTIAL_TOTALS_SCHEMA = (
    "binning int, series_id string, block bigint, bin bigint, "
    "value_count bigint, whole_sum double, fraction_sum double, value_min double"
)
_BATCHES_PER_AGGREGATION = 32

# Retain state this long past its TTL, in case the clock moves backwards.
_CLOCK_SKEW_TOLERANCE = "1 day"


@dataclass(frozen=True, order=True)
class Binning:
    """Bin settings shared by rules differing only in threshold and labels. Times are microseconds."""

    measure: str
    is_rate: bool
    step: int
    start: int
    # False if the time range guarantees that each series fits in a single block.
    has_seams: bool
    block_bins: int
    # State TTL: the maximum age of retained bins and accepted readings, or 0 for no limit.
    memory: int

    @property
    def totals(self) -> list[str]:
        """The aggregate columns stored in state for each bin, after the bin number."""
        return (
            ["value_min"]
            if self.is_rate
            else ["value_count", "whole_sum", "fraction_sum"]
        )

    def matrix(self, state: bytes = b"") -> np.ndarray:
        """Deserialize a block's state into a matrix with one row per observed bin."""
        return np.frombuffer(state).reshape(-1, 1 + len(self.totals))

    def expiry_millis(self, block: int) -> int:
        """Return the time, in epoch milliseconds, from which no reading can change the block."""
        end = (self.start // self.step + (block + 1) * self.block_bins) * self.step
        return (end + self.memory) // 1000


# Pairs of (binning, thresholds by rule ID). A binning's list index is its ID in the state key.
Binnings = Sequence[tuple[Binning, dict[int, float]]]


def build_binnings(
    rules: Sequence[Rule],
    as_of: datetime,
    end: datetime | None,
    forget_after: timedelta | None,
) -> Binnings:
    """Group rules by binning, in an order independent of rule IDs, thresholds and labels."""
    thresholds = defaultdict(dict)
    for rule in rules:
        start = as_of - rule.lookback
        num_bins = TimeRange(start, end).max_bins(rule.bin_width)
        binning = Binning(
            rule.measure,
            is_rate=rule.detector == "rate",
            step=to_micros(rule.bin_width),
            start=to_micros(start - EPOCH),
            has_seams=num_bins is None or num_bins > BINS_PER_STATE,
            block_bins=BINS_PER_STATE,
            memory=to_micros(rule.lookback + forget_after) if forget_after else 0,
        )
        thresholds[binning][rule.rule_id] = rule.threshold
    return sorted(thresholds.items())


def batch_time() -> Column:
    """Return the micro-batch start time. Spark checkpoints it, so it is stable across replays."""
    return F.current_timestamp()


def compute_hit_changes(readings: DataFrame, binnings: Binnings) -> DataFrame:
    """Compute ``HIT_CHANGES_SCHEMA`` rows from streaming readings within the rules' lookbacks.

    Each task pre-aggregates its readings by bin before the shuffle to avoid skew: a series with a
    third of all rows sends no more data to its state than any other. Readings older than a binning's
    TTL are dropped and counted in the query progress as the observed metric ``forgotten``.
    """
    rows = [
        (binning_id, binning.measure, binning.step, binning.start, binning.memory)
        for binning_id, (binning, _) in enumerate(binnings)
    ]
    schema = "binning int, measure string, step bigint, start bigint, memory bigint"
    binnings_df = F.broadcast(
        create_local_dataframe(readings.sparkSession, rows, schema)
    )
    time = F.unix_micros("time")
    step = F.col("step")
    start = F.col("start")
    in_range_df = readings.join(binnings_df, "measure").where(time >= start)
    if has_ttl := any(binning.memory for binning, _ in binnings):
        is_expired = time < F.unix_micros(batch_time()) - F.col("memory")
        in_range_df = in_range_df.observe(
            "forgotten", F.count_if(is_expired).alias("readings")
        )
        in_range_df = in_range_df.where(~is_expired)

    value_parts = Total.single(F.col("value"))
    bin_no, first_bin_no = (
        F.call_function("div", ts - F.pmod(ts, step), step) for ts in (time, start)
    )
    binned_df = in_range_df.select(
        "binning",
        "series_id",
        F.call_function("div", bin_no - first_bin_no, F.lit(BINS_PER_STATE)).alias(
            "block"
        ),
        bin_no.alias("bin"),
        "value",
        value_parts.whole.alias("whole"),
        value_parts.fraction.alias("fraction"),
    )
    add_package_to_worker_path()
    # Spark does not allow aggregation before applyInPandasWithState, so pre-aggregate in Arrow.
    totals = binned_df.mapInArrow(_compute_partial_totals, _PARTIAL_TOTALS_SCHEMA)
    if has_ttl:
        totals = totals.withColumn("seen_at", batch_time()).withWatermark(
            "seen_at", _CLOCK_SKEW_TOLERANCE
        )
    return totals.groupBy(*_STATE_KEY).applyInPandasWithState(
        partial(_update_block_state, binnings),
        HIT_CHANGES_SCHEMA,
        "totals binary",
        "append",
        GroupStateTimeout.EventTimeTimeout if has_ttl else GroupStateTimeout.NoTimeout,
    )


def read_hits_from_state(
    spark: SparkSession, checkpoint: str, batch_no: int, binnings: Binnings
) -> DataFrame:
    """Compute all hits and block summaries from the state checkpointed after a batch.

    The result is a ``HIT_CHANGES_SCHEMA`` changelog against an empty table. The thresholds may
    differ from those the stream ran with. Source readings are not rescanned.
    """
    if batch_no < 0:
        return create_local_dataframe(spark, [], HIT_CHANGES_SCHEMA)
    arrow_schema = to_arrow_schema(StructType.fromDDL(HIT_CHANGES_SCHEMA))

    def evaluate_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            binning, thresholds = binnings[row["binning"]]
            states = binning.matrix(), binning.matrix(row["totals"])
            for changes in _diff_block_states(
                binning, thresholds, row["series_id"], row["block"], *states
            ):
                yield pa.RecordBatch.from_pandas(
                    changes, arrow_schema
                ).replace_schema_metadata()

    state_df = (
        spark.read.format("statestore").option("batchId", batch_no).load(checkpoint)
    )
    add_package_to_worker_path()
    return state_df.select("key.*", "value.groupState.totals").mapInArrow(
        evaluate_blocks, HIT_CHANGES_SCHEMA
    )


def _compute_partial_totals(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    aggregations = [
        ("value", "count"),
        ("whole", "sum"),
        ("fraction", "sum"),
        ("value", "min"),
    ]
    for chunk in batched(batches, _BATCHES_PER_AGGREGATION):
        grouped = pa.Table.from_batches(chunk).group_by(
            [*_STATE_KEY, "bin"], use_threads=False
        )
        yield from grouped.aggregate(aggregations).to_batches()


def _update_block_state(
    binnings: Binnings, key: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge partial totals into a block's state and yield the changes, or evict it on timeout."""
    if state.hasTimedOut:
        state.remove()
        return
    binning_id, series_id, block = key
    binning, thresholds = binnings[binning_id]
    if binning.memory:
        state.setTimeoutTimestamp(binning.expiry_millis(int(block)))
    before = after = binning.matrix(state.get[0] if state.exists else b"")
    for totals in arrivals:
        new_totals = np.column_stack(
            [totals[name].to_numpy() for name in ("bin", *binning.totals)]
        )
        after = _merged(
            np.vstack([after, new_totals]), np.minimum if binning.is_rate else np.add
        )
    if not np.array_equal(before, after):
        state.update((after.tobytes(),))
        yield from _diff_block_states(
            binning, thresholds, series_id, block, before, after
        )


def _diff_block_states(
    binning: Binning,
    thresholds: dict[int, float],
    series_id: str | None,
    block: int,
    before: np.ndarray,
    after: np.ndarray,
) -> Iterator[pd.DataFrame]:
    """Yield any differences between two states of a block as ``HIT_CHANGES_SCHEMA`` rows."""
    with np.errstate(over="ignore", invalid="ignore"):
        old_steps, new_steps = (
            _BinSteps(totals, binning.is_rate) for totals in (before, after)
        )
    changes = []
    for rule_id, threshold in thresholds.items():
        old_hits, old_summary = old_steps.judged(threshold)
        new_hits, new_summary = new_steps.judged(threshold)
        changes += [
            (series_id, block, rule_id, -1, *hit, np.nan) for hit in old_hits - new_hits
        ]
        changes += [
            (series_id, block, rule_id, 1, *hit, np.nan) for hit in new_hits - old_hits
        ]
        if binning.has_seams and new_summary != old_summary:
            changes += [
                (series_id, block, rule_id, 0, *boundary) for boundary in new_summary
            ]
    if changes:
        yield pd.DataFrame(
            changes,
            columns=[field.split()[0] for field in HIT_CHANGES_SCHEMA.split(",")],
        )


@np.errstate(over="ignore", invalid="ignore")
def _merged(totals: np.ndarray, combine: np.ufunc) -> np.ndarray:
    totals = totals[np.argsort(totals[:, 0], kind="stable")]
    bins, group_starts = np.unique(totals[:, 0], return_index=True)
    return np.column_stack([bins, combine.reduceat(totals[:, 1:], group_starts)])


class _BinSteps:
    """Transitions between a block's consecutive observed bins, computed as in the batch detectors."""

    def __init__(self, totals: np.ndarray, is_rate: bool):
        self.bins = totals[:, 0].astype(np.int64)
        self.is_rate = is_rate
        self.levels = levels = (
            totals[:, 1] if is_rate else rounded_means(*totals[:, 1:].T)
        )
        if is_rate:
            self.values = np.rint(np.diff(levels) * MILLION) / (
                np.diff(self.bins) * MILLION
            )
            self.strengths = self.values
        else:
            self.values = levels[1:]
            self.strengths = np.minimum(levels[1:], levels[:-1])

    def judged(self, threshold: float) -> tuple[set[tuple], list[tuple]]:
        """Return hits as (bin, value, gap) and block summary rows as (bin, level, 0, outer_hit)."""
        is_hit = self.strengths > threshold
        hit_bins = self.bins[1:][is_hit]
        sustained_bins = hit_bins[:0] if self.is_rate else hit_bins
        gaps = (
            np.zeros_like(hit_bins)
            if self.is_rate
            else np.diff(hit_bins, prepend=hit_bins[:1])
        )
        summary = [
            (
                self.bins[i],
                self.levels[i],
                0,
                sustained_bins[i] if len(sustained_bins) else np.nan,
            )
            for i in ((0, -1) if len(self.bins) else ())
        ]
        return (
            set(zip(hit_bins.tolist(), self.values[is_hit].tolist(), gaps.tolist())),
            summary,
        )
