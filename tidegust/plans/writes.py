"""Shared helpers for write jobs: idempotent inserts and write metrics."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame

from tidegust.operators.joins import anti_join_large_table
from tidegust.runtime import ObservedMetrics, materialize
from tidegust.sources.snapshots import SnapshotTable

log = logging.getLogger(__name__)


def now() -> datetime:
    return datetime.now(timezone.utc)


@dataclass(frozen=True)
class WriteMetrics:
    """Row counts and timing for one write. ``ingested`` is counted by the write tasks."""

    processed: int
    ingested: int
    start_time: datetime
    end_time: datetime = field(default_factory=now)
    rejected: int = 0
    ingested_per_rule: Mapping[int, int] = field(default_factory=dict)
    # Materialized events detected by a rule run.
    events: DataFrame | None = field(default=None, compare=False, repr=False)

    @property
    def elapsed_ms(self) -> int:
        return (self.end_time - self.start_time) // timedelta(milliseconds=1)

    def logged(self, table: SnapshotTable) -> WriteMetrics:
        """Log these metrics for a write to ``table`` and return ``self``."""
        log.info("wrote %s: %s", table.path, self.as_dict())
        return self

    def as_dict(self) -> dict[str, object]:
        return {
            "processed": self.processed,
            "ingested": self.ingested,
            "rejected": self.rejected,
            "ingested_per_rule": dict(self.ingested_per_rule),
            "start_time": self.start_time.isoformat(),
            "end_time": self.end_time.isoformat(),
            "elapsed_ms": self.elapsed_ms,
        }


def insert_missing(
    table: SnapshotTable,
    df: DataFrame,
    key_cols: Sequence[str],
    metrics: ObservedMetrics | None = None,
) -> DataFrame:
    """Append rows whose key is not already in their partition, and return them as stored.

    Existing rows are never updated, so retries are idempotent. ``metrics`` observes the appended
    rows.
    """
    if table.partitions:
        staged_batch = table.incoming(df)
        df = anti_join_large_table(
            staged_batch.rows, table.read(staged_batch.partitions), key_cols
        )
    inserted_df = table.append(df, metrics=metrics)
    table.compact()
    return inserted_df
