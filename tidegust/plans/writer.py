"""Event writer: validate chart points, write the valid ones and quarantine the rest."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegust import schemas
from tidegust.catalog import Catalog, Measure
from tidegust.functions.times import Instant, utc_date
from tidegust.operators import points as point_ops
from tidegust.plans.event_table import EventTable
from tidegust.plans.writes import WriteMetrics, insert_missing, now
from tidegust.runtime import ObservedMetrics, materialize, run_concurrently
from tidegust.sources.snapshots import SnapshotTable


def record_table(
    spark: SparkSession,
    path: str,
    period: str | None = None,
    rows_per_file: int | None = None,
) -> SnapshotTable:
    """Return the table with one record per accepted point, including all versions of an event.

    Set ``rows_per_file`` for consumers that load one file at a time into a store with a batch
    size limit.
    """
    schema = f"point_id bigint, write_id bigint, batch_no int, {schemas.EVENTS_SCHEMA}, event_date date"
    return SnapshotTable(
        spark, path, schema, "time", period, rows_per_file=rows_per_file
    )


def reject_table(
    spark: SparkSession, path: str, period: str | None = None
) -> SnapshotTable:
    """Return the table of rejected points, with all original columns and the rejection reason."""
    schema = f"{schemas.PENDING_POINTS_SCHEMA}, reason string"
    return SnapshotTable(spark, path, schema, "submitted_at", period)


def write_points(
    points: DataFrame, catalog: Catalog, records: SnapshotTable, rejects: SnapshotTable
) -> WriteMetrics:
    """Write a record for each valid point, skipping points that are already stored.

    The returned counts are observed metrics from the validation and write jobs.
    """
    start_time = now()
    validation_metrics = ObservedMetrics(
        processed=F.count("*"), rejected=F.count("reason")
    )
    validated_df = materialize(
        validation_metrics.on(point_ops.validate_points(points, catalog))
    )
    processed = validation_metrics["processed"]
    rejected = validation_metrics["rejected"]

    def write_records() -> int:
        if rejected == processed:
            return 0
        batched_df = point_ops.with_batch_numbers(
            point_ops.to_event_records(validated_df)
        )
        records_df = batched_df.withColumn("event_date", utc_date("time"))
        insert_metrics = ObservedMetrics(n=F.count("*"))
        insert_missing(records, records_df, ["point_id"], insert_metrics)
        return insert_metrics["n"]

    def write_rejects() -> None:
        if rejected:
            insert_missing(
                rejects, point_ops.get_rejected_points(validated_df), ["point_id"]
            )

    ingested, _ = run_concurrently(points.sparkSession, [write_records, write_rejects])
    return WriteMetrics(processed, ingested, start_time, rejected=rejected).logged(
        records
    )


def upsert_detected_events(
    points: DataFrame,
    measure: Measure,
    event_type: str,
    event_classification: str,
    target: EventTable,
    as_of: Instant = None,
) -> WriteMetrics:
    """Label a detector's chart points and upsert them into the event table."""
    start_time = now()
    metrics = ObservedMetrics(ingested=F.count_if("accepted"))
    events = target.incoming(
        point_ops.to_labelled_events(
            points, measure, event_type, event_classification, as_of
        )
    )
    target.upsert(events, metrics=metrics)
    return WriteMetrics(events.count, metrics["ingested"], start_time).logged(target)


def upsert_points(
    points: DataFrame, catalog: Catalog, target: EventTable, rejects: SnapshotTable
) -> None:
    """Upsert the valid points into the event table and quarantine the rest.

    On a version tie, the latest point in this call wins, but it never replaces a stored event of
    the same version.
    """
    validated_df = materialize(point_ops.validate_points(points, catalog))
    latest_df = point_ops.get_latest_records(point_ops.to_event_records(validated_df))
    writes = [
        lambda: target.upsert(target.incoming(latest_df)),
        partial(set_aside, validated_df, rejects),
    ]
    run_concurrently(points.sparkSession, writes)


def set_aside(checked: DataFrame, rejects: SnapshotTable) -> None:
    """Insert the points that failed validation into the rejects table."""
    rejected_df = point_ops.get_rejected_points(checked)
    if not rejected_df.isEmpty():
        insert_missing(rejects, rejected_df, ["point_id"])
