"""Validate chart points submitted to the event writer and convert them to records or rejects."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegust.catalog import Catalog, Measure
from tidegust.functions.numbers import leading_number
from tidegust.functions.times import Instant, epoch_millis, parse_instant
from tidegust.operators.blocks import apply_by_group_size
from tidegust.operators.sequences import with_total_before
from tidegust.schemas import EVENT_COLUMNS, EVENT_KEY

RECORDS_PER_BATCH = 100

# The last millisecond of the year 9999.
MAX_EVENT_MILLIS = 253_402_300_799_999

_LABEL_COLUMNS = ("event_type", "event_classification", "event_parm1", "event_parm2")


def validate_points(points: DataFrame, catalog: Catalog) -> DataFrame:
    """Deduplicate points, adding a numeric ``value`` and a rejection ``reason`` for invalid ones.

    The reason is the first match among ``missing_dimension``, ``unknown_measure``, ``bad_time``
    and ``bad_value``. A blank ``y`` is treated as 0; otherwise its numeric prefix is used.
    """
    y = F.col("y")
    value = F.when(F.trim(y) == "", 0.0).otherwise(leading_number(y))
    has_missing_label = reduce(
        or_, (F.coalesce(label, F.lit("")) == "" for label in _LABEL_COLUMNS)
    )
    reason = (
        F.when(has_missing_label, "missing_dimension")
        .when(F.col("measure_name").isNull(), "unknown_measure")
        .when(
            F.col("x").isNull() | ~F.col("x").between(0, MAX_EVENT_MILLIS), "bad_time"
        )
        .when(F.col("value").isNull(), "bad_value")
    )
    return (
        catalog.attach(points.distinct(), "measure_name")
        .withColumn("value", value)
        .withColumn("reason", reason)
    )


def get_rejected_points(validated_points: DataFrame) -> DataFrame:
    """Return the invalid points as submitted, with their rejection reason."""
    return validated_points.filter(F.col("reason").isNotNull()).drop(
        "measure_name", "value"
    )


def to_event_records(validated_points: DataFrame) -> DataFrame:
    """Convert each valid point to an event record, versioned by its submission time."""
    return (
        validated_points.filter(F.col("reason").isNull())
        .withColumns(
            {"time": F.timestamp_millis("x"), "version": F.unix_millis("submitted_at")}
        )
        .select("point_id", "write_id", *EVENT_COLUMNS)
    )


def to_labelled_events(
    points: DataFrame,
    measure: Measure,
    event_type: str,
    event_classification: str,
    as_of: Instant = None,
) -> DataFrame:
    """Convert a detector's chart points to events versioned by ``as_of``.

    Points without a ``series_id`` become network-wide events.
    """
    if not event_type or not event_classification:
        raise ValueError("an event type and classification are required")
    series_id = F.col("series_id") if "series_id" in points.columns else F.lit(None)
    return points.withColumns(
        {
            "event_type": F.lit(event_type),
            "event_classification": F.lit(event_classification),
            "measure": F.lit(measure.measure),
            "series_id": series_id.cast("string"),
            "time": F.timestamp_millis("x"),
            "measure_name": F.lit(measure.measure_name),
            "value": F.col("y"),
            "version": F.lit(epoch_millis(parse_instant(as_of))).cast("bigint"),
        }
    ).select(*EVENT_COLUMNS)


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the highest-version record per event key, breaking ties by highest ``point_id``."""
    payload = F.struct(*(name for name in EVENT_COLUMNS if name not in EVENT_KEY))
    latest = F.max_by(payload, F.struct("version", "point_id")).alias("latest")
    return records.groupBy(*EVENT_KEY).agg(latest).select(*EVENT_KEY, "latest.*")


def with_batch_numbers(
    records: DataFrame, batch_size: int = RECORDS_PER_BATCH
) -> DataFrame:
    """Assign ``batch_no`` within each write in ``point_id`` order. Scales to writes of any size."""

    def with_preceding_count(df: DataFrame, block: Column | None) -> DataFrame:
        return with_total_before(
            df, ["write_id"], "point_id", "_earlier", F.lit(1), block
        )

    return (
        apply_by_group_size(records, ["write_id"], "point_id", with_preceding_count)
        .withColumn(
            "batch_no", (F.floor(F.col("_earlier") / batch_size) + 1).cast("int")
        )
        .drop("_earlier")
    )


def summarize_ingest(
    records: DataFrame, rejects: DataFrame, batch_size: int = RECORDS_PER_BATCH
) -> DataFrame:
    """Count the processed, ingested and rejected points, and the batches needed, per write."""
    outcomes = records.select("write_id", F.lit(True).alias("stored")).unionByName(
        rejects.select("write_id", F.lit(False).alias("stored"))
    )
    ingested_count = F.count_if("stored")
    return outcomes.groupBy("write_id").agg(
        F.count("*").alias("processed"),
        ingested_count.alias("ingested"),
        F.count_if(~F.col("stored")).alias("rejected"),
        F.ceil(ingested_count / batch_size).alias("batches"),
    )
