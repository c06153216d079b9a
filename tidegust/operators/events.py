"""Versioned events: latest-version lookup, upserts, and reports on the event table.

An event is keyed by its type, classification, logical measure, series and time. A null
series marks a network-wide event. The highest version of an event is the current one.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidegust.functions.numbers import is_finite
from tidegust.functions.times import (
    DAY,
    HOUR,
    Duration,
    to_micros,
    parse_duration,
    add_duration,
    utc_date,
    utc_period,
)
from tidegust.operators.blocks import apply_by_group_size, with_overlapping_blocks
from tidegust.operators.joins import (
    fits_broadcast,
    null_safe_join,
    with_join_hint,
    measure_size_bytes,
)
from tidegust.operators.sequences import with_next, with_total_before
from tidegust.runtime import materialize
from tidegust.schemas import EVENT_KEY, EVENT_KIND, SERIES_KEY

_NETWORK_SALT_BUCKETS = 32

_PAYLOAD_COLUMNS = ("measure_name", "value", "event_parm1", "event_parm2")
_STATE_COLUMNS = ("value", "event_parm1", "event_parm2")


def get_current_events(history: DataFrame) -> DataFrame:
    """Return the latest version of each event from the full version history."""
    return history.groupBy(*EVENT_KEY).agg(
        *(F.max_by(name, "version").alias(name) for name in _PAYLOAD_COLUMNS),
        F.max("version").alias("version"),
    )


def merge_events(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming events, keeping the full record with the highest version for each event.

    Version ties prefer a null ``point_id``, then the highest ``point_id``, then the stored record
    over the incoming one, which makes the merge idempotent. ``accepted`` indicates whether the
    resulting version matches that of an incoming record.
    """
    non_key_columns = [name for name in stored.columns if name not in EVENT_KEY]
    candidates = stored.withColumn("_stored", F.lit(True)).unionByName(
        incoming.withColumn("_stored", F.lit(False)), allowMissingColumns=True
    )
    priority = F.struct("version", F.col("point_id").isNull(), "point_id", "_stored")
    is_accepted = F.max(F.when(~F.col("_stored"), F.col("version"))).eqNullSafe(
        F.max("version")
    )
    return (
        candidates.groupBy(*EVENT_KEY)
        .agg(
            F.max_by(F.struct(*non_key_columns), priority).alias("winner"),
            is_accepted.alias("accepted"),
        )
        .select(*EVENT_KEY, "winner.*", "accepted")
    )


def with_merge_outcomes(after: DataFrame, before: DataFrame) -> DataFrame:
    """Mark each event of a merged table as ``inserted``, ``updated`` or ``kept``."""
    old_version = F.col("_old_version")
    outcome = (
        F.when(old_version.isNull(), "inserted")
        .when(old_version < F.col("version"), "updated")
        .otherwise("kept")
    )
    versions = before.select(*EVENT_KEY, F.col("version").alias("_old_version"))
    return (
        null_safe_join(after, versions, EVENT_KEY, "left")
        .withColumn("outcome", outcome)
        .drop(old_version)
    )


def event_revisions(history: DataFrame) -> DataFrame:
    """Compact each event's consecutive versions with equal value and parameters into revisions.

    A revision is valid from ``from_version`` until ``to_version``, which is null for the latest.
    """
    versions = history.select(*EVENT_KEY, *_STATE_COLUMNS, "version")
    return apply_by_group_size(versions, EVENT_KEY, "version", _revisions)


def _revisions(versions: DataFrame, block: Column | None) -> DataFrame:
    lead_columns = {"next_version": "version", "next_state": "state"}
    if block is None:
        # No event key is skewed, so deduplication and the windows can share one shuffle.
        versions = versions.repartition(*EVENT_KEY)
    states = (
        versions.distinct()
        .withColumn("state", F.struct(*_STATE_COLUMNS))
        .drop(*_STATE_COLUMNS)
    )
    transitions = with_next(states, EVENT_KEY, "version", lead_columns, block)
    is_revision_end = ~F.col("state").eqNullSafe(F.col("next_state"))
    return (
        with_total_before(
            transitions, EVENT_KEY, "version", "ended", is_revision_end, block
        )
        .groupBy(
            *EVENT_KEY,
            (F.col("ended") + 1).cast("int").alias("revision_no"),
            *(f"state.{name}" for name in _STATE_COLUMNS),
        )
        .agg(
            F.min("version").alias("from_version"),
            F.max_by("next_version", "version").alias("to_version"),
            F.count("*").alias("write_count"),
        )
    )


def find_event_key_collisions(events: DataFrame) -> DataFrame:
    """Find current events that would collide in a store keyed by labels, measure name and time.

    Such a store ignores the series and logical measure, and keeps only the highest version.
    """
    store_keys = (
        "event_type",
        "event_classification",
        "event_parm1",
        "event_parm2",
        "measure_name",
    )
    latest = F.max(F.struct("version", "value"))
    return (
        events.groupBy(*store_keys, "time")
        .agg(
            F.count("*").alias("event_count"),
            F.count_distinct(F.struct("series_id")).alias("series_count"),
            F.count_distinct("measure").alias("measure_count"),
            latest["version"].alias("surviving_version"),
            latest["value"].alias("surviving_value"),
        )
        .filter(F.col("event_count") > 1)
    )


def count_events_by_period(events: DataFrame) -> DataFrame:
    """Count events per kind by month (``'2024-01'``), year (``'2024'``) and overall (``'all'``)."""
    periods = F.array(
        F.date_format("day", "yyyy-MM"), F.date_format("day", "yyyy"), F.lit("all")
    )
    return (
        events.filter(is_finite("value"))
        .withColumn("day", utc_date("time"))
        .withColumn("period", F.explode(periods))
        .groupBy(*EVENT_KIND, "period")
        .agg(
            F.count("*").alias("event_count"),
            F.count_distinct("day").alias("day_count"),
            F.count_distinct("series_id").alias("series_count"),
            F.avg("value").alias("avg_value"),
            F.max("value").alias("max_value"),
        )
    )


def top_events(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` events by value for each kind and month.

    Spark applies the rank limit in every task before the shuffle, so skewed months stay cheap.
    """
    rank_window = Window.partitionBy(*EVENT_KIND, "month_start").orderBy(
        F.desc("value"), "time", F.asc_nulls_first("series_id")
    )
    return (
        events.filter(is_finite("value"))
        .withColumn("month_start", utc_period("time", "month"))
        .withColumn("rank_no", F.row_number().over(rank_window))
        .filter(F.col("rank_no") <= top_n)
        .select(*EVENT_KIND, "month_start", "rank_no", "series_id", "time", "value")
    )


def event_evidence(
    events: DataFrame,
    readings: DataFrame,
    before: Duration = HOUR,
    after: Duration = DAY,
) -> DataFrame:
    """Summarise the readings around each current event and count the late-arriving ones.

    A reading is late if it was ingested after the event was written. A network-wide event matches
    all series of its measure. Readings are scanned only within the events' time range: once if the
    events can be broadcast, otherwise once each for per-series and network-wide events.
    """
    before = parse_duration(before)
    after = parse_duration(after)
    events = materialize(events.select(*EVENT_KEY, "version"))
    time_bounds = events.agg(
        *(
            F.coalesce(agg_fn(F.unix_micros("time")), F.lit(0))
            for agg_fn in (F.min, F.max)
        )
    )
    min_time, max_time = (
        F.timestamp_micros(F.lit(bound)) for bound in time_bounds.first()
    )
    in_range = F.col("time").between(
        add_duration(min_time, -before), add_duration(max_time, after)
    )
    matched_readings = _range_join_readings(
        events, readings.filter(in_range), before, after
    )
    return (
        matched_readings.unionByName(events, allowMissingColumns=True)
        .groupBy(*EVENT_KEY)
        .agg(
            F.count("value").alias("reading_count"),
            F.count_if(F.unix_millis("ingested_at") > F.col("version")).alias(
                "late_count"
            ),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def _range_join_readings(
    events: DataFrame, readings: DataFrame, before: timedelta, after: timedelta
) -> DataFrame:
    """Range-join readings to events using an equi-join on time blocks.

    Each reading is joined on its own series and on the null series used by network-wide events.
    If the events are small enough, they are broadcast and the readings are not shuffled. Otherwise
    per-series and network-wide events are joined separately.

    For per-series events, a semi-join on key hashes prefilters the readings to days near an event
    or, failing that, to series with an event, before a single shuffle. Network-wide events do not
    grow with the network, so they are still broadcast. If they are also too large, the join uses
    hourly blocks and salted keys to spread the work across many tasks.
    """
    join_keys = [*SERIES_KEY, "block"]
    series_id = F.col("series_id")
    read_at = F.col("read_at")
    time_micros = F.unix_micros("time")
    overlap = (to_micros(after) - 1, to_micros(before))

    def join_in_range(
        candidates: DataFrame, event_blocks: DataFrame, *salt_cols: str
    ) -> DataFrame:
        reading_cols = (F.col("time").alias("read_at"), "value", "ingested_at")
        candidates = candidates.select(*join_keys, *salt_cols, *reading_cols)
        in_range = (read_at >= add_duration("time", -before)) & (
            read_at < add_duration("time", after)
        )
        return (
            null_safe_join(candidates, event_blocks, [*join_keys, *salt_cols])
            .filter(in_range)
            .drop(*salt_cols)
        )

    def join_series_events(daily: DataFrame, event_blocks: DataFrame) -> DataFrame:
        candidates = daily.filter(series_id.isNotNull())
        for filter_keys in (join_keys, SERIES_KEY):
            key_hash = F.xxhash64(*filter_keys).alias("mark")
            event_hashes = materialize(event_blocks.select(key_hash).distinct())
            if fits_broadcast(measure_size_bytes(event_hashes)):
                candidates = candidates.select("*", key_hash).join(
                    F.broadcast(event_hashes), "mark", "left_semi"
                )
                break
        return join_in_range(candidates, with_join_hint(event_blocks, broadcast=False))

    def join_network_events(daily: DataFrame, event_blocks: DataFrame) -> DataFrame:
        null_series = {"series_id": F.lit(None).cast("string")}
        if fits_broadcast(measure_size_bytes(event_blocks)):
            return join_in_range(
                daily.withColumns(null_series), F.broadcast(event_blocks)
            )
        salt = F.pmod(F.hash("series_id"), F.lit(_NETWORK_SALT_BUCKETS))
        all_salts = F.explode(F.sequence(F.lit(0), F.lit(_NETWORK_SALT_BUCKETS - 1)))
        hourly = with_overlapping_blocks(
            readings, time_micros, to_micros(HOUR)
        ).withColumn("lane", salt)
        event_blocks = with_overlapping_blocks(
            events.filter(series_id.isNull()), time_micros, to_micros(HOUR), *overlap
        )
        event_blocks = with_join_hint(
            event_blocks.withColumn("lane", all_salts), broadcast=False
        )
        return join_in_range(hourly.withColumns(null_series), event_blocks, "lane")

    daily = with_overlapping_blocks(readings, time_micros, to_micros(DAY))
    event_blocks = with_overlapping_blocks(
        events, time_micros, to_micros(DAY), *overlap
    )
    if fits_broadcast(measure_size_bytes(event_blocks)):
        series_ids = F.array_distinct(F.array(series_id, F.lit(None)))
        return join_in_range(
            daily.withColumn("series_id", F.explode(series_ids)),
            F.broadcast(event_blocks),
        )
    return join_series_events(
        daily, event_blocks.filter(series_id.isNotNull())
    ).unionByName(join_network_events(daily, event_blocks.filter(series_id.isNull())))
