"""Incremental event aggregation, using running sums so that hits can be added and retracted.

A late row from one series can update a network-wide event without reading any other series. The
sums are decimals, so retractions are exact and the result does not depend on batch order.
Values are summed in separate buckets of ten orders of magnitude, which lets a fixed-precision
decimal hold any double: an outlier can neither overflow a sum nor cost smaller terms precision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegust.functions.numbers import is_finite
from tidegust.functions.times import DAY, SECOND, to_micros, time_bin, utc_date
from tidegust.operators import detectors
from tidegust.operators.rules import by_detector
from tidegust.plans.event_table import EventTable

_DECIMAL_TYPE = "decimal(38, 19)"
_RULE_EVENT_KEY = ("rule_id", "series_id", "time")

# Magnitude bucket 0 holds values from 0.001 to ten million. The last bucket holds infinity.
_DECADES, _LOWEST_DECADE = 10, -3
_MAX_MAGNITUDE = 30


class AggregatedEventTable(EventTable):
    """An event table with running sums in ``tallies``. Also readable as a plain event table."""

    SCHEMA = (
        f"{EventTable.SCHEMA}, tallies array<struct<magnitude: int, hits: bigint, "
        f"amount: {_DECIMAL_TYPE}, timed: bigint, seconds: bigint>>, duration_seconds bigint"
    )
    DEFAULT_BUCKETS = 1


def with_event_key(hits: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the event key (``measure``, ``series_id`` and ``time``) to each signed hit.

    Sustained hits are aggregated across series, so their ``series_id`` is null. The hit's original
    series is kept in ``device``.
    """
    step = F.col("step")
    return hits.join(
        rules.select("rule_id", "measure", "is_rate", step), "rule_id"
    ).withColumns(
        {
            "device": F.col("series_id"),
            "series_id": by_detector(F.lit(None), F.col("series_id")),
            "time": time_bin(F.timestamp_micros(F.col("bin") * step), DAY),
            "seconds": F.call_function(
                "div", F.col("gap") * step, F.lit(to_micros(SECOND))
            ),
        }
    )


def retallied(
    rules: DataFrame, version: int, stored: DataFrame, hits: DataFrame
) -> DataFrame:
    """Merge signed hits from ``with_event_key`` into the stored event aggregates.

    Affected events get ``version``, and events with no remaining hits are dropped.
    """
    sign = F.col("sign")
    value = F.coalesce("value", F.lit(0.0))
    exponent = F.coalesce(F.log10(F.abs(value)), F.lit(0.0))
    bucket = F.least(
        F.floor((exponent - _LOWEST_DECADE) / _DECADES), F.lit(_MAX_MAGNITUDE)
    )
    magnitude = (
        F.when(is_finite(value), bucket).otherwise(_MAX_MAGNITUDE + 1).cast("int")
    )
    scaled = F.when(is_finite(value), value / 10.0 ** (magnitude * _DECADES))
    deltas = hits.select(
        *_RULE_EVENT_KEY,
        F.lit(version).cast("bigint").alias("version"),
        magnitude.alias("magnitude"),
        F.when(F.col("value").isNotNull(), sign).otherwise(0).alias("hits"),
        (sign * scaled.otherwise(F.signum(value)))
        .try_cast(_DECIMAL_TYPE)
        .alias("amount"),
        F.when(F.col("gap") > 0, sign).otherwise(0).alias("timed"),
        (sign * F.col("seconds")).alias("seconds"),
    )
    sum_cols = ("hits", "amount", "timed", "seconds")
    sums = F.when(
        (F.col("hits") != 0) | (F.col("timed") != 0), F.struct("magnitude", *sum_cols)
    )
    events = (
        stored.select(*_RULE_EVENT_KEY, "version", F.inline("tallies"))
        .unionByName(deltas)
        .groupBy(*_RULE_EVENT_KEY, "magnitude")
        .agg(
            F.max("version").alias("version"),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
        .groupBy(*_RULE_EVENT_KEY)
        .agg(
            F.max("version").alias("version"),
            F.sum("hits").alias("hits"),
            F.when(F.sum("timed") > 0, F.sum("seconds")).alias("duration_seconds"),
            F.sort_array(F.collect_list(sums)).alias("tallies"),
        )
    )
    total = F.aggregate(
        "tallies",
        F.lit(0.0),
        lambda acc, x: acc + x["amount"] * 10.0 ** (x["magnitude"] * _DECADES),
    )
    duration = detectors.duration_parm(F.col("duration_seconds"))
    return (
        events.filter(F.col("hits") > 0)
        .join(rules, "rule_id")
        .withColumns(
            {
                "value": by_detector(
                    total / F.col("hits"), total * detectors.RATE_SCALE
                ),
                "event_parm1": by_detector(duration, F.lit(detectors.RATE_PARM)),
                "event_parm2": F.lit(detectors.SPARE_PARM),
                "event_date": utc_date("time"),
                "point_id": F.lit(None).cast("bigint"),
            }
        )
    )
