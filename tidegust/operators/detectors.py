"""The two core event detectors: sustained threshold and rate of change.

Both turn readings into daily *chart points*: ``x`` is the UTC day's start in epoch milliseconds,
``y`` is the event magnitude, and ``event_parm1`` and ``event_parm2`` are string parameters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegust.functions.exact import Total
from tidegust.functions.numbers import parse_threshold
from tidegust.functions.times import (
    DAY,
    SECOND,
    Duration,
    Instant,
    TimeRange,
    day_millis,
    seconds_between,
)
from tidegust.operators.bins import BinGrid, bin_steps
from tidegust.operators.sequences import with_previous

# Rain gauges count hundredths of an inch; rate events are reported in whole units.
RATE_SCALE = 0.01

# Constant chart point parameters: event_parm1 for rate events, and the unused event_parm2.
RATE_PARM = "1"
SPARE_PARM = "0"


def sustained_threshold_events(
    readings: DataFrame,
    threshold: float | str,
    bin_width: Duration = "1h",
    lookback: Duration = "30d",
    as_of: Instant = None,
) -> DataFrame:
    """Find days on which a series' mean exceeded the threshold in two consecutive non-empty bins.

    Results are aggregated across all series of a measure. Returns measure, x, y, duration_seconds,
    event_parm1 and event_parm2; see ``aggregate_sustained_days``.
    """
    threshold = parse_threshold(threshold)
    steps, grid = trailing_steps(readings, bin_width, lookback, as_of)
    return aggregate_sustained_days(sustained_bins(steps, grid, threshold), ["measure"])


def rate_of_change_events(
    readings: DataFrame,
    threshold: float | str,
    bin_width: Duration = "1h",
    lookback: Duration = "365d",
    as_of: Instant = None,
    scale: float = RATE_SCALE,
) -> DataFrame:
    """For each series, find days on which the binned minimum rose faster than the threshold.

    Returns measure, series_id, x, y, event_parm1 and event_parm2; see ``aggregate_rate_days``.
    """
    threshold = parse_threshold(threshold)
    steps, grid = trailing_steps(readings, bin_width, lookback, as_of)
    return aggregate_rate_days(steps.filter(is_rising(threshold)), grid.keys, scale)


def trailing_steps(
    readings: DataFrame, bin_width: Duration, lookback: Duration, as_of: Instant
) -> tuple[DataFrame, BinGrid]:
    """Return the bin steps and grid for readings within the lookback period."""
    time_range = TimeRange.trailing(lookback, as_of)
    grid = BinGrid.over(time_range, bin_width)
    return bin_steps(readings.filter(time_range.contains(F.col("time"))), grid), grid


def sustained_level() -> Column:
    """Return the lower of the current and previous bin means, or null for a series' first bin."""
    return F.when(
        F.col("previous_avg").isNotNull(), F.least("avg_value", "previous_avg")
    )


def is_sustained(threshold: float | Column) -> Column:
    """Check whether the sustained level exceeds the threshold. A run's first bin never qualifies."""
    return sustained_level() > threshold


def is_rising(threshold: float | Column) -> Column:
    """Check whether a bin's rate exceeds the threshold. Decreases and gauge resets are negative."""
    return F.col("rate") > threshold


def sustained_bins(
    steps: DataFrame, grid: BinGrid, threshold: float | Column
) -> DataFrame:
    """Return the bins that satisfy ``is_sustained``, with their durations."""
    return with_durations(steps.filter(is_sustained(threshold)), grid)


def with_durations(qualifying_bins: DataFrame, grid: BinGrid) -> DataFrame:
    """Add ``duration_seconds``: the time since the series' previous qualifying bin, null if none.

    This includes below-threshold periods and outages, so a day's total can exceed 24 hours.
    """
    lag_columns = {"previous_qualifying_bin": "bin_start"}
    return with_previous(
        qualifying_bins, grid.keys, "bin_start", lag_columns, grid.block
    ).withColumn(
        "duration_seconds", seconds_between("previous_qualifying_bin", "bin_start")
    )


def aggregate_sustained_days(
    qualifying_bins: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Aggregate qualifying bins into one chart point per key and day.

    ``y`` is the unweighted mean of the bin means, ``duration_seconds`` is the sum of their
    durations, and ``event_parm1`` is the number of whole days in that sum.
    """
    return to_sustained_points(aggregate_daily_totals(qualifying_bins, keys), keys)


def aggregate_daily_totals(
    qualifying_bins: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute partial aggregates for ``aggregate_sustained_days``, additive across series."""
    return qualifying_bins.groupBy(*keys, day_millis("bin_start").alias("x")).agg(
        *Total.of(F.col("avg_value")).columns(),
        F.sum("duration_seconds").alias("duration_seconds"),
    )


def to_sustained_points(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert the output of ``aggregate_daily_totals`` to chart points."""
    return totals.select(
        *keys,
        "x",
        Total.stored().mean().alias("y"),
        "duration_seconds",
        duration_parm(F.col("duration_seconds")).alias("event_parm1"),
        F.lit(SPARE_PARM).alias("event_parm2"),
    )


def sort_and_number_days(daily_points: DataFrame) -> DataFrame:
    """Sort network-wide points and add ``day_no``. A measure has at most one per lookback day."""
    point = F.struct(
        "x", *(name for name in daily_points.columns if name not in ("measure", "x"))
    )
    return (
        daily_points.groupBy("measure")
        .agg(F.sort_array(F.collect_list(point)).alias("points"))
        .select("measure", F.posexplode("points").alias("position", "point"))
        .select("measure", "point.*", (F.col("position") + 1).alias("day_no"))
        .orderBy("x")
    )


def duration_parm(seconds: Column) -> Column:
    """Format a duration as a number of whole days, or ``'NaN'`` if it is null."""
    return F.coalesce(F.floor(seconds / (DAY // SECOND)).cast("string"), F.lit("NaN"))


def aggregate_rate_days(
    rising_bins: DataFrame, keys: Sequence[str], scale: float = RATE_SCALE
) -> DataFrame:
    """Aggregate rising bins into one chart point per key and day; ``y`` is the scaled rate sum."""
    return rising_bins.groupBy(*keys, day_millis("bin_start").alias("x")).agg(
        (F.sum("rate") * scale).alias("y"),
        F.lit(RATE_PARM).alias("event_parm1"),
        F.lit(SPARE_PARM).alias("event_parm2"),
    )
