"""Time binning of series, and differences between consecutive non-empty bins.

All detectors build on this module. Readings are aggregated into bins before the first shuffle, so
downstream cost scales with the number of bins rather than with a sensor's reporting frequency.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from math import gcd, lcm

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegust.functions.exact import Total, slope
from tidegust.functions.times import (
    HOUR,
    Duration,
    TimeRange,
    to_micros,
    micros_between,
    parse_duration,
    time_bin,
)
from tidegust.operators.sequences import with_previous
from tidegust.schemas import SERIES_KEY

# Maximum bins of one series per window partition; large enough for a year of hourly bins.
BINS_PER_BLOCK = 10_000


@dataclass(frozen=True)
class BinGrid:
    """Binning specification for series. Bins are left-closed and aligned to the UTC epoch.

    ``width`` is a duration or, if it varies by series, the name of a key column holding the width
    in microseconds. ``max_bins`` is a guaranteed upper bound on the bins per series, if known.
    """

    width: timedelta | str = HOUR
    keys: tuple[str, ...] = SERIES_KEY
    max_bins: int | None = None

    @classmethod
    def over(
        cls,
        time_range: TimeRange,
        width: Duration = HOUR,
        keys: Sequence[str] = SERIES_KEY,
    ) -> BinGrid:
        """Create a grid for readings within a time range."""
        width = parse_duration(width)
        return cls(width, tuple(keys), time_range.max_bins(width))

    @property
    def step(self) -> Column:
        """The bin width in microseconds."""
        width = (
            F.col(self.width)
            if isinstance(self.width, str)
            else F.lit(to_micros(self.width))
        )
        return width.cast("bigint")

    @property
    def block(self) -> Column | None:
        """The block expression for window partitioning, or ``None`` if no series needs splitting."""
        if self.has_at_most(BINS_PER_BLOCK):
            return None
        return F.floor(F.unix_micros("bin_start") / self.step / BINS_PER_BLOCK)

    def has_at_most(self, limit: int) -> bool:
        """Return whether every series is guaranteed to have at most ``limit`` bins."""
        return self.max_bins is not None and self.max_bins <= limit

    def require_at_most(self, limit: int) -> None:
        """Raise ``ValueError`` if a series could have more than ``limit`` bins."""
        if not self.has_at_most(limit):
            raise ValueError(
                f"a series may span {limit} bins here; use a shorter range"
            )


HOURLY = BinGrid()

# For readings of a single measure.
HOURLY_PER_DEVICE = BinGrid(keys=("series_id",))


def aggregate_bins(readings: DataFrame, grid: BinGrid = HOURLY) -> DataFrame:
    """Compute the count, exact sum, minimum and maximum per bin. Empty bins are omitted."""
    return readings.groupBy(
        *grid.keys, time_bin("time", grid.step).alias("bin_start")
    ).agg(
        *Total.of(F.col("value")).columns(),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def merge_totals(totals: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Merge partial aggregates of the same bin, as if their readings had been binned together."""
    return totals.groupBy(*keys, "bin_start").agg(
        *Total.merged().columns(),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )


def compute_bin_means(readings: DataFrame, grid: BinGrid = HOURLY) -> DataFrame:
    """Compute ``avg_value``, each non-empty bin's exact mean rounded to two decimal places."""
    mean = Total.stored().rounded_mean().alias("avg_value")
    return aggregate_bins(readings, grid).select(*grid.keys, "bin_start", mean)


def bin_steps(readings: DataFrame, grid: BinGrid = HOURLY) -> DataFrame:
    """Bin readings and compare consecutive non-empty bins per series; see ``steps_from_totals``."""
    return steps_from_totals(aggregate_bins(readings, grid), grid)


def steps_from_totals(totals: DataFrame, grid: BinGrid = HOURLY) -> DataFrame:
    """Compare each bin with the series' previous non-empty bin, regardless of the gap.

    In addition to ``reading_count``, ``avg_value`` and ``min_value``, each row has ``previous_bin``,
    ``previous_avg``, ``gap_bins`` (the distance in bin widths), ``change`` (of the minimum) and
    ``rate`` (that change per bin width). These added columns are null for a series' first bin.
    Spark prunes any columns that the caller does not use.
    """
    mean = Total.stored().rounded_mean().alias("avg_value")
    bins = totals.select(*grid.keys, "bin_start", "reading_count", mean, "min_value")
    lag_columns = {
        "previous_bin": "bin_start",
        "previous_avg": "avg_value",
        "_previous_min": "min_value",
    }
    gap_bins = F.call_function(
        "div", micros_between("previous_bin", "bin_start"), grid.step
    )
    change = F.col("min_value") - F.col("_previous_min")
    return (
        with_previous(bins, grid.keys, "bin_start", lag_columns, grid.block)
        .withColumns(
            {"gap_bins": gap_bins, "change": change, "rate": slope(change, gap_bins)}
        )
        .drop("_previous_min")
    )


def bin_rollups(readings: DataFrame, widths: Sequence[str]) -> DataFrame:
    """Compute the count, minimum, maximum and exact mean of each series at several bin widths.

    Readings are binned once, at the greatest common divisor of the widths. One more shuffle then
    partitions those aggregates into spans of the least common multiple, so that every width can
    be rolled up within a span.
    """
    micros_by_width = {width: to_micros(parse_duration(width)) for width in widths}
    base_micros = gcd(*micros_by_width.values())
    span_micros = lcm(*micros_by_width.values())
    base_bins = (
        aggregate_bins(readings, BinGrid(timedelta(microseconds=base_micros)))
        .withColumnRenamed("bin_start", "_fine")
        .withColumn("_span", time_bin("_fine", F.lit(span_micros)))
    )
    if span_micros // base_micros <= BINS_PER_BLOCK:
        base_bins = base_bins.repartition(*SERIES_KEY, "_span")
    levels = [
        F.struct(
            F.lit(width).alias("bin_width"),
            time_bin("_fine", F.lit(step)).alias("bin_start"),
        )
        for width, step in micros_by_width.items()
    ]
    keys = ("bin_width", *SERIES_KEY)
    return merge_totals(
        base_bins.select("*", F.inline(F.array(*levels))), [*keys, "_span"]
    ).select(
        *keys,
        "bin_start",
        "reading_count",
        "min_value",
        "max_value",
        Total.stored().mean().alias("avg_value"),
    )
