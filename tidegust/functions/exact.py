"""Exact fixed-point arithmetic on readings with six decimal places.

A floating-point mean depends on summation order, so a mean halfway between two hundredths could
round differently between runs and make events nondeterministic. Decimal columns avoid that but
allocate an object per row and overflow on extreme values. Instead, each value is split into its
whole part and its millionths. Both are integers, so two primitive sums add them exactly in any
order. Beyond 2**53 the sum loses precision rather than failing the job.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

MILLION = 1_000_000.0

# At or above this magnitude, a double lacks the precision to round to two decimal places.
_CENT_PRECISION_LIMIT = 2.0**46


def six_places(value: Column) -> Column:
    """Round half away from zero to six decimals, skipping the slow path if already rounded."""
    rounded = F.when(to_millionths(value) / MILLION == value, value).otherwise(
        F.round(value, 6)
    )
    return _normalize_zero(rounded)


def to_millionths(value: Column) -> Column:
    """Scale a six-decimal value, or a difference of two, to a whole number of millionths."""
    return F.rint(value * MILLION)


def slope(delta: Column, steps: Column) -> Column:
    """Compute ``delta / steps`` as a single division of two integers to preserve threshold ties."""
    return to_millionths(delta) / (steps * MILLION)


@dataclass(frozen=True)
class Total:
    """A count and exact sum, represented as aggregate expressions or stored columns."""

    count: Column
    whole: Column
    fraction: Column

    NAMES = ("reading_count", "sum_whole", "sum_millionths")

    @classmethod
    def single(cls, value: Column) -> Total:
        """Build a total from a single row's value."""
        whole = F.rint(value)
        return cls(F.lit(1), whole, to_millionths(value - whole))

    @classmethod
    def of(cls, value: Column, copies: Column | None = None) -> Total:
        """Aggregate the non-null values of a group, optionally weighted by ``copies``."""
        parts = cls.single(value)
        if copies is None:
            return cls(F.count(value), F.sum(parts.whole), F.sum(parts.fraction))
        count = F.sum(F.when(value.isNotNull(), copies))
        return cls(count, F.sum(parts.whole * copies), F.sum(parts.fraction * copies))

    @classmethod
    def stored(cls) -> Total:
        """Read a total from the columns produced by ``columns``."""
        return cls(*(F.col(name) for name in cls.NAMES))

    @classmethod
    def merged(cls) -> Total:
        """Aggregate the stored totals of a group."""
        return cls(*(F.sum(name) for name in cls.NAMES))

    def columns(self) -> list[Column]:
        """Return the three components, aliased to the names ``stored`` and ``merged`` expect."""
        parts = (self.count, self.whole, self.fraction)
        return [part.alias(name) for part, name in zip(parts, self.NAMES)]

    def sum(self) -> Column:
        return self.whole + self.fraction / MILLION

    def mean(self) -> Column:
        return self.sum() / self.count

    def rounded_mean(self) -> Column:
        """Return the mean, rounded half away from zero to two decimal places."""
        units = F.rint(self.whole / self.count)
        remainder = (self.whole - units * self.count) * MILLION + self.fraction
        divisor = self.count * (MILLION / 100)
        sign = F.signum(self.sum())
        hundredths = sign * F.floor((sign * remainder + divisor / 2) / divisor)
        rounded = _normalize_zero((units * 100 + hundredths) / 100)
        return F.when(F.abs(units) < _CENT_PRECISION_LIMIT, rounded).otherwise(
            self.mean()
        )


def rounded_means(
    counts: np.ndarray, whole_sums: np.ndarray, fraction_sums: np.ndarray
) -> np.ndarray:
    """Compute ``Total.rounded_mean`` on NumPy arrays, with bit-identical results."""
    sums = whole_sums + fraction_sums / MILLION
    units = np.rint(whole_sums / counts)
    divisors = counts * (MILLION / 100)
    remainders = (whole_sums - units * counts) * MILLION + fraction_sums
    signs = np.sign(sums)
    hundredths = signs * np.floor((signs * remainders + divisors / 2) / divisors)
    return np.where(
        np.abs(units) < _CENT_PRECISION_LIMIT,
        (units * 100 + hundredths) / 100 + 0.0,
        sums / counts,
    )


def _normalize_zero(value: Column) -> Column:
    return value + 0.0
