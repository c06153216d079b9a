"""UTC time arithmetic.

All calculations use epoch microseconds, so results are independent of the session time zone.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

Duration = str | timedelta
Instant = str | datetime | None

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

# A duration is one to five digits directly followed by one of these units.
_UNITS = {"s": SECOND, "m": MINUTE, "h": HOUR, "d": DAY}
_DURATION = "([0-9]{1,5})([smhd])"


def parse_duration(duration: Duration) -> timedelta:
    """Parse a positive duration such as ``"15m"`` or ``"30d"``."""
    parsed = duration
    if isinstance(duration, str) and (match := re.fullmatch(_DURATION, duration)):
        parsed = int(match[1]) * _UNITS[match[2]]
    if not isinstance(parsed, timedelta) or parsed <= timedelta(0):
        raise ValueError(
            f"expected a positive duration such as '1h' or '30d', got {duration!r}"
        )
    return parsed


def parse_instant(instant: Instant) -> datetime:
    """Parse a datetime or ISO string to UTC, assuming UTC if naive. ``None`` means ``"now"``."""
    if instant in (None, "now"):
        return datetime.now(timezone.utc)
    parsed = datetime.fromisoformat(instant) if isinstance(instant, str) else instant
    if not isinstance(parsed, datetime):
        raise ValueError(f"expected a datetime or ISO text, got {instant!r}")
    if parsed.tzinfo is None:
        return parsed.replace(tzinfo=timezone.utc)
    return parsed.astimezone(timezone.utc)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def epoch_millis(instant: datetime) -> int:
    return to_micros(instant - EPOCH) // 1000


def timestamp_literal(instant: datetime) -> Column:
    """Convert a datetime to a timestamp literal."""
    return F.timestamp_micros(F.lit(to_micros(instant - EPOCH)))


def duration_seconds(text: Column | str) -> Column:
    """Convert a duration string to seconds, or null if ``parse_duration`` would reject it."""
    pattern = rf"\A{_DURATION}\z"
    amount = F.regexp_extract(text, pattern, 1).try_cast("bigint")
    unit_seconds = F.create_map(
        *(
            F.lit(item)
            for unit, duration in _UNITS.items()
            for item in (unit, duration // SECOND)
        )
    )
    return F.when(amount > 0, amount * unit_seconds[F.regexp_extract(text, pattern, 2)])


def time_bin(time: Column | str, width: timedelta | Column) -> Column:
    """Floor ``time`` to its epoch-aligned bin. If ``width`` is a Column, it is in microseconds."""
    epoch_micros = F.unix_micros(time)
    width_micros = width if isinstance(width, Column) else F.lit(to_micros(width))
    return F.timestamp_micros(epoch_micros - F.pmod(epoch_micros, width_micros))


def add_duration(time: Column | str, duration: timedelta) -> Column:
    """Add a duration to a timestamp, treating a day as exactly 24 hours."""
    return F.timestamp_micros(F.unix_micros(time) + to_micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole seconds from ``start`` to a later ``end``."""
    return F.call_function("div", micros_between(start, end), F.lit(to_micros(SECOND)))


def day_millis(time: Column | str) -> Column:
    """Return the start of the UTC day in epoch milliseconds, used as the x axis of every chart."""
    return F.unix_millis(time_bin(time, DAY))


def epoch_hour(time: Column | str) -> Column:
    """Return the number of hours since the epoch, rounded down."""
    return F.floor(F.unix_seconds(time) / (HOUR // SECOND))


def hour_start(hour_col: str) -> Column:
    """Return the start timestamp of an epoch hour (the inverse of ``epoch_hour``)."""
    return F.timestamp_seconds(F.col(hour_col) * (HOUR // SECOND))


def utc_date(time: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(time) / (DAY // SECOND)).cast("int")
    )


def utc_period(time: Column | str, period: str) -> Column:
    """Truncate to the UTC ``'day'``, ``'week'``, ``'month'``, ``'quarter'`` or ``'year'``."""
    if period not in ("day", "week", "month", "quarter", "year"):
        raise ValueError(f"unknown period {period!r}")
    return utc_date(time) if period == "day" else F.trunc(utc_date(time), period)


def period_start(instant: datetime, period: str) -> date:
    """Return the first day of the period containing ``instant``, matching ``utc_period``."""
    day = instant.astimezone(timezone.utc).date()
    if months := {"month": 1, "quarter": 3, "year": 12}.get(period):
        return date(day.year, day.month - (day.month - 1) % months, 1)
    return day - day.weekday() * DAY if period == "week" else day


@dataclass(frozen=True)
class TimeRange:
    """A time range with inclusive bounds. A bound of ``None`` leaves that side unbounded."""

    start: datetime | None = None
    end: datetime | None = None

    @classmethod
    def trailing(cls, lookback: Duration, as_of: Instant = None) -> TimeRange:
        """Return the lookback window ending at ``as_of``."""
        end = parse_instant(as_of)
        return cls(end - parse_duration(lookback), end)

    def contains(self, time: Column) -> Column:
        predicate = F.lit(True)
        if self.start is not None:
            predicate &= time >= timestamp_literal(self.start)
        if self.end is not None:
            predicate &= time <= timestamp_literal(self.end)
        return predicate

    def touches(self, day: Column) -> Column:
        """Check whether a UTC date overlaps the range. Used for date partition pruning."""
        predicate = F.lit(True)
        if self.start is not None:
            predicate &= day >= utc_date(timestamp_literal(self.start))
        if self.end is not None:
            predicate &= day <= utc_date(timestamp_literal(self.end))
        return predicate

    def max_bins(self, width: timedelta) -> int | None:
        """Count the bins of this width that overlap the range, or return ``None`` if unbounded."""
        if self.start is None or self.end is None:
            return None
        return (self.end - EPOCH) // width - (self.start - EPOCH) // width + 1


ALL_TIME = TimeRange()
