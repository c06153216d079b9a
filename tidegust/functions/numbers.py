"""Numeric string parsing that tolerates malformed values from sensors and exports."""

from __future__ import annotations

import math
import re
from numbers import Real

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number in ASCII digits, with optional sign and exponent.
_NUMBER = r"[+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)(?:[eE][+-]?[0-9]+)?"


def parse_threshold(threshold: float | str) -> float:
    """Parse a finite threshold from a number or a numeric string."""
    if isinstance(threshold, str):
        is_numeric = re.fullmatch(_NUMBER, threshold.strip(" ")) is not None
    else:
        is_numeric = isinstance(threshold, Real) and not isinstance(threshold, bool)
    if not is_numeric or not math.isfinite(float(threshold)):
        raise ValueError(f"expected a finite number as threshold, got {threshold!r}")
    return float(threshold)


def is_finite(value: Column | str) -> Column:
    """Return false for infinities and for NaN, which Spark orders above every other number."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null, and normalize -0.0 to 0.0."""
    # Infinity minus itself is NaN. Unlike a CASE, this form lets Spark evaluate `value` once.
    return F.nanvl(value - value + value, F.lit(None))


def is_blank(text: Column) -> Column:
    return text.isNull() | (F.trim(text) == "")


def is_number(text: Column) -> Column:
    """Check whether the entire string is a decimal number, ignoring surrounding spaces."""
    return text.rlike(rf"\A *{_NUMBER} *\z")


def to_number(text: Column) -> Column:
    """Parse the entire string as a finite number or null: ``'+21'`` is valid, ``'41F'`` is not."""
    return finite_or_null(F.when(is_number(text), text.try_cast("double")))


def leading_number(text: Column) -> Column:
    """Parse the numeric prefix as a finite number or null: ``'0.4in'`` returns 0.4."""
    return finite_or_null(_extract_prefix(text, _NUMBER).try_cast("double"))


def leading_integer(text: Column) -> Column:
    """Parse the integer prefix as a 64-bit integer or null: ``'17.9'`` returns 17."""
    return _extract_prefix(text, "[+-]?[0-9]+").try_cast("bigint")


def rounded_integer_text(text: Column) -> Column:
    """Round the numeric prefix half away from zero and return it as an integer string.

    Return ``'NaN'`` if the prefix is missing or too large to be a finite double.
    """
    number = _extract_prefix(text, _NUMBER)
    double_value = number.try_cast("double")
    return (
        F.when(double_value.isNull() | ~is_finite(double_value), "NaN")
        .when(F.abs(double_value) < 0.1, "0")
        .when(
            F.abs(double_value) < 1e37, number.try_cast("decimal(38,0)").cast("string")
        )
        .otherwise(_round_numeric_text(number))
    )


def _round_numeric_text(number: Column) -> Column:
    """Round a number of magnitude >= 1 as a string, since it may exceed decimal precision."""
    pattern = r"\A *(?:[+]|(-))?([0-9]*)[.]?([0-9]*)[eE]?(.*)"
    sign, whole, fraction, exponent = (
        F.regexp_extract(number, pattern, n) for n in range(1, 5)
    )
    digits = F.concat(F.lit("0"), whole, fraction)
    decimal_pos = 1 + F.length(whole) + F.coalesce(exponent.try_cast("int"), F.lit(0))
    truncated = F.rpad(digits, decimal_pos, F.lit("0"))
    # Add one with carry: increment the last non-9 digit and replace the trailing 9s with zeros.
    prefix = F.rtrim(truncated, F.lit("9"))
    incremented_digit = F.translate(F.right(prefix, F.lit(1)), "012345678", "123456789")
    rounded_up = F.rpad(
        F.concat(F.left(prefix, F.length(prefix) - 1), incremented_digit),
        decimal_pos,
        F.lit("0"),
    )
    rounded = F.when(
        F.substring(digits, decimal_pos + 1, 1) >= "5", rounded_up
    ).otherwise(truncated)
    return F.concat(sign, F.ltrim(rounded, F.lit("0")))


def _extract_prefix(text: Column, pattern: str) -> Column:
    return F.regexp_substr(text, F.lit(rf"\A *{pattern}"))
