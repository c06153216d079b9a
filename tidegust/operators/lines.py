"""Tables to ``name=value`` lines and back, in native expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegust.functions.numbers import (
    leading_integer,
    leading_number,
    rounded_integer_text,
)
from tidegust.functions.text import PADDING, extract_field, render_row
from tidegust.operators.detectors import SPARE_PARM
from tidegust.runtime import with_column_no_pushdown


def with_rendered_line(
    rows: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Add ``line``, which renders some columns, or all, whatever their types."""
    return rows.withColumn("line", render_row(rows.select(*(columns or ["*"])).schema))


def render_event_lines(events: DataFrame) -> DataFrame:
    """Each event as the line of a chart point, with its measure and series."""
    point = events.select(
        "measure",
        "series_id",
        F.col("time").alias("x"),
        F.col("value").alias("y"),
        F.col("event_parm1").alias("eventParm1"),
    )
    return with_rendered_line(point).select("line")


def parse_fields(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per named field of each ``line``; ``keys`` must identify the line.

    A field splits at its first ``=``, and has a null value without one. Where a name repeats,
    the last field wins.
    """
    parts = F.split("_field", "=", 2)
    fields = lines.select(
        *keys, F.posexplode(F.split("line", ",")).alias("_position", "_field")
    )
    named = fields.select(
        *keys,
        (F.col("_position") + 1).alias("field_no"),
        F.btrim(parts[0], F.lit(PADDING)).alias("field_name"),
        F.btrim(F.get(parts, 1), F.lit(PADDING)).alias("field_value"),
    )
    return (
        named.filter(F.col("field_name") != "")
        .groupBy(*keys, "field_name")
        .agg(
            F.max("field_no").alias("field_no"),
            F.max_by("field_value", "field_no").alias("field_value"),
        )
        .select(*keys, "field_no", "field_name", "field_value")
    )


def parse_chart_points(lines: DataFrame) -> DataFrame:
    """Add x, y, event_parm1 and event_parm2, read from the leading numbers of a line's fields.

    A coordinate that cannot be read is null. Both parameters are null without a field
    ``eventParm1``, and the first is ``'NaN'`` if that field holds no number.
    """
    line = F.col("line")
    fields = F.struct(
        leading_integer(extract_field(line, "x")).alias("x"),
        leading_number(extract_field(line, "y")).alias("y"),
        extract_field(line, "eventParm1").alias("parm"),
    )
    parm = F.col("_fields.parm")
    return with_column_no_pushdown(lines, "_fields", fields).select(
        *lines.columns,
        "_fields.x",
        "_fields.y",
        F.when(parm.isNotNull(), rounded_integer_text(parm)).alias("event_parm1"),
        F.when(parm.isNotNull(), SPARE_PARM).alias("event_parm2"),
    )
