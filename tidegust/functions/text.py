"""Render rows of any schema as ``name=value, name=value`` lines and extract fields from them.

The format has no quoting or escaping, so it is meant for display and for existing consumers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
    TimestampType,
)

NULL = "NULL"
SEPARATOR = ", "
PADDING = " \t\r\n"


def format_double(value: Column) -> Column:
    """Format to at most six decimals (half away from zero), without exponent or trailing zeros."""
    fixed_point = F.coalesce(
        value.try_cast("decimal(38,6)").cast("string"),
        F.when(value.isNotNull(), F.format_string("%.6f", value)),
    )
    return F.regexp_replace(fixed_point, r"[.]?0+\z", "")


def render_row(schema: StructType) -> Column:
    """Render all columns as one line, in schema order."""
    return F.concat_ws(
        SEPARATOR,
        *(
            render_value(_quoted_column(field.name), field.dataType, field.name)
            for field in schema
        ),
    )


def render_value(value: Column, data_type: DataType, name: str | None = None) -> Column:
    """Render a value of any type, recursing into nested types.

    Scalars render as ``name=value``, arrays as ``name=[a, b]``, maps as ``name=[k=v]`` and nulls
    as ``name=NULL``. A struct renders as its fields without its own name, and a time series as
    ``[{time=T, value=V}]``. Timestamps are written in epoch milliseconds.
    """
    prefix = "" if name is None else f"{name}="
    if _is_time_series(data_type):
        text = _render_list(
            F.transform(
                value, lambda point: _render_point(point, data_type.elementType)
            )
        )
    elif isinstance(data_type, StructType):
        text = _render_fields(value, data_type)
    else:
        text = F.concat(F.lit(prefix), _render_unnamed_value(value, data_type))
    return F.when(value.isNull(), prefix + NULL).otherwise(text)


def to_single_line(text: Column) -> Column:
    """Replace each carriage return and line feed with a space."""
    return F.replace(F.replace(text, F.lit("\r"), F.lit(" ")), F.lit("\n"), F.lit(" "))


def extract_field(line: Column, name: str) -> Column:
    """Extract the value of the last field called ``name`` in the line.

    Return an empty string if the field has no value, or null if the field is missing.
    """
    pad = f"[{PADDING}]*+"
    pattern = rf",{pad}\Q{name}\E{pad}(?:={pad}([^,]*))?(?=,)"
    matches = F.regexp_extract_all(
        F.concat(F.lit(","), line, F.lit(",")), F.lit(pattern)
    )
    return F.try_element_at(matches, F.lit(-1))


def _quoted_column(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _is_time_series(data_type: DataType) -> bool:
    element_type = data_type.elementType if isinstance(data_type, ArrayType) else None
    return (
        isinstance(element_type, StructType)
        and element_type.names == ["time", "value"]
        and isinstance(element_type["time"].dataType, TimestampType)
    )


def _render_list(items: Column) -> Column:
    return F.concat(F.lit("["), F.array_join(items, SEPARATOR), F.lit("]"))


def _render_fields(value: Column, struct_type: StructType) -> Column:
    parts = [
        render_value(value[field.name], field.dataType, field.name)
        for field in struct_type
    ]
    return F.concat_ws(SEPARATOR, *parts)


def _render_point(point: Column, struct_type: StructType) -> Column:
    rendered = F.concat(F.lit("{"), _render_fields(point, struct_type), F.lit("}"))
    return F.when(point.isNull(), NULL).otherwise(rendered)


def _render_map_entry(entry: Column, map_type: MapType) -> Column:
    key = render_value(entry["key"], map_type.keyType)
    return F.concat_ws("=", key, render_value(entry["value"], map_type.valueType))


def _render_unnamed_value(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType):
        return _render_list(
            F.transform(value, lambda item: render_value(item, data_type.elementType))
        )
    if isinstance(data_type, MapType):
        return _render_list(
            F.transform(
                F.map_entries(value), lambda entry: _render_map_entry(entry, data_type)
            )
        )
    if isinstance(data_type, (DoubleType, FloatType)):
        return format_double(value.cast("double"))
    if isinstance(data_type, TimestampType):
        return F.unix_millis(value).cast("string")
    if isinstance(data_type, BinaryType):
        return F.hex(value)
    return value.cast("string")
