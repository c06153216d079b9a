"""Render the rows of saved result pages as ``name=value`` lines.

A page's column types can nest to any depth, which no fixed Spark schema can describe. A line is
therefore built as an array of *fragments* (``pieces``): rendered text, optionally followed by a
nested cell that is still JSON. Each step expands nested cells into their children's fragments, and
``aggregate`` repeats that step until none remain. It all runs per row in the JVM, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegust.functions.text import NULL, SEPARATOR
from tidegust.sources.pages import (
    COLUMN_INFO_SCHEMA,
    OUTER_CELL_SCHEMA,
    parse_outer_cells,
    filter_valid_pages,
)

_POINT_SCHEMA = f"struct<Time:string, Value:{OUTER_CELL_SCHEMA}>"


def render_page_rows(pages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Render each row of every valid page ``body`` as a ``line``, with its ``row_no``."""
    columns = F.col("page.ColumnInfo")
    # Each nesting level opens at least one JSON object, so the brace count bounds the depth.
    max_depth = F.array_max(
        F.transform(
            columns,
            lambda column: F.regexp_count(_inner_type(column), F.lit("[{]")) + 1,
        )
    )
    rows = (
        filter_valid_pages(parse_outer_cells(pages))
        .select(
            *keys, "page.Rows", columns.alias("_columns"), max_depth.alias("_depth")
        )
        .select(
            *keys, "_columns", "_depth", F.posexplode("Rows").alias("_position", "_row")
        )
    )
    pieces = _row_fragments(F.col("_columns"), F.col("_row.Data"))
    steps = F.array_repeat(F.lit(0), F.coalesce("_depth", F.lit(0)))
    line = F.aggregate(
        steps, pieces, lambda acc, _: _expand_one_level(acc), _concat_fragments
    )
    return rows.select(
        *keys, (F.col("_position") + 1).alias("row_no"), line.alias("line")
    )


def _expand_one_level(pieces: Column) -> Column:
    """Expand nested cells one level. If none remain, merge the fragments to keep later steps cheap."""
    has_nested = F.exists(pieces, lambda piece: piece["nested"].isNotNull())
    merged = F.array(_make_fragment(_concat_fragments(pieces)))
    return F.when(
        has_nested, F.flatten(F.transform(pieces, _expand_fragment))
    ).otherwise(merged)


def _expand_fragment(piece: Column) -> Column:
    """Expand a fragment into its children. Of the nested types, only arrays get a name prefix."""
    column = piece["nested"]["column"]
    cell = piece["nested"]["cell"]
    measure_type, element_type, field_types = _inner_types(column)

    def render_point(value_column: Column, point: Column, index: Column) -> Column:
        time = F.coalesce(point["Time"], F.lit(NULL))
        prefix = F.concat(
            _separator_unless_first(index, "}" + SEPARATOR), F.lit("{time="), time
        )
        return _cell_fragment(
            F.concat(prefix, F.lit(", value=")), value_column, point["Value"]
        )

    def render_item(item_column: Column, item: Column, index: Column) -> Column:
        return _cell_fragment(
            _separator_unless_first(index, SEPARATOR), item_column, item
        )

    def render_children(
        column_json: Column, children: Column, render: Callable[..., Column]
    ) -> Column:
        return _bind_once(
            F.from_json(column_json, COLUMN_INFO_SCHEMA),
            lambda column_info: F.transform(
                children, lambda child, index: render(column_info, child, index)
            ),
        )

    def wrap_fragments(opening: Column, fragments: Column, closing: Column) -> Column:
        first = _make_fragment(F.concat(piece["text"], opening))
        return F.concat(
            F.array(first),
            F.coalesce(fragments, F.array()),
            F.array(_make_fragment(closing)),
        )

    def render_series(points: Column) -> Column:
        return wrap_fragments(
            F.lit("["), points, F.when(F.size(points) > 0, "}]").otherwise("]")
        )

    points = render_children(
        measure_type,
        _parse_json_array(cell["TimeSeriesValue"], _POINT_SCHEMA),
        render_point,
    )
    items = render_children(
        element_type,
        _parse_json_array(cell["ArrayValue"], OUTER_CELL_SCHEMA),
        render_item,
    )
    cells = _parse_json_array(cell["RowValue"]["Data"], OUTER_CELL_SCHEMA)
    row = _bind_once(
        _parse_json_array(field_types, COLUMN_INFO_SCHEMA),
        lambda columns: _row_fragments(columns, cells),
    )
    return (
        F.when(piece["nested"].isNull(), F.array(piece))
        .when(measure_type.isNotNull(), _bind_once(points, render_series))
        .when(
            element_type.isNotNull(),
            wrap_fragments(_prefix_column_name(column, F.lit("[")), items, F.lit("]")),
        )
        .otherwise(wrap_fragments(F.lit(""), row, F.lit("")))
    )


def _row_fragments(columns: Column, cells: Column) -> Column:
    """Build a row's fragments, matching cells to columns by position and skipping unmatched ones."""
    matched_cells = F.slice(cells, 1, F.coalesce(F.array_size(columns), F.lit(0)))
    return F.transform(
        matched_cells,
        lambda cell, index: _cell_fragment(
            _separator_unless_first(index, SEPARATOR), F.get(columns, index), cell
        ),
    )


def _cell_fragment(prefix: Column, column: Column, cell: Column) -> Column:
    """Convert a cell to a fragment. Nulls and scalars are rendered immediately."""
    is_null = cell.isNull() | cell["NullValue"].eqNullSafe(True)
    text = _prefix_column_name(
        column, F.coalesce(F.when(~is_null, cell["ScalarValue"]), F.lit(NULL))
    )
    nested = _make_fragment(
        prefix, F.struct(column.alias("column"), cell.alias("cell"))
    )
    return F.when(
        is_null | _inner_type(column).isNull(), _make_fragment(F.concat(prefix, text))
    ).otherwise(nested)


def _make_fragment(text: Column, nested: Column | None = None) -> Column:
    if nested is None:
        nested = F.lit(None).cast(
            f"struct<column:{COLUMN_INFO_SCHEMA}, cell:{OUTER_CELL_SCHEMA}>"
        )
    return F.struct(text.alias("text"), nested.alias("nested"))


def _concat_fragments(pieces: Column) -> Column:
    return F.concat_ws("", pieces["text"])


def _inner_types(column: Column) -> list[Column]:
    type_fields = (
        "TimeSeriesMeasureValueColumnInfo",
        "ArrayColumnInfo",
        "RowColumnInfo",
    )
    return [column["Type"][field] for field in type_fields]


def _inner_type(column: Column) -> Column:
    return F.coalesce(*_inner_types(column))


def _prefix_column_name(column: Column, text: Column) -> Column:
    return F.concat_ws("=", column["Name"], text)


def _separator_unless_first(index: Column, separator: str) -> Column:
    return F.when(index > 0, separator).otherwise("")


def _parse_json_array(text: Column, element_schema: str) -> Column:
    """Parse a JSON array, or return null. Parse elements individually if any is malformed."""
    per_element_fallback = F.transform(
        F.from_json(text, "array<string>"),
        lambda element: F.from_json(element, element_schema),
    )
    return F.when(
        text.startswith("["),
        F.coalesce(F.from_json(text, f"array<{element_schema}>"), per_element_fallback),
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if it is referenced repeatedly."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]
