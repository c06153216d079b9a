"""Parse saved result pages from a time-series store: JSON documents with embedded column metadata.

A page is *valid* if its body is valid JSON with ``ColumnInfo`` and ``Rows`` arrays, and
*malformed* otherwise.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegust.operators.joins import split_by_group_size
from tidegust.runtime import with_column_no_pushdown
from tidegust.sources.files import read_lines

# Column types can nest to any depth, so nested types are kept as JSON strings.
COLUMN_INFO_SCHEMA = (
    "struct<Name:string, Type:struct<ArrayColumnInfo:string, RowColumnInfo:string, "
    "TimeSeriesMeasureValueColumnInfo:string>>"
)
_SCALAR_FIELDS = "NullValue:boolean, ScalarValue:string"
_CELL_SCHEMA = f"struct<{_SCALAR_FIELDS}, TimeSeriesValue:array<struct<Time:string, Value:struct<{_SCALAR_FIELDS}>>>>"

# Schema for a cell of any type, with nested values kept as JSON strings.
OUTER_CELL_SCHEMA = f"struct<{_SCALAR_FIELDS}, ArrayValue:string, RowValue:struct<Data:string>, TimeSeriesValue:string>"
_SHALLOW_PAGE_SCHEMA = (
    "struct<ColumnInfo:array<string>, Rows:array<string>, NextToken:string>"
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "irregular",
}

# Randomly generated so that it cannot collide with the contents of a saved body.
_SENTINEL = f"mark_{uuid.uuid4().hex}"


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Drop duplicate pages, shuffling only the page IDs and the rows with a repeated ID."""
    unique_df, duplicates_df = split_by_group_size(pages, ["page_id"], 1)
    return (
        unique_df
        if duplicates_df is None
        else unique_df.unionByName(duplicates_df.distinct())
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse ``body`` into a ``page`` column, which is null for malformed pages."""
    return _parse_pages_with_cell_schema(pages, _CELL_SCHEMA)


def parse_outer_cells(pages: DataFrame) -> DataFrame:
    """Like ``parse_pages``, but parse each cell with ``OUTER_CELL_SCHEMA``."""
    return _parse_pages_with_cell_schema(pages, OUTER_CELL_SCHEMA)


def outline_pages(pages: DataFrame) -> DataFrame:
    """Like ``parse_pages``, but keep each column definition and row as a JSON string."""
    return _with_parsed_page(pages, _SHALLOW_PAGE_SCHEMA, F.lit(None))


def filter_valid_pages(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(F.col("page").isNotNull())


def filter_malformed_pages(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(F.col("page").isNull()).drop("page")


def read_page_files(spark: SparkSession, path: str) -> DataFrame:
    """Read and parse a directory of text files containing one page per line."""
    return parse_pages(read_lines(spark, path, "body"))


def _parse_pages_with_cell_schema(pages: DataFrame, cell_schema: str) -> DataFrame:
    rows_schema = f"array<struct<Data:array<{cell_schema}>>>"
    page_schema = f"struct<ColumnInfo:array<{COLUMN_INFO_SCHEMA}>, Rows:{rows_schema}, NextToken:string>"
    return _with_parsed_page(pages, page_schema, _parse_cell_by_cell(cell_schema))


def _with_parsed_page(pages: DataFrame, schema: str, fallback: Column) -> DataFrame:
    parsed = F.col("_parsed")
    page = F.when(
        parsed["irregular"].isNull(), _extract_single_value(parsed)
    ).otherwise(fallback)
    has_required_arrays = (
        F.col("page.ColumnInfo").isNotNull() & F.col("page.Rows").isNotNull()
    )
    pages = with_column_no_pushdown(
        with_column_no_pushdown(pages, "_parsed", _parse_body(schema)), "page", page
    )
    return pages.withColumn("page", F.when(has_required_arrays, F.col("page"))).drop(
        "_parsed"
    )


def _parse_body(schema: str) -> Column:
    """Parse ``body`` for ``_extract_single_value``, setting ``irregular`` on any schema mismatch.

    Spark ignores trailing content after a JSON value, so the body is wrapped in an array and
    followed by a sentinel page. The sentinel is the second element only if the body is exactly one
    value, which lets a single pass both parse and validate it.
    """
    prefix = f'{{"{_SENTINEL}":['
    suffix = f',{{"NextToken":"{_SENTINEL}"}}]}}'
    wrapped_body = F.concat(F.lit(prefix), "body", F.lit(suffix))
    return F.from_json(
        wrapped_body,
        f"{_SENTINEL} array<{schema}>, irregular string",
        _STRICT_JSON_OPTIONS,
    )


def _extract_single_value(parsed: Column) -> Column:
    return F.when(
        F.get(parsed[_SENTINEL], 1)["NextToken"] == _SENTINEL,
        F.get(parsed[_SENTINEL], 0),
    )


def _parse_cell_by_cell(cell_schema: str) -> Column:
    """Parse each cell separately, so that a schema mismatch in one does not affect the others."""

    def parse_elements(json_strings: Column, schema: str) -> Column:
        return F.transform(json_strings, lambda json_str: F.from_json(json_str, schema))

    def parse_row(row_json: Column) -> Column:
        return F.struct(
            parse_elements(
                F.from_json(row_json, "Data array<string>")["Data"], cell_schema
            ).alias("Data")
        )

    def parse_page(parsed: Column) -> Column:
        shallow_page = _extract_single_value(parsed)
        page = F.struct(
            parse_elements(shallow_page["ColumnInfo"], COLUMN_INFO_SCHEMA).alias(
                "ColumnInfo"
            ),
            F.transform(shallow_page["Rows"], parse_row).alias("Rows"),
            shallow_page["NextToken"].alias("NextToken"),
        )
        return F.when(parsed["irregular"].isNull(), page)

    # Transforming a one-element array evaluates the shallow parse once instead of per reference.
    return F.transform(F.array(_parse_body(_SHALLOW_PAGE_SCHEMA)), parse_page)[0]
