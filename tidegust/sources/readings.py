"""Extract readings from long-format sensor tables and identify invalid rows.

A *reading* is a sensor row that matches a catalog entry and has a finite numeric value. A *series*
is the set of readings with the same measure and series ID; a null ID also forms a series. No
function here shuffles, and all of them support streaming DataFrames.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegust.catalog import Catalog, Measure
from tidegust.functions.exact import six_places
from tidegust.functions.numbers import is_blank, is_finite, is_number
from tidegust.functions.times import ALL_TIME, TimeRange
from tidegust.runtime import create_local_dataframe, with_column_no_pushdown
from tidegust.schemas import READINGS_SCHEMA, SENSOR_TABLES
from tidegust.sources.tables import Tables, require_columns

# Optional partition column of a sensor table, holding the UTC date of `time`.
DATE_PARTITION = "reading_date"

_VALUE_TYPES = ("double", "float", "string")


def scan_measures(
    tables: Tables,
    catalog: Catalog,
    time_range: TimeRange = ALL_TIME,
    strict: bool = False,
) -> DataFrame:
    """Return readings for all catalog measures: measure, series_id, time, value, ingested_at.

    Measures with the same source table and columns share one scan, with the time and measure name
    filters pushed down. With ``strict``, malformed text fails the job instead of being dropped.
    """
    entries_by_source = defaultdict(list)
    for entry in catalog:
        entries_by_source[
            entry.table_name, entry.series_column, entry.value_column
        ].append(entry)
    scans = [
        _scan_slot(tables, entries, time_range, strict)
        for entries in entries_by_source.values()
    ]
    if not scans:
        return create_local_dataframe(SparkSession.active(), [], READINGS_SCHEMA)
    return reduce(DataFrame.unionByName, scans)


def validate_source(tables: Tables, entry: Measure) -> None:
    """Raise ``ValueError`` unless the entry's source table exists and has the required columns."""
    try:
        df = tables[entry.table_name]
    except (KeyError, AnalysisException) as error:
        raise ValueError(
            f"table {entry.table_name} of {entry.measure} cannot be read"
        ) from error
    _validate_source_columns(df, entry)


def scan_sensor_rows(
    tables: Tables, table_names: Iterable[str] = tuple(SENSOR_TABLES)
) -> DataFrame:
    """Return the key columns and ingestion time of every sensor row, including invalid rows."""
    sensor_dfs = [
        tables[name].select(*_row_key_columns(name), "ingested_at")
        for name in table_names
    ]
    return reduce(DataFrame.unionByName, sensor_dfs)


def unusable_rows(
    tables: Tables,
    catalog: Catalog,
    table_names: Iterable[str] = tuple(SENSOR_TABLES),
    strict: bool = False,
) -> DataFrame:
    """Return the invalid sensor rows, each with its raw text and a rejection ``reason``.

    The reason is the first match among ``unknown_measure``, ``missing_value``,
    ``malformed_value`` and ``not_finite``. With ``strict``, malformed text fails the job.
    """
    sensor_dfs = [
        _validate_sensor_rows(tables[name], name, catalog.stored_in(name), strict)
        for name in table_names
    ]
    return reduce(DataFrame.unionByName, sensor_dfs).filter(F.col("reason").isNotNull())


def _scan_slot(
    tables: Tables, entries: list[Measure], time_range: TimeRange, strict: bool
) -> DataFrame:
    source_entry = entries[0]
    df = _validate_source_columns(tables[source_entry.table_name], source_entry)
    measure_filter = F.col("measure_name").isin(
        [entry.measure_name for entry in entries]
    )
    df = df.filter(measure_filter & time_range.contains(F.col("time")))
    if DATE_PARTITION in df.columns:
        df = df.filter(time_range.touches(F.col(DATE_PARTITION)))

    raw_value = F.col(source_entry.value_column)
    numeric_value = F.col("_number")
    if _is_string_column(df, source_entry.value_column):
        parsed_value = F.when(is_number(raw_value), raw_value.try_cast("double"))
        if strict:
            parsed_value = parsed_value.when(
                ~is_blank(raw_value), _raise_malformed_value(raw_value)
            )
        df = with_column_no_pushdown(df, "_number", parsed_value)
    else:
        df = df.withColumn("_number", raw_value.cast("double"))

    return df.filter(is_finite(numeric_value)).select(
        _logical_measure_name(entries).alias("measure"),
        F.col(source_entry.series_column).alias("series_id"),
        "time",
        six_places(numeric_value).alias("value"),
        "ingested_at",
    )


def _logical_measure_name(entries: list[Measure]) -> Column:
    """Map the physical measure name to its logical measure, exploding if several match."""
    if len(entries) == 1:
        return F.lit(entries[0].measure)
    physical_name = F.col("measure_name")
    matches = [
        F.when(physical_name == entry.measure_name, entry.measure) for entry in entries
    ]
    if len({entry.measure_name for entry in entries}) == len(entries):
        return F.coalesce(*matches)
    return F.explode(F.array_compact(F.array(*matches)))


def _validate_sensor_rows(
    df: DataFrame, table_name: str, catalog: Catalog, strict: bool
) -> DataFrame:
    measure_names_by_column = defaultdict(list)
    for entry in catalog:
        _validate_source_columns(df, entry)
        measure_names_by_column[entry.value_column].append(entry.measure_name)

    reason = F.lit("unknown_measure")
    for column, measure_names in measure_names_by_column.items():
        raw_value = F.col(column)
        value_reason = (
            _text_reject_reason(raw_value, strict)
            if _is_string_column(df, column)
            else _numeric_reject_reason(raw_value)
        )
        reason = F.when(
            F.col("measure_name").isin(measure_names), value_reason
        ).otherwise(reason)

    raw_text = F.col("value_varchar") if "value_varchar" in df.columns else F.lit(None)
    return df.select(
        *_row_key_columns(table_name),
        raw_text.cast("string").alias("raw_text"),
        "ingested_at",
        reason.alias("reason"),
    )


def _text_reject_reason(raw_value: Column, strict: bool) -> Column:
    return (
        F.when(is_blank(raw_value), "missing_value")
        .when(
            ~is_number(raw_value),
            _raise_malformed_value(raw_value) if strict else "malformed_value",
        )
        .when(~is_finite(raw_value.try_cast("double")), "not_finite")
    )


def _numeric_reject_reason(raw_value: Column) -> Column:
    return F.when(raw_value.isNull(), "missing_value").when(
        ~is_finite(raw_value), "not_finite"
    )


def _raise_malformed_value(raw_value: Column) -> Column:
    return F.raise_error(
        F.format_string("malformed %s value '%s'", "measure_name", raw_value)
    )


def _row_key_columns(table_name: str) -> list[Column | str]:
    series_id = F.col(SENSOR_TABLES[table_name]).alias("series_id")
    return [F.lit(table_name).alias("table_name"), series_id, "time", "measure_name"]


def _is_string_column(df: DataFrame, column: str) -> bool:
    return dict(df.dtypes)[column] == "string"


def _validate_source_columns(df: DataFrame, entry: Measure) -> DataFrame:
    allowed_types = {
        "time": ("timestamp",),
        "ingested_at": ("timestamp",),
        "measure_name": ("string",),
        entry.series_column: ("string",),
        entry.value_column: _VALUE_TYPES,
    }
    require_columns(df, entry.table_name, allowed_types)
    return df
