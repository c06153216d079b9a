"""Flatten parsed result pages into cells, series points, event records and readings.

Cells are matched to the page's columns by position. Short rows are not padded.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegust.catalog import Catalog
from tidegust.functions.exact import six_places
from tidegust.functions.numbers import rounded_integer_text, to_number
from tidegust.operators.detectors import SPARE_PARM
from tidegust.operators.points import MAX_EVENT_MILLIS
from tidegust.schemas import SERIES_KEY
from tidegust.sources.pages import filter_valid_pages

# Maps each nested kind to the column type field that identifies it. Any other column is a scalar.
_NESTED_TYPE_FIELDS = {
    "series": "TimeSeriesMeasureValueColumnInfo",
    "array": "ArrayColumnInfo",
    "row": "RowColumnInfo",
}
_SERIES_COLUMNS = ("source", "sensorid")
_TIMESTAMP_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?\z"
)

NamePredicate = Callable[[Column], Column]


def explode_page_cells(parsed_pages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per top-level cell, with its column name, kind and (for scalars) text."""
    kind = F.when(F.col("cell.NullValue"), "null").otherwise(F.col("column.kind"))
    return _explode_cells(
        explode_page_rows(parsed_pages, keys), [*keys, "row_no"]
    ).select(
        *keys,
        "row_no",
        "column_no",
        F.col("column.name").alias("column_name"),
        kind.alias("cell_kind"),
        F.when(kind == "scalar", F.col("cell.ScalarValue")).alias("scalar_text"),
    )


def explode_series_points(parsed_pages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode time-series cells into one row per point. Unparseable times and values are null."""
    rows = explode_page_rows(
        parsed_pages.filter(
            F.exists(_column_metadata(), lambda column: column["kind"] == "series")
        ),
        keys,
        {"series_id": _is_series_column},
    )
    row_keys = [*keys, "series_id", "row_no"]
    cells = _explode_cells(rows, row_keys).filter(
        (F.col("column.kind") == "series") & ~F.col("cell.NullValue").eqNullSafe(True)
    )
    points = F.posexplode("cell.TimeSeriesValue").alias("_position", "point")
    return cells.select(*row_keys, "column_no", points).select(
        *row_keys,
        "column_no",
        (F.col("_position") + 1).alias("point_no"),
        _parse_utc_timestamp(F.col("point.Time")).alias("time"),
        to_number(_scalar_value(F.col("point.Value"))).alias("value"),
    )


def summarize_page_layouts(parsed_pages: DataFrame) -> DataFrame:
    """Count pages and rows by layout, the ``Name:kind`` list of a page's top-level columns."""
    column_labels = F.transform(
        _column_metadata(),
        lambda column: F.concat(
            F.coalesce(column["name"], F.lit("")), F.lit(":"), column["kind"]
        ),
    )
    layout = F.coalesce(F.array_join(column_labels, ","), F.lit("unreadable"))
    return parsed_pages.groupBy(layout.alias("layout")).agg(
        F.count("*").alias("page_count"),
        F.coalesce(F.sum(F.array_size("page.Rows")), F.lit(0)).alias("row_count"),
    )


def dedupe_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate pages by query and request token, keeping the lowest ``page_id``."""
    request_keys = ("query_id", "request_token")
    payload = F.struct(*(name for name in pages.columns if name not in request_keys))
    return (
        pages.groupBy(*request_keys)
        .agg(F.min_by(payload, "page_id").alias("first"))
        .select(*request_keys, "first.*")
    )


def extract_page_events(
    parsed_pages: DataFrame, catalog: Catalog, classification: str = "high"
) -> DataFrame:
    """Convert saved detector result rows to event records, with a ``reason`` on invalid rows."""
    keys = ["page_id", "query_kind", "measure"]
    pages = dedupe_pages(
        filter_valid_pages(parsed_pages).select(
            *keys, "query_id", "request_token", "page"
        )
    )
    column_predicates = {
        "series_id": _is_series_column,
        "x": lambda name: name == "x",
        "y": lambda name: name == "y",
        "parm": lambda name: name == "eventParm1",
    }
    millis = F.col("_millis")
    is_valid_time = millis.between(0, MAX_EVENT_MILLIS) & (F.rint(millis) == millis)
    records = (
        explode_page_rows(pages, keys, column_predicates)
        .withColumn("_millis", to_number(F.col("x")))
        .select(
            "page_id",
            "row_no",
            F.col("query_kind").alias("event_type"),
            F.lit(classification).alias("event_classification"),
            *SERIES_KEY,
            F.timestamp_millis(F.when(is_valid_time, millis.try_cast("bigint"))).alias(
                "time"
            ),
            to_number(F.col("y")).alias("value"),
            rounded_integer_text(F.col("parm")).alias("event_parm1"),
            F.lit(SPARE_PARM).alias("event_parm2"),
            "x",
            "y",
        )
    )
    reason = F.when(F.col("time").isNull(), "bad_time").when(
        F.col("value").isNull(), "bad_value"
    )
    return catalog.attach(records, "measure_name").withColumn("reason", reason)


def extract_page_readings(parsed_pages: DataFrame) -> DataFrame:
    """Extract readings from saved exports, keeping the first valid one per series and timestamp."""
    column_predicates = {
        "series_id": _is_series_column,
        "time": lambda name: name == "time",
        "value": lambda name: name.startswith("measure_value"),
    }
    candidates = explode_page_rows(
        parsed_pages, ["page_id", "measure"], column_predicates
    ).withColumns(
        {
            "time": _parse_utc_timestamp(F.col("time")),
            "value": to_number(F.col("value")),
        }
    )
    return (
        candidates.dropna(subset=["time", "value"])
        .groupBy(*SERIES_KEY, "time")
        .agg(F.min(F.struct("page_id", "row_no", "value")).alias("first"))
        .select(
            *SERIES_KEY,
            "time",
            six_places(F.col("first.value")).alias("value"),
            "first.page_id",
        )
    )


def explode_page_rows(
    parsed_pages: DataFrame,
    keys: Sequence[str],
    column_predicates: Mapping[str, NamePredicate] | None = None,
) -> DataFrame:
    """Explode valid pages into rows with ``row_no``, ``cells`` and the page's ``columns``.

    Each entry of ``column_predicates`` adds the scalar text of the last column whose name matches
    the predicate. Column indexes are resolved once per page rather than once per row.
    """
    column_predicates = column_predicates or {}
    pages = parsed_pages.select(
        *keys,
        "page.Rows",
        _column_metadata().alias("columns"),
        *(
            _last_matching_index(predicate).alias(name)
            for name, predicate in column_predicates.items()
        ),
    )
    rows = pages.select(
        *keys,
        "columns",
        *column_predicates,
        F.posexplode("Rows").alias("_position", "_row"),
    )
    return rows.select(
        *keys,
        (F.col("_position") + 1).alias("row_no"),
        "columns",
        F.col("_row.Data").alias("cells"),
        *(
            _scalar_value(F.get("_row.Data", F.col(name))).alias(name)
            for name in column_predicates
        ),
    )


def _explode_cells(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    position = F.col("_position")
    return (
        rows.select(*keys, "columns", F.posexplode("cells").alias("_position", "cell"))
        .filter(position < F.size("columns"))
        .select(
            *keys,
            (position + 1).alias("column_no"),
            F.get("columns", position).alias("column"),
            "cell",
        )
    )


def _column_metadata() -> Column:
    def describe_column(column: Column) -> Column:
        kinds = [
            F.when(column["Type"][field].isNotNull(), kind)
            for kind, field in _NESTED_TYPE_FIELDS.items()
        ]
        return F.struct(
            column["Name"].alias("name"),
            F.coalesce(*kinds, F.lit("scalar")).alias("kind"),
        )

    return F.transform("page.ColumnInfo", describe_column)


def _last_matching_index(predicate: NamePredicate) -> Column:
    return F.array_max(
        F.transform(
            "page.ColumnInfo",
            lambda column, index: F.when(predicate(column["Name"]), index),
        )
    )


def _is_series_column(name: Column) -> Column:
    return name.isin(*_SERIES_COLUMNS)


def _scalar_value(cell: Column) -> Column:
    return F.when(~cell["NullValue"].eqNullSafe(True), cell["ScalarValue"])


def _parse_utc_timestamp(text: Column) -> Column:
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN), F.concat(text, F.lit("Z")).try_cast("timestamp")
    )
