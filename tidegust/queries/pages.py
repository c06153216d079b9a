"""Batch processing of saved JSON result pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidegust.functions.times import Instant
from tidegust.operators import pages
from tidegust.operators.page_chains import order_pages
from tidegust.operators.page_lines import render_page_rows
from tidegust.plans.imports import PageImport
from tidegust.queries.inputs import AS_OF, load_catalog_readings
from tidegust.runtime import resolve_output_dir
from tidegust.schemas import SERIES_KEY
from tidegust.sources.files import export_lines
from tidegust.sources.pages import deduplicate_pages, outline_pages, parse_pages
from tidegust.sources.tables import TableFolder


def read_result_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Explode saved pages into cells paired with their columns. Malformed pages are quarantined."""
    loaded_pages = PageImport(spark, resolve_output_dir(spark, output_dir)).load(
        _load_result_pages(spark, data_dir)
    )
    return pages.explode_page_cells(loaded_pages, ["page_id", "query_id"])


def import_page_events(
    spark: SparkSession,
    data_dir: str,
    as_of: Instant = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Import the rows of saved detector results as event records."""
    tables = TableFolder(spark, data_dir)
    importer = PageImport(spark, resolve_output_dir(spark, output_dir))
    importer.import_events(tables["result_pages"], tables.catalog(), as_of)
    return importer.events.read().drop("version")


def backfill_page_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill and return readings from saved exports that are missing from the sensor tables."""
    existing_readings, catalog = load_catalog_readings(spark, data_dir)
    importer = PageImport(spark, resolve_output_dir(spark, output_dir))
    return importer.backfill_readings(
        _load_result_pages(spark, data_dir), catalog, existing_readings
    )


def decode_series_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the time-series cells of the saved pages into typed points."""
    key_cols = ["page_id", "measure"]
    parsed_pages = parse_pages(
        deduplicate_pages(_load_result_pages(spark, data_dir).select(*key_cols, "body"))
    )
    return pages.explode_series_points(parsed_pages, key_cols).select(
        "page_id", "row_no", "column_no", "point_no", *SERIES_KEY, "time", "value"
    )


def render_result_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each row of the saved pages as a text line, regardless of column types."""
    deduplicated_pages = deduplicate_pages(
        _load_result_pages(spark, data_dir).select("page_id", "body")
    )
    return export_lines(
        render_page_rows(deduplicated_pages, ["page_id"]),
        resolve_output_dir(spark, output_dir),
    )


def order_result_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order each query's pages by pagination token and flag whether its result is complete."""
    return order_pages(outline_pages(_load_result_pages(spark, data_dir)))


def _load_result_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableFolder(spark, data_dir)["result_pages"]
