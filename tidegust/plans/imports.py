"""Import saved result pages and quarantine invalid records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegust import schemas
from tidegust.catalog import Catalog
from tidegust.functions.times import Instant, epoch_millis, parse_instant
from tidegust.operators.joins import anti_join_large_table
from tidegust.operators.pages import extract_page_events, extract_page_readings
from tidegust.plans.writes import insert_missing
from tidegust.runtime import materialize
from tidegust.sources.pages import (
    deduplicate_pages,
    parse_pages,
    read_page_files,
    filter_valid_pages,
    filter_malformed_pages,
)
from tidegust.sources.snapshots import SnapshotTable

_PAGE_ROW_KEY = ("page_id", "row_no")
_READING_KEY = (*schemas.SERIES_KEY, "time")
_RESTORED_READINGS_SCHEMA = (
    "measure string, series_id string, time timestamp, value double, page_id long"
)
_REJECTED_ROWS_SCHEMA = "page_id bigint, row_no int, x string, y string, reason string"


def row_quarantine_table(
    spark: SparkSession, path: str, period: str | None = None
) -> SnapshotTable:
    """Return the table of sensor rows that yield no reading, partitioned by ingestion time."""
    schema = (
        "table_name string, series_id string, time timestamp, measure_name string, "
        "raw_text string, ingested_at timestamp, reason string"
    )
    return SnapshotTable(spark, path, schema, "ingested_at", period)


class PageImport:
    """Imports saved pages into output and quarantine tables under one directory."""

    def __init__(self, spark: SparkSession, base_dir: str, period: str | None = None):
        self.spark = spark

        def open_table(
            name: str, schema: str, time_col: str | None = None
        ) -> SnapshotTable:
            return SnapshotTable(spark, f"{base_dir}/{name}", schema, time_col, period)

        self.events = open_table(
            "events", f"page_id bigint, row_no int, {schemas.EVENTS_SCHEMA}", "time"
        )
        self.readings = open_table("readings", _RESTORED_READINGS_SCHEMA, "time")
        self.unreadable_pages = open_table(
            "unreadable_pages", schemas.RESULT_PAGES_SCHEMA
        )
        self.unreadable_lines = open_table(
            "unreadable_lines", "folder string, body string"
        )
        self.unusable_rows = open_table("unusable_rows", _REJECTED_ROWS_SCHEMA)

    def load(self, pages: DataFrame) -> DataFrame:
        """Deduplicate and parse pages, quarantine the malformed ones and return the rest."""
        parsed = _materialize_parsed_pages(parse_pages(deduplicate_pages(pages)))
        insert_missing(
            self.unreadable_pages, filter_malformed_pages(parsed), ["page_id"]
        )
        return filter_valid_pages(parsed).drop("body")

    def load_files(self, input_dir: str) -> DataFrame:
        """Parse a directory of files with one page per line, and quarantine malformed lines.

        Returns every line; ``page`` is null for the malformed ones.
        """
        parsed = _materialize_parsed_pages(read_page_files(self.spark, input_dir))
        malformed_lines = filter_malformed_pages(parsed).withColumn(
            "folder", F.lit(input_dir)
        )
        insert_missing(self.unreadable_lines, malformed_lines, ["folder", "body"])
        return parsed.drop("body")

    def import_events(
        self, pages: DataFrame, catalog: Catalog, as_of: Instant = None
    ) -> None:
        """Store saved detector query results as event records, versioned by ``as_of``."""
        event_pages = self.load(
            _filter_by_query_kind(pages, ["threshold", "rateofchange"], catalog)
        )
        rows = materialize(extract_page_events(event_pages, catalog))
        is_valid = F.col("reason").isNull()
        insert_missing(self.unusable_rows, rows.filter(~is_valid), _PAGE_ROW_KEY)
        version = F.lit(epoch_millis(parse_instant(as_of))).cast("bigint")
        insert_missing(
            self.events,
            rows.filter(is_valid).withColumn("version", version),
            _PAGE_ROW_KEY,
        )

    def backfill_readings(
        self, pages: DataFrame, catalog: Catalog, existing: DataFrame
    ) -> DataFrame:
        """Insert exported readings that are not in ``existing`` or an earlier backfill.

        Returns the readings inserted by this call.
        """
        candidates = extract_page_readings(
            self.load(_filter_by_query_kind(pages, ["readings"], catalog))
        )
        missing = anti_join_large_table(materialize(candidates), existing, _READING_KEY)
        return insert_missing(self.readings, missing, _READING_KEY)


def _materialize_parsed_pages(parsed: DataFrame) -> DataFrame:
    """Materialize parsed pages, keeping the raw body only for those to be quarantined."""
    return materialize(
        parsed.withColumn("body", F.when(F.col("page").isNull(), F.col("body")))
    )


def _filter_by_query_kind(
    pages: DataFrame, kinds: Sequence[str], catalog: Catalog
) -> DataFrame:
    return pages.filter(
        F.col("query_kind").isin(*kinds) & F.col("measure").isin(catalog.names)
    )
