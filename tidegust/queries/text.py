"""Queries that import and export ``name=value`` text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegust.operators import lines
from tidegust.queries.inputs import load_current_events
from tidegust.runtime import resolve_output_dir
from tidegust.sources.files import export_lines, read_lines, write_lines
from tidegust.sources.tables import TableFolder


def parse_kv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse saved text lines into one row per field."""
    return lines.parse_fields(
        _load_result_lines(spark, data_dir), ["line_id", "result_id"]
    )


def parse_chart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse saved text lines into typed chart points."""
    return lines.parse_chart_points(_load_result_lines(spark, data_dir)).drop("line")


def render_nested_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the series cells' metadata columns, including arrays and structs, as text."""
    cells = TableFolder(spark, data_dir)["series_cells"]
    rendered_df = lines.with_rendered_line(
        cells, ["measure", "series_id", "flags", "calibration", "device"]
    )
    return export_lines(
        rendered_df.select("cell_id", "line"), resolve_output_dir(spark, output_dir)
    )


def render_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export packed time series as text, one line per cell."""
    rendered_df = lines.with_rendered_line(
        TableFolder(spark, data_dir)["series_cells"], ["points"]
    )
    point_count = F.coalesce(F.array_size("points"), F.lit(0)).alias("point_count")
    output_path = resolve_output_dir(spark, output_dir)
    return export_lines(rendered_df.select("cell_id", point_count, "line"), output_path)


def event_text_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the current events as text files, then read them back as chart points."""
    output_path = resolve_output_dir(spark, output_dir)
    write_lines(
        lines.render_event_lines(load_current_events(spark, data_dir)),
        "line",
        output_path,
    )
    return lines.parse_chart_points(read_lines(spark, output_path, "line")).drop(
        "event_parm2"
    )


def _load_result_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    result_lines = TableFolder(spark, data_dir)["result_lines"]
    return result_lines.select("line_id", "result_id", "line").dropDuplicates(
        ["line_id"]
    )
