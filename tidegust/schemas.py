"""Schemas of the tables the library reads, and the key columns shared by its outputs."""

SERIES_KEY = ("measure", "series_id")
EVENT_KIND = ("event_type", "event_classification", "measure")
EVENT_KEY = (*EVENT_KIND, "series_id", "time")
EVENT_COLUMNS = (
    *EVENT_KEY,
    "measure_name",
    "value",
    "event_parm1",
    "event_parm2",
    "version",
)

READINGS_SCHEMA = "measure string, series_id string, time timestamp, value double, ingested_at timestamp"
BIN_TOTALS_SCHEMA = (
    "measure string, series_id string, bin_start timestamp, reading_count bigint, "
    "sum_whole double, sum_millionths double, min_value double, max_value double"
)

STATION_ROWS_SCHEMA = (
    "time timestamp, source string, measure_name string, value_varchar string, "
    "ingested_at timestamp"
)
FLOAT_ROWS_SCHEMA = (
    "time timestamp, sensorid string, measure_name string, value_double double, "
    "ingested_at timestamp"
)
MEASURE_CATALOG_SCHEMA = (
    "measure string, ordinal int, table_name string, series_column string, measure_name string, "
    "value_column string, units string, title string, low_threshold double, "
    "high_threshold double, domain_low double, domain_high double"
)
DETECTION_RULES_SCHEMA = (
    "rule_id bigint, detector string, measure string, bin_width string, lookback string, "
    "threshold string, event_type string, event_classification string"
)
EVENTS_SCHEMA = (
    "event_type string, event_classification string, measure string, series_id string, "
    "time timestamp, measure_name string, value double, event_parm1 string, event_parm2 string, "
    "version bigint"
)
PENDING_POINTS_SCHEMA = (
    "point_id bigint, write_id bigint, event_type string, event_classification string, "
    "measure string, series_id string, x bigint, y string, event_parm1 string, "
    "event_parm2 string, submitted_at timestamp"
)
RESULT_PAGES_SCHEMA = (
    "page_id bigint, query_id bigint, query_kind string, measure string, request_token string, "
    "body string"
)
RESULT_LINES_SCHEMA = "line_id bigint, result_id bigint, measure string, line string"
SERIES_CELLS_SCHEMA = (
    "cell_id bigint, measure string, series_id string, "
    "points array<struct<time:timestamp,value:double>>, flags array<string>, "
    "calibration array<array<double>>, "
    "device struct<model:string,mount:struct<height_cm:int,shaded:boolean>>"
)

INPUT_TABLE_SCHEMAS = {
    "weather_data": STATION_ROWS_SCHEMA,
    "temp_logger": FLOAT_ROWS_SCHEMA,
    "water_quality": FLOAT_ROWS_SCHEMA,
    "measure_catalog": MEASURE_CATALOG_SCHEMA,
    "detection_rules": DETECTION_RULES_SCHEMA,
    "stored_events": EVENTS_SCHEMA,
    "pending_points": PENDING_POINTS_SCHEMA,
    "result_pages": RESULT_PAGES_SCHEMA,
    "result_lines": RESULT_LINES_SCHEMA,
    "series_cells": SERIES_CELLS_SCHEMA,
}

# Maps each sensor table to its device ID column.
SENSOR_TABLES = {
    "weather_data": "source",
    "temp_logger": "sensorid",
    "water_quality": "sensorid",
}
