"""Tests for the measure catalog, input tables and the scan that converts them to readings."""

from dataclasses import replace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import executed_plan, jan, collect_tuples, write_tables
from tidegust.catalog import MAX_MEASURES, STANDARD_CATALOG, Catalog
from tidegust.functions.times import TimeRange, utc_date
from tidegust.queries import readings as queries
from tidegust.runtime import create_local_dataframe
from tidegust.schemas import STATION_ROWS_SCHEMA
from tidegust.sources.readings import scan_measures
from tidegust.sources.tables import TableFolder

WIND = STANDARD_CATALOG.only("wind")


def weather_frame(spark, *raw_values):
    rows = [
        (jan(day), "a", "wind", raw_value, jan(day))
        for day, raw_value in enumerate(raw_values, 1)
    ]
    return create_local_dataframe(spark, rows, STATION_ROWS_SCHEMA)


def test_measures_are_listed_in_ordinal_order(spark, odd_dir):
    expected_names = [
        "watertemp",
        "temp",
        "wind",
        "rain",
        "waterlight",
        "watertemprt",
        "tds",
        "salinity",
        "ec",
    ]
    assert STANDARD_CATALOG.names == expected_names
    assert [
        row.measure for row in queries.list_measures(spark, odd_dir).collect()
    ] == expected_names


def test_catalog_round_trips_through_dataframe(spark):
    assert list(Catalog.from_frame(STANDARD_CATALOG.to_frame(spark))) == list(
        STANDARD_CATALOG
    )


def test_catalog_rejects_duplicate_or_too_many_measures():
    wind = WIND["wind"]
    with pytest.raises(ValueError, match="twice"):
        Catalog([wind, wind])
    with pytest.raises(ValueError, match="at most"):
        Catalog(replace(wind, measure=str(i)) for i in range(MAX_MEASURES + 1))


def test_unknown_measure_is_rejected(spark, odd_dir):
    with pytest.raises(ValueError, match="unknown measure 'fog'"):
        queries.scan_measures(spark, odd_dir, measures=["fog"])


def test_schema_validation_rejects_missing_column_and_wrong_type(spark, tmp_path):
    invalid_df = (
        weather_frame(spark, "1").drop("source").withColumn("value_varchar", F.lit(1))
    )
    with pytest.raises(
        ValueError, match="source must be string but is missing; value_varchar"
    ):
        scan_measures({"weather_data": invalid_df}, WIND)
    invalid_df.write.parquet(f"{tmp_path}/weather_data.parquet")
    with pytest.raises(
        ValueError, match="source must be string but is missing; value_varchar"
    ):
        scan_measures(TableFolder(spark, str(tmp_path)), WIND)


def test_strict_mode_fails_on_malformed_text_only(spark, odd_dir):
    tables = {"weather_data": weather_frame(spark, " 21 ", "", None, "1e999")}
    assert collect_tuples(scan_measures(tables, WIND, strict=True), "value") == [
        (21.0,)
    ]
    with pytest.raises(PySparkException, match="malformed wind value 'calm'"):
        scan_measures(
            {"weather_data": weather_frame(spark, "calm")}, WIND, strict=True
        ).collect()
    with pytest.raises(Exception, match="malformed .* value"):
        queries.quarantine_readings(spark, odd_dir, strict=True)


def test_two_measures_can_share_physical_name(spark):
    catalog = Catalog([WIND["wind"], replace(WIND["wind"], measure="gust")])
    readings_df = scan_measures({"weather_data": weather_frame(spark, "7")}, catalog)
    assert collect_tuples(readings_df, "measure", "value") == [
        ("gust", 7.0),
        ("wind", 7.0),
    ]


@pytest.mark.parametrize("file_format", ["csv", "json", "orc"])
def test_scan_supports_non_parquet_formats(spark, tmp_path, file_format):
    weather_frame(spark, "7", "calm").write.save(
        f"{tmp_path}/weather_data.{file_format}", file_format
    )
    readings_df = scan_measures(TableFolder(spark, str(tmp_path), file_format), WIND)
    assert collect_tuples(readings_df) == [("wind", "a", jan(1), 7.0, jan(1))]


def test_timestamp_ntz_is_read_as_utc(spark, tmp_path):
    ntz_df = weather_frame(spark, "7").withColumn(
        "time", F.expr("TIMESTAMP_NTZ '2024-01-05 03:00:00'")
    )
    ntz_df.write.parquet(f"{tmp_path}/weather_data.parquet")
    assert collect_tuples(
        scan_measures(TableFolder(spark, str(tmp_path)), WIND), "time"
    ) == [(jan(5, 3),)]


def test_lookback_prunes_date_partitions(spark, tmp_path):
    weather_df = weather_frame(spark, "1", "2", "3", "4").withColumn(
        "reading_date", utc_date("time")
    )
    weather_df.write.partitionBy("reading_date").parquet(
        f"{tmp_path}/weather_data.parquet"
    )
    readings_df = scan_measures(
        TableFolder(spark, str(tmp_path)), WIND, TimeRange(jan(2), jan(3))
    )
    assert collect_tuples(readings_df, "value") == [(2.0,), (3.0,)]
    partition_filters = (
        executed_plan(readings_df).split("PartitionFilters: ")[1].splitlines()[0]
    )
    assert "2024-01-02" in partition_filters and "2024-01-03" in partition_filters


def test_quarantine_is_idempotent(spark, tmp_path):
    row = (jan(1), "a", "wind", "calm", jan(1))
    catalog_rows = collect_tuples(WIND.to_frame(spark))
    input_dir = write_tables(
        tmp_path,
        weather_data=[row, row],
        temp_logger=[],
        water_quality=[],
        measure_catalog=catalog_rows,
    )
    for _ in range(2):
        quarantined_df = queries.quarantine_readings(
            spark, input_dir, output_dir=f"{tmp_path}/out"
        )
        assert (
            collect_tuples(quarantined_df, "raw_text", "reason")
            == [("calm", "malformed_value")] * 2
        )
