"""Tests for onboarding a measure from its catalog entry."""

import json
from dataclasses import astuple, replace

import pytest

from tests.support import executed_plan, jan, collect_tuples, write_tables
from tidegust.catalog import STANDARD_CATALOG, Measure
from tidegust.functions.times import epoch_millis
from tidegust.operators.rules import Rule
from tidegust.plans.event_table import EventTable
from tidegust.plans.onboarding import CatalogTable, onboard_measure
from tidegust.queries import runs
from tidegust.sources.tables import TableFolder

GUST = Measure.from_settings(runs.GUST_ENTRY)
RULE = Rule(1, "sustained", "gust", "1h", "365d", 20, "threshold", "high")


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Provide four days of gusts with ties for the lowest and highest peak. The water tables are omitted."""
    rows = [
        (jan(day, hour), station, "gust", str(value), jan(day, hour))
        for day, station, peak in [
            (1, "a", 30),
            (2, None, 45),
            (3, "a", 45),
            (4, None, 30),
        ]
        for hour, value in enumerate([5, 21, peak])
    ]
    catalog_rows = [astuple(entry) for entry in STANDARD_CATALOG]
    input_dir = tmp_path_factory.mktemp("gusts")
    return TableFolder(
        spark, write_tables(input_dir, weather_data=rows, measure_catalog=catalog_rows)
    )


@pytest.fixture
def onboard(spark, tables, tmp_path):
    def run_onboarding(entry=GUST, rule=RULE, as_of=jan(31)):
        catalog_table = CatalogTable(spark, f"{tmp_path}/catalog", STANDARD_CATALOG)
        event_table = EventTable(spark, f"{tmp_path}/events")
        return onboard_measure(tables, entry, rule, catalog_table, event_table, as_of)

    return run_onboarding


def test_new_measure_is_registered_detected_stored_and_charted(
    spark, onboard, tmp_path
):
    result = onboard()
    stored_catalog = CatalogTable(spark, f"{tmp_path}/catalog").catalog()
    assert list(stored_catalog) == [*STANDARD_CATALOG, replace(GUST, ordinal=10)]
    assert (result.report.processed, result.report.ingested) == (4, 4)
    assert collect_tuples(
        result.events, "time", "value", "event_parm1", "is_lowest", "is_highest"
    ) == [
        (jan(1), 30, "NaN", True, False),
        (jan(2), 45, "NaN", False, True),
        (jan(3), 45, "2", False, False),
        (jan(4), 30, "2", False, False),
    ]
    chart = json.loads(result.charts.first().envelope)
    assert [point["y"] for point in chart["dataset"]] == [30, 45, 45, 30]
    assert chart["hints"][0]["max"]["x"] == epoch_millis(jan(2))
    assert chart["metadata"]["title"] == "Wind gust"
    assert "Scan parquet" not in executed_plan(result.charts)


def test_redefining_measure_preserves_ordinal_and_deletes_old_events(
    spark, onboard, tmp_path
):
    wind = replace(GUST, measure="wind")
    rule = replace(RULE, measure="wind")
    assert onboard(wind, rule, jan(30)).report.ingested == 4
    result = onboard(replace(wind, measure_name="breeze"), rule)
    stored_catalog = CatalogTable(spark, f"{tmp_path}/catalog").catalog()
    assert (stored_catalog["wind"].ordinal, stored_catalog["wind"].measure_name) == (
        3,
        "breeze",
    )
    assert list(stored_catalog.without("wind")) == list(
        STANDARD_CATALOG.without("wind")
    )
    assert result.events.isEmpty()
    chart = json.loads(result.charts.first().envelope)
    assert (chart["dataset"], chart["hints"], chart["metadata"]["measure"]) == (
        [],
        [],
        "wind",
    )


def test_rate_detector_flags_min_and_max_per_series(spark, tables):
    events_df = runs.onboard_measure(
        spark, tables.folder, detector="rate", threshold=8, event_type="rateofchange"
    )
    assert collect_tuples(
        events_df, "series_id", "time", "value", "is_lowest", "is_highest"
    ) == [
        (None, jan(2), 0.4, False, True),
        (None, jan(4), 0.25, True, False),
        ("a", jan(1), 0.25, True, False),
        ("a", jan(3), 0.4, False, True),
    ]


@pytest.mark.parametrize(
    "field", ["table_name", "series_column", "value_column", "measure"]
)
def test_invalid_entry_is_rejected_before_any_write(onboard, tmp_path, field):
    with pytest.raises(ValueError, match="absent"):
        onboard(replace(GUST, **{field: "absent"}))
    assert not list(tmp_path.iterdir())


def test_entry_with_missing_or_unknown_fields_is_rejected():
    with pytest.raises(ValueError, match="colour, units"):
        Measure.from_settings(runs.GUST_ENTRY | {"units": None, "colour": "red"})
