"""Shared defaults and input loaders for the built-in queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidegust.catalog import STANDARD_CATALOG, Catalog
from tidegust.functions.times import ALL_TIME, Duration, Instant, TimeRange
from tidegust.operators.bins import BinGrid, bin_steps
from tidegust.operators.events import get_current_events
from tidegust.sources.readings import scan_measures
from tidegust.sources.tables import TableFolder

# Queries called from Python default to a fixed as-of time for reproducibility. The CLI, the
# operators and the jobs in ``plans`` default to the current time.
AS_OF = "2024-01-31T00:00:00Z"

WIND_THRESHOLD = 20
RAIN_THRESHOLD = 15


def load_standard_readings(
    spark: SparkSession, data_dir: str, *measures: str, within: TimeRange = ALL_TIME
) -> DataFrame:
    """Load readings for the given standard measures. No catalog table is required."""
    return scan_measures(
        TableFolder(spark, data_dir), STANDARD_CATALOG.only(*measures), within
    )


def resolve_catalog(tables: TableFolder, own_catalog: bool) -> Catalog:
    """Load the ``measure_catalog`` table if ``own_catalog`` is set, else the standard catalog."""
    return tables.catalog() if own_catalog else STANDARD_CATALOG


def load_measure_readings(
    spark: SparkSession,
    data_dir: str,
    measure: str,
    within: TimeRange,
    own_catalog: bool,
) -> DataFrame:
    """Load readings for one measure in the selected catalog."""
    tables = TableFolder(spark, data_dir)
    return scan_measures(
        tables, resolve_catalog(tables, own_catalog).only(measure), within
    )


def load_standard_bin_steps(
    spark: SparkSession,
    data_dir: str,
    *measures: str,
    lookback: Duration,
    as_of: Instant,
    bin_width: Duration = "1h",
) -> tuple[DataFrame, BinGrid]:
    """Return the bin steps and grid for the given standard measures over a lookback window."""
    time_range = TimeRange.trailing(lookback, as_of)
    grid = BinGrid.over(time_range, bin_width)
    return (
        bin_steps(
            load_standard_readings(spark, data_dir, *measures, within=time_range), grid
        ),
        grid,
    )


def load_catalog_readings(
    spark: SparkSession,
    data_dir: str,
    within: TimeRange = ALL_TIME,
    levels_only: bool = False,
) -> tuple[DataFrame, Catalog]:
    """Return readings for all measures in the ``data_dir`` catalog table, along with the catalog.

    ``levels_only`` excludes rain, which is a cumulative counter rather than a level.
    """
    tables = TableFolder(spark, data_dir)
    catalog = tables.catalog().without("rain") if levels_only else tables.catalog()
    return scan_measures(tables, catalog, within), catalog


def load_current_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest version of each event from the event history in ``data_dir``."""
    return get_current_events(TableFolder(spark, data_dir)["stored_events"])
