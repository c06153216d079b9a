"""Build chart documents and their hints, and downsample series for display."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegust.catalog import MEASURE_FIELDS, Catalog
from tidegust.functions.times import utc_date
from tidegust.operators.bins import BinGrid, compute_bin_means
from tidegust.operators.series import MAX_CELL_POINTS
from tidegust.runtime import batch_udf
from tidegust.schemas import SERIES_KEY


def build_chart_datasets(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect a detector's points into one chart per key, with its lowest and highest point.

    Each ``keys`` group must have at most one point per day, so that the lookback bounds the chart
    size. Values are compared to six decimal places, with ties broken by the earliest point.
    """
    point = F.struct(
        "x",
        "y",
        F.col("event_parm1").alias("eventParm1"),
        F.col("event_parm2").alias("eventParm2"),
    )
    rounded_y = F.round("y", 6)
    return points.groupBy(*keys).agg(
        F.count("*").alias("point_count"),
        F.min("x").alias("first_x"),
        F.max("x").alias("last_x"),
        F.min_by(point, F.struct(rounded_y, "x")).alias("lowest"),
        F.min_by(point, F.struct(-rounded_y, "x")).alias("highest"),
        F.sort_array(F.collect_list(point)).alias("dataset"),
    )


def build_chart_envelopes(datasets: DataFrame, catalog: Catalog) -> DataFrame:
    """Add each chart's display settings and ``envelope``, the JSON document a front end renders.

    The document contains ``dataset``, ``hints`` and ``metadata``. A row with a null dataset
    produces an empty chart.
    """

    def build_hint(hint_type: str, point_col: str) -> Column:
        # Null fields are omitted from the JSON, so only the field matching the hint type remains.
        fields = [
            F.when(F.lit(name == hint_type), F.col(point_col)).alias(name)
            for name in ("max", "min")
        ]
        return F.struct(F.lit(hint_type).alias("type"), *fields)

    hints = F.when(
        F.col("dataset").isNotNull(),
        F.array(build_hint("max", "highest"), build_hint("min", "lowest")),
    )
    document = F.struct(
        F.coalesce("dataset", F.array()).alias("dataset"),
        F.coalesce(hints, F.array()).alias("hints"),
        F.struct(*MEASURE_FIELDS).alias("metadata"),
    )
    extremes = {
        f"{point_col}_{axis}": F.col(point_col)[axis]
        for point_col in ("lowest", "highest")
        for axis in "xy"
    }
    return (
        catalog.attach(datasets, *MEASURE_FIELDS[1:])
        .withColumns(
            {**extremes, "envelope": F.to_json(document, {"ignoreNullFields": "true"})}
        )
        .fillna({"point_count": 0})
        .drop("lowest", "highest", "dataset")
    )


def extreme_hints(points: DataFrame, key: str, order: str) -> DataFrame:
    """Return two rows per key: the full points with the minimum and maximum ``y``.

    ``hint`` is ``'min'`` or ``'max'``, and ties are broken by the lowest ``order``. Points with a
    null coordinate are ignored.
    """
    point = F.struct(*(name for name in points.columns if name != key))
    extremes = (
        points.where(F.col("x").isNotNull() & F.col("y").isNotNull())
        .groupBy(key)
        .agg(
            F.min_by(point, F.struct("y", order)).alias("min"),
            F.min_by(point, F.struct(-F.col("y"), order)).alias("max"),
            F.count("*").alias("point_count"),
        )
    )
    return extremes.unpivot(
        [key, "point_count"], ["min", "max"], "hint", "point"
    ).select(key, "hint", "point.*", "point_count")


def daily_chart_points(readings: DataFrame) -> DataFrame:
    """Return the first, last, lowest and highest reading per series and day."""
    daily_points = readings.groupBy(
        utc_date("time").alias("reading_date"), *SERIES_KEY
    ).agg(
        F.min(F.struct("time", "value")).alias("first"),
        F.max(F.struct("time", "value")).alias("last"),
        F.min(F.struct("value", "time")).alias("low"),
        F.min(F.struct(-F.col("value"), "time", "value")).alias("high"),
    )
    return daily_points.select(
        *SERIES_KEY,
        "reading_date",
        *(
            F.col(point_col)[field].alias(f"{point_col}_{field}")
            for point_col in ("first", "last", "low", "high")
            for field in ("time", "value")
        ),
    )


def simplify_series(
    readings: DataFrame,
    catalog: Catalog,
    grid: BinGrid,
    relative_tolerance: float = 0.01,
) -> DataFrame:
    """Return bin means, with ``kept`` false for points dropped by line simplification.

    A dropped point is within ``relative_tolerance`` times the chart's y-axis range of the line
    between its retained neighbours, and no further point can be dropped. The grid must bound the
    number of bins per series.
    """
    grid.require_at_most(MAX_CELL_POINTS)

    @batch_udf("array<boolean>")
    def compute_keep_mask(
        times: pd.Series, values: pd.Series, tolerances: pd.Series
    ) -> pd.Series:
        return pd.Series(
            [simplify_line(*line) for line in zip(times, values, tolerances)]
        )

    point = F.struct(F.unix_micros("bin_start").alias("time"), "avg_value")
    lines = (
        compute_bin_means(readings, grid)
        .groupBy(*grid.keys)
        .agg(F.sort_array(F.collect_list(point)).alias("points"))
        .select(*grid.keys, "points.time", "points.avg_value")
    )
    tolerance = (F.col("domain_high") - F.col("domain_low")) * relative_tolerance
    return (
        catalog.attach(lines, "domain_low", "domain_high")
        .withColumn("kept", compute_keep_mask("time", "avg_value", tolerance))
        .select(*grid.keys, F.inline(F.arrays_zip("time", "avg_value", "kept")))
        .select(
            *grid.keys,
            F.timestamp_micros("time").alias("bin_start"),
            "avg_value",
            "kept",
        )
    )


def simplify_line(
    times: np.ndarray, values: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a keep mask, dropping alternate points within ``tolerance`` until convergence."""
    times = (times - times[0]).astype(float)
    keep_mask = np.ones(len(times), dtype=bool)
    first_candidate, unchanged_passes = 1, 0
    while unchanged_passes < 2:
        kept_indices = np.flatnonzero(keep_mask)
        positions = np.arange(first_candidate, len(kept_indices) - 1, 2)
        candidates = kept_indices[positions]
        anchors = np.delete(kept_indices, positions)
        errors = np.abs(values - np.interp(times, times[anchors], values[anchors]))
        max_errors = np.maximum.reduceat(errors, anchors)[
            np.searchsorted(anchors, candidates) - 1
        ]
        drop_indices = candidates[max_errors <= tolerance]
        keep_mask[drop_indices] = False
        unchanged_passes = 0 if len(drop_indices) else unchanged_passes + 1
        first_candidate = 3 - first_candidate
    return keep_mask
