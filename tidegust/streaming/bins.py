"""Per-series bin totals, updated incrementally as readings arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidegust.catalog import Catalog
from tidegust.functions.exact import Total
from tidegust.functions.times import ALL_TIME, Duration, TimeRange
from tidegust.operators.bins import BinGrid, aggregate_bins, merge_totals
from tidegust.schemas import BIN_TOTALS_SCHEMA, SERIES_KEY
from tidegust.sources.readings import scan_measures
from tidegust.sources.snapshots import Progress
from tidegust.sources.tables import Tables
from tidegust.streaming.job import StreamJob


class BinStream(StreamJob):
    """Streaming job that maintains bin totals for the catalog's measures.

    Each micro-batch only appends its partial totals. Totals for the same bin are merged on read,
    and compacted once their partition has accumulated many appends.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        catalog: Catalog,
        bin_width: Duration = "1h",
        time_range: TimeRange = ALL_TIME,
        period: str = "day",
    ):
        super().__init__(spark, folder, catalog, period)
        self.time_range = time_range
        self.grid = BinGrid.over(time_range, bin_width)
        self.bins = self.table("bins", BIN_TOTALS_SCHEMA, "bin_start")

    def source(self, streams: Tables) -> DataFrame:
        return scan_measures(streams, self.catalog, self.time_range).drop("ingested_at")

    def apply(self, batch_df: DataFrame, progress: Progress) -> None:
        self.add_totals(self.totals_of(batch_df), progress)

    def totals_of(self, batch_df: DataFrame) -> DataFrame:
        return aggregate_bins(batch_df, self.grid)

    def add_totals(self, totals: DataFrame, progress: Progress) -> None:
        if not self.bins.has_reached(progress):
            self.bins.append(totals, progress)
            self.bins.compact(combine=merge_totals)

    def read(self) -> DataFrame:
        mean = Total.stored().rounded_mean().alias("avg_value")
        return merge_totals(self.bins.read()).select(
            *SERIES_KEY, "bin_start", "reading_count", mean, "min_value", "max_value"
        )
