"""Streaming ingestion of sensor feeds into a readings table and chart points into an event table."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegust.catalog import Catalog
from tidegust.functions.times import DAY, HOUR, epoch_hour, time_bin, utc_date
from tidegust.operators.joins import fits_broadcast, null_safe_join, measure_size_bytes
from tidegust.operators.points import validate_points, to_event_records
from tidegust.plans.event_table import EventTable
from tidegust.plans.imports import row_quarantine_table
from tidegust.plans.writer import reject_table, set_aside
from tidegust.runtime import (
    materialize,
    run_concurrently,
    count_tasks_for_rows,
    choose_num_partitions,
)
from tidegust.schemas import EVENT_COLUMNS, SENSOR_TABLES, SERIES_KEY
from tidegust.sources.readings import scan_measures, unusable_rows
from tidegust.sources.snapshots import Progress
from tidegust.sources.tables import Tables
from tidegust.streaming.job import StreamJob

_READING_KEY = (*SERIES_KEY, "time", "value")


class ReadingStream(StreamJob):
    """Merges the sensor feeds into one deduplicated readings table and quarantines invalid rows.

    Duplicates are detected however late they arrive, by scanning only their own time partition.
    """

    def __init__(
        self, spark: SparkSession, folder: str, catalog: Catalog, period: str = "day"
    ):
        super().__init__(spark, folder, catalog, period)
        self.quarantine = row_quarantine_table(
            spark, f"{self.folder}/quarantine", period
        )
        self.readings = self.table(
            "readings",
            "measure string, series_id string, time timestamp, value double, reading_date date",
            "time",
        )

    @property
    def inputs(self) -> list[str]:
        return sorted({*SENSOR_TABLES, *self.catalog.table_names})

    def source(self, streams: Tables) -> DataFrame:
        feeds = [
            streams[name].select(F.struct("*").alias(name)) for name in self.inputs
        ]
        return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), feeds)

    def apply(self, batch: DataFrame, progress: Progress) -> None:
        batch.persist()
        try:
            tables = {
                name: batch.dropna(subset=name).select(f"{name}.*")
                for name in self.inputs
            }
            store = partial(self._store, scan_measures(tables, self.catalog))
            quarantine = partial(
                self._set_aside, unusable_rows(tables, self.catalog), progress
            )
            run_concurrently(self.spark, [store, quarantine])
        finally:
            batch.unpersist()

    def read(self) -> DataFrame:
        return self.readings.read()

    def _set_aside(self, invalid_rows: DataFrame, progress: Progress) -> None:
        if not self.quarantine.has_reached(progress) and not invalid_rows.isEmpty():
            self.quarantine.append(invalid_rows, progress)
            self.quarantine.compact()

    def _store(self, readings: DataFrame) -> None:
        """Append readings, deduplicated within the batch and against the stored rows.

        Deduplication reuses the shuffle needed for the write.
        """
        daily_stats = materialize(
            readings.groupBy("series_id", time_bin("time", DAY).alias("day"))
            .agg(F.bit_or(_hour_bit()).alias("hours"), F.count("*").alias("count"))
            .withColumnRenamed("day", "time")
        )
        period = self.readings.partition.alias("period")
        stored = self._stored_near(daily_stats)
        counts = daily_stats.select(period, "count").union(
            stored.select(period, F.lit(1))
        )
        row_counts = dict(counts.groupBy("period").sum("count").collect())
        if not row_counts:
            return
        new_readings = (
            readings.select(*_READING_KEY, F.lit(True).alias("is_new"))
            .union(stored.select(*_READING_KEY, F.lit(False)))
            .withColumn(
                "lane", _salted_partition_id(self.readings.partition, row_counts)
            )
            .repartitionById(
                choose_num_partitions(self.spark, sum(row_counts.values())), "lane"
            )
            .groupBy("lane", *_READING_KEY)
            .agg(F.every("is_new").alias("is_new"))
            .filter("is_new")
        )
        self.readings.append_in_place(
            new_readings.withColumn("reading_date", utc_date("time"))
        )
        self.readings.compact()

    def _stored_near(self, stats: DataFrame) -> DataFrame:
        """Return the stored readings for the device-hours that a batch covers.

        ``stats`` holds an hour bitmask per device and day. If it is too large to broadcast, the
        masks are combined across devices.
        """
        if not self.readings.partitions:
            return self.readings.read()
        periods = self.readings.partitions & self.readings.partitions_of(stats)
        stored = self.readings.read(periods).withColumn("day", time_bin("time", DAY))
        stats = stats.filter(self.readings.partition.isin(*periods)).withColumnRenamed(
            "time", "day"
        )
        combined_masks = stats.groupBy("day").agg(F.bit_or("hours").alias("hours"))
        for masks in (stats.drop("count"), combined_masks):
            if fits_broadcast(measure_size_bytes(masks)):
                joined = null_safe_join(
                    stored, F.broadcast(masks), masks.drop("hours").columns
                )
                return joined.filter(F.col("hours").bitwiseAND(_hour_bit()) != 0)
        return stored


class PointStream(StreamJob):
    """Upserts chart points into an event table, keeping the highest version of each event.

    Streamed records keep their ``point_id`` to break ties between equal versions across batches.
    """

    def __init__(
        self, spark: SparkSession, folder: str, catalog: Catalog, events: EventTable
    ):
        super().__init__(spark, folder, catalog)
        self.events = events
        self.rejects = reject_table(spark, f"{self.folder}/rejects")

    @property
    def inputs(self) -> list[str]:
        return ["pending_points"]

    def source(self, streams: Tables) -> DataFrame:
        return streams["pending_points"]

    def apply(self, batch: DataFrame, progress: Progress) -> None:
        validated = materialize(validate_points(batch, self.catalog))
        upsert = partial(self.events.upsert, to_event_records(validated))
        run_concurrently(
            self.spark, [upsert, partial(set_aside, validated, self.rejects)]
        )

    def read(self) -> DataFrame:
        return self.events.read().select(*EVENT_COLUMNS)


def _salted_partition_id(period: Column, row_counts: Mapping[str, int]) -> Column:
    """Return a shuffle partition ID that salts each period according to its row count.

    Duplicates get the same ID. The largest periods are numbered first, so assigning the IDs
    round-robin balances the load across tasks.
    """
    periods = sorted(row_counts, key=row_counts.get, reverse=True)
    task_counts = [count_tasks_for_rows(row_counts[name]) for name in periods]
    index = F.array_position(F.lit(periods), period).cast("int") - 1
    offset = F.lit([0, *accumulate(task_counts)])[index]
    num_salts = F.lit(task_counts)[index]
    return offset + F.pmod(F.hash("series_id", epoch_hour("time")), num_salts)


def _hour_bit() -> Column:
    """Return a 24-bit mask with only the bit for the row's UTC hour set."""
    return F.call_function(
        "shiftleft", F.lit(1), F.pmod(epoch_hour("time"), 24).cast("int")
    )
