"""Spark session setup, shared scratch storage and helpers that control query execution."""

from __future__ import annotations

import math
import os
import tempfile
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Parquet keeps min/max statistics for this timestamp type, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming jobs checkpoint every micro-batch; let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# In local mode, parallel partition discovery is much slower than listing directories sequentially.
_LOCAL_SETTINGS = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "2000"}

# Number of narrow rows a task can sort and group in memory without spilling.
ROWS_PER_TASK = 500_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session, or create one with the recommended settings.

    These settings only affect performance and display; results are the same in any session.
    """
    if active_session := SparkSession.getActiveSession():
        return active_session
    builder = SparkSession.builder.appName("tidegust")
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config(map=_LOCAL_SETTINGS)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def add_package_to_worker_path() -> None:
    """Add this checkout to local workers' ``PYTHONPATH``. On a cluster, use ``--py-files``."""
    sc = SparkSession.active().sparkContext
    repo_root = str(Path(__file__).resolve().parents[1])
    python_paths = [
        path for path in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if sc.master.startswith("local") and repo_root not in python_paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join([*python_paths, repo_root])


def batch_udf(return_type: str) -> Callable:
    """Return a ``pandas_udf`` decorator for a function that calls into this package."""
    add_package_to_worker_path()
    return F.pandas_udf(return_type)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tidegust-")
    shared_dir = shared_dir.rstrip("/")
    if urlparse(shared_dir).path not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def resolve_output_dir(spark: SparkSession, folder: str | None = None) -> str:
    """Return ``folder`` if given, otherwise a unique path under the shared directory."""
    return (
        folder.rstrip("/")
        if folder
        else f"{get_shared_dir(spark)}/tidegust-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, giving Spark accurate size statistics.

    A checkpoint, as used by ``materialize``, inherits its source plan's size estimate. Iterative
    self-joins square that estimate on every iteration, until planning takes longer than execution.
    """
    output_path = resolve_output_dir(df.sparkSession)
    df.write.parquet(output_path)
    return df.sparkSession.read.schema(df.schema).parquet(output_path)


def count_tasks_for_rows(row_count: int) -> int:
    """Return the number of tasks needed for ``row_count`` rows, at ``ROWS_PER_TASK`` each."""
    return math.ceil(row_count / ROWS_PER_TASK)


def choose_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Return a partition count that uses every core and lets each partition fit in memory.

    By default, Spark sizes partitions by compressed bytes and caps their number.
    """
    return max(count_tasks_for_rows(row_count), spark.sparkContext.defaultParallelism)


class ObservedMetrics:
    """Aggregate metrics collected during a write, without running an extra job.

    Attach them to the DataFrame being written, after its last shuffle. Final-stage tasks are
    counted once, but an earlier task that is recomputed after executor loss would be counted twice.
    """

    def __init__(self, **aggregates: Column):
        self._aggregates = [
            aggregate.alias(name) for name, aggregate in aggregates.items()
        ]
        self._observation = Observation()

    def on(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with the metrics attached. The first action on it populates them."""
        return df.observe(self._observation, *self._aggregates)

    def __getitem__(self, name: str):
        return self._values[name]

    @cached_property
    def _values(self) -> dict[str, object]:
        return self._observation.get


def run_concurrently[T](
    spark: SparkSession, steps: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent steps as concurrent Spark jobs, so small jobs don't leave cores idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def with_column_no_pushdown(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add an expensive column that downstream filters can use without recomputing it.

    Predicate pushdown inlines a projected expression into the filter, but Spark never does this
    for generator output, so the column is passed through ``explode``.
    """
    return df.withColumn(name, expression).withColumn(name, F.explode(F.array(name)))


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
