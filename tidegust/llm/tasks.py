"""Helpers for running NumPy code in Spark tasks on chunks of texts that fit in the CPU cache."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidegust.runtime import add_package_to_worker_path

# Maps each column name to its values: a list, a NumPy array or an Arrow array.
Columns = Mapping[str, object]

RUN_BYTES = 1 << 20

# Fixed per-row overhead, so that chunks of empty texts are bounded too.
_ROW_BYTES = 256

# Several copies of each batch are held off-heap, so use less than Spark's default of 64 MB.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def text_bytes(text_col: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))


def split_by_bytes(texts: pa.Array, run_bytes: int = RUN_BYTES) -> list[slice]:
    """Split a batch into even chunks of about ``run_bytes``. An oversized text ends its chunk."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES
    n_chunks = max(round(sizes.sum() / run_bytes), 1)
    chunk_ids = (np.cumsum(sizes) - sizes) * n_chunks // max(sizes.sum(), 1)
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(texts)]
    return [slice(start, stop) for start, stop in pairwise(boundaries)]


def apply_text_udf(
    func: Callable[..., Columns],
    schema_ddl: str,
    *columns: Column,
    run_bytes: int = RUN_BYTES,
) -> Column:
    """Apply ``func`` as a struct-returning Arrow UDF. It receives a list per column, texts first."""
    spark_schema, arrow_schema = _prepare_schemas(schema_ddl)

    def apply(*arrays):
        batches = [
            pa.record_batch(
                func(*(array[chunk].to_pylist() for array in arrays)),
                schema=arrow_schema,
            )
            for chunk in split_by_bytes(arrays[0], run_bytes)
        ]
        _release_unused_memory()
        return pa.concat_batches(batches).to_struct_array()

    return F.arrow_udf(apply, spark_schema)(*columns)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema_ddl: str,
) -> DataFrame:
    """Stream each partition's batches through ``func``, whose output must match ``schema_ddl``."""
    spark_schema, arrow_schema = _prepare_schemas(schema_ddl)

    def apply(batches):
        yield from (
            pa.record_batch(columns, schema=arrow_schema) for columns in func(batches)
        )
        _release_unused_memory()

    return df.mapInArrow(apply, spark_schema)


def map_groups(
    groups: GroupedData, func: Callable[[pa.Table], Columns], schema_ddl: str
) -> DataFrame:
    """Apply ``func`` to each group. The caller must ensure that group sizes are bounded."""
    spark_schema, arrow_schema = _prepare_schemas(schema_ddl)

    def apply(group):
        result = pa.table(func(group), schema=arrow_schema)
        if group.nbytes > RUN_BYTES:
            _release_unused_memory()
        return result

    return groups.applyInArrow(apply, spark_schema)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    byte_offsets = np.asarray(offsets, np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(byte_offsets) - 1, buffers)


def to_bytes_list(array: pa.Array) -> list[bytes]:
    """Convert to a list of bytes, 10x faster than ``to_pylist``, which builds a scalar per row."""
    return array.to_numpy(zero_copy_only=False).tolist()


def from_binary_array(
    array: pa.Array, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a binary array. Inverse of ``to_binary_array``."""
    _, byte_offsets, data = array.cast(pa.large_binary()).buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int64, len(array) + 1, 8 * array.offset
    )
    values = np.frombuffer(
        memoryview(data or b"")[byte_offsets[0] : byte_offsets[-1]], dtype
    )
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def _prepare_schemas(schema_ddl: str) -> tuple[StructType, pa.Schema]:
    add_package_to_worker_path()
    conf = SparkSession.active().conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, _BATCH_BYTES)
    spark_schema = StructType.fromDDL(schema_ddl)
    return spark_schema, to_arrow_schema(spark_schema)


def _release_unused_memory() -> None:
    """Release unused pool memory, or a reused worker would retain each job's peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
