"""PCA whitening: centre embeddings, project onto principal components and scale to unit variance.

Embeddings are first quantized to integers. This makes deduplication exact, so repeated vectors do
not bias the fit, and makes the mean exact regardless of summation order. The covariance matrix is
never materialized. Instead, Spark computes the products that the ``jacobi_davidson`` solver needs
as ``X'(X B) / n``, where ``X`` holds the centred rows and ``B`` is a tall-skinny matrix.

A vector is *valid* unless it is null or has a null or non-finite entry.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegust.llm.jacobi_davidson import Eigenpairs, leading_eigenpairs
from tidegust.llm.tasks import Columns, map_batches
from tidegust.runtime import materialize_as_table

# Quantized values are clamped to this magnitude so that per-tile sums fit in 64 bits.
MAX_GRID_VALUE = 2**50
_TILE_ROWS, _TILE_ENTRIES = 4096, 1 << 18

# A tile is a chunk of distinct vectors in frame-of-reference encoding: `corner` is the minimum of
# each dimension, and `entries` holds the offsets from it in the smallest integer type that fits.
_TILE_SCHEMA = (
    "dimension int, n_rows long, sums array<long>, corner binary, entries binary"
)

_MAX_LONG = 2**63 - 1


@dataclass(frozen=True)
class Centroid:
    """The count and exact per-dimension sums of the distinct quantized vectors."""

    count: int
    sums: tuple[int, ...]

    @cached_property
    def _parts(self) -> np.ndarray:
        """The integer quotient and remainder of each sum divided by the count."""
        parts = [divmod(total, self.count) for total in self.sums]
        return np.array(parts, np.int64).reshape(-1, 2).T

    def subtract(self, vectors: np.ndarray) -> np.ndarray:
        """Subtract the mean, integer part first to preserve precision when the mean is large."""
        quotient, remainder = self._parts
        return (vectors - quotient) - remainder / self.count

    def deviations(self, vectors: np.ndarray) -> pa.Array:
        """Return each vector's exact sum of ``(count * entry - sum)**2``; null on int64 overflow."""
        quotient, remainder = self._parts
        int_sums = np.square((vectors - quotient) * self.count - remainder).sum(axis=1)
        float_sums = np.square(self.subtract(vectors) * self.count).sum(axis=1)
        return pa.array(int_sums, mask=(int_sums < 0) | (float_sums > 1.5 * _MAX_LONG))


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening model. Variances are in squared quantized units, with divisor ``centre.count``."""

    resolution: float
    centre: Centroid
    components: Eigenpairs
    total_variance: float
    # Maximum absolute difference between the whitened training covariance and the identity matrix.
    identity_error: float

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return [
            value / self.total_variance for value in self.components.values.tolist()
        ]


def fit_whitening(
    embeddings: DataFrame, n_components: int = 16, resolution: float = 2.0**16
) -> Whitening:
    """Fit on the distinct quantized vectors ``floor(resolution * embedding)`` of all valid rows.

    If vector lengths differ, only the length with the most distinct vectors is used, with ties
    going to the longer one. Zero-variance components are omitted, so an empty table or a single
    vector yields no components. Other columns are ignored.
    """
    vectors = _quantize(embeddings.select("embedding"), resolution).distinct()
    tiles = materialize_as_table(map_batches(vectors, _encode_tiles, _TILE_SCHEMA))
    centroid = _compute_centroid(tiles)
    dimension = len(centroid.sums)
    tiles = tiles.filter(F.col("dimension") == dimension).select(
        "n_rows", "corner", "entries"
    )

    def multiply_by_covariance(block: np.ndarray) -> np.ndarray:
        return _mean_over_tiles(
            tiles, centroid, lambda rows: rows.T @ (rows @ block)
        ).reshape(block.shape)

    components = leading_eigenpairs(multiply_by_covariance, dimension, n_components)
    if not (n_fitted := len(components.values)):
        return Whitening(resolution, centroid, components, 0.0, 0.0)
    projection = _projection_matrix(components)

    def compute_moments(rows: np.ndarray) -> np.ndarray:
        whitened = rows @ projection
        return np.append(whitened.T @ whitened, np.square(rows).sum())

    *covariance, total_variance = _mean_over_tiles(
        tiles, centroid, compute_moments
    ).tolist()
    identity_error = float(np.abs(covariance - np.eye(n_fitted).ravel()).max())
    return Whitening(resolution, centroid, components, total_variance, identity_error)


def whiten(embeddings: DataFrame, model: Whitening) -> DataFrame:
    """Whiten every valid embedding that matches the model's dimension, without a shuffle.

    Returns ``vec_id``, ``whitened`` (one value per component) and ``deviation``, the squared
    distance from the mean times ``count**2``. The deviation is an exact integer for ranking
    outliers, or null on int64 overflow. Duplicate rows and null ids are preserved; other columns
    are ignored.
    """
    centroid = model.centre
    projection = _projection_matrix(model.components)
    dimension, n_components = projection.shape

    def whiten_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            vectors = _to_matrix(batch["embedding"], dimension)
            whitened = (centroid.subtract(vectors) @ projection).ravel()
            yield {
                "vec_id": batch["vec_id"],
                "whitened": pa.ListArray.from_arrays(
                    np.arange(len(batch) + 1) * n_components, whitened
                ),
                "deviation": centroid.deviations(vectors),
            }

    quantized = _quantize(
        embeddings.select(F.col("vec_id").cast("long"), "embedding"), model.resolution
    )
    schema = "vec_id long, whitened array<double>, deviation long"
    return map_batches(
        quantized.filter(F.size("embedding") == dimension), whiten_batches, schema
    )


def whitened_components(
    embeddings: DataFrame, n_components: int = 16, resolution: float = 2.0**16
) -> DataFrame:
    """Fit and apply whitening, returning one row per valid input row and 1-based ``component``.

    In addition to the columns from ``whiten``, each row has the number of distinct training vectors
    (``n``), the component's ``explained`` variance ratio and the model's ``identity_error``.
    """
    model = fit_whitening(embeddings, n_components, resolution)
    exploded = whiten(embeddings, model).select(
        "vec_id", "deviation", F.posexplode("whitened")
    )
    return exploded.select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(model.centre.count).cast("long").alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.get(F.lit(model.explained).cast("array<double>"), "pos").alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def _quantize(df: DataFrame, resolution: float) -> DataFrame:
    """Drop invalid embeddings and quantize the rest to integers."""
    limit = F.lit(float(MAX_GRID_VALUE))
    entries = F.col("embedding").cast("array<double>")
    # NaN sorts above infinity, and array_min and array_max both ignore nulls.
    is_finite = (F.array_min(entries) > -np.inf) & (F.array_max(entries) < np.inf)
    has_no_nulls = F.size(F.array_compact(entries)) == F.size(entries)
    quantized = F.transform(
        entries,
        lambda entry: F.floor(F.greatest(F.least(entry * resolution, limit), -limit)),
    )
    return df.filter(is_finite & has_no_nulls).withColumn("embedding", quantized)


def _to_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), dimension)


def _encode_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        lengths = pc.list_value_length(batch["embedding"])
        for dimension in lengths.unique().to_pylist():
            vectors = _to_matrix(
                batch["embedding"].filter(pc.equal(lengths, dimension)), dimension
            )
            rows_per_tile = min(max(_TILE_ENTRIES // dimension, 1), _TILE_ROWS)
            for tile in np.split(
                vectors, range(rows_per_tile, len(vectors), rows_per_tile)
            ):
                minimums = tile.min(axis=0)
                offsets = tile - minimums
                yield {
                    "dimension": [dimension],
                    "n_rows": [len(tile)],
                    "sums": [tile.sum(axis=0)],
                    "corner": [minimums.tobytes()],
                    "entries": [
                        offsets.astype(np.min_scalar_type(offsets.max())).tobytes()
                    ],
                }


def _decode_tile(n_rows: int, corner: bytes, entries: bytes) -> np.ndarray:
    corner = np.frombuffer(corner, np.int64)
    entries = np.frombuffer(entries, f"u{len(entries) // n_rows // len(corner)}")
    return entries.reshape(n_rows, -1).astype(np.int64) + corner


def _compute_centroid(tiles: DataFrame) -> Centroid:
    dimension_counts = tiles.groupBy("dimension").agg(F.sum("n_rows").alias("count"))
    count, dimension = dimension_counts.agg(
        F.max(F.struct("count", "dimension"))
    ).first()[0] or (0, 0)
    sums = (
        tiles.filter(F.col("dimension") == dimension)
        .select(F.posexplode("sums"))
        .groupBy("pos")
        .agg(F.sum(F.col("col").cast("decimal(38, 0)")))
    )
    return Centroid(count, tuple(int(total) for _, total in sorted(sums.collect())))


def _mean_over_tiles(
    tiles: DataFrame,
    centroid: Centroid,
    aggregate_tile: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Sum ``aggregate_tile`` over all centred tiles in one pass and divide by the vector count.

    Each task computes a partial sum and Spark combines them element-wise, so only the flattened
    result is collected to the driver.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoded_tiles = (tile for batch in batches for tile in batch.to_pylist())
        total = np.ravel(
            sum(
                aggregate_tile(centroid.subtract(_decode_tile(**tile)))
                for tile in encoded_tiles
            )
        )
        yield {"position": np.arange(len(total)), "value": total}

    partial_sums = map_batches(tiles, sum_partition, "position long, value double")
    totals = (
        partial_sums.groupBy("position").agg(F.sum("value").alias("value")).toArrow()
    )
    return totals.sort_by("position")["value"].to_numpy() / centroid.count


def _projection_matrix(components: Eigenpairs) -> np.ndarray:
    return components.vectors / np.sqrt(components.values)
