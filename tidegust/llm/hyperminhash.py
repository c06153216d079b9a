"""HyperMinHash sketches of word shingles (Yu and Weber, "MinHash in LogLog space").

Each shingle is hashed into one of 256 buckets. A 16-bit *register* stores the bucket's minimum hash
as its leading zero count and the ten bits after the first set bit. Zero marks an empty bucket.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from tidegust.llm.words import NON_BLANK, TokenizedTexts, sorted_distinct, window_ids

BUCKETS = 256
REGISTER = np.dtype("<u2")

_BUCKET_BITS, _MANTISSA_BITS = 8, 10

# Number of hash bits used after the bucket prefix. A float64 represents them exactly.
_VALUE_BITS = 52

# False negative tolerances for a pair at the threshold, in LSH banding and in Jaccard estimation.
_BAND_MISS_PROBABILITY = 1e-5
_STANDARD_ERRORS = 5.0


def _mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def _combine_hashes(columns: Sequence[np.ndarray]) -> np.ndarray:
    combined = columns[0]
    for column in columns[1:]:
        combined = combined * 0x9E3779B97F4A7C15 + column
    return _mix(combined)


_BUCKET_STARTS = np.arange(BUCKETS, dtype=np.uint64) << 64 - _BUCKET_BITS

# [i, j] is the rank of bucket i as a source for filling bucket j. Each bucket ranks itself first.
_DENSIFICATION_ORDER = _mix(np.arange(1, BUCKETS**2 + 1, dtype=np.uint64)).reshape(
    BUCKETS, BUCKETS
)
np.fill_diagonal(_DENSIFICATION_ORDER, 0)
_DENSIFICATION_ORDER = (
    _DENSIFICATION_ORDER.argsort(axis=0).argsort(axis=0).astype(np.uint8)
)


class Shingles:
    """Sets of ``width``-word shingles for a batch of texts, with A-Z lowercased.

    A text with fewer than ``width`` words forms a single shingle. A text with no words has none.
    """

    def __init__(self, texts: Sequence[bytes], width: int):
        self.words = TokenizedTexts.of(texts, NON_BLANK, lower=True)
        self.width = width

    def hashed(self) -> list[np.ndarray]:
        """Return each text's shingle set as sorted 64-bit hashes that are stable across tasks."""
        padded = self._padded(self.words.hashes(), 0)
        n_windows = len(padded) - self.width + 1
        return self._sets(
            _combine_hashes([padded[i : i + n_windows] for i in range(self.width)])
        )

    def numbered(self) -> list[np.ndarray]:
        """Return each text's shingle set as collision-free ids that are valid only in this batch."""
        padded = self._padded(self.words.ids, len(self.words.vocabulary))
        return self._sets(window_ids(padded, self.width))

    def _padded(self, values: np.ndarray, pad_value: int) -> np.ndarray:
        return np.insert(
            values, np.repeat(self.words.bounds[1:], self.width - 1), pad_value
        )

    def _sets(self, windows: np.ndarray) -> list[np.ndarray]:
        shingle_sets = []
        for text_index, (word_start, word_end) in enumerate(
            pairwise(self.words.bounds.tolist())
        ):
            start = word_start + text_index * (self.width - 1)
            n_shingles = max(
                word_end - word_start - self.width + 1, word_end > word_start
            )
            shingle_sets.append(sorted_distinct(windows[start : start + n_shingles]))
        return shingle_sets


def sketch(hash_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Build one row of registers for each sorted set of hashes."""
    # A bucket is empty if its entry ends up holding a hash from a different bucket.
    min_hashes = np.tile(~_BUCKET_STARTS, (len(hash_sets), 1))
    for row, hashes in zip(min_hashes, hash_sets):
        if len(hashes):
            row[:] = hashes.take(hashes.searchsorted(_BUCKET_STARTS), mode="clip")
    is_filled = min_hashes >> 64 - _BUCKET_BITS == np.arange(BUCKETS)
    value = (min_hashes << _BUCKET_BITS >> 64 - _VALUE_BITS | 1).astype(np.float64)
    fraction, bit_length = np.frexp(value)
    mantissa = ((2 * fraction - 1) * (1 << _MANTISSA_BITS)).astype(np.int32)
    registers = (_VALUE_BITS - bit_length + 1) << _MANTISSA_BITS | mantissa
    return (registers * is_filled).astype(REGISTER)


def rows_per_band(threshold: float) -> int:
    """Return the largest LSH band size within the false negative tolerance at ``threshold``, or 1."""
    miss_rates = {
        band_size: (1 - threshold**band_size) ** (BUCKETS // band_size)
        for band_size in range(1, 33)
    }
    return max(
        (
            band_size
            for band_size, rate in miss_rates.items()
            if rate <= _BAND_MISS_PROBABILITY
        ),
        default=1,
    )


def band_keys(registers: np.ndarray, band_size: int) -> np.ndarray:
    """Compute a 64-bit LSH key per band of ``band_size`` registers. Sketches must be non-empty.

    Sketches are densified first: each empty bucket copies the first filled register in its own
    probe order, so short texts match on a band as often as long texts of the same similarity.
    """
    values = registers.astype(np.uint64) | np.arange(BUCKETS, dtype=np.uint64) << 16
    for sketch_index in np.flatnonzero(~registers.all(axis=1)):
        filled = np.flatnonzero(registers[sketch_index])
        values[sketch_index] = values[
            sketch_index, filled[_DENSIFICATION_ORDER[filled].argmin(axis=0)]
        ]
    n_bands = BUCKETS // band_size
    columns = [
        values[:, row * n_bands : (row + 1) * n_bands] for row in range(band_size)
    ]
    return _combine_hashes(
        [np.arange(n_bands, dtype=np.uint64), *map(_mix, columns)]
    ).view(np.int64)


def estimate_jaccard(
    query: np.ndarray,
    query_size: int,
    candidates: np.ndarray,
    candidate_sizes: np.ndarray,
) -> np.ndarray:
    """Estimate the Jaccard similarity between a query sketch and each candidate sketch.

    The estimate is the fraction of non-empty buckets that match, corrected for the collisions
    expected from register compression.
    """
    n_matching = ((candidates == query) & (query != 0)).sum(axis=1)
    n_filled = ((candidates | query) != 0).sum(axis=1)
    n_collisions = expected_collisions(query_size, candidate_sizes)
    return (n_matching - n_collisions) / (n_filled - n_collisions)


def expected_collisions(query_size: int, candidate_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of the given sizes.

    A bucket's minimum is exponentially distributed. Two minima collide if they fall in the same
    quantization interval, whose average width is their value over ``2 ** mantissa_bits * 2 ln 2``.
    """
    fraction = query_size / (query_size + candidate_sizes)
    return BUCKETS * fraction * (1 - fraction) / (2**_MANTISSA_BITS * 2 * np.log(2))


def estimate_lower_bound(threshold: float) -> float:
    """Return the Jaccard estimate below which a pair is almost certainly under ``threshold``."""
    return (
        threshold
        - _STANDARD_ERRORS * np.sqrt(threshold * (1 - threshold) / BUCKETS)
        - 1e-9
    )
