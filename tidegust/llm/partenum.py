"""PartEnum signatures (Arasu, Ganti and Kaushik, 2006) over the characters of words.

Each word is encoded as a binary vector with one dimension for "the k-th occurrence of character c".
A single edit flips at most two bits. The dimensions are hashed into partitions, so at least one
partition contains few differing bits. Each partition is split into parts, and every combination of
parts that could exclude those bits yields a signature: a hash of the vector's projection onto those
parts. Vectors within Hamming distance two therefore always share a signature.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np

from tidegust.llm.tasks import lengths_to_offsets

MAX_DISTANCE = 2


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme. More ``parts`` give more signatures per word but fewer false positives."""

    partitions: int = 1
    parts: int = 4

    def __post_init__(self) -> None:
        if self.partitions < 1 or self.parts <= self._flips:
            raise ValueError(
                "a partition needs more parts than it can have differing bits"
            )

    @property
    def _flips(self) -> int:
        """Upper bound on the number of differing bits in the partition with the fewest."""
        return MAX_DISTANCE // self.partitions

    @cached_property
    def choices(self) -> list[tuple[int, ...]]:
        """Part indices used by each signature, numbered globally across partitions."""
        starts = range(0, self.partitions * self.parts, self.parts)
        return [
            choice
            for start in starts
            for choice in combinations(
                range(start, start + self.parts), self.parts - self._flips
            )
        ]

    def signatures(self, words: Sequence[str]) -> np.ndarray:
        """Return 64-bit signatures, one row per word and one column per entry in ``choices``."""
        word_idx, dimensions = _set_bits(words)
        n_parts = self.partitions * self.parts
        projections = np.zeros((len(words), n_parts), np.uint64)
        hashes = _splitmix64(dimensions)
        np.add.at(projections, (word_idx, (hashes >> 32) % n_parts), hashes)
        choice_hashes = [projections[:, choice].sum(axis=1) for choice in self.choices]
        choice_idx = np.arange(len(choice_hashes), dtype=np.uint64)
        return _splitmix64(np.stack(choice_hashes, axis=1) + choice_idx).view(np.int64)


def _set_bits(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Encode words as sparse binary vectors, returning each set bit's word index and dimension."""
    chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    word_idx = np.repeat(np.arange(len(words)), [len(word) for word in words])
    keys, counts = np.unique(word_idx << 21 | chars, return_counts=True)
    occurrence = np.arange(len(chars)) - np.repeat(
        lengths_to_offsets(counts)[:-1], counts
    )
    return word_idx, (
        occurrence << 21 | np.repeat(keys, counts) & (1 << 21) - 1
    ).astype(np.uint64)


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function."""
    values = values + 0x9E3779B97F4A7C15
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31
