"""Bloom filter cascade for exact set membership in a few bits per key (Larisch et al., 2017).

The first Bloom filter stores the member keys. The second stores the first one's false positives,
the third stores the member keys that are false positives of the second, and so on until a level
has no false positives. Lookups are exact for every member key and for every key in the *universe*
that the cascade was built against. Any other key may be a false positive.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegust.llm.tasks import Columns, lengths_to_offsets, map_batches
from tidegust.runtime import (
    ObservedMetrics,
    add_package_to_worker_path,
    materialize_as_table,
)

# These two limits cap the first level at 29 MB and keep all later levels under 10 MB.
MAX_KEYS = 8_000_000
_MAX_PROBES = 20

# One probe per key would give the smallest cascade. Four probes need a quarter as many passes
# over the unresolved keys, at the cost of one ninth more space.
_LATER_LEVEL_PROBES = 4
_MAX_LEVELS = 64


@dataclass(frozen=True)
class BloomFilter:
    """One cascade level. Each level uses different hashes, so its false positives differ."""

    level: int
    probes: int
    words: np.ndarray

    def holds(self, fingerprints: np.ndarray) -> np.ndarray:
        candidates = np.arange(len(fingerprints))
        for probe in range(self.probes):
            bit_pos = _bit_positions(
                fingerprints[candidates], self.level, probe, len(self.words)
            )
            candidates = candidates[
                (self.words[bit_pos >> 6] >> (bit_pos & 63) & 1).astype(np.bool_)
            ]
        is_match = np.zeros(len(fingerprints), np.bool_)
        is_match[candidates] = True
        return is_match


@dataclass(frozen=True)
class Cascade:
    """Bloom filter cascade. A member key matches an odd number of levels before its first miss."""

    levels: tuple[BloomFilter, ...] = ()

    @property
    def n_bytes(self) -> int:
        return sum(level.words.nbytes for level in self.levels)

    def holds(self, fingerprints: np.ndarray) -> np.ndarray:
        is_member = np.zeros(len(fingerprints), np.bool_)
        candidates = np.arange(len(fingerprints))
        for level in self.levels:
            candidates = candidates[level.holds(fingerprints[candidates])]
            is_member[candidates] ^= True
        return is_member

    def contains(self, keys: Column) -> Column:
        """Broadcast the cascade and return a membership flag for each key in an array column."""
        add_package_to_worker_path()
        broadcast_cascade = SparkSession.active().sparkContext.broadcast(self)

        def check_membership(rows):
            is_member = broadcast_cascade.value.holds(
                rows.flatten().to_numpy().view(np.uint64).reshape(-1, 2)
            )
            return pa.ListArray.from_arrays(
                lengths_to_offsets(rows.value_lengths().to_numpy() // 2), is_member
            )

        return F.arrow_udf(check_membership, "array<boolean>")(
            F.flatten(F.transform(keys, _fingerprint))
        )


def build_cascade(members_df: DataFrame, universe_df: DataFrame) -> Cascade:
    """Build a cascade of at most ``MAX_KEYS`` members. Both inputs need a string column ``key``.

    Null keys are dropped and duplicates count once. The universe is scanned twice and never
    shuffled or joined: only keys that match the first level are processed further, and there are
    about as many of those as there are members.
    """
    key = F.col("key")
    member_metrics = ObservedMetrics(keys=F.count("*"))
    members_df = materialize_as_table(
        member_metrics.on(members_df.select(key).dropna().distinct())
    )
    if member_metrics["keys"] > MAX_KEYS:
        raise ValueError(
            f"a cascade holds {MAX_KEYS} keys; deal a longer list into several"
        )
    if not member_metrics["keys"]:
        return Cascade()
    universe_df = universe_df.select(key).dropna()
    n_universe = universe_df.agg(F.approx_count_distinct(key)).first()[0]

    levels = []
    included_df = members_df
    excluded_df = universe_df
    n_included = member_metrics["keys"]
    n_probes = min(
        math.ceil(math.log2(max(n_universe / n_included, 1) + 1)), _MAX_PROBES
    )
    while n_included:
        if len(levels) == _MAX_LEVELS:
            raise RuntimeError(
                "a listed and an unlisted key have the same 128-bit fingerprint"
            )
        levels.append(
            _build_bloom_filter(included_df, n_included, len(levels), n_probes)
        )
        matched_df = excluded_df.filter(
            Cascade((levels[-1],)).contains(F.array(key))[0]
        )
        metrics = ObservedMetrics(count=F.count("*"))
        false_positives_df = materialize_as_table(
            metrics.on(
                matched_df
                if levels[1:]
                else _find_false_positives(matched_df, members_df)
            )
        )
        included_df, excluded_df, n_included, n_probes = (
            false_positives_df,
            included_df,
            metrics["count"],
            _LATER_LEVEL_PROBES,
        )
    return Cascade(tuple(levels))


def _find_false_positives(matched_df: DataFrame, members_df: DataFrame) -> DataFrame:
    """Return distinct false positives. Skewed keys are pre-aggregated before the shuffle."""
    flagged_df = matched_df.withColumn("listed", F.lit(False)).union(
        members_df.select("key", F.lit(True))
    )
    merged_df = flagged_df.groupBy("key").agg(F.bool_or("listed").alias("listed"))
    return merged_df.filter(~F.col("listed")).select("key")


def _build_bloom_filter(
    keys_df: DataFrame, n_keys: int, level: int, n_probes: int
) -> BloomFilter:
    """Build a filter with a false positive rate of ``2**-n_probes`` by merging per-task bitsets."""
    n_words = math.ceil(n_keys * n_probes / math.log(2) / 64)

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        words = np.zeros(n_words, np.uint64)
        for batch in batches:
            fingerprints = batch[0].flatten().to_numpy().view(np.uint64).reshape(-1, 2)
            for probe in range(n_probes):
                bit_pos = _bit_positions(fingerprints, level, probe, n_words)
                np.bitwise_or.at(words, bit_pos >> 6, 1 << (bit_pos & 63))
        nonzero_idx = np.flatnonzero(words)
        yield {"position": nonzero_idx, "bits": words[nonzero_idx].view(np.int64)}

    partial_bits_df = map_batches(
        keys_df.select(_fingerprint("key")), set_bits, "position long, bits long"
    )
    merged_bits = (
        partial_bits_df.groupBy("position")
        .agg(F.bit_or("bits").alias("bits"))
        .toArrow()
    )
    words = np.zeros(n_words, np.int64)
    words[merged_bits["position"].to_numpy()] = merged_bits["bits"].to_numpy()
    return BloomFilter(level, n_probes, words.view(np.uint64))


def _fingerprint(key: Column | str) -> Column:
    return F.array(F.xxhash64(key), F.xxhash64(F.lit(1), key))


def _bit_positions(
    fingerprints: np.ndarray, level: int, probe: int, n_words: int
) -> np.ndarray:
    """Apply double hashing, with bit mixing to keep probes independent even in a one-word filter."""
    hashes = fingerprints[:, 0] + (level * _MAX_PROBES + probe) * fingerprints[:, 1]
    hashes = (hashes ^ hashes >> 32) * 0x9E3779B97F4A7C15
    return (hashes ^ hashes >> 32) % (64 * n_words)
