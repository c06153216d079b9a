"""Pack documents into full training sequences with balanced compute cost.

With attention restricted to each piece, a piece of n tokens costs
``linear * n + quadratic * n**2``. Full sequences can therefore vary widely in cost, and the most
expensive one becomes the straggler in a training step.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegust.llm.encoding import ID_TYPE, Encoder
from tidegust.llm.tasks import (
    Columns,
    to_binary_array,
    lengths_to_offsets,
    from_binary_array,
    map_batches,
    map_groups,
    split_by_bytes,
    text_bytes,
)

POOL_BYTES = 2 << 20

_POOLS_PER_TASK = 16

_MAX_TRACKED_ROWS = 200_000

_PIECE_SCHEMA = "doc_id long, copy long, start long, doc_tokens long, ids binary"
_SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens long, cost double, ids binary, "
    "pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)


@dataclass(frozen=True)
class AttentionCost:
    """Compute cost of a piece, in units of one token's pass through the dense layers.

    For a layer of width d, the dense part takes 24 d**2 operations per token and causal attention
    takes 2 d n**2 per piece, so ``quadratic`` is 1 / (12 d). The default assumes d = 1,024.
    """

    linear: float = 1.0
    quadratic: float = 1 / (12 * 1024)

    def __call__(self, length: int) -> float:
        return length * (self.linear + self.quadratic * length)


def pack_sequences(
    documents: DataFrame,
    encoder: Encoder,
    capacity: int = 1024,
    cost: AttentionCost = AttentionCost(),
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenize each row's ``text`` and pack the ids into sequences of ``capacity`` tokens.

    Documents are split into pieces of at most ``capacity`` tokens, which are hash-partitioned into
    pools of about ``pool_bytes`` of text. Each pool is a random sample of the corpus and is
    balanced independently, with less than one sequence of padding. The number of tasks scales with
    the number of pools.

    Returns one row per sequence: ``sequence_id`` (unique, with a few gaps), ``n_tokens``, ``cost``,
    binary ``ids`` padded with the end token, and its ordered ``pieces``, each with ``doc_id``,
    ``start`` in its document, ``length``, ``doc_tokens`` and ``offset`` in the sequence.

    Null or empty text encodes to just the end token. Rows with a null or duplicate id are packed
    normally. Ties are broken by the lower ``doc_id``, so the result for distinct rows does not
    depend on input order. Texts are never truncated, empty input returns no rows, and other columns
    are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    doc_id = F.col("doc_id").cast("long")
    texts = documents.select(doc_id.alias("doc_id"), text_bytes().alias("text"))
    # The byte length, plus one for the end token, is an upper bound on a text's token count.
    total_bytes = texts.agg(F.sum(F.length("text").cast("long") + 1)).first()[0] or 0
    n_pools = total_bytes // pool_bytes + 1
    sc = documents.sparkSession.sparkContext
    n_tasks = max(
        -(-n_pools // _POOLS_PER_TASK), min(n_pools, 2 * sc.defaultParallelism)
    )
    encoder_bc = sc.broadcast(encoder)
    id_dtype = np.min_scalar_type((1 << encoder.id_bits) - 1)
    pad_id = encoder.end_id

    pieces = map_batches(
        texts,
        lambda batches: _encode_and_split(
            batches, encoder_bc.value, capacity, id_dtype
        ),
        _PIECE_SCHEMA,
    )
    pool = F.pmod(F.xxhash64("doc_id", "copy", "start", "ids"), F.lit(n_pools))
    return map_groups(
        pieces.withColumn("pool", pool).repartition(n_tasks, "pool").groupBy("pool"),
        lambda group: _pack_pool(group, n_pools, capacity, cost, id_dtype, pad_id),
        _SEQUENCE_SCHEMA,
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its token ``ids`` and their CRC-32."""
    id_bytes = ID_TYPE.itemsize
    piece_ids = F.substring(
        "ids", F.col("offset") * id_bytes + 1, F.col("length") * id_bytes
    )
    return sequences.select("sequence_id", "cost", "ids", F.inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        F.crc32(piece_ids).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        F.col("cost").alias("sequence_cost"),
        piece_ids.alias("ids"),
    )


def balance_sequences(
    lengths: Sequence[int], capacity: int, cost: AttentionCost
) -> list[list[tuple[int, int, int]]]:
    """Bin-pack items into the fewest sequences, as (item index, start token, length) tuples.

    Items are assigned longest first to the lowest-cost sequence with enough free space. An item
    that fits nowhere is split to fill the sequence with the most space, and the rest is requeued.
    """
    sequences = [[] for _ in range(-(-sum(lengths) // capacity))]
    items = [(-length, item, 0) for item, length in enumerate(lengths)]
    heapify(items)
    # Two heaps: sequences that fit the current item (lowest cost first) and all other sequences
    # (most free space first).
    cost_heap = []
    space_heap = [(-capacity, seq_idx, 0.0) for seq_idx in range(len(sequences))]
    while items:
        neg_size, item, start = heappop(items)
        length = -neg_size
        while space_heap and (-space_heap[0][0] >= length or not cost_heap):
            neg_size, seq_idx, seq_cost = heappop(space_heap)
            heappush(cost_heap, (seq_cost, seq_idx, -neg_size))
        seq_cost, seq_idx, free_space = heappop(cost_heap)
        n_placed = min(length, free_space)
        sequences[seq_idx].append((item, start, n_placed))
        if n_placed < length:
            heappush(items, (n_placed - length, item, start + n_placed))
        if n_placed < free_space:
            heappush(
                space_heap, (n_placed - free_space, seq_idx, seq_cost + cost(n_placed))
            )
    return sequences


def _encode_and_split(
    batches: Iterator[pa.RecordBatch],
    encoder: Encoder,
    capacity: int,
    id_dtype: np.dtype,
) -> Iterator[Columns]:
    """Tokenize documents and split them into pieces.

    The ``copy`` column numbers duplicate rows, acting as a salt that spreads them across pools.
    """
    seen = Counter()
    for batch in batches:
        for chunk in split_by_bytes(batch["text"], Encoder.RUN_BYTES):
            doc_ids = batch["doc_id"][chunk]
            texts = batch["text"][chunk].to_pylist()
            if len(seen) > _MAX_TRACKED_ROWS:
                seen.clear()
            salts = []
            for row_key in zip(doc_ids.to_pylist(), map(zlib.crc32, texts)):
                salts.append(seen[row_key])
                seen[row_key] += 1
            ids, offsets = encoder.encode(texts)
            lengths = np.diff(offsets)
            n_pieces = -(-lengths // capacity)
            doc_idx = np.repeat(np.arange(len(texts)), n_pieces)
            starts = (
                np.arange(len(doc_idx)) - lengths_to_offsets(n_pieces)[doc_idx]
            ) * capacity
            yield {
                "doc_id": doc_ids.take(doc_idx),
                "copy": np.array(salts, np.int64)[doc_idx],
                "start": starts,
                "doc_tokens": lengths[doc_idx],
                "ids": to_binary_array(
                    ids.astype(id_dtype), np.append(offsets[doc_idx] + starts, len(ids))
                ),
            }


def _pack_pool(
    pool: pa.Table,
    n_pools: int,
    capacity: int,
    cost: AttentionCost,
    id_dtype: np.dtype,
    pad_id: int,
) -> Columns:
    pool = pool.sort_by(
        [(name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")]
    )
    ids, item_offsets = from_binary_array(pool["ids"].combine_chunks(), id_dtype)
    items = pool.select(["doc_id", "start", "doc_tokens"]).to_pylist()
    plan = balance_sequences(np.diff(item_offsets).tolist(), capacity, cost)
    packed_ids = np.full((len(plan), capacity), pad_id, ID_TYPE)
    pieces = [[] for _ in plan]
    for sequence, seq_pieces, placements in zip(packed_ids, pieces, plan):
        offset = 0
        for item, item_start, length in placements:
            sequence[offset : offset + length] = ids[item_offsets[item] + item_start :][
                :length
            ]
            start = items[item]["start"] + item_start
            seq_pieces.append(
                {**items[item], "start": start, "length": length, "offset": offset}
            )
            offset += length
    return {
        "sequence_id": np.arange(len(plan)) * n_pools + pool["pool"][0].as_py(),
        "n_tokens": [sum(length for *_, length in placements) for placements in plan],
        "cost": [sum(cost(length) for *_, length in placements) for placements in plan],
        "ids": to_binary_array(packed_ids.ravel(), np.arange(len(plan) + 1) * capacity),
        "pieces": pieces,
    }
