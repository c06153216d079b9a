"""Test that sequence packing preserves tokens, limits padding and balances attention cost."""

import random
import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import documents_frame, edge_case_documents, prose
from tests.support import group_rows, collect_records, collect_tuples
from tidegust.llm import queries
from tidegust.llm.encoding import ID_TYPE
from tidegust.llm.packing import AttentionCost, balance_sequences, pack_sequences

COST = AttentionCost(quadratic=1 / 16)


def brute_force_balance(lengths, capacity):
    sequences = [[] for _ in range(-(-sum(lengths) // capacity))]
    pending = [(-length, item, 0) for item, length in enumerate(lengths)]

    def remaining_capacity(sequence):
        return capacity - sum(length for *_, length in sequence)

    while pending:
        pending.sort()
        neg_length, item, start = pending.pop(0)
        candidates = [
            seq for seq in sequences if remaining_capacity(seq) >= -neg_length
        ]
        candidates = candidates or [max(sequences, key=remaining_capacity)]
        target = min(
            candidates, key=lambda seq: sum(COST(length) for *_, length in seq)
        )
        piece_length = min(-neg_length, remaining_capacity(target))
        target.append((item, start, piece_length))
        if neg_length + piece_length:
            pending.append((neg_length + piece_length, item, start + piece_length))
    return sequences


@given(st.lists(st.integers(1, 16), max_size=40))
def test_assigns_each_item_to_lowest_cost_sequence_with_capacity(lengths):
    assert balance_sequences(lengths, 16, COST) == brute_force_balance(lengths, 16)


def test_balancing_has_lower_max_cost_than_concatenation():
    lengths = random.Random(1).choices([20, 40, 90, 400], [10, 10, 5, 1], k=3000)
    balanced_costs = [
        sum(COST(n) for *_, n in seq) for seq in balance_sequences(lengths, 1024, COST)
    ]
    boundaries = np.union1d(np.cumsum(lengths), np.arange(0, sum(lengths), 1024))
    concatenated_costs = np.bincount(boundaries[:-1] // 1024, COST(np.diff(boundaries)))
    assert max(balanced_costs) < 0.65 * max(concatenated_costs)


def test_partition_count_scales_with_corpus_size(spark, encoder):
    n_tasks = 2 * spark.sparkContext.defaultParallelism + 3
    rows = [(doc_id, "word " * 19 + "word") for doc_id in range(16 * n_tasks - 1)]
    sequences = pack_sequences(
        documents_frame(spark, rows), encoder, 100, COST, pool_bytes=100
    )
    assert sequences.rdd.getNumPartitions() == n_tasks


def test_preserves_all_tokens_of_edge_case_documents(spark, encoder, plain_ids):
    rows = edge_case_documents()
    sequences = collect_records(
        pack_sequences(documents_frame(spark, rows), encoder, 100, COST, 100_000)
    )
    actual = []
    for sequence in sequences:
        ids, pieces = (
            np.frombuffer(sequence["ids"], ID_TYPE).tolist(),
            sequence["pieces"],
        )
        offsets = [0, *accumulate(piece["length"] for piece in pieces)]
        assert [*(piece["offset"] for piece in pieces), sequence["n_tokens"]] == offsets
        assert ids[offsets[-1] :] == [0] * (100 - offsets[-1])
        assert sequence["cost"] == pytest.approx(
            sum(COST(piece["length"]) for piece in pieces)
        )
        for piece in pieces:
            indexed_tokens = enumerate(
                ids[piece["offset"] :][: piece["length"]], piece["start"]
            )
            actual += [(str(piece["doc_id"]), *token) for token in indexed_tokens]

    expected = [
        (str(n), *token) for n, text in rows for token in enumerate(plain_ids(text))
    ]
    assert sorted(actual) == sorted(expected)
    assert len({sequence["sequence_id"] for sequence in sequences}) == len(sequences)
    assert 100 * len(sequences) - len(expected) < 3 * 100


def test_packing_is_order_independent_and_spreads_duplicates_across_pools(
    spark, encoder
):
    def pack_rows(rows, n_partitions):
        df = documents_frame(spark, rows).repartition(n_partitions)
        return collect_tuples(
            pack_sequences(df, encoder, 64, pool_bytes=3000), "sequence_id", "ids"
        )

    rows = [(n, prose(n % 7, 10)) for n in range(100)]
    assert pack_rows(rows, 1) == pack_rows(rows[::-1], 5)
    pools = {sequence_id % 4 for sequence_id, _ in pack_rows([(1, "x" * 99)] * 100, 1)}
    assert pools == {0, 1, 2, 3}
    assert pack_rows([], 1) == []


def test_sample_pieces_cover_documents_and_fill_sequences(
    spark, sample_dir, sample_texts, plain_ids
):
    pieces = collect_records(queries.packed_pieces(spark, sample_dir).orderBy("start"))
    by_document = group_rows(pieces, "doc_id")
    assert len(by_document) == len(sample_texts)
    for (doc_id,), doc_pieces in by_document.items():
        ids = np.array(plain_ids(sample_texts[doc_id]), ID_TYPE)
        start = 0
        for piece in doc_pieces:
            expected = (
                start,
                zlib.crc32(ids[start : start + piece["length"]]),
                len(ids),
            )
            assert (piece["start"], piece["ids_crc32"], piece["doc_tokens"]) == expected
            start += piece["length"]
        assert start == len(ids)
    token_counts = [
        sum(p["length"] for p in group)
        for group in group_rows(pieces, "sequence_id").values()
    ]
    assert max(token_counts) == 1024 and np.mean(token_counts) > 1020
