"""Test sketches against exact similarities and duplicate groups against all-pairs comparison."""

import random

import numpy as np
import pytest

from tests.llm.brute_force import duplicate_components, min_reachable_ids, shingle_set
from tests.llm.corpus import documents_frame, edge_case_documents, prose
from tests.support import collect_tuples
from tidegust.llm import hyperminhash as hmh
from tidegust.llm import near_duplicates, queries
from tidegust.llm.components import EDGE_SCHEMA, connected_components
from tidegust.llm.near_duplicates import (
    BlockLimits,
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tidegust.runtime import create_local_dataframe


def numbered(start, stop, prefix="w"):
    return " ".join(f"{prefix}{n}" for n in range(start, stop))


def expected_groups(rows, shingle_size):
    components = duplicate_components(rows, shingle_size)
    return sorted(
        (node, size, root, node == root) for node, (size, root) in components.items()
    )


def overlapping_sketches(seed, n_shared, n_unique):
    hashes = np.random.default_rng(seed).integers(
        0, 2**64, n_shared + 2 * n_unique, np.uint64
    )
    return hmh.sketch(
        [np.sort(hashes[: n_shared + n_unique]), np.sort(hashes[n_unique:])]
    )


@pytest.mark.parametrize("own", [1, 10, 1000])
def test_pairs_at_threshold_share_a_band_and_exceed_lower_bound(own):
    estimates = []
    for seed in range(300):
        registers = overlapping_sketches(seed, 8 * own, own)
        left_keys, right_keys = hmh.band_keys(registers, hmh.rows_per_band(0.8))
        assert (left_keys == right_keys).any()
        sizes = np.array([9 * own])
        estimates.extend(
            hmh.estimate_jaccard(registers[0], sizes[0], registers[1:], sizes)
        )
    assert min(estimates) > hmh.estimate_lower_bound(0.8)
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.005)


def test_random_collision_rate_matches_expectation():
    pairs = (overlapping_sketches(seed, 0, 3000) for seed in range(4000))
    collisions = np.mean([(left == right).sum() for left, right in pairs])
    assert collisions == pytest.approx(
        hmh.expected_collisions(3000, np.array(3000)), rel=0.25
    )


def test_connected_components_of_chains_and_stars_across_partitions(spark):
    nodes = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(nodes[:150], nodes[1:150]),
        *((999, node) for node in nodes[150:]),
        (7, 7),
    ]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        actual = collect_tuples(
            connected_components(
                create_local_dataframe(spark, [*edges, (None, 1)], EDGE_SCHEMA)
            )
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected = min_reachable_ids([*nodes, 999], edges)
    assert actual == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


@pytest.mark.parametrize(
    "blocks", [BlockLimits(), BlockLimits(bucket_members=2, members=6)]
)
def test_groups_match_all_pairs_comparison(spark, blocks):
    rng = random.Random(1)

    def replace_random_words(text, n_edits):
        words = text.split()
        for _ in range(n_edits):
            words[rng.randrange(len(words))] = f"edit{rng.random()}"
        return " ".join(words)

    texts = [
        *(replace_random_words(prose(1, 100), rng.randrange(5)) for _ in range(60)),
        *(numbered(4 * n, 4 * n + 50) for n in range(25)),
        *(f"{prose(2, 60)} {prose(100 + n, n)}" for n in range(40)),
        *(numbered(0, count, "tie") for count in (7, 8)),
        *(numbered(0, count, "under") for count in (82, 103)),
        *["Short TEXT", "short\ttext", "short", "É a", "é a"],
        *["a a a a", "a a a a a a", "", "", None],
    ]
    rows = list(zip(rng.sample(range(-50, 1000), len(texts)), texts))
    groups = near_duplicate_groups(
        documents_frame(spark, rows), SimilarityConfig(4), blocks
    )
    assert collect_tuples(groups) == expected_groups(rows, 4)


def test_texts_that_share_only_a_template_are_never_compared(spark, monkeypatch):
    """All pairs have a similarity of 0.75, except for twenty injected near-duplicates."""
    rows = [
        (n, f"{numbered(0, 80)} {numbered(0, 13, f'own{n}-')}") for n in range(4000)
    ]
    rows += [(5000 + n, f"{rows[n][1]} more") for n in range(20)]
    captured_dfs = []
    original_members = near_duplicates._members

    def members_spy(*args):
        captured_dfs.append(original_members(*args))
        return captured_dfs[0]

    monkeypatch.setattr(near_duplicates, "_members", members_spy)
    documents = create_local_dataframe(spark, rows, "doc_id long, text string")
    groups = near_duplicate_groups(documents, SimilarityConfig(4))
    assert collect_tuples(groups.filter("NOT kept"), "doc_id", "component_id") == [
        (5000 + n, n) for n in range(20)
    ]
    assert captured_dfs[0].count() == 40


def test_deduplicates_edge_case_documents(spark):
    rows = [
        *edge_case_documents(),
        (12, prose(4) + " more"),
        (13, prose(5)),
        (14, prose(2, 30_000)[99:]),
    ]
    df = documents_frame(spark, rows)
    roots = {12: 11, 14: 9}
    expected = [
        (n, len(shingle_set(text, 5)), roots.get(n, n), n not in roots)
        for n, text in rows
    ]
    assert sorted(collect_tuples(near_duplicate_groups(df)), key=str) == sorted(
        expected, key=str
    )

    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    expected_rows = {row for row in rows if row[0] not in roots}
    assert sorted(collect_tuples(deduplicated_df, "doc_id", "text"), key=str) == sorted(
        expected_rows, key=str
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(drop_near_duplicates(documents_frame(spark, []))) == []


def test_sample_groups_match_brute_force(spark, sample_dir, sample_texts):
    expected = expected_groups(sample_texts.items(), 4)
    assert collect_tuples(queries.duplicate_groups(spark, sample_dir)) == expected
