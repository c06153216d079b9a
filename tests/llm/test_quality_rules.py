"""Test quality signals against a reference implementation and the label model against ground truth."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import base_signals
from tests.llm.corpus import documents_frame, edge_case_documents, prose
from tests.support import assert_same_rows, collect_records, collect_tuples
from tidegust.llm import queries
from tidegust.llm.label_model import expectation_maximisation
from tidegust.llm.quality_rules import (
    assess_quality,
    fit_rules,
    filter_by_quality_rules,
    measure_texts,
)

BASE_SIGNAL_NAMES = list(base_signals(""))
FRAGMENTS = ["a b ", "a ", "é", "\n", "\r", "\x1c", "\xa0", "#|", "a a a a a "]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1)
)
def test_batched_signals_match_reference(texts):
    signals = measure_texts([text.encode() for text in texts])
    for name in BASE_SIGNAL_NAMES[:-1]:
        assert list(signals[name]) == [base_signals(text)[name] for text in texts]


def test_em_on_vote_patterns_matches_per_document_reference():
    rng = random.Random(2)
    vote_weights = [[1, 3, 12], [1, 3, 12], [1, 3, 12], [8, 3, 4]]
    votes = [
        tuple(rng.choices([-1, 0, 1], rng.choice(vote_weights), k=15))
        for _ in range(200)
    ]
    pseudo_count, posteriors = 20 + len(votes) / 100, [
        float(-1 not in row) for row in votes
    ]

    def accuracy(rule, label, weights, prior):
        weighted_votes = [
            (row[rule], weight) for row, weight in zip(votes, weights) if row[rule]
        ]
        correct_weight = sum(weight for vote, weight in weighted_votes if vote == label)
        return (correct_weight + pseudo_count * prior) / (
            sum(weight for _, weight in weighted_votes) + pseudo_count
        )

    def likelihood(doc_votes, label, accuracies):
        return math.prod(
            p if vote == label else 1 - p
            for vote, p in zip(doc_votes, accuracies)
            if vote
        )

    for _ in range(40):
        class_prior = (sum(posteriors) + pseudo_count * 0.8) / (
            len(votes) + pseudo_count
        )
        acc_good = [accuracy(rule, 1, posteriors, 0.98) for rule in range(15)]
        acc_bad = [
            accuracy(rule, -1, [1 - p for p in posteriors], 0.3) for rule in range(15)
        ]
        ratios = [
            likelihood(row, -1, acc_bad) / likelihood(row, 1, acc_good) for row in votes
        ]
        posteriors = [
            class_prior / (class_prior + (1 - class_prior) * ratio) for ratio in ratios
        ]

    model = expectation_maximisation(*map(np.array, zip(*Counter(votes).items())))
    actual = [model.good_share, *model.accuracy_on_good, *model.accuracy_on_bad]
    assert actual == pytest.approx([class_prior, *acc_good, *acc_bad], abs=1e-6)


def test_accuracies_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    acc_good = np.array([0.99, 0.95, 0.7, 0.98, 0.9])
    acc_bad = np.array([0.9, 0.5, 0.3, 0.8, 0.7])
    is_good = rng.random((50_000, 1)) < 0.7
    is_correct = rng.random((50_000, 5)) < np.where(is_good, acc_good, acc_bad)
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((50_000, 5)) < 0.8)

    model = expectation_maximisation(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(acc_good, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(acc_bad, abs=0.06)


def test_rejects_low_quality_documents_but_tolerates_one_weak_negative_vote(spark):
    corruptions = [
        lambda words: " | ".join(words),
        lambda words: "### ".join(words),
        lambda words: "!! ".join(words).upper(),
        lambda words: " ".join(word for word in words for _ in range(5)),
    ]
    low_quality_rows = [
        (-1 - n, corruptions[n % 4](prose(n).split())) for n in range(60)
    ]
    digit_heavy_row = (
        1000,
        prose(1000, 20) + " " + " ".join(str(n**5) for n in range(20, 60)),
    )
    clean_rows = [(n, prose(n)) for n in range(400)]
    report = collect_records(
        assess_quality(
            documents_frame(spark, [*low_quality_rows, *clean_rows, digit_heavy_row])
        )
    )
    assert {row["doc_id"] for row in report if not row["kept"]} == {
        n for n, _ in low_quality_rows
    }
    assert [row["objections"] for row in report if row["doc_id"] == 1000] == ["digits"]


def test_retains_all_documents_in_clean_corpus(spark):
    clean_df = documents_frame(spark, [(n, prose(n, 10 + n)) for n in range(500)])
    assert filter_by_quality_rules(clean_df).count() == 500


def test_handles_edge_cases_and_threshold_boundaries(spark):
    filler_words = [f"w{first}{second}" for first in "abcde" for second in "abcdefgh"]
    threshold_text = "a b c d e " * 2 + " ".join(filler_words)
    rows = [
        *edge_case_documents(),
        (20, threshold_text),
        (21, threshold_text[:-4]),
        (22, prose(0, 9)),
    ]
    df = documents_frame(spark, rows)
    report = assess_quality(df)
    expected = [{"doc_id": doc_id, **base_signals(text)} for doc_id, text in rows]
    assert_same_rows(
        collect_records(report.select("doc_id", *BASE_SIGNAL_NAMES)), expected
    )

    filtered_df = filter_by_quality_rules(df)
    assert collect_tuples(filtered_df) == collect_tuples(
        filter_by_quality_rules(df, model=fit_rules(df))
    )
    assert filtered_df.columns == df.columns
    expected_ids = [(None,), (5,), (9,), (11,), (11,), (11,), (20,)]
    assert (
        collect_tuples(filtered_df, "doc_id")
        == collect_tuples(report.filter("kept"), "doc_id")
        == expected_ids
    )
    assert (
        collect_tuples(assess_quality(df.limit(0)))
        == collect_tuples(filter_by_quality_rules(df.limit(0)))
        == []
    )


def test_sample_results_match_reference_signals_and_labels(
    spark, sample_dir, sample, sample_texts
):
    report = queries.quality_rule_results(spark, sample_dir)
    expected = [
        {"doc_id": doc_id, **base_signals(text)}
        for doc_id, text in sample_texts.items()
    ]
    assert_same_rows(
        collect_records(report.select("doc_id", *BASE_SIGNAL_NAMES)), expected
    )
    labelled_df = report.filter("NOT base_failed").join(sample["labels"], "doc_id")
    predictions_and_labels = collect_tuples(labelled_df, "kept", "quality")
    assert (
        np.mean([prediction == label for prediction, label in predictions_and_labels])
        > 0.99
    )
