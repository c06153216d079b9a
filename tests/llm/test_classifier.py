"""Tests for ordinal regression on known parameters and the classifier on held-out ratings."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from xxhash import xxh3_64_intdigest

from tests.llm.brute_force import split_words, plain_words
from tests.llm.corpus import documents_frame, edge_case_documents, prose
from tests.support import group_rows, collect_records, collect_tuples
from tidegust.llm import queries
from tidegust.llm.classifier import (
    GOOD,
    POOR,
    TOXIC,
    GradeModel,
    TrainingConfig,
    fit_grades,
    grade_documents,
    filter_by_grade,
    ratings_from_flags,
)
from tidegust.llm.ordinal import fit_ordinal
from tidegust.llm.words import BYTE_CLASSES
from tidegust.runtime import create_local_dataframe


def graded_text(doc_id):
    """Generate synthetic text with grade ``doc_id % 3``. "Grobnak" is a placeholder toxic word."""
    words = prose(doc_id, 60).split()
    return [" ".join([*words, "Grobnak"]), " | ".join(words), " ".join(words)][
        doc_id % 3
    ]


def expected_features(text):
    words = [word.encode() for word in plain_words(text)]
    features = {
        xxh3_64_intdigest(form) >> 33 for word in words for form in (word, word[:6])
    }
    raw_words = [word.encode() for word in split_words(text)]
    shapes = Counter(
        (int(BYTE_CLASSES[word[0]]) * 8 + int(BYTE_CLASSES[word[-1]])) * 2
        + (word == prev_word)
        for prev_word, word in zip([None, *raw_words], raw_words)
    )
    for level, min_share in enumerate((0.15, 0.3, 0.45, 0.7)):
        features |= {
            level * 128 + shape
            for shape, n in shapes.items()
            if n / len(raw_words) >= min_share
        }
    return features


def test_ordinal_fit_recovers_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.5, 0.0, 0.7])
    thresholds = np.array([-1.0, 0.5, 2.0])
    features = rng.random((20_000, 4)) < 0.3
    grades = np.searchsorted(thresholds, features @ weights + rng.logistic(size=20_000))
    fitted = fit_ordinal(
        [np.flatnonzero(column) for column in features.T], grades, 4, penalty=1.0
    )
    assert fitted[0] == pytest.approx(weights, abs=0.1)
    assert fitted[1] == pytest.approx(thresholds, abs=0.1)


@pytest.mark.parametrize("grades", [[], [2] * 50, [0, 3] * 25])
def test_thresholds_stay_ordered_when_grades_are_missing(grades):
    rows_by_feature = [np.arange(0, len(grades), 2)]
    _, thresholds = fit_ordinal(rows_by_feature, np.array(grades), 4, penalty=0.5)
    assert np.isfinite(thresholds).all() and (np.diff(thresholds) > 0).all()


def test_maps_flags_to_grades(spark):
    flags = [(1, 1), (None, 1), (0, 0), (0, None), (1, 0), (1, None), (None, 0)]
    rows = [(doc_id, *pair) for doc_id, pair in enumerate(flags)]
    ratings = ratings_from_flags(
        create_local_dataframe(spark, rows, "doc_id long, quality int, toxic int")
    )
    assert [grade for _, grade in collect_tuples(ratings)] == [
        TOXIC,
        TOXIC,
        POOR,
        POOR,
        GOOD,
        None,
        None,
    ]


def test_grades_unseen_texts_and_edge_case_rows(spark):
    rows = [(doc_id, graded_text(doc_id)) for doc_id in range(300, 600)]
    documents = documents_frame(spark, [*rows, *edge_case_documents()])
    edge_case_ratings = [
        *[(11, GOOD)] * 2,
        (300, GOOD),
        (None, POOR),
        (5, None),
        (7, 9),
        (999, POOR),
    ]
    ratings = [
        *((doc_id, doc_id % 3) for doc_id in range(300, 540)),
        *edge_case_ratings,
    ]
    model = fit_grades(
        documents, create_local_dataframe(spark, ratings, "doc_id long, grade int")
    )
    assert model.n_examples == 241

    report = grade_documents(documents, model)
    rows_by_id = group_rows(collect_records(report), "doc_id")
    for doc_id in range(540, 600):
        (row,) = rows_by_id[doc_id,]
        assert (round(row["expected_grade"]), row["kept"]) == (
            doc_id % 3,
            doc_id % 3 == GOOD,
        )
    assert [len(rows_by_id[doc_id,]) for doc_id in (11, None)] == [3, 2]
    assert rows_by_id[-3,][0]["score"] == rows_by_id[7,][0]["score"] == 0

    filtered_df = filter_by_grade(documents, model)
    assert filtered_df.columns == documents.columns
    assert collect_tuples(filtered_df, "doc_id") == collect_tuples(
        report.filter("kept"), "doc_id"
    )
    assert collect_tuples(grade_documents(documents.limit(0), model)) == []


@pytest.mark.parametrize(("rated", "used"), [(0, 0), (30, 10)])
def test_training_sample_is_capped_and_empty_ratings_keep_all_rows(spark, rated, used):
    documents = documents_frame(
        spark, [(doc_id, prose(doc_id)) for doc_id in range(30)]
    )
    ratings = create_local_dataframe(
        spark, [(n, GOOD) for n in range(rated)], "doc_id long, grade int"
    )
    model = fit_grades(documents, ratings, training=TrainingConfig(max_examples=10))
    assert (model.n_examples, filter_by_grade(documents, model).count()) == (used, 30)


def test_keeps_row_with_probability_exactly_at_threshold(spark):
    model = GradeModel(
        np.array([1], np.int32), np.zeros(1), np.array([-1.0, 0.0]), n_examples=1
    )
    graded_df = grade_documents(documents_frame(spark, [(1, None)]), model)
    assert collect_tuples(graded_df, "tail_probability", "kept") == [(0.5, True)]


def test_query_scores_match_reference_and_weights_maximize_likelihood(
    spark, sample_dir, sample, sample_texts, monkeypatch
):
    models = []

    def fit_and_capture(*tables):
        models.append(fit_grades(*tables))
        return models[0]

    monkeypatch.setattr(queries, "fit_grades", fit_and_capture)
    graded_rows = collect_records(queries.document_grades(spark, sample_dir))
    weights = dict(zip(models[0].features.tolist(), models[0].weights.tolist()))
    features = {text: expected_features(text) for text in sample_texts.values()}
    scores = {
        text: sum(weights.get(f, 0) for f in feature_ids)
        for text, feature_ids in features.items()
    }

    def compute_tail_probs(score):
        return [
            1,
            *(
                1 / (1 + math.exp(threshold - score))
                for threshold in models[0].thresholds
            ),
            0,
        ]

    assert len(graded_rows) == len(sample_texts)
    for row in graded_rows:
        _, p_at_least_poor, p_good, _ = compute_tail_probs(
            score := scores[sample_texts[row["doc_id"]]]
        )
        actual = (
            row["score"],
            row["expected_grade"],
            row["tail_probability"],
            row["kept"],
        )
        assert actual == pytest.approx(
            (score, p_at_least_poor + p_good, p_good, p_good >= 0.5)
        )

    grades = defaultdict(list)
    for doc_id, grade in collect_tuples(ratings_from_flags(sample["labels"]).dropna()):
        grades[sample_texts[doc_id]].append(grade)

    def objective(feature, step):
        """Sum the penalised log-likelihood terms involving this weight, shifted by ``step``."""
        total = -TrainingConfig.penalty * abs(weights[feature] + step)
        for text in (text for text in grades if feature in features[text]):
            tail_probs = compute_tail_probs(scores[text] + step)
            grade = min(grades[text])
            total += math.log(tail_probs[grade] - tail_probs[grade + 1])
        return total

    for feature in weights:
        assert objective(feature, 0) >= max(
            objective(feature, step) for step in (-0.1, 0.1)
        )


def test_held_out_accuracy_on_sample_data(sample):
    documents = sample["documents"]
    ratings = ratings_from_flags(sample["labels"])
    model = fit_grades(documents, ratings.filter("doc_id % 4 != 0"))
    held_out_df = grade_documents(documents, model).join(
        ratings.filter("doc_id % 4 = 0"), "doc_id"
    )
    is_kept, grades = np.array(collect_tuples(held_out_df, "kept", "grade")).T
    assert is_kept[grades == GOOD].mean() > 0.9 and is_kept[grades != GOOD].mean() < 0.4
