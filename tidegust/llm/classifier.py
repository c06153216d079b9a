"""A quality classifier that learns ordinal grades from hashed text features.

A text's features are its words, their stems, and its frequent word shapes, such as all caps or a
trailing symbol. Spark selects the features associated with the grades, and an ordinal regression
fits their weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegust.llm.ordinal import fit_ordinal
from tidegust.llm.tasks import (
    Columns,
    to_binary_array,
    lengths_to_offsets,
    from_binary_array,
    map_batches,
    apply_text_udf,
    text_bytes,
)
from tidegust.llm.words import (
    ALPHANUMERIC,
    BYTE_CLASSES,
    KINDS,
    NON_BLANK,
    TokenizedTexts,
    sorted_distinct,
)
from tidegust.operators.joins import broadcast_if_small
from tidegust.runtime import ObservedMetrics, materialize_as_table

TOXIC, POOR, GOOD = GRADES = range(3)

_STEM_BYTES = 6
_HASH_BITS = 31

# A word's shape encodes its first and last byte classes, and whether it repeats the previous word.
_SHAPES = 2 * len(KINDS) ** 2
_SHAPE_RATIO_THRESHOLDS = (0.15, 0.3, 0.45, 0.7)


@dataclass(frozen=True)
class TrainingConfig:
    """Size limits and sparsity settings for model fitting, which runs in a single process."""

    # Maximum number of rated documents to train on, sampled by a hash of their ids.
    max_examples: int = 50_000
    # Examples are downsampled if the design matrix would have more nonzero entries than this.
    max_entries: int = 20_000_000
    # Minimum G statistic for a feature to be selected and be eligible for a weight.
    min_evidence: float = 10.0
    # L1 regularization strength, in log likelihood per unit of weight.
    penalty: float = 0.5


@dataclass(frozen=True)
class GradeModel:
    """Hashed features, their shared weights, and the thresholds between consecutive grades."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    n_examples: int

    def score(self, text_column: str = "text") -> Column:
        """Return the sum of each text's feature weights."""

        def score_batch(texts: list[bytes]) -> Columns:
            text_idx, hashes = _extract_features(texts)
            feature_idx = (
                pc.index_in(hashes, pa.array(self.features)).fill_null(-1).to_numpy()
            )
            matched_idx = np.flatnonzero(feature_idx >= 0)
            scores = np.bincount(
                text_idx[matched_idx],
                self.weights[feature_idx[matched_idx]],
                len(texts),
            )
            return {"score": scores.astype(float)}

        return apply_text_udf(score_batch, "score double", text_bytes(text_column))[
            "score"
        ]

    def tail_probability(self, score: Column, grade: int) -> Column:
        """Return the probability that the grade is at least ``grade``."""
        if not 0 <= grade <= len(self.thresholds):
            raise ValueError(
                f"the model has the grades 0 to {len(self.thresholds)}, not {grade}"
            )
        return (
            1 / (1 + F.exp(float(self.thresholds[grade - 1]) - score))
            if grade
            else F.lit(1.0)
        )

    def expected_grade(self, score: Column) -> Column:
        return sum(
            self.tail_probability(score, k + 1) for k in range(len(self.thresholds))
        )

    def selects(self, score: Column, min_grade: int, min_probability: float) -> Column:
        """Return the filter predicate. A model with no training examples accepts every row."""
        threshold = min_probability if self.n_examples else 0.0
        return self.tail_probability(score, min_grade) >= threshold


def ratings_from_flags(labels_df: DataFrame) -> DataFrame:
    """Return ``doc_id`` and a ``grade`` derived from the 0/1 columns ``quality`` and ``toxic``.

    Either ``toxic == 1`` or ``quality == 0`` is enough to assign a grade. ``GOOD`` requires both
    flags to be known, so an otherwise good row with a null flag gets a null grade.
    """
    quality, toxic = F.col("quality"), F.col("toxic")
    is_good = (quality == 1) & (toxic == 0)
    grade = F.when(toxic == 1, TOXIC).when(quality == 0, POOR).when(is_good, GOOD)
    return labels_df.select("doc_id", grade.alias("grade"))


def fit_grades(
    documents_df: DataFrame,
    ratings_df: DataFrame,
    n_grades: int = len(GRADES),
    training: TrainingConfig = TrainingConfig(),
) -> GradeModel:
    """Fit a model on documents whose ``grade`` in ``ratings_df`` is from 0 to ``n_grades - 1``.

    Null ids, null or invalid grades, and ratings without a matching document are ignored. A
    document or text with multiple ratings is deduplicated, keeping its lowest grade.
    """
    if n_grades < 2:
        raise ValueError("there must be at least two grades")
    examples_df = materialize_as_table(
        _build_examples(documents_df, ratings_df, n_grades, training.max_examples)
    )
    features = _select_features(examples_df, training)
    grades, inverted_index = _build_design_matrix(
        examples_df, features, training.max_entries
    )
    weights, thresholds = fit_ordinal(
        inverted_index, grades, n_grades, training.penalty
    )
    nonzero_idx = np.flatnonzero(weights)
    return GradeModel(
        features[nonzero_idx], weights[nonzero_idx], thresholds, len(grades)
    )


def grade_documents(
    documents_df: DataFrame,
    model: GradeModel,
    min_grade: int = GOOD,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``score``, ``expected_grade``, ``tail_probability`` and ``kept``.

    The tail probability is P(grade >= ``min_grade``), and ``kept`` is true when it is at least
    ``min_probability``. A null or empty text has no features and scores 0, so its result depends
    only on the thresholds. Duplicate rows and null ids are preserved. Texts are never truncated,
    empty input produces no rows, and extra columns are ignored.
    """
    score = F.col("score")
    return documents_df.select("doc_id", model.score().alias("score")).select(
        "*",
        model.expected_grade(score).alias("expected_grade"),
        model.tail_probability(score, min_grade).alias("tail_probability"),
        model.selects(score, min_grade, min_probability).alias("kept"),
    )


def filter_by_grade(
    documents_df: DataFrame,
    model: GradeModel,
    min_grade: int = GOOD,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the rows that ``grade_documents`` marks as ``kept``."""
    return documents_df.filter(model.selects(model.score(), min_grade, min_probability))


def _build_examples(
    documents_df: DataFrame, ratings_df: DataFrame, n_grades: int, max_examples: int
) -> DataFrame:
    lowest_grade = F.min("grade").cast("int").alias("grade")
    rated_df = (
        ratings_df.filter(F.col("grade").isin(*range(n_grades)))
        .groupBy("doc_id")
        .agg(lowest_grade)
    )
    rated_df = rated_df.join(documents_df.select("doc_id").distinct(), "doc_id")
    sample_df = materialize_as_table(
        rated_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    labeled_df = documents_df.select("doc_id", "text").join(
        broadcast_if_small(sample_df), "doc_id"
    )
    labeled_df = labeled_df.withColumn("key", F.xxhash64(text_bytes()))
    # Deduplicate by id to stay within the limit, then by text so duplicates are not overweighted.
    per_id_df = labeled_df.groupBy("doc_id").agg(
        F.min("key").alias("key"), lowest_grade
    )
    per_key_df = materialize_as_table(per_id_df.groupBy("key").agg(lowest_grade))
    texts_df = (
        labeled_df.select("key", "text")
        .join(broadcast_if_small(per_key_df), "key")
        .dropDuplicates(["key"])
    )
    features = apply_text_udf(_feature_lists, "features array<int>", text_bytes())[
        "features"
    ]
    return texts_df.select("key", "grade", features.alias("features"))


def _select_features(examples_df: DataFrame, training: TrainingConfig) -> np.ndarray:
    """Select the features associated with the grade, using a G-test of independence."""
    grade_counts = sorted(examples_df.groupBy("grade").count().collect())
    n_examples = sum(count for _, count in grade_counts)
    doc_freq = F.count("*")

    def compute_g_term(observed: Column, expected: Column) -> Column:
        return F.when(
            observed > 0, 2 * observed * F.log(observed / expected)
        ).otherwise(0.0)

    g_statistic = F.lit(0.0)
    for grade, count in grade_counts:
        grade_doc_freq = F.count_if(F.col("grade") == grade)
        g_statistic += compute_g_term(grade_doc_freq, doc_freq * (count / n_examples))
        g_statistic += compute_g_term(
            count - grade_doc_freq, (n_examples - doc_freq) * (count / n_examples)
        )
    selected_features = (
        examples_df.select("grade", F.explode("features").alias("feature"))
        .groupBy("feature")
        .agg(g_statistic.alias("evidence"))
        .filter(F.col("evidence") >= training.min_evidence)
        .toArrow()
        .sort_by([("evidence", "descending"), ("feature", "ascending")])
    )
    return selected_features["feature"].to_numpy()


def _build_design_matrix(
    examples_df: DataFrame, features: np.ndarray, max_entries: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the examples' grades and an inverted index from feature to example indices."""
    index_dtype = np.min_scalar_type(len(features))

    def encode_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            feature_lists = batch["features"]
            feature_idx = (
                pc.index_in(feature_lists.flatten(), pa.array(features))
                .fill_null(-1)
                .to_numpy()
            )
            matched_idx = np.flatnonzero(feature_idx >= 0)
            offsets = np.searchsorted(
                matched_idx, lengths_to_offsets(feature_lists.value_lengths())
            )
            column_idx = to_binary_array(
                feature_idx[matched_idx].astype(index_dtype), offsets
            )
            yield {"key": batch["key"], "grade": batch["grade"], "columns": column_idx}

    metrics = ObservedMetrics(entries=F.sum(F.length("columns")) / index_dtype.itemsize)
    sample = materialize_as_table(
        metrics.on(
            map_batches(
                examples_df, encode_features, "key long, grade int, columns binary"
            )
        )
    )
    # Keys are hashes, so this samples uniformly. A fraction of 1 or more keeps every example.
    fraction = max_entries / (metrics["entries"] or 1)
    sample = sample.filter(F.pmod("key", F.lit(1 << 30)) < fraction * (1 << 30))
    sample = sample.toArrow().sort_by("key")
    column_idx, offsets = from_binary_array(
        sample["columns"].combine_chunks(), index_dtype
    )
    return sample["grade"].to_numpy(), _build_inverted_index(
        np.split(column_idx, offsets)[1:-1], len(features)
    )


def _build_inverted_index(
    examples: list[np.ndarray], n_features: int
) -> list[np.ndarray]:
    """Return the example indices for each feature, given each example's distinct features.

    Uses a counting sort to avoid memory beyond the result, which has the smallest dtype that fits.
    """
    counts = np.zeros(n_features, np.int64)
    for feature_idx in examples:
        counts[feature_idx] += 1
    offsets = lengths_to_offsets(counts)
    postings = np.empty(offsets[-1], np.min_scalar_type(len(examples)))
    write_pos = offsets[:-1].copy()
    for example_idx, feature_idx in enumerate(examples):
        postings[write_pos[feature_idx]] = example_idx
        write_pos[feature_idx] += 1
    return np.split(postings, offsets)[1:-1]


def _feature_lists(texts: list[bytes]) -> Columns:
    text_idx, hashes = _extract_features(texts)
    offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
    return {"features": pa.ListArray.from_arrays(offsets, hashes)}


def _extract_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, feature hash) pairs as two parallel arrays."""
    words = TokenizedTexts.of(texts, ALPHANUMERIC, lower=True)
    text_idx_bits = words.text_of_word << _HASH_BITS
    packed_pairs = [
        text_idx_bits | (hashes >> 64 - _HASH_BITS).astype(np.int64)
        for hashes in (words.hashes(), words.hashes(_STEM_BYTES))
    ]

    raw_tokens = TokenizedTexts.of(texts, NON_BLANK)
    first_class, last_class = (
        BYTE_CLASSES[raw_tokens.data[pos]]
        for pos in (raw_tokens.starts, raw_tokens.ends - 1)
    )
    shapes = (first_class * len(KINDS) + last_class) * 2 + raw_tokens.repeats_previous
    counts = np.bincount(
        raw_tokens.text_of_word * _SHAPES + shapes, minlength=len(texts) * _SHAPES
    )
    shape_ratios = (
        counts.reshape(-1, _SHAPES) / np.maximum(raw_tokens.counts, 1)[:, None]
    )
    for level, threshold in enumerate(_SHAPE_RATIO_THRESHOLDS):
        text_idx, shape = np.nonzero(shape_ratios >= threshold)
        packed_pairs.append(text_idx << _HASH_BITS | level * _SHAPES + shape)

    distinct_pairs = sorted_distinct(np.concatenate(packed_pairs))
    return distinct_pairs >> _HASH_BITS, (
        distinct_pairs & (1 << _HASH_BITS) - 1
    ).astype(np.int32)
