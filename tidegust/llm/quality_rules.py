"""Text quality scoring with weak supervision: rule votes are weighted by learned accuracies."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegust.llm import words as kinds
from tidegust.llm.label_model import (
    ABSTAIN,
    APPROVE,
    OBJECT,
    LabelModel,
    fit_label_model,
)
from tidegust.llm.tasks import Columns, apply_text_udf, text_bytes
from tidegust.llm.words import (
    BYTE_CLASSES,
    NON_BLANK,
    TokenizedTexts,
    pair_ids,
    window_ids,
)
from tidegust.runtime import materialize_as_table

# Counts computed for each text. Words are split on ASCII whitespace, and lines on \n.
SIGNALS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in five-word windows that occur more than once",
    "n_lines": "lines with a word",
    "n_letters": "ASCII letters and characters beyond ASCII",
    "n_capitals": "letters from A to Z",
    "n_digits": "digits",
    "n_marks": "ASCII characters in words that are neither letters nor digits",
    "n_marked_words": "words that end with a mark",
    "n_bare_marks": "words that both start and end with a mark",
    "n_stutters": "words that equal the word before",
    "n_reused_words": "words that equal any earlier word",
    "n_top_word": "occurrences of the most frequent word",
}

REPEAT_WINDOW = 5

# Hard limits: shorter or more repetitive texts are rejected regardless of the votes.
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20


@dataclass(frozen=True)
class Rule:
    """A labeling function on ``part / whole``: approve if low, object if high, otherwise abstain.

    The rule also abstains if ``whole`` is outside ``whole_range``, where the ratio is unreliable.
    """

    name: str
    part: str
    whole: str
    approve_up_to: float
    object_above: float
    whole_range: tuple[float, float] = (1, math.inf)

    def vote(self, signals: Column) -> Column:
        numerator = signals[self.part]
        denominator = signals[self.whole]
        return (
            F.when(~denominator.between(*self.whole_range), ABSTAIN)
            .when(numerator <= denominator * self.approve_up_to, APPROVE)
            .when(numerator > denominator * self.object_above, OBJECT)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("symbols", "n_symbols", "n_words", 0.1, 0.2),
    Rule("punctuation", "n_marks", "word_chars", 0.08, 0.2),
    Rule("marked_words", "n_marked_words", "n_words", 0.35, 0.5, (15, math.inf)),
    Rule("separators", "n_bare_marks", "n_words", 0.1, 0.2),
    Rule("shouting", "n_capitals", "n_letters", 0.2, 0.6),
    Rule("digits", "n_digits", "word_chars", 0.15, 0.5),
    Rule("long_words", "word_chars", "n_words", 10, 15),
    Rule("repeated_passages", "n_repeat_words", "n_words", 0.1, 0.3),
    Rule("repeated_lines", "n_dup_lines", "n_lines", 0.1, 0.4, (3, math.inf)),
    Rule("stutter", "n_stutters", "n_words", 0.05, 0.25),
    Rule("small_vocabulary", "n_reused_words", "n_words", 0.45, 0.75, (10, 2000)),
    Rule("dominant_word", "n_top_word", "n_words", 0.15, 0.3, (20, math.inf)),
)


def assess_quality(
    documents: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Score the quality of each row's ``text``, using rule accuracies learned from all rows.

    Returns ``doc_id``, the ``SIGNALS``, ``base_failed`` (too short or too repetitive),
    ``objections`` (comma-separated rule names), ``quality_probability`` and ``kept``, which is true
    if the row passes the base checks and scores at least ``min_probability``.

    Null or empty texts have zero counts and fail the base checks. Each row is scored on its own
    text, so duplicate rows and null ids are preserved. Texts are never truncated, empty input
    returns no rows, and other columns are ignored.
    """
    signals_df = materialize_as_table(
        documents.select("doc_id", text_signals().alias("signals"))
    )
    signals = F.col("signals")
    votes = [rule.vote(signals) for rule in rules]
    objections = [F.when(vote == OBJECT, rule.name) for rule, vote in zip(rules, votes)]
    report = signals_df.select(
        "doc_id",
        "signals.*",
        _fails_base_checks(signals).alias("base_failed"),
        F.concat_ws(",", *objections).alias("objections"),
        fit_label_model(signals_df, votes)
        .probability(votes)
        .alias("quality_probability"),
    )
    meets_threshold = F.col("quality_probability") >= min_probability
    return report.withColumn("kept", ~F.col("base_failed") & meets_threshold)


def fit_rules(documents: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Fit a label model that estimates each rule's accuracy from the ``text`` column."""
    signals_df = documents.select(text_signals().alias("signals"))
    return fit_label_model(signals_df, [rule.vote(F.col("signals")) for rule in rules])


def filter_by_quality_rules(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_probability: float = 0.5,
    model: LabelModel | None = None,
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, optionally using a model from ``fit_rules``.

    Signals are computed once per text, and texts are never shuffled. Without a model, the rows
    and their signals are materialized to shared storage, and fitting reads only the signals.
    """
    if model:
        return documents.filter(
            _passes_quality_filter(text_signals(), rules, model, min_probability)
        )
    signals = F.col("signals")
    signals_df = materialize_as_table(
        documents.select(F.struct("*").alias("row"), text_signals().alias("signals"))
    )
    model = fit_label_model(signals_df, [rule.vote(signals) for rule in rules])
    return signals_df.filter(
        _passes_quality_filter(signals, rules, model, min_probability)
    ).select("row.*")


def _passes_quality_filter(
    signals: Column, rules: Sequence[Rule], model: LabelModel, min_probability: float
) -> Column:
    probability = model.probability([rule.vote(signals) for rule in rules])
    return ~_fails_base_checks(signals) & (probability >= min_probability)


def text_signals(text_col: str = "text") -> Column:
    """Compute the ``SIGNALS`` for a text column and return them as a struct."""
    return apply_text_udf(
        measure_texts,
        ", ".join(f"{signal} long" for signal in SIGNALS),
        text_bytes(text_col),
    )


def _fails_base_checks(signals: Column) -> Column:
    n_words = signals["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * signals["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )


def measure_texts(texts: list[bytes]) -> Columns:
    """Compute the ``SIGNALS`` for a batch of UTF-8 texts, keyed by signal name."""
    return {**_character_signals(texts), **_line_signals(texts), **_word_signals(texts)}


def _character_signals(texts: list[bytes]) -> Columns:
    translation_table = BYTE_CLASSES.tobytes()
    counts = np.zeros((len(kinds.KINDS), len(texts)), np.int64)
    for i, text in enumerate(texts):
        byte_classes = np.frombuffer(text.translate(translation_table), np.uint8)
        counts[:, i] = np.bincount(byte_classes, minlength=len(counts))
    letters = counts[kinds.LOWER] + counts[kinds.UPPER] + counts[kinds.WIDE]
    punctuation = counts[kinds.SYMBOL] + counts[kinds.MARK]
    return {
        "word_chars": letters + punctuation + counts[kinds.DIGIT],
        "n_symbols": counts[kinds.SYMBOL],
        "n_letters": letters,
        "n_capitals": counts[kinds.UPPER],
        "n_digits": counts[kinds.DIGIT],
        "n_marks": punctuation,
    }


def _line_signals(texts: list[bytes]) -> Columns:
    lines_per_text = [list(filter(bytes.strip, text.split(b"\n"))) for text in texts]
    return {
        "n_lines": [len(lines) for lines in lines_per_text],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
    }


def _word_signals(texts: list[bytes]) -> Columns:
    words = TokenizedTexts.of(texts, NON_BLANK)
    is_punct = np.isin(BYTE_CLASSES, [kinds.SYMBOL, kinds.MARK])
    ends_with_punct = is_punct[words.data[words.ends - 1]]

    # These ids are never shared between texts, so an n-gram that spans a text boundary is unique.
    text_word_ids = pair_ids(words.text_of_word, words.ids)
    ngram_ids = window_ids(text_word_ids, REPEAT_WINDOW)
    repeat_starts = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
    is_repeat = np.zeros(len(text_word_ids), np.bool_)
    for offset in range(REPEAT_WINDOW):
        is_repeat[repeat_starts + offset] = True

    frequency = np.bincount(text_word_ids)
    text_index_by_id = np.zeros(len(frequency), np.int64)
    text_index_by_id[text_word_ids] = words.text_of_word
    max_frequency = np.zeros(len(texts), np.int64)
    np.maximum.at(max_frequency, text_index_by_id, frequency)
    return {
        "n_words": words.counts,
        "n_repeat_words": words.count_by_text(is_repeat),
        "n_marked_words": words.count_by_text(ends_with_punct),
        "n_bare_marks": words.count_by_text(
            ends_with_punct & is_punct[words.data[words.starts]]
        ),
        "n_stutters": words.count_by_text(words.repeats_previous),
        "n_reused_words": words.counts
        - np.bincount(text_index_by_id, minlength=len(texts)),
        "n_top_word": max_frequency,
    }
