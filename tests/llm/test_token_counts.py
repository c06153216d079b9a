"""Test trie-based token counts against exhaustive segmentation and a unigram tokenizer."""

import math
import tracemalloc
from unittest.mock import patch

import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from tests.llm.corpus import documents_frame, edge_case_documents
from tests.support import collect_tuples
from tidegust.llm import queries, unigram_trie
from tidegust.llm.encoding import resolve_tokenizer_path
from tidegust.llm.token_counts import (
    WORD_MARKER,
    UnigramVocabulary,
    count_tokens,
    aggregate_token_counts,
)

PIECES = {
    "a": -2.0,
    "b": -2.1,
    "c": -3.3,
    "ab": -3.07,
    "bc": -2.53,
    "abca": -4.011,
    "cc": -7.9,
}


@pytest.fixture(scope="module")
def vocabulary():
    return UnigramVocabulary.from_sentencepiece(
        resolve_tokenizer_path(queries.PIECE_VOCABULARY)
    )


@pytest.fixture(scope="module")
def plain_count(vocabulary):
    """Return a reference token counter using ``tokenizers`` with the same pieces and scores."""
    min_log_probability = min(vocabulary.log_probabilities.values())
    fallbacks = [
        (piece, min_log_probability)
        for piece in ("<unk>", *(f"<0x{n:02X}>" for n in range(256)))
    ]
    model = Unigram([*fallbacks, *vocabulary.log_probabilities.items()], 0, True)
    return lambda text: sum(
        len(model.tokenize(WORD_MARKER + word))
        for word in (text.split(" ") if text else [])
    )


def enumerate_segmentations(word):
    if not word:
        yield []
    for piece in filter(word.startswith, PIECES):
        yield from (
            [piece, *rest] for rest in enumerate_segmentations(word[len(piece) :])
        )


@given(st.lists(st.text("abc", max_size=9)), st.sampled_from([0, 4, 64]))
def test_selects_most_probable_segmentation_for_each_word(words, levels_in_trie):
    with patch.object(unigram_trie, "_SHALLOW_LEVELS", levels_in_trie):
        result = UnigramVocabulary(PIECES).speller().spell(words)
    for word, n_tokens, log_probability in zip(
        words, result.tokens, result.scores, strict=True
    ):
        score, count = max(
            (math.fsum(map(PIECES.get, s)), len(s))
            for s in enumerate_segmentations(word)
        )
        assert (n_tokens, log_probability) == (count, pytest.approx(score))


@pytest.mark.parametrize(("levels_in_trie", "n_nodes"), [(64, 4), (0, 0)])
def test_shares_prefixes_and_handles_unknown_characters_and_ties(
    monkeypatch, levels_in_trie, n_nodes
):
    monkeypatch.setattr(unigram_trie, "_SHALLOW_LEVELS", levels_in_trie)
    result = (
        UnigramVocabulary({"a": -1.0, "aa": -2.0})
        .speller()
        .spell(["aa", "aaa", "a", "aa東"])
    )
    assert (result.tokens.tolist(), result.n_nodes) == ([1, 2, 1, 4], n_nodes)
    assert UnigramVocabulary(PIECES, byte_fallback=False).speller().spell(
        ["a東"]
    ).tokens == [2]
    assert UnigramVocabulary({}).speller().spell(["aé🙂"]).tokens == [7]


def test_segments_long_word_in_bounded_memory():
    segmenter = UnigramVocabulary(PIECES).speller()
    word = "abca" * 25_000
    tracemalloc.start()
    result = segmenter.spell([word])
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert result.tokens == [25_000] and peak_bytes < len(word) / 2


def test_counts_and_aggregates_tokens_for_edge_case_documents(
    spark, vocabulary, plain_count
):
    rows = edge_case_documents()
    df = documents_frame(spark, rows)
    expected = [(n, plain_count(text)) for n, text in rows]
    counts = collect_tuples(count_tokens(df, vocabulary), "doc_id", "n_tokens")
    assert sorted(counts, key=str) == sorted(expected, key=str)
    totals = collect_tuples(
        aggregate_token_counts(df, vocabulary, "host"),
        "host",
        "n_documents",
        "n_tokens",
    )
    assert totals == [("extra", len(rows), sum(count for _, count in expected))]
    assert collect_tuples(count_tokens(df.limit(0), vocabulary)) == []


def test_sample_counts_match_unigram_and_approximate_bpe(
    spark, sample_dir, sample_texts, plain_count
):
    counts = collect_tuples(
        queries.document_token_counts(spark, sample_dir), "doc_id", "n_tokens"
    )
    assert counts == [
        (doc_id, plain_count(text)) for doc_id, text in sample_texts.items()
    ]
    bpe_tokenizer = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(queries.PIECE_VOCABULARY)
    )
    bpe_total = sum(map(len, bpe_tokenizer.encode(list(sample_texts.values()))))
    assert sum(count for _, count in counts) == pytest.approx(bpe_total, rel=0.03)
