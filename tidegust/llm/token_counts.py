"""Count tokens with a unigram model without materializing the tokens.

Each text is split on spaces into *pre-tokens*, each prefixed with the word marker. Its tokens are
the most probable segmentation of each pre-token into vocabulary pieces. A task deduplicates the
pre-tokens in a few megabytes of text at a time, and ``unigram_trie`` segments them.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tidegust.llm.tasks import Columns, to_bytes_list, apply_text_udf, text_bytes
from tidegust.llm.unigram_trie import UnigramSegmenter

WORD_MARKER = "▁"

# Penalty for an out-of-vocabulary character relative to the rarest piece, in nats.
_UNKNOWN_PENALTY = 10.0
_CHUNK_BYTES = 4 << 20


class UnigramVocabulary:
    """Vocabulary pieces and their log probabilities.

    An out-of-vocabulary character is one token, or one per UTF-8 byte with ``byte_fallback``.
    """

    def __init__(
        self, log_probabilities: Mapping[str, float], byte_fallback: bool = True
    ):
        self.log_probabilities = dict(log_probabilities)
        self.byte_fallback = byte_fallback

    @classmethod
    def from_sentencepiece(cls, path: str) -> UnigramVocabulary:
        """Load the vocabulary from a SentencePiece model.

        Unigram scores are used unchanged. BPE scores are only integer ranks, so they are
        converted to probabilities using Zipf's law. Token counts from the resulting unigram
        model approximate the BPE tokenizer's but do not match them exactly.
        """
        model = SentencePieceProcessor(model_file=path)
        piece_ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        scores = {
            model.id_to_piece(piece_id): model.get_score(piece_id)
            for piece_id in piece_ids
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        if all(score.is_integer() for score in scores.values()):
            ranked = sorted(scores, key=scores.get, reverse=True)
            harmonic = sum(1 / rank for rank in range(1, len(ranked) + 1))
            scores = {
                piece: -math.log(rank * harmonic)
                for rank, piece in enumerate(ranked, 1)
            }
        return cls(scores, any(map(model.is_byte, piece_ids)))

    def speller(self) -> UnigramSegmenter:
        unknown_score = (
            min(self.log_probabilities.values(), default=0.0) - _UNKNOWN_PENALTY
        )
        return UnigramSegmenter(
            self.log_probabilities, unknown_score, self.byte_fallback
        )


def count_tokens(documents: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_pretokens``, ``n_tokens`` and ``log_probability``.

    Null or empty texts return all zeros. Ties between segmentations go to the one with the longer
    last piece. Duplicate rows and null ids are preserved, empty input returns no rows, and other
    columns are ignored. Texts are never truncated, and memory use is a small multiple of the text
    size, even for texts without spaces. No shuffle is required.
    """
    counts = _counts(documents, vocabulary).alias("counts")
    return documents.select("doc_id", counts).select("doc_id", "counts.*")


def aggregate_token_counts(
    documents: DataFrame, vocabulary: UnigramVocabulary, *group_cols: str
) -> DataFrame:
    """Return total ``n_documents``, ``n_bytes``, ``n_pretokens`` and ``n_tokens`` per group."""
    counts = _counts(documents, vocabulary)
    sums = [
        F.sum(counts[name]).alias(name)
        for name in ("n_bytes", "n_pretokens", "n_tokens")
    ]
    return documents.groupBy(*group_cols).agg(F.count("*").alias("n_documents"), *sums)


def _counts(documents: DataFrame, vocabulary: UnigramVocabulary) -> Column:
    segmenter_bc = documents.sparkSession.sparkContext.broadcast(vocabulary.speller())
    schema_ddl = "n_bytes long, n_pretokens long, n_tokens long, log_probability double"
    return apply_text_udf(
        lambda texts: _count_batch_tokens(texts, segmenter_bc.value),
        schema_ddl,
        text_bytes(),
        run_bytes=_CHUNK_BYTES,
    )


def _count_batch_tokens(texts: list[bytes], segmenter: UnigramSegmenter) -> Columns:
    text_indices, pretoken_ids, unique_pretokens = _pretokenize(texts)
    segmentations = segmenter.spell(unique_pretokens)
    return {
        "n_bytes": [len(text) for text in texts],
        "n_pretokens": np.bincount(text_indices, minlength=len(texts)),
        "n_tokens": np.bincount(
            text_indices, segmentations.tokens[pretoken_ids], len(texts)
        ).astype(np.int64),
        "log_probability": np.bincount(
            text_indices, segmentations.scores[pretoken_ids], len(texts)
        ).astype(float),
    }


def _pretokenize(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Return each pre-token's text index and dictionary id, plus the marker-prefixed dictionary."""
    marker = WORD_MARKER.encode()
    normalized_texts = (text.replace(marker, b" ") or None for text in texts)
    pretokens = pc.split_pattern(pa.array(normalized_texts, pa.large_binary()), b" ")
    text_indices = pc.list_parent_indices(pretokens).to_numpy()
    encoded = pretokens.flatten().dictionary_encode()
    del pretokens
    pretoken_ids = encoded.indices.to_numpy()
    unique_pretokens = to_bytes_list(encoded.dictionary)
    del encoded
    return (
        text_indices,
        pretoken_ids,
        [WORD_MARKER + word.decode(errors="replace") for word in unique_pretokens],
    )
