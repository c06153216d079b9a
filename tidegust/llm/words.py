"""Vectorized word tokenization for batches of UTF-8 texts, using arrays instead of Python strings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tidegust.llm.tasks import to_binary_array, lengths_to_offsets, to_bytes_list

# Lookup tables for the bytes that belong to words. NON_BLANK matches everything except ASCII
# whitespace; ALPHANUMERIC matches ASCII letters and digits plus all non-ASCII characters.
NON_BLANK = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 0x7F or bytes([byte]).isalnum() for byte in range(256))

# Byte classes. A non-ASCII character is a lead byte (WIDE) plus continuation bytes (TRAILING).
BLANK, LOWER, UPPER, DIGIT, SYMBOL, MARK, WIDE, TRAILING = KINDS = range(8)

# Punctuation that is common in markup and spam but rare in prose.
SYMBOLS = b"#*$%&|<>"


def _classify_byte(byte: int) -> int:
    if byte > 0x7F:
        return WIDE if byte >= 0xC0 else TRAILING
    character = bytes([byte])
    if character.isalpha():
        return LOWER if character.islower() else UPPER
    if character.isdigit():
        return DIGIT
    if character.isspace():
        return BLANK
    return SYMBOL if character in SYMBOLS else MARK


BYTE_CLASSES = np.array([_classify_byte(byte) for byte in range(256)], np.uint8)


@dataclass(frozen=True)
class TokenizedTexts:
    """The dictionary-encoded words of a batch of texts, in order. Equal words share an id."""

    ids: np.ndarray
    vocabulary: pa.Array
    # The words of text i are ids[bounds[i]:bounds[i + 1]].
    bounds: np.ndarray
    # The concatenated texts, and the byte offsets of word starts, word ends and text starts.
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def of(
        cls, texts: Sequence[bytes], word_bytes: bytes, lower: bool = False
    ) -> TokenizedTexts:
        """Tokenize texts into maximal runs of ``word_bytes``. ``lower`` lowercases ASCII only."""
        joined = b"\n".join([b"", *texts, b""])
        joined = joined.lower() if lower else joined
        data = np.frombuffer(joined, np.uint8)
        word_mask = np.frombuffer(joined.translate(word_bytes), np.bool_)
        transitions = np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1
        starts = transitions[::2].copy()
        ends = transitions[1::2].copy()
        encoded = to_binary_array(
            data[word_mask], lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        ids = encoded.indices.to_numpy().astype(np.int64)
        bounds = np.searchsorted(starts, text_starts)
        return cls(ids, encoded.dictionary, bounds, data, starts, ends, text_starts)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def repeats_previous(self) -> np.ndarray:
        """Whether each word equals the previous word in the same text."""
        is_repeat = np.zeros(len(self.ids), np.bool_)
        is_repeat[1:] = (np.diff(self.ids) == 0) & (np.diff(self.text_of_word) == 0)
        return is_repeat

    def count_by_text(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word or its byte prefix, deterministic across tasks."""
        terms = (
            pc.binary_slice(self.vocabulary, 0, prefix_length)
            if prefix_length
            else self.vocabulary
        )
        term_bytes = to_bytes_list(terms)
        return np.fromiter(
            map(xxh3_64_intdigest, term_bytes), np.uint64, len(term_bytes)
        )[self.ids]


def pair_ids(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Dictionary-encode pairs of 31-bit ids, numbering from 0 in order of first appearance."""
    return (
        pa.array(left << 31 | right)
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )


def window_ids(ids: np.ndarray, width: int) -> np.ndarray:
    """Assign collision-free ids to the sliding windows of ``width`` ids, using prefix doubling."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        ids = pair_ids(ids[:-step], ids[step:])
        current_width += step
    return ids


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate. Several times faster than hash-based ``np.unique`` on per-text arrays."""
    values = np.sort(values)
    is_first = np.ones(len(values), np.bool_)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]
