"""Encode text as token ids using the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tidegust.llm.tasks import (
    to_binary_array,
    lengths_to_offsets,
    to_bytes_list,
    from_binary_array,
)
from tidegust.llm.words import sorted_distinct

# The dtype of token ids in binary columns. Read them with ``np.frombuffer(row.ids, ID_TYPE)``.
ID_TYPE = np.dtype("<u4")

# The word cache uses Arrow columns because Python objects would take several times the memory.
_CACHE_SCHEMA = pa.schema({"word": pa.large_binary(), "ids": pa.large_binary()})
_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 48
_WORDS_PER_CALL = 256

# Split text before whitespace that follows a word, and before punctuation that follows a letter.
_SPACES, _STOPS = b" \n", b".,;:!?)#$%&*"
_IS_PUNCTUATION = np.isin(np.arange(256), list(_STOPS))
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_IS_SPLIT_CANDIDATE = bytes(byte in _SPACES + _STOPS for byte in range(256))

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MAY_BE_WIDE_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path to a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encode full texts, appending ``end_id`` to each and adding no other special tokens.

    A byte-level tokenizer never merges a word with the whitespace or punctuation after it, so texts
    are split at those boundaries and only words missing from the worker's cache are tokenized. This
    gives the same ids as encoding the full text and is several times faster. Other tokenizers
    receive the texts unsplit.

    By default, a special token's literal string is encoded as that token, as in the library. With
    ``special_as_text`` it is encoded as ordinary text, which is safer if that token is ``end_id``.
    """

    # Bytes of text per batch. Larger batches contain more repeated words.
    RUN_BYTES = 2 << 20

    def __init__(self, path: str, end_id: int = 0, special_as_text: bool = False):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.end_id = end_id
        self.special_as_text = special_as_text
        vocabulary = self.tokenizer.get_vocab()
        self.id_bits = max(1, end_id, *vocabulary.values()).bit_length()
        self._cuts_words = _is_plain_byte_level(json.loads(self.tokenizer.to_str()))
        # A byte-level token's string has one character per byte.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._known = pa.record_batch([[], []], schema=_CACHE_SCHEMA)

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and offsets, where text ``i`` is ``ids[offsets[i]:offsets[i + 1]]``.

        Invalid UTF-8 bytes are decoded as the replacement character.
        """
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        texts = [text.decode(errors="replace").encode() for text in texts]
        ids, offsets = (
            self._by_words(texts) if self._cuts_words else self._one_by_one(texts)
        )
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    def _by_words(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        joined = b"".join(texts)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        split_offsets = sorted_distinct(
            np.concatenate([_find_word_boundaries(joined), text_offsets])
        )
        words = to_binary_array(
            np.frombuffer(joined, np.uint8), split_offsets
        ).dictionary_encode()
        encoded = self._look_up(words.dictionary).take(words.indices)
        ids, word_offsets = from_binary_array(encoded, ID_TYPE)
        return ids, word_offsets[np.searchsorted(split_offsets, text_offsets)]

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return token ids for distinct words, encoding cache misses and caching the short ones."""
        if len(self._known) > _CACHED_WORDS:
            # Frequent words tend to be cached first, so evict the newer entries.
            self._known = self._known[: _CACHED_WORDS // 2]
        word_indices = pc.index_in(self._known["word"], words)
        chunks = [self._known["ids"].filter(word_indices.is_valid())]
        cache_batches = [self._known]
        take_indices = np.full(len(words), -1)
        take_indices[word_indices.drop_null().to_numpy()] = np.arange(len(chunks[0]))
        is_miss = take_indices < 0
        data, offsets = from_binary_array(words, np.uint8)
        can_concat = np.isin(data[offsets[:-1]], list(_SPACES)) & _ends_word(
            data, offsets[1:]
        )
        is_cacheable = np.diff(offsets) <= _MAX_CACHED_WORD_LENGTH
        for mask, group_size in (
            (is_miss & can_concat, _WORDS_PER_CALL),
            (is_miss & ~can_concat, 1),
        ):
            misses = words.filter(mask)
            take_indices[mask] = sum(map(len, chunks)) + np.arange(len(misses))
            chunks.append(self._chained(misses, group_size))
            cache_batches.append(
                pa.record_batch([misses, chunks[-1]], schema=_CACHE_SCHEMA).filter(
                    is_cacheable[mask]
                )
            )
        self._known = pa.concat_batches(cache_batches)
        return pa.concat_arrays(chunks).take(take_indices)

    def _chained(self, words: pa.Array, group_size: int) -> pa.Array:
        """Encode words in concatenated groups, then split the ids by each word's byte length.

        Concatenating the words must not produce tokens that cross word boundaries.
        """
        data, offsets = from_binary_array(words, np.uint8)
        groups = to_binary_array(data, np.append(offsets[:-1:group_size], offsets[-1]))
        ids, _ = self._one_by_one(to_bytes_list(groups))
        return to_binary_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _one_by_one(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        # This setting is lost when the tokenizer is serialized and sent to a worker.
        self.tokenizer.encode_special_tokens = self.special_as_text
        decoded = [text.decode() for text in texts]
        encodings = self.tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        return np.fromiter(chain.from_iterable(ids), ID_TYPE), lengths_to_offsets(
            list(map(len, ids))
        )


def _find_word_boundaries(text: bytes) -> np.ndarray:
    data = np.frombuffer(text, np.uint8)
    candidates = (
        np.flatnonzero(np.frombuffer(text.translate(_IS_SPLIT_CANDIDATE), np.bool_)[2:])
        + 2
    )
    after_letter = _IS_LETTER[data[candidates - 1]]
    after_word = _ends_word(data, candidates)
    is_boundary = np.where(_IS_PUNCTUATION[data[candidates]], after_letter, after_word)
    return candidates[is_boundary]


def _ends_word(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Return whether the character before each byte offset is definitely not whitespace."""
    last = data[places - 1]
    second_last = data[np.maximum(places - 2, 0)]
    return (last > 0x20) & ((last < 0x80) | ~_MAY_BE_WIDE_SPACE[second_last])


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and set(ByteLevel.alphabet()) <= set(dict(config["model"]["vocab"]))
        and all(map(_is_never_split, config["added_tokens"]))
    )


def _is_never_split(token: dict) -> bool:
    content = token["content"].encode()
    depends_on_context = token["lstrip"] or token["rstrip"] or token["single_word"]
    return (
        content.isascii()
        and not any(content.translate(_IS_SPLIT_CANDIDATE))
        and not depends_on_context
    )
