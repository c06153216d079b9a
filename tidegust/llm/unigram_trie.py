"""Batched Viterbi segmentation under a unigram model, sharing work across common prefixes.

The best segmentation of a prefix does not depend on what follows, so it is computed once per node
in a trie of the words. The trie is built level by level, with scoring vectorized over each level.
Lookback is bounded by the length of the longest piece, so only that many levels stay in memory.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tidegust.llm.tasks import lengths_to_offsets
from tidegust.llm.words import pair_ids

_CODE_POINT_BITS = 21

# Vectorizing a level pays off if more than _WORDS_PER_LEVEL words reach it, or if its depth is at
# most _SHALLOW_LEVELS. The few words that extend past the last such level are segmented one by one.
_WORDS_PER_LEVEL, _SHALLOW_LEVELS = 64, 64


@dataclass(frozen=True)
class Segmentations:
    """Token count and log probability per word, plus the number of trie nodes evaluated."""

    tokens: np.ndarray
    scores: np.ndarray
    n_nodes: int


class UnigramSegmenter:
    """Segmenter that uses an Aho-Corasick automaton to find the pieces ending at each trie node.

    An out-of-vocabulary character scores ``unk_score`` and counts as one token, or one per UTF-8
    byte with ``byte_fallback``. Ties go to the segmentation with the longer final piece.
    """

    def __init__(
        self, pieces: Mapping[str, float], unk_score: float, byte_fallback: bool
    ):
        self._unknown = unk_score
        self._byte_fallback = byte_fallback
        prefixes = sorted(
            {piece[:end] for piece in ("", *pieces) for end in range(len(piece) + 1)}
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}

        def match_longest_suffix(text: str, candidates: Mapping[str, object]) -> int:
            return next(
                (states[text[i:]] for i in range(len(text)) if text[i:] in candidates),
                0,
            )

        edges = {
            states[p[:-1]] << _CODE_POINT_BITS | ord(p[-1]): states[p]
            for p in prefixes[1:]
        }
        # Append a sentinel key larger than all others so binary searches stay in bounds.
        self._keys, self._targets = np.array(
            [*sorted(edges.items()), (2**62, 0)]
        ).T.copy()
        self._fallback = np.array(
            [match_longest_suffix(prefix[1:], states) for prefix in prefixes]
        )
        self._longest = np.array(
            [match_longest_suffix(prefix, pieces) for prefix in prefixes]
        )
        self._shorter = self._longest[self._fallback]
        self._length = np.array([len(prefix) for prefix in prefixes])
        self._score = np.array([pieces.get(prefix, -math.inf) for prefix in prefixes])
        self._ends_unknown = np.array([not p or p[-1] not in pieces for p in prefixes])
        self._reach = int(self._length.max()) + 2

    def spell(self, words: Sequence[str]) -> Segmentations:
        """Segment distinct words. Memory use beyond the input does not grow with word length."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(-lengths, kind="stable")
        max_depth = lengths[order[_WORDS_PER_LEVEL:]].max(initial=_SHALLOW_LEVELS)
        long_idx, trie_idx = np.split(order, [np.count_nonzero(lengths > max_depth)])
        token_counts = np.zeros(len(words), np.int64)
        scores = np.zeros(len(words))
        for i in long_idx:
            token_counts[i], scores[i] = self._spell_alone(words[i])
        trie_result = self._spell_in_trie(
            [words[i] for i in trie_idx.tolist()], lengths[trie_idx]
        )
        token_counts[trie_idx], scores[trie_idx] = (
            trie_result.tokens,
            trie_result.scores,
        )
        return Segmentations(token_counts, scores, trie_result.n_nodes)

    def _spell_in_trie(self, words: list[str], lengths: np.ndarray) -> Segmentations:
        """Segment words presorted by descending length, so those that reach a level come first."""
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.int32)
        offsets = lengths_to_offsets(lengths)
        window = self._reach
        n_nodes = 0
        # Ring buffers with the results for each word's most recent prefixes, one row per level.
        scores = np.zeros((window, len(words)))
        token_counts = np.zeros((window, len(words)), np.int32)
        word_to_node = np.zeros(len(words), np.int64)
        states = np.zeros(1, np.int64)
        for level, n_active in enumerate(
            len(words) - np.cumsum(np.bincount(lengths))[:-1], 1
        ):
            parents = word_to_node[:n_active]
            chars = code_points[offsets[:n_active] + level - 1]
            word_to_node = pair_ids(parents, chars)
            word_idx = np.empty(word_to_node.max() + 1, np.int64)
            word_idx[word_to_node] = np.arange(n_active)
            states = self._advanced(states[parents[word_idx]], chars[word_idx])
            n_nodes += len(word_idx)

            best_scores = np.full(len(word_idx), -np.inf)
            best_counts = np.zeros(len(word_idx), np.int32)
            nodes = np.arange(len(word_idx))
            piece = self._longest[states]
            while len(nodes := nodes[piece > 0]):
                piece = piece[piece > 0]
                prefix_idx = (level - self._length[piece]) % window * len(
                    words
                ) + word_idx[nodes]
                total = self._score[piece] + scores.take(prefix_idx)
                improved = np.flatnonzero(total > best_scores[nodes])
                best_scores[nodes[improved]], best_counts[nodes[improved]] = (
                    total[improved],
                    token_counts.take(prefix_idx[improved]) + 1,
                )
                piece = self._shorter[piece]
            prev_row = (level - 1) % window
            total = scores[prev_row, word_idx] + self._unknown
            improved = np.flatnonzero(
                self._ends_unknown[states] & (total > best_scores)
            )
            best_scores[improved] = total[improved]
            best_counts[improved] = token_counts[
                prev_row, word_idx[improved]
            ] + self._unknown_tokens(chars[word_idx[improved]])

            scores[level % window, :n_active] = best_scores[word_to_node]
            token_counts[level % window, :n_active] = best_counts[word_to_node]
        terminals = lengths % window, np.arange(len(words))
        return Segmentations(token_counts[terminals], scores[terminals], n_nodes)

    def _advanced(self, states: np.ndarray, code_points: np.ndarray) -> np.ndarray:
        next_states = np.zeros_like(states)
        pending = np.arange(len(states))
        while len(pending):
            keys = states << _CODE_POINT_BITS | code_points[pending]
            positions = np.searchsorted(self._keys, keys)
            found = self._keys[positions] == keys
            next_states[pending[found]] = self._targets[positions[found]]
            needs_fallback = ~found & (states > 0)
            pending = pending[needs_fallback]
            states = self._fallback[states[needs_fallback]]
        return next_states

    def _spell_alone(self, word: str) -> tuple[int, float]:
        """Segment a single word with the same Viterbi recurrence, using a rolling window."""
        (
            edges,
            fallback,
            longest_match,
            next_match,
            piece_lengths,
            piece_scores,
            ends_unknown,
        ) = self._plain_tables
        scores = deque([0.0], self._reach)
        token_counts = deque([0], self._reach)
        state = 0
        for code_point in map(ord, word):
            while (
                not (next_state := edges.get(state << _CODE_POINT_BITS | code_point, 0))
                and state
            ):
                state = fallback[state]
            state = next_state
            piece = longest_match[next_state]
            best_score = -math.inf
            best_count = 0
            while piece:
                if (
                    total := piece_scores[piece] + scores[-piece_lengths[piece]]
                ) > best_score:
                    best_score = total
                    best_count = token_counts[-piece_lengths[piece]] + 1
                piece = next_match[piece]
            if (
                ends_unknown[state]
                and (total := scores[-1] + self._unknown) > best_score
            ):
                best_score = total
                best_count = token_counts[-1] + self._unknown_tokens(code_point)
            scores.append(best_score)
            token_counts.append(best_count)
        return token_counts[-1], scores[-1]

    @cached_property
    def _plain_tables(self) -> tuple:
        """The automaton tables as native Python objects, for faster scalar lookups."""
        tables = (
            self._fallback,
            self._longest,
            self._shorter,
            self._length,
            self._score,
        )
        edges = dict(zip(self._keys.tolist(), self._targets.tolist()))
        return edges, *(table.tolist() for table in (*tables, self._ends_unknown))

    def _unknown_tokens(self, code_point):
        return 1 + self._byte_fallback * sum(
            code_point >= bound for bound in (0x80, 0x800, 0x10000)
        )
