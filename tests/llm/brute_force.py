"""Brute-force reference implementations used to verify the operators."""

import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def windows(words, width):
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def base_signals(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    counts = Counter(ngrams := windows(words, 5))
    repeated = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    }


def expected_overlaps(texts, items, width=13):
    """Yield each text's word count, matched word count and sorted matching benchmark item ids."""
    ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := plain_words(text):
            for ngram in windows(words, min(width, len(words))):
                ids_by_ngram[ngram].add("" if item_id is None else str(item_id))
    lengths = set(map(len, ids_by_ngram))
    for words in map(plain_words, texts):
        matched_positions, matched_ids = set(), set()
        for length in lengths:
            for start, ngram in enumerate(windows(words, length)):
                if ngram in ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= ids_by_ngram[ngram]
        yield len(words), len(matched_positions), sorted(matched_ids)


def shingle_set(text, width):
    words = split_words(ascii_lower(text))
    return frozenset(windows(words, min(width, len(words)))) if words else frozenset()


def min_reachable_ids(nodes, edges):
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return {node: find(node) for node in parent}


def duplicate_components(rows, width, threshold_pct=80):
    """Map each id in (id, text) rows to its shingle count and connected component's lowest id."""
    shingles = {doc_id: shingle_set(text, width) for doc_id, text in rows}
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(shingles.items(), 2)
        if 100 * min(len(left), len(right))
        >= threshold_pct * max(len(left), len(right))
        > 0
        and 100 * (n_common := len(left & right))
        >= threshold_pct * (len(left) + len(right) - n_common)
    ]
    return {
        node: (len(shingles[node]), root)
        for node, root in min_reachable_ids(shingles, edges).items()
    }


def expected_variant_rows(counts, min_length, min_count, dominance):
    """Return sorted (word, form, root, n, n_near, form_n) rows by trying all one-character edits."""
    word_counts = {
        word: n
        for word, n in counts.items()
        if len(word) >= min_length and n >= min_count
    }
    neighbours = {word: set() for word in word_counts}
    letters_by_position = defaultdict(set)
    for word in word_counts:
        for i, letter in enumerate(word):
            letters_by_position[len(word), i].add(letter)
    for word in word_counts:
        for i in range(len(word)):
            for letter in {"", *letters_by_position[len(word), i]} - {word[i]}:
                if (candidate := word[:i] + letter + word[i + 1 :]) in word_counts:
                    neighbours[word].add(candidate)
                    neighbours[candidate].add(word)

    def find_dominant_form(word):
        best = min(
            neighbours[word],
            key=lambda other: (-word_counts[other], other),
            default=None,
        )
        return (
            best
            if best and word_counts[best] >= dominance * word_counts[word]
            else None
        )

    def find_root(word):
        return find_root(find_dominant_form(word)) if find_dominant_form(word) else word

    return sorted(
        (
            word,
            find_dominant_form(word),
            find_root(word),
            n,
            len(neighbours[word]),
            word_counts.get(find_dominant_form(word)),
        )
        for word, n in word_counts.items()
    )


def assert_whitened(rows, vectors, n_components):
    """Check a whitening report against a dense eigendecomposition of (id, integer vector) pairs."""
    distinct_vectors = sorted({tuple(vector) for _, vector in vectors})
    n = len(distinct_vectors)
    sums = [sum(column) for column in zip(*distinct_vectors)]

    def centre_and_scale(vector):
        return [n * entry - total for entry, total in zip(vector, sums)]

    centred = np.array([centre_and_scale(vector) for vector in distinct_vectors]) / n
    eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred / n)
    assert Counter((row["vec_id"], row["component"]) for row in rows) == Counter(
        (vec_id, i + 1) for vec_id, _ in vectors for i in range(n_components)
    )
    scaled_by_id = {vec_id: centre_and_scale(vector) for vec_id, vector in vectors}
    signs = {}
    for row in sorted(rows, key=lambda row: -abs(row["whitened"])):
        scaled, index = scaled_by_id[row["vec_id"]], -row["component"]
        expected = (
            np.array(scaled) / n @ eigenvectors[:, index] / np.sqrt(eigenvalues[index])
        )
        sign = signs.setdefault(index, np.sign(expected * row["whitened"]))
        assert abs(row["whitened"] - sign * expected) < 1e-10
        assert (
            abs(row["explained"] * eigenvalues.sum() / eigenvalues[index] - 1) < 1e-10
        )
        assert (row["n"], row["deviation"]) == (n, sum(entry**2 for entry in scaled))
        assert row["identity_error"] < 1e-12
