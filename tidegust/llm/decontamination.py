"""Detect and remove benchmark contamination in training text.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased. A
*window* is a word n-gram of a benchmark item (13 words by default), or the whole item if shorter.
A document word is a *hit* if it is part of a matching window, and adjacent hits form a *span*.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegust.llm.suffix_automaton import SuffixAutomaton
from tidegust.llm.tasks import Columns, apply_text_udf, text_bytes
from tidegust.llm.words import ALPHANUMERIC, TokenizedTexts
from tidegust.operators.joins import join_summaries
from tidegust.runtime import materialize_as_table, with_column_no_pushdown

# Bytes of benchmark text per automaton. The automaton uses about 70x this much memory per worker.
BLOCK_BYTES = 4 << 20

_OVERLAP_SCHEMA = (
    "n_words long, n_hit long, longest_match long, item_ids array<string>, "
    "spans array<struct<start: long, length: long>>, contaminated boolean, cut_text string"
)


@dataclass(frozen=True)
class OverlapLimits:
    """Thresholds for benchmark overlap."""

    window: int = 13
    # A document is contaminated if at least this percentage of its words are hits.
    coverage_percent: int = 5
    # Spans of at least this many words are removed even if the document is not contaminated.
    span_words: int = 13


def find_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    limits: OverlapLimits = OverlapLimits(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Report the overlap between each row's ``text`` and a benchmark (``item_id``, ``text``).

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``longest_match`` (the longest run of words matching
    a single item, or 0 if there are no hits), ``item_ids`` (sorted strings), ``spans`` (in words),
    ``contaminated`` and ``cut_text`` (the text with over-limit spans removed, or null if there are
    none).

    Null or empty text has no words and is not contaminated. Items without words match nothing.
    Items that share an id count as one, and a null item id becomes the empty string. Rows are
    evaluated independently, so duplicate rows and null ids each produce an output row. Text is
    never truncated, empty input returns no rows, and other columns are ignored.
    """
    df, overlap = _compute_overlap(
        documents.select("doc_id", "text"), benchmark, limits, block_bytes
    )
    return df.select("doc_id", overlap.alias("overlap")).select("doc_id", "overlap.*")


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    limits: OverlapLimits = OverlapLimits(),
    block_bytes: int = BLOCK_BYTES,
    length_column: str | None = None,
) -> DataFrame:
    """Drop contaminated rows and replace each long span in the remaining rows with a newline.

    If given, ``length_column`` is updated for rows whose text changed. Other values are preserved.
    """
    df, overlap = _compute_overlap(documents, benchmark, limits, block_bytes)
    overlap_column = _temp_column_name()
    cut_text = F.col(overlap_column)["cut_text"]
    updates = {"text": F.coalesce(cut_text, "text")}
    if length_column:
        updates[length_column] = F.coalesce(F.length(cut_text), length_column)
    clean_df = with_column_no_pushdown(df, overlap_column, overlap).filter(
        ~F.col(overlap_column)["contaminated"]
    )
    return clean_df.withColumns(updates).drop(
        *clean_df.columns[len(documents.columns) :]
    )


@dataclass
class _Hits:
    """Benchmark matches accumulated for one text."""

    longest: int = 0
    windows: list[Sequence[int]] = field(default_factory=list)
    items: set[str] = field(default_factory=set)

    def spans(self) -> list[list[int]]:
        merged = []
        for start, end in sorted(map(tuple, self.windows)):
            if merged and start <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], end)
            else:
                merged.append([start, end])
        return merged

    def to_line(self) -> str:
        return json.dumps([self.longest, self.spans(), sorted(self.items)])

    def add_line(self, line: str) -> None:
        longest, spans, item_ids = json.loads(line)
        self.longest = max(self.longest, longest)
        self.windows += spans
        self.items.update(item_ids)


class _Matcher:
    """Suffix automaton and vocabulary for one block of benchmark items."""

    def __init__(self, items: Sequence[tuple[str, bytes]], window: int):
        words = TokenizedTexts.of([text for _, text in items], ALPHANUMERIC, lower=True)
        self.vocabulary = words.vocabulary
        sequences = (ids.tolist() for ids in np.split(words.ids, words.bounds[1:-1]))
        self.automaton = SuffixAutomaton(
            zip((item_id for item_id, _ in items), sequences), window
        )

    def search(self, words: TokenizedTexts) -> dict[int, _Hits]:
        """Return hits keyed by text index.

        An out-of-vocabulary word resets the automaton, so the segments between such words are
        scanned independently. Segments too short to contain a window are skipped.
        """
        word_ids = (
            pc.index_in(words.vocabulary, self.vocabulary)
            .fill_null(-1)
            .to_numpy()[words.ids]
        )
        oov_positions = np.flatnonzero(word_ids < 0)
        starts = np.sort(np.concatenate([words.bounds[:-1], oov_positions + 1]))
        ends = np.sort(np.concatenate([words.bounds[1:], oov_positions]))
        fits_window = ends - starts >= self.automaton.shortest_window
        hits_by_text = defaultdict(_Hits)
        for segment_start, segment_end in zip(
            starts[fits_window].tolist(), ends[fits_window].tolist()
        ):
            text_index = int(words.text_of_word[segment_start])
            offset = segment_start - int(words.bounds[text_index])
            for start, end, length, item_ids in self.automaton.scan(
                word_ids[segment_start:segment_end].tolist()
            ):
                hits = hits_by_text[text_index]
                hits.windows.append((offset + start, offset + end))
                hits.longest = max(hits.longest, length)
                hits.items |= item_ids
        return hits_by_text


def _compute_overlap(
    documents: DataFrame, benchmark: DataFrame, limits: OverlapLimits, block_bytes: int
) -> tuple[DataFrame, Column]:
    """Return the documents, with any helper columns appended, and an overlap struct column.

    Benchmark items are broadcast one block at a time. A typical benchmark fits in one block and
    needs no shuffle. Each additional block scans the texts once, and only its hits are joined back.
    """
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
        text_bytes().alias("text"),
    ).distinct()
    total_bytes = (
        items.agg(F.sum(F.length("text") + F.octet_length("item_id"))).first()[0] or 0
    )
    n_blocks = total_bytes // block_bytes + 1

    def broadcast_matcher(block: int) -> Broadcast:
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block
        )
        return documents.sparkSession.sparkContext.broadcast(
            _Matcher(block_items.collect(), limits.window)
        )

    prior_hits = F.lit(None).cast("string")
    if n_blocks > 1:
        documents, prior_hits = _with_block_hits(
            documents, broadcast_matcher, range(1, n_blocks)
        )
    matcher_bc = broadcast_matcher(0)
    return documents, apply_text_udf(
        lambda texts, hit_lines: _evaluate_overlap(
            texts, hit_lines, matcher_bc.value, limits
        ),
        _OVERLAP_SCHEMA,
        text_bytes(),
        prior_hits,
    )


def _with_block_hits(
    documents: DataFrame, broadcast_matcher: Callable[[int], Broadcast], blocks: range
) -> tuple[DataFrame, Column]:
    """Add a column of serialized hits, with one JSON line per block that matches the row's text."""
    hash_column = _temp_column_name()
    hits_column = _temp_column_name()
    count_column = _temp_column_name()
    hashed_df = documents.withColumn(hash_column, F.sha2(text_bytes(), 256))

    def find_block_hits(block: int) -> DataFrame:
        matcher_bc = broadcast_matcher(block)

        def search_batch(texts: list[bytes]) -> Columns:
            matches = matcher_bc.value.search(
                TokenizedTexts.of(texts, ALPHANUMERIC, lower=True)
            )
            return {
                "line": [
                    matches[i].to_line() if i in matches else None
                    for i in range(len(texts))
                ]
            }

        line = apply_text_udf(search_batch, "line string", text_bytes())["line"]
        hits_df = hashed_df.select(
            hash_column, F.explode(F.array_compact(F.array(line))).alias("line")
        )
        hits_df = materialize_as_table(hits_df.groupBy(hash_column, "line").count())
        matcher_bc.destroy()
        return hits_df

    hits_df = find_block_hits(blocks[0])
    for block in blocks[1:]:
        hits_df = hits_df.unionByName(find_block_hits(block))
    merged_df = hits_df.groupBy(hash_column).agg(
        F.array_join(F.collect_list("line"), "\n").alias(hits_column),
        F.max("count").alias(count_column),
    )
    return join_summaries(
        hashed_df, merged_df, [hash_column], count_column, "left"
    ), F.col(hits_column)


def _evaluate_overlap(
    texts: list[bytes],
    prior_hits: list[str | None],
    matcher: _Matcher,
    limits: OverlapLimits,
) -> Columns:
    words = TokenizedTexts.of(texts, ALPHANUMERIC, lower=True)
    hits_by_text = matcher.search(words)
    for text_index, hit_lines in enumerate(prior_hits):
        for line in hit_lines.split("\n") if hit_lines else ():
            hits_by_text[text_index].add_line(line)

    defaults = dict(
        n_hit=0,
        longest_match=0,
        item_ids=[],
        spans=[],
        contaminated=False,
        cut_text=None,
    )
    report = {name: [value] * len(texts) for name, value in defaults.items()}
    for text_index, hits in hits_by_text.items():
        spans = hits.spans()
        n_hit = sum(end - start for start, end in spans)
        is_contaminated = 100 * n_hit >= limits.coverage_percent * int(
            words.counts[text_index]
        )
        report["n_hit"][text_index] = n_hit
        report["longest_match"][text_index] = hits.longest
        report["item_ids"][text_index] = sorted(hits.items)
        report["spans"][text_index] = [(start, end - start) for start, end in spans]
        report["contaminated"][text_index] = is_contaminated
        if spans_to_remove := [
            (a, b) for a, b in spans if is_contaminated or b - a >= limits.span_words
        ]:
            report["cut_text"][text_index] = _without(
                texts[text_index], spans_to_remove, words, text_index
            )
    return {"n_words": words.counts, **report}


def _without(
    text: bytes, spans: list[tuple[int, int]], words: TokenizedTexts, text_index: int
) -> str:
    word_offset = words.bounds[text_index]
    byte_offset = words.text_starts[text_index]
    keep_starts = [
        0,
        *(words.ends[word_offset + end - 1] - byte_offset for _, end in spans),
    ]
    keep_ends = [
        *(words.starts[word_offset + start] - byte_offset for start, _ in spans),
        len(text),
    ]
    return b"\n".join(text[a:b] for a, b in zip(keep_starts, keep_ends)).decode(
        errors="replace"
    )


def _temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"
