"""Group the spelling variants in a corpus by canonical form.

Two words are *neighbors* if they differ by one inserted, deleted or substituted code point.
Candidate pairs come from an equi-join on PartEnum signatures and are verified by edit distance.

Signatures ignore letter order, so anagrams always collide. Each signature bucket is therefore
split by a *blocking key*: the word with one span removed. Neighbors share the key for the span
that contains their edit, so blocking loses no pairs. Spans start as halves of the word and are
bisected again while a block is still oversized.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegust.llm.partenum import PartEnum
from tidegust.llm.tasks import Columns, apply_text_udf
from tidegust.operators.joins import with_join_hint, join_summaries
from tidegust.runtime import ObservedMetrics, materialize_as_table

# ASCII and Latin-1 letters.
LETTERS = r"[A-Za-zÀ-ÿ]"

# Blocks with more words are split. For a one-letter span, the alphabet bounds the block size.
WORDS_PER_FRAME = 256


def extract_words(
    documents: DataFrame, min_length: int = 1, letter_pattern: str = LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal sequence of letters, lowercasing only A-Z.

    Texts are never truncated. Null or empty texts yield no words, and rows are not deduplicated.
    """
    raw_word = F.col("run")
    raw_words = F.regexp_extract_all(
        "text", F.lit(f"{letter_pattern}{{{max(min_length, 1)},}}+"), 0
    )
    # ``lower`` is much faster than ``translate``, but also lowercases accented letters.
    is_ascii = F.octet_length(raw_word) == F.length(raw_word)
    word = F.when(is_ascii, F.lower(raw_word)).otherwise(
        F.translate(raw_word, ascii_uppercase, ascii_lowercase)
    )
    return documents.select("doc_id", F.explode(raw_words).alias("run")).select(
        "doc_id", word.alias("word")
    )


def group_spelling_variants(
    occurrences: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    dominance: float = 5,
    scheme: PartEnum = PartEnum(),
) -> DataFrame:
    """Aggregate ``word`` occurrences into one row per word meeting the length and count minimums.

    ``n`` is the word's count and ``n_near`` its number of qualifying neighbors. ``form`` is the
    most frequent neighbor, with ties broken by code point order, and ``form_n`` is its count. Both
    are null unless ``form_n >= dominance * n``. ``root`` is the canonical form, found by following
    ``form`` links transitively.

    Null words are skipped, there is no maximum word length, and other columns are ignored. Empty
    input returns no rows. Counts are aggregated before the shuffle, so frequent words cause no skew.
    """
    if dominance <= 1:
        raise ValueError(
            "dominance must be over 1, or two words could be each other's form"
        )
    word_counts = materialize_as_table(
        occurrences.filter(F.length("word") >= max(min_length, 1))
        .groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min_count)
    )
    directed_edges = [
        F.struct(
            F.col(word_col).alias("word"),
            F.col(neighbor_col).alias("near"),
            F.col(count_col).alias("near_n"),
        )
        for word_col, neighbor_col, count_col in [
            ("word", "other", "other_n"),
            ("other", "word", "n"),
        ]
    ]
    neighbors = find_similar_word_pairs(word_counts, scheme).select(
        F.inline(F.array(*directed_edges))
    )
    top_neighbor = F.min(
        F.when(F.col("near").isNotNull(), F.struct(-F.col("near_n"), "near"))
    )
    is_variant = F.max("near_n") >= dominance * F.max("n")
    with_forms = (
        word_counts.unionByName(neighbors, allowMissingColumns=True)
        .groupBy("word")
        .agg(
            F.when(is_variant, top_neighbor["near"]).alias("form"),
            F.max("n").alias("n"),
            F.count("near").alias("n_near"),
            F.when(is_variant, F.max("near_n")).alias("form_n"),
        )
    )
    return _resolve_canonical_forms(materialize_as_table(with_forms)).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def find_similar_word_pairs(
    word_counts: DataFrame, scheme: PartEnum = PartEnum()
) -> DataFrame:
    """Return each neighbor pair once as (word, n, other, other_n). Input words must be distinct."""

    def compute_signatures(texts: list[str]) -> Columns:
        signatures = scheme.signatures(texts)
        offsets = np.arange(len(signatures) + 1) * signatures.shape[1]
        return {"all": pa.ListArray.from_arrays(offsets, signatures.ravel())}

    bucketed_df = (
        _generate_blocking_keys(word_counts)
        .withColumn(
            "signature",
            F.explode(
                apply_text_udf(compute_signatures, "all array<long>", "word")["all"]
            ),
        )
        .select(
            F.xxhash64("signature", "frame").alias("bucket"), "word", "n", "is_longer"
        )
    )
    bucketed_df = materialize_as_table(bucketed_df)
    right_df = bucketed_df.select(
        "bucket", F.col("word").alias("other"), F.col("n").alias("other_n")
    )
    left_sort_key, right_sort_key = (
        F.struct(F.length(name), name) for name in ("word", "other")
    )
    return (
        bucketed_df.filter(~F.col("is_longer"))
        .join(with_join_hint(right_df, broadcast=False), "bucket")
        .filter(
            (left_sort_key < right_sort_key) & (F.levenshtein("word", "other", 1) == 1)
        )
        .select("word", "n", "other", "other_n")
        .distinct()
    )


def _generate_blocking_keys(word_counts: DataFrame) -> DataFrame:
    """Return one row per word and shared blocking key, splitting oversized blocks.

    ``start`` and ``stop`` delimit the removed span in the shorter word of a pair, which has ``size``
    code points. Each word is keyed both at its own length and as the longer word of a pair.
    """
    length = F.length("word")
    size = F.col("size")
    start = F.col("start")
    stop = F.col("stop")
    blocking_key = F.xxhash64(
        size, start, stop, F.left("word", start), F.right("word", size - stop)
    )
    needs_split = (F.col("members") > WORDS_PER_FRAME) & (stop - start > 1)
    pending_df = (
        word_counts.select(
            "word", "n", F.explode(F.array(length, length - 1)).alias("size")
        )
        .filter(size > 0)
        .withColumns({"start": F.lit(0), "stop": size})
    )
    completed_dfs = []
    while True:
        split_df = pending_df.select(
            "word", "n", size, F.inline(_bisect_range(start, stop))
        )
        split_df = split_df.filter(start < stop).withColumn("frame", blocking_key)
        block_stats = split_df.groupBy("frame").agg(
            F.count("*").alias("members"),
            F.bool_or(length == size).alias("has_shorter"),
        )
        candidate_blocks = block_stats.filter(
            (F.col("members") > 1) & F.col("has_shorter")
        ).drop("has_shorter")
        metrics = ObservedMetrics(crowded=F.count_if(needs_split))
        level_df = materialize_as_table(
            metrics.on(join_summaries(split_df, candidate_blocks, ["frame"], "members"))
        )
        completed_dfs.append(level_df.filter(~needs_split))
        if not metrics["crowded"]:
            break
        pending_df = level_df.filter(needs_split)
    keyed_df = reduce(DataFrame.union, completed_dfs)
    return keyed_df.select("word", "n", "frame", (length > size).alias("is_longer"))


def _bisect_range(start: Column, stop: Column) -> Column:
    midpoint = F.shiftright(start + stop, 1)
    spans = [(start, midpoint), (midpoint, stop)]
    return F.array(*(F.struct(a.alias("start"), b.alias("stop")) for a, b in spans))


def _resolve_canonical_forms(words: DataFrame) -> DataFrame:
    """Resolve each word's ``root`` by pointer doubling over only the intermediate ``form`` nodes.

    Counts grow geometrically along the links, so chains are short and converge in a few iterations.
    """
    edges = words.filter(F.col("form").isNotNull()).select(
        "word", F.col("form").alias("root")
    )
    inner_edges = materialize_as_table(
        edges.join(edges.select(F.col("root").alias("word")), "word", "left_semi")
    )
    while True:
        next_hops = inner_edges.select(
            F.col("word").alias("root"), F.col("root").alias("further")
        )
        metrics = ObservedMetrics(count=F.count("further"))
        inner_edges = materialize_as_table(
            metrics.on(inner_edges.join(next_hops, "root", "left"))
        )
        inner_edges = inner_edges.select(
            "word", F.coalesce("further", "root").alias("root")
        )
        if not metrics["count"]:
            break
    # Most words have no form. Fall back to the word itself to avoid skew on a null join key.
    roots = inner_edges.withColumnRenamed("word", "next")
    next_hops = words.withColumn("next", F.coalesce("form", "word")).join(
        roots, "next", "left"
    )
    return next_hops.withColumn("root", F.coalesce("root", "next"))
