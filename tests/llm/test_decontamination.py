"""Tests for benchmark overlap detection against a brute-force n-gram search."""

import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.brute_force import expected_overlaps, windows
from tests.llm.corpus import documents_frame, edge_case_documents, prose
from tests.support import collect_records, collect_tuples
from tidegust.llm import queries
from tidegust.llm.decontamination import OverlapLimits, decontaminate, find_overlap
from tidegust.llm.suffix_automaton import SuffixAutomaton
from tidegust.runtime import create_local_dataframe

WORDS = st.lists(st.integers(0, 2), max_size=12)
ITEM = " ".join(f"q{n}" for n in range(15))


def benchmark_frame(spark, items):
    return create_local_dataframe(spark, items, "item_id long, text string")


def filler_text(n_words):
    return " ".join(f"w{n}" for n in range(n_words))


@settings(max_examples=500, deadline=None)
@given(st.lists(WORDS, max_size=5), WORDS, st.integers(1, 5))
def test_automaton_finds_all_ngrams_and_longest_match(items, text, width):
    matches = set()
    for start, end, match_length, item_ids in SuffixAutomaton(
        enumerate(items), width
    ).scan(text):
        matches |= {(start, end, item_id) for item_id in item_ids}
        matching_suffix_lengths = [
            length
            for length in range(1, end + 1)
            if any(
                tuple(text[end - length : end]) in windows(item, length)
                for item in items
            )
        ]
        assert match_length == max(matching_suffix_lengths)
    assert matches == {
        (start, start + len(ngram), item_id)
        for item_id, item in enumerate(items)
        for start, ngram in enumerate(windows(text, min(width, len(item))))
        if item and ngram in windows(item, len(ngram))
    }


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_overlap_handles_edge_cases_across_block_sizes(spark, block_bytes):
    rng = random.Random(0)

    def make_random_text(count):
        return "".join(rng.choices(["a ", "B, ", "c\n", "É-", "é ", "zz"], k=count))

    items = [(n % 9, make_random_text(rng.randrange(2, 9))) for n in range(12)]
    items += [
        (10, prose(2, 30_000)[5000:5100]),
        (None, prose(3)),
        (20, None),
        (21, "?!"),
    ]
    rows = [
        *edge_case_documents(),
        *((100 + n, make_random_text(n)) for n in range(60)),
    ]
    report = find_overlap(
        documents_frame(spark, rows),
        benchmark_frame(spark, items),
        OverlapLimits(window=4),
        block_bytes,
    )
    expected = zip(rows, expected_overlaps([text for _, text in rows], items, 4))
    assert sorted(
        collect_tuples(report, "doc_id", "n_words", "n_hit", "item_ids"), key=str
    ) == sorted(((doc_id, *overlap) for (doc_id, _), overlap in expected), key=str)


def test_coverage_and_match_length_thresholds(spark):
    rows = [
        (1, f"{filler_text(285)} {ITEM}"),
        (2, f"Ünder {filler_text(285)}: {ITEM.upper()}! End"),
        (3, f"{filler_text(39)} short item"),
        (4, f"{filler_text(38)} short item"),
        (5, " ".join(ITEM.split()[:12])),
        (6, None),
    ]
    documents = documents_frame(spark, rows).withColumn(
        "n_chars", F.lit(-1).cast("long")
    )
    benchmark = benchmark_frame(spark, [(1, ITEM), (2, "Short item.")])

    report = find_overlap(documents, benchmark)
    assert collect_tuples(report, "doc_id", "longest_match", "contaminated") == [
        (1, 15, True),
        (2, 15, False),
        (3, 2, False),
        (4, 2, True),
        (5, 0, False),
        (6, 0, False),
    ]
    cleaned_df = decontaminate(documents, benchmark, length_column="n_chars")
    cleaned_text = f"Ünder {filler_text(285)}: \n! End"
    assert cleaned_df.dtypes == documents.dtypes
    assert collect_tuples(cleaned_df, "doc_id", "text", "n_chars") == [
        (2, cleaned_text, len(cleaned_text)),
        *((*rows[n], -1) for n in (2, 4, 5)),
    ]


def test_empty_tables(spark):
    documents = documents_frame(spark, [(1, ITEM)])
    benchmark = benchmark_frame(spark, [(1, ITEM)])
    assert collect_tuples(
        decontaminate(documents, benchmark.limit(0))
    ) == collect_tuples(documents)
    assert collect_tuples(find_overlap(documents.limit(0), benchmark)) == []


def test_overlap_matches_reference_on_sample_data(
    spark, sample_dir, sample, sample_texts
):
    report = collect_records(
        queries.benchmark_overlap(spark, sample_dir).orderBy("doc_id")
    )
    expected = expected_overlaps(
        sample_texts.values(), collect_tuples(sample["benchmark"])
    )
    assert any(row["contaminated"] for row in report)
    for row, (n_words, n_hit, item_ids) in zip(report, expected, strict=True):
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        is_contaminated = n_hit > 0 and 20 * n_hit >= n_words
        assert list(row.values())[1:6] == [
            n_words,
            n_hit,
            len(item_ids),
            digest,
            is_contaminated,
        ]
