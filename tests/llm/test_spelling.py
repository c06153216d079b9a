import random
import re
from collections import Counter
from itertools import permutations, product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.brute_force import expected_variant_rows
from tests.llm.corpus import documents_frame, edge_case_documents
from tests.support import collect_tuples
from tidegust.llm import spelling
from tidegust.llm.partenum import PartEnum
from tidegust.llm.spelling import group_spelling_variants, extract_words
from tidegust.runtime import create_local_dataframe

SCHEMES = [PartEnum(), PartEnum(1, 7), PartEnum(2, 3), PartEnum(3, 1)]


def occurrences_frame(spark, counts):
    rows = [
        (word, "extra", "extra") for word, count in counts.items() for _ in range(count)
    ]
    return create_local_dataframe(spark, rows, "word string, n string, form string")


@given(
    st.text("abcé東🙂", max_size=12),
    st.text("abd", max_size=1),
    st.text("acé", max_size=1),
)
def test_character_vectors_within_hamming_distance_two_share_a_signature(
    common, left_char, right_char
):
    for scheme, affixes in product(
        SCHEMES, [(left_char, right_char), ("", left_char + right_char)]
    ):
        first, second = scheme.signatures(
            [common + affixes[0], affixes[1] + common[::-1]]
        )
        assert (first == second).any()


def test_unrelated_words_rarely_share_a_signature():
    rng = random.Random(1)
    words = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(2000)
    ]
    signatures = PartEnum().signatures(words)
    assert (signatures[:1000] == signatures[1000:]).any(axis=1).mean() < 0.02


def test_resolves_canonical_forms_and_roots_with_tie_breaking(spark):
    counts = {"colour": 250, "colours": 50, "coloors": 10, "coloorz": 2, "bolours": 50}
    counts |= {
        "zebraé": 30,
        "zebraz": 30,
        "zebras": 6,
        "zebrat": 7,
        "oclour": 2,
        "short": 99,
    }
    counts |= {"colouz": 1, None: 9, "": 9}
    assert collect_tuples(
        group_spelling_variants(occurrences_frame(spark, counts), min_count=2)
    ) == [
        ("bolours", None, "bolours", 50, 1, None),
        ("coloors", "colours", "colour", 10, 2, 50),
        ("coloorz", "coloors", "colour", 2, 1, 10),
        ("colour", None, "colour", 250, 1, None),
        ("colours", "colour", "colour", 50, 3, 250),
        ("oclour", None, "oclour", 2, 0, None),
        ("zebras", "zebraz", "zebraz", 6, 3, 30),
        ("zebrat", None, "zebrat", 7, 3, None),
        ("zebraz", None, "zebraz", 30, 3, None),
        ("zebraé", None, "zebraé", 30, 3, None),
    ]


def test_dense_vocabulary_matches_brute_force(spark, monkeypatch):
    """Cover anagrams, repeated letters, a long chain of variants and very long words."""
    monkeypatch.setattr(spelling, "WORDS_PER_FRAME", 4)
    rng = random.Random(2)
    words = ["".join(rng.choices("abé", k=rng.randint(1, 7))) for _ in range(1500)]
    words += ["prefix" + "".join(letters) for letters in permutations("abcde")]
    counts = Counter({word: rng.choice([1, 1, 2, 4, 9]) for word in words})
    counts.update({"z" * (20 + step): 2**step for step in range(10)})
    counts.update(
        {
            "q" * 30_000 + suffix: count
            for suffix, count in [("", 1), ("r", 2), ("s", 5)]
        }
    )
    variants_df = group_spelling_variants(
        occurrences_frame(spark, counts), 1, 1, 2, PartEnum(2, 3)
    )
    assert collect_tuples(variants_df) == expected_variant_rows(counts, 1, 1, 2)


def test_large_anagram_group_is_split_into_bounded_blocks(spark):
    anagrams = [
        ("unchanged" + "".join(letters), 5) for letters in permutations("abcdefg")
    ]
    keyed_df = spelling._generate_blocking_keys(
        create_local_dataframe(spark, anagrams, "word string, n long")
    )
    max_block_size = max(
        count for _, count in collect_tuples(keyed_df.groupBy("frame").count())
    )
    assert max_block_size <= spelling.WORDS_PER_FRAME < len(anagrams)


def test_extracts_words_from_edge_case_documents(spark):
    rows = [*edge_case_documents(), (1, "ÉCOLE ÉcOle A×B it's x9y")]
    expected = Counter(
        (doc_id, word.encode().lower().decode())
        for doc_id, text in rows
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or "")
        if len(word) >= 2
    )
    assert (
        Counter(collect_tuples(extract_words(documents_frame(spark, rows), 2)))
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    variants_df = group_spelling_variants(extract_words(documents_frame(spark, [])))
    assert (variants_df.columns, variants_df.count()) == (
        "word form root n n_near form_n".split(),
        0,
    )
