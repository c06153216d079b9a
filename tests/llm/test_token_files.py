"""Test encoding, bit packing and token shard round trips."""

import io
import pickle
import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.llm.corpus import documents_frame, edge_case_documents, prose
from tests.support import collect_records, collect_tuples
from tidegust.llm import encoding, queries
from tidegust.llm.encoding import ID_TYPE, Encoder, resolve_tokenizer_path
from tidegust.llm.token_files import (
    read_token_files,
    list_token_shards,
    write_token_files,
)
from tidegust.llm.token_shards import ShardReader, ShardWriter, pack_bits, unpack_bits

FRAGMENTS = [*" \n\t\x1c\x85\xa0   　.,!*'é東7", "  ", "ab", "'s", "<|endoftext|>"]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1)
)
def test_word_splitting_preserves_token_ids(encoder, plain_ids, texts):
    ids, offsets = encoder.encode([text.encode() for text in texts])
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == list(
        map(plain_ids, texts)
    )


def test_token_ids_match_reference_with_cache_eviction_and_invalid_utf8(
    encoder, plain_ids, monkeypatch
):
    monkeypatch.setattr(encoding, "_CACHED_WORDS", 10)
    for seed in range(3):
        ids, _ = encoder.encode([prose(seed).encode() + b" \xff"])
        assert ids.tolist() == plain_ids(prose(seed) + " �")


def test_special_tokens_can_be_encoded_as_literal_text(encoder):
    literal_encoder = Encoder(
        resolve_tokenizer_path(queries.BYTE_VOCABULARY), special_as_text=True
    )
    ids, _ = pickle.loads(pickle.dumps(literal_encoder)).encode([b"a <|endoftext|> b"])
    assert (
        50256 not in ids
        and encoder.tokenizer.decode(ids[:-1].tolist()) == "a <|endoftext|> b"
    )


@pytest.mark.parametrize("bits", range(1, 33))
def test_packs_ids_at_exact_bit_width(bits):
    ids = np.append(np.random.default_rng(bits).integers(0, 2**bits, 20), 2**bits - 1)
    packed = pack_bits(ids, bits)
    expected = sum(int(value) << index * bits for index, value in enumerate(ids))
    assert packed == expected.to_bytes((21 * bits + 7) // 8, "little")
    assert unpack_bits(packed, bits, 21).tolist() == ids.tolist()
    with pytest.raises(ValueError, match="does not fit"):
        pack_bits(ids + 1, bits)


def test_range_reads_access_only_required_blocks():
    ids = np.arange(100, dtype=ID_TYPE)
    file = io.BytesIO()
    writer = ShardWriter(file, bits=7, block_ids=9)
    writer.add([4, None], ids, np.array([0, 30, 100]))
    writer.finish()
    assert ShardReader(file).document(1).tolist() == ids[30:].tolist()

    # Deliberately corrupt the first block.
    file.getbuffer()[0] ^= 1
    for start, count in [(9, 0), (9, 9), (17, 2), (50, 50)]:
        assert (
            ShardReader(file).read(start, count).tolist()
            == ids[start : start + count].tolist()
        )
    with pytest.raises(ValueError, match="damaged"):
        ShardReader(file).read(8, 1)
    with pytest.raises(IndexError):
        ShardReader(file).read(99, 2)
    with pytest.raises(ValueError, match="cut short"):
        ShardReader(io.BytesIO(file.getvalue()[:-1]))


def test_edge_case_documents_round_trip_in_doc_id_order(
    spark, encoder, plain_ids, tmp_path
):
    output_dir = f"{tmp_path}/with space"
    rows = edge_case_documents()
    write_token_files(documents_frame(spark, rows), output_dir, encoder, block_ids=1000)
    stored = collect_records(read_token_files(spark, output_dir).orderBy("start"))

    assert [row["doc_id"] for row in stored] == [
        None,
        None,
        *sorted(n for n, _ in rows if n),
    ]
    assert [row["start"] for row in stored] == [
        0,
        *accumulate(r["n_tokens"] for r in stored[:-1]),
    ]
    actual = [
        (str(row["doc_id"]), np.frombuffer(row["ids"], ID_TYPE).tolist())
        for row in stored
    ]
    assert sorted(actual) == sorted(
        (str(doc_id), plain_ids(text)) for doc_id, text in rows
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(documents_frame(spark, rows), output_dir, encoder)


def test_multi_shard_round_trip_with_word_tokenizer(spark, tmp_path):
    path = resolve_tokenizer_path("word_bpe_49k.json")
    text = "Two words"
    df = spark.range(50_000).selectExpr("id AS doc_id", f"'{text}' AS text")
    write_token_files(df, str(tmp_path), Encoder(path, end_id=2**16), shard_ids=1)
    # Simulate a partial shard left by a failed task attempt.
    (tmp_path / "00000000-00000-999999.tokens").write_bytes(b"half a shard")

    ids = [*Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, 2**16]
    stored = read_token_files(spark, str(tmp_path))
    assert list_token_shards(spark, str(tmp_path)).count() > 2
    assert collect_tuples(stored) == [
        (n, n * len(ids), len(ids), np.array(ids, ID_TYPE).tobytes())
        for n in range(50_000)
    ]


def test_empty_input_writes_no_shards(spark, encoder, tmp_path):
    write_token_files(documents_frame(spark, []), str(tmp_path), encoder)
    assert not list(tmp_path.glob("*.tokens"))
    assert collect_tuples(read_token_files(spark, str(tmp_path))) == []


def test_sample_checksums_match_reference(spark, sample_dir, sample_texts, plain_ids):
    expected, start = [], 0
    for doc_id, text in sample_texts.items():
        ids = np.array(plain_ids(text), ID_TYPE)
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert collect_tuples(queries.token_file_checksums(spark, sample_dir)) == expected
