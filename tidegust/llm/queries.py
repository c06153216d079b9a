"""Predefined queries that run the operators on a table directory, given ``(spark, data_dir)``.

The tables are ``documents`` (doc_id, text), ``pages`` (page_id, url, html), ``conversations``
(conv_id, turn, role, text), ``benchmark`` (item_id, text), ``labels`` (doc_id, quality, toxic) and
``embeddings`` (vec_id, embedding). Large outputs are reported as checksums. Files are written to
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Vocabularies are
loaded from ``tokenizer_dir`` or ``$TOKENIZER_DIR``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegust.llm.chat_layouts import normalize_turns
from tidegust.llm.chat_template import conversation_digests, format_conversations
from tidegust.llm.classifier import fit_grades, grade_documents, ratings_from_flags
from tidegust.llm.decontamination import find_overlap
from tidegust.llm.encoding import Encoder, resolve_tokenizer_path
from tidegust.llm.html_extraction import extract_main_text
from tidegust.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from tidegust.llm.packing import pack_sequences, explode_pieces
from tidegust.llm.quality_rules import assess_quality
from tidegust.llm.token_counts import UnigramVocabulary, count_tokens
from tidegust.llm.token_files import read_token_files, write_token_files
from tidegust.llm.url_filters import (
    RULE_FIELDS,
    build_domain_blocklist,
    apply_url_rules,
)
from tidegust.llm.warc_reader import read_captures, resolve_revisits
from tidegust.llm.warc_writer import write_archives, written_archives
from tidegust.runtime import (
    create_local_dataframe,
    resolve_output_dir,
    materialize_as_table,
)
from tidegust.sources.tables import TableFolder

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"

# Manually maintained allow/block overrides for the crawl, as (verdict, host, path).
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def token_file_checksums(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token shards, then read back each document's offset, token count and CRC-32."""
    output_path = resolve_output_dir(spark, output_dir)
    encoder = Encoder(resolve_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir))
    write_token_files(TableFolder(spark, data_dir)["documents"], output_path, encoder)
    tokens_df = read_token_files(spark, output_path)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def extracted_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(TableFolder(spark, data_dir)["pages"])


def formatted_chats(
    spark: SparkSession, data_dir: str, more_turns: DataFrame | None = None
) -> DataFrame:
    """Format each conversation as training text with its loss mask spans."""
    turns = TableFolder(spark, data_dir)["conversations"].select(
        "conv_id", "turn", "role", "text"
    )
    turns = turns if more_turns is None else turns.unionByName(more_turns)
    return format_conversations(normalize_turns(turns))


def chat_digests(
    spark: SparkSession, data_dir: str, more_turns: DataFrame | None = None
) -> DataFrame:
    """Format each conversation, parse it back, and hash its turns and the text in its loss spans."""
    return conversation_digests(formatted_chats(spark, data_dir, more_turns))


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    capacity: int = 1024,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pack documents into sequences and return each piece's position and token id CRC-32."""
    encoder = Encoder(resolve_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir))
    sequences = pack_sequences(
        TableFolder(spark, data_dir)["documents"], encoder, capacity
    )
    return explode_pieces(sequences).drop("ids")


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it passes the accuracy-weighted rules."""
    report = assess_quality(TableFolder(spark, data_dir)["documents"])
    signal_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    result_cols = ["base_failed", "kept", "quality_probability", "objections"]
    return report.select("doc_id", *signal_cols, *result_cols)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and hash the matching item ids."""
    tables = TableFolder(spark, data_dir)
    return find_overlap(tables["documents"], tables["benchmark"]).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the labels and grade each document as toxic, poor or good."""
    tables = TableFolder(spark, data_dir)
    model = fit_grades(tables["documents"], ratings_from_flags(tables["labels"]))
    return grade_documents(tables["documents"], model)


def duplicate_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, threshold: float = 0.8
) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep per group."""
    documents = TableFolder(spark, data_dir)["documents"]
    return near_duplicate_groups(documents, SimilarityConfig(shingle_words, threshold))


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC files, then read back each payload's size, SHA-256 and location."""
    output_path = resolve_output_dir(spark, output_dir)
    write_archives(TableFolder(spark, data_dir)["pages"], output_path)
    payload_cols = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
    }
    captures = read_captures(written_archives(spark, output_path)).withColumns(
        payload_cols
    )
    record_cols = ["record_id", "record_type", "page_id", "refers_to"]
    captures = materialize_as_table(captures.select(*record_cols, *payload_cols))
    return resolve_revisits(captures, list(payload_cols)).select(
        "page_id",
        *payload_cols,
        "record_type",
        F.col("original_page_id").alias("refers_to"),
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens using a unigram model of the SentencePiece vocabulary."""
    vocabulary = UnigramVocabulary.from_sentencepiece(
        resolve_tokenizer_path(PIECE_VOCABULARY, tokenizer_dir)
    )
    return count_tokens(TableFolder(spark, data_dir)["documents"], vocabulary)


def url_filter_results(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[tuple[str, str, str]] = URL_RULES,
) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to a domain name blocklist."""
    pages = TableFolder(spark, data_dir)["pages"]
    return apply_url_rules(
        pages,
        create_local_dataframe(spark, rules, RULE_FIELDS),
        build_domain_blocklist(pages),
    )
