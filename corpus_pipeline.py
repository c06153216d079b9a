"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` is the directory containing the ``documents``, ``labels`` and ``benchmark`` tables.
Every stage except the last preserves the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidegust.llm.classifier import fit_grades, filter_by_grade, ratings_from_flags
from tidegust.llm.decontamination import decontaminate
from tidegust.llm.encoding import Encoder, resolve_tokenizer_path
from tidegust.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from tidegust.llm.packing import pack_sequences, explode_pieces
from tidegust.llm.quality_rules import filter_by_quality_rules
from tidegust.llm.queries import BYTE_VOCABULARY
from tidegust.runtime import materialize_as_table
from tidegust.sources.tables import TableFolder


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or voted low quality by the rules.

    Null and empty texts are dropped as too short. Texts are never truncated, and a value exactly
    at a threshold passes. Duplicate rows and null ids get no special handling. Empty input gives
    empty output, and extra columns are preserved regardless of name.
    """
    return filter_by_quality_rules(docs)


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop likely toxic or low-quality documents using a model fit on the unfiltered labelled data.

    Null and empty texts score 0, so their outcome depends on the model's thresholds. Texts are
    never truncated, and a probability of exactly 0.5 passes. Duplicate rows and null ids get no
    special handling. Empty input gives empty output, and extra columns are preserved regardless
    of name.
    """
    tables = TableFolder(spark, sf_dir)
    model = fit_grades(tables["documents"], ratings_from_flags(tables["labels"]))
    return filter_by_grade(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each cluster of exact and near duplicates.

    Null or empty texts and null ids are excluded from clustering. Texts are never truncated, and
    a pair exactly at the similarity threshold matches. Rows with the same id and text are reduced
    to one. Empty input gives empty output, and extra columns are preserved regardless of name.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and remove benchmark passages from the rest.

    Null and empty texts are unchanged. Texts are searched in full, and a document exactly at the
    threshold is dropped. Duplicate rows and null ids get no special handling. Empty input gives
    empty output. Extra columns are preserved regardless of name, except that ``n_chars`` is
    updated when a passage is removed.
    """
    length_column = "n_chars" if "n_chars" in docs.columns else None
    return decontaminate(
        docs, TableFolder(spark, sf_dir)["benchmark"], length_column=length_column
    )


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a 1,024-token sequence.

    Null and empty texts encode to just the EOS token, and long texts are split into pieces.
    Duplicate rows and null ids are all packed, and cost ties go to the earlier sequence. Empty
    input gives empty output, and extra columns are ignored regardless of name.
    """
    sequences = pack_sequences(
        docs, Encoder(resolve_tokenizer_path(BYTE_VOCABULARY)), capacity=1024
    )
    return explode_pieces(sequences)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = TableFolder(spark, sf_dir)["documents"]
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs
