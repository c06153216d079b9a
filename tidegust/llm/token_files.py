"""Read and write a corpus as bit-packed token shards in document order."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidegust.llm import storage
from tidegust.llm.encoding import Encoder
from tidegust.llm.tasks import (
    Columns,
    to_binary_array,
    lengths_to_offsets,
    map_batches,
    split_by_bytes,
    text_bytes,
)
from tidegust.llm.token_shards import BLOCK_IDS, ShardReader, ShardWriter

SHARD_IDS = 1 << 27

_SHARD_FIELDS = "name string, n_documents long, n_tokens long"
_IDS_PER_READ = 1 << 20

# Shard names start with an eight-digit partition id; a five-digit prefix covers 1,000 partitions.
_NAME_PREFIX = 5


def write_token_files(
    documents: DataFrame,
    directory: str,
    encoder: Encoder,
    shard_ids: int = SHARD_IDS,
    block_ids: int = BLOCK_IDS,
) -> None:
    """Tokenize ``text`` and write the token ids to a new directory in ascending ``doc_id`` order.

    Null or empty texts produce only the end-of-text token. Null doc ids sort first. Rows with the
    same ``doc_id`` are all written, ordered by text hash. A shard is closed once it reaches
    ``shard_ids`` tokens, but documents are never split across shards. Empty input writes no shards.
    """
    spark = documents.sparkSession
    output_uri = storage.qualify_path(spark, directory)
    encoder_bc = spark.sparkContext.broadcast(encoder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoded_chunks = (
            (
                batch["doc_id"][chunk].to_pylist(),
                *encoder_bc.value.encode(batch["text"][chunk].to_pylist()),
            )
            for batch in batches
            for chunk in split_by_bytes(batch["text"], Encoder.RUN_BYTES)
        )
        for shard_index, first_chunk in enumerate(encoded_chunks):
            file_name = storage.attempt_file_name(shard_index, ".tokens")
            with storage.create_file(f"{output_uri}/{file_name}") as file:
                writer = ShardWriter(file, encoder_bc.value.id_bits, block_ids)
                for chunk in chain([first_chunk], encoded_chunks):
                    writer.add(*chunk)
                    if writer.n_ids >= shard_ids:
                        break
                writer.finish()
            yield {
                "name": [file_name],
                "n_documents": [writer.n_documents],
                "n_tokens": [writer.n_ids],
            }

    keyed_df = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_bytes()).alias("text_hash"),
        # Duplicate rows are interchangeable, so salt by source partition to reduce skew.
        F.spark_partition_id().alias("origin"),
        text_bytes().alias("text"),
    )
    sort_cols = ["doc_id", "text_hash", "origin"]
    sorted_df = keyed_df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    storage.commit_manifest(
        map_batches(sorted_df.select("doc_id", "text"), write_partition, _SHARD_FIELDS),
        directory,
    )


def list_token_shards(spark: SparkSession, directory: str) -> DataFrame:
    """Return each shard's ``path``, global token offset ``start``, ``n_tokens`` and ``n_documents``."""
    shards = storage.read_manifest(spark, directory, _SHARD_FIELDS)
    shards = shards.withColumn("prefix", F.substring("name", 1, _NAME_PREFIX))

    def count_preceding_tokens(window):
        return F.sum("n_tokens").over(window) - F.col("n_tokens")

    prefix_totals = shards.groupBy("prefix").agg(F.sum("n_tokens").alias("n_tokens"))
    prefix_offsets = prefix_totals.select(
        "prefix", count_preceding_tokens(Window.orderBy("prefix")).alias("base")
    )
    start = F.col("base") + count_preceding_tokens(
        Window.partitionBy("prefix").orderBy("name")
    )
    return shards.join(prefix_offsets, "prefix").select(
        "path", start.alias("start"), "n_tokens", "n_documents"
    )


def read_token_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and binary ``ids``."""
    shards = storage.repartition_by_file(
        list_token_shards(spark, directory).select("path", "start")
    )
    return map_batches(
        shards, _read, "doc_id long, start long, n_tokens long, ids binary"
    )


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        with storage.open_file(shard["path"]) as file:
            reader = ShardReader(file)
            boundaries = (
                np.flatnonzero(np.diff(reader.documents["start"] // _IDS_PER_READ)) + 1
            )
            for start, stop in pairwise([0, *boundaries, len(reader.documents)]):
                entries = reader.documents[start:stop]
                offsets = lengths_to_offsets(entries["count"])
                token_ids = reader.read(int(entries["start"][0]), int(offsets[-1]))
                yield {
                    "doc_id": pa.array(
                        entries["doc_id"].copy(), mask=~entries["has_id"]
                    ),
                    "start": shard["start"] + entries["start"],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_array(token_ids, offsets),
                }
