"""Write web pages as WARC archives, deduplicating payloads with revisit records."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote
from uuid import UUID, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegust.llm import storage
from tidegust.llm.tasks import Columns, map_batches, split_by_bytes, text_bytes
from tidegust.llm.warc_format import (
    serialize_record,
    build_response_body,
    build_response_head,
)
from tidegust.operators.joins import join_summaries

_FILE_FIELDS = "name string, n_records long, n_bytes long"

# Profile URI defined by the WARC standard for revisits with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@dataclass(frozen=True)
class ArchiveSizeConfig:
    """Size thresholds, in bytes, that control the archive layout."""

    # Payloads of at least this size are written as revisits if they duplicate a lower-id page.
    min_revisit: int = 100
    # Larger payloads use HTTP chunked transfer encoding with chunks of this size.
    chunk: int = 4 << 10
    # Larger responses are split into continuation records, which may spill into the next file.
    segment: int = 16 << 10
    # Roll over to a new file once the current one reaches this compressed size.
    file: int = 128 << 20
    compression_level: int = 1


def write_archives(
    pages: DataFrame,
    output_dir: str,
    config: ArchiveSizeConfig = ArchiveSizeConfig(),
    date: datetime | None = None,
) -> None:
    """Write a record for each row of ``page_id``, ``url`` and ``html`` to a new directory.

    Null ``html`` is written as an empty payload and a null ``url`` as ``about:blank``. Characters
    that are invalid in a header are percent-encoded. Among duplicate payloads, the lowest
    ``page_id`` becomes the response, with nulls last and ties broken by record id. Exact duplicate
    rows produce the same record, written once per occurrence. Empty input writes no archive files.
    """
    output_path = storage.qualify_path(pages.sparkSession, output_dir)
    timestamp = f"{(date or datetime.now(timezone.utc)).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        records = (
            serialize_record(headers, block, config.compression_level)
            for batch in batches
            for row_slice in split_by_bytes(batch["payload"])
            for page in batch[row_slice].to_pylist()
            for headers, block in _build_page_records(page, timestamp, config)
        )
        for file_index, first_record in enumerate(records):
            name = storage.attempt_file_name(file_index, ".warc.gz")
            n_records = 0
            n_bytes = 0
            with storage.create_file(f"{output_path}/{name}") as file:
                for record in chain([first_record], records):
                    n_records, n_bytes = n_records + 1, n_bytes + file.write(record)
                    if n_bytes >= config.file:
                        break
            yield {"name": [name], "n_records": [n_records], "n_bytes": [n_bytes]}

    storage.commit_manifest(
        map_batches(
            _mark_duplicate_payloads(pages, config), write_partition, _FILE_FIELDS
        ),
        output_dir,
    )


def written_archives(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the ``path``, ``n_records`` and ``n_bytes`` of each committed file."""
    return storage.read_manifest(spark, output_dir, _FILE_FIELDS).select(
        "path", "n_records", "n_bytes"
    )


def _mark_duplicate_payloads(pages: DataFrame, config: ArchiveSizeConfig) -> DataFrame:
    """Add each page's ``record`` id and, for duplicate payloads, the ``original`` record's id."""
    df = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        text_bytes("html").alias("payload"),
    )
    df = df.withColumn("digest", F.sha2("payload", 256))
    record_hash = F.sha2(F.to_json(F.struct("page_id", "url", "digest")), 256)
    df = df.withColumn("record", F.left(record_hash, F.lit(32)))
    original_id = F.min(F.struct(F.isnull("page_id"), "page_id", "record"))["record"]
    duplicates = (
        df.filter(F.length("payload") >= config.min_revisit)
        .groupBy("digest")
        .agg(original_id.alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    return join_summaries(df, duplicates, ["digest"], "copies", "left")


def _build_page_records(
    page: dict, timestamp: str, config: ArchiveSizeConfig
) -> Iterator[tuple[dict, bytes]]:
    record_id = UUID(page["record"], version=5)
    common_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{record_id.urn}>",
        "WARC-Date": timestamp,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
    }
    headers = common_headers | {
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    response_head = build_response_head(len(page["payload"]), config.chunk)
    if page["original"] not in (None, page["record"]):
        original_id = f"<{UUID(page['original'], version=5).urn}>"
        revisit_headers = {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original_id,
        }
        yield headers | {"WARC-Type": "revisit"} | revisit_headers, response_head
        return

    block = response_head + build_response_body(page["payload"], config.chunk)
    offsets = range(0, len(block), config.segment)
    yield headers | {"WARC-Segment-Number": 1 if len(offsets) > 1 else None}, block[
        : config.segment
    ]
    for segment_number, offset in enumerate(offsets[1:], 2):
        continuation_headers = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"<{uuid5(record_id, str(segment_number)).urn}>",
            "WARC-Segment-Origin-ID": f"<{record_id.urn}>",
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if segment_number == len(offsets) else None
            ),
        }
        yield common_headers | continuation_headers, block[
            offset : offset + config.segment
        ]
