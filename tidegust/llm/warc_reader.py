"""Read WARC archives: reassemble and validate segments, and decode HTTP transfer encoding."""

from __future__ import annotations

import gzip
import io
import zlib
from collections.abc import Iterator, Sequence
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegust.llm import storage
from tidegust.llm.tasks import RUN_BYTES, Columns, map_batches
from tidegust.llm.warc_format import (
    FormatError,
    parse_response,
    decode_transfer_encoding,
    read_records,
    parse_int64,
)
from tidegust.operators.joins import join_summaries

_HEADER_FIELDS = {
    "record_id": "string",
    "record_type": "string",
    "page_id": "long",
    "url": "string",
    "date": "string",
    "declared_digest": "string",
    "refers_to": "string",
}
_SEGMENT_FIELDS = _HEADER_FIELDS | {
    "origin": "string",
    "number": "long",
    "total": "long",
    "block": "binary",
}
_CAPTURE_FIELDS = _HEADER_FIELDS | {
    "status": "int",
    "content_type": "string",
    "content_encoding": "string",
    "payload": "binary",
    "problem": "string",
}

_CAPTURE_TYPES = ("response", "revisit", "resource")
_ROW_BYTES = 1024


def list_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively list the ``path`` of each ``.warc`` or ``.warc.gz`` file, e.g. from a crawl."""
    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": "true"}
    files = spark.read.load(input_dir, "binaryFile", **options)
    return files.select(F.col("_metadata.file_path").alias("path"))


def read_captures(files: DataFrame) -> DataFrame:
    """Read one row per response, revisit or resource from the archives in the ``path`` column.

    Rows have ``record_id``, ``record_type``, ``page_id``, ``url``, ``date``, ``declared_digest``,
    ``refers_to``, the HTTP ``status``, ``content_type`` and ``content_encoding``, and ``payload``,
    which is null for revisits. Segments may be spread across files, out of order or duplicated. A
    record that is stored twice produces two rows.

    Corrupt data does not fail the job. Missing, conflicting or orphaned segments, a total length
    mismatch, malformed framing, or an unreadable remainder of a file each produce a row with a
    ``problem`` and no payload.

    Files are scanned once for unsegmented records and once for segments, so that only segments are
    shuffled.
    """
    files = storage.repartition_by_file(files.select("path"))
    unsegmented = map_batches(
        files,
        lambda b: _batch_records(_read_unsegmented_records(b), _CAPTURE_FIELDS),
        _to_ddl(_CAPTURE_FIELDS),
    )
    segments = map_batches(
        files,
        lambda b: _batch_records(_read_segments(b), _SEGMENT_FIELDS),
        _to_ddl(_SEGMENT_FIELDS),
    )
    reassembled = map_batches(
        _reassemble_segments(segments),
        lambda b: _batch_records(_decode_reassembled_records(b), _CAPTURE_FIELDS),
        _to_ddl(_CAPTURE_FIELDS),
    )
    return unsegmented.unionByName(reassembled)


def resolve_revisits(
    captures: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Populate each revisit's ``columns`` from its original record and add ``original_page_id``.

    The values are null if the original is missing. ``captures`` is scanned three times, so
    materialize it first.
    """
    is_revisit = F.col("record_type") == "revisit"
    revisit_counts = (
        captures.filter(is_revisit)
        .groupBy(F.col("refers_to").alias("record_id"))
        .count()
    )
    rename_map = {name: f"original_{name}" for name in ("page_id", *columns)}
    originals = (
        captures.filter(~is_revisit)
        .select("record_id", *rename_map)
        .join(revisit_counts, "record_id")
        .dropDuplicates(["record_id"])
        .withColumnsRenamed(
            {**rename_map, "record_id": "refers_to", "count": "n_revisits"}
        )
    )
    revisits = captures.filter(is_revisit)
    revisits = join_summaries(revisits, originals, ["refers_to"], "n_revisits", "left")
    revisits = revisits.withColumns({name: F.col(rename_map[name]) for name in columns})
    non_revisits = captures.filter(~is_revisit.eqNullSafe(True))
    return revisits.select(*captures.columns, "original_page_id").unionByName(
        non_revisits, True
    )


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Group segments by origin into first-segment headers, ordered ``blocks`` and any error."""
    parts = F.col("parts")
    grouped = segments.groupBy("origin").agg(
        F.array_distinct(
            F.sort_array(F.collect_set(F.struct("number", "block")))
        ).alias("parts"),
        F.max(F.struct("number", "total"))["total"].alias("total"),
        F.min(F.when(F.col("number") == 1, F.struct(*_HEADER_FIELDS))).alias("first"),
        F.count_if(F.col("number") == 1).alias("copies"),
    )
    actual_length = F.aggregate(
        parts, F.lit(0).cast("long"), lambda acc, part: acc + F.length(part.block)
    )
    is_contiguous = parts["number"] == F.sequence(F.lit(1).cast("long"), F.size(parts))
    validation_error = (
        F.when(F.col("copies") == 0, "continuation without a first segment")
        .when(
            F.size(F.array_distinct(parts["number"])) < F.size(parts),
            "conflicting segments",
        )
        .when(~is_contiguous | F.isnull("total"), "missing segment")
        .when(actual_length != F.col("total"), "wrong total length")
    )
    first_segment = F.col("first")
    headers = {name: first_segment[name] for name in _HEADER_FIELDS} | {
        "record_id": F.col("origin")
    }
    return grouped.filter(
        F.isnull(first_segment) | first_segment["record_type"].isin(*_CAPTURE_TYPES)
    ).select(
        *(value.alias(name) for name, value in headers.items()),
        F.greatest("copies", F.lit(1)).alias("copies"),
        parts["block"].alias("blocks"),
        validation_error.alias("problem"),
    )


def _scan_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each record in the listed files, and a ``problem`` row if a file becomes unreadable."""
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        with storage.open_file(path) as file:
            stream = io.BufferedReader(file, RUN_BYTES)
            is_compressed = stream.peek(2).startswith(b"\x1f\x8b")
            try:
                for headers, block in read_records(
                    gzip.open(stream) if is_compressed else stream
                ):
                    yield {
                        "record_id": headers.get("warc-record-id"),
                        "record_type": headers.get("warc-type"),
                        "page_id": parse_int64(headers.get("page-id")),
                        "url": headers.get("warc-target-uri"),
                        "date": headers.get("warc-date"),
                        "declared_digest": headers.get("warc-payload-digest"),
                        "refers_to": headers.get("warc-refers-to"),
                        "origin": headers.get("warc-segment-origin-id"),
                        "number": parse_int64(headers.get("warc-segment-number")),
                        "total": parse_int64(headers.get("warc-segment-total-length")),
                        "block": block,
                    }
            except (FormatError, EOFError, gzip.BadGzipFile, zlib.error) as error:
                yield {"problem": f"unreadable rest of {path}: {error}"}


def _read_unsegmented_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for record in _scan_records(batches):
        if "problem" in record:
            yield record
        elif record["number"] is None and record["record_type"] in _CAPTURE_TYPES:
            yield _decode_record(record, record["block"])


def _read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for record in _scan_records(batches):
        if record.get("number") is not None:
            yield record | {"origin": record["origin"] or record["record_id"]}


def _decode_reassembled_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for record, blocks in zip(
            batch.drop_columns("blocks").to_pylist(), batch["blocks"]
        ):
            decoded = (
                record
                if record["problem"]
                else _decode_record(record, b"".join(blocks.as_py()))
            )
            yield from (decoded for _ in range(record["copies"]))


def _decode_record(record: dict, block: bytes) -> dict:
    is_revisit = record["record_type"] == "revisit"
    if record["record_type"] == "resource":
        return record | {"payload": block}
    if is_revisit and not block:
        return record
    try:
        status, headers, body = parse_response(block)
        return record | {
            "status": status,
            "content_type": headers.get("content-type"),
            "content_encoding": headers.get("content-encoding"),
            "payload": None if is_revisit else decode_transfer_encoding(headers, body),
        }
    except FormatError as error:
        return record | {"problem": str(error)}


def _batch_records(
    records: Iterator[dict], fields: dict[str, str]
) -> Iterator[Columns]:
    for first_record in records:
        batch, batch_bytes = [], 0
        for record in chain([first_record], records):
            batch.append(record)
            batch_bytes += _ROW_BYTES + len(
                record.get("block") or record.get("payload") or b""
            )
            if batch_bytes >= RUN_BYTES:
                break
        yield {name: [record.get(name) for record in batch] for name in fields}


def _to_ddl(fields: dict[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
