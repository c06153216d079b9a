"""Render canonical turns as training text with a loss mask using only DataFrame functions.

A turn is rendered as ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline. To
prevent special token injection, a backslash is inserted between every ``<`` and ``|`` separated by
zero or more backslashes. All other text is unchanged. Roles are URL-encoded.

Python workers run only during the audit, to hash conversations too large for a single value.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidegust.llm.tasks import Columns, map_batches
from tidegust.operators.joins import null_safe_join, broadcast_if_small
from tidegust.operators.sequences import with_total_before
from tidegust.runtime import ObservedMetrics, materialize_as_table

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# Size limit for collecting a conversation's text into a single value for hashing.
MAX_HASHED_BYTES = 64 << 20

_SORT_COLUMNS = ("turn", "role", "text")
_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")


def format_conversations(
    turns: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    part_bytes: int = 4 << 20,
) -> DataFrame:
    """Apply the chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``part``, the formatted ``text`` and ``loss_spans``. Each turn with a role
    in ``loss_roles`` gets one span covering only its text, given as ``start`` and ``length`` in
    code points and as ``byte_start`` and ``byte_length`` in UTF-8 bytes.

    A conversation produces one row, part 0, unless it exceeds ``part_bytes``. It is then split at
    turn boundaries into parts of about that size, so that no task has to hold all of it.

    A null role or text is treated as empty. Null turn numbers sort first in part 0. Turns with the
    same number are all kept, ordered by role and text. Rows with a null id form one conversation.
    Empty input produces no rows, and extra columns are ignored.
    """
    cleaned_df = turns.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    header = F.concat(F.lit(TURN_START), F.url_encode("role"), F.lit("\n"))
    body = F.col("body")
    part_window = Window.partitionBy("conv_id", "part").orderBy(*_SORT_COLUMNS)
    cumulative_window = part_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def build_span_columns(size, prefix: str) -> list[Column]:
        end = F.sum(size(header) + size(body) + len(TURN_END)).over(
            cumulative_window
        ) - len(TURN_END)
        length = size(body).cast("long")
        return [(end - length).alias(f"{prefix}start"), length.alias(f"{prefix}length")]

    rendered_df = (
        _group_into_parts(cleaned_df, part_bytes)
        .withColumn("body", escape(F.col("text")))
        .select(
            "conv_id",
            "part",
            F.struct(
                *build_span_columns(F.length, ""),
                *build_span_columns(F.octet_length, "byte_"),
            ).alias("span"),
            F.concat(header, body, F.lit(TURN_END)).alias("rendered"),
            F.col("role").isin(list(loss_roles)).alias("has_loss"),
        )
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("span.start", "rendered")))
    return rendered_df.groupBy("conv_id", "part").agg(
        F.array_join(sorted_turns["rendered"], "").alias("text"),
        F.sort_array(F.collect_list(F.when(F.col("has_loss"), F.col("span")))).alias(
            "loss_spans"
        ),
    )


def _group_into_parts(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Assign ``part`` by byte offset and repartition. Only large conversations are sorted."""
    size = F.octet_length("role") + F.octet_length("text") + len(TURN_START + TURN_END)
    small_df, large_df = _split_by_size(turns, turns, size, part_bytes)
    small_df = small_df.withColumn("part", F.lit(0).cast("long"))
    if large_df is None:
        return small_df.repartition("conv_id")
    # A unique tiebreaker lets range partitioning split duplicate turns across partitions.
    row_id = F.monotonically_increasing_id()
    sorted_df = large_df.withColumn("place", row_id).orderBy(
        "conv_id", *_SORT_COLUMNS, "place"
    )
    sorted_df = materialize_as_table(
        sorted_df.withColumns({"place": row_id, "block": F.spark_partition_id()})
    )
    offsets_df = with_total_before(
        sorted_df, ["conv_id"], "place", "before", size, F.col("block")
    )
    parts_df = offsets_df.select(*turns.columns, F.floor(F.col("before") / part_bytes))
    return small_df.union(parts_df).repartition("conv_id", "part")


def _split_by_size(
    df: DataFrame, measured_df: DataFrame, size: Column, max_size: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into conversations within ``max_size`` and those above it (or ``None``).

    A conversation's size is the sum of ``size`` over its rows in ``measured_df``.
    """
    sizes_df = measured_df.groupBy("conv_id").agg(F.sum(size).alias("size"))
    metrics = ObservedMetrics(count=F.count("*"))
    large_ids_df = materialize_as_table(
        metrics.on(sizes_df.filter(F.col("size") > max_size).select("conv_id"))
    )
    if not metrics["count"]:
        return df, None
    large_ids_df = broadcast_if_small(large_ids_df)
    return tuple(
        null_safe_join(df, large_ids_df, ["conv_id"], how)
        for how in ("left_anti", "left_semi")
    )


def parse_turns(text: Column) -> Column:
    """Parse formatted text into an array of structs with ``role`` and the original ``text``."""

    def parse_turn(segment: Column) -> Column:
        fields = F.split(F.left(segment, F.length(segment) - len(TURN_END)), "\n", 2)
        return F.struct(
            F.url_decode(fields[0]).alias("role"), unescape(fields[1]).alias("text")
        )

    return F.transform(
        F.array_remove(F.split(text, rf"\Q{TURN_START}\E"), ""), parse_turn
    )


def masked_texts(text: Column, spans: Column) -> Column:
    """Return the unescaped text covered by each span of a formatted text."""

    def extract_spans(encoded: Column) -> Column:
        def decode_span(span: Column) -> Column:
            span_bytes = F.substring(
                encoded, span["byte_start"] + 1, span["byte_length"]
            )
            return unescape(span_bytes.cast("string"))

        return F.transform(spans, decode_span)

    # Wrapping the bytes in an array casts the text once, rather than once per span.
    return F.transform(F.array(text.cast("binary")), extract_spans)[0]


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def conversation_digests(formatted_df: DataFrame) -> DataFrame:
    """Parse formatted conversations and compute digests of their turns and loss spans.

    Returns, per ``conv_id``: ``n_turns``, ``turns_sha256`` (of role, newline, text and newline for
    each turn), ``loss_chars`` and ``loss_sha256`` (of the loss span texts, joined without a
    separator) and ``formatted_chars``. Each part is parsed and counted independently. Partial
    SHA-256 digests cannot be merged and Spark's ``sha2`` takes a single value, so a conversation's
    parts are concatenated before hashing. They are streamed through Python only when the parts
    after the first exceed ``MAX_HASHED_BYTES`` in total.
    """
    turns = F.transform(
        parse_turns(F.col("text")),
        lambda turn: F.format_string("%s\n%s\n", turn.role, turn.text),
    )
    loss_text = F.array_join(masked_texts(F.col("text"), F.col("loss_spans")), "")
    parts_df = formatted_df.withColumns({"turns": turns, "masked": loss_text}).select(
        "conv_id",
        "part",
        F.array_join("turns", "").cast("binary").alias("said"),
        F.col("masked").cast("binary").alias("masked"),
        F.size("turns").cast("long").alias("n_turns"),
        F.length("masked").cast("long").alias("loss_chars"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
    later_parts_df = parts_df.filter(F.col("part") != 0)
    size = F.length("said")
    single_part_df, multipart_df = _split_by_size(parts_df, later_parts_df, F.lit(1), 0)
    digests_df = _single_part_digests(single_part_df)
    if multipart_df is None:
        return digests_df

    within_limit_df, oversized_df = _split_by_size(
        multipart_df, later_parts_df, size, MAX_HASHED_BYTES
    )
    merged_df = within_limit_df.groupBy("conv_id").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        *map(_concat_in_order, ("said", "masked")),
    )
    digests_df = digests_df.union(_single_part_digests(merged_df))
    if oversized_df is None:
        return digests_df
    sorted_df = oversized_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return digests_df.union(
        map_batches(sorted_df, _streamed_digests, digests_df.schema.toDDL())
    )


def _concat_in_order(name: str) -> Column:
    sorted_values = F.sort_array(F.collect_list(F.struct("part", name)))[name]
    return (
        F.array_join(sorted_values.cast("array<string>"), "").cast("binary").alias(name)
    )


def _single_part_digests(parts_df: DataFrame) -> DataFrame:
    return parts_df.select(
        "conv_id",
        "n_turns",
        F.sha2("said", 256).alias("turns_sha256"),
        "loss_chars",
        F.sha2("masked", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _streamed_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Hash sorted parts into one row per conversation, keeping only one batch in memory."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for conv_id, parts in groupby(rows, itemgetter("conv_id")):
        turns_hash, loss_hash, counts = hashlib.sha256(), hashlib.sha256(), Counter()
        for part in parts:
            turns_hash.update(part["said"])
            loss_hash.update(part["masked"])
            for name in _COUNT_COLUMNS:
                counts[name] += part[name]
        yield {
            "conv_id": [conv_id],
            "turns_sha256": [turns_hash.hexdigest()],
            "loss_sha256": [loss_hash.hexdigest()],
            **{name: [count] for name, count in counts.items()},
        }
