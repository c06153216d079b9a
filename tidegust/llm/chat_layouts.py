"""Normalize chat records of different layouts into canonical turns using only DataFrame functions.

A record's *fingerprint* is a hash of its nested field paths, such as ``$.messages[].role``. It
selects a ``Layout``, which declares the role and text fields. Paths that no layout references
are excluded from the hash, so ids and metadata never affect layout detection.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain, combinations
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegust.runtime import with_column_no_pushdown


@dataclass(frozen=True)
class TurnSpec:
    """Field mapping for one turn, or for one turn per element of the list named by ``each``.

    ``text`` names the fields that form the turn's text, separated by a blank line. The role is
    either the fixed ``role`` or the value of ``role_field``, mapped through ``aliases``. A field
    may be a list of content parts, whose texts are joined by newlines. Parts without text are
    skipped.
    """

    text: tuple[str, ...]
    role: str | None = None
    role_field: str | None = None
    each: str | None = None
    aliases: tuple[tuple[str, str], ...] = ()

    def fields(self) -> list[str]:
        prefix = f"{self.each}[]." if self.each else ""
        return [prefix + name for name in (*self.text, self.role_field) if name]

    def read(self, record: Column) -> Column:
        if self.each:
            items = F.try_variant_get(record, f"$.{self.each}", "array<variant>")
            return F.transform(
                F.coalesce(items, F.array()), lambda item: self._turn(item)
            )
        has_text = reduce(
            or_, (_has_value(_get_field(record, name)) for name in self.text)
        )
        # An optional fixed-role turn, such as the system prompt, is emitted only if it has text.
        is_present = has_text if self.role else F.lit(True)
        return F.when(is_present, F.array(self._turn(record))).otherwise(F.array())

    def _turn(self, item: Column) -> Column:
        role = (
            F.lit(self.role)
            if self.role
            else _scalar_to_text(_get_field(item, self.role_field))
        )
        if self.aliases:
            role = F.coalesce(
                F.create_map(*map(F.lit, chain(*self.aliases)))[F.lower(role)], role
            )
        parts = F.array(*(_extract_text(_get_field(item, name)) for name in self.text))
        text = F.concat_ws("\n\n", F.array_remove(parts, ""))
        return F.struct(F.coalesce(role, F.lit("")).alias("role"), text.alias("text"))


@dataclass(frozen=True)
class Layout:
    """A chat record schema. If a conversation spans records, ``order`` names the sequence field."""

    name: str
    turns: tuple[TurnSpec, ...]
    optional: tuple[str, ...] = ()
    order: str | None = None

    def paths(self) -> set[str]:
        fields = chain([self.order], *(spec.fields() for spec in self.turns))
        return {f"$.{name}" for name in fields if name}

    def fingerprints(self) -> list[str]:
        """Return one fingerprint for each combination of optional fields."""
        optional_paths = [f"$.{name}" for name in self.optional]
        subsets = chain(
            *(combinations(optional_paths, n) for n in range(len(optional_paths) + 1))
        )
        signatures = (
            "\n".join(sorted(self.paths().difference(omitted))) for omitted in subsets
        )
        return [
            hashlib.sha256(signature.encode()).hexdigest() for signature in signatures
        ]


# Aliases for the user and assistant roles.
_ROLE_ALIASES = (
    ("human", "user"),
    ("gpt", "assistant"),
    ("bot", "assistant"),
    ("model", "assistant"),
)
_SYSTEM_TURN = TurnSpec(("system",), "system")

LAYOUTS = (
    Layout(
        "turn_rows",
        (TurnSpec(("text",), role_field="role"),),
        ("role", "text"),
        order="turn",
    ),
    Layout(
        "messages",
        (
            _SYSTEM_TURN,
            TurnSpec(
                ("content",), role_field="role", each="messages", aliases=_ROLE_ALIASES
            ),
        ),
        ("system",),
    ),
    Layout(
        "speakers",
        (
            _SYSTEM_TURN,
            TurnSpec(
                ("value",),
                role_field="from",
                each="conversations",
                aliases=_ROLE_ALIASES,
            ),
        ),
        ("system",),
    ),
    Layout(
        "instruction",
        (
            _SYSTEM_TURN,
            TurnSpec(("instruction", "input"), "user"),
            TurnSpec(("output",), "assistant"),
        ),
        ("system", "input"),
    ),
    Layout(
        "instruction_context",
        (
            _SYSTEM_TURN,
            TurnSpec(("instruction", "context"), "user"),
            TurnSpec(("response",), "assistant"),
        ),
        ("system", "context"),
    ),
    Layout(
        "prompt_completion",
        (
            _SYSTEM_TURN,
            TurnSpec(("prompt",), "user"),
            TurnSpec(("completion",), "assistant"),
        ),
        ("system",),
    ),
    Layout(
        "prompt_response",
        (
            _SYSTEM_TURN,
            TurnSpec(("prompt",), "user"),
            TurnSpec(("response",), "assistant"),
        ),
        ("system",),
    ),
    Layout(
        "question_answer",
        (
            _SYSTEM_TURN,
            TurnSpec(("context", "question"), "user"),
            TurnSpec(("answer",), "assistant"),
        ),
        ("system", "context"),
    ),
)


def normalize_turns(
    records_df: DataFrame,
    json_column: str | None = None,
    layouts: Sequence[Layout] = LAYOUTS,
) -> DataFrame:
    """Return one row per turn: ``conv_id``, ``turn``, ``role``, ``text`` and source ``layout``.

    Records are parsed from ``json_column`` if given; otherwise the whole row is the record. A null
    role or text becomes an empty string, and duplicate records produce duplicate turns. Invalid
    JSON and records that match no layout produce no turns; use ``count_layouts`` to count them
    and ``classify_records`` to inspect them.
    """
    record_col = F.col("record")
    layout_col = F.col("layout")

    def dispatch_by_layout(build_expr) -> Column:
        return F.coalesce(
            *(
                F.when(layout_col == layout.name, build_expr(layout))
                for layout in layouts
            )
        )

    def get_turn_offset(layout: Layout) -> Column:
        return (
            F.try_variant_get(record_col, f"$.{layout.order}", "long")
            if layout.order
            else F.lit(0)
        )

    turns = dispatch_by_layout(
        lambda layout: F.concat(*(spec.read(record_col) for spec in layout.turns))
    )
    return (
        classify_records(records_df, json_column, layouts)
        .select(
            "conv_id",
            "layout",
            dispatch_by_layout(get_turn_offset).alias("first"),
            F.posexplode(turns),
        )
        .select(
            "conv_id", (F.col("first") + F.col("pos")).alias("turn"), "col.*", "layout"
        )
    )


def count_layouts(
    records_df: DataFrame,
    json_column: str | None = None,
    layouts: Sequence[Layout] = LAYOUTS,
) -> DataFrame:
    """Return ``n_records`` per ``layout``. Unmatched records are counted under a null layout."""
    classified_df = classify_records(records_df, json_column, layouts)
    return classified_df.groupBy("layout").agg(F.count("*").alias("n_records"))


def classify_records(
    records_df: DataFrame,
    json_column: str | None = None,
    layouts: Sequence[Layout] = LAYOUTS,
) -> DataFrame:
    """Return ``conv_id``, variant ``record``, ``fingerprint`` and ``layout`` (null if unmatched).

    The fingerprint covers only non-null fields, since a table of mixed layouts has nulls in the
    other layouts' columns. If the fingerprint is unknown, e.g. due to a null text or an unrelated
    ``prompt`` column, the fallback is the first layout whose own paths in the record, null or
    not, match one of its fingerprints.

    A layout with an ``order`` takes precedence when a record has all of its fields and at least
    one is non-null, so that extra columns never override a turn.
    """
    known_paths = sorted(set().union(*(layout.paths() for layout in layouts)))
    max_depth = max(path.count(".") + path.count("[]") for path in known_paths)
    if json_column:
        record = F.try_parse_json(json_column)
    else:
        root_fields = {path[2:].replace("[]", "").split(".")[0] for path in known_paths}
        source_columns = [name for name in records_df.columns if name in root_fields]
        record = F.to_variant_object(F.struct("conv_id", *source_columns))
    parsed_df = with_column_no_pushdown(records_df, "record", record).select(
        "conv_id", "record"
    )
    parsed_df = with_column_no_pushdown(
        parsed_df, "leaves", _leaf_paths(F.col("record"), max_depth)
    )

    def compute_fingerprint(paths: Column, allowed_paths: Sequence[str]) -> Column:
        return F.sha2(
            F.array_join(F.array_intersect(F.lit(sorted(allowed_paths)), paths), "\n"),
            256,
        )

    def match_by_subset(paths: Column) -> list[Column]:
        return [
            F.when(
                compute_fingerprint(paths, layout.paths()).isin(layout.fingerprints()),
                layout.name,
            )
            for layout in layouts
        ]

    non_null_paths = F.filter("leaves", lambda leaf: leaf["is_filled"])["path"]
    registry = {
        key: layout.name
        for layout in reversed(layouts)
        for key in layout.fingerprints()
    }
    exact_match = F.create_map(*map(F.lit, chain(*registry.items())))[
        F.col("fingerprint")
    ]

    def is_turn_record(layout: Layout) -> Column:
        layout_paths = F.lit(sorted(layout.paths()))
        return (
            F.size(F.array_except(layout_paths, "leaves.path")) == 0
        ) & F.arrays_overlap(layout_paths, non_null_paths)

    turn_matches = [
        F.when(is_turn_record(layout), layout.name)
        for layout in layouts
        if layout.order
    ]
    layout = F.coalesce(
        *turn_matches,
        exact_match,
        *match_by_subset(non_null_paths),
        *match_by_subset(F.col("leaves.path")),
    )
    return parsed_df.withColumn(
        "fingerprint", compute_fingerprint(non_null_paths, known_paths)
    ).select("conv_id", "record", "fingerprint", layout.alias("layout"))


def _leaf_paths(record: Column, max_depth: int) -> Column:
    """Return the distinct leaf paths up to ``max_depth`` levels deep, each with a non-null flag."""

    def make_node(path: Column, value: Column) -> Column:
        return F.struct(path.alias("path"), value.alias("value"))

    def expand_node(parent: Column) -> Column:
        path, value = parent["path"], parent["value"]
        fields = F.map_entries(value.try_cast("map<string, variant>"))
        items = value.try_cast("array<variant>")
        return F.coalesce(
            F.transform(
                fields,
                lambda f: make_node(F.concat(path, F.lit("."), f["key"]), f["value"]),
            ),
            F.transform(
                items, lambda item: make_node(F.concat(path, F.lit("[]")), item)
            ),
            F.array(parent),
        )

    def make_leaf(node: Column) -> Column:
        return F.struct(
            node["path"].alias("path"), _has_value(node["value"]).alias("is_filled")
        )

    nodes = F.array(make_node(F.lit("$"), record))
    for _ in range(max_depth):
        nodes = F.flatten(F.transform(nodes, expand_node))
    return F.array_distinct(F.transform(nodes, make_leaf))


def _get_field(item: Column, name: str) -> Column:
    return F.try_variant_get(item, f"$.{name}", "variant")


def _has_value(value: Column) -> Column:
    return value.isNotNull() & ~F.is_variant_null(value)


def _scalar_to_text(value: Column) -> Column:
    """Cast a scalar to string. Lists and objects become null to keep JSON out of training data."""
    is_list = value.try_cast("array<variant>").isNotNull()
    is_object = value.try_cast("map<string, variant>").isNotNull()
    return F.when(~is_list & ~is_object, value.try_cast("string"))


def _extract_text(value: Column) -> Column:
    """Extract text from a scalar or content parts like ``{"type": "text", "text": "Hello"}``."""
    parts = F.coalesce(value.try_cast("array<variant>"), F.array(value))
    lines = F.transform(
        parts, lambda part: _scalar_to_text(F.coalesce(_get_field(part, "text"), part))
    )
    return F.concat_ws("\n", lines)
