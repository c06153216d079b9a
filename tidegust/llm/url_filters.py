"""Allow or block pages by URL without joining them to the rules or the blocklist.

Each list entry maps to a lookup key, and each URL to a few candidate keys for the entries that
could match it. A Bloom filter cascade built over the corpus's keys gives an exact membership test.

A URL's *host* runs from its first ``://`` to the next ``/``, ``?`` or ``#``, ASCII-lowercased, and
its *path* from there to the next ``?`` or ``#``. Both are empty if there is no ``://``. Its
*server* is the host without userinfo, port or trailing dot, so these cannot bypass a blocklist.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegust.llm.bloom_cascade import MAX_KEYS, build_cascade
from tidegust.runtime import (
    ObservedMetrics,
    materialize_as_table,
    with_column_no_pushdown,
)

RULE_FIELDS = "verdict string, host string, path string"

# Larger lists are hash-partitioned into multiple cascades, which are applied sequentially.
KEYS_PER_CASCADE = MAX_KEYS // 2

# Hostname keywords that indicate adult content, gambling, online pharmacies, spam or ad tracking.
BLOCKLIST_KEYWORDS = (
    "adult",
    "porn",
    "xxx",
    "bets",
    "casino",
    "poker",
    "pills",
    "spam",
    "ads",
)

_URL_PATTERN = r"://([^/?#]*+)([^?#]*+)"
_LISTED = "listed"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, blocklist: DataFrame | None = None
) -> DataFrame:
    """Evaluate each page's URL against the rules and the optional blocklist.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``listed_domain`` per page.

    A rule (``RULE_FIELDS``) matches its host and all subdomains if its path is a prefix of the URL
    path. The longest ``rule`` (host plus path) sets the verdict, ``'allow'`` or ``'block'``. Ties
    go to the longer host, then to ``'block'``. A page with no matching rule is blocked if its
    server is within a blocklist ``domain``. The longest such domain is its ``listed_domain``.

    Null or empty URLs match nothing and are allowed, and URLs are never truncated. Duplicate pages
    produce duplicate rows, and empty input produces none. Entries with a missing host or an unknown
    verdict are skipped, and a null path is treated as empty. Other columns are ignored.
    """
    entries, n_entries, shapes = _build_filter_entries(rules, blocklist)
    urls = parse_urls(pages.select("page_id", "url")).withColumn("keys", _keys(shapes))
    n_cascades = math.ceil(n_entries / KEYS_PER_CASCADE)
    for i in range(n_cascades):
        urls = _match_cascade_keys(
            materialize_as_table(urls) if i else urls, entries, i, n_cascades
        )

    def get_longest_match(is_rule: bool) -> Column:
        matches = F.filter(
            "keys", lambda entry: (entry["verdict"] != _LISTED) == is_rule
        )
        return F.array_max(F.transform(matches, _precedence_key))

    rule = F.col("rule")
    domain = F.col("listed_domain")
    blocklist_verdict = F.when(domain.isNull(), "allow").otherwise("block")
    best_matches = {
        "rule": get_longest_match(is_rule=True),
        "listed_domain": get_longest_match(is_rule=False)["text"],
    }
    return urls.withColumns(best_matches).select(
        "page_id",
        "host",
        "path",
        rule["text"].alias("rule"),
        F.coalesce(rule["verdict"], blocklist_verdict).alias("verdict"),
        domain,
    )


def parse_urls(pages: DataFrame) -> DataFrame:
    """Replace ``url`` with parsed ``host``, ``path`` and ``server`` columns."""
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _URL_PATTERN, group)
        for group in (1, 2)
    )
    parsed = pages.withColumns({"host": _ascii_lower(host), "path": path})
    return parsed.withColumn("server", _extract_hostname("host")).drop("url")


def build_domain_blocklist(
    pages: DataFrame, keywords: Sequence[str] = BLOCKLIST_KEYWORDS
) -> DataFrame:
    """Build a blocklist of each ``domain`` in the pages' hosts whose first label has a keyword.

    A keyword must be delimited by non-letters such as hyphens or digits, so ``ads`` does not match
    ``roads.example``. The last label of a host is never matched.
    """
    keyword_pattern = "|".join(rf"\Q{keyword}\E" for keyword in keywords) or "(?!)"
    domain_pattern = (
        rf"(?s)(?:\A|\.)([^.]*?(?<![a-z])(?:{keyword_pattern})(?![a-z])[^.]*+\..+)"
    )
    servers = parse_urls(pages.select("url")).select("server").distinct()
    domains = servers.select(
        F.regexp_extract("server", domain_pattern, 1).alias("domain")
    )
    return domains.filter(F.col("domain") != "").distinct()


def _build_filter_entries(
    rules: DataFrame, blocklist: DataFrame | None
) -> tuple[DataFrame, int, list]:
    """Return the materialized rule and blocklist keys, their count and their distinct *shapes*.

    A shape is a (verdict, host label count, path length) tuple. A domain list has only a few shapes
    regardless of its size, and a list with paths has additional ones for each path length.
    """
    entries = rules.filter(F.col("verdict").isin("allow", "block")).select(
        "verdict", "host", "path"
    )
    if blocklist is not None:
        entries = entries.union(
            blocklist.select(F.lit(_LISTED), _extract_hostname("domain"), F.lit(""))
        )
    entries = entries.filter(F.col("host") != "").withColumns(
        {"host": _ascii_lower("host"), "path": F.coalesce("path", F.lit(""))}
    )
    shape = F.struct("verdict", F.size(F.split("host", r"\.")), F.length("path"))
    metrics = ObservedMetrics(count=F.count("*"), shapes=F.collect_set(shape))
    entry_keys = materialize_as_table(
        metrics.on(entries).select(
            _lookup_key(F.struct("verdict", "host", "path")).alias("key")
        )
    )
    return entry_keys, metrics["count"], sorted(metrics["shapes"])


def _keys(shapes: Sequence[tuple[str, int, int]]) -> Column:
    """Build, for each shape, the only candidate entry that could match the URL."""
    schema = "array<struct<verdict: string, labels: int, length: int>>"
    shape_array = F.array(*(F.struct(*map(F.lit, shape)) for shape in shapes)).cast(
        schema
    )

    def build_candidate(shape: Column) -> Column:
        host = F.when(shape["verdict"] == _LISTED, F.col("server")).otherwise(
            F.col("host")
        )
        return F.struct(
            shape["verdict"].alias("verdict"),
            F.call_function(
                "substring_index", host, F.lit("."), -shape["labels"]
            ).alias("host"),
            F.left("path", shape["length"]).alias("path"),
        )

    return F.transform(shape_array, build_candidate)


def _match_cascade_keys(
    urls: DataFrame, entries: DataFrame, number: int, n_cascades: int
) -> DataFrame:
    """Drop the candidate keys in hash partition ``number`` that are not in ``entries``."""

    def is_in_partition(key: Column | str) -> Column:
        return F.pmod(F.hash(key), F.lit(n_cascades)) == number

    lookup_keys = F.transform("keys", _lookup_key)
    universe = urls.select(F.explode(lookup_keys).alias("key"))
    cascade = build_cascade(
        entries.filter(is_in_partition("key")), universe.filter(is_in_partition("key"))
    )
    filtered_keys = F.filter(
        "keys",
        lambda entry, i: F.get("found", i) | ~is_in_partition(_lookup_key(entry)),
    )
    probed = with_column_no_pushdown(urls, "found", cascade.contains(lookup_keys))
    return probed.withColumn("keys", filtered_keys).drop("found")


def _lookup_key(entry: Column) -> Column:
    """Encode an entry as a string key, which is unambiguous because hosts cannot contain ``?``."""
    return F.concat_ws("?", entry["verdict"], entry["host"], entry["path"])


def _precedence_key(entry: Column) -> Column:
    text = F.concat(entry["host"], entry["path"])
    return F.struct(
        F.length(text),
        F.length(entry["host"]),
        entry["verdict"].alias("verdict"),
        text.alias("text"),
    )


def _extract_hostname(host: str) -> Column:
    return F.regexp_replace(F.substring_index(host, "@", -1), r"(?:\.?:\d*+|\.)\z", "")


def _ascii_lower(text: Column | str) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
