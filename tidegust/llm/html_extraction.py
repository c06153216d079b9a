"""Extract the main text of web pages using content paths selected by per-host voting.

Scoring a page in isolation is unreliable: an unmarked comment thread can be longer than the article
above it. Pages on the same host share a template, so each page votes for the path of its
highest-scoring container, and the winning paths are used to extract all of that host's pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegust.llm.html_blocks import Page
from tidegust.llm.tasks import Columns, apply_text_udf, text_bytes
from tidegust.operators.joins import join_summaries
from tidegust.runtime import materialize_as_table

_HOST_PATTERN = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"


def extract_main_text(pages: DataFrame, min_share: float = 0.2) -> DataFrame:
    """Return each page's ``page_id``, ``url``, main ``text``, ``n_chars`` and content ``path``.

    The text has one block per line, with HTML entities decoded and whitespace collapsed. Menus,
    headers, footers, sidebars, notices, ads, forms, scripts, styles and comments are removed. Each
    page uses the highest-scoring of its host's winning paths, with ties broken by vote count, and
    falls back to its own best path; see ``Page.main_text``.

    Null or empty ``html`` produces empty text and a null path. A page whose ``url`` has no host is
    extracted independently. Duplicate rows each cast a vote and produce an output row. Pages are
    never truncated, empty input returns no rows, and other columns are ignored.
    """
    pages = pages.select("page_id", "url", "html", _extract_host().alias("host"))
    pages_with_paths = join_summaries(
        pages, select_content_paths(pages, min_share), ["host"], "n_pages", "left"
    )
    extracted = apply_text_udf(
        _extract_texts, "text string, path string", text_bytes("html"), F.col("paths")
    )
    return pages_with_paths.select("page_id", "url", extracted.alias("found")).select(
        "page_id",
        "url",
        "found.text",
        F.length("found.text").cast("long").alias("n_chars"),
        "found.path",
    )


def select_content_paths(pages: DataFrame, min_share: float = 0.2) -> DataFrame:
    """Select the paths that at least ``min_share`` of each host's pages voted for.

    Returns ``host``, ``n_pages`` and newline-delimited ``paths``. Each host has at most
    ``1 / min_share`` paths, ordered by descending vote count and then by name.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be over 0 and at most 1")
    best_path = apply_text_udf(_find_best_paths, "path string", text_bytes("html"))[
        "path"
    ]
    votes = pages.select(_extract_host().alias("host"), best_path.alias("path"))
    vote_counts = materialize_as_table(votes.groupBy("host", "path").count())
    page_counts = vote_counts.groupBy("host").agg(F.sum("count").alias("n_pages"))
    is_selected = F.col("host").isNotNull() & (
        F.col("count") >= min_share * F.col("n_pages")
    )
    ranked_paths = F.array_sort(
        F.collect_list(F.when(is_selected, F.struct(-F.col("count"), "path")))
    )
    return (
        join_summaries(vote_counts, page_counts, ["host"], "n_pages")
        .groupBy("host", "n_pages")
        .agg(F.array_join(ranked_paths["path"], "\n").alias("paths"))
    )


def _extract_host() -> Column:
    return F.nullif(F.lower(F.regexp_extract("url", _HOST_PATTERN, 1)), F.lit(""))


def _find_best_paths(htmls: list[bytes]) -> Columns:
    return {"path": [Page(html.decode(errors="replace")).best_path() for html in htmls]}


def _extract_texts(htmls: list[bytes], winners: list[str | None]) -> Columns:
    results = [
        Page(html.decode(errors="replace")).main_text((paths or "").splitlines())
        for html, paths in zip(htmls, winners)
    ]
    return {
        "text": [text for text, _ in results],
        "path": [path for _, path in results],
    }
