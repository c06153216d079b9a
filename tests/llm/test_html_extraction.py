"""Tests for main-text extraction on synthetic pages, and on sample data against a regex baseline."""

import html
import random
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import CONFLICTING_COLUMNS
from tests.support import collect_records, collect_tuples
from tidegust.llm import queries
from tidegust.llm.html_blocks import Page
from tidegust.llm.html_extraction import extract_main_text, select_content_paths
from tidegust.operators import joins
from tidegust.runtime import create_local_dataframe

LONG_TEXT = " ".join(["many words"] * 30)
BOILERPLATE = (
    "<header><h1>Site</h1></header><nav><a href=/>Home</a></nav><aside>Aside</aside>"
    f'<div class="cookie-notice">Cookies</div><div id="comments"><article>{LONG_TEXT}</article></div>'
    "<form><label>Search</label></form><footer>Footer</footer><div hidden>Hidden</div>"
    '<script>t = "</p><p>code"</script><style>p {}</style><!-- <p>old</p> -->'
)
STORY = f"<h2>Title</h2><p>{LONG_TEXT}</p><p>End</p>"
TOLD = f"Title\n{LONG_TEXT}\nEnd"
BODY = f'<div class="row"><div class="body"><p>{LONG_TEXT}</p><p>End</p></div></div>'
TOPICS = ["related-work", "social-history", "binary-search"]

# Content whose tags, classes or ids look like boilerplate, and boilerplate with camelCase names.
MISLEADING_MARKUP_CASES = [
    (f'<article class="post comments-open">{STORY}</article>', TOLD),
    (f'<article class="post sponsored">{STORY}</article>', TOLD),
    (f'<div class="layout sidebar-left"><article>{STORY}</article></div>', TOLD),
    (
        f'<div class="layout sidebar-left"><div>{STORY}</div><div class=sidebar><p>Me',
        TOLD,
    ),
    (
        f'<form id="page"><div>{STORY}<div class="newsletter-signup"><p>Join</form>',
        TOLD,
    ),
    (
        f"<article>{STORY}{''.join(f'<section id={t}><p>{t}</section>' for t in TOPICS)}"
        '<section id="related-posts"><p>More</section></article>',
        "\n".join([TOLD, *TOPICS]),
    ),
    (f"<main><header><h1>Title</h1></header>{BODY}</main>", TOLD),
    (f"<div><h2>Title</h2><p>Lead</p>{BODY}</div>", f"Title\nLead\n{LONG_TEXT}\nEnd"),
    (f'<div><div class="lead">Lead</div>{BODY}</div>', f"Lead\n{LONG_TEXT}\nEnd"),
    (f'<div class="brand"><h1>Site</h1></div>{BODY}', f"{LONG_TEXT}\nEnd"),
    (
        f'<article>{STORY}<div class="commentList"><p>a</div><p id="cookieBanner">b</p>'
        '<div class="adSlot">c</div></article>',
        TOLD,
    ),
    (
        '<div class="sidebar"><p>About me</p></div><article class="comment"><p>First</article>',
        "",
    ),
]


def main_text(markup):
    return Page(markup).main_text()[0]


def pages_frame(spark, rows):
    df = create_local_dataframe(spark, rows, "page_id long, url string, html string")
    return df.withColumns(
        {name: F.lit("extra") for name in (*CONFLICTING_COLUMNS, "text", "paths")}
    )


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        (
            f"{BOILERPLATE}<article><h1>Title</h1><p>Body</article>{BOILERPLATE}",
            "Title\nBody",
        ),
        (
            f"<main><h1>Title</h1><div><p>{LONG_TEXT}</p></div></main>{BOILERPLATE}",
            f"Title\n{LONG_TEXT}",
        ),
        (BOILERPLATE, ""),
        ("<p>a&amp;lt;b &#233;&#xE9; &copy &bogus; 1 < 2", "a&lt;b éé © &bogus; 1 < 2"),
        (
            "<P>un<B>bro</B>ken \n\t words<BR>next<p> </p><p>last</i>",
            "unbroken words\nnext\nlast",
        ),
        ('<p title="a > b">kept<span class="ad">bought</span> on</p>', "kept on"),
        ("<article><header><h1>T</h1></header><ul><li>a<li>a</ul><footer>f", "T\na\na"),
        (
            '<article><p>a<div class="ad">x</div><p><a href="/">link</a></article>',
            "a\nlink",
        ),
        ('<div><p class="notice">Notice<p>Body</div>', "Body"),
        (
            f'<form><div class="content-sidebar-wrap"><h1>T</h1><p>{LONG_TEXT}</div>',
            f"T\n{LONG_TEXT}",
        ),
        (
            '<div><a href="/">One</a> <a href="/">Two</a></div><div><p>Body</p></div>',
            "Body",
        ),
        (
            '<div><div class="entry-header"><h2>T</h2></div><p>Body text</div>',
            "T\nBody text",
        ),
        ("<p>Body<script>never closed", "Body"),
        pytest.param("<div>" * 20_000 + "deep", "deep", id="deeply nested"),
        *(
            (BOILERPLATE + markup + BOILERPLATE, text)
            for markup, text in MISLEADING_MARKUP_CASES
        ),
    ],
)
def test_extracts_main_text_from_single_page(markup, expected):
    assert main_text(markup) == expected


@given(
    st.lists(
        st.sampled_from(
            "< > / = \" ' p div li td nav class !-- script &".split() + [" "]
        )
    )
)
def test_malformed_markup_yields_trimmed_blocks(fragments):
    text = main_text("".join(fragments))
    assert all(line and line == line.strip() for line in text.splitlines())


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_host_content_path_overrides_page_heuristic(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)

    def render_page(post_id, article, comment):
        return f'<div class="x post-{post_id}"><p>{article}</div><div class="y"><p>{comment}</div>'

    misleading_page = render_page(9, "Brief", LONG_TEXT)
    rows = [
        *(
            (n, f"https://a.example/{n}", render_page(n, LONG_TEXT, "Nice"))
            for n in range(9)
        ),
        (9, "http://user@A.example:80/9", misleading_page),
        (10, "https://a.example/other", "<article>Other layout</article>"),
        (11, "https://b.example/", misleading_page),
        (12, None, misleading_page),
    ]
    actual = collect_tuples(
        extract_main_text(pages_frame(spark, rows)), "page_id", "text", "path"
    )
    assert actual[8:] == [
        (8, LONG_TEXT, "body>div.post-.x"),
        (9, "Brief", "body>div.post-.x"),
        (10, "Other layout", "body>article"),
        (11, LONG_TEXT, "body>div.y"),
        (12, LONG_TEXT, "body>div.y"),
    ]


def test_query_handles_misleading_markup_and_index_pages(spark, tmp_path):
    intro = '<div class="intro"><p>Welcome</p></div>'
    index_page = f"{intro}<ul><li><a href=/a>Read</a></ul>"
    article = f"{intro}<article>{STORY}</article>"
    cases = [
        (f"//{i}.example/", *case) for i, case in enumerate(MISLEADING_MARKUP_CASES)
    ]
    cases += [("//news.example/", index_page, "Welcome")] * 6
    cases += [("//news.example/", f"{intro}<div class=text>{STORY}</div>", TOLD)] * 4
    cases += [("//rare.example/", index_page, "Welcome")] * 9 + [
        ("//rare.example/", article, TOLD)
    ]
    rows = [(page_id, url, markup) for page_id, (url, markup, _) in enumerate(cases)]
    pages_frame(spark, rows).write.parquet(f"{tmp_path}/pages.parquet")
    actual = collect_tuples(
        queries.extracted_page_texts(spark, str(tmp_path)), "page_id", "text"
    )
    assert actual == [(page_id, text) for page_id, (*_, text) in enumerate(cases)]


def test_content_path_selection_matches_reference_counts(spark):
    rng = random.Random(6)
    host_classes = [
        (f"h{rng.randrange(12)}", rng.choice("aaabbcde")) for _ in range(150)
    ]
    rows = [
        (0, f"//{host}/", f'<div class="{name}"><p>{LONG_TEXT}</div>')
        for host, name in host_classes
    ]
    expected = []
    for host in sorted({host for host, _ in host_classes}):
        votes = Counter(name for page_host, name in host_classes if page_host == host)
        selected = sorted(
            (-count, name)
            for name, count in votes.items()
            if 4 * count >= votes.total()
        )
        expected.append(
            (host, votes.total(), "\n".join(f"body>div.{name}" for _, name in selected))
        )
    assert (
        collect_tuples(select_content_paths(pages_frame(spark, rows), min_share=0.25))
        == expected
    )


def test_extraction_handles_edge_case_rows(spark):
    rows = [
        (None, None, None),
        (1, "not a url", ""),
        *[(2, "//h/", "<p>🙂")] * 2,
        (3, "//h/", "<p>word" * 50_000),
        (4, "//tie/", '<div class="b">longer</div><div class="a">a</div>'),
        (5, "//tie/", '<div class="b">b</div><div class="a">longer</div>'),
    ]
    df = pages_frame(spark, rows)
    assert collect_tuples(extract_main_text(df), "page_id", "n_chars") == [
        (None, 0),
        (1, 0),
        (2, 1),
        (2, 1),
        (3, 249_999),
        (4, 6),
        (5, 6),
    ]
    assert collect_tuples(extract_main_text(df.limit(0))) == []


def test_extracts_article_text_from_sample_data(spark, sample_dir, sample):
    expected = []
    for page in collect_records(sample["pages"].orderBy("page_id")):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(text).split())
            for text in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert (
        collect_tuples(queries.extracted_page_texts(spark, sample_dir).drop("path"))
        == expected
    )
