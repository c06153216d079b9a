"""Parse an HTML page into text blocks inside nested containers.

Like a browser, the parser tolerates unclosed and unmatched tags. It runs in time linear in the
page size, regardless of nesting depth.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from itertools import groupby
from operator import itemgetter

# Container tags can hold an article, block tags end a text block, and void tags have no
# content.
_CONTAINER_TAGS = set("article center div form main section table td".split())
_BLOCK_TAGS = _CONTAINER_TAGS | set(
    "address aside blockquote br caption dd details dialog dl dt fieldset figcaption figure footer "
    "h1 h2 h3 h4 h5 h6 header hgroup hr li menu nav ol p pre summary th tr ul".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = {"html", "head", "body"}

# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"th": {"td", "th"}, "tr": {"td", "th", "tr"}}

# Tags and class, id or role keywords that mark boilerplate around an article. Layout markers can
# also appear on a wrapper around the whole page, e.g. "layout sidebar-left".
_BOILERPLATE_TAGS = set(
    "aside button dialog footer header menu nav select svg template".split()
)
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement adverts alert breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog newsletter notice pagination popup "
    "promo related replies share social sponsor sponsored subscribe".split()
)
_LAYOUT_TAGS = {"form"}
_LAYOUT_WORDS = set(
    "banner footer header masthead menu modal nav navbar navigation search sidebar toolbar "
    "widget".split()
)
_MARKING_TAGS, _MARKING_WORDS = (
    _BOILERPLATE_TAGS | _LAYOUT_TAGS,
    _BOILERPLATE_WORDS | _LAYOUT_WORDS,
)
# Words that carry no signal. Any other non-marker word in a section id is taken to name its topic.
_GENERIC_WORDS = set(
    "area articles bar block box container content inner left links list main posts reader right "
    "section site slot stories top user wrap wrapper".split()
)
# Keywords that identify a header or article element as part of the main content.
_ARTICLE_WORDS = {"article", "entry", "post", "story"}
# Keywords that, like a main heading, mark the start of an article.
_LEAD_WORDS = {"headline", "lead", "lede", "standfirst", "subtitle"}
# Class names that describe the page rather than the element, e.g. "has-sidebar".
_STATE_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")
_STATE_SUFFIXES = (
    "-accepted",
    "-allowed",
    "-closed",
    "-disabled",
    "-enabled",
    "-free",
    "-open",
)

# A container's score is its non-link text length plus this fraction of each child container's score.
_INNER_SHARE = 0.6
_ARTICLE_BONUS, _TITLE_BONUS = 3.0, 1.75
# Score multiplier inside an element that could be either boilerplate or a page wrapper.
_DOUBT = 0.25

# Maximum ancestor levels to search for a title and lead outside the body, and their maximum length.
_OPENING_LEVELS, _OPENING_CHARS = 3, 1000

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*+>?
    | <(iframe|noscript|script|style|textarea|title)(?=[\s/>]) (?:[^>]*/>|.*?(?:</\1\s*>|\Z))
    | <(/?)([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+) (?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_CAMEL_CASE_BOUNDARY = re.compile("(?<=[a-z])(?=[A-Z])")
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")


@dataclass(slots=True, eq=False)
class _Element:
    parent: _Element | None
    tag: str
    # Normalized path id of this element if it is a container, otherwise of its nearest container.
    path: int
    is_container: bool = False
    is_furniture: bool = False
    # Apparent boilerplate may still wrap an article, or plain paragraphs if its name is ambiguous.
    may_wrap: bool = False
    is_unclear: bool = False
    # Score weight: 1 outside all boilerplate, 0 where main content cannot occur.
    trust: float = 1.0
    is_article: bool = False
    in_article: bool = False
    in_main: bool = False
    in_link: bool = False
    in_opening: bool = False
    block_tag: str = ""
    prose: int = 0
    score: float = 0.0
    has_title: bool = False
    has_main: bool = False
    has_article: bool = False
    has_paragraph: bool = False


@dataclass(frozen=True, slots=True)
class _StartTag:
    step: str
    marks: frozenset[str]
    may_wrap: bool
    is_unclear: bool
    is_article: bool
    is_opening: bool


class Page:
    """A parsed page with containers indexed by normalized path, e.g. ``body>div.post>article``.

    A path lists the tag, id and classes of each container from the root down. It omits digits and
    sibling positions so that it is stable across pages generated from the same template.
    """

    def __init__(self, html: str):
        self._elements = [_Element(None, "body", 0, is_container=True)]
        self._paths: dict[tuple[int, str], int] = {}
        self._texts: list[tuple[int, _Element, str]] = []
        self._containers: dict[int, list[_Element]] = defaultdict(list)
        self._scores: dict[int, float] = defaultdict(float)
        self._read(html)
        self._score()

    def best_path(self) -> str | None:
        """Return the highest-scoring container path, or ``None`` if the page has no content text."""
        path_id = max(self._scores, key=self._scores.get)
        if not self._scores[path_id]:
            return None
        path_keys, segments = list(self._paths), []
        while path_id:
            path_id, segment = path_keys[path_id - 1]
            segments.append(segment)
        return ">".join(["body", *reversed(segments)])

    def main_text(self, candidate_paths: Sequence[str] = ()) -> tuple[str, str | None]:
        """Return ``(text, path)`` for the highest-scoring candidate path that has text on this page.

        Falls back to the page's own best path if no candidate has text. That path is also used if
        it matches a single article and the candidate contains neither an article nor a title,
        e.g. a site-wide widget.
        """
        fallback = self.best_path()
        for path in sorted(
            candidate_paths, key=lambda path: -self._scores.get(self._number(path), 0)
        ):
            is_content = any(
                root.has_article or root.has_title for root in self._roots(path)
            )
            if (
                not is_content
                and fallback
                and [root.is_article for root in self._roots(fallback)] == [True]
            ):
                break
            if text := self.text_at(path):
                return text, path
        return self.text_at(fallback) if fallback else "", fallback

    def text_at(self, path: str) -> str:
        """Return the non-boilerplate text at ``path``, with its title and lead, one block per line."""
        if not (roots := self._roots(path)):
            return ""
        included = self._shown(roots)
        body_indices = [
            i for i, (_, element, _) in enumerate(self._texts) if element in included
        ]
        text_nodes = [
            self._texts[i]
            for i in (*self._opening(roots[0], body_indices), *body_indices)
        ]
        blocks = groupby(text_nodes, itemgetter(0))
        lines = (
            " ".join("".join(map(itemgetter(2), block)).split()) for _, block in blocks
        )
        return "\n".join(filter(None, lines))

    def _number(self, path: str) -> int:
        path_id = 0
        for segment in path.split(">")[1:]:
            path_id = self._paths.get((path_id, segment), -1)
        return path_id

    def _roots(self, path: str) -> list[_Element]:
        """Return the containers at ``path``, preferring those with a nonzero score.

        A container without a class can share its path with unrelated siblings, e.g. a row of links.
        """
        roots = self._containers.get(self._number(path), [])
        return [root for root in roots if root.score] or roots

    def _opening(self, root: _Element, body_indices: list[int]) -> list[int]:
        """Return the text node indices from a preceding title or lead up to the article body."""
        has_heading = root.is_article and any(
            self._texts[i][1].in_opening for i in body_indices
        )
        if root.has_title or has_heading or not body_indices:
            return []
        for _ in range(_OPENING_LEVELS):
            if not (root := root.parent):
                break
            included, lead_indices = self._shown([root]), []
            for i, (_, element, text) in enumerate(self._texts[: body_indices[0]]):
                # A heading in its own container at the top of the page is treated as the site name.
                is_lead = element.in_opening and not element.in_link and text.strip()
                if element in included and (
                    lead_indices or (is_lead and (root.parent or not element.path))
                ):
                    lead_indices.append(i)
            if lead_indices:
                within_limit = (
                    sum(len(self._texts[i][2].strip()) for i in lead_indices)
                    <= _OPENING_CHARS
                )
                return lead_indices if within_limit else []
        return []

    def _shown(self, roots: list[_Element]) -> dict[_Element, None]:
        """Return ``roots`` and their descendants, excluding boilerplate subtrees."""
        included = dict.fromkeys(roots)
        for element in self._elements:
            if element.parent in included and not element.is_furniture:
                included[element] = None
        return included

    def _read(self, html: str) -> None:
        current, open_tags, block_id = self._elements[0], Counter(), 0

        def close_tag(tag: str) -> None:
            nonlocal current
            closed_tag = None
            while closed_tag != tag:
                closed_tag, current = current.tag, current.parent
                open_tags[closed_tag] -= 1

        parts = _MARKUP.split(html) + [None] * 4
        for text, is_end_tag, tag, attributes in zip(
            parts[::5], parts[2::5], parts[3::5], parts[4::5]
        ):
            if text:
                self._texts.append((block_id, current, unescape(text)))
                current.prose += 0 if current.in_link else len(text.strip())
            if not tag or (tag := tag.lower()) in _DOCUMENT_TAGS:
                continue
            block_id += tag in _BLOCK_TAGS
            if is_end_tag:
                if open_tags[tag]:
                    close_tag(tag)
            elif tag not in _VOID_TAGS and (
                tag in _BLOCK_TAGS or tag == "a" or attributes[-1:] != "/"
            ):
                if tag in _BLOCK_TAGS:
                    while (
                        current.block_tag == "p"
                        or current.block_tag in _IMPLIED_END_TAGS.get(tag, ())
                    ):
                        close_tag(current.block_tag)
                current = self._open(current, tag, attributes)
                open_tags[tag] += 1

    def _open(self, parent: _Element, tag: str, attributes: str) -> _Element:
        start_tag = _parse_start_tag(tag, attributes)
        element = _Element(parent, tag, parent.path)
        # An article is extracted as a unit, including its header, which contains the title.
        if tag in _CONTAINER_TAGS and not parent.in_article:
            element.is_container, element.is_article = True, start_tag.is_article
            element.path = self._paths.setdefault(
                (parent.path, start_tag.step), len(self._paths) + 1
            )
        is_content_header = (
            parent.in_article or parent.in_main
        ) and start_tag.marks == {"header"}
        if start_tag.marks and not is_content_header:
            element.is_furniture = True
            element.may_wrap, element.is_unclear = (
                start_tag.may_wrap,
                start_tag.is_unclear,
            )
        element.in_article = parent.in_article or start_tag.is_article
        element.in_main = parent.in_main or tag == "main"
        element.in_link = parent.in_link or (
            tag == "a" and "href" in attributes.lower()
        )
        element.in_opening = parent.in_opening or start_tag.is_opening
        element.block_tag = tag if tag in _BLOCK_TAGS else parent.block_tag
        element.has_title, element.has_main = tag == "h1", tag == "main"
        element.has_article, element.has_paragraph = start_tag.is_article, tag == "p"
        self._elements.append(element)
        return element

    def _score(self) -> None:
        """Aggregate scores bottom-up, then down-weight containers nested in boilerplate.

        An element is not boilerplate if it contains the page's ``main`` element, or both the page's
        title and most of its text.
        """
        total_chars = sum(element.prose for element in self._elements)
        for element in self._elements:
            element.score = element.prose
        for element in reversed(self._elements[1:]):
            parent = element.parent
            if element.has_main or (
                element.has_title and 2 * element.prose > total_chars
            ):
                element.is_furniture = False
            if element.may_wrap or not element.is_furniture:
                parent.has_article |= element.has_article
                parent.has_paragraph |= element.has_paragraph
            if not element.is_furniture:
                parent.prose += element.prose
                parent.score += element.score * (
                    _INNER_SHARE if element.is_container else 1.0
                )
                parent.has_title |= element.has_title
                parent.has_main |= element.has_main

        for element in self._elements:
            element.trust = element.parent.trust if element.parent else 1.0
            if element.is_furniture:
                has_content = element.has_article or (
                    element.is_unclear and element.has_paragraph
                )
                element.trust = min(
                    element.trust, _DOUBT * (element.may_wrap and has_content)
                )
            if element.is_container and element.trust:
                bonus = _TITLE_BONUS if element.has_title and element.parent else 1.0
                bonus *= _ARTICLE_BONUS if element.is_article else 1.0
                self._scores[element.path] += element.score * bonus * element.trust
                self._containers[element.path].append(element)


@lru_cache(maxsize=1024)
def _parse_start_tag(tag: str, attributes: str) -> _StartTag:
    """Parse a start tag into its path segment and content classification flags."""
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    tag_id, classes = (
        _CAMEL_CASE_BOUNDARY.sub("-", attrs.get(key, "")).lower()
        for key in ("id", "class")
    )
    classes = [
        name
        for name in classes.split()
        if not name.startswith(_STATE_PREFIXES) and not name.endswith(_STATE_SUFFIXES)
    ]
    words = set(
        re.findall("[a-z]+", " ".join([*classes, attrs.get("role", "").lower()]))
    )
    # Ignore heading and section ids that are derived from the topic, e.g. "related-work".
    id_words = set(re.findall("[a-z]+", tag_id))
    is_topic_id = (
        "section" in (tag, *classes) and id_words - _MARKING_WORDS - _GENERIC_WORDS
    )
    if not is_topic_id and not re.fullmatch("h[1-6]|a|span", tag):
        words |= id_words

    markers = ({tag} & _MARKING_TAGS) | (words & _MARKING_WORDS)
    is_article = tag == "article" or attrs.get("itemprop", "").lower() == "articlebody"
    if has_article_word := bool(words & _ARTICLE_WORDS):
        markers.discard("header")
    may_wrap = (is_article and has_article_word) or not (
        tag in _BOILERPLATE_TAGS or markers & _BOILERPLATE_WORDS
    )
    if "hidden" in attrs or "display:none" in attrs.get("style", "").lower().replace(
        " ", ""
    ):
        markers, may_wrap = markers | {"hidden"}, False
    selectors = {
        re.sub(r"[\d>\s]+", "", name)
        for name in (f"#{tag_id}", *(f".{c}" for c in classes))
    }
    return _StartTag(
        step=tag + "".join(sorted(selectors - {"#", "."})),
        marks=frozenset(markers),
        may_wrap=may_wrap,
        is_unclear=not markers & words or bool(words - _MARKING_WORDS - _GENERIC_WORDS),
        is_article=is_article,
        is_opening=tag in ("h1", "h2") or bool(words & _LEAD_WORDS),
    )
