"""Event-driven parsing of HTML into text lines annotated with markup metadata."""

from __future__ import annotations

import re
from collections import Counter
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple

# Void elements have no end tag, containers define page regions, and block elements delimit lines.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTAINER_TAGS = frozenset("article body center div main section td".split())
_BLOCK_TAGS = _CONTAINER_TAGS | frozenset(
    "address aside blockquote br caption dd details dialog dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html li menu nav ol p pre summary table tbody tfoot th thead tr ul".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}
# Tags, ARIA roles and class/id keywords that identify boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer iframe menu nav noscript object script select style svg template "
    "textarea title video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment "
    "comments consent cookie cookies copyright disclaimer disqus foot footer gdpr masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo related replies reply responses share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Modifier classes such as "has-sidebar" or "tag-social" describe context or topic, not the element itself.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<![a-z])(?:category|has|no|tag|with|without)[-_]\S*"
)
_MAX_PATH_DEPTH = 32
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Line(NamedTuple):
    """A block's ``text`` (empty if skipped based on its markup) and the number of ``tags`` since the previous line.

    ``container`` and ``article`` are the ids of the enclosing elements; ``article`` is 0 outside an article. ``path``
    holds the tag and class of the outermost containers, so regions with the same layout have the same path.
    """

    text: str
    tags: int
    link_chars: int
    container: int
    article: int
    in_main: bool
    path: tuple
    block_tag: str


class _SkipReason(IntEnum):
    """Reason for skipping text, from weakest to strongest.

    Weaker reasons can be overridden because some pages are wrapped entirely in a form or a misleadingly named element.
    """

    NO = 0
    FORM = 1
    NAME = 2
    ELEMENT = 3


class _Element(NamedTuple):
    """An open element and the state its children inherit. ``block`` is the depth of the nearest block element."""

    tag: str = ""
    skip: int = 0
    block: int = 0
    container: int = 0
    article: int = 0
    in_main: bool = False
    in_link: bool = False
    path: tuple = ()


def parse_lines(html: str) -> list[Line]:
    """Parse a page into lines in document order, tolerating missing and unmatched end tags."""
    parser = _LineParser()
    parser.feed(html)
    parser.close()
    return parser.lines


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self._open = [_Element()]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._elements = self._tags = self._link_chars = 0
        self._has_text = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            while tag != "br" and self._block.tag in {
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            }:
                self._close(self._block.tag)
        self._tags += 1
        if tag not in _VOID_TAGS:
            self._open.append(
                self._opened(tag, {name: value or "" for name, value in attrs})
            )
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag in _BLOCK_TAGS:
            self._end_line()
        if self._open_tags[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        self._has_text = self._has_text or not data.isspace()
        if not element.skip:
            self._pieces.append(data)
            self._link_chars += len(" ".join(data.split())) if element.in_link else 0

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the base class raises on unknown section names."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_line()

    @property
    def _block(self) -> _Element:
        return self._open[self._open[-1].block]

    def _opened(self, tag: str, attributes: dict[str, str]) -> _Element:
        parent = self._open[-1]
        role = attributes.get("role")
        is_main = "main" in (tag, role)
        is_article = (
            "article" in (tag, role) or attributes.get("itemprop") == "articleBody"
        )
        override_level = (
            _SkipReason.NAME
            if is_main
            else _SkipReason.FORM if is_article else _SkipReason.NO
        )
        is_region = tag in _CONTAINER_TAGS and tag != "body" and not parent.article
        self._elements += 1
        return _Element(
            tag,
            max(
                parent.skip if parent.skip > override_level else _SkipReason.NO,
                _get_skip_reason(tag, attributes, bool(parent.article)),
            ),
            len(self._open) if tag in _BLOCK_TAGS else parent.block,
            self._elements if tag in _CONTAINER_TAGS else parent.container,
            parent.article or (self._elements if is_article else 0),
            parent.in_main or is_main,
            parent.in_link or (tag == "a" and "href" in attributes),
            (
                (*parent.path, (tag, attributes.get("class")))[:_MAX_PATH_DEPTH]
                if is_region
                else parent.path
            ),
        )

    def _close(self, tag: str) -> None:
        while True:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    def _end_line(self) -> None:
        if self._has_text:
            text = " ".join("".join(self._pieces).split())
            block = self._block
            context = (
                block.container,
                block.article,
                block.in_main,
                block.path,
                block.tag,
            )
            self.lines.append(Line(text, self._tags, self._link_chars, *context))
            self._tags = 0
        self._pieces, self._link_chars, self._has_text = [], 0, False


def _get_skip_reason(
    tag: str, attributes: dict[str, str], in_article: bool
) -> _SkipReason:
    """Return an element's skip reason. Page headers are skipped, but article headers are kept for their titles."""
    if tag in _BOILERPLATE_TAGS or (tag == "header" and not in_article):
        return _SkipReason.ELEMENT
    if attributes and tag not in ("html", "body", "main"):
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style", "")
        )
        if is_hidden or attributes.get("role") in _BOILERPLATE_ROLES:
            return _SkipReason.ELEMENT
        names = re.sub(
            r"(?<=[a-z])(?=[A-Z])",
            "-",
            f"{attributes.get('class', '')} {attributes.get('id', '')}",
        )
        words = set(
            re.findall("[a-z]+", _MODIFIER_CLASS_PATTERN.sub("", names.lower()))
        )
        if words & _BOILERPLATE_NAMES or ("header" in words and not in_article):
            return _SkipReason.NAME
    return _SkipReason.FORM if tag == "form" else _SkipReason.NO
