"""Split a page into lines of text with a streaming parser, counting the start tags for each line.

Pages are often served without line breaks, so a *line* is the text between two block boundaries.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Body text blocks, and their wrappers that do not start a new page region.
PROSE_TAGS = HEADING_TAGS | set(
    "p pre blockquote ul ol li dl dt dd figure figcaption address hgroup details summary".split()
)
TABLE_TAGS = frozenset("table caption thead tbody tfoot tr td th".split())
# Blocks that hold the boilerplate around an article.
BOILERPLATE_TAGS = frozenset("nav menu header footer aside dialog form".split())
BLOCK_TAGS = (
    PROSE_TAGS
    | TABLE_TAGS
    | BOILERPLATE_TAGS
    | set("html body main article section div center fieldset".split())
)
# Elements whose content is not rendered as text, and void elements, which have no content.
NON_CONTENT_TAGS = frozenset(
    "title script style noscript template svg canvas iframe object video audio select textarea button label".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Inline formatting and generic wrappers should not lower a line's text-to-tag ratio.
UNCOUNTED_TAGS = frozenset(
    "b i u s em strong mark small sub sup code abbr cite q div section article main".split()
)
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr"},
}
_LIST_TAGS = frozenset("ul ol menu dl table".split())

_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# No code point has this many digits, and Python raises when parsing very long integers.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False, slots=True)
class Block:
    """A block element spanning lines ``first`` to ``stop`` (exclusive). ``names`` holds its class, id and role."""

    tag: str
    classes: str
    id: str
    names: str
    parent: Block | None
    first: int = 0
    stop: int = 0

    @property
    def lines(self) -> range:
        return range(self.first, self.stop)


class Line(NamedTuple):
    text: str
    link_chars: int
    tags: int
    block: Block


class Page(NamedTuple):
    """A parsed page: its title, its blocks (parents before children) and its visible lines."""

    title: str
    blocks: list[Block]
    lines: list[Line]


class _OpenElement(NamedTuple):
    """An open element and the parser state for the text inside it."""

    tag: str
    block: Block
    unseen: bool
    linked: bool
    items: frozenset[str]


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self._title = ""
        self._blocks = [Block("html", "", "", "", None)]
        self._lines = []
        self._open = [_OpenElement("", self._blocks[0], False, False, frozenset())]
        self._open_tags = Counter()
        self._pieces = []
        self._link_chars = 0
        self._tags = 0

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self._lines.append(
                Line(
                    text,
                    min(self._link_chars, len(text)),
                    self._tags,
                    self._open[-1].block,
                )
            )
            self._tags = 0
        self._pieces, self._link_chars = [], 0

    def _close(self, tag: str) -> None:
        """Close the innermost element with this tag, and any unclosed elements inside it."""
        remaining = self._open_tags[tag] - 1
        while self._open_tags[tag] > max(remaining, 0):
            if self._open[-1].tag in BLOCK_TAGS and not self._open[-1].unseen:
                self._end_line()
                self._open[-1].block.stop = len(self._lines)
            self._open_tags[self._open.pop().tag] -= 1

    def handle_starttag(self, tag, attrs):
        self._tags = 0 if tag == "body" else self._tags + (tag not in UNCOUNTED_TAGS)
        if (tag in BLOCK_TAGS or tag in ("br", "hr")) and not self._open[-1].unseen:
            self._end_line()
        if tag in VOID_TAGS:
            return
        if (
            tag in BLOCK_TAGS
            and self._open[-1].block.tag == "p"
            and not self._open[-1].unseen
        ):
            self._close("p")
        for implied_tag in self._open[-1].items & _IMPLIED_END_TAGS.get(tag, set()):
            self._close(implied_tag)
        parent = self._open[-1]
        attr_map = {name: value or "" for name, value in attrs}
        block = parent.block
        if tag in BLOCK_TAGS:
            names = " ".join(filter(None, map(attr_map.get, ("class", "id", "role"))))
            block = Block(
                tag,
                attr_map.get("class", ""),
                attr_map.get("id", ""),
                names,
                block,
                len(self._lines),
            )
            self._blocks.append(block)
        hidden = tag not in ("html", "body") and (
            "hidden" in attr_map
            or _HIDDEN_STYLE_PATTERN.search(attr_map.get("style", ""))
        )
        is_invisible = parent.unseen or tag in NON_CONTENT_TAGS or bool(hidden)
        open_items = (
            frozenset()
            if tag in _LIST_TAGS
            else parent.items | {tag} if tag in _IMPLIED_END_TAGS else parent.items
        )
        # A fragment link in a heading is an in-page anchor, so it does not count as a link.
        is_link = (
            tag == "a"
            and "href" in attr_map
            and not (block.tag in HEADING_TAGS and attr_map["href"].startswith("#"))
        )
        self._open.append(
            _OpenElement(tag, block, is_invisible, parent.linked or is_link, open_items)
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag):
        self._close(tag)

    def handle_data(self, data):
        if not self._open[-1].unseen:
            self._pieces.append(data)
            self._link_chars += (
                len(" ".join(data.split())) if self._open[-1].linked else 0
            )
        elif self._open[-1].tag == "title":
            self._title = self._title or " ".join(data.split())

    def page(self) -> Page:
        self.close()
        self._end_line()
        for unclosed in self._open:
            unclosed.block.stop = len(self._lines)
        return Page(self._title, self._blocks, self._lines)


def parse_page(html: str) -> Page:
    """Parse a complete HTML page, decoding character references and collapsing whitespace."""
    parser = _LineParser()
    # Browsers treat "<![" as the start of a comment, whereas HTMLParser would raise on most occurrences.
    parser.feed(
        _OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html).replace(
            "<![", "<! ["
        )
    )
    return parser.page()
