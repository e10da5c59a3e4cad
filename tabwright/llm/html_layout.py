"""Derive each line's layout context from the markup: the region it belongs to and whether it is boilerplate."""

from __future__ import annotations

import re
from collections.abc import Iterable
from typing import NamedTuple

from tabwright.llm.html_lines import (
    BOILERPLATE_TAGS,
    HEADING_TAGS,
    PROSE_TAGS,
    TABLE_TAGS,
    Block,
    Line,
    Page,
)

# A class, id or role marks a block as boilerplate if it contains one of these words and otherwise only layout words.
# Combined with any other word, it only makes the block a boilerplate candidate.
BOILERPLATE_WORDS = frozenset("""
    nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar
    header masthead banner footer contentinfo byline sidebar aside complementary widget
    notice cookie consent gdpr dialog modal popup newsletter subscribe signup login
    ad ads advert adverts advertisement sponsor sponsored promo comment comments commentlist
    """.split())
# These words describe a passage's topic as often as they indicate boilerplate, so they are only a weak signal.
AMBIGUOUS_WORDS = frozenset("""
    search side related recommended trending share sharing social copyright legal cookies alert advertising
    discussion reply replies responses
    """.split())
LAYOUT_WORDS = frozenset("""
    site page main article entry post posts story user reader top bottom left right inline primary secondary
    area bar block body box buttons container item links list panel section slot text unit wrap wrapper
    """.split())
_HINT_WORDS = BOILERPLATE_WORDS | AMBIGUOUS_WORDS
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_ARTICLE_PART_PATTERN = re.compile("article|entry|post|story", re.IGNORECASE)
_PAGE_HEADER_WORDS = frozenset({"header", "masthead", "banner", "topbar", "navbar"})


class BoilerplateCandidate(NamedTuple):
    """A form, or a block whose name suggests boilerplate. It may still wrap the article or, if ``mild``, be part of it."""

    block: Block
    mild: bool


class LineContext(NamedTuple):
    """A line's position in the page layout.

    ``container`` is the layout block enclosing its paragraph. Containers with the same path of tags and classes, such
    as the sections of one text, share a ``region``. ``article`` is the nearest ``article`` or ``main`` element, and
    ``doubt`` is the nearest boilerplate candidate. ``furniture`` flags definite boilerplate, and ``in_header`` flags
    the article's own header.
    """

    container: Block
    region: int = 0
    article: Block | None = None
    doubt: BoilerplateCandidate | None = None
    furniture: bool = False
    in_header: bool = False


def is_headline(line: Line, page: Page) -> bool:
    """Return whether a line is an ``h1``, or a heading that appears in the page title."""
    return line.block.tag == "h1" or (
        line.block.tag in HEADING_TAGS and line.text in page.title
    )


def _tokenize_name(text: str) -> set[str]:
    return {word.lower() for word in _NAME_WORD_PATTERN.findall(text)}


def _get_boilerplate_words(block: Block, page: Page) -> tuple[set[str], set[str]]:
    """Return the words that explicitly mark a block as boilerplate, and those that only hint at it.

    A name that is a section's id, or whose words all appear in the block's heading, describes the topic and does not
    count as a hint.
    """
    first_line = page.lines[block.first]
    explicit = set()
    hints = set()
    topic = (
        _tokenize_name(first_line.text)
        if first_line.block.tag in HEADING_TAGS
        else set()
    )
    for name in block.names.split():
        words = _tokenize_name(name) - LAYOUT_WORDS
        if words <= BOILERPLATE_WORDS:
            explicit |= words
        elif not (words <= topic or (block.tag == "section" and name == block.id)):
            hints |= words & _HINT_WORDS
    return explicit, hints


def _with_ancestors(blocks: Iterable[Block]) -> set[Block]:
    """Return the given blocks and all their ancestors."""
    visited = set()
    for block in blocks:
        while block and block not in visited:
            visited.add(block)
            block = block.parent
    return visited


def _is_paragraph(block: Block, has_child_blocks: bool) -> bool:
    """Return whether a block is part of the body text. A table cell with child blocks is treated as layout."""
    if block.tag == "div":
        return not has_child_blocks and not block.names and len(block.lines) == 1
    return block.tag in PROSE_TAGS or (
        block.tag in TABLE_TAGS and not (block.tag == "td" and has_child_blocks)
    )


def _container_signature(block: Block, parent_container: Block) -> str | Block:
    """Return the key that groups containers into a region. A classless container is unique unless it is only a wrapper."""
    is_groupable = (
        block.classes or block.tag == "section" or block.lines == parent_container.lines
    )
    return (
        f"{block.tag} {block.classes}"
        if is_groupable and block.tag != "article"
        else block
    )


def get_line_contexts(page: Page) -> list[LineContext]:
    """Return the context of each line. Wrappers around the article are never boilerplate, regardless of their names."""
    with_headline = _with_ancestors(
        line.block for line in page.lines if is_headline(line, page)
    )
    wrappers = _with_ancestors(
        b
        for b in page.blocks
        if b.tag in ("main", "body") or (b.tag == "article" and b in with_headline)
    )
    with_heading = _with_ancestors(
        block
        for block in page.blocks
        if block.tag in HEADING_TAGS or block.tag == "article"
    )
    parents = {block.parent for block in page.blocks}
    region_ids = {}
    contexts = {page.blocks[0]: LineContext(page.blocks[0])}
    for block in page.blocks[1:]:
        container, region, article, candidate, is_boilerplate, in_header = contexts[
            block.parent
        ]
        check_names = block.names and block.lines and block.tag not in HEADING_TAGS
        words, hints = (
            _get_boilerplate_words(block, page) if check_names else (set(), set())
        )
        words = (
            (words | hints) & _PAGE_HEADER_WORDS if block in with_headline else words
        )
        if block.tag in BOILERPLATE_TAGS:
            (hints if block.tag == "form" and block in with_heading else words).add(
                block.tag
            )
        if hints and block not in wrappers:
            candidate = BoilerplateCandidate(block, mild=hints <= AMBIGUOUS_WORDS)
        is_article_header = words == {"header"} and bool(
            article or _ARTICLE_PART_PATTERN.search(block.names)
        )
        # Per the HTML standard, a nested article is a comment on the outer article.
        is_comment = (
            article in with_headline
            and block not in with_headline
            and block.tag == article.tag == "article"
        )
        if not _is_paragraph(block, block in parents):
            container, region = block, region_ids.setdefault(
                (region, _container_signature(block, container)), len(region_ids) + 1
            )
        contexts[block] = LineContext(
            container,
            region,
            block if block.tag in ("article", "main") else article,
            None if is_article_header else candidate,
            is_boilerplate
            or is_comment
            or (bool(words) and not is_article_header and block not in wrappers),
            in_header or is_article_header,
        )
    return [contexts[line.block] for line in page.lines]
