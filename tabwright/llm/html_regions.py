"""Expand a page's dense lines into the single span of text that forms its article."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Sequence
from itertools import accumulate

import numpy as np

from tabwright.llm.html_layout import LineContext, is_headline
from tabwright.llm.html_lines import HEADING_TAGS, Block, Page


class ArticleRegionSelector:
    """Selects the article from a page's ``dense_lines`` and per-line ``content_lengths`` (0 for boilerplate).

    Lines are identified by index. A container with a dense line counts as content and is selected in full, which
    preserves its headings and short paragraphs. The article starts in one such container and extends over those that
    follow. A part is never kept or dropped based on its size relative to the rest of the page.
    """

    def __init__(
        self,
        page: Page,
        contexts: Sequence[LineContext],
        content_lengths: np.ndarray,
        dense_lines: Sequence[int],
    ):
        self._page = page
        self._lines = page.lines
        self._settings = contexts
        self._sizes = content_lengths
        self._readable = np.flatnonzero(content_lengths).tolist()
        self._headlines = {
            idx for idx in self._readable if is_headline(page.lines[idx], page)
        }
        self._last_text = {
            self._box(idx): idx for idx in self._readable if self._is_text(idx)
        }
        self._upper_cluster = set(dense_lines)
        comment_containers = self._signed(self._upper_cluster)
        self._rely_on(
            [
                idx
                for idx in dense_lines
                if self._is_text(idx) and self._box(idx) not in comment_containers
            ]
        )
        self._menu_lines_before = [
            0,
            *accumulate(map(self._in_unmarked_menu, range(len(content_lengths)))),
        ]

    def _rely_on(self, dense_lines: list[int]) -> None:
        self._dense, self._content = dense_lines, {
            self._box(idx) for idx in dense_lines
        }
        self._chars_before = [0, *accumulate(self._sizes[dense_lines])]

    def _trusted(self, idx: int, start_line: int) -> bool:
        """Return whether a line has content and its boilerplate candidate, if any, wraps the article's start line."""
        candidate = self._settings[idx].doubt
        return self._sizes[idx] > 0 and (
            candidate is None or start_line in candidate.block.lines
        )

    def _tag(self, idx: int) -> str:
        return self._lines[idx].block.tag

    def _box(self, idx: int) -> Block:
        return self._settings[idx].container

    def _is_text(self, idx: int) -> bool:
        return self._tag(idx) not in HEADING_TAGS and not self._settings[idx].in_header

    def _is_page(self, block: Block) -> bool:
        return len(block.lines) == len(self._lines)

    def _dense_places(self, block: Block) -> range:
        return range(
            bisect_left(self._dense, block.first), bisect_left(self._dense, block.stop)
        )

    def _weight(self, block: Block) -> float:
        positions = self._dense_places(block)
        return self._chars_before[positions.stop] - self._chars_before[positions.start]

    def _in_unmarked_menu(self, idx: int) -> bool:
        return (
            self._lines[idx].link_chars > 0
            and not self._sizes[idx]
            and not self._settings[idx].furniture
        )

    def _without_menu(self, first: int, stop: int) -> bool:
        return self._menu_lines_before[first] >= self._menu_lines_before[stop]

    def _signed(self, dense_lines: set[int]) -> set[Block]:
        """Return likely user comments: sibling containers that each start with short bare text, such as an author name."""
        candidates = [
            block
            for block in self._last_text
            if self._lines[block.first].block is block
            and block.first not in dense_lines
        ]
        count_by_parent = Counter(
            block.parent for block in candidates if len(block.lines) > 1
        )
        headline_containers = {self._box(idx) for idx in self._headlines}
        return {
            block
            for block in candidates
            if count_by_parent[block.parent] > 1
            and block.parent not in headline_containers
        }

    def _home(self, start_line: int) -> Block:
        """Return the primary content block for a start line: its article, its own container, or the next dense one."""
        container, _, article, *_ = self._settings[start_line]
        if article and article.tag == "article":
            return article
        pos = bisect_left(self._dense, start_line)
        has_text = self._last_text.get(container, -1) >= start_line
        if container in self._content or pos == len(self._dense):
            return container
        next_dense = self._dense[pos]
        if next_dense in container.lines:
            return (
                container
                if self._last_text.get(container, -1) > next_dense
                and not self._is_page(container)
                else self._box(next_dense)
            )
        return (
            self._box(next_dense)
            if not has_text and self._without_menu(start_line, next_dense)
            else container
        )

    def _opening(self) -> int:
        """Return the article's most likely start line, scored on markup, headline and text density signals.

        Ties are broken by preferring a line outside any boilerplate candidate, then the most text, then the earliest.
        """

        def score_line(idx: int) -> tuple[int, bool, float, float]:
            primary = self._home(idx)
            in_article = self._settings[idx].article is not None
            headline = idx in self._headlines
            title_overlap = (
                self._sizes[idx]
                if headline and self._lines[idx].text in self._page.title
                else 0
            )
            markup_score = (
                3 * in_article
                + 2 * headline
                + (title_overlap > len(self._page.title) / 2)
            )
            density_score = (1 + (idx in primary.lines)) * (self._weight(primary) > 0)
            return (
                markup_score + density_score,
                self._settings[idx].doubt is None,
                self._weight(primary),
                title_overlap,
            )

        first_lines = {
            self._settings[idx].article: idx for idx in reversed(self._readable)
        }
        first_lines |= {self._box(idx): idx for idx in reversed(self._dense)}
        return max(sorted({*self._headlines, *first_lines.values()}), key=score_line)

    def _continuations(self, start_line: int, primary: Block) -> list[Block]:
        """Return the content containers after ``primary`` that share its headline or directly continue its text."""
        ancestor = primary
        while (
            ancestor.parent
            and (ancestor.lines == primary.lines or start_line not in ancestor.lines)
            and ancestor.tag != "main"
        ):
            ancestor = ancestor.parent
        shares_headline = ancestor.tag == "main" or start_line not in primary.lines
        continuations = {}
        is_lead_only = len(self._dense_places(primary)) < 2
        for pos in range(
            bisect_left(self._dense, primary.stop),
            bisect_left(self._dense, ancestor.stop),
        ):
            container = self._box(self._dense[pos])
            starts_dense = (
                self._dense[pos : pos + 2] == [container.first, container.first + 1]
                and len(container.lines) > 1
            )
            if ancestor.tag == "main" or self._without_menu(
                primary.stop, container.stop
            ):
                if shares_headline or (
                    starts_dense and (is_lead_only or not self._is_page(ancestor))
                ):
                    continuations[container] = True
        return list(continuations)

    def _grow(self, boundary: int, step: int, start_line: int) -> int:
        """Extend a boundary over adjacent body text in the direction of ``step``."""
        while (
            0 <= (idx := boundary + step) < len(self._lines)
            and self._trusted(idx, start_line)
            and self._tag(idx) != "div"
        ):
            boundary = idx
        return boundary

    def _edges(self, block: Block, start_line: int) -> tuple[int, int]:
        """Return a block's first and last line. If it spans the whole page, derive them from its dense lines."""
        if block.tag == "article" or not self._is_page(block):
            return block.first, block.stop - 1
        seed_lines = [idx for idx in self._dense if self._box(idx) is block] or [
            start_line
        ]
        return self._grow(seed_lines[0], -1, start_line), self._grow(
            seed_lines[-1], 1, start_line
        )

    def content(self) -> list[int]:
        """Return the article's line indices: its primary block, same-region containers, continuations and leading headings."""
        contexts = self._settings
        start_line = self._opening()
        prose_blocks = self._content | {self._lines[idx].block for idx in self._dense}
        self._rely_on([idx for idx in self._dense if self._trusted(idx, start_line)])
        primary = self._home(start_line)
        parts = (
            {primary}
            if primary.tag == "article"
            else {primary, *self._continuations(start_line, primary)}
        )
        regions = {context.region for context in contexts if context.container in parts}
        parts |= {
            self._box(idx) for idx in self._readable if contexts[idx].region in regions
        }
        boundaries = [
            start_line,
            *(boundary for part in parts for boundary in self._edges(part, start_line)),
        ]
        first, last = min(boundaries), max(boundaries)
        while (
            first
            and first not in self._headlines
            and self._sizes[first - 1]
            and self._tag(first - 1) in HEADING_TAGS
        ):
            first -= 1

        def is_article_line(idx: int) -> bool:
            container, _, _, candidate, _, in_header = contexts[idx]
            if not self._trusted(idx, start_line):
                return candidate.mild and candidate.block in prose_blocks
            if in_header:
                return self._tag(idx) in HEADING_TAGS or idx in self._upper_cluster
            # Low-density bare text in its own container is an ad or a label, unless the markup places it in the article.
            return (
                container in parts
                or container in self._content
                or self._lines[idx].block is not container
                or primary.tag == "article"
            )

        return [
            idx
            for idx in self._readable
            if first <= idx <= last and is_article_line(idx)
        ]
