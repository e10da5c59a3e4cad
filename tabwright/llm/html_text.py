"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

Per-line text-to-tag ratios are smoothed with a Gaussian kernel and split into two clusters by a threshold. The lines
in the upper cluster, the *dense* lines, determine the content regions. Each region is then selected in full, which
preserves the headings and short paragraphs that thresholding alone would drop. Links, and blocks marked up as menus,
ads or comments, do not count as text.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tabwright.llm.columns import null_to_empty
from tabwright.llm.html_layout import LineContext, is_headline, get_line_contexts
from tabwright.llm.html_lines import HEADING_TAGS, Page, parse_page
from tabwright.llm.html_regions import ArticleRegionSelector

SMOOTHING_SIGMA = 0.7
# This many characters per tag is clearly prose. Ratios are capped here so that long paragraphs cannot raise the threshold.
SATURATION_RATIO = 160.0
# A line is treated as a menu entry if links make up more than this fraction of its text.
MAX_LINK_DENSITY = 0.7


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Return the Gaussian-weighted moving average of ``values``."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return (np.convolve(values, kernel) / np.convolve(np.ones(len(values)), kernel))[
        radius:-radius
    ]


def two_means_threshold(values: np.ndarray) -> float:
    """Return the midpoint between the means of the two clusters that minimize within-cluster variance."""
    sorted_values = np.sort(values)
    if sorted_values[0] == sorted_values[-1]:
        return sorted_values[0]
    sizes = np.arange(1, len(sorted_values))
    prefix_sums = sorted_values.cumsum()
    lower_means = prefix_sums[:-1] / sizes
    upper_means = (prefix_sums[-1] - prefix_sums[:-1]) / sizes[::-1]
    best_split = np.argmax(sizes * sizes[::-1] * (upper_means - lower_means) ** 2)
    return min(
        (lower_means[best_split] + upper_means[best_split]) / 2, sorted_values[-1]
    )


def _content_lengths(page: Page, contexts: Sequence[LineContext]) -> np.ndarray:
    """Return the character count of each line, excluding boilerplate and link text."""
    lengths = np.zeros(len(page.lines))
    for idx, (line, context) in enumerate(zip(page.lines, contexts)):
        is_body_text = context.article is not None and (
            line.block.tag == "p" or line.block.tag in HEADING_TAGS
        )
        in_menu = line.link_chars > MAX_LINK_DENSITY * len(line.text) and not (
            is_body_text or is_headline(line, page)
        )
        if not (context.furniture or in_menu):
            lengths[idx] = max(len(line.text) - line.link_chars, 1)
    return lengths


def dense_lines(
    content_lengths: np.ndarray, tag_counts: Sequence[int], sigma: float
) -> list[int]:
    """Return the line indices in the upper cluster of smoothed ratios, excluding lines that qualify only after smoothing."""
    ratios = content_lengths / np.maximum(tag_counts, 1)
    smoothed = np.minimum(gaussian_smooth(ratios, sigma), SATURATION_RATIO).round(6)
    is_dense = np.minimum(smoothed, ratios.round(6)) >= two_means_threshold(smoothed)
    return np.flatnonzero(is_dense & (content_lengths > 0)).tolist()


def extract_main_text(html: str, sigma: float = SMOOTHING_SIGMA) -> str:
    """Return the text of a page's article in document order, one block per line."""
    page = parse_page(html)
    contexts = get_line_contexts(page)
    lengths = _content_lengths(page, contexts)
    if not lengths.any():
        return ""
    dense_indices = dense_lines(lengths, [line.tags for line in page.lines], sigma)
    return "\n".join(
        page.lines[idx].text
        for idx in ArticleRegionSelector(
            page, contexts, lengths, dense_indices
        ).content()
    )


def extract_text(
    pages: DataFrame,
    html: str = "html",
    output: str = "text",
    sigma: float = SMOOTHING_SIGMA,
) -> DataFrame:
    """Add or replace the ``output`` column with :func:`extract_main_text` of each complete page. Requires no shuffle.

    A null or empty page, or one without an article, produces an empty string. Malformed markup is parsed leniently,
    as in a browser, and plain text is treated as one block. Ties between equally large regions go to the first.
    Duplicate rows are preserved, and an empty input returns an empty DataFrame.
    """

    @arrow_udf("string")
    def extract_main_text_udf(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_main_text(page.as_py(), sigma) for page in pages], pa.string()
        )

    # Mark the UDF nondeterministic so the optimizer does not inline it into downstream filters and evaluate it twice.
    return pages.withColumn(
        output, extract_main_text_udf.asNondeterministic()(null_to_empty(html))
    )
