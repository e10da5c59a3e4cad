"""Tests for main text extraction, using a synthetic article in several page layouts and malformed HTML."""

import html
import math
import random
import re
from statistics import fmean, pvariance

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tabwright.llm import html_text
from tabwright.llm.html_text import (
    SATURATION_RATIO,
    dense_lines,
    extract_text,
    extract_main_text,
    gaussian_smooth,
    two_means_threshold,
)
from tabwright.llm.queries import page_texts
from tabwright.llm.tables import read_corpus
from tests.llm.support import (
    collect_multiset,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.llm.web_pages import STYLES, random_page

BLOCKS = [
    "The headline",
    random_text(1, 60),
    "Short.",
    "A subheading",
    random_text(2, 90),
    "first item",
    "second item",
    "End.",
]
ARTICLE_START_HTML = "<h1>{}</h1><p>{}</p><p>{}</p>".format(*BLOCKS)
ARTICLE_END_HTML = "<h2>{}</h2><p>{}</p><ul><li>{}<li>{}</ul><p>{}</p>".format(
    *BLOCKS[3:]
)
LINKS_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{i}">{random_text(i, 2)}</a></li>' for i in range(8))
    + "</ul>"
)
OTHER = random_text(3, 200)
BRIEF = random_text(4, 9)
COMMENTS_HTML = "".join(
    f'<div class="k"><b>{random_text(i, 1)}</b><p>{random_text(i, 200)}</p></div>'
    for i in range(5, 9)
)
HTML_FRAGMENTS = "<p> </p> <li> <td> </table> <nav> <a href> <![ <!-- --> <? < &# <svg/> <div> </div> <h1> <article> <title> x"

LAYOUTS = {
    "semantic": f"""<html><head><title>Site</title><style>p {{}}</style><script>x = "<p>{OTHER}</p>"</script></head>
        <body><header><h1>Site</h1>{BRIEF}</header><nav>{LINKS_HTML}</nav><main><article>{ARTICLE_START_HTML}<aside>{OTHER}</aside>{ARTICLE_END_HTML}
        <footer>{BRIEF}</footer></article><section id="comments"><article><p>{OTHER}</p></article></section></main>
        <form><label>Mail</label><input><p>{OTHER}</p></form><footer><p>{OTHER}</p></footer></body></html>""",
    "classes": f"""<body class="nav-open"><div class="cookieNotice"><p>{OTHER}</p></div><div id="top-menu">{LINKS_HTML}</div>
        <div class="post has-sidebar">{ARTICLE_START_HTML}<div class="ad_slot">{OTHER}</div>{ARTICLE_END_HTML}</div>
        <div class="comment-list"><div><p>{OTHER}</p></div></div><div role="contentinfo">{OTHER}</div>""",
    "no hints": f"""<div>{LINKS_HTML}</div><div><span><b>{BRIEF}</b></span></div><div>{ARTICLE_START_HTML}{ARTICLE_END_HTML}</div>
        <div><h3>More</h3>{LINKS_HTML}<p>{BRIEF}</p></div><div>{BRIEF} <a href="/">Imprint</a></div>""",
    "sections": f'<div>{LINKS_HTML}</div><div><div class="c1">{ARTICLE_START_HTML}</div><div class="c1">{ARTICLE_END_HTML}</div></div><p>{BRIEF}',
    "table": f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_START_HTML}{ARTICLE_END_HTML}<td><p>{BRIEF}<tr><td>{BRIEF}</table>",
    "line breaks": f"<div>{LINKS_HTML}</div><div>{'<br><br>'.join(BLOCKS)}</div><div>{BRIEF}</div>",
    "inside a form": f"<form><div>{LINKS_HTML}</div><div>{ARTICLE_START_HTML}<p hidden>{OTHER}</p>{ARTICLE_END_HTML}</div><p>{BRIEF}</p></form>",
    "own header": f"""<article><header><h1>{BLOCKS[0]}</h1><p>By someone</p></header><div><p>{BLOCKS[1]}<p>{BLOCKS[2]}
        </div><!-- {OTHER} -->{ARTICLE_END_HTML}</article><div><p>{OTHER}</p></div>""",
    "meaningless classes": f"""<div class="a"><h1>Site</h1><p>{BRIEF}</p></div><div class="b">{LINKS_HTML}</div>
        <div class="c"><p>{OTHER}</p></div><div class="d"><div class="e">{ARTICLE_START_HTML}<div class="f">{BRIEF}</div>{ARTICLE_END_HTML}</div>
        <div class="g">{COMMENTS_HTML}</div></div><div class="h"><p>{OTHER}</p></div>""",
    "headline by title": f"""<title>{BLOCKS[0]} | Site</title><div><h1>Site</h1>{LINKS_HTML}</div>
        <div>{ARTICLE_START_HTML.replace("h1>", "h2>")}{ARTICLE_END_HTML}</div><div><h3>About</h3><p>{OTHER}</p></div>""",
    "headline apart": f"""<div>{LINKS_HTML}</div><div><h1>{BLOCKS[0]}</h1><div class="share">{LINKS_HTML}</div>
        <div class="x"><p>{BLOCKS[1]}<p>{BLOCKS[2]}</div><div class="y">{ARTICLE_END_HTML}</div></div><div>{COMMENTS_HTML}</div>""",
    "columns": f"""<div>{LINKS_HTML}</div><div class="col"><div>{ARTICLE_START_HTML}</div></div><div class="z">{BRIEF}</div>
        <div class="col"><div>{ARTICLE_END_HTML}</div></div><div>{BRIEF}</div>""",
    "divisions as paragraphs": f"<div>{LINKS_HTML}</div><div><div>{'</div><div>'.join(BLOCKS)}</div></div><p>{BRIEF}</p>",
    "flat": f"<body><p>{BRIEF}</p>{LINKS_HTML}<div>{BRIEF}</div>{ARTICLE_START_HTML}{ARTICLE_END_HTML}<div>{LINKS_HTML}</div><p>{BRIEF}</p></body>",
    "named header": f"""<div class="site-header"><h1>Site</h1></div><div><div class="entry-header"><h1>{BLOCKS[0]}</h1>
        <p>By someone</p></div><div class="text"><p>{BLOCKS[1]}<p>{BLOCKS[2]}{ARTICLE_END_HTML}</div></div><p>{BRIEF}</p>""",
    "compound names": f"""<div class="cookie-law-info"><p>{OTHER}</p></div><div>{ARTICLE_START_HTML}
        <div class="dfp-ad"><p>{OTHER}</p></div>{ARTICLE_END_HTML}<div id="comment-thread"><h3>Talk</h3><p>{OTHER}</p></div></div>
        <div class="side"><p>{OTHER}<p>{OTHER}</div>""",
    "flat with hints": f"""{LINKS_HTML}{ARTICLE_START_HTML}<div class="promo-card"><p>{OTHER}</p></div>{ARTICLE_END_HTML}
        <div class="related-stories"><h3>More</h3><p>{OTHER}</p></div><div id="legal"><p>{OTHER}</p></div>""",
    "nested articles": f"<article>{ARTICLE_START_HTML}{ARTICLE_END_HTML}<section><article><p>{OTHER}</p></article></section></article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_every_layout(layout):
    assert extract_main_text(LAYOUTS[layout]).split("\n") == BLOCKS


@pytest.mark.parametrize(
    "dense", [np.flatnonzero, lambda _: np.zeros(0, int)], ids=["every line", "no line"]
)
def test_extraction_depends_on_density_clustering(monkeypatch, dense):
    monkeypatch.setattr(
        html_text, "dense_lines", lambda sizes, *_: dense(sizes).tolist()
    )
    assert any(
        extract_main_text(page).split("\n") != BLOCKS for page in LAYOUTS.values()
    )


@pytest.mark.parametrize("wrapper", ['div class="content-sidebar-wrap"', "form", "div"])
@pytest.mark.parametrize("heading", ["h1", "h2"])
@pytest.mark.parametrize("rest", ["<footer>{}</footer>", "<div>{}</div>"])
@pytest.mark.parametrize("words", [5, 40])
def test_extracts_short_article_despite_long_boilerplate(wrapper, heading, rest, words):
    article = (
        f"<article><{heading}>Title</{heading}><p>{random_text(1, words)}</p></article>"
    )
    page = f"<{wrapper}>{article}</{wrapper.split()[0]}>{rest.format(f'<p>{OTHER}</p>' * 20)}"
    assert extract_main_text(page).split("\n") == ["Title", random_text(1, words)]


@pytest.mark.parametrize("wrapper", ['div class="content-sidebar-wrap"', "form"])
def test_extracts_article_without_h1_from_boilerplate_wrapper(wrapper):
    page = f"<{wrapper}><div>{LINKS_HTML}</div><div>{ARTICLE_START_HTML.replace('h1>', 'h2>')}{ARTICLE_END_HTML}</div></{wrapper.split()[0]}>{BRIEF}"
    assert extract_main_text(page).split("\n") == BLOCKS


@pytest.mark.parametrize("outer", ["article", "div"])
@pytest.mark.parametrize(
    "part",
    [
        *(
            f'<section id="{name}"><h2>Part</h2><p>{{}}</p></section>'
            for name in ("discussion", "search", "cookies")
        ),
        *(
            f'<div id="{name}"><h2>Part</h2><p>{{}}</p></div>'
            for name in ("binary-search", "side-effects")
        ),
        '<div class="related-work"><h2>Part</h2><p>{}</p></div>',
        '<h2>Part</h2><p class="legal-analysis">{}</p>',
        '<h2><a href="#part">Part</a></h2><p>{}</p>',
        '<h2>Part</h2><div class="quote">{}</div>',
        f'<h2>Part</h2><form><h3>Join</h3><p>{OTHER}</p></form><div class="ad-box"><p>{OTHER}</p></div><p>{{}}</p>',
    ],
    ids=lambda part: part[:30],
)
def test_keeps_article_sections_that_resemble_boilerplate(outer, part):
    page = f"<div>{LINKS_HTML}</div><{outer}>{ARTICLE_START_HTML}{part.format(random_text(9, 60))}{ARTICLE_END_HTML}</{outer}><p>{BRIEF}</p>"
    assert extract_main_text(page).split("\n") == [
        *BLOCKS[:3],
        "Part",
        random_text(9, 60),
        *BLOCKS[3:],
    ]


def test_keeps_lead_paragraph_and_drops_byline_in_article_header():
    page = f"<article><header><h1>Title</h1><p>{random_text(9, 25)}</p><p>By someone</p></header>{ARTICLE_END_HTML}</article>"
    assert extract_main_text(page).split("\n") == [
        "Title",
        random_text(9, 25),
        *BLOCKS[3:],
    ]


def test_selects_first_region_on_tie():
    first = "aa " * 50 + "end"
    second = "bb " * 50 + "end"
    assert (
        extract_main_text(
            f"{LINKS_HTML}<div><p>{first}</p></div>{LINKS_HTML}<div><p>{second}</p></div>{LINKS_HTML}"
        )
        == first
    )


@pytest.mark.parametrize("wrappers", [0, 2])
@pytest.mark.parametrize(
    "start", ["<div class=a><h1>Title</h1>", "<h1>Title</h1><div class=a>"]
)
def test_extracts_full_article_split_across_dissimilar_containers(start, wrappers):
    paragraphs = [random_text(i, 90 - 10 * i) for i in range(4)]
    first, second = (
        "<p>" + "<p>".join(half) for half in (paragraphs[:2], paragraphs[2:])
    )
    second = "<div class=w>" * wrappers + second + "</div>" * wrappers
    page = f"{LINKS_HTML}<div>{start}{first}</div><div class=b>{BRIEF}</div><div class=c>{second}</div><div>{COMMENTS_HTML}"
    assert extract_main_text(page).split("\n") == ["Title", *paragraphs]


@pytest.mark.parametrize(
    "layout",
    [
        "<main><h1>Title</h1><div class=a>{body}</div><div class=c>{closing}</div></main>",
        "<main><div class=a><h1>Title</h1>{body}</div><div class=c>{closing}</div></main>",
        "<body><h1>Title</h1><div class=a>{body}</div><div class=c>{closing}</div>{advert}</body>",
        "{links}<div><h1>Title</h1><div class=a>{body}</div>{advert}<div class=c>{closing}</div><div>{remarks}",
        "{links}<div><div class=a><h1>Title</h1>{body}</div>{advert}<div class=c>{closing}</div><div>{remarks}",
        "{links}<div class=a><h1>Title</h1>{body}<div class=c>{closing}</div>{advert}</div>",
    ],
    ids=[
        "main",
        "main with inner headline",
        "body",
        "headline above",
        "inner headline",
        "nested",
    ],
)
@pytest.mark.parametrize("times", [10, 100])
def test_keeps_closing_section_regardless_of_body_length(layout, times):
    paragraphs = [random_text(i, 40) for i in range(2 * times + 2)]
    body, closing = (
        "".join(f"<p>{text}</p>" for text in section)
        for section in (paragraphs[:-2], paragraphs[-2:])
    )
    page = layout.format(
        body=body,
        closing=closing,
        links=LINKS_HTML,
        advert=f"<div class=b>{BRIEF}</div>",
        remarks=COMMENTS_HTML,
    )
    assert extract_main_text(page).split("\n") == ["Title", *paragraphs]


@pytest.mark.parametrize("style", STYLES)
def test_exact_match_rate_on_random_pages(style):
    pages = [random_page(f"unseen {i}", style) for i in range(200)]
    assert (
        sum(extract_main_text(page).split("\n") == blocks for page, blocks in pages)
        >= 196
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p> a&amp;b &lt;i&gt;\n\t&#233;&#x1D4B3;  <b>bo</b>ld <a href=x>link</a> </p>",
            "a&b <i> é𝒳 bold link",
        ),
        ("plain &amp;amp; text", "plain &amp; text"),
        ("</div></p><p><b>never closed<p>second", "never closed\nsecond"),
        (f"<p>&#{'9' * 5000};</p>", "\ufffd"),
        ("<div>" * 20_000 + "deep", "deep"),
        (f"<nav>{LINKS_HTML}</nav><footer>{OTHER}</footer>", ""),
    ],
    ids=["references", "plain", "unclosed", "endless reference", "deep", "no article"],
)
def test_handles_edge_case_markup(page, text):
    assert extract_main_text(page) == text


@given(st.lists(st.sampled_from(HTML_FRAGMENTS.split())))
def test_arbitrary_markup_yields_whitespace_normalized_lines(fragments):
    text = extract_main_text(" ".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_smoothing_and_clustering():
    assert gaussian_smooth(np.full(2, 3.0), 1.0) == pytest.approx([3, 3])
    assert gaussian_smooth(np.eye(13)[6], 1.0)[5:8] == pytest.approx(
        [0.242, 0.399, 0.242], abs=1e-3
    )
    assert two_means_threshold(np.array([0.0, 11, 1, 9, 2])) == 5.5


def test_dense_lines_matches_reference():
    for seed in range(200):
        rng = random.Random(seed)
        num_lines, sigma = rng.randint(2, 30), rng.choice([0.7, 1.0, 2.0])
        sizes = [
            rng.choice([0, rng.randint(1, 60), rng.randint(1, 900)])
            for _ in range(num_lines)
        ]
        tag_counts = [rng.randrange(6) for _ in sizes]
        ratios, smoothed = [
            size / max(tag_count, 1) for size, tag_count in zip(sizes, tag_counts)
        ], []
        for line in range(num_lines):
            window = [
                i for i in range(num_lines) if abs(i - line) <= math.ceil(3 * sigma)
            ]
            weights = [math.exp(-(((i - line) / sigma) ** 2) / 2) for i in window]
            smoothed.append(
                min(fmean([ratios[i] for i in window], weights), SATURATION_RATIO)
            )
        splits = (
            (sorted(smoothed)[:cut], sorted(smoothed)[cut:])
            for cut in range(1, num_lines)
        )
        threshold = fmean(
            map(
                fmean,
                min(
                    splits,
                    key=lambda split: sum(
                        len(cluster) * pvariance(cluster) for cluster in split
                    ),
                ),
            )
        )
        expected = [
            i
            for i in range(num_lines)
            if sizes[i] and min(smoothed[i], ratios[i]) >= threshold
        ]
        assert dense_lines(np.array(sizes, float), tag_counts, sigma) == expected


def test_handles_edge_case_rows(spark):
    paragraphs = [random_text(i, 50) for i in range(3000)]
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>twice"),
        (None, "<p>twice"),
        (3, "<p>".join(paragraphs)),
    ]
    pages_df = with_conflicting_columns(
        table(spark, rows, "page_id BIGINT, html STRING")
    ).selectExpr("*", "1 AS text")
    expected = {
        (1, ""): 1,
        (2, ""): 1,
        (None, "twice"): 2,
        (3, "\n".join(paragraphs)): 1,
    }
    assert (
        collect_multiset(extract_text(pages_df).select("page_id", "text")) == expected
    )
    assert (
        extract_text(pages_df).columns == pages_df.columns
        and extract_text(pages_df.limit(0)).isEmpty()
    )


def test_page_texts_returns_article_element_text(spark, medium_dir):
    expected = {}
    for page in read_corpus(spark, medium_dir, "pages").collect():
        blocks = re.split(
            "<[^>]*>",
            re.search("<article>(.*)</article>", page.html, re.DOTALL).group(1),
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected[page.page_id, page.url, text, len(text)] = 1
    assert collect_multiset(page_texts(spark, medium_dir)) == expected
