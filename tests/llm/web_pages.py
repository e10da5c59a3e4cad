"""Generate synthetic web pages with ground-truth article text."""

import random

from tests.llm.support import random_text

STYLES = ("semantic", "named", "meaningless", "bare", "table")
_SEMANTIC_TAGS = {
    "header": "header",
    "menu": "nav",
    "post": "article",
    "sidebar": "aside",
    "footer": "footer",
}


def random_page(seed, style):
    """Return an HTML page in the given markup style and the text blocks of its article."""
    rng = random.Random(seed)

    def random_words(min_words, max_words):
        return random_text(rng.random(), rng.randint(min_words, max_words))

    def render_section(role, content):
        if style == "semantic" and role in _SEMANTIC_TAGS:
            return f"<{_SEMANTIC_TAGS[role]}>{content}</{_SEMANTIC_TAGS[role]}>"
        if style == "table" and role in _SEMANTIC_TAGS:
            return f"<table><tr><td>{content}</td></tr></table>"
        css_class = {
            "semantic": role,
            "named": role,
            "meaningless": f"x{random_text(role, 1)}",
        }.get(style)
        return (
            f'<div class="{css_class}">{content}</div>'
            if css_class
            else f"<div>{content}</div>"
        )

    def render_links():
        return f"<ul>{''.join(f'<li><a href=/{i}>{random_words(1, 6)}</a></li>' for i in range(rng.randint(3, 9)))}</ul>"

    def maybe_include(markup):
        return markup if rng.random() < 0.6 else ""

    blocks = [("h1", random_words(3, 9)), ("p", random_words(25, 120))]
    for tag in rng.choices(
        ["p", "h2", "li", "blockquote"], [7, 1, 1, 1], k=rng.randint(0, 12)
    ):
        blocks.append(
            (tag, random_words(2, 120) if tag == "p" else random_words(2, 12))
        )

    def render_block(tag, text):
        first, _, rest = text.partition(" ")
        prefix = (
            rng.choice([first, first, f"<b>{first}</b>", f"<a href=/>{first}</a>"])
            if len(rest) > 40
            else first
        )
        return (
            f"<ul><li>{prefix} {rest}</li></ul>"
            if tag == "li"
            else f"<{tag}>{prefix}\n {rest}</{tag}>"
        )

    comments = (
        render_section(
            "comment", f"<b>{random_words(1, 2)}</b><p>{random_words(5, 70)}</p>"
        )
        for _ in range(rng.randint(1, 8))
    )
    main = render_section("post", "".join(render_block(*block) for block in blocks))
    main += maybe_include(
        render_section("comments", f"<h3>{random_words(1, 2)}</h3>{''.join(comments)}")
    )
    columns = [
        main,
        maybe_include(
            render_section(
                "sidebar",
                f"<h3>{random_words(1, 3)}</h3><p>{random_words(5, 40)}</p>{render_links()}",
            )
        ),
    ]
    parts = [
        f"<html><head><title>{blocks[0][1]} | Site</title><script>track()</script></head><body>",
        render_section("header", f"<h2>Site</h2><p>{random_words(2, 8)}</p>"),
        render_section("menu", render_links()),
        maybe_include(
            render_section(
                "notice", f"<p>{random_words(15, 45)}</p><button>OK</button>"
            )
        ),
        maybe_include(render_section("advert", random_words(4, 20))),
        render_section("columns", "".join(rng.sample(columns, 2))),
        maybe_include(f"<form><p>{random_words(5, 20)}</p><input></form>"),
        render_section(
            "footer", f"<p>{random_words(5, 40)}</p>{maybe_include(render_links())}"
        ),
    ]
    return "".join(parts), [text for _, text in blocks]
