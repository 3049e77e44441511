"""Generate synthetic HTML pages for training the block classifier when no labelled data is available.

The handwritten templates below use three markup styles: HTML5 landmarks, descriptive class names, and anonymous
containers. Every word of main content is `MAIN_WORD`, which labels its block; the classifier never sees the words.
"""

import random
import re

MAIN_WORD = "story"

# `{main 5-9}` expands to 5 to 9 words of main content, and `{other 5-9}` to 5 to 9 words of boilerplate.
_PLACEHOLDER_PATTERN = re.compile(r"\{(main|other) (\d+)-(\d+)\}")
_ANONYMOUS = 2
_LINK = '<a href="#">{other 1-3}</a>'
_LINKS = "<ul>" + '<li><a href="#">{other 1-8}</a></li>' * 3 + "</ul>"
_LINK_ROW = f"<p>{_LINK} {_LINK} {_LINK}</p>"
# These short lines have no container, so only neighbouring blocks identify them as boilerplate.
_BARE_PARTS = [
    _LINKS,
    _LINK_ROW,
    "<h3>{other 1-3}</h3>" + _LINKS,
    _LINK_ROW + "<p>{other 2-12}</p>" + _LINK_ROW,
]
_COMMENT = "<div><div>" + _LINK + " {other 2-4}</div><p>{other 3-70}</p></div>"

# Boilerplate components, as (HTML5 element, class name, content templates).
_HEADER = (
    "header",
    "header",
    [
        "<h1>" + _LINK + "</h1><p>{other 3-10}</p>",
        "<h1>{other 1-4}</h1>",
        "{other 1-6}",
    ],
)
_MENU = ("nav", "menu", [_LINKS, " | ".join([_LINK] * 4)])
_NOTICE = (
    "dialog",
    "cookie-notice",
    ["<p>{other 8-50} " + _LINK + "</p>", "{other 8-40}"],
)
_ADVERT = (
    "aside",
    "ad",
    ["{other 1-40}", '<a href="#">{other 4-15}</a>', "<p>{other 5-30}</p>"],
)
_SIDEBAR = (
    "aside",
    "sidebar",
    [
        "<h3>{other 1-3}</h3>" + _LINKS,
        "<h3>{other 1-3}</h3><p>{other 10-60}</p>" + _LINKS,
    ],
)
_COMMENTS = (
    "section id=comments",
    "comments",
    ["<h2>{other 1-3}</h2>" + _COMMENT * count for count in (1, 3)],
)
_FORM = (
    "form",
    "newsletter",
    [
        "<p>{other 4-20}</p><label>{other 1-3}</label><input><button>{other 1-2}</button>"
    ],
)
_FOOTER = (
    "footer",
    "footer",
    ["{other 3-30}", "<p>{other 5-40}</p>" + _LINKS, "{other 2-8} " + _LINK],
)
_TEASERS = (
    '<article><h3><a href="#">{other 4-9}</a></h3><p>{other 5-15}</p></article>' * 2
)

_PARAGRAPHS = ["<p>{main 25-200}</p>", "<p>{main 8-40}</p>", "<p>{main 1-8}</p>"]
_OTHER_MAIN_PARTS = [
    '<p>{main 2-40} <a href="#">{main 1-6}</a> {main 2-40}</p>',
    '<p>{main 2-4} <a href="#">{main 2-6}</a></p>',
    "<h2>{main 1-8}</h2><p>{main 10-90}</p>",
    "<section><h2>{main 1-8}</h2><p>{main 10-90}</p></section>",
    "<ul><li>{main 1-15}</li><li>{main 1-15}</li><li>{main 1-15}</li></ul>",
    "<blockquote>{main 5-50}</blockquote>",
    "<table><tr><td>{main 1-3}</td><td>{main 1-5}</td></tr></table>",
    "<div>{main 20-120}</div>",
]


def generate_example_pages(count: int, seed: int) -> list[str]:
    """Generate `count` synthetic pages with random layouts and lengths."""
    rng = random.Random(seed)

    def expand_placeholder(match: re.Match) -> str:
        return " ".join(
            [MAIN_WORD if match[1] == "main" else "other"]
            * rng.randint(int(match[2]), int(match[3]))
        )

    return [
        _PLACEHOLDER_PATTERN.sub(expand_placeholder, _random_layout(rng))
        for _ in range(count)
    ]


def _random_layout(rng: random.Random) -> str:
    default_style = rng.randrange(3)

    def render(
        element: str, class_name: str, templates: list[str], style: int | None = None
    ) -> str:
        if style is None:
            style = default_style if rng.random() < 0.75 else rng.randrange(3)
        start_tag = (element, f'div class="{class_name}"', "div")[style]
        return f"<{start_tag}>{rng.choice(templates)}</{start_tag.split()[0]}>"

    def sample_components(*components: tuple) -> str:
        return "".join(
            render(*component) for component in components if rng.random() < 0.6
        )

    # A very short article in an anonymous container is indistinguishable from a comment, so do not generate any.
    lengths = [4, 6, 10] if default_style == _ANONYMOUS else [1, 2, 4, 6, 10]
    body = rng.choices(_PARAGRAPHS * 4 + _OTHER_MAIN_PARTS, k=rng.choice(lengths))
    for boilerplate in (
        render(*_ADVERT, rng.randrange(2)),
        render(*_FORM, rng.randrange(2)),
        render(*_MENU),
    ):
        if rng.random() < 0.2:
            body.insert(rng.randint(1, len(body)), boilerplate)
    title = "<h1>{main 1-14}</h1>"
    text = "".join(body)
    article = render(
        "article",
        "post",
        [title + text, title + text, f"{title}<div>{text}</div>", text],
        default_style,
    )
    if rng.random() < 0.3:
        separate_title_layout = (
            f"<div>{title}{render('article', 'post-body', [text], default_style)}</div>"
        )
        article = rng.choice(
            [
                separate_title_layout,
                f"<article><header>{title}</header>{text}</article>",
                title + text,
            ]
        )
    teasers = (
        _TEASERS
        if article.startswith("<article") and len(body) > 5 and rng.random() < 0.3
        else ""
    )
    before = sample_components(_NOTICE, _HEADER, _MENU, _ADVERT)
    after = sample_components(_COMMENTS, _ADVERT, _SIDEBAR, _FORM, _FOOTER)
    prefix, suffix = rng.choices(["", "", *_BARE_PARTS], k=2)
    return (
        f"<html><body>{prefix}{before}{article}{teasers}{after}{suffix}</body></html>"
    )
