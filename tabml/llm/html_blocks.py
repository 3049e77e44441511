"""Segment an HTML page into text blocks and compute shallow text features for each.

Malformed markup is tolerated: end tags may be missing or unmatched, and the page may be truncated at any point.
"""

import html
import re
from collections import Counter
from typing import NamedTuple

_ATTRIBUTES = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+"""
_MARKUP = re.compile(
    rf"<!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|<(script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES}(?<!/)>.*?(?:</\1(?=[\s/>])[^>]*+>|\Z)"
    rf"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?"
    rf"|<[!?/][^>]*+>?",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/"']++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Numbers this long are not valid code points, and Python refuses to convert some of them.
_OVERLONG_REFERENCE = re.compile(r"&#0*+([0-9]{0,8})[0-9]*+(?<=[0-9]{9})")


def _names(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML element categories.
_VOID_TAGS = _names(
    "area base br col embed hr img input link meta param source track wbr"
)
_NON_TEXT_TAGS = _names("audio button canvas datalist object select svg template video")
_HEADING_TAGS = _names("h1 h2 h3 h4 h5 h6")
_PROSE_TAGS = _HEADING_TAGS | _names(
    "address blockquote caption dd dl dt figcaption figure hgroup li ol p pre summary table tbody td tfoot th thead "
    "tr ul"
)
_BLOCK_TAGS = _PROSE_TAGS | _names(
    "article aside body center details dialog div fieldset footer form header hr html legend main menu nav section"
)
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr"},
    "p": _BLOCK_TAGS,
}
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(("td", "th"), {"td", "th", "tr"})
_BOILERPLATE_TAGS = _names("aside dialog footer header menu nav")
# Keywords in a class, id or role attribute that indicate boilerplate or article content.
_BOILERPLATE_KEYWORDS = _names(
    "ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion foot footer "
    "gdpr header legal login masthead menu modal nav navbar navigation newsletter notice notices notification overlay "
    "pager pagination popup promo recommended related replies reply respond responses search share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar topbar widget"
)
_ARTICLE_KEYWORDS = _names("article content entry main post story")

# Page regions. `FURNITURE` is boilerplate: anything marked as a menu, header, footer, sidebar, notice, advert, form or
# comment. Other text is either inside or outside a marked article. If no article is marked, the centre is the container
# that directly holds the most non-link, non-boilerplate text. If that is the body itself, the page is `FLAT`.
FURNITURE, OUTSIDE_ARTICLE, OFF_CENTRE, FLAT, IN_CENTRE, IN_ARTICLE = range(6)


class Block(NamedTuple):
    """A run of text between two block-level tags."""

    text: str
    words: int
    # Fraction of the block's characters that are inside links.
    link_density: float
    # 2 in an h1, 1 in any other heading, otherwise 0.
    heading: int
    # 1 in a paragraph, list, table or similar element; 0 if the text is directly inside a container.
    prose: int
    # Page region, from `FURNITURE` to `IN_ARTICLE`.
    region: int
    # Fraction of the page's non-link, non-boilerplate text directly in the block's container; 0 for boilerplate.
    container_share: float


class _Element:
    def __init__(self, tag: str, attributes: str, parent: "_Element | None"):
        self.tag, self.parent = tag, parent or self
        attr_map = (
            {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
            if attributes
            else {}
        )
        hints = (
            " ".join(
                attr_map.get(name, "") for name in ("class", "id", "role", "itemprop")
            )
            if attr_map
            else ""
        )
        self.hints = (
            {part.lower() for part in _NAME_PART.findall(hints)}
            if tag not in ("html", "body")
            else set()
        )
        is_invisible = (
            "hidden" in attr_map
            or "style" in attr_map
            and _INVISIBLE_STYLE.search(attr_map["style"])
        )
        self.is_hidden = (
            tag in _NON_TEXT_TAGS or is_invisible or parent and parent.is_hidden
        )
        self.is_link = tag == "a" and "href" in attr_map or parent and parent.is_link
        self.block = self if tag in _BLOCK_TAGS or not parent else parent.block
        self.container = (
            self if self.block is self and tag not in _PROSE_TAGS else parent.container
        )
        self.holds_title = tag in ("h1", "main")
        self.in_article = tag == "article" or parent and parent.in_article
        self.all_words = self.plain_words = self.own_words = 0.0
        self.is_furniture = self.is_marked = False


class _Page:
    """A parsed page: its elements, parents first, and its text runs with their link density and enclosing element."""

    def __init__(self, source: str):
        self.elements = [_Element("html", "", None)]
        self.runs: list[tuple[str, int, float, _Element]] = []
        self._current = self.elements[0]
        self._open = Counter()
        self._pieces = []
        offset = 0
        for markup in _MARKUP.finditer(source):
            self._add_text(source[offset : markup.start()])
            offset = markup.end()
            if markup["tag"]:
                self._add_tag(
                    markup["tag"].lower(), markup["attributes"], bool(markup["end"])
                )
        self._add_text(source[offset:])
        self._end_run()

    def _add_text(self, text: str) -> None:
        if text and not self._current.is_hidden:
            decoded = (
                html.unescape(_OVERLONG_REFERENCE.sub(r"&#0\1", text))
                if "&" in text
                else text
            )
            self._pieces.append((decoded, self._current))

    def _add_tag(self, tag: str, attributes: str, is_end_tag: bool) -> None:
        if tag == "br":
            self._add_text(" ")
        elif tag in _BLOCK_TAGS:
            self._end_run()
        if is_end_tag or tag == "a":
            self._close(tag)
        if not is_end_tag:
            while tag in _IMPLICITLY_CLOSED_BY.get(self._current.block.tag, ()):
                self._close(self._current.block.tag)
            if tag not in _VOID_TAGS and (
                tag in _BLOCK_TAGS or tag == "a" or not attributes.endswith("/")
            ):
                self._current = _Element(tag, attributes, self._current)
                self.elements.append(self._current)
                self._open[self._scope(tag)] += 1

    def _scope(self, tag: str) -> tuple:
        """Return the key for counting open tags. An inline element can only be closed from inside its own block."""
        return tag, (
            None if tag in _BLOCK_TAGS or tag in _NON_TEXT_TAGS else self._current.block
        )

    def _close(self, tag: str) -> None:
        closed_tag = None if self._open[self._scope(tag)] else tag
        while closed_tag != tag:
            closed_tag = self._current.tag
            self._open[self._scope(closed_tag)] -= 1
            self._current = self._current.parent

    def _end_run(self) -> None:
        fragments, self._pieces = self._pieces, []
        if words := "".join(text for text, _ in fragments).split():
            fragment_sizes = [
                (len(text.strip()), element) for text, element in fragments
            ]
            link_density = sum(
                size for size, element in fragment_sizes if element.is_link
            ) / sum(size for size, _ in fragment_sizes)
            text_elements = {element for size, element in fragment_sizes if size}
            enclosing_element = (
                text_elements.pop()
                if len(text_elements) == 1
                else fragments[0][1].block
            )
            self.runs.append(
                (" ".join(words), len(words), link_density, enclosing_element)
            )


def extract_blocks(source: str) -> list[Block]:
    """Return a page's text blocks in document order, with character references decoded and whitespace collapsed."""
    page = _Page(source.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}"))
    _mark_boilerplate(page)
    inside_region, outside_region = _mark_main_region(page)
    total_words = page.elements[0].plain_words or 1
    return [
        Block(
            text,
            word_count,
            link_density,
            heading=(element.block.tag in _HEADING_TAGS) + (element.block.tag == "h1"),
            prose=int(element.block.tag in _PROSE_TAGS),
            region=(
                FURNITURE
                if element.is_furniture
                else inside_region if element.is_marked else outside_region
            ),
            container_share=(
                0.0
                if element.is_furniture
                else element.container.own_words / total_words
            ),
        )
        for text, word_count, link_density, element in page.runs
    ]


def _mark_boilerplate(page: _Page) -> None:
    root, *elements = page.elements
    for _, word_count, link_density, element in page.runs:
        element.all_words += word_count * (1 - link_density)
    for element in reversed(elements):
        element.parent.all_words += element.all_words
        element.parent.holds_title |= element.holds_title
    for element in elements:
        boilerplate_hints = element.hints & _BOILERPLATE_KEYWORDS | {element.tag} & (
            _BOILERPLATE_TAGS | {"form"}
        )
        is_article_header = boilerplate_hints == {"header"} and (
            element.in_article or element.hints & _ARTICLE_KEYWORDS - {"main"}
        )
        # For example, a form wrapping the whole page, or an element with the class `with-sidebar`.
        is_wrapper = (
            element.tag not in _BOILERPLATE_TAGS
            and 3 * element.all_words > root.all_words
        )
        is_exempt = element.holds_title and (
            is_article_header or is_wrapper or element.tag in ("article", "main")
        )
        element.is_furniture = (
            element.parent.is_furniture or bool(boilerplate_hints) and not is_exempt
        )


def _mark_main_region(page: _Page) -> tuple[int, int]:
    """Mark the main content by non-link, non-boilerplate word count, and return the inside and outside region codes."""
    for _, word_count, link_density, element in page.runs:
        if not element.is_furniture:
            element.plain_words += word_count * (1 - link_density)
            element.container.own_words += word_count * (1 - link_density)
    for element in reversed(page.elements[1:]):
        element.parent.plain_words += element.plain_words

    text_containers = [
        element
        for element in page.elements
        if element.plain_words and element.container is element
    ]
    articles = [element for element in text_containers if element.tag == "article"]
    articles = articles or [
        element
        for element in text_containers
        if element.tag == "main" or element.hints & _ARTICLE_KEYWORDS
    ]
    # Articles below this threshold are treated as teasers for other articles.
    min_words = max((article.plain_words for article in articles), default=0) / 2
    for article in articles:
        article.is_marked = article.holds_title or article.plain_words >= min_words
    main_container = max(
        page.elements,
        key=lambda element: element.own_words * (3 if element.holds_title else 1),
    )
    main_container.is_marked |= not articles
    for element in page.elements:
        element.is_marked |= element.parent.is_marked
    if articles:
        return IN_ARTICLE, OUTSIDE_ARTICLE
    return (
        (FLAT, FLAT)
        if main_container.tag in ("html", "body")
        else (IN_CENTRE, OFF_CENTRE)
    )
