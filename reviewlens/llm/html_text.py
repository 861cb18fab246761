"""Main text of web pages from their ratio of text to tags.

The page is read as a stream of parser events and cut into lines at block
elements. Elements that are never part of an article are left out, unless
they hold the article itself. A line's ratio is its text length over its
number of tags. The ratios are smoothed with a Gaussian kernel and split into
two clusters by a threshold. The lines of the upper cluster show where the
article is: in the article or main element that holds them, otherwise in
their closest common container. All lines there are the text, however short.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from reviewlens.llm.rows import read_rows, write_rows
from reviewlens.sources.tables import read_table

#: Standard deviation of the Gaussian kernel, in lines.
SMOOTHING = 1.0

#: Elements whose text is not shown as part of the page.
HIDDEN = frozenset("script style noscript template iframe svg canvas select button textarea title object".split())
#: Elements that are not article text, unless they hold the article.
LEFT_OUT = frozenset("nav footer aside form dialog menu".split())
#: Classes, ids and roles of such elements, always compared as a whole: "has-sidebar" is no sidebar.
LEFT_OUT_NAMES = frozenset(
    "ad ads ad-banner ad-box ad-container ad-slot ad-wrapper advert adverts advert-box advertisement advertisements adsbygoogle alert alerts banner breadcrumb breadcrumbs comment comments comment-form "
    "comment-list comments-area comments-section reader-comments user-comments complementary consent contentinfo cookie cookies cookie-banner cookie-bar cookie-consent cookie-notice "
    "disqus disqus-thread footer page-footer site-footer main-menu main-nav main-navigation menu modal notice notices site-notice nav navbar navigation nav-menu site-nav "
    "site-navigation top-nav newsletter newsletter-signup popup promo related related-articles related-posts search share share-buttons sharing "
    "sidebar left-sidebar right-sidebar social social-links social-share sponsor sponsored subscribe widget widget-area".split()
)
#: Names of a page's header; within an article they mark its headline or a table's head.
HEADER_NAMES = frozenset("header page-header site-header masthead".split())
ARTICLES = frozenset(("article", "main"))
CONTAINERS = frozenset("html body main article section div td th header figure details".split())
#: Containers and lists that are only a part of the article around them.
PARTS = frozenset("section header figure details table ul ol dl h1 pre code".split())
BLOCKS = CONTAINERS | frozenset(
    "address blockquote caption center dd dl dt fieldset figcaption form nav aside footer h1 h2 h3 h4 h5 h6 hr legend li ol p pre table tbody tfoot thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Open elements that a block ends when their own end tag is missing; any block ends a paragraph.
ENDS = {
    "li": ("p", "li"),
    "dt": ("p", "dt", "dd"),
    "dd": ("p", "dt", "dd"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}
_SPACE = re.compile(r"\s+")


@dataclass(slots=True)
class _Element:
    tag: str
    parent: int
    marked: bool = False  # looks like something to leave out
    within_marked: bool = False
    hidden: bool = False
    article: bool = False
    in_article: bool = False
    in_code: bool = False


class _Page(HTMLParser):
    """Collects the elements that matter and the lines between block elements, each as pieces of (element, text)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements = [_Element("", 0)]  # parents come before their children
        self.lines: list[tuple[list[tuple[int, str]], int]] = []
        self.open = [0]
        self.pieces: list[tuple[int, str]] = []
        self.tags = 0

    def end_line(self) -> None:
        if self.pieces:
            self.lines.append((self.pieces, self.tags))
        self.pieces, self.tags = [], 0

    def _is_marked(self, tag: str, names: set[str], outer: _Element) -> bool:
        if tag in LEFT_OUT or tag == "header" and not outer.in_article:
            return True
        if tag in ("html", "body") or outer.in_code:
            return False
        return not LEFT_OUT_NAMES.isdisjoint(names) or not outer.in_article and not HEADER_NAMES.isdisjoint(names)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
            ended = ENDS.get(tag, ("p",))
            while self.elements[self.open[-1]].tag in ended:
                self.open.pop()
        elif tag == "br":
            self.pieces.append((self.open[-1], " "))
        if tag in VOID:
            return
        outer = self.elements[self.open[-1]]
        names = {n for name, value in attrs if name in ("class", "id", "role") and value for n in value.lower().replace("_", "-").split()}
        article = tag in ARTICLES or ("role", "main") in attrs
        marked = not article and self._is_marked(tag, names, outer)
        if marked or article or outer.within_marked or outer.hidden or tag in CONTAINERS or tag in PARTS or tag in HIDDEN:
            self.open.append(len(self.elements))
            self.elements.append(
                _Element(
                    tag,
                    self.open[-2],
                    marked,
                    marked or outer.within_marked,
                    outer.hidden or tag in HIDDEN,
                    article,
                    outer.in_article or article,
                    outer.in_code or tag in ("pre", "code"),
                )
            )

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
        for depth in range(len(self.open) - 1, 0, -1):
            if self.elements[self.open[depth]].tag == tag:
                del self.open[depth:]
                break

    def handle_data(self, data: str) -> None:
        if not self.elements[self.open[-1]].hidden:
            self.pieces.append((self.open[-1], data))


def smooth(ratios: np.ndarray) -> np.ndarray:
    """Ratios averaged over their neighbours with Gaussian weights; the ends repeat their last value."""
    reach = int(np.ceil(3 * SMOOTHING))
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SMOOTHING) ** 2)
    return np.convolve(np.pad(ratios, reach, mode="edge"), weights / weights.sum(), "valid")


def _left_out(page: _Page) -> list[bool]:
    """Whether each element is left out: it or one around it is marked and does not hold the article."""
    elements = page.elements
    marks, left_out = [0] * len(elements), [False] * len(elements)
    for i, element in enumerate(elements):
        marks[i] = marks[element.parent] + element.marked
    pieces = [(i, len(text.strip())) for line, _ in page.lines for i, text in line if not text.isspace()]
    with_text = set()
    for i, _ in pieces:
        while i not in with_text:
            with_text.add(i)
            i = elements[i].parent
    articles = [i for i in with_text if elements[i].article]
    holders = set()
    if articles:
        # Articles under more marks than others are comments or teasers.
        least = min(marks[i] for i in articles)
        for i in articles:
            while marks[i] and marks[i] <= least and i not in holders:
                holders.add(i)
                i = elements[i].parent
    else:
        # A form around most of the text is the page's own.
        outside, forms = 0, Counter()
        for i, size in pieces:
            if not marks[i]:
                outside += size
            elif marks[i] == 1:
                while not elements[i].marked:
                    i = elements[i].parent
                forms[i] += size
        holders = {i for i, size in forms.items() if elements[i].tag == "form" and size > outside}
    for i, element in enumerate(elements):
        left_out[i] = left_out[element.parent] or element.marked and i not in holders
    return left_out


def _around(elements: list[_Element], chosen: Iterable[int]) -> int:
    """The closest element around all the chosen ones that is more than a part of an article."""
    chosen = iter(chosen)
    region = next(chosen)
    for i in chosen:
        while i != region:  # parents have smaller numbers
            i, region = (elements[i].parent, region) if i > region else (i, elements[region].parent)
    while elements[region].tag in PARTS:
        region = elements[region].parent
    return region


def _region(elements: list[_Element], dense: list[tuple[int, int]]) -> int:
    """The element that holds the article, from the (element, text length) of the dense lines."""
    articles, inside = set(), 0
    for i, size in dense:
        if elements[i].in_article:
            inside += size
            while elements[i].in_article:
                outermost, i = i, elements[i].parent
            articles.add(outermost)
    return _around(elements, articles if 2 * inside >= sum(size for _, size in dense) else (i for i, _ in dense))


def main_text(html: str | None) -> str:
    """The page's article, blocks joined by an empty line; empty if the page has no text."""
    page = _Page()
    page.feed(html or "")
    page.close()
    page.end_line()
    elements, left_out = page.elements, _left_out(page)
    lines = []
    for pieces, tags in page.lines:
        kept = [(i, text) for i, text in pieces if not left_out[i]]
        text = _SPACE.sub(" ", "".join(text for _, text in kept)).strip()
        if text:
            lines.append((text, tags, next(i for i, text in kept if text and not text.isspace())))
    if not lines:
        return ""
    ratios = smooth(np.array([len(text) / max(1, tags) for text, tags, _ in lines]))
    threshold = min(ratios.std(), ratios.max())
    region = _region(elements, [(i, len(text)) for (text, _, i), ratio in zip(lines, ratios, strict=True) if ratio >= threshold])
    within = [i == region for i in range(len(elements))]
    for i, element in enumerate(elements):
        within[i] = within[i] or within[element.parent]
    first = next(n for n, (_, _, i) in enumerate(lines) if within[i])
    # A headline above the region is the article's, too.
    return "\n\n".join(text for n, (text, _, i) in enumerate(lines) if within[i] or n < first and elements[i].tag == "h1")


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page.

    A null or empty page has an empty text. Broken markup is read as far as it
    makes sense: elements left open end with their container. Repeated rows
    are extracted each time; other columns are ignored.
    """
    fields = [("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string()), ("n_chars", pa.int64())]

    def extract(rows: Iterator[tuple]) -> Iterator[tuple]:
        for page_id, url, html in rows:
            text = main_text(html)
            yield page_id, url, text, len(text)

    return pages.selectExpr("cast(page_id as bigint) page_id", "url", "html").mapInArrow(
        lambda batches: write_rows(extract(read_rows(batches)), fields), "page_id bigint, url string, text string, n_chars bigint"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page of the ``pages`` table."""
    return extract_text(read_table(spark, data_dir, "pages"))
