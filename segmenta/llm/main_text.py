"""The main text of web pages: the article, without what surrounds it.

The parser's events cut a page into lines, one for each block of text, and count the tags and
the characters outside links of each. Text that the page itself marks as something else (menus,
footers, forms, adverts, notices, comments and so on, by element, role or class name) is left
out. The ratio of text to tags is smoothed along the page with a Gaussian window, and a
threshold parts the lines into content and the rest. Content lines select the region: the
articles that hold any, or else all from the first of them, or the headline, to the last. The
region keeps its short lines too.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = set("""address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre search section summary table tbody tfoot thead tr
caption ul""".split())
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that never hold main text.
APART = set("""script style head title template noscript noframes iframe object svg math canvas audio video select datalist
button textarea nav aside footer dialog menu search form""".split())
ROLES = set("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
# Words in class names and ids of elements that surround an article.
NAMES = set("""ad ads adv advert advertisement advertisements advertising adverts adsense sponsor sponsored sponsors promo promotion
banner cookie cookies consent gdpr notice notices notification notifications alert alerts newsletter subscribe subscription signup
popup modal overlay nav navbar navigation menu menus breadcrumb breadcrumbs sidebar sidebars footer masthead toolbar share sharing
social related recommended recommendations comment comments disqus respond replies pagination pager widget widgets login copyright
skip""".split())
HEADER_NAMES = {"header", "topbar"}  # only outside the article: inside, it is the article's own
WITHOUT = {"has", "with", "no", "is", "without"}  # "has-sidebar" is a page with a sidebar, not one
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
CLOSES = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr", "table"), "th": ("tr", "table"),
          "option": ("select",)}
CELLS = {"td", "th"}
TABLE = {"table", "thead", "tbody", "tfoot", "tr", "td", "th"}
SPREAD = 1.0  # of the Gaussian window, in lines
WINDOW = np.exp(-0.5 * (np.arange(-3, 4) / SPREAD) ** 2)


def _named_apart(names: str, inside: bool) -> bool:
    for name in names.split():
        found = [w.lower() for w in WORDS.findall(name)]
        if not WITHOUT.isdisjoint(found[:1]):
            continue
        if not NAMES.isdisjoint(found) or not inside and not HEADER_NAMES.isdisjoint(found):
            return True
    return False


class _Open(NamedTuple):
    """An element that has not ended, with what it inherits from those around it."""
    tag: str
    apart: bool = False  # not part of the main text
    inside: bool = False  # in an article or the page's main element
    article: int = 0  # number of the outermost article around it
    headline: bool = False


class _Line(NamedTuple):
    text: str
    ratio: float  # characters outside links for each tag
    article: int
    headline: bool


class _Page(HTMLParser):
    """Reads a page into its lines of text that are not set apart."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open = [_Open("")]
        self.lines: list[_Line] = []
        self.pieces: list[str] = []
        self.tags = self.plain = self.links = self.articles = 0
        self.feed(html)
        self.close()
        self.end_line()

    def end_line(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.lines.append(_Line(text, self.plain / max(1, self.tags), self.open[-1].article, self.open[-1].headline))
            self.tags = 0
        self.pieces, self.plain = [], 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
            self.end_element("p", CELLS)
        elif tag in VOID or tag in CELLS:
            self.pieces.append(" ")
        if tag in CLOSES:
            self.end_element(tag, CLOSES[tag])
        if tag in VOID:
            return
        around = self.open[-1]
        apart, inside, article = around.apart, around.inside or tag in ("main", "article"), around.article
        if tag == "main" or tag == "article" and all(e.tag == "form" for e in self.open if e.apart):
            apart = False  # some pages are one large form
        if not apart and tag not in ("html", "body", "main"):
            apart = tag in APART or tag == "header" and not inside or _marked(tag, dict(attrs), inside)
        if tag == "article" and not apart and not article:
            self.articles += 1
            article = self.articles
        self.links += tag == "a"
        self.open.append(_Open(tag, apart, inside, article, around.headline or tag == "h1"))

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
        self.end_element(tag, () if tag in TABLE or tag in APART else CELLS if tag in BLOCKS else BLOCKS)

    def end_element(self, tag: str, within) -> None:
        """End the innermost open element with this tag, and all in it, unless one of ``within`` lies between."""
        for at in range(len(self.open) - 1, 0, -1):
            found = self.open[at].tag
            if found == tag:
                self.links -= sum(e.tag == "a" for e in self.open[at:])
                del self.open[at:]
                return
            if found in within:
                return

    def handle_data(self, data: str) -> None:
        if not self.open[-1].apart:
            self.pieces.append(data)
            if not self.links:
                self.plain += len(data)


def _marked(tag: str, attrs: dict, inside: bool) -> bool:
    """Whether attributes say that an element is hidden or does not belong to the article."""
    if not attrs:
        return False
    return ("hidden" in attrs or attrs.get("aria-hidden") == "true"
            or "display:none" in (attrs.get("style") or "").replace(" ", "").lower()
            or (attrs.get("role") or "").lower() in ROLES
            or _named_apart(f"{attrs.get('class') or ''} {attrs.get('id') or ''}", inside or tag in HEADINGS))


def content_lines(ratios: list[float]) -> np.ndarray:
    """Which lines have so much text for their tags, smoothed along the page, that they are content."""
    smooth = np.convolve(ratios, WINDOW / WINDOW.sum(), "full")[3:-3]
    chosen = smooth >= min(smooth.std(), smooth.max())
    return chosen if max(ratios) > 0 else np.ones(len(ratios), bool)


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, one on each line; empty if there is none."""
    lines = _Page(html or "").lines
    if not lines:
        return ""
    chosen = content_lines([line.ratio for line in lines])
    articles = {line.article for line in lines} - {0}
    if articles:
        kept = {line.article for line, c in zip(lines, chosen) if c} - {0} or articles
        return "\n".join(line.text for line in lines if line.article in kept)
    ends = [i for i, line in enumerate(lines) if chosen[i] or line.headline]
    return "\n".join(line.text for i, line in enumerate(lines) if ends[0] <= i <= ends[-1] and (chosen[i] or line.ratio))


@F.arrow_udf(StringType())
def extract(pages: pa.Array) -> pa.Array:
    """Column function: the main text of html, with character references decoded and white space joined.

    Null and empty pages, and pages without an article, give an empty text. Broken markup is read as
    far as it goes. Nothing is cut: texts of any length are returned whole."""
    return pa.array([main_text(html.as_py()) for html in pages], pa.string())
