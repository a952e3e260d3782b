"""Main text of web pages.

The standard library's parser reports tags and text; blocks (paragraphs,
headings, list items, ...) are the lines of the page.  Each line has a ratio
of text to tags.  The ratios are smoothed with a Gaussian, and lines above one
standard deviation form the dense regions.  The ``article`` or ``main`` element
around most of the dense text is the article, so its short paragraphs stay too.
On a page without one it is the innermost element around all dense regions that
is more than a part of a text, such as a list or a section, so that the title
and the other parts stay.
Elements whose tag, role, class or id says that they are no article text never
count; a heading, paragraph or section does so by a whole name only, since its id
is often made from its title.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import read_table
from .common import packed

# Elements that start a new block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
# Elements without content, which no end tag closes.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that white space in the page's layout sets apart.
SPACED = frozenset("br img td th wbr".split())
# Elements that hold no article text.
SKIPPED = frozenset(
    "aside button canvas datalist dialog footer form head iframe menu nav noscript object script select style svg "
    "template textarea".split()
)
SKIPPED_ROLES = frozenset("alert banner complementary contentinfo dialog form menu menubar navigation search".split())
# Words of a class or id that name menus, adverts, notices and comments.
SKIPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer gdpr login menu modal nav navbar navigation newsletter notice pagination popup promo promoted related "
    "replies respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# Elements that are parts of a text, next to its title and other parts.
PARTS = frozenset(
    "blockquote caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header hr legend li ol p pre "
    "section summary table tbody tfoot thead tr ul".split()
)
_WORD = re.compile("[a-z]+")

DENSE_SHARE = 0.7  # of the dense text, which an ``article`` or ``main`` element holds at least
SMOOTHING = np.exp(-0.5 * np.arange(-2, 3) ** 2)


class _Page(HTMLParser):
    """Collects blocks: text, tags seen in it, and the elements around it."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, bool]] = [("", 0, False)]  # tag, number, skipped
        self.names, self.parents = [""], [0]
        self.blocks: list[tuple[str, int, int]] = []  # text, tags, element
        self.text: list[str] = []
        self.tags = 0

    def end_block(self):
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((text, self.tags, self.open[-1][1]))
            self.tags = 0
        self.text = []

    def _skips(self, tag, attrs):
        if tag in SKIPPED:
            return True
        inside = any(name in ("article", "main") for name, _, _ in self.open)
        if tag == "header":
            return not inside
        if tag in ("html", "body", "article", "main") or not attrs:
            return False
        own = {k: (v or "").lower() for k, v in attrs}
        if "hidden" in own or own.get("aria-hidden") == "true" or "display:none" in own.get("style", "").replace(" ", ""):
            return True
        labels = f"{own.get('class', '')} {own.get('id', '')}"
        # Parts of a text are often labelled after their titles, so only a whole name counts there.
        names = set(labels.split() if tag in PARTS else _WORD.findall(labels))
        return own.get("role") in SKIPPED_ROLES or bool(names & SKIPPED_NAMES) or ("header" in names and not inside)

    def handle_starttag(self, tag, attrs):
        self.tags += 1
        if tag in BLOCKS:
            self.end_block()
            if self.open[-1][0] == "p":  # a paragraph ends where another block begins
                self.open.pop()
        elif tag in SPACED:
            self.text.append(" ")
        if tag in VOID:
            return
        skipped = self.open[-1][2] or self._skips(tag, attrs)
        if tag in BLOCKS or skipped:
            self.names.append(tag)
            self.parents.append(self.open[-1][1])
            self.open.append((tag, len(self.parents) - 1, skipped))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        self.tags += 1
        if tag in BLOCKS:
            self.end_block()
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break

    def handle_data(self, data):
        if not self.open[-1][2]:
            self.text.append(data)


def main_text(html: str) -> str:
    """The article's blocks in page order, joined by an empty line."""
    page = _Page()
    page.feed(html)
    page.close()
    page.end_block()
    if not page.blocks:
        return ""
    lengths = np.array([len(text) for text, _, _ in page.blocks], dtype=float)
    ratios = lengths / np.maximum([tags for _, tags, _ in page.blocks], 1)
    smooth = np.convolve(ratios, SMOOTHING / SMOOTHING.sum())[2:-2]
    dense = smooth >= min(smooth.std(), smooth.max())
    held = np.zeros(len(page.parents))
    for (_, _, element), length in zip(page.blocks, lengths * dense):
        held[page.parents[element]] += length
    for i in range(len(held) - 1, 0, -1):  # an element comes after those around it
        held[page.parents[i]] += held[i]
    article = int(np.flatnonzero(held >= DENSE_SHARE * held[0])[-1])
    while article and page.names[article] not in ("article", "main"):
        article = page.parents[article]
    if not article:
        article = int(np.flatnonzero(held == held[0])[-1])
        while page.names[article] in PARTS:
            article = page.parents[article]
    inside = np.zeros(len(held), dtype=bool)
    inside[article] = True
    for i in range(article + 1, len(held)):
        inside[i] = inside[page.parents[i]]
    return "\n\n".join(text for text, _, element in page.blocks if inside[element])


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Returns one row per page: ``page`` (a struct of all input columns) and
    ``text``, which is empty for null or empty pages and pages without text."""

    @F.arrow_udf("string")
    def texts(column: pa.Array) -> pa.Array:
        return pa.array([main_text(html.as_py() or "") for html in column], pa.string())

    return pages.select(packed(pages).alias("page"), texts(html_col).alias("text"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    found = extract_text(read_table(spark, sf_dir, "pages").select("page_id", "url", "html"))
    return found.select("page.page_id", "page.url", "text", F.length("text").cast("bigint").alias("n_chars"))
