"""The main text of web pages, without menus, adverts, forms and other text around it.

The standard library's parser gives tags and text as events, from which blocks (a paragraph, a heading, a list item) are
built as they come. Each block has a ratio of text to tags. Smoothed with a Gaussian over neighbouring blocks, the ratios
fall into two clusters, and the blocks of the higher one mark the content. The article is the part of the page that holds
most of the marked text; its short blocks belong to it too, so they stay.
"""

from __future__ import annotations

import os
import re
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kedai.llm.encoding import Output, rows
from kedai.session import ship_package

#: Elements that never hold text of the article.
SKIPPED = frozenset({
    "aside", "audio", "button", "canvas", "datalist", "dialog", "footer", "form", "iframe", "menu", "nav", "noscript", "object",
    "script", "select", "style", "svg", "template", "textarea", "title", "video"})
#: Elements that start a new block; others only format text within one.
BLOCKS = frozenset({
    "address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset",
    "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "html", "li", "main", "ol", "p",
    "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"})
#: Elements without an end tag.
VOID = frozenset({"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"})
#: Elements that hold blocks; text that stands right in them belongs to them.
SECTIONS = frozenset({"", "article", "body", "html", "main", "section"})
#: Words in a class, id or role that mark text around the article.
AROUND = frozenset({
    "ad", "ads", "advert", "advertisement", "adverts", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "complementary", "consent", "contentinfo", "cookie", "cookies", "dialog", "disqus", "footer", "gdpr", "login", "menu",
    "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pager", "pagination", "popup", "promo", "promoted",
    "related", "replies", "respond", "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe",
    "toolbar", "widget"})
LABEL_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Width of the Gaussian, in blocks.
SPREAD = 2.0
#: Share of the marked text that an element without a telling name must hold to be the article.
MOST = 0.8


class Element(NamedTuple):
    """An open element: its tag, its number in the page, whether its text is left out, and the stack's height below an
    open paragraph that it lies in (0 if there is none)."""

    tag: str
    number: int
    left_out: bool
    paragraph: int
    in_article: bool


class Block:
    """Text between two block tags: its element, its parts, its tags and how much of it is links."""

    __slots__ = ("element", "parts", "tags", "linked")

    def __init__(self, element: int):
        self.element, self.parts, self.tags, self.linked = element, [], 1, 0


class BlockParser(HTMLParser):
    """Turns parser events into blocks, leaving out elements that are never part of an article."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open = [Element("", 0, False, 0, False)]
        self.counts = {"": 1}  # open elements by tag
        self.tags, self.parents = [""], [0]
        self.in_link = False
        self.block: Block | None = None

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            if self.open[-1].paragraph:  # a paragraph ends where another block starts
                self._close(self.open[-1].paragraph)
            self.block, self.in_link = None, False
        elif self.block:
            self.block.tags += 1
        if tag in VOID:
            return
        self.in_link |= tag == "a"
        above = self.open[-1]
        left_out = above.left_out or tag in SKIPPED or self._around(tag, attrs)
        paragraph = len(self.open) if tag == "p" else 0 if tag in BLOCKS else above.paragraph
        self.open.append(Element(tag, len(self.tags), left_out, paragraph, above.in_article or tag in ("article", "main")))
        self.counts[tag] = self.counts.get(tag, 0) + 1
        self.tags.append(tag)
        self.parents.append(above.number)

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self.block = None
        if tag == "a" or tag in BLOCKS:
            self.in_link = False
        if self.counts.get(tag):
            height = len(self.open) - 1
            while self.open[height].tag != tag:
                height -= 1
            self._close(height)

    def handle_data(self, data):
        here = self.open[-1]
        if here.left_out:
            return
        if self.block is None:
            if data.isspace():
                return
            self.block = Block(self._block_element())
            self.blocks.append(self.block)
        self.block.parts.append(data)
        if self.in_link:
            self.block.linked += len(data)

    def parse_marked_section(self, i, report=1):
        return self.parse_bogus_comment(i)  # as browsers do

    def _block_element(self) -> int:
        return next(e.number for e in reversed(self.open) if e.tag in BLOCKS or not e.tag)

    def _close(self, height: int) -> None:
        for element in self.open[height:]:
            self.counts[element.tag] -= 1
        del self.open[height:]

    def _around(self, tag: str, attrs) -> bool:
        if tag == "header" and not self.open[-1].in_article:
            return True
        # Labels of the page's frame and of the article describe the layout, not the text.
        return tag not in SECTIONS - {"section"} and any(
            name == "hidden" or name in ("class", "id", "role") and value
            and not AROUND.isdisjoint(word.lower() for word in LABEL_WORDS.findall(value)) for name, value in attrs)


def smoothed(ratios: np.ndarray, spread: float = SPREAD) -> np.ndarray:
    """Gaussian average over neighbouring blocks; at the ends over those that exist."""
    reach = int(3 * spread)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / spread) ** 2)
    total, weight = (np.convolve(x, kernel)[reach:reach + len(ratios)] for x in (ratios, np.ones(len(ratios))))
    return total / weight


def cluster_border(values: np.ndarray) -> float:
    """The border between two clusters: halfway between the means of the values on its two sides."""
    border = values.mean()
    for _ in range(100):
        low, high = values[values < border], values[values >= border]
        if not len(low) or not len(high) or border == (moved := (low.mean() + high.mean()) / 2):
            break
        border = moved
    return float(border)


def article_element(parser: BlockParser, blocks: list[int], lengths: np.ndarray) -> int:
    """The innermost element that holds most of the given blocks' text, an ``article`` or ``main`` if there is one."""
    held = [0] * len(parser.tags)
    for element, length in zip(blocks, lengths.tolist()):
        held[element if parser.tags[element] in SECTIONS else parser.parents[element]] += length
    for number in range(len(held) - 1, 0, -1):
        held[parser.parents[number]] += held[number]
    # Elements are numbered in page order, so of those that hold more than half, the last one is the innermost.
    named = [n for n, h in enumerate(held) if 2 * h > held[0] and parser.tags[n] in ("article", "main")]
    return named[-1] if named else max(n for n, h in enumerate(held) if h >= MOST * held[0])


def main_text(html: str) -> str:
    """The text of the page's article: its blocks in page order, white space as single spaces; empty if there is none."""
    parser = BlockParser()
    parser.feed(html)
    parser.close()
    texts = [" ".join("".join(block.parts).split()) for block in parser.blocks]
    found = [(block, text) for block, text in zip(parser.blocks, texts) if text]
    if not found:
        return ""
    lengths = np.array([len(text) for _, text in found])
    ratios = smoothed(lengths / np.array([block.tags for block, _ in found]))
    marked = ratios >= cluster_border(ratios)
    article = article_element(parser, [found[i][0].element for i in np.flatnonzero(marked)], lengths[marked])
    inside = [False] * len(parser.tags)
    for number, above in enumerate(parser.parents):
        inside[number] = number == article or inside[above]
    # A block of links among little other text is a menu, also where nothing names it so.
    return " ".join(text for (block, text), high in zip(found, marked.tolist())
                    if inside[block.element] and (high or 2 * block.linked <= len(text)))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page.

    Null and empty pages, and pages without an article, give an empty text. Repeated rows are treated each on their own;
    extra columns are not read.
    """
    ship_package(pages.sparkSession)
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string())])

    def extract(batches):
        out = Output(schema)
        for page_id, url, html in rows(batches):
            text = main_text(html or "")
            out.add((page_id, url, text), len(text))
            if out.full():
                yield out.take()
        yield out.take()

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string")


def main_text_of_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text and its length for all pages."""
    return extract_main_text(spark.read.parquet(os.path.join(data_dir, "pages.parquet"))).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
