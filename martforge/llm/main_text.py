"""The main text of web pages, found by how text is distributed over their lines.

A page is first stripped of its markup and read as lines: one for each block of text, and an empty
one wherever a container such as a section or a table starts or ends. Parts that the markup itself
names as something else (menus, adverts, forms, reader comments and so on) give no lines. Then the
lengths of the lines, links not counted, are summed over a sliding window. The sum surges where
running text starts and dives to nothing where it ends, and the lines in between are the main text.
"""

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from martforge.llm.frames import small_groups

WINDOW = 4  # lines summed at a time: so many lines without text end a passage
ENOUGH_TEXT = 150  # characters that a window must reach, unless no window of the page does

HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
CONTAINERS = {"article", "aside", "body", "dialog", "div", "dl", "fieldset", "footer", "form", "header", "main",
              "menu", "nav", "ol", "search", "section", "table", "ul"}
BLOCKS = CONTAINERS | HEADINGS | {
    "address", "blockquote", "caption", "center", "dd", "details", "dt", "figcaption", "figure", "hgroup", "hr",
    "html", "legend", "li", "p", "pre", "summary", "tbody", "td", "tfoot", "th", "thead", "tr"}
NOT_TEXT = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "select", "button", "svg"}

# What elements, roles, and the words of class names and ids call a part of the page.
OTHER_ELEMENTS = {"aside", "dialog", "footer", "form", "header", "menu", "nav", "search"}
OTHER_ROLES = {"alert", "banner", "complementary", "contentinfo", "dialog", "navigation", "search"}
HEADER_WORDS = {"banner", "header", "masthead"}
COMMENT_WORDS = {"comment", "comments", "disqus", "replies"}
OTHER_WORDS = COMMENT_WORDS | {
    "ad", "ads", "advert", "advertisement", "adverts", "breadcrumb", "breadcrumbs", "consent", "cookie", "cookies",
    "copyright", "footer", "gdpr", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pagination",
    "popup", "promo", "related", "share", "sharing", "sidebar", "signup", "sponsor", "sponsored", "subscribe", "widget"}
NEGATIONS = {"has", "no", "with", "without"}  # a class such as "with-sidebar" describes what lies around

TAG = re.compile(r"""<!--.*?(?:-->|\Z)
                     |<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))*+)>?
                     |<[!?/][^>]*>?""", re.DOTALL | re.VERBOSE)
END_OF = {name: re.compile(rf"</{name}(?=[\s/>])[^>]*>?", re.IGNORECASE) for name in NOT_TEXT}
NAMING = re.compile(r"""(?<![\w-])(class|id|role|hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?(?![\w-])""",
                    re.IGNORECASE)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def other_part(name: str, attributes: str) -> str | None:
    """What part of a page an element is, if its markup says that it isn't main text."""
    if name in OTHER_ELEMENTS:
        return name
    if name in ("html", "body", "main"):
        return None
    for kind, *values in NAMING.findall(attributes):
        kind, value = kind.lower(), "".join(values)
        if kind == "hidden" or kind == "role" and value.lower() in OTHER_ROLES:
            return "hidden"
        for label in value.split() if kind != "role" else ():
            words = [word.lower() for word in WORD.findall(label)]
            if not words or words[0] in NEGATIONS:
                continue
            if not (COMMENT_WORDS if name == "article" else OTHER_WORDS).isdisjoint(words):
                return "named"
            if name in CONTAINERS and name != "article" and not HEADER_WORDS.isdisjoint(words):
                return "header"
    return None


class PageLines:
    """Collects the lines of one page: text, characters outside links, and whether an article holds it."""

    def __init__(self, html: str):
        self.lines: list[tuple[str, int, bool]] = []
        self.pieces: list[str] = []
        self.linked = 0
        self.in_link = False
        self.heading = False
        self.other: str | None = None  # the part around the current place that isn't main text
        self.article = False
        self.open: list[tuple[str, str | None, bool]] = []  # elements, with the two states outside them
        self.open_names: Counter[str] = Counter()
        self.read(html)

    def read(self, html: str) -> None:
        at = 0
        while at < len(html):
            tag = TAG.search(html, at)
            end = tag.start() if tag else len(html)
            if end > at and self.other is None:
                self.add_text(html[at:end])
            if not tag:
                break
            at = tag.end()
            closing, name, attributes = tag.group(1), (tag.group(2) or "").lower(), tag.group(3)
            if name in NOT_TEXT and not closing:
                finish = END_OF[name].search(html, at)
                at = finish.end() if finish else len(html)
            elif name in BLOCKS:
                self.end_line(name in CONTAINERS)
                if closing:
                    self.leave(name)
                else:
                    self.enter(name, attributes)
            elif name == "br":
                self.pieces.append(" ")
            elif name == "a":
                self.in_link = not closing and "href" in attributes.lower()
        self.end_line(False)

    def add_text(self, text: str) -> None:
        text = unescape(text) if "&" in text else text
        self.pieces.append(text)
        if self.in_link and not self.heading:
            self.linked += len(text.strip())

    def end_line(self, gap: bool) -> None:
        text = " ".join("".join(self.pieces).split()) if self.pieces else ""
        if text:
            self.lines.append((text, max(len(text) - self.linked, 0), self.article))
        if gap:
            self.lines.append(("", 0, False))
        self.pieces, self.linked = [], 0

    def enter(self, name: str, attributes: str) -> None:
        if self.open_names["p"]:  # no block lies inside a paragraph: an open one ends here
            self.leave("p")
        if name == "hr":
            return
        self.open.append((name, self.other, self.article))
        self.open_names[name] += 1
        self.heading = name in HEADINGS
        if name in ("article", "main") and self.other in ("nav", "form"):
            self.other = None  # the menu was never closed, or the form spans the page
        elif self.heading and self.other == "header" and self.article:
            self.other = None  # the headline of an article
        self.other = self.other or other_part(name, attributes)
        self.article = self.article or name == "article"

    def leave(self, name: str) -> None:
        self.in_link = self.heading = False
        while self.open_names[name]:
            last, self.other, self.article = self.open.pop()
            self.open_names[last] -= 1
            if last == name:
                break


def text_passages(lengths: list[int]) -> list[tuple[int, int]]:
    """Where the main text lies: pairs of a first line and the line after the last one."""
    if not any(lengths):
        return []
    sums = np.convolve(lengths, np.ones(WINDOW, dtype=np.int64))  # of each line and those before it
    turns = np.flatnonzero(np.diff(np.concatenate([[0], sums > 0, [0]])))
    surges, dives = turns[::2], turns[1::2]
    peaks = np.maximum.reduceat(sums, surges)
    dense = peaks >= min(ENOUGH_TEXT, peaks.max())
    return [(int(surge), int(dive) - WINDOW + 1) for surge, dive in zip(surges[dense], dives[dense])]


def page_text(html: str) -> str:
    """The main text of one page, its blocks joined by line ends."""
    lines = PageLines(html).lines
    if any(in_article for _, _, in_article in lines):  # the page marks its article: nothing else is text
        lines = [line if line[2] else ("", 0, False) for line in lines]
    passages = text_passages([length for _, length, _ in lines])
    return "\n".join(text for first, end in passages for text, _, _ in lines[first:end] if text)


@F.pandas_udf(StringType())
def main_text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for pages in small_groups(batches):
        yield pd.Series([page_text(html) for html in pages], dtype=object)


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page, one row per row of ``pages``.

    Character references are decoded, white space inside a block becomes one space, and blocks are
    joined by one line end. A page without main text, with an empty or NULL ``html`` gives ''. Pages
    are read whole, however long. Repeated rows each get their text; other columns are ignored.
    """
    return pages.select("page_id", "url", main_text(F.col(html)).alias("text"))
