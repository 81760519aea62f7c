"""Main text of web pages, by markup and by comparison with the page of the nearest URL.

Pages of a site share their menus, notices and footers. Pages are sorted by host and path, and each is
compared with the neighbour whose URL is nearest: lines on a longest common subsequence of both are
the site's, not the page's, and are deleted. Markup settles what it can: text in navigation, adverts,
forms and the like never counts. Text inside an article element stays even if another page repeats it,
and so do headings and paragraphs inside a main element, which may hold lines of the site too.
"""

from __future__ import annotations

import bisect
import html
import os
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealgrid.llm.common import map_texts

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*'|[\"'])*+)(?:>|\Z)",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"\b(?:class|id|role|itemprop)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
RAW = frozenset("script style textarea title noscript template iframe svg".split())
BOILERPLATE = frozenset("head nav header footer aside form button select dialog menu".split())
# Words of class, id and role attributes that mark boilerplate, and words that may stand beside them.
MARKS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent contentinfo complementary cookie "
    "cookies disqus footer header masthead menu modal nav navbar navigation newsletter notice popup promo related search share sharing "
    "sidebar social sponsor sponsored subscribe toolbar widget".split()
)
BESIDE_MARKS = frozenset(
    "area bar bottom box button buttons container first form global group holder icon icons inner item items last left link links list main "
    "mobile module outer page panel posts primary right row secondary section signup site slot small sticky stories top unit wrap wrapper zone".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPHS = HEADINGS | {"p", "blockquote", "pre", "figcaption", "td", "dd"}
CONTENT = frozenset("article main".split())
CONTENT_MARKS = frozenset("article articlebody content entry main post story".split())
# Start tags that end elements whose end tags may be left out: the elements they end, and those that shield them.
ENDS_PARAGRAPH = HEADINGS | frozenset(
    "address article aside blockquote dd details div dl dt fieldset figcaption figure footer form header hr li main menu nav ol p pre section table ul".split()
)
CELLS, ROWS, PARTS = {"td", "th"}, {"tr", "td", "th"}, {"thead", "tbody", "tfoot", "tr", "td", "th"}
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(CELLS, (CELLS, {"table", "tr"})),
    "tr": (ROWS, {"table"}),
    **dict.fromkeys(("thead", "tbody", "tfoot"), (PARTS, {"table"})),
}


class Line(NamedTuple):
    text: str
    stays: bool  # even if another page has it too


class _Open(NamedTuple):
    name: str
    dropped: bool
    in_content: bool
    in_article: bool


def _opened(name: str, attributes: str, around: _Open) -> _Open:
    marks = [set(re.findall("[a-z]+", value)) for found in ATTRIBUTE.findall(attributes) for value in found.lower().split()] if attributes else []
    words = set().union(*marks)
    article = around.in_article or name == "article" or "articlebody" in words
    boilerplate = name in BOILERPLATE and not (name == "header" and around.in_content)
    # "share-buttons" marks boilerplate, "related-work" does not.
    marked = name not in ("html", "body", "main") and not words & CONTENT_MARKS and any(m & MARKS and m <= MARKS | BESIDE_MARKS for m in marks)
    reader_comment = name == "article" and words & {"comment", "comments"}
    return _Open(name, bool(around.dropped or boilerplate or marked or reader_comment), around.in_content or article or name in CONTENT, article)


class _Elements:
    """The elements that are open at a place in a page, ended as browsers end them."""

    def __init__(self) -> None:
        self.stack = [_Open("", False, False, False)]
        self.count: Counter = Counter()

    def open(self, element: _Open) -> None:
        self.stack.append(element)
        self.count[element.name] += 1

    def close_from(self, depth: int) -> None:
        self.count.subtract(element.name for element in self.stack[depth:])
        del self.stack[depth:]

    def close(self, name: str) -> None:
        """End the innermost element of this name, if there is one, and all within it."""
        if self.count[name] > 0:
            self.close_from(next(i for i in range(len(self.stack) - 1, 0, -1) if self.stack[i].name == name))

    def close_before(self, name: str) -> None:
        """End the elements that cannot hold an element of this name."""
        if name in ENDS_PARAGRAPH and self.count["p"] > 0:
            depth = len(self.stack) - 1
            while self.stack[depth].name in INLINE:
                depth -= 1
            if self.stack[depth].name == "p":
                self.close_from(depth)
        ended, shields = ENDS.get(name, ((), ()))
        if any(self.count[other] > 0 for other in ended):
            outermost = None
            for depth in range(len(self.stack) - 1, 0, -1):
                if self.stack[depth].name in shields:
                    break
                if self.stack[depth].name in ended:
                    outermost = depth
            if outermost:
                self.close_from(outermost)


def lines(page: str | None) -> list[Line]:
    """The blocks of text of a page, in order, without markup and marked boilerplate.

    Character references are decoded, white space within a block becomes one space.
    """
    page = page or ""
    elements = _Elements()
    stack = elements.stack
    found: list[Line] = []
    parts: list[str] = []

    def end_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            around = stack[-1]
            found.append(Line(text, around.in_article or around.in_content and around.name in PARAGRAPHS))
        parts.clear()

    at = 0
    while at < len(page):
        tag = MARKUP.search(page, at)
        if not stack[-1].dropped:
            parts.append(page[at : tag.start() if tag else len(page)])
        if not tag:
            break
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            end_block()
        elif name == "br":
            parts.append(" ")
        if tag["close"]:
            elements.close(name)
        elif name in RAW:
            closing = re.compile(rf"</{re.escape(name)}\s*>", re.IGNORECASE).search(page, at)
            at = closing.end() if closing else len(page)
        elif name in VOID:
            elements.close_before(name)
        elif name not in INLINE:
            elements.close_before(name)
            if not tag["attributes"].endswith("/"):
                elements.open(_opened(name, tag["attributes"], stack[-1]))
        elif stack[-1].dropped or tag["attributes"] and _opened(name, tag["attributes"], stack[-1]).dropped:
            elements.open(stack[-1]._replace(name=name, dropped=True))
    end_block()
    return found


def _common_lengths(ours: list[str], theirs: list[str]) -> list[int]:
    """Length of the longest common subsequence of `ours` and the first 0, 1, 2, ... lines of `theirs`."""
    places: defaultdict[str, int] = defaultdict(int)
    for j, line in enumerate(theirs):
        places[line] |= 1 << j
    whole = row = (1 << len(theirs)) - 1  # a bit is cleared where one more line of `theirs` makes the subsequence longer
    for line in ours:
        match = row & places.get(line, 0)
        row = ((row + match) | (row - match)) & whole
    lengths = [0]
    for bit in reversed(f"{row:0{len(theirs)}b}" if theirs else ""):
        lengths.append(lengths[-1] + (bit == "0"))
    return lengths


def shared_lines(ours: list[str], theirs: list[str]) -> set[int]:
    """Positions in `ours` on a longest common subsequence of both lists.

    `ours` is halved again and again, each time with the split of `theirs` that keeps the subsequence
    longest, so memory grows with the number of lines only.
    """
    both = set(ours) & set(theirs)
    at = [i for i, line in enumerate(ours) if line in both]
    out: set[int] = set()
    todo = [(at, [line for line in theirs if line in both])]
    while todo:
        at, theirs = todo.pop()
        if not at or not theirs:
            continue
        if len(at) == 1:
            out.update(at if ours[at[0]] in theirs else ())
            continue
        half = len(at) // 2
        before = _common_lengths([ours[i] for i in at[:half]], theirs)
        after = _common_lengths([ours[i] for i in reversed(at[half:])], theirs[::-1])[::-1]
        split = max(range(len(before)), key=lambda j: before[j] + after[j])
        todo += [(at[:half], theirs[:split]), (at[half:], theirs[split:])]
    return out


def main_text(ours: list[Line], theirs: list[Line] | None) -> str:
    """Blocks that the neighbour does not share, and those that stay anyway."""
    shared = shared_lines([line.text for line in ours], [line.text for line in theirs or ()])
    return "\n\n".join(line.text for i, line in enumerate(ours) if line.stays or i not in shared)


class _Page(NamedTuple):
    id: str | None
    url: str | None
    host: str
    path: str
    lines: list[Line]
    copy: bool

    def text(self, before: _Page | None, after: _Page | None) -> str:
        """Main text by comparison with the nearer of the pages around it; a page that equals one of them is compared with none."""
        near = [p for p in (before, after) if p is not None and p.host == self.host != ""]
        if not near or any(p.lines == self.lines for p in near):
            return main_text(self.lines, None)
        return main_text(self.lines, max(near, key=lambda p: len(os.path.commonprefix([p.path, self.path]))).lines)


def _ranges(keys: DataFrame, n: int) -> tuple[list[tuple], list[tuple]]:
    """The first and last keys of up to `n` ranges of about the same size, in order."""
    key = F.struct(*keys.columns)
    ends = keys.repartitionByRange(n, *keys.columns).groupBy(F.spark_partition_id()).agg(F.min(key).alias("first"), F.max(key).alias("last"))
    found = sorted((tuple(row["first"]), tuple(row["last"])) for row in ends.collect())  # a row for each range
    return [first for first, _ in found], [last for _, last in found]


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per row of `pages`: id, url and `text`, its blocks joined by two line ends; empty if there are none.

    Pages are reduced to their lines, then spread by ranges of host and path, so a large site is split over many tasks.
    Each page is compared with the nearer of the pages before and after it on its host, wherever ranges end. Pages
    without a URL, alone on their host or equal to a page next to them are compared with none. A null html is an empty page.
    """
    parts = r"^[A-Za-z][\w+.-]*://([^/?#]*)([^?#]*)"
    address = F.coalesce(F.col(url_col), F.lit(""))
    named = pages.select(
        F.col(id_col).alias("id"),
        F.col(url_col).alias("url"),
        F.lower(F.regexp_extract(address, parts, 1)).alias("host"),
        F.regexp_extract(address, parts, 2).alias("path"),
        F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("tie"),
        F.col(html_col).alias("html"),
    )
    order = ["host", "path", "tie"]
    n = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    firsts, lasts = _ranges(named.select(*order), n)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Lines of each page, for its own range and as a neighbour for the range that it borders on."""
        for batch in batches:
            rows = []
            for row in batch.itertuples(index=False):
                found = lines(row.html)
                key = (row.host, row.path, row.tie)
                place = bisect.bisect_right(firsts, key) - 1
                targets = [(place, False)]
                if key == firsts[place] and place > 0:
                    targets.append((place - 1, True))
                if key == lasts[place] and place < len(firsts) - 1:
                    targets.append((place + 1, True))
                texts, stays = [line.text for line in found], [line.stays for line in found]
                rows += [(row.id, row.url, *key, texts, stays, *target) for target in targets]
            yield pd.DataFrame(rows, columns=["id", "url", *order, "texts", "stays", "place", "copy"])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = page = None
        for batch in batches:
            rows = []
            for row in batch.itertuples(index=False):
                found = [Line(text, bool(stays)) for text, stays in zip(row.texts, row.stays)]
                after = _Page(row.id, row.url, row.host, row.path, found, row.copy)
                if page is not None and not page.copy:
                    rows.append((page.id, page.url, page.text(before, after)))
                before, page = page, after
            yield pd.DataFrame(rows, columns=["id", "url", "text"])
        if page is not None and not page.copy:
            yield pd.DataFrame([(page.id, page.url, page.text(before, None))], columns=["id", "url", "text"])

    columns = "url string, host string, path string, tie string, texts array<string>, stays array<boolean>, place int, copy boolean"
    dealt = map_texts(named, read, columns).repartitionById(max(n, len(firsts)), F.col("place")).sortWithinPartitions(*order)
    return map_texts(dealt, compare, "url string, text string").withColumnsRenamed({"id": id_col, "url": url_col})
