"""Main text of web pages by composite text density.

Every element gets a density: characters per tag, lowered where much of the text lies in links. The element whose children have the
greatest sum of densities holds the article, or its longest section. An article or main element around it is the text as a whole. On other
pages, every element as dense as the thinnest one on the way from there up to the body is text too, and so is every paragraph-long block without
links. The smallest element that holds all of these gives the text, without its link lists; the page's first-level heading before it comes along.

Elements that never hold article text (scripts, menus, forms, page headers and footers, adverts, reader comments and the like) are
left out beforehand, by tag, role, or a name in their class or id. Layout wrappers often bear such names too, so an element
picked by role or name, a form or a header stays if it holds an article or main element or, on pages without one, most of the text outside links. Within an
article, so do elements with most of its text whose names leave doubt, and sections whose id repeats their own heading. White space of any kind becomes one space, blocks are joined by one space.
Null, empty and textless pages give an empty text; unclosed and stray tags are tolerated. Other columns stay, but for
those named as an output column.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections.abc import Callable
from html import unescape
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
DROPPED = frozenset("head script style noscript template nav aside footer button select textarea option iframe object svg canvas audio video dialog menu".split())
DROPPED_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert".split())
DROPPED_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment commentlist comments consent cookie cookies disqus footer masthead menu modal "
    "nav navbar navigation newsletter notice popup promo promotion related respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
COMMENT_WORDS = frozenset("comment commentlist comments disqus respond".split())
# Beside these, as in "has-sidebar" or "comments-open", a dropped word tells the state of an element and not what it is.
STATE_WORDS = frozenset("closed count disabled enabled has hide no number off on open show with without".split())
# With only these beside it, as in "sidebar-right", a dropped word names the element for sure; with others, as in "related-articles", it may.
PLAIN_WORDS = frozenset("area bar block body bottom box container google inner item items left link links list main outer panel post posts primary right secondary section site slot top unit wrap wrapper".split())
CLOSES_ITSELF = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
PARTS = INLINE | {"p", "li", "td", "tr", "h1", "h2"}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH = 80  # characters
SCOPES = frozenset("article main section div body html table ul ol dl blockquote aside nav footer header form td th".split())
RAW = frozenset("script style textarea title noscript iframe".split())
WORD = re.compile(r"[a-z]+")
# A comment, a declaration, or a tag with its name and attributes; a tag with an unclosed quote ends at the next bracket.
MARKUP = re.compile(r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*(?:>|\Z)|(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+>|[^>]*(?:>|\Z)))""", re.DOTALL)
ATTRIBUTE = re.compile(r"""(?<![^\s"'/])(class|id|role|hidden)(?![^\s=>/])(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.IGNORECASE)


def _other_name(attributes: str) -> tuple[int, str]:
    """How surely an element's names tell that it isn't article text: 2 surely, 1 perhaps, 0 not; and its id if only that tells it."""
    surest, by_id = 0, ""
    for name, value in ATTRIBUTE.findall(attributes) if len(attributes) > 5 else ():
        name, value = name.lower(), unescape(value.strip("\"'")).lower()
        if name == "hidden" or name == "role" and value in DROPPED_ROLES:
            return 2, ""
        if name not in ("class", "id") or DROPPED_WORDS.isdisjoint(WORD.findall(value)):
            continue
        for words in map(set, map(WORD.findall, value.split())):
            if DROPPED_WORDS.isdisjoint(words) or words & STATE_WORDS:
                continue
            sure = 2 if words & COMMENT_WORDS or words <= DROPPED_WORDS | PLAIN_WORDS else 1
            if sure > surest or sure == surest and name == "class":
                surest, by_id = sure, value if name == "id" else ""
    return surest, by_id


class _Page:
    """Elements in page order with their parents, and the text pieces outside dropped elements."""

    def __init__(self, html: str) -> None:
        self.tags, self.parents, self.last = ["html"], [-1], [0]
        self.pieces: list[tuple[int, str]] = []
        self.open = [0]
        self.doubtful: list[tuple[int, int, str]] = []  # dropped unless they hold the article: element, how sure, and by which id
        self.articles: list[int] = []
        self.dropped_at = 0  # depth of the outermost dropped element, 0 if none is open
        at = 0
        while found := MARKUP.search(html, at):
            if found.start() > at:
                self._text(html[at : found.start()])
            at = found.end()
            if tag := found[2]:
                tag = tag.lower()
                if found[1]:
                    self._end(tag)
                else:
                    self._start(tag, found[3])
                    if tag in RAW and found[3][-2:] != "/>":
                        closing = re.compile(f"</{tag}", re.IGNORECASE).search(html, at)
                        at = closing.start() if closing else len(html)
        self._text(html[at:])
        self._pop_to(1)
        self.last[0] = len(self.tags) - 1
        if self.doubtful:
            self._drop_doubtful()

    def _text(self, data: str) -> None:
        if data and not self.dropped_at:
            self.pieces.append((self.open[-1], unescape(data) if "&" in data else data))

    def _start(self, tag: str, attributes: str) -> None:
        if tag in EMPTY:
            if tag in ("br", "hr") and not self.dropped_at:
                self.pieces.append((self.open[-1], " "))
            return
        if tag not in INLINE:
            self._close_before(tag)
        self.tags.append(tag)
        self.parents.append(self.open[-1])
        self.last.append(len(self.tags) - 1)
        self.open.append(len(self.tags) - 1)
        if not self.dropped_at:
            if tag in DROPPED:
                self.dropped_at = len(self.open)
            elif (doubt := self._doubt(tag, attributes))[0]:
                self.doubtful.append((self.open[-1], *doubt))
            elif tag in ("article", "main"):
                self.articles.append(self.open[-1])
            if tag not in INLINE:
                self.pieces.append((self.open[-1], " "))

    def _close_before(self, tag: str) -> None:
        """A new block ends an open paragraph, a new item the one before it."""
        ended = CLOSES_ITSELF.get(tag, ("p",))
        for at in range(len(self.open) - 1, 0, -1):
            name = self.tags[self.open[at]]
            if name in ended:
                self._pop_to(at)
                return
            if name in SCOPES:
                return

    def _doubt(self, tag: str, attributes: str) -> tuple[int, str]:
        if tag == "form" or tag == "header" and not any(self.tags[i] in ("article", "main") for i in self.open):
            return 2, ""
        sure, by_id = _other_name(attributes)
        if tag in ("body", "html", "main") or by_id and tag in HEADINGS:
            return 0, ""
        if tag == "article" and not COMMENT_WORDS.intersection(WORD.findall(attributes.lower())):
            return 0, ""
        return sure, by_id

    def _drop_doubtful(self) -> None:
        """Remove the text of doubtful elements that hold no article, or, where there is none, not most of the page's text.

        Within an article, an element whose name isn't sure stays if it holds most of the article's text."""
        size = len(self.tags)
        linked, plain = [False] * size, [0] * (size + 1)
        for at in range(1, size):
            linked[at] = self.tags[at] == "a" or linked[self.parents[at]]
        for at, data in self.pieces:
            if not linked[at]:
                plain[at + 1] += len("".join(data.split()))
        before = list(accumulate(plain))  # text of all earlier elements
        amount = lambda at: before[self.last[at] + 1] - before[at]
        article_of = [0] * size  # the innermost article, 0 outside
        for at in self.articles:
            article_of[at] = at
        for at in range(1, size):
            article_of[at] = article_of[at] or article_of[self.parents[at]]
        gone = [False] * size
        for at, sure, by_id in self.doubtful:
            following, around = bisect_right(self.articles, at), article_of[at]
            if following < len(self.articles) and self.articles[following] <= self.last[at]:
                continue  # it holds an article
            if not self.articles or around and sure < 2:
                gone[at] = 2 * amount(at) <= amount(around)
            else:
                gone[at] = True
            if gone[at] and by_id and self._is_titled(at, by_id):
                gone[at] = False
        for at in range(1, size):
            gone[at] = gone[at] or gone[self.parents[at]]
        self.pieces = [(at, data) for at, data in self.pieces if not gone[at]]

    def _is_titled(self, at: int, name: str) -> bool:
        """Whether an id was made from the heading of its own section."""
        heading = next((i for i in range(at + 1, self.last[at] + 1) if self.tags[i] in HEADINGS), None)
        if heading is None:
            return False
        text = "".join(data for i, data in self.pieces if heading <= i <= self.last[heading])
        return WORD.findall(text.lower()) == WORD.findall(name)

    def _end(self, tag: str) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            name = self.tags[self.open[at]]
            if name == tag:
                self._pop_to(at)
                return
            if tag in INLINE and name not in INLINE:
                return

    def _pop_to(self, depth: int) -> None:
        while len(self.open) > depth:
            if self.dropped_at == len(self.open):
                self.dropped_at = 0
            ended = self.open.pop()
            self.last[ended] = len(self.tags) - 1
            if self.tags[ended] not in INLINE and not self.dropped_at:
                self.pieces.append((self.open[-1], " "))


def _density(chars: int, tags: int, linked: int, links: int, usual: float) -> float:
    """Composite text density, where `usual` is the page's share of linked characters."""
    if not chars:
        return 0.0
    base = math.log(chars / max(chars - linked, 1) * linked + usual * chars + math.e)
    return chars / tags * math.log(chars / max(linked, 1) * tags / max(links, 1) + 1) / math.log(base + 1)


class _Counts:
    """Characters, tags, linked characters and links of each element with all that lies in it."""

    def __init__(self, page: _Page) -> None:
        size = len(page.tags)
        self.chars, self.tags, self.linked, self.links = [0] * size, [1] * size, [0] * size, [0] * size
        for at, data in page.pieces:
            self.chars[at] += len(data) - data.count(" ")
        for at in range(size - 1, -1, -1):
            if page.tags[at] == "a":
                self.linked[at], self.links[at] = self.chars[at], self.links[at] + 1
            if (above := page.parents[at]) >= 0:
                for counts in (self.chars, self.tags, self.linked, self.links):
                    counts[above] += counts[at]
        self.usual = self.linked[0] / max(self.chars[0], 1)

    def densities(self) -> list[float]:
        return [_density(*counts, self.usual) for counts in zip(self.chars, self.tags, self.linked, self.links, strict=True)]


def _joined(page: _Page, chosen: Callable[[int], bool]) -> str:
    return " ".join("".join(data for at, data in page.pieces if chosen(at)).split())


def main_text(html: str | None) -> str:
    if not html:
        return ""
    page = _Page(html)
    counts = _Counts(page)
    density = counts.densities()
    sums = [0.0] * len(density)
    for at in range(1, len(density)):
        sums[page.parents[at]] += density[at]
    best = max(range(len(sums)), key=lambda at: (sums[at] or density[at] / 2, -at))
    while page.tags[best] in PARTS and page.parents[best] >= 0:  # a long paragraph stands for the section that it is in
        best = page.parents[best]
    path = [best]
    while page.parents[path[-1]] >= 0:
        path.append(page.parents[path[-1]])
    whole = next((at for at in path if page.tags[at] in ("article", "main")), None)
    if whole is not None and density[whole] >= min(density[at] for at in path[path.index(whole) :]):
        return _joined(page, lambda at: whole <= at <= page.last[whole])
    mostly_linked = [2 * linked > chars for linked, chars in zip(counts.linked, counts.chars, strict=True)]
    threshold = min((density[at] for at in path[1:]), default=density[best])
    threshold = min(threshold, _density(PARAGRAPH, 1, 0, 0, counts.usual))
    above = set(path[1:])
    found = [at for at in range(1, len(density)) if at not in above and density[at] >= threshold and not mostly_linked[at]]
    first, last = min([best, *found]), max(page.last[at] for at in (best, *found))
    top = next(at for at in path if at <= first and page.last[at] >= last)
    # lists of links between the sections, and all that lies in them
    left_out = [False] * len(density)
    for at in range(top + 1, page.last[top] + 1):
        inside = best <= at <= page.last[best]
        left_out[at] = not inside and (left_out[page.parents[at]] or counts.links[at] > 1 and mostly_linked[at])
    titles = [at for at in range(1, top) if page.tags[at] == "h1" and page.last[at] < top]
    title = {i for at in titles for i in range(at, page.last[at] + 1)}
    return _joined(page, lambda at: at in title or top <= at <= page.last[top] and not left_out[at])


def extract_main_text(df: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """Add `text`, the main text of each page, and n_chars, its length in code points."""

    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pages.map(main_text, na_action=None)

    return df.withColumn(text, extracted(F.col(f"`{html}`").cast("string"))).withColumn("n_chars", F.length(F.col(f"`{text}`")).cast("bigint"))
