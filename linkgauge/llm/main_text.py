"""Main text of web pages by composite text density.

Every element of a page gets a density: characters per tag, lowered the more
of them are links. An element's density sum adds up its children, so it peaks
at the parent of the article's paragraphs. The lowest density on the path from
the body to that peak is the page's threshold: elements above it add their own
best subtree, and the smallest element around these is the article. If the peak
lies in an article or main tag, only text in such tags joins it, and a tag around
what was found belongs to it as a whole.

Class names such as "sidebar" or "comments" mark what is no article text, but
layouts also put them on what encloses the article. A marked element is left out
only if the rest of the page still has an article without it.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from html import unescape
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkgauge.llm.corpus import table, text_blocks

BLOCKS = frozenset(
    "html body article main section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th caption "
    "blockquote pre figure figcaption address details summary center header footer nav aside form fieldset hgroup "
    "menu dialog search".split())
DROPPED = frozenset(
    "head title script style noscript template iframe object svg annotation canvas audio video button select textarea "
    "nav aside footer menu dialog search".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

# Names in class, id and role attributes that mark a part of the page as no article text.
MARKS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion nav navbar navigation menu "
    "breadcrumb breadcrumbs masthead banner footer sidebar complementary cookie cookies consent notice alert popup "
    "modal comment comments discussion respond replies share sharing social related recommended newsletter subscribe "
    "subscription login signup search pagination pager widget toolbar".split())
PAGE_HEADER = frozenset(("header", "topbar"))
# Words that a name may add to a mark without changing its sense: "site-footer", but not "has-sidebar" or "related-work".
PLACES = frozenset(
    "site main page top bottom left right primary secondary global area section box block wrapper container list "
    "links bar slot unit item".split())
REST_SHARE = 0.2
"""Share of the page's highest density sum from which the text outside marked elements counts as an article."""

_WORDS = re.compile("[a-z0-9]+")

# Start tags that end an open element without an end tag, and the elements that shield it.
_ENDS = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr td th", "table"),
         "td": ("td th", "tr table"), "th": ("td th", "tr table")}
_P_SHIELDS = frozenset("td th caption table button object article section div body li".split())


# A comment, a declaration, an end tag, a start tag (its attributes in quotes may hold ">"; without a closing
# quote it ends at the next ">"), or a tag that the page breaks off in.
_TOKEN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z)) | <[!?][^>]*+> | </(?P<end>[a-zA-Z][^\s/>]*+)[^>]*+>
    | <(?P<start>[a-zA-Z][^\s/>]*+)(?P<attrs>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>
    | <(?P<start2>[a-zA-Z][^\s/>]*+)(?P<attrs2>[^>]*+)> | <[a-zA-Z/!?][^>]*+\Z""", re.S | re.X)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_RAW_TEXT = frozenset("script style textarea title iframe noscript xmp noembed noframes".split())
_ROLE = re.compile(r"""(?:^|[\s"'])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)


class _Page:
    """Block elements of a page in document order, with the counts of the text, tags and links directly in them."""

    def __init__(self, html: str):
        self.names, self.parents, self.marked = ["body"], [-1], [False]
        self.chars, self.tags, self.link_chars, self.link_tags = [0], [1], [0], [0]
        self.texts: list[list[tuple[int, str]]] = []  # runs of text between block borders, in pieces with their elements
        self.open: list[tuple[str, int, bool]] = [("", 0, False)]  # name, element, dropped
        self.count: Counter[str] = Counter()  # of open elements by name
        self.run: list[tuple[int, str]] | None = None
        self.link_depth = 0  # open elements when the current link began; 0 outside links
        at = 0
        while token := _TOKEN.search(html, at):
            if token.start() > at:
                self._text(html[at:token.start()])
            at = token.end()
            if name := token["end"]:
                self._end(name.lower())
            elif name := token["start"] or token["start2"]:
                name = name.lower()
                self._start(name, token["attrs"] or token["attrs2"] or "")
                if name in _RAW_TEXT:
                    closing = re.compile(f"</{name}[\\s/>]", re.I).search(html, at)
                    at = closing.start() if closing else len(html)
        self._text(html[at:])

    def _close(self, names: Iterable[str], shields: Iterable[str]) -> None:
        if not any(self.count[name] for name in names):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] in names:
                self._cut(depth)
                return
            if self.open[depth][0] in shields:
                return

    def _cut(self, depth: int) -> None:
        for name, _, _ in self.open[depth:]:
            self.count[name] -= 1
            if name in BLOCKS:
                self.run = None
        del self.open[depth:]
        if len(self.open) < self.link_depth:
            self.link_depth = 0

    def _is_marked(self, tag: str, attrs: str) -> bool:
        if tag in ("html", "body", "article", "main"):
            return False
        marks = MARKS if self.count["article"] or self.count["main"] else MARKS | PAGE_HEADER
        if tag == "form" or tag in marks:
            return True
        # The id of a heading, or of a section in an article, names a passage.
        passage = tag in _HEADINGS or tag == "section" and self.count["article"]
        for kind, value in _ROLE.findall(attrs) if "=" in attrs else ():
            if not (passage and kind.lower() == "id"):
                for name in value.lower().strip("\"'").split():
                    words = set(_WORDS.findall(name))
                    if words & marks and words <= marks | PLACES:
                        return True
        return False

    def _start(self, tag: str, attrs: str) -> None:
        _, element, dropped = self.open[-1]
        if tag in VOID:
            if tag == "hr":
                self.run = None
            elif tag == "br" and self.run is not None:
                self.run.append((element, " "))
            self.tags[element] += not dropped
            return
        if tag in BLOCKS:
            self._close(("p",), _P_SHIELDS)
            if tag in _ENDS:
                names, shields = _ENDS[tag]
                self._close(names.split(), shields.split())
            _, element, dropped = self.open[-1]
            self.run = None
        dropped = dropped or tag in DROPPED
        marked = not dropped and self._is_marked(tag, attrs)
        if marked or tag in BLOCKS and not dropped:
            self.names.append(tag)
            self.marked.append(marked)
            self.parents.append(element)
            for counts in (self.chars, self.tags, self.link_chars, self.link_tags):
                counts.append(0)
            element = len(self.names) - 1
        if not dropped:
            self.tags[element] += 1
            if tag == "a":
                self.link_tags[element] += 1
                self.link_depth = len(self.open)
        if tag in BLOCKS or dropped or marked:
            self.open.append((tag, element, dropped))
            self.count[tag] += 1

    def _end(self, tag: str) -> None:
        if tag == "a":
            self.link_depth = 0
        if self.count[tag]:
            self._close((tag,), ())

    def _text(self, data: str) -> None:
        _, element, dropped = self.open[-1]
        if dropped or not data:
            return
        if self.run is None:
            if data.isspace():
                return
            self.run = []
            self.texts.append(self.run)
        data = unescape(data)
        self.run.append((element, data))
        size = len(data.strip())
        self.chars[element] += size
        if self.link_depth:
            self.link_chars[element] += size


def _density(chars: int, tags: int, link_chars: int, link_tags: int, page_links: float) -> float:
    """Composite text density; ``page_links`` is the share of link characters in the body.

    Text with few or no links counts as having a hundredth of them, so that
    the density of link-free elements doesn't depend on their size.
    """
    if not chars:
        return 0.0
    tags = max(tags, 1)
    fewer_links = chars / max(link_chars, chars / 100) * tags / max(link_tags, tags / 100)
    base = log(chars / max(chars - link_chars, 1) * link_chars + page_links * chars + e)
    return chars / tags * log(fewer_links) / log(base + e - 1)


def _common(elements: Iterable[int], parents: list[int]) -> int:
    """The innermost element that holds all ``elements``; parents come before their children."""
    left = {-i for i in elements}
    heap = sorted(left)
    while len(left) > 1:
        last = heappop(heap)
        left.remove(last)
        if (up := -parents[-last]) not in left:
            left.add(up)
            heappush(heap, up)
    return -left.pop()


class _Densities:
    """Densities and density sums of a page's elements, without the elements ``left_out`` and all in them."""

    def __init__(self, page: _Page, left_out: set[int]):
        size, parents = len(page.names), page.parents
        self.out = [False] * size
        for i in range(1, size):
            self.out[i] = i in left_out or self.out[parents[i]]
        own = [(0, 0, 0, 0) if out else counts
               for out, *counts in zip(self.out, page.chars, page.tags, page.link_chars, page.link_tags)]
        columns = [list(c) for c in zip(*own)]
        for counts in columns:
            for i in range(size - 1, 0, -1):
                counts[parents[i]] += counts[i]
        self.chars = columns[0]
        page_links = columns[2][0] / max(self.chars[0], 1)
        self.density = [_density(*counts, page_links) for counts in zip(*columns)]
        self.sums = [_density(*counts, page_links) for counts in own]  # text directly in an element counts as a child
        for i in range(1, size):
            self.sums[parents[i]] += self.density[i]
        self.best = list(range(size))  # the element with the largest sum in each subtree
        for i in range(size - 1, 0, -1):
            up = parents[i]
            if not self.out[i] and self.sums[self.best[i]] >= self.sums[self.best[up]]:
                self.best[up] = self.best[i]

    @property
    def peak(self) -> float:
        return self.sums[self.best[0]]


def _measured(page: _Page) -> _Densities:
    """Densities without the marked elements, except those around the article."""
    marked = {i for i, m in enumerate(page.marked) if m}
    rest = _Densities(page, marked)
    if not marked:
        return rest
    whole = _Densities(page, set())
    path, at = [], whole.best[0]
    while at:
        path.append(at)
        at = page.parents[at]
    articles = {i for i, name in enumerate(page.names) if name in ("article", "main")}
    # Nothing outside replaces an article that only marked elements hold.
    alone = not articles.isdisjoint(path) and not any(rest.chars[i] for i in articles)
    enough = whole.peak * (1 if alone else REST_SHARE)
    if rest.peak >= enough:
        return rest
    around = [i for i in reversed(path) if i in marked]
    # As few of them as give the page an article, from the outermost: comments within a marked layout still go.
    n = bisect_left(range(len(around)), enough,
                    key=lambda n: _Densities(page, marked.difference(around[:n])).peak)
    return _Densities(page, marked.difference(around[:n]))


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, one per line; empty if there is none.

    Character references are decoded and white space inside a block becomes
    one space. Null, empty and text-free pages give an empty text; broken
    markup is read as browsers do in the common cases (missing end tags).
    """
    page = _Page(html or "")
    size = len(page.names)
    found = _measured(page)
    density, best = found.density, found.best

    path = [best[0]]
    while path[-1]:
        path.append(page.parents[path[-1]])
    threshold = min(density[i] for i in path)
    reached, parts = [True] + [False] * (size - 1), {best[0]}
    for i in range(1, size):
        reached[i] = reached[page.parents[i]] and not found.out[i] and density[i] >= threshold
        if reached[i]:
            parts.add(best[i])
    tagged = [name in ("article", "main") for name in page.names]
    for i in range(1, size):
        tagged[i] = tagged[i] or tagged[page.parents[i]]
    if tagged[best[0]]:
        parts = {i for i in parts if tagged[i]}
    top = around = _common(parts, page.parents)
    while around > 0 and page.names[around] not in ("article", "main"):
        around = page.parents[around]
    if around > 0:
        top = around
    else:  # the headline often stands apart
        headlines = [i for i in range(min(parts)) if page.names[i] == "h1" and not found.out[i]]
        top = _common({top, *headlines[-1:]}, page.parents)
    content = [i == top for i in range(size)]
    for i in range(top + 1, size):
        content[i] = content[page.parents[i]] and not found.out[i]
    blocks = (" ".join("".join(text for element, text in run if content[element]).split()) for run in page.texts)
    return "\n".join(block for block in blocks if block)


def with_main_text(pages: DataFrame, keep: list[str], html_col: str = "html") -> DataFrame:
    """The columns ``keep`` of every page and its main ``text``."""

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, html_col):
            texts = pa.array([main_text(h) for h in block.column(html_col).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*(block.column(c) for c in keep), texts], [*keep, "text"])

    schema = T.StructType([pages.schema[c] for c in keep]).add("text", "string")
    return pages.select(*dict.fromkeys([*keep, html_col])).mapInArrow(extract, schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all ``pages``."""
    texts = with_main_text(table(spark, folder, "pages"), ["page_id", "url"])
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
