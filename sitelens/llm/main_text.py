"""Extract the main text of web pages by a minimum cut between content and boilerplate.

A page becomes a list of blocks, the texts between the starts and ends of block elements.  A linear classifier gives each block a
cost for either label, from its length, links and punctuation and from the elements around it.  The costs are the capacities
of edges to two terminals.  Blocks that follow each other, or stand in one element, are joined by edges that
weaken with their distance in the element tree.  The maximum flow finds the cheapest labelling: clear blocks decide for unclear neighbours.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from sitelens.llm import text_bytes as tb

BLOCK_TAGS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
SILENT_TAGS = frozenset("audio button canvas datalist iframe noscript object script select style svg template textarea title video".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Starting the first element ends an open one of the others.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"), "tr": ("td", "th", "tr")}

BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
CONTENT_TAGS = frozenset("article main".split())
BOILERPLATE_NAMES = frozenset("""ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs captcha comment comments complementary consent
    contentinfo cookie cookies copyright dialog discussion disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice
    notification pager pagination paywall popup promo promotion recommended related replies reply respond search share sharing sidebar signup social
    sponsor sponsored subscribe toolbar widget""".split())
CONTENT_NAMES = frozenset("article articlebody body content entry main post story text".split())
_NAME = re.compile(r"(?:(?:has|with|no|without)[-_])?[A-Z]?[a-z]+|[A-Z]+")

# Log odds of content against boilerplate, in tenths.
BASE, SENTENCE, HEADING, LINKED, BARE, COPYRIGHT = -10, 10, 20, -50, -10, -60
PER_WORD, MOST_WORDS = 1, 40
IN_BOILERPLATE, IN_FORM, IN_CONTENT, IN_NAMED_CONTENT = -200, -60, 40, 20
NEIGHBOURS, SIBLINGS = 30, 10


class Element(NamedTuple):
    """An open element with what its ancestors and itself say about the text inside."""

    tag: str
    number: int
    parent: Element | None
    depth: int
    cost: int
    in_content: bool
    silent: bool


class Block(NamedTuple):
    text: str
    linked: int
    element: Element


@lru_cache(10_000)
def _named(names: str) -> tuple[bool, bool]:
    """Whether an element's names (id, class, role) speak of boilerplate, and whether of content."""
    words = {w.lower() for w in _NAME.findall(names)}
    content = bool(words & CONTENT_NAMES)
    return bool(words & BOILERPLATE_NAMES) or ("header" in words and not content), content


class PageReader(HTMLParser):
    """Splits a page into blocks, also where end tags are missing."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.linked, self.in_link, self.elements = 0, False, 0
        self.top = Element("", 0, None, 0, 0, False, False)
        self.open: dict[str, int] = {}

    def end_block(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                self.blocks.append(Block(text, self.linked, self.top))
            self.parts, self.linked = [], 0

    def _leave(self) -> str:
        tag = self.top.tag
        self.open[tag] -= 1
        self.top = self.top.parent
        return tag

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.in_link = True
        elif tag in VOID_TAGS:
            self.parts.append(" ")
        if tag not in BLOCK_TAGS and tag not in SILENT_TAGS:
            return
        if tag in BLOCK_TAGS:
            self.end_block()
            while self.top.tag == "p" or self.top.tag in ENDS.get(tag, ()):
                self._leave()
        up, found = self.top, dict(attrs)
        boilerplate, content = (False, False) if tag in ("html", "body") else _named(" ".join(found.get(k) or "" for k in ("id", "class", "role", "itemprop")))
        hidden = "hidden" in found or found.get("aria-hidden") == "true" or "display:none" in (found.get("style") or "").replace(" ", "")
        cost = up.cost
        if boilerplate or hidden or tag in BOILERPLATE_TAGS or (tag == "header" and not up.in_content):
            cost = IN_BOILERPLATE
        elif cost > IN_BOILERPLATE:
            if tag in CONTENT_TAGS:
                cost = IN_CONTENT
            elif tag == "form":
                cost = IN_FORM
            elif content and cost >= 0:
                cost = max(cost, IN_NAMED_CONTENT)
        self.elements += 1
        self.open[tag] = self.open.get(tag, 0) + 1
        self.top = Element(tag, self.elements, up, up.depth + 1, cost, up.in_content or tag in CONTENT_TAGS, up.silent or tag in SILENT_TAGS)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in SILENT_TAGS:  # as in <svg/>; other elements stay open
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        if self.open.get(tag):
            if tag in BLOCK_TAGS:
                self.end_block()
            while self._leave() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self.top.silent:
            self.parts.append(data)
            if self.in_link:
                self.linked += len(data)


def read_blocks(html: str) -> list[Block]:
    """Blocks of a page in page order."""
    reader = PageReader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    return reader.blocks


def block_cost(block: Block) -> int:
    """Log odds that a block is content."""
    text, words = block.text, block.text.count(" ") + 1
    cost = BASE + block.element.cost + PER_WORD * min(words, MOST_WORDS) + LINKED * min(block.linked, len(text)) // len(text)
    if block.element.tag in HEADINGS:
        cost += HEADING
    elif text[-1] in ".!?…:;。！？»”\"')":
        cost += SENTENCE
    elif words <= 3:
        cost += BARE
    return cost + (COPYRIGHT if "©" in text[:40] else 0)


def _distance(a: Element, b: Element) -> int:
    """Steps from one element to another in the tree."""
    steps = 0
    while a.number != b.number:
        if a.depth >= b.depth:
            a = a.parent
        else:
            b = b.parent
        steps += 1
    return steps


def smoothness_edges(blocks: Sequence[Block]) -> list[tuple[int, int, int]]:
    """Pairs of blocks that should rather have one label, with the cost if they don't.

    None joins the inside of a boilerplate element to the outside, so adverts don't pull at the paragraphs around them.
    """
    edges, last = [], {}
    for i, (_, _, element) in enumerate(blocks):
        marked = element.cost == IN_BOILERPLATE
        if i and marked == (blocks[i - 1].element.cost == IN_BOILERPLATE):
            edges.append((i - 1, i, NEIGHBOURS // max(1, _distance(blocks[i - 1].element, element))))
        place = element.parent.number if element.parent else 0, marked
        if place in last:
            edges.append((last[place], i, SIBLINGS))
        last[place] = i
    return edges


def minimum_cut(costs: Sequence[int], edges: Sequence[tuple[int, int, int]]) -> list[bool]:
    """Which nodes stay with the source when the cheapest cut parts it from the sink.

    A positive cost is the capacity from the source to the node, a negative one that to the sink.  Flow goes along shortest paths, all of
    one length at a time.
    """
    left, to, room, out = list(costs), [], [], [[] for _ in costs]
    for a, b, capacity in edges:
        out[a].append(len(to))
        out[b].append(len(to) + 1)
        to += [b, a]
        room += [capacity, capacity]
    while True:
        queue = [i for i, c in enumerate(left) if c > 0]
        level = [-1] * len(left)
        for i in queue:
            level[i] = 0
        sources, reached = list(queue), False
        for i in queue:
            reached |= left[i] < 0
            for e in out[i]:
                if room[e] and level[to[e]] < 0:
                    level[to[e]] = level[i] + 1
                    queue.append(to[e])
        if not reached:
            return [x >= 0 for x in level]
        following = [0] * len(left)
        for source in sources:
            path, i = [], source
            while left[source] > 0:
                if left[i] < 0:
                    flow = min(left[source], -left[i], *(room[e] for e in path))
                    left[source] -= flow
                    left[i] += flow
                    for e in path:
                        room[e] -= flow
                        room[e ^ 1] += flow
                    path, i = [], source
                elif following[i] < len(out[i]):
                    e = out[i][following[i]]
                    if room[e] and level[to[e]] == level[i] + 1:
                        path.append(e)
                        i = to[e]
                    else:
                        following[i] += 1
                elif path:
                    i = to[path.pop() ^ 1]
                    following[i] += 1
                else:
                    break


def main_text(html: str) -> str:
    """The page's content blocks, one a line."""
    blocks = read_blocks(html)
    kept = minimum_cut([block_cost(b) for b in blocks], smoothness_edges(blocks))
    return "\n".join(b.text for b, keep in zip(blocks, kept) if keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of the whole ``html``, replacing a column of that name.

    Content are articles with their headings; menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and readers' comments are
    not.  Character references are decoded, white space inside a block is one space, and each block is a line.  Null and empty pages, and those without
    content, give an empty text.
    """
    kept = [c for c in pages.columns if c != "text"]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in tb.slices(tb.flat(batch["html"])[1]):
                part = batch.slice(a, b - a)
                texts = pa.array([main_text(page.as_py() or "") for page in part["html"]], pa.string())
                yield pa.RecordBatch.from_arrays([*(part[c] for c in kept), texts], [*kept, "text"])

    return pages.mapInArrow(extract, T.StructType([*(T.StructField(c, pages.schema[c].dataType) for c in kept), T.StructField("text", T.StringType())]))
