"""Main text of web pages, separated from boilerplate by a minimum cut.

A page is cut into blocks of text, as its block elements break them. A small
classifier gives every block a leaning from its words, its links and the tags,
classes and ids around it. Names say little of an element that holds the page's
main part, whose layout they describe, so there they do not count against it.
The leaning becomes the capacity of an edge from the
content side or to the boilerplate side. Further edges tie each block to its
neighbours, the stronger the closer they stand in the document tree. The
cheapest cut between both sides then labels all blocks of the page together, so
a short line between paragraphs stays and a long notice in a sidebar goes.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.llm.frames import map_batches, table

# Elements whose content is never text of the page.
_SILENT = "script style noscript template svg math iframe object title textarea select canvas audio video"
_SILENT_NAMES = frozenset(_SILENT.split())
# Elements that do not end a block.
_INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark meta q s samp small span "
    "strike strong sub sup td th time tt u var wbr".split()
)
_SPACED = frozenset(["br", "td", "th", "img", "input"])
_EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
# An opening tag of the first kind ends an open element of the second.
_ENDS = {"li": "li", "dt": "dd", "dd": "dt", "tr": "tr", "option": "option"}

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<silent>%s)(?=[\s/>])(?:[^<>"']|"[^"]*"|'[^']*')*>.*?(?:</(?P=silent)\s*>|\Z)"""
    r"""|<(?P<end>/?)(?P<name>[a-zA-Z][\w:-]*)(?P<rest>(?:[^<>"']|"[^"]*"|'[^']*')*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""" % "|".join(_SILENT.split()),
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"""\b(?:class|id|(role))\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=/]|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.IGNORECASE)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# What an element's tag, and the words of its class, id or role, say of the text inside.
_TAG_LEANING = {
    "article": 4.0, "main": 3.0, "h1": 1.0, "p": 0.5, "blockquote": 0.5, "pre": 0.5,
    "nav": -12.0, "footer": -12.0, "aside": -12.0, "form": -12.0, "header": -12.0, "menu": -12.0, "button": -12.0, "dialog": -12.0,
}
_NAME_LEANING = dict.fromkeys("article content entry main post story".split(), 2.0) | dict.fromkeys(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer discussion "
    "footer form header login masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo "
    "recommended related replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe tags "
    "toolbar widget contentinfo complementary dialog".split(),
    -12.0,
)
# What follows these in a name is a part of the page's layout, not what the element holds.
_LAYOUT = frozenset("has no with without".split())
_NEIGHBOUR = 1.5
# What an element needs to be taken for the wrapper of the main part: one of these inside, and this share of the plain text.
_MAIN_TAGS = frozenset("article main h1".split())
_WRAPPED = 1 / 3
# Names of what readers write, which may be longer than the article.
_READERS = re.compile(r"comment|discussion|repl(?:y|ies)|respond", re.IGNORECASE)


# Flow below this counts as none.
_LEAST = 1e-9


@dataclass
class _Element:
    name: str
    around: _Element | None
    own: float = 0.0
    readers: bool = False
    depth: int = 0
    leaning: float = 0.0
    plain: int = 0
    holds_main: bool = False


@dataclass
class Block:
    """Text of one block, what its surroundings say of it, and where it stands."""

    text: str
    linked: int
    holder: _Element
    parent: _Element

    def gain(self) -> float:
        """Above zero if the block looks like content, below if like boilerplate."""
        words = self.text.count(" ") + 1
        links = self.linked / len(self.text)
        sentence = 0.5 if self.text[-1] in ".!?:;\"'”»…" else -0.5
        return self.holder.leaning + min(words / 12, 2.5) - 1.0 + sentence - 4.0 * links


def _named(names: list[str]) -> float:
    """What an element's classes and id say; a layout name beside one of content costs nothing."""
    leanings = []
    for name in names:
        words = takewhile(lambda word: word not in _LAYOUT, map(str.lower, _WORDS.findall(name)))
        leanings.append(min((_NAME_LEANING[word] for word in words if word in _NAME_LEANING), default=0.0))
    least, most = min(leanings, default=0.0), max(leanings, default=0.0)
    return most if least >= 0 else 0.0 if most > 0 else least


def _element(name: str, attributes: str, around: _Element) -> _Element:
    leaning = _TAG_LEANING.get(name, 0.0)
    if attributes and name not in ("html", "body"):
        if _HIDDEN.search(attributes):
            leaning = -12.0
        names = []
        for role, *values in _NAMES.findall(attributes):
            if role:
                leaning += _named(values)
            else:
                names += "".join(values).split()
        leaning += _named(names)
    return _Element(name, around, leaning, bool(attributes and _READERS.search(attributes)), around.depth + 1)


def _lean(elements: list[_Element], found: list[Block]) -> None:
    """Set what each element's surroundings say, once all that it holds is known."""
    for block in found:
        block.holder.plain += len(block.text) - block.linked
    for element in reversed(elements):
        around = element.around
        if around:
            around.plain += element.plain
            around.holds_main |= element.holds_main or element.name in _MAIN_TAGS
    whole = elements[0].plain
    for element in elements[1:]:
        wraps = element.holds_main and element.plain >= _WRAPPED * whole and not element.readers
        element.leaning = element.around.leaning + (max(element.own, 0.0) if wraps else element.own)


def blocks(html: str) -> list[Block]:
    """The page's blocks in order; white space is collapsed and references are decoded."""
    elements = [_Element("", None)]
    stack, found, parts, linked, at, skip = elements[:], [], [], 0, 0, 0

    def finish() -> None:
        nonlocal parts, linked
        if parts:
            text = " ".join("".join(parts).split())
            if text:
                holder = next(e for e in reversed(stack) if e.name not in _INLINE)
                parent = next(e for e in reversed(stack) if e.name not in _INLINE and e.name != "p")
                found.append(Block(text, min(linked, len(text)), holder, parent))
            parts, linked = [], 0

    def close(name: str) -> None:
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].name == name:
                del stack[i:]
                return
            if name in ("p", "li", "dd", "dt", "tr", "option") and stack[i].name in ("ul", "ol", "dl", "table", "div", "article"):
                return

    def read(text: str) -> None:
        nonlocal linked
        if text and not skip:
            text = unescape(text) if "&" in text else text
            parts.append(text)
            if any(element.name == "a" for element in stack):
                linked += len(text.strip())

    for mark in _MARKUP.finditer(html):
        read(html[at : mark.start()])
        at = mark.end()
        name = mark["name"]
        if name is None:
            continue
        name = name.lower()
        if name in _SPACED:
            parts.append(" ")
        if name not in _INLINE:
            finish()
        if name == "head":
            skip = not mark["end"]
        elif name == "body":
            skip = 0
        if mark["end"]:
            close(name)
        elif name not in _EMPTY and name not in _SILENT_NAMES:
            if name not in _INLINE:
                close("p")
            if name in _ENDS:
                close(name)
                close(_ENDS[name])
            elements.append(_element(name, mark["rest"], stack[-1]))
            stack.append(elements[-1])
    read(html[at:])
    finish()
    _lean(elements, found)
    return found


def minimum_cut(gains: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay on the content side of the cheapest cut.

    Content nodes hang on the source with their gain, others on the sink with
    their loss; `ties` are edges in both directions. Each round measures how far
    nodes are from the source and sends all flow that fits along ways that lead
    on, so a page of any length takes few rounds. What the source still reaches
    in the end is the content side.
    """
    heads, room, edges = [], [], [[] for _ in gains]
    for i, j, weight in ties:
        for a, b in ((i, j), (j, i)):  # edges 2k and 2k + 1 are each other's reverse
            edges[a].append(len(heads))
            heads.append(b)
            room.append(weight)
    supply, demand = [max(g, 0.0) for g in gains], [max(-g, 0.0) for g in gains]
    while True:
        sources = [i for i, left in enumerate(supply) if left > _LEAST]
        far, queue, open_ = [-1] * len(gains), list(sources), False
        for i in sources:
            far[i] = 0
        for i in queue:
            open_ = open_ or demand[i] > _LEAST
            for edge in edges[i]:
                j = heads[edge]
                if far[j] < 0 and room[edge] > _LEAST:
                    far[j] = far[i] + 1
                    queue.append(j)
        if not open_:
            return [distance >= 0 for distance in far]
        turn = [0] * len(gains)
        for source in sources:
            path, i = [], source
            while supply[source] > _LEAST:
                if demand[i] > _LEAST:
                    flow = min(supply[source], demand[i], *(room[edge] for edge in path))
                    supply[source] -= flow
                    demand[i] -= flow
                    for edge in path:
                        room[edge] -= flow
                        room[edge ^ 1] += flow
                    path, i = [], source
                elif turn[i] < len(edges[i]):
                    edge = edges[i][turn[i]]
                    if room[edge] > _LEAST and far[heads[edge]] == far[i] + 1:
                        path.append(edge)
                        i = heads[edge]
                    else:
                        turn[i] += 1
                elif path:
                    i = heads[path.pop() ^ 1]
                    turn[i] += 1
                else:
                    break


def main_text(html: str | None) -> str:
    """The main text of a page, a line per block; empty if there is none."""
    found = blocks(html or "")
    ties, last = [], {}
    for i, block in enumerate(found):
        near = last.get(id(block.parent))
        if i:
            before = found[i - 1]
            apart = 0 if before.parent is block.parent else 1 + abs(before.parent.depth - block.parent.depth)
            ties.append((i - 1, i, _NEIGHBOUR / (1 + 2 * apart)))
        if near is not None and near != i - 1:
            ties.append((near, i, _NEIGHBOUR))
        last[id(block.parent)] = i
    kept = minimum_cut([block.gain() for block in found], ties)
    return "\n".join(block.text for block, content in zip(found, kept, strict=True) if content)


def extract(pages: DataFrame) -> DataFrame:
    """Main text of every page of `pages` (page_id, url, html): page_id, url, text, n_chars.

    A null or empty page has the empty text. Each row gives one row, repeats
    included; an empty table gives an empty result; other columns are ignored.
    """

    def each(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [main_text(html) for html in batch.column(2).to_pylist()]
        columns = [*batch.columns[:2], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    return map_batches(rows, each, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of all pages."""
    return extract(table(spark, tables_dir, "pages"))
