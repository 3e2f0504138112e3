"""Main text of web pages by a minimum cut.

A page becomes a row of text blocks.  A linear classifier over each block's words, links and
surrounding elements gives its cost of being labelled content or boilerplate; these costs are the
capacities to the two terminals.  Neighbouring blocks and siblings are joined by edges that are the
stronger the closer the blocks stand in the document tree.  The minimum cut keeps what belongs together
on one side, so a short paragraph stays with its article and a long footer with its page frame.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Attributes of a tag.  Only a quote right after ``=`` opens a value that may hold ``>``; others are ordinary characters.
_attributes = r"""(?:[\s/]++|[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)?+)?+)*+"""
_tag = re.compile(rf"<(?:!--.*?(?:-->|\Z)|(/?)([a-zA-Z][a-zA-Z0-9:-]*+)({_attributes}|[^>]*+)>|[!?/][^>]*+>)", re.S)
_unfinished_tag = re.compile(r"<[a-zA-Z/!?][^<]*\Z")
#: Elements whose content is not text of the page.
SKIPPED = frozenset("script style noscript template textarea title svg math iframe object select option button canvas video audio".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rt rp s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Start tags that end open elements, up to the outermost of these that no other block element holds.
CLOSES = {
    "p": ("p",), "li": ("li", "p"), "dt": ("dt", "dd", "p"), "dd": ("dt", "dd", "p"), "td": ("td", "th", "p"), "th": ("td", "th", "p"), "tr": ("tr", "td", "th", "p"),
} | dict.fromkeys(("thead", "tbody", "tfoot"), ("thead", "tbody", "tfoot", "tr", "td", "th", "p"))
#: Block starts that end an open paragraph.
ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())

#: What an element around a block adds to the score for content.
ELEMENT_SCORES = {
    "article": 2.0, "main": 1.5, "p": 0.7, "nav": -6.0, "footer": -5.0, "aside": -6.0, "header": -2.5, "menu": -5.0, "dialog": -6.0, "fieldset": -4.0,
}
_names = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_word = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar nav navbar navigation menu breadcrumb breadcrumbs footer"
    " header masthead comment comments reply replies respond disqus notice notices alert cookie cookies consent gdpr share sharing social related recommended"
    " newsletter subscribe subscription signup login popup modal overlay widget disclaimer copyright legal pagination pager search form toolbar complementary"
    " contentinfo".split()
)
CONTENT_NAMES = frozenset("article content entry story post body text main".split())
#: Strength of the edge between two blocks with the same parent; it falls with their distance in the tree.
SMOOTHNESS = 1.5
#: What a form, or an element with a boilerplate name, adds to the score of the blocks in it unless it wraps the page's main part.
DOUBT = -6.0
#: An element with most of the page's text is no wrapper if content outside of it has this share of its size.
CONTENT_ELSEWHERE = 0.25


@dataclass
class Block:
    """A run of text between block boundaries."""

    parent: int  #: number of the element around the one that holds the text
    depth: int
    shared: int  #: how many of the elements around it also hold the block before
    score: float
    parts: list[str] = field(default_factory=list)
    link_chars: int = 0
    heading: bool = False
    #: Number and (negative) score of each element around it that is doubted for its name or as a form.
    doubts: tuple[tuple[int, float], ...] = ()


def _element_scores(name: str, attributes: str) -> tuple[float, float]:
    """What an element adds to the score, and what the doubts about it do."""
    score, doubt = ELEMENT_SCORES.get(name, 0.0), DOUBT * (name == "form")
    if attributes:
        words = {w.lower() for found in _names.findall(attributes) for w in _word.findall(" ".join(found))}
        if words & BOILERPLATE_NAMES:
            doubt += DOUBT
        elif words & CONTENT_NAMES:
            score += 1.0
    return score, 0.0 if name in ("html", "body") else doubt


def text_blocks(html: str) -> list[Block]:
    """The page's blocks in order; unclosed and misnested tags are tolerated."""
    blocks: list[Block] = []
    # Name, number of the innermost block element and of the one around it, their depth, score and doubts, and whether a heading.
    stack = [("", 0, -1, 1, 0.0, (), False)]
    number = links = shared = 0
    current: Block | None = None
    at, size = 0, len(html)
    tags_end = html.rfind(">") + 1  # no tag is finished behind it

    def close(index: int) -> None:
        nonlocal links, shared
        links -= sum(name == "a" for name, *_ in stack[index:])
        del stack[index:]
        shared = min(shared, stack[-1][3])

    while at < size:
        found = _tag.search(html, at, max(at, tags_end))
        text = html[at : found.start()] if found else _unfinished_tag.sub("", html[at:])
        if text and (current is not None or not text.isspace()):
            if current is None:
                _, _, parent, depth, score, doubts, heading = stack[-1]
                current = Block(parent, depth, shared, score, heading=heading, doubts=doubts)
                shared = depth
                blocks.append(current)
            current.parts.append(text)
            current.link_chars += len(text) * (links > 0)
        if not found:
            break
        at = found.end()
        if at == tags_end and found[0].startswith("<!--") and not found[0].endswith("-->"):
            break  # a comment that nothing ends
        ending, name, attributes = found.groups()
        if name is None:
            continue
        name = name.lower()
        if name == "br":
            if current is not None:
                current.parts.append(" ")
            continue
        if name not in INLINE:
            current = None
        if ending:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == name:
                    close(i)
                    break
            continue
        if name in SKIPPED and not attributes.endswith("/"):
            end = re.compile(rf"</{name}\b[^>]*>", re.I).search(html, at)
            at = end.end() if end else size
            continue
        if name in VOID or attributes.endswith("/"):
            continue
        ends = CLOSES.get(name, ()) or (("p",) if name in ENDS_PARAGRAPH else ())
        outermost = 0
        for i in range(len(stack) - 1, 0, -1) if ends else ():
            if stack[i][0] in ends:
                outermost = i
            elif stack[i][0] not in INLINE:
                break
        if outermost:
            close(outermost)
        number += 1
        links += name == "a"
        score, doubt = _element_scores(name, attributes)
        _, element, parent, depth, score_around, doubts, heading = stack[-1]
        if name not in INLINE:
            element, parent, depth, heading = number, element, depth + 1, name in ("h1", "h2", "h3", "h4", "h5", "h6")
        stack.append((name, element, parent, depth, score_around + score, (*doubts, (number, doubt)) if doubt else doubts, heading))
    return blocks


def content_score(block: Block, text: str) -> float:
    """Above 0 if the block alone looks like content, whatever the doubts about elements around it."""
    words = text.count(" ") + 1
    linked = block.link_chars / max(1, sum(map(len, block.parts)))
    return block.score + min(words, 40) / 20 - 0.5 - 3 * linked + 0.5 * block.heading


def block_scores(blocks: list[Block], texts: list[str]) -> list[float]:
    """The score of each block with the doubts about elements around it.

    A name such as ``with-sidebar`` or a form may also wrap the page's main part.  An element that holds
    most of the text is not doubted, unless there is enough content outside of it, as with long comments.
    """
    alone = [content_score(block, text) for block, text in zip(blocks, texts)]
    sizes = list(map(len, texts))
    held: dict[int, int] = {}
    for block, size in zip(blocks, sizes):
        for number, _ in block.doubts:
            held[number] = held.get(number, 0) + size
    wrappers: set[int] = set()
    doubted = lambda i: alone[i] + sum(doubt for number, doubt in blocks[i].doubts if number not in wrappers)
    # Elements with most of the text lie within each other, the outer ones with the smaller numbers.
    for element in sorted(number for number, size in held.items() if 2 * size > sum(sizes)):
        outside = (i for i, block in enumerate(blocks) if all(number != element for number, _ in block.doubts))
        if sum(sizes[i] for i in outside if doubted(i) > 0) >= CONTENT_ELSEWHERE * held[element]:
            break
        wrappers.add(element)
    return [doubted(i) for i in range(len(blocks))]


def minimum_cut(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Whether each node is on the content side of the minimum cut.

    A positive score is the capacity from the content terminal, a negative one that to the other.
    """
    n = len(scores)
    source, sink = n, n + 1
    to: list[int] = []
    room: list[float] = []
    out: list[list[int]] = [[] for _ in range(n + 2)]

    def join(a: int, b: int, forth: float, back: float) -> None:
        out[a].append(len(to))
        out[b].append(len(to) + 1)
        to.extend((b, a))
        room.extend((forth, back))

    for i, score in enumerate(scores):
        join(source, i, score, 0.0) if score > 0 else join(i, sink, -score, 0.0)
    for a, b, weight in edges:
        join(a, b, weight, weight)
    while True:
        level = [-1] * (n + 2)
        level[source] = 0
        queue = [source]
        for a in queue:
            for e in out[a]:
                if room[e] > 1e-9 and level[to[e]] < 0:
                    level[to[e]] = level[a] + 1
                    queue.append(to[e])
        if level[sink] < 0:
            return [depth >= 0 for depth in level[:n]]
        tried, path, a = [0] * (n + 2), [], source
        while True:
            if a == sink:
                flow = min(room[e] for e in path)
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow
                cut = next(i for i, e in enumerate(path) if room[e] <= 1e-9)
                a = to[path[cut] ^ 1]
                del path[cut:]
            while tried[a] < len(out[a]):
                e = out[a][tried[a]]
                if room[e] > 1e-9 and level[to[e]] == level[a] + 1:
                    break
                tried[a] += 1
            else:
                if a == source:
                    break
                a = to[path.pop() ^ 1]
                tried[a] += 1
                continue
            path.append(e)
            a = to[e]


def smoothness_edges(blocks: list[Block]) -> list[tuple[int, int, float]]:
    """Edges between neighbours, and from each block to the next one with the same parent."""
    edges, last = [], {}
    for i, block in enumerate(blocks):
        parent = block.parent
        if i:
            distance = block.depth + blocks[i - 1].depth - 2 * block.shared
            edges.append((i - 1, i, SMOOTHNESS / max(1, distance - 1) ** 2))
        if last.get(parent, i - 1) != i - 1:
            edges.append((last[parent], i, SMOOTHNESS / 2))
        last[parent] = i
    return edges


def main_text(html: str) -> str:
    """The main text of one page, a line for each block."""
    blocks, texts = [], []
    for block in text_blocks(html):
        text = " ".join(unescape("".join(block.parts)).split())
        if text:
            blocks.append(block)
            texts.append(text)
    if not blocks:
        return ""
    kept = minimum_cut(block_scores(blocks, texts), smoothness_edges(blocks))
    return "\n".join(text for text, keep in zip(texts, kept) if keep)


@F.arrow_udf(T.StringType())
def _main_text(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(html or "") for html in pages.to_pylist()], pa.string())


def extract_main_text(pages: DataFrame, html_column: str = "html", text_column: str = "text") -> DataFrame:
    """Add ``text_column``: the page's main text from its whole HTML, empty if it has none or is NULL.

    Character references are decoded and white space inside a block becomes one space.  Other columns
    are kept; one already named ``text_column`` is replaced.
    """
    return pages.withColumn(text_column, _main_text(F.col(html_column)))
