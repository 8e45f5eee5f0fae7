"""Main text of web pages by minimum-cut labelling of their blocks.

A page is split into text blocks.  A linear classifier says for each block how likely it is content
rather than boilerplate; its costs are the capacities to the two terminals of a graph.  Neighbouring
blocks are joined by smoothness edges, the stronger the nearer they are in the page's tree, and so are
blocks next to each other inside the same element.  The
minimum cut separates content from boilerplate with the least total cost, so that an undecided block
follows its surroundings.
"""

from __future__ import annotations

import math
import re
from collections import deque
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements whose content is never text of the page; annotations repeat a formula in another notation.
HIDDEN = {"script", "style", "noscript", "template", "head", "title", "svg", "canvas", "iframe", "object", "select",
          "datalist", "option", "textarea", "button", "annotation", "annotation-xml"}
# Elements that may stand in head, whose end tag can be left out; any other, or text, ends it.
HEAD_ELEMENTS = {"html", "head", "base", "basefont", "bgsound", "link", "meta", "title", "noscript", "noframes", "style", "script", "template"}
# Elements that begin and end a block.
BLOCKS = {"html", "body", "address", "article", "aside", "blockquote", "caption", "center", "dd", "details", "dialog", "div", "dl", "dt",
          "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "li",
          "main", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
# Block elements that end by themselves when the next block begins.
LOOSE = {"p", "hr", "li", "dt", "dd", "td", "th", "tr", "h1", "h2", "h3", "h4", "h5", "h6"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BOILERPLATE_ELEMENTS = {"nav", "aside", "footer", "form", "dialog"}
CONTENT_ELEMENTS = {"article", "main"}
# Words in class, id and role that mark boilerplate.
BOILERPLATE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|alerts?|popup|modal|overlay|sidebar|side|menu|nav\w*|"
    r"breadcrumbs?|pagination|pager|toolbar|header|masthead|footer|comments?|replies|discussion|disqus|respond|related|recommended|share|"
    r"sharing|social|newsletter|subscribe|signup|login|search|widget|complementary|contentinfo|legal|disclaimer)(?:$|[\s_-])", re.I)
# Names that tell how a page or wrapper is laid out, such as no-sidebar or header-fixed, not what the element holds.
_BARS = r"(?:header|nav\w*|menu|sidebar|footer|toolbar)"
LAYOUT_NAMES = re.compile(
    rf"(?<!\S)(?:(?:no|not|has|have|with|without)[_-]\S+|(?:fixed|sticky)[_-]{_BARS}|{_BARS}[_-](?:fixed|sticky|none|off|enabled|disabled))(?!\S)",
    re.I)

# Weights of the block classifier, in units of log odds for content. Names and elements are evidence among
# other, so that short blocks take the label of their surroundings.
BASE, IN_BOILERPLATE, IN_CONTENT, HEADING, LINKS, LENGTH, SENTENCE = -1.5, -4.0, 0.5, 0.5, -4.0, 0.4, 0.5
# Edges between neighbours, the first divided by the square of one more than their distance in the page's tree.
NEXT_BLOCK, SAME_ELEMENT = 1.0, 1.5


@dataclass
class Element:
    tag: str
    boilerplate: bool
    content: bool
    above: tuple[Element, ...] = ()


def distance(a: Element, b: Element) -> int:
    """Steps between two elements in the tree of the page."""
    if a is b:
        return 0
    ours, theirs = (*a.above, a), (*b.above, b)
    shared = next((i for i, (x, y) in enumerate(zip(ours, theirs, strict=False)) if x is not y), min(len(ours), len(theirs)))
    return len(ours) + len(theirs) - 2 * shared


@dataclass
class Block:
    element: Element
    heading: bool
    parts: list[str] = field(default_factory=list)
    link_chars: int = 0

    def text(self) -> str:
        return " ".join("".join(self.parts).split())


class BlockParser(HTMLParser):
    """Collects the text blocks of a page with the element that holds each."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack = [Element("", False, False)]
        self.blocks = [Block(self.stack[0], False)]
        self.hidden: list[str] = []
        self.links = 0

    def _new_block(self, heading: bool = False) -> None:
        if self.blocks[-1].parts:
            self.blocks.append(Block(self.stack[-1], heading))
        else:
            self.blocks[-1] = Block(self.stack[-1], heading)

    def _named_boilerplate(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        """Whether class, id or role mark the element.  They never mark one that holds the page or its
        main text; an article inside another one is a comment or the like and can be marked."""
        if tag in ("html", "body", "main") or (tag == "article" and all(e.tag != "article" for e in self.stack)):
            return False
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        return bool(names and BOILERPLATE_NAMES.search(LAYOUT_NAMES.sub("", names)))

    def _end_lone_options(self, tag: str) -> None:
        """End options outside of any list where a block begins or ends; their end tag can be left out."""
        if tag in BLOCKS and all(t == "option" for t in self.hidden):
            self.hidden.clear()

    def handle_starttag(self, tag, attrs):
        if self.hidden:
            self._end_lone_options(tag)
            if self.hidden == ["head"] and tag not in HEAD_ELEMENTS:
                self.hidden.clear()
        if self.hidden or tag in HIDDEN:
            if tag in HIDDEN or tag == "noframes":
                self.hidden.append(tag)
            if tag != "body":
                return
            self.hidden.clear()
        if tag == "a":
            self.links = 1
        if tag in BLOCKS:
            if tag not in LOOSE:
                above = self.stack[-1]
                marked = tag in BOILERPLATE_ELEMENTS or (tag == "header" and not above.content) or self._named_boilerplate(tag, attrs)
                self.stack.append(Element(tag, above.boilerplate or marked, above.content or tag in CONTENT_ELEMENTS,
                                          (*above.above, above)))
            self.links = 0
            self._new_block(len(tag) == 2 and tag[0] == "h" and tag != "hr")
        elif tag == "br" or tag in VOID:
            self.handle_data(" ")

    def handle_endtag(self, tag):
        if self.hidden:
            self._end_lone_options(tag)
        if self.hidden:
            if tag in self.hidden:
                del self.hidden[self.hidden.index(tag):]
            return
        if tag == "a":
            self.links = 0
        if tag in BLOCKS:
            for i in range(len(self.stack) - 1, 0, -1):
                if self.stack[i].tag == tag:
                    del self.stack[i:]
                    break
            self._new_block()

    def handle_data(self, data):
        if self.hidden and self.hidden == ["head"] and not data.isspace():
            self.hidden.clear()
        if not self.hidden and (self.blocks[-1].parts or not data.isspace()):
            self.blocks[-1].parts.append(data)
            self.blocks[-1].link_chars += self.links * len(data)


def content_odds(block: Block, text: str) -> float:
    """Log odds of the block being content."""
    return (BASE + IN_BOILERPLATE * block.element.boilerplate + IN_CONTENT * block.element.content + HEADING * block.heading
            + LINKS * min(1.0, block.link_chars / len(text)) + LENGTH * math.log(len(text)) + SENTENCE * (text[-1] in ".!?。…"))


def minimum_cut(odds: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Label nodes so that the cost of going against ``odds`` plus that of cut ``edges`` is least.

    A node whose odds outweigh all its edges has its label for sure; its edges then add to the odds
    of its neighbours.  This settles most pages.  What is left is solved by augmenting paths.
    """
    odds, label = list(odds), [None] * len(odds)
    near: list[dict[int, float]] = [{} for _ in odds]
    for i, j, weight in edges:
        near[i][j] = near[j][i] = near[i].get(j, 0.0) + weight
    waiting = deque(range(len(odds)))
    while waiting:
        i = waiting.popleft()
        if label[i] is None and abs(odds[i]) >= sum(near[i].values()):
            label[i] = odds[i] > 0
            for j, weight in near[i].items():
                odds[j] += weight if label[i] else -weight
                del near[j][i]
                waiting.append(j)
            near[i] = {}
    rest = [i for i, known in enumerate(label) if known is None]
    supply = {i: odds[i] for i in rest}
    for start in rest:
        while supply[start] > 1e-12:
            before, queue, end = {start: start}, deque([start]), None
            while queue and end is None:
                i = queue.popleft()
                for j, left in near[i].items():
                    if left > 1e-12 and j not in before:
                        before[j] = i
                        queue.append(j)
                        if supply[j] < -1e-12:
                            end = j
                            break
            if end is None:
                break
            path = [end]
            while path[-1] != start:
                path.append(before[path[-1]])
            flow = min(supply[start], -supply[end], *(near[b][a] for a, b in zip(path, path[1:], strict=False)))
            for a, b in zip(path, path[1:], strict=False):
                near[b][a] -= flow
                near[a][b] += flow
            supply[start] -= flow
            supply[end] += flow
    reached = deque(i for i in rest if supply[i] > 1e-12)
    content = set(reached)
    while reached:
        for j, left in near[reached.popleft()].items():
            if left > 1e-12 and j not in content:
                content.add(j)
                reached.append(j)
    return [i in content if known is None else known for i, known in enumerate(label)]


def main_text(html: str | None) -> str:
    """The main text of a page, one block per line; empty for null, empty or textless pages."""
    parser = BlockParser()
    parser.feed(html or "")
    parser.close()
    blocks = [(b, t) for b in parser.blocks if (t := b.text())]
    last: dict[int, int] = {}
    edges = []
    for i, (block, _) in enumerate(blocks):
        if i:
            edges.append((i - 1, i, NEXT_BLOCK / (1 + distance(blocks[i - 1][0].element, block.element)) ** 2))
        if id(block.element) in last:
            edges.append((last[id(block.element)], i, SAME_ELEMENT))
        last[id(block.element)] = i
    keep = minimum_cut([content_odds(b, t) for b, t in blocks], edges)
    return "\n".join(t for (_, t), kept in zip(blocks, keep, strict=True) if kept)


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(id, url, text) of every row, from its whole html; other columns are not looked at.

    Null and textless pages give an empty text, an empty table gives no rows.
    """
    def extract(batches):
        for batch in batches:
            texts = pa.array([main_text(h.as_py()) for h in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["id", "url", "text"])

    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    return (rows.mapInArrow(extract, f"id {rows.schema['id'].dataType.simpleString()}, url string, text string")
            .withColumnRenamed("id", id_col))
