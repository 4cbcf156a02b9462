"""The main text of web pages, found by composite text density.

A node of the page that holds much text in few tags, and little of it in
links, is dense. The node whose children are densest together holds the
article or its largest section. The sparsest node on the way from there up to
the body sets how dense article text is. The article reaches up to the last
node on that way with other parts as dense as that, and at least to an article
element. Outside such an element, lists and boxes in it that are less dense, and
mostly links, are dropped. Menus, forms, adverts and the like are known by their
tags, roles and class names, unless the page's title or first article is in them.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.shared import bound_batches

#: Elements that never hold article text.
DROPPED = frozenset("head title script style noscript template nav header footer aside form button select option textarea input iframe svg canvas object dialog menu".split())
#: Classes, ids and roles that mark such a part.
DROPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement banner promo sponsor sponsored cookie cookies consent notice popup modal sidebar menu nav navbar navigation "
    "breadcrumb breadcrumbs header footer comment comments disqus replies share sharing social related newsletter subscribe complementary contentinfo search".split()
)
#: Words that mark it in a longer name too, as in comment-list; the others may well tell what an article is about.
TELLING = frozenset("comment comments disqus sidebar cookie cookies advert advertisement newsletter breadcrumb breadcrumbs navbar".split())
HEADINGS = frozenset(f"h{n}" for n in range(1, 7))
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre "
    "section summary table tbody td tfoot th thead tr ul".split()
)
#: Mostly links, these are menus; a paragraph may well be.
BOXES = frozenset("dd details div dl fieldset ol section table ul".split())
_NAME = re.compile(r"[a-z]+")
_SPACE = re.compile(r"\s+")


class Node:
    __slots__ = ("tag", "parent", "children", "named", "dropped", "in_p", "in_li", "chars", "link_chars", "tags", "link_tags", "density")

    def __init__(self, tag: str, parent: Node | None, named: bool = False):
        self.tag, self.parent, self.named, self.dropped = tag, parent, named, False
        #: Whether a paragraph or list item is open here that the next block or item would end.
        self.in_p = tag == "p" or parent is not None and parent.in_p and tag not in BLOCKS
        self.in_li = tag == "li" or parent is not None and parent.in_li and tag not in ("ul", "ol")
        self.children: list[Node | str] = []
        self.chars = self.link_chars = self.tags = self.link_tags = 0
        self.density = 0.0
        if parent is not None:
            parent.children.append(self)


def _is_named(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
    """Whether an element is hidden or named as something other than the article."""
    for key, value in attrs:
        if key == "hidden" or key == "aria-hidden" and value == "true":
            return True
        if key in ("class", "id", "role") and value and tag not in ("article", "main"):
            names = value.lower().split()
            if not DROPPED_NAMES.isdisjoint(names) or tag not in HEADINGS and any(not TELLING.isdisjoint(_NAME.findall(name)) for name in names):
                return True
    return False


class Tree(HTMLParser):
    """Nodes of a page in page order, however badly its tags are closed."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.open = Node("html", None)
        self.nodes = [self.root]
        self.opened: Counter[str] = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            return
        if tag in BLOCKS and self.open.in_p:
            self._close("p")
        if tag == "li" and self.open.in_li:
            self._close("li")
        if tag == "br":
            self.open.children.append(" ")
        node = Node(tag, self.open, bool(attrs) and _is_named(tag, attrs))
        self.nodes.append(node)
        if tag not in VOID:
            self.open = node
            self.opened[tag] += 1

    def _close(self, tag: str) -> None:
        """End the innermost open ``tag`` and all that is open in it."""
        closed = None
        while closed != tag:
            closed = self.open.tag
            self.opened[closed] -= 1
            self.open = self.open.parent

    def handle_endtag(self, tag: str) -> None:
        if self.opened[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        self.open.children.append(data)


def _drop(tree: Tree) -> None:
    """Mark what does not belong to the article, by its tag or name."""
    first = next((node for node in tree.nodes if node.tag == "article"), None)
    holders = set()
    for node in tree.nodes:
        if node is first or node.tag in ("main", "h1"):
            while node is not None and node not in holders:
                holders.add(node)
                node = node.parent
    for node in tree.nodes[1:]:
        node.dropped = node.parent.dropped or node.tag in DROPPED or node.named and node not in holders


def _density(chars: int, link_chars: int, tags: int, link_tags: int, page: Node) -> float:
    tags, links, link_tags = max(tags, 1), max(link_chars, 1), max(link_tags, 1)
    base = math.log(chars / max(chars - link_chars, 1) * link_chars + page.link_chars / page.chars * chars + math.e)
    return chars / tags * math.log(max(chars / links * tags / link_tags, 1) + 1) / math.log(base + math.e - 1)


def _measure(tree: Tree) -> None:
    """Characters, tags and composite density of every node; children come after their parents, so sums run backwards."""
    for node in reversed(tree.nodes):
        node.chars += sum(len(c.strip()) for c in node.children if isinstance(c, str))
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.tags + 1
        if node.parent is not None and not node.dropped:
            up = node.parent
            up.chars, up.tags = up.chars + node.chars, up.tags + node.tags + 1
            up.link_chars, up.link_tags = up.link_chars + node.link_chars, up.link_tags + node.link_tags
    for node in tree.nodes:
        if node.chars and not node.dropped:
            node.density = _density(node.chars, node.link_chars, node.tags, node.link_tags, tree.root)


def _has_other_part(node: Node, part: Node, least: float, page: Node) -> bool:
    """Whether a block of ``node`` besides ``part``, or the text that stands in none of its blocks, is dense enough for an article."""
    blocks = [c for c in node.children if isinstance(c, Node) and not c.dropped and (c.tag in BLOCKS or c is part)]
    if any(c.density >= least for c in blocks if c is not part):
        return True
    chars = node.chars - sum(c.chars for c in blocks)
    links, link_tags = node.link_chars - sum(c.link_chars for c in blocks), node.link_tags - sum(c.link_tags for c in blocks)
    return chars > 0 and node.tag != "a" and _density(chars, links, node.tags - sum(c.tags + 1 for c in blocks), link_tags, page) >= least


def _article(best: Node, least: float, page: Node) -> Node:
    """The node that holds all of the article of which ``best`` is the densest part."""
    top = part = best
    in_article = best.tag == "article"
    while part.parent is not None:
        node = part.parent
        if node.tag == "article" and not in_article or _has_other_part(node, part, least, page):
            top = node
        in_article = in_article or node.tag == "article"
        part = node
    return top


def _blocks(top: Node, least: float) -> list[str]:
    """Text of the blocks below ``top`` in page order, white space collapsed; the walk keeps its own stack."""
    blocks, current, stack = [], [], [iter(top.children)]
    around, menus = top, True
    while around is not None and menus:
        around, menus = around.parent, around.tag != "article"
    closing = [True]

    def end() -> None:
        text = _SPACE.sub(" ", "".join(current)).strip()
        if text:
            blocks.append(text)
        current.clear()

    while stack:
        child = next(stack[-1], None)
        if child is None:
            stack.pop()
            if closing.pop():
                end()
        elif isinstance(child, str):
            current.append(child)
        elif not child.dropped and not (menus and child.tag in BOXES and child.density < least and 2 * child.link_chars > child.chars):
            if child.tag in BLOCKS:
                end()
            stack.append(iter(child.children))
            closing.append(child.tag in BLOCKS)
    return blocks


def main_text(html: str | None) -> str:
    """The article of a page, one line per block; empty for a page without text."""
    tree = Tree()
    tree.feed(html or "")
    tree.close()
    _drop(tree)
    _measure(tree)
    if not tree.root.chars:
        return ""
    together = [(sum(c.density for c in node.children if isinstance(c, Node) and c.tag in BLOCKS), -n) for n, node in enumerate(tree.nodes) if not node.dropped]
    best = tree.nodes[-max(together)[1]]
    least, up = best.density, best
    while up.parent is not None:
        up = up.parent
        least = min(least, up.density)
    return "\n".join(_blocks(_article(best, least, tree.root), least))


def extracted(pages: DataFrame, html: str = "html", into: str = "main_text") -> DataFrame:
    """All rows and columns, and the main text in column ``into``, which replaces one of that name."""
    def arrow(texts: pa.Array) -> pa.Array:
        return pa.array([main_text(t) for t in texts.to_pylist()], pa.string())

    text: Column = F.arrow_udf(arrow, "string").asNondeterministic()(F.col(html))
    return bound_batches(pages).withColumn(into, text)
