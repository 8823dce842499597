"""Main text of web pages by inference on the page's tree.

Each node of a page is main text or not.  A node's tag, names and text speak for one or
the other, and a parent and its child tend to agree: how well the two fit together is
counted on labelled pages.  Passing messages from the leaves to the root and back (sum-product,
exact on a tree) gives every text node its probability given the whole page.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from tabmill.llm.batches import keyed, map_texts
from tabmill.llm.page_tree import Node, parse

OTHER, MAIN = 0, 1
#: Four words at least, then a mark that ends a sentence.
_SENTENCE = re.compile(r"(?:\S+\s+){3}\S*[.!?\u2026\u3002]")


def evidence(node: Node) -> list[str]:
    """What a node shows: its tag and names, or whether its text is mostly links and reads
    like a sentence."""
    if node.tag != "#text":
        return [f"tag {node.tag}", *(f"name {n}" for n in dict.fromkeys(node.names))]
    links = "mostly links" if 2 * node.linked > len(node.text) else "few links"
    return [f"text {links}", f"text {'with' if _SENTENCE.search(node.text) else 'without'} a sentence"]


@dataclass
class PageModel:
    """Probabilities of the pairs other-other, other-main, main-other and main-main of a
    parent and its child: ``follows`` of the child's kind given the parent's, and
    ``shows[e]`` of the child's evidence ``e`` given both."""

    follows: tuple[float, ...]
    shows: dict[str, tuple[float, ...]]

    def potentials(self, node: Node) -> tuple[float, ...]:
        """How well a node fits each of the four pairs with its parent."""
        oo, om, mo, mm = self.follows
        for e in evidence(node):
            if e in self.shows:
                a, b, c, d = self.shows[e]
                oo, om, mo, mm = oo * a, om * b, mo * c, mm * d
        total = oo + om + mo + mm
        return oo / total, om / total, mo / total, mm / total

    def main_probabilities(self, nodes: list[Node]) -> list[float]:
        """The probability of each node to be main text; the page itself is not."""
        pairs = [self.potentials(node) for node in nodes]
        below = [(1.0, 1.0)] * len(nodes)  # what a node's children say about it
        message = [(1.0, 1.0)] * len(nodes)  # what a node says about its parent
        for i in range(len(nodes) - 1, 0, -1):  # children stand behind their parents
            (oo, om, mo, mm), (other, main) = pairs[i], below[i]
            a, b = oo * other + om * main, mo * other + mm * main
            message[i] = a, b = a / (a + b), b / (a + b)
            x, y = below[nodes[i].parent]
            x, y = x * a, y * b
            below[nodes[i].parent] = x / (x + y), y / (x + y)
        result = [0.0] * len(nodes)
        for i in range(1, len(nodes)):
            parent = result[nodes[i].parent]
            # What is known of the parent without this child's own message.
            x, y = (1 - parent) / message[i][0], parent / message[i][1]
            oo, om, mo, mm = pairs[i]
            other, main = below[i][0] * (x * oo + y * mo), below[i][1] * (x * om + y * mm)
            result[i] = main / (other + main)
        return result


def _kinds(nodes: list[Node]) -> list[int]:
    """The label of each node of a labelled page."""
    kinds = [OTHER]
    for node in nodes[1:]:
        part = "main" in node.names[-1:] or "other" in node.names[-1:]
        kinds.append((node.names[-1] == "main") * MAIN if part else kinds[node.parent])
    return kinds


def train(pages: Iterable[str]) -> PageModel:
    """Count evidence and parent-child pairs on labelled pages.

    In them the attribute ``data-part``, written last in a tag, is ``main`` for the element
    with the main text and ``other`` for parts inside it that don't belong to it.
    """
    pairs = [(OTHER, OTHER), (OTHER, MAIN), (MAIN, OTHER), (MAIN, MAIN)]
    seen, totals = Counter(), Counter()
    for page in pages:
        nodes = parse(page)
        kinds = _kinds(nodes)
        for node, kind in zip(nodes[1:], kinds[1:]):
            if node.names[-1:] in (["main"], ["other"]):
                node.names.pop()
            pair = kinds[node.parent], kind
            totals[node.tag == "#text", pair] += 1
            seen.update((e, pair) for e in evidence(node))
    count = {p: totals[False, p] + totals[True, p] for p in pairs}
    follows = tuple((count[p] + 0.5) / (count[p[0], OTHER] + count[p[0], MAIN] + 1) for p in pairs)
    shows = {e: tuple((seen[e, p] + 1) / (totals[e.startswith("text "), p] + 2) for p in pairs)
             for e in sorted({e for e, _ in seen})}
    return PageModel(follows, shows)


def main_text(page: str | None, model: PageModel) -> str:
    """The blocks of a page that are probably main text, one to a line."""
    nodes = parse(page or "")
    probabilities = model.main_probabilities(nodes)
    return "\n".join(n.text for n, p in zip(nodes, probabilities) if n.tag == "#text" and p >= 0.5)


def extract(pages: DataFrame, model: PageModel, key: str = "page_id", html: str = "html") -> DataFrame:
    """``(key, text)``: the main text of every whole page, empty if there is none.

    Character references are decoded, white space inside a block becomes one space, blocks
    stand in page order with a line feed between them.  A null page is empty.  Rows map one
    to one.
    """

    def work(piece: pa.RecordBatch) -> pa.RecordBatch:
        texts = [main_text(page, model) for page in piece.column(html).to_pylist()]
        return pa.RecordBatch.from_arrays([piece.column(key), pa.array(texts, pa.string())], [key, "text"])

    return map_texts(pages.select(key, html), html, work, keyed(pages, key, "text string"))
