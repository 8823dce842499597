"""A small tree of the blocks of an HTML page.

Only elements that start a block of their own become nodes; text between them, inline
markup included, is a text node.  Broken markup never fails: missing end tags are
implied by the next block, end tags without a start are ignored.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

#: Elements that begin a new block.
BLOCKS = frozenset("""address article aside blockquote body button caption center dd details dialog dir div dl dt
fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html label legend li main menu nav ol
optgroup option p pre search section select summary table tbody td textarea tfoot th thead title tr ul""".split())
#: Elements whose content is no text of the page.
UNSEEN = "script|style|template|noscript|iframe|object|svg|canvas|audio|video"
#: An open element on the left ends where one of those on the right starts.
ENDED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option", "optgroup"}, "tr": {"tr", "tbody", "tfoot"},
    "td": {"td", "th", "tr", "tbody", "tfoot"}, "th": {"td", "th", "tr", "tbody", "tfoot"}, "head": {"body"},
    "p": BLOCKS - {"button", "label", "select", "option", "optgroup", "textarea", "body", "head", "html"},
}

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+(?<=/)>"  # a drawing without content
    rf"|<(?P<unseen>{UNSEEN})\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</(?P=unseen)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*'|[\"'])*+)>|<[!?/][^>]*>",
    re.IGNORECASE | re.DOTALL)
_NAMES = re.compile(r"\b(?:class|id|role|data-part)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_WORDS = re.compile(r"[a-z]+")
_BODY = re.compile(r"<body\b", re.IGNORECASE)


@dataclass
class Node:
    parent: int
    tag: str
    names: list[str] = field(default_factory=list)
    text: str = ""
    linked: int = 0


def parse(page: str) -> list[Node]:
    """The nodes of a page, parents before children and in page order.  Node 0 is the page
    itself; text nodes have the tag ``#text`` and at least one visible character.  A page
    that names no body is all body."""
    if not _BODY.search(page):
        page = f"<body>{page}"
    nodes, path = [Node(-1, "#page")], [0]
    parts: list[str] = []
    in_link, linked = False, 0

    def flush() -> None:
        nonlocal linked
        if parts and (text := " ".join(html.unescape("".join(parts)).split())):
            nodes.append(Node(path[-1], "#text", [], text, linked))
        parts.clear()
        linked = 0

    at = 0
    for token in _TOKEN.finditer(page):
        if token.start() > at:
            parts.append(page[at:token.start()])
            linked += in_link * (token.start() - at)
        at = token.end()
        tag = (token["tag"] or "").lower()
        if tag == "a":
            in_link = not token["end"]
        elif tag in ("br", "img"):
            parts.append(" ")
        elif tag in BLOCKS:
            flush()
            in_link = False
            if token["end"]:
                depth = len(path) - 1
                while depth and nodes[path[depth]].tag != tag:
                    depth -= 1
                if depth:
                    del path[depth:]
                continue
            while tag in ENDED_BY.get(nodes[path[-1]].tag, ()):
                path.pop()
            names = [w for found in _NAMES.findall(token["attributes"]) for w in _WORDS.findall("".join(found).lower())]
            nodes.append(Node(path[-1], tag, names))
            if tag != "hr":
                path.append(len(nodes) - 1)
    parts.append(page[at:])
    flush()
    return nodes
