"""Main text of web pages, by composite text density.

For every element of a page, the characters per tag, lowered where they stand
in links, tell text from markup.  The element whose children have the greatest
sum of densities holds the article; from there the choice climbs towards the
body as long as what it gains is as dense as the path to the body asks.
"""

from __future__ import annotations

import html as references
import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from reelpulse.llm.words import text_blocks

# A comment, a declaration, or a tag: its name and attributes, whose values may be quoted or not.  What never ends
# goes on to the end of the page.
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z) | <[!?][^>]*+(?:>|\Z)
                        | <(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+) | [^>])*+)(?:>|\Z)""", re.S | re.X)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title xmp".split())  # no tags inside
INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i kbd mark q s samp small span strike strong sub sup "
                   "time tt u var wbr ins del label".split())
# Starting one of these ends an open paragraph.
BLOCKS = frozenset("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main "
                   "nav ol p pre section table ul".split())
# These end an open element of the same kind, up to the list or table around it.
ITEMS = {"li": "ul ol menu", "dt": "dl", "dd": "dl", "tr": "table", "td": "tr table", "th": "tr table",
         "option": "select datalist"}
IN_HEAD = frozenset("head title meta link base script style noscript template".split())
DEEPEST = 512  # elements below this depth are put beside each other, as browsers do
# Never part of an article.
CLUTTER = frozenset("script style noscript template nav footer aside button select textarea iframe object svg canvas "
                    "title head menu dialog input".split())
CLUTTER_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|alert|popup|modal|newsletter|"
    r"subscribe|menu|nav\w*|breadcrumbs?|sidebar|side|widget|footer|masthead|share|sharing|social|related|recommend\w*|"
    r"comments?|commentlist|disqus|replies|respond|login|search|pagination|pager|toolbar|skip\w*|hidden)(?:$|[\s_-])", re.I)
# Sections of replies, which can be longer than the article.
REPLIES = re.compile(r"(?:^|\s)(?:comments?|comment-?list|comments-area|disqus(?:_thread)?|replies|respond)(?:$|\s)", re.I)


class Node:
    __slots__ = ("tag", "parent", "parts", "names", "chars", "tags", "link_chars", "link_tags", "density", "total")

    def __init__(self, tag: str, parent: Node | None, names: tuple[str, ...] = ()):
        self.tag, self.parent = tag, parent
        self.names = names  # those that speak of clutter
        self.parts: list[str | Node] = []


def parse(html: str) -> Node:
    """The page's elements without those that are always clutter.  Unclosed and stray tags are tolerated."""
    root = Node("body", None)
    path = [root]  # open elements; clutter is among them, but not among its parent's parts
    opened = Counter()
    at, end = 0, len(html)

    def close(depth: int) -> None:
        """Close the elements from this depth on."""
        opened.subtract(node.tag for node in path[depth:])
        del path[depth:]

    while at < end:
        match = _TOKEN.search(html, at)
        stop = match.start() if match else end
        if stop > at:
            path[-1].parts.append(html[at:stop])
        if not match:
            break
        at = match.end()
        if match[2] is None:
            continue
        tag = match[2].lower()
        if match[1]:
            if opened[tag]:
                close(max(depth for depth, node in enumerate(path) if node.tag == tag and depth))
            elif tag == "br":
                path[-1].parts.append(" ")
            continue
        if tag in RAW:
            ending = re.compile(rf"</{tag}\b[^>]*>", re.I).search(html, at)
            at = ending.end() if ending else end
            continue
        if tag == "body" or opened["head"] and tag not in IN_HEAD:
            close(1)  # the head ends here, whether it says so or not
        if tag in ("html", "body"):
            continue
        if tag in VOID:
            path[-1].parts.append("" if tag == "wbr" else " ")
            continue
        close(_implied_end(path, opened, tag))
        if len(path) == DEEPEST:
            close(DEEPEST - 1)
        child = Node(tag, path[-1], _clutter_names(match[3]))
        if not (tag in CLUTTER or tag == "header" and not opened["article"] + opened["main"]):
            path[-1].parts.append(child)
        path.append(child)
        opened[tag] += 1
    return root


def _implied_end(path: list[Node], opened: Counter, tag: str) -> int:
    """The depth from which elements end because this tag starts."""
    if tag in BLOCKS and opened["p"]:
        for depth in range(len(path) - 1, 0, -1):
            if path[depth].tag == "p":
                return depth
            if path[depth].tag not in INLINE:
                break
    if tag in ITEMS and opened[tag]:
        limits = ITEMS[tag].split()
        for depth in range(len(path) - 1, 0, -1):
            if path[depth].tag == tag:
                return depth
            if path[depth].tag in limits:
                break
    return len(path)


def _clutter_names(attributes: str) -> tuple[str, ...]:
    return tuple(name for found in _NAMES.findall(attributes or "") if CLUTTER_NAMES.search(name := "".join(found)))


def _drop_clutter(root: Node) -> None:
    """Drop forms and elements named like clutter, but not those around the article.

    Names such as "has-sidebar" also stand on wrappers of the whole article.  An
    element stays if it holds an article or main element or, on a page with none
    beside it, the greater part of the plain text that other clutter leaves.
    """
    order = _measure(root)
    doubtful = [node for node in order if node.tag == "form" or node.names and node.tag not in ("article", "main", "p")]
    if not doubtful:
        return
    plain = {node: node.chars - node.link_chars for node in order}
    marks = dict.fromkeys(order, 0)
    for node in reversed(order):
        marks[node] += node.tag in ("article", "main") and not node.names
        if node.parent is not None:
            marks[node.parent] += marks[node]
    replies = {node for node in doubtful if any(map(REPLIES.search, node.names))}
    dropped = set()
    # replies first, then from small to large and from the inside out
    for node in sorted(reversed(doubtful), key=lambda node: (node not in replies, plain[node])):
        around, up = [], node.parent
        while up is not None:
            around.append(up)
            up = up.parent
        if marks[node] or not dropped.isdisjoint(around):
            continue
        beside = marks[root] > sum(up.tag in ("article", "main") and not up.names for up in around)
        if beside or plain[node] <= plain[root] * (0.9 if node in replies else 0.5):
            dropped.add(node)
            for up in around:
                plain[up] -= plain[node]
    for parent in {node.parent for node in dropped}:
        parent.parts = [part for part in parent.parts if part not in dropped]


def _measure(root: Node) -> list[Node]:
    """Set the sizes and densities of all nodes; parents come before their children."""
    order, open_ = [], [root]
    while open_:
        node = open_.pop()
        order.append(node)
        open_.extend(part for part in node.parts if type(part) is Node)
    for node in reversed(order):
        node.chars = node.tags = node.link_chars = node.link_tags = 0
        for part in node.parts:
            if type(part) is Node:
                node.chars += part.chars
                node.tags += part.tags + 1
                node.link_chars += part.link_chars
                node.link_tags += part.link_tags
            else:
                node.chars += len(part.strip())
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, 1
    share = root.link_chars / max(1, root.chars)
    for node in reversed(order):
        chars, links = node.chars, node.link_chars
        node.density = 0.0
        if chars:
            plain = max(1, chars - links)
            base = math.log(chars / plain * links + share * chars + math.e)
            ratio = chars / max(1, links) * max(1, node.tags) / max(1, node.link_tags)
            node.density = chars / max(1, node.tags) * max(0.0, math.log(max(ratio, 1.0)) / base)
        node.total = sum(part.density for part in node.parts if type(part) is Node)
    return order


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, white space as single blanks."""
    root = parse(html or "")
    _drop_clutter(root)
    order = _measure(root)
    best = max(order, key=lambda node: node.total)
    if best.tag in INLINE or best.tag in ("p", "li", "h1", "h2", "h3"):
        best = best.parent or best
    # the least density on the way to the body is what a neighbour must reach
    path, up = [], best
    while up is not None:
        path.append(up)
        up = up.parent
    least = min(node.density for node in path)
    for node in path[1:]:
        if best.tag in ("article", "main"):
            break
        others = [part for part in node.parts if type(part) is Node and part is not best and part.chars]
        if node.tag in ("article", "main") or any(part.density >= least for part in others) \
                or any(type(part) is str and part.strip() for part in node.parts):
            best = node
    pieces: list[str] = []
    open_ = [best]
    while open_:
        part = open_.pop()
        if type(part) is str:
            pieces.append(part)
            continue
        if part.tag not in INLINE:
            pieces.append(" ")
            open_.append(" ")
        open_.extend(reversed(part.parts))
    return " ".join(references.unescape("".join(pieces)).split())


def extract(pages: DataFrame, html_col: str = "html", into: str = "text") -> DataFrame:
    """Add the string column `into`: each page's main text, empty if it has none.

    Null and empty pages give an empty text.  An existing column `into` is replaced.
    """
    def extracted(pages: pa.Array) -> pa.Array:
        parts = [pa.array([main_text(page) for page in block.to_pylist()], pa.string()) for block in text_blocks(pages)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    return pages.withColumn(into, F.arrow_udf(extracted, "string")(F.col(html_col)))
