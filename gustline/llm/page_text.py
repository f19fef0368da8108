"""The main text of web pages, found by composite text density.

Every block element's density is its characters per tag, lowered where much of it
is link text.  The subtree whose children's densities sum highest holds the text, and
blocks elsewhere that are as dense as the way to it hold more of it.
Elements that name themselves as menus, adverts, forms, comments and the like are
taken out first, so that long ones cannot win.  Within the text itself only those
whose whole name says so are; "related-work" may be a part of it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame

from gustline.llm.words import slices

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*+)>|</?[a-zA-Z][^>]*(?:>|\Z)""", re.S)
_NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"']+)""", re.I)
#: Words in an element's class, id or role that hint that it is not part of the article.
_ASIDE = re.compile(
    r"(?<![a-z])(?<!with-)(?<!has-)(?<!no-)(?<!entry-)(?<!post-)(?<!article-)(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu\w*|sidebars?|side|breadcrumbs?|footer|header|masthead|cookies?|"
    r"consent|gdpr|notices?|alert|popup|modal|newsletter|subscribe|social|share|sharing|comments?|replies|disqus|related|recommended|widget|login|search)(?![a-z])", re.I)
_WORDS = (r"(?:ads?|advert[a-z]*|sponsor[a-z]*|promo[a-z]*|nav|navbar|navigation|menus?|sidebars?|breadcrumbs?|footer|masthead|cookies?|consent|gdpr|popup|modal|"
          r"newsletter|subscribe|social|share|sharing|comments?|replies|disqus|related|recommended|widgets?|login|search|comment-?lists?|respond)")
_FILLERS = (r"(?:readers?|users?|site|page|entry|posts?|articles?|stories|links?|buttons?|icons?|media|lists?|box|bar|form|signup|section|area|wrap|wrapper|container|column|col|block|slot|unit|"
            r"banner|notice|alert|header|title|top|bottom|left|right|main|inner|[0-9]+)")
#: Names made up of such words and of words for parts of a page, which leave no doubt.
_WHOLE = re.compile(rf"(?:{_FILLERS}[-_]+)*{_WORDS}(?:[-_]+(?:{_WORDS}|{_FILLERS}))*", re.I)
_REMOVED = {"nav", "footer", "aside", "form", "button", "select", "dialog", "iframe", "object", "svg", "noscript", "template", "head", "menu"}
_RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q",
           "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "img", "wbr"}
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_SCOPES = {"ul", "ol", "dl", "table", "article", "section", "div", "main", "body"}


def _stands_aside(tag: str, attributes: str, inside: bool) -> int:
    """2 if an element's tag or a whole name says it is no part of the text, 1 if a word in its names hints at it, or else 0.

    Hints do not count inside an article.  Ids of headings and of an article's sections are made from their words and say nothing.
    """
    if tag in _REMOVED:
        return 2
    titles = tag in _HEADINGS or tag == "section" and inside
    names = [(m[1].lower(), m[2].strip("\"'")) for m in _NAMES.finditer(attributes)] if attributes else []
    names = [(kind, name) for kind, name in names if kind != "id" or not titles]
    if any(_WHOLE.fullmatch(n) for _, name in names for n in name.split()):
        return 2
    if inside or tag in _HEADINGS:
        return 0
    own_header = any(re.search(r"(?:entry|post|article)-header", name, re.I) for _, name in names)
    return int(tag == "header" and not own_header or any(_ASIDE.search(name) for kind, name in names if kind != "id" or tag != "section"))


class _Node:
    __slots__ = ("tag", "parent", "children", "begin", "end", "chars", "link_chars", "tags", "link_tags", "aside", "density", "total", "own", "best", "inside")

    def __init__(self, tag: str, parent: _Node | None, begin: int, aside: int) -> None:
        self.tag, self.parent, self.begin, self.end, self.aside = tag, parent, begin, begin, aside
        self.children: list[_Node] = []
        self.chars = self.link_chars = self.tags = self.link_tags = 0
        self.density = self.total = 0.0
        self.own, self.best = (0, 0, 0, 0), self
        self.inside = tag in ("article", "main") or parent is not None and parent.inside


def _parse(html: str) -> tuple[_Node, list[str | None]]:
    """The tree of block elements, and the page's text pieces with None where a block begins or ends."""
    pieces: list[str | None] = []
    root = node = _Node("html", None, 0, 0)
    links, at, size = 0, 0, len(html)
    opened: Counter[str] = Counter()  # a tag that is not open needs no search for its beginning

    def close(upto: _Node) -> _Node:
        nonlocal node
        while True:
            node.end = len(pieces)
            done, node = node, node.parent or node
            opened[done.tag] -= 1
            if done is upto:
                pieces.append(None)
                return node

    while at < size:
        found = _TOKEN.search(html, at)
        text = html[at:found.start() if found else size]
        if text:
            pieces.append(unescape(text))
            count = len(text) - text.count(" ")
            node.chars += count
            node.link_chars += count if links else 0
        if not found:
            break
        at = found.end()
        if not found[2]:
            continue
        tag, ends = found[2].lower(), bool(found[1])
        if tag in _RAW and not ends:
            if tag != "svg" or not found[3].endswith("/"):
                stop = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
                at = stop.end() if stop else at if tag == "svg" else size
            continue
        node.tags += not ends
        if tag == "a":
            links = 0 if ends else 1
            node.link_tags += not ends
        if tag in _INLINE:
            continue
        links = 0 if ends else links
        if tag in _VOID:
            pieces.append(" " if tag == "br" else None)
            continue
        closing = {tag} if ends else _CLOSES.get(tag, {"p"})
        above: _Node | None = node if any(opened[t] for t in closing) else None
        while above and above is not root and above.tag not in closing and (ends or above.tag not in _SCOPES):
            above = above.parent
        if above and above is not root and above.tag in closing:
            close(above)
        if not ends and tag not in ("html", "body"):
            pieces.append(None)
            child = _Node(tag, node, len(pieces), _stands_aside(tag, found[3], node.inside))
            node.children.append(child)
            opened[tag] += 1
            node = child
    while node is not root:
        close(node)
    root.end = len(pieces)
    return root, pieces


def _in_order(root: _Node) -> list[_Node]:
    """All nodes, parents before children, without the subtrees set aside."""
    out, todo = [], [root]
    while todo:
        node = todo.pop()
        out.append(node)
        todo += [c for c in reversed(node.children) if not c.aside]
    return out


def _spare_wrappers(root: _Node) -> None:
    """A wrapper named for its layout (such as "with-sidebar") stays if an article stands in it."""
    todo = [root]
    order = []
    while todo:
        order.append(todo.pop())
        todo += order[-1].children
    holds = set()
    for node in reversed(order):
        if id(node) in holds and node.tag not in _REMOVED:
            node.aside = 0
        if node.parent and (id(node) in holds or node.tag in ("article", "main") and not node.aside):
            holds.add(id(node.parent))


def _density(chars: int, link_chars: int, tags: int, link_tags: int, share: float) -> float:
    """Characters per tag, lowered by links; share is the part of the whole page's characters that links hold."""
    if not chars:
        return 0.0
    tags, linked = max(tags, 1), max(link_chars, 1)
    base = log(chars * link_chars / max(chars - link_chars, 1) + share * chars + e)
    return chars / tags * max(log(max(chars / linked * tags / max(link_tags, 1), 1)) / max(log(base + 1), 1e-9), 0)


def _dense_parts(root: _Node, path: list[_Node], share: float) -> tuple[list[_Node], list[_Node]]:
    """From the root down: the best subtree of each block as dense as the path, and the blocks around them whose own loose text is.

    Density grows with a block's size, so unlinked characters per tag will do as well:
    a text's shorter part is not less a part of it.
    """
    def unlinked(chars: int, link_chars: int, tags: int, link_tags: int) -> float:
        return (chars - link_chars) / max(tags, 1)

    def dense(*counts: int) -> bool:
        return _density(*counts, share) >= least or unlinked(*counts) >= least_unlinked

    least = min(n.density for n in path)
    least_unlinked = min(unlinked(n.chars, n.link_chars, n.tags, n.link_tags) for n in path)
    parts, loose, held, todo = [], [], set(), [root]
    while todo:
        node = todo.pop()
        if id(node) in held or not dense(node.chars, node.link_chars, node.tags, node.link_tags):
            continue
        if id(node.best) not in held:
            held.add(id(node.best))
            parts.append(node.best)
        if node.best is not node:
            if node.own[0] and dense(*node.own):
                loose.append(node)
            todo += [c for c in node.children if not c.aside]
    return parts, loose


def _mark_headings(nodes: list[_Node], pieces: list[str | None], marks: bytearray) -> None:
    """Mark the headings right before marked text, and the titles anywhere before it if it has none of its own."""
    passed = bytearray(b"\1") * len(pieces)  # what may stand between a heading and its text
    for node in nodes:
        at = node.begin
        for child in [*node.children, None]:
            for k in range(at, child.begin if child else node.end):
                passed[k] = not (pieces[k] or "").strip()
            at = child.end if child else at
    titled = any(n.tag == "h1" and any(marks[n.begin:n.end]) for n in nodes)
    for node in reversed([n for n in nodes if n.tag in _HEADINGS and n.chars]):
        following = passed.find(0, node.end)
        if following >= 0 and marks[following] or node.tag == "h1" and not titled and marks.find(1, node.end) >= 0:
            marks[node.begin:node.end] = b"\1" * (node.end - node.begin)


def main_text(html: str | None) -> str:
    """The main text of one page: its blocks in page order, one space between them; '' if there is none."""
    if not html:
        return ""
    root, pieces = _parse(html)
    _spare_wrappers(root)
    nodes = _in_order(root)
    for node in reversed(nodes):
        node.own = node.chars, node.link_chars, node.tags - len(node.children), node.link_tags
        for child in node.children:
            if not child.aside:
                for field in ("chars", "link_chars", "tags", "link_tags"):
                    setattr(node, field, getattr(node, field) + getattr(child, field))
    share = root.link_chars / max(root.chars, 1)
    for node in reversed(nodes):
        inner = [c for c in node.children if not c.aside]
        node.density = _density(node.chars, node.link_chars, node.tags, node.link_tags, share)
        node.total = sum(c.density for c in inner) or node.density
        node.best = max([node, *(c.best for c in inner)], key=lambda n: n.total)
    path = [root.best]
    while path[-1].parent:
        path.append(path[-1].parent)
    articles = [n for n in path if n.tag in ("article", "main")]
    if articles:  # further articles as dense as the way to the best one are parts of the same text
        least = min(n.density for n in path)
        chosen = [n for n in articles[0].parent.children if n is articles[0] or n.tag == articles[0].tag and not n.aside and n.density >= least]
        loose = []
    else:
        chosen, loose = _dense_parts(root, path, share)
        todo = [c for n in chosen if n is not root for c in n.children]
        while todo:  # hints do not count inside the text found either
            node = todo.pop()
            node.aside = 0 if node.aside == 1 else node.aside
            todo += [] if node.aside else node.children
    marks = bytearray(len(pieces))
    for top, holes in [*((n, [c for m in _in_order(n) for c in m.children if c.aside]) for n in chosen), *((n, n.children) for n in loose)]:
        held = marks[top.begin:top.end]
        marks[top.begin:top.end] = b"\1" * len(held)
        for hole in holes:
            marks[hole.begin:hole.end] = held[hole.begin - top.begin:hole.end - top.begin]
    _mark_headings(_in_order(root), pieces, marks)
    out, block = [], []
    for piece, marked in zip([*pieces, None], [*marks, 0]):
        if marked and piece is not None:
            block.append(piece)
        elif block:
            out.append(" ".join("".join(block).split()))
            block = []
    return " ".join(filter(None, out))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, "html"):
            texts = [main_text(h) for h in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of pages (page_id, url, html).

    Character references are decoded and white space within a block becomes one space.
    A null or empty page, or one without text, gives ''.  Cut-off markup is read as far
    as it goes.  Repeated rows stay repeated; other columns are ignored.
    """
    return pages.select("page_id", "url", "html").mapInArrow(_extract, "page_id long, url string, text string, n_chars long")
