"""A reader for fetched pages, run on the executors in Arrow batches.

Spark has no HTML parser, so this is the one place where Python touches page
content.  A page becomes two flat lists: its pieces of text in order, and its
elements, each a range of pieces.  Texts, outlines and items are then cut from
these ranges.

Tags are closed as browsers close them: a new block ends an open paragraph, a
list item ends the one before it, a cell ends with its row, and stray end tags
change nothing.  Where elements are open is kept per tag, so no tag searches the
open elements and a page of any size is read in linear time.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass, field
from html import unescape

# Elements whose text is page chrome, never content.
CHROME_TAGS = frozenset({"script", "style", "nav", "header", "footer", "aside"})
# Elements that browsers with scripts do not show either.
UNSEEN_TAGS = frozenset({"noscript", "template"})
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
CONTENT_ROOTS = ("main", "article", "body")

# Tag sets of the HTML standard's parsing rules.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_CELLS = frozenset({"td", "th"})
_SCOPES = frozenset({"caption", "html", "table", "td", "th", "marquee", "object", "template"})
_ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hgroup hr li dd dt main menu nav ol p pre search section summary table ul".split()
)
_BLOCKS = _ENDS_PARAGRAPH | _SCOPES | frozenset("body button head iframe noscript select script style tbody textarea tfoot thead title tr".split())
_PASSED_BY_ITEMS = frozenset({"address", "div", "p"})

#: Pieces that are no text: a line break, and the edge of a block.
BREAK, EDGE = 0, 1
_WS = re.compile(r"\s+")

# A tag; quotes only count after an equals sign.  No part is tried twice.
_TAG = re.compile(r"""<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>""")
_ATTRIBUTE = re.compile(r"""([^\s=/>]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]++)))?+""")
_RAW_END = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.I) for tag in ("script", "style", "title", "textarea")}


def squeeze(text: str) -> str:
    """Each run of white space as one space, trimmed."""
    return _WS.sub(" ", text).strip()


@dataclass(slots=True)
class Element:
    """An element, holding the pieces from ``begin`` up to ``end``."""

    tag: str
    inner: str
    ignored: bool
    begin: int
    end: int = -1

    def attribute(self, name: str) -> str:
        """An attribute's value; of several, the first.  Absent ones are empty."""
        found = (m for m in _ATTRIBUTE.finditer(self.inner) if m[1].lower() == name)
        return next((unescape(m[2] or m[3] or m[4] or "") for m in found), "")


@dataclass
class Page:
    """A page's text pieces, whether each is ignored, the number of the element
    that directly holds it, and the elements in order of their start tags."""

    pieces: list[str | int] = field(default_factory=list)
    ignored: list[bool] = field(default_factory=list)
    holder: list[int] = field(default_factory=list)
    elements: list[Element] = field(default_factory=list)

    def text(self, begin: int, end: int, edge: str = "", everything: bool = False) -> str:
        """The text of a range.  A line break is a space, a block's edge ``edge``;
        ignored text only comes with ``everything``."""
        shown = (p for p, skip in zip(self.pieces[begin:end], self.ignored[begin:end], strict=True) if everything or not skip)
        return squeeze("".join(p if isinstance(p, str) else " " if p == BREAK else edge for p in shown))

    def lines(self, begin: int, end: int) -> str:
        """The text of a range with blocks and line breaks on lines of their own."""
        shown = (p for p, skip in zip(self.pieces[begin:end], self.ignored[begin:end], strict=True) if not skip)
        broken = "".join(_WS.sub(" ", p) if isinstance(p, str) else "\n" for p in shown)
        return "\n".join(line for line in map(str.strip, broken.split("\n")) if line)


class _Builder:
    def __init__(self, ignore: Collection[str]):
        self.ignore = ignore
        self.page = Page()
        self.open: list[int] = []
        # Depths of the open elements: per tag, and of those that stop a search.
        self.depths: defaultdict[str, list[int]] = defaultdict(list)
        self.scopes: list[int] = []
        self.blocks: list[int] = []
        self.walls: list[int] = []

    def piece(self, piece: str | int) -> None:
        self.page.pieces.append(piece)
        self.page.holder.append(self.open[-1] if self.open else -1)

    def close_to(self, depth: int) -> None:
        while len(self.open) > depth:
            element = self.page.elements[self.open[-1]]
            tag = element.tag
            if tag in _BLOCKS:
                self.piece(EDGE)
            element.end = len(self.page.pieces)
            self.open.pop()
            self.depths[tag].pop()
            if tag in _BLOCKS:
                self.blocks.pop()
                if tag in _SCOPES:
                    self.scopes.pop()
                if tag not in _PASSED_BY_ITEMS:
                    self.walls.pop()

    def _last(self, *tags: str) -> int:
        last = -1
        for tag in tags:
            depths = self.depths[tag]
            if depths and depths[-1] > last:
                last = depths[-1]
        return last

    def _close_in_scope(self, *tags: str, scope: int | None = None) -> None:
        depth = self._last(*tags)
        if depth > (scope if scope is not None else self.scopes[-1] if self.scopes else -1):
            self.close_to(depth)

    def start(self, tag: str, inner: str) -> None:
        if tag in _ENDS_PARAGRAPH:
            if tag in ("li", "dd", "dt") and self.walls:
                last = self.page.elements[self.open[self.walls[-1]]].tag
                if last == tag == "li" or (tag != "li" and last in ("dd", "dt")):
                    self.close_to(self.walls[-1])
            if self.depths["p"]:
                self._close_in_scope("p", scope=max(self.scopes[-1] if self.scopes else -1, self._last("button")))
            if tag in HEADINGS and self.open and self.page.elements[self.open[-1]].tag in HEADINGS:
                self.close_to(len(self.open) - 1)
        elif tag in _CELLS or tag in ("tr", "tbody", "thead", "tfoot"):
            closed = ("td", "th") if tag in _CELLS else ("tr",) if tag == "tr" else ("tbody", "thead", "tfoot")
            self._close_in_scope(*closed, scope=self._last("table"))
        elif tag == "option":
            self._close_in_scope("option", scope=self._last("select"))
        if tag in _VOID:
            if tag in ("br", "hr"):
                self.piece(BREAK if tag == "br" else EDGE)
            return
        if tag in _BLOCKS:
            self.piece(EDGE)
        inside = bool(self.open) and self.page.elements[self.open[-1]].ignored
        depth = len(self.open)
        self.open.append(len(self.page.elements))
        self.page.elements.append(Element(tag, inner, inside or tag in self.ignore, len(self.page.pieces)))
        self.depths[tag].append(depth)
        if tag in _SCOPES:
            self.scopes.append(depth)
        if tag in _BLOCKS:
            self.blocks.append(depth)
            if tag not in _PASSED_BY_ITEMS:
                self.walls.append(depth)

    def end(self, tag: str) -> None:
        if tag == "br":
            self.piece(BREAK)
        elif tag in ("body", "html") or tag in _VOID:
            return
        elif tag in HEADINGS:
            self._close_in_scope(*HEADINGS)
        elif tag in _CELLS or tag in ("caption", "tr", "tbody", "thead", "tfoot"):
            self._close_in_scope(tag, scope=self._last("table"))
        elif tag == "li":
            self._close_in_scope("li", scope=max(self.scopes[-1] if self.scopes else -1, self._last("ul", "ol")))
        elif tag in _SCOPES:
            self._close_in_scope(tag, scope=-1)
        elif tag in _BLOCKS:
            self._close_in_scope(tag)
        else:
            self._close_in_scope(tag, scope=self.blocks[-1] if self.blocks else -1)


def read_page(html: str, ignore: Collection[str] = CHROME_TAGS) -> Page:
    """Read a whole page; text inside the elements ``ignore`` names is marked.
    As in browsers, a tag or comment that never ends takes the rest of the page."""
    builder = _Builder(ignore)
    at, size = 0, len(html)
    while at < size:
        tag = _TAG.match(html, at) if html[at] == "<" else None
        if tag:
            at, name = tag.end(), tag[2].lower()
            if tag[1]:
                builder.end(name)
                continue
            builder.start(name, tag[3])
            if name in _RAW_END:
                close = _RAW_END[name].search(html, at)
                stop = close.start() if close else size
                if name in ("title", "textarea"):
                    builder.piece(unescape(html[at:stop]))
                at = stop
        elif html[at] == "<" and (html[at + 1 : at + 2].isalpha() or html[at + 1 : at + 2] in ("!", "?", "/")):
            comment = html.startswith("<!--", at)
            stop = html.find("-->" if comment else ">", at + 1)
            if stop < 0 or html[at + 1 : at + 3].lstrip("/")[:1].isalpha():
                break
            at = stop + (3 if comment else 1)
        else:
            opened = html.find("<", at + (html[at] == "<"))
            stop = opened if opened >= 0 else size
            builder.piece(unescape(html[at:stop]))
            at = stop
    builder.close_to(0)
    page = builder.page
    page.ignored = [holder >= 0 and page.elements[holder].ignored for holder in page.holder]
    return page


@dataclass(slots=True)
class PageText:
    title: str
    text: str
    lines: str


def main_text(page: Page) -> PageText:
    """The page's title and the text of its ``main`` elements, else of its
    ``article`` elements, else of its body, in one line and by lines."""
    title = next((e for e in page.elements if e.tag == "title"), None)
    ranges: list[tuple[int, int]] = []
    for root in CONTENT_ROOTS:
        for e in page.elements:
            if e.tag == root and not e.ignored and (not ranges or e.begin >= ranges[-1][1]):
                ranges.append((e.begin, e.end))
        if any(page.text(*r) for r in ranges):
            break
        ranges = []
    else:
        ranges = [(title.end if title else 0, len(page.pieces))]
    return PageText(
        page.text(title.begin, title.end, everything=True) if title else "",
        " ".join(filter(None, (page.text(*r, edge=" ") for r in ranges))),
        "\n".join(filter(None, (page.lines(*r) for r in ranges))),
    )


def passage_under_heading(page: Page, names: Collection[str], longer_than: int = 100) -> tuple[str | None, str | None]:
    """The first heading that holds one of ``names``, and the first paragraph of
    its section with more than ``longer_than`` characters.

    A section runs to the next heading of the same or a higher level.
    """
    heading = level = None
    for e in page.elements:
        if e.ignored:
            continue
        if e.tag in HEADINGS:
            if heading is None:
                text = page.text(e.begin, e.end)
                if any(name in text for name in names):
                    heading, level = text, e.tag
            elif e.tag <= level:
                break
        elif heading is not None and e.tag == "p":
            text = page.text(e.begin, e.end)
            if len(text) > longer_than:
                return heading, text
    return heading, None


def around_keywords(page: Page, keywords: list[str]) -> Iterator[tuple[int, str]]:
    """For each keyword in order, the text of every element that directly holds
    it, page chrome included, once per element."""
    found: dict[tuple[int, int], None] = {}
    lowered = [k.lower() for k in keywords]
    for piece, holder in zip(page.pieces, page.holder, strict=True):
        if isinstance(piece, str) and holder >= 0 and page.elements[holder].tag != "title":
            text = piece.lower()
            found.update({(i, holder): None for i, keyword in enumerate(lowered) if keyword in text})
    for i, holder in sorted(found):
        element = page.elements[holder]
        yield i, page.text(element.begin, element.end, edge=" ", everything=True)
