"""Extract the main text of web pages as the best-scoring stretch of the page.

A page is read as a row of blocks.  Each word of a block adds a score and each
tag takes some away; the stretch of blocks with the largest sum is the main
text, found in one scan.  Within it, blocks in boilerplate elements are left
out.

The scores are log odds learned from pages that label their own content with
``article`` or ``main``: how often words of a kind of block, and tags of a name,
stand inside and outside it.  Kinds are told by the elements a block lies in
and their class and id names, and counted apart by 64-bit hashes of their full
names.  Elements whose own or class names mean boilerplate (menus, adverts, reader
comments and so on) are left out and not counted.  Layout names say nothing about
an element that holds an ``article`` or ``main``, and no such name about these two,
``body`` and ``html``.  Where a page labels its content, learned scores take
nothing of it away.

Null, empty and unreadable pages give an empty text.  Unclosed tags, comments
and scripts are read as browsers read them.  White space inside a block becomes
one space; blocks are joined by one line end; nothing else is dropped, and pages
of any length are read whole.  Repeated rows get equal texts.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

TAGS = 1 << 12
# Boilerplate is left out by name, so its words only weakly end a stretch.
ASIDE_WORD = -0.1
# Text beside the element in which a page labels its own content.
OUTSIDE_WORD = -8.0

# Elements whose content is never shown as text of the page.
HIDDEN = "script style noscript template iframe svg canvas object textarea title"
# Elements that hold no article text.
ASIDE = "nav footer aside form button select menu dialog head"
# Parts of class and id names that mark boilerplate.
NAMES = """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer
    header login masthead menu nav navbar navigation newsletter notice pagination popup promo promoted related replies reply
    respond share sharing sidebar signup skip social sponsor sponsored subscribe tags toolbar widget"""
# Of these names, the ones of elements that may hold articles beside the page's own.
BESIDE = """ad ads advert adverts advertisement aside comment comments disqus footer nav promo promoted related replies reply
    respond sponsor sponsored"""
# With one of these words, a header is that of an article.
HEADED = "article entry post story"
# Elements that run inside a line of text.
INLINE = """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong
    sub sup time tt u var wbr"""
VOID = "area base br col embed hr img input link meta source track wbr"

_HIDDEN, _ASIDE, _NAMES, _BESIDE, _HEADED, _INLINE, _VOID = (
    frozenset(x.split()) for x in (HIDDEN, ASIDE, NAMES, BESIDE, HEADED, INLINE, VOID)
)
_CONTENT = frozenset(("article", "main"))
_NEVER_ASIDE = _CONTENT | {"html", "body"}
# A tag ends at its bracket, or where the next tag begins.
_TAG_END = r"""((?:[^<>"']|"[^"]*"|'[^']*')*+)(?:>|(?=<)|\Z)"""
_TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({'|'.join(HIDDEN.split())})\b{_TAG_END}.*?(?:</\1\s*>|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/<>]*){_TAG_END}", re.S | re.I
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_WORD = re.compile(r"[a-z]+")


@dataclass
class Mark:
    """An element whose names mean boilerplate, and whether it counts as such.
    ``beside`` tells the names that also hold for an element with articles."""

    beside: bool
    counts: bool = True


@dataclass
class Block:
    """Text between two block-level tags: its kind (hashed), the boilerplate
    elements around it, whether it lies in labelled content, and the tags before it."""

    kind: int
    marks: tuple[Mark, ...]
    content: bool
    tags: list[str] = field(default_factory=list)
    parts: list[str] = field(default_factory=list)

    @property
    def aside(self) -> bool:
        return any(m.counts for m in self.marks)

    def text(self) -> str:
        return " ".join(html.unescape("".join(self.parts)).split())


@lru_cache(1 << 16)
def _kind(name: str) -> int:
    return int.from_bytes(blake2b(name.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _hashed(tag: str) -> int:
    return zlib.crc32(tag.encode("utf-8", "replace")) % TAGS


def read_blocks(page: str) -> list[Block]:
    """The blocks of a page in order, with the ones without text."""
    opened: list[tuple[str, str, tuple[Mark, ...], bool]] = []
    blocks: list[Block] = []
    held: list[Mark] = []
    depths: Counter[str] = Counter()

    def begin(tag: str) -> None:
        _, around, marks, content = opened[-1] if opened else ("", "", (), False)
        blocks.append(Block(_kind(f"{around} {tag}"), marks, content))

    begin("")
    at = 0
    for found in _TAG.finditer(page):
        if found.start() > at:
            blocks[-1].parts.append(page[at : found.start()])
        at = found.end()
        closing, tag = found[3], (found[4] or "").lower()
        if not tag:
            continue
        if tag in _INLINE or tag == "br":
            blocks[-1].tags.append(tag)
            if tag == "br":
                blocks[-1].parts.append(" ")
            continue
        if closing:
            while depths[tag]:
                last = opened.pop()[0]
                depths[last] -= 1
                if last == tag:
                    break
            begin("")
        else:
            if tag not in _VOID and tag not in ("p", "li", "td", "th", "tr", "dt", "dd", "option"):
                _, around, marks, content = opened[-1] if opened else ("", "", (), False)
                words = {w for x in _NAMED.findall(found[5] or "") for w in _WORD.findall(x.lower())}
                if tag in _CONTENT:
                    for mark in marks:
                        mark.counts = mark.beside and tag != "main" and mark.counts
                    held += marks
                own_header = content or words & _HEADED
                named = words & _NAMES - ({"header"} if own_header else set())
                if tag not in _NEVER_ASIDE and (tag in _ASIDE or (tag == "header" and not own_header) or named):
                    marks = (*marks, Mark(bool((words | {tag}) & _BESIDE)))
                content = content or tag in _CONTENT
                if tag == "h1" and content:
                    # What the box around an article's headline is called doesn't matter.
                    marks = tuple(m for m in marks if m.beside)
                plain = tag in ("div", "section", "span", "body", "html") and not words
                around = around if plain else " ".join([tag, *sorted(words)])
                opened.append((tag, around, marks, content))
                depths[tag] += 1
            begin(tag)
        blocks[-1].tags.append(tag)
    if at < len(page):
        blocks[-1].parts.append(page[at:])
    if held and not any(b.text() for b in blocks if not b.aside):
        # All of the page lies in such elements, so the names don't tell its articles from others.
        for mark in held:
            mark.counts = False
    return blocks


@dataclass
class Scores:
    """What a word of each kind of block adds (``words``, in the order of
    ``kinds``; last, of any other kind), and what each tag takes away."""

    kinds: np.ndarray
    words: np.ndarray
    tags: np.ndarray

    def of_kinds(self, kinds: list[int]) -> np.ndarray:
        wanted = np.array(kinds, np.int64)
        at = np.searchsorted(self.kinds, wanted)
        known = np.append(self.kinds, 0)[at] == wanted
        return self.words[np.where(known & (at < len(self.kinds)), at, len(self.kinds))]

    def main_text(self, page: str) -> str:
        """The blocks of the best-scoring stretch, joined by line ends."""
        blocks = read_blocks(page)
        texts, aside = [b.text() for b in blocks], [b.aside for b in blocks]
        labelled = any(b.content and not a and t for b, a, t in zip(blocks, aside, texts, strict=True))
        words = self.of_kinds([b.kind for b in blocks]).tolist()
        best, start, total, chosen = 0.0, 0, 0.0, (0, 0)
        for i, (block, text) in enumerate(zip(blocks, texts, strict=True)):
            if total <= 0:
                total, start = 0.0, i
            if labelled and block.content:
                # Nothing inside labelled content may end the stretch.
                words[i] = 0.0 if aside[i] else max(words[i], 1.0)
            elif aside[i]:
                words[i] = ASIDE_WORD
            elif labelled:
                words[i] = OUTSIDE_WORD
            if text:
                total += (text.count(" ") + 1) * words[i]
            if not (labelled and block.content):
                total -= sum(self.tags[_hashed(t)] for t in block.tags)
            if total > best:
                best, chosen = total, (start, i + 1)
        low, high = chosen
        # Kinds hardly ever seen inside labelled content stay out of the stretch.
        return "\n".join(t for t, a, w in zip(texts[low:high], aside[low:high], words[low:high], strict=True) if t and not a and w > -4)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: Counter = Counter()
        for page in batch.column("html").to_pylist():
            blocks = read_blocks(page or "")
            if not any(b.content for b in blocks):
                continue
            for block in blocks:
                aside = block.aside
                if not aside and (text := block.text()):
                    counts[False, block.kind, block.content] += text.count(" ") + 1
                for tag in block.tags:
                    counts[True, _hashed(tag), block.content and not aside] += 1
        if counts:
            is_tag, kind, inside = zip(*counts, strict=True)
            yield pa.RecordBatch.from_pydict({"is_tag": pa.array(is_tag), "kind": pa.array(kind, pa.int64()), "inside": pa.array(inside), "n": pa.array(counts.values(), pa.int64())})


def learn_scores(pages: DataFrame) -> Scores:
    """Log odds from all pages that label their content; kinds that no such
    page shows count slightly as content."""
    counts = pages.selectExpr("cast(html as string) html").mapInArrow(_count, "is_tag boolean, kind long, inside boolean, n long")
    found = counts.groupBy("is_tag", "kind").agg(F.expr("sum(if(inside, n, 0))").alias("inside"), F.expr("sum(if(inside, 0, n))").alias("outside")).toArrow().sort_by("kind")
    is_tag, kind, inside, outside = (found[c].to_numpy() for c in ("is_tag", "kind", "inside", "outside"))
    is_tag = is_tag.astype(bool)
    words = np.log(np.append(inside[~is_tag], 0) + 2.7) - np.log(np.append(outside[~is_tag], 0) + 1)
    tags = np.zeros((2, TAGS))
    tags[:, kind[is_tag].astype(np.int64)] = outside[is_tag], inside[is_tag]
    return Scores(kind[~is_tag].astype(np.int64), np.clip(words, -8, 8), 0.2 * (tags[0] + 1) / (tags.sum(0) + 2))


def extract_main_text(pages: DataFrame, scores: Scores) -> DataFrame:
    """Per page: ``page_id``, ``url``, ``text`` and its length ``n_chars``."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [scores.main_text(page or "") for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_pydict({"page_id": batch.column("page_id"), "url": batch.column("url"), "text": pa.array(texts, pa.string()), "n_chars": pa.array(map(len, texts), pa.int64())})

    rows = pages.selectExpr("cast(page_id as long) page_id", "cast(url as string) url", "cast(html as string) html")
    return rows.mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every stored page."""
    pages = read_table(spark, folder, "pages")
    return extract_main_text(pages, learn_scores(pages))
