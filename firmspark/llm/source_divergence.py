"""Audit how the wording of each source differs from its language's other sources.

Each language keeps the terms that occur in enough of its documents.  A source
is described by the smoothed share of every kept term; two sources are as far
apart as these shares differ in sum, and the terms that a source uses more than
its language does say why.

Texts are materialised late.  Documents are reduced to counts of fixed-width
term digests, and only these are shuffled: first per language, to find digests
that can be kept, then per source for those.  Another reading of the documents
fetches the smallest and the largest string behind each of these digests.  Where the two differ, several terms share the digest, and these are
counted again by their strings, so a collision never changes a result.  Strings
are joined back only to the terms that the report names.

Terms are runs of letters A-Z, a-z and characters above U+007F; only A-Z are
lower-cased.  Null texts, languages and sources are read as empty.  All
arithmetic is exact.  Repeated rows count each time; other columns are ignored.
Texts of any length are read whole, in bounded pieces of a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root
from ..sources.tables import read_table
from .words import hash_words, slices, text_bytes

#: A kept term occurs in at least this many documents of its language.
LEAST_DOCUMENTS = 30
#: Terms reported for each source.
TOP_TERMS = 50
SMOOTHING = 5
SCALE = 1_000_000_000
#: Cells of the table of terms and sources that one task compares at once.
_CELLS = 1 << 17
#: Counts that a task holds before it hands them on.
_HELD = 1 << 21
#: Bits of the sieve of digests that can be kept.
_SIEVE = 1 << 26

_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20

_COUNT = pa.struct([("digest", pa.int64()), ("count", pa.int64()), ("docs", pa.int64())])
_COUNTS = "lang string, source string, terms array<struct<digest:bigint,count:bigint,docs:bigint>>"
_SPELLED = "lang string, source string, digest long, term string, count long, docs long"


def distinct_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct terms of a text column, and for each occurrence the number
    of its term and of its text."""
    data, offsets = text_bytes(texts)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _LETTER[data]
    begins, stops = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    begins[cuts] |= inside[1:-1][cuts]
    stops[cuts - 1] |= inside[1:-1][cuts - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    where = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    letters = _LOWER[data[inside[1:-1]]]
    found = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(where), pa.py_buffer(letters)]).dictionary_encode()
    return found.dictionary, found.indices.to_numpy(zero_copy_only=False), np.searchsorted(offsets, starts, "right") - 1


@dataclass
class Cells:
    """What one batch counts: cell i is term ``term[i]`` in group ``group[i]``
    (a language and a source), with its occurrences and documents."""

    groups: list[tuple[str, str]]
    terms: pa.Array
    digests: np.ndarray
    group: np.ndarray
    term: np.ndarray
    counts: np.ndarray
    docs: np.ndarray


def count_cells(batch: pa.RecordBatch, bits: int, sieve: np.ndarray | None) -> Cells:
    terms, term, text = distinct_terms(batch.column("text"))
    digests = (hash_words(*text_bytes(terms), np.zeros(256, bool)).hashes >> np.uint64(64 - bits)).view(np.int64)
    if sieve is not None:
        low = digests & (_SIEVE - 1)
        held = (sieve[low >> 3] >> (low & 7).astype(np.uint8) & 1).astype(bool)[term]
        term, text = term[held], text[held]
    langs, sources = (batch.column(c).dictionary_encode() for c in ("lang", "source"))
    codes = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
    codes, group = np.unique(codes, return_inverse=True)
    names = [(langs.dictionary[int(c) // len(sources.dictionary)].as_py(), sources.dictionary[int(c) % len(sources.dictionary)].as_py()) for c in codes]
    width = max(1, len(terms))
    in_text, counts = np.unique(text * np.int64(width) + term, return_counts=True)
    cells, cell = np.unique(group[in_text // width] * np.int64(width) + in_text % width, return_inverse=True)
    return Cells(names, terms, digests, cells // width, cells % width, np.bincount(cell, counts, len(cells)).astype(np.int64), np.bincount(cell, minlength=len(cells)))


def _merged(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Add up the counts of equal group and digest."""
    group, digest, counts, docs = map(np.concatenate, zip(*parts, strict=True))
    order = np.lexsort((digest, group))
    group, digest = group[order], digest[order]
    first = np.flatnonzero((np.diff(group, prepend=-1) != 0) | (np.diff(digest, prepend=0) != 0))
    return group[first], digest[first], np.add.reduceat(counts[order], first), np.add.reduceat(docs[order], first)


def _digest_counts(bits: int, sieve: Broadcast | None):
    """Counts per group and digest, added up within a task in bounded memory."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = _bitmap(sieve)
        groups: dict[tuple[str, str], int] = {}
        parts: list[tuple[np.ndarray, ...]] = []

        def rows() -> pa.RecordBatch:
            group, *columns = _merged(parts)
            first = np.flatnonzero(np.diff(group, prepend=-1))
            values = pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(_COUNT))
            lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(group)), pa.int32()), values)
            names = list(groups)
            lang, source = (pa.array([names[g][i] for g in group[first]], pa.string()) for i in (0, 1))
            return pa.RecordBatch.from_arrays([lang, source, lists], ["lang", "source", "terms"])

        for batch in (part for whole in batches for part in slices(whole)):
            cells = count_cells(batch, bits, bitmap)
            if not len(cells.term):
                continue
            number = np.array([groups.setdefault(name, len(groups)) for name in cells.groups])
            parts.append((number[cells.group], cells.digests[cells.term], cells.counts, cells.docs))
            if sum(len(part[0]) for part in parts) > _HELD:
                parts = [_merged(parts)]
                if len(parts[0][0]) > _HELD // 2:
                    yield rows()
                    parts = []
        if parts:
            yield rows()

    return count


def _spelled_counts(bits: int, sieve: Broadcast | None):
    """Counts per group and term, with the term's string, batch by batch."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = _bitmap(sieve)
        for batch in (part for whole in batches for part in slices(whole)):
            cells = count_cells(batch, bits, bitmap)
            lang, source = (pa.array([name[i] for name in cells.groups], pa.string()).take(pa.array(cells.group)) for i in (0, 1))
            terms = cells.terms.take(pa.array(cells.term)).cast(pa.string())
            yield pa.RecordBatch.from_arrays([lang, source, pa.array(cells.digests[cells.term]), terms, pa.array(cells.counts), pa.array(cells.docs)], ["lang", "source", "digest", "term", "count", "docs"])

    return count


def _sieve(terms: DataFrame) -> Broadcast:
    """A bitmap of the low bits of some digests, of the same size for any table.

    Every digest of ``terms`` passes it and most others do not, which spares
    the shuffle; exact joins follow.
    """
    bit = F.col("digest").bitwiseAND(_SIEVE - 1)
    pages = terms.groupBy(F.shiftright(bit, 15).alias("page")).agg(F.bitmap_construct_agg(bit.bitwiseAND((1 << 15) - 1)).alias("bits"))
    packed = np.zeros((_SIEVE >> 15, 1 << 12), np.uint8)
    for page, bits in pages.collect():
        packed[page] = np.frombuffer(bits, np.uint8)
    return terms.sparkSession.sparkContext.broadcast(packed.tobytes())


def _bitmap(sieve: Broadcast | None) -> np.ndarray | None:
    return sieve and np.frombuffer(sieve.value, np.uint8)


def _total(rows: DataFrame, *key: str) -> DataFrame:
    return rows.groupBy(*key).agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))


def _share(count: str) -> Column:
    """The smoothed share of a term in billionths, from 1, out of ``total``
    occurrences of ``terms`` terms."""
    return F.expr(f"1 + (cast({SCALE} as decimal(18,0)) * ({count} + {SMOOTHING})) div (total + {SMOOTHING} * terms)")


def kept_terms(docs: DataFrame, bits: int = 64) -> tuple[DataFrame, DataFrame]:
    """The kept terms of each language, as exact counts per source and as strings.

    Returns counts (``lang``, ``source``, ``digest``, ``piece``, ``count``) and
    texts (``lang``, ``digest``, ``piece``, ``term``).  A digest and a piece name
    one term; the piece is empty unless terms share the digest.
    """
    often = F.col("docs") >= LEAST_DOCUMENTS
    per_digest = lambda rows, sieve: _total(rows.mapInArrow(_digest_counts(bits, sieve), _COUNTS).select("lang", "source", F.inline("terms")), "lang", "source", "digest")
    spelled = lambda rows, terms: rows.mapInArrow(_spelled_counts(bits, sieve), _SPELLED).join(terms, ["lang", "digest"], "left_semi")

    together = docs.withColumn("source", F.lit(""))
    possible = per_digest(together, None).where(often).select("lang", "digest").checkpoint()
    sieve = _sieve(possible)
    counts = per_digest(docs, sieve).checkpoint()
    texts = spelled(together, possible).groupBy("lang", "digest").agg(F.min("term").alias("term"), F.max("term").alias("last")).checkpoint()
    single = texts.where("term = last").select("lang", "digest", F.lit("").alias("piece"), "term")
    shared = texts.where("term != last").select("lang", "digest")
    kept = counts.join(single, ["lang", "digest"]).select("lang", "source", "digest", "piece", "count")
    if shared.isEmpty():
        return kept, single
    split = _total(spelled(docs, shared), "lang", "source", "digest", "term").checkpoint()
    apart = _total(split, "lang", "digest", "term").where(often).select("lang", "digest", F.col("term").alias("piece"), "term")
    recounted = split.withColumnRenamed("term", "piece").join(apart, ["lang", "digest", "piece"]).select(*kept.columns)
    return kept.unionByName(recounted), single.unionByName(apart)


def _differences(key: tuple, counts: pa.Table, sources: pa.Table) -> pa.Table:
    """Summed differences of all sources of a language over one part of its terms.

    A source without a term has its base share there.
    """
    names = sources.column("source").combine_chunks()
    base = sources.column("base").to_numpy()
    order = np.argsort(np.asarray(names.to_pylist(), object), kind="stable")
    names, base = names.take(pa.array(order)), base[order]
    place = {name: i for i, name in enumerate(names.to_pylist())}
    terms = counts.column("digest").combine_chunks(), counts.column("piece").combine_chunks()
    known: dict[tuple, int] = {}
    row = np.array([known.setdefault(t, len(known)) for t in zip(*(c.to_pylist() for c in terms), strict=True)], np.int64)
    shares = np.repeat(base[:, None], len(known), 1)
    if len(row):
        shares[[place[name] for name in counts.column("source").to_pylist()], row] = counts.column("share").to_numpy()
    left, right, value = [], [], []
    for i in range(len(names) - 1):
        left.append(np.full(len(names) - 1 - i, i))
        right.append(np.arange(i + 1, len(names)))
        value.append(np.abs(shares[i + 1 :] - shares[i]).sum(1))
    left, right, value = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (left, right, value))
    lang = pa.array([key[0].as_py()] * len(left), pa.string())
    return pa.table([lang, names.take(pa.array(left)), names.take(pa.array(right)), pa.array(value)], ["lang", "source", "item", "value"])


def source_divergence(docs: DataFrame, bits: int = 64) -> DataFrame:
    """Distances between the sources of each language, and what sets each source apart.

    Rows have ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``
    (from 1 per source and part, greatest value first, ties by item).  In part
    ``pair`` the item is another source of the language, the value their
    distance.  In part ``term`` the item is one of the terms that the source
    uses more than its language does, at most ``TOP_TERMS``.  Values are in
    billionths.  ``bits`` narrows the digests.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    counts, texts = kept_terms(docs, bits)
    term = ["lang", "digest", "piece"]

    used = texts.groupBy("lang").agg(F.count("*").alias("terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    sources = (
        docs.groupBy("lang", "source").agg(F.count("*").alias("rows"))
        .join(used, "lang", "left").join(totals, ["lang", "source"], "left")
        .select("lang", "source", F.coalesce("terms", F.lit(0)).alias("terms"), F.coalesce("total", F.lit(0)).alias("total"))
        .checkpoint()
    )
    shares = counts.join(sources, ["lang", "source"]).select(*term, "source", "count", _share("count").alias("share"))

    wide = sources.groupBy("lang").agg(F.expr(f"1 + (max(terms) * count(*)) div {_CELLS}").alias("parts"))
    part = F.pmod(F.xxhash64("digest", "piece"), F.col("parts")).alias("part")
    base = F.when(F.col("terms") > 0, _share("0")).otherwise(F.lit(0)).cast("long").alias("base")
    spread = sources.join(wide, "lang").select("lang", F.explode(F.expr("sequence(0L, parts - 1)")).alias("part"), "source", base)
    cells = shares.join(wide, "lang").select("lang", part, "source", "digest", "piece", "share")
    halves = (
        cells.groupBy("lang", "part").cogroup(spread.groupBy("lang", "part"))
        .applyInArrow(_differences, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    )
    pairs = halves.select("lang", "source", "item", "value").unionByName(halves.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))

    whole = sources.groupBy("lang").agg(F.sum("total").alias("total"), F.max("terms").alias("terms"))
    usual = counts.groupBy(*term).agg(F.sum("count").alias("count")).join(whole, "lang").select(*term, _share("count").alias("usual"))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    leading = (
        shares.join(usual, term).where("count > 0 and share > usual")
        .select(*term, "source", (F.col("share") - F.col("usual")).alias("value"))
        .withColumn("place", F.rank().over(by_value)).where(F.col("place") <= TOP_TERMS)
        .join(texts, term).select("lang", "source", F.col("term").alias("item"), "value")
    )
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (
        pairs.withColumns({"part": F.lit("pair"), "rank": rank}).select(*columns)
        .unionByName(leading.withColumns({"part": F.lit("term"), "rank": rank}).where(F.col("rank") <= TOP_TERMS).select(*columns))
    )


def document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Wording audit of all sources of the stored documents."""
    return source_divergence(read_table(spark, folder, "documents"))
