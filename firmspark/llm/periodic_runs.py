"""Find every stretch of a document that repeats with some period.

A run is a stretch of words with smallest period q that is at least twice as
long as q, at least 12 words long, and that no neighbouring word extends while
it keeps period q.  Menus, tables, stuck generators and scraped counters leave
such runs, from one repeated word to long blocks repeated a few times.

Periods are searched by octave: 1, 2-3, 4-7, 8-15 and so on.

1. A run with a period of an octave is longer than the octave's step, so it
   crosses a mark set at every step.  A vectorised look at the words around
   each mark leaves the few marks that a run may cross, and the words around
   these are cut out as overlapping tiles, longer for longer periods.
2. Tiles are spread over all tasks, however long their document is.  Each is
   solved alone: the Z-function of the text after and before a mark tells, for
   all periods of the octave at once, how far the text repeats on either side.
3. The pieces are shuffled by document and period and stitched where they
   overlap.  A run is also found at the multiples of its period, with the same
   ends; the smallest period stays.

Words are runs of characters other than ASCII white space and are compared
exactly, so case counts.  Null and empty texts have no runs and collapse to an
empty text.  Rows that share a ``doc_id``, null included, are told apart by
their texts; equal rows each get the same result.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .words import slices

#: Shortest run in words.
LEAST_WORDS = 12
_LOOK = 16
_TILE_WORDS = 1 << 12

_TILE = pa.schema([
    ("doc_id", pa.int64()), ("text_hash", pa.int64()), ("octave", pa.int32()), ("start", pa.int64()),
    ("first", pa.int32()), ("marks", pa.int32()), ("words", pa.binary()),
])
_PIECE = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("period", pa.int64()), ("begins", pa.int64()), ("stops", pa.int64())])
_RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def _repeats(period: int) -> int:
    """How many words in a row must equal the word one period later."""
    return max(period, LEAST_WORDS - period)


def _step(octave: int) -> int:
    return min(map(_repeats, range(octave, min(2 * octave, octave + LEAST_WORDS))))


def crossed_marks(codes: np.ndarray, octave: int) -> np.ndarray:
    """Marks (multiples of the octave's step) that a run may cross.

    A run that crosses a mark repeats over at least half a step before or after
    it, for some period of the octave; marks without that are left out.
    """
    step = _step(octave)
    near = min((step + 1) // 2, _LOOK)
    padded = np.concatenate([np.full(near, -1), codes, np.full(2 * octave + near, -2)])
    marks = np.arange(near, near + len(codes), step)
    later = np.lib.stride_tricks.sliding_window_view(padded, octave)[marks + octave]
    which, period = np.nonzero(later == padded[marks, None])
    at, period = marks[which], period + octave
    after, before = np.ones(len(at), bool), np.ones(len(at), bool)
    for i in range(1, near + 1):
        if i < near:
            after &= padded[at + i] == padded[at + i + period]
        before &= padded[at - i] == padded[at - i + period]
        held = after | before
        at, period, after, before = at[held], period[held], after[held], before[held]
    return np.unique(at) - near


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in slices(whole)):
        texts = [(text or "").encode("utf-8", "surrogatepass").split() for text in batch.column("text").to_pylist()]
        ends = np.cumsum([len(words) for words in texts])
        if not len(ends) or not ends[-1]:
            continue
        codes = pa.array([word for words in texts for word in words], pa.large_binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
        sizes = np.diff(ends, prepend=0)
        apart = codes | np.repeat(np.arange(len(ends)), sizes) << 32
        ids, hashes = batch.column("doc_id").to_pylist(), batch.column("text_hash").to_pylist()
        rows, octave = [], 1
        while 2 * octave <= sizes.max():
            step = _step(octave)
            marks = crossed_marks(apart, octave)
            docs = np.searchsorted(ends, marks, "right")
            most = max(1, _TILE_WORDS // step)
            cuts = np.flatnonzero((np.diff(marks) != step) | (np.diff(docs) != 0)) + 1
            for group in np.split(marks, cuts) if len(marks) else []:
                doc = int(np.searchsorted(ends, group[0], "right"))
                begin, end = int(ends[doc] - sizes[doc]), int(ends[doc])
                for i in range(0, len(group), most):
                    some = group[i : i + most]
                    low, high = max(begin, int(some[0]) - step), min(end, int(some[-1]) + 2 * octave + step)
                    rows.append((ids[doc], hashes[doc], octave, low - begin, int(some[0]) - low, len(some), codes[low:high].astype("<i4").tobytes()))
            octave *= 2
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _TILE.types, strict=True)], schema=_TILE)


def prefix_matches(words: list[int]) -> list[int]:
    """The Z-function: how far the list from each position on equals its own
    beginning (0 for the first position, which says nothing)."""
    n = len(words)
    found = [0] * n
    left = right = 0
    for i in range(1, n):
        if i < right and found[i - left] < right - i:
            found[i] = found[i - left]
        elif i < right or words[i] == words[0]:
            left, right = i, right if i < right else i + 1
            while right < n and words[right] == words[right - i]:
                right += 1
            found[i] = right - i
    return found


def solve_tile(words: list[int], octave: int, first: int, marks: int) -> Iterator[tuple[int, int, int]]:
    """Pieces ``(period, from, to)`` of the tile in which every word equals the
    word one period later.  Pieces that end inside the tile and are too short
    for a run are left out."""
    step, needed = _step(octave), [_repeats(period) for period in range(2 * octave)]
    pieces: dict[int, tuple[int, int]] = {}
    for mark in range(first, first + marks * step, step):
        low, high = max(0, mark - step), min(len(words), mark + 2 * octave)
        after = prefix_matches(words[mark : mark + 2 * octave + step])
        back = words[low:mark][::-1]
        before = prefix_matches([*back, -1, *words[max(low, high - octave - step - 1) : high][::-1]])
        for period in range(octave, min(2 * octave, high - mark)):
            if not after[period]:
                continue
            right = min(step, after[period])
            left = before[len(back) + 1 + high - mark - period]
            if left + right < needed[period] and left < step and right < step:
                continue
            begins, stops = mark - left, mark + right
            if period in pieces and begins <= pieces[period][1]:
                begins = pieces[period][0]
            elif period in pieces:
                yield period, *pieces[period]
            pieces[period] = begins, stops
    for period, (begins, stops) in pieces.items():
        yield period, begins, stops


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [
            (tile["doc_id"], tile["text_hash"], period, tile["start"] + begins, tile["start"] + stops)
            for tile in batch.to_pylist()
            for period, begins, stops in solve_tile(np.frombuffer(tile["words"], "<i4").tolist(), tile["octave"], tile["first"], tile["marks"])
        ]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _PIECE.types, strict=True)], schema=_PIECE)


def _keyed(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))


def find_runs(docs: DataFrame) -> DataFrame:
    """All runs of all documents: ``doc_id``, ``text_hash`` (of the text, to tell
    rows of one id apart), ``start`` (word number from 0), ``length`` and ``period``."""
    tiles = _keyed(docs).mapInArrow(_tiles, "doc_id long, text_hash long, octave int, start long, first int, marks int, words binary")
    pieces = tiles.repartition("doc_id", "text_hash", "octave", "start").mapInArrow(_solve, "doc_id long, text_hash long, period long, begins long, stops long")
    key = ["doc_id", "text_hash", "period"]
    in_order = Window.partitionBy(*key).orderBy("begins", "stops")
    reached = F.max("stops").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    stitched = (
        pieces.withColumn("opens", F.coalesce(F.col("begins") > reached, F.lit(True)).cast("int"))
        .withColumn("stretch", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*key, "stretch")
        .agg(F.min("begins").alias("start"), F.max("stops").alias("stops"))
        .withColumn("length", F.col("stops") + F.col("period") - F.col("start"))
        .where(F.col("length") >= F.greatest(F.lit(LEAST_WORDS), 2 * F.col("period")))
    )
    return stitched.groupBy("doc_id", "text_hash", "start", "length").agg(F.min("period").alias("period"))


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in slices(whole)):
        texts = []
        for text, runs in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist(), strict=True):
            words = text.encode("utf-8", "surrogatepass").split()
            if runs:
                depth = np.zeros(len(words) + 1, np.int64)
                np.add.at(depth, [r["start"] + r["period"] for r in runs], 1)
                np.add.at(depth, [r["start"] + r["length"] for r in runs], -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(depth)[:-1] == 0)]
            texts.append(b" ".join(words))
        collapsed = pa.array(texts, pa.binary()).cast(pa.string())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("runs"), collapsed], ["doc_id", "runs", "collapsed"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Each document with its ``runs`` (by start, then period) and its
    ``collapsed`` text, in which every run keeps only its first period.

    A word is dropped if any run holds it after that run's first period; the
    other words are joined by one space.
    """
    runs = (
        find_runs(docs)
        .groupBy(F.col("doc_id").alias("of"), F.col("text_hash").alias("of_text"))
        .agg(F.array_sort(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))
        .withColumn("runs", F.transform("runs", lambda r: F.struct(r["start"], r["length"], r["period"])).cast(_RUNS))
    )
    rows = _keyed(docs)
    same = rows["doc_id"].eqNullSafe(runs["of"]) & (rows["text_hash"] == runs["of_text"])
    joined = rows.join(runs, same, "left").select("doc_id", "text", F.coalesce("runs", F.array().cast(_RUNS)).alias("runs"))
    return joined.mapInArrow(_collapse, f"doc_id long, runs {_RUNS}, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one (ties: smallest start,
    then period), and digests of its list of runs and of its collapsed text."""
    longest = F.expr("array_min(transform(runs, r -> struct(-r.length as shorter, r.start as start, r.period as period)))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    return collapse_runs(docs).withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"),
        (-F.col("longest.shorter")).alias("length"),
        F.col("longest.period").alias("period"),
        F.expr("(-1000 * longest.shorter) div longest.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
