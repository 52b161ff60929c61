"""Find documents that hold benchmark items, also with their parts reordered.

Greedy string tiling: runs of words that a document shares with an item are
marked, longest first, and no word is marked twice.  An item leaks into a
document where the marked runs cover enough of its words.

Shared runs are found from seeds, the hashes of every window of a few words
(Karp-Rabin hashing).  Seeds of the items go into a filter of fixed size that
every task holds; document windows that pass it are joined with the items'
windows, so only real overlaps are shuffled, and each pair of a document and an
item is tiled on its own.

Case and punctuation do not count.  In scripts written without spaces every
character counts as a word.  An item of fewer words than a window leaks into
every text that holds all of its words in a row.  Null and empty texts, and null items,
match nothing.  Rows with one ``doc_id`` count as one document, and repeated
benchmark rows as one item.  Other columns are ignored.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .words import PUNCTUATION, hash_words, shingle_hashes, slices, text_bytes

WINDOW = 5
COVERAGE = 0.6
_FILTER_BITS = 24


def tile(seeds: list[tuple[int, int]], window: int) -> list[tuple[int, int, int]]:
    """Greedy tiles (document place, item place, length) from shared windows.

    Each seed is a pair of places where the same ``window`` words begin.  Seeds
    that follow each other on one diagonal join to a maximal run.  The longest
    run is marked first; what marks leave of a shorter run goes back in the
    queue if it is still ``window`` words long.  Ties go to the earliest place.
    """
    runs: list[tuple[int, int, int]] = []
    last = None
    for shift, at in sorted({(d - i, i) for d, i in seeds}):
        if last and last[0] == shift and at == last[2] + 1:
            last[2] = at
        else:
            last = [shift, at, at]
            runs.append(last)
    queue = [(-(high - low + window), low + shift, low) for shift, low, high in runs]
    heapq.heapify(queue)
    in_doc, in_item, tiles = set(), set(), []
    while queue:
        length, doc, item = heapq.heappop(queue)
        free = [j for j in range(-length) if doc + j not in in_doc and item + j not in in_item]
        if len(free) == -length:
            tiles.append((doc, item, -length))
            in_doc.update(range(doc, doc - length))
            in_item.update(range(item, item - length))
            continue
        start = 0
        for j in range(1, len(free) + 1):
            if j == len(free) or free[j] != free[j - 1] + 1:
                if j - start >= window:
                    heapq.heappush(queue, (start - j, doc + free[start], item + free[start]))
                start = j
    return tiles


def _windows(window: int, key: str, bits: np.ndarray | None = None, short: tuple[int, ...] = ()) -> Callable:
    """Rows (key, seed, place, words) for every window.  Without ``bits``, a text
    of fewer words is one window.  With them, only windows whose seed is in the
    filter count, and the first of each run of as many words as ``short`` names."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = hash_words(*text_bytes(part.column("text")), PUNCTUATION, unspaced=True)
                lengths = np.diff(words.first)
                for size in (*(range(1, window) if bits is None else short), window):
                    seeds, first = shingle_hashes(words, size)
                    at = np.arange(len(seeds))
                    if bits is not None:
                        bucket = (seeds >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)
                        at = np.flatnonzero(bits[bucket >> 3] >> (bucket & 7).astype(np.uint8) & 1)
                    row = np.searchsorted(first, at, "right") - 1
                    keep = lengths[row] == size if bits is None and size < window else lengths[row] >= size
                    at, row = at[keep], row[keep]
                    if size < window and len(at):
                        order = np.lexsort((at, seeds[at], row))
                        at, row = at[order], row[order]
                        new = np.concatenate([[True], (row[1:] != row[:-1]) | (seeds[at[1:]] != seeds[at[:-1]])])
                        at, row = at[new], row[new]
                    yield pa.RecordBatch.from_pydict({
                        key: part.column(key).take(pa.array(row)),
                        "seed": pa.array(seeds[at].view(np.int64)),
                        "place": pa.array((at - first[row]).astype(np.int32)),
                        "n_words": pa.array(lengths[row].astype(np.int32)),
                    })

    return find


def _filter(seeds: DataFrame) -> np.ndarray:
    """One bit for each range of seeds that occurs; 2 MB for any benchmark."""
    bucket = F.shiftrightunsigned("seed", 64 - _FILTER_BITS)
    words = seeds.groupBy(F.shiftright(bucket, 6).cast("int").alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, int(shiftrightunsigned(seed, {64 - _FILTER_BITS}) & 63))")).alias("bits"))
    found = words.toArrow()
    bits = np.zeros(1 << (_FILTER_BITS - 6), "<i8")
    bits[found["word"].to_numpy()] = found["bits"].to_numpy()
    return bits.view(np.uint8)


def _tiles(window: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            tiles = [tile([(s["place"], s["item_place"]) for s in r["seeds"]], min(window, r["item_words"])) for r in rows]
            covered = [min(sum(t[2] for t in x), r["item_words"]) / r["item_words"] for x, r in zip(tiles, rows, strict=True)]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "item_id": batch.column("item_id"),
                "coverage": pa.array(covered, pa.float64()),
                "n_tiles": pa.array(map(len, tiles), pa.int32()),
                "longest_tile": pa.array([max(t[2] for t in x) for x in tiles], pa.int32()),
            })

    return run


def find_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, window: int = WINDOW) -> DataFrame:
    """One row per document and benchmark item that leaks into it: ``doc_id``,
    ``item_id``, ``coverage`` (share of the item's words in tiles), ``n_tiles``
    and ``longest_tile`` in words."""
    text = F.col("text").cast("string").alias("text")
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), text)
    items = items.mapInArrow(_windows(window, "item_id"), "item_id long, seed long, place int, n_words int").distinct()
    items = items.select("item_id", "seed", F.col("place").alias("item_place"), F.col("n_words").alias("item_words"))
    short = tuple(sorted(r.item_words for r in items.where(F.col("item_words") < window).select("item_words").distinct().collect()))
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text)
    found = found.mapInArrow(_windows(window, "doc_id", _filter(items), short), "doc_id long, seed long, place int, n_words int")
    pairs = found.join(items, "seed")
    pairs = pairs.groupBy("doc_id", "item_id").agg(F.max("item_words").alias("item_words"), F.collect_list(F.struct("place", "item_place")).alias("seeds"))
    # Windows at s different places of an item lie in at most s * window of its words.
    places = F.size(F.array_distinct(F.col("seeds.item_place")))
    pairs = pairs.where(places * window >= F.col("item_words") * coverage)
    tiled = pairs.mapInArrow(_tiles(window), "doc_id long, item_id long, coverage double, n_tiles int, longest_tile int")
    return tiled.where(F.col("coverage") >= coverage)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """All leaks of the stored benchmark into the stored documents."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
