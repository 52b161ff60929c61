"""Interleave sources so that each keeps its target weight throughout.

Each source's documents are cut into blocks of equal size, and every slot of the
mix takes one block.  Slots are dealt out down a binary tree with the sources as
leaves: of the first t slots of a node, a child with the share r of its weight
gets r * t, rounded.  This is proportionate-fair scheduling of two parties at a
time.  The tree is a Huffman tree, in which a node that has children holds at most
two thirds of its parent.  So rounding never adds up: at any slot, however late, a
source is less than two blocks ahead of or behind its exact weight, and mostly
less than one.

A block's slot follows from its number and its source's path through the tree
alone, in whole numbers, so every document finds its slot by itself in a table of
any size.  A source of any size is numbered in buckets of hashed ids, never as one
group.

No document is dropped or repeated: once a source has run out its slots stay
empty, and the others go on in proportion.  A null source is a source of its
own.  A null or empty text has size 1.  Rows with equal ids stay next to each
other.  Input columns that clash with the added ones are replaced.
"""

from __future__ import annotations

import heapq

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table

BLOCK_CHARS = 1 << 16
FLATTEN = 0.5
# Weights count in whole parts of this many; a smaller one counts as one part.
_PARTS = 1 << 40
_PATH = pa.list_(pa.struct([("mine", pa.int64()), ("both", pa.int64()), ("first", pa.int64())]))


def flat_weights(docs: DataFrame, power: float = FLATTEN) -> DataFrame:
    """A weight per source: its share of all text to ``power``, so that small
    sources count for more than their size."""
    size = F.sum(_size()).cast("double")
    return docs.groupBy("source").agg(F.pow(size, F.lit(power)).alias("weight"))


def _size() -> Column:
    return F.greatest(F.length(F.coalesce(F.col("text").cast("string"), F.lit(""))), F.lit(1)).cast("long")


def _name(source: str) -> Column:
    """The source as text that is never null."""
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))


def tree_paths(weights: dict[str, float]) -> dict[str, list[tuple[int, int, int]]]:
    """Each source's way up the Huffman tree of positive weights: per step the
    weight of the node, that of its parent, and 1 for the first child, else 0."""
    total = sum(weights.values())
    nodes = [(max(1, round(w / total * _PARTS)), i) for i, (_, w) in enumerate(sorted(weights.items()))]
    up: dict[int, tuple[int, tuple[int, int, int]]] = {}
    heapq.heapify(nodes)
    for parent in range(len(weights), 2 * len(weights) - 1):
        (one, i), (two, j) = heapq.heappop(nodes), heapq.heappop(nodes)
        up[i], up[j] = (parent, (one, one + two, 1)), (parent, (two, one + two, 0))
        heapq.heappush(nodes, (one + two, parent))
    paths = {}
    for i, name in enumerate(sorted(weights)):
        paths[name] = []
        while i in up:
            i, step = up[i]
            paths[name].append(step)
    return paths


def schedule(weights: DataFrame) -> DataFrame:
    """The ``path`` of every source with a positive weight, by ``_name``.

    ``weights`` has ``source`` and ``weight``, one small row per source."""
    named = weights.where("weight > 0").groupBy(_name("source").alias("_name")).agg(F.sum("weight").cast("double").alias("weight"))
    paths = tree_paths({r._name: r.weight for r in named.collect()})
    table = pa.table({"_name": pa.array(paths, pa.string()), "path": pa.array([[dict(zip(("mine", "both", "first"), s, strict=True)) for s in p] for p in paths.values()], _PATH)})
    return weights.sparkSession.createDataFrame(table)


def mix(docs: DataFrame, weights: DataFrame, buckets: int, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Add to every document its ``block`` within its source, its ``slot`` in
    the mix, and ``place``, which orders the documents of one slot.

    A document belongs to the block in which its first character falls.
    Sources without a positive weight come last, in slots of their own.
    Reading by ``slot``, then ``place``, gives the mix.  ``buckets`` should grow
    with the table; 4 per shuffle partition is a good number.
    """
    kept = [c for c in docs.columns if c not in ("block", "slot", "place")]
    rows = docs.select(*kept, _name("source").alias("_name"), F.xxhash64("doc_id").alias("_hash"), _size().alias("_size"))
    rows = rows.withColumn("_bucket", F.expr(f"bigint(floor((_hash / 18446744073709551616D + 0.5D) * {buckets}))"))
    sizes = rows.groupBy("_name", "_bucket").agg(F.sum("_size").alias("_sum"))
    before = F.sum("_sum").over(Window.partitionBy("_name").orderBy("_bucket")) - F.col("_sum")
    sizes = sizes.select("_name", "_bucket", before.alias("_before"))
    inside = F.sum("_size").over(Window.partitionBy("_name", "_bucket").orderBy("_hash", "doc_id", "_size").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_size")
    placed = rows.withColumn("_inside", inside).join(sizes, ["_name", "_bucket"])
    placed = placed.withColumn("place", F.col("_before") + F.col("_inside")).withColumn("block", F.expr(f"place div {block_chars}"))
    placed = placed.join(F.broadcast(schedule(weights)), "_name", "left")
    # The slot of a node's k-th turn (from 0) among the turns of its parent, up to the root.
    turn = "cast(2 * k + 1 as decimal(19, 0)) * cast(s.both as decimal(18, 0)) - s.first"
    slot = F.expr(f"aggregate(path, block, (k, s) -> ({turn}) div (2 * s.mine))")
    slot = F.coalesce(slot, F.expr("9000000000000000000 + block"))
    return placed.select(*kept, "block", slot.alias("slot"), "place")


def mixed_order(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every stored document in a mix with flattened source sizes."""
    docs = read_table(spark, folder, "documents")
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    return mix(docs, flat_weights(docs), buckets).select("doc_id", "source", "block", "slot", "place")
