"""Find the vectors with the greatest inner products, exactly, in three phases.

A score is the sum of the partial scores of ``LISTS`` groups of components.
With one uniform threshold for all groups, few candidates are ever looked at in
full:

1. Every block of candidates lists its best partial scores for each query and
   group, and sends the best full scores among these.  The k-th best of all is a
   safe cutoff: at least k candidates reach it.
2. Each query carries its cutoff to all blocks.  A candidate whose partial
   scores all lie below the cutoff divided by the number of groups cannot reach
   the cutoff, so a block collects only entries with one partial score above.
3. The missing partial scores of the collected entries are added, and entries
   that reach the cutoff are sent on.

A vector's components stay together, so entries are completed where they lie
and hardly more than k of them per query are shuffled.  Queries meet candidates
block by block; a task holds one block of each, whatever the size of the table.

Components are scaled and rounded down to whole numbers, and scores are exact
64-bit sums.  Vectors that are null, hold null or non-finite components, or are
so long that scores might not fit in 64 bits take no part; nor do rows without
id.  Where lengths differ, missing components count as 0.  A query never matches
rows of its own id.  Equal scores are ordered by id.  Repeated rows are
candidates and queries of their own.  Other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root
from ..sources.tables import read_table

#: Groups of components with a list of partial scores each.
LISTS = 4
#: Most vectors in a block.
BLOCK = 1 << 16
_CELLS = 1 << 21
_LOWEST = np.iinfo(np.int64).min


def _vectors(rows: DataFrame, scale: int) -> DataFrame:
    """``id`` and whole-number ``vector`` of the rows that take part."""
    x = F.col("vector")
    length = F.aggregate(x, F.lit(0.0), lambda total, v: total + F.pow(F.abs(v * scale) + 1, F.lit(2.0)))
    return (
        rows.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("vector"))
        .where(F.col("id").isNotNull() & (length < 2.0**62))
        .select("id", F.transform(x, lambda v: F.floor(v * scale).cast("int")).alias("vector"))
    )


def _blocks(rows: int, tasks: int) -> int:
    return max(1, min(tasks, rows), -(-rows // BLOCK))


def _dealt(rows: DataFrame, side: str, blocks: int, other: str, others: int) -> DataFrame:
    """Put rows into blocks and copy each block for every block of the other side."""
    block = F.pmod(F.monotonically_increasing_id(), F.lit(blocks)).alias(side)
    return rows.select("*", block).select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other))


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    filled = np.zeros((len(vectors), width), np.int64)
    filled[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return filled


def _partial_scores(queries: pa.Table, candidates: pa.Table):
    """For a few queries at a time: the first one's number and the partial
    scores per group of components, of every candidate."""
    width = max(int(max(t.column("vector").combine_chunks().value_lengths().to_numpy(zero_copy_only=False), default=0)) for t in (queries, candidates))
    q, c = (_matrix(t.column("vector"), width) for t in (queries, candidates))
    greatest = max(1.0, *(float(np.sqrt((x.astype(float) ** 2).sum(1).max(initial=0))) for x in (q, c))) ** 2 * LISTS
    exact = np.float32 if greatest < 1 << 24 else np.float64 if greatest < 1 << 53 else np.int64
    q, c = q.astype(exact), c.astype(exact)
    groups = np.array_split(np.arange(width), LISTS)
    few = max(1, _CELLS // max(1, len(c)))
    for i in range(0, len(q), few):
        yield i, [q[i : i + few, g] @ c[:, g].T for g in groups]


def _best_listed(k: int):
    """Phase 1: of the k best partial scores of each list, the k best full scores."""

    def lists(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        ids, own = candidates.column("id").to_numpy(), queries.column("id").to_numpy()
        found = []
        for first, partial in _partial_scores(queries, candidates):
            most = min(k + 1, len(ids))
            listed = np.sort(np.concatenate([np.argpartition(p, len(ids) - most, axis=1)[:, len(ids) - most :] for p in partial], axis=1), axis=1)
            full = sum(np.take_along_axis(p, listed, 1).astype(np.int64) for p in partial)
            full[:, 1:][listed[:, 1:] == listed[:, :-1]] = _LOWEST
            full[ids[listed] == own[first : first + len(full), None]] = _LOWEST
            found += [row[row > _LOWEST][-k:].tolist() for row in np.sort(full, axis=1)]
        return pa.table([queries.column("query"), pa.array(found, pa.list_(pa.int64()))], ["query", "scores"])

    return lists


def _reaching(k: int):
    """Phases 2 and 3: collect entries above the uniform threshold, complete
    their scores, and keep the k best that reach the cutoff."""

    def collect(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        ids, own = candidates.column("id").to_numpy(), queries.column("id").to_numpy()
        cutoff = queries.column("cutoff").to_numpy()
        found = [(np.zeros(0, np.int64),) * 3]
        for first, partial in _partial_scores(queries, candidates):
            least = cutoff[first : first + len(partial[0]), None]
            share = -(-least // LISTS)
            above = partial[0] >= share
            for p in partial[1:]:
                above |= p >= share
            query, entry = np.nonzero(above)
            full = sum(p[query, entry].astype(np.int64) for p in partial)
            keep = (full >= least[query, 0]) & (ids[entry] != own[first + query])
            query, entry, full = query[keep], entry[keep], full[keep]
            order = np.lexsort((ids[entry], -full, query))
            query, entry, full = query[order], entry[order], full[order]
            place = np.arange(len(query)) - np.searchsorted(query, query)
            found.append((first + query[place < k], ids[entry[place < k]], full[place < k]))
        query, ids, full = map(np.concatenate, zip(*found, strict=True))
        names = queries.select(["query", "id"]).take(pa.array(query))
        return pa.table([*names.columns, pa.array(ids), pa.array(full)], ["query", "query_id", "vec_id", "score"])

    return collect


def top_matches(rows: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` rows of greatest score for each row that ``is_query`` selects.

    Takes ``vec_id`` and ``embedding``; returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``, with fewer rows where the table has fewer.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    candidates = _vectors(rows, scale)
    queries = _vectors(rows.where(is_query), scale).withColumn("query", F.monotonically_increasing_id()).checkpoint()
    tasks = spark.sparkContext.defaultParallelism
    asking, asked = _blocks(queries.count(), 1), _blocks(candidates.count(), tasks)
    candidates = _dealt(candidates, "candidates", asked, "queries", asking).groupBy("queries", "candidates")

    def meet(queries: DataFrame, phase, schema: str) -> DataFrame:
        return _dealt(queries, "queries", asking, "candidates", asked).groupBy("queries", "candidates").cogroup(candidates).applyInArrow(phase, schema)

    lists = meet(queries, _best_listed(k), "query long, scores array<long>")
    cutoff = F.get(F.sort_array(F.flatten(F.collect_list("scores")), asc=False), F.lit(k - 1))
    cutoffs = lists.groupBy("query").agg(F.coalesce(cutoff, F.lit(-(2**62))).alias("cutoff"))
    found = meet(queries.join(cutoffs, "query"), _reaching(k), "query long, query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth stored embedding among all others."""
    return top_matches(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
