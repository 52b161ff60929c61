"""Row numbering that never pulls a whole group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root

_INDEX_BITS = 33


def number_rows(df: DataFrame, order: list, name: str = "row_no") -> DataFrame:
    """Add a 1-based position in the total order ``order``.

    The frame is range-sorted across partitions and checkpointed to the shared
    checkpoint folder, so the order is fixed; each partition's starting offset
    comes from a per-partition count (one small row per partition), and each
    row's position is its offset plus its index inside the partition.  No step
    gathers the rows themselves in one place.
    """
    checkpoint_root(df.sparkSession)
    sorted_df = df.orderBy(*order).checkpoint(eager=True)
    tagged = sorted_df.withColumns(
        {"__pid": F.spark_partition_id(), "__mid": F.monotonically_increasing_id()}
    )
    counts = sorted(
        (r["__pid"], r["n"]) for r in tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("n")).collect()
    )
    offsets, running = [], 0
    for pid, n in counts:
        offsets.append((pid, running))
        running += n
    spark = df.sparkSession
    offs = spark.createDataFrame(offsets or [(0, 0)], "__pid int, __off long")
    within = F.col("__mid").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))
    return (
        tagged.join(F.broadcast(offs), "__pid")
        .withColumn(name, F.col("__off") + within + 1)
        .drop("__pid", "__mid", "__off")
    )


def number_within(df: DataFrame, keys: list[str], order: list[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based position inside each group of ``keys`` in ``order``.

    A window partitioned by the keys would send every row of a group to one
    task, so a company holding a large share of the rows would stall the job.
    Instead the rows are range-sorted by keys and order, which splits a large
    group over many partitions, and checkpointed so the order is fixed.  Each
    (partition, group) piece is counted; a running sum over the pieces of a
    group (at most one per partition) gives each piece's offset; a row's
    position is its piece's offset plus its index inside the piece.  Ties in
    ``order`` are broken arbitrarily but consistently.
    """
    checkpoint_root(df.sparkSession)
    sorted_df = df.orderBy(*[F.col(k).asc_nulls_first() for k in keys], *order).checkpoint(eager=True)
    tagged = sorted_df.withColumns({"__pid": F.spark_partition_id(), "__mid": F.monotonically_increasing_id()})
    pieces = tagged.groupBy("__pid", *keys).agg(
        F.min("__mid").alias("__first"), F.count(F.lit(1)).alias("__n")
    )
    w = Window.partitionBy(*keys).orderBy("__pid")
    renamed = {k: f"__key{i}" for i, k in enumerate(keys)}
    offsets = (
        pieces.withColumn("__off", F.sum("__n").over(w) - F.col("__n"))
        .select(F.col("__pid").alias("__opid"), "__first", "__off", *[F.col(k).alias(v) for k, v in renamed.items()])
    )
    cond = [F.col("__pid") == F.col("__opid")] + [F.col(k).eqNullSafe(F.col(v)) for k, v in renamed.items()]
    joined = tagged.join(offsets, cond, "inner")
    pos = (F.col("__off") + F.col("__mid") - F.col("__first") + 1).cast("int")
    return joined.select(*df.columns, pos.alias(name))


# Groups with more rows than this are ranked by the range-sorted numbering;
# smaller ones by a window, which then holds at most this many rows per task.
HOT_GROUP_ROWS = 1_000_000


def rank_within(df: DataFrame, keys: list[str], order: list[Column], name: str = "rank", hot_rows: int = HOT_GROUP_ROWS) -> DataFrame:
    """1-based position inside each group of ``keys`` in ``order``, safe
    against very large groups.

    Group sizes are counted first (a map-side reduced aggregate).  Groups of
    more than ``hot_rows`` rows are few by construction (at most the row
    count divided by ``hot_rows``), so their keys are broadcast with a
    proven bound; their rows are numbered by :func:`number_within`, which
    spreads one group over many tasks.  All other rows are numbered by a
    plain window.  When no group is hot only the window runs.
    """
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__size"))
    hot = sizes.where(F.col("__size") > hot_rows).select(*keys)
    if hot.limit(1).count() == 0:
        w = Window.partitionBy(*keys).orderBy(*order)
        return df.withColumn(name, F.row_number().over(w))
    renamed = {k: f"__hk{i}" for i, k in enumerate(keys)}
    hot_b = F.broadcast(hot.select(*[F.col(k).alias(v) for k, v in renamed.items()], F.lit(True).alias("__hot")))
    cond = [F.col(k).eqNullSafe(F.col(v)) for k, v in renamed.items()]
    tagged = df.join(hot_b, cond, "left").select(*df.columns, F.coalesce("__hot", F.lit(False)).alias("__hot"))
    normal = tagged.where(~F.col("__hot")).drop("__hot")
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked_normal = normal.withColumn(name, F.row_number().over(w))
    ranked_hot = number_within(tagged.where(F.col("__hot")).drop("__hot"), keys, order, name)
    return ranked_normal.unionByName(ranked_hot)
