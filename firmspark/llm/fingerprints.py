"""Fingerprint documents with threshold-scaled sketches.

A fingerprint keeps every shingle hash below a fixed fraction of the hash
range.  It therefore grows with its text, two fingerprints of one fraction can
be merged by union, and containment can be estimated between a short text and
a very long one, where equal-sized sketches fail.

Shingles are runs of 16 UTF-8 bytes, A-Z read as a-z; a shorter text is one
shingle.  Where no hash of a text is below the fraction, its smallest hash
stands in, so that every text that is not empty has a fingerprint.

A null or empty text has the empty fingerprint, which is like another empty
one (1.0) and unlike all others (0.0).  Texts of any length are hashed in
bounded pieces.  Equal texts have equal fingerprints.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .words import _BYTES, _powers, mix

SHINGLE = 16
FRACTION = 16
_PIECE = 1 << 20


def sketch(text: str, fraction: int = FRACTION) -> np.ndarray:
    """Sorted 40-bit hashes of one in ``fraction`` of the text's shingles."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    if not len(data):
        return np.zeros(0, np.uint64)
    size, limit = min(SHINGLE, len(data)), np.uint64((1 << 64) // fraction - 1)
    up, down = _powers(_PIECE + SHINGLE)
    kept, least = [], np.uint64(0xFFFFFFFFFFFFFFFF)
    for low in range(0, len(data) - size + 1, _PIECE):
        part = data[low : low + _PIECE + size - 1]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTES[part] * up[: len(part)], out=sums[1:])
        hashes = mix((sums[size:] - sums[:-size]) * down[: len(part) - size + 1] + np.uint64(size))
        kept.append(hashes[hashes <= limit])
        least = min(least, hashes.min())
    found = np.concatenate(kept)
    return np.unique((found if len(found) else np.array([least], np.uint64)) >> np.uint64(24))


def encode(hashes: np.ndarray) -> str:
    """A fingerprint as text: base64 of the hashes, five bytes each."""
    return base64.b64encode(hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5].tobytes()).decode()


def decode(fingerprint: str) -> np.ndarray:
    """The hashes of a fingerprint written by ``encode``."""
    rows = np.frombuffer(base64.b64decode(fingerprint), np.uint8).reshape(-1, 5)
    return np.pad(rows, ((0, 0), (0, 3))).view("<u8").ravel()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of all shingles of two texts that both have."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both) if len(a) + len(b) else 1.0


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the first text's shingles that the second has."""
    return len(np.intersect1d(a, b, assume_unique=True)) / len(a) if len(a) else 1.0


def _key() -> Column:
    return F.struct(F.col("doc_id").isNotNull().alias("known"), F.col("doc_id").alias("doc_id"))


def _part(bounds: list[int]) -> Column:
    """The number of ``bounds`` not above ``doc_id``.  Bounds are compared in
    two steps, whole runs first, so the work per row is small for any number."""
    run = max(1, int(len(bounds) ** 0.5))
    runs = [bounds[i : i + run] for i in range(0, len(bounds), run)]
    if not runs:
        return F.lit(0)
    text = lambda xs: "array(" + ",".join(f"{x}L" for x in xs) + ")"
    before = f"size(filter({text([r[0] for r in runs])}, b -> b <= doc_id))"
    inside = f"size(filter(element_at(array({','.join(text(r) for r in runs)}), {before}), b -> b <= doc_id))"
    return F.expr(f"case when doc_id is null or doc_id < {bounds[0]}L then 0 else ({before} - 1) * {run} + {inside} end")


def beside_next(docs: DataFrame, parts: int) -> DataFrame:
    """Deal documents out by ranges of ``doc_id`` so that, inside a partition,
    each is followed by the next one in ascending order (the last by the first).

    Rows have ``part``, ``ahead``, ``doc_id`` and ``text``.  Each part ends with
    a copy of the next part's first document, marked ``ahead``.  Texts are
    shuffled once; only range bounds and one id per part pass the driver.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    marks = [i / parts for i in range(1, parts)]
    bounds = rows.agg(F.percentile_approx("doc_id", F.array(*map(F.lit, marks)) if marks else F.array(F.lit(0.5)), 100 * parts)).first()[0]
    dealt = rows.select(_part(sorted(set(bounds or []))).alias("part"), F.lit(False).alias("ahead"), "doc_id", "text")
    firsts = [(r.part, r.first.doc_id) for r in dealt.groupBy("part").agg(F.min(_key()).alias("first")).orderBy("part").collect()]
    if not firsts:
        return dealt
    copies = [(part, firsts[(i + 1) % len(firsts)][1]) for i, (part, _) in enumerate(firsts)]
    wanted = docs.sparkSession.createDataFrame(copies, "ahead_of int, first_id long")
    ahead = rows.join(F.broadcast(wanted), F.col("doc_id").eqNullSafe(F.col("first_id"))).select(F.col("ahead_of").alias("part"), F.lit(True).alias("ahead"), "doc_id", "text")
    return dealt.unionByName(ahead).repartition(parts, "part").sortWithinPartitions("part", "ahead", "doc_id", "text")


_RESULT = pa.schema([
    ("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
    ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64()), ("contained_in_edited", pa.float64()),
])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last = None
    for batch in batches:
        out = []
        for part, ahead, doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("part", "ahead", "doc_id", "text")), strict=True):
            if last and last[0] == part:
                _, before_id, before, print_ = last
                cut = len(before) // 4
                edited = before[: len(before) - cut] + text[:cut]
                changed, following = sketch(edited), sketch(text)
                sha = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
                out.append((before_id, len(before), sha, encode(print_), encode(changed), likeness(print_, changed), likeness(print_, following), containment(print_, changed)))
            else:
                following = None
            last = None if ahead else (part, doc_id, text, sketch(text) if following is None else following)
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out, strict=True), _RESULT.types, strict=True)], schema=_RESULT)


def edited_likeness(docs: DataFrame, parts: int) -> DataFrame:
    """Compare each document with its own edited text and with the next document.

    The edited text has its last quarter (``floor(n_chars / 4)`` code points)
    replaced by the beginning of the next document in ascending ``doc_id``.
    A null id sorts first; equal ids are ordered by text.
    """
    return beside_next(docs, parts).mapInArrow(_compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double, contained_in_edited double")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all stored documents and of their edited texts."""
    return edited_likeness(read_table(spark, folder, "documents"), int(spark.conf.get("spark.sql.shuffle.partitions")))
