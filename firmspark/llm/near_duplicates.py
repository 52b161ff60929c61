"""Join documents whose sets of five-word shingles overlap by three quarters.

Two sets of a Jaccard similarity of at least t must share a token among the
first ``n - ceil(t * n) + 1`` tokens of each, under every fixed order of all
tokens.  Candidates must pass this prefix filter under several orders:

1. rare tokens first; these prefixes are grouped by token to find candidates,
2. two hashed orders, checked for each candidate pair,

and only pairs that pass them all are compared in full.  No similar pair is
lost.

Documents with equal sets are one member of the join.  In a group of documents
that share a token, each is first paired with its nearest neighbours by hashed
id, in a large group with the next one and a representative, which links near
copies in linear time.  Members of large groups that are still in different
components are then paired with their next ones in an order of each token's own,
so a member that differs from its first neighbours meets others.  The other pairs
of large groups are looked at only where two documents are in different
components even then, and only those whose bitmaps differ in few enough bits go
on.  So neither copies nor near copies are expanded into all pairs.

Words are runs of characters other than ASCII white space, A-Z read as a-z.  A
text of one to four words has one shingle, its whole word sequence.  Null texts
and texts without words have none and link with nothing.  Repeated rows link by
their equal texts; a null ``doc_id`` takes part but never names a component.
Texts of any length are read whole, and other columns are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import run_folder
from ..sources.tables import read_table
from .words import hash_words, mix, shingle_hashes, slices, text_bytes

SHINGLE_WORDS = 5
PERCENT = 75
NEIGHBOURS = 16
_ORDERS = (np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F), np.uint64(0x2545F4914F6CDD1D))
_COUNT_BITS, _COUNT_SLICES = 23, 64
_PARTS = 1 << 10
_SET_BITS = 24
INNER = 128
_BITMAP_LONGS = 16


def _pack(values: np.ndarray, size: int) -> bytes:
    return np.ascontiguousarray(values, "<u8").view(np.uint8).reshape(-1, 8)[:, :size].tobytes()


def _unpack(data: bytes, size: int) -> np.ndarray:
    rows = np.frombuffer(data, np.uint8).reshape(-1, size)
    return np.pad(rows, ((0, 0), (0, 8 - size))).view("<u8").ravel()


def _prefix(ranks: np.ndarray) -> np.ndarray:
    """The smallest ranks in order, one of which every similar set must share."""
    size = len(ranks) - -(-PERCENT * len(ranks) // 100) + 1
    return np.sort(np.partition(ranks, size - 1)[:size])


def _needed(n: int, other: int) -> int:
    """How many first tokens of a set of ``n`` hold one of a similar set of ``other``."""
    return n - -(-PERCENT * (n + other) // (100 + PERCENT)) + 1


def _bitmap(found: np.ndarray) -> np.ndarray:
    """A bit per range of tokens: whether the set has an odd number of them.  Two
    sets differ in at least as many tokens as their bitmaps do in bits."""
    odd = np.bincount((found & np.uint64(64 * _BITMAP_LONGS - 1)).astype(np.int64), minlength=64 * _BITMAP_LONGS) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view("<i8")


def _may_link(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether sizes allow a link through this token.  The smaller of two
    similar sets has a shared token among its ``INNER`` ones."""
    x, y = a & 127, b & 127
    return (abs(x - y) <= 4) & (((a >= INNER) & (x <= y)) | ((b >= INNER) & (y <= x)))


def _sets(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, int]]:
    """Per text with words: its row, its distinct shingles, and the set's id."""
    for part in slices(batch):
        shingles, first = shingle_hashes(hash_words(*text_bytes(part.column("text"))), SHINGLE_WORDS)
        row = part.column("row").to_numpy()
        for i in np.flatnonzero(np.diff(first)):
            found = np.unique(shingles[first[i] : first[i + 1]])
            with np.errstate(over="ignore"):
                name = mix(np.add.reduce(mix(found + _ORDERS[0])) + mix(np.uint64(len(found))))
            yield int(row[i]), found, int(name.astype(np.int64))


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column("row", pa.array(np.arange(batch.num_rows)))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per document; last, compressed counts of all hashed shingles."""
    counts = np.zeros(1 << _COUNT_BITS, np.uint32)
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("name", pa.int64()), ("filters", pa.binary()), ("bitmap", pa.list_(pa.int64())), ("slice", pa.int32()), ("counts", pa.binary())])
    seen: set[int] = set()
    for batch in _numbered(batches):
        n = [0] * batch.num_rows
        names, filters, bitmaps = ([None] * batch.num_rows for _ in range(3))
        for row, found, name in _sets(batch):
            n[row], names[row] = len(found), name
            if name not in seen:
                seen.add(name)
                filters[row] = b"".join(_prefix(mix(found + salt)).astype("<u4").tobytes() for salt in _ORDERS[1:])
                bitmaps[row] = _bitmap(found)
                np.add.at(counts, (found >> np.uint64(64 - _COUNT_BITS)).astype(np.int64), 1)
        none = pa.nulls(batch.num_rows)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(names, pa.int64()), pa.array(filters, pa.binary()), pa.array(bitmaps, pa.list_(pa.int64())), none.cast(pa.int32()), none.cast(pa.binary())], schema=schema)
    for i, part in enumerate(np.split(counts, _COUNT_SLICES)):
        yield pa.RecordBatch.from_pylist([{"slice": i, "counts": zlib.compress(np.minimum(part, 255).astype(np.uint8).tobytes(), 1)}], schema)


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the counts of each slice, and grade them from 0 (near the mean, as
    rare tokens are) to 7 by how far they lie above it."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for i, data in zip(batch.column("slice").to_pylist(), batch.column("counts").to_pylist(), strict=True):
            totals[i] = totals.get(i, 0) + np.frombuffer(zlib.decompress(data), np.uint8).astype(np.int64)
    for i, total in totals.items():
        above = np.maximum(total - total.mean(), 0) / (4 + 2 * total.mean() ** 0.5)
        grades = np.minimum(np.log2(above + 1), 7).astype(np.uint8)
        yield pa.RecordBatch.from_pydict({"slice": pa.array([i], pa.int32()), "grades": pa.array([zlib.compress(grades.tobytes(), 1)])})


def _prefixes(grades: np.ndarray) -> Callable:
    """Rare-first prefixes of all sets, packed by parts of the token range."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in _numbered(batches):
            tokens, names, sizes = [], [], []
            for _, found, name in _sets(batch):
                if name in seen:
                    continue
                seen.add(name)
                grade = grades[(found >> np.uint64(64 - _COUNT_BITS)).astype(np.int64)].astype(np.uint64)
                tokens.append(_prefix(mix(found + _ORDERS[0]) >> np.uint64(3) | grade << np.uint64(61)))
                names.append(np.full(len(tokens[-1]), name, np.int64))
                # Sizes in steps of a tenth; similar sets are at most four steps apart.
                size = np.full(len(tokens[-1]), min(np.log(len(found)) / np.log(1.1), 127), np.uint8)
                size[: _needed(len(found), len(found))] |= INNER
                sizes.append(size)
            if not tokens:
                continue
            token, name, size = map(np.concatenate, (tokens, names, sizes))
            part = (token % np.uint64(_PARTS)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            parts, cuts = np.unique(part[order], return_index=True)
            split = lambda x, k: [_pack(y, k) for y in np.split(x[order], cuts[1:])]
            yield pa.RecordBatch.from_pydict({
                "part": pa.array(parts), "tokens": pa.array(split(token >> np.uint64(10), 5)),
                "names": pa.array(split(name.view(np.uint64), 8)), "sizes": pa.array(split(size.astype(np.uint64), 1)),
            })

    return find


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of near neighbours that share a prefix token, and the members of
    groups too long for their neighbours to cover."""
    held: list[list[np.ndarray]] = [[], [], []]
    for batch in batches:
        for part, *data in zip(*(batch.column(c).to_pylist() for c in ("part", "tokens", "names", "sizes")), strict=True):
            for values, blob, size in zip(held, data, (5, 8, 1), strict=True):
                values.append(_unpack(blob, size))
            held[0][-1] = held[0][-1] << np.uint64(10) | np.uint64(part)
    if not held[0]:
        return
    token, name, size = map(np.concatenate, held)
    order = np.lexsort((name, token))
    token, name, size = token[order], name[order].view(np.int64), size[order].astype(np.int64)
    keep = np.concatenate([[True], (token[1:] != token[:-1]) | (name[1:] != name[:-1])])
    token, name, size = token[keep], name[keep], size[keep]
    starts = np.flatnonzero(np.concatenate([[True], token[1:] != token[:-1]]))
    lengths = np.diff(np.concatenate([starts, [len(token)]]))
    long, first = np.repeat(lengths > NEIGHBOURS + 1, lengths), np.repeat(starts, lengths)
    at = np.flatnonzero(long & (first != np.arange(len(token))) & _may_link(size, size[first]))
    pairs = [np.stack([name[first[at]], name[at]], 1)]
    for step in range(1, NEIGHBOURS + 1):
        near = (token[step:] == token[:-step]) & _may_link(size[step:], size[:-step])
        at = np.flatnonzero(near if step == 1 else near & ~long[step:])
        pairs.append(np.stack([name[at], name[at + step]], 1))
    pairs = np.unique(np.concatenate(pairs), axis=0)
    token, name, size = token[long], name[long], size[long]
    for low in range(0, max(len(pairs), len(token)), 100_000):
        two, rest = pairs[low : low + 100_000], slice(low, low + 100_000)
        yield pa.RecordBatch.from_arrays([
            pa.concat_arrays([pa.nulls(len(two), pa.int64()), pa.array(token[rest].view(np.int64))]),
            pa.array(np.concatenate([two[:, 0], name[rest]])),
            pa.concat_arrays([pa.array(two[:, 1]), pa.nulls(len(name[rest]), pa.int64())]),
            pa.array(np.concatenate([np.zeros(len(two), np.int64), size[rest]])),
        ], names=["token", "a", "b", "size"])


def _passes(a: bytes, b: bytes) -> bool:
    """Whether two sets share a prefix token under each hashed order."""
    x, y = (np.frombuffer(d, "<u4").reshape(len(_ORDERS) - 1, -1) for d in (a, b))
    # A prefix tells its set's size to within three tokens.
    n, m = 4 * x.shape[1] - 4, 4 * y.shape[1] - 4
    x, y = x[:, : _needed(n, m) + 3], y[:, : _needed(m, n) + 3]
    for one, two in zip(x, y, strict=True):
        both = np.sort(np.concatenate([one, two]))
        if not (both[1:] == both[:-1]).any():
            return False
    return True


def _similar(a: bytes, b: bytes) -> bool:
    x, y = _unpack(a, 6), _unpack(b, 6)
    both = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * both >= PERCENT * (len(x) + len(y) - both)


def _keep_pairs(test: Callable[[bytes, bytes], bool]) -> Callable:
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [test(x.as_py(), y.as_py()) for x, y in zip(batch.column("of_a"), batch.column("of_b"), strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    return keep


def _tested(pairs: DataFrame, payload: DataFrame, test: Callable) -> DataFrame:
    """The pairs whose two payloads (``name``, ``data``) pass the test."""
    of = lambda end: payload.select(F.col("name").alias(end), F.col("data").alias(f"of_{end}"))
    return pairs.join(of("a"), "a").join(of("b"), "b").select("a", "b", "of_a", "of_b").mapInArrow(_keep_pairs(test), "a long, b long")


def _name_bits(pairs: DataFrame) -> np.ndarray:
    """A bit for each range of names in the pairs: 2 MB for any number."""
    names = pairs.select(F.explode(F.array("a", "b")).alias("name"))
    bucket = F.shiftrightunsigned("name", 64 - _SET_BITS)
    found = names.groupBy(F.shiftright(bucket, 6).cast("int").alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, int(shiftrightunsigned(name, {64 - _SET_BITS}) & 63))")).alias("bits")).toArrow()
    bits = np.zeros(1 << (_SET_BITS - 6), "<i8")
    bits[found["word"].to_numpy()] = found["bits"].to_numpy()
    return np.unpackbits(bits.view(np.uint8), bitorder="little")


def _whole_sets(wanted: np.ndarray) -> Callable:
    packed = np.packbits(wanted)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, bits = set(), np.unpackbits(packed)
        for batch in _numbered(batches):
            rows = []
            for _, found, name in _sets(batch):
                if name not in seen and bits[(name % (1 << 64)) >> (64 - _SET_BITS)]:
                    seen.add(name)
                    rows.append((name, _pack(found >> np.uint64(16), 6)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.binary())], names=["name", "data"])

    return find


def components(links: DataFrame) -> DataFrame:
    """The smallest ``name`` that each linked name reaches, as ``root``.

    Every round takes the smallest root among neighbours, then follows roots of
    roots, so paths shrink by a factor each round.  The links are computed and
    written once, then only the roots of each round."""
    both = links.select(F.inline(F.expr("array(struct(a, b), struct(b as a, a as b))"))).distinct().checkpoint()
    roots = both.groupBy(F.col("a").alias("name")).agg(F.least(F.min("b"), F.min("a")).alias("root"))
    while True:
        near = both.join(roots.select(F.col("name").alias("b"), "root"), "b").groupBy(F.col("a").alias("name")).agg(F.min("root").alias("near"))
        step = roots.join(near, "name").select("name", F.least("root", "near").alias("next"), "root")
        jump = step.select(F.col("name").alias("next"), F.col("next").alias("further"))
        after = step.join(jump, "next").select("name", F.least("next", "further").alias("next"), "root").checkpoint()
        changed = after.where("next < root").limit(1).count()
        roots = after.select("name", F.col("next").alias("root"))
        if not changed:
            return roots


def _follow(rows: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """The rows with the names in ``column`` replaced by their roots, if any."""
    further = roots.select(F.col("name").alias(column), F.col("root").alias("further"))
    return rows.join(further, column, "left").withColumn(column, F.coalesce("further", column)).select(rows.columns)


def _split(members: DataFrame) -> DataFrame:
    """The members of groups that lie in several components."""
    group = Window.partitionBy("token")
    return members.withColumns({"low": F.min("root").over(group), "high": F.max("root").over(group)}).where("low < high").drop("low", "high")


def _close() -> Column:
    """Whether members ``one`` and ``two`` of a group may be similar and are not
    linked yet.  Similar sets differ in at most a fixed share of their tokens."""
    differ = " + ".join(f"bit_count(one.bits{i} ^ two.bits{i})" for i in range(_BITMAP_LONGS))
    return F.expr(
        "one.root <> two.root and abs((one.size & 127) - (two.size & 127)) <= 4 and (one.size | two.size) >= 128"
        f" and {100 + PERCENT} * ({differ}) <= {100 - PERCENT} * (one.n + two.n)"
    )


def _next_pairs(members: DataFrame) -> DataFrame:
    """Members paired with the next ones of other components, in an order of each
    token's own: a few pairs per member."""
    one = F.struct(*members.columns)
    order = Window.partitionBy("token").orderBy(F.xxhash64("a", "token"))
    ends = members.select(one.alias("one"), F.array(*[F.lead(one, k).over(order) for k in (1, 2)]).alias("next"))
    ends = ends.select("one", F.explode("next").alias("two"))
    return ends.where(_close()).select(F.least("one.a", "two.a").alias("a"), F.greatest("one.a", "two.a").alias("b"))


def _all_pairs(members: DataFrame) -> DataFrame:
    """All pairs of members that may still link components."""
    one, two = members.alias("one"), members.alias("two")
    return one.join(two, F.expr("one.token = two.token and one.a < two.a") & _close()).select(F.col("one.a").alias("a"), F.col("two.a").alias("b"))


def link_near_duplicates(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest ``doc_id`` that links reach from it, itself included."""
    spark = docs.sparkSession
    folder = run_folder(spark, "near-duplicates")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = rows.select("text")
    rows.mapInArrow(_describe, "doc_id long, n long, name long, filters binary, bitmap array<long>, slice int, counts binary").write.parquet(f"{folder}/sets")
    stored = spark.read.parquet(f"{folder}/sets")
    counted = stored.where("slice is not null").select("slice", "counts").repartition("slice").mapInArrow(_frequent, "slice int, grades binary")
    graded = {r.slice: zlib.decompress(r.grades) for r in counted.collect()}
    grades = np.frombuffer(b"".join(graded[i] for i in sorted(graded)) or bytes(1 << _COUNT_BITS), np.uint8)
    described = stored.where("slice is null")
    filters = described.where("filters is not null").groupBy("name").agg(F.first("filters").alias("data"))

    packed = texts.mapInArrow(_prefixes(grades), "part int, tokens binary, names binary, sizes binary")
    packed.repartition("part").mapInArrow(_neighbours, "token long, a long, b long, size long").write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")

    def links(passed: DataFrame) -> DataFrame:
        sets = texts.mapInArrow(_whole_sets(_name_bits(passed)), "name long, data binary").groupBy("name").agg(F.first("data").alias("data"))
        return _tested(passed, sets, _similar)

    near = found.where("token is null").select("a", "b").distinct()
    roots = components(links(_tested(near, filters, _passes).checkpoint()))
    # Longer groups: only members that neighbours left in different components.
    members = _split(_follow(found.where("token is not null").select("token", "a", "size", F.col("a").alias("root")), "root", roots))
    bitmaps = described.where("filters is not null").groupBy(F.col("name").alias("a")).agg(F.first("n").alias("n"), F.first("bitmap").alias("bitmap"))
    bits = [F.col("bitmap")[i].alias(f"bits{i}") for i in range(_BITMAP_LONGS)]
    members = members.join(bitmaps, "a").select("token", "a", "size", "root", "n", *bits).checkpoint()
    for pairs in (_next_pairs, _all_pairs):
        close = pairs(members).distinct().checkpoint()
        if close.limit(1).count():
            # These links join components, so only their roots are looked at.
            merged = components(_follow(_follow(links(close), "a", roots), "b", roots))
            members = _split(_follow(members, "root", merged)).checkpoint()
            roots = _follow(roots, "root", merged).union(merged.join(roots, "name", "left_anti")).checkpoint()

    ids = described.where("name is not null").groupBy("name").agg(F.min("doc_id").alias("least"))
    ids = _follow(ids.withColumn("root", F.col("name")), "root", roots)
    least = ids.groupBy("root").agg(F.min("least").alias("component_id"))
    named = ids.join(least, "root").select("name", "component_id")
    result = described.select("doc_id", "n", "name").join(named, "name", "left")
    return result.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Components of near-duplicate stored documents."""
    return link_near_duplicates(read_table(spark, folder, "documents"))
