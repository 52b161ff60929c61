"""Score documents for quality with a factorisation machine.

Each text becomes a sparse vector of hashed words, statistics of its
characters, words and lines, and numeric metadata.  The model is

    score = sigmoid(b + sum_i w_i x_i + sum_{i<j} <v_i, v_j> x_i x_j)

and the pairwise part is computed in linear time as half of
``|sum_i v_i x_i|^2 - sum_i |v_i x_i|^2``.

The model is fitted on a bounded sample of labelled documents (``sample``
rows, the ones with the smallest hashed ids), and then scores every row where
it lies, without a shuffle.  Identifiers, sources, languages and labels are
never inputs.

A null text counts as empty; an empty text scores by the model like any
other.  Null metadata counts as 0.  Repeated rows get equal scores.  Without
labelled rows of both kinds every score is 0.5.  Input columns that clash with
the added ones are replaced.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .words import hash_words, slices, text_bytes

SAMPLE = 8_000
WORD_BUCKETS = 1 << 12
THRESHOLD = 0.3
RANK = 4
_STATISTICS = 14

# Character classes counted per text: other, space, line end, lower case,
# upper case, digit, sentence mark, any other ASCII symbol.
_CLASS = np.zeros(256, np.uint8)
_CLASS[0x21:0x7F] = 7
_CLASS[0x20], _CLASS[0x0A] = 1, 2
_CLASS[0x61:0x7B], _CLASS[0x41:0x5B], _CLASS[0x30:0x3A] = 3, 4, 5
_CLASS[list(b".,;:?'\"()-")] = 6


@dataclass
class Rows:
    """Sparse feature rows: entries ``first[i]`` to ``first[i + 1]`` are row i."""

    index: np.ndarray
    value: np.ndarray
    first: np.ndarray


def features(batch: pa.RecordBatch, metadata: list[str]) -> Rows:
    """Feature rows of a batch with ``text`` and numeric metadata columns."""
    data, offsets = text_bytes(batch.column("text"))
    words = hash_words(data, offsets)
    extra = [np.log1p(np.maximum(batch.column(c).cast(pa.float64()).fill_null(0).to_numpy(), 0)) / 10 for c in metadata]
    index, value, first = [], [], [0]
    for i in range(batch.num_rows):
        hashes = words.hashes[words.first[i] : words.first[i + 1]]
        chars = np.bincount(_CLASS[data[offsets[i] : offsets[i + 1]]], minlength=8)
        buckets, counts = np.unique(hashes % np.uint64(WORD_BUCKETS), return_counts=True)
        n, letters = max(len(hashes), 1), max(int(chars[[0, 3, 4]].sum()), 1)
        once = len(np.unique(hashes))
        repeats = np.count_nonzero(hashes[1:] == hashes[:-1]) / n
        stats = [1.0, np.log1p(len(hashes)) / 5, chars[4] / letters, chars[5] / letters, chars[6] / n, chars[7] / n, min(chars[7] / n * 4, 1), min(chars[4] / letters * 4, 1), chars[2] / n, letters / n / 10, once / n, repeats, min(repeats * 10, 1), float(len(hashes) < 5)]
        stats += [x[i] for x in extra]
        index.append(np.concatenate([buckets.astype(np.int64), WORD_BUCKETS + np.arange(len(stats))]))
        value.append(np.concatenate([0.5 * counts / np.sqrt(np.sum(counts.astype(float) ** 2) or 1), stats]))
        first.append(first[-1] + len(index[-1]))
    return Rows(np.concatenate(index or [np.zeros(0, np.int64)]), np.concatenate(value or [np.zeros(0)]), np.array(first))


@dataclass
class Model:
    """A factorisation machine: bias, linear weights, and one factor row per feature."""

    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def score(self, rows: Rows) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._sums(rows)[0], -30, 30)))

    def _sums(self, rows: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        scaled = self.factors[rows.index] * rows.value[:, None]
        total = np.add.reduceat(scaled, rows.first[:-1])
        squares = np.add.reduceat((scaled**2).sum(1), rows.first[:-1])
        linear = np.add.reduceat(self.linear[rows.index] * rows.value, rows.first[:-1])
        return self.bias + linear + 0.5 * ((total**2).sum(1) - squares), total, scaled


def _take(rows: Rows, chosen: np.ndarray) -> Rows:
    lengths = np.diff(rows.first)[chosen]
    first = np.concatenate([[0], np.cumsum(lengths)])
    at = np.repeat(rows.first[chosen] - first[:-1], lengths) + np.arange(first[-1])
    return Rows(rows.index[at], rows.value[at], first)


def fit(rows: Rows, labels: np.ndarray, size: int, epochs: int = 12, batch: int = 128, rate: float = 0.02, decay: float = 1e-4) -> Model:
    """Fit by mini-batch gradient steps with per-weight step sizes (Adam).
    The rows are shuffled with a fixed seed, so equal samples give equal models."""
    random = np.random.default_rng(7)
    model = Model(0.0, np.zeros(size), random.normal(0, 0.05, (size, RANK)))
    if len(set(labels.tolist())) < 2:
        return Model(0.0, np.zeros(size), np.zeros((size, RANK)))
    moments = [np.zeros((size, RANK + 1)), np.zeros((size, RANK + 1))]
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(labels))
        for low in range(0, len(order), batch):
            step += 1
            chosen = order[low : low + batch]
            part = _take(rows, chosen)
            margin, total, scaled = model._sums(part)
            error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[chosen]
            weight = np.repeat(error / len(chosen), np.diff(part.first)) * part.value
            toward = np.repeat(total, np.diff(part.first), axis=0) - scaled
            slope = np.stack([np.bincount(part.index, weight * x, size) for x in [np.ones(len(weight)), *toward.T]], 1)
            slope += decay * np.column_stack([model.linear, model.factors])
            moments[0] += 0.1 * (slope - moments[0])
            moments[1] += 0.01 * (slope**2 - moments[1])
            move = rate * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
            model.linear -= move[:, 0]
            model.factors -= move[:, 1:]
            model.bias -= rate * error.mean()
    return model


def _inputs(docs: DataFrame, metadata: list[str]) -> list:
    return [F.col("text").cast("string").alias("text"), *[F.col(c).cast("double").alias(f"meta_{c}") for c in metadata]]


def train(docs: DataFrame, labels: DataFrame, metadata: list[str], sample: int = SAMPLE) -> Model:
    """Fit on the labelled documents (``labels``: ``doc_id``, ``quality`` 0 or 1).

    At most ``sample`` labelled rows are used; only their ids are sent to all
    tasks and only their feature rows to the driver, whatever the corpus size.
    """
    chosen = labels.where("doc_id is not null and quality is not null").select("doc_id", F.col("quality").cast("double").alias("quality"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample)
    names = [f"meta_{c}" for c in metadata]
    rows = docs.select("doc_id", *_inputs(docs, metadata)).join(F.broadcast(chosen), "doc_id").drop("doc_id")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = features(part, names)
                cut = found.first[:-1]
                yield pa.RecordBatch.from_pydict({
                    "quality": part.column("quality"),
                    "index": pa.array([x.tolist() for x in np.split(found.index, cut[1:])], pa.list_(pa.int32())),
                    "value": pa.array([x.tolist() for x in np.split(found.value, cut[1:])], pa.list_(pa.float32())),
                })

    got = rows.mapInArrow(extract, "quality double, index array<int>, value array<float>").toArrow()
    got = got.combine_chunks()
    size = WORD_BUCKETS + _STATISTICS + len(metadata)
    if not got.num_rows:
        return Model(0.0, np.zeros(size), np.zeros((size, RANK)))
    index, value = got["index"].combine_chunks(), got["value"].combine_chunks()
    first = np.concatenate([[0], np.cumsum(index.value_lengths().to_numpy())])
    packed = Rows(index.flatten().to_numpy().astype(np.int64), value.flatten().to_numpy().astype(float), first)
    return fit(packed, got["quality"].to_numpy(), size)


def _scorer(model: Model, names: list[str], keep: list[str]) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                scores = model.score(features(part, names))
                yield pa.RecordBatch.from_arrays([*[part.column(c) for c in keep], pa.array(scores)], names=[*keep, "score"])

    return score


def score_quality(docs: DataFrame, model: Model, metadata: list[str], keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every document and its ``score`` from 0 to 1."""
    keep = [c for c in keep if c != "score"]
    names = [f"meta_{c}" for c in metadata]
    inputs = _inputs(docs, metadata)
    rows = docs.select(*keep, *(inputs[1:] if "text" in keep else inputs))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema)
    return rows.mapInArrow(_scorer(model, names, keep), f"{schema}, score double")


def held_out() -> Column:
    """True for the fifth of documents that no model learns labels from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def quality_model(spark: SparkSession, docs: DataFrame, folder: str) -> Model:
    """A model fitted on the stored labels outside the held-out fifth."""
    labels = read_table(spark, folder, "labels").where(~held_out())
    return train(docs, labels, ["n_chars"])


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every stored document; ``predicted`` is 1 from 0.3 on."""
    docs = read_table(spark, folder, "documents")
    scored = score_quality(docs, quality_model(spark, docs, folder), ["n_chars"], ["doc_id"])
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
