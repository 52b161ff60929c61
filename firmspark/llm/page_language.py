"""Tell the language of web pages by fusing evidence the Bayesian way.

Four kinds of evidence are combined in log space: the likelihood of the text
under letter-triple models of each language, the language the markup declares,
and a prior for the page's host, smoothed towards its domain, that towards its
address suffix, and that towards all pages.

The text models are counted over all documents of known language.  A first
reading of every page by its text alone gives the counts behind the priors and
behind how far declared languages can be trusted; all are grouped aggregates,
so a host with a third of all pages is reduced in every task.

Pages without text or address are decided by what is left; a page without any
evidence gets the most frequent language.  Null ids stay null and repeated rows
get equal results.  Without documents of known language the result is empty of
languages (null).  Markup and scripts don't count as text, and pages of any
length are read whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .words import mix, text_bytes

TRIPLES = 1 << 13
# Triples overlap, so a text's likelihood counts for less than their number.
TEXT_WEIGHT = 0.2
SMOOTHING = 5.0
_PIECE = 1 << 20

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*>|\Z)|<[^>]*>|&#?\w+;", re.S | re.I)


def triple_counts(data: np.ndarray) -> np.ndarray:
    """Counts of hashed byte triples; A-Z counts as a-z, and digits, marks and
    white space as one gap."""
    counts = np.zeros(TRIPLES, np.int64)
    for low in range(0, len(data), _PIECE):
        part = _FOLD[data[low : low + _PIECE + 2]].astype(np.uint64)
        code = part[:-2] << np.uint64(16) | part[1:-1] << np.uint64(8) | part[2:]
        code = code[(part[1:-1] != 32)]
        counts += np.bincount((mix(code) % np.uint64(TRIPLES)).astype(np.int64), minlength=TRIPLES)
    return counts


_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[0x41:0x5B] += 32
_FOLD[[*range(0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = 32


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        names = np.array(batch.column("lang").to_pylist(), object)
        for lang in set(names):
            rows = np.flatnonzero(names == lang)
            joined = np.concatenate([data[offsets[i] : offsets[i + 1]] for i in rows])
            totals[lang] = totals.get(lang, 0) + triple_counts(joined)
    for lang, counts in totals.items():
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(seen)), "triple": pa.array(seen.astype(np.int32)), "n": pa.array(counts[seen])})


def learn_text_models(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages, and the log probability of every triple under each.

    One counter per triple and language reaches the driver, whatever the
    number of documents."""
    known = docs.where("lang is not null and text is not null").selectExpr("cast(lang as string) lang", "cast(text as string) text")
    found = known.mapInArrow(_count, "lang string, triple int, n long").groupBy("lang", "triple").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(found["lang"].unique())
    counts = np.full((len(langs), TRIPLES), 0.5)
    counts[np.searchsorted(langs, found["lang"]) if langs else [], found["triple"].to_numpy(int)] += found["n"].to_numpy(float)
    return langs, np.log(counts / counts.sum(1, keepdims=True))


def _read(langs: list[str], models: np.ndarray):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            likely = []
            for page in batch.column("html").to_pylist():
                text = _MARKUP.sub(" ", page or "").encode("utf-8", "replace")
                scores = models @ triple_counts(np.frombuffer(text, np.uint8)) * TEXT_WEIGHT
                likely.append((scores - scores.max()).tolist() if langs else [])
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in ("page_id", "url", "declared")], pa.array(likely, pa.list_(pa.float64()))], names=["page_id", "url", "declared", "likely"])

    return read


def _shares(rows: DataFrame, key: str, above: DataFrame | None, up: str | None, count: int) -> DataFrame:
    """Per ``key`` the share of each language, smoothed towards the shares of
    the wider group ``up``."""
    sums = [F.count_if(F.col("first") == i).cast("double") for i in range(count)]
    own = rows.groupBy(key, *([up] if up else [])).agg(F.array(*sums).alias("own"))
    if above is None:
        return own.select(key, F.expr(f"transform(own, x -> (x + 1) / (aggregate(own, 0D, (a, y) -> a + y) + {count}))").alias(f"{key}_share"))
    share = f"zip_with(own, {up}_share, (x, p) -> (x + {SMOOTHING} * p) / (aggregate(own, 0D, (a, y) -> a + y) + {SMOOTHING}))"
    return own.join(above, up).select(key, F.expr(share).alias(f"{key}_share"))


def _host() -> Column:
    return F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))


def identify_languages(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """Per page: ``page_id``, ``url``, ``lang``, its probability ``confidence``,
    ``text_lang`` (by the text alone), ``declared`` and ``host``."""
    langs, models = learn_text_models(docs)
    declared = F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), r"""(?i)<html\b[^>]*?\blang\s*=\s*["']?([a-z]+)""", 1))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    if not langs:
        empty = F.lit(None).cast("string")
        return rows.select("page_id", "url", empty.alias("lang"), F.lit(None).cast("double").alias("confidence"), empty.alias("text_lang"), declared.alias("declared"), _host().alias("host"))
    rows = rows.withColumn("declared", declared)
    read = rows.mapInArrow(_read(langs, models), "page_id long, url string, declared string, likely array<double>")
    named = F.array(*map(F.lit, langs))
    read = read.withColumns({
        "host": _host(),
        # Pages whose text tells nothing count for no language.
        "first": F.expr("if(array_min(likely) < array_max(likely) or size(likely) = 1, int(array_position(likely, array_max(likely)) - 1), null)"),
        "said": F.array_position(named, F.col("declared")).cast("int"),
        "every": F.lit(0),
    }).withColumns({"domain": F.regexp_extract("host", r"([^.]*\.[^.]*|[^.]*)$", 1), "suffix": F.substring_index("host", ".", -1)})
    count = len(langs)
    everywhere = _shares(read, "every", None, None, count)
    suffixes = _shares(read, "suffix", everywhere, "every", count)
    domains = _shares(read, "domain", suffixes, "suffix", count)
    hosts = _shares(read, "host", domains, "domain", count)
    # How often pages of each language declare what this page declares.
    sums = [F.count_if(F.col("first") == i).cast("double") for i in range(count)]
    told = read.groupBy("said").agg(F.array(*sums).alias("told"))
    fused = read.join(hosts, "host").join(F.broadcast(told), "said").join(F.broadcast(everywhere), "every")
    score = "transform(likely, (x, i) -> x + ln(host_share[i]) + ln((told[i] + 1) / (every_share[i] + 1e-9)))"
    fused = fused.withColumn("score", F.expr(score)).withColumn("best", F.expr("array_max(score)"))
    return fused.select(
        "page_id", "url",
        F.element_at(named, F.expr("int(array_position(score, best))")).alias("lang"),
        F.expr("1 / aggregate(score, 0D, (a, x) -> a + exp(x - best))").alias("confidence"),
        F.element_at(named, F.expr("int(first + 1)")).alias("text_lang"),
        "declared", "host",
    )


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every stored page."""
    return identify_languages(read_table(spark, folder, "pages"), read_table(spark, folder, "documents"))
