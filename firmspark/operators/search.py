"""Search evidence: categorising, filtering, pooling and ranking search hits.

Hits are rows ``(website, request_rank, hit_rank, url, title, snippet)``; the
search order of a company's hits is ``(request_rank, hit_rank)``.  "First k"
selections are ``row_number() <= k`` filters, which Spark plans as a window
group limit: each map task keeps only its local top k per group before the
shuffle, so a heavily re-searched company costs no more than any other.
Full rankings of all of a company's hits use :func:`rank_within`, which
splits a very large company over many tasks and ranks the rest with a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.lexicon import (
    ADDRESS_HIT_WEIGHTS,
    BUCKET_KEYWORDS,
    BUCKET_ORDER,
    PAGE_TYPE_KEYWORDS,
    SITE_HIT_WEIGHTS,
)
from ..functions.ordering import rank_within
from ..functions.text import contains_any, nz

def search_order() -> list[Column]:
    """A company's search order: query rank, then rank within the query."""
    return [F.col("request_rank").asc_nulls_first(), F.col("hit_rank").asc_nulls_first()]


def hit_category(profile: str = "buckets") -> Column:
    """Category of a hit by the first keyword group its lower-cased URL (and,
    for ``buckets``, title) contains."""
    url = F.lower(nz("url"))
    if profile == "buckets":
        groups, default, texts = BUCKET_KEYWORDS, "about", [url, F.lower(nz("title"))]
    elif profile == "page_type":
        groups, default, texts = PAGE_TYPE_KEYWORDS, "other", [url]
    else:
        raise ValueError(f"unknown hit profile {profile!r}")

    def hit(words: list[str]) -> Column:
        out = F.lit(False)
        for t in texts:
            out = out | contains_any(t, words)
        return out

    out = F.lit(default)
    for cat, words in reversed(groups):
        out = F.when(hit(words), F.lit(cat)).otherwise(out)
    return out


def classify_hits(hits: DataFrame, profile: str = "buckets") -> DataFrame:
    """Label each hit with a page category."""
    return hits.select("website", "request_rank", "hit_rank", "url", hit_category(profile).alias("category"))


def _cat_sql(groups, default, fields) -> str:
    whens = []
    for cat, words in groups:
        conds = " OR ".join(f"contains(lower(coalesce({f}, '')), '{w}')" for w in words for f in fields)
        whens.append(f"WHEN {conds} THEN '{cat}'")
    return f"CASE {' '.join(whens)} ELSE '{default}' END"


BUCKET_SQL = _cat_sql(BUCKET_KEYWORDS, "about", ["url", "title"])

CLASSIFY_HITS_SQL = f"""
SELECT website, request_rank, hit_rank, url, {BUCKET_SQL} AS category FROM search_hits
"""


def site_host(website: Column) -> Column:
    """Host of a company website for own-site tests: scheme dropped, cut at
    the first '/', lower-cased."""
    return F.lower(F.substring_index(F.regexp_replace(website, r"^[A-Za-z][A-Za-z0-9+.\-]*://", ""), "/", 1))


def keep_own_site_hits(hits: DataFrame) -> DataFrame:
    """Hits whose lower-cased URL contains the company's host."""
    return hits.where(F.col("url").isNotNull() & F.lower("url").contains(site_host(F.col("website"))))


KEEP_OWN_SITE_HITS_SQL = """
SELECT * FROM search_hits
WHERE url IS NOT NULL
  AND contains(lower(url), lower(split_part(regexp_replace(website, '^[A-Za-z][A-Za-z0-9+.\\-]*://', ''), '/', 1)))
"""


def top_urls_per_category(hits: DataFrame, k: int = 5) -> DataFrame:
    """The first ``k`` hits per company and bucket category, in search order."""
    w = Window.partitionBy("website", "category").orderBy(*search_order(), F.col("url").asc_nulls_first())
    return (
        hits.select("website", "request_rank", "hit_rank", "url", hit_category("buckets").alias("category"))
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("website", "category", "rank", "url")
    )


TOP_URLS_PER_CATEGORY_SQL = f"""
WITH c AS (SELECT website, request_rank, hit_rank, url, {BUCKET_SQL} AS category FROM search_hits),
r AS (
  SELECT website, category,
    CAST(row_number() OVER (PARTITION BY website, category
      ORDER BY request_rank NULLS FIRST, hit_rank NULLS FIRST, url NULLS FIRST) AS INTEGER) AS rank, url
  FROM c
)
SELECT * FROM r WHERE rank <= 5
"""


def pool_hits(hits: DataFrame, mode: str = "address") -> DataFrame:
    """A company's hits pooled across its searches in query order.

    ``address`` keeps the first hit of each distinct URL, then three;
    ``profile`` keeps every hit, then five.
    """
    cols = ["request_rank", "hit_rank", "url", "title", "snippet"]
    if mode == "address":
        # One row per (company, URL) first, reduced map-side, so a company
        # searched many times shrinks before any per-company step.
        firsts = (
            hits.where(F.col("url").isNotNull())
            .groupBy("website", "url")
            .agg(F.min(F.struct("request_rank", "hit_rank", "title", "snippet")).alias("h"))
            .select("website", "url", "h.*")
        )
        k = 3
    elif mode == "profile":
        firsts, k = hits.select("website", *cols), 5
    else:
        raise ValueError(f"unknown pool mode {mode!r}")
    w = Window.partitionBy("website").orderBy(
        *search_order(), F.col("url").asc_nulls_first(), F.col("title").asc_nulls_first(), F.col("snippet").asc_nulls_first()
    )
    return (
        firsts.withColumn("pos", F.row_number().over(w))
        .where(F.col("pos") <= k)
        .select("website", "pos", "url", "title", "snippet")
    )


POOL_HITS_SQL = """
WITH f AS (
  SELECT website, request_rank, hit_rank, url, title, snippet FROM search_hits WHERE url IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY website, url
    ORDER BY request_rank NULLS FIRST, hit_rank NULLS FIRST, title NULLS FIRST, snippet NULLS FIRST) = 1
), r AS (
  SELECT website, CAST(row_number() OVER (PARTITION BY website
      ORDER BY request_rank NULLS FIRST, hit_rank NULLS FIRST, url NULLS FIRST, title NULLS FIRST, snippet NULLS FIRST) AS INTEGER) AS pos,
    url, title, snippet
  FROM f
)
SELECT * FROM r WHERE pos <= 3
"""


def pick_extraction_urls(top: DataFrame, k: int = 5) -> DataFrame:
    """Up to ``k`` distinct URLs per company from its categorised top hits,
    in category order then rank."""
    cat_no = F.array_position(F.array(*[F.lit(c) for c in BUCKET_ORDER]), F.col("category"))
    firsts = (
        top.where(F.col("url").isNotNull())
        .groupBy("website", "url")
        .agg(F.min(F.struct(cat_no.alias("c"), F.col("rank").alias("r"))).alias("o"))
    )
    w = Window.partitionBy("website").orderBy(F.col("o"), F.col("url"))
    return firsts.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= k).select("website", "pos", "url")


PICK_EXTRACTION_URLS_SQL = f"""
WITH c AS (SELECT website, request_rank, hit_rank, url, {BUCKET_SQL} AS category FROM search_hits),
t AS (
  SELECT website, category,
    row_number() OVER (PARTITION BY website, category
      ORDER BY request_rank NULLS FIRST, hit_rank NULLS FIRST, url NULLS FIRST) AS rank, url
  FROM c
  QUALIFY rank <= 5
), f AS (
  SELECT website, url,
    min(struct_pack(c := list_position({list(BUCKET_ORDER)}, category), r := rank)) AS o
  FROM t WHERE url IS NOT NULL GROUP BY website, url
), p AS (
  SELECT website, CAST(row_number() OVER (PARTITION BY website ORDER BY o.c, o.r, url) AS INTEGER) AS pos, url FROM f
)
SELECT * FROM p WHERE pos <= 5
"""


def _weighted(groups: list[tuple[Column, list[str], int]]) -> Column:
    total = F.lit(0)
    for text, words, weight in groups:
        total = total + F.when(contains_any(text, words), F.lit(weight)).otherwise(F.lit(0))
    return F.least(total, F.lit(100))


def address_likeness() -> Column:
    """How address-like a snippet is, in hundredths, capped at 100."""
    snip = nz("snippet")
    return _weighted([(snip, words, weight) for words, weight in ADDRESS_HIT_WEIGHTS])


def rank_address_hits(hits: DataFrame) -> DataFrame:
    """Each company's hits ranked by how address-like the snippet is, ties in
    search order."""
    scored = hits.select(
        "website", "request_rank", "hit_rank", "url", (address_likeness() / F.lit(100.0)).alias("score")
    )
    order = [F.col("score").desc(), *search_order(), F.col("url").asc_nulls_first()]
    return rank_within(scored, ["website"], order, "rank").select(
        "website", "request_rank", "hit_rank", "url", "score", "rank"
    )


RANK_ADDRESS_HITS_SQL = """
WITH s AS (
  SELECT website, request_rank, hit_rank, url,
    least((CASE WHEN regexp_matches(coalesce(snippet, ''), '〒|郵便番号') THEN 30 ELSE 0 END)
        + (CASE WHEN regexp_matches(coalesce(snippet, ''), '[都道府県]') THEN 40 ELSE 0 END)
        + (CASE WHEN regexp_matches(coalesce(snippet, ''), '[区市町村]') THEN 20 ELSE 0 END)
        + (CASE WHEN regexp_matches(coalesce(snippet, ''), '番地|丁目') THEN 10 ELSE 0 END), 100) / 100.0 AS score
  FROM search_hits
)
SELECT *, CAST(row_number() OVER (PARTITION BY website
    ORDER BY score DESC, request_rank NULLS FIRST, hit_rank NULLS FIRST, url NULLS FIRST) AS INTEGER) AS rank
FROM s
"""


def site_relevance() -> Column:
    """Keyword relevance of an own-site hit, in hundredths, capped at 100."""
    fields = {"url": F.lower(nz("url")), "title": nz("title"), "snippet": nz("snippet")}
    return _weighted([(fields[f], words, weight) for f, words, weight in SITE_HIT_WEIGHTS])


def rank_site_hits(hits: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` own-site hits of each company in search order, re-sorted
    by keyword relevance (ties keep search order)."""
    w = Window.partitionBy("website").orderBy(*search_order(), F.col("url").asc_nulls_first())
    first = (
        keep_own_site_hits(hits)
        .withColumn("search_pos", F.row_number().over(w))
        .where(F.col("search_pos") <= k)
        .withColumn("score", site_relevance() / F.lit(100.0))
    )
    w2 = Window.partitionBy("website").orderBy(F.col("score").desc(), F.col("search_pos"))
    return first.withColumn("rank", F.row_number().over(w2)).select(
        "website", "rank", "search_pos", "score", "url", "title", "snippet"
    )
