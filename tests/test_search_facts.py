"""Search-hit and snippet-fact jobs against independently written SQL."""

from __future__ import annotations

import pytest
from firmspark.operators import search


def test_pooled_hits_keep_each_url_once_from_its_first_search(spark):
    # Made-up hits of a company searched again and again, with ties and missing texts.
    hits = spark.createDataFrame(
        [("a.jp", 2, 1, "u1", "again", "s"), ("a.jp", 1, 2, "u1", "t", "s"), ("a.jp", 1, 2, "u1", "t", None), ("a.jp", 1, 2, "u0", None, "s"),
         ("a.jp", 1, 1, None, "t", "s"), ("a.jp", 3, 1, "u3", "t", "s"), ("a.jp", 2, 2, "u2", "t", "s"), (None, 1, 1, "u1", "t", "s")] * 3,
        "website string, request_rank int, hit_rank int, url string, title string, snippet string",
    )
    pooled = search.pool_hits(hits, "address")
    assert sorted(map(tuple, pooled.collect()), key=str) == [
        ("a.jp", 1, "u0", None, "s"), ("a.jp", 2, "u1", "t", None), ("a.jp", 3, "u2", "t", "s"), (None, 1, "u1", "t", "s")
    ]
    # The URL is a key of the groups, so the rows that are shuffled hold it only once.
    assert "url, url" not in pooled._jdf.queryExecution().optimizedPlan().toString()
