import math
import random

import pytest
from firmspark.llm import top_matches as tm
from pyspark.sql import functions as F

SCHEMA = "vec_id long, embedding array<float>, score int, queries string"


def expected(rows, k, scale=256):
    """Every query against every row, with Python's whole numbers."""
    known = [(i, [math.floor(scale * x) for x in v]) for i, v, *_ in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) and abs(x) < 1e6 for x in v)]
    for i, q in known:
        if i % 5 == 0:
            scores = sorted((-sum(a * b for a, b in zip(q, v)), j) for j, v in known if j != i)
            yield from ((i, rank + 1, j, -score) for rank, (score, j) in enumerate(scores[:k]))


def made_up(r, n, width=11):
    # Sixteenths are exact as floats, and few values make many equal scores.
    return [(i, [r.randrange(-16, 17) / 16 for _ in range(width)], 1, "x") for i in range(n)]


@pytest.mark.parametrize("block", [tm.BLOCK, 40])
def test_matches_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(tm, "BLOCK", block)
    r = random.Random(4)
    rows = made_up(r, 300) + [(1000 + i, [0.5] * 11, 1, "x") for i in range(120)]
    rows += [(2000, None, 1, "x"), (2005, [1.0, None], 1, "x"), (2010, [float("nan")], 1, "x"), (2015, [float("inf")] * 11, 1, "x"), (None, [1.0] * 11, 1, "x"), (2020, [3e38] * 11, 1, "x")]
    rows += [(3000, [1.0, -1.0], 1, "x"), (3005, [], 1, "x"), (5, [0.25] * 11, 1, "x"), rows[10]]
    got = tm.top_matches(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("vec_id") % 5 == 0, k=7).collect()
    assert sorted(map(tuple, got)) == sorted(expected(rows, 7))


def test_scores_too_great_for_floats_stay_exact(spark):
    r = random.Random(6)
    rows = [(i, [float(r.randrange(-60_000, 60_000)) for _ in range(5)], 1, "x") for i in range(60)]
    for scale in (1, 256, 4096):
        got = tm.top_matches(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0, k=3, scale=scale).collect()
        assert sorted(map(tuple, got)) == sorted(expected(rows, 3, scale))


def test_few_rows_and_empty_table(spark):
    find = lambda rows: sorted(map(tuple, tm.top_matches(spark.createDataFrame(rows, SCHEMA), F.lit(True)).collect()))
    assert find([]) == [] and find([(1, [1.0], 1, "x")]) == []
    assert find([(1, [1.0], 1, "x"), (2, [-2.0], 1, "x")]) == [(1, 1, 2, -131072), (2, 1, 1, -131072)]
