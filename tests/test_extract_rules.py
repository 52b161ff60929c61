"""Threshold and edge cases of the snippet extractors and the listing
parser, on strings built here."""

from __future__ import annotations

from pyspark.sql import functions as F

from firmspark.functions import extract as X


def _run(spark, expr, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(expr(F.col("t"))).collect()]


def test_founded_years(spark):
    got = _run(spark, lambda c: X.founded_year(c, 2024), [
        "設立：１９９９年4月", "設立: 1799年 創業 1850", "2030年設立、創業2001", "創業 2024", None, "設立年不明",
    ])
    # Full-width digits count; an impossible year makes the next pattern count.
    assert got == [1999, 1850, 2001, 2024, None, None]


def test_capital(spark):
    long_value = "1" * 50
    got = _run(spark, X.capital, ["資本金：1,000万円。従業員", "資本金 " + long_value, "資本：　3億円", "資本金：", None])
    # A label with nothing after its colon falls through to the pattern
    # without a colon, whose value is then the colon itself.
    assert got == ["1,000万円", None, "3億円", "：", None]


def test_headcounts(spark):
    got = _run(spark, X.headcount, [
        "従業員数：1.5名", "従業員数 約120名 社員数: 80", "Employees: 1,200 / employees 900", "従業員数：０名 社員数：12",
        "スタッフ数　３５", "", None,
    ])
    # '1.5' reads 15; 約 stops a match; the largest number of the first label
    # that yields a positive one wins; full-width digits count.
    assert got == [15, 80, 1200, 12, 35, None, None]


def test_legal_names(spark):
    got = _run(spark, X.legal_name, ["弊社は株式会社 テスト。有限会社ABC工業です", "ABC株式会社", "一般社団法人日本協会。", None])
    assert got == ["有限会社ABC工業です", None, "一般社団法人日本協会。", None]
