"""Completion, evidence and ranking rules on small rows built here,
including odd ones (NULLs, blanks, repeated keys, one very large group)."""

from __future__ import annotations


from pyspark.sql import Window
from pyspark.sql import functions as F

from firmspark.functions.ordering import number_within, rank_within
from firmspark.operators import complete, exchange, pages


def _one(spark, expr, schema, rows):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_hypotheses_rules(spark):
    got = _one(
        spark,
        complete.hypotheses_for(F.col("industry"), F.col("n"), F.col("kw")),
        "industry string, n long, kw array<string>",
        [
            ("IT・web", 30, ["AI導入を加速", "新社長"]),
            ("不明業界", None, None),
            ("製造業界", 100, ["値上げを発表", "再値上げへ"]),
            ("飲食業界", 0, []),
            ("IT・web", 5000, ["AIとDXと環境", "採用の強化", "値上げ"]),
        ],
    )
    assert got[0] == ["開発エンジニアの採用難", "集客チャネルの偏り", "限られた人数での業務の兼任", "生成AIの社内ルールづくり"]
    assert got[1] == ["新しい取引先の開拓", "事務作業の時間短縮", "人材の採用と育成"]
    assert got[2] == ["熟練技能の継承", "原材料価格の変動", "部門間の情報共有", "価格改定の取引先への説明"]
    assert got[3] == ["アルバイトの定着", "仕入れ価格の上昇", "新しい取引先の開拓"]
    assert got[4] == ["開発エンジニアの採用難", "集客チャネルの偏り", "拠点ごとの業務手順の違い", "生成AIの社内ルールづくり", "応募者の母集団づくり"]
    for h in got:
        assert 3 <= len(h) <= 5 and len(set(h)) == len(h)


def test_news_keywords_first_seen_and_capped(spark):
    # Made-up headlines for one company, with repeats.
    rows = [("https://a.jp", 2, "新製品 発表会 開催"), ("https://A.jp/", 1, "新製品 ab 記念式典"), ("https://a.jp", 3, None)]
    df = spark.createDataFrame(rows, "website string, item_rank int, title string")
    got = complete.news_keywords(df).collect()
    assert len(got) == 1 and got[0]["news_keywords"] == ["新製品", "記念式典", "発表会"]


def test_sales_notes_only_where_empty(spark):
    df = spark.createDataFrame(
        [("https://a.jp", "A社", "東京都", "IT", "・開発支援\n・保守", ["DX推進"], None),
         ("https://b.jp", "B社", None, "飲食", None, [], "既存のメモ")],
        "website string, name string, prefecture_name string, industry string, services_text string, "
        "pain_hypotheses array<string>, personalization_notes string",
    )
    got = {r["website"]: r for r in complete.fill_sales_notes(df).collect()}
    a = got["https://a.jp"]["personalization_notes"]
    assert a.count("。") == 3 and "A社（東京都）" in a and "開発支援" in a and "DX推進" in a
    assert got["https://b.jp"]["personalization_notes"] == "既存のメモ" and not got["https://b.jp"]["filled"]


def test_strip_boilerplate(spark):
    long_text = "本文" * 60
    df = spark.createDataFrame(
        [("https://a.jp", "A社", "IT", long_text + "公式情報の確認を推奨します"),
         ("https://b.jp", "B社", "人材業界", "短い。詳細については公式ウェブサイトをご確認ください"),
         ("https://c.jp", "C社", "IT", ""), ("https://d.jp", "D社", "IT", None)],
        "website string, name string, industry string, overview_text string",
    )
    got = {r["website"]: r for r in complete.strip_boilerplate(df).collect()}
    assert got["https://a.jp"]["overview_text"] == long_text
    assert got["https://b.jp"]["overview_text"].startswith("B社は人材サービス")
    assert got["https://c.jp"]["overview_text"] == "" and got["https://d.jp"]["overview_text"] is None


def test_impute_marks_guesses(spark):
    profiles = spark.createDataFrame(
        [("https://a.jp", "大津精機株式会社", "IT"), ("https://b.jp", "無名商事", "製造業界"), ("https://c.jp", None, "IT")],
        "website string, name string, industry string",
    )
    words = spark.createDataFrame([("津", "三重県", "city"), ("大津", "滋賀県", "city")], "word string, prefecture string, kind string")
    got = {r["website"]: r for r in complete.impute_locations(profiles, words, "prefecture").collect()}
    assert got["https://a.jp"]["prefecture_name"] == "滋賀県" and got["https://a.jp"]["location_source"] == "name"
    assert got["https://b.jp"]["hq_address_raw"] == "愛知県内" and got["https://b.jp"]["location_source"] == "industry"
    assert got["https://c.jp"]["prefecture_name"] == "東京都"


def test_address_cascade(spark):
    profiles = spark.createDataFrame(
        [("https://a.jp", "A社", "", None, None), ("https://b.jp", "東京テック", None, None, None),
         ("https://c.jp", "C社", None, None, None), ("https://osaka-d.jp", "D社", None, None, None),
         ("https://e.jp", "E社", "福岡県福岡市1-1", "福岡県", "evidence")],
        "website string, name string, hq_address_raw string, prefecture_name string, location_source string",
    )
    elements = spark.createDataFrame([(1, "https://A.jp/", ["〒100-0001", "大阪府大阪市北区1-1"])], "reply_id long, website string, address_lines array<string>")
    companies = spark.createDataFrame([("https://c.jp", "京都府")], "website string, prefecture string")
    got = {r["website"]: r for r in complete.complete_addresses(profiles, elements, companies).collect()}
    assert got["https://a.jp"]["hq_address_raw"] == "〒100-0001 大阪府大阪市北区1-1" and got["https://a.jp"]["prefecture_name"] == "大阪府"
    assert got["https://b.jp"]["hq_address_raw"] == "東京都（詳細住所は要確認）" and got["https://b.jp"]["location_source"] == "name"
    assert got["https://c.jp"]["prefecture_name"] == "京都府" and got["https://c.jp"]["location_source"] == "industry"
    assert got["https://osaka-d.jp"]["hq_address_raw"] == "D社の本社所在地（要確認）" and got["https://osaka-d.jp"]["prefecture_name"] == "大阪府"
    assert got["https://e.jp"]["hq_address_raw"] == "福岡県福岡市1-1" and got["https://e.jp"]["location_source"] == "evidence"


def test_failures_never_cover_good_rows(spark):
    failures = spark.createDataFrame([("https://a.jp", "A", "IT", "timeout"), ("https://b.jp/", "B", "IT", "429")], "website string, name string, industry string, error string")
    profiles = spark.createDataFrame([("https://a.jp", "ok"), ("https://b.jp", "error")], "website string, status string")
    got = complete.failure_records(failures, profiles, "minimal").collect()
    assert [r["website"] for r in got] == ["https://b.jp/"] and got[0]["signals"] == '{"error":"429"}'


def test_clean_address(spark):
    got = _one(spark, pages.clean_address(F.col("a")), "a string", [("東京都港区1-1\n  TEL：0312345678 FAX:03-1234-5678 Copyright © A社",)])
    assert got == ["東京都港区1-1"]


def test_search_requests_need_a_host_for_site_queries(spark):
    df = spark.createDataFrame([("https://www.a.co.jp/x", "A社", "IT", ""), ("", "B社", "IT", "東京都")], "website string, name string, industry string, prefecture string")
    got = exchange.search_requests(df, "profile").collect()
    a = [r["query"] for r in got if r["name"] == "A社"]
    b = [r["query"] for r in got if r["name"] == "B社"]
    assert a[0] == "site:www.a.co.jp 会社概要" and len(a) == 4 and len(b) == 3


def test_ranking_with_one_huge_company_matches_a_window(spark):
    # One company holds most rows; ranks must equal a plain window's.
    rows = [("big", i % 7, i, f"u{i}") for i in range(3000)] + [(f"c{j}", 1, j, f"v{j}") for j in range(200)]
    df = spark.createDataFrame(rows, "website string, score int, hit_rank int, url string").repartition(13)
    order = [F.col("score").desc(), F.col("hit_rank"), F.col("url")]
    got = number_within(df, ["website"], order, "rank")
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("website").orderBy(*order)))
    assert sorted(got.collect()) == sorted(want.collect())


def test_gazetteer_inline_and_join_paths_agree(spark):
    from conftest import sf_dir
    from firmspark.sources.tables import read_table

    d = sf_dir("odd")
    profiles, words = read_table(spark, d, "profiles"), read_table(spark, d, "place_words")
    inline = complete.infer_prefectures(profiles, words)
    joined = complete.infer_prefectures(profiles, words, inline_words=0)
    assert sorted(inline.collect()) == sorted(joined.collect())


def test_industry_city_imputation_is_deterministic(spark):
    profiles = spark.createDataFrame(
        [("https://a.jp", "大津人材", "人材業界", None), ("https://b.jp", "無名", "人材業界", None),
         ("https://c.jp", "無名", "その他", "京都府"), ("https://d.jp", "無名", "その他", "不明")],
        "website string, name string, industry string, prefecture_name string",
    )
    words = spark.createDataFrame([("大津", "滋賀県", "city")], "word string, prefecture string, kind string")
    one = {r["website"]: r for r in complete.impute_locations(profiles, words, "industry_city").collect()}
    two = {r["website"]: r for r in complete.impute_locations(profiles.repartition(3), words, "industry_city").collect()}
    assert one == two
    assert one["https://a.jp"]["prefecture_name"] in ("東京都", "大阪府", "愛知県")
    assert one["https://b.jp"]["hq_address_raw"].startswith(one["https://b.jp"]["prefecture_name"])
    assert one["https://c.jp"]["hq_address_raw"] == "京都府内"
    assert one["https://d.jp"]["hq_address_raw"] == "東京都内"


def test_skew_aware_ranking_splits_only_hot_groups(spark):
    rows = [("big", i % 5, i, f"u{i}") for i in range(2000)] + [(f"c{j % 50}", j % 3, j, f"v{j}") for j in range(500)]
    df = spark.createDataFrame(rows, "website string, score int, hit_rank int, url string").repartition(7)
    order = [F.col("score").desc(), F.col("hit_rank"), F.col("url")]
    want = sorted(df.withColumn("rank", F.row_number().over(Window.partitionBy("website").orderBy(*order))).collect())
    assert sorted(rank_within(df, ["website"], order, "rank", hot_rows=100).collect()) == want
    assert sorted(rank_within(df, ["website"], order, "rank").collect()) == want


def test_expanded_overviews_reach_the_minimum(spark):
    df = spark.createDataFrame(
        [("https://a.jp", "A社", "IT業界", ""), ("https://b.jp", None, None, None), ("https://c.jp", "C社", "IT", "長" * 400)],
        "website string, name string, industry string, overview_text string",
    )
    got = {r["website"]: r for r in complete.fill_overviews(df).collect()}
    assert all(len(r["overview_text"]) >= 300 for r in got.values())
    assert not got["https://c.jp"]["filled"] and got["https://c.jp"]["overview_text"] == "長" * 400


def test_repair_by_reenrichment_upserts_poor_companies(spark):
    from conftest import sf_dir
    from firmspark.plans import jobs
    from firmspark.sources.tables import read_table

    d = sf_dir("sf0.01")
    profiles = read_table(spark, d, "profiles")
    res = jobs.repair_by_reenrichment(
        profiles, read_table(spark, d, "model_replies"), read_table(spark, d, "search_hits"), read_table(spark, d, "web_pages")
    )
    out = res.profiles
    assert out.count() == out.select("website").distinct().count() >= profiles.count()
    assert res.written.count() > 0
