"""Addresses, headcounts and offerings read from snippets and pages, and what
repairs and finishing do with them."""

from conftest import assert_same, duck, sf_dir
from firmspark.operators import complete, pages, quality, selection
from firmspark.plans import queries
from firmspark.sources.tables import read_table
from pyspark.sql import functions as F


def values(spark, expression, texts):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r[0] for r in rows.coalesce(1).orderBy("i").select(expression).collect()]


def test_headcounts_as_pages_state_them(spark):
    texts = ["従業員数\n約5名", "従業員数 １，２００名", "社員数：1.2千名", "従業員数（2025年4月現在）：120名", "従業員数 0名", "設立 1999年", None]
    assert values(spark, pages.stated_headcount(F.col("t")), texts) == [5, 1200, 1200, 120, None, None, None]


def test_offerings_are_the_items_under_their_heading(spark):
    text = "事業内容\n会社名\n例社\n事業内容\n・保守・運用\n・24時間の警備\n製品\n検査装置\n例社のサービスを説明する文です。"
    services = pages.offering_lines(F.col("t"), ["サービス"], headings=pages.SERVICE_HEADINGS)
    products = pages.offering_lines(F.col("t"), ["製品"], headings=pages.PRODUCT_HEADINGS)
    assert values(spark, services, [text, "", None]) == [["保守・運用", "24時間の警備"], [], []]
    assert values(spark, products, [text]) == [["検査装置"]]


def test_repair_keeps_every_good_address(spark):
    folder = sf_dir("sf0.01")
    stored = read_table(spark, folder, "profiles")
    good = {r.website: r for r in stored.where(~F.coalesce(selection.poor_address("poor"), F.lit(True))).collect()}
    after = {r.website: r for r in queries.repair_addresses(spark, folder).collect()}
    for website, old in good.items():
        new = after[website]
        assert new.hq_address_raw == old.hq_address_raw
        assert not new.patched or new.prefecture_name in old.hq_address_raw


def test_short_overviews_are_filled_before_validation(spark):
    done = queries.finalize_profiles(spark, sf_dir("sf0.01"))
    assert done.where("length(overview_text) < 300").count() == 0
    assert done.where("status = 'ok'").count() > done.where("status <> 'ok'").count()
    assert done.where("signals like '%overview_text%'").count() == 0


def test_sales_notes_name_the_first_service_only(spark):
    assert values(spark, complete.first_line(F.col("t")), ["・保守・運用 ・警備", "・警備\n・清掃", "", None]) == ["保守・運用", "警備", None, None]


def test_attempts_without_success_count_as_failed(spark):
    log = spark.createDataFrame(
        [("a", "parse_error", 1), ("b", None, 1), ("c", "error", 1), ("c", "ok", 2), ("d", "skipped", 1)],
        "website string, status string, attempt_id long",
    ).withColumns({"error": F.lit("e"), "event_time": F.timestamp_seconds("attempt_id")})
    assert {r.website for r in complete.latest_failures(log).collect()} == {"a", "b"}


def test_prompts_use_later_pages_when_the_first_is_short(spark, tmp_path):
    # Made-up pages of one company.
    page = lambda i, text: (i, "https://a.jp", i, f"https://a.jp/{i}", "about", "success", f"<main><p>{text}</p></main>")
    rows = [page(1, "短い"), page(2, "従業員数 12名" + "長い説明" * 40)]
    schema = "page_id long, website string, crawl_rank int, url string, page_type string, status string, html string"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "web_pages.parquet"))
    spark.createDataFrame([("https://a.jp/", "A", "IT")], "website string, name string, industry string").write.parquet(str(tmp_path / "profiles.parquet"))
    got = queries.model_requests(spark, str(tmp_path)).collect()
    assert len(got) == 1 and "短い" in got[0].prompt and "長い説明" in got[0].prompt and '"headcount":12' in got[0].prompt


def test_field_errors_match_sql(spark):
    for name in ("sf0.01", "odd"):
        assert_same(queries.profile_field_errors(spark, sf_dir(name)), duck(sf_dir(name)), quality.PROFILE_FIELD_ERRORS_SQL)
