"""Selection and profile-quality jobs against independently written SQL."""

from __future__ import annotations

import pytest

from conftest import assert_same, duck, sf_dir
from firmspark.operators import quality, selection
from firmspark.plans import queries

CASES = [
    ("select_work", selection.SELECT_WORK_SQL),
    ("skip_completed", selection.SKIP_COMPLETED_SQL),
    ("lookup_companies", selection.LOOKUP_COMPANIES_SQL),
    ("select_poor_addresses", selection.SELECT_POOR_ADDRESSES_SQL),
    ("select_poor_text", selection.SELECT_POOR_TEXT_SQL),
    ("page_worklist", selection.PAGE_WORKLIST_SQL),
    ("limit_per_industry", selection.LIMIT_PER_INDUSTRY_SQL),
    ("website_key_conflicts", selection.WEBSITE_KEY_CONFLICTS_SQL),
    ("normalize_profiles", quality.NORMALIZE_PROFILES_SQL),
    ("validate_profiles", quality.VALIDATE_PROFILES_SQL),
    ("validate_addresses", quality.VALIDATE_ADDRESSES_SQL),
    ("tag_prefectures", quality.TAG_PREFECTURES_SQL),
    ("derive_domains", quality.DERIVE_DOMAINS_SQL),
    ("clear_placeholders", quality.CLEAR_PLACEHOLDERS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, sql):
    d = sf_dir(folder)
    assert_same(getattr(queries, name)(spark, d), duck(d), sql)


def test_domain_examples(spark):
    from pyspark.sql import functions as F

    from firmspark.functions.text import apex_of, host_of

    rows = [("https://www.a-1.co.jp:8443/x",), ("  HTTP://Shop.Example.COM/  ",), ("example",), ("",), ("www.b.ne.jp?q=1",)]
    df = spark.createDataFrame(rows, "website string").select(host_of("website").alias("h"))
    got = [(r["h"], r["a"]) for r in df.select("h", apex_of(F.col("h")).alias("a")).collect()]
    assert got == [
        ("www.a-1.co.jp", "a-1.co.jp"), ("shop.example.com", "example.com"), ("example", "example"), ("", ""),
        ("www.b.ne.jp", "b.ne.jp"),
    ]


def test_validation_rules_in_order(spark):
    # Made-up profile rows, each breaking particular rules.
    good_ov = "概" * 320
    rows = [
        ("https://a.jp", "A社", "IT", 10, good_ov, None, "", ["x", "y", "z"], None),
        ("ftp://a.jp", "A&B", " ", -1, "短い", "s" * 1001, None, ["x", " "], "n" * 501),
        ("https://localhost", None, "IT", None, None, None, None, ["a", "b", "c", "d", "e", "f"], ""),
    ]
    schema = (
        "website string, name string, industry string, employee_count long, overview_text string, "
        "services_text string, products_text string, pain_hypotheses array<string>, personalization_notes string"
    )
    got = [r["errors"] for r in quality.validate_profiles(spark.createDataFrame(rows, schema)).collect()]
    assert got[0] == []
    assert got[1] == ["website", "name", "industry", "employee_count", "overview_text", "services_text",
                      "pain_hypotheses", "personalization_notes"]
    assert got[2] == ["website", "name", "overview_text", "pain_hypotheses"]


def test_answers_to_a_common_name_are_spread_over_tasks(spark):
    from pyspark.sql import functions as F

    # Made-up companies, all of one name, which is asked for many times.
    profiles = spark.range(300).selectExpr("concat('https://', id, '.example') website", "'A' name", "'ok' status")
    requests = spark.range(400).selectExpr("'name' by", "if(id = 0, 'B', 'A') value")
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = selection.lookup_companies(profiles, requests).groupBy("value", F.spark_partition_id().alias("task")).count().collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)
    assert sum(r["count"] for r in found if r["value"] == "A") == 399 * 300
    assert sum(r["count"] for r in found if r["value"] == "B") == 1
    assert max(r["count"] for r in found) < 399 * 300 / 4


def test_requests_repeated_very_often_keep_their_number(spark):
    # Made-up requests around the number of answers that are repeated at once.
    counts = {"a": selection.REPEATS - 1, "b": selection.REPEATS, "c": selection.REPEATS + 1, "d": 2 * selection.REPEATS + 5}
    requests = spark.createDataFrame([(v, n) for v, n in counts.items()], "value string, n int").selectExpr(
        "'name' by", "value", "explode(sequence(1, n)) i").drop("i")
    profiles = spark.createDataFrame([("https://c.example", "c", "ok")], "website string, name string, status string")
    found = selection.lookup_companies(profiles, requests).groupBy("value", "found").count().collect()
    assert {(r["value"], r["found"]): r["count"] for r in found} == {(v, v == "c"): n for v, n in counts.items()}


def test_sites_and_names_are_looked_up_in_one_join(spark):
    # Made-up profiles and requests: a name that is another company's site, missing values and an unknown kind of request.
    profiles = spark.createDataFrame(
        [("a.example", "A", "ok"), ("b.example", "a.example", None), ("c.example", None, "ok"), (None, "A", "ok")], "website string, name string, status string"
    )
    requests = spark.createDataFrame(
        [("website", "a.example"), ("name", "a.example"), ("name", "A"), ("name", "A"), ("name", None), ("website", None), ("website", "A"), ("phone", "A"), (None, "A")],
        "by string, value string",
    )
    found = selection.lookup_companies(profiles, requests)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join LeftOuter") == 1
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        ("website", "a.example", True, "a.example", "A", "ok"), ("name", "a.example", True, "b.example", "a.example", None),
        *[("name", "A", True, "a.example", "A", "ok"), ("name", "A", False, None, "A", "ok")] * 2,
        ("name", None, False, None, None, None), ("website", None, False, None, None, None), ("website", "A", False, None, None, None),
    ], key=str)
