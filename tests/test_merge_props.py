"""Properties of the keyed merges, the enriched sink and the CSV export,
on small rows built here (including odd ones: NULLs, repeated keys)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from firmspark.operators import merge
from firmspark.session import run_folder
from firmspark.sources import lists

T0 = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
SCHEMA = (
    "website string, name string, industry string, hq_address_raw string, prefecture_name string, "
    "overview_text string, pain_hypotheses array<string>, employee_count long, status string, signals string, "
    "last_crawled_at timestamp, created_at timestamp, updated_at timestamp"
)


def _target(spark):
    rows = [
        ("https://a.jp", "A", "IT", "東京都千代田区1-1", "東京都", "x", ["p"], 10, "ok", "{}", T0, T0, T0),
        ("https://b.jp", "B", "IT", None, None, None, [], None, "error", None, T0, T0, T0),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def _updates(spark):
    rows = [
        ("https://a.jp", "A2", "IT", None, None, "y", [], None, "ok", "{}", T0, T0, T0, 1),
        ("https://a.jp", "A3", "IT", "大阪府大阪市1", "大阪府", "z", ["q"], None, "ok", "{}", T0, T0, T0, 5),
        ("https://c.jp", "C", None, None, None, None, [], 3, "ok", "{}", T0, T0, T0, 1),
    ]
    return spark.createDataFrame(rows, SCHEMA + ", seq long")


def test_upsert_replaces_whole_rows_and_inserts(spark):
    out = {r["website"]: r for r in merge.upsert_profiles(_target(spark), _updates(spark)).collect()}
    assert sorted(out) == ["https://a.jp", "https://b.jp", "https://c.jp"]
    a = out["https://a.jp"]
    assert a["name"] == "A3" and a["employee_count"] is None and a["created_at"] == T0.replace(tzinfo=None)
    assert out["https://b.jp"]["status"] == "error"
    assert out["https://c.jp"]["employee_count"] == 3


def test_upsert_is_idempotent(spark):
    once = merge.upsert_profiles(_target(spark), _updates(spark))
    twice = merge.upsert_profiles(once, _updates(spark))
    key = lambda r: r["website"]
    assert sorted(once.collect(), key=key) == sorted(twice.collect(), key=key)


def test_upsert_is_the_same_with_and_without_broadcasts(spark):
    key = lambda r: r["website"]
    small = sorted(merge.upsert_profiles(_target(spark), _updates(spark)).collect(), key=key)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = sorted(merge.upsert_profiles(_target(spark), _updates(spark)).collect(), key=key)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert small == big


def test_patch_never_inserts(spark):
    patches = spark.createDataFrame(
        [("https://b.jp", "東京都港区1", "東京都", "new"), ("https://zzz.jp", "x", "y", "z")],
        "website string, hq_address_raw string, prefecture_name string, overview_text string",
    )
    out = {r["website"]: r for r in merge.patch_profiles(_target(spark), patches, with_overview=False).collect()}
    assert sorted(out) == ["https://a.jp", "https://b.jp"]
    assert out["https://b.jp"]["hq_address_raw"] == "東京都港区1" and out["https://b.jp"]["overview_text"] is None
    assert out["https://b.jp"]["patched"] and not out["https://a.jp"]["patched"]


def test_write_enriched_defaults_and_partitions(spark):
    prof = _target(spark).withColumns(
        {c: __import__("pyspark.sql.functions", fromlist=["lit"]).lit(None).cast("string")
         for c in ["name_legal", "services_text", "products_text", "personalization_notes", "employee_count_source_url"]}
    )
    path = run_folder(spark, "test-enriched")
    out = {r["website"]: r for r in merge.write_enriched(prof, path).collect()}
    b = out["https://b.jp"]
    assert b["hq_address_raw"] == "" and b["signals"] == "{}" and b["pain_hypotheses"] == []
    assert str(b["crawl_date"]) == "2026-06-29"
    assert any(n.startswith("crawl_date=") for n in __import__("os").listdir(merge.current_version(spark, path)))


def test_export_round_trip_keeps_awkward_cells(spark):
    # Made-up list rows with commas, quotes and line breaks inside cells.
    rows = [
        ("https://a.jp", 'A, "quoted"', "IT", "東京都", "", "line1\nline2", T0, T0, T0.date()),
        ("https://b.jp", "B", "製造業界", "", "https://b.jp/form", "", T0, T0, T0.date()),
        (" https://c.jp ", "\u3000C 株式会社 ", "製造業界", "東京都", "", "  padded  ", T0, T0, T0.date()),
    ]
    raw = spark.createDataFrame(
        rows,
        "website string, name string, industry string, prefecture string, inquiry_url string, notes string, "
        "created_at timestamp, updated_at timestamp, load_date date",
    )
    path = run_folder(spark, "test-export")
    lists.export_lists(raw, path)
    back = sorted(tuple(r) for r in lists.read_exported_lists(spark, path).collect())
    want = sorted(tuple(r) for r in raw.select(*lists.EXPORT_COLUMNS).collect())
    assert back == want


def test_raw_append_is_not_doubled_by_a_rerun(spark):
    from conftest import sf_dir
    from firmspark.sources.tables import read_table

    raw = lists.load_company_lists(read_table(spark, sf_dir("odd"), "company_lists"))
    path = run_folder(spark, "test-raw")
    first = lists.append_raw(raw, path)
    again = lists.append_raw(raw, path)
    assert first and again == []
    assert spark.read.parquet(path).count() == raw.count()
    # Another list that was loaded on a date already in the table is added.
    other = raw.limit(9).withColumn("notes", F.lit("another list"))
    assert lists.append_raw(other, path) and lists.append_raw(other, path) == []
    assert spark.read.parquet(path).count() == raw.count() + 9
