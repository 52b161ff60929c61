"""Confirming, scheduling, publishing, refreshing and reprocessing profiles,
compared with plain Python over the same tables."""

from __future__ import annotations

import json
import re
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, duck, sf_dir
from firmspark.operators import accuracy, fetching, merge, pages, quality, refresh
from firmspark.plans import queries
from firmspark.sources.tables import read_table
from firmspark.streaming import alerts

FOLDERS = pytest.mark.parametrize("folder", ["sf0.01", "odd"])
POOR = re.compile("（要確認）|推測|本社所在地|詳細住所は要確認|不明")


def plain(website):
    return re.sub("/$", "", re.sub("^https?://", "", (website or "").strip().lower()))


def rows_of(spark, folder, table):
    return read_table(spark, sf_dir(folder), table).collect()


def generic(address):
    return bool(address) and bool(POOR.search(address) or "要確認" in address or address.strip().endswith("内"))


@FOLDERS
def test_facts_are_confirmed_by_own_texts_only(spark, folder):
    tight = lambda t: re.sub(r"\s+", "", unicodedata.normalize("NFKC", t))
    snippets, texts = defaultdict(set), defaultdict(list)
    for h in rows_of(spark, folder, "search_hits"):
        snippets[plain(h.website)].add(h.snippet or "")
    for p in pages.whole_text(read_table(spark, sf_dir(folder), "web_pages")).collect():
        texts[plain(p.website)].append(tight(p.text))
    want = {}
    profiles = read_table(spark, sf_dir(folder), "profiles")
    for a in quality.split_addresses(profiles).collect():
        if a.prefecture and a.rest:
            pattern = re.escape(tight(a.prefecture + a.rest)) + "(?!-?[0-9])"
            want[a.website, "hq_address_raw"] = (a.prefecture + a.rest, pattern)
    for p in profiles.collect():
        if (p.employee_count or 0) >= 1:
            n = p.employee_count
            want[p.website, "employee_count"] = (str(n), f"(?<![0-9,.])(?:{n}|{n:,})[名人]")
    got = queries.confirm_facts(spark, sf_dir(folder)).collect()
    assert len(got) == len(want)
    for r in got:
        value, pattern = want[r.website, r.field]
        n_snippets = sum(bool(re.search(pattern, tight(s))) for s in snippets[plain(r.website)])
        n_pages = sum(bool(re.search(pattern, t)) for t in texts[plain(r.website)])
        assert (r.value, r.snippets, r.pages, r.confirmed) == (value, n_snippets, n_pages, n_snippets + n_pages > 0)
    assert {r.confirmed for r in got} == {True, False}


def test_longer_numbers_confirm_nothing(spark):
    profiles = spark.createDataFrame(
        [("https://a.jp", "東京都港区芝1-1", 1200)], "website string, hq_address_raw string, employee_count long"
    )
    texts = ["東京都 港区芝１－１", "東京都港区芝1-12", "東京都港区芝1-1-3", "11,200名", "従業員1,200人", "1２00名", "1200円"]
    hits = spark.createDataFrame([("HTTP://A.jp/", t) for t in texts * 2], "website string, snippet string")
    none = spark.createDataFrame([], "page_id long, website string, status string, html string")
    got = accuracy.confirm_facts(profiles, hits, none)
    # The full-width hyphen becomes a plain one in compatibility form.
    assert {(r.field, r.snippets) for r in got.collect()} == {("hq_address_raw", 1), ("employee_count", 2)}
    assert [(r.facts, r.confirmed_pct, r.met) for r in accuracy.fact_accuracy(got).collect()] == [(1, 100.0, True)] * 2


def test_texts_are_composed_once_and_missing_ones_confirm_nothing(spark):
    # Made-up companies: one stored twice, one without a site, one without texts.
    profiles = spark.createDataFrame(
        [("https://a.jp", "東京都港区芝1-1", 12), ("https://a.jp", "東京都港区芝1-1", 12), (None, "東京都港区芝1-1", 12), ("b.jp", None, 0), ("c.jp", "", 7)],
        "website string, hq_address_raw string, employee_count long",
    )
    hits = spark.createDataFrame([("a.jp", "東京都港区芝1-1"), ("a.jp", None), (None, "12名"), ("c.jp", "")], "website string, snippet string")
    html = spark.createDataFrame([(1, "a.jp", "success", "<p>12名"), (2, "a.jp", "success", None)], "page_id long, website string, status string, html string")
    got = accuracy.confirm_facts(profiles, hits, html)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 3  # stored addresses, snippets and pages
    # Hits are filtered without working out their site, which is done once after it.
    filters = [line for line in plan.splitlines() if "Filter" in line and "snippet" in line]
    assert filters and not any("https" in line for line in filters)
    assert sorted((r.website or "", r.field, r.snippets, r.pages) for r in got.collect()) == [
        ("", "employee_count", 0, 0), ("", "hq_address_raw", 0, 0), ("c.jp", "employee_count", 0, 0),
        *[("https://a.jp", "employee_count", 0, 2)] * 2, *[("https://a.jp", "hq_address_raw", 2, 0)] * 2,
    ]


@pytest.mark.parametrize("per_domain,overall", [(1, 100), (3, 7), (2, 10_000)])
def test_fetches_keep_their_limits_in_the_shortest_time(spark, per_domain, overall):
    sites = [f"https://www.s{i % 40}.co.jp/{i}" for i in range(400)] + [f"http://big.example.com/{i}" for i in range(300)]
    targets = spark.createDataFrame([(s, 0, s) for s in [*sites, "localhost", ""]], "website string, target_rank int, url string")
    got = fetching.schedule_fetches(targets, per_domain, overall).collect()
    assert sorted(r.url for r in got) == sorted(sites)
    assert max(Counter((r.apex, r.second) for r in got).values()) <= per_domain
    assert max(Counter(r.second for r in got).values()) <= overall
    assert max(r.second for r in got) == max(-(-len(got) // overall), -(-300 // per_domain)) - 1
    assert fetching.schedule_fetches(targets.limit(0)).count() == 0


def test_reprocessing_again_changes_nothing(spark):
    tables = [read_table(spark, sf_dir("sf0.01"), t) for t in ("profiles", "model_replies", "search_hits")]
    once = refresh.reprocess_generic_addresses(*tables)
    kept = once.select(*tables[0].columns)
    again = refresh.reprocess_generic_addresses(kept, *tables[1:])
    assert again.select(*tables[0].columns).exceptAll(kept).count() == 0
    counts = refresh.repair_counts(once).first()
    assert counts.tried == counts.repaired + counts.left > 0


@FOLDERS
def test_refreshed_profiles_only_gain(spark, folder):
    latest = {}
    for r in sorted(rows_of(spark, folder, "model_replies"), key=lambda r: (r.received_at, r.reply_id)):
        if r.kind == "synthesis" and r.http_status == 200:
            try:
                said = json.loads(json.loads(r.body)["choices"][0]["message"]["content"])
            except (ValueError, KeyError, TypeError):
                continue
            if isinstance(said, dict):
                latest[plain(r.website)] = said
    result = queries.refresh_profiles(spark, sf_dir(folder))
    valid = {r.website: r.is_valid for r in quality.validate_profiles(result).collect()}
    got, changed = {r.website: r for r in result.collect()}, 0
    profiles = rows_of(spark, folder, "profiles")
    assert len(got) == len(profiles)

    def text(value):
        if isinstance(value, list):
            return "\n".join(f"・{i.strip()}" for i in value if i.strip())
        return (value or "").strip()

    for p in profiles:
        row, said = got[p.website], latest.get(plain(p.website))
        if p.status == "ok" or said is None:
            assert row == p
            continue
        changed += 1
        for c in ("name", "name_legal", "industry", "overview_text", "services_text", "products_text", "personalization_notes"):
            assert row[c] == (text(said.get(c)) or p[c])
        address = text(said.get("hq_address_raw"))
        moved = bool(address) and not POOR.search(address)
        assert row.hq_address_raw == (address if moved else p.hq_address_raw)
        assert moved or (row.prefecture_name, row.location_source) == (p.prefecture_name, p.location_source)
        given, stored = ([h for h in hs or [] if h and h.strip()] for hs in (said.get("pain_hypotheses"), p.pain_hypotheses))
        if len(given) >= 3 or len(stored) >= 3:
            assert row.pain_hypotheses == (given if len(given) >= 3 else stored)
        else:
            assert 3 <= len(set(row.pain_hypotheses)) == len(row.pain_hypotheses) <= 5
        assert row.status == ("ok" if valid[p.website] else "parse_error")
    assert changed


@FOLDERS
def test_hourly_outcomes_match_sql(spark, folder):
    d = sf_dir(folder)
    assert_same(queries.stream_alerts(spark, d), duck(d), alerts.STREAM_ALERTS_SQL)


def test_alerts_are_raised_once(spark, tmp_path):
    # Outcomes made up for the test: one bad hour, told in two parts.
    import datetime as dt

    def log(first, status, n=3):
        rows = [(first + i, "r", "w", status, "HTTP 429", dt.datetime(2026, 3, 1, 12, i), dt.datetime(2026, 3, 2)) for i in range(n)]
        spark.createDataFrame(rows, alerts.TASK_LOG_SCHEMA).write.mode("append").parquet(f"{tmp_path}/log")

    log(1, "error")
    log(1, "error")
    for _ in range(2):
        hours, raised = alerts.stream_alerts(spark, f"{tmp_path}/log", f"{tmp_path}/out")
        log(10, "ok")
    from firmspark.operators.merge import read_stored

    hour = read_stored(spark, hours).collect()
    assert [(h.successes, h.rate_limited, h.alert) for h in hour] == [(3, 3, True)]
    assert spark.read.parquet(raised).count() == 1


def test_unchanged_profiles_do_not_meet_in_one_task(spark):
    # Made-up profiles that no answer changes, beside stored ones that some do.
    read = lambda t: read_table(spark, sf_dir("sf0.01"), t)
    stored = {f.name: "cast(null as {})".format(f.dataType.simpleString()) for f in read("profiles").schema}
    stored |= {"website": "concat('https://', id, '.example')", "status": "'ok'", "hq_address_raw": "'東京都港区芝1-2-3'"}
    profiles = spark.range(4000).selectExpr(*[f"{v} as {c}" for c, v in stored.items()])
    profiles = profiles.unionByName(read("profiles"))
    replies, hits, news = read("model_replies"), read("search_hits"), read("news_items").where("false")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        refreshed = refresh.refresh_profiles(profiles, replies, news, merge.DEFAULT_AS_OF)
        reprocessed = refresh.reprocess_generic_addresses(profiles, replies, hits)
        for rows in (refreshed, reprocessed):
            counts = Counter(r.task for r in rows.select("hq_address_raw", F.spark_partition_id().alias("task")).collect())
            assert sum(counts.values()) > 4000 and max(counts.values()) < 2000
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
