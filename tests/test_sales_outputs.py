"""The sales list, split addresses, retries and the report against targets."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict

import pytest

from conftest import assert_same, duck, sf_dir
from firmspark.operators import quality, selection
from firmspark.plans import queries

FIELDS = ("name", "prefecture", "inquiry_url", "notes")


def plain(website):
    return re.sub("/$", "", re.sub("^https?://", "", (website or "").strip().lower()))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sales_list_has_one_row_per_listed_company(spark, folder):
    d = sf_dir(folder)
    listed, found = defaultdict(list), {}
    for r in spark.read.parquet(f"{d}/company_lists.parquet").collect():
        if plain(r.website):
            listed[plain(r.website)].append(r)
    rank = lambda r: (r.status != "ok", r.last_crawled_at is None, -r.last_crawled_at.timestamp() if r.last_crawled_at else 0, r.website.encode())
    for r in sorted(spark.read.parquet(f"{d}/profiles.parquet").collect(), key=rank):
        found.setdefault(plain(r.website), r)
    got = {r.site: r for r in queries.sales_list(spark, d).collect()}
    assert set(got) == set(listed)
    for site, rows in listed.items():
        row = got[site]
        assert row.list_files == sorted({r.list_file for r in rows})
        for c in FIELDS:
            values = [(-r.loaded_at.timestamp(), r[c].strip().encode()) for r in rows if r[c] and r[c].strip()]
            assert row[c] == (min(values)[1].decode() if values else None)
        stored = found.get(site)
        assert [row[c] for c in row.__fields__[6:]] == [stored and stored[c] for c in row.__fields__[6:]]
    assert any(r.status is None for r in got.values())


def test_split_addresses(spark):
    cases = [
        ("〒１２３－４５６７　東京都港区  芝1-1 TEL:03-1111-2222", "123-4567", "東京都", "港区 芝1-1"),
        ("〒 123-4567 港区芝1-1", "123-4567", None, "港区芝1-1"),
        ("港区芝１丁目　FAX：０３－１　Copyright 例", None, None, "港区芝1丁目"),
        ("大阪市 電話: 06 京都府京都市1 大阪府", None, "京都府", "京都市1 大阪府"),
        ("〒12-34567 奈良県", None, "奈良県", ""),
        ("東京都内", None, None, None), ("不明", None, None, None), ("", None, None, None), (None, None, None, None),
    ]
    rows = [(str(i), case[0], "東京都") for i, case in enumerate(cases)]
    got = quality.split_addresses(spark.createDataFrame(rows, "website string, hq_address_raw string, prefecture_name string")).collect()
    assert [tuple(r)[1:] for r in sorted(got, key=lambda r: int(r.website))] == [case[1:] for case in cases]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_retries_match_sql(spark, folder):
    assert_same(queries.plan_retries(spark, sf_dir(folder)), duck(sf_dir(folder)), selection.PLAN_RETRIES_SQL)


def test_waits_grow_until_attempts_are_exhausted(spark):
    noon = dt.datetime(2026, 6, 1, 12)
    minute = lambda n: noon + dt.timedelta(minutes=n)
    rows = [(100 * n + i, f"failed {n} times", "error", "m", minute(i)) for n in range(1, 7) for i in range(n)]
    rows += [(1, "once", None, None, noon), (1, "once", None, None, noon), (2, "once", "skipped", None, minute(1)), (3, "once", "ok", None, minute(999))]
    rows += [(4, "mended", "error", "m", noon), (5, "mended", "success", None, noon), (6, "finished", "error", "m", noon)]
    log = spark.createDataFrame(rows, "attempt_id long, website string, status string, error string, event_time timestamp")
    profiles = spark.createDataFrame([("finished", "ok"), ("once", "OK")], "website string, status string")
    got = {r.website: (r.attempts, r.retry_at, r.state) for r in selection.plan_retries(log, profiles, minute(10)).collect()}
    assert got == {
        "once": (1, minute(1), "due"),
        "failed 1 times": (1, minute(1), "due"), "failed 2 times": (2, minute(6), "due"), "failed 3 times": (3, minute(17), "waiting"),
        "failed 4 times": (4, minute(63), "waiting"), "failed 5 times": (5, None, "exhausted"), "failed 6 times": (6, None, "exhausted"),
    }
