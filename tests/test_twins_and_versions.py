"""Profiles stored under several spellings of a website, and table versions."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from conftest import sf_dir
from firmspark.operators import merge, selection
from firmspark.plans import queries
from firmspark.session import list_names, run_folder, write_text

ADDRESS = ("hq_address_raw", "prefecture_name", "location_source")


def merged_by_hand(rows, poor):
    groups = defaultdict(list)
    for r in rows:
        site = re.sub("/$", "", re.sub("^https?://", "", r["website"].strip().lower()))
        groups[site or (r["website"],)].append(r)
    for twins in groups.values():
        twins.sort(key=lambda r: (r["status"] != "ok", r["last_crawled_at"] is None, -r["last_crawled_at"].timestamp() if r["last_crawled_at"] else 0, r["website"].encode()))
        out = dict(twins[0])
        for c in out:
            if c not in (*ADDRESS, "website", "status", "signals", "last_crawled_at"):
                out[c] = next((r[c] for r in twins if r[c] and (not isinstance(r[c], str) or r[c].strip())), out[c])
        source = next((r for r in twins if r["website"] not in poor), twins[0])
        out |= {c: source[c] for c in ADDRESS}
        out["created_at"] = min((r["created_at"] for r in twins if r["created_at"]), default=None)
        out["updated_at"] = max((r["updated_at"] for r in twins if r["updated_at"]), default=None)
        yield out | {"n_rows": len(twins)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_each_column_takes_its_first_usable_value(spark, folder):
    profiles = spark.read.parquet(f"{sf_dir(folder)}/profiles.parquet")
    rows = [r.asDict() for r in profiles.collect()]
    poor = {r.website for r in selection.select_poor_addresses(profiles).collect()}
    merged = queries.merge_twin_profiles(spark, sf_dir(folder))
    got = {r.website: r.asDict() for r in merged.collect()}
    want = {r["website"]: r for r in merged_by_hand(rows, poor)}
    assert got == want
    assert len(got) < len(rows) == sum(r["n_rows"] for r in got.values())
    again = merge.merge_twin_profiles(merged.drop("n_rows"))
    assert {r.website: r.asDict() | {"n_rows": 0} for r in again.collect()} == {k: v | {"n_rows": 0} for k, v in got.items()}


def test_a_stopped_run_leaves_the_old_version(spark, monkeypatch):
    path = run_folder(spark, "test-versions")
    merge.store_table(spark.range(3), path)
    old = merge.read_stored(spark, path)
    # A run that stops after writing its data, before the switch.
    with monkeypatch.context() as patched:
        patched.setattr(merge, "replace_text", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            merge.store_table(spark.range(50), path)
    assert merge.read_stored(spark, path).count() == 3
    # One that stops between writing the new pointer and putting it in place.
    write_text(spark, f"{path}/CURRENT.half", "version-that-never-was")
    assert merge.read_stored(spark, path).count() == 3
    merge.store_table(spark.range(7), path)
    assert merge.read_stored(spark, path).count() == 7
    assert old.count() == 3, "readers of the old version keep it"
    assert sum(n.startswith("version-") for n in list_names(spark, path)) == 3
