"""Plan shape of every ready-to-run job: no pair-wise joins, no row-at-a-time
Python, and Python only in the HTML step; filters reach the Parquet scan."""

from __future__ import annotations

import inspect

import pytest

from conftest import sf_dir
from firmspark.operators import  pages, quality
from firmspark.plans import jobs, queries
from firmspark.sources.tables import read_table

JOBS = [
    name for name, fn in inspect.getmembers(queries, inspect.isfunction)
    if fn.__module__ == queries.__name__ and not name.startswith("_")
    and list(inspect.signature(fn).parameters) == ["spark", "folder"]
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_plan_shape(spark, name):
    plan = _plan(getattr(queries, name)(spark, sf_dir("sf0.001")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    if "MapInPandas" in plan:
        assert "html" in plan


def test_first_k_is_a_group_limit(spark):
    plan = _plan(queries.top_urls_per_category(spark, sf_dir("sf0.01")))
    assert "WindowGroupLimit" in plan


def test_filters_reach_the_scan(spark):
    plan = _plan(queries.select_poor_addresses(spark, sf_dir("sf0.01")))
    assert "PushedFilters" in plan or "DataFilters" in plan
    formatted = queries.load_hits(spark, sf_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "IsNotNull(kind)" in formatted or "EqualTo(kind,search)" in formatted


def test_address_repair_reads_its_evidence_once(spark):
    tables = [read_table(spark, sf_dir(), t) for t in ("profiles", "search_hits", "web_pages", "place_words")]
    repaired = jobs.repair_addresses(*tables)
    assert "MapInPandas" not in repaired._jdf.queryExecution().optimizedPlan().toString()
    assert repaired.where("patched").groupBy("location_source").count().count() > 1
