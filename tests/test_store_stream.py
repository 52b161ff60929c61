"""Storing, gazetteer inference and streamed triggers against SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import  sf_dir


def test_stream_enrich_redelivery_is_harmless(spark):
    from firmspark.plans import jobs
    from firmspark.plans.queries import raw_companies, select_work
    from firmspark.session import list_names, run_folder
    from firmspark.sources.tables import read_table, table_path

    d = sf_dir("sf0.001")
    raw = raw_companies(spark, d)
    work = select_work(spark, d).withColumn("message_id", F.lit("m")).withColumn("rank", F.lit(1))
    schema = "message_id string, rank int, website string, name string, industry string, prefecture string, inquiry_url string"
    tasks = run_folder(spark, "test-tasks")
    out = run_folder(spark, "test-stream-enrich")
    replies = read_table(spark, d, "model_replies")
    half = work.orderBy("website").limit(40)
    half.select(*[c.split()[0] for c in schema.split(", ")]).write.parquet(f"{tasks}/part=1")
    versions = jobs.stream_enrich(spark, tasks, table_path(d, "profiles"), replies, raw, out, schema)
    first = jobs.streamed_profiles(spark, versions, table_path(d, "profiles"))
    # The second delivery repeats every task of the first and adds the rest.
    work.select(*[c.split()[0] for c in schema.split(", ")]).write.parquet(f"{tasks}/part=2")
    jobs.stream_enrich(spark, tasks, table_path(d, "profiles"), replies, raw, out, schema)
    batches = sorted(n for n in list_names(spark, versions) if n.startswith("batch="))
    assert batches == ["batch=-1", "batch=0", "batch=1"]
    second = jobs.streamed_profiles(spark, versions, table_path(d, "profiles"))
    assert second.count() == second.select("website").distinct().count()
    done = {r["website"]: r for r in first.where("status = 'ok'").collect()}
    again = {r["website"]: r for r in second.where(F.col("website").isin(list(done))).collect()}
    assert again == done
    # A restart with nothing new runs no batch.
    jobs.stream_enrich(spark, tasks, table_path(d, "profiles"), replies, raw, out, schema)
    assert sorted(n for n in list_names(spark, versions) if n.startswith("batch=")) == batches


def test_one_changed_company_rewrites_one_part(spark):
    from pyspark.sql import functions as F
    from firmspark.plans import jobs
    from firmspark.plans.queries import raw_companies, select_work
    from firmspark.session import list_names, run_folder
    from firmspark.sources.tables import read_table, table_path

    d = sf_dir("sf0.001")
    columns = ["website", "name", "industry", "prefecture", "inquiry_url"]
    tasks, out = run_folder(spark, "test-one-task"), run_folder(spark, "test-one-part")
    select_work(spark, d).orderBy("website").limit(1).select(*columns).write.parquet(f"{tasks}/part=1")
    before = read_table(spark, d, "profiles")
    versions = jobs.stream_enrich(
        spark, tasks, table_path(d, "profiles"), read_table(spark, d, "model_replies"), raw_companies(spark, d), out,
        ", ".join(f"{c} string" for c in columns), parts=16,
    )
    assert sum(n.startswith("part_no=") for n in list_names(spark, f"{versions}/batch=0")) == 1
    after = jobs.streamed_profiles(spark, versions, table_path(d, "profiles"))
    sites = {r[0] for r in spark.read.parquet(tasks).select("website").collect()}
    kept = before.where(~F.col("website").isin(list(sites)))
    assert after.where(~F.col("website").isin(list(sites))).select(before.columns).exceptAll(kept).count() == 0
    assert kept.exceptAll(after.select(before.columns)).count() == 0
