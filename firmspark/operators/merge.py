"""Keyed merges into the profile table: whole-row upserts and field patches.

Parquet tables cannot be updated in place, so a merge returns the new table
as a DataFrame and :func:`store_table` makes it the current version in one step.  Updates are
reduced to one row per key with a map-side ``max_by`` aggregate, so a key
with very many updates never lands on a single task.  The reduced batch is
checkpointed to the shared checkpoint folder, so it is computed once and
survives executor loss.  How it is joined to the stored table is left to
adaptive execution, which measures both sides in bytes.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import WS_UNICODE, is_blank, plain_site, trim_ws
from ..session import checkpoint_root, read_text, replace_text, run_folder
from .selection import poor_address

DEFAULT_AS_OF = dt.datetime(2026, 6, 29, tzinfo=dt.timezone.utc)


def latest_per_key(updates: DataFrame, key: str = "website", seq: str = "seq") -> DataFrame:
    """One update per key: the one with the highest ``seq`` (ties: any)."""
    cols = [c for c in updates.columns if c not in (key,)]
    latest = updates.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(seq)).alias("__u"))
    return latest.select(key, *[F.col("__u")[c].alias(c) for c in cols])


def _materialise(df: DataFrame) -> DataFrame:
    """Compute a batch once and cut its lineage in the checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def upsert_profiles(
    target: DataFrame,
    updates: DataFrame,
    as_of: dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Merge profile versions by exact ``website``.

    Per key only the update with the highest ``seq`` counts.  A matched row
    takes every column of that update except the key, ``created_at`` and
    ``updated_at`` (NULLs included); ``created_at`` is kept, and
    ``updated_at`` becomes ``as_of`` only when the row's content changed.
    New keys are inserted as they come.  Replaying the same batch therefore
    gives the same table.
    """
    cols = [c for c in target.columns]
    latest = _materialise(latest_per_key(updates.select(*cols, "seq")).drop("seq"))
    t = target.alias("t")
    content = [c for c in cols if c not in ("website", "created_at", "updated_at")]

    def merged(matched: F.Column) -> list[F.Column]:
        changed = F.lit(False)
        for c in content:
            changed = changed | ~F.col(f"t.{c}").eqNullSafe(F.col(f"u.{c}"))
        out = []
        for c in cols:
            if c == "website":
                out.append(F.coalesce(F.col("t.website"), F.col("u.website")).alias(c))
            elif c == "created_at":
                out.append(F.when(F.col("t.website").isNotNull(), F.col("t.created_at")).otherwise(F.col("u.created_at")).alias(c))
            elif c == "updated_at":
                out.append(
                    F.when(matched & changed, F.lit(as_of).cast("timestamp"))
                    .when(F.col("t.website").isNull(), F.col("u.updated_at"))
                    .otherwise(F.col("t.updated_at"))
                    .alias(c)
                )
            else:
                out.append(F.when(F.col("u.website").isNotNull(), F.col(f"u.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        return out

    matched = F.col("t.website").isNotNull() & F.col("u.website").isNotNull()
    u = latest.alias("u")
    joined = t.join(u, F.col("t.website") == F.col("u.website"), "full_outer")
    return joined.select(*merged(matched))


def patch_profiles(
    target: DataFrame,
    patches: DataFrame,
    with_overview: bool = True,
    on: str = "website",
    with_source: bool = False,
) -> DataFrame:
    """Apply address, prefecture and (optionally) overview and location source
    patches to existing rows matched exactly on ``on``; never inserts.  Adds
    ``patched``."""
    fields = ["hq_address_raw", "prefecture_name"] + ["overview_text"] * with_overview + ["location_source"] * with_source
    one = patches.groupBy(on).agg(F.first(F.struct(*fields), ignorenulls=False).alias("__p"))
    one = one.select(F.col(on).alias("__key"), F.lit(True).alias("__hit"), *[F.col("__p")[c].alias(f"__{c}") for c in fields])
    one = _materialise(one)
    joined = target.join(one, target[on] == F.col("__key"), "left")
    hit = F.coalesce(F.col("__hit"), F.lit(False))
    out = [F.when(hit, F.col(f"__{c}")).otherwise(F.col(c)).alias(c) if c in fields else F.col(c) for c in target.columns]
    return joined.select(*out, hit.alias("patched"))


def _usable(column: str, kind: str) -> F.Column:
    """Whether a value says something: not NULL, blank, 0 or an empty list."""
    value = F.col(column)
    if kind == "string":
        return ~is_blank(value, WS_UNICODE)
    if kind.startswith("array"):
        return value.isNotNull() & (F.size(value) > 0)
    return value.isNotNull() & (value != 0) if kind in ("int", "bigint") else value.isNotNull()


_TOGETHER = ["hq_address_raw", "prefecture_name", "location_source"]
_FROM_FIRST = ["website", "status", "signals", "last_crawled_at"]


def twin_order() -> F.Column:
    """Orders the profiles of one company: status ``ok`` first, then the latest
    crawl, then the smallest website."""
    return F.struct(
        (~F.coalesce(F.col("status") == "ok", F.lit(False))).alias("unfinished"),
        F.col("last_crawled_at").isNull().alias("never"),
        (-F.unix_micros("last_crawled_at")).alias("age"),
        F.col("website").alias("name"),
    )


def merge_twin_profiles(profiles: DataFrame) -> DataFrame:
    """One row per company from profiles stored under several spellings of one
    website (case, scheme, a final '/'), with ``n_rows`` merged.

    Twins are ordered: status ``ok`` first, then the latest crawl, then the
    smallest website.  Each column takes its first usable value in that order;
    the address, its prefecture and its source stay together and come from the
    first twin whose address is not poor.  Website, status, signals and crawl
    time are the first twin's, the creation time is the earliest and the update
    time the latest.  Rows without a website of their own kind stay as they are.

    Every value is picked by its own ordered aggregate, which Spark reduces in
    each task before the shuffle.
    """
    site = plain_site("website")
    alone = F.when(F.coalesce(site, F.lit("")) == "", F.col("website"))
    own = [c for c in profiles.columns if c not in (*_TOGETHER, *_FROM_FIRST, "created_at", "updated_at")]
    kinds = dict(profiles.dtypes)
    picked = [F.min_by(c, F.when(_usable(c, kinds[c]), F.col("__place"))).alias(c) for c in own]
    rows = profiles.select("*", site.alias("__site"), alone.alias("__alone"), twin_order().alias("__place"))
    merged = rows.groupBy("__site", "__alone").agg(
        F.min_by(F.struct(*profiles.columns), F.col("__place")).alias("__first"),
        F.min_by(F.struct(*_TOGETHER), F.when(~poor_address("poor"), F.col("__place"))).alias("__address"),
        F.min("created_at").alias("created_at"),
        F.max("updated_at").alias("updated_at"),
        F.count(F.lit(1)).alias("n_rows"),
        *picked,
    )
    first = F.col("__first")

    def value(c: str) -> F.Column:
        if c in _FROM_FIRST:
            return first[c]
        if c in _TOGETHER:
            return F.when(F.col("__address").isNotNull(), F.col("__address")[c]).otherwise(first[c])
        return F.col(c) if c in ("created_at", "updated_at") else F.coalesce(F.col(c), first[c])

    return merged.select(*[value(c).alias(c) for c in profiles.columns], "n_rows")


_LISTED = ["name", "prefecture", "inquiry_url", "notes"]
_FOUND = [
    "status", "name_legal", "industry", "hq_address_raw", "prefecture_name", "overview_text", "services_text", "products_text",
    "pain_hypotheses", "personalization_notes", "employee_count", "employee_count_source_url",
]


def sales_list(company_lists: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row per listed company with what enrichment found about it.

    Companies are matched by their site, however it is spelled.  Listed values
    come from the latest list row that has one (ties: the smallest value), the
    others from the company's first profile in :func:`twin_order`; companies
    without a profile stay, rows without a website go.
    """
    rows = company_lists.withColumn("site", plain_site("website")).where("site != ''")

    def latest(c: str) -> F.Column:
        value = trim_ws(c, WS_UNICODE)
        return F.min_by(value, F.when(~is_blank(c, WS_UNICODE), F.struct(-F.unix_micros("loaded_at"), value))).alias(c)

    listed = rows.groupBy("site").agg(F.array_sort(F.collect_set("list_file")).alias("list_files"), *map(latest, _LISTED))
    found = profiles.groupBy(plain_site("website").alias("site")).agg(F.min_by(F.struct(*_FOUND), twin_order()).alias("found"))
    return listed.join(found, "site", "left").select("site", "list_files", *_LISTED, *[F.col("found")[c].alias(c) for c in _FOUND])


_POINTER = "CURRENT"


def store_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Store a new version of the table at ``path`` and make it the current one.

    Each version is a folder of its own under ``path``, and one small file names
    the current one.  That file is replaced in a single step after the version
    is complete, so a reader or a stopped run sees the old version or the new
    one, never neither.  Earlier versions stay.  Returns the version's folder.
    """
    spark = df.sparkSession
    version = f"version-{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/{version}")
    replace_text(spark, f"{path}/{_POINTER}", version)
    return f"{path}/{version}"


def current_version(spark: SparkSession, path: str) -> str:
    """The folder of the current version of a table."""
    return f"{path}/{read_text(spark, f'{path}/{_POINTER}')}"


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """The current version of a table written by :func:`store_table`."""
    return spark.read.parquet(current_version(spark, path))


# The stored enriched table ----------------------------------------------------

ENRICHED_TEXT = [
    "name", "name_legal", "industry", "hq_address_raw", "prefecture_name", "overview_text",
    "services_text", "products_text", "personalization_notes", "employee_count_source_url",
]
ENRICHED_COLUMNS = [
    "website", "name", "name_legal", "industry", "hq_address_raw", "prefecture_name", "overview_text",
    "services_text", "products_text", "pain_hypotheses", "personalization_notes", "employee_count",
    "employee_count_source_url", "last_crawled_at", "status", "signals", "created_at", "updated_at",
]


def conform_enriched(profiles: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Profile rows in the stored schema, with defaults for absent values.

    Absent text becomes '', hypotheses an empty list, status 'ok' and
    signals '{}'; the crawl time is ``as_of`` and ``crawl_date`` its UTC date.
    Columns outside the schema are dropped.
    """
    ts = F.lit(as_of).cast("timestamp")
    empty = F.array().cast("array<string>")
    cols = {c: F.coalesce(F.col(c), F.lit("")) for c in ENRICHED_TEXT}
    cols["website"] = F.col("website")
    cols["pain_hypotheses"] = F.coalesce(F.col("pain_hypotheses"), empty)
    cols["employee_count"] = F.col("employee_count").cast("long")
    cols["last_crawled_at"] = ts
    cols["status"] = F.when(F.col("status").isNull() | (F.col("status") == ""), F.lit("ok")).otherwise(F.col("status"))
    cols["signals"] = F.when(F.col("signals").isNull() | (F.col("signals") == ""), F.lit("{}")).otherwise(F.col("signals"))
    cols["created_at"] = F.coalesce(F.col("created_at"), ts)
    cols["updated_at"] = F.coalesce(F.col("updated_at"), ts)
    return profiles.select(*[cols[c].alias(c) for c in ENRICHED_COLUMNS], F.to_date(ts).alias("crawl_date"))


def write_enriched(profiles: DataFrame, path: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Conform profiles and store them under ``path`` partitioned by crawl
    date, sorted within files by industry and status so Parquet statistics
    let readers skip row groups.  Returns the stored table."""
    spark = profiles.sparkSession
    conformed = conform_enriched(profiles, as_of).sortWithinPartitions("crawl_date", "industry", "status")
    store_table(conformed, path, partition_by=["crawl_date"])
    return read_stored(spark, path).select(*ENRICHED_COLUMNS, "crawl_date")


WRITE_ENRICHED_SQL = f"""
SELECT website, {", ".join(f"coalesce({c}, '') AS {c}" for c in ENRICHED_TEXT[:8])},
  coalesce(pain_hypotheses, []) AS pain_hypotheses,
  coalesce(personalization_notes, '') AS personalization_notes, employee_count,
  coalesce(employee_count_source_url, '') AS employee_count_source_url,
  TIMESTAMP '2026-06-29 00:00:00' AS last_crawled_at,
  CASE WHEN status IS NULL OR status = '' THEN 'ok' ELSE status END AS status,
  CASE WHEN signals IS NULL OR signals = '' THEN '{{}}' ELSE signals END AS signals,
  coalesce(created_at, TIMESTAMP '2026-06-29 00:00:00') AS created_at,
  coalesce(updated_at, TIMESTAMP '2026-06-29 00:00:00') AS updated_at,
  DATE '2026-06-29' AS crawl_date
FROM profiles
"""


def store_and_read(df: DataFrame, label: str) -> DataFrame:
    """Store a merged table in a new run folder and read it back."""
    spark = df.sparkSession
    path = run_folder(spark, label)
    store_table(df, path)
    return read_stored(spark, path)
