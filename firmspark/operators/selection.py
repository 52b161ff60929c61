"""Choosing companies to work on: batches, lookups and repair worklists.

Selections are filters and equi-joins on ``website``; "first n" selections
use a total order so they do not depend on partitioning, and Spark runs them
as distributed top-k (``TakeOrderedAndProject`` or a window group limit).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.lexicon import PLACEHOLDER_MARKS, REPAIR_BOILERPLATE, REPAIR_HEDGED, TRIGGER_INDUSTRIES
from ..functions.ordering import number_rows
from ..functions.text import WS_JA, canonical_website, contains_any, trim_ws

WORK_COLUMNS = ["website", "name", "industry", "prefecture", "inquiry_url"]


def select_work(raw: DataFrame, industry: str | None = None, limit: int | None = 1000) -> DataFrame:
    """The next batch to enrich: raw rows of one industry (all when empty),
    first ``limit`` by website (a distributed top-k); no limit gives all."""
    rows = raw if not industry else raw.where(F.col("industry") == F.lit(industry))
    rows = rows.select(*WORK_COLUMNS)
    return rows.orderBy(*WORK_COLUMNS).limit(limit) if limit is not None else rows


SELECT_WORK_SQL = """
SELECT website, coalesce(name, '') AS name, replace(list_file, '.csv', '') AS industry,
       coalesce(prefecture, '') AS prefecture, coalesce(inquiry_url, '') AS inquiry_url
FROM company_lists WHERE website IS NOT NULL AND contains(website, 'http')
ORDER BY website, name, industry, prefecture, inquiry_url
LIMIT 1000
"""


def skip_completed(work: DataFrame, profiles: DataFrame) -> DataFrame:
    """Work rows whose website has no stored profile with status exactly 'ok'."""
    done = profiles.where(F.col("status") == "ok").select("website")
    return work.join(done, "website", "left_anti")


SKIP_COMPLETED_SQL = """
WITH w AS (
  SELECT website, coalesce(name, '') AS name, replace(list_file, '.csv', '') AS industry,
         coalesce(prefecture, '') AS prefecture, coalesce(inquiry_url, '') AS inquiry_url
  FROM company_lists WHERE website IS NOT NULL AND contains(website, 'http')
  ORDER BY website, name, industry, prefecture, inquiry_url LIMIT 1000
)
SELECT * FROM w WHERE NOT EXISTS (
  SELECT 1 FROM profiles p WHERE p.website = w.website AND p.status = 'ok')
"""


#: How many repeated answers one row stands for while they are spread over tasks.
REPEATS = 10_000


def lookup_companies(profiles: DataFrame, requests: DataFrame) -> DataFrame:
    """Stored profiles for requested websites or names; a request that finds
    nothing gives one row with ``found`` false.

    Repeated requests are looked up once.  Their answers are repeated after the
    join, on all tasks alike, since a value that many requests and many profiles
    share (as a blank name) has an answer for every pair of them.
    """
    asked = requests.where(F.col("by").isin("website", "name")).groupBy("by", "value").agg(F.count(F.lit(1)).alias("times"))
    # Each profile under its website and under its name, so that one join answers both.
    stored = profiles.selectExpr("website", "name", "status", "stack(2, 'website', website, 'name', name) AS (by, value)")
    answers = asked.join(stored, ["by", "value"], "left")
    left = F.explode(F.sequence(F.col("times"), F.lit(1), F.lit(-REPEATS))).alias("left")
    tasks = int(profiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = answers.select("by", "value", "website", "name", "status", left).repartition(tasks, "value", "website", "left")
    each = F.explode(F.sequence(F.lit(1), F.least("left", F.lit(REPEATS)).cast("int"))).alias("copy")
    return spread.select("by", "value", "website", "name", "status", each).select(
        "by", "value", F.col("website").isNotNull().alias("found"), "website", "name", "status"
    )


def poor_address(profile: str, addr: F.Column | None = None) -> F.Column:
    """Predicate for one of the five poor-address profiles, on the stored
    address or another one."""
    addr = F.col("hq_address_raw") if addr is None else addr
    base = contains_any(addr, PLACEHOLDER_MARKS)
    missing = addr.isNull() | (addr == "")
    poor = missing | base
    final_within = F.coalesce(trim_ws(addr, WS_JA).endswith("内"), F.lit(False))
    pref = F.col("prefecture_name")
    if profile == "missing":
        return missing
    if profile == "poor":
        return poor
    if profile == "poor_or_vague":
        return poor | final_within
    if profile == "poor_or_no_prefecture":
        return poor | pref.isNull() | pref.isin("", "不明")
    if profile == "generic":
        return ~missing & (base | contains_any(addr, ["要確認"]) | final_within)
    raise ValueError(f"unknown address profile {profile!r}")


def select_poor_addresses(profiles: DataFrame, profile: str = "poor") -> DataFrame:
    """Profiles whose head-office address is missing or a placeholder."""
    return profiles.where(poor_address(profile)).select(
        "website", "name", "industry", "hq_address_raw", "prefecture_name"
    )


SELECT_POOR_ADDRESSES_SQL = """
SELECT website, name, industry, hq_address_raw, prefecture_name FROM profiles
WHERE hq_address_raw IS NULL OR hq_address_raw = ''
   OR contains(hq_address_raw, '（要確認）') OR contains(hq_address_raw, '推測')
   OR contains(hq_address_raw, '本社所在地') OR contains(hq_address_raw, '詳細住所は要確認')
   OR contains(hq_address_raw, '不明')
"""


def select_poor_text(
    profiles: DataFrame,
    profile: str = "boilerplate",
    boilerplate: list[str] = REPAIR_BOILERPLATE,
    hedged: list[str] = REPAIR_HEDGED,
) -> DataFrame:
    """Profiles whose overview carries boilerplate or hedging, or whose
    address is a placeholder (``boilerplate``) or missing (``hedged``)."""
    addr = F.col("hq_address_raw")
    if profile == "boilerplate":
        cond = contains_any("overview_text", boilerplate) | contains_any(addr, ["（要確認）"])
    elif profile == "hedged":
        cond = contains_any("overview_text", hedged) | addr.isNull() | (addr == "")
    else:
        raise ValueError(f"unknown text profile {profile!r}")
    return profiles.where(cond).select("website", "name", "industry", "overview_text", "hq_address_raw")


SELECT_POOR_TEXT_SQL = """
SELECT website, name, industry, overview_text, hq_address_raw FROM profiles
WHERE contains(coalesce(overview_text, ''), '公式情報の確認を推奨します')
   OR contains(coalesce(overview_text, ''), '詳細については公式ウェブサイト')
   OR contains(coalesce(hq_address_raw, ''), '（要確認）')
"""


def page_worklist(profiles: DataFrame, limit: int | None = 0, offset: int = 0) -> DataFrame:
    """Poor-address profiles in stable name order, one page of them; a limit
    of 0 or None gives every row after the offset.  ``row_no`` is the position
    in the whole sorted list."""
    rows = profiles.where(poor_address("poor")).select("website", "name", "industry", "hq_address_raw")
    order = [F.col("name").asc_nulls_first(), F.col("website").asc_nulls_first()]
    if limit:
        # A bounded page: a distributed top-(offset + limit), then numbering
        # of that small set.
        top = rows.orderBy(*order).limit(offset + limit)
        numbered = top.withColumn("row_no", F.row_number().over(Window.orderBy(*order)).cast("long"))
    else:
        numbered = number_rows(rows, order)
    return numbered.where(F.col("row_no") > offset).select("row_no", "website", "name", "industry", "hq_address_raw")


PAGE_WORKLIST_SQL = """
SELECT row_number() OVER (ORDER BY name ASC NULLS FIRST, website ASC NULLS FIRST) AS row_no,
       website, name, industry, hq_address_raw
FROM profiles
WHERE hq_address_raw IS NULL OR hq_address_raw = ''
   OR contains(hq_address_raw, '（要確認）') OR contains(hq_address_raw, '推測')
   OR contains(hq_address_raw, '本社所在地') OR contains(hq_address_raw, '詳細住所は要確認')
   OR contains(hq_address_raw, '不明')
"""


def limit_per_industry(raw: DataFrame, industries: list[str] = TRIGGER_INDUSTRIES, n: int = 1000) -> DataFrame:
    """At most ``n`` companies of each listed industry, first by website."""
    w = Window.partitionBy("industry").orderBy("website", "name")
    return (
        raw.where(F.col("industry").isin(*industries))
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("industry", "rank", "website", "name")
    )


LIMIT_PER_INDUSTRY_SQL = """
WITH r AS (
  SELECT replace(list_file, '.csv', '') AS industry, website, coalesce(name, '') AS name
  FROM company_lists WHERE website IS NOT NULL AND contains(website, 'http')
),
k AS (
  SELECT industry, CAST(row_number() OVER (PARTITION BY industry ORDER BY website, name) AS INTEGER) AS rank,
         website, name
  FROM r
  WHERE industry IN ('IT・web', '製造業界', '小売・卸売業界', '金融業界', '医療・福祉業界',
    '教育・学習業界', '建設・建築', '運輸・物流業界', '飲食業界', '不動産業界', '人材業界',
    'コンサルティング業界', '広告・制作業界', 'エネルギー業界', '通信業界', '自動車・輸送機器業界',
    '機械業界', '食品業界', 'アパレル・美容業界', 'ゲーム業界', 'エンタメ・娯楽',
    'レジャー・観光・宿泊', '生活関連サービス業', 'その他サービス業界', 'その他業界')
)
SELECT * FROM k WHERE rank <= 50
"""


def website_key_conflicts(profiles: DataFrame) -> DataFrame:
    """Profile rows whose stored websites differ but canonicalise to one site."""
    rows = profiles.select(canonical_website(F.col("website")).alias("site"), "website", "status")
    return (
        rows.groupBy("site")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.array_sort(F.collect_list(F.struct("website", "status"))).alias("s"))
        .where(F.col("n_rows") >= 2)
        .select(
            "site",
            "n_rows",
            F.transform("s", lambda x: x["website"]).alias("websites"),
            F.transform("s", lambda x: x["status"]).alias("statuses"),
        )
    )


WEBSITE_KEY_CONFLICTS_SQL = """
WITH r AS (
  SELECT lower(regexp_replace(CASE WHEN regexp_matches(t, '^(?i)https?://') THEN t ELSE 'https://' || t END, '/$', '')) AS site,
         website, status
  FROM (SELECT *, regexp_replace(website, '^[ \\t\\n\\x0B\\f\\r　]+|[ \\t\\n\\x0B\\f\\r　]+$', '', 'g') AS t FROM profiles)
)
SELECT site, COUNT(*) AS n_rows, list(website ORDER BY website) AS websites,
       list(status ORDER BY website) AS statuses
FROM r GROUP BY site HAVING COUNT(*) >= 2
"""


def list_requests(company_lists: DataFrame) -> DataFrame:
    """Lookup requests for every listed company: one by website and one by
    name for each list row that has them."""
    by_site = company_lists.where(F.col("website").isNotNull()).select(F.lit("website").alias("by"), F.col("website").alias("value"))
    by_name = company_lists.where(F.col("name").isNotNull()).select(F.lit("name").alias("by"), F.col("name").alias("value"))
    return by_site.unionByName(by_name)


LOOKUP_COMPANIES_SQL = """
WITH q AS (
  SELECT 'website' AS by, website AS value FROM company_lists WHERE website IS NOT NULL
  UNION ALL
  SELECT 'name' AS by, name AS value FROM company_lists WHERE name IS NOT NULL
)
SELECT q.by, q.value, p.website IS NOT NULL AS found, p.website, p.name, p.status
FROM q LEFT JOIN profiles p
  ON (q.by = 'website' AND p.website = q.value) OR (q.by = 'name' AND p.name = q.value)
"""


#: Minutes to wait after the first, second, ... failed attempt.
RETRY_MINUTES = (1, 5, 15, 60)


def plan_retries(task_log: DataFrame, profiles: DataFrame, as_of: dt.datetime) -> DataFrame:
    """What to do about each company whose last attempt failed.

    ``retry_at`` is the last attempt plus a wait that grows with the number of
    attempts; ``state`` is ``due`` or ``waiting``, or ``exhausted`` once no wait
    is left.  Copies of one attempt count once; skipped attempts, later ones
    than ``as_of`` and companies with a finished profile do not count.
    """
    attempts = task_log.dropDuplicates(["attempt_id"]).where(
        (F.col("event_time") <= F.lit(as_of)) & ~F.coalesce(F.col("status") == "skipped", F.lit(False))
    )
    last = F.max_by(F.struct("status", "error", "event_time"), F.struct("event_time", "attempt_id"))
    failed = attempts.groupBy("website").agg(F.count(F.lit(1)).alias("attempts"), last.alias("last")).where(
        ~F.coalesce(F.col("last.status").isin("ok", "success"), F.lit(False))
    )
    wait = F.get(F.array(*map(F.lit, RETRY_MINUTES)), F.col("attempts").cast("int") - 1)
    planned = failed.join(profiles.where("status = 'ok'").select("website"), "website", "left_anti").select(
        "website", "attempts", F.col("last.error").alias("last_error"), F.col("last.event_time").alias("last_attempt_at"),
        (F.col("last.event_time") + F.make_interval(mins=wait)).alias("retry_at"),
    )
    state = F.when(F.col("retry_at").isNull(), "exhausted").when(F.col("retry_at") <= F.lit(as_of), "due").otherwise("waiting")
    return planned.withColumn("state", state)


def store_exhausted(plan: DataFrame, path: str) -> None:
    """Write the companies without a further attempt to a table of their own,
    for review by hand."""
    plan.where("state = 'exhausted'").drop("retry_at", "state").write.mode("errorifexists").parquet(path)


PLAN_RETRIES_SQL = """
WITH a AS (
  SELECT DISTINCT ON (attempt_id) * FROM task_log
  WHERE event_time <= TIMESTAMP '2026-06-29' AND status IS DISTINCT FROM 'skipped'
), r AS (
  SELECT *, count(*) OVER (PARTITION BY website) AS attempts,
    row_number() OVER (PARTITION BY website ORDER BY event_time DESC, attempt_id DESC) AS back
  FROM a
), p AS (
  SELECT website, attempts, error AS last_error, event_time AS last_attempt_at,
    event_time + to_minutes([1, 5, 15, 60][attempts]) AS retry_at
  FROM r WHERE back = 1 AND coalesce(status, '') NOT IN ('ok', 'success')
    AND website NOT IN (SELECT website FROM profiles WHERE status = 'ok')
)
SELECT *, CASE WHEN attempts >= 5 THEN 'exhausted' WHEN retry_at <= TIMESTAMP '2026-06-29' THEN 'due' ELSE 'waiting' END AS state FROM p
"""
