"""Bringing stored profiles up to date from answers that have arrived since.

A profile only ever gains: a value that an answer lacks stays as it is stored,
and a stored address gives way only to one that is no placeholder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.lexicon import PREFECTURE_AHEAD, PREFECTURES
from ..functions.text import WS_UNICODE, add_once, is_blank, plain_site, site_key, trim_ws
from .address_search import address_in
from .complete import hypotheses_for, news_keywords
from .exchange import is_object, load_page_profiles, load_structured_profiles, message_content, string_list, vget, vtype, whole_number
from .quality import profile_errors
from .selection import poor_address

ANSWER_TEXTS = [
    "name", "name_legal", "industry", "overview_text", "services_text", "products_text", "personalization_notes",
    "employee_count_source_url", "hq_address_raw", "prefecture_name",
]


def _first_prefecture(address: Column) -> Column:
    """The prefecture whose full name begins first in an address."""
    return F.nullif(F.regexp_extract(address, f"{PREFECTURE_AHEAD}(?:{'|'.join(PREFECTURES)})", 0), F.lit(""))


def _stated_text(answer: Column, field: str) -> Column:
    """A field's text, trimmed; a list as one ``・`` line per item.  NULL if blank."""
    items = F.filter(F.transform(string_list(answer, f"$.{field}"), lambda i: trim_ws(i, WS_UNICODE)), lambda i: i != "")
    lines = F.array_join(F.transform(items, lambda i: F.concat(F.lit("・"), i)), "\n")
    kind = vtype(answer, f"$.{field}")
    text = F.when(kind == "STRING", trim_ws(vget(answer, f"$.{field}"), WS_UNICODE)).when(kind.startswith("ARRAY"), lines)
    return F.nullif(text, F.lit(""))


def latest_syntheses(replies: DataFrame) -> DataFrame:
    """Each company's latest usable synthesis answer: ``site`` and ``answer``,
    a struct of the profile columns it states (NULL where it says nothing)."""
    answer = F.col("answer")
    good = replies.where("kind = 'synthesis' AND http_status = 200").select(
        plain_site("website").alias("site"), "received_at", "reply_id", F.try_parse_json(message_content()).alias("answer")
    ).where(is_object(answer))
    stated = F.struct(
        *[_stated_text(answer, c).alias(c) for c in ANSWER_TEXTS],
        whole_number(answer, "$.employee_count").alias("employee_count"),
        _said(string_list(answer, "$.pain_hypotheses")).alias("pain_hypotheses"),
    )
    rows = good.select("site", "received_at", "reply_id", stated.alias("answer"))
    return rows.groupBy("site").agg(F.max_by("answer", F.struct("received_at", "reply_id")).alias("answer"))


def _said(items: Column) -> Column:
    return F.filter(items, lambda i: ~is_blank(i, WS_UNICODE))


def refresh_profiles(profiles: DataFrame, replies: DataFrame, news: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The profile table with unfinished profiles brought up to date.

    Profiles with status ``ok`` and those without a synthesis answer stay as
    they are.  The others take what their latest answer states; the address
    and its prefecture change together, and only for an address that is no
    placeholder.  Where neither the answer nor the stored row has three
    challenges, they are chosen by industry, headcount and news.  The row is
    then validated: ``ok``, or ``parse_error`` if a rule fails.
    """
    unfinished = profiles.where(~F.coalesce(F.col("status") == "ok", F.lit(False)))
    sites = unfinished.select(plain_site("website").alias("site")).distinct()
    answers = latest_syntheses(replies.join(sites, plain_site(replies["website"]) == sites["site"], "left_semi"))
    rows = profiles.withColumns({"site": plain_site("website"), "news_site": site_key("website")})
    # Finished profiles keep their key too, or they would all meet in one task.
    answered_open = (F.col("site") == F.col("answer_site")) & ~F.coalesce(F.col("status") == "ok", F.lit(False))
    rows = rows.join(answers.withColumnRenamed("site", "answer_site"), answered_open, "left")
    rows = rows.join(news_keywords(news).withColumnRenamed("site", "news_site"), "news_site", "left")
    said, answered = (lambda c: F.col("answer")[c]), F.col("answer").isNotNull()

    new = {c: F.coalesce(said(c), F.col(c)) for c in [*ANSWER_TEXTS[:8], "employee_count"]}
    moved = said("hq_address_raw").isNotNull() & ~poor_address("poor", said("hq_address_raw"))
    place = F.coalesce(said("prefecture_name"), _first_prefecture(said("hq_address_raw")), F.col("prefecture_name"))
    new["prefecture_name"] = F.when(moved, place).otherwise(F.col("prefecture_name"))
    new["location_source"] = F.when(moved, F.lit("evidence")).otherwise(F.col("location_source"))
    new["hq_address_raw"] = F.when(moved, said("hq_address_raw")).otherwise(F.col("hq_address_raw"))
    enough = lambda items: F.when(F.size(items) >= 3, items)
    chosen = hypotheses_for(new["industry"], new["employee_count"], F.col("news_keywords"))
    new["pain_hypotheses"] = F.coalesce(enough(said("pain_hypotheses")), enough(_said(F.col("pain_hypotheses"))), chosen)
    for c in ("last_crawled_at", "updated_at"):
        new[c] = F.lit(as_of).cast("timestamp")

    filled = rows.select(
        *[F.when(answered, new[c]).otherwise(F.col(c)).alias(c) if c in new else F.col(c) for c in profiles.columns],
        answered.alias("answered"),
    )
    status = F.when(~F.col("answered"), F.col("status")).when(F.size(profile_errors()) == 0, "ok").otherwise("parse_error")
    return filled.withColumn("status", status).select(*profiles.columns)


def address_answers(replies: DataFrame, hits: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each company's first usable address: from structured answers, latest
    first, else search hits in search order, else page answers, latest first.

    Usable addresses name a prefecture in full and are no placeholder.  The
    best one is found by an ordered aggregate, reduced in every task before
    the shuffle.
    """
    newest = (-F.unix_micros("received_at"), -F.col("reply_id"))
    nothing = (F.lit(0).cast("long"), F.lit(""))

    def candidates(rows: DataFrame, source: str, place: int, order: tuple, address: Column, overview: Column, employees: Column) -> DataFrame:
        keys = [c.alias(f"o{i}") for i, c in enumerate((F.lit(place), *order))]
        offered = rows.select("website", F.struct(*keys).alias("order"), address.alias("said"), overview.alias("overview"), employees.alias("employees"))
        return add_once(offered, "address", trim_ws(F.col("said"), WS_UNICODE)).select(
            plain_site("website").alias("site"), "order", F.lit(source).alias("source"), "address", "overview", "employees"
        )

    no_text, no_number = F.lit(None).cast("string"), F.lit(None).cast("long")
    structured = load_structured_profiles(replies, keep=("received_at",)).where("status = 'ok'")
    pages = load_page_profiles(replies, profiles, keep=("received_at",)).where("parsed")
    in_search = (F.col("request_rank").cast("long"), F.col("hit_rank").cast("long"), F.unix_micros("searched_at"), F.col("snippet"))
    found = (
        candidates(structured, "structured", 1, (*newest, *nothing), F.col("hq_address_raw"), F.col("overview_text"), F.col("employee_count"))
        .unionByName(candidates(hits, "search", 2, in_search, address_in(F.col("snippet")), no_text, no_number))
        .unionByName(candidates(pages, "page", 3, (*newest, *nothing), F.col("hq_address_raw"), no_text, no_number))
        .withColumn("prefecture", _first_prefecture(F.col("address")))
        .where(F.col("prefecture").isNotNull() & ~poor_address("generic", F.col("address")))
    )
    best = F.min_by(F.struct("source", "address", "prefecture", "overview", "employees"), F.col("order"))
    return found.groupBy("site").agg(best.alias("best"))


def reprocess_generic_addresses(profiles: DataFrame, replies: DataFrame, hits: DataFrame) -> DataFrame:
    """The profile table with placeholder addresses replaced by found ones.

    ``tried`` marks the profiles whose address was a placeholder, ``source``
    tells where a new address comes from (see :func:`address_answers`).  A
    structured answer also gives its overview and headcount.  All else stays,
    so running the job over its own result changes nothing.
    """
    tried = poor_address("generic")
    sites = profiles.where(tried).select(plain_site("website").alias("site")).distinct()
    of_tried = lambda rows: rows.join(sites, plain_site(rows["website"]) == sites["site"], "left_semi")
    answers = address_answers(of_tried(replies.where("kind IN ('structured', 'page')")), of_tried(hits), profiles)
    rows = profiles.withColumns({"tried": tried, "site": plain_site("website")})
    # Other profiles keep their key too, or they would all meet in one task.
    rows = rows.join(answers.withColumnRenamed("site", "answer_site"), F.col("tried") & (F.col("site") == F.col("answer_site")), "left")
    best, found = F.col("best"), F.col("best").isNotNull()
    overview = F.when(~is_blank(best["overview"], WS_UNICODE), best["overview"])
    new = {
        "hq_address_raw": best["address"],
        "prefecture_name": best["prefecture"],
        "location_source": F.lit("evidence"),
        "overview_text": F.coalesce(overview, F.col("overview_text")),
        "employee_count": F.coalesce(best["employees"], F.col("employee_count")),
    }
    return rows.select(
        *[F.when(found, new[c]).otherwise(F.col(c)).alias(c) if c in new else F.col(c) for c in profiles.columns],
        "tried", best["source"].alias("source"),
    )


def repair_counts(reprocessed: DataFrame) -> DataFrame:
    """How many companies were tried, repaired and left as they were."""
    tried, repaired = F.count_if("tried"), F.count("source")
    return reprocessed.agg(tried.alias("tried"), repaired.alias("repaired"), (tried - repaired).alias("left"))
