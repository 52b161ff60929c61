"""End-to-end jobs: enrichment flows, repairs and streamed enrichment.

Each job is one lazy plan between stored tables.  Where a network call would
happen, the job joins to the stored responses; a company without a response
is pending, not failed, and the job emits its request rows so a later run
picks it up.  All joins between tables go through the canonical site key,
since each table spells websites its own way.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import canonical_website, prefecture_in, site_key
from ..operators.address_search import FULL_ADDRESS
from ..operators import complete, evidence, exchange, merge, pages, quality, search, selection
from ..session import list_names
from ..sources.tables import stream_parquet

AS_OF = merge.DEFAULT_AS_OF
EMPTY = "array<string>"

PROFILE_COLUMNS = [
    "website", "name", "industry", "hq_address_raw", "prefecture_name", "overview_text", "pain_hypotheses",
    "employee_count", "status", "signals", "last_crawled_at", "created_at", "updated_at",
    "name_legal", "services_text", "products_text", "personalization_notes", "employee_count_source_url", "location_source",
]


@dataclass
class EnrichResult:
    """What an enrichment run produces: the new profile table, the rows it
    wrote (profiles and failure records), and requests for pending companies."""

    profiles: DataFrame
    written: DataFrame
    pending: DataFrame


def _keyed(df: DataFrame) -> DataFrame:
    return df.withColumn("__k", site_key("website"))


def stored_keys(work: DataFrame, profiles: DataFrame) -> DataFrame:
    """Work rows keyed to the website under which their company is already
    stored, or to the canonical website for new companies, so an upsert
    never splits one company over two spellings."""
    stored = profiles.groupBy(site_key("website").alias("__k")).agg(F.min("website").alias("__stored"))
    return (
        _keyed(work).join(stored, "__k", "left")
        .withColumn("website", F.coalesce("__stored", canonical_website("website")))
        .drop("__stored", "__k")
        # A company listed several times is one work item.
        .dropDuplicates(["website"])
    )


def _one_per_key(df: DataFrame, order: str) -> DataFrame:
    """One row per site key (the lowest ``order``), reduced map-side."""
    cols = [c for c in df.columns if c != "__k"]
    return df.groupBy("__k").agg(F.min_by(F.struct(*cols), F.col(order)).alias("x")).select("__k", "x.*")


# Finalising ------------------------------------------------------------------------


def finalize_profiles(
    profiles: DataFrame,
    companies: DataFrame,
    buckets: DataFrame,
    elements: DataFrame,
    news: DataFrame | None = None,
    as_of: dt.datetime = AS_OF,
) -> DataFrame:
    """Normalise, complete, fill, validate and mark synthesised profiles.

    Text is cleaned and the key canonicalised; addresses go through the
    completion cascade; fewer than three hypotheses are replaced; missing
    sales notes are written; short overviews are padded.  The filled profile
    is validated: signals record the evidence counts, the failed rules and the
    processing time, and profiles that fail are kept with status
    ``parse_error``.
    """
    for c in ["name_legal", "personalization_notes", "services_text", "products_text"]:
        if c not in profiles.columns:
            profiles = profiles.withColumn(c, F.lit(None).cast("string"))
    norm = quality.normalize_profiles(profiles).drop("source_website").withColumn("location_source", F.lit(None).cast("string"))
    addr = complete.complete_addresses(norm, elements, companies).select(
        site_key("website").alias("__k"), F.col("hq_address_raw").alias("__a"), F.col("prefecture_name").alias("__p"), "location_source"
    )
    p = _keyed(norm.drop("location_source")).join(addr, "__k", "left").withColumns(
        {"hq_address_raw": F.col("__a"), "prefecture_name": F.col("__p")}
    ).drop("__a", "__p")
    if news is not None:
        kw = complete.news_keywords(news).select(F.col("site").alias("__k"), "news_keywords")
        p = p.join(kw, "__k", "left")
    else:
        p = p.withColumn("news_keywords", F.lit(None).cast(EMPTY))
    hyps = F.col("pain_hypotheses")
    p = p.withColumn(
        "pain_hypotheses",
        F.when(F.coalesce(F.size(hyps) < 3, F.lit(True)), complete.hypotheses_for(F.col("industry"), F.col("employee_count"), F.col("news_keywords"))).otherwise(hyps),
    )
    note = complete.sales_note(
        F.coalesce("name", F.lit("")), F.col("prefecture_name"), F.coalesce("industry", F.lit("")),
        complete.first_line(F.col("services_text")), F.try_element_at(F.col("pain_hypotheses"), F.lit(1)),
    )
    p = p.withColumn(
        "personalization_notes", F.when(F.coalesce(F.col("personalization_notes"), F.lit("")) == "", note).otherwise(F.col("personalization_notes"))
    )
    signals = complete.attach_signals(p.select("website"), buckets, elements, as_of).select(
        site_key("website").alias("__k"), F.col("signals").alias("__sig")
    ).dropDuplicates(["__k"])
    p = p.join(signals, "__k", "left")
    overview = F.when(F.trim("overview_text") != "", F.col("overview_text"))
    padded = complete.expand_overview(overview, F.coalesce("name", F.lit("")), F.coalesce("industry", F.lit("")))
    p = p.withColumn("overview_text", F.when(F.length(overview) >= 300, overview).otherwise(padded))
    p = p.withColumn("__errors", quality.profile_errors())
    valid = F.size("__errors") == 0
    sig = F.to_json(F.struct(
        F.get_json_object("__sig", "$.phase_a_urls_found").cast("int").alias("phase_a_urls_found"),
        F.get_json_object("__sig", "$.phase_b_elements_found").cast("int").alias("phase_b_elements_found"),
        F.get_json_object("__sig", "$.processing_timestamp").alias("processing_timestamp"),
        F.col("__errors").alias("validation_errors"),
    ))
    ts = F.lit(as_of).cast("timestamp")
    return p.select(
        "website", "name", "name_legal", "industry", "hq_address_raw", "prefecture_name",
        "overview_text", "services_text", "products_text", "pain_hypotheses", "personalization_notes", "employee_count",
        F.when(valid, F.lit("ok")).otherwise(F.lit("parse_error")).alias("status"),
        sig.alias("signals"), "location_source",
        ts.alias("last_crawled_at"), ts.alias("created_at"), ts.alias("updated_at"),
    )


PROFILE_TYPES = {
    "pain_hypotheses": EMPTY, "employee_count": "long",
    "last_crawled_at": "timestamp", "created_at": "timestamp", "updated_at": "timestamp",
}


def _as_updates(rows: DataFrame, seq: Column) -> DataFrame:
    """Rows in the stored profile layout (absent columns NULL) with a
    sequence number for the upsert."""
    cols = []
    for c in PROFILE_COLUMNS:
        kind = PROFILE_TYPES.get(c, "string")
        cols.append((F.col(c) if c in rows.columns else F.lit(None)).cast(kind).alias(c))
    return rows.select(*cols, seq.cast("long").alias("seq"))


def _conform_target(profiles: DataFrame) -> DataFrame:
    return _as_updates(profiles, F.lit(0)).drop("seq")


def _keep_stored(updates: DataFrame, stored: DataFrame, keep_addresses: bool = False) -> DataFrame:
    """Updates that never replace a stored value by nothing.

    With ``keep_addresses``, a usable stored address also stays unless only the
    new one is complete, down to a municipality and a number.

    A blank text or an unknown headcount takes the stored value, fewer than
    three hypotheses give way to a longer stored list, and a guessed location
    gives way to a stored address that is no guess.
    """
    old = stored.select(*[F.col(c).alias(f"__{c}") for c in PROFILE_COLUMNS])
    joined = updates.join(old, F.col("website") == F.col("__website"), "left")
    guesses = ["name", "industry", "default"]
    guess = F.coalesce(F.col("location_source").isin(guesses), F.lit(False)) & ~F.coalesce(F.col("__location_source").isin(guesses), F.lit(False))
    blank = lambda c: F.coalesce(F.trim(c), F.lit("")) == ""
    place = ["hq_address_raw", "prefecture_name", "location_source"]
    keep_place = blank("hq_address_raw") | (guess & ~blank("__hq_address_raw"))
    if keep_addresses:
        whole = lambda c: F.coalesce(F.col(c).rlike(FULL_ADDRESS), F.lit(False))
        good = ~selection.poor_address("poor_or_vague", F.col("__hq_address_raw")) & ~F.coalesce(F.col("__location_source").isin(guesses), F.lit(False))
        keep_place |= good & (whole("__hq_address_raw") | ~whole("hq_address_raw"))
    kept = {}
    for c in ["name", "industry", "overview_text", "name_legal", "services_text", "products_text", "personalization_notes", "employee_count_source_url"]:
        kept[c] = F.when(blank(c), F.coalesce(f"__{c}", c)).otherwise(F.col(c))
    for c in place:
        kept[c] = F.when(keep_place | (blank(c) if c == "prefecture_name" else F.lit(False)), F.coalesce(f"__{c}", c)).otherwise(F.col(c))
    size = lambda c: F.coalesce(F.size(c), F.lit(0))
    shorter = (size("pain_hypotheses") < 3) & (size("__pain_hypotheses") > size("pain_hypotheses"))
    kept["pain_hypotheses"] = F.when(shorter, F.col("__pain_hypotheses")).otherwise(F.col("pain_hypotheses"))
    known = F.coalesce(F.col("employee_count") > 0, F.lit(False))
    kept["employee_count"] = F.when(known, F.col("employee_count")).otherwise(F.coalesce("__employee_count", "employee_count"))
    return joined.select(*[kept[c].alias(c) if c in kept else F.col(c) for c in updates.columns])


def _upsert(profiles: DataFrame, written: DataFrame, as_of: dt.datetime, keep_addresses: bool = False) -> DataFrame:
    target = _conform_target(profiles)
    return merge.upsert_profiles(target, _keep_stored(written, target, keep_addresses), as_of=as_of)


# Queued enrichment -----------------------------------------------------------------


def enrich_phased(
    work: DataFrame,
    profiles: DataFrame,
    replies: DataFrame,
    companies: DataFrame,
    news: DataFrame | None = None,
    as_of: dt.datetime = AS_OF,
) -> EnrichResult:
    """Enrich queued work items through discovery, extraction and synthesis.

    Companies already stored with status ``ok`` are skipped.  A company with
    a parsed synthesis answer is finalised and upserted; one whose answer
    failed gets a ``parse_error`` stand-in (never over an ``ok`` row); one
    with no answer yet is pending and gets a discovery search request.
    """
    todo = selection.skip_completed(stored_keys(work, profiles), profiles)
    todo_k = _keyed(todo)
    hits = exchange.load_hits(replies)
    buckets = search.top_urls_per_category(hits)
    elements = exchange.load_elements(replies)
    synth = exchange.load_synthesized_profiles(replies, profiles)
    # The first answer that could be parsed, else the first.
    synth = synth.withColumn("__order", F.struct(F.col("status") != "ok", "reply_id"))
    synth_one = _one_per_key(_keyed(synth), "__order").drop("website", "__order")
    joined = todo_k.select(
        "__k", "website", F.col("name").alias("__wname"), F.col("industry").alias("__wind"), F.col("prefecture").alias("__wpref")
    ).join(synth_one, "__k", "left")
    answered = joined.where(F.col("status") == "ok").withColumns(
        {"name": F.coalesce("name", "__wname"), "industry": F.coalesce("industry", "__wind")}
    ).drop("__k", "__wname", "__wind", "__wpref", "reply_id", "status")
    finished = finalize_profiles(answered, companies, buckets, elements, news, as_of)
    failed = joined.where(F.col("status") == "parse_error").select(
        "website", F.col("__wname").alias("name"), F.col("__wind").alias("industry"), F.lit("synthesis answer could not be parsed").alias("error")
    )
    stand_ins = complete.failure_records(failed, profiles, "templated").withColumn("status", F.lit("parse_error"))
    pending = joined.where(F.col("status").isNull()).select(
        "website", F.col("__wname").alias("name"), F.col("__wind").alias("industry"), F.col("__wpref").alias("prefecture")
    )
    requests = exchange.search_requests(pending, "discover")
    written = _as_updates(finished, F.lit(0)).drop("seq").unionByName(_as_updates(stand_ins, F.lit(0)).drop("seq"))
    updates = _as_updates(written, F.lit(1))
    merged = _upsert(profiles, updates, as_of)
    return EnrichResult(merged, written, requests)


# Synchronous enrichment with a fallback --------------------------------------------


def enrich_with_fallback(
    work: DataFrame, profiles: DataFrame, replies: DataFrame, hits: DataFrame, site_pages: DataFrame, as_of: dt.datetime = AS_OF
) -> EnrichResult:
    """Use the structured answer where it succeeded; otherwise fold the
    search evidence, parse the page-extraction answer, merge both and take
    the synthesis answer over them.  Upserts every finished company."""
    w = _keyed(stored_keys(work, profiles))
    structured = _one_per_key(_keyed(exchange.load_structured_profiles(replies)).where(F.col("status") == "ok"), "reply_id")
    primary = w.select("__k", "website", F.col("industry").alias("__ind")).join(structured.drop("website"), "__k", "inner")
    primary = primary.withColumns({"industry": F.col("__ind"), "signals": F.to_json(F.struct(F.lit("structured").alias("source")))})
    rest = w.join(structured.select("__k"), "__k", "left_anti")
    search_facts = evidence.fold_search_facts(hits, site_pages)
    page_facts = exchange.load_page_profiles(replies, profiles).where(F.col("parsed"))
    merged_facts = _keyed(evidence.merge_evidence(search_facts, page_facts)).drop("website")
    synth = _one_per_key(_keyed(exchange.load_synthesized_profiles(replies, profiles)).where(F.col("status") == "ok"), "reply_id")
    fb = rest.select("__k", "website", F.col("name").alias("__name"), F.col("industry").alias("__ind")).join(merged_facts, "__k", "inner")
    fb = fb.join(synth.select("__k", *[F.col(c).alias(f"y_{c}") for c in ["name", "overview_text", "pain_hypotheses", "hq_address_raw", "prefecture_name", "employee_count"]]), "__k", "left")
    fallback = fb.select(
        "website",
        F.coalesce("y_name", "__name").alias("name"),
        F.col("__ind").alias("industry"),
        F.coalesce("hq_address_raw", "y_hq_address_raw").alias("hq_address_raw"),
        F.coalesce("prefecture_name", "y_prefecture_name").alias("prefecture_name"),
        F.coalesce("y_overview_text", "overview_text").alias("overview_text"),
        F.coalesce("y_pain_hypotheses", F.array().cast(EMPTY)).alias("pain_hypotheses"),
        F.coalesce("employee_count", "y_employee_count").alias("employee_count"),
        F.to_json(F.struct(F.lit("search_and_page").alias("source"))).alias("signals"),
    )
    ts = F.lit(as_of).cast("timestamp")
    done = primary.select(*[c for c in PROFILE_COLUMNS if c in primary.columns]).unionByName(fallback, allowMissingColumns=True)
    done = done.withColumns({"status": F.lit("ok"), "last_crawled_at": ts, "created_at": ts, "updated_at": ts})
    written = _as_updates(done, F.lit(1))
    merged = _upsert(profiles, written, as_of, keep_addresses=True)
    pending = rest.join(merged_facts.select("__k"), "__k", "left_anti").select("website", "name", "industry", "prefecture")
    return EnrichResult(merged, written.drop("seq"), exchange.search_requests(pending, "profile"))


# Direct enrichment --------------------------------------------------------------------


def enrich_direct(work: DataFrame, profiles: DataFrame, replies: DataFrame, as_of: dt.datetime = AS_OF) -> EnrichResult:
    """Site-search elements plus a separate address search as evidence, then
    the synthesis answer, upserted.  The address comes from the pooled
    address hits (``short`` profile) when the elements hold none."""
    w = _keyed(stored_keys(work, profiles))
    elements = _one_per_key(_keyed(exchange.load_elements(replies)), "reply_id").drop("website")
    hits = exchange.load_hits(replies)
    pooled = search.pool_hits(hits, "address")
    addr = evidence.extract_addresses(pooled, "short", "snippet").where(F.col("address").isNotNull())
    best_addr = _keyed(addr).groupBy("__k").agg(F.min_by(F.struct("address", "prefecture"), F.col("pos")).alias("a"))
    synth = _one_per_key(_keyed(exchange.load_synthesized_profiles(replies, profiles)).where(F.col("status") == "ok"), "reply_id").drop("website")
    j = w.select("__k", "website", F.col("name").alias("__name"), F.col("industry").alias("__ind")).join(synth, "__k", "inner")
    j = j.join(elements.select("__k", "address_lines"), "__k", "left").join(best_addr, "__k", "left")
    lines = F.array_join(F.coalesce("address_lines", F.array().cast(EMPTY)), " ")
    address = F.when(lines != "", lines).otherwise(F.coalesce("hq_address_raw", F.col("a.address")))
    ts = F.lit(as_of).cast("timestamp")
    done = j.select(
        "website", F.coalesce("name", "__name").alias("name"), F.coalesce("industry", "__ind").alias("industry"),
        address.alias("hq_address_raw"),
        F.coalesce("prefecture_name", F.col("a.prefecture")).alias("prefecture_name"),
        "overview_text", F.coalesce("pain_hypotheses", F.array().cast(EMPTY)).alias("pain_hypotheses"), "employee_count",
        F.lit("ok").alias("status"), F.to_json(F.struct(F.lit("direct").alias("source"))).alias("signals"),
        ts.alias("last_crawled_at"), ts.alias("created_at"), ts.alias("updated_at"),
    )
    written = _as_updates(done, F.lit(1))
    merged = _upsert(profiles, written, as_of, keep_addresses=True)
    pending = w.join(synth.select("__k"), "__k", "left_anti").select("website", "name", "industry", "prefecture")
    return EnrichResult(merged, written.drop("seq"), exchange.search_requests(pending, "address"))


# Repairs --------------------------------------------------------------------------------


def repair_addresses(
    profiles: DataFrame, hits: DataFrame, site_pages: DataFrame, place_words: DataFrame, strategy: str = "both"
) -> DataFrame:
    """Select profiles with poor addresses, resolve an evidence address for
    them (``evidence``), impute a marked coarse location (``impute``), or
    evidence first and imputation for the rest (``both``); patch the table.
    A good address that only lacks its prefecture is kept, and names it.
    Returns the whole table with ``patched`` and ``location_source``.

    Evidence is gathered only for the selected companies: hits and pages are
    semi-joined to them before any text is mined or HTML parsed.
    """
    if strategy not in ("evidence", "impute", "both"):
        raise ValueError(f"unknown repair strategy {strategy!r}")
    is_poor = F.coalesce(selection.poor_address("poor"), F.lit(True))
    poor = profiles.where(is_poor)
    unnamed = profiles.where(~is_poor & selection.poor_address("poor_or_no_prefecture"))
    named = unnamed.select("website", "hq_address_raw", prefecture_in(F.col("hq_address_raw")).alias("prefecture_name"), "location_source")
    keys = poor.select(site_key("website").alias("__k"))
    found = None
    if strategy in ("evidence", "both"):
        own_hits = _keyed(hits).join(keys, "__k", "left_semi").drop("__k")
        own_pages = _keyed(site_pages).join(keys, "__k", "left_semi").drop("__k")
        cands = evidence.address_candidates(own_hits, pages.page_text(own_pages, keep=("crawl_rank",)), poor)
        found = evidence.resolve_addresses(poor, cands).where(F.col("status") == "found").select(
            "website", F.col("address").alias("e_addr"), F.col("prefecture").alias("e_pref")
        )
    if strategy == "evidence":
        patches = found.select(
            "website", F.col("e_addr").alias("hq_address_raw"), F.col("e_pref").alias("prefecture_name"),
            F.lit("evidence").alias("location_source"),
        )
    else:
        guessed = complete.impute_locations(poor, place_words, "prefecture")
        if found is not None:
            guessed = guessed.join(found, "website", "left")
            use = F.col("e_addr").isNotNull()
            patches = guessed.select(
                "website",
                F.when(use, F.col("e_addr")).otherwise(F.col("hq_address_raw")).alias("hq_address_raw"),
                F.when(use, F.col("e_pref")).otherwise(F.col("prefecture_name")).alias("prefecture_name"),
                F.when(use, F.lit("evidence")).otherwise(F.col("location_source")).alias("location_source"),
            )
        else:
            patches = guessed.select("website", "hq_address_raw", "prefecture_name", "location_source")
    patches = patches.unionByName(named.where("prefecture_name is not null"))
    return merge.patch_profiles(profiles, patches, with_overview=False, with_source=True)


def repair_by_reenrichment(
    profiles: DataFrame, replies: DataFrame, hits: DataFrame, site_pages: DataFrame, as_of: dt.datetime = AS_OF
) -> EnrichResult:
    """The fourth address repair: run the synchronous enrichment again for
    the companies whose address is poor, and upsert what it finds."""
    poor = profiles.where(selection.poor_address("poor")).select(
        "website", "name", "industry", F.col("prefecture_name").alias("prefecture")
    )
    return enrich_with_fallback(poor, profiles, replies, hits, site_pages, as_of)


def repair_text(profiles: DataFrame, hits: DataFrame | None = None, site_pages: DataFrame | None = None, profile: str = "boilerplate") -> DataFrame:
    """Repair stored text and patch the table.

    ``boilerplate``: strip disclaimers and stock sentences from overviews and
    clear placeholder marks from addresses.  ``hedged``: resolve an evidence
    address and rewrite the overview from the detailed template.
    """
    chosen = selection.select_poor_text(profiles, profile).select("website")
    rows = profiles.join(chosen, "website", "left_semi")
    if profile == "boilerplate":
        text = complete.strip_boilerplate(rows).select("website", "overview_text")
        places = quality.clear_placeholders(rows).select("website", "hq_address_raw", "prefecture_name")
        patches = text.join(places, "website")
    elif profile == "hedged":
        if hits is None or site_pages is None:
            raise ValueError("hedged repair needs search hits and pages")
        cands = evidence.address_candidates(hits, pages.page_text(site_pages, keep=("crawl_rank",)), profiles)
        found = evidence.resolve_addresses(rows, cands).select("website", "address", "prefecture")
        r = rows.join(found, "website", "left")
        pref = F.coalesce("prefecture", "prefecture_name")
        patches = r.select(
            "website",
            F.coalesce("address", "hq_address_raw").alias("hq_address_raw"),
            pref.alias("prefecture_name"),
            complete.overview_template(F.coalesce("name", F.lit("")), F.coalesce("industry", F.lit("")), pref).alias("overview_text"),
        )
    else:
        raise ValueError(f"unknown text profile {profile!r}")
    return merge.patch_profiles(profiles, patches, with_overview=True)


# Streamed enrichment ----------------------------------------------------------------------


#: Parts that the streamed profile table is stored in, by a hash of the site.
STREAM_PARTS = 64


def _site_part(parts: int) -> F.Column:
    return F.pmod(F.xxhash64(site_key("website")), F.lit(parts)).cast("int")


def _stored_parts(spark: SparkSession, versions: str, before: int) -> dict[int, str]:
    """The newest folder of each part, written by a batch below ``before``."""
    newest: dict[int, tuple[int, str]] = {}
    for batch in list_names(spark, versions):
        number = int(batch.partition("=")[2]) if batch.startswith("batch=") else before
        if number >= before or "_SUCCESS" not in (names := list_names(spark, f"{versions}/{batch}")):
            continue
        for name in names:
            if name.startswith("part_no="):
                part = int(name.partition("=")[2])
                newest[part] = max(newest.get(part, (-2, "")), (number, f"{versions}/{batch}/{name}"))
    return {part: path for part, (_, path) in newest.items()}


def streamed_profiles(spark: SparkSession, versions: str, profiles_path: str) -> DataFrame:
    """The whole profile table as the last batch left it; the table that the
    stream began with where nothing is stored."""
    return spark.read.parquet(*(_stored_parts(spark, versions, 1 << 62).values() or [profiles_path]))


def stream_enrich(
    spark: SparkSession,
    tasks_source: str,
    profiles_path: str,
    replies: DataFrame,
    companies: DataFrame,
    out: str,
    task_schema: str,
    parts: int = STREAM_PARTS,
) -> str:
    """Enrich tasks arriving as files under ``tasks_source`` in micro-batches.

    The profile table is kept in ``parts`` parts by a hash of the site.  A batch
    reads the parts of its companies as earlier batches left them, skips
    companies already ``ok``, enriches the rest from their own replies and
    writes these parts anew under ``profiles/batch=<id>``; all other parts stay
    as they are.  A replayed batch rewrites its own folder from the same input,
    so redelivered tasks change nothing.  Returns the folder of the batches,
    which :func:`streamed_profiles` reads.
    """
    versions = f"{out}/profiles"

    def store(profiles: DataFrame, batch_id: int) -> None:
        numbered = profiles.withColumn("part_no", _site_part(parts)).repartition("part_no")
        numbered.write.mode("overwrite").partitionBy("part_no").parquet(f"{versions}/batch={batch_id}")

    if not _stored_parts(spark, versions, 0):
        store(spark.read.parquet(profiles_path), -1)

    def run(batch: DataFrame, batch_id: int) -> None:
        work = batch.dropDuplicates(["website"])
        sites = work.select(site_key("website").alias("__site")).distinct()
        touched = [r[0] for r in work.select(_site_part(parts)).distinct().collect()]
        stored = _stored_parts(spark, versions, batch_id)
        paths = [stored[part] for part in touched if part in stored]
        current = spark.read.parquet(*paths) if paths else spark.read.parquet(profiles_path).limit(0)
        own = replies.join(sites, site_key("website") == F.col("__site"), "left_semi")
        store(enrich_phased(work, current, own, companies).profiles, batch_id)

    q = (
        stream_parquet(spark, tasks_source, task_schema)
        .writeStream.foreachBatch(run)
        .option("checkpointLocation", f"{out}/_checkpoint_enrich")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return versions
