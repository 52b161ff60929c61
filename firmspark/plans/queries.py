"""Ready-to-run jobs over a data folder.

Each function takes a session and the folder holding the stored tables
(``<folder>/<table>.parquet``) and returns the job's result DataFrame with the
default parameters.  They are the command-line and scheduler entry points of
the library; the operators they call take DataFrames and parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import site_key
from ..operators import accuracy, complete, exchange, fetching, merge, pages, publishing
from ..operators import quality, refresh, search, selection
from ..session import run_folder
from ..sources import lists
from ..sources.tables import read_table, table_path
from ..streaming import alerts
from . import jobs


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table of the folder."""
    return read_table(spark, folder, name)


def raw_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Raw company rows loaded from the stored list rows."""
    return lists.load_company_lists(_t(spark, folder, "company_lists"))


# Reports ------------------------------------------------------------------


# Company lists ------------------------------------------------------------


def load_company_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Append the usable list rows to a raw table partitioned by load date
    (a rerun adds nothing for dates already committed) and return it."""
    path = run_folder(spark, "raw")
    lists.append_raw(raw_companies(spark, folder), path)
    # The load report: rows read and rows dropped for lack of a usable website, per list file.
    lists.rejected_per_file(_t(spark, folder, "company_lists")).write.parquet(f"{path}-report")
    return spark.read.parquet(path).select(*lists.RAW_COLUMNS)


def repair_list_cells(spark: SparkSession, folder: str) -> DataFrame:
    """List cells cleaned of broken line breaks and padding; rows with neither name nor website dropped."""
    return lists.repair_list_cells(_t(spark, folder, "company_lists"))


def filter_ingestable(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per list file that pass each of the three ingest rules."""
    return lists.ingest_counts(_t(spark, folder, "company_lists"))


def dedupe_company_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Companies listed more than once (by canonical website) and where they appear."""
    return lists.dedupe_company_lists(_t(spark, folder, "company_lists"))


def export_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Write the raw company rows as per-industry CSV folders under a new run
    folder and return what reading them back gives."""
    out = run_folder(spark, "export-lists")
    lists.export_lists(raw_companies(spark, folder), out)
    return lists.read_exported_lists(spark, out)


# Selection ----------------------------------------------------------------


def select_work(spark: SparkSession, folder: str) -> DataFrame:
    """The next batch of up to 1,000 companies to enrich, in website order."""
    return selection.select_work(raw_companies(spark, folder))


def skip_completed(spark: SparkSession, folder: str) -> DataFrame:
    """The next batch without companies already stored with status ok."""
    return selection.skip_completed(select_work(spark, folder), _t(spark, folder, "profiles"))


def lookup_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Look up every listed company by its website and by its name."""
    return selection.lookup_companies(_t(spark, folder, "profiles"), selection.list_requests(_t(spark, folder, "company_lists")))


def select_poor_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles whose head-office address is missing or a placeholder."""
    return selection.select_poor_addresses(_t(spark, folder, "profiles"), "poor")


def select_poor_text(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles whose overview carries boilerplate or whose address is a placeholder."""
    return selection.select_poor_text(_t(spark, folder, "profiles"), "boilerplate")


def page_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles needing address repair, numbered in stable name order for paging."""
    return selection.page_worklist(_t(spark, folder, "profiles"), limit=0, offset=0)


def limit_per_industry(spark: SparkSession, folder: str) -> DataFrame:
    """At most 50 companies from each trigger industry, to start batch runs."""
    return selection.limit_per_industry(raw_companies(spark, folder), n=50)


def website_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Profile rows stored under different spellings of one website."""
    return selection.website_key_conflicts(_t(spark, folder, "profiles"))


# Quality ------------------------------------------------------------------


def normalize_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles with clean text, canonical websites and no blank hypotheses."""
    return quality.normalize_profiles(_t(spark, folder, "profiles"))


def validate_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Validity of each profile and the ordered list of rules it fails."""
    return quality.validate_profiles(_t(spark, folder, "profiles"))


def profile_field_errors(spark: SparkSession, folder: str) -> DataFrame:
    """One row per profile and invalid field, with the message to show for it."""
    return quality.profile_field_errors(_t(spark, folder, "profiles"))


def validate_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each stored head-office address is acceptable (standard rules)."""
    return quality.validate_addresses(_t(spark, folder, "profiles"), "standard")


def tag_prefectures(spark: SparkSession, folder: str) -> DataFrame:
    """The prefecture each stored address names."""
    return quality.tag_prefectures(_t(spark, folder, "profiles"))


def derive_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Host and registrable domain of each listed website, flagging unusable ones."""
    return quality.derive_domains(_t(spark, folder, "company_lists"))


def clear_placeholders(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses without placeholder marks and re-tagged prefectures."""
    return quality.clear_placeholders(_t(spark, folder, "profiles"))


# Search evidence -------------------------------------------------------------


def classify_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Each search hit labelled with a page category."""
    return search.classify_hits(_t(spark, folder, "search_hits"), "buckets")


def keep_own_site_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Search hits on the company's own site."""
    return search.keep_own_site_hits(_t(spark, folder, "search_hits"))


def top_urls_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """The first five hits per company and category, in search order."""
    return search.top_urls_per_category(_t(spark, folder, "search_hits"))


def pool_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Each company's first three distinct hit URLs across its searches (address mode)."""
    return search.pool_hits(_t(spark, folder, "search_hits"), "address")


def pick_extraction_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Up to five distinct URLs per company to extract from."""
    return search.pick_extraction_urls(top_urls_per_category(spark, folder))


def rank_address_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Each company's hits ranked by how address-like the snippet is."""
    return search.rank_address_hits(_t(spark, folder, "search_hits"))


def rank_site_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Each company's first ten own-site hits re-sorted by keyword relevance."""
    return search.rank_site_hits(_t(spark, folder, "search_hits"))


# Snippet facts ---------------------------------------------------------------


# Requests and responses ------------------------------------------------------


def name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Search aliases of each listed company name."""
    return exchange.name_variants(_t(spark, folder, "company_lists"))


def crawl_targets(spark: SparkSession, folder: str) -> DataFrame:
    """The pages to fetch for each stored company."""
    return exchange.crawl_targets(_t(spark, folder, "profiles"))


def load_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Stored search responses flattened into ranked hits."""
    return exchange.load_hits(_t(spark, folder, "model_replies"))


def load_structured_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Structured model answers as profile rows, checked for all seven keys."""
    return exchange.load_structured_profiles(_t(spark, folder, "model_replies"))


def load_page_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Page-extraction model answers as profile fields."""
    return exchange.load_page_profiles(_t(spark, folder, "model_replies"), _t(spark, folder, "profiles"))


def load_detailed_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Detailed-extraction model answers as typed company facts."""
    return exchange.load_detailed_facts(_t(spark, folder, "model_replies"))


def load_synthesized_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Synthesis model answers as full profile rows."""
    return exchange.load_synthesized_profiles(_t(spark, folder, "model_replies"), _t(spark, folder, "profiles"))


def load_elements(spark: SparkSession, folder: str) -> DataFrame:
    """Element-extraction model answers as evidence lists."""
    return exchange.load_elements(_t(spark, folder, "model_replies"))


def format_offerings(spark: SparkSession, folder: str) -> DataFrame:
    """Services and products of the detailed answers as bullet text."""
    return exchange.format_offerings(load_detailed_facts(spark, folder))


# Storing profiles --------------------------------------------------------------


def write_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Conform the stored profiles and write them as a new enriched table."""
    return merge.write_enriched(_t(spark, folder, "profiles"), run_folder(spark, "enriched"))


# Completion --------------------------------------------------------------------


def infer_prefectures(spark: SparkSession, folder: str) -> DataFrame:
    """Each company's prefecture guessed from a place word in its name."""
    return complete.infer_prefectures(_t(spark, folder, "profiles"), _t(spark, folder, "place_words"))


# Streams -----------------------------------------------------------------------


# Pages ---------------------------------------------------------------------------


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Title, main text and length of every fetched page."""
    return pages.page_text(_t(spark, folder, "web_pages"))


def page_overview_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The company-overview passage of each stored page, with its heading."""
    return pages.page_overview_passages(_t(spark, folder, "web_pages"))


def page_sections(spark: SparkSession, folder: str) -> DataFrame:
    """Per page and keyword, the text around each occurrence, plus the overview passage."""
    return pages.page_sections(_t(spark, folder, "web_pages"))


def result_links(spark: SparkSession, folder: str) -> DataFrame:
    """The first result links of stored search-result pages."""
    return pages.result_links(_t(spark, folder, "web_pages"))


def address_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Postal codes and prefecture-led address fragments in each page."""
    return pages.page_address_mentions(page_text(spark, folder))


def extract_offerings(spark: SparkSession, folder: str) -> DataFrame:
    """Service and product lines found in each page."""
    return pages.extract_offerings(page_text(spark, folder))


def page_facts(spark: SparkSession, folder: str) -> DataFrame:
    """One fact row per fetched page: addresses, headcount, founding year, capital, offerings."""
    return pages.page_facts(page_text(spark, folder))


def clean_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Stored addresses without contact numbers and copyright text."""
    return pages.clean_addresses(_t(spark, folder, "profiles"))


# Evidence --------------------------------------------------------------------------


def merge_twin_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """One profile per company, with the best value of each column."""
    return merge.merge_twin_profiles(_t(spark, folder, "profiles"))


def sales_list(spark: SparkSession, folder: str) -> DataFrame:
    """The company lists with what enrichment found, one row per company."""
    return merge.sales_list(_t(spark, folder, "company_lists"), _t(spark, folder, "profiles"))


def split_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Usable addresses split into postal code, prefecture and the rest."""
    return quality.split_addresses(_t(spark, folder, "profiles"))


def plan_retries(spark: SparkSession, folder: str) -> DataFrame:
    """Which failed companies to try again and when; exhausted ones are also
    written to a table for review by hand."""
    plan = selection.plan_retries(_t(spark, folder, "task_log"), _t(spark, folder, "profiles"), merge.DEFAULT_AS_OF)
    selection.store_exhausted(plan, run_folder(spark, "exhausted-companies"))
    return plan


def confirm_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored addresses and headcounts checked against the company's own search
    hits and pages; the share confirmed per field is written to a table."""
    facts_found = accuracy.confirm_facts(*(_t(spark, folder, t) for t in ("profiles", "search_hits", "web_pages")))
    checked = merge.store_and_read(facts_found, "confirmed-facts")
    merge.store_table(accuracy.fact_accuracy(checked), run_folder(spark, "fact-accuracy"))
    return checked


def schedule_fetches(spark: SparkSession, folder: str) -> DataFrame:
    """A start second for every page to fetch, within the allowed request rates."""
    return fetching.schedule_fetches(exchange.crawl_targets(_t(spark, folder, "profiles")))


def publish_clean_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned profile table, one row per company; rows that break a rule are
    stored apart from the others."""
    clean, quarantine = publishing.publish_profiles(_t(spark, folder, "profiles"), run_folder(spark, "published-profiles"))
    return clean.unionByName(quarantine)


def reprocess_generic_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Placeholder addresses replaced by addresses that answers and search hits
    give, in a new version of the profile table; the counts of companies tried,
    repaired and left are written to a table."""
    profiles = _t(spark, folder, "profiles")
    done = refresh.reprocess_generic_addresses(profiles, _t(spark, folder, "model_replies"), _t(spark, folder, "search_hits"))
    done = merge.store_and_read(done, "reprocessed")
    merge.store_table(done.select(*profiles.columns), run_folder(spark, "profiles-reprocessed"))
    merge.store_table(refresh.repair_counts(done), run_folder(spark, "reprocessed-counts"))
    return done.select(
        "website", "hq_address_raw", "prefecture_name", "location_source", "overview_text", "employee_count", "source"
    )


def refresh_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Unfinished profiles brought up to date from synthesis answers and news, in
    a new version of the profile table."""
    tables = (_t(spark, folder, t) for t in ("profiles", "model_replies", "news_items"))
    return merge.store_and_read(refresh.refresh_profiles(*tables, merge.DEFAULT_AS_OF), "profiles-refreshed")


def stream_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly outcomes of the task log read as a stream, with alerts."""
    hours, _ = alerts.stream_alerts(spark, table_path(folder, "task_log"), run_folder(spark, "alerts"))
    return merge.read_stored(spark, hours)


# Completion --------------------------------------------------------------------------

AS_OF = merge.DEFAULT_AS_OF


def fill_hypotheses(spark: SparkSession, folder: str) -> DataFrame:
    """Challenge hypotheses for profiles with fewer than three."""
    return complete.fill_hypotheses(_t(spark, folder, "profiles"), _t(spark, folder, "news_items"))


def fill_sales_notes(spark: SparkSession, folder: str) -> DataFrame:
    """Sales notes for profiles without one."""
    return complete.fill_sales_notes(_t(spark, folder, "profiles"))


def fill_overviews(spark: SparkSession, folder: str) -> DataFrame:
    """Overviews padded to the minimum length."""
    return complete.fill_overviews(_t(spark, folder, "profiles"), "expand")


def strip_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Overviews without disclaimers and stock sentences."""
    return complete.strip_boilerplate(_t(spark, folder, "profiles"))


def impute_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Guessed locations for profiles whose address is missing or a placeholder."""
    poor = _t(spark, folder, "profiles").where(selection.poor_address("poor"))
    return complete.impute_locations(poor, _t(spark, folder, "place_words"), "prefecture")


def synthesized_ok(spark: SparkSession, folder: str) -> DataFrame:
    """Successfully parsed synthesis answers as profile rows."""
    return load_synthesized_profiles(spark, folder).where(F.col("status") == "ok").withColumn(
        "location_source", F.lit(None).cast("string")
    )


def complete_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Synthesised profiles' addresses filled through the six-step cascade."""
    return complete.complete_addresses(synthesized_ok(spark, folder), load_elements(spark, folder), raw_companies(spark, folder))


def failure_records(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows for companies whose latest attempt failed, never over good rows."""
    profiles = _t(spark, folder, "profiles")
    failed = complete.latest_failures(_t(spark, folder, "task_log"))
    names = profiles.groupBy(site_key("website").alias("site")).agg(F.min_by(F.struct("name", "industry"), "website").alias("of"))
    named = failed.withColumn("site", site_key("website")).join(names, "site", "left").select(*failed.columns, "of.*")
    return complete.failure_records(named, profiles, "minimal")


def attach_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Signals JSON per profile: evidence counts and processing time."""
    return complete.attach_signals(
        _t(spark, folder, "profiles"), top_urls_per_category(spark, folder), load_elements(spark, folder), AS_OF
    )


# Requests and news ---------------------------------------------------------------------


def search_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Address search strings for every listed company."""
    return exchange.search_requests(raw_companies(spark, folder), "address")


def page_evidence(spark: SparkSession, folder: str, enough: int = 30_000) -> DataFrame:
    """Per company, the text and facts of its own-site pages in crawl order,
    as many as it takes to have ``enough`` characters."""
    texts = pages.page_text(_t(spark, folder, "web_pages").where("page_type <> 'search'"), keep=("crawl_rank",)).where("length > 0")
    rows = texts.select(
        site_key("website").alias("website"), "crawl_rank", "page_id", "length",
        F.substring("text", 1, enough).alias("text"), F.struct(*pages.stated_facts()).alias("facts"),
    )
    earlier = Window.partitionBy("website").orderBy("crawl_rank", "page_id").rowsBetween(Window.unboundedPreceding, -1)
    needed = rows.withColumn("before", F.coalesce(F.sum("length").over(earlier), F.lit(0))).where(F.col("before") < enough)
    own = needed.groupBy("website").agg(F.array_sort(F.collect_list(F.struct("crawl_rank", "page_id", "text", "facts"))).alias("own"))
    return own.select("website", F.array_join("own.text", "\n\n").alias("page_text"), F.col("own.facts").alias("facts"))


def model_requests(spark: SparkSession, folder: str) -> DataFrame:
    """One profile-extraction prompt per company with enough page text."""
    return exchange.model_requests(_t(spark, folder, "profiles"), page_evidence(spark, folder))


# End-to-end jobs -------------------------------------------------------------------------


def listed_identity(spark: SparkSession, folder: str) -> DataFrame:
    """Name and industry of each listed website, for filling answers that
    omit them."""
    return raw_companies(spark, folder).groupBy("website").agg(F.min("name").alias("name"), F.min("industry").alias("industry"))


def finalize_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Synthesised profiles normalised, completed, filled, validated and marked."""
    replies = _t(spark, folder, "model_replies")
    synth = exchange.load_synthesized_profiles(replies, listed_identity(spark, folder)).where(F.col("status") == "ok").drop("reply_id", "status")
    buckets = search.top_urls_per_category(exchange.load_hits(replies))
    return jobs.finalize_profiles(synth, raw_companies(spark, folder), buckets, exchange.load_elements(replies), _t(spark, folder, "news_items"))


def all_work(spark: SparkSession, folder: str) -> DataFrame:
    """Every listed company as a work item."""
    return selection.select_work(raw_companies(spark, folder), limit=None)


def enrich_phased(spark: SparkSession, folder: str) -> DataFrame:
    """Queued enrichment of every listed company, upserted into a new profile table."""
    res = jobs.enrich_phased(
        all_work(spark, folder), _t(spark, folder, "profiles"), _t(spark, folder, "model_replies"), raw_companies(spark, folder),
        _t(spark, folder, "news_items"),
    )
    return merge.store_and_read(res.profiles, "profiles-phased")


def enrich_with_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Synchronous enrichment with a search-and-page fallback, upserted."""
    res = jobs.enrich_with_fallback(
        all_work(spark, folder), _t(spark, folder, "profiles"), _t(spark, folder, "model_replies"),
        _t(spark, folder, "search_hits"), _t(spark, folder, "web_pages"),
    )
    return merge.store_and_read(res.profiles, "profiles-fallback")


def enrich_direct(spark: SparkSession, folder: str) -> DataFrame:
    """Direct enrichment from elements and an address search, upserted."""
    res = jobs.enrich_direct(all_work(spark, folder), _t(spark, folder, "profiles"), _t(spark, folder, "model_replies"))
    return merge.store_and_read(res.profiles, "profiles-direct")


def repair_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Poor addresses resolved from evidence or imputed, patched into a new table."""
    out = jobs.repair_addresses(
        _t(spark, folder, "profiles"), _t(spark, folder, "search_hits"), _t(spark, folder, "web_pages"),
        _t(spark, folder, "place_words"), "both",
    )
    return merge.store_and_read(out, "profiles-address-repair")


def repair_text(spark: SparkSession, folder: str) -> DataFrame:
    """Boilerplate and placeholders removed from stored text, patched into a new table."""
    return merge.store_and_read(jobs.repair_text(_t(spark, folder, "profiles")), "profiles-text-repair")


# Added jobs ----------------------------------------------------------------------


def enrichment_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The discovery search requests the queued enrichment emits for work
    items that have no answer yet: the outbound queue for the next run."""
    res = jobs.enrich_phased(
        all_work(spark, folder), _t(spark, folder, "profiles"), _t(spark, folder, "model_replies"), raw_companies(spark, folder)
    )
    return res.pending
