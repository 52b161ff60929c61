"""The network boundary: request tables out, response tables in.

Search and model calls happen outside Spark.  The jobs here build the
request rows (search strings, name aliases, pages to fetch, model prompts)
and turn the stored responses back into typed tables.  Responses are parsed
natively with ``try_parse_json`` into a VARIANT and read with
``try_variant_get``; a malformed response gives a row with a failure status,
never a failed job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.lexicon import CRAWL_PATHS
from ..functions.text import FULLWIDTH_DIGITS, ASCII_DIGITS, PY_WS, nz, site_key, trim_ws

STRUCTURED_KEYS = [
    "company_name", "address", "prefecture", "company_overview", "employees", "issues_hypothesis", "sources",
]


# Variant helpers -------------------------------------------------------------


def vget(v: Column, path: str, kind: str = "string") -> Column:
    return F.try_variant_get(v, path, kind)


def vtype(v: Column, path: str = "$") -> Column:
    """Type name of the value at ``path`` ('BIGINT', 'STRING', 'OBJECT<...>', ...)."""
    return F.schema_of_variant(vget(v, path, "variant"))


def is_object(v: Column) -> Column:
    return F.coalesce(vtype(v).startswith("OBJECT"), F.lit(False))


def whole_number(v: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON integer that fits a BIGINT."""
    return F.when(vtype(v, path) == "BIGINT", vget(v, path, "bigint"))


def string_at(v: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON string."""
    return F.when(vtype(v, path) == "STRING", vget(v, path, "string"))


def string_list(v: Column, path: str) -> Column:
    """The string elements of the array at ``path`` (others become NULL)."""
    arr = vget(v, path, "array<variant>")
    return F.transform(arr, lambda e: F.when(F.schema_of_variant(e) == "STRING", F.try_variant_get(e, "$", "string")))


def py_strip(c: Column) -> Column:
    return trim_ws(c, PY_WS)


def _replies(replies: DataFrame, kind: str) -> DataFrame:
    return replies.where(F.col("kind") == kind)


# Requests --------------------------------------------------------------------


def name_spellings(name: Column) -> Column:
    """The four spellings tried as aliases of a name; some may equal it."""
    return F.array(
        F.replace(name, F.lit("株式会社"), F.lit("")),
        F.replace(name, F.lit("有限会社"), F.lit("")),
        F.replace(F.replace(name, F.lit("（"), F.lit(" ")), F.lit("）"), F.lit("")),
        F.substring_index(name, "（", 1),
    )


def name_variants(company_lists: DataFrame) -> DataFrame:
    """Up to four search aliases per listed name: without 株式会社, without
    有限会社, with full-width brackets opened out, and cut at the first '（'.
    Aliases equal to the name or empty are dropped."""
    name = F.col("name")
    rows = company_lists.where(name.isNotNull() & (trim_ws(name, PY_WS) != "")).select(
        "list_file", "line_no", "name", F.posexplode(name_spellings(name)).alias("i", "alias")
    )
    return rows.where((F.col("alias") != F.col("name")) & (F.col("alias") != "")).select(
        "list_file", "line_no", "name", (F.col("i") + 1).cast("int").alias("variant_no"), "alias"
    )


NAME_VARIANTS_SQL = f"""
WITH r AS (
  SELECT list_file, line_no, name, unnest([
    replace(name, '株式会社', ''), replace(name, '有限会社', ''),
    replace(replace(name, '（', ' '), '）', ''), split_part(name, '（', 1)]) AS alias,
    unnest([1, 2, 3, 4]) AS variant_no
  FROM company_lists
  WHERE name IS NOT NULL AND regexp_replace(name, '^{PY_WS}+|{PY_WS}+$', '', 'g') <> ''
)
SELECT list_file, line_no, name, CAST(variant_no AS INTEGER) AS variant_no, alias FROM r
WHERE alias <> name AND alias <> ''
"""


def crawl_targets(profiles: DataFrame, paths: list[str] = CRAWL_PATHS) -> DataFrame:
    """The home page plus each likely profile path, per stored website
    (``CRAWL_PATHS``; ``CRAWL_PATHS_SHORT`` is the shorter list)."""
    urls = F.array(F.col("website"), *[F.concat(F.col("website"), F.lit(p)) for p in paths])
    return (
        profiles.where(F.col("website").isNotNull() & (F.col("website") != ""))
        .select("website", F.posexplode(urls).alias("target_rank", "url"))
        .withColumn("target_rank", F.col("target_rank").cast("int"))
    )


CRAWL_TARGETS_SQL = f"""
SELECT website, CAST(unnest(range({len(CRAWL_PATHS) + 1})) AS INTEGER) AS target_rank,
  unnest([website, {", ".join(f"website || '{p}'" for p in CRAWL_PATHS)}]) AS url
FROM profiles WHERE website IS NOT NULL AND website <> ''
"""


# Responses -------------------------------------------------------------------


def load_hits(replies: DataFrame) -> DataFrame:
    """Search responses flattened into ranked hits.

    A body with an array ``results`` gives (url, title); otherwise an array
    ``items`` gives (link, title, snippet).  Invalid bodies give no rows.
    """
    v = F.try_parse_json("body")
    res = F.try_variant_get(v, "$.results", "array<struct<url:string,title:string>>")
    items = F.try_variant_get(v, "$.items", "array<struct<link:string,title:string,snippet:string>>")
    as_hits = F.coalesce(
        F.when(res.isNotNull(), F.transform(res, lambda e: F.struct(e["url"].alias("url"), e["title"].alias("title"), F.lit(None).cast("string").alias("snippet")))),
        F.transform(items, lambda e: F.struct(e["link"].alias("url"), e["title"].alias("title"), e["snippet"].alias("snippet"))),
    )
    return (
        replies.where((F.col("kind") == "search") & (F.col("http_status") == 200))
        .select("reply_id", "website", "request_rank", F.posexplode(as_hits).alias("i", "h"))
        .select(
            "reply_id", "website", "request_rank", (F.col("i") + 1).cast("int").alias("hit_rank"),
            F.col("h.url").alias("url"), F.col("h.title").alias("title"), F.col("h.snippet").alias("snippet"),
        )
    )


LOAD_HITS_SQL = """
WITH r AS (
  SELECT reply_id, website, request_rank, body FROM model_replies
  WHERE kind = 'search' AND http_status = 200 AND body IS NOT NULL AND json_valid(body)
), a AS (
  SELECT *, CASE WHEN json_type(body, '$.results') = 'ARRAY' THEN 'r'
                 WHEN json_type(body, '$.items') = 'ARRAY' THEN 'i' END AS k FROM r
), e AS (
  SELECT reply_id, website, request_rank, k,
    CASE WHEN k = 'r' THEN json_extract(body, '$.results') ELSE json_extract(body, '$.items') END AS arr
  FROM a WHERE k IS NOT NULL
), x AS (
  SELECT reply_id, website, request_rank, k, arr, unnest(range(CAST(json_array_length(arr) AS BIGINT))) AS i FROM e
)
SELECT reply_id, website, request_rank, CAST(i + 1 AS INTEGER) AS hit_rank,
  CASE WHEN k = 'r' THEN json_extract_string(arr, '$[' || i || '].url') ELSE json_extract_string(arr, '$[' || i || '].link') END AS url,
  json_extract_string(arr, '$[' || i || '].title') AS title,
  CASE WHEN k = 'r' THEN NULL ELSE json_extract_string(arr, '$[' || i || '].snippet') END AS snippet
FROM x
"""


def message_content(body: str = "body") -> Column:
    """``choices[0].message.content`` of a chat-style response body."""
    return vget(F.try_parse_json(body), "$.choices[0].message.content")


def _candidate_text(body: str = "body") -> Column:
    """``candidates[0].content.parts[0].text`` of a generate-style body."""
    return vget(F.try_parse_json(body), "$.candidates[0].content.parts[0].text")


def load_structured_profiles(replies: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Structured answers as profile rows, with the reply's columns named in
    ``keep``; ``ok`` needs all seven keys."""
    rows = _replies(replies, "structured").select(
        "reply_id", "website", "http_status", message_content().alias("content"), *keep
    ).withColumn("cv", F.try_parse_json("content"))
    cv = F.col("cv")
    keys = F.json_object_keys("content")
    has_all = F.size(F.array_except(F.array(*[F.lit(k) for k in STRUCTURED_KEYS]), keys)) == 0
    ok = F.coalesce((F.col("http_status") == 200) & is_object(cv) & has_all, F.lit(False))
    issue = string_at(cv, "$.issues_hypothesis")

    def when_ok(c: Column) -> Column:
        return F.when(ok, c)

    return rows.select(
        "reply_id",
        "website",
        F.when(ok, F.lit("ok")).otherwise(F.lit("parse_error")).alias("status"),
        when_ok(vget(cv, "$.company_name")).alias("name"),
        when_ok(vget(cv, "$.address")).alias("hq_address_raw"),
        when_ok(vget(cv, "$.prefecture")).alias("prefecture_name"),
        when_ok(vget(cv, "$.company_overview")).alias("overview_text"),
        when_ok(whole_number(cv, "$.employees")).alias("employee_count"),
        when_ok(
            F.when(F.coalesce(issue != "", F.lit(False)), F.array(issue)).otherwise(F.array().cast("array<string>"))
        ).alias("pain_hypotheses"),
        *keep,
    )


LOAD_STRUCTURED_PROFILES_SQL = f"""
WITH r AS (
  SELECT reply_id, website, http_status,
    CASE WHEN json_valid(body) THEN json_extract_string(body, '$.choices[0].message.content') END AS c
  FROM model_replies WHERE kind = 'structured'
), k AS (
  SELECT *, coalesce(http_status = 200 AND CASE WHEN json_valid(c) THEN json_type(c) = 'OBJECT'
    AND list_has_all(json_keys(c), {STRUCTURED_KEYS}) END, false) AS ok FROM r
)
SELECT reply_id, website, CASE WHEN ok THEN 'ok' ELSE 'parse_error' END AS status,
  CASE WHEN ok THEN json_extract_string(c, '$.company_name') END AS name,
  CASE WHEN ok THEN json_extract_string(c, '$.address') END AS hq_address_raw,
  CASE WHEN ok THEN json_extract_string(c, '$.prefecture') END AS prefecture_name,
  CASE WHEN ok THEN json_extract_string(c, '$.company_overview') END AS overview_text,
  CASE WHEN ok AND json_type(c, '$.employees') = 'BIGINT' THEN CAST(json_extract(c, '$.employees') AS BIGINT)
       WHEN ok AND json_type(c, '$.employees') = 'UBIGINT' AND TRY_CAST(json_extract_string(c, '$.employees') AS BIGINT) IS NOT NULL
         THEN CAST(json_extract_string(c, '$.employees') AS BIGINT) END AS employee_count,
  CASE WHEN NOT ok THEN NULL
       WHEN json_type(c, '$.issues_hypothesis') = 'VARCHAR' AND json_extract_string(c, '$.issues_hypothesis') <> ''
         THEN [json_extract_string(c, '$.issues_hypothesis')]
       ELSE [] END AS pain_hypotheses
FROM k
"""


def unfence(text: Column) -> Column:
    """Strip a surrounding ```json ... ``` or ``` ... ``` fence, then trim."""
    n = F.length(text)
    inner_json = text.substr(F.lit(8), F.greatest(n - 10, F.lit(0)))
    inner = text.substr(F.lit(4), F.greatest(n - 6, F.lit(0)))
    fenced_json = text.startswith("```json") & text.endswith("```") & (n >= 10)
    fenced = text.startswith("```") & text.endswith("```") & (n >= 6)
    out = F.when(fenced_json, inner_json).when(fenced, inner).otherwise(text)
    return py_strip(out)


PAGE_STRING_FIELDS = ["overview_text", "services_text", "products_text", "hq_address_raw", "prefecture_name"]


def load_page_profiles(replies: DataFrame, profiles: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Page-extraction answers as profile fields, with the reply's columns named
    in ``keep``; failures give an empty record.  A missing legal name falls back
    to the stored company name."""
    rows = (
        _replies(replies, "page")
        .select("reply_id", "website", "http_status", _candidate_text().alias("__t"), *keep)
        .withColumn("pv", F.try_parse_json(unfence(F.col("__t"))))
    )
    names = profiles.select(F.col("website").alias("__w"), F.col("name").alias("__name"))
    rows = rows.join(names, rows["website"] == names["__w"], "left")
    pv = F.col("pv")
    ok = F.coalesce((F.col("http_status") == 200) & is_object(pv), F.lit(False))
    legal = vget(pv, "$.name_legal")
    legal = F.when(legal.isNull() | (legal == ""), F.col("__name")).otherwise(legal)
    hyps = F.coalesce(vget(pv, "$.pain_hypotheses", "array<string>"), F.array().cast("array<string>"))
    return rows.select(
        "reply_id",
        "website",
        ok.alias("parsed"),
        F.when(ok, legal).otherwise(F.lit("")).alias("name_legal"),
        *[F.when(ok, vget(pv, f"$.{c}")).otherwise(F.lit("")).alias(c) for c in PAGE_STRING_FIELDS],
        F.when(ok, whole_number(pv, "$.employee_count")).alias("employee_count"),
        F.when(ok, hyps).otherwise(F.array().cast("array<string>")).alias("pain_hypotheses"),
        *keep,
    )


def _py_strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{PY_WS}+|{PY_WS}+$', '', 'g')"


LOAD_PAGE_PROFILES_SQL = f"""
WITH r AS (
  SELECT m.reply_id, m.website, m.http_status, p.name AS pname,
    CASE WHEN json_valid(m.body) THEN json_extract_string(m.body, '$.candidates[0].content.parts[0].text') END AS t
  FROM model_replies m LEFT JOIN profiles p ON p.website = m.website
  WHERE m.kind = 'page'
), u AS (
  SELECT *, {_py_strip_sql('''CASE WHEN starts_with(t, '```json') AND ends_with(t, '```') AND length(t) >= 10 THEN substring(t, 8, length(t) - 10)
         WHEN starts_with(t, '```') AND ends_with(t, '```') AND length(t) >= 6 THEN substring(t, 4, length(t) - 6)
         ELSE t END''')} AS j FROM r
), k AS (
  SELECT *, coalesce(http_status = 200 AND CASE WHEN json_valid(j) THEN json_type(j) = 'OBJECT' END, false) AS ok FROM u
)
SELECT reply_id, website, ok AS parsed,
  CASE WHEN NOT ok THEN '' WHEN coalesce(json_extract_string(j, '$.name_legal'), '') = '' THEN pname
       ELSE json_extract_string(j, '$.name_legal') END AS name_legal,
  {", ".join(f"CASE WHEN ok THEN json_extract_string(j, '$.{c}') ELSE '' END AS {c}" for c in PAGE_STRING_FIELDS)},
  CASE WHEN ok AND json_type(j, '$.employee_count') = 'BIGINT' THEN CAST(json_extract(j, '$.employee_count') AS BIGINT)
       WHEN ok AND json_type(j, '$.employee_count') = 'UBIGINT' THEN TRY_CAST(json_extract_string(j, '$.employee_count') AS BIGINT)
       END AS employee_count,
  CASE WHEN ok AND json_type(j, '$.pain_hypotheses') = 'ARRAY'
       THEN CAST(json_extract(j, '$.pain_hypotheses') AS VARCHAR[]) ELSE [] END AS pain_hypotheses
FROM k
"""


def _int_text(v: Column, path: str, drop_commas: bool = False) -> Column:
    """A JSON integer, or a JSON string holding one (Python ``int(str)``)."""
    s = vget(v, path)
    if drop_commas:
        s = F.replace(s, F.lit(","), F.lit(""))
    s = F.translate(py_strip(s), FULLWIDTH_DIGITS, ASCII_DIGITS)
    from_text = F.when(s.rlike(r"^[+-]?[0-9]{1,18}$"), s.cast("bigint"))
    t = vtype(v, path)
    return F.when(t == "BIGINT", vget(v, path, "bigint")).when(t == "STRING", from_text)


def _first_clean(v: Column, path: str, k: int = 5) -> Column:
    """The first ``k`` elements, then the non-blank strings, stripped."""
    arr = F.slice(string_list(v, path), 1, k)
    return F.filter(F.transform(arr, py_strip), lambda e: e.isNotNull() & (e != ""))


def load_detailed_facts(replies: DataFrame, as_of: dt.datetime = dt.datetime(2026, 6, 29)) -> DataFrame:
    """Detailed-extraction answers embedded in prose as typed facts.

    The JSON object runs from the first '{' to the last '}' of the answer
    text.  Headcounts lose commas, founding years must lie in 1800..the year
    of ``as_of``, lists keep their first five non-blank items, and the
    description and features are cut to 500 and 200 characters.
    """
    text = _candidate_text()
    start = F.instr(text, "{")
    last = F.length(text) - F.instr(F.reverse(text), "}") + 1
    obj = F.when((start > 0) & (F.instr(text, "}") > 0) & (last >= start), text.substr(start, last - start + 1))
    rows = (
        replies.where((F.col("kind") == "detailed") & (F.col("http_status") == 200))
        .select("reply_id", "website", F.try_parse_json(obj).alias("dv"))
    )
    dv = F.col("dv")
    ok = is_object(dv)
    year = _int_text(dv, "$.founded_year")
    cap = string_at(dv, "$.capital")

    def w(c: Column) -> Column:
        return F.when(ok, c)

    return rows.select(
        "reply_id",
        "website",
        ok.alias("parsed"),
        w(vget(dv, "$.address_info.prefecture")).alias("prefecture"),
        w(vget(dv, "$.address_info.address")).alias("address"),
        w(vget(dv, "$.address_info.postal_code")).alias("postal_code"),
        w(_int_text(dv, "$.employee_count", drop_commas=True)).alias("employee_count"),
        w(F.when(year.between(1800, as_of.year), year).cast("int")).alias("founded_year"),
        w(py_strip(cap)).alias("capital"),
        w(_first_clean(dv, "$.services")).alias("services"),
        w(_first_clean(dv, "$.products")).alias("products"),
        w(py_strip(string_at(dv, "$.business_description")).substr(1, 500)).alias("description"),
        w(py_strip(string_at(dv, "$.company_features")).substr(1, 200)).alias("features"),
    )


SYNTH_TEXT_FIELDS = ["hq_address_raw", "prefecture_name", "overview_text"]


def _text_or_lines(v: Column, path: str) -> Column:
    """A string, or a list of strings joined with LF."""
    t = vtype(v, path)
    return F.when(t == "STRING", vget(v, path)).when(
        t.startswith("ARRAY"), F.array_join(string_list(v, path), "\n")
    )


def load_synthesized_profiles(replies: DataFrame, profiles: DataFrame) -> DataFrame:
    """Synthesis answers as full profile rows.

    Name and industry come from the answer or, when absent or blank, from the
    stored profile of the same website.  Text is trimmed, offerings given as
    lists are joined with line breaks and blank hypotheses are dropped.
    Failed answers are ``parse_error`` rows with NULL fields.
    """
    rows = _replies(replies, "synthesis").select(
        "reply_id", "website", "http_status", F.try_parse_json(message_content()).alias("sv")
    )
    known = profiles.select(F.col("website").alias("__w"), F.col("name").alias("__name"), F.col("industry").alias("__ind"))
    rows = rows.join(known, rows["website"] == known["__w"], "left")
    sv = F.col("sv")
    ok = F.coalesce((F.col("http_status") == 200) & is_object(sv), F.lit(False))

    def ident(path: str, fallback: str) -> Column:
        given = py_strip(vget(sv, path))
        return F.when(given.isNull() | (given == ""), F.col(fallback)).otherwise(given)

    def w(c: Column) -> Column:
        return F.when(ok, c)

    hyps = F.filter(string_list(sv, "$.pain_hypotheses"), lambda h: h.isNotNull() & (py_strip(h) != ""))
    return rows.select(
        "reply_id",
        "website",
        F.when(ok, F.lit("ok")).otherwise(F.lit("parse_error")).alias("status"),
        w(ident("$.name", "__name")).alias("name"),
        w(ident("$.industry", "__ind")).alias("industry"),
        *[w(py_strip(vget(sv, f"$.{c}"))).alias(c) for c in SYNTH_TEXT_FIELDS],
        w(py_strip(_text_or_lines(sv, "$.services_text"))).alias("services_text"),
        w(py_strip(_text_or_lines(sv, "$.products_text"))).alias("products_text"),
        w(hyps).alias("pain_hypotheses"),
        w(whole_number(sv, "$.employee_count")).alias("employee_count"),
    )


def format_offerings(facts: DataFrame, cap: int = 7) -> DataFrame:
    """Service and product lists as bullet text, first ``cap`` non-blank items."""

    def bullets(c: str) -> Column:
        items = F.slice(F.filter(F.transform(F.coalesce(F.col(c), F.array().cast("array<string>")), py_strip), lambda e: e != ""), 1, cap)
        marked = F.transform(items, lambda e: F.when(e.startswith("・"), e).otherwise(F.concat(F.lit("・"), e)))
        return F.array_join(marked, "\n")

    return facts.select("reply_id", bullets("services").alias("services_text"), bullets("products").alias("products_text"))


def load_elements(replies: DataFrame) -> DataFrame:
    """Element-extraction answers as nine fields (eight lists and a
    description).  Answers that are not a JSON object fall back to labelled
    lines: '所在地:' gives the address line, '従業員数:' the headcount mention
    and 'サービス:' the services, split on '、'."""
    rows = replies.where((F.col("kind") == "elements") & (F.col("http_status") == 200)).select(
        "reply_id", "website", message_content().alias("content")
    )
    ev = F.try_parse_json("content")
    ok = is_object(ev)
    empty = F.array().cast("array<string>")

    def lst(key: str) -> Column:
        return F.coalesce(F.filter(string_list(ev, f"$.{key}"), lambda e: e.isNotNull()), empty)

    def labelled(label: str) -> Column:
        return F.regexp_extract(nz("content"), f"(?m)^{label}[:：]\\s*(.+)$", 1)

    def one(c: Column) -> Column:
        return F.when(c != "", F.array(c)).otherwise(empty)

    services_line = labelled("サービス")
    fb_services = F.when(services_line != "", F.filter(F.split(services_line, "[、,，]"), lambda e: e != "")).otherwise(empty)
    lists = ["address_lines", "employee_mentions", "service_heads", "product_heads", "news_headlines",
             "business_details", "company_features", "tech_stack"]
    fallback = {
        "address_lines": one(labelled("所在地")),
        "employee_mentions": one(labelled("従業員数")),
        "service_heads": fb_services,
    }
    return rows.select(
        "reply_id",
        "website",
        F.when(ok, F.lit("json")).otherwise(F.lit("labelled")).alias("source"),
        *[F.when(ok, lst(k)).otherwise(fallback.get(k, empty)).alias(k) for k in lists],
        F.when(ok, vget(ev, "$.company_description")).alias("company_description"),
    )


def _int_text_sql(j: str, path: str, drop_commas: bool = False) -> str:
    s = f"json_extract_string({j}, '{path}')"
    if drop_commas:
        s = f"replace({s}, ',', '')"
    s = f"translate({_py_strip_sql(s)}, '{FULLWIDTH_DIGITS}', '{ASCII_DIGITS}')"
    return (
        f"(CASE WHEN json_type({j}, '{path}') = 'BIGINT' THEN CAST(json_extract({j}, '{path}') AS BIGINT) "
        f"WHEN json_type({j}, '{path}') = 'UBIGINT' THEN TRY_CAST(json_extract_string({j}, '{path}') AS BIGINT) "
        f"WHEN json_type({j}, '{path}') = 'VARCHAR' AND regexp_matches({s}, '^[+-]?[0-9]{{1,18}}$') THEN CAST({s} AS BIGINT) END)"
    )


def _first_clean_sql(j: str, path: str) -> str:
    return (
        f"list_filter(list_transform(((CASE WHEN json_type({j}, '{path}') = 'ARRAY' THEN json_extract({j}, '{path}') END)::JSON[])[1:5], "
        f"lambda e: CASE WHEN json_type(e) = 'VARCHAR' THEN {_py_strip_sql('json_extract_string(e, ' + chr(39) + '$' + chr(39) + ')')} END), "
        f"lambda e: e IS NOT NULL AND e <> '')"
    )


def _str_sql(j: str, path: str) -> str:
    return f"(CASE WHEN json_type({j}, '{path}') = 'VARCHAR' THEN json_extract_string({j}, '{path}') END)"


LOAD_DETAILED_FACTS_SQL = f"""
WITH r AS (
  SELECT reply_id, website,
    CASE WHEN json_valid(body) THEN json_extract_string(body, '$.candidates[0].content.parts[0].text') END AS t
  FROM model_replies WHERE kind = 'detailed' AND http_status = 200
), o AS (
  SELECT *, CASE WHEN strpos(t, '{{') > 0 AND strpos(t, '}}') > 0
      AND length(t) - strpos(reverse(t), '}}') + 1 >= strpos(t, '{{')
    THEN substring(t, strpos(t, '{{'), length(t) - strpos(reverse(t), '}}') + 2 - strpos(t, '{{')) END AS j FROM r
), k AS (SELECT *, coalesce(CASE WHEN json_valid(j) THEN json_type(j) = 'OBJECT' END, false) AS ok FROM o)
SELECT reply_id, website, ok AS parsed,
  CASE WHEN ok THEN json_extract_string(j, '$.address_info.prefecture') END AS prefecture,
  CASE WHEN ok THEN json_extract_string(j, '$.address_info.address') END AS address,
  CASE WHEN ok THEN json_extract_string(j, '$.address_info.postal_code') END AS postal_code,
  CASE WHEN ok THEN {_int_text_sql('j', '$.employee_count', True)} END AS employee_count,
  CASE WHEN ok AND {_int_text_sql('j', '$.founded_year')} BETWEEN 1800 AND 2026 THEN CAST({_int_text_sql('j', '$.founded_year')} AS INTEGER) END AS founded_year,
  CASE WHEN ok THEN {_py_strip_sql(_str_sql('j', '$.capital'))} END AS capital,
  CASE WHEN ok THEN {_first_clean_sql('j', '$.services')} END AS services,
  CASE WHEN ok THEN {_first_clean_sql('j', '$.products')} END AS products,
  CASE WHEN ok THEN substring({_py_strip_sql(_str_sql('j', '$.business_description'))}, 1, 500) END AS description,
  CASE WHEN ok THEN substring({_py_strip_sql(_str_sql('j', '$.company_features'))}, 1, 200) END AS features
FROM k
"""


# Search strings ----------------------------------------------------------------

# Search-string template sets, in query order.  {name} is the company name,
# {host} the website host, {website} the website as listed, {pref} the listed
# prefecture (or 'unknown'), {industry} the industry, {kw} an industry
# keyword.  An entry is a template, or a pair (template when the company has
# a website, template otherwise or None).  Templates with site: are dropped
# for companies without a website.
SEARCH_TEMPLATES: dict[str, list] = {
    "discover": [("site:{host} (会社概要 OR 事業内容 OR 製品情報 OR お知らせ OR 特定商取引)", '"{name}" {industry} 公式サイト')],
    "profile": ["site:{host} 会社概要", '"{name}" 会社概要', '"{name}" 従業員数 設立', '"{name}" 事業内容'],
    "address": ["site:{host} 所在地", "site:{host} 〒", '"{name}" 本社 〒', '"{name}" 本店所在地'],
    "address_wide": [
        "site:{host} 所在地", "site:{host} アクセス", '"{name}" 本社 〒', '"{name}" 本店所在地', '"{name}" 地図', '"{name}" 登記 住所',
    ],
    "address_plain": [("site:{host} 所在地", "{name} 所在地"), "{name} 本社 〒"],
    "address_model": ["{name} {industry} 本社の住所", "{name} 〒"],
    "address_quick": ['"{name}" 〒'],
    "english": ['"{name}" company profile', '"{name}" head office address'],
    "news": ['"{name}" お知らせ', '"{name}" 新製品 OR 新サービス', '"{name}" 業務提携'],
    # One query per keyword, for the listed industries only.
    "industry": ['"{name}" {kw} 所在地'],
}
# Industry keywords for the ``industry`` set.
INDUSTRY_SEARCH_KEYWORDS = {
    "人材業界": ["人材紹介", "人材派遣", "求人"],
    "通信業界": ["回線", "携帯", "ネットワーク工事"],
    "製造業界": ["工場", "部品", "加工"],
    "建設・建築": ["施工", "工務店"],
}


def _fill(template: str, values: dict) -> Column:
    """A template with {key} placeholders as a ``format_string`` column."""
    parts, args = [], []
    for chunk in template.replace("{", "\x00{").split("\x00"):
        if chunk.startswith("{") and "}" in chunk:
            key, rest = chunk[1:].split("}", 1)
            parts.append("%s" + rest.replace("%", "%%"))
            args.append(values[key])
        else:
            parts.append(chunk.replace("%", "%%"))
    return F.format_string("".join(parts), *args) if args else F.lit(template)


def search_requests(companies: DataFrame, template_set: str = "address") -> DataFrame:
    """Ordered search strings per company under a template set."""
    website = nz("website")
    host = F.lower(F.substring_index(F.regexp_replace(website, r"^[A-Za-z][A-Za-z0-9+.\-]*://", ""), "/", 1))
    pref = F.when(nz("prefecture") == "", F.lit("unknown")).otherwise(F.col("prefecture"))
    has_site = trim_ws(website, PY_WS) != ""
    values = {"name": nz("name"), "host": host, "website": website, "pref": pref, "industry": nz("industry")}
    queries = []
    if template_set == "industry":
        kws = F.create_map(*[x for k, v in INDUSTRY_SEARCH_KEYWORDS.items() for x in (F.lit(k), F.array(*[F.lit(w) for w in v]))])
        words = F.coalesce(F.element_at(kws, nz("industry")), F.array().cast("array<string>"))
        rows = companies.select("website", "name", "industry", F.posexplode(words).alias("i", "kw"))
        q = _fill(SEARCH_TEMPLATES["industry"][0], {**values, "kw": F.col("kw")})
        return rows.select("website", "name", F.lit(template_set).alias("template_set"), (F.col("i") + 1).cast("int").alias("query_rank"), q.alias("query"))
    for entry in SEARCH_TEMPLATES[template_set]:
        if isinstance(entry, tuple):
            with_site, without = entry
            q = F.when(has_site, _fill(with_site, values))
            if without is not None:
                q = q.otherwise(_fill(without, values))
        else:
            q = _fill(entry, values)
            if entry.startswith("site:"):
                q = F.when(has_site, q)
        queries.append(q)
    rows = companies.select("website", "name", F.posexplode(F.array(*queries)).alias("i", "query"))
    kept = rows.where(F.col("query").isNotNull())
    return kept.select("website", "name", F.lit(template_set).alias("template_set"), (F.col("i") + 1).cast("int").alias("query_rank"), "query")


# Model prompts -------------------------------------------------------------------

# Prompt template for extracting a company profile from page text (our own
# wording).  %1$s name, %2$s industry, %3$s evidence JSON, %4$s page text.
PROFILE_PROMPT = (
    "次の資料から企業「%1$s」（業種: %2$s）の情報を整理し、JSONだけを返してください。"
    "キー: name_legal, overview_text, services_text, products_text, employee_count, "
    "employee_count_source_url, hq_address_raw, prefecture_name, inquiry_url, pain_hypotheses。"
    "資料にない値は null にしてください。\n\n# 収集済みの手がかり\n%3$s\n\n# ページ本文\n%4$s"
)


def model_requests(companies: DataFrame, evidence: DataFrame, min_chars: int = 100, max_chars: int = 30_000) -> DataFrame:
    """One prompt per company with enough page text: its name, industry,
    evidence as JSON and its page text cut to ``max_chars``.  Companies
    whose text is under ``min_chars`` get no request."""
    e = evidence.select(
        site_key("website").alias("__k"), F.col("page_text").alias("__text"), F.col("facts").alias("__facts")
    ).dropDuplicates(["__k"])
    j = companies.withColumn("__k", site_key("website")).join(e, "__k", "inner")
    text = F.coalesce(F.col("__text"), F.lit(""))
    prompt = F.format_string(
        PROFILE_PROMPT, nz("name"), nz("industry"), F.coalesce(F.to_json("__facts"), F.lit("{}")), text.substr(1, max_chars)
    )
    return j.where(F.length(text) >= min_chars).select("website", "name", F.length(text).alias("text_chars"), prompt.alias("prompt"))


def _lines_sql(j: str, path: str) -> str:
    arr = (
        f"list_filter(list_transform(CAST(json_extract({j}, '{path}') AS JSON[]), "
        f"lambda e: CASE WHEN json_type(e) = 'VARCHAR' THEN json_extract_string(e, '$') END), lambda x: x IS NOT NULL)"
    )
    return (
        f"(CASE WHEN json_type({j}, '{path}') = 'VARCHAR' THEN json_extract_string({j}, '{path}') "
        f"WHEN json_type({j}, '{path}') = 'ARRAY' THEN array_to_string({arr}, chr(10)) END)"
    )


def _ident_sql(j: str, key: str, fallback: str) -> str:
    v = _py_strip_sql(f"json_extract_string({j}, '$.{key}')")
    return f"(CASE WHEN coalesce({v}, '') = '' THEN {fallback} ELSE {v} END)"


LOAD_SYNTHESIZED_PROFILES_SQL = f"""
WITH r AS (
  SELECT m.reply_id, m.website, m.http_status, p.name AS pname, p.industry AS pind,
    CASE WHEN json_valid(m.body) THEN json_extract_string(m.body, '$.choices[0].message.content') END AS c
  FROM model_replies m LEFT JOIN profiles p ON p.website = m.website
  WHERE m.kind = 'synthesis'
), k AS (
  SELECT *, coalesce(http_status = 200 AND CASE WHEN json_valid(c) THEN json_type(c) = 'OBJECT' END, false) AS ok FROM r
)
SELECT reply_id, website, CASE WHEN ok THEN 'ok' ELSE 'parse_error' END AS status,
  CASE WHEN ok THEN {_ident_sql('c', 'name', 'pname')} END AS name,
  CASE WHEN ok THEN {_ident_sql('c', 'industry', 'pind')} END AS industry,
  {", ".join(f"CASE WHEN ok THEN {_py_strip_sql(f'json_extract_string(c, {chr(39)}$.{f}{chr(39)})')} END AS {f}" for f in SYNTH_TEXT_FIELDS)},
  CASE WHEN ok THEN {_py_strip_sql(_lines_sql('c', '$.services_text'))} END AS services_text,
  CASE WHEN ok THEN {_py_strip_sql(_lines_sql('c', '$.products_text'))} END AS products_text,
  CASE WHEN ok AND json_type(c, '$.pain_hypotheses') = 'ARRAY' THEN list_filter(
      list_transform(CAST(json_extract(c, '$.pain_hypotheses') AS JSON[]),
        lambda e: CASE WHEN json_type(e) = 'VARCHAR' THEN json_extract_string(e, '$') END),
      lambda h: h IS NOT NULL AND {_py_strip_sql('h')} <> '') END AS pain_hypotheses,
  CASE WHEN ok AND json_type(c, '$.employee_count') = 'BIGINT' THEN CAST(json_extract(c, '$.employee_count') AS BIGINT)
       WHEN ok AND json_type(c, '$.employee_count') = 'UBIGINT' THEN TRY_CAST(json_extract_string(c, '$.employee_count') AS BIGINT)
       END AS employee_count
FROM k
"""


def _bullets_sql(col: str) -> str:
    items = f"list_filter(list_transform(coalesce({col}, []), lambda e: {_py_strip_sql('e')}), lambda e: e <> '')[1:7]"
    return f"array_to_string(list_transform({items}, lambda e: CASE WHEN starts_with(e, '・') THEN e ELSE '・' || e END), chr(10))"


FORMAT_OFFERINGS_SQL = f"""
WITH d AS ({LOAD_DETAILED_FACTS_SQL})
SELECT reply_id, coalesce({_bullets_sql('services')}, '') AS services_text, coalesce({_bullets_sql('products')}, '') AS products_text FROM d
"""
