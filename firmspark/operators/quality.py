"""Profile quality: normalising, validating and tagging stored profiles.

Every rule is a native column expression evaluated row by row inside one
projection, so these jobs are narrow (no shuffle) and scale with the number
of input partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.lexicon import ADDRESS_REJECT_WORDS, JP_SECOND_LEVEL, NAME_FORBIDDEN, PREFECTURES
from ..functions.text import (
    ASCII_DIGITS,
    FULLWIDTH_DIGITS,
    PY_WS,
    WS_JA,
    WS_UNICODE,
    apex_of,
    canonical_website,
    clean_text,
    collapse_ws,
    contains_any,
    host_of,
    is_blank,
    nz,
    prefecture_in,
    trim_ws,
)
from .selection import poor_address

PROFILE_TEXT_FIELDS = [
    "name", "name_legal", "industry", "hq_address_raw", "prefecture_name",
    "overview_text", "services_text", "products_text", "personalization_notes",
]


# Normalising -----------------------------------------------------------------


def normalize_profiles(profiles: DataFrame) -> DataFrame:
    """Clean the text fields and hypotheses, canonicalise the website.

    Text loses tags and control characters and has its white space collapsed;
    blank hypotheses are dropped.  The website gets an ``https://`` scheme
    when it has no (lower-case) http scheme, loses one trailing slash and is
    lower-cased.  ``source_website`` keeps the stored key.
    """
    cols = {c: clean_text(c) for c in PROFILE_TEXT_FIELDS}
    hyps = F.filter(F.transform("pain_hypotheses", lambda h: clean_text(h)), lambda h: h != F.lit(""))
    return profiles.select(
        canonical_website("website", case_sensitive_scheme=True).alias("website"),
        *[cols[c].alias(c) for c in PROFILE_TEXT_FIELDS[:8]],
        hyps.alias("pain_hypotheses"),
        cols["personalization_notes"].alias("personalization_notes"),
        F.col("employee_count"),
        F.col("website").alias("source_website"),
    )


_TAG = r"<[^>]+>"
_CTRL = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x7F]"
_WS_SQL = "[ \\t\\n\\x0B\\f\\r　]"

def clean_text_sql(expr: str) -> str:
    """DuckDB form of :func:`clean_text`, for the SQL cross-checks."""
    s = f"regexp_replace({expr}, '{_TAG}', '', 'g')"
    s = f"regexp_replace({s}, '{_CTRL}', '', 'g')"
    s = f"regexp_replace({s}, '{_WS_SQL}+', ' ', 'g')"
    return f"regexp_replace({s}, '^ +| +$', '', 'g')"


NORMALIZE_PROFILES_SQL = f"""
WITH c AS (
  SELECT *, regexp_replace(website, '^{_WS_SQL}+|{_WS_SQL}+$', '', 'g') AS w FROM profiles
)
SELECT
  lower(regexp_replace(CASE WHEN starts_with(w, 'http://') OR starts_with(w, 'https://') THEN w ELSE 'https://' || w END, '/$', '')) AS website,
  {", ".join(f"{clean_text_sql(c)} AS {c}" for c in PROFILE_TEXT_FIELDS[:8])},
  list_filter(list_transform(pain_hypotheses, lambda h: {clean_text_sql("h")}), lambda h: h <> '') AS pain_hypotheses,
  {clean_text_sql("personalization_notes")} AS personalization_notes,
  employee_count,
  website AS source_website
FROM c
"""


# Validating ------------------------------------------------------------------

PROFILE_RULES = [
    "website", "name", "industry", "employee_count", "overview_text",
    "services_text", "products_text", "pain_hypotheses", "personalization_notes",
]


def _py_blank(c: Column) -> Column:
    """NULL or empty after stripping white space (Python's ``str.strip``)."""
    return is_blank(c, PY_WS)


def _len_ok(c: Column, most: int) -> Column:
    """NULL, '' or at most ``most`` code points."""
    return c.isNull() | (F.length(c) <= most)


def website_valid(c: Column) -> Column:
    """http or https scheme (any case) and a host part holding a dot."""
    netloc = F.regexp_extract(c, r"^(?i)https?://([^/?#]*)", 1)
    return F.coalesce(c.rlike(r"^(?i)https?://") & netloc.contains("."), F.lit(False))


def profile_rule_checks(
    forbidden: list[str] = NAME_FORBIDDEN,
    overview_range: tuple[int, int] = (300, 500),
) -> list[tuple[str, Column]]:
    """(rule name, valid) for the nine rules that apply to stored profiles,
    in error order."""
    name, ind, emp = F.col("name"), F.col("industry"), F.col("employee_count")
    ov = F.col("overview_text")
    hyps = F.col("pain_hypotheses")
    lo, hi = overview_range
    checks = [
        ("website", website_valid(F.col("website"))),
        ("name", ~_py_blank(name) & (F.length(name) <= 200) & ~contains_any(name, forbidden)),
        ("industry", ~_py_blank(ind) & (F.length(ind) <= 100)),
        ("employee_count", emp.isNull() | emp.between(0, 100_000_000)),
        ("overview_text", ~_py_blank(ov) & F.length(ov).between(lo, hi)),
        ("services_text", _len_ok(F.col("services_text"), 1000)),
        ("products_text", _len_ok(F.col("products_text"), 1000)),
        (
            "pain_hypotheses",
            F.size(hyps).between(3, 5)
            & F.forall(hyps, lambda h: h.isNotNull() & ~_py_blank(h) & (F.length(h) <= 120)),
        ),
        ("personalization_notes", _len_ok(F.col("personalization_notes"), 500)),
    ]
    return [(n, F.coalesce(v, F.lit(False))) for n, v in checks]


def profile_errors(**kw) -> Column:
    """Names of the failed rules, in rule order."""
    return F.filter(
        F.array(*[F.when(~ok, F.lit(n)) for n, ok in profile_rule_checks(**kw)]),
        lambda x: x.isNotNull(),
    )


def validate_profiles(profiles: DataFrame, **kw) -> DataFrame:
    """Validity and the ordered list of failed rules of each profile."""
    return profiles.select("website", profile_errors(**kw).alias("errors")).select(
        "website", (F.size("errors") == 0).alias("is_valid"), "errors"
    )


# What to tell someone who corrects a field by hand.
FIELD_MESSAGES = {
    "website": "Invalid URL format",
    "name": "Invalid company name",
    "industry": "Invalid industry",
    "employee_count": "Invalid employee count",
    "overview_text": "Invalid overview text length",
    "pain_hypotheses": "Invalid pain hypotheses count or format",
}


def profile_field_errors(profiles: DataFrame) -> DataFrame:
    """One row per profile and failed field that has a message; profiles
    without failures give none."""
    messages = F.create_map(*[F.lit(x) for pair in FIELD_MESSAGES.items() for x in pair])
    failed = profiles.select("website", F.explode(profile_errors()).alias("field"))
    return failed.where(F.col("field").isin(*FIELD_MESSAGES)).select("website", "field", messages[F.col("field")].alias("error"))


_PY_WS_SQL = "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"

VALIDATE_PROFILES_SQL = f"""
WITH r AS (
  SELECT website, [
    CASE WHEN coalesce(regexp_matches(website, '^(?i)https?://') AND contains(regexp_extract(website, '^(?i)https?://([^/?#]*)', 1), '.'), false) THEN NULL ELSE 'website' END,
    CASE WHEN coalesce(regexp_replace(name, '^{_PY_WS_SQL}+|{_PY_WS_SQL}+$', '', 'g') <> '' AND length(name) <= 200
              AND NOT regexp_matches(name, '[<>"''&\\n\\r\\t]'), false) THEN NULL ELSE 'name' END,
    CASE WHEN coalesce(regexp_replace(industry, '^{_PY_WS_SQL}+|{_PY_WS_SQL}+$', '', 'g') <> '' AND length(industry) <= 100, false) THEN NULL ELSE 'industry' END,
    CASE WHEN employee_count IS NULL OR employee_count BETWEEN 0 AND 100000000 THEN NULL ELSE 'employee_count' END,
    CASE WHEN coalesce(regexp_replace(overview_text, '^{_PY_WS_SQL}+|{_PY_WS_SQL}+$', '', 'g') <> '' AND length(overview_text) BETWEEN 300 AND 500, false) THEN NULL ELSE 'overview_text' END,
    CASE WHEN services_text IS NULL OR length(services_text) <= 1000 THEN NULL ELSE 'services_text' END,
    CASE WHEN products_text IS NULL OR length(products_text) <= 1000 THEN NULL ELSE 'products_text' END,
    CASE WHEN coalesce(len(pain_hypotheses) BETWEEN 3 AND 5 AND list_bool_and(list_transform(pain_hypotheses,
              lambda h: coalesce(regexp_replace(h, '^{_PY_WS_SQL}+|{_PY_WS_SQL}+$', '', 'g') <> '' AND length(h) <= 120, false))), false)
         THEN NULL ELSE 'pain_hypotheses' END,
    CASE WHEN personalization_notes IS NULL OR length(personalization_notes) <= 500 THEN NULL ELSE 'personalization_notes' END
  ] AS e FROM profiles
)
SELECT website, len(list_filter(e, lambda x: x IS NOT NULL)) = 0 AS is_valid, list_filter(e, lambda x: x IS NOT NULL) AS errors FROM r
"""


PROFILE_FIELD_ERRORS_SQL = f"""
WITH v AS ({VALIDATE_PROFILES_SQL}), f AS (SELECT website, unnest(errors) AS field FROM v)
SELECT website, field, CASE field {" ".join(f"WHEN '{k}' THEN '{v}'" for k, v in FIELD_MESSAGES.items())} END AS error
FROM f WHERE field IN ({", ".join(f"'{k}'" for k in FIELD_MESSAGES)})
"""


ADDRESS_PROFILES = {
    # profile: (minimum length, reject any '内')
    "strict": (20, True),
    "standard": (15, False),
    "imputed": (0, False),
}


def address_valid(address: Column, profile: str = "standard", prefectures: list[str] = PREFECTURES) -> Column:
    """Whether a head-office address candidate is acceptable under a profile."""
    min_len, no_within = ADDRESS_PROFILES[profile]
    ok = ~contains_any(address, ADDRESS_REJECT_WORDS) & contains_any(address, prefectures)
    if no_within:
        ok = ok & ~nz(address).contains("内")
    if min_len:
        ok = ok & (F.length(address) >= min_len)
    return F.coalesce(ok, F.lit(False))


def validate_addresses(profiles: DataFrame, profile: str = "standard") -> DataFrame:
    """Judge each stored, non-NULL head-office address under a profile."""
    a = F.col("hq_address_raw")
    return profiles.where(a.isNotNull()).select(
        "website",
        a.alias("address"),
        prefecture_in(a).alias("prefecture"),
        address_valid(a, profile).alias("valid"),
    )


def _first_pref_sql(expr: str) -> str:
    whens = " ".join(f"WHEN contains({expr}, '{p}') THEN '{p}'" for p in PREFECTURES)
    return f"CASE {whens} END"


VALIDATE_ADDRESSES_SQL = f"""
SELECT website, hq_address_raw AS address, {_first_pref_sql("hq_address_raw")} AS prefecture,
  NOT regexp_matches(hq_address_raw, '不明|要確認|推測|本社所在地')
  AND regexp_matches(hq_address_raw, '{"|".join(PREFECTURES)}')
  AND length(hq_address_raw) >= 15 AS valid
FROM profiles WHERE hq_address_raw IS NOT NULL
"""


def tag_prefectures(profiles: DataFrame, english: bool = False, english_map: dict | None = None) -> DataFrame:
    """The prefecture each stored address names, by list order."""
    return profiles.select(
        "website", "hq_address_raw", prefecture_in("hq_address_raw", english, english_map).alias("prefecture")
    )


TAG_PREFECTURES_SQL = f"""
SELECT website, hq_address_raw, {_first_pref_sql("coalesce(hq_address_raw, '')")} AS prefecture FROM profiles
"""


# Domains -----------------------------------------------------------------------


def derive_domains(company_lists: DataFrame) -> DataFrame:
    """Host and registrable domain of each listed website."""
    host = host_of("website")
    return (
        company_lists.where(F.col("website").isNotNull())
        .select("list_file", "line_no", "website", host.alias("host"))
        .withColumn("apex", apex_of(F.col("host")))
        .withColumn("invalid_domain", (F.col("host") == "") | ~F.col("host").contains("."))
    )


DERIVE_DOMAINS_SQL = f"""
WITH h AS (
  SELECT list_file, line_no, website,
    lower(regexp_replace(regexp_extract(regexp_replace(
      regexp_replace(website, '^{_WS_SQL}+|{_WS_SQL}+$', '', 'g'), '^[^/:?#]*://', ''), '^([^/?#]*)', 1), ':[0-9]*$', '')) AS host
  FROM company_lists WHERE website IS NOT NULL
), l AS (SELECT *, string_split(host, '.') AS lab FROM h)
SELECT list_file, line_no, website, host,
  CASE WHEN len(lab) <= (CASE WHEN lab[-1] = 'jp' AND len(lab) >= 2 AND lab[-2] IN ({", ".join(f"'{x}'" for x in JP_SECOND_LEVEL)}) THEN 3 ELSE 2 END) THEN host
       ELSE array_to_string(lab[len(lab) - (CASE WHEN lab[-1] = 'jp' AND lab[-2] IN ({", ".join(f"'{x}'" for x in JP_SECOND_LEVEL)}) THEN 3 ELSE 2 END) + 1:], '.') END AS apex,
  host = '' OR NOT contains(host, '.') AS invalid_domain
FROM l
"""


# Placeholders ------------------------------------------------------------------


def clear_placeholders(profiles: DataFrame) -> DataFrame:
    """Remove placeholder marks from addresses and re-tag missing prefectures.

    '（要確認）' is removed; an address that is only the company name plus
    'の本社所在地' is blanked; a NULL, '' or '不明' prefecture is replaced by
    the first prefecture the cleaned address names, when it names one.
    """
    addr0, pref0 = F.col("hq_address_raw"), F.col("prefecture_name")
    stripped = trim_ws(F.replace(addr0, F.lit("（要確認）"), F.lit("")), WS_JA)
    own = F.concat(trim_ws(F.col("name"), WS_JA), F.lit("の本社所在地"))
    addr = F.when(stripped == own, F.lit("")).otherwise(stripped)
    missing = pref0.isNull() | pref0.isin("", "不明")
    pref = F.when(missing, F.coalesce(prefecture_in(addr), pref0)).otherwise(pref0)
    return profiles.select(
        "website",
        addr.alias("hq_address_raw"),
        pref.alias("prefecture_name"),
        (~addr.eqNullSafe(addr0) | ~pref.eqNullSafe(pref0)).alias("changed"),
    )


CLEAR_PLACEHOLDERS_SQL = f"""
WITH a AS (
  SELECT website, hq_address_raw AS a0, prefecture_name AS p0, name,
    regexp_replace(replace(hq_address_raw, '（要確認）', ''), '^{_WS_SQL}+|{_WS_SQL}+$', '', 'g') AS s
  FROM profiles
), b AS (
  SELECT *, CASE WHEN s = regexp_replace(name, '^{_WS_SQL}+|{_WS_SQL}+$', '', 'g') || 'の本社所在地' THEN '' ELSE s END AS a1 FROM a
), c AS (
  SELECT *, CASE WHEN p0 IS NULL OR p0 IN ('', '不明') THEN coalesce({_first_pref_sql("a1")}, p0) ELSE p0 END AS p1 FROM b
)
SELECT website, a1 AS hq_address_raw, p1 AS prefecture_name,
  (a1 IS DISTINCT FROM a0) OR (p1 IS DISTINCT FROM p0) AS changed
FROM c
"""


_FACT_NUMBERS = "(?:TEL|FAX|電話|フリーコール)[:：][0-9][0-9-]*"
_POSTAL_CODE = rf"〒{WS_UNICODE}*([0-9]{{3}}-[0-9]{{4}})"


def split_addresses(profiles: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each usable head-office address as ``postal_code``, ``prefecture`` and the
    ``rest``, for mailing and sales territories, with the columns in ``keep``.

    Digits become half-width; phone numbers and copyright notes are removed.
    Missing, placeholder and vague addresses give NULL in all parts.
    """
    half = F.translate("hq_address_raw", FULLWIDTH_DIGITS + "－", ASCII_DIGITS + "-")
    text = F.when(~poor_address("poor_or_vague"), F.regexp_replace(F.regexp_replace(half, _FACT_NUMBERS, ""), "(?s)Copyright.*", ""))
    names = "|".join(PREFECTURES)
    after = F.when(F.col("prefecture").isNotNull(), F.regexp_extract("text", f"(?s)(?:{names})(.*)", 1)).when(
        F.col("postal_code").isNotNull(), F.regexp_extract("text", f"(?s){_POSTAL_CODE}(.*)", 2)).otherwise(F.col("text"))
    parts = profiles.select("website", *keep, text.alias("text")).select(
        "website", *keep, "text",
        F.nullif(F.regexp_extract("text", _POSTAL_CODE, 1), F.lit("")).alias("postal_code"),
        F.nullif(F.regexp_extract("text", names, 0), F.lit("")).alias("prefecture"),
    )
    return parts.select("website", "postal_code", "prefecture", collapse_ws(after, WS_UNICODE).alias("rest"), *keep)
