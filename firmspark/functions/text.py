"""Column expressions for Japanese text, websites and prefectures.

All helpers build native Spark expressions, so they stay inside whole-stage
code generation and never call Python per row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .lexicon import ENGLISH_PREFECTURES, JP_SECOND_LEVEL, PREFECTURES

# White space classes in Java regex syntax.
ASCII_WS = r"[ \t\n\x0B\f\r]"
# ASCII white space plus the ideographic space U+3000.
WS_JA = r"[ \t\n\x0B\f\r　]"
# Any Unicode white space (U+3000 included).
WS_UNICODE = r"\p{IsWhite_Space}"
# White space as Python's ``str.isspace`` sees it.
PY_WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
# Decimal digits, half- and full-width.
DIGIT = r"[0-9０-９]"

FULLWIDTH_DIGITS = "０１２３４５６７８９"
ASCII_DIGITS = "0123456789"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is used.
    Inside a function over an array it would be worked out for every element."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def add_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that later filters read instead of working it out again, as
    filters on the rows of ``explode`` stay behind it."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def lit_array(values: Iterable[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def nz(c: str | Column) -> Column:
    """NULL as ''."""
    return F.coalesce(col(c), F.lit(""))


def blank_to_null(c: str | Column) -> Column:
    """'' as NULL (Python's ``x or default``)."""
    return F.nullif(col(c), F.lit(""))


def trim_ws(c: str | Column, ws: str = WS_JA) -> Column:
    """Trim a white-space class from both ends (``trim`` leaves U+3000)."""
    return F.regexp_replace(col(c), f"^{ws}+|{ws}+$", "")


def collapse_ws(c: str | Column, ws: str = WS_JA) -> Column:
    """Each run of white space becomes one ASCII space, then trim."""
    return trim_ws(F.regexp_replace(col(c), f"{ws}+", " "), " ")


def is_blank(c: str | Column, ws: str = WS_JA) -> Column:
    """NULL or only white space."""
    return F.coalesce(trim_ws(col(c), ws) == F.lit(""), F.lit(True))


def ascii_digits(c: str | Column) -> Column:
    """Full-width digits to ASCII digits."""
    return F.translate(col(c), FULLWIDTH_DIGITS, ASCII_DIGITS)


# Word lists longer than this are tested with one array expression instead of
# a chain of comparisons, which keeps generated code small.
_SHORT_LIST = 8


def contains_any(c: str | Column, words: Sequence[str]) -> Column:
    """True when the text holds any of the words; NULL text holds nothing."""
    text = nz(c)
    if len(words) > _SHORT_LIST:
        return text.rlike("|".join(f"\\Q{w}\\E" for w in words))
    out = F.lit(False)
    for w in words:
        out = out | text.contains(w)
    return out


def first_contained(c: str | Column, words: Sequence[str], values: Sequence[str] | None = None) -> Column:
    """The first word, in list order, contained in the text (or its value)."""
    text = nz(c)
    values = list(values) if values is not None else list(words)
    if len(words) > _SHORT_LIST:
        pairs = F.array(*[F.struct(F.lit(w).alias("w"), F.lit(v).alias("v")) for w, v in zip(words, values)])
        return let(text, lambda t: F.try_element_at(F.filter(pairs, lambda x: t.contains(x["w"])), F.lit(1))["v"])
    out = F.lit(None).cast("string")
    for w, v in reversed(list(zip(words, values))):
        out = F.when(text.contains(w), F.lit(v)).otherwise(out)
    return out


def prefecture_in(c: str | Column, english: bool = False, english_map: dict | None = None) -> Column:
    """First of the 47 prefectures (list order) found anywhere in the text,
    optionally followed by case-sensitive English names."""
    found = first_contained(c, PREFECTURES)
    if english:
        m = english_map if english_map is not None else ENGLISH_PREFECTURES
        found = F.coalesce(found, first_contained(c, list(m.keys()), list(m.values())))
    return found


def canonical_website(c: str | Column, case_sensitive_scheme: bool = False) -> Column:
    """Trim; add https:// unless it has an http(s) scheme (any case, or only
    lower case when ``case_sensitive_scheme``); drop one trailing '/';
    lower-case the whole string."""
    t = trim_ws(col(c), WS_JA)
    scheme = r"^https?://" if case_sensitive_scheme else r"(?i)^https?://"
    with_scheme = F.when(t.rlike(scheme), t).otherwise(F.concat(F.lit("https://"), t))
    return F.lower(F.regexp_replace(with_scheme, "/$", ""))


def host_of(c: str | Column) -> Column:
    """Host of a website: trim, drop a scheme, cut at '/', '?' or '#', drop a
    port, lower-case."""
    t = trim_ws(col(c), WS_JA)
    no_scheme = F.regexp_replace(t, r"^[^/:?#]*://", "")
    cut = F.regexp_extract(no_scheme, r"^([^/?#]*)", 1)
    return F.lower(F.regexp_replace(cut, r":[0-9]*$", ""))


def apex_of(host: Column) -> Column:
    """Registrable domain: three labels under a Japanese second-level pair,
    else two; the whole host when it has fewer labels."""
    labels = F.split(host, r"\.")
    n = F.size(labels)
    second = F.element_at(labels, F.greatest(n - 1, F.lit(1)))
    last = F.element_at(labels, F.greatest(n, F.lit(1)))
    jp_pair = (last == F.lit("jp")) & second.isin(*JP_SECOND_LEVEL)
    keep = F.when(jp_pair, F.lit(3)).otherwise(F.lit(2))
    return F.when(n <= keep, host).otherwise(F.array_join(F.slice(labels, n - keep + 1, keep), "."))


def strip_tags(c: str | Column) -> Column:
    """Remove every '<...>' tag (shortest match, at least one character)."""
    return F.regexp_replace(col(c), r"<[^>]+>", "")


def strip_controls(c: str | Column) -> Column:
    """ASCII control characters other than tab, LF and CR."""
    return F.regexp_replace(col(c), r"[\x00-\x08\x0B\x0C\x0E-\x1F\x7F]", "")


def clean_text(c: str | Column) -> Column:
    """Remove tags and control characters, collapse white space, trim."""
    return collapse_ws(strip_controls(strip_tags(col(c))), WS_JA)


def whole_number(c: str | Column) -> Column:
    """A string of an optionally signed integer (white space around allowed)
    as BIGINT, else NULL."""
    t = trim_ws(col(c), WS_UNICODE)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), F.regexp_replace(t, r"^\+", "").try_cast("bigint"))


def site_key(c: str | Column) -> Column:
    """Join key for a company website across tables, which spell it
    differently: trimmed, lower-cased, without scheme or trailing '/'."""
    t = F.lower(trim_ws(col(c), WS_JA))
    return F.regexp_replace(F.regexp_replace(t, r"^[a-z][a-z0-9+.\-]*://", ""), "/+$", "")


def plain_site(c: str | Column) -> Column:
    """A website without the ways to spell it: trimmed, lower-cased, without
    ``http://`` or ``https://`` in front or one '/' behind."""
    return F.regexp_replace(F.regexp_replace(F.lower(trim_ws(col(c), WS_UNICODE)), "^https?://", ""), "/$", "")
