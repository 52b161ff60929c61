"""Column expressions that read company facts out of Japanese text.

Each extractor is an ordered list of patterns; "the first pattern whose
leftmost match is acceptable" becomes a ``coalesce`` over per-pattern
``regexp_extract`` results, all evaluated natively inside one projection.
Patterns use explicit character classes because Java's ``\\d`` and ``\\s``
do not match full-width digits or the ideographic space.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from .lexicon import LEGAL_FORMS
from .text import ASCII_DIGITS, FULLWIDTH_DIGITS, PY_WS, col, trim_ws

# A decimal digit, half- or full-width.
D = "[0-9０-９]"
# Optional white space, as Python's ``\s*`` (U+3000 included).
S = f"{PY_WS}*"
# A non-white-space character.
NS = PY_WS.replace("[", "[^", 1)
# A colon, half- or full-width.
COLON = "[:：]"


def to_int(digits: Column) -> Column:
    """Digits (full-width allowed) as an integer; NULL when empty or too big."""
    ascii_digits = F.translate(digits, FULLWIDTH_DIGITS, ASCII_DIGITS)
    return F.when(ascii_digits.rlike("^[0-9]{1,18}$"), ascii_digits.cast("long"))


def _leftmost(text: Column, pattern: str, group: int = 1) -> Column:
    """The group of the leftmost match, NULL when there is none."""
    return F.when(text.rlike(pattern), F.regexp_extract(text, pattern, group))


# Founding-year patterns, in lookup order; group 1 is the year.
FOUNDED_PATTERNS = [
    f"設立{COLON}{S}({D}{{4}})年",
    f"創業{COLON}{S}({D}{{4}})年",
    f"({D}{{4}})年設立",
    f"({D}{{4}})年創業",
    f"設立{S}({D}{{4}})",
    f"創業{S}({D}{{4}})",
]


def founded_year(c: str | Column, max_year: int | Column = 2024, min_year: int = 1800) -> Column:
    """The first pattern's leftmost year that lies in ``min_year..max_year``."""
    text = col(c)
    hi = max_year if isinstance(max_year, Column) else F.lit(max_year)
    years = []
    for p in FOUNDED_PATTERNS:
        y = to_int(_leftmost(text, p)).cast("int")
        years.append(F.when(y.between(F.lit(min_year), hi), y))
    return F.coalesce(*years)


# Capital patterns, in lookup order; group 1 is up to 50 characters of value.
_R = "([^。\\n\\r]{0,50})"
CAPITAL_PATTERNS = [
    f"資本金{COLON}{S}{_R}",
    f"資本{COLON}{S}{_R}",
    f"資本金{S}{_R}",
    f"資本{S}{_R}",
]


def capital(c: str | Column) -> Column:
    """The first pattern's leftmost value, trimmed, when it has 1-49 characters."""
    text = col(c)
    vals = []
    for p in CAPITAL_PATTERNS:
        v = trim_ws(_leftmost(text, p), PY_WS)
        vals.append(F.when(F.length(v).between(1, 49), v))
    return F.coalesce(*vals)


# Employee-count labels, in lookup order (regex fragments).
HEADCOUNT_LABEL_PATTERNS = ["従業員数", "(?i:employees?)", "社員数", "スタッフ数", "従業者数"]
_NUM = f"({D.rstrip(']')},，.]+)"


def headcount(c: str | Column, labels: Sequence[str] = HEADCOUNT_LABEL_PATTERNS) -> Column:
    """Largest labelled number of the first label that yields a positive one.

    Separators (',', '，', '.') are removed before reading, so '1.5' reads 15.
    """
    text = col(c)
    found = []
    for label in labels:
        runs = F.regexp_extract_all(text, F.lit(f"{label}{S}{COLON}?{S}{_NUM}"), 1)
        nums = F.filter(F.transform(runs, lambda r: to_int(F.regexp_replace(r, "[,，.]", ""))), lambda n: n.isNotNull())
        top = F.array_max(nums)
        found.append(F.when(top > 0, top))
    return F.coalesce(*found)


def legal_name(c: str | Column, forms: Sequence[str] = LEGAL_FORMS) -> Column:
    """The first legal form (list order) that occurs followed by non-space
    text, with that text: its leftmost such occurrence."""
    text = col(c)
    return F.coalesce(*[_leftmost(text, f"({form}{NS}+)") for form in forms])
