"""Mining the page corpus: page text, keyword sections, result links and the
facts stated on pages.

Only the functions that read HTML run Python (the HTML
reader, batched through Arrow with ``mapInPandas``); every step after the
text exists is a native expression.  Columns are pruned before the Python
step so only the HTML crosses into it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import extract as X
from ..functions.html import CHROME_TAGS, UNSEEN_TAGS, Page, PageText, around_keywords, main_text, passage_under_heading, read_page
from ..functions.lexicon import OVERVIEW_HEADINGS, PREFECTURES, PRODUCT_KEYWORDS, SECTION_KEYWORDS, SERVICE_KEYWORDS
from ..functions.text import PY_WS, contains_any, nz, trim_ws

PAGE_TEXT_SCHEMA = (
    "page_id long, website string, url string, page_type string, status string, "
    "title string, text string, lines string, length int"
)


def _read(html: object, status: str, ignore: Collection[str] = CHROME_TAGS) -> Page | None:
    """The page of a successful fetch; None where there is none."""
    return read_page(html, ignore) if status == "success" and isinstance(html, str) and html else None


def page_text(pages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Title, main text (chrome removed), line-broken text and length per
    page, whole, and the columns named in ``keep``.  Failed fetches keep their
    status and get empty text."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            read = (_read(html, status, CHROME_TAGS | UNSEEN_TAGS) for html, status in zip(b["html"], b["status"]))
            texts = [main_text(page) if page else PageText("", "", "") for page in read]
            out = b[["page_id", "website", "url", "page_type", "status"]].copy()
            out["title"] = [t.title for t in texts]
            out["text"] = [t.text for t in texts]
            out["lines"] = [t.lines for t in texts]
            out["length"] = [len(t.text) for t in texts]
            for c in keep:
                out[c] = b[c]
            yield out

    cols = pages.select("page_id", "website", "url", "page_type", "status", "html", *keep)
    kept = "".join(f", {c} {pages.schema[c].dataType.simpleString()}" for c in keep)
    return cols.mapInPandas(run, PAGE_TEXT_SCHEMA + kept)


def whole_text(pages: DataFrame) -> DataFrame:
    """All text of each successfully fetched page but its chrome: ``page_id``,
    ``website`` and ``text``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            read = (_read(html, "success") for html in b["html"])
            yield b[["page_id", "website"]].assign(text=[page.text(0, len(page.pieces)) if page else "" for page in read])

    fetched = pages.where("status = 'success' AND html != ''").select("page_id", "website", "html")
    return fetched.mapInPandas(run, "page_id long, website string, text string")


SECTION_SCHEMA = "page_id long, website string, kind string, keyword_rank int, keyword string, section_no int, text string"


def page_sections(
    pages: DataFrame, keywords: list[str] = SECTION_KEYWORDS, headings: list[str] = OVERVIEW_HEADINGS, overview_min: int = 100
) -> DataFrame:
    """Per page: for each keyword in order, the text of every element that
    directly holds it, once per element; then the whole page text; plus the
    overview passage of :func:`page_overview_passages`, where there is one."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for pid, site, html, status in zip(b["page_id"], b["website"], b["html"], b["status"]):
                page = _read(html, status)
                if not page:
                    continue
                seen: Counter[int] = Counter()
                for k, text in around_keywords(page, keywords):
                    seen[k] += 1
                    out.append((pid, site, "keyword", k + 1, keywords[k], seen[k], text))
                out.append((pid, site, "page", len(keywords) + 1, None, 1, main_text(page).text))
                passage = passage_under_heading(page, headings, overview_min)[1]
                if passage is not None:
                    out.append((pid, site, "overview", 0, None, 1, passage))
            yield pd.DataFrame(out, columns=["page_id", "website", "kind", "keyword_rank", "keyword", "section_no", "text"])

    cols = pages.select("page_id", "website", "status", "html")
    return cols.mapInPandas(run, SECTION_SCHEMA)


def page_overview_passages(pages: DataFrame, headings: list[str] = OVERVIEW_HEADINGS, longer_than: int = 100) -> DataFrame:
    """Each page's company-overview passage and the heading it stands under.

    The heading is the page's first one that names an overview; the passage is
    the first paragraph of its section with more than ``longer_than``
    characters, whole.  Failed fetches and pages without them give NULL.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            read = (_read(html, status) for html, status in zip(b["html"], b["status"]))
            found = [passage_under_heading(page, headings, longer_than) if page else (None, None) for page in read]
            yield b[["page_id", "website"]].assign(heading=[h for h, _ in found], overview=[o for _, o in found])

    return pages.select("page_id", "website", "status", "html").mapInPandas(run, "page_id long, website string, heading string, overview string")


# Result links ------------------------------------------------------------------

HREF = r"""(?i)<a\b[^>]*?\shref\s*=\s*["']?([^"'\s>]*)"""


def link_host(u: Column) -> Column:
    """The host of a link: between '://' and the next '/'."""
    return F.substring_index(F.substring_index(u, "://", -1), "/", 1)


def result_links(pages: DataFrame, k: int = 5, blocked_hosts: list[str] = ()) -> DataFrame:
    """The first ``k`` result links of stored search-result pages, in
    document order, with redirect links unwrapped."""
    hrefs = F.regexp_extract_all(F.col("html"), F.lit(HREF), 1)
    unwrapped = F.transform(
        hrefs,
        lambda h: F.when(
            F.replace(h, F.lit("&amp;"), F.lit("&")).startswith("/url?q="),
            F.substring_index(F.replace(h, F.lit("&amp;"), F.lit("&")).substr(F.lit(8), F.lit(1 << 30)), "&", 1),
        ).otherwise(F.replace(h, F.lit("&amp;"), F.lit("&"))),
    )
    kept = F.filter(unwrapped, lambda u: u.startswith("http"))
    if blocked_hosts:
        kept = F.filter(kept, lambda u: ~link_host(u).isin(*blocked_hosts))
    return (
        pages.where((F.col("page_type") == "search") & F.col("html").isNotNull())
        .select("page_id", "website", F.posexplode(F.slice(kept, 1, k)).alias("i", "url"))
        .select("page_id", "website", (F.col("i") + 1).cast("int").alias("pos"), "url")
    )


RESULT_LINKS_SQL = f"""
WITH h AS (
  SELECT page_id, website, unnest(regexp_extract_all(html, '{HREF.replace("'", "''")}', 1)) AS href,
    generate_subscripts(regexp_extract_all(html, '{HREF.replace("'", "''")}', 1), 1) AS n
  FROM web_pages WHERE page_type = 'search' AND html IS NOT NULL
), u AS (
  SELECT page_id, website, n, CASE WHEN starts_with(replace(href, '&amp;', '&'), '/url?q=')
      THEN split_part(substring(replace(href, '&amp;', '&'), 8), '&', 1) ELSE replace(href, '&amp;', '&') END AS url
  FROM h
), k AS (
  SELECT page_id, website, url, row_number() OVER (PARTITION BY page_id ORDER BY n) AS pos
  FROM u WHERE starts_with(url, 'http')
)
SELECT page_id, website, CAST(pos AS INTEGER) AS pos, url FROM k WHERE pos <= 5
"""


# Facts stated on pages -----------------------------------------------------------

POSTAL = f"〒{X.S}[0-9０-９]{{3}}-?[0-9０-９]{{4}}"
PREF_LED = "(?:" + "|".join(PREFECTURES) + ")(?![にのはがをで）)、])[^。\\n\\r]*"


def address_mentions(text: Column, k: int = 5) -> Column:
    """Distinct postal codes, then prefecture-led fragments (a full
    prefecture name with the rest of its line), first ``k``."""
    found = F.concat(F.regexp_extract_all(text, F.lit(POSTAL), 0), F.regexp_extract_all(text, F.lit(PREF_LED), 0))
    cleaned = F.filter(F.transform(found, lambda m: trim_ws(m, PY_WS)), lambda m: m != "")
    return F.slice(F.array_distinct(cleaned), 1, k)


# A list mark: a sign, or a number with its point or bracket; "24時間" keeps its digits.
BULLET = "^(?:[・●■◆*+-]|[(（]?[0-9０-９]{1,2}[.)．）](?![0-9０-９]))[ \\t　]*"


# Headings under which pages list what a company offers, and lines that end
# such a list: other headings and the labels of company tables.
SERVICE_HEADINGS = ["事業内容", "業務内容", "事業紹介", "サービス", "サービス内容", "サービス一覧"]
PRODUCT_HEADINGS = ["製品", "製品情報", "製品一覧", "商品", "商品紹介", "取扱商品"]
OTHER_LINES = [
    "会社名", "商号", "所在地", "本社", "設立", "創業", "資本金", "従業員数", "代表者", "沿革", "会社概要", "企業情報",
    "ニュース", "お知らせ", "採用情報", "アクセス", "お問い合わせ",
]
_LIST_END = "(?:" + "|".join(SERVICE_HEADINGS + PRODUCT_HEADINGS + OTHER_LINES) + ")(?:[:：\\n]|$)"


def offering_lines(lines: Column, keywords: list[str], k: int = 10, headings: list[str] = ()) -> Column:
    """The items listed under one of ``headings``; on a page without such a
    list, the lines that hold one of ``keywords``.  Sentences and paragraphs
    are no items.  List marks are dropped, repeats removed; first ``k``."""
    text = nz(lines)
    named = F.filter(F.split(text, "\n"), lambda ln: contains_any(ln, keywords) & (F.length(ln) > 5))
    if headings:
        section = f"(?:^|\\n)(?:{'|'.join(headings)})((?:\\n(?!{_LIST_END})[^\\n。]++(?=\\n|$))++)"
        listed = F.split(F.array_join(F.regexp_extract_all(text, F.lit(section), 1), ""), "\n")
        listed = F.filter(listed, lambda ln: ln != "")
        named = F.when(F.size(listed) > 0, listed).otherwise(named)
    items = F.transform(named, lambda ln: F.regexp_replace(F.regexp_replace(trim_ws(ln, PY_WS), BULLET, ""), f"{PY_WS}+", " "))
    return F.slice(F.array_distinct(F.filter(items, lambda ln: (ln != "") & ~ln.contains("。"))), 1, k)


# A headcount as company tables and snippets state it: a label, perhaps a date
# or a qualifier, the number, perhaps in thousands, and the counter.
HEADCOUNT = (
    "(?:従業員数?|社員数|職員数|スタッフ数)[\\s　:：]*"
    "(?:[(（]?[0-9]{4}年(?:[0-9]{1,2}月)?(?:[0-9]{1,2}日)?(?:末|時点|現在)*[)）]?)?"
    "(?:約|およそ|連結|単体|合計|[\\s　:：])*"
    "([0-9][0-9,]{0,11}(?:\\.[0-9]+)?)([千万]?)[\\s　]*[名人]"
)


def stated_headcount(text: Column) -> Column:
    """The first positive headcount stated in a text, full-width digits and
    numbers such as 1.2千名 included; NULL when there is none."""
    plain = F.translate(nz(text), "０１２３４５６７８９，．", "0123456789,.")
    number = F.replace(F.regexp_extract(plain, HEADCOUNT, 1), F.lit(","), F.lit("")).try_cast("double")
    unit = F.regexp_extract(plain, HEADCOUNT, 2)
    people = F.round(number * F.when(unit == "千", 1000).when(unit == "万", 10_000).otherwise(1)).cast("long")
    return F.when(people > 0, people)


def _offerings(k: int = 10) -> list[Column]:
    lines = F.col("lines")
    return [
        offering_lines(lines, SERVICE_KEYWORDS, k, SERVICE_HEADINGS).alias("services"),
        offering_lines(lines, PRODUCT_KEYWORDS, k, PRODUCT_HEADINGS).alias("products"),
    ]


def stated_facts(max_year: int = 2024) -> list[Column]:
    """Address mentions, headcount, founding year and capital in a page's lines."""
    t = F.col("lines")
    return [
        address_mentions(t).alias("address_mentions"), stated_headcount(t).alias("headcount"),
        X.founded_year(t, max_year).alias("founded_year"), X.capital(t).alias("capital"),
    ]


def page_facts(texts: DataFrame, max_year: int = 2024) -> DataFrame:
    """One fact row per fetched page: address mentions, headcount, founding
    year, capital, services and products."""
    return texts.select("page_id", "website", "url", *stated_facts(max_year), *_offerings())


def extract_offerings(texts: DataFrame, k: int = 10) -> DataFrame:
    """Up to ``k`` service and ``k`` product lines per page."""
    return texts.select("page_id", "website", *_offerings(k))


def page_address_mentions(texts: DataFrame) -> DataFrame:
    return texts.select("page_id", "website", address_mentions(F.col("lines")).alias("mentions"))


# Cleaning addresses ----------------------------------------------------------------

# Labelled contact numbers removed from addresses, then everything from
# "Copyright" on.
CONTACT_LABELS = ["TEL", "FAX", "電話", "フリーコール"]


def clean_address(c: Column) -> Column:
    """Collapse white space, drop labelled phone, fax and toll-free numbers
    and trailing copyright text, trim."""
    out = F.regexp_replace(trim_ws(c, PY_WS), f"{PY_WS}+", " ")
    for label in CONTACT_LABELS:
        out = F.regexp_replace(out, f"{label}[：:][0-9]+[-0-9]*", "")
    out = F.regexp_replace(out, "Copyright.*", "")
    return trim_ws(out, PY_WS)


def clean_addresses(profiles: DataFrame) -> DataFrame:
    """Stored head-office addresses cleaned of contact numbers and copyright
    text; ``changed`` marks rows the cleaning altered."""
    a = F.col("hq_address_raw")
    cleaned = clean_address(a)
    return profiles.where(a.isNotNull()).select(
        "website", a.alias("address"), cleaned.alias("cleaned"), (cleaned != a).alias("changed")
    )
