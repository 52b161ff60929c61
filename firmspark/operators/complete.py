"""Completing profiles: guessed prefectures and locations, hypotheses,
sales notes, overviews and offerings text.

Every guessed value is marked as such (``location_source``), so reports can
tell evidence from imputation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.lexicon import (
    BOILERPLATE_PHRASES,
    GENERIC_CHALLENGES,
    INDUSTRY_CHALLENGES,
    INDUSTRY_LOCATIONS,
    NAME_PLACE_HINTS,
    NEWS_TOPIC_CHALLENGES,
    PREFECTURES,
    SIZE_CHALLENGES,
    STOCK_SENTENCES,
    SUCCESS_STATUSES,
    URL_PLACE_HINTS,
)
from ..functions.text import PY_WS, first_contained, nz, prefecture_in, site_key, trim_ws


def name_substrings(name: Column, max_len: Column | int) -> Column:
    """Every distinct substring of ``name`` with 1..``max_len`` characters."""
    n = F.length(name)
    top = max_len if isinstance(max_len, Column) else F.lit(max_len)
    starts = F.sequence(F.lit(1), F.greatest(n, F.lit(1)))
    per_start = F.transform(
        starts,
        lambda i: F.transform(F.sequence(F.lit(1), F.greatest(F.least(top, n - i + 1), F.lit(1))), lambda k: F.substring(name, i, k)),
    )
    return F.array_distinct(F.flatten(per_start))


# A gazetteer up to this many words is matched inside each row's expression
# (no shuffle); a larger one goes through an equi-join on name substrings.
GAZETTEER_INLINE_WORDS = 5_000


def infer_prefectures(profiles: DataFrame, place_words: DataFrame, inline_words: int = GAZETTEER_INLINE_WORDS) -> DataFrame:
    """Guess each company's prefecture from a place word in its name.

    Candidate words are those occurring in the name; the longest wins, then
    the first by word order, so a longer word shadows a shorter word inside
    it.  A gazetteer whose size is checked to be at most ``inline_words`` is
    ordered (longest first) and tested inside one expression per row, with no
    shuffle.  A larger one is matched by an equi-join of the names'
    substrings (up to the longest word) against it, so no pair of rows is
    compared by brute force.
    """
    named = profiles.where(F.col("name").isNotNull()).select("website", "name")
    if place_words.limit(inline_words + 1).count() <= inline_words:
        rows = place_words.select("word", "prefecture").collect()
        ordered = sorted(rows, key=lambda r: (-len(r["word"]), r["word"]))
        entries = F.array(*[F.struct(F.lit(r["word"]).alias("word"), F.lit(r["prefecture"]).alias("prefecture")) for r in ordered])
        if not ordered:
            entries = F.array().cast("array<struct<word:string,prefecture:string>>")
        hit = F.try_element_at(F.filter(entries, lambda e: F.col("name").contains(e["word"])), F.lit(1))
        return named.select("website", "name", hit["word"].alias("word"), hit["prefecture"].alias("prefecture"))
    words = place_words.select("word", "prefecture", F.length("word").alias("wlen"))
    longest = words.agg(F.max("wlen").alias("m")).first()["m"] or 0
    subs = named.withColumn("__row", F.monotonically_increasing_id()).select(
        "__row", "website", "name", F.explode_outer(name_substrings(F.col("name"), longest)).alias("sub")
    )
    hits = subs.join(words, subs["sub"] == words["word"], "left")
    key = F.when(F.col("word").isNotNull(), F.struct((-F.col("wlen")).alias("l"), F.col("word").alias("w")))
    best = F.min_by(F.struct("word", "prefecture"), key)
    return (
        hits.groupBy("__row", "website", "name")
        .agg(best.alias("b"))
        .select("website", "name", F.col("b.word").alias("word"), F.col("b.prefecture").alias("prefecture"))
    )


INFER_PREFECTURES_SQL = """
WITH c AS (
  SELECT p.website, p.name, w.word, w.prefecture,
    row_number() OVER (PARTITION BY p.website ORDER BY length(w.word) DESC NULLS LAST, w.word) AS r
  FROM profiles p LEFT JOIN place_words w ON contains(p.name, w.word)
  WHERE p.name IS NOT NULL
)
SELECT website, name, word, prefecture FROM c WHERE r = 1
"""


# Challenge hypotheses ----------------------------------------------------------------


EMPTY = "array<string>"


def _lit_map(d: dict) -> Column:
    return F.create_map(*[x for k, v in d.items() for x in (F.lit(k), F.array(*[F.lit(i) for i in v]))])


def news_keywords(news: DataFrame, k: int = 10) -> DataFrame:
    """Up to ``k`` distinct headline words (over two characters) per company,
    in first-seen order.  Words are reduced per (company, word) map-side and
    cut to ``k`` per company before they are gathered."""
    words = news.where(F.col("title").isNotNull()).select(
        site_key("website").alias("site"), "item_rank", F.posexplode(F.split(trim_ws(F.col("title"), PY_WS), f"{PY_WS}+")).alias("pos", "word")
    ).where(F.length("word") > 2)
    firsts = words.groupBy("site", "word").agg(F.min(F.struct("item_rank", "pos")).alias("o"))
    w = Window.partitionBy("site").orderBy("o", "word")
    top = firsts.withColumn("n", F.row_number().over(w)).where(F.col("n") <= k)
    return top.groupBy("site").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("n", "word"))), lambda x: x["word"]).alias("news_keywords")
    )


def hypotheses_for(industry: Column, employees: Column, keywords: Column) -> Column:
    """Three to five challenges: the industry's first two, the size band's
    first, the first challenge of the first topic each news keyword holds;
    de-duplicated in order, cut to five, padded to three from the generic
    list."""
    ind = F.slice(F.coalesce(F.element_at(_lit_map(INDUSTRY_CHALLENGES), industry), F.array().cast(EMPTY)), 1, 2)
    band = (
        F.when(employees.isNull() | (employees == 0), F.array().cast(EMPTY))
        .when(employees < 50, F.array(F.lit(SIZE_CHALLENGES["small"][0])))
        .when(employees < 500, F.array(F.lit(SIZE_CHALLENGES["medium"][0])))
        .otherwise(F.array(F.lit(SIZE_CHALLENGES["large"][0])))
    )

    def topic(word: Column) -> Column:
        out = F.lit(None).cast("string")
        for key, pains in reversed(NEWS_TOPIC_CHALLENGES):
            out = F.when(word.contains(key), F.lit(pains[0])).otherwise(out)
        return out

    from_news = F.filter(F.transform(F.coalesce(keywords, F.array().cast(EMPTY)), topic), lambda x: x.isNotNull())
    chosen = F.slice(F.array_distinct(F.concat(ind, band, from_news)), 1, 5)
    generic = F.array(*[F.lit(g) for g in GENERIC_CHALLENGES])
    pad = F.slice(F.filter(generic, lambda g: ~F.array_contains(chosen, g)), 1, F.greatest(F.lit(3) - F.size(chosen), F.lit(0)))
    return F.concat(chosen, F.when(F.size(chosen) < 3, pad).otherwise(F.array().cast(EMPTY)))


def fill_hypotheses(profiles: DataFrame, news: DataFrame) -> DataFrame:
    """Where a profile has fewer than three hypotheses, replace them with
    three to five chosen by industry, size band and news keywords."""
    kw = news_keywords(news)
    p = profiles.withColumn("site", site_key("website")).join(kw, "site", "left")
    short = F.coalesce(F.size("pain_hypotheses") < 3, F.lit(True))
    filled = F.when(short, hypotheses_for(F.col("industry"), F.col("employee_count"), F.col("news_keywords"))).otherwise(
        F.col("pain_hypotheses")
    )
    return p.select("website", "industry", "employee_count", "pain_hypotheses", filled.alias("filled_hypotheses"), short.alias("filled"))


# Sales notes and overviews --------------------------------------------------------

DEFAULT_SERVICE = "サービス提供"
DEFAULT_CHALLENGE = "業務効率化"


def first_line(text: Column) -> Column:
    """First non-blank item of bullet text, without its bullet, also where
    cleaning has turned line breaks into spaces."""
    lines = F.filter(F.transform(F.split(nz(text), f"\n|{PY_WS}(?=・)"), lambda x: trim_ws(F.regexp_replace(x, "^・", ""), PY_WS)), lambda x: x != "")
    return F.try_element_at(lines, F.lit(1))


def sales_note(name: Column, prefecture: Column, industry: Column, service: Column, challenge: Column) -> Column:
    """A three-sentence opener for sales outreach (our own wording)."""
    who = F.when(F.coalesce(prefecture, F.lit("")) != "", F.format_string("%s（%s）", name, prefecture)).otherwise(name)
    s1 = F.format_string("%sは%sで「%s」を柱に事業を展開している。", who, industry, F.coalesce(service, F.lit(DEFAULT_SERVICE)))
    s2 = F.format_string("公開情報を見る限り、%sに改善の余地がありそうだ。", F.coalesce(challenge, F.lit(DEFAULT_CHALLENGE)))
    s3 = F.format_string("まずは%s向けの具体的な事例を添えて接点をつくりたい。", industry)
    return F.concat(s1, s2, s3)


def fill_sales_notes(profiles: DataFrame) -> DataFrame:
    """Write a sales note where none is stored."""
    empty = F.coalesce(F.col("personalization_notes"), F.lit("")) == ""
    note = sales_note(
        nz("name"), F.col("prefecture_name"), nz("industry"), first_line(F.col("services_text")),
        F.try_element_at(F.filter("pain_hypotheses", lambda h: trim_ws(h, PY_WS) != ""), F.lit(1)),
    )
    return profiles.select(
        "website", F.when(empty, note).otherwise(F.col("personalization_notes")).alias("personalization_notes"), empty.alias("filled")
    )


# Overview templates by industry group, in our own words.  %1$s is the name,
# %2$s the industry.
OVERVIEW_TEMPLATES = {
    "staffing": "%1$sは人材サービスを手がける企業で、求職者と企業を結ぶ紹介・派遣などの事業を通じて、取引先の採用と組織づくりを支えている。",
    "telecom": "%1$sは通信分野の企業で、回線やネットワークに関わるサービスを通じて、顧客の事業を支える通信環境づくりに取り組んでいる。",
    "other": "%1$sは%2$sの企業で、自社の強みを生かした製品やサービスを通じて、取引先の課題の解決に取り組んでいる。",
}
OVERVIEW_PAD = (
    "%1$sは%2$sの分野で事業を続けており、取引先ごとの事情に合わせた提案と、導入後の支援までを一貫して担っている。"
    "地域や規模を問わず多様な顧客と関係を築き、品質と対応の早さを重んじた運営を続けている。"
)


# Further padding paragraphs, added in order until the overview is long
# enough (our own wording).  %1$s is the name, %2$s the industry.
OVERVIEW_PAD_MORE = [
    "%1$sの取り組みは%2$sの現場の声をもとに組み立てられており、導入の相談から運用の定着まで、"
    "担当者が継続して伴走する体制を整えている。",
    "今後も事業の幅を広げながら、取引先との長い関係づくりを重視していく方針で、"
    "地域に根ざした拠点と外部の協力先を組み合わせて対応の幅を広げている。",
    "社内では業務の標準化と人材の育成を進め、案件ごとの品質のばらつきを抑えながら、"
    "新しい技術や手法の取り入れにも前向きに取り組んでいる。",
    "問い合わせには担当窓口が一貫して応じ、導入後の見直しや改善の提案も継続して行っている。",
]


def expand_overview(text: Column, name: Column, industry: Column, min_len: int = 300) -> Column:
    """Text padded with template paragraphs, in order, until it has
    ``min_len`` characters or the paragraphs run out."""
    out = F.concat_ws("\n\n", text, F.format_string(OVERVIEW_PAD, name, industry))
    for para in OVERVIEW_PAD_MORE:
        out = F.when(F.length(out) >= min_len, out).otherwise(F.concat_ws("\n\n", out, F.format_string(para, name, industry)))
    return out


def overview_template(name: Column, industry: Column, prefecture: Column | None = None) -> Column:
    ind = nz(industry)
    base = (
        F.when(ind.contains("人材"), F.format_string(OVERVIEW_TEMPLATES["staffing"], name, ind))
        .when(ind.contains("通信"), F.format_string(OVERVIEW_TEMPLATES["telecom"], name, ind))
        .otherwise(F.format_string(OVERVIEW_TEMPLATES["other"], name, ind))
    )
    if prefecture is None:
        return base
    known = F.coalesce(prefecture.isin(*PREFECTURES), F.lit(False))
    return F.when(known, F.concat(F.format_string("%sに本社を置く。", prefecture), base)).otherwise(base)


def fill_overviews(profiles: DataFrame, style: str = "expand", min_len: int = 300) -> DataFrame:
    """Pad short overviews (``expand``) or write missing ones from templates
    (``basic``, or ``detailed`` naming a known prefecture)."""
    ov, name, ind = nz("overview_text"), nz("name"), nz("industry")
    if style == "expand":
        needs = F.length(ov) < min_len
        new = expand_overview(ov, name, ind, min_len)
    elif style in ("basic", "detailed"):
        needs = trim_ws(ov, PY_WS) == ""
        new = overview_template(name, ind, F.col("prefecture_name") if style == "detailed" else None)
    else:
        raise ValueError(f"unknown overview style {style!r}")
    return profiles.select(
        "website", F.when(needs, new).otherwise(F.col("overview_text")).alias("overview_text"), needs.alias("filled")
    )


def strip_boilerplate(profiles: DataFrame, phrases: list[str] | None = None, sentences: list[str] | None = None, min_len: int = 100) -> DataFrame:
    """Remove stock sentences and disclaimer phrases from overviews, then
    blank lines; text left under ``min_len`` characters becomes the basic
    template.  Empty overviews stay empty."""
    phrases = BOILERPLATE_PHRASES if phrases is None else phrases
    sentences = STOCK_SENTENCES if sentences is None else sentences
    ov = F.col("overview_text")
    out = ov
    for p in list(sentences) + list(phrases):
        out = F.replace(out, F.lit(p), F.lit(""))
    out = F.regexp_replace(out, f"\\n{PY_WS}*\\n+", "\n\n")
    out = F.regexp_replace(out, f"\\n{PY_WS}*\\n", "\n")
    out = trim_ws(out, PY_WS)
    empty_in = ov.isNull() | (ov == "")
    result = F.when(empty_in, ov).when(F.length(out) < min_len, overview_template(nz("name"), nz("industry"))).otherwise(out)
    return profiles.select("website", result.alias("overview_text"), (~result.eqNullSafe(ov)).alias("changed"))


# Guessed locations --------------------------------------------------------------

# Prefectural capitals, used as the coarse city of a guessed location.
PREFECTURE_CAPITALS = {
    "北海道": "札幌市", "青森県": "青森市", "岩手県": "盛岡市", "宮城県": "仙台市", "秋田県": "秋田市",
    "山形県": "山形市", "福島県": "福島市", "茨城県": "水戸市", "栃木県": "宇都宮市", "群馬県": "前橋市",
    "埼玉県": "さいたま市", "千葉県": "千葉市", "東京都": "新宿区", "神奈川県": "横浜市", "新潟県": "新潟市",
    "富山県": "富山市", "石川県": "金沢市", "福井県": "福井市", "山梨県": "甲府市", "長野県": "長野市",
    "岐阜県": "岐阜市", "静岡県": "静岡市", "愛知県": "名古屋市", "三重県": "津市", "滋賀県": "大津市",
    "京都府": "京都市", "大阪府": "大阪市", "兵庫県": "神戸市", "奈良県": "奈良市", "和歌山県": "和歌山市",
    "鳥取県": "鳥取市", "島根県": "松江市", "岡山県": "岡山市", "広島県": "広島市", "山口県": "山口市",
    "徳島県": "徳島市", "香川県": "高松市", "愛媛県": "松山市", "高知県": "高知市", "福岡県": "福岡市",
    "佐賀県": "佐賀市", "長崎県": "長崎市", "熊本県": "熊本市", "大分県": "大分市", "宮崎県": "宮崎市",
    "鹿児島県": "鹿児島市", "沖縄県": "那覇市",
}
BIG6 = ["東京都", "大阪府", "愛知県", "神奈川県", "埼玉県", "千葉県"]
IMPUTE_STRATEGIES = ["marked", "placeholder", "prefecture", "capital", "mixed", "industry_city"]


def _pick(arr: Column, salt: str) -> Column:
    """A deterministic choice from an array, by a hash of the website (the
    same company always gets the same value)."""
    h = F.conv(F.substring(F.md5(F.concat(F.lit(salt), nz("website"))), 1, 8), 16, 10).cast("long")
    return F.element_at(arr, (F.pmod(h, F.size(arr)) + 1).cast("int"))


def _industry_city(pref_from_name: Column, stored_pref: Column) -> tuple[Column, Column]:
    """Address and prefecture of the ``industry_city`` strategy."""
    lit_map = F.create_map(*[
        x for ind, prefs in INDUSTRY_LOCATIONS.items()
        for x in (F.lit(ind), F.create_map(*[y for p, cities in prefs.items() for y in (F.lit(p), F.array(*[F.lit(c) for c in cities]))]))
    ])
    places = F.element_at(lit_map, nz("industry"))
    listed = places.isNotNull()
    cities_there = F.element_at(places, pref_from_name)
    any_pref = _pick(F.map_keys(places), "pref")
    known_stored = stored_pref.isin(*PREFECTURES)
    pref = (
        F.when(listed & cities_there.isNotNull(), pref_from_name)
        .when(listed, any_pref)
        .when(pref_from_name.isNotNull(), pref_from_name)
        .when(F.coalesce(known_stored, F.lit(False)), stored_pref)
        .otherwise(F.lit("東京都"))
    )
    city = F.when(listed, _pick(F.element_at(places, pref), "city"))
    addr = F.when(listed, F.concat(pref, city)).otherwise(F.concat(pref, F.lit("内")))
    return addr, pref


def industry_prefecture(industry: Column) -> Column:
    """The default prefecture of an industry: Aichi for manufacturing, else Tokyo."""
    return F.when(nz(industry).startswith("製造業"), F.lit("愛知県")).otherwise(F.lit("東京都"))


def impute_locations(profiles: DataFrame, place_words: DataFrame, strategy: str = "prefecture") -> DataFrame:
    """A coarse, clearly marked location for each profile: from a place word
    in the name, else the industry's default prefecture.  ``location_source``
    says which (``name`` or ``industry``); reports never count these as
    real addresses."""
    if strategy not in IMPUTE_STRATEGIES:
        raise ValueError(f"unknown strategy {strategy!r}")
    guess = infer_prefectures(profiles, place_words).select(F.col("website").alias("__w"), F.col("prefecture").alias("__pref"))
    p = profiles.join(guess, profiles["website"] == guess["__w"], "left")
    from_name = F.col("__pref").isNotNull()
    pref = F.coalesce(F.col("__pref"), industry_prefecture(F.col("industry")))
    capital = F.element_at(F.create_map(*[x for k, v in PREFECTURE_CAPITALS.items() for x in (F.lit(k), F.lit(v))]), pref)
    name = nz("name")
    if strategy == "marked":
        addr = F.concat(pref, F.lit("（推測）"))
    elif strategy == "placeholder":
        addr = F.when(from_name, F.concat(name, F.lit("の本社所在地"))).otherwise(F.concat(pref, F.lit("（詳細住所は要確認）")))
    elif strategy == "prefecture":
        addr = F.concat(pref, F.lit("内"))
    elif strategy == "capital":
        addr = F.concat(pref, F.coalesce(capital, F.lit("")))
    elif strategy == "mixed":
        addr = F.when(pref.isin(*BIG6), F.concat(pref, F.coalesce(capital, F.lit("")))).otherwise(F.concat(pref, F.lit("内")))
    else:
        stored = F.col("prefecture_name") if "prefecture_name" in profiles.columns else F.lit(None).cast("string")
        addr, pref = _industry_city(F.col("__pref"), stored)
    return p.select(
        "website", "name", "industry",
        addr.alias("hq_address_raw"), pref.alias("prefecture_name"),
        F.when(from_name, F.lit("name")).otherwise(F.lit("industry")).alias("location_source"),
    )


# The address cascade ---------------------------------------------------------------


def blank(c: Column) -> Column:
    """NULL or ''."""
    return F.coalesce(c, F.lit("")) == ""


def _size0(c: str) -> Column:
    return F.coalesce(F.size(c), F.lit(0))


def complete_addresses(profiles: DataFrame, elements: DataFrame, companies: DataFrame) -> DataFrame:
    """Fill address and prefecture through a six-step cascade: evidence
    address lines, the listed prefecture, place words in the name, a
    prefecture-level placeholder, a name placeholder, place words in the
    website (else Tokyo).  ``location_source`` marks how each was found."""
    ev = elements.groupBy(site_key("website").alias("__k")).agg(
        F.min_by(F.array_join("address_lines", " "), F.col("reply_id")).alias("__lines")
    )
    co = companies.groupBy(site_key("website").alias("__k")).agg(
        F.max(F.when(F.col("prefecture") != "", F.col("prefecture"))).alias("__listed")
    )
    p = profiles.withColumn("__k", site_key("website")).join(ev, "__k", "left").join(co, "__k", "left")
    lines = trim_ws(F.col("__lines"), PY_WS)
    has_lines = F.coalesce(lines != "", F.lit(False))
    addr1 = F.when(has_lines, lines).otherwise(F.col("hq_address_raw"))
    pref1 = F.when(has_lines & prefecture_in(lines).isNotNull(), prefecture_in(lines)).otherwise(F.col("prefecture_name"))
    pref2 = F.when(blank(pref1), F.col("__listed")).otherwise(pref1)
    hint = first_contained(nz("name"), [w for w, _ in NAME_PLACE_HINTS], [v for _, v in NAME_PLACE_HINTS])
    pref3 = F.when(blank(pref2), hint).otherwise(pref2)
    addr4 = F.when(blank(addr1) & ~blank(pref3), F.concat(pref3, F.lit("（詳細住所は要確認）"))).otherwise(addr1)
    addr5 = F.when(blank(addr4), F.concat(nz("name"), F.lit("の本社所在地（要確認）"))).otherwise(addr4)
    url_hint = first_contained(F.lower(nz("website")), [w for w, _ in URL_PLACE_HINTS], [v for _, v in URL_PLACE_HINTS])
    pref6 = F.when(blank(pref3), F.coalesce(url_hint, F.lit("東京都"))).otherwise(pref3)
    source = (
        F.when(has_lines, F.lit("evidence"))
        .when(~blank(F.col("hq_address_raw")), F.coalesce(F.col("location_source"), F.lit("evidence")))
        .when(~blank(pref2), F.lit("industry"))
        .when(~blank(pref3), F.lit("name"))
        .otherwise(F.lit("default"))
    )
    return p.select("website", addr5.alias("hq_address_raw"), pref6.alias("prefecture_name"), source.alias("location_source"))


# Failure records and signals --------------------------------------------------------

FAILURE_SHAPES = ["minimal", "templated"]


def failure_records(failures: DataFrame, profiles: DataFrame, shape: str = "minimal") -> DataFrame:
    """Stored rows for companies whose enrichment failed.

    ``minimal`` rows carry status ``failed`` and the error in ``signals``;
    ``templated`` rows carry status ``error``, a template overview and three
    stock challenges.  Companies already stored with status ``ok`` get no
    failure row, so a failure never overwrites good data.
    """
    good = profiles.where(F.col("status") == "ok").select(site_key("website").alias("__k"))
    f = failures.withColumn("__k", site_key("website")).join(good, "__k", "left_anti")
    signals = F.to_json(F.struct(F.col("error").alias("error")))
    if shape == "minimal":
        return f.select("website", "name", "industry", F.lit("failed").alias("status"), signals.alias("signals"),
                        F.array().cast(EMPTY).alias("pain_hypotheses"), F.lit(None).cast("string").alias("overview_text"))
    if shape == "templated":
        return f.select("website", "name", "industry", F.lit("error").alias("status"), signals.alias("signals"),
                        F.array(*[F.lit(c) for c in GENERIC_CHALLENGES]).alias("pain_hypotheses"),
                        overview_template(nz("name"), nz("industry")).alias("overview_text"))
    raise ValueError(f"unknown failure shape {shape!r}")


def latest_failures(task_log: DataFrame) -> DataFrame:
    """Companies whose latest attempt neither succeeded nor was skipped, with
    its error text; an attempt without a status has failed.  The
    latest attempt per company is a map-side ``max_by``."""
    last = task_log.groupBy("website").agg(F.max_by(F.struct("status", "error"), F.struct("event_time", "attempt_id")).alias("l"))
    return last.where(~F.coalesce("l.status", F.lit("")).isin(*SUCCESS_STATUSES, "skipped")).select("website", F.col("l.error").alias("error"))


def attach_signals(profiles: DataFrame, buckets: DataFrame, elements: DataFrame, as_of) -> DataFrame:
    """Signals JSON per profile: URLs found in discovery, evidence elements
    found in extraction, and the processing time."""
    urls = buckets.groupBy(site_key("website").alias("__k")).agg(F.count(F.lit(1)).alias("urls"))
    el = elements.groupBy(site_key("website").alias("__k")).agg(
        F.sum(sum(_size0(c) for c in ["address_lines", "employee_mentions", "service_heads", "product_heads"])).alias("els")
    )
    p = profiles.select("website", site_key("website").alias("__k")).join(urls, "__k", "left").join(el, "__k", "left")
    sig = F.to_json(F.struct(
        F.coalesce("urls", F.lit(0)).alias("phase_a_urls_found"),
        F.coalesce("els", F.lit(0)).alias("phase_b_elements_found"),
        F.date_format(F.lit(as_of).cast("timestamp"), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("processing_timestamp"),
    ))
    return p.select("website", sig.alias("signals"))
