"""Page-corpus jobs: the HTML reader on made-up pages, result links against
SQL, and the page jobs over the stored pages."""

from __future__ import annotations

import time

import pytest

from conftest import assert_same, duck, sf_dir
from firmspark.functions.html import around_keywords, main_text, read_page
from firmspark.operators import pages
from firmspark.plans import queries

# A made-up company page with chrome, an unclosed tag and a stray end tag.
PAGE = (
    "<html><head><title>例 | 会社概要</title><script>var s='</p>';</script><style>p{}</style></head><body>"
    "<header><nav><a href='/'>ホーム</a></nav></header><main><h1>会社概要</h1>"
    "<table><tr><th>所在地</th><td>〒100-0001 東京都千代田区千代田1-1</td></tr></table>"
    "<ul><li>・Webサイト制作サービスを提供しています<li>・業務用ソフトウェア製品の開発と販売</ul></p>"
    "<p>設立：1999年 資本金：1,000万円 従業員数：120名</main><footer>Copyright 例</footer></body></html>"
)


def test_reader_drops_chrome_and_keeps_blocks():
    page = read_page(PAGE)
    r = main_text(page)
    assert r.title == "例 | 会社概要"
    assert "ホーム" not in r.text and "Copyright" not in r.text and "var s" not in r.text
    assert "東京都千代田区千代田1-1" in r.text
    assert "・Webサイト制作サービスを提供しています" in r.lines.split("\n")
    assert list(around_keywords(page, ["所在地"])) == [(0, "所在地")]


def test_reader_knows_what_holds_each_piece_of_broken_markup():
    # Made-up markup: a list item and a cell left open, chrome inside chrome, text before and after all elements.
    page = read_page("a<ul><li>b<li><nav>c<aside>d</nav>e</ul><table><tr><td><p>f<td>g</table>h<button><p>i</button>j")
    texts = [(p, page.elements[h].tag if h >= 0 else None, skip) for p, h, skip in zip(page.pieces, page.holder, page.ignored, strict=True) if isinstance(p, str)]
    assert texts == [
        ("a", None, False), ("b", "li", False), ("c", "nav", True), ("d", "aside", True), ("e", "li", False),
        ("f", "p", False), ("g", "td", False), ("h", None, False), ("i", "p", False), ("j", None, False),
    ]
    assert [page.text(e.begin, e.end) for e in page.elements if e.tag in ("li", "td", "button")] == ["b", "e", "f", "g", "i"]
    assert read_page("").ignored == []


@pytest.mark.parametrize("part", ["<p>x", "<div>", "<li>a", "<a b ", "<a b='", "<!--", "<![CDATA[", "</a ", "<table><td>", "<b>x", "<"])
def test_unclosed_tags_are_read_in_linear_time(part):
    started = time.process_time()
    main_text(read_page(part * 100_000))
    assert time.process_time() - started < 20


# Made-up passages of just over and exactly a hundred characters.
LONG, SHORT = "あ" * 101, "い" * 100


@pytest.mark.parametrize(("html", "heading", "overview"), [
    (f"<h1>例</h1><h2>会社<b>概要</b></h2><p>{SHORT}<p>{LONG[:50]}<i>{LONG[50:]}</i><h2>次</h2>", "会社概要", LONG),
    (f"<h2>企業概要</h2><h3>沿革</h3><div><p>{LONG}</div>", "企業概要", LONG),
    (f"<h3>企業概要</h3><h2>沿革</h2><p>{LONG}", "企業概要", None),
    (f"<nav><h2>会社案内</h2><p>{LONG}</nav><p>{LONG}", None, None),
    (f"<h2>会社案内</h2><aside><p>{LONG}</aside><p>{LONG}<br>&amp;\n end", "会社案内", LONG + " & end"),
    (f"<ul><li><h2>会社 概要</h3><li><h4>会社案内</h4></h3><li><p>{LONG}</ul>", "会社案内", LONG),
    ("", None, None),
    (None, None, None),
])
def test_overview_passages(spark, html, heading, overview):
    rows = [(1, "a", "success", html), (2, "b", "timeout", html)]
    got = pages.page_overview_passages(spark.createDataFrame(rows, "page_id long, website string, status string, html string")).collect()
    assert sorted(map(tuple, got)) == [(1, "a", heading, overview), (2, "b", None, None)]


def test_page_facts_on_made_up_page(spark):
    df = spark.createDataFrame(
        [(1, "https://ex.jp", "https://ex.jp/", "about", "success", PAGE), (2, "https://ex.jp", "https://ex.jp/x", "other", "timeout", None)],
        "page_id long, website string, url string, page_type string, status string, html string",
    )
    texts = pages.page_text(df)
    got = {r["page_id"]: r for r in pages.page_facts(texts).collect()}
    f = got[1]
    assert f["headcount"] == 120 and f["founded_year"] == 1999 and f["capital"].startswith("1,000万円")
    assert f["address_mentions"][0] == "〒100-0001" and any(m.startswith("東京都千代田区") for m in f["address_mentions"])
    # The product line also holds service words (開発, 販売), so it is both.
    assert f["services"] == ["Webサイト制作サービスを提供しています", "業務用ソフトウェア製品の開発と販売"]
    assert f["products"] == ["業務用ソフトウェア製品の開発と販売"]
    t2 = [r for r in texts.collect() if r["page_id"] == 2][0]
    assert t2["status"] == "timeout" and t2["text"] == "" and t2["length"] == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_result_links_match_sql(spark, folder):
    d = sf_dir(folder)
    assert_same(queries.result_links(spark, d), duck(d), pages.RESULT_LINKS_SQL)


@pytest.mark.parametrize("name", ["page_text", "page_sections", "address_mentions", "extract_offerings", "page_facts", "clean_addresses"])
def test_page_jobs_produce_rows(spark, name):
    df = getattr(queries, name)(spark, sf_dir("odd"))
    assert df.count() > 0


def test_page_facts_find_facts_in_stored_pages(spark):
    f = queries.page_facts(spark, sf_dir("sf0.01"))
    stats = f.selectExpr("count(headcount) h", "count(founded_year) y", "count(capital) c", "sum(size(address_mentions)) a").first()
    assert stats["h"] > 0 and stats["y"] > 0 and stats["c"] > 0 and stats["a"] > 0
