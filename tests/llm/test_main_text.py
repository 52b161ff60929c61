import html
import re
import time

from conftest import sf_dir
from firmspark.llm import main_text as mt

# Made-up pages: no content element, boilerplate inside the article, broken markup.
DIVS = """<html><head><title>No</title></head><body><div id="top-menu"><a href="/">Home</a> <a>More</a></div>
<div class="cookie-notice">We use cookies.</div><div class="post"><h1>A  title &amp; more</h1><p>First <b>bo</b>ld&nbsp;words
here, enough to read.<p>Second one.</p><form>Mail <input></form><ul><li>One<li>Two</ul></div>
<div class="comments"><p>Nice post, I read all of it and liked every word.</p></div><footer>&copy; x</footer></body>"""
ARTICLE = """<nav>Menu</nav><article><header><h1>Head</h1></header><p>Text &lt;b&gt; a<!-- no --> b.</p><script>var x = "</p>";</script>
<div class="ad">Buy</div><p>End</p><section class="reader-comments"><p>Me too</p></section></article><aside>See also</aside><p>Outside"""


def test_article_texts_come_out_whole(spark):
    pages = spark.read.parquet(f"{sf_dir('sf0.01')}/pages.parquet")
    got = {r.page_id: r for r in mt.page_main_texts(spark, sf_dir("sf0.01")).collect()}
    for page in pages.collect():
        article = re.search("<article>(.*?)(</article>|$)", page.html, re.S)[1]
        blocks = re.split("</?(?:p|h1)>", article)
        lines = [" ".join(html.unescape(re.sub("<[^>]*>", "", re.sub("<br>", " ", b))).split()) for b in blocks]
        assert got[page.page_id].text == "\n".join(filter(None, lines))
        assert got[page.page_id].n_chars == len(got[page.page_id].text)


def test_made_up_pages(spark):
    rows = [(1, "u", DIVS, 1), (2, None, ARTICLE, 1), (3, "u", None, 1), (None, "u", "", 1), (5, "u", "plain words only", 1), (6, "u", "<div <p", 1)]
    known = spark.read.parquet(f"{sf_dir('sf0.001')}/pages.parquet")
    got = mt.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text int"), mt.learn_scores(known))
    texts = {r.page_id: r.text for r in got.collect()}
    assert texts[1] == "A title & more\nFirst bold words here, enough to read.\nSecond one.\nOne\nTwo"
    assert texts[2] == "Head\nText <b> a b.\nEnd"
    assert texts[3] == texts[None] == ""
    assert texts[5] == "plain words only"
    assert mt.learn_scores(known.limit(0)).words.max() > 0


def test_layout_names_and_kinds_never_empty_an_article(spark):
    known = spark.read.parquet(f"{sf_dir('sf0.001')}/pages.parquet")
    text = "<h1>Head</h1><p>A made-up text of some words.</p>"
    # Made-up pages: boilerplate words in the names of what holds the article.
    whole = [
        f'<body class="has-sidebar"><article>{text}</article></body>',
        f'<nav>Menu</nav><article class="post category-social">{text}</article>',
        f'<main><div class="with-sidebar"><article>{text}</article></div></main>',
        f'<form id="page"><div class="menu-open"><main>{text}</main></div></form>',
        f'<div class="comments-open"><article>{text}</article></div><footer>x</footer>',
        f'<article>{text}</article><div id="comments"><article class="comment">{"I read it all. " * 20}</article></div>',
        f'<div class="post">{text}</div><div id="comments"><article class="comment">{"I read it all. " * 20}</article></div>',
    ]
    # Headlines in boxes of their own.
    head, rest = text.split("<p>")
    whole += [
        f'<article><header class="entry-header">{head}</header><p>{rest}</article>',
        f'<nav>Menu</nav><article><div class="article-header">{head}</div><p>{rest}</article>',
        f'<article><div class="post-banner">{head}</div><p>{rest}</article>',
        f'<header class="site-header">Site</header><div class="post"><header class="entry-header">{head}</header><p>{rest}</div>',
    ]
    # A kind of block that other pages only show outside their content.
    links = '<article><p>x</p></article><div class="list"><p>' + "link " * 5000 + "</p></div>"
    whole.append('<article><div class="list"><h1>Head</h1><p>A made-up text of some words.</p></div></article>')
    pages = spark.createDataFrame([(i, "u", p) for i, p in enumerate(whole)], "page_id long, url string, html string")
    scores = mt.learn_scores(known.select("html").unionByName(spark.createDataFrame([(links,)], "html string")))
    for row in mt.extract_main_text(pages, scores).collect():
        assert row.text == "Head\nA made-up text of some words.", whole[row.page_id]


def test_broken_markup_takes_linear_time():
    # A megabyte each of made-up tags that never end, in nested and repeated forms.
    for part in ("<a b ", "<div ", "<script ", "<div>", "<div></p>", '<a "', "</div>"):
        start = time.process_time()
        assert not any(b.text() for b in mt.read_blocks(part * (1_000_000 // len(part))))
        assert time.process_time() - start < 30, part
