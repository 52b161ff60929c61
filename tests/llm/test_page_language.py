import random

from conftest import sf_dir
from firmspark.llm import page_language as pl


def test_stored_pages(spark):
    """The addresses of the stored pages name their language, which is no input."""
    got = pl.page_languages(spark, sf_dir("sf0.01")).collect()
    assert len(got) == spark.read.parquet(f"{sf_dir('sf0.01')}/pages.parquet").count()
    right = sum(f"/{r.lang}/" in r.url for r in got)
    assert right >= 0.98 * len(got)
    assert all(0 < r.confidence <= 1 for r in got)


def test_evidence_beside_the_text(spark):
    r = random.Random(4)
    # Made-up languages: "x" is written with one set of letters, "y" with another.
    text = lambda lang, n: " ".join("".join(r.choice({"x": "abcde", "y": "vwxyz"}[lang]) for _ in range(5)) for _ in range(n))
    docs = spark.createDataFrame([(lang, text(lang, 200)) for lang in "xy" for _ in range(5)] + [(None, "q"), ("x", None)], "lang string, text string")
    rows = [(i, f"http://a.one.xx/{i}", f"<html lang='x'>{text('x', 30)}", 1) for i in range(40)]
    rows += [(100 + i, f"http://b.two.yy/{i}", f"<html lang=y>{text('y', 30)}", 1) for i in range(40)]
    rows += [
        (200, "http://a.one.xx/q", "", 1), (201, "http://new.two.yy/", None, 1), (202, None, "<html lang='y'><body>", 1),
        (203, "http://a.one.xx/", f"<html lang='x'>{text('y', 60)}", 1), (None, None, None, 1), (204, "junk", "<html lang='zz'>", 1),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, lang int")
    got = {r.page_id: r for r in pl.identify_languages(pages, docs).collect()}
    assert len(got) == len(rows)
    assert all(got[i].lang == "x" and got[100 + i].lang == "y" for i in range(40))
    assert [got[i].lang for i in (200, 201, 202, 203)] == ["x", "y", "y", "y"]
    assert pl.identify_languages(pages.limit(0), docs).count() == 0
    assert {r.lang for r in pl.identify_languages(pages, docs.limit(0)).collect()} == {None}


def test_hosts_without_a_dot_keep_one_row_per_page(spark):
    docs = spark.createDataFrame([("x", "abc abd " * 50), ("y", "vwx vyz " * 50)], "lang string, text string")
    urls = ["http://localhost/", "http://intranet/", "http://intranet/b", None, "", "http://a.b/", "http://b/", "http://x.a.b/", "http://./", "http://b./"]
    pages = spark.createDataFrame([(i, url, "abc abd") for i, url in enumerate(urls)], "page_id long, url string, html string")
    assert sorted(r.page_id for r in pl.identify_languages(pages, docs).collect()) == list(range(len(urls)))
