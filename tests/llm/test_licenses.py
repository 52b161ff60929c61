import re

import pytest
from conftest import sf_dir
from firmspark.llm import licenses as li
from firmspark.llm.words import hash_word

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def fold(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def brute(text):
    words = WORD.findall(fold(text))
    places = {}
    for phrase, label in li.PHRASES.items():
        parts = phrase.split()
        for i in range(len(words) - len(parts) + 1):
            if words[i : i + len(parts)] == parts:
                places.setdefault(i, set()).add(label)
    labels = ",".join(sorted(set().union(*places.values()))) if places else ""
    return len(words), len(places), min(places, default=None), max(places, default=None), labels


def test_places_equal_a_plain_search(spark):
    # Made-up texts: odd case, separators, neighbours and non-ASCII letters.
    odd = [None, "", "MIT License", "mit-LICENSE mit license", "mit licenseé", "the general public  license\x00mit\x7flicense", "MİT license", "apache " * 3 + "license", "mit"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(odd)] + [(None, "apache license", 2)], "doc_id long, text string, score int")
    docs = docs.select("doc_id", "text").union(spark.read.parquet(f"{sf_dir('sf0.001')}/documents.parquet").selectExpr("doc_id + 1000", "text"))
    texts = {r.doc_id: r.text for r in docs.collect()}
    got = li.scan_licenses(docs).collect()
    assert len(got) == len(texts)
    for r in got:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == brute(texts[r.doc_id])
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("Released under the terms of the MIT License.", "mit"),
        ("Licensed under CC BY-NC 4.0.", "cc-by-nc"),
        ("Licensed under CC BY 4.0.", "cc-by"),
        ("Licensed under CC BY.", ""),
        ("permission to use, copy, modify, and/or sell this software", ""),
        ("licensed under the GNU General Public License, version 3.", "gpl"),
    ],
)
def test_templates(spark, text, labels):
    assert li.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().labels == labels


def test_automaton_needs_all_mandatory_words():
    automaton = li.Automaton("a [b c] {2} d")
    hashed = lambda text: [hash_word(w) for w in text.split()]
    assert automaton.match(hashed("a d"), 0) == 2
    assert automaton.match(hashed("a b c x y d e"), 0) == 6
    assert automaton.match(hashed("a b c x y z d"), 0) == -1
    assert automaton.match(hashed("a b d"), 0) == 3
    with pytest.raises(ValueError):
        li.Automaton("a [b")
