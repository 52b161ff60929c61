import os
import random
import re

from conftest import sf_dir
from firmspark.llm import near_duplicates as nd
from firmspark.session import run_folder


def brute(rows):
    """Compare all pairs of shingle sets and join linked ones."""
    sets = []
    for _, text in rows:
        words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    group = list(range(len(rows)))
    holders = {}
    for i, s in enumerate(sets):
        for x in s:
            holders.setdefault(x, []).append(i)

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, s in enumerate(sets):
        for j in {j for x in s for j in holders[x] if j < i}:
            both = len(s & sets[j])
            if 100 * both >= 75 * (len(s) + len(sets[j]) - both):
                group[root(i)] = root(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[root(i)] = min(least.get(root(i), doc_id), doc_id)
    return {(d, len(sets[i]), least.get(root(i))) for i, (d, _) in enumerate(rows)}


def check(spark, rows):
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, name int").repartition(6)
    got = nd.link_near_duplicates(docs).collect()
    assert len(got) == len(rows)
    assert {tuple(r) for r in got} == brute(rows)


def test_made_up_near_copies(spark):
    r = random.Random(5)
    word = lambda: f"w{r.randrange(4000)}"
    rows = []
    # Near copies of one text at many distances, more than neighbours cover, and short texts.
    for n, copies, changes in ((60, 150, 3), (200, 60, 12), (12, 40, 1), (3, 10, 1)):
        base = [word() for _ in range(n)]
        for _ in range(copies):
            text = list(base)
            for _ in range(r.randrange(changes + 1)):
                text[r.randrange(n)] = word()
            rows.append((r.randrange(10**9), " ".join(text)))
    rows += [(i, " ".join(word() for _ in range(r.randrange(1, 90)))) for i in range(150)]
    rows += [(None, rows[0][1]), (2_000_000_000, None), (2_000_000_001, ""), (2_000_000_002, " \n\t"), (2_000_000_003, "One  two"), (2_000_000_004, "one two"), rows[5]]
    check(spark, rows)


def test_large_group_is_linked_by_few_pairs(spark, monkeypatch):
    r = random.Random(11)
    # Made-up near copies of one text, of which about half of all pairs are similar.
    base = [f"w{i}" for i in range(150)]
    rows = []
    for i in range(700):
        text = list(base)
        for at in r.sample(range(150), r.randrange(1, 6)):
            text[at] = f"x{r.randrange(10**6)}"
        rows.append((i, " ".join(text)))
    compared, tested = [], nd._tested

    def counted(pairs, payload, test):
        compared.append(pairs.count())
        return tested(pairs, payload, test)

    monkeypatch.setattr(nd, "_tested", counted)
    check(spark, rows)
    assert sum(compared) < 12 * len(rows), compared


def test_stored_documents(spark):
    check(spark, [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf_dir('sf0.01')}/documents.parquet").collect()])


def test_empty_table(spark):
    assert nd.link_near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_write_links_and_roots_once(spark):
    spark.sparkContext.setCheckpointDir(run_folder(spark, "components"))
    roots = nd.components(spark.createDataFrame([(1, 2), (2, 1), (5, 4)], "a long, b long"))
    # One round is enough here: the links, and its roots.
    assert len(os.listdir(spark.sparkContext.getCheckpointDir().removeprefix("file:"))) == 2
    assert {tuple(r) for r in roots.collect()} == {(1, 1), (2, 1), (4, 4), (5, 4)}
