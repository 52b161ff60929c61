import hashlib
import random

from firmspark.llm import periodic_runs as pr


def all_runs(words):
    """Every maximal repetition, by comparing the text with itself at each period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i < len(words) - period:
            j = i
            while j < len(words) - period and words[j] == words[j + period]:
                j += 1
            if j > i and j + period - i >= max(12, 2 * period):
                found.setdefault((i, j + period - i), period)
            i = max(j, i + 1)
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_texts(r):
    for _ in range(120):
        letters = r.choice(["ab", "abc", "abcdefgh"])
        text = []
        for _ in range(r.randrange(1, 5)):
            block = [r.choice(letters) for _ in range(r.choice([1, 2, 3, 5, 8, 17, 40]))]
            text += (block * r.randrange(1, 9))[: r.randrange(1, 200)]
        yield " ".join(text)
    yield "x " * 700
    yield "é\t漢\n" * 30 + "é"
    yield "A a " * 9


def test_runs_and_collapsed_texts_equal_brute_force(spark):
    rows = [(i, text, "kept out") for i, text in enumerate(made_up_texts(random.Random(3)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, period string").repartition(7)
    got = {row.doc_id: row for row in pr.collapse_runs(docs).collect()}
    assert len(got) == len(rows)
    for doc_id, text, _ in rows:
        runs = all_runs(text.split())
        assert [tuple(r) for r in got[doc_id].runs] == runs
        assert got[doc_id].collapsed == collapsed(text.split(), runs)


def test_long_runs_are_stitched_across_tiles(spark):
    block = [f"w{i}" for i in range(900)]
    text = ["start", *block * 12, "end"]
    docs = spark.createDataFrame([(1, " ".join(text))], "doc_id long, text string")
    assert [tuple(r)[2:] for r in pr.find_runs(docs).collect()] == [(1, 10800, 900)]


def test_odd_rows(spark):
    repeated = "again " * 20
    rows = [(1, None), (2, ""), (3, " \n"), (None, repeated), (None, "other"), (4, repeated), (4, repeated), (4, "plain words")]
    got = pr.run_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_runs, r.length or 0) for r in got) == [(0, 0, 0), (0, 1, 20), (1, 0, 0), (2, 0, 0), (3, 0, 0), (4, 0, 0), (4, 1, 20), (4, 1, 20)]
    empty = hashlib.sha256(b"").hexdigest()
    assert {(r.runs_sha256, r.collapsed_sha256) for r in got if r.doc_id in (1, 2, 3)} == {(empty, empty)}
    best = next(r for r in got if r.doc_id == 4 and r.n_runs)
    assert (best.start, best.period, best.exponent_milli) == (0, 1, 20000)
    assert best.runs_sha256 == hashlib.sha256(b"0,20,1\n").hexdigest()
    assert pr.run_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
