import hashlib
import random

import numpy as np
from firmspark.llm import fingerprints as fp


def expected(rows):
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    texts = [r[1] or "" for r in rows]
    for i, (doc_id, _) in enumerate(rows):
        text, after = texts[i], texts[(i + 1) % len(rows)]
        cut = len(text) // 4
        yield doc_id, len(text), hashlib.sha256((text[: len(text) - cut] + after[:cut]).encode()).hexdigest()


def test_edits_follow_the_order_of_ids(spark):
    r = random.Random(1)
    # Made-up texts: empty, null, accented, and one much longer than the rest.
    rows = [(i * 7, "".join(r.choice("abé 漢\n") for _ in range(r.choice([0, 1, 3, 40, 900])))) for i in range(200)]
    rows += [(None, "no id"), (14, "twice"), (14, "twice"), (21, None), (3, "long text " * 30_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5).selectExpr("*", "1 as part", "2 as ahead")
    got = fp.edited_likeness(docs, 6).collect()
    key = lambda r: (r[0] is not None, r[0] or 0, *r[1:])
    assert sorted(((g.doc_id, g.n_chars, g.edited_sha256) for g in got), key=key) == sorted(expected(rows), key=key)
    twice = {g.fingerprint for g in got if g.doc_id == 14 and g.n_chars == 5}
    assert len(twice) == 1
    assert all(0 <= g.near_edited <= 1 and 0 <= g.near_next <= 1 for g in got)


def test_one_row_and_empty_table(spark):
    one = fp.edited_likeness(spark.createDataFrame([(1, "abcdefgh")], "doc_id long, text string"), 4).collect()
    assert [(r.doc_id, r.edited_sha256) for r in one] == [(1, hashlib.sha256(b"abcdefab").hexdigest())]
    assert fp.edited_likeness(spark.createDataFrame([], "doc_id long, text string"), 4).count() == 0


def test_estimates_are_near_the_true_shares():
    r = random.Random(2)
    words = ["".join(r.choice("abcdefghij") for _ in range(6)) for _ in range(5000)]
    long, short = " ".join(words), " ".join(words[1000:1500])
    shingles = lambda t: {t[i : i + fp.SHINGLE] for i in range(len(t) - fp.SHINGLE + 1)}
    true = len(shingles(short) & shingles(long)) / len(shingles(short) | shingles(long))
    assert abs(fp.likeness(fp.sketch(short), fp.sketch(long)) - true) < 0.04
    assert fp.containment(fp.sketch(short), fp.sketch(long)) == 1.0
    parts = np.union1d(fp.sketch(long[:9000]), fp.sketch(long[9000 - fp.SHINGLE + 1 :]))
    assert (parts == fp.sketch(long)).all()
    assert (fp.decode(fp.encode(parts)) == parts).all()
    assert fp.likeness(fp.sketch(""), fp.sketch("")) == 1.0 and fp.likeness(fp.sketch("a"), fp.sketch("")) == 0.0
