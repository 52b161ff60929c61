import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from firmspark.llm import source_divergence as sd

SCHEMA = "text string, lang string, source string, value int"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def words(text):
    return [w.translate(LOWER) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]


def expected(rows):
    """The report, worked out with Python's own whole numbers and strings."""
    seen, counts = Counter(), defaultdict(Counter)
    for text, lang, source, _ in rows:
        found = words(text or "")
        counts[lang or "", source or ""].update(found)
        seen.update((lang or "", w) for w in set(found))
    for lang in {lang for lang, _ in counts}:
        kept = [w for (of, w), n in seen.items() if of == lang and n >= 30]
        sources = [s for of, s in counts if of == lang]

        def shares(count):
            total = sum(count[w] for w in kept)
            return {w: 1 + 10**9 * (count[w] + 5) // (total + 5 * len(kept)) for w in kept}

        usual = shares(sum((counts[lang, s] for s in sources), Counter()))
        share = {s: shares(counts[lang, s]) for s in sources}
        for s in sources:
            far = sorted((-sum(abs(share[s][w] - share[o][w]) for w in kept), o.encode()) for o in sources if o != s)
            more = sorted((usual[w] - share[s][w], w.encode()) for w in kept if counts[lang, s][w] and share[s][w] > usual[w])[:50]
            for part, found in (("pair", far), ("term", more)):
                yield from ((lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found))


@pytest.fixture(scope="module")
def rows():
    r = random.Random(5)
    vocabulary = ["".join(r.choice("abÉé漢z") for _ in range(r.randrange(1, 5))) for _ in range(150)]
    made_up = []
    for i in range(700):
        source = r.choice(["hot", "hot", "cold", "B", None])
        text = r.choice([" ", ", ", "9"]).join(r.choice(vocabulary[:: 1 + len(source or "")]).title() for _ in range(r.randrange(60)))
        made_up.append((text, r.choice(["en", "en", "de", None]), source, i))
    return [*made_up, (None, "en", "silent", 1), ("rare words only", "xx", "one", 1), ("", "xx", "two", 1), *made_up[:40], ("long " * 200_000, "en", "hot", 0)]


@pytest.mark.parametrize("bits", [64, 5])
def test_report_equals_exact_counts_even_when_digests_collide(spark, rows, bits):
    got = sd.source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(6), bits).collect()
    assert sorted(map(tuple, got)) == sorted(expected(rows))


def test_empty_table(spark):
    assert sd.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_terms_end_with_their_text():
    terms, term, text = sd.distinct_terms(pa.array(["one two", "Two", None, "x1y"]))
    assert [(terms[int(t)].as_py(), int(d)) for t, d in zip(term, text)] == [("one", 0), ("two", 0), ("two", 1), ("x", 3), ("y", 3)]
