import random
from collections import Counter, defaultdict

import pytest
from firmspark.llm import mixing

ONE_HALF = {f"s{i}": 0.5 / 19 for i in range(19)} | {"half": 0.5}
MANY = {f"s{i}": 0.5 / 199 for i in range(199)} | {"half": 0.5}
UNEVEN = {"a": 61.0, "b": 20.0, "c": 7.5, "d": 7.5, None: 4.0, "tiny": 0.001, "none": 0.0}


@pytest.mark.parametrize("weights", [ONE_HALF, MANY, UNEVEN])
def test_mix_stays_within_one_block_of_the_given_weights(spark, weights):
    slots, total = 20_000, sum(weights.values())
    # One document of one block for every turn that a source can have.
    docs = spark.createDataFrame([(s, int(slots * w / total) + 3) for s, w in weights.items()], "source string, n int")
    docs = docs.selectExpr("source", "explode(sequence(1, n)) doc_id", "'x' text")
    rows = spark.createDataFrame(list(weights.items()), "source string, weight double")
    got = mixing.mix(docs, rows, 16, block_chars=1).where(f"slot < {slots}").orderBy("slot").collect()
    assert [r.slot for r in got] == list(range(slots))
    done = Counter()
    for t, r in enumerate(got, 1):
        done[r.source] += 1
        assert r.block == done[r.source] - 1
        if t % 7 == 0:
            assert all(abs(done[s] - t * w / total) < 1 for s, w in weights.items())


def test_any_weights_stay_within_two_blocks():
    r = random.Random(5)
    for _ in range(60):
        weights = {f"s{i}": r.random() ** r.choice([1, 4, 12]) + 1e-6 for i in range(r.randrange(1, 12))}
        total, paths = sum(weights.values()), mixing.tree_paths(weights)
        taken = set()
        for name, path in paths.items():
            for k in range(int(3000 * weights[name] / total)):
                slot = k
                for mine, both, first in path:
                    slot = ((2 * slot + 1) * both - first) // (2 * mine)
                assert slot not in taken
                taken.add(slot)
                share = weights[name] / total
                assert k - slot * share > -2 and k + 1 - (slot + 1) * share < 2


def test_every_document_has_a_place(spark):
    # Made-up rows: a source with most of the text, null ids, sources and texts, repeats.
    rows = [(i, "x" * (i % 50), "big" if i % 3 else f"s{i % 7}", 0) for i in range(3000)]
    rows += [(None, "a", None, 0), (5, None, "s1", 0), (5, None, "s1", 0), (6, "z" * 5000, "s2", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, slot int").repartition(7)
    got = mixing.mix(docs, mixing.flat_weights(docs), 16, block_chars=400).collect()
    assert Counter((r.doc_id, r.text, r.source) for r in got) == Counter(r[:3] for r in rows)
    places = defaultdict(list)
    for r in got:
        places[r.source].append((r.place, max(len(r.text or ""), 1), r.slot, r.block))
    for source in places.values():
        at, source = 0, sorted(source)
        for place, size, _, block in source:
            assert place == at and block == place // 400
            at += size
        assert [s[2] for s in source] == sorted(s[2] for s in source)
    slots = defaultdict(set)
    for r in got:
        slots[r.slot].add((r.source, r.block))
    assert all(len(x) == 1 for x in slots.values())


def test_sources_without_weight_come_last_and_empty_tables_stay_empty(spark):
    docs = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], "doc_id long, text string, source string")
    only = spark.createDataFrame([("y", 1.0)], "source string, weight double")
    assert [r.doc_id for r in mixing.mix(docs, only, 4).orderBy("slot").collect()] == [2, 1]
    assert mixing.mix(docs.limit(0), only, 4).count() == 0
    assert mixing.mix(docs, only.limit(0), 4).count() == 2
