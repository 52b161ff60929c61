import random

from firmspark.llm import decontaminate as dc


def plain_tiles(doc, item, window):
    """Greedy tiling by comparing every pair of places, again for every tile."""
    used_doc, used_item, tiles = set(), set(), []
    while True:
        best = (0, 0, 0)
        for d in range(len(doc)):
            for i in range(len(item)):
                n = 0
                while d + n < len(doc) and i + n < len(item) and doc[d + n] == item[i + n] and d + n not in used_doc and i + n not in used_item:
                    n += 1
                best = max(best, (n, -d, -i))
        if best[0] < window:
            return tiles
        n, d, i = best[0], -best[1], -best[2]
        tiles.append((d, i, n))
        used_doc.update(range(d, d + n))
        used_item.update(range(i, i + n))


def test_tiles_equal_plain_search():
    r = random.Random(3)
    for _ in range(150):
        doc, item = ([r.choice("abc") for _ in range(r.randrange(3, 30))] for _ in range(2))
        seeds = [(d, i) for d in range(len(doc) - 2) for i in range(len(item) - 2) if doc[d : d + 3] == item[i : i + 3]]
        assert dc.tile(seeds, 3) == plain_tiles(doc, item, 3)


def test_leaks(spark):
    item = [f"w{i}" for i in range(30)]
    text = " ".join(item)
    rows = [
        (1, "before " + text.upper().replace(" ", ", ") + " after"),
        (2, " ".join(item[20:] + ["x"] + item[10:20] + ["y"] + item[:10])),
        (3, " ".join(item[:12]) + " other words"),
        (4, " ".join(reversed(item))), (5, None), (6, ""), (7, "two words"), (8, "has two words inside"), (None, text), (1, "again"),
    ]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, item_id int")
    bench = spark.createDataFrame([(10, text, 1), (10, text, 1), (11, "Two words!", 1), (12, None, 1), (13, "", 1)], "item_id long, text string, doc_id int")
    got = {(r.doc_id, r.item_id): (r.coverage, r.n_tiles) for r in dc.find_leaks(docs, bench).collect()}
    assert got == {(1, 10): (1.0, 1), (2, 10): (1.0, 3), (None, 10): (1.0, 1), (7, 11): (1.0, 1), (8, 11): (1.0, 1)}
    assert dc.find_leaks(docs.limit(0), bench).count() == dc.find_leaks(docs, bench.limit(0)).count() == 0


def test_short_items_and_texts_without_spaces(spark):
    # Made-up items and texts.
    items = [(1, "日本で一番高い山は富士山です。"), (2, "Blue whale"), (3, "東京"), (4, "ภาษาไทยไม่มีช่องว่าง")]
    rows = [
        (1, "質問：日本で一番高い山は、富士山です！と答えた。"), (2, "The blue, WHALE and a blue whale."), (3, "blue whales or a whale blue"),
        (4, "私は東京に住む"), (5, "京東"), (6, "xภาษาไทยไม่มีช่องว่างy"), (7, "whale"), (8, "日本の山"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    got = dc.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id): (r.coverage, r.n_tiles) for r in got} == {(d, i): (1.0, 1) for d, i in ((1, 1), (2, 2), (4, 3), (6, 4))}
