import os
import zlib

import numpy as np
import pytest
from firmspark.llm import token_store as ts
from firmspark.session import run_folder

# Made-up texts: odd white space, special-token text, joined marks, emoji.
ODD_TEXTS = [
    "It's  the end\n\nof   the\tline\r\n", None, "", " ", "a" * 300, "x <|endoftext|> y<|startoftext|>z", "é ́e  café d e\u0085f\x1cg",
    "\U0001f600\U0001f600 don't WE'LL 12345 !!?? 你好", "İstanbul ẞ ﬁ", "a\x01b \x01 c", "\x01", "word " * 400,
]


@pytest.mark.parametrize("width", [1, 7, 16, 17, 32])
def test_pack_round_trip_and_random_access(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 1000, dtype=np.uint64)
    data = ts.pack(ids, width)
    assert len(data) == 16 * width * 8
    for start, count in ((0, 1000), (63, 2), (640, 360), (999, 1), (5, 0)):
        assert (ts.unpack(data, width, start, count) == ids[start : start + count]).all()
    assert ts.pack(ids[:0], width) == b""


def test_store_equals_plain_tokenizer(spark):
    from tokenizers import Tokenizer

    rows = [(i, t, 1) for i, t in enumerate(ODD_TEXTS)] + [(None, "null id", 1), (3, " ", 1)]
    path = run_folder(spark, "tokens-test")
    ts.write_tokens(spark.createDataFrame(rows, "doc_id long, text string, key_0 int").repartition(3), path, ts.word_tokenizer(), block_ids=50)
    plain = Tokenizer.from_file(ts.word_tokenizer())
    got = ts.read_tokens(spark, path).orderBy("start").collect()
    expected = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    assert [r.doc_id for r in got] == [r[0] for r in expected]
    start = 0
    for r, (_, text, _) in zip(got, expected, strict=True):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        assert (r.start, r.n_tokens, r.ids) == (start, len(ids), ids)
        start += len(ids)
    sums = {r.start: r.ids_crc32 for r in ts.token_digests(spark, path).collect()}
    assert sums == {r.start: zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in got}


def test_empty_table(spark):
    path = run_folder(spark, "tokens-test")
    ts.write_tokens(spark.createDataFrame([], "doc_id long, text string"), path, ts.word_tokenizer())
    assert ts.read_tokens(spark, path).count() == 0


def test_whole_texts_equal_plain_tokenizer(spark):
    from tokenizers import Tokenizer

    import pyarrow.parquet as pq

    texts = pq.read_table(f"{os.environ['TEST_DATA_DIR']}/sf0.001/documents.parquet")["text"].to_pylist()
    words = ts.WordIds(open(ts.word_tokenizer(), encoding="utf-8").read())
    plain = Tokenizer.from_file(ts.word_tokenizer()).encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(words.text(t), "<u4").tolist() for t in texts] == [p.ids for p in plain]
