"""Store documents as token ids, each in the fewest bits the vocabulary needs.

``write_tokens`` tokenises whole texts and writes a table of blocks; each
block holds the ids of consecutive documents, packed at a fixed width, with
the offsets of its documents.  Spark writes and commits the blocks, so they lie
wherever Spark can write and a task that is run again leaves no half files.
``read_tokens`` gives the ids back, and ``unpack`` reads any range of a block
without unpacking what lies before it.

Format of one row: ``shard`` (the shards, in ascending order, hold the
documents in order), ``block`` (number within the shard), ``first`` (ids of the
shard before this block), ``doc_ids`` and ``counts`` (ids per document),
``width`` (bits per id), ``data``.  In ``data``, 64 ids take ``width``
little-endian 64-bit words; id i of 64 lies at bit ``i * width`` of them.

A null or empty text is a document that holds only the end id.  A null
``doc_id`` stays null and sorts first; repeated rows each keep their own ids.
Other columns are not stored.  An empty table gives an empty store.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
import zlib
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import run_folder
from ..sources.tables import read_table

END_ID = 1
BLOCK_IDS = 1 << 18
_CACHED_WORDS = 1 << 20
_PIECE = 1 << 20

BLOCKS = "shard int, block int, first long, doc_ids array<long>, counts array<long>, width int, data binary"


def pack(ids: np.ndarray, width: int) -> bytes:
    """Pack ids below ``2**width`` (``width`` up to 32) at ``width`` bits each."""
    rows = np.zeros((-(-len(ids) // 64), 64), np.uint64)
    rows.ravel()[: len(ids)] = ids
    out = np.zeros((len(rows), width), np.uint64)
    for i in range(64):
        word, bit = divmod(i * width, 64)
        out[:, word] |= rows[:, i] << np.uint64(bit)
        if bit + width > 64:
            out[:, word + 1] |= rows[:, i] >> np.uint64(64 - bit)
    return out.astype("<u8").tobytes()


def unpack(data: bytes, width: int, start: int, count: int) -> np.ndarray:
    """Ids ``start`` to ``start + count`` of a packed block, as 32-bit integers.
    Only the groups of 64 ids that hold them are read."""
    low, high = start // 64, -(-(start + count) // 64)
    words = np.frombuffer(data, "<u8", (high - low) * width, low * width * 8).reshape(-1, width)
    rows = np.empty((high - low, 64), np.uint32)
    mask = np.uint64((1 << width) - 1)
    for i in range(64):
        word, bit = divmod(i * width, 64)
        value = words[:, word] >> np.uint64(bit)
        if bit + width > 64:
            value = value | words[:, word + 1] << np.uint64(64 - bit)
        rows[:, i] = value & mask
    return rows.ravel()[start - low * 64 : start - low * 64 + count]


def _latin(pattern: str) -> str:
    """The pattern with its Unicode classes L and N spelled out for Latin-1."""
    for kind in "LN":
        members = "".join(chr(c) for c in range(256) if unicodedata.category(chr(c))[0] == kind)
        pattern = pattern.replace(rf"[\p{{{kind}}}]", f"[{members}]").replace(rf"\p{{{kind}}}", members)
    return pattern


class WordIds:
    """Token ids of texts, as little-endian 32-bit integers.

    For vocabularies that drop white space, fold case and then split text by
    one pattern, as the tokenizer's own file states.  Text is split here, and
    only words not met before go through the tokenizer, many at once, parted
    by a control character whose own id marks where the next word begins.
    Outside Latin-1, where libraries may fold or class letters differently,
    a string between spaces goes through the tokenizer unsplit.  The cache is
    emptied when full.
    """

    MARK = "\x01"

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer)
        if self._plain("a b").tolist() != [*self._plain("a"), *self._plain("b")]:
            raise ValueError("the vocabulary must not hold white space")
        self._pattern = re.compile(_latin(json.loads(tokenizer)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]))
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._mark = self._plain(self.MARK)[0]
        self._words: dict[str, bytes] = {}

    def _plain(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def _split(self, text: str) -> list[str]:
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            plain = False
        else:
            plain = not any(s in text for s in self._special)
        if plain:
            return self._pattern.findall(text.lower())
        if " " in text:
            return [word for string in text.split(" ") for word in self._split(string)]
        return [text] if text else []

    def _learn(self, words: set[str]) -> None:
        odd = {w for w in words if self.MARK in w}
        plain = list(words - odd)
        ids = self._plain(f" {self.MARK} ".join(plain))
        cuts, data = np.flatnonzero(ids == self._mark) * 4, ids.tobytes()
        if plain:
            for word, low, high in zip(plain, [0, *(cuts + 4).tolist()], [*cuts.tolist(), len(data)], strict=True):
                self._words[word] = data[low:high]
        for word in odd:
            self._words[word] = self._plain(word).tobytes()

    def text(self, text: str) -> bytes:
        """The ids of a whole text, taken in pieces that end at a space."""
        out, at = [], 0
        while at < len(text):
            cut = text.find(" ", at + _PIECE)
            cut = len(text) if cut < 0 else cut
            words = self._split(text[at:cut])
            if len(self._words) >= _CACHED_WORDS:
                self._words.clear()
            if new := set(words).difference(self._words):
                self._learn(new)
            out.append(b"".join(map(self._words.__getitem__, words)))
            for word in new:
                if len(word) > 64:
                    del self._words[word]
            at = cut + 1
        return b"".join(out)


_KNOWN: dict[str, WordIds] = {}


def _word_ids(tokenizer: str) -> WordIds:
    if tokenizer not in _KNOWN:
        _KNOWN.clear()
        _KNOWN[tokenizer] = WordIds(tokenizer)
    return _KNOWN[tokenizer]


def _blocks(tokenizer: str, width: int, end_id: int, block_ids: int) -> Callable:
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, shard = _word_ids(tokenizer), TaskContext.get().partitionId()
        schema = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("first", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64())), ("width", pa.int32()), ("data", pa.binary())])
        ids, docs, held, block, first = [], [], 0, 0, 0

        def row() -> pa.RecordBatch:
            data = pack(np.frombuffer(b"".join(ids), "<u4"), width)
            values = (shard, block, first, docs, [len(x) // 4 for x in ids], width, data)
            return pa.RecordBatch.from_pylist([dict(zip(schema.names, values, strict=True))], schema)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids.append(words.text(text.as_py() or "") + end)
                docs.append(doc_id)
                held += len(ids[-1]) // 4
                if held >= block_ids:
                    yield row()
                    ids, docs, held, block, first = [], [], 0, block + 1, first + held
        if docs:
            yield row()

    return encode


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, order: list[str | Column] | None = None, end_id: int = END_ID, block_ids: int = BLOCK_IDS) -> None:
    """Tokenise every text of ``docs`` and write the blocks to ``path``.

    Documents are stored in the order of ``order`` (default: ``doc_id``, then
    the text).  A block closes after the document that brings it to
    ``block_ids`` ids, so documents are never split.
    """
    from tokenizers import Tokenizer

    tokenizer = Path(tokenizer_file).read_text(encoding="utf-8")
    width = max(Tokenizer.from_str(tokenizer).get_vocab_size() - 1, end_id).bit_length()
    keys = [F.col(x) if isinstance(x, str) else x for x in order or ["doc_id", "text"]]
    named = {f"key_{i}": key for i, key in enumerate(keys)}
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *[c.alias(k) for k, c in named.items()])
    rows = rows.orderBy(*named).select("doc_id", "text")
    rows.mapInArrow(_blocks(tokenizer, width, end_id, block_ids), BLOCKS).write.parquet(path)


def _starts(blocks: DataFrame) -> DataFrame:
    """Add ``start``: ids of all blocks before each block.  The running sum and
    the broadcast hold one row per shard, that is per task that wrote the store."""
    sizes = blocks.groupBy("shard").agg(F.sum(F.expr("aggregate(counts, 0L, (a, x) -> a + x)")).alias("n"))
    before = F.sum("n").over(Window.orderBy("shard")) - F.col("n")
    return blocks.join(F.broadcast(sizes.select("shard", before.alias("before"))), "shard").withColumn("start", F.col("before") + F.col("first"))


def _per_document(fields: Callable[[np.ndarray], list], schema: pa.Schema) -> Callable:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                at, rows = 0, []
                ids = unpack(block["data"], block["width"], 0, sum(block["counts"]))
                for doc_id, n in zip(block["doc_ids"], block["counts"], strict=True):
                    rows.append([doc_id, block["start"] + at, n, *fields(ids[at : at + n])])
                    at += n
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)

    return read


def _read(spark: SparkSession, path: str, name: str, kind: pa.DataType, sql: str, field: Callable) -> DataFrame:
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), (name, kind)])
    blocks = _starts(spark.read.schema(BLOCKS).parquet(path)).select("doc_ids", "counts", "width", "data", "start")
    return blocks.mapInArrow(_per_document(lambda ids: [field(ids)], schema), f"doc_id long, start long, n_tokens long, {name} {sql}")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Per stored document: ``doc_id``, ``start`` (ids of all documents before
    it), ``n_tokens`` and the ids themselves, end id included."""
    return _read(spark, path, "ids", pa.list_(pa.int32()), "array<int>", lambda ids: ids.astype(np.int32))


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """As ``read_tokens``, with the CRC-32 of the ids, as little-endian
    unsigned 32-bit integers, in place of the ids."""
    return _read(spark, path, "ids_crc32", pa.int64(), "long", lambda ids: zlib.crc32(ids.astype("<u4").tobytes()))


def word_tokenizer() -> str:
    """The default vocabulary, in the folder that TOKENIZER_DIR names."""
    return str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def stored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token ids and read back a digest of each."""
    path = run_folder(spark, "tokens")
    write_tokens(read_table(spark, folder, "documents"), path, word_tokenizer())
    return token_digests(spark, path)
