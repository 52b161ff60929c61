"""Word splitting and hashing over whole Arrow text columns.

The functions work on the UTF-8 bytes of many texts at once with numpy, so a
task spends nanoseconds per byte and holds only one Arrow batch.  Words are
the maximal runs of bytes outside a separator set; every byte of a multi-byte
character is above 0x7F, so a separator set of ASCII bytes splits UTF-8 text
exactly as it splits characters.  A-Z and a-z hash alike.

Hashes are 64-bit values that depend only on the words, not on the machine,
the task or the run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Every ASCII byte but letters and digits.
PUNCTUATION = np.zeros(256, bool)
PUNCTUATION[:0x80] = True
PUNCTUATION[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]] = False

_BLOCK = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits; a bijection."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    folded = np.arange(256, dtype=np.uint64)
    folded[0x41:0x5B] += np.uint64(0x20)
    return mix((folded + np.uint64(1)) * _ODD)


_BYTES = _byte_values()
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of an odd base and of its inverse, modulo 2**64."""
    size = max(_BLOCK, 1 << int(n).bit_length())
    if size not in _POWERS:
        inverse = np.uint64(pow(int(_ODD), -1, 1 << 64))
        up, down = (np.full(size + 1, base, np.uint64) for base in (_ODD, inverse))
        up[0] = down[0] = 1
        _POWERS.clear()
        _POWERS[size] = (np.multiply.accumulate(up), np.multiply.accumulate(down))
    return _POWERS[size]


@dataclass
class Words:
    """Words of several texts: where each starts and ends in the shared
    buffer, its hash, and ``first``, where word i of text t is number
    ``first[t] + i``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and each text's offsets in them; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    where = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return held[where[0] : where[-1]], where - where[0]


def unspaced_characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where characters of scripts written without spaces begin and end (Chinese
    characters, kana, Thai, Lao, Burmese and Khmer), and the bytes of East Asian
    punctuation."""
    at = np.flatnonzero(data >= 0xE0)
    at = at[at + 2 < len(data)]
    code = data[at].astype(np.int64) << 16 | data[at + 1].astype(np.int64) << 8 | data[at + 2]
    within = lambda *ranges: np.any([(code >= low) & (code <= high) for low, high in ranges], axis=0)
    mark = at[within((0xE38080, 0xE38084), (0xE38088, 0xE380BF), (0xE383BB, 0xE383BB), (0xEFBC81, 0xEFBC8F), (0xEFBC9A, 0xEFBCA0), (0xEFBDA1, 0xEFBDA5))]
    alone = within((0xE38085, 0xE38087), (0xE38180, 0xE383BA), (0xE383BC, 0xE383BF), (0xE39080, 0xE9BFBF), (0xEFA480, 0xEFABBF), (0xE0B880, 0xE0BBBF), (0xE18080, 0xE1829F), (0xE19E80, 0xE19FBF), (0xF0A080, 0xF0BFBF))
    starts = at[alone]
    return starts, starts + 3 + (data[starts] >= 0xF0), np.concatenate([mark, mark + 1, mark + 2])


def hash_words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE_SPACE, unspaced: bool = False) -> Words:
    """Split and hash the words of the texts that lie in ``data`` at ``offsets``.
    With ``unspaced``, each character of a script without spaces is a word."""
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(separators[data], out=inside[1:-1])
    if unspaced:
        lone, after, marks = unspaced_characters(data)
        inside[1 + marks] = False
    begins = inside[1:-1] & ~inside[:-2]
    stops = inside[1:-1] & ~inside[2:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    if unspaced:
        edges = np.concatenate([lone, after])
        cuts = np.concatenate([cuts, edges[(edges > 0) & (edges < len(data))]])
    begins[cuts] |= inside[1:-1][cuts]
    stops[cuts - 1] |= inside[1:-1][cuts - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    hashes = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        low = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, low + _BLOCK, "right")))
        high = ends[j - 1]
        up, down = _powers(high - low)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_BYTES[data[low:high]] * up[: high - low], out=sums[1:])
        hashes[i:j] = (sums[ends[i:j] - low] - sums[starts[i:j] - low]) * down[starts[i:j] - low]
        i = j
    return Words(starts, ends, mix(hashes), np.searchsorted(starts, offsets))


def hash_word(word: str) -> int:
    """The hash that ``hash_words`` gives this one word."""
    data = np.frombuffer(word.encode(), np.uint8)
    return int(hash_words(data, np.array([0, len(data)]), np.zeros(256, bool)).hashes[0])


def shingle_hashes(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``k`` words inside one text, in text order, and
    where each text's runs begin.  A text of fewer words is one run; a text
    without words has none."""
    n = len(words.hashes)
    lengths = np.diff(words.first)
    left = np.repeat(words.first[1:], lengths) - np.arange(n)
    padded = np.concatenate([words.hashes, np.zeros(k, np.uint64)])
    runs = np.zeros(n, np.uint64)
    for j in range(k):
        runs = runs * _ODD + np.where(left > j, padded[j : j + n], np.uint64(0))
    keep = left >= k
    keep[words.first[:-1][(lengths > 0) & (lengths < k)]] = True
    counts = np.where(lengths >= k, lengths - k + 1, np.minimum(lengths, 1))
    return mix(runs[keep]), np.concatenate([[0], np.cumsum(counts)])


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Split a batch into runs of rows with at most ``limit`` bytes of text
    (or one row), which bounds the working arrays whatever the batch size."""
    _, offsets = text_bytes(batch.column(column))
    i = 0
    while i < batch.num_rows:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, "right")) - 1)
        yield batch.slice(i, j - i)
        i = j
