"""Find license texts and notices by matching templates with markup.

A template is license wording in which ``[ ... ]`` marks words that may be
missing and ``{n}`` stands for up to n words that may be replaced (names,
years, version numbers).  Each template is compiled to an automaton over
words; a text holds the license where the automaton accepts a run of its
words, so all mandatory wording must be there, exactly and in order.  Case,
punctuation and white space do not count.

Beside the templates, three short phrases are located wherever their words
stand next to each other.

A null or empty text has no words, no places and no labels, and scores 0.
Texts of any length are searched whole.  Repeated rows get equal results, and
columns other than ``doc_id`` and ``text`` are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import read_table
from .words import PUNCTUATION, hash_word, hash_words, slices, text_bytes

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# License wording, after the public license texts; each starts with a mandatory word.
TEMPLATES = [
    ("mit", "released under the [terms of the] mit license"),
    ("mit", "licensed under the [terms of the] mit license"),
    ("mit", """permission is hereby granted free of charge to any person obtaining a copy of this software and associated
        documentation files the software to deal in the software without restriction including without limitation the
        rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit
        persons to whom the software is furnished to do so subject to the following conditions the above copyright
        notice and this permission notice [including the next paragraph] shall be included in all copies or substantial
        portions of the software"""),
    ("apache", "licensed under the [terms of the] apache license [version 2 0]"),
    ("apache", "released under the [terms of the] apache license [version 2 0]"),
    ("gpl", "licensed under the [terms of the] gnu general public license [version {1}] [or later]"),
    ("gpl", "released under the [terms of the] gnu general public license [version {1}] [or later]"),
    ("gpl", """redistribute it and or modify it under the terms of the gnu general public license as published by the free
        software foundation either version {1} of the license or at your option any later version"""),
    ("lgpl", "licensed under the [terms of the] gnu lesser general public license [version {2}]"),
    ("mpl", "subject to the terms of the mozilla public license v 2 0"),
    ("cc-by", "licensed under [a] [the] cc by {1} 0"),
    ("cc-by", "licensed under a creative commons attribution {1} 0 international license"),
    ("cc-by-sa", "licensed under [a] [the] cc by sa {1} 0"),
    ("cc-by-nc", "licensed under [a] [the] cc by nc {1} 0"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial {1} 0 international license"),
    ("bsd", """redistribution and use in source and binary forms with or without modification are permitted provided that
        the following conditions are met redistributions of source code must retain the above copyright notice this list
        of conditions and the following disclaimer"""),
    ("isc", """permission to use copy modify and or distribute this software for any purpose with or without fee is hereby
        granted provided that the above copyright notice and this permission notice appear in all copies"""),
]

ANY = None


class Automaton:
    """States 0 to ``last``; ``edges[s]`` maps a word's hash (or ANY) to the
    next state, and ``skips[s]`` are states reached from s without a word."""

    def __init__(self, template: str):
        self.edges: list[tuple[int | None, int] | None] = []
        self.skips: list[list[int]] = []
        opened = []
        for token in template.replace("[", " [ ").replace("]", " ] ").split():
            if token == "[":
                opened.append(len(self.edges))
                self.edges.append(None)
                self.skips.append([len(self.edges)])
            elif token == "]":
                self.skips[opened.pop()].append(len(self.edges))
            elif token[0] == "{":
                count = int(token[1:-1])
                end = len(self.edges) + count
                for _ in range(count):
                    self.skips[self._state(ANY)].append(end)
            else:
                self._state(hash_word(token))
        if opened:
            raise ValueError(f"unclosed optional wording: {template}")
        self.last = len(self.edges)
        self.edges.append(None)
        self.skips.append([])
        self.first = self.edges[0][0]

    def _state(self, word: int | None) -> int:
        self.edges.append((word, len(self.edges) + 1))
        self.skips.append([])
        return len(self.edges) - 1

    def _closure(self, states: set[int]) -> set[int]:
        found, open_ = set(states), list(states)
        while open_:
            for state in self.skips[open_.pop()]:
                if state not in found:
                    found.add(state)
                    open_.append(state)
        return found

    def match(self, words: list[int], start: int) -> int:
        """Where the longest accepted run from ``start`` ends; -1 if none."""
        states, end = self._closure({0}), -1
        for at in range(start, len(words) + 1):
            if self.last in states:
                end = at
            if at == len(words):
                break
            states = self._closure({self.edges[s][1] for s in states if self.edges[s] and self.edges[s][0] in (ANY, words[at])})
            if not states:
                break
        return end


_RESULT = pa.schema([
    ("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
    ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()), ("n_matched", pa.int64()),
])


def _scan(templates: list[tuple[str, str]]):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automata = [(label, Automaton(text)) for label, text in templates]
        phrases = [([np.uint64(hash_word(w)) for w in p.split()], label) for p, label in PHRASES.items()]
        starts = np.array(sorted({a.first for _, a in automata} | {int(p[0]) for p, _ in phrases}), np.uint64)
        for batch in batches:
            for part in slices(batch):
                yield _scan_rows(part, automata, phrases, starts)

    return scan


def _scan_rows(batch: pa.RecordBatch, automata: list, phrases: list, starts: np.ndarray) -> pa.RecordBatch:
    words = hash_words(*text_bytes(batch.column("text")), PUNCTUATION)
    at = np.flatnonzero(starts[np.minimum(np.searchsorted(starts, words.hashes), len(starts) - 1)] == words.hashes)
    cuts = np.searchsorted(at, words.first)
    rows = []
    for i, doc_id in enumerate(batch.column("doc_id").to_pylist()):
        low, high = words.first[i], words.first[i + 1]
        places, base, more, matched = [], set(), set(), 0
        if cuts[i] < cuts[i + 1]:
            hashes, known = words.hashes[low:high], at[cuts[i] : cuts[i + 1]] - low
            for phrase, label in phrases:
                found = known[known <= len(hashes) - len(phrase)]
                for j, word in enumerate(phrase):
                    found = found[hashes[found + j] == word]
                if len(found):
                    places.append(found)
                    base.add(label)
            begins = {int(h) for h in np.unique(hashes[known])}
            listed = hashes.tolist() if any(a.first in begins for _, a in automata) else []
            for label, automaton in automata:
                for start in known[hashes[known] == np.uint64(automaton.first)].tolist():
                    end = automaton.match(listed, start)
                    if end >= 0:
                        more.add(label)
                        matched = max(matched, end - start)
        found = np.concatenate(places) if places else np.zeros(0, int)
        rows.append((
            doc_id, high - low, len(found), int(found.min()) if len(found) else None, int(found.max()) if len(found) else None,
            ",".join(sorted(base)), ",".join(sorted(base | more)), 1.0 if more else 0.5 if base else 0.0, matched,
        ))
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), _RESULT.types, strict=True)], schema=_RESULT)


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """Per document: its words, the places of the phrases, and license labels.

    ``score`` is 1 where a template accepts, 0.5 where only a phrase stands,
    else 0; ``n_matched`` is the length in words of the longest accepted run.
    """
    rows = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    return rows.mapInArrow(_scan(templates or TEMPLATES), "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, n_matched long")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License places and labels of all stored documents."""
    return scan_licenses(read_table(spark, folder, "documents"))
