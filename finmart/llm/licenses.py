"""License scan: find the text blocks that contain a license template.

An exact set-similarity join between blocks and templates.  Blocks are lines,
and runs of words across line ends, as license texts are often wrapped.  Words are
ordered by their frequency over all documents, rarest first.  A block can only
reach the containment threshold if it shares a word of the template's prefix
(prefix filter), has enough of the template's words at all (length filter) and
has enough of them left after the first shared one (positional filter); what
passes is verified on the full sets, and has to name the license as the
template does.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Short notices and opening sentences of common licenses, as (label, text).
TEMPLATES = [
    ("mit", "Released under the MIT License."),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
        " associated documentation files (the \"Software\"), to deal in the Software without restriction",
    ),
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"
        " General Public License as published by the Free Software Foundation",
    ),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0."),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]

#: Phrases that name a license wherever their words stand consecutively, as (phrase, label).
PHRASES = [("under the mit license", "mit"), ("apache license version 2", "apache-2"), ("cc by nc", "cc-by-nc")]

#: Words that tell licenses apart: a block must hold those of its template.  A comment mark can stand inside a wrapped name.
NAMES = [
    re.compile(b" " + name + b" ")
    for name in (
        rb"mit",
        rb"apache",
        rb"gnu",
        rb"mozilla",
        rb"2",
        rb"by (\S+ )?nc",
        rb"by (?!nc )(\S+ )?sa",
        rb"attribution (?!noncommercial )(\S+ )?sharealike",
    )
]

#: Share of a template's words that a block must hold.
THRESHOLD = 0.8
#: A run across line ends has so many times the words of the template, as comment marks or names can stand between.
RUN_LENGTH = 2

FOUND = (
    "n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string,"
    " score double, blocks array<struct<line:bigint,label:string,containment:double>>"
)

# Words are runs of ASCII letters and digits and of anything beyond ASCII; A-Z becomes a-z.
_TO_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 or b == 10 else 32 for b in range(256)
)


def lines_of_words(text: str | None) -> list[list[bytes]]:
    """The words of each line of a text."""
    return [line.split() for line in (text or "").encode().translate(_TO_WORDS).split(b"\n")]


def _joined(words: Iterable[bytes]) -> bytes:
    return b" " + b" ".join(words) + b" "


class ContainmentIndex:
    """Inverted index over the template prefixes, for blocks that hold ``threshold`` of a template's words."""

    def __init__(self, templates: Iterable[tuple[str, str]], frequency: dict[bytes, int], threshold: float = THRESHOLD):
        texts = [(label, words) for label, text in templates if (words := [w for line in lines_of_words(text) for w in line])]
        order = sorted({w for _, words in texts for w in words}, key=lambda w: (frequency.get(w, 0), w))
        self.place = {w: k for k, w in enumerate(order)}
        self.templates = [(label, sorted(set(words), key=self.place.__getitem__)) for label, words in texts]
        self.lengths = [len(words) for _, words in texts]
        self.names = [[name for name in NAMES if name.search(_joined(words))] for _, words in texts]
        self.need = [max(1, math.ceil(threshold * len(t) - 1e-9)) for _, t in self.templates]
        self.prefixes: dict[bytes, list[tuple[int, int]]] = {}
        for k, (_, words) in enumerate(self.templates):
            for i, w in enumerate(words[: len(words) - self.need[k] + 1]):
                self.prefixes.setdefault(w, []).append((k, i))
        self.prefix_words = frozenset(self.prefixes)

    def matches(self, block: list[bytes]) -> Iterator[tuple[int, float]]:
        """(number, containment) of every template that the block holds enough words of, and its names."""
        if self.prefix_words.isdisjoint(block):
            return
        shared = sorted(set(block) & self.place.keys(), key=self.place.__getitem__)
        met = set()
        joined = None
        for j, w in enumerate(shared):
            for k, i in self.prefixes.get(w, ()):
                if k in met:
                    continue
                met.add(k)
                words = self.templates[k][1]
                # w is the first word that both have, so no more than this can be common
                if 1 + min(len(words) - i - 1, len(shared) - j - 1) < self.need[k]:
                    continue
                overlap = len(set(words).intersection(shared))
                if overlap >= self.need[k]:
                    joined = joined or _joined(block)
                    if all(name.search(joined) for name in self.names[k]):
                        yield k, overlap / len(words)

    def probe(self, block: list[bytes]) -> Iterator[tuple[str, float]]:
        """(label, containment) of every template that the block holds."""
        return ((self.templates[k][0], c) for k, c in self.matches(block))

    def blocks(self, lines: list[list[bytes]]) -> list[tuple[int, str, float]]:
        """(line, label, containment) of every template in a line, or across line ends between such lines."""
        # what a part of the text holds, the whole text holds as well
        possible = [k for k, _ in self.matches([w for line in lines for w in line])]
        if not possible:
            return []
        found = [(n, k, c) for n, line in enumerate(lines) for k, c in self.matches(line)]
        for k in possible:
            alone = {n for n, other, _ in found if other == k}
            part: list[tuple[int, bytes]] = []
            for n, line in enumerate([*lines, []]):
                if n in alone or n == len(lines):
                    found += [(at, k, c) for at, c in self._runs(part, k)]
                    part = []
                else:
                    part += [(n, w) for w in line]
        return [(n, self.templates[k][0], c) for n, k, c in sorted(found)]

    def _runs(self, words: list[tuple[int, bytes]], k: int) -> Iterator[tuple[int, float]]:
        """(line, containment) of runs of words that hold template ``k``; those that overlap count once, by the fullest."""
        wanted, length = set(self.templates[k][1]), RUN_LENGTH * self.lengths[k]
        places = [p for p, (_, w) in enumerate(words) if w in wanted]

        def held(i: int) -> tuple[int, int]:
            """How many template words the run from place ``i`` has, 0 if too few, and the place of the last new one."""
            last: dict[bytes, int] = {}
            for j in range(i, len(places)):
                if places[j] >= places[i] + length:
                    break
                last.setdefault(words[places[j]][1], j)
            if len(last) < self.need[k]:
                return 0, i
            run = _joined(w for _, w in words[places[i] : places[i] + length])
            return (len(last) if all(name.search(run) for name in self.names[k]) else 0), max(last.values())

        i = 0
        while i < len(places):
            most, end = held(i)
            if most:
                for j in range(i + 1, end + 1):
                    if (other := held(j))[0] > most:
                        i, (most, end) = j, other
                # words that come again before the end stand before the text
                while words[places[i]][1] in {words[p][1] for p in places[i + 1 : end + 1]}:
                    i += 1
                yield words[places[i]][0], most / len(wanted)
                i = end
            i += 1


def template_word_counts(texts: DataFrame, text: str = "text", templates: Iterable[tuple[str, str]] = TEMPLATES) -> dict[bytes, int]:
    """How often each word of the templates occurs in the column ``text`` of all rows.

    At most as many rows reach the driver as the templates have words.
    """
    wanted = frozenset(w for _, t in templates for line in lines_of_words(t) for w in line)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[bytes] = Counter()
        for batch in batches:
            for t in batch.column(0):
                total.update(filter(wanted.__contains__, (t.as_py() or "").encode().translate(_TO_WORDS).split()))
        yield pa.RecordBatch.from_pydict({"word": pa.array([w.decode() for w in total], pa.string()), "n": pa.array(total.values(), pa.int64())})

    counts = texts.select(F.col(text)).mapInArrow(count, "word string, n bigint")
    return {r.word.encode(): r.n for r in counts.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def _phrase_places(words: list[bytes]) -> Iterator[tuple[int, str]]:
    joined = _joined(words)
    for phrase, label in PHRASES:
        if (key := b" " + phrase.encode() + b" ") in joined:
            for m in re.finditer(b"(?=" + re.escape(key) + b")", joined):
                yield joined.count(b" ", 0, m.start()), label


def scan(text: str | None, index: ContainmentIndex) -> tuple:
    """Phrases and template blocks of one document, in the order of ``FOUND``."""
    lines = lines_of_words(text)
    words = [w for line in lines for w in line]
    places = list(_phrase_places(words))
    blocks = [{"line": n, "label": label, "containment": c} for n, label, c in index.blocks(lines)]
    base = {label for _, label in places}
    at = [p for p, _ in places]
    return (
        len(words),
        len(places),
        min(at, default=None),
        max(at, default=None),
        ",".join(sorted(base)),
        ",".join(sorted(base | {b["label"] for b in blocks})),
        1.0 if places else max((b["containment"] for b in blocks), default=0.0),
        blocks,
    )


def license_finder(index: ContainmentIndex) -> Callable[[Column | str], Column]:
    """Column function from a text to the struct ``FOUND``.

    Missing and empty texts have no words, no places (null) and score 0.
    """
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "blocks"]
    block = pa.struct([("line", pa.int64()), ("label", pa.string()), ("containment", pa.float64())])
    kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.list_(block)]

    @F.arrow_udf(FOUND)
    def find(texts: pa.Array) -> pa.Array:
        columns = zip(*(scan(t.as_py(), index) for t in texts), strict=True) if len(texts) else [()] * len(names)
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return find.asNondeterministic()
