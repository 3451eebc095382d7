"""Find license notices in texts by an exact set-similarity join.

A notice is found where a block of the text holds at least a given share of its
distinct words. Words are ordered by the number of documents that hold them,
rarest first. If a block misses few enough of a notice's words, it holds one of
the notice's few rarest, its prefix; so only blocks around those words are
looked at. The first shared word then bounds how many more can follow in both
lists, and only blocks that can still reach the share are compared in full.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lower-cases A-Z and turns ASCII characters other than letters and digits into spaces.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())

# Phrases that name a license: label, words.
PHRASES = (
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
)

# Notices as they are commonly written into files: label, text.
NOTICES = (
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("gpl-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
    ("cc0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights "
                "to this work."),
    ("cc-by-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by-4.0", "Licensed under CC BY 4.0."),
    ("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0."),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0."),
    ("cc-by-nc-sa-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("cc-by-nd-4.0", "Licensed under CC BY-ND 4.0."),
)
SCANNED = "n_words long, phrases array<struct<label:string,word:long>>, notices array<struct<label:string,share:double,word:long>>"


def words_of(text: str | None) -> list[bytes]:
    """Lower-case runs of letters, digits and characters beyond ASCII, as UTF-8."""
    return (text or "").encode().translate(WORD_BYTES).split()


class Notice(NamedTuple):
    label: str
    ranks: tuple[int, ...]  # of its distinct words, rarest first
    least: int  # distinct words that a block must hold
    step: int  # blocks begin at each multiple and are twice as long


class NoticeIndex:
    """Notices by the rarest words of each, for words numbered by rising frequency."""

    def __init__(self, notices: Iterable[tuple[str, str]], frequency: dict[bytes, int], least: float) -> None:
        texts = [(label, words_of(text)) for label, text in notices]
        ordered = sorted({w for _, words in texts for w in words}, key=lambda w: (frequency.get(w, 0), w))
        self.rank = {word: i for i, word in enumerate(ordered)}
        self.by_rank: dict[int, list[tuple[Notice, int]]] = defaultdict(list)
        for label, words in texts:
            ranks = tuple(sorted({self.rank[w] for w in words}))
            enough = next((n for n in range(len(ranks) + 1) if n >= least * len(ranks)), 0)
            notice = Notice(label, ranks, enough, 1 << (len(words) - 1).bit_length() if words else 1)
            for place, rank in enumerate(ranks[:len(ranks) - enough + 1]):
                self.by_rank[rank].append((notice, place))
        self.rare = {word for word in ordered if self.rank[word] in self.by_rank}
        self.steps = sorted({n.step for found in self.by_rank.values() for n, _ in found})

    def matches(self, words: list[bytes]) -> dict[str, tuple[float, int]]:
        """For each label, the largest share of a notice that a block of ``words`` holds, and the block's first word."""
        if self.rare.isdisjoint(words):
            return {}
        hits, best = [i for i, w in enumerate(words) if w in self.rare], {}
        for step in self.steps:
            for block in sorted({b for i in hits for b in (i // step - 1, i // step) if b >= 0}):
                held = {self.rank[w] for w in words[block * step:(block + 2) * step] if w in self.rank}
                found = list(self._in_block(sorted(held), held, step))
                for notice, share in found:
                    wider = any(set(notice.ranks) < set(other.ranks) for other, _ in found)
                    if not wider and share > best.get(notice.label, (0.0, 0))[0]:
                        best[notice.label] = (share, block * step)
        return best

    def _in_block(self, ranks: list[int], held: set[int], step: int) -> Iterator[tuple[Notice, float]]:
        met = set()
        for j, rank in enumerate(ranks):
            for notice, i in self.by_rank.get(rank, ()):
                if notice.step != step or notice in met:
                    continue
                met.add(notice)
                if min(len(notice.ranks) - i, len(ranks) - j) >= notice.least:
                    common = len(held.intersection(notice.ranks))
                    if common >= notice.least:
                        yield notice, common / len(notice.ranks)


def word_frequencies(docs: DataFrame, text: str, words: Iterable[bytes]) -> dict[bytes, int]:
    """In how many documents each of ``words`` occurs; those that never do are left out."""
    wanted = frozenset(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for batch in batches:
            for value in batch.column(0):
                found.update(wanted.intersection(words_of(value.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())],
                                         ["word", "n"])

    counted = docs.select(F.col(text).alias("text")).mapInArrow(count, "word binary, n long")
    return {bytes(r.word): r.n for r in counted.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def phrase_places(words: list[bytes], phrases: list[tuple[str, list[bytes]]]) -> list[tuple[str, int]]:
    """The label and first word of every place where the words of a phrase stand consecutively."""
    found = []
    for label, phrase in phrases:
        at = -1
        for _ in range(words.count(phrase[0])):
            at = words.index(phrase[0], at + 1)
            if words[at:at + len(phrase)] == phrase:
                found.append((label, at))
    return found


def scan_licenses(docs: DataFrame, keep: list[str], text: str, phrases: Iterable[tuple[str, str]] = PHRASES,
                  notices: Iterable[tuple[str, str]] = NOTICES, least: float = 0.9) -> DataFrame:
    """The columns ``keep``, ``n_words``, and the license phrases and notices of each whole text.

    ``phrases`` has the label and first word of every place where a phrase
    stands. ``notices`` has, for each label, the largest share of a notice's
    distinct words in one block of text, at least ``least``, and the block's first
    word. Blocks overlap and are at least twice as long as the notice, so that
    every passage of its length lies in one. Where a block holds two notices of
    like length and one has all words of the other and more, only that one counts.
    Words are counted from 0.

    Null and empty texts have no words and no finds. Each input row gives one
    row, repeated ones too. Phrases and notices are given as values, not as a
    table, as each task holds them all.
    """
    phrases, notices = [(label, words_of(p)) for label, p in phrases], list(notices)
    index = NoticeIndex(notices, word_frequencies(docs, text, {w for _, n in notices for w in words_of(n)}), least)
    rows = docs.select(*keep, F.col(text).alias("_text"))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[:-1])
    kinds = [pa.int64(), pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())])),
             pa.list_(pa.struct([("label", pa.string()), ("share", pa.float64()), ("word", pa.int64())]))]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for value in batch.column(len(keep)):
                words = words_of(value.as_py())
                found.append((len(words), [{"label": label, "word": at} for label, at in phrase_places(words, phrases)],
                              [{"label": label, "share": share, "word": at}
                               for label, (share, at) in sorted(index.matches(words).items())]))
            columns = [pa.array([f[i] for f in found], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], [*keep, "n_words", "phrases", "notices"])
    return rows.mapInArrow(scan, ", ".join(filter(None, (kept, SCANNED))))
