"""Licence notices in texts.

All notices go into one suffix automaton over their words.  A text streams
through it and yields, at each word, the longest stretch of any notice that
ends there (its matching statistic).  Long stretches that follow each other in
a notice are chained into the span of the text that it covers, so that notices
with changed names or dropped lines are found too.  Short phrases count where
they stand word for word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import read_table
from .common import ALNUM_FOLD, packed, utf8

# Phrases that name a licence or a reservation of rights, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Notices of common licences as their publishers word them.
NOTICES = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
        of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software.""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: Redistributions of source code must retain the above copyright notice,
        this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above
        copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
        materials provided with the distribution.""",
    "apache": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software
        distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
        either express or implied.""",
    "gpl": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
        option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY
        WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.""",
    "mpl": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    "cc-by": """This work is licensed under a Creative Commons Attribution 4.0 International License.""",
}

LONG_MATCH = 5  # words of a stretch that can be part of a chain
MAX_GAP = 20  # words between two stretches of a chain, in the text and in the notice
COVERED = 0.5  # share of a notice's words that a chain must hold


class NoticeAutomaton:
    """Generalised suffix automaton of notices and phrases over word numbers."""

    def __init__(self, notices: dict[str, str] = NOTICES, phrases: dict[str, str] = PHRASES):
        texts = [(label, text, False) for label, text in notices.items()] + [(label, p, True) for p, label in phrases.items()]
        self.labels = [label for label, _, _ in texts]
        self.words: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        places: list[set] = [set()]  # (notice, words up to the end) of each state
        phrase_ends: dict[int, tuple[int, int]] = {}
        pairs = set()
        self.sizes = []
        for k, (_, text, is_phrase) in enumerate(texts):
            numbers = [self.words.setdefault(w, len(self.words) + 1) for w in text.encode().translate(ALNUM_FOLD).split()]
            self.sizes.append(len(numbers))
            pairs |= set(zip(numbers, numbers[1:]))
            state = 0
            for i, number in enumerate(numbers, 1):
                state = self._extend(state, number, places)
                if not is_phrase:
                    places[state].add((k, i))
            if is_phrase:
                phrase_ends[state] = (k, len(numbers))
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__, reverse=True):
            places[self.link[state]] |= places[state]
        self.places = [sorted(p) for p in places]
        self.phrases: list[list[tuple[int, int]]] = []  # phrases that end where a state's stretches end
        for state in range(len(self.length)):
            own, at = [], state
            while at > 0:
                own += [phrase_ends[at]] if at in phrase_ends else []
                at = self.link[at]
            self.phrases.append(own)
        size = len(self.words) + 1
        self.follows = np.zeros((size, size), dtype=bool)
        self.follows[tuple(np.array(sorted(pairs)).T)] = True

    def _extend(self, last: int, number: int, places: list[set]) -> int:
        def split(parent: int, target: int) -> int:
            """A state for the target's stretches that are one word longer than the parent's."""
            self.next.append(dict(self.next[target]))
            self.link.append(self.link[target])
            self.length.append(self.length[parent] + 1)
            places.append(set())
            new = len(self.length) - 1
            self.link[target] = new
            while parent >= 0 and self.next[parent].get(number) == target:
                self.next[parent][number] = new
                parent = self.link[parent]
            return new

        known = self.next[last].get(number)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else split(last, known)
        self.next.append({})
        self.link.append(0)
        self.length.append(self.length[last] + 1)
        places.append(set())
        state, at = len(self.length) - 1, last
        while at >= 0 and number not in self.next[at]:
            self.next[at][number] = state
            at = self.link[at]
        if at >= 0:
            target = self.next[at][number]
            self.link[state] = target if self.length[target] == self.length[at] + 1 else split(at, target)
        return state

    def stream(self, numbers: list[int]):
        """(state, matching statistic) after each word."""
        state = length = 0
        for number in numbers:
            while state and number not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if number in self.next[state]:
                state, length = self.next[state][number], length + 1
            yield state, length

    def search(self, text: bytes):
        """(words, places of phrases as (first word, label), notices as
        (first word, last word, label, covered share)) of a text."""
        words = text.translate(ALNUM_FOLD).split()
        numbers = np.fromiter(map(self.words.get, words, [0] * len(words)), dtype=np.int64, count=len(words))
        # Only stretches of two words and more matter: look at the others no further.
        joined = np.flatnonzero(self.follows[numbers[:-1], numbers[1:]]) if len(words) > 1 else ()
        if not len(joined):
            return len(words), [], []
        breaks = np.flatnonzero(np.diff(joined) > 1) + 1
        phrases, matches = [], []
        for run in np.split(joined, breaks):
            first, before = int(run[0]), (0, 0)
            own = [*self.stream(numbers[first : int(run[-1]) + 2].tolist()), (0, 0)]
            for i, (state, length) in enumerate(own, first):
                phrases += [(i - size + 1, self.labels[k]) for k, size in self.phrases[state] if size <= length]
                if before[1] >= LONG_MATCH and length <= before[1]:  # the last stretch ended
                    matches += [(k, i - before[1], end - before[1], before[1]) for k, end in self.places[before[0]]]
                before = (state, length)
        return len(words), sorted(phrases), self._chains(matches)

    def _chains(self, matches):
        found, open_ = [], {}
        for k, at, start, length in sorted(matches):
            chain = open_.get(k)
            # A chain goes forward in the text and in the notice.
            if chain and 0 <= at - chain[1] <= MAX_GAP and 0 <= start - chain[2] <= MAX_GAP:
                chain[1:] = [at + length, start + length, chain[3] + length]
            elif not chain or at >= chain[1] or length > chain[3]:
                open_[k] = chain = [at, at + length, start + length, length]
                found.append((k, chain))
        return [(c[0], c[1] - 1, self.labels[k], min(1.0, c[3] / self.sizes[k])) for k, c in found if c[3] >= COVERED * self.sizes[k]]


_KIND = "struct<n_words:bigint,phrases:array<struct<first:bigint,label:string>>,notices:array<struct<first:bigint,last:bigint,label:string,covered:double>>>"


def find_licences(docs: DataFrame, text_col: str = "text", notices: dict[str, str] = NOTICES, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """Returns one row per input row: ``doc`` (a struct of all input columns),
    ``n_words``, ``phrases`` (first word and label of each place, words from
    0) and ``notices`` (first and last word, label, and covered share of each
    notice).  Null and empty texts have no words and hold nothing."""
    shared = docs.sparkSession.sparkContext.broadcast(NoticeAutomaton(notices, phrases))
    kind = pa.struct([
        ("n_words", pa.int64()), ("phrases", pa.list_(pa.struct([("first", pa.int64()), ("label", pa.string())]))),
        ("notices", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64()), ("label", pa.string()), ("covered", pa.float64())])))])

    @F.arrow_udf(_KIND)
    def search(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.search(t.as_py()) for t in texts], kind)

    return docs.select(packed(docs).alias("doc"), search(utf8(text_col)).alias("found")).select("doc", "found.*")


def licence_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence phrases and notices of every document.  The score is the largest
    covered share of a notice; a phrase that stands in full counts as 1."""
    found = find_licences(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    phrase, notice = F.col("phrases.label"), F.col("notices.label")
    def joined(labels):
        return F.concat_ws(",", F.array_sort(F.array_distinct(labels)))

    score = F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.covered"), F.lit(0.0)))
    return found.select(
        "doc.doc_id", "n_words", F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min("phrases.first").alias("first_word"), F.array_max("phrases.first").alias("last_word"),
        joined(phrase).alias("base_labels"), joined(F.concat(phrase, notice)).alias("labels"), score.alias("score"),
    )
