"""Licence scan with a generalised suffix automaton.

The automaton holds every run of words of the licence templates.  Streaming a
document through it gives, at each word, the longest run ending there that some
template contains.  Whole short phrases are reported where they stand; long runs
of one template are chained in order, and a template is found where the chain
covers enough of it.  Whole licence texts are cut into passages, each a template
of its own, so that any part of a licence is found.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from importlib import resources
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_library
from .common import read_table, text_batches

#: A licence's name is enough to label a text.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Notices that stand for a whole licence, as (label, text).
NOTICES = [
    ("apache-notice", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                      "except in compliance with the License. You may obtain a copy of the License at"),
    ("gpl-notice", "This program is free software: you can redistribute it and/or modify it under the terms of the "
                   "GNU General Public License as published by the Free Software Foundation, either version 3 of the "
                   "License, or (at your option) any later version"),
    ("mpl-notice", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of "
                   "the MPL was not distributed with this file, You can obtain one at"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("gpl-2", "licensed under the GNU General Public License, version 2"),
    ("gpl-3", "licensed under the GNU General Public License, version 3"),
]
#: Words of ASCII letters and digits and of all characters beyond ASCII, in lower-cased text.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower_ascii(text: str) -> str:
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def passages(text: str, least: int = 12) -> list[str]:
    """A text cut after sentences and clauses into passages of at least ``least`` words."""
    found, size = [""], 0
    for part in re.split(r"(?<=[.;:])\s+|\n\s*\n", text):
        if size >= least:
            found.append("")
            size = 0
        found[-1] += f" {part}"
        size += len(WORD.findall(lower_ascii(part)))
    if size < least and len(found) > 1:
        found[-2:] = [found[-2] + found[-1]]
    return found


def licence_passages() -> list[tuple[str, str]]:
    """All passages of the licences in ``licence_texts``, labelled by the licence's name without its version."""
    folder = resources.files(__package__) / "licence_texts"
    texts = sorted((file.name, file.read_text("utf-8")) for file in folder.iterdir() if file.name.endswith(".txt"))
    return [(f"{re.split(r'-|[.]txt', name)[0]}-text", passage) for name, text in texts for passage in passages(text)]


TEMPLATES = NOTICES + licence_passages()


class Automaton:
    """Every run of words in the templates; state 0 is the empty run.

    ``longest`` is the length of a state's longest run, ``ends`` a place in a
    template where its runs end, and ``phrases`` the whole templates that end any
    text in that state, as (template, length).
    """

    def __init__(self, templates: list[list[int]]):
        self.next, self.link, self.longest, self.ends = [{}], [-1], [0], [(0, 0)]
        final = []
        for number, template in enumerate(templates):
            last = 0
            for place, word in enumerate(template, 1):
                last = self._extend(last, word, (number, place))
            final.append(last)
        whole: dict[int, list[tuple[int, int]]] = {}
        for number, template in enumerate(templates):
            whole.setdefault(self._state(template), []).append((number, len(template)))
        self.phrases = [[] for _ in self.next]
        for state in sorted(range(1, len(self.next)), key=self.longest.__getitem__):
            self.phrases[state] = whole.get(state, []) + self.phrases[self.link[state]]

    def _state(self, run: list[int]) -> int:
        return functools.reduce(lambda state, word: self.next[state][word], run, 0)

    def _new(self, longest: int, link: int, following: dict, end: tuple[int, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.longest.append(longest)
        self.ends.append(end)
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state for the runs of ``state`` plus ``word``, cut off from longer runs that end in more places."""
        target, length = self.next[state][word], self.longest[state] + 1
        if self.longest[target] == length:
            return target
        copy = self._new(length, self.link[target], dict(self.next[target]), self.ends[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int, end: tuple[int, int]) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        added, state = self._new(self.longest[last] + 1, 0, {}, end), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = added
            state = self.link[state]
        if state >= 0:
            self.link[added] = self._split(state, word)
        return added

    def matches(self, words: list[int]) -> Iterator[tuple[int, int]]:
        """For each word the state and length of the longest known run that ends there."""
        state, length = 0, 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.longest[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield state, length


class Scanner:
    """Finds phrases and template passages in the words of a text."""

    def __init__(self, phrases: dict[str, str], templates: list[tuple[str, str]], least_run: int, most_gap: int, coverage: float):
        texts = [*phrases, *(text for _, text in templates)]
        split = [WORD.findall(lower_ascii(text)) for text in texts]
        self.vocabulary = {word: n for n, word in enumerate(dict.fromkeys(word for words in split for word in words))}
        self.templates = [[self.vocabulary[word] for word in words] for words in split]
        self.automaton = Automaton(self.templates)
        self.labels = [*phrases.values(), *(label for label, _ in templates)]
        self.n_phrases, self.least_run, self.most_gap, self.coverage = len(phrases), least_run, most_gap, coverage
        self.versions = [_version_places(words) if re.search(r"-\d", label) else [] for words, label in zip(split, self.labels, strict=True)]
        self.starts: dict[tuple, list[tuple[int, int]]] = {}
        for number, template in enumerate(self.templates[self.n_phrases:], self.n_phrases):
            for at in range(len(template) - least_run + 1):
                self.starts.setdefault(tuple(template[at:at + least_run]), []).append((number, at))

    def __call__(self, text: str) -> dict:
        words = WORD.findall(lower_ascii(text))
        ids = np.fromiter(map(self.vocabulary.get, words, repeat(-1)), np.int64, len(words))
        known = np.flatnonzero(ids >= 0)
        places, runs = [], []
        for run in np.split(known, np.flatnonzero(np.diff(known) > 1) + 1):
            if len(run) > 1:
                self._scan(ids[run].tolist(), int(run[0]), places, runs)
        spans = self._chain(runs)
        base = sorted({self.labels[number] for number, _ in places})
        starts = [start for _, start in places]
        return {
            "n_words": len(words), "n_base": len(places), "first_word": min(starts, default=None),
            "last_word": max(starts, default=None), "base_labels": ",".join(base),
            "labels": ",".join(sorted({*base, *(self.labels[s[0]] for s in spans)})),
            "score": 1.0 if places else max((s[3] for s in spans), default=0.0),
            "spans": [{"label": self.labels[n], "start": a, "end": b, "covered": c} for n, a, b, c in spans]}

    def _scan(self, words: list[int], offset: int, places: list, runs: list) -> None:
        """Add the phrases in a run of known words, and its longest passages of each template as (template, start, text start, length).

        A run of the automaton can belong to a template that holds one word more than the others.  The last
        ``least_run`` words of the run lead on to all templates that hold at least those.
        """
        growing: dict[tuple[int, int], int] = {}
        for at, (state, length) in enumerate(self.automaton.matches(words)):
            for number, size in self.automaton.phrases[state]:
                if number < self.n_phrases and size <= length:
                    places.append((number, offset + at + 1 - size))
            first = at + 1 - self.least_run
            held = self.starts.get(tuple(words[first:at + 1]), []) if length >= self.least_run else []
            grown = {(number, start - first): growing.pop((number, start - first), self.least_run - 1) + 1 for number, start in held}
            # What did not grow ended at the word before.
            runs.extend((number, shift + at - size, offset + at - size, size) for (number, shift), size in growing.items())
            growing = grown
        end = len(words)
        runs.extend((number, shift + end - size, offset + end - size, size) for (number, shift), size in growing.items())

    def _chain(self, runs: list) -> list[tuple[int, int, int, float]]:
        """Join passages of one template that follow in order with short gaps: (template, start, end, share covered).

        A passage goes on with the chain that covers most so far.  Where the label names a version, the
        version's words must be among those covered.
        """
        found, near, last = [], [], None
        for number, start, place, length in sorted(runs, key=lambda r: (r[0], r[2], r[1])):
            near = [chain for chain in near if place - chain[1] <= self.most_gap] if number == last else []
            last = number
            versions = sum(start <= at < start + length for at in self.versions[number])
            fitting = [chain for chain in near if place >= chain[1] and start >= chain[2]]
            if fitting:
                chain = max(fitting, key=lambda c: c[3])
                chain[1:5] = [place + length, start + length, chain[3] + length, chain[4] + versions]
            else:
                near.append([place, place + length, start + length, length, versions, number])
                found.append(near[-1])
        return [(number, a, b, covered / len(self.templates[number])) for a, b, _, covered, versions, number in found
                if covered >= self.coverage * len(self.templates[number]) and versions == len(self.versions[number])]


def _version_places(words: list[str]) -> list[int]:
    """Places of the numbers that follow the word version."""
    found: list[int] = []
    for at, word in enumerate(words[1:], 1):
        if word.isdigit() and (words[at - 1] == "version" or at - 1 in found):
            found.append(at)
    return found


@functools.lru_cache(maxsize=4)
def _scanner(phrases: tuple, templates: tuple, least_run: int, most_gap: int, coverage: float) -> Scanner:
    """A scanner that later tasks of the same Python worker use again."""
    return Scanner(dict(phrases), list(templates), least_run, most_gap, coverage)


SPANS = "array<struct<label:string,start:long,end:long,covered:double>>"


def scan(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: list[tuple[str, str]] = TEMPLATES,
         least_run: int = 4, most_gap: int = 12, coverage: float = 0.6) -> DataFrame:
    """Licence phrases and passages of each document (doc_id, text).

    ``n_base`` counts the places of phrases, ``first_word`` and ``last_word`` are
    the first and last of their starts.  ``spans`` holds the template passages:
    runs of at least ``least_run`` words, chained over gaps of up to ``most_gap``
    words, that cover at least ``coverage`` of the template and, where its label
    names a version, the version's number.  ``score`` is 1 with a
    phrase, else the best coverage.  Null and empty texts have no words and score 0.
    """
    ship_library(docs.sparkSession)

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scanner = _scanner(tuple(phrases.items()), tuple(map(tuple, templates)), least_run, most_gap, coverage)
        for piece in text_batches(frames):
            found = pd.DataFrame([scanner(text) for text in piece["text"].fillna("")])
            found.insert(0, "doc_id", piece["doc_id"].astype("Int64").to_numpy())
            yield found.astype({"doc_id": "Int64", "first_word": "Int64", "last_word": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(
        read, "doc_id long, n_words long, n_base long, first_word long, last_word long, "
              f"base_labels string, labels string, score double, spans {SPANS}")


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases, labels and passages of every document."""
    return scan(read_table(spark, folder, "documents"))
