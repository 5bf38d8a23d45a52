"""Toxicity with a linear-chain conditional random field over words.

Documents are labelled as a whole, so words are labelled first: a word of a toxic
document is offending if the word or its beginning is common in toxic documents
and almost absent elsewhere.  The field learns from these labels how much each
word and beginning tells, and how offence carries on from word to word.  A
document's score is the highest marginal probability of any of its words.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_library
from .common import read_table, text_batches

WORD = re.compile(r"\w+")
#: Lengths of word beginnings that are features beside the word itself.
STEMS = (4, 5, 6)


def features(word: str) -> list[str]:
    word = word.lower()
    return [word, *[f"{word[:n]}*" for n in STEMS if len(word) >= n]]


def _ratios(p: np.ndarray, q: np.ndarray, s: np.ndarray, t: np.ndarray) -> np.ndarray:
    """All r with r[i] = (p[i] + q[i] r[i-1]) / (s[i] + t[i] r[i-1]), where r[-1] is 1.

    The row is cut into as many blocks as a block has places.  The steps of a
    block make one 2 x 2 matrix, which leads from its start to its end; with all
    starts known, every block is then walked at the same time.
    """
    side = max(1, math.isqrt(max(0, len(p) - 1)) + 1)
    steps = [np.full(side * side, rest) for rest in (0.0, 1.0, 1.0, 0.0)]
    for padded, own in zip(steps, (p, q, s, t), strict=True):
        padded[:len(own)] = own
    p, q, s, t = (np.ascontiguousarray(x.reshape(side, side).T) for x in steps)
    top, low = np.array([np.ones(side), np.zeros(side)]), np.array([np.zeros(side), np.ones(side)])
    for i in range(side):
        top, low = q[i] * top + p[i] * low, t[i] * top + s[i] * low
        if i % 8 == 7:
            scale = top.sum(axis=0) + low.sum(axis=0)
            top, low = top / scale, low / scale
    starts = [1.0]
    for a, b, c, d in np.concatenate([top, low]).T[:-1].tolist():
        starts.append((a * starts[-1] + b) / (c * starts[-1] + d))
    found, now = np.empty((side, side)), np.array(starts)
    for i in range(side):
        now = found[i] = (p[i] + q[i] * now) / (s[i] + t[i] * now)
    return found.T.reshape(-1)


def chain_marginals(odds: np.ndarray, carry: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities from the forward and backward passes over texts that lie one after the other.

    ``odds`` are the words' own odds of state 1, ``carry[i, j]`` the factor for
    state j after state i, ``ends`` the texts' ends.  The first result is each
    word's probability of state 1, the second that of both it and the word before
    having state 1, which is 0 for the first word of a text.
    """
    n = len(odds)
    follows = np.ones(n + 1, dtype=bool)
    follows[np.concatenate([[0], ends]).astype(np.int64)] = False
    # Between two texts all factors are 1, so nothing is carried over.
    links = np.where(follows[:n], carry.reshape(4, 1), 1.0)
    forward = _ratios(odds * links[1], odds * links[3], links[0], links[2])[:n]
    back = [x[:0:-1] for x in (links[2], links[3] * odds, links[0], links[1] * odds)]
    backward = np.concatenate([_ratios(*back)[:max(0, n - 1)][::-1], np.ones(min(1, n))])
    both = forward * backward
    before, after = forward[:-1], (odds * backward)[1:]
    pair = links[3, 1:] * before * after
    pair = pair / (links[0, 1:] + links[1, 1:] * after + links[2, 1:] * before + pair)
    return both / (1 + both), np.concatenate([np.zeros(min(1, n)), pair]) * follows[:n]


class Field:
    """Weights of the random field: one per feature, a bias, and factors between neighbouring words."""

    def __init__(self, weights: dict[str, float], bias: float, carry: np.ndarray):
        self.weights, self.bias, self.carry, self.known = weights, bias, carry, {}

    def odds(self, word: str) -> float:
        return float(np.exp(min(30.0, self.bias + sum(self.weights.get(f, 0.0) for f in features(word)))))

    def marginals(self, texts: list[str]) -> list[np.ndarray]:
        """For each text the probability that each of its words offends."""
        split = [WORD.findall(text) for text in texts]
        if len(self.known) > 500_000:
            self.known = {}
        for word in set().union(*split):
            if word not in self.known:
                self.known[word] = self.odds(word)
        ends = np.cumsum([len(words) for words in split])
        odds = np.fromiter((self.known[word] for words in split for word in words), np.float64, int(ends[-1]) if len(ends) else 0)
        return np.split(chain_marginals(odds, self.carry, ends)[0], ends[:-1])


def label_words(texts: list[set[str]], toxic: np.ndarray, rarer: int = 50) -> set[str]:
    """Features that mark offence: common in toxic texts and ``rarer`` times rarer in others.

    They are picked one by one, each for the toxic texts it explains that no
    earlier one does, down to 3 texts; so words that merely recur in near copies
    of one toxic text are passed over.  Features half as common as the most
    common one count as well.
    """
    clean = Counter(f for found, is_toxic in zip(texts, toxic, strict=True) if not is_toxic for f in found)
    holders: dict[str, set[int]] = {}
    for n in np.flatnonzero(toxic).tolist():
        for feature in texts[n]:
            holders.setdefault(feature, set()).add(n)
    n_toxic, n_clean = max(1, int(toxic.sum())), max(1, int((~toxic).sum()))
    telling = {f: h for f, h in holders.items() if len(h) >= 3 and clean[f] / n_clean * rarer <= len(h) / n_toxic}
    most = max(map(len, telling.values()), default=0)
    picked, left = {f for f, h in telling.items() if 2 * len(h) >= most}, dict(telling)
    while left:
        best = max(left, key=lambda f: (len(left[f]), len(telling[f]), f))
        if len(left[best]) < 3:
            break
        explained = left.pop(best)
        picked.add(best)
        left = {f: h - explained for f, h in left.items() if len(h - explained) >= 3}
    return picked


def fit(texts: list[str], toxic: np.ndarray, rounds: int = 30, rate: float = 0.5) -> Field:
    """Train the field on labelled texts, each a chain of its own; without any toxic text every word gets low odds."""
    split = [WORD.findall(text) for text in texts]
    vocabulary = {word: n for n, word in enumerate(dict.fromkeys(word for words in split for word in words))}
    own = [features(word) for word in vocabulary]
    marks = label_words([{f for w in set(words) for f in own[vocabulary[w]]} for words in split], toxic)
    marked = np.array([not marks.isdisjoint(f) for f in own], dtype=bool)

    names = {f: n for n, f in enumerate(dict.fromkeys(f for found in own for f in found))}
    rows = np.repeat(np.arange(len(own)), [len(f) for f in own])
    columns = np.array([names[f] for found in own for f in found], dtype=np.int64)
    words = np.array([vocabulary[w] for found in split for w in found], dtype=np.int64)
    labels = marked[words] & np.repeat(toxic, [len(found) for found in split]) if len(words) else np.zeros(0, dtype=bool)
    weights, bias, links = np.zeros(len(names)), -4.0, np.zeros((2, 2))
    if not labels.any():
        return Field({}, -10.0, np.ones((2, 2)))

    ends = np.cumsum([len(found) for found in split])
    inside = ~np.isin(np.arange(1, len(words)), ends)
    seen = (labels[1:] & labels[:-1] & inside).sum()
    squares = np.full(len(names), 1e-6)
    for _ in range(rounds):
        odds = np.exp(np.minimum(30.0, bias + np.bincount(rows, weights[columns], minlength=len(own))))[words]
        chance, both = chain_marginals(odds, np.exp(links), ends)
        by_word = np.bincount(words, labels - chance, minlength=len(own))
        slope = np.bincount(columns, by_word[rows], minlength=len(names)) - 0.01 * weights
        squares += slope ** 2
        weights += rate * slope / np.sqrt(squares)
        bias += rate * np.clip(by_word.sum() / max(1, labels.sum()), -1, 1)
        links[1, 1] += rate * np.clip((seen - both.sum()) / max(1, labels.sum()), -1, 1)
    kept = {name: float(weights[n]) for name, n in names.items() if abs(weights[n]) >= 0.05}
    return Field(kept, bias, np.exp(links))


def training_rows(docs: DataFrame, labels: DataFrame, sample: int, longest: int = 50_000) -> pd.DataFrame:
    """Up to ``sample`` distinct labelled texts with their labels, none above ``longest`` characters.

    A fifth of all documents, by a checksum of their id, is held out and never read here.
    """
    known = labels.where("toxic is not null and doc_id is not null and pmod(crc32(cast(doc_id as string)), 5) <> 0")
    picked = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").where(F.length("text").between(1, longest))
    return rows.select("text", "toxic").toPandas().sort_values(["text", "toxic"]).drop_duplicates("text")


SPANS = "array<struct<start:int,end:int,score:double>>"


def score(docs: DataFrame, field: Field, threshold: float = 0.5) -> DataFrame:
    """Score whole texts: (doc_id, score, spans) with the characters and probability of each offending passage.

    Neighbouring words at or above the threshold make one span.  Null and empty texts score 0.
    """
    ship_library(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast((field.weights, field.bias, field.carry))

    def spans(text: str, chances: np.ndarray) -> list[dict]:
        found: list[dict] = []
        flagged, last = set(np.flatnonzero(chances >= threshold).tolist()), -2
        for n, word in enumerate(WORD.finditer(text)):
            if n not in flagged:
                continue
            if last == n - 1:
                found[-1].update(end=word.end(), score=max(found[-1]["score"], float(chances[n])))
            else:
                found.append({"start": word.start(), "end": word.end(), "score": float(chances[n])})
            last = n
        return found

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        local = Field(*shared.value)
        for piece in text_batches(frames, chars=8_000_000):
            texts = piece["text"].fillna("").tolist()
            chances = local.marginals(texts)
            scores = [float(c.max()) if len(c) else 0.0 for c in chances]
            yield pd.DataFrame({
                "doc_id": piece["doc_id"].astype("Int64").to_numpy(), "score": scores,
                "spans": [spans(t, c) if s >= threshold else [] for t, c, s in zip(texts, chances, scores, strict=True)]})

    return docs.select("doc_id", "text").mapInPandas(read, f"doc_id long, score double, spans {SPANS}")


def toxicity_scores(spark: SparkSession, folder: str, sample: int = 4_000) -> DataFrame:
    """Toxicity of every document by a field trained on at most ``sample`` labelled ones."""
    docs = read_table(spark, folder, "documents")
    rows = training_rows(docs, read_table(spark, folder, "labels"), sample)
    field = fit(rows["text"].tolist(), rows["toxic"].to_numpy() == 1)
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    return score(docs, field).select("doc_id", held_out.alias("held_out"), "score",
                                     (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")
