"""Removal of long passages that repeat anywhere in a corpus, by longest previous factors.

Two suffixes share their first ``length`` bytes exactly when they stand together in
suffix order.  Sorted by those bytes and then by place, the suffix before is the
previous smaller position, so each suffix knows whether an earlier one matches it
for ``length`` bytes or more, and which is the first.

The order is built in parts that no match crosses.  In each window of ``length``
bytes the part of ``ANCHOR`` bytes with the least hash is its anchor; equal windows
have equal anchors.  Neighbouring windows with one anchor form a run, and only runs
whose anchor occurs again can hold a repeated window.  Runs with equal text need no
comparison; the suffixes of the others are sorted, anchor by anchor.  Anchors with
too many different runs for one task are cut again around longer common parts, at
last into single windows, which need no comparison at all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.plan import materialize
from ..session import ship_library
from .common import read_table

#: Bytes of an anchor, and windows per run in the finer cuts of crowded anchors.
ANCHOR, FINER = 128, (16, 1)
#: Windows cut at once, bytes whose suffixes are sorted at once, and bytes of different runs from which an anchor is crowded.
PIECE, SORTED, CROWDED = 1 << 20, 60_000, 500_000
PLACE = ["doc", "text_id", "start"]


def _digest(data: bytes) -> int:
    return int.from_bytes(blake2b(data, digest_size=8).digest(), "little", signed=True)


def anchors(data: np.ndarray, length: int, anchor: int) -> np.ndarray:
    """For each window of ``length`` bytes the place of its anchor, the first of those with the least hash."""
    hashes, span = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15), 1
    hashes ^= hashes >> np.uint64(29)
    while span < anchor:
        step = min(span, anchor - span)
        hashes = hashes[:-step] * np.uint64(pow(0xD6E8FEB86659FD93, step, 1 << 64)) + hashes[step:]
        span += step
    hashes *= np.uint64(0x9E3779B97F4A7C15)
    places = np.uint64((1 << 24) - 1)
    least = ((hashes ^ hashes >> np.uint64(32)) & ~places) | np.arange(len(hashes), dtype=np.uint64)
    windows, span = length - anchor + 1, 1
    while span < windows:
        step = min(span, windows - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    return (least & places).astype(np.int64)


def cut(text: bytes, length: int, anchor: int, width: int) -> Iterator[tuple[int, int, int, int]]:
    """Runs of at most ``width`` windows: (start, size, core, digest).

    ``core`` is a hash of the bytes that all windows of such a run share, at the
    same distance from the anchor in every text; ``digest`` is one of all its bytes.
    """
    for begin in range(0, len(text) - length + 1, PIECE):
        piece = text[begin:begin + PIECE + length - 1]
        at = anchors(np.frombuffer(piece, dtype=np.uint8), length, anchor)
        part = (at - np.arange(len(at))) // width
        starts = np.flatnonzero(np.r_[True, (at[1:] != at[:-1]) | (part[1:] != part[:-1])])
        cores = at[starts] - part[starts] * width
        for start, end, core in zip(starts.tolist(), [*starts[1:].tolist(), len(at)], cores.tolist(), strict=True):
            yield (begin + start, end - start, _digest(piece[core:core + length - width + 1]), _digest(piece[start:end + length - 1]))


def prefix_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """The rank of each suffix by its first ``length`` bytes; equal ones share a rank.

    Ranks of short prefixes are put together to those of longer ones, as many as fit into a number.
    """
    padded = np.concatenate([data, np.zeros(length, dtype=np.uint8)]).astype(np.uint64)
    known, count = min(8, length), len(data)
    joined = np.zeros(count, dtype=np.uint64)
    for place in range(known):
        joined = joined << np.uint64(8) | padded[place:place + count]
    bits = max(1, int(count + 1).bit_length())
    while True:
        order = np.argsort(joined)
        ordered = joined[order]
        ranks = np.zeros(count + length, dtype=np.uint64)
        ranks[order] = np.cumsum(np.r_[True, ordered[1:] != ordered[:-1]])
        if known == length:
            return ranks[:count]
        longer = min(length, known * (64 // bits))
        joined = ranks[:count].copy()
        for place in [*range(known, longer - known, known), longer - known]:
            joined = joined << np.uint64(bits) | ranks[place:place + count]
        known = longer


def previous_factors(texts: list[bytes], times: np.ndarray, length: int) -> pd.DataFrame:
    """Stretches of windows that occur more than once: (text, from, to, first_text, first_from).

    Texts stand in order of their places and occur ``times`` times.  Each stretch
    repeats, window by window, the one that starts at ``first_from``, its first occurrence.
    """
    sizes = np.array([len(text) for text in texts])
    windows = sizes - length + 1
    begins = np.cumsum(sizes) - sizes
    text = np.repeat(np.arange(len(texts)), windows)
    offset = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)
    ranks = prefix_ranks(np.frombuffer(b"".join(texts), dtype=np.uint8), length)[begins[text] + offset]
    # Suffix order: by the first bytes, then by place, so the one before is the previous smaller position.
    order = np.argsort(ranks, kind="stable")
    ordered = ranks[order]
    heads = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
    members = np.diff(np.r_[heads, len(order)])
    first, repeated = np.empty(len(order), dtype=np.int64), np.empty(len(order), dtype=bool)
    first[order] = np.repeat(order[heads], members)
    repeated[order] = np.repeat(np.add.reduceat(times[text[order]], heads) > 1, members)
    goes_on = (text[1:] == text[:-1]) & (repeated[1:] == repeated[:-1]) & (first[1:] == first[:-1] + 1) & (text[first[1:]] == text[first[:-1]])
    starts = np.flatnonzero(np.r_[True, ~goes_on])
    ends = np.r_[starts[1:], len(order)]
    starts, ends = starts[repeated[starts]], ends[repeated[starts]]
    return pd.DataFrame({"text": text[starts], "from": offset[starts], "to": offset[starts] + ends - starts,
                         "first_text": text[first[starts]], "first_from": offset[first[starts]]})


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents under a key that a null or repeated doc_id leaves usable: (doc, text_id, text)."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1 << 63)).alias("doc"), F.xxhash64(text).alias("text_id"), text.alias("text"))


def _with_parts(docs: DataFrame, runs: DataFrame, columns: list[str]) -> DataFrame:
    """Documents that hold any of the runs, with the columns of those runs as arrays."""
    held = runs.groupBy("doc", "text_id").agg(F.collect_list(F.struct(*columns)).alias("parts"))
    return docs.join(materialize(held.select("doc", "text_id", *[F.col(f"parts.{c}").alias(c) for c in columns]), "parts"), ["doc", "text_id"])


def _frames(rows: Iterator[tuple], columns: list[str], weight: Callable[[tuple], int], most: int) -> Iterator[pd.DataFrame]:
    """Rows in frames of about ``most`` in weight."""
    held, weighed = [], 0
    for row in rows:
        held.append(row)
        weighed += weight(row)
        if weighed >= most:
            yield pd.DataFrame(held, columns=columns)
            held, weighed = [], 0
    yield pd.DataFrame(held, columns=columns)


def _cut_all(texts: DataFrame, length: int, anchor: int, width: int) -> DataFrame:
    """Runs of whole texts, or of their stretches at ``start`` with ``size`` windows."""
    def runs(frames: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for frame in frames:
            for doc, text_id, text, starts, sizes in frame[["doc", "text_id", "text", "start", "size"]].itertuples(index=False):
                data = text.encode()
                spans = [(0, len(data))] if starts is None else zip(starts.tolist(), (starts + sizes + length - 1).tolist(), strict=True)
                for start, end in spans:
                    for at, size, core, digest in cut(data[start:end], length, anchor, width):
                        yield doc, text_id, start + at, size, core, digest

    columns = ["doc", "text_id", "start", "size", "core", "digest"]
    return texts.mapInPandas(lambda frames: _frames(runs(frames), columns, lambda row: 1, 50_000),
                             "doc long, text_id long, start int, size int, core long, digest long")


def _compare(slices: DataFrame, docs: DataFrame, length: int) -> DataFrame:
    """Repeated stretches of different runs that share a core: (core, digest, from, to, first)."""
    names = ["core", "digest", "times", "start", "size"]

    def texts(frames: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for frame in frames:
            for doc, text_id, text, *parts in frame[["doc", "text_id", "text", *names]].itertuples(index=False):
                data = text.encode()
                for core, digest, times, start, size in zip(*[part.tolist() for part in parts], strict=True):
                    yield core, digest, times, start, data[start:start + size + length - 1], doc, text_id

    def factors(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(PLACE).drop_duplicates(["core", "digest"])
        found = previous_factors(rows["run"].tolist(), rows["times"].to_numpy(), length)
        own, first = (rows.iloc[found[name]].reset_index(drop=True) for name in ("text", "first_text"))
        return pd.DataFrame({"core": own["core"], "digest": own["digest"], "from": found["from"], "to": found["to"], "first_doc": first["doc"],
                             "first_text": first["text_id"], "first_start": first["start"] + found["first_from"]})

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = None
        for frame in frames:
            rows = frame if kept is None else pd.concat([kept, frame], ignore_index=True)
            # Whole cores in groups of about the bytes to sort at once; the last core may go on in the next frame.
            cores = rows["core"].to_numpy()
            ends = np.flatnonzero(cores[1:] != cores[:-1]) + 1
            group = rows["run"].str.len().cumsum().to_numpy()[ends - 1] // SORTED
            start = 0
            for end in ends[np.flatnonzero(np.diff(group, append=-1))].tolist():
                yield factors(rows.iloc[start:end])
                start = end
            kept = rows.iloc[start:]
        if kept is not None and len(kept):
            yield factors(kept)

    columns = ["core", "digest", "times", "start", "run", "doc", "text_id"]
    held = _with_parts(docs, slices, names).mapInPandas(lambda frames: _frames(texts(frames), columns, lambda row: len(row[4]), 4_000_000),
                                                        "core long, digest long, times long, start int, run binary, doc long, text_id long")
    found = held.repartition("core").sortWithinPartitions("core").mapInPandas(
        compare, "core long, digest long, from int, to int, first_doc long, first_text long, first_start int")
    first = F.struct(*[F.col(c).alias(p) for c, p in zip(("first_doc", "first_text", "first_start"), PLACE, strict=True)])
    return found.select("core", "digest", "from", "to", first.alias("first"))


def repeated_stretches(docs: DataFrame, length: int, anchor: int = ANCHOR, crowded: int = CROWDED) -> DataFrame:
    """Stretches of windows that occur more than once: (doc, text_id, start, windows, is_first).

    ``docs`` are (doc, text_id, text).  A stretch ``is_first`` if no equal one stands earlier.
    """
    found, texts = [], docs.selectExpr("*", "cast(null as array<int>) start", "cast(null as array<int>) size")
    for width in (length - anchor + 1, *FINER):
        runs = materialize(_cut_all(texts, length, anchor, width), "runs")
        cores = runs.groupBy("core").agg(F.count("*").alias("n"), (F.min("digest") != F.max("digest")).alias("mixed")).where("n > 1")
        runs = materialize(runs.join(materialize(cores.drop("n"), "cores"), "core"), "runs")
        slices = materialize(runs.groupBy("core", "digest").agg(
            F.count("*").alias("times"), F.min(F.struct(*PLACE)).alias("first"), F.first("size").alias("size"), F.first("mixed").alias("mixed")), "slices")
        same = slices.where("not mixed").select("core", "digest", F.lit(0).alias("from"), F.col("size").alias("to"), "first")
        mixed = slices.where("mixed")
        large = materialize(mixed.groupBy("core").agg(F.sum(F.col("size") + length).alias("held")).where(F.col("held") > crowded).select("core"), "crowded")
        small = mixed.join(large, "core", "left_anti").select("core", "digest", "times", "size", "first.*")
        matches = materialize(same.unionByName(_compare(small, docs, length)), "matches")
        start = F.col("start") + F.col("from")
        is_first = F.struct("doc", "text_id", start.alias("start")) == F.col("first")
        found.append(materialize(runs.join(matches, ["core", "digest"]).select(
            "doc", "text_id", start.alias("start"), (F.col("to") - F.col("from")).alias("windows"), is_first.alias("is_first")), "stretches"))
        if large.isEmpty():
            break
        texts = _with_parts(docs, runs.join(large, "core", "left_semi"), ["start", "size"]).dropDuplicates(["doc", "text_id"])
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    return every


def _merge(stretches: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """The bytes to remove from each text as spans (start, size) in order."""
    def merge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            spans = []
            for starts, windows, first in zip(frame["start"], frame["windows"], frame["is_first"], strict=True):
                remove = np.zeros((starts + windows).max() + length, dtype=bool)
                order = np.argsort(first, kind="stable") if keep_first else range(len(starts))
                for n in order:
                    remove[starts[n]:starts[n] + windows[n] + length - 1] = not (keep_first and first[n])
                edges = np.flatnonzero(np.diff(np.r_[False, remove])).tolist()
                spans.append([{"start": a, "size": b - a} for a, b in zip(edges[::2], edges[1::2], strict=True)])
            yield frame[["doc", "text_id"]].assign(spans=spans)

    columns = ["start", "windows", "is_first"]
    held = stretches.groupBy("doc", "text_id").agg(F.collect_list(F.struct(*columns)).alias("held"))
    held = held.select("doc", "text_id", *[F.col(f"held.{c}").alias(c) for c in columns])
    return held.mapInPandas(merge, "doc long, text_id long, spans array<struct<start:int,size:int>>")


def _without(text: Column, spans: Column) -> Column:
    """The bytes of ``text`` outside the spans."""
    start = F.struct(F.lit(0).alias("at"), F.lit(b"").alias("kept"))
    cut_at = F.aggregate(spans, start, lambda done, span: F.struct(
        (span["start"] + span["size"]).alias("at"), F.concat(done["kept"], text.substr(done["at"] + 1, span["start"] - done["at"])).alias("kept")))
    return F.when(F.size(spans) == 0, text).otherwise(F.concat(cut_at["kept"], text.substr(cut_at["at"] + 1, F.octet_length(text))))


def remove_repeats(docs: DataFrame, length: int = 400, keep_first: bool = True, anchor: int = ANCHOR, crowded: int = CROWDED) -> DataFrame:
    """Remove passages of ``length`` bytes or more that repeat: (doc_id, n_bytes, spans, kept).

    Texts are judged as UTF-8 bytes and matches never cross documents.  With
    ``keep_first`` the first occurrence of a passage stays whole, in order of doc_id
    (nulls first), a hash of the text and place; else all its occurrences go.  ``kept``
    holds the other bytes, which may start or end inside a character.  A null text is
    empty, texts shorter than ``length`` stay, and a row delivered twice repeats its
    own text; with ``keep_first`` both count as one place.  Other columns are not read.
    """
    ship_library(docs.sparkSession)
    keyed = _keyed(docs)
    spans = materialize(_merge(repeated_stretches(keyed, length, min(anchor, length), crowded), length, keep_first), "spans")
    joined = keyed.join(spans, ["doc", "text_id"], "left").select(
        F.when(F.col("doc") != -1 << 63, F.col("doc")).alias("doc_id"), F.col("text").cast("binary").alias("text"),
        F.coalesce("spans", F.array().cast("array<struct<start:int,size:int>>")).alias("spans"))
    return joined.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "spans", _without(F.col("text"), F.col("spans")).alias("kept"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from all documents every passage of 400 bytes that stands anywhere else, and describe what is left."""
    found = remove_repeats(read_table(spark, folder, "documents"), keep_first=False)
    return found.select("doc_id", "n_bytes", F.aggregate("spans", F.lit(0).cast("long"), lambda a, s: a + s["size"]).alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
