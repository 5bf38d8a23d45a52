"""Near-duplicate documents by BagMinHash over multisets of five-word runs.

Every run of words owns Poisson processes, one for each doubling of its count,
whose points carry a time and a slot.  The earliest point in each slot is the
document's signature: two documents share a slot's point with the probability of
their weighted Jaccard similarity.  Documents that agree on a band of slots are
candidates, and candidates are compared on their whole texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.plan import materialize
from .common import WORD, components, prepare, read_table, text_batches

RUN = 5
#: Slots compared as one; a pair at the least similarity shares no band with a probability of one in a million.
BANDS, ROWS = 45, 6
SIMILARITY = 0.8
#: Characters of text whose signatures are drawn at once.
BATCH = 500_000


def mix(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scramble 64-bit numbers so that every input bit moves every output bit."""
    x = values + np.uint64((0x9E3779B97F4A7C15 * (salt + 1)) & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def uniform(values: np.ndarray) -> np.ndarray:
    return ((values >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)


def word_runs(texts: list[str], run: int = RUN) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The multiset of word runs of each text: (text number, hash of the run, count).

    A text with fewer words is one run; a text without words has none.
    """
    split = [re.findall(WORD, text) for text in texts]
    distinct = list(set().union(*split))
    hashed = dict(zip(distinct, pd.util.hash_array(np.array(distinct, dtype=object), categorize=False).tolist(), strict=True))
    lengths = np.array([len(words) for words in split], dtype=np.int64)
    flat = np.fromiter((hashed[w] for words in split for w in words), np.uint64, int(lengths.sum()))
    text = np.repeat(np.arange(len(texts)), lengths)
    ends = np.repeat(np.cumsum(lengths), lengths)
    place = np.arange(len(flat))
    hashes = np.zeros(len(flat), dtype=np.uint64)
    for n in range(run):
        ahead = np.minimum(place + n, len(flat) - 1)
        hashes += np.where(place + n < ends, mix(flat[ahead], n), np.uint64(0))
    starts = ends - np.repeat(lengths, lengths)
    whole = (place + run <= ends) | (place == starts)
    text, hashes = text[whole], hashes[whole]
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    first = np.flatnonzero(np.r_[True, (np.diff(text) != 0) | (np.diff(hashes) != 0)]) if len(text) else np.zeros(0, dtype=int)
    return text[first], hashes[first], np.diff(np.r_[first, len(text)])


def signatures(text: np.ndarray, hashes: np.ndarray, counts: np.ndarray, n_texts: int, slots: int = BANDS * ROWS,
               horizon: float = 10.0) -> np.ndarray:
    """The earliest point of every slot for each text, as the point's 64-bit name; 0 for a text without runs.

    Level 0 covers a run's first occurrence and level k occurrences from
    2^(k-1) + 1 to 2^k.  A level is one process with as much intensity as it has
    occurrences, and points beyond the run's count are dropped, so long repeats
    cost a logarithm of their count.  Points are drawn in order of time up to a
    horizon at which nearly all slots are taken; texts with a free slot go on.
    """
    weight = np.bincount(text, counts, minlength=n_texts)
    limit = np.divide(horizon, weight, out=np.zeros(n_texts), where=weight > 0)
    parts, low = [(text, mix(hashes), counts, np.zeros(len(text)), np.ones(len(text)))], 1
    while (above := counts > low).any():
        n = int(above.sum())
        parts.append((text[above], mix(hashes[above], low), counts[above], np.full(n, float(low)), np.full(n, float(low))))
        low *= 2
    owner, seed, most, start, width = map(np.concatenate, zip(*parts, strict=True))
    time, step = np.zeros(len(owner)), 0
    places, times, names = [], [], []
    while len(owner):
        draw = mix(seed, 3 * step)
        time = time - np.log(uniform(draw)) / (slots * width)
        alive = time <= limit[owner]
        owner, seed, most, start, width, time, draw = (x[alive] for x in (owner, seed, most, start, width, time, draw))
        held = start + width * uniform(mix(seed, 3 * step + 1)) <= most
        slot = (mix(seed, 3 * step + 2) % np.uint64(slots)).astype(np.int64)
        places.append((owner * slots + slot)[held])
        times.append(time[held])
        names.append((draw | np.uint64(1))[held])
        step += 1
    earliest, found = np.full(n_texts * slots, np.inf), np.zeros(n_texts * slots, dtype=np.uint64)
    if places:
        place, time, name = np.concatenate(places), np.concatenate(times), np.concatenate(names)
        np.minimum.at(earliest, place, time)
        won = earliest[place] == time
        found[place[won]] = name[won]
    found = found.reshape(n_texts, slots)
    if (free := (found == 0).any(axis=1) & (weight > 0)).any():
        again = free[text]
        number = np.cumsum(free) - 1
        found[free] = signatures(number[text[again]], hashes[again], counts[again], int(free.sum()), slots, 2 * horizon)
    return found


def similarity(runs: tuple[np.ndarray, np.ndarray], counts: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two multisets of runs: what they share over all they hold, by count."""
    _, left, right = np.intersect1d(*runs, assume_unique=True, return_indices=True)
    shared = np.minimum(counts[0][left], counts[1][right]).sum()
    return float(shared / max(1, counts[0].sum() + counts[1].sum() - shared))


def _multisets(texts: DataFrame) -> DataFrame:
    """The whole multiset of word runs of each text: (doc_id, runs, counts)."""
    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for piece in text_batches(frames, chars=BATCH):
            text, hashes, counts = word_runs(piece["text"].tolist())
            cuts = np.flatnonzero(np.diff(text)) + 1
            yield pd.DataFrame({"doc_id": piece["doc_id"].to_numpy(), "runs": np.split(hashes.view(np.int64), cuts),
                                "counts": np.split(counts, cuts)})

    return texts.mapInPandas(read, "doc_id long, runs array<long>, counts array<int>")


def _signed(docs: DataFrame) -> DataFrame:
    def sign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for piece in text_batches(frames, chars=BATCH):
            found = signatures(*word_runs(piece["text"].tolist()), len(piece)).reshape(len(piece), BANDS, ROWS)
            keys = sum(mix(found[:, :, n], n) for n in range(ROWS)).view(np.int64)
            yield pd.DataFrame({"doc_id": piece["doc_id"].to_numpy(), "digest": piece["digest"].to_numpy(), "bands": list(keys)})

    texts = docs.where(F.col("doc_id").isNotNull() & F.rlike("text", F.lit(WORD)))
    return texts.select("doc_id", "text", F.md5("text").alias("digest")).mapInPandas(
        sign, "doc_id long, digest string, bands array<long>")


def _alike(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) whose whole texts are at least this similar."""
    @F.pandas_udf("boolean")
    def compare(runs_a: pd.Series, counts_a: pd.Series, runs_b: pd.Series, counts_b: pd.Series) -> pd.Series:
        columns = zip(runs_a, counts_a, runs_b, counts_b, strict=True)
        return pd.Series([similarity((ra, rb), (ca, cb)) >= least for ra, ca, rb, cb in columns], dtype=bool)

    left = texts.select(F.col("doc_id").alias("a"), F.col("runs").alias("runs_a"), F.col("counts").alias("counts_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("runs").alias("runs_b"), F.col("counts").alias("counts_b"))
    both = pairs.join(left, "a").join(right, "b")
    return materialize(both.where(compare("runs_a", "counts_a", "runs_b", "counts_b")).select("a", "b"), "similar")


def shared_runs(left: pa.StructArray, right: pa.StructArray) -> np.ndarray:
    """Similarity of every left text with every right one, as a matrix, from slices of a table of runs by text."""
    sides = pa.concat_arrays([left, right])
    runs = sides.field("runs").flatten().to_numpy().view(np.uint64)
    counts = sides.field("counts").flatten().to_numpy()
    owner = np.repeat(np.repeat(np.arange(len(sides)), pc.list_value_length(sides.field("runs")).to_numpy()), counts)
    # The n-th occurrence of a run is an element of its own, so that plain overlap counts repeats.
    occurrence = np.arange(len(owner)) - np.repeat(np.cumsum(counts, dtype=np.int64) - counts, counts)
    distinct, column = np.unique(np.repeat(mix(runs), counts) + occurrence.astype(np.uint64), return_inverse=True)
    total = np.bincount(owner, minlength=len(sides)).astype(np.float64)
    # Only elements that stand on both sides can be shared.
    on_left, on_right = (np.bincount(column[side], minlength=len(distinct)) > 0 for side in (owner < len(left), owner >= len(left)))
    common = on_left & on_right
    held = common[column]
    owner, column = owner[held], (np.cumsum(common) - 1)[column[held]]
    order = np.argsort(column, kind="stable")
    owner, column, shared, n_common = owner[order], column[order], np.zeros((len(left), len(right))), int(common.sum())
    for start in range(0, n_common, 20_000):
        held = slice(*np.searchsorted(column, [start, start + 20_000]))
        table = np.zeros((len(sides), min(20_000, n_common - start)), dtype=np.float32)
        table[owner[held], column[held] - start] = 1
        shared += table[:len(left)] @ table[len(left):].T
    return shared / (total[:len(left), None] + total[None, len(left):] - shared)


def _alike_between_groups(placed: DataFrame, texts: DataFrame, least: float, block: int = 100, lane: int = 10) -> DataFrame:
    """Links between different groups that share a bucket, from rows (bucket, doc_id, group).

    In each bucket the documents outside its first group are compared with all
    others, a block against a block, so that no pair is a row of its own.  A large
    bucket is split into lanes of ``lane`` blocks, which different tasks compare.
    """
    mixed = placed.groupBy("bucket").agg(F.min("group").alias("main"), F.max("group").alias("last"),
                                         F.ceil(F.count("*") / block).alias("blocks")).where("main < last")
    rows = (placed.join(mixed.drop("last"), "bucket").join(texts, "doc_id")
            .withColumns({"block": F.pmod(F.xxhash64("doc_id"), F.col("blocks")), "lanes": F.ceil(F.col("blocks") / lane)}))
    # A set number of partitions, because the work lies in comparing and not in the bytes by which tasks are merged.
    tasks = int(placed.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def blocks(part: DataFrame, name: str, lane: Column) -> DataFrame:
        grouped = part.groupBy("bucket", "lanes", "block").agg(F.collect_list(F.struct("doc_id", "group", "runs", "counts")).alias(name))
        return grouped.select("bucket", lane.alias("lane"), name).repartition(tasks, "bucket", "lane")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch["left"], batch["right"], strict=True):
                left, right = left.values, right.values
                a, b = np.nonzero(shared_runs(left, right) >= least)
                found = pd.DataFrame({"a": left.field("doc_id").to_numpy()[a], "b": right.field("doc_id").to_numpy()[b],
                                      "from": left.field("group").to_numpy()[a], "to": right.field("group").to_numpy()[b]})
                found = found[found["from"] != found["to"]].drop_duplicates(["a", "to"])
                yield pa.RecordBatch.from_pandas(found[["a", "b"]], preserve_index=False)

    every, own = F.explode(F.sequence(F.lit(0).cast("long"), F.col("lanes") - 1)), F.pmod("block", "lanes")
    pairs = blocks(rows.where("group <> main"), "left", every).join(blocks(rows, "right", own), ["bucket", "lane"])
    return pairs.select("left", "right").mapInArrow(compare, "a long, b long")


def _labelled(rows: DataFrame, groups: DataFrame, node: str, name: str) -> DataFrame:
    """Add the component of a node; a node without links is its own."""
    found = groups.select(F.col("node").alias(node), F.col("component").alias(name))
    return rows.join(found, node, "left").withColumn(name, F.coalesce(name, node))


def classes(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """The class of each document: (doc_id, class_id, kept), with the smallest doc_id of its class, which is kept.

    Documents are of one class if a chain of pairs with similarity ``least`` or
    more joins them.  Equal texts are signed once each and stand for one another.
    Within a bucket of candidates each is first compared with the smallest, then
    only candidates still in different classes with one another, so a large
    group of near copies never makes all its pairs.  Rows with one doc_id are one
    document.  Null and empty texts are classes of their own; a null doc_id has no class.
    """
    prepare(docs.sparkSession)
    signed = materialize(_signed(docs), "signatures")
    first = signed.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    copies = materialize(signed.select("doc_id", "digest").join(first, "digest").select("doc_id", "first_id"), "copies")
    distinct = signed.join(copies.where("doc_id = first_id").select("doc_id").distinct(), "doc_id")
    slots = distinct.select("doc_id", F.posexplode("bands").alias("band", "key")).select(
        F.xxhash64("band", "key").alias("bucket"), "doc_id")
    shared = slots.groupBy("bucket").agg(F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last")).where("pivot < last")
    crowded = materialize(slots.join(shared.select("bucket", "pivot"), "bucket"), "buckets")
    texts = materialize(_multisets(docs.select("doc_id", "text").where(F.rlike("text", F.lit(WORD)))
                                   .join(crowded.select("doc_id").distinct(), "doc_id")), "candidates")

    stars = crowded.where("doc_id <> pivot").select(F.col("pivot").alias("a"), F.col("doc_id").alias("b")).distinct()
    tested = materialize(stars.groupBy("b").agg(F.min("a").alias("a")).select("a", "b"), "pairs")
    links = _alike(tested, texts, least)
    groups = components(links)

    apart = _labelled(_labelled(stars, groups, "a", "group_a"), groups, "b", "group_b").where("group_a <> group_b")
    pairs = materialize(apart.select("a", "b").join(tested, ["a", "b"], "left_anti"), "pairs")
    tested, links = tested.unionByName(pairs), links.unionByName(_alike(pairs, texts, least))
    groups = components(links)

    placed = materialize(_labelled(crowded.select("bucket", "doc_id"), groups, "doc_id", "group"), "buckets")
    groups = components(links.unionByName(materialize(_alike_between_groups(placed, texts, least), "similar")))

    of_copies = _labelled(copies.groupBy("doc_id").agg(F.min("first_id").alias("first_id")), groups, "first_id", "class_id")
    rows = docs.select("doc_id").join(of_copies.select("doc_id", "class_id"), "doc_id", "left")
    own = F.coalesce("class_id", "doc_id")
    return rows.select("doc_id", own.alias("class_id"), F.coalesce(own == F.col("doc_id"), F.lit(True)).alias("kept"))


def keep_one(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """One document of each class, with its own columns.

    A document without a doc_id goes by a digest of its text, which stands after
    usual ids, so a copy with a doc_id is kept before it.  Of rows with the same
    doc_id and text one is kept.
    """
    by_text = F.xxhash64(F.coalesce("text", F.lit(""))).bitwiseAND(F.lit(2**62 - 1)).bitwiseOR(F.lit(2**62))
    rows = docs.select(F.struct("*").alias("_doc"), F.coalesce("doc_id", by_text).alias("_id"), F.sha2("text", 256).alias("_digest"))
    named = docs.select(F.coalesce("doc_id", by_text).alias("doc_id"), "text")
    dropped = classes(named, least).where("not kept").select(F.col("doc_id").alias("_dropped")).distinct()
    kept = rows.join(dropped, F.col("_id") == F.col("_dropped"), "left_anti")
    return kept.dropDuplicates(["_id", "_digest"]).select("_doc.*")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return classes(read_table(spark, folder, "documents"))
