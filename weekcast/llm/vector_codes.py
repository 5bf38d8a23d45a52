"""Vectors compressed to one code per part, with codebooks learned over sorted blocks.

Every vector is cut into equal parts.  The parts at one position are sorted along a
Hilbert curve and stored in small blocks with the box around their points and their
sums.  In each round the distances from a box to the codebook's entries leave a short
list of entries that can be nearest to any of its points, and only those are compared,
exactly.  A block with one entry on its list is taken whole, by its sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.plan import materialize
from ..session import ship_library
from .common import read_table
from .vectors import joined_numbers, sha256_of, squared_distances, summed_arrays, whole_numbers

#: Parts per block.
BLOCK = 64
BLOCKS = "part int, rows array<long>, points array<int>, low array<int>, high array<int>, total array<long>"


def hilbert_keys(points: np.ndarray, low: float, high: float) -> np.ndarray:
    """Places of points along a Hilbert curve through a grid that spans ``low`` to ``high`` on every axis."""
    axes = points.T[:62]
    bits = max(1, 62 // len(axes))
    cells = np.clip((axes - low) / max(high - low, 1) * (1 << bits), 0, (1 << bits) - 1).astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        # Turn the frame of every subcube so that the curve enters where it left the one before.
        low_bits = (1 << bit) - 1
        for axis in cells:
            upper = axis >> bit & 1 == 1
            swap = np.where(upper, 0, (cells[0] ^ axis) & low_bits)
            cells[0] ^= np.where(upper, low_bits, swap)
            axis ^= swap
    for n in range(1, len(cells)):
        cells[n] ^= cells[n - 1]
    turn = np.zeros_like(cells[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(cells[-1] >> bit & 1, (1 << bit) - 1, 0)
    cells ^= turn
    keys = np.zeros_like(turn)
    for bit in range(bits - 1, -1, -1):
        for axis in cells:
            keys = keys << 1 | axis >> bit & 1
    return keys


def shortlist(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Entries that can be nearest to a point of the box, ties included, in ascending order."""
    low, high = low.astype(np.int64), high.astype(np.int64)
    nearest = (np.maximum(np.maximum(low - entries, entries - high), 0) ** 2).sum(axis=1)
    farthest = (np.maximum(np.abs(entries - low), np.abs(entries - high)) ** 2).sum(axis=1)
    return np.flatnonzero(nearest <= farthest.min())


def build_blocks(vectors: DataFrame, parts: int, size: int) -> DataFrame:
    """Sorted blocks of the parts of vectors (row, point) with ``size`` components."""
    width = size // parts
    stats = vectors.select(F.explode("point").alias("x")).agg(F.avg("x"), F.stddev_pop("x")).first()
    middle, spread = stats[0] or 0.0, 2 * (stats[1] or 0.0)

    def split(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            points = np.stack(frame["point"].to_numpy()) if len(frame) else np.zeros((0, size), np.int32)
            for part in range(parts):
                own = points[:, part * width:(part + 1) * width]
                yield pd.DataFrame({"part": part, "place": hilbert_keys(own, middle - spread, middle + spread), "row": frame["row"], "point": list(own)})

    def block(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for part, rows in frame.groupby("part"):
                ids, points = rows["row"].to_numpy(), np.stack(rows["point"].to_numpy())
                for at in range(0, len(ids), BLOCK):
                    own = points[at:at + BLOCK]
                    found.append((part, ids[at:at + BLOCK], own.ravel(), own.min(axis=0), own.max(axis=0), own.sum(axis=0, dtype=np.int64)))
            yield pd.DataFrame(found, columns=["part", "rows", "points", "low", "high", "total"])

    split_up = vectors.select("row", "point").mapInPandas(split, "part int, place long, row long, point array<int>")
    # The row number parts equal points, so that many copies of one vector spread over tasks.
    order = ["part", "place", "row"]
    return split_up.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(block, BLOCKS)


def _lists(frames: Iterator[pd.DataFrame], codebooks: np.ndarray) -> Iterator[tuple]:
    """Each block with its short list of entries: (block, points, entries' numbers, entries)."""
    for frame in frames:
        for row in frame.itertuples():
            numbers = shortlist(row.low, row.high, codebooks[row.part])
            yield row, np.asarray(row.points).reshape(len(row.rows), -1), numbers, codebooks[row.part][numbers]


def learn_codebooks(blocks: DataFrame, codebooks: np.ndarray, rounds: int) -> np.ndarray:
    """Move every entry to the floor of its parts' mean, ``rounds`` times; unused entries stay."""
    parts, entries, width = codebooks.shape
    for _ in range(rounds):
        def sums(frames: Iterator[pd.DataFrame], codebooks: np.ndarray = codebooks) -> Iterator[pd.DataFrame]:
            found = np.zeros((parts, entries, width + 1), np.int64)
            for row, points, numbers, listed in _lists(frames, codebooks):
                if len(numbers) == 1:
                    found[row.part, numbers[0]] += np.append(row.total, len(points))
                else:
                    nearest = numbers[squared_distances(points, listed).argmin(axis=1)]
                    np.add.at(found[row.part], nearest, np.column_stack([points, np.ones(len(points), np.int64)]))
            part, entry = np.nonzero(found[:, :, -1])
            yield pd.DataFrame({"part": part, "entry": entry, "sums": list(found[part, entry])})

        totals = np.zeros((parts, entries, width + 1), np.int64)
        for row in summed_arrays(blocks.mapInPandas(sums, "part int, entry int, sums array<long>"), ["part", "entry"], "sums").collect():
            totals[row["part"], row["entry"], row["place"]] = row["total"]
        count = totals[:, :, -1:]
        codebooks = np.where(count > 0, totals[:, :, :-1] // np.maximum(count, 1), codebooks)
    return codebooks


def encode_parts(blocks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """The nearest entry of every part, ties to the lower number: (row, part, code, error)."""
    def nearest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row, points, numbers, listed in _lists(frames, codebooks):
            distances = squared_distances(points, listed)
            yield pd.DataFrame({"row": row.rows, "part": row.part, "code": numbers[distances.argmin(axis=1)], "error": distances.min(axis=1)})

    return blocks.mapInPandas(nearest, "row long, part int, code int, error long")


def compress(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024) -> tuple[DataFrame, np.ndarray]:
    """Codes of vectors (vec_id, embedding, label), and the codebooks: ((vec_id, label, code, error), codebooks).

    Components count as floor(scale * x).  Codebooks start from the vectors with the
    smallest vec_ids, equal ones by components, nulls last; fewer vectors give fewer
    entries.  ``code`` has two hex digits per part, or more where there are over 256
    entries.  Left out are null and empty vectors, those with null, non-finite or very
    large components (from 2**27 after scaling), and those of another length than the
    first vector.  Rows that share a vec_id are encoded each for itself.
    """
    ship_library(vectors.sparkSession)
    usable = whole_numbers(vectors, scale).where(F.size("embedding") % parts == 0)
    kept = materialize(usable.select(F.monotonically_increasing_id().alias("row"), "vec_id", "label", "point"), "vectors")
    first = kept.orderBy(F.asc_nulls_last("vec_id"), "point").limit(entries).collect()
    size = len(first[0]["point"]) if first else parts
    kept = kept.where(F.size("point") == size)
    start = np.array([row["point"] for row in first if len(row["point"]) == size], dtype=np.int64).reshape(-1, parts, size // parts)
    blocks = materialize(build_blocks(kept, parts, size), "blocks")
    codebooks = learn_codebooks(blocks, start.transpose(1, 0, 2), rounds) if first else np.zeros((parts, 1, 1), np.int64)
    digits = max(2, len(f"{entries - 1:x}"))
    code = F.lpad(F.lower(F.hex(F.col("code").cast("long"))), digits, "0")
    coded = encode_parts(blocks, codebooks).groupBy("row").agg(
        F.array_join(F.sort_array(F.collect_list(F.struct("part", code.alias("code"))))["code"], "").alias("code"), F.sum("error").alias("error"))
    return kept.drop("point").join(coded, "row").drop("row"), codebooks


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings, with the error of each and of all that share its label."""
    coded, codebooks = compress(read_table(spark, folder, "embeddings"))
    coded = materialize(coded, "codes")
    sums = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(sums, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", sha256_of(joined_numbers(codebooks)).alias("codebooks_sha256"))
