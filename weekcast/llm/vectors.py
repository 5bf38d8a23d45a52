"""Vectors as whole numbers, shared by the clustering and the compression of vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Whole numbers at or beyond this size are not used, because squared distances could leave 64 bits.
LARGEST = 1 << 27


def whole_numbers(vectors: DataFrame, scale: int) -> DataFrame:
    """Add ``point``: floor(scale * x) of each component x, for vectors without null, non-finite or too large components."""
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    usable = F.forall(scaled, lambda x: x.isNotNull() & ~F.isnan(x) & (x >= -LARGEST) & (x < LARGEST))
    kept = vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0)).where(usable)
    return kept.withColumn("point", F.transform(scaled, lambda x: F.floor(x).cast("int")))


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Exact squared distances of each point to each centre as 64-bit numbers."""
    most = max(np.abs(points).max(initial=0), np.abs(centres).max(initial=0))
    if 4 * points.shape[1] * int(most) ** 2 < 1 << 53:
        # Every product and sum here is a whole number that a double holds exactly.
        x, c = points.astype(float), centres.astype(float)
        return ((x * x).sum(axis=1)[:, None] - 2 * (x @ c.T) + (c * c).sum(axis=1)).astype(np.int64)
    return np.stack([((points.astype(np.int64) - centre) ** 2).sum(axis=1) for centre in centres], axis=1)


def joined_numbers(numbers: np.ndarray) -> str:
    return ",".join(map(str, numbers.ravel().tolist()))


def summed_arrays(rows: DataFrame, keys: list[str], values: str) -> DataFrame:
    """The sum of equally long arrays, place by place: (keys, place, total)."""
    return rows.select(*keys, F.posexplode(values).alias("place", "x")).groupBy(*keys, "place").agg(F.sum("x").alias("total"))


def sha256_of(text: str) -> Column:
    return F.sha2(F.lit(text), 256)
