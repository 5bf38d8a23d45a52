"""Exact k-means over whole-number vectors, with bounds that spare most distance computations.

A vector's distances to all centroids are stored when they are computed.  In a later
round each stored distance is loosened by how far its centroid stands from where it
stood then, which the kept history of centroids gives; that is never more than the
sum of its moves in between.  A vector whose loosened bounds leave its centroid the
nearest keeps it; the others are compared with all centroids again, exactly.

Vectors lie in blocks in a bucketed table.  A round writes only the bounds, bucketed
alike, so that joining the two moves no data, and sends the driver the change of
the centroids' sums.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.plan import materialize
from ..session import ship_library
from .common import read_table
from .vectors import joined_numbers, sha256_of, squared_distances, summed_arrays, whole_numbers

#: Vectors per block, and bytes of vectors per bucket.
BLOCK, BUCKET_BYTES = 2048, 64_000_000
#: What rounding may take from or add to a stored distance, as a share of it.
SLACK = 1e-6
STATE = "block long, cluster array<int>, evaluated array<int>, reached binary, distance array<long>, moved array<long>, checked long"


class Blocks:
    """Vectors (vec_id, point) in a bucketed table, and the tables of bounds bucketed like it."""

    def __init__(self, vectors: DataFrame, size: int):
        self.spark, self.name, self.size = vectors.sparkSession, f"vectors_{uuid.uuid4().hex}", size
        count = vectors.count()
        self.buckets = max(self.spark.sparkContext.defaultParallelism, math.ceil(count * size * 4 / BUCKET_BYTES))
        # The row's own number spreads vectors that share an id.
        block = F.pmod(F.xxhash64("vec_id", F.monotonically_increasing_id()), F.lit(max(1, math.ceil(count / BLOCK), min(count, 4 * self.buckets))))
        rows = vectors.withColumn("block", block).repartition(self.buckets, "block").groupBy("block").agg(F.collect_list(F.struct("vec_id", "point")).alias("rows"))
        self.store(rows.select("block", F.col("rows.vec_id").alias("ids"), F.flatten("rows.point").alias("points")), "points")

    def store(self, rows: DataFrame, name: str) -> None:
        rows.write.bucketBy(self.buckets, "block").saveAsTable(f"{self.name}_{name}")

    def read(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.name}_{name}")

    def drop(self, name: str) -> None:
        """Delete a table that this object has stored."""
        self.spark.sql(f"DROP TABLE {self.name}_{name}")


def assign(points: np.ndarray, history: np.ndarray, cluster: np.ndarray, evaluated: np.ndarray,
           reached: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The nearest of the latest centroids for each point: (cluster, evaluated, reached, compared).

    ``history`` holds the centroids of every round.  ``reached`` are the distances to
    those of round ``evaluated``; a point that has none yet says -1 there.
    """
    now = len(history) - 1
    shifts = np.sqrt(((history - history[now]).astype(float) ** 2).sum(axis=2))[evaluated]
    rows = np.arange(len(points))
    upper = reached[rows, cluster] * (1 + SLACK) + shifts[rows, cluster]
    lower = reached * (1 - SLACK) - shifts
    lower[rows, cluster] = np.inf
    compared = np.flatnonzero((evaluated < 0) | ~(upper * (1 + SLACK) < lower.min(axis=1)))
    exact = squared_distances(points[compared], history[now])
    cluster, evaluated, reached = cluster.copy(), evaluated.copy(), reached.copy()
    cluster[compared], evaluated[compared], reached[compared] = exact.argmin(axis=1), now, np.sqrt(exact)
    return cluster, evaluated, reached, compared


def _one_round(blocks: DataFrame, history: np.ndarray, last: bool) -> DataFrame:
    """New bounds of every block, with the change of the centroids' sums and counts."""
    _, k, size = history.shape

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for row in frame.itertuples():
                points = np.asarray(row.points).reshape(-1, size)
                if row.reached is None:
                    state = np.zeros(len(points), np.int64), np.full(len(points), -1), np.zeros((len(points), k), np.float32)
                else:
                    state = np.asarray(row.cluster, np.int64), np.asarray(row.evaluated), np.frombuffer(row.reached, np.float32).reshape(-1, k)
                cluster, evaluated, reached, compared = assign(points, history, *state)
                # Sums first, then counts; a point that leaves a centroid is taken from it.
                moved, count = np.zeros((k, size), np.int64), np.zeros(k, np.int64)
                fresh = state[1] < 0
                for sign, old, which in ((1, cluster, fresh | (cluster != state[0])), (-1, state[0], ~fresh & (cluster != state[0]))):
                    np.add.at(moved, old[which], sign * points[which].astype(np.int64))
                    count += sign * np.bincount(old[which], minlength=k)
                distance = ((points.astype(np.int64) - history[-1][cluster]) ** 2).sum(axis=1) if last else np.zeros(0, np.int64)
                found.append((row.block, cluster, evaluated, reached.tobytes(), distance, np.concatenate([moved.ravel(), count]), len(compared)))
            yield pd.DataFrame(found, columns=["block", "cluster", "evaluated", "reached", "distance", "moved", "checked"])

    return blocks.select("block", "points", "cluster", "evaluated", "reached").mapInPandas(run, STATE)


def cluster_vectors(vectors: DataFrame, start: np.ndarray, rounds: int) -> tuple[DataFrame, np.ndarray, list[int]]:
    """Lloyd's rounds from the centroids ``start`` over vectors (vec_id, point), then one more assignment.

    Gives the vectors as (vec_id, cluster, distance), the final centroids, and how many
    vectors each assignment compared with all centroids.  Distances are squared; ties go
    to the smaller cluster.  A centroid becomes the floor of its vectors' mean; one without vectors stays.
    """
    ship_library(vectors.sparkSession)
    k, size = start.shape
    blocks, history, totals, compared = Blocks(vectors, size), start[None].astype(np.int64), np.zeros(k * size + k, np.int64), []
    for number in range(rounds + 1):
        points = blocks.read("points")
        if number:
            known = points.join(blocks.read(f"bounds_{number - 1}"), "block")
        else:
            known = points.selectExpr("*", "cast(null as array<int>) cluster", "cast(null as array<int>) evaluated", "cast(null as binary) reached")
        blocks.store(_one_round(known, history, number == rounds), f"bounds_{number}")
        if number:
            blocks.drop(f"bounds_{number - 1}")
        bounds = blocks.read(f"bounds_{number}")
        compared.append(bounds.agg(F.sum("checked")).first()[0] or 0)
        if number < rounds:
            for row in summed_arrays(bounds, [], "moved").collect():
                totals[row["place"]] += row["total"]
            sums, counts = totals[:k * size].reshape(k, size), totals[k * size:, None]
            history = np.concatenate([history, np.where(counts > 0, sums // np.maximum(counts, 1), history[-1])[None]])
    rows = blocks.read("points").join(bounds, "block").select(F.inline(F.arrays_zip(F.col("ids").alias("vec_id"), "cluster", "distance")))
    return rows, history[-1], compared


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose ids have the smallest hashes under ``seed``; a null id is never among them."""
    named = vectors.where("vec_id is not null").select(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).alias("name"), "point")
    return np.array([row["point"] for row in named.orderBy("name", "point").limit(k).collect()], dtype=np.int64)


def cluster_embeddings(vectors: DataFrame, k: int = 8, rounds: int = 10, size: int = 64, scale: int = 1024, seed: int = 3) -> DataFrame:
    """Clusters of embeddings: (vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256).

    Vectors (vec_id, embedding) with ``size`` components are used as whole numbers
    floor(scale * x).  Null vectors and those with null, non-finite or very large
    components (from 2**27 after scaling) are left out.  Rows that share a vec_id are
    clustered each for itself.  Without any usable vector the result is empty.
    """
    points = materialize(whole_numbers(vectors.where(F.size("embedding") == size), scale).select("vec_id", "point"), "points")
    start = first_centroids(points, k, seed)
    if not len(start):
        start = np.zeros((1, size), dtype=np.int64)
    rows, centroids, _ = cluster_vectors(points, start, rounds)
    inertia = rows.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = inertia.agg(F.sum("cluster_inertia").alias("inertia"))
    digest = F.element_at(F.array(*[sha256_of(joined_numbers(centroid)) for centroid in centroids]), F.col("cluster") + 1)
    sums = inertia.crossJoin(total).withColumn("centroid_sha256", digest)
    return rows.join(F.broadcast(sums), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of all embeddings after ten rounds."""
    return cluster_embeddings(read_table(spark, folder, "embeddings"))
