"""Shared steps of the corpus operators: words, running totals, graph components, batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.plan import materialize
from ..session import ship_library

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def prepare(spark: SparkSession, batch: str = "4m") -> None:
    """Ship the library to the executors, and bound the bytes of a batch that a Python worker holds.

    The bound is a setting of the session.  Without it a batch has 10,000 rows, however long their texts are.
    """
    ship_library(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", batch)


def words(text: Column) -> Column:
    """The words of a text in order; a null text has none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def computed_once(df: DataFrame, carry: list[Column], **values: Column) -> DataFrame:
    """Add columns behind a generator, so that later uses and filters read them instead of repeating the work."""
    row = F.struct(*carry, *[v.alias(k) for k, v in values.items()])
    return df.select(F.inline(F.array(row)))


def text_batches(frames: Iterator[pd.DataFrame], column: str = "text", chars: int = 2_000_000) -> Iterator[pd.DataFrame]:
    """Cut incoming frames so that each piece holds about ``chars`` characters, or a single longer text."""
    for frame in frames:
        sizes = frame[column].str.len().fillna(0).cumsum() // chars
        for _, piece in frame.groupby(sizes.to_numpy(), sort=False):
            yield piece


class ChunkTable:
    """Ids of texts put together from distinct chunks, each of which ``segment`` pairs with its ids once.

    Encoded chunks are remembered up to a bound in bytes; past it the table starts
    anew, and chunks that return are encoded again.  Chunks above ``longest``
    characters rarely return and are forgotten after their batch.
    """

    #: Bytes that Python needs for an entry besides its characters and ids.
    ENTRY = 160

    def __init__(self, split: Callable[[str], list[str]], segment: Callable[[list[str]], Iterable[tuple[str, bytes]]],
                 most_bytes: int = 64_000_000, longest: int = 40):
        self.split, self.segment, self.most_bytes, self.longest = split, segment, most_bytes, longest
        self.known, self.held = {}, 0

    def __call__(self, texts: list[str]) -> list[bytes]:
        chunks = [self.split(text) for text in texts]
        if self.held > self.most_bytes:
            self.known, self.held = {}, 0
        new = list(set().union(*chunks) - self.known.keys())
        self.known.update(self.segment(new))
        found = [b"".join(map(self.known.__getitem__, parts)) for parts in chunks]
        for chunk in [chunk for chunk in new if len(chunk) > self.longest]:
            del self.known[chunk]
        # A chunk has at most as many ids as bytes.
        self.held += len(new) * (self.ENTRY + self.longest)
        return found


def text_groups(texts: Iterable[str], chars: int = 1_000_000) -> Iterator[list[str]]:
    """Texts in lists of about ``chars`` characters, or a single longer text."""
    group, held = [], 0
    for text in texts:
        if group and held + len(text) > chars:
            yield group
            group, held = [], 0
        group.append(text)
        held += len(text)
    if group:
        yield group


def running_total(df: DataFrame, order: list[Column], value: str, before: str) -> DataFrame:
    """Add ``before``: the sum of ``value`` over all rows that stand earlier in the global order.

    Rows are dealt to tasks by range and summed there; only one total per task
    is summed across tasks.  Rows that tie in ``order`` stand in any order.
    """
    ranged = df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id())
    stored = materialize(ranged, "running_total")
    parts = stored.groupBy("_part").agg(F.sum(value).alias("_sum"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = stored.withColumn(before, F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return (summed.join(offsets, "_part")
            .withColumn(before, F.col(before) + F.col("_offset")).drop("_part", "_offset"))


def components(links: DataFrame) -> DataFrame:
    """Connected components of links (a, b): one row per linked node with the smallest node it reaches.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows.  Minima are
    grouped sums joined back, so a node with very many links is not one task's work.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a <> b").distinct(), "links")
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .where("a <> b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        edges = materialize(small.select("a", F.col("m").alias("b"))
                            .unionByName(small.select(F.col("b").alias("a"), F.col("m").alias("b")))
                            .where("a <> b").distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = edges.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
