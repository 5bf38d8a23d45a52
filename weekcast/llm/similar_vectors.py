"""Near-duplicate vectors by sorted projection passes.

Each pass names a vector by the sides of random planes it lies on, sorts all
vectors by these names and compares each with its neighbours in a window.  The
passes' links join close vectors into groups.  Vectors whose names begin alike
more often than a window holds, because planes hardly split them, are then
compared exactly, block by block, so no link is lost.  Links are then counted inside components: vectors close
to the component's centre are certain to be linked with one another, and only the
others are compared, block by block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.plan import materialize
from ..session import ship_library
from .common import components, computed_once, read_table, running_total

LEAST_COSINE = 0.95
#: Vectors to a bucket if planes split them evenly, neighbours compared in sorted order, and vectors per compared block.
BUCKET, WINDOW, BLOCK = 100, 500, 1000
#: Planes in a name; the first of them make the bucket.
NAME = 48


def planes_needed(vectors: int) -> int:
    """Planes that deal evenly spread vectors into buckets of about ``BUCKET``."""
    return int(math.log2(max(1, vectors / BUCKET)))


def passes_needed(planes: int, least: float, missed: float = 1e-5) -> int:
    """Passes after which a pair at the least cosine has shared no bucket with at most this probability."""
    shared = (1 - math.acos(least) / math.pi) ** planes
    return 1 if shared == 1 else math.ceil(math.log(missed) / math.log(1 - shared))


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """Usable vectors at length 1: (vec_id, unit).  A repeated vec_id keeps its first vector in order of components."""
    wide = F.transform("embedding", lambda x: x.cast("double"))
    usable = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).groupBy("vec_id")
            .agg(F.min("embedding").alias("embedding")).where(usable))
    # Each step stands behind a generator: put into a lambda, the length would be computed anew for every component.
    key, scaled = [F.col("vec_id")], F.transform("wide", lambda x: x / F.col("largest"))
    rows = computed_once(rows, key, wide=wide, largest=F.array_max(F.transform(wide, lambda x: F.abs(x))))
    rows = computed_once(rows.where("largest > 0"), key, scaled=scaled)
    rows = computed_once(rows, [*key, F.col("scaled")], length=F.sqrt(F.aggregate("scaled", F.lit(0.0), lambda a, x: a + x * x)))
    return rows.select("vec_id", F.transform("scaled", lambda x: x / F.col("length")).alias("unit"))


def _first_reached(units: np.ndarray, least: float) -> np.ndarray:
    """For each vector the first one that close vectors lead to, as its row number."""
    near = units @ units.T >= least
    first = np.arange(len(units))
    np.fill_diagonal(near, True)
    linked = np.flatnonzero(near.sum(axis=1) > 1)
    near, label = near[np.ix_(linked, linked)], np.arange(len(linked))
    while len(linked):
        lower = np.where(near, label, len(linked)).min(axis=1)
        lower = np.minimum(lower, lower[lower])
        if (lower == label).all():
            break
        label = lower
    first[linked] = linked[label]
    return first


def _whole_groups(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The groups of frames sorted by ``keys``, each whole even where it goes on in the next frame."""
    kept = None
    for frame in frames:
        frame = frame if kept is None else pd.concat([kept, frame], ignore_index=True)
        starts = np.flatnonzero((frame[keys] != frame[keys].shift()).any(axis=1))
        for start, end in zip(starts, starts[1:]):
            yield frame.iloc[start:end]
        kept = frame.iloc[starts[-1]:] if len(starts) else None
    if kept is not None:
        yield kept


def name_vectors(units: DataFrame, passes: int, seed: int = 5) -> DataFrame:
    """The name of each vector in each pass: (size, pass, name, vec_id).  The first plane is the name's highest bit."""
    def name(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for size, rows in frame.groupby(frame["unit"].str.len()):
                matrix = np.stack(rows["unit"].to_numpy())
                for number in range(passes):
                    normals = np.random.default_rng([seed, number, size]).standard_normal((size, NAME))
                    names = (matrix @ normals > 0) @ (1 << np.arange(NAME, dtype=np.int64)[::-1])
                    yield pd.DataFrame({"size": size, "pass": number, "name": names, "vec_id": rows["vec_id"]})

    return units.mapInPandas(name, "size int, pass int, name long, vec_id long")


def window_links(named: DataFrame, units: DataFrame, least: float, window: int = WINDOW, block: int = BLOCK) -> DataFrame:
    """Links (a, b) that join all close vectors up to ``window`` places apart in the order of any pass.

    The order is cut into blocks, each of which starts with a copy of the last
    ``window`` rows before it; so every comparison is of a set size, however alike the names are.
    """
    keys = ["size", "block"]

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _whole_groups(frames, keys):
            ids, first = rows["vec_id"].to_numpy(), _first_reached(np.stack(rows["unit"].to_numpy()), least)
            joined = first != np.arange(len(ids))
            if joined.any():
                yield pd.DataFrame({"a": ids[joined], "b": ids[first[joined]]})

    order = [F.col(c) for c in ("size", "pass", "name", "vec_id")]
    placed = running_total(named.withColumn("one", F.lit(1)), order, "one", "place")
    own, follows = F.floor(F.col("place") / block), F.floor((F.col("place") + window) / block)
    blocks = placed.select("size", "vec_id", F.explode(F.sequence(own, follows)).alias("block"))
    return (blocks.join(units, "vec_id").repartition(*keys).sortWithinPartitions(*keys)
            .mapInPandas(compare, "a long, b long"))


def _with_main(placed: DataFrame) -> DataFrame:
    """Buckets that hold several groups: (size, bucket, main, apart, members), ``apart`` being outside the largest group."""
    counted = placed.groupBy("size", "bucket", "group").agg(F.count("*").alias("n"))
    return counted.groupBy("size", "bucket").agg(
        F.max(F.struct("n", "group")).alias("most"), F.sum("n").alias("members")).select(
        "size", "bucket", F.col("most.group").alias("main"), (F.col("members") - F.col("most.n")).alias("apart"), "members").where("apart > 0")


def links_between_groups(placed: DataFrame, units: DataFrame, least: float, block: int = BLOCK, lane: int = 4) -> DataFrame:
    """Links between different groups that share a bucket, from rows (size, bucket, vec_id, group).

    In each bucket the vectors outside its largest group are compared with all
    others, a block against a block.  Where vectors share so many buckets that it
    takes fewer comparisons, all of them are compared once, as one bucket.
    """
    def work(mixed: DataFrame) -> float:
        return mixed.agg(F.sum(F.col("apart").cast("double") * F.col("members"))).first()[0] or 0.0

    mixed = materialize(_with_main(placed), "mixed")
    placed = placed.join(mixed.select("size", "bucket"), ["size", "bucket"], "left_semi")
    once = placed.select("size", F.lit(-1).cast("long").alias("bucket"), "vec_id", "group").distinct()
    mixed_once = materialize(_with_main(once), "mixed")
    if work(mixed_once) < work(mixed):
        placed, mixed = once, mixed_once

    blocks = F.ceil(F.col("members") / block)
    rows = placed.join(mixed, ["size", "bucket"]).join(units, "vec_id").withColumns(
        {"block": F.pmod(F.xxhash64("vec_id"), blocks), "lanes": F.ceil(blocks / lane)})
    # A set number of partitions, because the work lies in comparing and not in the bytes by which tasks are merged.
    tasks = int(placed.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def side(part: DataFrame, name: str, lane: Column) -> DataFrame:
        grouped = part.groupBy("size", "bucket", "lanes", "block").agg(F.collect_list(F.struct("vec_id", "group", "unit")).alias(name))
        return grouped.select("size", "bucket", lane.alias("lane"), name).repartition(tasks, "size", "bucket", "lane")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch["left"], batch["right"], strict=True):
                left, right = left.values, right.values
                x, y = (rows.field("unit").flatten().to_numpy().reshape(len(rows), -1) for rows in (left, right))
                a, b = np.nonzero(x @ y.T >= least)
                found = pd.DataFrame({"a": left.field("vec_id").to_numpy()[a], "b": right.field("vec_id").to_numpy()[b],
                                      "from": left.field("group").to_numpy()[a], "to": right.field("group").to_numpy()[b]})
                found = found[found["from"] != found["to"]].drop_duplicates(["from", "to"])
                yield pa.RecordBatch.from_pandas(found[["a", "b"]], preserve_index=False)

    every, own = F.explode(F.sequence(F.lit(0).cast("long"), F.col("lanes") - 1)), F.pmod("block", "lanes")
    pairs = side(rows.where("group <> main"), "left", every).join(side(rows, "right", own), ["size", "bucket", "lane"])
    return pairs.select("left", "right").mapInArrow(compare, "a long, b long")


def close_groups(units: DataFrame, least: float, window: int = WINDOW, block: int = BLOCK) -> DataFrame:
    """Components of vectors (vec_id, unit) that a chain of links joins: (node, component), without single vectors."""
    planes = planes_needed(units.count())
    named = materialize(name_vectors(units, passes_needed(planes, least)), "names")
    links = materialize(window_links(named, units, least, window, block), "links")
    groups = components(links)
    # Vectors of a bucket lie side by side in the order, so only buckets above the window can hold pairs not compared.
    dealt = named.withColumn("bucket", F.col("pass") * F.lit(1 << planes) + F.shiftright("name", NAME - planes))
    full = dealt.groupBy("size", "bucket").agg(F.count("*").alias("members")).where(F.col("members") > window)
    crowded = materialize(dealt.join(full, ["size", "bucket"], "left_semi"), "buckets")
    if crowded.isEmpty():
        return groups
    placed = crowded.join(groups, F.col("vec_id") == F.col("node"), "left").select(
        "size", "bucket", "vec_id", F.coalesce("component", "vec_id").alias("group"))
    added = materialize(links_between_groups(materialize(placed, "crowded"), units, least, block), "links")
    return groups if added.isEmpty() else components(links.unionByName(added))


def _angle(cosine: Column) -> Column:
    return F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cosine)))


def _dot(x: str, y: str) -> Column:
    return F.aggregate(F.zip_with(x, y, lambda a, b: a * b), F.lit(0.0), lambda a, v: a + v)


def count_links(members: DataFrame, least: float) -> DataFrame:
    """How many vectors of its component each vector is linked with: members (component, vec_id, unit) to (vec_id, n_links).

    Two vectors whose angles to the component's centre add up to no more than the
    linking angle are linked.  A vector for which that holds with every other
    needs no comparison; the rest are compared with the whole component.
    """
    centres = (members.select("component", F.posexplode("unit").alias("place", "x")).groupBy("component", "place")
               .agg(F.sum("x").alias("x")).groupBy("component").agg(F.sort_array(F.collect_list(F.struct("place", "x")))["x"].alias("centre")))
    length = F.sqrt(F.greatest(_dot("centre", "centre"), F.lit(1e-300)))
    placed = materialize(members.join(centres, "component").select(
        "component", "vec_id", "unit", _angle(_dot("unit", "centre") / length).alias("angle")), "placed")
    spread = placed.groupBy("component").agg(F.max("angle").alias("widest"), F.count("*").alias("members"))
    sized = placed.join(spread, "component")
    certain = F.col("angle") + F.col("widest") <= math.acos(least) - 1e-6

    blocks = F.ceil(F.col("members") / BLOCK)
    tasks = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def side(rows: DataFrame, name: str) -> DataFrame:
        """One row per block of a component; blocks are dealt to tasks of their own before they are put together."""
        cut = rows.select("component", blocks.alias("blocks"), F.pmod(F.xxhash64("vec_id"), blocks).alias("block"), "vec_id", "unit")
        return (cut.repartition(tasks, "component", "block").groupBy("component", "blocks", "block")
                .agg(F.collect_list(F.struct("vec_id", "unit")).alias(name)))

    uncertain = sized.where(~certain)
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block")
    wide = side(uncertain, "left").select("component", every, "left")
    whole = side(sized.join(uncertain.select("component").distinct(), "component", "left_semi"), "right")

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for left, right in zip(frame["left"], frame["right"], strict=True):
                ids, others = (np.array([r["vec_id"] for r in side]) for side in (left, right))
                a, b = (np.stack([r["unit"] for r in side]) for side in (left, right))
                linked = (a @ b.T >= least) & (ids[:, None] != others)
                yield pd.DataFrame({"vec_id": ids, "n_links": linked.sum(axis=1)})

    compared = (wide.join(whole, ["component", "block"]).select("left", "right").mapInPandas(compare, "vec_id long, n_links long")
                .groupBy("vec_id").agg(F.sum("n_links").alias("n_links")))
    return sized.where(certain).select("vec_id", (F.col("members") - 1).alias("n_links")).unionByName(compared)


def link_vectors(vectors: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """Links and component of each vector: (vec_id, n_links, component_id, kept).

    Vectors (vec_id, embedding) are linked from cosine ``least`` on; the component
    is named by its smallest vec_id, which is kept.  Vectors that are null, zero or
    hold a null or non-finite component, and vectors of another size, link with
    nothing.  Rows with one vec_id are one vector; a null vec_id has no component and is kept.
    """
    ship_library(vectors.sparkSession)
    units = materialize(unit_vectors(vectors), "unit_vectors")
    groups = materialize(close_groups(units, least), "groups")
    members = units.join(groups, F.col("vec_id") == F.col("node")).select("component", "vec_id", "unit")
    found = groups.select(F.col("node").alias("vec_id"), "component").join(count_links(members, least), "vec_id")
    own = F.coalesce("component", "vec_id")
    return vectors.select("vec_id").join(found, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), own.alias("component_id"),
        F.coalesce(own == F.col("vec_id"), F.lit(True)).alias("kept"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every embedding."""
    return link_vectors(read_table(spark, folder, "embeddings"))
