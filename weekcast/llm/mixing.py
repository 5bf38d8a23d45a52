"""Mix sources to target weights by entropy balancing.

Each source gets a target number of words.  Documents start at one copy each;
the rates nearest to that in entropy which meet the target are an exponential
tilt by document size, bounded by the most copies allowed.  Newton's method
finds each source's tilt, and the rates are then rounded to whole copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.plan import materialize
from .common import WORD, read_table, running_total

#: Rates are kept in whole parts of one copy, so that running totals are exact.
PART_BITS = 30


def _size() -> Column:
    return F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: int) -> DataFrame:
    """Target words per source: (source, source_size, target).

    Sources in code point order, null last, take the weights in turn.  They share
    ``share`` times all words; what a source may not take, because its target
    stops at ``most`` times its size, goes to the others by weight.
    """
    totals = materialize(sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("one", F.lit(1)), "sources")
    place = running_total(totals, [F.asc_nulls_last("source")], "one", "place")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    weighed = materialize(place.select("source", "source_size", weight.alias("weight"),
                                       (F.col("source_size") * float(most)).alias("limit")), "sources")
    total = share * float(weighed.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, F.col("limit") <= 0
    while True:
        capped, open_weight = weighed.agg(F.sum(F.when(full, F.col("limit"))), F.sum(F.when(~full, F.col("weight")))).first()
        if not open_weight:
            break
        raised = max(level, (total - float(capped or 0)) / float(open_weight))
        if raised <= level:
            break
        level, full = raised, F.col("limit") <= F.col("weight") * raised
    return weighed.select("source", "source_size", F.least("limit", F.col("weight") * level).alias("target"))


def _rate(tilt: Column, size: Column, most: int) -> Column:
    """Copies of a document of this size: ``most`` times a logistic curve that starts from one copy."""
    odds = F.exp(F.greatest(F.lit(-700.0), F.least(F.lit(700.0), tilt * size)))
    return most * odds / (odds + (most - 1))


def solve_tilts(sizes: DataFrame, targets: DataFrame, most: int, tolerance: float = 1e-9, steps: int = 60) -> DataFrame:
    """The tilt of each source at which its documents' rates give its target: targets with ``tilt`` and ``scale``.

    All sources take a Newton step per pass over a count of documents by source
    and size.  A step that leaves the interval known to hold the root halves it.
    """
    counts = materialize(sizes.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("docs")), "size_counts")
    scales = counts.groupBy("source").agg((F.sum(F.col("docs") * F.pow("size", F.lit(2.0))) / F.sum(F.col("docs") * F.col("size"))).alias("scale"))
    state = materialize(targets.join(scales, targets["source"].eqNullSafe(scales["source"])).drop(scales["source"]).select(
        "*", F.when(F.col("target") >= F.col("source_size") * float(most), float("inf")).otherwise(0.0).alias("tilt"),
        F.lit(-1e4).alias("low"), F.lit(1e4).alias("high")), "tilts")
    for _ in range(steps):
        names = [c for c in state.columns if c != "source"]
        x = F.col("size") / F.col("scale")
        rate = _rate(F.col("tilt"), x, most)
        words = F.col("docs") * F.col("size")
        sums = (counts.join(state, counts["source"].eqNullSafe(state["source"])).drop(counts["source"])
                .groupBy("source", *names).agg((F.sum(words * rate) - F.first("target")).alias("over"),
                                               F.sum(words * x * rate * (1 - rate / most)).alias("slope")))
        low = F.when(F.col("over") < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(F.col("over") > 0, F.col("tilt")).otherwise(F.col("high"))
        newton = F.when(F.col("slope") > 0, F.col("tilt") - F.col("over") / F.col("slope"))
        moved = sums.withColumns({"low": low, "high": high, "newton": newton})
        inside = (F.col("newton") > F.col("low")) & (F.col("newton") < F.col("high"))
        near = F.abs("over") <= tolerance * F.greatest(F.col("target"), F.lit(1.0))
        step = F.when(near, F.col("tilt")).when(inside, F.col("newton")).otherwise((F.col("low") + F.col("high")) / 2)
        state = materialize(moved.select("source", *[c for c in names if c != "tilt"], step.alias("tilt"), near.alias("near")), "tilts")
        done = state.agg(F.min(F.col("near") | (F.col("high") - F.col("low") < 1e-9))).first()[0]
        state = state.drop("near")
        if done in (True, None):
            break
    return state.select("source", "source_size", "target", "tilt", "scale")


def copies(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: int = 2) -> DataFrame:
    """Copies of each document in the mix: (doc_id, source, size, rows, source_size, target, copies).

    Size is the number of words; a null or empty text has none and gets no copy.
    There is a row per distinct (doc_id, source, size), which stands for ``rows``
    documents with as many copies each.  Rates are rounded along a running total in order of size, so a
    source's words miss its target by no more than its largest document.
    """
    sizes = materialize(docs.select("doc_id", "source", _size().alias("size")), "sizes")
    targets = materialize(source_targets(sizes, weights, share, most), "targets")
    tilts = solve_tilts(sizes, targets, most)
    units = sizes.groupBy("doc_id", "source", "size").agg(F.count("*").alias("rows"))
    tilted = units.join(tilts, units["source"].eqNullSafe(tilts["source"]) & (units["size"] > 0)).drop(tilts["source"])
    parts = F.floor(_rate(F.col("tilt"), F.col("size") / F.col("scale"), most) * (1 << PART_BITS) + 0.5).cast("long")
    rated = tilted.select("doc_id", "source", "size", "rows", "source_size", "target", parts.alias("parts"))
    summed = running_total(rated, [F.asc_nulls_last("source"), F.col("rows") * F.col("size"), F.col("doc_id")], "parts", "before")
    whole = F.shiftright(F.col("before") + F.col("parts"), PART_BITS) - F.shiftright("before", PART_BITS)
    chosen = summed.select("doc_id", "source", "size", "rows", "source_size", "target", whole.alias("copies"))
    empty = units.where("size = 0").join(targets, units["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    return chosen.unionByName(empty.select("doc_id", "source", "size", "rows", "source_size", "target",
                                           F.lit(0).cast("long").alias("copies")))


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed documents: each stands as often as the mix takes it, with its own columns."""
    chosen = copies(docs, **options).where("copies > 0").select(
        F.struct("doc_id", "source", "size").alias("_key"), F.expr("sequence(1L, copies)").alias("_copies"))
    key = F.struct("doc_id", "source", _size().alias("size"))
    return (docs.select(F.struct("*").alias("_doc"), key.alias("_own"))
            .join(chosen, F.col("_own").eqNullSafe(F.col("_key"))).select("_doc", F.explode("_copies")).select("_doc.*"))


def mixed_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of every document, beside its source's size and target."""
    chosen = copies(read_table(spark, folder, "documents"))
    return chosen.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                         F.explode(F.expr("sequence(1L, rows)")).alias("row")).drop("row")
