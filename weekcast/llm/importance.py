"""Quality classifier by importance resampling.

Two bag-of-n-grams models over hashed buckets are counted: one from documents
labelled good, one from all documents.  A document's weight is the log ratio of
its probabilities under the two, and the documents kept are the top k after
Gumbel noise, which samples without replacement in proportion to the weights.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.plan import materialize
from .common import prepare, read_table, running_total

TOKEN = re.compile(r"\w+|[^\w\s]+")


class Buckets:
    """Buckets of a text's lower-cased words and word pairs; hashes of seen words are remembered up to a bound."""

    def __init__(self, buckets: int, remembered: int = 300_000):
        self.buckets, self.remembered, self.hashes = buckets, remembered, {}

    def __call__(self, text: str | None) -> np.ndarray:
        tokens = TOKEN.findall(text.lower()) if text else []
        if new := list(set(tokens).difference(self.hashes)):
            if len(self.hashes) > self.remembered:
                self.hashes, new = {}, list(set(tokens))
            values = pd.util.hash_array(np.array(new, dtype=object), categorize=False)
            self.hashes.update(zip(new, values.tolist(), strict=True))
        one = np.fromiter(map(self.hashes.__getitem__, tokens), np.uint64, len(tokens))
        two = (one[:-1] * np.uint64(0x9E3779B97F4A7C15)) ^ one[1:]
        return (np.concatenate([one, two]) % np.uint64(self.buckets)).astype(np.int64)


def labelled_good(labels: DataFrame, sample: int) -> DataFrame:
    """Up to ``sample`` documents labelled good, picked by a hash of their id."""
    good = labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()
    return good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)


def fit(docs: DataFrame, labels: DataFrame, buckets: int = 10_000, sample: int = 20_000) -> np.ndarray:
    """Log ratio of good to all text for each bucket.

    Counts of all text cover every document.  The good text is that of at most
    ``sample`` labelled documents, whose ids alone are broadcast.
    """
    good = F.broadcast(labelled_good(labels, sample).withColumn("good", F.lit(1)))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        to_buckets, counts = Buckets(buckets), np.zeros((2, buckets), dtype=np.int64)
        for frame in frames:
            for text, is_good in zip(frame["text"], frame["good"], strict=True):
                found = np.bincount(to_buckets(text), minlength=buckets)
                counts[0] += found
                if is_good == 1:
                    counts[1] += found
        yield pd.DataFrame({"bucket": np.arange(buckets), "raw": counts[0], "target": counts[1]})

    counted = (docs.select("doc_id", "text").join(good, "doc_id", "left").select("text", "good")
               .mapInPandas(count, "bucket long, raw long, target long")
               .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas())
    ratio, total = np.zeros(buckets), counted[["raw", "target"]].sum()
    seen = counted[counted["raw"] > 0]
    # As many pseudo-counts as buckets, spread like the raw text, so that a small sample of good text has no bias.
    expected = seen["target"] / seen["raw"] * total["raw"]
    ratio[seen["bucket"]] = np.log((expected + buckets) / (total["target"] + buckets))
    return ratio


def log_weight(text: Column, ratio: np.ndarray) -> Column:
    """The log importance weight of a text per 100 n-grams, so that length has no say; 0 for a null or empty one."""
    @F.pandas_udf("double")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        to_buckets = Buckets(len(ratio))
        for texts in batches:
            yield pd.Series([100 * float(ratio[found].mean()) if len(found) else 0.0 for found in map(to_buckets, texts)],
                            dtype="float64")

    return weigh(text)


def gumbel(key: Column, seed: int) -> Column:
    """Standard Gumbel noise that depends on the key and seed alone."""
    share = (F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 52)).cast("double") + 0.5) / float(1 << 52)
    return -F.log(-F.log(share))


def resample(docs: DataFrame, labels: DataFrame, carry: list[str], keep: int | None = None, tolerance: float = 8.0,
             seed: int = 17, **model) -> DataFrame:
    """Weigh every document and mark the top ``keep`` after Gumbel noise: (doc, log_weight, kept).

    Without ``keep``, as many are kept as have a weight of at least minus
    ``tolerance``: good text that is rarer among the labelled documents than in
    the corpus lies a little below 0, and poor text far below.  Documents that tie with the last one kept are kept too, so copies of
    a row share its fate.  Without labels every weight is 0 and all are kept.
    """
    prepare(docs.sparkSession)
    ratio = fit(docs, labels, **model)
    kept = F.struct(*[F.col(f"`{c}`") for c in carry]).alias("doc")
    weighed = docs.select(kept, "doc_id", log_weight(F.col("text"), ratio).alias("log_weight"))
    perturbed = weighed.withColumn("rank_key", F.col("log_weight") + gumbel(F.col("doc_id"), seed))
    keys = materialize(perturbed.select("log_weight", "rank_key"), "weights")
    if keep is None:
        keep = keys.where(F.col("log_weight") >= -tolerance).count()
    ranked = running_total(keys.select("rank_key", F.lit(1).alias("one")), [F.desc("rank_key")], "one", "ahead")
    last = ranked.where(F.col("ahead") < keep).agg(F.min("rank_key")).first()[0]
    return perturbed.select("doc", "log_weight", (F.col("rank_key") >= F.lit(np.inf if last is None else last)).alias("kept"))


def keep_sampled(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """The documents that the resampling keeps, with their own columns."""
    return resample(docs, labels, docs.columns, **options).where("kept").select("doc.*")


def importance_resample(spark: SparkSession, folder: str) -> DataFrame:
    """Weight and verdict of every document."""
    weighed = resample(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), ["doc_id"])
    return weighed.select("doc.doc_id", "log_weight", "kept")
