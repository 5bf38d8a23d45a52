"""Simple forecasts for series whose history cannot support a model."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..spec import as_date


def forecast_fallback(panel: DataFrame, origin, horizon: int = 8, stale_weeks: int = 8, min_rows: int = 5,
                      max_gap: int = 4, key: str = "key_Store_Dept") -> DataFrame:
    """Route each series by the first matching rule: empty, stale, short, few, gappy, else model.

    History is the series' non-null rows up to the origin; repeated rows count,
    and a date's value is the mean of its rows.
    """
    o = as_date(origin)
    leaves = panel.select(key).distinct()
    hist = panel.filter((F.col("Date") <= F.lit(o)) & F.col("Weekly_Sales").isNotNull())
    per_date = hist.groupBy(key, "Date").agg(
        F.count(F.lit(1)).alias("c"), F.sum("Weekly_Sales").alias("s"), F.avg("Weekly_Sales").alias("v")
    )
    recent = Window.partitionBy(key).orderBy(F.desc("Date"))
    per_date = per_date.withColumn("rn", F.row_number().over(recent))
    stats = per_date.groupBy(key).agg(
        F.sum("c").alias("n_rows"),
        (F.sum("s") / F.sum("c")).alias("mean_all"),
        F.avg(F.when(F.col("rn") <= 3, F.col("v"))).alias("mean_last3"),
        F.max_by("v", "Date").alias("last_value"),
        F.min("Date").alias("first_date"),
        F.max("Date").alias("last_date"),
    )
    s = leaves.join(stats, key, "left")
    weeks_since = F.floor(F.datediff(F.lit(o), F.col("last_date")) / 7)
    fridays = F.floor(F.datediff("last_date", "first_date") / 7) + 1
    reason = (
        F.when(F.col("n_rows").isNull(), F.lit("empty"))
        .when(weeks_since > stale_weeks, F.lit("stale"))
        .when(F.col("n_rows") < horizon, F.lit("short"))
        .when(F.col("n_rows") < min_rows, F.lit("few"))
        .when(fridays > F.col("n_rows") + max_gap, F.lit("gappy"))
        .otherwise(F.lit("model"))
    )
    value = (
        F.when(F.col("reason").isin("empty", "stale"), F.lit(0.0))
        .when(F.col("reason") == "short", F.col("mean_all"))
        .when(F.col("reason") == "few", F.col("mean_last3"))
        .when(F.col("reason") == "gappy", F.col("last_value"))
    )
    return s.withColumn("reason", reason).select(
        key, "reason", value.alias("forecast"), F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")
    )
