"""The Total -> Store -> leaf hierarchy as long tables.

Nodes are path ids (``Total``, ``Total/<Store>``, ``Total/<Store>/<Store>_<Dept>``).
Rows are split by leaf and summed there, and parents are summed from their
leaves; per-node counts at the root come from a one-row aggregate rather than a
window partitioned by the root, which would put every leaf in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.plan import split_by
from ..functions.scalar import leaf_path, path_store, store_path
from ..spec import LEVEL_LEAF, LEVEL_STORE, LEVEL_TOTAL, as_date


def aggregate_hierarchy(panel: DataFrame) -> DataFrame:
    """Sum leaf sales into every level as (unique_id, level, parent_id, ds, y).

    One row per node and date on which the node has a panel row.  A parent's y
    is the sum of its children's non-null y (null when all are null).
    """
    leaves = split_by(panel, "key_Store_Dept").groupBy("Store", "key_Store_Dept", "Date").agg(F.sum("Weekly_Sales").alias("y"))
    parents = leaves.groupingSets([["Store", "Date"], ["Date"]], "Store", "Date").agg(
        F.sum("y").alias("y"), F.grouping("Store").alias("is_total"))
    is_total = F.col("is_total") == 1
    return leaves.select(
        leaf_path("Store", "key_Store_Dept").alias("unique_id"),
        F.lit(LEVEL_LEAF).alias("level"),
        store_path("Store").alias("parent_id"),
        F.col("Date").alias("ds"),
        "y",
    ).unionByName(parents.select(
        F.when(is_total, F.lit("Total")).otherwise(store_path("Store")).alias("unique_id"),
        F.when(is_total, F.lit(LEVEL_TOTAL)).otherwise(F.lit(LEVEL_STORE)).alias("level"),
        F.when(~is_total, F.lit("Total")).alias("parent_id"),
        F.col("Date").alias("ds"),
        "y",
    ))


def leaf_nodes(panel: DataFrame) -> DataFrame:
    """Distinct leaves with their store."""
    return panel.select("Store", "key_Store_Dept").distinct()


def hierarchy_edges(panel: DataFrame) -> DataFrame:
    """One row per (node, leaf beneath it or itself), with the node's leaf count."""
    leaves = leaf_nodes(panel)
    per_store = leaves.groupBy("Store").agg(F.count(F.lit(1)).alias("n_store"))
    total = leaves.agg(F.count(F.lit(1)).alias("n_total"))
    lid = leaf_path("Store", "key_Store_Dept")
    with_counts = leaves.join(per_store, "Store").crossJoin(F.broadcast(total))
    edges = F.array(
        F.struct(F.lit("Total").alias("unique_id"), F.lit(LEVEL_TOTAL).alias("level"), F.col("n_total").alias("n")),
        F.struct(store_path("Store").alias("unique_id"), F.lit(LEVEL_STORE).alias("level"), F.col("n_store").alias("n")),
        F.struct(lid.alias("unique_id"), F.lit(LEVEL_LEAF).alias("level"), F.lit(1).cast("bigint").alias("n")),
    )
    return with_counts.select(lid.alias("leaf_id"), F.explode(edges).alias("e")).select(
        "e.unique_id", "e.level", "leaf_id", F.col("e.n").alias("n_leaves")
    )


def ineligible_leaves(panel: DataFrame, origin, weeks: int = 8, min_rows: int = 8) -> DataFrame:
    """Leaves with fewer than ``min_rows`` panel rows in the ``weeks`` Fridays to the origin.

    Repeated rows count; a leaf with no row in the window has ``n_recent`` 0.
    """
    o = as_date(origin)
    start = F.date_sub(F.lit(o), 7 * (weeks - 1))
    recent = panel.filter((F.col("Date") >= start) & (F.col("Date") <= F.lit(o)))
    counts = recent.groupBy("key_Store_Dept").agg(F.count(F.lit(1)).alias("n_recent"))
    leaves = panel.select("key_Store_Dept").distinct()
    return (
        leaves.join(counts, "key_Store_Dept", "left")
        .select("key_Store_Dept", F.coalesce("n_recent", F.lit(0)).cast("bigint").alias("n_recent"))
        .filter(F.col("n_recent") < min_rows)
    )


def mark_eligible(rows: DataFrame, ineligible: DataFrame) -> DataFrame:
    """Add ``kept`` to leaf rows: false for every row of a leaf listed in ``ineligible``."""
    listed = ineligible.select(F.col("key_Store_Dept").alias("_leaf"), F.lit(False).alias("_kept"))
    leaf = F.element_at(F.split("unique_id", "/"), -1)
    return rows.join(listed, leaf == F.col("_leaf"), "left").select(*rows.columns, F.coalesce("_kept", F.lit(True)).alias("kept"))


def stand_in_base_forecasts(
    series: DataFrame,
    origin,
    horizon: int = 8,
    leaf_weeks: int = 26,
    store_weeks: int = 8,
    season_days: int = 364,
) -> DataFrame:
    """Simple base forecasts that differ per level, for exercising the reconcilers.

    Leaves forecast the mean of their last ``leaf_weeks`` Fridays, stores the
    mean of their last ``store_weeks``, and the total its value 52 weeks
    before the target.  A missing or null value counts as 0.  Nodes are the
    total and every store and leaf with a row on or before the origin.
    """
    o = as_date(origin)
    hist = series.filter(F.col("ds") <= F.lit(o))
    y0 = F.coalesce(F.col("y"), F.lit(0.0))

    def window_mean(weeks):
        start = F.date_sub(F.lit(o), 7 * (weeks - 1))
        return F.sum(F.when(F.col("ds") >= start, y0).otherwise(F.lit(0.0))) / float(weeks)

    nodes = (
        hist.filter(F.col("level") != LEVEL_TOTAL)
        .groupBy("unique_id", "level")
        .agg(
            F.when(F.first("level") == LEVEL_LEAF, window_mean(leaf_weeks))
            .otherwise(window_mean(store_weeks))
            .alias("yhat")
        )
    )
    horizons = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h")
    lower = nodes.select("unique_id", "level", "yhat", horizons).select(
        "unique_id", "level", F.date_add(F.lit(o), F.col("h") * 7).alias("ds"), "yhat"
    )
    total_dates = (
        series.sparkSession.range(1, horizon + 1)
        .select(F.date_add(F.lit(o), (F.col("id") * 7).cast("int")).alias("ds"))
    )
    total_hist = series.filter(F.col("level") == LEVEL_TOTAL).select(
        F.date_add("ds", season_days).alias("ds"), y0.alias("yhat")
    )
    total = total_dates.join(total_hist, "ds", "left").select(
        F.lit("Total").alias("unique_id"),
        F.lit(LEVEL_TOTAL).alias("level"),
        "ds",
        F.coalesce("yhat", F.lit(0.0)).alias("yhat"),
    )
    base = lower.unionByName(total)
    ahead = F.col("ds").between(F.date_add(F.lit(o), 7), F.date_add(F.lit(o), 7 * horizon))
    actual = series.where(ahead).select("unique_id", "ds", "y")
    return base.join(actual, ["unique_id", "ds"], "left").select("unique_id", "level", "ds", "yhat", "y")


def rolling_base_forecasts(series: DataFrame, origins, horizon: int = 8, leaf_weeks: int = 26, store_weeks: int = 8,
                           season_days: int = 364) -> DataFrame:
    """The simple base forecasts at several origins: (Round_Date, unique_id, level, ds, yhat, y).

    Every origin is a sum of its own over each node's weeks, so one aggregation serves all of them.
    """
    y0 = F.coalesce("y", F.lit(0.0))
    weeks = F.when(F.col("level") == LEVEL_LEAF, leaf_weeks).otherwise(store_weeks)

    def at(origin):
        day = F.lit(as_date(origin))
        inside = (F.col("ds") <= day) & (F.date_diff(day, F.col("ds")) < 7 * F.col("weeks"))
        return F.struct(day.alias("Round_Date"), (F.sum(F.when(inside, y0).otherwise(0.0)) / F.first("weeks")).alias("yhat"),
                        (F.min("ds") <= day).alias("seen"))

    nodes = (series.where(F.col("level") != LEVEL_TOTAL).withColumn("weeks", weeks).groupBy("unique_id", "level")
             .agg(F.array(*[at(o) for o in origins]).alias("origins")).select("unique_id", "level", F.inline("origins")).where("seen"))
    ahead = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h")
    ds = F.date_add("Round_Date", F.col("h") * 7).alias("ds")
    lower = nodes.select("Round_Date", "unique_id", "level", "yhat", ahead).select("Round_Date", "unique_id", "level", ds, "yhat")
    weeks_ahead = series.sparkSession.createDataFrame([(as_date(o),) for o in origins], "Round_Date date").select("Round_Date", ahead).select("Round_Date", ds)
    season = series.where(F.col("level") == LEVEL_TOTAL).select(F.date_add("ds", season_days).alias("ds"), y0.alias("yhat"))
    total = weeks_ahead.join(season, "ds", "left").select(
        "Round_Date", F.lit("Total").alias("unique_id"), F.lit(LEVEL_TOTAL).alias("level"), "ds", F.coalesce("yhat", F.lit(0.0)).alias("yhat"))
    return lower.unionByName(total).join(series.select("unique_id", "ds", "y"), ["unique_id", "ds"], "left").select(
        "Round_Date", "unique_id", "level", "ds", "yhat", "y")


def rollup_leaf_forecasts(forecasts: DataFrame, value_cols=("yhat", "y")) -> DataFrame:
    """Sum leaf forecasts and actuals to their store for each target week.

    Quantile columns summed this way are sums of quantiles, and are named so.
    """
    leaves = forecasts.filter(F.col("level") == LEVEL_LEAF).withColumn("Store", path_store("unique_id"))
    return leaves.groupBy("Store", "ds").agg(
        *[F.sum(c).alias(f"{c}_sum") for c in value_cols], F.count(F.lit(1)).alias("n_leaves")
    )


def overlay_base_forecasts(base: DataFrame, store_forecasts: DataFrame) -> DataFrame:
    """Each store takes its own level's forecast, else the sum of its leaves'.

    ``store_forecasts`` has (Store, ds, yhat) with at most one row per key.
    Leaves and the total keep their own forecasts.
    """
    leaves = base.filter(F.col("level") == LEVEL_LEAF).withColumn("Store", path_store("unique_id"))
    rolled = leaves.groupBy("Store", "ds").agg(F.sum("yhat").alias("rolled"))
    stores = (
        base.filter(F.col("level") == LEVEL_STORE)
        .withColumn("Store", path_store("unique_id"))
        .drop("yhat")
        .join(store_forecasts.withColumnRenamed("yhat", "own"), ["Store", "ds"], "left")
        .join(rolled, ["Store", "ds"], "left")
        .select(
            "unique_id",
            "level",
            "ds",
            F.coalesce("own", "rolled").alias("yhat"),
            F.when(F.col("own").isNotNull(), F.lit("own")).otherwise(F.lit("rolled_up")).alias("source"),
        )
    )
    others = base.filter(F.col("level") != LEVEL_STORE).select(
        "unique_id", "level", "ds", "yhat", F.lit("own").alias("source")
    )
    return others.unionByName(stores)
