"""The weekly leaf panel and the tables derived directly from it.

The panel has one row per delivered department-week with the store-week
covariates and store attributes attached.  Everything here is a lazy plan of
built-in expressions: filters and projections reach the Parquet scans, and the
joins are left to the planner (the store master and covariates are small next
to the sales, so adaptive execution broadcasts them when their measured size
allows, and falls back to a sort-merge join otherwise).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.plan import split_by
from ..functions.scalar import (
    clip_negative,
    holiday_flag,
    is_friday,
    parse_day_first,
    series_key,
    store_type_code,
)
from ..spec import COVARIATES, MARKDOWNS, PANEL_COLUMNS, STORE_WEEK_COLUMNS, require_friday

SALES_RAW_COLUMNS = ("Store", "Dept", "Date", "Weekly_Sales", "IsHoliday", "loaded_at")


def classify_sales_dates(sales: DataFrame) -> DataFrame:
    """Add ``week`` (the parsed date) and ``reason`` (null when the date is valid).

    A date is valid when its trimmed text reads day-first as ``d/M/yyyy`` and
    falls on a Friday.
    """
    week = parse_day_first("Date")
    return sales.withColumn("week", week).withColumn(
        "reason",
        F.when(F.col("week").isNull(), F.lit("unparseable"))
        .when(~is_friday("week"), F.lit("not_friday")),
    )


def valid_sales(sales: DataFrame) -> DataFrame:
    """Sales rows with a valid week; ``Date`` becomes the parsed date."""
    # Behind a generator each date is parsed once; a plain column would be parsed for the filter and again for the result.
    return sales.withColumn("Date", F.explode(F.array(parse_day_first("Date")))).filter(is_friday("Date"))


def rejected_sales_rows(sales: DataFrame) -> DataFrame:
    """Raw sales rows whose date is unparseable or not a Friday, with the reason."""
    return (
        classify_sales_dates(sales)
        .filter(F.col("reason").isNotNull())
        .select(*SALES_RAW_COLUMNS, "reason")
    )


def store_features(covariates: DataFrame, stores: DataFrame) -> DataFrame:
    """Distinct store-week covariate rows with the store's size and format code.

    Rows are compared after their date is parsed, so a copy whose date text
    only differs by padding counts once.  Rows with a bad date are dropped,
    markdowns default to 0 and the holiday
    flag becomes 0/1.  A store missing from the master gets null Size and
    Size_Type.
    """
    cov = (
        covariates.withColumn("Date", parse_day_first("Date"))
        .filter(F.col("Date").isNotNull())
        .dropDuplicates()
        .fillna(0.0, subset=list(MARKDOWNS))
        .withColumn("IsHoliday", holiday_flag("IsHoliday"))
    )
    attrs = stores.select(
        "Store",
        F.col("Size").cast("double").alias("Size"),
        store_type_code("Type").alias("Size_Type"),
    )
    return cov.join(attrs, "Store", "left")


def build_panel(sales: DataFrame, covariates: DataFrame, stores: DataFrame) -> DataFrame:
    """The cleaned weekly leaf panel.

    One row per valid sales row (repeated deliveries stay) and per matching
    distinct covariate row; with no match every covariate is null.  Negative
    sales become 0.  The sales copy of the holiday flag is dropped in favour of
    the covariates'.
    """
    s = valid_sales(sales).select(
        "Store",
        "Dept",
        "Date",
        clip_negative("Weekly_Sales").alias("Weekly_Sales"),
    )
    # The split of the small side holds for the sales as well, and with its rows in a hash table no sales are sorted.
    feats = split_by(store_features(covariates, stores), "Store", "Date").hint("shuffle_hash")
    return (
        s.join(feats, ["Store", "Date"], "left")
        .withColumn("key_Store_Dept", series_key("Store", "Dept"))
        .select(*PANEL_COLUMNS)
    )


def order_panel(panel: DataFrame) -> DataFrame:
    """The panel ordered by Store, Dept and Date, as it is written."""
    return panel.orderBy("Store", "Dept", "Date")


def densify_panel(panel: DataFrame) -> DataFrame:
    """Every leaf on every panel date, repeated cells averaged and gaps zero-filled.

    The panel's dates are one array (one entry per week) and each leaf's cells
    one map, so the table is filled leaf by leaf without a join on the date.
    Rows are split by leaf once, for both steps and for sums per leaf that follow.
    """
    leaf = ["key_Store_Dept", "Store", "Dept"]
    cells = split_by(panel, "key_Store_Dept").groupBy(*leaf, "Date").agg(F.avg("Weekly_Sales").alias("cell"))
    leaves = cells.groupBy(*leaf).agg(F.map_from_entries(F.collect_list(F.struct("Date", "cell"))).alias("cells"))
    calendar = panel.agg(F.sort_array(F.collect_set("Date")).alias("dates"))
    return (
        leaves.crossJoin(F.broadcast(calendar))
        .select(*leaf, "cells", F.explode("dates").alias("Date"))
        .select("Date", *leaf, F.coalesce(F.try_element_at("cells", "Date"), F.lit(0.0)).alias("Weekly_Sales"))
    )


def store_weekly(panel: DataFrame) -> DataFrame:
    """Store-weeks: summed sales, and the mean of every covariate and attribute."""
    means = [F.avg(c).alias(c) for c in STORE_WEEK_COLUMNS if c != "Weekly_Sales"]
    return panel.groupBy("Store", "Date").agg(F.sum("Weekly_Sales").alias("Weekly_Sales"), *means).select(
        "Date", "Store", *STORE_WEEK_COLUMNS
    )


def total_weekly(panel: DataFrame) -> DataFrame:
    """Total sales per week and the number of panel rows behind it."""
    return panel.groupBy("Date").agg(
        F.sum("Weekly_Sales").alias("Weekly_Sales"), F.count(F.lit(1)).alias("n_rows")
    )


def observation_counts(panel: DataFrame) -> DataFrame:
    """Rows, distinct weeks and first and last week of every leaf."""
    return panel.groupBy("key_Store_Dept").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("Date").alias("n_weeks"),
        F.min("Date").alias("first_date"),
        F.max("Date").alias("last_date"),
    )


def latest_sales_versions(sales: DataFrame) -> DataFrame:
    """One current row per valid department-week: the version landed last.

    Rows equal in key and ``loaded_at`` are identical deliveries, so the pick is
    deterministic.  The result does not depend on arrival order or batching.
    """
    v = valid_sales(sales)
    latest = v.groupBy("Store", "Dept", "Date").agg(
        F.max_by(F.struct("Weekly_Sales", "IsHoliday", "loaded_at"), "loaded_at").alias("r")
    )
    return latest.select(
        "Store", "Dept", "Date", "r.Weekly_Sales", "r.IsHoliday", "r.loaded_at"
    )


def split_date_by_ratio(panel: DataFrame, ratio: float = 0.9) -> DataFrame:
    """First date plus floor(span in days x ratio), not moved to a Friday."""
    span = panel.agg(F.min("Date").alias("first_date"), F.max("Date").alias("last_date"))
    return span.select(
        "first_date",
        "last_date",
        F.expr(f"date_add(first_date, cast(floor(datediff(last_date, first_date) * {float(ratio)!r}) as int))").alias(
            "split_date"
        ),
    )


def horizon_calendar(store_weeks: DataFrame, origin, horizon: int = 8) -> DataFrame:
    """The next ``horizon`` weekly dates after the origin, for every store with history."""
    o = require_friday(origin)
    stores = store_weeks.filter(F.col("Date") <= F.lit(o)).select("Store").distinct()
    return stores.select(
        "Store", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("Horizon")
    ).withColumn("Date", F.date_add(F.lit(o), F.col("Horizon") * 7))


def top_series_by_volume(store_weeks: DataFrame, n: int = 1, key: str = "Store") -> DataFrame:
    """Rows of the ``n`` series with the largest total sales, ties to the lower key.

    The ranking is a distributed top-k over one row per series; the winners
    (at most ``n`` rows) are broadcast back to the series rows.
    """
    volumes = store_weeks.groupBy(key).agg(F.sum("Weekly_Sales").alias("volume"))
    top = volumes.orderBy(F.desc_nulls_last("volume"), F.asc(key)).limit(n)
    ranked = top.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.desc_nulls_last("volume"), F.asc(key))).cast("int"),
    )
    return store_weeks.join(F.broadcast(ranked), key).select(key, "rank", "volume", "Date", "Weekly_Sales")


__all__ = [
    "COVARIATES",
    "build_panel",
    "classify_sales_dates",
    "densify_panel",
    "horizon_calendar",
    "latest_sales_versions",
    "observation_counts",
    "order_panel",
    "rejected_sales_rows",
    "split_date_by_ratio",
    "store_features",
    "store_weekly",
    "top_series_by_volume",
    "total_weekly",
    "valid_sales",
]
