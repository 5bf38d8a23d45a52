"""Learned jobs: shapes, bounds, repeatability and the refit law, on the smallest sample."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from weekcast.plans import jobs
from weekcast.sources import sinks


def test_leaf_bands_are_ordered_and_repeat(spark, sf001):
    a = jobs.forecast_leaf_probabilistic(spark, sf001)
    b = jobs.forecast_leaf_probabilistic(spark, sf001)
    assert a.filter("p_20 < 0 OR p_20 > p_80 OR Predictions < 0").count() == 0
    pa = a.orderBy("key_Store_Dept", "Date").toPandas()
    pb = b.orderBy("key_Store_Dept", "Date").toPandas()
    assert np.allclose(pa["Predictions"], pb["Predictions"]) and np.allclose(pa["p_80"], pb["p_80"])
    fut = jobs.forecast_leaf_future(spark, sf001)
    assert fut.count() == a.count() and fut.filter("p_20 > p_80").count() == 0


def test_total_smoothing_has_both_origins(spark, sf001):
    out = jobs.forecast_total_smoothing(spark, sf001).toPandas()
    assert len(out) == 16 and out.groupby("Round_Date").size().tolist() == [8, 8]
    future = out[out["Round_Date"] == pd.Timestamp(jobs.FUTURE).date()]
    assert future["Weekly_Sales"].isna().all()


def test_export_reads_back(spark, sf001):
    text = jobs.export_store_forecasts(spark, sf001)
    runs = jobs.read_forecast_runs(spark, sf001)
    t = text.select("run_name", "Store", "Horizon", "Predictions").toPandas()
    r = runs.select("run_name", "Store", "Horizon", "Predictions").toPandas()
    t["Store"], t["Horizon"] = t["Store"].astype(int), t["Horizon"].astype(int)
    m = t.merge(r, on=["run_name", "Store", "Horizon"], suffixes=("_t", "_r"))
    assert len(m) == len(r)
    back = m["Predictions_t"].map(lambda s: float(s.replace(",", ".")) if s else np.nan)
    assert np.allclose(back, m["Predictions_r"], rtol=1e-7, equal_nan=True)
    assert not t["Predictions"].str.contains("E|;", regex=True).any()


def test_approx_quantiles_within_rank_tolerance(spark, sf001):
    approx = jobs.approx_leaf_quantiles(spark, sf001).toPandas().set_index("key_Store_Dept")
    dense = jobs.densify_panel(spark, sf001).filter(F.col("Date") <= F.lit(jobs.BACKTEST)).toPandas()
    for key, g in dense.groupby("key_Store_Dept"):
        v = np.sort(g["Weekly_Sales"].to_numpy())
        n = len(v)
        for q, col in ((0.2, "p_20"), (0.5, "p_50"), (0.8, "p_80")):
            ranks = np.nonzero(v == approx.loc[key, col])[0] + 1
            assert len(ranks) and np.min(np.abs(ranks - q * n)) <= max(1, 0.01 * n)


def test_eligible_leaves_are_kept_whole(spark, sf001):
    rows = jobs.filter_eligible_leaves(spark, sf001)
    assert rows.groupBy("unique_id").agg(F.count_distinct("kept").alias("n")).where("n > 1").count() == 0
    gone = {r[0] for r in rows.where("not kept").select(F.element_at(F.split("unique_id", "/"), -1)).distinct().collect()}
    assert gone == {r["key_Store_Dept"] for r in jobs.ineligible_leaves(spark, sf001).collect()}


def test_result_files_read_back_equal(spark, sf001):
    back = jobs.read_run_files(spark, sf001).toPandas().sort_values(["run_name", "Store", "Horizon"], ignore_index=True)
    runs = jobs.read_forecast_runs(spark, sf001).where("lower(run_name) like '%cv%'").toPandas()
    runs = runs.sort_values(["run_name", "Store", "Horizon"], ignore_index=True)
    pd.testing.assert_frame_equal(back, runs[back.columns], rtol=1e-9)


def test_doubles_of_any_size_keep_their_digits(spark):
    values = [1e23, 123456789.125, 0.1, 1.5e-12, 0.0, -2.5, 100.0, 3e40, None]
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    text = [r[0] for r in rows.select(sinks.decimal_comma_text("v")).collect()]
    assert [float(t.replace(",", ".")) if t else None for t in text] == values
    assert text[1] == "123456789,125" and text[6] == "100" and not any("E" in t for t in text[:7])
