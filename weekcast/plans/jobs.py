"""Named jobs over an input folder.

Each job takes a session and the folder holding the input tables and returns
its result as a DataFrame.  Jobs whose result is a lasting table write it
under the shared work root first and return what was written.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import diagnostics as dg
from ..operators import direct, fallback, features, global_model, hierarchy, metrics, panel, reconcile, smoothing, tuning
from ..session import run_folder, stable_folder
from ..sources import sinks, versioned
from ..sources.tables import FORECAST_RUNS_SCHEMA, read_forecast_runs, read_inputs, read_table
from ..spec import DEFAULT_SPEC, LEVEL_LEAF
from ..streaming import store_weekly as store_weekly_stream
from ..streaming.forecast_errors import revise_errors
from . import explore

BACKTEST = DEFAULT_SPEC.backtest_origin
FUTURE = DEFAULT_SPEC.future_origin
H = DEFAULT_SPEC.horizon


# ---------------------------------------------------------------- panel


def load_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned leaf panel as a lazy plan over the three inputs."""
    sales, cov, stores = read_inputs(spark, data_dir)
    return panel.build_panel(sales, cov, stores)


def load_store_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.store_weekly(load_panel(spark, data_dir))


def load_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    return hierarchy.aggregate_hierarchy(load_panel(spark, data_dir))


def build_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the panel ordered by Store, Dept and Date, and the quarantined sales rows."""
    sales, cov, stores = read_inputs(spark, data_dir)
    sinks.write_table(panel.rejected_sales_rows(sales), "rejected_sales_rows")
    p = panel.order_panel(panel.build_panel(sales, cov, stores))
    return sinks.write_and_read(p, "panel")


def rejected_sales_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw sales rows quarantined for an invalid date, written to their own table."""
    sales = read_table(spark, data_dir, "dept_sales")
    return sinks.write_and_read(panel.rejected_sales_rows(sales), "rejected_sales_rows")


def densify_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.densify_panel(load_panel(spark, data_dir))


def store_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store-week table, written."""
    return sinks.write_and_read(load_store_weekly(spark, data_dir), "store_weekly")


def total_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.total_weekly(load_panel(spark, data_dir))


def observation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.observation_counts(load_panel(spark, data_dir))


def split_date_by_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.split_date_by_ratio(load_panel(spark, data_dir), 0.9)


def horizon_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.horizon_calendar(load_store_weekly(spark, data_dir), BACKTEST, H)


def top_series_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.top_series_by_volume(load_store_weekly(spark, data_dir), 1)


# ---------------------------------------------------------------- hierarchy


def aggregate_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The long series table over every level, written."""
    return sinks.write_and_read(load_hierarchy(spark, data_dir), "series")


def hierarchy_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return hierarchy.hierarchy_edges(load_panel(spark, data_dir))


def ineligible_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    return hierarchy.ineligible_leaves(load_panel(spark, data_dir), BACKTEST, 8, 8)


def filter_eligible_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaf history and base forecasts, marked by whether their leaf has enough recent sales to be forecast itself."""
    p = sinks.write_and_read(load_panel(spark, data_dir), "panel")
    series = sinks.write_and_read(hierarchy.aggregate_hierarchy(p), "series")
    history = series.where(F.col("ds") <= F.lit(BACKTEST)).select("unique_id", "ds", "level", F.lit("history").alias("part"), F.col("y").alias("value"))
    ahead = load_stand_in(spark, data_dir, series).select("unique_id", "ds", "level", F.lit("forecast").alias("part"), F.col("yhat").alias("value"))
    leaves = history.unionByName(ahead).where(F.col("level") == LEVEL_LEAF).drop("level")
    return hierarchy.mark_eligible(leaves, hierarchy.ineligible_leaves(p, BACKTEST, 8, 8))


def load_stand_in(spark: SparkSession, data_dir: str, series: DataFrame | None = None) -> DataFrame:
    """The stand-in base forecasts, written, since reconciling reads them once per level and they read the series thrice."""
    series = series if series is not None else sinks.write_and_read(load_hierarchy(spark, data_dir), "series")
    return sinks.write_and_read(hierarchy.stand_in_base_forecasts(series, BACKTEST, H), "base_forecasts")


def stand_in_base_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_stand_in(spark, data_dir)


def rollup_leaf_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return hierarchy.rollup_leaf_forecasts(load_stand_in(spark, data_dir))


def overlay_base_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    runs = read_forecast_runs(spark, data_dir)
    own = runs.filter(F.col("run_name") == "cv_store_lgbm_20231229_r1").select(
        "Store", F.col("Date").alias("ds"), F.col("Predictions").alias("yhat")
    )
    return hierarchy.overlay_base_forecasts(load_stand_in(spark, data_dir), own)


# ---------------------------------------------------------------- reconciliation


def _reconciled(spark: SparkSession, data_dir: str, method: str) -> DataFrame:
    return reconcile.METHODS[method](load_stand_in(spark, data_dir))


def reconcile_bottom_up(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reconciled(spark, data_dir, "bottom_up")


def reconcile_top_down(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reconciled(spark, data_dir, "top_down")


def reconcile_middle_out(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reconciled(spark, data_dir, "middle_out")


def reconcile_mint_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reconciled(spark, data_dir, "mint_ols")


def reconcile_mint_wls(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reconciled(spark, data_dir, "mint_wls_struct")


def reconcile_average_proportions(spark: SparkSession, data_dir: str) -> DataFrame:
    series = sinks.write_and_read(load_hierarchy(spark, data_dir), "series")
    base = load_stand_in(spark, data_dir, series)
    return reconcile.reconcile_average_proportions(base, series, BACKTEST)


def reconcile_proportion_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    series = sinks.write_and_read(load_hierarchy(spark, data_dir), "series")
    base = load_stand_in(spark, data_dir, series)
    return reconcile.reconcile_proportion_averages(base, series, BACKTEST)


def load_reconciled(spark: SparkSession, data_dir: str) -> DataFrame:
    """All methods over the stand-in base forecasts, which are computed once."""
    series = sinks.write_and_read(load_hierarchy(spark, data_dir), "series")
    return reconcile.reconcile_all(load_stand_in(spark, data_dir, series))


def reconcile_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """All methods in long form; the export has one column per method."""
    long = sinks.write_and_read(load_reconciled(spark, data_dir), "reconciled")
    sinks.write_table(reconcile.wide_reconciled(long), "reconciled_wide")
    return long


def score_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which reconciliation method forecasts best at each level: the score table."""
    reconciled = sinks.write_and_read(load_reconciled(spark, data_dir), "reconciled")
    scores = sinks.write_and_read(metrics.score_by_level(reconciled), "scores")
    sinks.write_table(metrics.score_report(scores).coalesce(1), "score_report")
    return scores


def backtest_origins(last=BACKTEST, n: int = 14, weeks: int = H) -> list[dt.date]:
    """``n`` origins, ``weeks`` apart, the last one first."""
    return [last - dt.timedelta(weeks=weeks * k) for k in range(n)]


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How reliably each reconciliation method wins at each level, over fourteen past origins in one plan."""
    series = sinks.write_and_read(load_hierarchy(spark, data_dir), "series")
    base = sinks.write_and_read(hierarchy.rolling_base_forecasts(series, backtest_origins(), H), "rolling_base")
    # Each origin is reconciled for itself: its date is part of the key.
    keyed = base.withColumn("ds", F.struct("Round_Date", "ds"))
    reconciled = reconcile.reconcile_all(keyed).select("ds.Round_Date", "level", "method", "yhat", "y")
    return metrics.method_reliability(sinks.write_and_read(metrics.score_origins(reconciled), "origin_scores"))


# ---------------------------------------------------------------- logged runs


def row_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.row_accuracy_table(read_forecast_runs(spark, data_dir))


def store_run_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.store_run_errors(read_forecast_runs(spark, data_dir))


def cv_dispersion_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.cv_dispersion_weights(read_forecast_runs(spark, data_dir))


def score_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.score_runs(read_forecast_runs(spark, data_dir))


def select_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.select_model(metrics.score_runs(read_forecast_runs(spark, data_dir)))


def selected_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    runs = read_forecast_runs(spark, data_dir)
    return metrics.selected_forecast(runs, metrics.select_model(metrics.score_runs(runs)))


def _export_runs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    text = sinks.as_result_text(read_forecast_runs(spark, data_dir))
    path = run_folder(spark, "store_forecast_files")
    sinks.write_result_files(text, path, "run_name")
    return text, path


def export_store_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged store forecasts as result-file text, one semicolon-separated file set per run."""
    return _export_runs(spark, data_dir)[0]


def read_run_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exported backtest result files read back as one typed table, each row named by its file set."""
    return sinks.read_result_files(spark, _export_runs(spark, data_dir)[1], FORECAST_RUNS_SCHEMA, "run_name", "cv")


def publish_store_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and horizon the future forecast of the learner that served the store best in its backtests."""
    return metrics.best_learner_forecasts(read_forecast_runs(spark, data_dir), BACKTEST, FUTURE)


# ---------------------------------------------------------------- diagnostics


def period_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return dg.period_changes(load_hierarchy(spark, data_dir))


def rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return dg.rolling_stats(load_hierarchy(spark, data_dir), 10)


def series_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return dg.series_outliers(load_hierarchy(spark, data_dir), 2.0)


def standardize_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return dg.standardize_series(dg.period_changes(load_hierarchy(spark, data_dir)))


def change_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    return dg.change_lags(dg.period_changes(load_hierarchy(spark, data_dir)), 8)


def target_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    return dg.target_leads(load_store_weekly(spark, data_dir), 8)


def change_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return dg.change_correlations(dg.period_changes(load_hierarchy(spark, data_dir)), 8, 0.3)


def lead_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return dg.lead_correlations(load_store_weekly(spark, data_dir), 8)


def persistent_predictors(spark: SparkSession, data_dir: str) -> DataFrame:
    return dg.persistent_predictors(dg.lead_correlations(load_store_weekly(spark, data_dir), 8), 0.3)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return dg.correlation_matrix(load_store_weekly(spark, data_dir))


def sales_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return dg.histogram(load_store_weekly(spark, data_dir), ["Store"], "Weekly_Sales", 20)


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    return dg.feature_histograms(load_store_weekly(spark, data_dir))


def _dense_history(spark: SparkSession, data_dir: str) -> DataFrame:
    dense = panel.densify_panel(load_panel(spark, data_dir))
    return dense.filter(F.col("Date") <= F.lit(BACKTEST))


def leaf_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return dg.sales_quantiles(_dense_history(spark, data_dir), "key_Store_Dept", "Weekly_Sales")


def approx_leaf_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return dg.approx_quantiles(_dense_history(spark, data_dir), "key_Store_Dept", "Weekly_Sales")


def acf(spark: SparkSession, data_dir: str) -> DataFrame:
    return dg.acf(load_hierarchy(spark, data_dir), 30)


def pacf(spark: SparkSession, data_dir: str) -> DataFrame:
    series = sinks.write_and_read(load_hierarchy(spark, data_dir), "series")
    return dg.pacf(dg.acf(series, 30), dg.series_lengths(series), 30)


def adf_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return dg.adf_test(load_hierarchy(spark, data_dir))


def seasonal_decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    return dg.seasonal_decompose(load_store_weekly(spark, data_dir), BACKTEST, 52)


def series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile row per series of every level."""
    series = sinks.write_and_read(load_hierarchy(spark, data_dir), "series")
    return explore.series_profile(series)


def explore_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the exploration reports and return the weeks whose total sales are outliers.

    The reports cover the total, the top store and the top leaf (rolling
    statistics, histograms, unit-root test, autocorrelations, outliers), the
    change and lead correlations, the persistent predictors and the top
    store's covariate histograms.
    """
    p = sinks.write_and_read(load_panel(spark, data_dir), "panel")
    series = sinks.write_and_read(hierarchy.aggregate_hierarchy(p), "series")
    stores = sinks.write_and_read(panel.store_weekly(p), "store_weekly")
    picked = sinks.write_and_read(series.join(F.broadcast(explore.key_series(series)), "unique_id", "left_semi"), "key_series")
    leads = sinks.write_and_read(dg.lead_correlations(stores, 8), "explore_lead_correlations")
    reports = {
        "profile": explore.series_profile(picked),
        "rolling_stats": dg.rolling_stats(picked, 10),
        "histograms": dg.histogram(picked, ["unique_id"], "y", 20),
        "acf": dg.acf(picked, 30),
        "outliers": dg.series_outliers(picked, 2.0),
        "change_correlations": dg.change_correlations(dg.period_changes(series), 8, 0.3),
        "persistent_predictors": dg.persistent_predictors(leads, 0.3),
        "feature_histograms": dg.feature_histograms(stores),
    }
    for name, df in reports.items():
        sinks.write_table(df, f"explore_{name}")
    return explore.total_outliers(p, 2.0)


# ---------------------------------------------------------------- features and folds


def load_lags(spark: SparkSession, data_dir: str, origin=BACKTEST) -> DataFrame:
    return features.horizon_lags(load_store_weekly(spark, data_dir), origin, H, 8)


def horizon_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_lags(spark, data_dir)


def select_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.select_lag_features(load_lags(spark, data_dir), 0.3, 0.9)


def constant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.constant_features(load_store_weekly(spark, data_dir), BACKTEST)


def scale_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.scale_train_test(load_lags(spark, data_dir))


def supervised_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The horizon-1 supervised frame of every store, with the seasonal part of the target week."""
    sw = sinks.write_and_read(load_store_weekly(spark, data_dir), "store_weekly")
    seasonal = dg.seasonal_decompose(sw, BACKTEST, 52)
    return features.supervised_frame(sw, BACKTEST, 1, seasonal=seasonal)


def _lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    return tuning.series_lengths(load_store_weekly(spark, data_dir), BACKTEST)


def cv_folds_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return tuning.cv_folds_gap(_lengths(spark, data_dir), H, 5)


def cv_folds_block(spark: SparkSession, data_dir: str) -> DataFrame:
    return tuning.cv_folds_block(_lengths(spark, data_dir), H, 5)


def cv_folds_expanding(spark: SparkSession, data_dir: str) -> DataFrame:
    return tuning.cv_folds_expanding(_lengths(spark, data_dir), H, 1.2)


def search_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    work = panel.horizon_calendar(load_store_weekly(spark, data_dir), BACKTEST, H)
    return tuning.search_candidates(work, ("EN", "RF", "LGBM", "XGB"), 50, 42)


def forecast_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    return fallback.forecast_fallback(load_panel(spark, data_dir), BACKTEST, H)


# ---------------------------------------------------------------- total smoothing


def _total_arrays(spark: SparkSession, data_dir: str, origin):
    total = panel.total_weekly(load_panel(spark, data_dir)).withColumn("series", F.lit("Total"))
    return total, smoothing.series_arrays(total, "series", "Date", "Weekly_Sales", origin)


def smoothing_recursion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-weight smoothing (alpha 0.3, gamma 0.1) of the total from the backtest origin."""
    _total, arrays = _total_arrays(spark, data_dir, BACKTEST)
    out = smoothing.smooth(arrays, 0.3, 0.1, H, 52)
    return out.select(F.posexplode("forecasts").alias("i", "Predictions"), "sse").select(
        (F.col("i") + 1).cast("int").alias("Horizon"),
        F.date_add(F.lit(BACKTEST), (F.col("i") + 1) * 7).alias("Date"),
        "Predictions",
        "sse",
    )


def smooth_total(p: DataFrame) -> DataFrame:
    """Seasonal smoothing of the total of panel ``p`` at the backtest and future origins, written."""
    total = sinks.write_and_read(panel.total_weekly(p), "total_weekly")
    origins = total.select(F.explode(F.array(F.lit(BACKTEST), F.lit(FUTURE))).alias("Round_Date"), "Date", "Weekly_Sales")
    arrays = smoothing.series_arrays(origins.where("Date <= Round_Date"), "Round_Date", "Date", "Weekly_Sales", FUTURE)
    fit = smoothing.fit_smoothing(arrays, "Round_Date", H, 52)
    fc = fit.select("Round_Date", F.posexplode("forecasts").alias("i", "Predictions")).select(
        "Round_Date", (F.col("i") + 1).cast("int").alias("Horizon"),
        F.date_add("Round_Date", (F.col("i") + 1) * 7).alias("Date"), "Predictions")
    actual = total.select("Date", F.lit(BACKTEST).alias("Round_Date"), "Weekly_Sales")
    out = fc.join(actual, ["Round_Date", "Date"], "left").select("Round_Date", "Horizon", "Date", "Weekly_Sales", "Predictions")
    return sinks.write_and_read(out, "total_forecasts")


def forecast_total_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal smoothing of total sales eight weeks ahead, with fitted weights and starting state."""
    return smooth_total(load_panel(spark, data_dir))


# ---------------------------------------------------------------- deliveries


def sales_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the sales deliveries into the persistent current-state table of department-weeks."""
    latest = panel.latest_sales_versions(read_table(spark, data_dir, "dept_sales"))
    path = stable_folder(spark, "sales_current", data_dir)
    return versioned.merge_latest(latest, path, ["Store", "Dept", "Date"], "loaded_at")


def stream_store_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store-week totals from the sales feed read as a stream; progress lasts under the work root, totals are written."""
    base = stable_folder(spark, "sales_stream", data_dir)
    # A stream reads a single file only through a pattern; this one matches the exact name.
    totals = store_weekly_stream.run_store_weekly_stream(
        spark, f"{data_dir}/dept_sales.parque[t]", f"{base}/progress", f"{base}/department_weeks")
    return sinks.write_and_read(totals, "streamed_store_weekly")


def stream_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the logged store forecasts in a lasting table, revised where late sales or corrections landed."""
    errors = metrics.landed_errors(read_forecast_runs(spark, data_dir), stream_store_weekly(spark, data_dir))
    return revise_errors(sinks.write_and_read(errors, "forecast_errors"), stable_folder(spark, "forecast_error_table", data_dir))


# ---------------------------------------------------------------- store-level direct forecasts


def _direct_inputs(sw: DataFrame, origin):
    lags = sinks.write_and_read(features.horizon_lags(sw, origin, H, 8), "horizon_lags")
    return lags, features.selected_positions(features.select_lag_features(lags, 0.3, 0.9))


def search_stores(sw: DataFrame, data_dir: str, learner: str = "EN", n_candidates: int = 50) -> DataFrame:
    """Tune, refit and forecast every store and horizon of the written store-weeks ``sw`` at the backtest origin.

    Saves the winning parameters and the fitted models per (model, Store,
    Horizon) in persistent tables, and writes the backtest forecasts.
    """
    spark = sw.sparkSession
    lags, positions = _direct_inputs(sw, BACKTEST)
    cands = tuning.draw_candidates(learner, n_candidates, DEFAULT_SPEC.seed)
    fitted = direct.tune_direct(lags, positions, learner, cands, DEFAULT_SPEC.seed, 5)
    fitted = sinks.write_and_read(direct.complete_stores(fitted, sw, BACKTEST, H, n_folds=5), f"fit_{learner}")
    stamp = F.current_timestamp()
    saved = fitted.select(F.lit(learner).alias("model"), "Store", "Horizon", "params", stamp.alias("saved_at"))
    versioned.merge_latest(saved, stable_folder(spark, f"best_params/{learner}", data_dir),
                           ["model", "Store", "Horizon"], "saved_at")
    models = fitted.select(F.lit(learner).alias("model"), "Store", "Horizon", "model_json", stamp.alias("saved_at"))
    versioned.merge_latest(models, stable_folder(spark, f"models/{learner}", data_dir),
                           ["model", "Store", "Horizon"], "saved_at")
    return sinks.write_and_read(direct.attach_actuals(fitted, sw, learner, BACKTEST), f"store_forecasts_{learner}")


def refit_stores(sw: DataFrame, data_dir: str, learner: str = "EN") -> DataFrame:
    """Refit the store models on all of ``sw`` with their saved parameters and forecast from the future origin.

    Searches first where no parameters are saved yet.  Stores without saved
    parameters, such as those opened since the search, get no forecast.
    """
    spark = sw.sparkSession
    path = stable_folder(spark, f"best_params/{learner}", data_dir)
    if not versioned.versions(spark, path):
        search_stores(sw, data_dir, learner)
    saved = versioned.read_version(spark, path, versioned.versions(spark, path)[-1])
    lags, positions = _direct_inputs(sw, FUTURE)
    fitted = direct.complete_stores(direct.refit_direct(lags, positions, saved, learner, DEFAULT_SPEC.seed), sw, FUTURE, H)
    fitted = fitted.join(saved, ["Store", "Horizon"], "left_semi")
    out = fitted.select(F.lit(learner).alias("model"), F.lit(FUTURE).alias("Round_Date"), "Horizon", "Date", "Store",
                        F.lit(None).cast("double").alias("Weekly_Sales"), "Predictions")
    return sinks.write_and_read(out, f"store_future_{learner}")


def forecast_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elastic net per store and horizon, tuned over 50 candidates and five folds."""
    return search_stores(store_weekly(spark, data_dir), data_dir)


def refit_store_future(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store forecasts from the future origin with the saved parameters, without a search."""
    return refit_stores(store_weekly(spark, data_dir), data_dir)


def compare_fit_settings(spark: SparkSession, data_dir: str, learner: str = "EN", n_candidates: int = 50) -> DataFrame:
    """Store backtests under each fold scheme, on raw and on standardised data, to choose the settings by."""
    sw = store_weekly(spark, data_dir)
    lags, positions = _direct_inputs(sw, BACKTEST)
    positions = sinks.write_and_read(positions, "positions")
    cands = tuning.draw_candidates(learner, n_candidates, DEFAULT_SPEC.seed)
    parts = []
    for scheme in ("gap", "block"):
        for standardised in (False, True):
            fitted = direct.tune_direct(lags, positions, learner, cands, DEFAULT_SPEC.seed, 5, "Store", scheme, standardised)
            whole = direct.attach_actuals(direct.complete_stores(fitted, sw, BACKTEST, H, n_folds=5), sw, learner, BACKTEST)
            parts.append(whole.select("Store", "Horizon", F.lit(scheme).alias("fold_scheme"),
                                      F.lit(standardised).alias("standardised"), "Date", "Weekly_Sales", "Predictions",
                                      "CV_Score_Best"))
    return sinks.write_and_read(reduce(DataFrame.unionByName, parts), "fit_settings")


# ---------------------------------------------------------------- leaf forecasts


def _dense(spark: SparkSession, data_dir: str) -> DataFrame:
    return sinks.write_and_read(panel.densify_panel(load_panel(spark, data_dir)), "dense_panel")


def _leaf_model_path(spark: SparkSession, data_dir: str) -> str:
    return stable_folder(spark, "leaf_model", data_dir)


def backtest_leaves(dense: DataFrame, data_dir: str) -> DataFrame:
    """Fit and keep the pooled leaf model on the written dense panel and forecast from the backtest origin."""
    spark = dense.sparkSession
    fit = global_model.fit_global_ar(dense, BACKTEST, 8)
    path = f"{_leaf_model_path(spark, data_dir)}/{uuid.uuid4().hex}"
    global_model.save_model(spark, fit, path)
    versioned_pointer = spark.createDataFrame([(path,)], "path string")
    versioned.merge_latest(
        versioned_pointer.select(F.lit("leaf").alias("name"), "path", F.current_timestamp().alias("saved_at")),
        f"{_leaf_model_path(spark, data_dir)}/current", ["name"], "saved_at",
    )
    sigma = spark.read.parquet(f"{path}/sigma")
    paths = global_model.sample_paths(dense, BACKTEST, fit["intercept"], fit["coef"], sigma, H, 100, DEFAULT_SPEC.seed,
                                      leaves=fit["leaves"])
    fc = global_model.summarize_paths(paths, BACKTEST)
    actual = dense.where(F.col("Date") > F.lit(BACKTEST)).select("key_Store_Dept", "Date", "Weekly_Sales")
    out = fc.join(actual, ["key_Store_Dept", "Date"], "left").select(
        "Date", "key_Store_Dept", "Predictions", "p_20", "p_80", "Weekly_Sales",
        (1.0 - F.try_divide(F.abs(F.col("Weekly_Sales") - F.col("Predictions")), F.col("Weekly_Sales"))).alias("metric_Acc"),
    )
    return sinks.write_and_read(out, "leaf_forecasts")


def project_leaves(dense: DataFrame, data_dir: str) -> DataFrame:
    """The kept leaf model applied at the future origin to all history, without retraining."""
    spark = dense.sparkSession
    pointer = f"{_leaf_model_path(spark, data_dir)}/current"
    done = versioned.versions(spark, pointer)
    if not done:
        backtest_leaves(dense, data_dir)
        done = versioned.versions(spark, pointer)
    path = versioned.read_version(spark, pointer, done[-1]).first()["path"]
    model = global_model.load_model(spark, path)
    paths = global_model.sample_paths(dense, FUTURE, model["intercept"], model["coef"], model["resid"], H, 100,
                                      DEFAULT_SPEC.seed)
    out = global_model.summarize_paths(paths, FUTURE).select("Date", "key_Store_Dept", "Predictions", "p_20", "p_80")
    return sinks.write_and_read(out, "leaf_future")


def forecast_leaf_probabilistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled leaf model at the backtest origin: mean and 20-80 band per leaf and week."""
    return backtest_leaves(_dense(spark, data_dir), data_dir)


def forecast_leaf_future(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaf forecasts from the future origin by the kept model."""
    return project_leaves(_dense(spark, data_dir), data_dir)


def forecast_interval_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often leaf sales fell inside the leaf model's band, per store and horizon."""
    return metrics.interval_coverage(forecast_leaf_probabilistic(spark, data_dir), BACKTEST)


