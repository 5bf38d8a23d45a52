"""Each table-shaped job equals its SQL statement, on the regular and the odd-rows data."""

from __future__ import annotations

import pytest

from weekcast.plans import jobs
from weekcast.plans import sql_equivalents as q

from .frames import assert_matches_sql

CASES = [
    ("build_panel", q.BUILD_PANEL_SQL, None),
    ("sales_upsert", q.SALES_UPSERT_SQL, ["Store", "Dept", "Date"]),
    ("stream_store_weekly", q.STREAM_STORE_WEEKLY_SQL, ["Store", "Date"]),
    ("rejected_sales_rows", q.REJECTED_SALES_ROWS_SQL, None),
    ("densify_panel", q.DENSIFY_PANEL_SQL, ["key_Store_Dept", "Date"]),
    ("store_weekly", q.STORE_WEEKLY_SQL, ["Store", "Date"]),
    ("total_weekly", q.TOTAL_WEEKLY_SQL, ["Date"]),
    ("observation_counts", q.OBSERVATION_COUNTS_SQL, ["key_Store_Dept"]),
    ("split_date_by_ratio", q.SPLIT_DATE_BY_RATIO_SQL, None),
    ("horizon_calendar", q.HORIZON_CALENDAR_SQL, ["Store", "Horizon"]),
    ("top_series_by_volume", q.TOP_SERIES_BY_VOLUME_SQL, ["Store", "Date"]),
    ("aggregate_hierarchy", q.AGGREGATE_HIERARCHY_SQL, ["unique_id", "ds"]),
    ("hierarchy_edges", q.HIERARCHY_EDGES_SQL, ["unique_id", "leaf_id"]),
    ("ineligible_leaves", q.INELIGIBLE_LEAVES_SQL, ["key_Store_Dept"]),
    ("stand_in_base_forecasts", q.STAND_IN_BASE_FORECASTS_SQL, ["unique_id", "ds"]),
    ("rollup_leaf_forecasts", q.ROLLUP_LEAF_FORECASTS_SQL, ["Store", "ds"]),
    ("overlay_base_forecasts", q.OVERLAY_BASE_FORECASTS_SQL, ["unique_id", "ds"]),
    ("reconcile_bottom_up", q.RECONCILE_BOTTOM_UP_SQL, ["unique_id", "ds"]),
    ("reconcile_top_down", q.RECONCILE_TOP_DOWN_SQL, ["unique_id", "ds"]),
    ("reconcile_middle_out", q.RECONCILE_MIDDLE_OUT_SQL, ["unique_id", "ds"]),
    ("reconcile_mint_ols", q.RECONCILE_MINT_OLS_SQL, ["unique_id", "ds"]),
    ("reconcile_mint_wls", q.RECONCILE_MINT_WLS_SQL, ["unique_id", "ds"]),
    ("reconcile_average_proportions", q.RECONCILE_AVERAGE_PROPORTIONS_SQL, ["unique_id", "ds"]),
    ("reconcile_proportion_averages", q.RECONCILE_PROPORTION_AVERAGES_SQL, ["unique_id", "ds"]),
    ("reconcile_all", q.RECONCILE_ALL_SQL, ["unique_id", "ds", "method"]),
    ("score_reconciliation", q.SCORE_RECONCILIATION_SQL, ["method", "level"]),
    ("row_accuracy", q.ROW_ACCURACY_SQL, ["run_name", "Store", "Horizon"]),
    ("store_run_errors", q.STORE_RUN_ERRORS_SQL, ["run_name", "model", "Store"]),
    ("cv_dispersion_weights", q.CV_DISPERSION_WEIGHTS_SQL, ["run_name", "Store", "Horizon"]),
    ("score_runs", q.SCORE_RUNS_SQL, ["run_name", "model"]),
    ("select_model", q.SELECT_MODEL_SQL, None),
    ("selected_forecast", q.SELECTED_FORECAST_SQL, ["Store", "Horizon"]),
]


@pytest.mark.parametrize("name,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf01, name, sql, keys):
    assert_matches_sql(getattr(jobs, name)(spark, sf01), sql, sf01, keys)


@pytest.mark.parametrize("name,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, name, sql, keys):
    assert_matches_sql(getattr(jobs, name)(spark, odd_dir), sql, odd_dir, keys)
