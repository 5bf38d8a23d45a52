"""Feature, fold and fallback jobs equal their SQL statements."""

from __future__ import annotations

import pytest

from weekcast.plans import jobs
from weekcast.plans import sql_equivalents as q

from .frames import assert_matches_sql

CASES = [
    ("cv_folds_gap", q.CV_FOLDS_GAP_SQL, ["Store", "horizon", "fold"]),
    ("cv_folds_block", q.CV_FOLDS_BLOCK_SQL, ["Store", "horizon", "fold"]),
    ("cv_folds_expanding", q.CV_FOLDS_EXPANDING_SQL, ["Store", "horizon", "fold"]),
    ("constant_features", q.CONSTANT_FEATURES_SQL, ["Store", "feature"]),
    ("horizon_lags", q.HORIZON_LAGS_SQL, ["Store", "horizon", "Date"]),
    ("select_lag_features", q.SELECT_LAG_FEATURES_SQL, ["Store", "horizon", "feature", "lag"]),
    ("forecast_fallback", q.FORECAST_FALLBACK_SQL, ["key_Store_Dept"]),
]


@pytest.mark.parametrize("name,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_feature_job_matches_sql(spark, sf01, name, sql, keys):
    assert_matches_sql(getattr(jobs, name)(spark, sf01), sql, sf01, keys)


@pytest.mark.parametrize("name,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_feature_job_matches_sql_on_odd_rows(spark, odd_dir, name, sql, keys):
    assert_matches_sql(getattr(jobs, name)(spark, odd_dir), sql, odd_dir, keys)
