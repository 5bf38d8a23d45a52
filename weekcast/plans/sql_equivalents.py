"""The jobs' results restated as plain SQL over the input tables.

Each constant is a standalone query (DuckDB dialect) over views named after
the input tables.  The test suite runs them next to the Spark jobs and
compares the results, so they state what each job returns independently of
how Spark plans it.
"""

from __future__ import annotations

LEAF = "'Total/Store/key_Store_Dept'"
STORE = "'Total/Store'"
TOTAL = "'Total'"
ORIGIN = "DATE '2023-12-29'"


def _parse(col: str) -> str:
    # Day-first d/M/yyyy text; anything else (ISO, two-digit years) is null.
    return (
        f"CASE WHEN regexp_matches(trim({col}), '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$') "
        f"THEN try_strptime(trim({col}), '%d/%m/%Y')::DATE END"
    )


_COVS = "Temperature, Fuel_Price, MarkDown1, MarkDown2, MarkDown3, MarkDown4, MarkDown5, CPI, Unemployment"
_MEANS = ", ".join(
    f"avg({c}) AS {c}"
    for c in _COVS.split(", ") + ["IsHoliday", "Size", "Size_Type"]
)

PANEL_CTES = f"""
sales_parsed AS (
  SELECT *, {_parse('Date')} AS week FROM dept_sales
),
valid_sales AS (
  SELECT Store, Dept, week AS Date, Weekly_Sales, IsHoliday, loaded_at
  FROM sales_parsed WHERE week IS NOT NULL AND isodow(week) = 5
),
cov AS (
  SELECT DISTINCT Store, {_parse('Date')} AS Date, {_COVS}, IsHoliday
  FROM store_covariates WHERE {_parse('Date')} IS NOT NULL
),
feats AS (
  SELECT c.Store, c.Date, c.Temperature, c.Fuel_Price,
    coalesce(c.MarkDown1, 0.0) AS MarkDown1, coalesce(c.MarkDown2, 0.0) AS MarkDown2,
    coalesce(c.MarkDown3, 0.0) AS MarkDown3, coalesce(c.MarkDown4, 0.0) AS MarkDown4,
    coalesce(c.MarkDown5, 0.0) AS MarkDown5, c.CPI, c.Unemployment,
    CASE WHEN c.IsHoliday THEN 1.0 ELSE 0.0 END AS IsHoliday,
    CAST(m.Size AS DOUBLE) AS Size,
    CASE WHEN m.Store IS NULL THEN NULL
         WHEN upper(trim(m.Type)) = 'A' THEN 3.0
         WHEN upper(trim(m.Type)) = 'B' THEN 2.0 ELSE 1.0 END AS Size_Type
  FROM cov c LEFT JOIN store_master m ON c.Store = m.Store
),
panel AS (
  SELECT s.Date, concat(s.Store, '_', s.Dept) AS key_Store_Dept, s.Store, s.Dept,
    CASE WHEN s.Weekly_Sales < 0 THEN 0.0 ELSE s.Weekly_Sales END AS Weekly_Sales,
    f.Temperature, f.Fuel_Price, f.MarkDown1, f.MarkDown2, f.MarkDown3, f.MarkDown4, f.MarkDown5,
    f.CPI, f.Unemployment, f.IsHoliday, f.Size, f.Size_Type
  FROM valid_sales s LEFT JOIN feats f ON s.Store = f.Store AND s.Date = f.Date
)"""

STORE_WEEKLY_CTES = PANEL_CTES + f""",
store_weekly AS (
  SELECT Date, Store, sum(Weekly_Sales) AS Weekly_Sales, {_MEANS}
  FROM panel GROUP BY Store, Date
)"""

SERIES_CTES = PANEL_CTES + f""",
leaf_y AS (
  SELECT Store, key_Store_Dept, Date, sum(Weekly_Sales) AS y FROM panel GROUP BY ALL
),
series AS (
  SELECT concat('Total/', Store, '/', key_Store_Dept) AS unique_id, {LEAF} AS level,
         concat('Total/', Store) AS parent_id, Date AS ds, y FROM leaf_y
  UNION ALL
  SELECT concat('Total/', Store), {STORE}, 'Total', Date, sum(y) FROM leaf_y GROUP BY Store, Date
  UNION ALL
  SELECT 'Total', {TOTAL}, NULL, Date, sum(y) FROM leaf_y GROUP BY Date
)"""

BASE_CTES = SERIES_CTES + f""",
hs AS (SELECT CAST(range AS INTEGER) AS h FROM range(1, 9)),
hist AS (SELECT * FROM series WHERE ds <= {ORIGIN}),
nodes AS (
  SELECT unique_id, level,
    CASE WHEN level = {LEAF}
      THEN sum(CASE WHEN ds >= {ORIGIN} - 175 THEN coalesce(y, 0.0) ELSE 0.0 END) / 26.0
      ELSE sum(CASE WHEN ds >= {ORIGIN} - 49 THEN coalesce(y, 0.0) ELSE 0.0 END) / 8.0 END AS yhat
  FROM hist WHERE level <> {TOTAL} GROUP BY unique_id, level
),
base_fc AS (
  SELECT unique_id, level, CAST({ORIGIN} + 7 * h AS DATE) AS ds, yhat FROM nodes, hs
  UNION ALL
  SELECT 'Total', {TOTAL}, d.ds, coalesce(t.y, 0.0)
  FROM (SELECT CAST({ORIGIN} + 7 * h AS DATE) AS ds FROM hs) d
  LEFT JOIN series t ON t.unique_id = 'Total' AND t.ds = d.ds - 364
),
base AS (
  SELECT b.unique_id, b.level, b.ds, b.yhat, s.y
  FROM base_fc b LEFT JOIN series s ON s.unique_id = b.unique_id AND s.ds = b.ds
),
lv AS (SELECT *, split_part(unique_id, '/', 2) AS st FROM base WHERE level = {LEAF}),
sv AS (SELECT *, split_part(unique_id, '/', 2) AS st FROM base WHERE level = {STORE}),
tv AS (SELECT * FROM base WHERE level = {TOTAL}),
leaf_agg AS (SELECT st, ds, sum(yhat) AS b_sum, count(*) AS n_leaf FROM lv GROUP BY st, ds),
store_agg AS (SELECT ds, sum(yhat) AS m_sum, count(*) AS n_store FROM sv GROUP BY ds)"""


def _resum(name: str, leaf_cte: str) -> str:
    """SQL rows of a method from its leaf values: stores and total re-summed."""
    return f"""
  SELECT unique_id, level, ds, yhat FROM {leaf_cte}
  UNION ALL
  SELECT s.unique_id, s.level, s.ds, coalesce(x.v, 0.0)
  FROM sv s LEFT JOIN (SELECT st, ds, sum(yhat) AS v FROM {leaf_cte} GROUP BY st, ds) x
    ON x.st = s.st AND x.ds = s.ds
  UNION ALL
  SELECT t.unique_id, t.level, t.ds, coalesce(x.v, 0.0)
  FROM tv t LEFT JOIN (SELECT ds, sum(yhat) AS v FROM {leaf_cte} GROUP BY ds) x ON x.ds = t.ds"""


METHOD_CTES = f""",
bu_leaf AS (SELECT unique_id, level, ds, st, yhat FROM lv),
bottom_up AS ({_resum('bottom_up', 'bu_leaf')}),
td_store AS (
  SELECT s.unique_id, s.level, s.ds, s.st,
    CASE WHEN a.m_sum <> 0 THEN t.yhat * s.yhat / a.m_sum ELSE t.yhat / a.n_store END AS v
  FROM sv s JOIN store_agg a ON a.ds = s.ds JOIN tv t ON t.ds = s.ds
),
td_leaf AS (
  SELECT l.unique_id, l.level, l.ds, l.st,
    CASE WHEN a.b_sum <> 0 THEN p.v * l.yhat / a.b_sum ELSE p.v / a.n_leaf END AS yhat
  FROM lv l JOIN leaf_agg a ON a.st = l.st AND a.ds = l.ds JOIN td_store p ON p.st = l.st AND p.ds = l.ds
),
top_down AS (
  SELECT unique_id, level, ds, yhat FROM tv
  UNION ALL SELECT unique_id, level, ds, v FROM td_store
  UNION ALL SELECT unique_id, level, ds, yhat FROM td_leaf
),
mo_leaf AS (
  SELECT l.unique_id, l.level, l.ds, l.st,
    CASE WHEN a.b_sum <> 0 THEN s.yhat * l.yhat / a.b_sum ELSE s.yhat / a.n_leaf END AS yhat
  FROM lv l JOIN leaf_agg a ON a.st = l.st AND a.ds = l.ds JOIN sv s ON s.st = l.st AND s.ds = l.ds
),
middle_out AS (
  SELECT t.unique_id, t.level, t.ds, a.m_sum AS yhat FROM tv t JOIN store_agg a ON a.ds = t.ds
  UNION ALL SELECT unique_id, level, ds, yhat FROM sv
  UNION ALL SELECT unique_id, level, ds, yhat FROM mo_leaf
)""" + "".join(
    f""",
{name}_up AS (
  SELECT s.unique_id, s.level, s.ds, s.st, a.b_sum AS kz, CAST(a.n_leaf AS DOUBLE) AS kv,
    {w_store} AS w, s.yhat, a.n_leaf
  FROM sv s JOIN leaf_agg a ON a.st = s.st AND a.ds = s.ds
),
{name}_up2 AS (
  SELECT *, (w * kz + kv * yhat) / (w + kv) AS z, w * kv / (w + kv) AS v FROM {name}_up
),
{name}_top AS (
  SELECT t.unique_id, t.level, t.ds, x.tz, x.tv,
    ({w_total} * x.tz + x.tv * t.yhat) / ({w_total} + x.tv) AS res
  FROM tv t JOIN (SELECT ds, sum(z) AS tz, sum(v) AS tv, sum(n_leaf) AS n_all FROM {name}_up2 GROUP BY ds) x
    ON x.ds = t.ds
),
{name}_store AS (
  SELECT s.unique_id, s.level, s.ds, s.st, s.kz, s.kv, s.z + s.v / p.tv * (p.res - p.tz) AS res
  FROM {name}_up2 s JOIN {name}_top p ON p.ds = s.ds
),
{name} AS (
  SELECT unique_id, level, ds, res AS yhat FROM {name}_top
  UNION ALL SELECT unique_id, level, ds, res FROM {name}_store
  UNION ALL
  SELECT l.unique_id, l.level, l.ds, l.yhat + 1.0 / p.kv * (p.res - p.kz)
  FROM lv l JOIN {name}_store p ON p.st = l.st AND p.ds = l.ds
)"""
    for name, w_store, w_total in (
        ("mint_ols", "1.0", "1.0"),
        ("mint_wls_struct", "CAST(a.n_leaf AS DOUBLE)", "x.n_all"),
    )
)

_METHODS = ("bottom_up", "top_down", "middle_out", "mint_ols", "mint_wls_struct")

RECONCILED_CTES = BASE_CTES + METHOD_CTES + "".join(
    f""",
{m}_clip AS (
  SELECT unique_id, level, ds, split_part(unique_id, '/', 2) AS st, greatest(yhat, 0.0) AS yhat
  FROM {m} WHERE level = {LEAF}
),
{m}_final AS ({_resum(m, m + '_clip')})"""
    for m in _METHODS
) + """,
reconciled_long AS (
  SELECT unique_id, level, ds, 'base' AS method, yhat FROM base""" + "".join(
    f"""
  UNION ALL SELECT unique_id, level, ds, '{m}', yhat FROM {m}_final""" for m in _METHODS
) + """
),
reconciled AS (
  SELECT r.unique_id, r.level, r.ds, r.method, r.yhat, b.y
  FROM reconciled_long r JOIN base b ON b.unique_id = r.unique_id AND b.ds = r.ds
)"""

# ---------------------------------------------------------------- panel

BUILD_PANEL_SQL = f"WITH {PANEL_CTES}\nSELECT * FROM panel"

REJECTED_SALES_ROWS_SQL = f"""
WITH {PANEL_CTES}
SELECT Store, Dept, Date, Weekly_Sales, IsHoliday, loaded_at,
  CASE WHEN week IS NULL THEN 'unparseable' ELSE 'not_friday' END AS reason
FROM sales_parsed WHERE week IS NULL OR isodow(week) <> 5"""

SALES_UPSERT_SQL = f"""
WITH {PANEL_CTES},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY Store, Dept, Date ORDER BY loaded_at DESC) AS rn FROM valid_sales
)
SELECT Store, Dept, Date, Weekly_Sales, IsHoliday, loaded_at FROM ranked WHERE rn = 1"""

STREAM_STORE_WEEKLY_SQL = f"""
WITH {PANEL_CTES},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY Store, Dept, Date ORDER BY loaded_at DESC) AS rn FROM valid_sales
)
SELECT Store, Date, sum(Weekly_Sales) AS Weekly_Sales, count(*) AS n_depts, max(loaded_at) AS last_loaded_at
FROM ranked WHERE rn = 1 GROUP BY Store, Date"""

DENSIFY_PANEL_SQL = f"""
WITH {PANEL_CTES},
leaves AS (SELECT DISTINCT key_Store_Dept, Store, Dept FROM panel),
dates AS (SELECT DISTINCT Date FROM panel),
cells AS (SELECT key_Store_Dept, Date, avg(Weekly_Sales) AS v FROM panel GROUP BY ALL)
SELECT d.Date, l.key_Store_Dept, l.Store, l.Dept, coalesce(c.v, 0.0) AS Weekly_Sales
FROM leaves l CROSS JOIN dates d
LEFT JOIN cells c ON c.key_Store_Dept = l.key_Store_Dept AND c.Date = d.Date"""

STORE_WEEKLY_SQL = f"WITH {STORE_WEEKLY_CTES}\nSELECT * FROM store_weekly"

TOTAL_WEEKLY_SQL = f"""
WITH {PANEL_CTES}
SELECT Date, sum(Weekly_Sales) AS Weekly_Sales, count(*) AS n_rows FROM panel GROUP BY Date"""

OBSERVATION_COUNTS_SQL = f"""
WITH {PANEL_CTES}
SELECT key_Store_Dept, count(*) AS n_rows, count(DISTINCT Date) AS n_weeks,
  min(Date) AS first_date, max(Date) AS last_date
FROM panel GROUP BY key_Store_Dept"""

SPLIT_DATE_BY_RATIO_SQL = f"""
WITH {PANEL_CTES}
SELECT min(Date) AS first_date, max(Date) AS last_date,
  CAST(min(Date) + CAST(floor(datediff('day', min(Date), max(Date)) * 0.9) AS INTEGER) AS DATE) AS split_date
FROM panel"""

HORIZON_CALENDAR_SQL = f"""
WITH {STORE_WEEKLY_CTES}
SELECT s.Store, CAST(h.range AS INTEGER) AS Horizon, CAST({ORIGIN} + 7 * CAST(h.range AS INTEGER) AS DATE) AS Date
FROM (SELECT DISTINCT Store FROM store_weekly WHERE Date <= {ORIGIN}) s, range(1, 9) h"""

TOP_SERIES_BY_VOLUME_SQL = f"""
WITH {STORE_WEEKLY_CTES},
vol AS (SELECT Store, sum(Weekly_Sales) AS volume FROM store_weekly GROUP BY Store),
top AS (SELECT Store, volume FROM vol ORDER BY volume DESC NULLS LAST, Store LIMIT 1)
SELECT w.Store, 1 AS rank, t.volume, w.Date, w.Weekly_Sales
FROM store_weekly w JOIN top t ON t.Store = w.Store"""

# ---------------------------------------------------------------- hierarchy

AGGREGATE_HIERARCHY_SQL = f"WITH {SERIES_CTES}\nSELECT * FROM series"

HIERARCHY_EDGES_SQL = f"""
WITH {PANEL_CTES},
leaves AS (SELECT DISTINCT Store, key_Store_Dept FROM panel),
per_store AS (SELECT Store, count(*) AS n FROM leaves GROUP BY Store)
SELECT 'Total' AS unique_id, {TOTAL} AS level, concat('Total/', Store, '/', key_Store_Dept) AS leaf_id,
  (SELECT count(*) FROM leaves) AS n_leaves FROM leaves
UNION ALL
SELECT concat('Total/', l.Store), {STORE}, concat('Total/', l.Store, '/', l.key_Store_Dept), p.n
FROM leaves l JOIN per_store p ON p.Store = l.Store
UNION ALL
SELECT concat('Total/', Store, '/', key_Store_Dept), {LEAF}, concat('Total/', Store, '/', key_Store_Dept), 1
FROM leaves"""

INELIGIBLE_LEAVES_SQL = f"""
WITH {PANEL_CTES},
recent AS (
  SELECT key_Store_Dept, count(*) AS n FROM panel
  WHERE Date BETWEEN {ORIGIN} - 49 AND {ORIGIN} GROUP BY key_Store_Dept
)
SELECT l.key_Store_Dept, coalesce(r.n, 0) AS n_recent
FROM (SELECT DISTINCT key_Store_Dept FROM panel) l LEFT JOIN recent r USING (key_Store_Dept)
WHERE coalesce(r.n, 0) < 8"""

STAND_IN_BASE_FORECASTS_SQL = f"WITH {BASE_CTES}\nSELECT unique_id, level, ds, yhat, y FROM base"

ROLLUP_LEAF_FORECASTS_SQL = f"""
WITH {BASE_CTES}
SELECT CAST(st AS BIGINT) AS Store, ds, sum(yhat) AS yhat_sum, sum(y) AS y_sum, count(*) AS n_leaves
FROM lv GROUP BY st, ds"""

OVERLAY_BASE_FORECASTS_SQL = f"""
WITH {BASE_CTES},
own AS (
  SELECT DISTINCT Store, Date, Predictions FROM forecast_runs
  WHERE run_name = 'cv_store_lgbm_20231229_r1'
)
SELECT unique_id, level, ds, yhat, 'own' AS source FROM base WHERE level <> {STORE}
UNION ALL
SELECT s.unique_id, s.level, s.ds, coalesce(o.Predictions, a.b_sum),
  CASE WHEN o.Predictions IS NOT NULL THEN 'own' ELSE 'rolled_up' END
FROM sv s
LEFT JOIN own o ON CAST(o.Store AS VARCHAR) = s.st AND o.Date = s.ds
LEFT JOIN leaf_agg a ON a.st = s.st AND a.ds = s.ds"""

# ---------------------------------------------------------------- reconciliation

RECONCILE_BOTTOM_UP_SQL = f"WITH {BASE_CTES}{METHOD_CTES}\nSELECT * FROM bottom_up"
RECONCILE_TOP_DOWN_SQL = f"WITH {BASE_CTES}{METHOD_CTES}\nSELECT * FROM top_down"
RECONCILE_MIDDLE_OUT_SQL = f"WITH {BASE_CTES}{METHOD_CTES}\nSELECT * FROM middle_out"
RECONCILE_MINT_OLS_SQL = f"WITH {BASE_CTES}{METHOD_CTES}\nSELECT * FROM mint_ols"
RECONCILE_MINT_WLS_SQL = f"WITH {BASE_CTES}{METHOD_CTES}\nSELECT * FROM mint_wls_struct"

RECONCILE_AVERAGE_PROPORTIONS_SQL = f"""
WITH {BASE_CTES},
tot AS (SELECT ds, y FROM series WHERE level = {TOTAL} AND ds <= {ORIGIN} AND y IS NOT NULL AND y <> 0),
props AS (
  SELECT s.unique_id, sum(coalesce(s.y, 0.0) / t.y) / (SELECT count(*) FROM tot) AS p
  FROM series s JOIN tot t ON t.ds = s.ds WHERE s.level = {LEAF} GROUP BY s.unique_id
),
ap_leaf AS (
  SELECT l.unique_id, l.level, l.ds, l.st, t.yhat * coalesce(p.p, 0.0) AS yhat
  FROM lv l LEFT JOIN props p ON p.unique_id = l.unique_id JOIN tv t ON t.ds = l.ds
)
{_resum('ap', 'ap_leaf')}"""

RECONCILE_PROPORTION_AVERAGES_SQL = f"""
WITH {BASE_CTES},
tot AS (SELECT sum(y) AS sy FROM series WHERE level = {TOTAL} AND ds <= {ORIGIN} AND y IS NOT NULL),
props AS (
  SELECT unique_id, coalesce(sum(coalesce(y, 0.0)) / nullif((SELECT sy FROM tot), 0), 0.0) AS p
  FROM series WHERE level = {LEAF} AND ds <= {ORIGIN} GROUP BY unique_id
),
pa_leaf AS (
  SELECT l.unique_id, l.level, l.ds, l.st, t.yhat * coalesce(p.p, 0.0) AS yhat
  FROM lv l LEFT JOIN props p ON p.unique_id = l.unique_id JOIN tv t ON t.ds = l.ds
)
{_resum('pa', 'pa_leaf')}"""

RECONCILE_ALL_SQL = f"WITH {RECONCILED_CTES}\nSELECT * FROM reconciled"

SCORE_RECONCILIATION_SQL = f"""
WITH {RECONCILED_CTES},
scored AS (SELECT * FROM reconciled WHERE y IS NOT NULL AND yhat IS NOT NULL),
s AS (
  SELECT method, level, count(*) AS n, sqrt(avg((y - yhat) * (y - yhat))) / 1000.0 AS rmse,
    sum(abs(y - yhat)) / nullif(sum(abs(y)), 0) AS wmape
  FROM scored GROUP BY method, level
  UNION ALL
  SELECT method, 'all', count(*), sqrt(avg((y - yhat) * (y - yhat))) / 1000.0,
    sum(abs(y - yhat)) / nullif(sum(abs(y)), 0)
  FROM scored GROUP BY method
)
SELECT method, level, n, rmse, wmape, 1 - wmape AS acc_wmape,
  CAST(rank() OVER (PARTITION BY level ORDER BY round(rmse, 9)) AS INTEGER) AS rmse_rank
FROM s"""

# ---------------------------------------------------------------- logged runs

RUNS_CTE = "runs AS (SELECT DISTINCT * FROM forecast_runs)"

ROW_ACCURACY_SQL = f"""
WITH {RUNS_CTE}
SELECT run_name, model, Store, Horizon, Date, Weekly_Sales, Predictions,
  1 - abs(Weekly_Sales - Predictions) / nullif(Weekly_Sales, 0) AS acc
FROM runs"""

STORE_RUN_ERRORS_SQL = f"""
WITH {RUNS_CTE}
SELECT run_name, model, Store, count(*) AS n,
  sum(abs(Weekly_Sales - Predictions)) / nullif(sum(abs(Weekly_Sales)), 0) AS wmape,
  1 - sum(abs(Weekly_Sales - Predictions)) / nullif(sum(abs(Weekly_Sales)), 0) AS acc_wmape,
  sqrt(avg((Weekly_Sales - Predictions) * (Weekly_Sales - Predictions))) / 1000.0 AS rmse
FROM runs WHERE Weekly_Sales IS NOT NULL AND Predictions IS NOT NULL
GROUP BY run_name, model, Store"""

CV_DISPERSION_WEIGHTS_SQL = f"""
WITH {RUNS_CTE}
SELECT run_name, model, Store, Horizon,
  CV_StdDev_Mean / nullif(sum(CV_StdDev_Mean) OVER (PARTITION BY Store, Horizon), 0) AS weight
FROM runs WHERE CV_StdDev_Mean IS NOT NULL"""

SCORE_RUNS_SQL = f"""
WITH {RUNS_CTE}
SELECT run_name, model,
  count(*) FILTER (WHERE Weekly_Sales IS NOT NULL AND Predictions IS NOT NULL) AS n_scored,
  1 - sum(abs(Weekly_Sales - Predictions)) FILTER (WHERE Weekly_Sales IS NOT NULL AND Predictions IS NOT NULL)
    / nullif(sum(abs(Weekly_Sales)) FILTER (WHERE Weekly_Sales IS NOT NULL AND Predictions IS NOT NULL), 0)
    AS weighted_acc,
  avg(1 - abs(Weekly_Sales - Predictions) / Weekly_Sales)
    FILTER (WHERE Weekly_Sales IS NOT NULL AND Predictions IS NOT NULL AND Weekly_Sales <> 0) AS mean_row_acc,
  sum(Tuning_Time) AS tuning_time
FROM runs GROUP BY run_name, model"""

SELECT_MODEL_SQL = f"""
WITH scores AS ({SCORE_RUNS_SQL})
SELECT run_name, model, weighted_acc, mean_row_acc, tuning_time FROM scores
WHERE weighted_acc > 0.90 AND mean_row_acc > 0.90
ORDER BY tuning_time NULLS LAST, run_name, model LIMIT 1"""

SELECTED_FORECAST_SQL = f"""
WITH {RUNS_CTE}, pick AS ({SELECT_MODEL_SQL})
SELECT r.* FROM runs r JOIN pick p ON p.run_name = r.run_name AND p.model = r.model"""

# ---------------------------------------------------------------- diagnostics


def _r(x: str, y: str) -> str:
    return (
        f"CASE WHEN regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 "
        f"THEN regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END"
    )


CHANGES_CTES = SERIES_CTES + """,
changes AS (
  SELECT unique_id, ds, y, y - lag(y) OVER w AS diff,
    (y - lag(y) OVER w) / nullif(lag(y) OVER w, 0) AS pct
  FROM series WINDOW w AS (PARTITION BY unique_id ORDER BY ds)
)"""

PERIOD_CHANGES_SQL = f"WITH {CHANGES_CTES}\nSELECT * FROM changes"

ROLLING_STATS_SQL = f"""
WITH {SERIES_CTES}
SELECT unique_id, ds, y,
  CASE WHEN count(*) OVER w = 10 AND count(y) OVER w = 10 THEN avg(y) OVER w END AS roll_mean,
  CASE WHEN count(*) OVER w = 10 AND count(y) OVER w = 10 THEN stddev_samp(y) OVER w END AS roll_std
FROM series WINDOW w AS (PARTITION BY unique_id ORDER BY ds ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)"""

SERIES_OUTLIERS_SQL = f"""
WITH {SERIES_CTES},
z AS (
  SELECT unique_id, ds, y,
    (y - avg(y) OVER (PARTITION BY unique_id)) / nullif(stddev_pop(y) OVER (PARTITION BY unique_id), 0) AS z
  FROM series
)
SELECT * FROM z WHERE abs(z) > 2"""

STANDARDIZE_SERIES_SQL = f"""
WITH {CHANGES_CTES}
SELECT unique_id, ds,
  (y - avg(y) OVER p) / CASE WHEN stddev_pop(y) OVER p = 0 THEN 1 ELSE stddev_pop(y) OVER p END AS z_y,
  (diff - avg(diff) OVER p) / CASE WHEN stddev_pop(diff) OVER p = 0 THEN 1 ELSE stddev_pop(diff) OVER p END AS z_diff,
  (pct - avg(pct) OVER p) / CASE WHEN stddev_pop(pct) OVER p = 0 THEN 1 ELSE stddev_pop(pct) OVER p END AS z_pct
FROM changes WINDOW p AS (PARTITION BY unique_id)"""

CHANGE_LAGS_SQL = f"""
WITH {CHANGES_CTES}
SELECT c.unique_id, c.ds, CAST(k.range AS INTEGER) AS lag,
  lag(c.diff, CAST(k.range AS INTEGER)) OVER (PARTITION BY c.unique_id, k.range ORDER BY c.ds) AS diff_lag,
  lag(c.pct, CAST(k.range AS INTEGER)) OVER (PARTITION BY c.unique_id, k.range ORDER BY c.ds) AS pct_lag
FROM changes c, range(1, 9) k"""

TARGET_LEADS_SQL = f"""
WITH {STORE_WEEKLY_CTES}
SELECT s.Store, s.Date, CAST(k.range AS INTEGER) AS lead,
  lead(s.Weekly_Sales, CAST(k.range AS INTEGER)) OVER (PARTITION BY s.Store, k.range ORDER BY s.Date) AS y_lead
FROM store_weekly s, range(1, 9) k"""

CHANGE_CORRELATIONS_SQL = f"""
WITH {CHANGES_CTES},
lagged AS (
  SELECT c.unique_id, c.y, k.range AS k,
    lag(c.diff, CAST(k.range AS INTEGER)) OVER (PARTITION BY c.unique_id, k.range ORDER BY c.ds) AS d,
    lag(c.pct, CAST(k.range AS INTEGER)) OVER (PARTITION BY c.unique_id, k.range ORDER BY c.ds) AS p
  FROM changes c, range(0, 9) k
),
long AS (
  SELECT unique_id, y, CASE WHEN k = 0 THEN 'diff' ELSE concat('diff_', k) END AS feature, d AS x FROM lagged
  UNION ALL
  SELECT unique_id, y, CASE WHEN k = 0 THEN 'pct' ELSE concat('pct_', k) END, p FROM lagged
),
r AS (SELECT unique_id, feature, regr_count(y, x) AS n, {_r('x', 'y')} AS r FROM long GROUP BY ALL)
SELECT * FROM r WHERE abs(r) > 0.3"""

_SERIES_COLS = ["Weekly_Sales"] + _COVS.split(", ") + ["IsHoliday"]
_ALL_COLS = _SERIES_COLS + ["Size", "Size_Type"]

LEAD_CORR_CTES = STORE_WEEKLY_CTES + """,
leads AS (
  SELECT s.*, CAST(k.range AS INTEGER) AS lead,
    CASE WHEN k.range = 0 THEN s.Weekly_Sales
         ELSE lead(s.Weekly_Sales, CAST(k.range AS INTEGER)) OVER (PARTITION BY s.Store, k.range ORDER BY s.Date) END
      AS y_lead
  FROM store_weekly s, range(0, 9) k
),
lead_corr AS (""" + "\n  UNION ALL\n".join(
    f"  SELECT Store, '{c}' AS feature, lead, regr_count(y_lead, {c}) AS n, {_r(c, 'y_lead')} AS r "
    f"FROM leads GROUP BY Store, lead"
    for c in _SERIES_COLS
) + "\n)"

LEAD_CORRELATIONS_SQL = f"WITH {LEAD_CORR_CTES}\nSELECT * FROM lead_corr"

PERSISTENT_PREDICTORS_SQL = f"""
WITH {LEAD_CORR_CTES}
SELECT Store, feature, min(abs(r)) AS min_abs_r FROM lead_corr
GROUP BY Store, feature HAVING count(*) FILTER (WHERE abs(r) > 0.3) = 9"""

CORRELATION_MATRIX_SQL = f"WITH {STORE_WEEKLY_CTES}\n" + "\nUNION ALL\n".join(
    f"SELECT Store, '{a}' AS col_a, '{b}' AS col_b, regr_count({b}, {a}) AS n, {_r(a, b)} AS r "
    f"FROM store_weekly GROUP BY Store"
    for i, a in enumerate(_ALL_COLS)
    for b in _ALL_COLS[i + 1:]
)


def _histogram_sql(source: str, keys: str, value: str) -> str:
    """Twenty equal-width bins per group of ``keys``; ``source`` has keys and value."""
    return f"""
hv AS (SELECT {keys}, {value} AS v FROM {source} WHERE {value} IS NOT NULL),
hs0 AS (SELECT {keys}, min(v) AS lo0, max(v) AS hi0 FROM hv GROUP BY ALL),
hstat AS (
  SELECT {keys}, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
    CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM hs0
),
hstat2 AS (SELECT *, (hi - lo) / 20.0 AS w FROM hstat),
hbin AS (
  SELECT {', '.join('hv.' + k.strip() for k in keys.split(','))},
    least(CAST(floor((hv.v - s.lo) / s.w) AS INTEGER) + 1, 20) AS bin
  FROM hv JOIN hstat2 s USING ({keys})
),
hcount AS (SELECT {keys}, bin, count(*) AS c FROM hbin GROUP BY ALL)
SELECT {', '.join('s.' + k.strip() for k in keys.split(','))}, CAST(b.range AS INTEGER) AS bin,
  s.lo + (b.range - 1) * s.w AS lower, s.lo + b.range * s.w AS upper, coalesce(c.c, 0) AS count
FROM hstat2 s CROSS JOIN range(1, 21) b
LEFT JOIN hcount c ON {' AND '.join(f'c.{k.strip()} = s.{k.strip()}' for k in keys.split(','))} AND c.bin = b.range"""


SALES_HISTOGRAM_SQL = f"WITH {STORE_WEEKLY_CTES},{_histogram_sql('store_weekly', 'Store', 'Weekly_Sales')}"

FEATURE_HISTOGRAMS_SQL = f"""WITH {STORE_WEEKLY_CTES},
top AS (
  SELECT Store FROM store_weekly GROUP BY Store ORDER BY sum(Weekly_Sales) DESC NULLS LAST, Store LIMIT 1
),
feat AS (""" + "\n  UNION ALL\n".join(
    f"  SELECT s.Store, '{c}' AS feature, CAST(s.{c} AS DOUBLE) AS value FROM store_weekly s JOIN top USING (Store)"
    for c in _SERIES_COLS
) + f"\n),{_histogram_sql('feat', 'Store, feature', 'value')}"

DENSE_HISTORY_CTES = PANEL_CTES + f""",
leaves AS (SELECT DISTINCT key_Store_Dept FROM panel),
dates AS (SELECT DISTINCT Date FROM panel),
cells AS (SELECT key_Store_Dept, Date, avg(Weekly_Sales) AS v FROM panel GROUP BY ALL),
dense AS (
  SELECT l.key_Store_Dept, d.Date, coalesce(c.v, 0.0) AS Weekly_Sales
  FROM leaves l CROSS JOIN dates d
  LEFT JOIN cells c ON c.key_Store_Dept = l.key_Store_Dept AND c.Date = d.Date
  WHERE d.Date <= {ORIGIN}
)"""

LEAF_SALES_QUANTILES_SQL = f"""
WITH {DENSE_HISTORY_CTES}
SELECT key_Store_Dept, count(*) AS n, avg(Weekly_Sales) AS mean,
  quantile_cont(Weekly_Sales, 0.2) AS p_20, quantile_cont(Weekly_Sales, 0.8) AS p_80
FROM dense GROUP BY key_Store_Dept"""

ACF_SQL = f"""
WITH {SERIES_CTES},
s AS (
  SELECT unique_id, ds, y - avg(y) OVER (PARTITION BY unique_id) AS c,
    count(*) OVER (PARTITION BY unique_id) AS n
  FROM series WHERE y IS NOT NULL
),
prods AS (
  SELECT s.unique_id, s.n, k.range AS lag,
    s.c * lag(s.c, CAST(k.range AS INTEGER)) OVER (PARTITION BY s.unique_id, k.range ORDER BY s.ds) AS p
  FROM s, range(0, 31) k
),
sums AS (SELECT unique_id, n, lag, sum(p) AS sp FROM prods GROUP BY ALL),
a AS (
  SELECT x.unique_id, x.n, x.lag, x.sp / nullif(z.sp, 0) AS acf
  FROM sums x JOIN sums z ON z.unique_id = x.unique_id AND z.lag = 0
  WHERE x.lag < x.n
)
SELECT unique_id, CAST(lag AS INTEGER) AS lag, acf,
  CASE WHEN acf IS NULL THEN NULL WHEN lag = 0 THEN 0.0
       ELSE 1.96 * sqrt((1 + 2 * coalesce(sum(CASE WHEN lag > 0 THEN acf * acf ELSE 0 END)
         OVER (PARTITION BY unique_id ORDER BY lag ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) / n) END
    AS band
FROM a"""

SEASONAL_DECOMPOSE_SQL = f"""
WITH {STORE_WEEKLY_CTES},
h AS (SELECT Store, Date, Weekly_Sales FROM store_weekly WHERE Date <= {ORIGIN}),
ok AS (SELECT Store FROM h GROUP BY Store HAVING count(*) >= 104 AND count(Weekly_Sales) = count(*)),
r AS (
  SELECT h.Store, h.Date, h.Weekly_Sales,
    (sum(Weekly_Sales) OVER (PARTITION BY h.Store ORDER BY Date ROWS BETWEEN 25 PRECEDING AND 25 FOLLOWING)
     + 0.5 * (lag(Weekly_Sales, 26) OVER w + lead(Weekly_Sales, 26) OVER w)) / 52.0 AS trend,
    (row_number() OVER w - 1) % 52 AS phase
  FROM h JOIN ok USING (Store) WINDOW w AS (PARTITION BY h.Store ORDER BY Date)
),
pm AS (SELECT Store, phase, avg(Weekly_Sales - trend) AS pm FROM r GROUP BY ALL),
pc AS (SELECT Store, phase, pm - avg(pm) OVER (PARTITION BY Store) AS seasonal FROM pm)
SELECT r.Store, r.Date, r.Weekly_Sales, r.trend, pc.seasonal, r.Weekly_Sales - r.trend - pc.seasonal AS resid
FROM r JOIN pc USING (Store, phase)"""

EXPLORE_SERIES_SQL = f"""
WITH {PANEL_CTES},
t AS (SELECT Date, sum(Weekly_Sales) AS Weekly_Sales FROM panel GROUP BY Date),
z AS (SELECT Date, Weekly_Sales, (Weekly_Sales - avg(Weekly_Sales) OVER ()) / nullif(stddev_pop(Weekly_Sales) OVER (), 0) AS z FROM t)
SELECT * FROM z WHERE abs(z) > 2"""

# ---------------------------------------------------------------- features and folds

LENGTHS_CTES = STORE_WEEKLY_CTES + f""",
lengths AS (SELECT Store, count(*) AS n FROM store_weekly WHERE Date <= {ORIGIN} GROUP BY Store),
lh AS (SELECT l.Store, l.n, CAST(h.range AS INTEGER) AS horizon FROM lengths l, range(1, 9) h)"""

CV_FOLDS_GAP_SQL = f"""
WITH {LENGTHS_CTES}
SELECT Store, horizon, CAST(k.range AS INTEGER) AS fold, CAST(n - 5 + k.range - horizon AS INTEGER) AS train_end,
  CAST(n - 5 + k.range AS INTEGER) AS test_start, CAST(n - 5 + k.range AS INTEGER) AS test_end
FROM lh, range(0, 5) k WHERE n - 5 + k.range - horizon >= 0"""

CV_FOLDS_BLOCK_SQL = f"""
WITH {LENGTHS_CTES}
SELECT Store, horizon, CAST(k.range AS INTEGER) AS fold, CAST(n - (5 - k.range) * horizon - 1 AS INTEGER) AS train_end,
  CAST(n - (5 - k.range) * horizon AS INTEGER) AS test_start,
  CAST(n - (5 - k.range) * horizon + horizon - 1 AS INTEGER) AS test_end
FROM lh, range(0, 5) k WHERE n - (5 - k.range) * horizon >= 1"""

CV_FOLDS_EXPANDING_SQL = f"""
WITH {LENGTHS_CTES},
e AS (
  SELECT Store, horizon, n, CAST(k.range AS INTEGER) AS fold,
    CAST(floor(n / 1.2) AS INTEGER) + k.range * horizon AS e
  FROM lh, range(0, 1000) k
)
SELECT Store, horizon, fold, CAST(e - 1 AS INTEGER) AS train_end, CAST(e + horizon - 1 AS INTEGER) AS test_start,
  CAST(e + horizon - 1 AS INTEGER) AS test_end
FROM e WHERE e < n AND e + horizon - 1 < n"""

CONSTANT_FEATURES_SQL = f"WITH {STORE_WEEKLY_CTES},\nlong AS (" + "\n  UNION ALL\n".join(
    f"  SELECT Store, '{c}' AS feature, CAST({c} AS DOUBLE) AS value FROM store_weekly WHERE Date <= {ORIGIN}"
    for c in _ALL_COLS
) + """
)
SELECT Store, feature, min(value) AS value FROM long WHERE value IS NOT NULL
GROUP BY Store, feature HAVING count(DISTINCT value) = 1"""

_LAG_ITEMS = [f"{c}" if k == 0 else f"lag({c}, {k}) OVER w" for c in _SERIES_COLS for k in range(8)]

HORIZON_LAGS_CTES = STORE_WEEKLY_CTES + f""",
lagged AS (
  SELECT Store, Date, row_number() OVER w - 1 AS t,
    [{', '.join(f'CAST(lag(Weekly_Sales, {h}) OVER wr AS DOUBLE)' for h in range(1, 9))}] AS labels,
    [{', '.join(f'CAST({x} AS DOUBLE)' for x in _LAG_ITEMS)}] AS features
  FROM store_weekly WHERE Date <= {ORIGIN}
  WINDOW w AS (PARTITION BY Store ORDER BY Date), wr AS (PARTITION BY Store ORDER BY Date DESC)
),
hl AS (
  SELECT Store, CAST(h.range AS INTEGER) AS horizon, Date, labels[h.range] AS label, features
  FROM lagged, range(1, 9) h WHERE t >= 7
)"""

HORIZON_LAGS_SQL = f"WITH {HORIZON_LAGS_CTES}\nSELECT * FROM hl"

SELECT_LAG_FEATURES_SQL = f"""
WITH {HORIZON_LAGS_CTES},
long AS (
  SELECT Store, horizon, label, p.range AS pos, features[p.range + 1] AS x FROM hl, range(0, 88) p
),
r AS (SELECT Store, horizon, pos, {_r('x', 'label')} AS r FROM long GROUP BY ALL)
SELECT Store, horizon,
  [{', '.join(f"'{c}'" for c in _SERIES_COLS)}][CAST(floor(pos / 8) AS INTEGER) + 1] AS feature,
  CAST(pos % 8 AS INTEGER) AS lag, r
FROM r WHERE abs(r) > 0.3 AND abs(r) < 0.9"""

FORECAST_FALLBACK_SQL = f"""
WITH {PANEL_CTES},
leaves AS (SELECT DISTINCT key_Store_Dept FROM panel),
h AS (SELECT * FROM panel WHERE Date <= {ORIGIN} AND Weekly_Sales IS NOT NULL),
d AS (
  SELECT key_Store_Dept, Date, count(*) AS c, sum(Weekly_Sales) AS s, avg(Weekly_Sales) AS v,
    row_number() OVER (PARTITION BY key_Store_Dept ORDER BY Date DESC) AS rn
  FROM h GROUP BY key_Store_Dept, Date
),
st AS (
  SELECT key_Store_Dept, sum(c) AS n_rows, sum(s) / sum(c) AS mean_all,
    avg(v) FILTER (WHERE rn <= 3) AS mean_last3, arg_max(v, Date) AS last_value,
    min(Date) AS first_date, max(Date) AS last_date
  FROM d GROUP BY key_Store_Dept
),
r AS (
  SELECT l.key_Store_Dept, st.*,
    CASE WHEN st.n_rows IS NULL THEN 'empty'
         WHEN floor(datediff('day', st.last_date, {ORIGIN}) / 7) > 8 THEN 'stale'
         WHEN st.n_rows < 8 THEN 'short'
         WHEN st.n_rows < 5 THEN 'few'
         WHEN floor(datediff('day', st.first_date, st.last_date) / 7) + 1 > st.n_rows + 4 THEN 'gappy'
         ELSE 'model' END AS reason
  FROM leaves l LEFT JOIN st USING (key_Store_Dept)
)
SELECT key_Store_Dept, reason,
  CASE WHEN reason IN ('empty', 'stale') THEN 0.0 WHEN reason = 'short' THEN mean_all
       WHEN reason = 'few' THEN mean_last3 WHEN reason = 'gappy' THEN last_value END AS forecast,
  coalesce(n_rows, 0) AS n_rows
FROM r"""
