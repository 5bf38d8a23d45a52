"""Series diagnostics as tables: changes, rolling statistics, outliers,
correlations, histograms, autocorrelation, stationarity and decomposition.

Offsets count rows, not weeks, as in a sorted series.  Every per-series step
is a window partitioned by the series key (a series is bounded by the number
of weeks, never by the data volume), or a grouped aggregate.  Only the
recursions that need a whole short series at once -- partial autocorrelation
and the unit-root regression -- run as vectorised pandas UDFs over one array
per series.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.stats import pair_count, pearson
from ..session import ship_library
from ..spec import SERIES_COLUMNS, STORE_WEEK_COLUMNS, as_date


def _w(key: str, order: str) -> Window:
    return Window.partitionBy(key).orderBy(order)


# ---------------------------------------------------------------- changes and rolling statistics


def period_changes(series: DataFrame, key: str = "unique_id", order: str = "ds", y: str = "y") -> DataFrame:
    """First difference and fractional change against the previous row."""
    prev = F.lag(y, 1).over(_w(key, order))
    return series.select(
        key,
        order,
        y,
        (F.col(y) - prev).alias("diff"),
        F.try_divide(F.col(y) - prev, prev).alias("pct"),
    )


def rolling_stats(series: DataFrame, window: int = 10, key="unique_id", order="ds", y="y") -> DataFrame:
    """Trailing mean and sample deviation over ``window`` rows; null until all are present."""
    frame = _w(key, order).rowsBetween(-(window - 1), 0)
    full = (F.count(F.lit(1)).over(frame) == window) & (F.count(y).over(frame) == window)
    return series.select(
        key,
        order,
        y,
        F.when(full, F.avg(y).over(frame)).alias("roll_mean"),
        F.when(full, F.stddev_samp(y).over(frame)).alias("roll_std"),
    )


def series_outliers(series: DataFrame, threshold: float = 2.0, key="unique_id", order="ds", y="y") -> DataFrame:
    """Rows more than ``threshold`` population deviations from the series mean."""
    p = Window.partitionBy(key)
    z = F.try_divide(F.col(y) - F.avg(y).over(p), F.stddev_pop(y).over(p))
    return (
        series.select(key, order, y, z.alias("z"))
        .filter(F.abs("z") > threshold)
    )


def standardize_series(changes: DataFrame, key: str = "unique_id", order: str = "ds") -> DataFrame:
    """Z-scores of y, diff and pct with population statistics; a zero deviation counts as 1."""
    p = Window.partitionBy(key)

    def z(c):
        sd = F.stddev_pop(c).over(p)
        sd = F.when(sd == 0, F.lit(1.0)).otherwise(sd)
        return (F.col(c) - F.avg(c).over(p)) / sd

    return changes.select(key, order, z("y").alias("z_y"), z("diff").alias("z_diff"), z("pct").alias("z_pct"))


def change_lags(changes: DataFrame, lags: int = 8, key="unique_id", order="ds") -> DataFrame:
    """diff and pct of the row k rows earlier, k = 1..lags, one row per k."""
    w = _w(key, order)
    ks = range(1, lags + 1)
    lagged = changes.select(
        key,
        order,
        *[F.lag("diff", k).over(w).alias(f"d{k}") for k in ks],
        *[F.lag("pct", k).over(w).alias(f"p{k}") for k in ks],
    )
    items = F.array(
        *[F.struct(F.lit(k).alias("lag"), F.col(f"d{k}").alias("diff_lag"), F.col(f"p{k}").alias("pct_lag")) for k in ks]
    )
    return lagged.select(key, order, F.inline(items))


def target_leads(store_weeks: DataFrame, leads: int = 8, key="Store", order="Date", y="Weekly_Sales") -> DataFrame:
    """The target k rows later, k = 1..leads, one row per k."""
    w = _w(key, order)
    ks = range(1, leads + 1)
    led = store_weeks.select(key, order, *[F.lead(y, k).over(w).alias(f"l{k}") for k in ks])
    items = F.array(*[F.struct(F.lit(k).alias("lead"), F.col(f"l{k}").alias("y_lead")) for k in ks])
    return led.select(key, order, F.inline(items))


def change_correlations(changes: DataFrame, lags: int = 8, floor: float = 0.3, key="unique_id", order="ds") -> DataFrame:
    """Correlation of y with diff, pct and their lags; keeps |r| > floor."""
    w = _w(key, order)
    ks = range(1, lags + 1)
    lagged = changes.select(
        key,
        "y",
        "diff",
        "pct",
        *[F.lag("diff", k).over(w).alias(f"diff_{k}") for k in ks],
        *[F.lag("pct", k).over(w).alias(f"pct_{k}") for k in ks],
    )
    names = ["diff", "pct"] + [f"{c}_{k}" for k in ks for c in ("diff", "pct")]
    long = lagged.select(key, "y", F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("x")) for c in names])))
    return (
        long.groupBy(key, "feature")
        .agg(pair_count("x", "y").alias("n"), pearson("x", "y").alias("r"))
        .filter(F.abs("r") > floor)
    )


def lead_correlations(store_weeks: DataFrame, leads: int = 8, columns=SERIES_COLUMNS, key="Store", order="Date",
                      y="Weekly_Sales") -> DataFrame:
    """Correlation of each column with the target 0..leads rows later."""
    w = _w(key, order)
    led = store_weeks.select(key, *columns, *[F.lead(y, k).over(w).alias(f"lead_{k}") for k in range(1, leads + 1)])
    lead_items = F.array(
        *[F.struct(F.lit(k).alias("lead"), F.col(y if k == 0 else f"lead_{k}").alias("y_lead"))
          for k in range(0, leads + 1)]
    )
    rows = led.select(key, *columns, F.inline(lead_items))
    aggs = []
    for c in columns:
        aggs += [pair_count(c, "y_lead").alias(f"n__{c}"), pearson(c, "y_lead").alias(f"r__{c}")]
    wide = rows.groupBy(key, "lead").agg(*aggs)
    items = F.array(
        *[F.struct(F.lit(c).alias("feature"), F.col(f"n__{c}").alias("n"), F.col(f"r__{c}").alias("r")) for c in columns]
    )
    return wide.select(key, "lead", F.inline(items)).select(key, "feature", F.col("lead").cast("int"), "n", "r")


def persistent_predictors(lead_corr: DataFrame, floor: float = 0.3, n_leads: int = 9, key="Store") -> DataFrame:
    """Columns whose |r| exceeds ``floor`` at every lead; a null r fails."""
    ok = F.coalesce(F.abs("r") > floor, F.lit(False))
    return (
        lead_corr.groupBy(key, "feature")
        .agg(F.count(F.when(ok, 1)).alias("n_ok"), F.min(F.abs("r")).alias("min_abs_r"))
        .filter(F.col("n_ok") == n_leads)
        .select(key, "feature", "min_abs_r")
    )


def correlation_matrix(store_weeks: DataFrame, columns=STORE_WEEK_COLUMNS, key="Store") -> DataFrame:
    """Pearson r of every column pair per series, over rows where both are present."""
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        aggs += [pair_count(a, b).alias(f"n{i}"), pearson(a, b).alias(f"r{i}")]
    wide = store_weeks.groupBy(key).agg(*aggs)
    items = F.array(
        *[F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"n{i}").alias("n"), F.col(f"r{i}").alias("r"))
          for i, (a, b) in enumerate(pairs)]
    )
    return wide.select(key, F.inline(items))


# ---------------------------------------------------------------- histograms and quantiles


def histogram(values: DataFrame, keys, value: str, bins: int = 20) -> DataFrame:
    """Equal-width bins between each group's min and max; the top bin is closed.

    A constant group spans value - 0.5 to value + 0.5.  Empty bins are listed
    with count 0; a group with no non-null value has no rows.
    """
    keys = list(keys)
    v = values.filter(F.col(value).isNotNull())
    stats = v.groupBy(*keys).agg(F.min(value).alias("lo"), F.max(value).alias("hi"))
    stats = stats.select(
        *keys,
        F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
        F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / float(bins))
    binned = v.join(stats, keys).select(
        *keys,
        F.least(F.floor((F.col(value) - F.col("lo")) / F.col("w")).cast("int") + 1, F.lit(bins)).alias("bin"),
    )
    counts = binned.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = stats.select(*keys, "lo", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.join(counts, keys + ["bin"], "left").select(
        *keys,
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
    )


def unpivot_columns(df: DataFrame, keys, columns, name: str = "feature", value: str = "value") -> DataFrame:
    items = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in columns])
    return df.select(*keys, F.inline(items))


def feature_histograms(store_weeks: DataFrame, columns=SERIES_COLUMNS, bins: int = 20, key="Store") -> DataFrame:
    """Histograms of the target and every covariate for the top series by volume."""
    top = (
        store_weeks.groupBy(key)
        .agg(F.sum("Weekly_Sales").alias("volume"))
        .orderBy(F.desc_nulls_last("volume"), F.asc(key))
        .limit(1)
        .select(key)
    )
    rows = store_weeks.join(F.broadcast(top), key)
    long = unpivot_columns(rows, [key], columns)
    return histogram(long, [key, "feature"], "value", bins)


def sales_quantiles(values: DataFrame, key: str, value: str, lower: float = 0.2, upper: float = 0.8) -> DataFrame:
    """Count, mean and exact linearly-interpolated quantiles per series."""
    return values.groupBy(key).agg(
        F.count(value).alias("n"),
        F.avg(value).alias("mean"),
        F.percentile(value, F.lit(lower)).alias("p_20"),
        F.percentile(value, F.lit(upper)).alias("p_80"),
    )


def approx_quantiles(values: DataFrame, key: str, value: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 20th, 50th and 80th percentiles per series from mergeable sketches."""
    q = F.percentile_approx(value, [0.2, 0.5, 0.8], accuracy)
    return values.groupBy(key).agg(F.count(value).alias("n"), q.alias("q")).select(
        key, "n", F.col("q")[0].alias("p_20"), F.col("q")[1].alias("p_50"), F.col("q")[2].alias("p_80")
    )


# ---------------------------------------------------------------- autocorrelation


def acf(series: DataFrame, max_lag: int = 30, key="unique_id", order="ds", y="y") -> DataFrame:
    """Autocorrelation at lags 0..max_lag about one series mean, with its 95% band."""
    s = series.filter(F.col(y).isNotNull())
    whole = Window.partitionBy(key)
    # The mean of equal values is rounded, so a constant series is told by its range.
    c = F.when(F.min(y).over(whole) < F.max(y).over(whole), F.col(y) - F.avg(y).over(whole))
    centred = s.select(key, order, c.alias("c"))
    w = _w(key, order)
    prods = centred.select(
        key, *[(F.col("c") * F.lag("c", k).over(w)).alias(f"p{k}") for k in range(max_lag + 1)]
    )
    sums = prods.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(f"p{k}").alias(f"s{k}") for k in range(max_lag + 1)]
    )
    items = F.array(
        *[F.struct(F.lit(k).alias("lag"), F.try_divide(F.col(f"s{k}"), F.col("s0")).alias("acf")) for k in range(max_lag + 1)]
    )
    long = sums.select(key, "n", F.inline(items)).filter(F.col("lag") < F.col("n"))
    prior = F.sum(F.when(F.col("lag") > 0, F.col("acf") * F.col("acf")).otherwise(F.lit(0.0))).over(
        _w(key, "lag").rowsBetween(Window.unboundedPreceding, -1)
    )
    band = F.when(F.col("lag") == 0, F.when(F.col("acf").isNotNull(), F.lit(0.0))).otherwise(
        1.96 * F.sqrt((1.0 + 2.0 * F.coalesce(prior, F.lit(0.0))) / F.col("n"))
    )
    return long.select(key, F.col("lag").cast("int"), "acf", F.when(F.col("acf").isNotNull(), band).alias("band"))


def durbin_levinson(r: np.ndarray) -> np.ndarray:
    """Partial autocorrelations from autocorrelations, one series per row.

    ``r`` has shape (series, lags + 1) with r[:, 0] = 1; rows may end in NaN.
    """
    n_rows, k1 = r.shape
    out = np.full((n_rows, k1), np.nan)
    out[:, 0] = 1.0
    phi = np.zeros((n_rows, k1))
    with np.errstate(divide="ignore", invalid="ignore"):
        for k in range(1, k1):
            if k == 1:
                pkk = r[:, 1]
            else:
                num = r[:, k] - np.einsum("ij,ij->i", phi[:, 1:k], r[:, k - 1:0:-1])
                den = 1.0 - np.einsum("ij,ij->i", phi[:, 1:k], r[:, 1:k])
                pkk = num / den
            new = phi.copy()
            new[:, k] = pkk
            if k > 1:
                new[:, 1:k] = phi[:, 1:k] - pkk[:, None] * phi[:, k - 1:0:-1]
            phi = new
            out[:, k] = pkk
    return out


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _pacf_udf(acfs: pd.Series) -> pd.Series:
    width = max((len(a) for a in acfs), default=1)
    mat = np.full((len(acfs), width), np.nan)
    for i, a in enumerate(acfs):
        vals = np.asarray(a, dtype="float64")
        mat[i, : len(vals)] = vals
    res = durbin_levinson(mat)
    return pd.Series([list(np.where(np.isfinite(row), row, np.nan)) for row in res])


def pacf(acf_table: DataFrame, series_n: DataFrame, max_lag: int = 30, key="unique_id") -> DataFrame:
    """Partial autocorrelation by Durbin-Levinson on each series' autocorrelations.

    Lags run to min(max_lag, n // 2 - 1); the band is 1.96 / sqrt(n).
    """
    ship_library(acf_table.sparkSession)
    arrays = acf_table.groupBy(key).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("lag", F.coalesce("acf", F.lit(float("nan"))).alias("acf")))),
                    lambda s: s["acf"]).alias("r"),
        F.max(F.col("acf").isNull().cast("int")).alias("constant"),
    )
    with_n = arrays.join(series_n, key).withColumn("vals", _pacf_udf("r"))
    top = F.least(F.lit(max_lag), F.floor(F.col("n") / 2).cast("int") - 1)
    exploded = with_n.select(key, "n", "constant", top.alias("top"), F.posexplode("vals").alias("lag", "pacf"))
    return exploded.filter(F.col("lag") <= F.col("top")).select(
        key,
        F.col("lag").cast("int"),
        F.when(F.col("constant") == 0, F.when(F.isnan("pacf"), None).otherwise(F.col("pacf"))).alias("pacf"),
        F.when(F.col("constant") == 0, F.when(F.col("lag") == 0, F.lit(0.0)).otherwise(1.96 / F.sqrt("n"))).alias("band"),
    )


def series_lengths(series: DataFrame, key="unique_id", y="y") -> DataFrame:
    return series.filter(F.col(y).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))


# ---------------------------------------------------------------- unit-root test

ADF_SCHEMA = T.StructType(
    [
        T.StructField("used_lag", T.IntegerType()),
        T.StructField("stat", T.DoubleType()),
        T.StructField("p_value", T.DoubleType()),
    ]
)


def _norm_cdf(x: float) -> float:
    return 0.5 * math.erfc(-x / math.sqrt(2.0))


def adf_p_value(tau: float) -> float:
    """MacKinnon (1994) approximate p-value of the constant-only Dickey-Fuller statistic."""
    if tau < -18.83:
        return 0.0
    if tau > 2.74:
        return 1.0
    if tau <= -1.61:
        return _norm_cdf(2.1659 + 1.4412 * tau + 0.038269 * tau * tau)
    return _norm_cdf(1.7339 + 0.93202 * tau - 0.12745 * tau**2 - 0.010368 * tau**3)


def _nested_rss(X: np.ndarray, target: np.ndarray, first: int) -> list[float]:
    """Residual sums of squares of the fits on the first ``first``, ``first`` + 1, ... columns of ``X``."""
    R = np.linalg.qr(np.column_stack([X, target]), mode="r")
    own = np.abs(np.diag(R)[:-1])
    if own.min() > 1e-9 * own.max():
        # What the columns left out, and the residual of all, add to the target.
        return np.cumsum(R[::-1, -1] ** 2)[::-1][first:].tolist()
    # Columns that depend on each other need a fit each.
    fits = [X[:, :k] @ np.linalg.lstsq(X[:, :k], target, rcond=None)[0] for k in range(first, X.shape[1] + 1)]
    return [float(np.sum((target - fit) ** 2)) for fit in fits]


def adf_statistic(y: np.ndarray, min_n: int = 10):
    """Augmented Dickey-Fuller t-ratio with the lag order chosen by AIC.

    Returns (used_lag, stat, p_value), all None for a short or constant series.
    """
    y = np.asarray(y, dtype="float64")
    n = len(y)
    if n < min_n or np.all(y == y[0]):
        return None, None, None
    # The t-ratio does not depend on level and unit, but the fit is exact only for values of a common size.
    y = (y - y.mean()) / y.std()
    max_lag = min(int(math.ceil(12.0 * (n / 100.0) ** 0.25)), n // 2 - 2)
    max_lag = max(max_lag, 0)
    dy = np.diff(y)

    def design(q, start):
        # rows t = start .. n-2 of dy (dy[t] = y[t+1] - y[t]); regressors: 1, y[t], dy[t-1..t-q]
        rows = np.arange(start, n - 1)
        cols = [np.ones(len(rows)), y[rows]]
        cols += [dy[rows - j] for j in range(1, q + 1)]
        return np.column_stack(cols), dy[rows]

    best_q, best_aic = 0, np.inf
    X, target = design(max_lag, max_lag)
    m = len(target)
    for q, rss in enumerate(_nested_rss(X, target, 2)):
        aic = m * math.log(rss / m) + 2 * (q + 2) if rss > 0 else -np.inf
        if aic < best_aic:
            best_q, best_aic = q, aic
    X, target = design(best_q, best_q)
    m, k = X.shape
    beta, *_ = np.linalg.lstsq(X, target, rcond=None)
    resid = target - X @ beta
    sigma2 = float(resid @ resid) / (m - k)
    cov = sigma2 * np.linalg.pinv(X.T @ X)
    se = math.sqrt(cov[1, 1]) if cov[1, 1] > 0 else float("nan")
    tau = float(beta[1] / se) if se and np.isfinite(se) else float("nan")
    if not np.isfinite(tau):
        return best_q, None, None
    return best_q, tau, adf_p_value(tau)


@F.pandas_udf(ADF_SCHEMA)
def _adf_udf(ys: pd.Series) -> pd.DataFrame:
    out = [adf_statistic(np.asarray(v, dtype="float64")) for v in ys]
    return pd.DataFrame(out, columns=["used_lag", "stat", "p_value"]).astype(
        {"used_lag": "Int32", "stat": "float64", "p_value": "float64"}
    )


def ordered_values(series: DataFrame, key="unique_id", order="ds", y="y") -> DataFrame:
    """Each series' non-null values as one array in time order (bounded by the number of weeks)."""
    return (
        series.filter(F.col(y).isNotNull())
        .groupBy(key)
        .agg(F.array_sort(F.collect_list(F.struct(order, y))).alias("pts"))
        .select(key, F.transform("pts", lambda p: p[y]).alias("values"))
    )


def adf_test(series: DataFrame, key="unique_id", order="ds", y="y") -> DataFrame:
    """ADF statistic and p-value per series."""
    ship_library(series.sparkSession)
    vals = ordered_values(series, key, order, y)
    return vals.select(key, F.size("values").cast("bigint").alias("n"), _adf_udf("values").alias("r")).select(
        key, "n", "r.used_lag", "r.stat", "r.p_value"
    )


# ---------------------------------------------------------------- decomposition


def seasonal_decompose(store_weeks: DataFrame, origin, period: int = 52, key="Store", order="Date",
                       y="Weekly_Sales") -> DataFrame:
    """Classical additive decomposition with a centred moving-average trend.

    Only series with at least two full seasons and no null value are
    decomposed.  Seasonality is the mean detrended value per phase, centred.
    """
    half = period // 2
    hist = store_weeks.filter(F.col(order) <= F.lit(as_date(origin))).select(key, order, y)
    ok = hist.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.count(y).alias("n_y")
    ).filter((F.col("n") >= 2 * period) & (F.col("n") == F.col("n_y"))).select(key)
    s = hist.join(ok, key, "left_semi")
    w = _w(key, order)
    inner = F.sum(y).over(w.rowsBetween(-(half - 1), half - 1))
    trend = (inner + 0.5 * (F.lag(y, half).over(w) + F.lead(y, half).over(w))) / float(period)
    rows = s.select(
        key, order, y, trend.alias("trend"), ((F.row_number().over(w) - 1) % period).alias("phase")
    )
    phase_means = rows.groupBy(key, "phase").agg(F.avg(F.col(y) - F.col("trend")).alias("pm"))
    centre = phase_means.groupBy(key).agg(F.avg("pm").alias("pm_mean"))
    seasonal = phase_means.join(centre, key).select(key, "phase", (F.col("pm") - F.col("pm_mean")).alias("seasonal"))
    return rows.join(seasonal, [key, "phase"]).select(
        key, order, y, "trend", "seasonal", (F.col(y) - F.col("trend") - F.col("seasonal")).alias("resid")
    )
