"""Comparing a Spark result with the same result computed by DuckDB SQL."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

TABLES = ("dept_sales", "store_covariates", "store_master", "forecast_runs")


def run_sql(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for c in df.columns:
        s = df[c].reset_index(drop=True)
        if pd.api.types.is_datetime64_any_dtype(s):
            s = pd.to_datetime(s, utc=True).dt.tz_localize(None)
        elif s.dtype == object and s.dropna().map(lambda v: hasattr(v, "isoformat")).all() and s.notna().any():
            s = pd.to_datetime(s, utc=True).dt.tz_localize(None)
        elif s.dtype == object and s.dropna().map(lambda v: isinstance(v, dict)).any():
            s = s.map(lambda v: repr(sorted(v.items())) if v is not None else None)
        elif s.dtype == object and s.dropna().map(lambda v: isinstance(v, (list, tuple, np.ndarray))).any():
            s = s.map(lambda v: tuple(np.nan if x is None else x for x in v) if v is not None else None)
        elif pd.api.types.is_bool_dtype(s) or (s.dtype == object and s.dropna().map(lambda v: isinstance(v, bool)).all() and s.notna().any()):
            s = s.astype("float64")
        elif pd.api.types.is_numeric_dtype(s):
            s = s.astype("float64")
        out[c] = s
    return out


def _sorted(df: pd.DataFrame, keys) -> pd.DataFrame:
    keys = list(keys) if keys else list(df.columns)
    tmp = df.copy()
    sort_cols = []
    for k in keys:
        if pd.api.types.is_float_dtype(tmp[k]):
            tmp["__" + k] = tmp[k].round(4)
            sort_cols.append("__" + k)
        elif tmp[k].map(lambda v: isinstance(v, tuple)).any():
            tmp["__" + k] = tmp[k].map(lambda v: repr([round(float(x), 4) for x in v]) if isinstance(v, tuple) else "")
            sort_cols.append("__" + k)
        else:
            tmp["__" + k] = tmp[k].astype(str)
            sort_cols.append("__" + k)
    tmp = tmp.sort_values(sort_cols, kind="mergesort").reset_index(drop=True)
    return tmp[list(df.columns)]


def assert_matches_sql(result, sql: str, data_dir: str, keys=None, rtol=1e-6, atol=1e-6):
    """The Spark result equals the SQL result: same columns, rows and values."""
    got = _normalise(result.toPandas())
    exp = _normalise(run_sql(sql, data_dir))
    assert list(got.columns) == list(exp.columns) or set(got.columns) == set(exp.columns), (
        list(got.columns),
        list(exp.columns),
    )
    exp = exp[list(got.columns)]
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    got, exp = _sorted(got, keys), _sorted(exp, keys)
    for c in got.columns:
        g, e = got[c], exp[c]
        if g.map(lambda v: isinstance(v, tuple)).any() or e.map(lambda v: isinstance(v, tuple)).any():
            for i, (a, b) in enumerate(zip(g, e)):
                if a is None or b is None:
                    assert a is None and b is None, f"column {c} row {i}: {a} vs {b}"
                    continue
                a = np.asarray(a, dtype="float64")
                b = np.asarray(b, dtype="float64")
                assert a.shape == b.shape and np.isclose(a, b, rtol=rtol, atol=atol, equal_nan=True).all(), (
                    f"column {c} row {i}"
                )
            continue
        if pd.api.types.is_float_dtype(g) or pd.api.types.is_float_dtype(e):
            g = g.astype("float64").to_numpy()
            e = e.astype("float64").to_numpy()
            ok = np.isclose(g, e, rtol=rtol, atol=atol, equal_nan=True)
            assert ok.all(), f"column {c}: first mismatch at row {int(np.argmin(ok))}: {g[~ok][:5]} vs {e[~ok][:5]}"
        else:
            gs = g.astype(str).where(g.notna(), None)
            es = e.astype(str).where(e.notna(), None)
            bad = [(a, b) for a, b in zip(gs, es) if a != b]
            assert not bad, f"column {c}: {bad[:5]}"
