"""Statistics checked against direct NumPy computations on planted series."""

from __future__ import annotations

import datetime as dt

import numpy as np

from weekcast.operators import diagnostics as dg


def _series(spark, values, uid="s"):
    start = dt.date(2020, 1, 3)
    rows = [(uid, start + dt.timedelta(days=7 * i), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "unique_id string, ds date, y double")


def test_pacf_matches_yule_walker(spark):
    rng = np.random.default_rng(1)
    y = np.zeros(1000)
    for t in range(1, 1000):
        y[t] = 0.7 * y[t - 1] + rng.normal()
    s = _series(spark, y)
    ac = dg.acf(s, 30)
    pac = {r["lag"]: r["pacf"] for r in dg.pacf(ac, dg.series_lengths(s), 30).collect()}
    r = np.array([v for _k, v in sorted((x["lag"], x["acf"]) for x in ac.collect())])
    for k in (1, 2, 5):
        R = np.array([[r[abs(i - j)] for j in range(k)] for i in range(k)])
        phi = np.linalg.solve(R, r[1 : k + 1])
        assert np.isclose(pac[k], phi[-1], atol=1e-9)
    assert abs(pac[1] - 0.7) < 0.1 and abs(pac[2]) < 0.2


def test_adf_separates_noise_from_random_walk(spark):
    rng = np.random.default_rng(7)
    noise = rng.normal(size=160)
    walk = np.cumsum(rng.normal(size=160))
    out = {r["unique_id"]: r for r in dg.adf_test(_series(spark, noise, "noise").unionByName(_series(spark, walk, "walk"))).collect()}
    assert out["noise"]["p_value"] < 0.01
    assert out["walk"]["p_value"] > 0.05
    const = dg.adf_test(_series(spark, [3.0] * 50, "c")).first()
    assert const["stat"] is None and const["p_value"] is None


def _least_error_start(error):
    """The start with the least error: the error is quadratic, so its curvature comes from a few evaluations."""
    unit, zero = np.eye(6) * 10, np.zeros(6)
    slope = np.array([(error(u) - error(-u)) / 20 for u in unit])
    bend = np.array([[(error(a + b) - error(a) - error(b) + error(zero)) / 100 for b in unit] for a in unit])
    return -np.linalg.solve(bend, slope)


def test_unit_root_lag_orders_share_one_factorisation(monkeypatch):
    rng = np.random.default_rng(4)
    X, y = rng.normal(size=(140, 15)), rng.normal(size=140)
    expected = [((y - X[:, :k] @ np.linalg.lstsq(X[:, :k], y, rcond=None)[0]) ** 2).sum() for k in range(2, 16)]
    twice = np.column_stack([X[:, :4], X[:, 3]])
    assert np.allclose(dg._nested_rss(twice, y, 2), [*expected[:3], expected[2]])
    solve, calls = np.linalg.lstsq, []
    monkeypatch.setattr(np.linalg, "lstsq", lambda *given, **kw: calls.append(1) or solve(*given, **kw))
    assert np.allclose(dg._nested_rss(X, y, 2), expected)
    dg.adf_statistic(np.cumsum(y))
    assert len(calls) == 1


def test_unit_root_statistic_does_not_depend_on_the_unit():
    rng = np.random.default_rng(8)
    y = 50 + np.convolve(rng.normal(size=160), np.ones(4), "valid")
    lag, stat, p = dg.adf_statistic(y)
    assert dg.adf_statistic(y * 1e7)[0] == lag
    assert np.allclose(dg.adf_statistic(y * 1e7)[1:], (stat, p))


def test_constant_series_has_no_autocorrelation(spark):
    rows = spark.createDataFrame([("a", n, 0.1) for n in range(15)], "unique_id string, ds int, y double")
    assert {r["acf"] for r in dg.acf(rows, 3).collect()} == {None}
