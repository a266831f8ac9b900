"""Linear forecasters per key against NumPy's solution for each key alone."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from loadcast.operators.keyed_linear import keyed_ridge, predict_keyed

T0 = dt.datetime(2018, 1, 1)
SCHEMA = "building_id long, site string, origin_ts timestamp_ntz, context array<double>, target array<double>"


@pytest.fixture(scope="module")
def windows(spark):
    """Random windows; one building has far more than the others, one has no site."""
    rng = np.random.default_rng(3)
    rows = []
    for building, n in ((1, 400), (2, 30), (3, 1), (4, 12)):
        true = rng.normal(size=(6, 2))
        for k in range(n):
            x = rng.normal(size=5)
            rows.append((building, {1: "a", 2: "b", 3: "b"}.get(building), T0 + dt.timedelta(days=k), x.tolist(), (true[0] + x @ true[1:]).tolist()))
    return spark.createDataFrame(rows, SCHEMA).repartition(7), rows


@pytest.mark.parametrize("key", ["building_id", "site"])
def test_weights_and_forecasts_equal_numpy_per_key(spark, windows, key):
    df, rows = windows
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 9)
    try:
        weights = keyed_ridge(df, key, n_features=5, n_targets=2, ridge=0.5, relative=0.1)
        solved = {r[0]: np.reshape(r["weights"], (6, 2)) for r in weights.collect()}
        found = {(r["building_id"], r["origin_ts"], r["step"]): r["y_hat"] for r in predict_keyed(df, weights, key, horizon=2).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    at = 0 if key == "building_id" else 1
    assert set(solved) == {r[at] for r in rows} - {None}
    for value, w in solved.items():
        own = [r for r in rows if r[at] == value]
        x, y = np.array([[1.0, *r[3]] for r in own]), np.array([r[4] for r in own])
        penalty = 0.5 + 0.1 * np.mean(np.sum(x[:, 1:] ** 2, axis=0))
        want = np.linalg.solve(x.T @ x + penalty * np.diag([0, 1, 1, 1, 1, 1]), x.T @ y)
        assert np.allclose(w, want)
        for r, forecast in zip(own, x @ want):
            assert [found[r[0], r[2], 0], found[r[0], r[2], 1]] == pytest.approx(forecast.tolist())
    assert len(found) == 2 * sum(r[at] is not None for r in rows)
