"""One linear forecaster per building, or per any other key, solved where its Gram matrix is summed."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcast.operators.windows import CONTEXT, HORIZON


def key_runs(batches: Iterator[pd.DataFrame], key: str) -> Iterator[tuple[object, pd.DataFrame]]:
    """Neighbouring rows with the same key, piece by piece as they arrive."""
    for batch in batches:
        cuts = np.flatnonzero(batch[key].ne(batch[key].shift()).to_numpy())
        for start, stop in zip(cuts, [*cuts[1:], len(batch)]):
            yield batch[key].iat[start], batch.iloc[start:stop]


def stacked(values: pd.Series) -> np.ndarray:
    return np.stack(values.to_numpy()).astype(float)


def keyed_ridge(windows: DataFrame, key: str, features: str = "context", target: str = "target", n_features: int = CONTEXT,
                n_targets: int = HORIZON, ridge: float = 1.0, relative: float = 0.0) -> DataFrame:
    """``(key, weights)``: the ridge solution of each key's windows, as the rows of a ``(1 + features, targets)`` matrix.

    The first row is the bias, which is not penalised. The penalty of the others is ``ridge`` plus ``relative`` times the mean
    sum of squares of a feature, so that it can follow a building's size and history. A task sums what it has of a key into one matrix before anything
    moves. The matrices of a key then pass one by one, so neither a key with many windows nor many keys fill
    memory. Windows without a key are left out.
    """
    d = n_features + 1
    kind = dict(windows.dtypes)[key]

    def total(runs, gram) -> Iterator[tuple[object, np.ndarray]]:
        last, held = None, None
        for value, rows in runs:
            if held is not None and value != last:
                yield last, held
                held = None
            last, held = value, gram(rows) if held is None else held + gram(rows)
        if held is not None:
            yield last, held

    def gram(rows: pd.DataFrame) -> np.ndarray:
        x = np.hstack([np.ones((len(rows), 1)), stacked(rows[features])])
        return x.T @ np.hstack([x, stacked(rows[target])])

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for value, m in total(key_runs(batches, key), gram):
            yield pd.DataFrame({key: [value], "gram": [m.tobytes()]})

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = lambda rows: sum(np.frombuffer(m).reshape(d, d + n_targets) for m in rows["gram"])
        for value, m in total(key_runs(batches, key), parts):
            penalty = np.full(d, ridge + relative * np.trace(m[1:, 1:d]) / n_features)
            penalty[0] = 0
            yield pd.DataFrame({key: [value], "weights": [np.linalg.solve(m[:, :d] + np.diag(penalty), m[:, d:]).ravel()]})

    grams = windows.where(F.col(key).isNotNull()).select(key, features, target).mapInPandas(fold, f"{key} {kind}, gram binary")
    return grams.repartition(key).sortWithinPartitions(key).mapInPandas(solve, f"{key} {kind}, weights array<double>")


def predict_keyed(windows: DataFrame, weights: DataFrame, key: str, features: str = "context", horizon: int = HORIZON) -> DataFrame:
    """``key, origin_ts, step, y, y_hat``: every window forecast by its own key's ``weights``.

    Weights and windows travel in one stream, a key's weights before its windows, so each set of weights
    moves once and not with every window. Windows of a key without weights give no rows.
    """
    types = dict(windows.dtypes)
    kept = (key, "building_id", "origin_ts") if key != "building_id" else (key, "origin_ts")

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, w = None, None
        for value, rows in key_runs(batches, key):
            if value != last:
                last, w = value, None
            if rows["weights"].iat[0] is not None:
                w = np.asarray(rows["weights"].iat[0]).reshape(-1, horizon)
                rows = rows.iloc[1:]
            if w is not None and len(rows):
                yield rows[[*kept, "target"]].assign(forecast=list(stacked(rows[features]) @ w[1:] + w[0]))

    rows = windows.select(*kept, "target", features).unionByName(weights, allowMissingColumns=True)
    order = F.col("weights").isNull()
    schema = ", ".join(f"{c} {types[c]}" for c in (*kept, "target")) + ", forecast array<double>"
    found = rows.repartition(key).sortWithinPartitions(key, order).mapInPandas(predict, schema)
    steps = F.posexplode(F.arrays_zip(F.col("target").alias("y"), F.col("forecast").alias("y_hat"))).alias("step", "_v")
    return found.select(*kept, steps).select(*kept, "step", "_v.y", "_v.y_hat")
