"""Forecasters producing the long ``forecasts`` layout: one row per window and step.

Persistence models are column expressions over lags of the hourly series, so they run in the JVM
with no window arrays. The linear models are fitted in closed form from Gram matrices that each
task builds with NumPy over Arrow batches; only the fixed-size sums (features x features) are
shuffled and brought to the driver, never the windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcast.functions.hashing import xxh64_int
from loadcast.operators import windows as wn
from loadcast.operators.series import SEGMENT

DAY = 24
WEEK = 168
SIGMA_FLOOR = 0.001


# ---------------------------------------------------------------------------------------------
# Persistence
# ---------------------------------------------------------------------------------------------

def persistence_frame(series: DataFrame, keys=SEGMENT, order: str = "hour", value: str = "load",
                      horizon: int = wn.HORIZON) -> DataFrame:
    """Window targets with the seven same-hour context values as ``lag_24`` .. ``lag_168``.

    Requires ``horizon <= 24`` so that the day-old value always lies in the context.
    """
    if horizon > DAY:
        raise ValueError("persistence forecasts need a horizon of at most 24 hours")
    return wn.window_targets(series, keys, order, value, horizon=horizon,
                             lags=tuple(range(DAY, WEEK + 1, DAY)))


def previous_day(frame: DataFrame) -> DataFrame:
    """Same hour one day earlier: context position 144 + step."""
    return frame.withColumn("y_hat", F.col(f"lag_{DAY}"))


def previous_week(frame: DataFrame) -> DataFrame:
    """Same hour one week earlier: context position step."""
    return frame.withColumn("y_hat", F.col(f"lag_{WEEK}"))


def ensemble_moments(frame: DataFrame) -> tuple[Column, Column]:
    """Mean and floored sample deviation of the seven same-hour context values."""
    xs = [F.col(f"lag_{k}") for k in range(DAY, WEEK + 1, DAY)]
    mu = sum(xs[1:], xs[0]) / len(xs)
    ss = sum([(x - mu) * (x - mu) for x in xs[1:]], (xs[0] - mu) * (xs[0] - mu))
    sd = F.sqrt(ss / (len(xs) - 1))
    return mu, F.when(sd.isNotNull(), F.greatest(sd, F.lit(SIGMA_FLOOR)))


def persistence_ensemble(frame: DataFrame) -> DataFrame:
    """Gaussian from the same hour of the seven context days; ``y_hat = mu``."""
    mu, sigma = ensemble_moments(frame)
    return frame.withColumn("mu", mu).withColumn("sigma", sigma).withColumn("y_hat", F.col("mu"))


def persistence_models(frame: DataFrame, keys=("building_id",)) -> DataFrame:
    """All three persistence models stacked into the ``forecasts`` layout with a ``model`` column.

    The three forecasts of a row come from one array, so the series are read and windowed once.
    """
    mu, sigma = ensemble_moments(frame)
    base = [*keys, "origin_ts", "step", "y"]
    nul = F.lit(None).cast("double")

    def model(name: str, y_hat: Column, mu: Column, sigma: Column) -> Column:
        return F.struct(F.lit(name).alias("model"), y_hat.alias("y_hat"), mu.alias("mu"), sigma.alias("sigma"))

    models = F.array(model("persist_day", F.col(f"lag_{DAY}"), nul, nul), model("persist_week", F.col(f"lag_{WEEK}"), nul, nul),
                     model("gauss_avg", mu, mu, sigma))
    rows = frame.select(*base, F.explode(models).alias("_m"))
    return rows.select("_m.model", *base, "_m.y_hat", "_m.mu", "_m.sigma")


def last_week(series: DataFrame) -> DataFrame:
    """``(building_id, last, loads)`` of the buildings with at least a week from first to last hour.

    ``loads`` maps hours before the last one to the load then. Each building-year is cut to its last week
    before the years of a building meet.
    """
    newest = F.slice(F.sort_array(F.collect_list(F.struct("hour", "load")), asc=False), 1, WEEK)
    years = series.groupBy(*SEGMENT).agg(F.min("hour").alias("first"), F.max("hour").alias("last"), newest.alias("tail"))
    whole = years.groupBy("building_id").agg(F.min("first").alias("first"), F.max("last").alias("last"),
                                             F.flatten(F.collect_list("tail")).alias("tail"))

    def back(x: Column) -> Column:
        hours = F.datediff(F.col("last"), x["hour"]) * 24 + F.hour("last") - F.hour(x["hour"])
        return F.struct(hours.alias("back"), x["load"].alias("load"))

    return (whole.filter(F.col("first") <= F.timestamp_add("HOUR", F.lit(1 - WEEK), F.col("last")))
            .select("building_id", "last", F.map_from_entries(F.transform("tail", back)).alias("loads")))


def best_persistence(scores: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """``(building_id, model)``: each building's persistence model with the lowest ``value``; near-ties go to the simplest."""
    names = ("persist_day", "persist_week", "gauss_avg")
    wide = scores.groupBy("building_id").agg(*[F.min(F.when(F.col("model") == m, F.col("value"))).alias(m) for m in names])
    near = F.least(*names) + tolerance
    return wide.select("building_id", F.when(F.col(names[0]) <= near, names[0]).when(F.col(names[1]) <= near, names[1])
                       .otherwise(names[2]).alias("model"))


def next_day(recent: DataFrame, models: DataFrame) -> DataFrame:
    """The 24 hours after each building's last one, forecast by its model; hours without a load count as 0."""
    steps = recent.join(models, "building_id", "left").withColumn("model", F.coalesce("model", F.lit("gauss_avg"))).withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.lit(DAY - 1))))
    same_hour = [F.coalesce(F.try_element_at("loads", F.lit(DAY * day - 1) - F.col("step")), F.lit(0.0)) for day in range(1, 8)]
    y_hat = (F.when(F.col("model") == "persist_day", same_hour[0]).when(F.col("model") == "persist_week", same_hour[-1])
             .otherwise(sum(same_hour[1:], same_hour[0]) / len(same_hour)))
    return steps.select("building_id", "step", F.timestamp_add("HOUR", F.col("step") + 1, F.col("last")).alias("hour"), "model",
                        y_hat.alias("y_hat"))


# ---------------------------------------------------------------------------------------------
# Linear maps fitted in closed form
# ---------------------------------------------------------------------------------------------

def _stack(col: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, dtype=np.float64) for v in col.to_numpy()])


def gram_sums(windows: DataFrame, features: str, target: str, n_features: int, n_targets: int):
    """X'X and X'Y of ``[1, features]`` against ``target`` summed over all windows.

    Each task folds its Arrow batches into one pair of matrices; the cells are then summed by a
    grouped aggregate, so the shuffle carries one small matrix per task whatever the data size.
    """
    d = n_features + 1

    def fold(batches):
        xtx = np.zeros((d, d))
        xty = np.zeros((d, n_targets))
        n = 0
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.hstack([np.ones((len(pdf), 1)), _stack(pdf[features])])
            y = _stack(pdf[target])
            xtx += x.T @ x
            xty += x.T @ y
            n += len(pdf)
        if n:
            rows = np.hstack([xtx, xty])
            yield pd.DataFrame({"i": np.repeat(np.arange(d), rows.shape[1]),
                                "j": np.tile(np.arange(rows.shape[1]), d),
                                "v": rows.ravel()})

    cells = (windows.select(features, target)
             .mapInPandas(fold, "i int, j int, v double")
             .groupBy("i", "j").agg(F.sum("v").alias("v")))
    m = np.zeros((d, d + n_targets))
    for r in cells.collect():
        m[r["i"], r["j"]] = r["v"]
    return m[:, :d], m[:, d:]


def fit_ridge(windows: DataFrame, features: str = "context", target: str = "target",
              n_features: int = wn.CONTEXT, n_targets: int = wn.HORIZON, ridge: float = 1.0) -> np.ndarray:
    """Weights ``B`` (bias row first) minimising ``sum ||y - W x - b||^2 + ridge ||W||^2``.

    The bias is not penalised. Returns a ``(n_features + 1, n_targets)`` array.
    """
    xtx, xty = gram_sums(windows, features, target, n_features, n_targets)
    pen = np.eye(n_features + 1) * ridge
    pen[0, 0] = 0.0
    return np.linalg.solve(xtx + pen, xty)


def predict_linear(windows: DataFrame, weights: np.ndarray, keys=("building_id",), features: str = "context",
                   target: str | None = "target") -> DataFrame:
    """Long forecasts ``keys, origin_ts, step, y, y_hat`` of ``[1, x] @ weights`` per window."""
    w = np.asarray(weights, dtype=np.float64)
    h = w.shape[1]
    key_cols = list(keys)

    def apply(batches):
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = _stack(pdf[features])
            yh = x @ w[1:] + w[0]
            out = {k: np.repeat(pdf[k].to_numpy(), h) for k in key_cols + ["origin_ts"]}
            out["step"] = np.tile(np.arange(h, dtype=np.int32), len(pdf))
            out["y"] = _stack(pdf[target]).ravel() if target else np.full(len(pdf) * h, np.nan)
            out["y_hat"] = yh.ravel()
            yield pd.DataFrame(out)

    types = dict(windows.dtypes)
    schema = ", ".join([f"{k} {types[k]}" for k in key_cols] +
                       ["origin_ts timestamp_ntz", "step int", "y double", "y_hat double"])
    cols = key_cols + ["origin_ts", features] + ([target] if target else [])
    return windows.select(*cols).mapInPandas(apply, schema)


def with_decomposition_features(windows: DataFrame, kernel: int = 25) -> DataFrame:
    """Adds ``features``: the trend followed by the remainder of each context (twice its length)."""
    d = wn.decompose(windows, kernel)
    return d.withColumn("features", F.concat("trend", "seasonal"))


# ---------------------------------------------------------------------------------------------
# Stored distributions: decoding and sampling
# ---------------------------------------------------------------------------------------------

def softmax_denominator(logits: Column, scale: float = 1.0) -> tuple[Column, Column]:
    """``max(logits)/scale`` and the sum of ``exp(l/scale - max)``, both JVM-side."""
    m = F.array_max(logits) / scale
    z = F.aggregate(logits, F.lit(0.0), lambda a, x: a + F.exp(x / scale - m))
    return m, z


def decode_tokens(forecasts: DataFrame, token_values: list[float], logits: str = "logits") -> DataFrame:
    """Arg-max token (smallest index on ties), its centroid value and its softmax probability."""
    lg = F.col(logits)
    m, z = softmax_denominator(lg)
    token = (F.array_position(lg, F.array_max(lg)) - 1).cast("int")
    values = F.array(*[F.lit(float(v)) for v in token_values])
    return (forecasts.withColumn("token", token)
            .withColumn("y_hat_decoded", F.get(values, F.col("token")))
            .withColumn("p", F.lit(1.0) / z))


def decode_gaussian(forecasts: DataFrame, mu: str = "mu", raw: str = "raw_sigma") -> DataFrame:
    """A Gaussian head's raw outputs to a forecast: ``y_hat = mu``, ``sigma = softplus(raw)``."""
    r = F.col(raw)
    softplus = F.when(r > 30.0, r).otherwise(F.log1p(F.exp(r)))
    return forecasts.withColumn("sigma", softplus).withColumn("y_hat", F.col(mu))


#: Draws that a task holds at a time.
DRAWN_AT_ONCE = 500_000


def _uniforms(seeds: np.ndarray, n: int) -> np.ndarray:
    """``n`` uniforms in (0, 1) for each seed, from the hashes of the draw numbers."""
    return ((xxh64_int(seeds[:, None], np.arange(n)[None, :]) >> np.uint64(11)).astype(float) + 0.5) / float(2 ** 53)


def _token_draws(logits: np.ndarray, uniforms: np.ndarray, values: np.ndarray, temperature: float) -> np.ndarray:
    """Inverse CDF: for each uniform the value of the first token whose cumulative probability reaches it."""
    scaled = logits / temperature
    weights = np.exp(scaled - scaled.max())
    reached = np.searchsorted(np.cumsum(weights / np.cumsum(weights)[-1]), uniforms)
    return values[np.minimum(np.minimum(reached, len(logits) - 1), len(values) - 1)]


def sample_draws(forecasts: DataFrame, n: int, token_values: list[float], temperature: float = 1.0,
                 seed: int = 0, key=("model", "building_id", "origin_ts", "step")) -> DataFrame:
    """``n`` draws per row: Normal(mu, sigma) where ``mu`` is set, else a token from
    ``softmax(logits / temperature)`` mapped to its centroid value.

    Draws come from seeded hashes of the row key and draw number, so they do not depend on
    partitioning or on which executor runs the task. All draws of a row are made at once, and only then
    become rows of their own. A row without a distribution has null draws, as has a token without a value.
    """
    values = np.append(np.asarray(token_values, float), np.nan)

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = max(DRAWN_AT_ONCE // n, 1)
        for batch in (b.slice(at, rows) for b in batches for at in range(0, b.num_rows, rows)):
            mu, sigma = (batch.column(c).to_numpy(zero_copy_only=False).astype(float) for c in ("mu", "sigma"))
            normal = batch.column("mu").is_valid().to_numpy(zero_copy_only=False)
            known = normal & batch.column("sigma").is_valid().to_numpy(zero_copy_only=False)
            first, second = (batch.column(c).to_numpy().view(np.uint64) for c in ("_a", "_b"))
            u = _uniforms(first, n)
            out, missing = np.zeros(u.shape), np.ones(u.shape, bool)
            out[known] = mu[known, None] + sigma[known, None] * np.sqrt(-2.0 * np.log(u[known])) * np.cos(
                2.0 * np.pi * _uniforms(second[known], n))
            missing[known] = False
            logits = batch.column("logits")
            for i in np.flatnonzero(~normal & logits.is_valid().to_numpy(zero_copy_only=False)):
                row = logits[i].values.to_numpy(zero_copy_only=False).astype(float)
                if len(row):
                    out[i] = _token_draws(row, u[i], values, temperature)
                    missing[i] = np.isnan(out[i])
            draws = pa.ListArray.from_arrays(pa.array(np.arange(len(out) + 1, dtype=np.int32) * n), pa.array(out.ravel(), mask=missing.ravel()))
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in key), draws], [*key, "draws"])

    types = dict(forecasts.dtypes)
    seeds = [F.xxhash64(F.lit(seed), F.lit(salt), *key).alias(f"_{salt}") for salt in "ab"]
    drawn = forecasts.select(*key, "mu", "sigma", "logits", *seeds).mapInArrow(
        draw, ", ".join(f"`{k}` {types[k]}" for k in key) + ", draws array<double>")
    return drawn.select(*key, F.posexplode("draws").alias("draw", "value"))


def persistence_from_windows(windows: DataFrame, keys=("building_id",)) -> DataFrame:
    """The three persistence models computed from window arrays (for windows that cross gaps).

    Same forecasts as ``persistence_models``: context position ``144 + step`` (one day back),
    ``step`` (one week back) and the Gaussian of positions ``step + 24k``.
    """
    steps = windows.select(*keys, "origin_ts", "context", F.posexplode("target").alias("step", "y"))
    c = F.col("context")
    frame = steps.select(*keys, "origin_ts", F.col("step").cast("int").alias("step"), "y",
                         *[F.get(c, F.col("step") + (WEEK - k)).alias(f"lag_{k}") for k in range(DAY, WEEK + 1, DAY)])
    return persistence_models(frame, keys)


def fine_tune_per_series(windows: DataFrame, start: np.ndarray, key: str = "building_id", epochs: int = 50,
                         patience: int = 2, shrink: float = 1.0) -> DataFrame:
    """Per series, tunes a copy of the pooled linear map on its own training windows.

    Gradient descent on the mean squared error plus ``shrink * ||B - B0||^2`` (pulling toward the
    starting weights), with a step size from the curvature of the series' own data. Training
    stops once the validation loss has not improved for ``patience`` epochs and the best weights
    are kept. Each group holds one building's windows, which the calendar bounds (a few hundred).
    Returns the test forecasts ``key, origin_ts, step, y, y_hat``.
    """
    b0 = np.asarray(start, dtype=np.float64)
    h = b0.shape[1]
    key_type = dict(windows.dtypes)[key]

    def tune(pdf: pd.DataFrame) -> pd.DataFrame:
        parts = {s: pdf[pdf["split"] == s] for s in ("train", "validation", "test")}
        test = parts["test"]
        if len(test) == 0:
            return pd.DataFrame(columns=[key, "origin_ts", "step", "y", "y_hat"])

        def xy(d):
            if len(d) == 0:
                return np.zeros((0, b0.shape[0])), np.zeros((0, h))
            return np.hstack([np.ones((len(d), 1)), _stack(d["context"])]), _stack(d["target"])

        xt, yt = xy(parts["train"])
        xv, yv = xy(parts["validation"])
        b = b0.copy()
        if len(xt):
            curv = np.linalg.eigvalsh(xt.T @ xt / len(xt)).max() + shrink
            lr = 1.0 / max(curv, 1e-12)
            best, best_loss, bad = b.copy(), np.inf, 0
            for _ in range(epochs):
                grad = xt.T @ (xt @ b - yt) / len(xt) + shrink * (b - b0)
                b = b - lr * grad
                loss = float(((xv @ b - yv) ** 2).mean()) if len(xv) else float(((xt @ b - yt) ** 2).mean())
                if loss < best_loss - 1e-12:
                    best, best_loss, bad = b.copy(), loss, 0
                else:
                    bad += 1
                    if bad > patience:
                        break
            b = best
        x, y = xy(test)
        yh = x @ b
        return pd.DataFrame({key: np.repeat(test[key].to_numpy(), h), "origin_ts": np.repeat(test["origin_ts"].to_numpy(), h),
                             "step": np.tile(np.arange(h, dtype=np.int32), len(test)), "y": y.ravel(), "y_hat": yh.ravel()})

    schema = f"{key} {key_type}, origin_ts timestamp_ntz, step int, y double, y_hat double"
    return windows.select(key, "split", "origin_ts", "context", "target").groupBy(key).applyInPandas(tune, schema)


def predict_with(windows: DataFrame, predictor, keys=("building_id",), horizon: int = 24) -> DataFrame:
    """Runs a user's model over every window; the model never sees the target.

    ``predictor`` maps a pandas frame with the key columns, ``origin_ts`` and ``context`` (one
    array per row) to an array of shape ``(rows, horizon)``. It is called once per Arrow batch,
    inside the executors; the targets are attached after the call for scoring.
    """
    key_cols = list(keys)

    def apply(batches):
        for pdf in batches:
            if len(pdf) == 0:
                continue
            visible = pdf[key_cols + ["origin_ts", "context"]]
            yh = np.asarray(predictor(visible), dtype=np.float64).reshape(len(pdf), horizon)
            out = {k: np.repeat(pdf[k].to_numpy(), horizon) for k in key_cols + ["origin_ts"]}
            out["step"] = np.tile(np.arange(horizon, dtype=np.int32), len(pdf))
            out["y"] = _stack(pdf["target"]).ravel()
            out["y_hat"] = yh.ravel()
            yield pd.DataFrame(out)

    types = dict(windows.dtypes)
    schema = ", ".join([f"{k} {types[k]}" for k in key_cols] +
                       ["origin_ts timestamp_ntz", "step int", "y double", "y_hat double"])
    return windows.select(*key_cols, "origin_ts", "context", "target").mapInPandas(apply, schema)
