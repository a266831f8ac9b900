"""Fitted transforms: standard scaling, Box-Cox, coordinate scaling and Gaussian back-projection.

Fits are global aggregates (one pass each, partial sums per task); the fitted values are a few
numbers that come to the driver and are applied back as literals.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHIFT = 1e-6


def standard_fit(df: DataFrame, cols) -> DataFrame:
    """``column, mean, std`` with the population deviation of each column (nulls ignored)."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"{c}__m"), F.stddev_pop(c).alias(f"{c}__s")]
    row = df.agg(*aggs)
    parts = [row.select(F.lit(c).alias("column"), F.col(f"{c}__m").alias("mean"), F.col(f"{c}__s").alias("std"))
             for c in cols]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def standard_transform(col: Column, mean: float, std: float) -> Column:
    return (col - mean) / std


def standard_inverse(col: Column, mean: float, std: float) -> Column:
    return col * std + mean


def boxcox(u: Column, lam: float) -> Column:
    return F.log(u) if lam == 0 else (F.pow(u, F.lit(lam)) - 1.0) / lam


def _boxcox_scores(values: DataFrame, lams) -> list[float]:
    """Profile log-likelihood ``(lam - 1) sum ln u - n/2 ln var(b(u))`` for each lambda, one pass.

    The logarithm of a value is taken once for all lambdas. A task returns counts, means and squared deviations only.
    """
    def merged(parts):
        n, logs, mean, dev = 0, 0.0, np.zeros(len(lams)), np.zeros(len(lams))
        for m, more_logs, more_mean, more_dev in parts:
            apart = np.asarray(more_mean) - mean
            mean = mean + apart * (m / (n + m))
            dev = dev + np.asarray(more_dev) + apart ** 2 * (n * m / (n + m))
            n, logs = n + m, logs + more_logs
        return n, logs, mean, dev

    def part(batch: pa.RecordBatch):
        x = np.log(batch.column("u").to_numpy(zero_copy_only=False))
        found = [x if lam == 0 else (np.exp(lam * x) - 1.0) / lam for lam in lams]
        return len(x), float(x.sum()), [b.mean() for b in found], [((b - b.mean()) ** 2).sum() for b in found]

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, logs, mean, dev = merged(part(batch) for batch in batches if batch.num_rows)
        if n:
            yield pa.RecordBatch.from_pylist([{"n": n, "logs": logs, "mean": mean.tolist(), "dev": dev.tolist()}])

    n, sl, _, dev = merged(values.mapInArrow(fold, "n long, logs double, mean array<double>, dev array<double>").collect())
    return [-math.inf if not v or v <= 0 else (lam - 1) * sl - n / 2.0 * math.log(v / n) for lam, v in zip(lams, dev)]


def boxcox_fit(df: DataFrame, value: str, tol: float = 1e-4, lo: float = -3.0, hi: float = 3.0,
               points: int = 25) -> dict:
    """Maximum-likelihood lambda on ``x + 1e-6`` (non-positive values excluded), mean and std.

    Each refinement scores a grid of lambdas in a single aggregate pass and narrows to the best
    cell, so reaching ``tol`` takes a handful of passes; an optimum at the edge widens the range.
    """
    values = df.select((F.col(value) + SHIFT).alias("u")).filter((F.col("u") > 0) & ~F.isnan("u"))
    for _ in range(40):
        lams = list(np.linspace(lo, hi, points))
        scores = _boxcox_scores(values, lams)
        k = int(np.argmax(scores))
        step = lams[1] - lams[0]
        if k == 0 or k == points - 1:
            width = hi - lo
            lo, hi = (lo - width, lams[1]) if k == 0 else (lams[-2], hi + width)
            continue
        lo, hi = lams[k] - step, lams[k] + step
        if step < tol:
            break
    lam = float(lams[k])
    stats = values.agg(F.avg(boxcox(F.col("u"), lam)).alias("m"), F.stddev_pop(boxcox(F.col("u"), lam)).alias("s")).first()
    return {"lambda": lam, "mean": float(stats["m"]), "std": float(stats["s"])}


def boxcox_transform(col: Column, p: dict) -> Column:
    """``(b(x + 1e-6) - mean) / std``; null where the shifted value is not positive."""
    u = col + SHIFT
    return F.when(u > 0, (boxcox(u, p["lambda"]) - p["mean"]) / p["std"])


def boxcox_inverse(z: Column, p: dict) -> Column:
    """``(lambda (z std + mean) + 1)^(1/lambda)``, or ``exp`` at 0; null outside the domain.

    The 1e-6 shift is not removed, so the inverse returns ``x + 1e-6``.
    """
    y = z * p["std"] + p["mean"]
    lam = p["lambda"]
    if lam == 0:
        return F.exp(y)
    base = lam * y + 1.0
    out = F.pow(base, F.lit(1.0 / lam))
    return F.when((base > 0) & ~F.isnan(out), out)


def unscale_gaussian(mu: Column, sigma: Column, p: dict, kind: str = "boxcox") -> tuple[Column, Column]:
    """``(mu, sigma)`` from a scaled space back to kWh.

    Box-Cox: ``mu' = inv(mu)``, ``sigma' = (inv(mu + sigma) - inv(mu - sigma)) / 2``.
    Standard scaling: ``mu' = mu std + mean``, ``sigma' = std sigma``.
    """
    if kind == "standard":
        return mu * p["std"] + p["mean"], sigma * p["std"]
    return boxcox_inverse(mu, p), (boxcox_inverse(mu + sigma, p) - boxcox_inverse(mu - sigma, p)) / 2.0


def latlon_fit(centroids: DataFrame, withheld_ids: DataFrame) -> DataFrame:
    """Centre: mean of the regional means; scale: mean of the regional sample deviations."""
    kept = centroids.join(withheld_ids.select("puma_id"), "puma_id", "left_anti")
    reg = kept.groupBy("census_region").agg(
        F.avg("latitude").alias("lat_m"), F.stddev_samp("latitude").alias("lat_s"),
        F.avg("longitude").alias("lon_m"), F.stddev_samp("longitude").alias("lon_s"))
    agg = reg.agg(F.avg("lat_m").alias("a"), F.avg("lat_s").alias("b"), F.avg("lon_m").alias("c"), F.avg("lon_s").alias("d"))
    return (agg.select(F.lit("latitude").alias("coordinate"), F.col("a").alias("centre"), F.col("b").alias("scale"))
            .unionByName(agg.select(F.lit("longitude").alias("coordinate"), F.col("c").alias("centre"),
                                    F.col("d").alias("scale"))))
