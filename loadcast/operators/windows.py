"""Day-ahead windows: context and target positions within each series segment.

Two forms are offered. ``window_targets`` keeps the long layout (one row per window and step)
and needs no arrays, which is what persistence models and metrics use; every hour is read once.
``sliding_windows`` materializes ``context`` and ``target`` arrays for models that consume whole
windows. It builds one sorted array per segment (bounded by the calendar: at most 8,784 hours) and
slices it, so no row is copied through a 192-row window frame.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadcast.operators.series import SEGMENT

CONTEXT = 168
HORIZON = 24
STRIDE = 24


def window_count(n, context: int = CONTEXT, horizon: int = HORIZON, stride: int = STRIDE):
    """Windows in a segment of ``n`` rows: ``max(0, (n - context - horizon) // stride)``."""
    return F.greatest(F.floor((n - context - horizon) / stride), F.lit(0)).cast("int")


def segment_arrays(df: DataFrame, keys=SEGMENT, order: str = "hour", values=("load",)) -> DataFrame:
    """One row per segment with ``_s``, its rows as structs sorted by ``order``."""
    return df.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(order, *values))).alias("_s"))


def _field(name: str):
    """Lambda picking one struct field, for ``F.transform``."""
    def pick(x):
        return x[name]
    return pick


def sliding_windows(df: DataFrame, keys=SEGMENT, order: str = "hour", value: str = "load",
                    context: int = CONTEXT, horizon: int = HORIZON, stride: int = STRIDE,
                    extra=()) -> DataFrame:
    """One row per window: ``keys``, ``origin_ts``, ``context`` and ``target`` arrays.

    Window i of a segment of n rows has origin position ``context + stride*i``; there are
    ``max(0, (n - context - horizon) // stride)`` of them, so windows never leave the segment.
    ``extra`` names further per-row columns to slice alongside (same positions as the load).
    """
    seg = segment_arrays(df, keys, order, (value, *extra))
    n = F.size("_s")
    count = window_count(n, context, horizon, stride)
    seg = seg.withColumn("_i", F.explode(F.when(count > 0, F.sequence(F.lit(0), count - 1))
                                         .otherwise(F.array().cast("array<int>"))))
    origin = F.lit(context) + F.lit(stride) * F.col("_i")
    ctx = F.slice("_s", origin - context + 1, F.lit(context))
    tgt = F.slice("_s", origin + 1, F.lit(horizon))
    cols = [F.transform(ctx, lambda x: x[value]).alias("context"),
            F.transform(tgt, lambda x: x[value]).alias("target")]
    for e in extra:
        cols.append(F.transform(F.slice("_s", origin - context + 1, F.lit(context + horizon)),
                                _field(e)).alias(e))
    return seg.select(*keys, F.get("_s", origin)[order].alias("origin_ts"), *cols)


def window_targets(df: DataFrame, keys=SEGMENT, order: str = "hour", value: str = "load",
                   context: int = CONTEXT, horizon: int = HORIZON, stride: int = STRIDE,
                   lags=()) -> DataFrame:
    """Long form: one row per window and step with ``origin_ts``, ``step``, ``y`` and lag columns.

    ``lags`` are row offsets k; column ``lag_k`` holds the value k rows before the target row,
    which is context position ``context - k + step``. The input must be a regular grid (one row
    per hour), so the origin's hour is ``hour - step`` hours.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    seg = Window.partitionBy(*keys)
    v = F.col(value)
    out = df.select(*keys, order, value,
                    (F.row_number().over(w) - 1).alias("_t"),
                    window_count(F.count(F.lit(1)).over(seg), context, horizon, stride).alias("_n"),
                    *[F.lag(v, k).over(w).alias(f"lag_{k}") for k in lags])
    rel = F.col("_t") - context
    hi = F.least(F.floor(rel / stride), F.col("_n") - 1)
    lo = F.greatest(F.ceil((rel - horizon + 1) / stride), F.lit(0))
    out = out.filter((rel >= 0) & (lo <= hi)).withColumn(
        "_i", F.explode(F.sequence(lo.cast("int"), hi.cast("int"))))
    step = (F.col("_t") - context - stride * F.col("_i")).cast("int")
    return out.select(*keys, F.timestamp_add("HOUR", -step, F.col(order)).alias("origin_ts"),
                      step.alias("step"), v.alias("y"), *[f"lag_{k}" for k in lags])


def moving_average(rows: pa.ListArray, kernel: int) -> pa.ListArray:
    """The mean of the ``kernel`` values around each value of each row, which is padded with its own end values."""
    sizes, half = pc.fill_null(pc.list_value_length(rows), 0).to_numpy(), (kernel - 1) // 2
    flat = rows.flatten()
    ends = np.cumsum(sizes, dtype=np.int32)

    def averaged(values: np.ndarray) -> np.ndarray:
        out = np.empty(len(values))
        for size in np.unique(sizes[sizes > 0]):
            at = (ends - sizes)[sizes == size][:, None] + np.arange(size)
            padded = np.pad(values[at], ((0, 0), (half, kernel - 1 - half)), mode="edge")
            out[at] = sum(padded[:, k:k + size] for k in range(kernel)) / kernel
        return out

    missing = averaged(flat.is_null().to_numpy(zero_copy_only=False).astype(float)) > 0 if flat.null_count else None
    trend = pa.array(averaged(flat.to_numpy(zero_copy_only=False).astype(float)), mask=missing)
    return pa.ListArray.from_arrays(pa.array(np.append(np.int32(0), ends)), trend, mask=rows.is_null())


def decompose(windows: DataFrame, kernel: int = 25, col: str = "context") -> DataFrame:
    """Moving-average trend of each context, padded with its own end values, and the remainder.

    Padding uses ``(kernel-1)//2`` copies of the first value in front and of the last at the end,
    so nothing from the target leaks into the trend. Whole batches of contexts are averaged at once.
    """
    @F.arrow_udf("array<double>")
    def trend(contexts: pa.Array) -> pa.Array:
        return moving_average(contexts, kernel)

    return windows.withColumn("trend", trend(col)).withColumn("seasonal", F.zip_with(col, "trend", lambda a, b: a - b))


def lag_arrays(df: DataFrame, keys=("building_id",), order: str = "hour", value: str = "load",
               lags: int = CONTEXT) -> DataFrame:
    """``lags``: the previous ``lags`` values, most recent first; null with fewer earlier rows.

    One array per series, latest row first, is sliced at each of its rows. A missing value among the previous ones counts as
    a missing row.
    """
    others = [c for c in df.columns if c not in (*keys, order)]
    series = df.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(order, *others)), asc=False).alias("_s"),
                                   (F.count_if(F.col(value).isNull()) > 0).alias("_gaps"))
    series = series.select(*keys, "_gaps", "_s", F.col("_s")[value].alias("_v"))
    rows = series.select(*keys, "_v", "_gaps", F.posexplode("_s").alias("_i", "_r"))
    prev = F.slice("_v", F.col("_i") + 2, F.lit(lags))
    # missing values sort first
    complete = (F.col("_i") + lags < F.size("_v")) & (~F.col("_gaps") | F.sort_array(prev)[0].isNotNull())
    return rows.select(*[F.col(c) if c in keys else F.col("_r")[c].alias(c) for c in df.columns], F.when(complete, prev).alias("lags"))
