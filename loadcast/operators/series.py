"""Per-segment series operators: regular grid, gaps, coverage, interpolation and outliers.

A segment is one building-year (``building_id, year``), so every window here is partitioned by a
key whose rows are bounded by the calendar (at most 8,784 hourly rows), whatever the table size.
All operators reuse one hash partitioning on the segment key, so after the first window the rest
of the chain adds sorts but no shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEGMENT = ("building_id", "year")


def _w(keys, order):
    return Window.partitionBy(*keys).orderBy(order)


def regularize(df: DataFrame, keys=SEGMENT, time: str = "hour", value: str = "load") -> DataFrame:
    """One row per whole hour from each segment's first to last hour; missing hours get null.

    Uses ``lead`` to find each row's successor and ``posexplode`` to emit the hours in between,
    so the grid is built without joining back to the data.
    """
    w = _w(keys, time)
    # days and hours of the naive stamps, since a difference of timestamps follows the session's time zone
    after = F.lead(time).over(w)
    hours = F.datediff(after, F.col(time)) * 24 + F.hour(after) - F.hour(time)
    gap = F.coalesce(hours, F.lit(1))
    others = [c for c in df.columns if c not in (*keys, time, value)]
    stepped = df.select(*keys, *others, time, value, gap.alias("_gap"))
    exploded = stepped.select(*keys, *others, time, value,
                              F.posexplode(F.sequence(F.lit(0), F.col("_gap") - 1)).alias("_k", "_x"))
    return exploded.select(
        *keys, *others,
        F.timestamp_add("HOUR", F.col("_k"), F.col(time)).alias(time),
        F.when(F.col("_k") == 0, F.col(value)).alias(value))


def zeros_to_null(df: DataFrame, value: str = "load") -> DataFrame:
    """Exact zeros become null; negative values stay."""
    return df.withColumn(value, F.when(F.col(value) != 0, F.col(value)))


def fill_zero(df: DataFrame, value: str = "load") -> DataFrame:
    """Remaining nulls become 0."""
    return df.withColumn(value, F.coalesce(F.col(value), F.lit(0.0)))


def coverage(df: DataFrame, keys=SEGMENT, value: str = "load", max_missing: float = 0.1,
             max_zero: float = 0.1, min_rows: int = 168) -> DataFrame:
    """Per segment of a regular grid: rows, missing and zero shares, and whether it passes.

    Bounds are inclusive and the denominator is the number of grid rows.
    """
    v = F.col(value)
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(v.isNull()).alias("_null"),
        F.count_if(v == 0).alias("_zero"))
    return agg.select(
        *keys, "rows",
        (F.col("_null") / F.col("rows")).alias("missing_share"),
        (F.col("_zero") / F.col("rows")).alias("zero_share")).withColumn(
        "kept", (F.col("missing_share") <= max_missing) & (F.col("zero_share") <= max_zero)
        & (F.col("rows") >= min_rows))


def coverage_gate(df: DataFrame, keys=SEGMENT, value: str = "load", **bounds) -> DataFrame:
    """Rows of the segments that pass ``coverage``; a semi join on the small per-segment table."""
    kept = coverage(df, keys, value, **bounds).filter("kept").select(*keys)
    return df.join(kept, list(keys), "left_semi")


def interpolate_linear(df: DataFrame, keys, order: str, cols, limit: int | None = None,
                       fill_leading: bool | None = None, fill_trailing: bool | None = None) -> DataFrame:
    """Linear fill of nulls by row position within each partition of ``keys``.

    With a ``limit``, a null at position i with nearest non-null positions p before and n after is
    filled when ``i - p <= limit`` or ``n - i <= limit``: linearly between both neighbours, or by
    copying the only one. Without a limit every interior gap is filled, trailing nulls repeat the
    last value and leading nulls stay (the defaults; override with ``fill_leading`` and
    ``fill_trailing``).

    The nearest neighbours come from running ``last(ignorenulls)`` frames in both directions; the
    backward one runs over a descending order so no frame ends at ``unboundedFollowing``.
    """
    bounded = limit is not None
    lead_ok = bounded if fill_leading is None else fill_leading
    trail_ok = True if fill_trailing is None else fill_trailing
    pos = "_pos"
    asc = Window.partitionBy(*keys).orderBy(order)
    fwd = asc.rowsBetween(Window.unboundedPreceding, 0)
    bwd = Window.partitionBy(*keys).orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, 0)
    out = df.withColumn(pos, F.row_number().over(asc))
    for c in cols:
        v = F.col(c)
        out = (out.withColumn(f"_pp_{c}", F.last(F.when(v.isNotNull(), F.col(pos)), ignorenulls=True).over(fwd))
                  .withColumn(f"_pv_{c}", F.last(v, ignorenulls=True).over(fwd))
                  .withColumn(f"_np_{c}", F.last(F.when(v.isNotNull(), F.col(pos)), ignorenulls=True).over(bwd))
                  .withColumn(f"_nv_{c}", F.last(v, ignorenulls=True).over(bwd)))
    for c in cols:
        v, i = F.col(c), F.col(pos)
        pp, pv, np_, nv = (F.col(f"_{k}_{c}") for k in ("pp", "pv", "np", "nv"))
        near_prev = (i - pp) <= limit if bounded else F.lit(True)
        near_next = (np_ - i) <= limit if bounded else F.lit(True)
        both = pp.isNotNull() & np_.isNotNull()
        linear = pv + (nv - pv) * (i - pp) / (np_ - pp)
        filled = (F.when(v.isNotNull(), v)
                  .when(both & (near_prev | near_next), linear)
                  .when(pp.isNotNull() & np_.isNull() & F.lit(trail_ok) & near_prev, pv)
                  .when(pp.isNull() & np_.isNotNull() & F.lit(lead_ok) & near_next, nv))
        out = out.withColumn(c, filled)
    return out.drop(pos, *[f"_{k}_{c}" for c in cols for k in ("pp", "pv", "np", "nv")])


def interpolate_bounded(df: DataFrame, keys=SEGMENT, order: str = "hour", value: str = "load",
                        limit: int = 168) -> DataFrame:
    """Load gaps filled linearly up to ``limit`` rows in from either side (gaps up to 2*limit close)."""
    return interpolate_linear(df, keys, order, [value], limit=limit)


def _neighbours(value: str, w, half: int) -> list[Column]:
    v = F.col(value)
    return [F.lag(v, k).over(w) for k in range(half, 0, -1)] + [F.lead(v, k).over(w) for k in range(1, half + 1)]


def neighbour_distance(df: DataFrame, keys=SEGMENT, order: str = "hour", value: str = "load",
                       half: int = 12) -> DataFrame:
    """Smallest |v[i] - v[j]| over the ``half`` rows on each side; null without all of them."""
    w = _w(keys, order)
    nb = _neighbours(value, w, half)
    v = F.col(value)
    complete = F.lag(v, half).over(w).isNotNull() & F.lead(v, half).over(w).isNotNull()
    return df.withColumn("distance", F.when(complete, F.least(*[F.abs(v - x) for x in nb])))


def rolling_extremes(df: DataFrame, keys=SEGMENT, order: str = "hour", value: str = "load",
                     before: int = 12, after: int = 11) -> DataFrame:
    """Max and min over rows ``i-before .. i+after``, only where that frame is complete."""
    frame = _w(keys, order).rowsBetween(-before, after)
    full = F.count(F.lit(1)).over(frame) == before + after + 1
    return (df.withColumn("_full", full)
              .withColumn("roll_max", F.when(F.col("_full"), F.max(value).over(frame)))
              .withColumn("roll_min", F.when(F.col("_full"), F.min(value).over(frame)))
              .drop("_full"))


def daily_range(df: DataFrame, keys=SEGMENT, order: str = "hour", value: str = "load") -> DataFrame:
    """Per segment: mean rolling 24-hour max minus mean rolling min, over complete frames only."""
    r = rolling_extremes(df, keys, order, value)
    return r.groupBy(*keys).agg((F.avg("roll_max") - F.avg("roll_min")).alias("threshold"))


def replace_outliers(df: DataFrame, keys=SEGMENT, order: str = "hour", value: str = "load",
                     half: int = 12) -> DataFrame:
    """Flags rows whose neighbour distance exceeds the segment's daily range and replaces them.

    The replacement is the median of the ``2*half + 1`` values around the row, the row included.
    Detection uses the original values only. Adds ``is_outlier``.
    """
    w = _w(keys, order)
    seg = Window.partitionBy(*keys)
    v = F.col(value)
    nb = _neighbours(value, w, half)
    r = rolling_extremes(df, keys, order, value)
    r = r.withColumn("_threshold", F.avg("roll_max").over(seg) - F.avg("roll_min").over(seg))
    complete = nb[0].isNotNull() & nb[-1].isNotNull()
    r = r.withColumn("_distance", F.when(complete, F.least(*[F.abs(v - x) for x in nb])))
    r = r.withColumn("_median", F.get(F.array_sort(F.array(*nb[:half], v, *nb[half:])), half))
    is_out = F.coalesce(F.col("_distance") > F.col("_threshold"), F.lit(False))
    return (r.withColumn("is_outlier", is_out)
             .withColumn(value, F.when(F.col("is_outlier"), F.col("_median")).otherwise(v))
             .drop("roll_max", "roll_min", "_threshold", "_distance", "_median"))


def outlier_share(flagged: DataFrame, keys=SEGMENT) -> DataFrame:
    """Per segment: share of rows flagged by ``replace_outliers``."""
    return flagged.groupBy(*keys).agg(F.avg(F.col("is_outlier").cast("double")).alias("outlier_share"))


def order_series(df: DataFrame, keys=SEGMENT, order: str = "hour") -> DataFrame:
    """0-based chronological position of each row within its segment."""
    return df.withColumn("pos", (F.row_number().over(_w(keys, order)) - 1).cast("int"))
