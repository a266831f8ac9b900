"""Train, validation and test labelling: by each building's own start, by calendar, by area."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def chronological_split(df: DataFrame, key=("building_id",), order: str = "hour", fit_days: int = 180,
                        val_days: int = 30, test_days: int = 180) -> DataFrame:
    """Labels rows ``train``, ``validation`` or ``test`` from the building's first hour ``t0``.

    train: ``[t0, t0 + fit - val]``; validation: ``(t0 + fit - val, t0 + fit]``; test: from the
    first hour after ``t0 + fit`` for ``test_days`` days. Other rows are dropped. The two
    per-building minima are unbounded window aggregates, computed once per building.
    """
    b = Window.partitionBy(*key)
    t = F.col(order)
    t0 = F.min(t).over(b)
    out = df.withColumn("_t0", t0)
    fit_end = F.timestamp_add("DAY", F.lit(fit_days), F.col("_t0"))
    train_end = F.timestamp_add("DAY", F.lit(fit_days - val_days), F.col("_t0"))
    out = out.withColumn("_t1", F.min(F.when(t > fit_end, t)).over(b))
    split = (F.when(t <= train_end, "train")
             .when(t <= fit_end, "validation")
             .when((t >= F.col("_t1")) & (t <= F.timestamp_add("DAY", F.lit(test_days), F.col("_t1"))), "test"))
    return out.withColumn("split", split).filter(F.col("split").isNotNull()).drop("_t0", "_t1")


def calendar_split(df: DataFrame, dataset: str = "dataset", order: str = "hour", month: int = 12,
                   day: int = 17) -> DataFrame:
    """Actual-weather releases hold out the year's end from ``month``/``day``; typical ones do not."""
    t = F.col(order)
    cutoff = F.make_timestamp_ntz(F.year(t), F.lit(month), F.lit(day), F.lit(0), F.lit(0), F.lit(0))
    held = F.col(dataset).endswith("_actual") & (t >= cutoff)
    return df.withColumn("split", F.when(held, "validation").otherwise("train"))


def withheld_ids(withheld: DataFrame, col: str = "entry") -> DataFrame:
    """Area ids of a withheld list: entries without the ``puma=`` prefix, trimmed, case kept."""
    return withheld.select(F.regexp_replace(F.trim(F.col(col)), r"^puma=", "").alias("puma_id")).distinct()


def holdout_split(buildings: DataFrame, withheld: DataFrame) -> DataFrame:
    """``split = test`` for buildings whose area is withheld, else ``train`` (left join, no loss)."""
    ids = withheld_ids(withheld).withColumn("_held", F.lit(True))
    return (buildings.join(F.broadcast(ids), "puma_id", "left")
            .withColumn("split", F.when(F.col("_held"), "test").otherwise("train")).drop("_held"))


def eligible_series(df: DataFrame, key=("building_id",), order: str = "hour", min_rows: int = 5040) -> DataFrame:
    """Per building: rows, first and last year, and whether years are consecutive and rows > min."""
    yr = F.year(order)
    agg = df.groupBy(*key).agg(F.count(F.lit(1)).alias("rows"), F.min(yr).alias("first_year"),
                               F.max(yr).alias("last_year"), F.count_distinct(yr).alias("_years"))
    consecutive = F.col("last_year") - F.col("first_year") + 1 == F.col("_years")
    return agg.withColumn("eligible", consecutive & (F.col("rows") > min_rows)).drop("_years")
