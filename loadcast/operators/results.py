"""Stored evaluation results: latest runs, filters, exclusions, medians and the leaderboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadcast.operators import ranks
from loadcast.operators.joins import matched
from loadcast.session import checkpoint_root

RUN_KEY = ("experiment", "model", "dataset", "building_id")
NORMALIZED = ("cvrmse", "nmae", "nmbe")
SCORE_GROUP = ("experiment", "model", "building_type", "metric")


def latest_run(results: DataFrame, key=RUN_KEY, order: str = "written_at") -> DataFrame:
    """Rows of the latest run per ``key``; a rerun replaces all earlier rows of that key.

    A window over the key (one building's results of one model) keeps this a single shuffle.
    """
    w = Window.partitionBy(*key)
    return results.withColumn("_last", F.max(order).over(w)).filter(F.col(order) == F.col("_last")).drop("_last")


def finite(col: str = "value"):
    v = F.col(col)
    return v.isNotNull() & ~F.isnan(v) & (v != float("inf")) & (v != float("-inf"))


def filter_results(results: DataFrame, population: str = "all", value: str = "value") -> DataFrame:
    """Real (dataset not ``sim_*``), simulated or all datasets; only finite scores."""
    sim = F.col("dataset").startswith("sim_")
    keep = {"real": ~sim, "simulated": sim, "all": F.lit(True)}
    if population not in keep:
        raise ValueError(f"population must be one of {sorted(keep)}")
    return results.filter(keep[population] & finite(value))


def parse_exclusion_list(lines: DataFrame) -> DataFrame:
    """``<dataset> <building_name> <peak>`` lines split on single spaces; missing parts are null."""
    parts = F.split(F.col("line"), " ")
    return lines.select("entry_id", F.get(parts, 0).alias("dataset"), F.get(parts, 1).alias("building_name"),
                        F.get(parts, 2).try_cast("double").alias("peak_kwh"))


def exclude_buildings(results: DataFrame, names: DataFrame, name_col: str = "building_name",
                      match: str = "exact") -> DataFrame:
    """Removes results whose ``building_id`` equals a listed name exactly (case-sensitive).

    ``match="pattern"`` instead treats each listed name as an unanchored regular expression (so
    ``home1`` also removes ``home10``); the short list is broadcast for that non-equi join.
    """
    ex = names.select(F.col(name_col).alias("_name")).filter(F.col("_name").isNotNull()).distinct()
    if match == "pattern":
        return results.join(F.broadcast(ex), F.expr("building_id RLIKE _name"), "left_anti")
    if match != "exact":
        raise ValueError("match must be 'exact' or 'pattern'")
    return results.join(ex.withColumnRenamed("_name", "building_id"), "building_id", "left_anti")


def read_results(spark, path: str, experiment: str | None = None, models=None) -> DataFrame:
    """Stored results, optionally of one experiment and some models (partition pruning)."""
    df = spark.read.parquet(path)
    if experiment is not None:
        df = df.filter(F.col("experiment") == experiment)
    if models:
        df = df.filter(F.col("model").isin(list(models)))
    return df


def scored_rows(results: DataFrame) -> DataFrame:
    """Rows entering medians: overall normalized metrics and per-step scoring rules.

    Scoring rules named ``crps_<step>`` or ``rps_<step>`` are pooled under ``crps`` or ``rps``.
    """
    rule = F.regexp_extract(F.col("metric"), r"^(crps|rps)_\d+$", 1)
    metric = (F.when((F.col("metric_type") == "scalar") & F.col("metric").isin(list(NORMALIZED)), F.col("metric"))
              .when((F.col("metric_type") == "scoring_rule") & (rule != ""), rule))
    return results.withColumn("metric", metric).filter(F.col("metric").isNotNull())


def median_scores(results: DataFrame) -> DataFrame:
    """Exact median and count per experiment, model, building type and metric."""
    return ranks.exact_median(scored_rows(results), SCORE_GROUP, "value")


def bootstrap_interval(results: DataFrame, reps: int = 50000, seed: int = 0) -> DataFrame:
    """95% percentile bootstrap interval of each median score."""
    return ranks.bootstrap_median_interval(scored_rows(results), SCORE_GROUP, "value", reps, seed)


def leaderboard(medians: DataFrame, intervals: DataFrame) -> DataFrame:
    """Median and interval per group; normalized metrics shown in percent."""
    j = medians.join(intervals, list(SCORE_GROUP), "left")
    pct = F.when(F.col("metric").isin(list(NORMALIZED)), F.lit(100.0)).otherwise(F.lit(1.0))
    return j.select("experiment", "building_type", "model", "metric",
                    (F.col("median") * pct).alias("median"), (F.col("lower") * pct).alias("lower"),
                    (F.col("upper") * pct).alias("upper"))


def model_comparison(scores: DataFrame) -> DataFrame:
    """Wins, ties and median difference of every two models over the buildings both were scored on.

    ``scores`` holds one value per experiment, building and model. A building's models are few, so they
    meet in one row and their pairs are formed there; only the pairs' differences are shuffled again.
    """
    building = ("experiment", "building_type", "dataset", "building_id")
    pair = ("experiment", "building_type", "model", "rival")
    models = scores.groupBy(*building).agg(F.collect_list(F.struct("model", "value")).alias("_m"))
    sides = models.withColumn("_a", F.explode("_m")).withColumn("_b", F.explode("_m")).filter("_a.model != _b.model")
    checkpoint_root(scores.sparkSession)
    met = sides.select("experiment", "building_type", F.col("_a.model").alias("model"), F.col("_b.model").alias("rival"),
                       (F.col("_a.value") < F.col("_b.value")).alias("wins"), (F.col("_a.value") == F.col("_b.value")).alias("ties"),
                       (F.col("_a.value") - F.col("_b.value")).alias("difference")).checkpoint()
    counts = met.groupBy(*pair).agg(F.count(F.lit(1)).alias("buildings"), F.count_if("wins").alias("wins"),
                                    F.count_if("ties").alias("ties"))
    medians = ranks.exact_median(met, pair, "difference").drop("n").withColumnRenamed("median", "median_difference")
    return matched(counts, medians, *pair)


def experiments_side_by_side(results: DataFrame, experiments=("transfer", "zero_shot"), reps: int = 50000,
                             seed: int = 0) -> DataFrame:
    """Medians, intervals and counts of several experiments in columns of their own.

    Real and simulated buildings are told apart as ``population``. Normalized metrics are in percent. An
    experiment without scores for a row has a count of 0 and nulls.
    """
    row = ("population", "building_type", "model", "metric")
    population = F.when(F.col("dataset").startswith("sim_"), "simulated").otherwise("real")
    scored = (scored_rows(results.filter(F.col("experiment").isin(list(experiments)))).withColumn("population", population)
              .select("experiment", *row, "value"))
    keys = ("experiment", *row)
    both = matched(ranks.exact_median(scored, keys, "value"), ranks.bootstrap_median_interval(scored, keys, "value", reps, seed), *keys)
    percent = F.when(F.col("metric").isin(list(NORMALIZED)), 100.0).otherwise(1.0)
    columns = []
    for name in experiments:
        here = F.col("experiment") == name
        columns += [F.max(F.when(here, F.col(c) * percent)).alias(f"{name}_{c}") for c in ("median", "lower", "upper")]
        columns.append(F.coalesce(F.max(F.when(here, F.col("n"))), F.lit(0)).cast("long").alias(f"{name}_n"))
    return both.groupBy(*row).agg(*columns)
