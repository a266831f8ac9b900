"""Jobs over stored evaluation results: latest runs, filters, exclusions, medians, leaderboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadcast.operators import results as rs
from loadcast.session import work_path
from loadcast.sources.sinks import write_partitions
from loadcast.sources.tables import Tables

RESULT_COLS = ("experiment", "model", "dataset", "building_id", "metric", "value")


def _latest(spark, root):
    return rs.latest_run(Tables(spark, root).metric_results)


def _excluded_names(spark, root):
    return rs.parse_exclusion_list(Tables(spark, root).out_of_range_list)


def ranked_results(spark: SparkSession, root: str) -> DataFrame:
    """Latest runs, finite scores of all datasets, out-of-range buildings removed."""
    kept = rs.filter_results(_latest(spark, root), "all")
    return rs.exclude_buildings(kept, _excluded_names(spark, root))


LATEST_CTE = """
lr AS (
  SELECT * FROM (
    SELECT *, max(written_at) OVER (PARTITION BY experiment, model, dataset, building_id) AS last_w
    FROM metric_results) WHERE written_at = last_w),
fin AS (SELECT * FROM lr WHERE value IS NOT NULL AND NOT isnan(value) AND NOT isinf(value)),
exn AS (SELECT DISTINCT string_split(line, ' ')[2] AS name FROM out_of_range_list),
kept AS (SELECT * FROM fin WHERE building_id NOT IN (SELECT name FROM exn WHERE name IS NOT NULL)),
scored AS (
  SELECT experiment, model, building_type, value,
    CASE WHEN metric_type = 'scalar' AND metric IN ('cvrmse', 'nmae', 'nmbe') THEN metric
         WHEN metric_type = 'scoring_rule' AND regexp_matches(metric, '^(crps|rps)_[0-9]+$')
           THEN regexp_extract(metric, '^(crps|rps)_[0-9]+$', 1) END AS metric
  FROM kept)"""


def latest_results(spark: SparkSession, root: str) -> DataFrame:
    """Only the latest run per experiment, model, dataset and building; stored per partition.

    The stored copy is partitioned by experiment, model and dataset; writing again replaces only
    the partitions present in this result.
    """
    out = _latest(spark, root).select("experiment", "model", "dataset", "building_id", "building_type",
                                      "metric", "metric_type", "value", "written_at")
    path = work_path(spark, "latest_results", root)
    write_partitions(out, path, ("experiment", "model", "dataset"))
    return spark.read.parquet(path).select(*out.columns)


LATEST_RESULTS_SQL = "WITH " + LATEST_CTE + """
SELECT experiment, model, dataset, building_id, building_type, metric, metric_type, value, written_at FROM lr"""


def filter_results(spark: SparkSession, root: str, population: str = "all") -> DataFrame:
    """Latest results of real, simulated or all datasets with null, NaN and infinite scores dropped."""
    return rs.filter_results(_latest(spark, root), population).select(*RESULT_COLS)


FILTER_RESULTS_SQL = "WITH " + LATEST_CTE + """
SELECT experiment, model, dataset, building_id, metric, value FROM fin"""


def parse_exclusion_list(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-range list lines parsed into dataset, building name and peak load."""
    return _excluded_names(spark, root).select("entry_id", "dataset", "building_name", "peak_kwh")


PARSE_EXCLUSION_LIST_SQL = """
SELECT entry_id, string_split(line, ' ')[1] AS dataset, string_split(line, ' ')[2] AS building_name,
       TRY_CAST(string_split(line, ' ')[3] AS DOUBLE) AS peak_kwh
FROM out_of_range_list"""


def exclude_buildings(spark: SparkSession, root: str) -> DataFrame:
    """Latest results without the out-of-range buildings (exact, case-sensitive name match)."""
    return rs.exclude_buildings(_latest(spark, root), _excluded_names(spark, root)).select(*RESULT_COLS)


EXCLUDE_BUILDINGS_SQL = "WITH " + LATEST_CTE + """
SELECT experiment, model, dataset, building_id, metric, value FROM lr
WHERE building_id NOT IN (SELECT name FROM exn WHERE name IS NOT NULL)"""


def median_scores(spark: SparkSession, root: str) -> DataFrame:
    """Exact median over buildings (scoring rules: over building x step rows) per model and type."""
    return rs.median_scores(ranked_results(spark, root)).select(
        "experiment", "model", "building_type", "metric", "median", "n")


MEDIAN_SCORES_SQL = "WITH " + LATEST_CTE + """
SELECT experiment, model, building_type, metric, median(value) AS median, count(*) AS n
FROM scored WHERE metric IS NOT NULL GROUP BY experiment, model, building_type, metric"""


def bootstrap_interval(spark: SparkSession, root: str, reps: int = 50000, seed: int = 0) -> DataFrame:
    """95% percentile bootstrap interval of each median score (50,000 seeded replicates)."""
    return rs.bootstrap_interval(ranked_results(spark, root), reps, seed).select(
        "experiment", "model", "building_type", "metric", "lower", "upper")


def leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Models by building type and metric with median and interval; normalized metrics in percent."""
    rows = ranked_results(spark, root)
    return rs.leaderboard(rs.median_scores(rows), rs.bootstrap_interval(rows))


def model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Each pair of models on the buildings both were scored on: who has the lower cvrmse how often, and by how much."""
    return rs.model_comparison(ranked_results(spark, root).filter("metric = 'cvrmse'")).select(
        "experiment", "building_type", "model", "rival", "buildings", "wins", "ties", "median_difference")


MODEL_COMPARISON_SQL = "WITH " + LATEST_CTE + """,
c AS (SELECT * FROM kept WHERE metric = 'cvrmse')
SELECT a.experiment, a.building_type, a.model, b.model AS rival, count(*) AS buildings,
       count(*) FILTER (a.value < b.value) AS wins, count(*) FILTER (a.value = b.value) AS ties,
       median(a.value - b.value) AS median_difference
FROM c a JOIN c b ON a.experiment = b.experiment AND a.building_type = b.building_type AND a.dataset = b.dataset
 AND a.building_id = b.building_id AND a.model <> b.model
GROUP BY 1, 2, 3, 4"""


def transfer_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Medians of the transfer backtest next to the zero-shot ones, real and simulated buildings apart."""
    return rs.experiments_side_by_side(ranked_results(spark, root))
