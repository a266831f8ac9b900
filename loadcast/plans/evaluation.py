"""End-to-end evaluation jobs: zero-shot and transfer backtests, model inference and validation."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.functions.hashing import seeded_uniform
from loadcast.operators import boosted as bt
from loadcast.operators import forecast as fc
from loadcast.operators import metrics as mt
from loadcast.operators import results as rs
from loadcast.operators import sampling as sm
from loadcast.operators import windows as wn
from loadcast.plans.cleaning import GRID_SERIES_CTE, filled_series
from loadcast.plans.forecasting import WINDOWS_CTE, real_split_series, split_windows
from loadcast.session import checkpoint_root, checkpointed, work_path
from loadcast.sources.sinks import write_partitions
from loadcast.sources.tables import Tables

REPORT_COLS = ("model", "dataset", "building_id", "building_type", "metric", "value")
RESULT_PARTITIONS = ("experiment", "model", "dataset")


def per_building_scores(forecasts: DataFrame, catalog: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """Per model and building: cvrmse, nmae, nmbe over all steps, and crps where a Gaussian is stored."""
    keys = ("model", "building_id")
    st = mt.rollup_scores(state if state is not None else mt.score_state(forecasts), keys)
    overall = mt.finalize_normalized(st).filter(F.col("n") > 0)
    rows = overall.select(*keys, *mt.NORMALIZED).unpivot(list(keys), list(mt.NORMALIZED), "metric", "value")
    crps = st.filter(F.col("crps_n") > 0).select(*keys, F.lit("crps").alias("metric"),
                                                 (F.col("crps_sum") / F.col("crps_n")).alias("value"))
    meta = catalog.select("building_id", "dataset", "building_type")
    return rows.unionByName(crps).join(meta, "building_id", "left").select(*REPORT_COLS)


def per_step_scores(forecasts: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """Per model, building and step: ``cvrmse_<step>`` and friends, plus ``crps_<step>``."""
    st = state if state is not None else mt.score_state(forecasts)
    rows = mt.report_rows(st).filter(F.col("step").isNotNull())
    kind = F.when(F.col("metric") == "crps", "scoring_rule").otherwise("hour_of_day")
    return rows.select("model", "building_id", F.concat_ws("_", "metric", F.col("step").cast("string")).alias("metric"),
                       kind.alias("metric_type"), "value")


def store_results(spark: SparkSession, per_building: DataFrame, per_step: DataFrame, catalog: DataFrame,
                  experiment: str, path: str) -> None:
    """Writes both tables in the stored results layout; a rerun replaces its own partitions only."""
    names = catalog.select("building_id", "dataset", "building_type", "building_name")
    now = F.lit(dt.datetime.now().replace(microsecond=0)).cast("timestamp_ntz")
    overall = (per_building.drop("dataset", "building_type").join(names, "building_id", "left")
               .withColumn("metric_type", F.when(F.col("metric") == "crps", "scoring_rule").otherwise("scalar")))
    steps = per_step.join(names, "building_id", "left")
    cols = [F.lit(experiment).alias("experiment"), "model", "dataset", F.col("building_name").alias("building_id"),
            "building_type", "metric", "metric_type", "value", now.alias("written_at")]
    write_partitions(overall.select(*cols).unionByName(steps.select(*cols)), path, RESULT_PARTITIONS)


def leaderboard_from(spark: SparkSession, path: str, exclusions: DataFrame) -> DataFrame:
    """Leaderboard over stored results: latest runs, finite scores, listed buildings excluded."""
    stored = spark.read.parquet(path)
    rows = rs.exclude_buildings(rs.filter_results(rs.latest_run(stored)), rs.parse_exclusion_list(exclusions))
    return rs.leaderboard(rs.median_scores(rows), rs.bootstrap_interval(rows))


def zero_shot_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Persistence forecasts of every window of every building (no cap on buildings)."""
    return fc.persistence_models(fc.persistence_frame(filled_series(spark, root)))


def zero_shot_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Day-ahead backtest of the persistence models on every building, scored per building.

    Per-building and per-step results are stored partitioned by experiment, model and dataset
    (a rerun overwrites its own partitions) and the leaderboard is stored next to them.
    """
    t = Tables(spark, root)
    path = work_path(spark, "results", root)
    state = checkpointed(mt.score_state(zero_shot_forecasts(spark, root)))
    per_building = per_building_scores(None, t.building_catalog, state)
    store_results(spark, per_building, per_step_scores(None, state), t.building_catalog, "zero_shot", path)
    board = leaderboard_from(spark, path, t.out_of_range_list)
    board.write.mode("overwrite").parquet(work_path(spark, "leaderboard", root))
    return per_building


ZERO_SHOT_EVALUATION_SQL = "WITH " + WINDOWS_CTE + """,
fcs AS (
  SELECT 'persist_day' AS model, building_id, y, context[145 + step] AS y_hat, NULL::DOUBLE AS mu, NULL::DOUBLE AS sigma FROM wsteps
  UNION ALL SELECT 'persist_week', building_id, y, context[1 + step], NULL, NULL FROM wsteps
  UNION ALL SELECT 'gauss_avg', building_id, y, mu, mu, sigma FROM (
    SELECT *, (context[1 + step] + context[25 + step] + context[49 + step] + context[73 + step] + context[97 + step]
               + context[121 + step] + context[145 + step]) / 7.0 AS mu FROM wsteps) q
    CROSS JOIN LATERAL (SELECT greatest(sqrt((
        (q.context[1 + q.step] - q.mu) ^ 2 + (q.context[25 + q.step] - q.mu) ^ 2 + (q.context[49 + q.step] - q.mu) ^ 2
      + (q.context[73 + q.step] - q.mu) ^ 2 + (q.context[97 + q.step] - q.mu) ^ 2 + (q.context[121 + q.step] - q.mu) ^ 2
      + (q.context[145 + q.step] - q.mu) ^ 2) / 6.0), 0.001) AS sigma)),
pm AS (
  SELECT model, building_id,
    CASE WHEN avg(y) <> 0 THEN sqrt(avg((y - y_hat) ^ 2)) / avg(y) END AS cvrmse,
    CASE WHEN avg(y) <> 0 THEN avg(abs(y - y_hat)) / avg(y) END AS nmae,
    CASE WHEN avg(y) <> 0 THEN avg(y - y_hat) / avg(y) END AS nmbe
  FROM fcs GROUP BY model, building_id),
lng AS (
  SELECT model, building_id, 'cvrmse' AS metric, cvrmse AS value FROM pm
  UNION ALL SELECT model, building_id, 'nmae', nmae FROM pm
  UNION ALL SELECT model, building_id, 'nmbe', nmbe FROM pm
  UNION ALL SELECT model, building_id, 'crps', avg(CRPS_EXPR) FROM fcs WHERE model = 'gauss_avg' GROUP BY model, building_id)
SELECT l.model, b.dataset, l.building_id, b.building_type, l.metric, l.value
FROM lng l LEFT JOIN building_catalog b USING (building_id)"""


def _crps_sql() -> str:
    from loadcast.functions.special import gaussian_crps_sql
    return gaussian_crps_sql("y", "mu", "sigma")


ZERO_SHOT_EVALUATION_SQL = ZERO_SHOT_EVALUATION_SQL.replace("CRPS_EXPR", _crps_sql())


def forecast_next_day(spark: SparkSession, root: str) -> DataFrame:
    """The coming day of every building, by the persistence model that did best in its own backtest.

    The forecasts are stored; a rerun on the same readings replaces them.
    """
    checkpoint_root(spark)
    series = filled_series(spark, root)
    state = checkpointed(mt.score_state(zero_shot_forecasts(spark, root)))
    scores = per_building_scores(None, Tables(spark, root).building_catalog, state).filter("metric = 'cvrmse'")
    path = work_path(spark, "next_day", root)
    fc.next_day(fc.last_week(series), fc.best_persistence(scores)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


FORECAST_NEXT_DAY_SQL = f"""
WITH scores AS ({ZERO_SHOT_EVALUATION_SQL}),
best AS (
  SELECT building_id, min(value) FILTER (model = 'persist_day') AS d, min(value) FILTER (model = 'persist_week') AS w,
         min(value) AS least FROM scores WHERE metric = 'cvrmse' GROUP BY building_id),
{GRID_SERIES_CTE},
ends AS (SELECT building_id, max(hour) AS last FROM filled GROUP BY building_id HAVING min(hour) <= max(hour) - INTERVAL 167 HOUR),
ahead AS (
  SELECT building_id, step, last + (step + 1) * INTERVAL 1 HOUR AS hour,
         CASE WHEN d <= least + 1e-9 THEN 'persist_day' WHEN w <= least + 1e-9 THEN 'persist_week' ELSE 'gauss_avg' END AS model
  FROM ends LEFT JOIN best USING (building_id) CROSS JOIN (SELECT unnest(range(24))::INTEGER AS step)),
past AS (
  SELECT a.*, day, coalesce(f.load, 0.0) AS load
  FROM ahead a CROSS JOIN (SELECT unnest(range(1, 8)) AS day)
  LEFT JOIN filled f ON f.building_id = a.building_id AND f.hour = a.hour - day * INTERVAL 1 DAY)
SELECT building_id, step, hour, model,
       CASE model WHEN 'persist_day' THEN max(load) FILTER (day = 1) WHEN 'persist_week' THEN max(load) FILTER (day = 7)
                  ELSE avg(load) END AS y_hat
FROM past GROUP BY building_id, step, hour, model"""


# ---------------------------------------------------------------------------------------------
# Transfer: fit on each building's first 180 days, score its next 180
# ---------------------------------------------------------------------------------------------

def transfer_forecasts(spark: SparkSession, root: str, fine_tune: bool = True, ridge: float = 1.0) -> DataFrame:
    """Test-half forecasts of persistence, the pooled ridge map and (optionally) its per-building tuning."""
    series = real_split_series(spark, root)
    win = checkpointed(split_windows(series, ("train", "validation", "test")))
    test = win.filter(F.col("split") == "test")
    persist = fc.persistence_from_windows(test)
    weights = fc.fit_ridge(win.filter(F.col("split") == "train"), ridge=ridge)
    pooled = fc.predict_linear(test, weights).withColumn("model", F.lit("linear_ctx"))
    out = persist.unionByName(pooled, allowMissingColumns=True)
    if fine_tune:
        tuned = fc.fine_tune_per_series(win, weights).withColumn("model", F.lit("linear_tuned"))
        out = out.unionByName(tuned, allowMissingColumns=True)
    return out


def transfer_evaluation(spark: SparkSession, root: str, fine_tune: bool = True) -> DataFrame:
    """Per-building scores of the transfer backtest; results stored like the zero-shot ones."""
    t = Tables(spark, root)
    state = checkpointed(mt.score_state(transfer_forecasts(spark, root, fine_tune)))
    per_building = per_building_scores(None, t.building_catalog, state)
    store_results(spark, per_building, per_step_scores(None, state), t.building_catalog, "transfer",
                  work_path(spark, "results", root))
    return per_building


def fit_per_series(spark: SparkSession, root: str) -> DataFrame:
    """Test forecasts of the pooled ridge map fine-tuned per building with early stopping."""
    win = checkpointed(split_windows(real_split_series(spark, root), ("train", "validation", "test")))
    weights = fc.fit_ridge(win.filter(F.col("split") == "train"))
    return fc.fine_tune_per_series(win, weights)


def boosted_forecast(spark: SparkSession, root: str, trees: int = 30, depth: int = 5) -> DataFrame:
    """Pooled boosted trees on 168 lags and calendar cycles, forecasting test days recursively.

    Loads are divided by each building's mean training load, so one model serves buildings of any
    size; forecasts are scaled back.
    """
    series = checkpointed(real_split_series(spark, root))
    fit_part = series.filter(F.col("split").isin("train", "validation"))
    scale = fit_part.groupBy("building_id").agg(F.greatest(F.avg("load"), F.lit(1e-6)).alias("scale"))
    rows = wn.lag_arrays(bt.scaled_series(fit_part, scale), keys=("building_id",))
    model = bt.fit(bt.training_rows(rows), trees=trees, depth=depth)
    test = wn.sliding_windows(series.filter(F.col("split") == "test"), keys=("building_id", "split"))
    return bt.forecast(model, test.join(scale, "building_id"))


def _same_hour_decay(batch) -> np.ndarray:
    """Example user model: same-hour values of the last seven days, weighted by 0.5 per day back."""
    ctx = np.stack([np.asarray(v, dtype=np.float64) for v in batch["context"].to_numpy()])
    days = ctx.reshape(len(batch), 7, 24)
    w = 0.5 ** np.arange(6, -1, -1, dtype=np.float64)
    return (days * w[None, :, None]).sum(axis=1) / w.sum()


def predict_windows(spark: SparkSession, root: str) -> DataFrame:
    """A user's model run over every window of every building, the target withheld from it."""
    win = wn.sliding_windows(filled_series(spark, root))
    return fc.predict_with(win, _same_hour_decay)


def validation_evaluation(spark: SparkSession, root: str, max_windows: int = 500, seed: int = 0) -> DataFrame:
    """Loss, perplexity and pooled metrics on a seeded sample of held-out windows.

    Held-out windows are those of buildings in withheld areas. The persistence ensemble is run on them. Its
    Gaussian loss is taken on standardized load (as during training), and metrics and CRPS in kWh. Token
    models are judged by the logits of as many of their stored forecasts, in any area: whether such a model has learnt from these
    buildings is not known here. Only token models have a perplexity.
    """
    from loadcast.plans import corpus as cp

    held = cp.corpus_holdout_split(spark, root).filter(F.col("split") == "test").select("building_id")
    corpus = cp.hourly_corpus(spark, root).join(held, "building_id", "left_semi")
    win = wn.sliding_windows(corpus.select("building_id", "hour", F.col("energy_kwh").alias("load")), keys=("building_id",))
    ident = F.concat_ws(":", F.col("building_id").cast("string"), F.col("origin_ts").cast("string"))
    win = win.withColumn("_u", seeded_uniform(seed, ident)).withColumn("_g", F.lit(0))
    sample = sm.smallest_k(win, ("_g",), "_u", max_windows)
    fcs = fc.persistence_from_windows(sample.select("building_id", "origin_ts", "context", "target"))
    gauss = fcs.filter(F.col("model") == "gauss_avg")
    scale = {r["column"]: r for r in cp.standard_scale_fit(spark, root).collect()}["load"]
    m, s = scale["mean"], scale["std"]
    nll = F.avg(mt.gaussian_nll_expr((F.col("y") - m) / s, (F.col("mu") - m) / s, F.col("sigma") / s))
    loss = gauss.agg(nll.alias("value")).select(F.lit("gaussian_nll").alias("metric"), "value")
    pooled = mt.finalize_normalized(mt.rollup_state(mt.metric_state(gauss, ("model", "step")), ("model",)))
    metrics = pooled.select(*mt.NORMALIZED).unpivot([], list(mt.NORMALIZED), "metric", "value")
    crps = mt.gaussian_crps(gauss, ("model",)).select(F.lit("crps").alias("metric"), F.col("crps").alias("value"))
    gaussian = loss.unionByName(metrics).unionByName(crps).select(F.lit("gauss_avg").alias("model"), "metric", "value")
    return gaussian.unionByName(validated_tokens(spark, root, max_windows, seed))


def validated_tokens(spark: SparkSession, root: str, max_windows: int, seed: int) -> DataFrame:
    """``model, metric, value``: cross-entropy, perplexity and pooled metrics of stored logits on a sample of windows per model."""
    from loadcast.operators import quantize as qz

    window = ("model", "building_id", "origin_ts")
    stored = Tables(spark, root).model_forecasts.where("logits is not null")
    ident = F.concat_ws(":", F.col("building_id").cast("string"), F.col("origin_ts").cast("string"))
    windows = stored.select(*window).distinct().withColumn("_u", seeded_uniform(seed, ident))
    sample = sm.smallest_k(windows, ("model",), "_u", max_windows).select(*window)
    book = qz.Codebook.from_table(Tables(spark, root).load_codebook)
    rows = mt.token_scores(qz.tokenize(stored.join(sample, list(window), "left_semi"), "y", book, "y_token"), book.token_values)
    losses = rows.groupBy("model").agg(F.avg("ce").alias("cross_entropy"), F.exp(F.avg("ce")).alias("perplexity"), F.avg("rps").alias("rps"))
    pooled = mt.normalized_metrics(rows.withColumn("y_hat", F.col("p")), ("model",)).select("model", *mt.NORMALIZED)
    names = ["cross_entropy", "perplexity", "rps", *mt.NORMALIZED]
    return losses.join(pooled, "model").unpivot(["model"], names, "metric", "value")


def _field(name: str):
    """Lambda picking one struct field, for ``F.transform``."""
    def pick(x):
        return x[name]
    return pick


def training_samples(spark: SparkSession, root: str, shards: int = 16, token_budget: int = 1_000_000_000,
                     seed: int = 0) -> DataFrame:
    """Model-ready training windows with all features, assigned to seeded shards.

    Every corpus hour is featurized once (standardized Box-Cox load, token, scaled calendar
    fields, standardized county temperature); one sorted array per building is then sliced at each
    kept window's pointer, together with the building's normalized area centroid and type code.
    """
    from loadcast.operators import features as ft
    from loadcast.operators import quantize as qz
    from loadcast.operators import scalers as sc
    from loadcast.plans import corpus as cp
    from loadcast.plans.weather import join_county_weather

    p = cp.boxcox_params(spark, root)
    temp = {r["column"]: r for r in cp.standard_scale_fit(spark, root).collect()}["temperature"]
    book = qz.Codebook.from_table(Tables(spark, root).load_codebook)
    hours = join_county_weather(spark, root).select("building_id", "hour", "energy_kwh", "temperature")
    hours = ft.time_features(qz.tokenize(hours, "energy_kwh", book))
    hours = hours.select("building_id", "hour", sc.boxcox_transform(F.col("energy_kwh"), p).alias("load"), "token",
                         "day_of_year", "day_of_week", "hour_of_day",
                         sc.standard_transform(F.col("temperature"), temp["mean"], temp["std"]).alias("temperature"))
    fields = ("load", "token", "day_of_year", "day_of_week", "hour_of_day", "temperature")
    arrays = hours.groupBy("building_id").agg(F.array_sort(F.collect_list(F.struct("hour", *fields))).alias("_s"))
    kept = cp.shuffle_shards(spark, root, shards, token_budget, seed)
    loc = cp.attach_centroid(spark, root).select("building_id", "lat_z", "lon_z")
    meta = Tables(spark, root).building_catalog.select(
        "building_id", F.when(F.col("building_type") == "commercial", 1).when(F.col("building_type") == "residential", 0)
        .cast("int").alias("type_code"))
    j = kept.join(arrays, "building_id").join(loc, "building_id", "left").join(meta, "building_id", "left")
    ptr = F.col("pointer")
    win = F.slice("_s", ptr - 168 + 1, F.lit(192))
    out = j.filter((ptr >= 168) & (ptr + 24 <= F.size("_s"))).select(
        "shard", "building_id", "pointer", "lat_z", "lon_z", "type_code",
        *[F.transform(win, _field(f)).alias(f) for f in fields])
    order = F.xxhash64(F.lit(seed), F.lit("order"), "building_id", "pointer")
    return out.repartition(shards, "shard").sortWithinPartitions("shard", order)
