"""Point metrics, probabilistic scores and losses over the ``forecasts`` layout.

``e = y - y_hat``, so a positive bias means under-forecasting. Normalized metrics divide by the
mean of all actual values of the group (after the square root for ``cvrmse``) and are null when
that mean is 0.

Every metric is a function of a few sums per ``(model, building_id, step)`` - the metric state.
The forecast table is aggregated once, with map-side partial sums, into that state; overall,
per-step and per-type metrics and merged batches are then cheap aggregates of the small state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadcast.functions.special import gaussian_crps_sql

FORECAST_KEY = ("model", "building_id", "origin_ts", "step")
STATE_SUMS = ("n", "sum_y", "sum_e", "sum_abs_e", "sum_e2")
NORMALIZED = ("cvrmse", "nmae", "nmbe")
NLL_FLOOR = 1e-6


def distinct_forecasts(forecasts: DataFrame, cols=None) -> DataFrame:
    """Forecast rows with repeated copies counted once (copies agree on every column)."""
    cols = list(cols or forecasts.columns)
    return forecasts.select(*cols).distinct()


def point_rows(forecasts: DataFrame) -> DataFrame:
    """Rows usable for point metrics: both ``y`` and ``y_hat`` present."""
    return forecasts.filter(F.col("y").isNotNull() & F.col("y_hat").isNotNull())


def metric_state(forecasts: DataFrame, by=("model", "building_id", "step")) -> DataFrame:
    """Per group: count and sums of y, e, |e| and e^2 over rows with both values."""
    e = F.col("y") - F.col("y_hat")
    return point_rows(forecasts).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.sum("y").alias("sum_y"), F.sum(e).alias("sum_e"),
        F.sum(F.abs(e)).alias("sum_abs_e"), F.sum(e * e).alias("sum_e2"))


def rollup_state(state: DataFrame, by) -> DataFrame:
    """Sums of a finer state re-aggregated to the coarser grouping ``by``."""
    return state.groupBy(*by).agg(*[F.sum(c).alias(c) for c in STATE_SUMS])


def finalize_point(state: DataFrame) -> DataFrame:
    """Adds rmse, mae and mbe from the sums."""
    n = F.col("n")
    return (state.withColumn("rmse", F.sqrt(F.col("sum_e2") / n))
            .withColumn("mae", F.col("sum_abs_e") / n)
            .withColumn("mbe", F.col("sum_e") / n))


def finalize_normalized(state: DataFrame, mean_col: str | None = None) -> DataFrame:
    """Adds cvrmse, nmae and nmbe; the divisor is ``mean_col`` or the group's own mean of y."""
    s = finalize_point(state)
    m = F.col(mean_col) if mean_col else F.col("sum_y") / F.col("n")
    return (s.withColumn("cvrmse", F.try_divide(F.col("rmse"), m))
            .withColumn("nmae", F.try_divide(F.col("mae"), m))
            .withColumn("nmbe", F.try_divide(F.col("mbe"), m)))


def point_metrics(forecasts: DataFrame, by=("model", "building_id")) -> DataFrame:
    """rmse, mae and mbe per group."""
    return finalize_point(rollup_state(metric_state(forecasts, (*by, "step")), by))


def normalized_metrics(forecasts: DataFrame, by=("model", "building_id")) -> DataFrame:
    """cvrmse (also called nrmse), nmae and nmbe per group."""
    return finalize_normalized(rollup_state(metric_state(forecasts, (*by, "step")), by))


def metrics_by_step(forecasts: DataFrame, by=("model", "building_id"), state: DataFrame | None = None) -> DataFrame:
    """Normalized metrics per horizon step, each divided by the mean of y over all steps."""
    st = state if state is not None else metric_state(forecasts, (*by, "step"))
    overall = rollup_state(st, by).select(*by, (F.col("sum_y") / F.col("n")).alias("_mean_all"))
    return finalize_normalized(st.join(overall, list(by)), "_mean_all")


def metrics_by_type(forecasts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Normalized metrics pooled over all rows of each building type per model."""
    types = catalog.select("building_id", "building_type").filter(F.col("building_type").isNotNull())
    st = metric_state(forecasts, ("model", "building_id", "step"))
    return finalize_normalized(rollup_state(st.join(types, "building_id"), ("model", "building_type")))


def gaussian_crps(forecasts: DataFrame, by=("model", "building_id", "step")) -> DataFrame:
    """Mean closed-form Gaussian CRPS per group over rows with y, mu and sigma > 0."""
    ok = forecasts.filter(F.col("y").isNotNull() & F.col("mu").isNotNull() & (F.col("sigma") > 0))
    return ok.groupBy(*by).agg(F.avg(F.expr(gaussian_crps_sql("y", "mu", "sigma"))).alias("crps"))


def bin_weights(token_values: list[float]) -> list[float]:
    """Width of each token's bin: the first bin starts at 0, the others span neighbour midpoints."""
    c = token_values
    if len(c) < 2:
        return [float(c[0])] if c else []
    w = [c[0] + (c[1] - c[0]) / 2.0]
    w += [(c[k + 1] - c[k - 1]) / 2.0 for k in range(1, len(c) - 1)]
    w.append((c[-1] - c[-2]) / 2.0)
    return w


def with_softmax_terms(df: DataFrame, logits: str = "logits", scale: float = 1.0) -> DataFrame:
    """Adds ``_lm`` (largest scaled logit) and ``_lz`` (softmax denominator) as columns.

    Computed once per row, so lambdas over the logits can read them without recomputing them
    for every element.
    """
    lg = F.col(logits)
    out = df.withColumn("_lm", F.array_max(lg) / scale)
    return out.withColumn("_lz", F.aggregate(lg, F.lit(0.0), lambda a, x: a + F.exp(x / scale - F.col("_lm"))))


def rps_expr(logits: Column, true_token: Column, token_values: list[float]) -> Column:
    """Ranked probability score of one row: sum_k w[k] * (P[k] - 1{k >= true})^2.

    P is the cumulative softmax; one pass over the logits with a running sum, JVM-side. Needs the
    ``with_softmax_terms`` columns.
    """
    w = F.array(*[F.lit(float(x)) for x in bin_weights(token_values)])
    m, z = F.col("_lm"), F.col("_lz")

    def step(acc, x):
        cum = acc["s"] + F.exp(x - m) / z
        ind = F.when(acc["k"] >= true_token, 1.0).otherwise(0.0)
        return F.struct((acc["k"] + 1).alias("k"), cum.alias("s"),
                        (acc["r"] + F.get(w, acc["k"]) * (cum - ind) * (cum - ind)).alias("r"))

    init = F.struct(F.lit(0).alias("k"), F.lit(0.0).alias("s"), F.lit(0.0).alias("r"))
    return F.aggregate(logits, init, step, lambda acc: acc["r"])


def cross_entropy_expr(logits: Column, true_token: Column) -> Column:
    """``logsumexp(logits) - logits[true]``."""
    m = F.array_max(logits)
    z = F.aggregate(logits, F.lit(0.0), lambda a, x: a + F.exp(x - m))
    return m + F.log(z) - F.get(logits, true_token)


def gaussian_nll_expr(y: Column, mu: Column, sigma: Column) -> Column:
    """``(ln v + (y - mu)^2 / v) / 2`` with ``v = max(sigma^2, 1e-6)``; no constant term."""
    v = F.greatest(sigma * sigma, F.lit(NLL_FLOOR))
    return (F.log(v) + (y - mu) * (y - mu) / v) / 2.0


def categorical_rps(tokenized: DataFrame, token_values: list[float], by=("model", "building_id", "step")) -> DataFrame:
    """Mean RPS per group; ``tokenized`` carries ``logits`` and the true token in ``y_token``."""
    ok = with_softmax_terms(tokenized.filter(F.col("logits").isNotNull() & F.col("y_token").isNotNull()))
    return ok.groupBy(*by).agg(F.avg(rps_expr(F.col("logits"), F.col("y_token"), token_values)).alias("rps"))


def loss_summary(tokenized: DataFrame, by=()) -> DataFrame:
    """Mean loss per model, and per ``by``, on stored values: mse, Gaussian nll or cross-entropy.

    A model is Gaussian when it stores ``mu``, categorical when it stores ``logits``; ``n`` counts the rows
    that have all inputs of its loss. ``perplexity = exp(mean cross-entropy)`` for categorical models,
    null otherwise.
    """
    y, yh, mu, sg, lg = (F.col(c) for c in ("y", "y_hat", "mu", "sigma", "logits"))
    losses = {
        "mse": F.when(y.isNotNull() & yh.isNotNull(), (y - yh) * (y - yh)),
        "nll": F.when(y.isNotNull() & mu.isNotNull() & sg.isNotNull(), gaussian_nll_expr(y, mu, sg)),
        "ce": F.when(lg.isNotNull() & F.col("y_token").isNotNull(), cross_entropy_expr(lg, F.col("y_token"))),
    }
    sums = [f(v).alias(f"_{f.__name__}_{k}") for k, v in losses.items() for f in (F.avg, F.count)]
    per_group = tokenized.groupBy("model", *by).agg(F.count(mu).alias("_mu"), F.count(lg).alias("_lg"), *sums)
    model = Window.partitionBy("model")
    kind = F.when(F.sum("_lg").over(model) > 0, "ce").when(F.sum("_mu").over(model) > 0, "nll").otherwise("mse")

    def of_kind(f: str) -> Column:
        return F.coalesce(*[F.when(F.col("loss_kind") == k, F.col(f"_{f}_{k}")) for k in losses])

    return per_group.withColumn("loss_kind", kind).select(
        "model", *by, "loss_kind", of_kind("avg").alias("loss"), of_kind("count").alias("n"),
        F.when(F.col("loss_kind") == "ce", F.exp("_avg_ce")).alias("perplexity"))


def token_scores(tokenized: DataFrame, token_values: list[float]) -> DataFrame:
    """Per forecast with logits: value of the likeliest token ``p``, cross-entropy ``ce`` and ``rps``.

    Rows are scored before copies go, so the logits are never shuffled.
    """
    lg, true = F.col("logits"), F.col("y_token")
    rows = with_softmax_terms(tokenized.filter(lg.isNotNull() & true.isNotNull()))
    values = F.array(*[F.lit(float(v)) for v in token_values])
    scored = rows.select(*FORECAST_KEY, "y", F.get(values, (F.array_position(lg, F.array_max(lg)) - 1).cast("int")).alias("p"),
                         cross_entropy_expr(lg, true).alias("ce"), rps_expr(lg, true, token_values).alias("rps"))
    return scored.dropDuplicates(list(FORECAST_KEY))


def custom_metric(forecasts: DataFrame, error_fn: Callable[[Column, Column], Column], name: str,
                  by=("model", "building_id"), normalize: bool = False, root: bool = False) -> DataFrame:
    """A user's per-row error ``error_fn(y, y_hat)`` averaged per group like the built-ins.

    ``root`` takes the square root of the mean (as rmse does); ``normalize`` then divides by the
    group's mean actual value.
    """
    rows = point_rows(forecasts)
    agg = rows.groupBy(*by).agg(F.avg(error_fn(F.col("y"), F.col("y_hat"))).alias("_m"), F.avg("y").alias("_y"))
    v = F.sqrt("_m") if root else F.col("_m")
    if normalize:
        v = F.try_divide(v, F.col("_y"))
    return agg.select(*by, F.lit(name).alias("metric"), v.alias("value"))


# ---------------------------------------------------------------------------------------------
# Accumulating batches
# ---------------------------------------------------------------------------------------------

def merge_state(state: DataFrame | None, batch_state: DataFrame, by=("model", "building_id", "step")) -> DataFrame:
    """State after adding a batch's sums: a union and a grouped sum, so order does not matter."""
    if state is None:
        return batch_state
    return rollup_state(state.unionByName(batch_state), by)


def long_report(wide: DataFrame, keys, metrics, step_col: Column | None = None) -> DataFrame:
    """Unpivot metric columns to ``metric, value`` rows (nulls kept), adding ``step``."""
    base = wide.select(*keys, (step_col if step_col is not None else F.col("step")).alias("step"), *metrics)
    return base.unpivot([*keys, "step"], list(metrics), "metric", "value")


def score_state(forecasts: DataFrame, token_values: list[float] | None = None,
                by=("model", "building_id", "step")) -> DataFrame:
    """Every per-group sum the reports need, in one pass over the forecasts.

    Point sums count rows with both values; ``crps_sum``/``crps_n`` rows with a Gaussian
    (sigma > 0); ``rps_sum``/``rps_n`` rows with logits and a true token (``y_token``), when a
    codebook is given. Overall, per-step and per-type reports all derive from this small table.
    """
    y, yh = F.col("y"), F.col("y_hat")
    ok = y.isNotNull() & yh.isNotNull()
    e = y - yh
    g_ok = y.isNotNull() & F.col("mu").isNotNull() & (F.col("sigma") > 0)
    crps = F.expr(gaussian_crps_sql("y", "mu", "sigma"))
    aggs = [F.count(F.when(ok, 1)).alias("n"), F.sum(F.when(ok, y)).alias("sum_y"), F.sum(F.when(ok, e)).alias("sum_e"),
            F.sum(F.when(ok, F.abs(e))).alias("sum_abs_e"), F.sum(F.when(ok, e * e)).alias("sum_e2"),
            F.sum(F.when(g_ok, crps)).alias("crps_sum"), F.count(F.when(g_ok, 1)).alias("crps_n")]
    if token_values is not None:
        r_ok = F.col("logits").isNotNull() & F.col("y_token").isNotNull()
        aggs += [F.sum(F.when(r_ok, rps_expr(F.col("logits"), F.col("y_token"), token_values))).alias("rps_sum"),
                 F.count(F.when(r_ok, 1)).alias("rps_n")]
    source = with_softmax_terms(forecasts) if token_values is not None else forecasts
    return source.groupBy(*by).agg(*aggs)


SCORE_SUMS = STATE_SUMS + ("crps_sum", "crps_n", "rps_sum", "rps_n")


def rollup_scores(state: DataFrame, by) -> DataFrame:
    """``score_state`` sums re-aggregated to a coarser grouping."""
    return state.groupBy(*by).agg(*[F.sum(c).alias(c) for c in SCORE_SUMS if c in state.columns])


def report_rows(state: DataFrame, keys=("model", "building_id")) -> DataFrame:
    """Long rows ``keys, metric, step, value`` from ``score_state``.

    Normalized metrics overall (``step`` null) and per step (over the all-steps mean), and the
    mean CRPS / RPS per step where present.
    """
    keys = list(keys)
    overall = finalize_normalized(rollup_scores(state, keys)).filter(F.col("n") > 0)
    mean_all = overall.select(*keys, (F.col("sum_y") / F.col("n")).alias("_mean_all"))
    per_step = finalize_normalized(state.filter(F.col("n") > 0).join(mean_all, keys), "_mean_all")
    rows = (long_report(overall, keys, NORMALIZED, F.lit(None).cast("int"))
            .unionByName(long_report(per_step, keys, NORMALIZED)))
    for rule in ("crps", "rps"):
        if f"{rule}_sum" in state.columns:
            rows = rows.unionByName(state.filter(F.col(f"{rule}_n") > 0).select(
                *keys, "step", F.lit(rule).alias("metric"), (F.col(f"{rule}_sum") / F.col(f"{rule}_n")).alias("value")))
    return rows
