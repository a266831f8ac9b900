"""Jobs on the simulated corpus: stored hourly corpus, training index, samples, scalers, tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.functions.hashing import seeded_hash, seeded_hash_sql, seeded_uniform
from loadcast.operators import features as ft
from loadcast.operators import quantize as qz
from loadcast.operators import readings as rd
from loadcast.operators import sampling as sm
from loadcast.operators import scalers as sc
from loadcast.operators import series as sr
from loadcast.operators import splits as sp
from loadcast.operators import weather as wx
from loadcast.operators.joins import checked_broadcast, matched
from loadcast.plans.cleaning import HOURLY_SERIES_CTE
from loadcast.session import work_path
from loadcast.sources.sinks import path_exists, record_finished, save_params, unfinished, write_partitions
from loadcast.sources.tables import Tables

CORPUS_PARTITIONS = ("dataset", "census_region", "puma_id")
CORPUS_SCHEMA = ("building_id bigint, hour timestamp_ntz, energy_kwh double, dataset string, "
                 "census_region string, puma_id string")
CORPUS_COLS = ("dataset", "census_region", "puma_id", "building_id", "hour", "energy_kwh")
SEED = 0
# Last hour positions of the training index: typical-weather years keep 8,736 hours for
# training, actual-weather years keep 8,400 and use hours up to 8,736 for validation.
TYPICAL_HOURS = 8736
ACTUAL_HOURS = 8400
# Target hours of the windows to train on: far above what a year of readings of a million buildings holds.
TOKEN_BUDGET = 1_000_000_000


def simulated_buildings(spark: SparkSession, root: str) -> DataFrame:
    """Simulated buildings with dataset, area and the area's census region."""
    t = Tables(spark, root)
    cat = t.building_catalog.filter(F.col("dataset").startswith("sim_")).select("building_id", "dataset", "puma_id")
    regions = F.broadcast(t.puma_centroids.select("puma_id", "census_region"))
    return cat.join(regions, "puma_id", "left")


def corpus_rows(spark: SparkSession, root: str, buildings: DataFrame | None = None) -> DataFrame:
    """Hourly energy of simulated buildings on a full grid from first to last hour, gaps 0.

    ``buildings`` (default: all simulated ones) restricts the readings before anything shuffles.
    """
    t = Tables(spark, root)
    chosen = buildings if buildings is not None else simulated_buildings(spark, root)
    readings = t.meter_readings.join(checked_broadcast(chosen.select("building_id"))[0], "building_id", "left_semi")
    hourly = rd.hourly_energy(readings, t.building_catalog)
    grid = sr.fill_zero(sr.regularize(hourly, keys=("building_id",), value="energy_kwh"), "energy_kwh")
    return grid.join(chosen, "building_id").select(*CORPUS_COLS)


def hourly_corpus(spark: SparkSession, root: str) -> DataFrame:
    """The stored corpus, built first if needed (see ``build_hourly_corpus``)."""
    return build_hourly_corpus(spark, root)


def build_hourly_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Stores the simulated hourly corpus as Parquet partitioned by dataset, region and area.

    Areas recorded as finished are skipped. After a stop, a rerun writes the others and replaces
    what was stored of them, so no hour is lost or doubled; the stored corpus is returned.
    """
    path = work_path(spark, "hourly_corpus", root)
    todo = unfinished(spark, simulated_buildings(spark, root), path, CORPUS_PARTITIONS)
    if todo.limit(1).count():
        write_partitions(corpus_rows(spark, root, todo), path, CORPUS_PARTITIONS)
        record_finished(todo, path, CORPUS_PARTITIONS)
    return spark.read.schema(CORPUS_SCHEMA).parquet(path).select(*CORPUS_COLS)


CORPUS_CTE = HOURLY_SERIES_CTE + """,
sim AS (SELECT building_id, hour, load AS energy_kwh FROM hourly WHERE simulated),
cb AS (SELECT building_id, min(hour) AS lo, max(hour) AS hi FROM sim GROUP BY 1),
cs AS (SELECT building_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour FROM cb),
corpus AS (
  SELECT b.dataset, p.census_region, b.puma_id, s.building_id, s.hour, coalesce(h.energy_kwh, 0.0) AS energy_kwh
  FROM cs s LEFT JOIN sim h USING (building_id, hour)
  JOIN building_catalog b ON b.building_id = s.building_id
  LEFT JOIN puma_centroids p ON p.puma_id = b.puma_id)"""

BUILD_HOURLY_CORPUS_SQL = "WITH " + CORPUS_CTE + """
SELECT dataset, census_region, puma_id, building_id, hour, energy_kwh FROM corpus"""


def corpus_holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """Each simulated building labelled test when its area is withheld, else train."""
    t = Tables(spark, root)
    sim = t.building_catalog.filter(F.col("dataset").startswith("sim_")).select("building_id", "puma_id")
    return sp.holdout_split(sim, t.withheld_pumas).select("building_id", "puma_id", "split")


HOLDOUT_CTE = """
held AS (SELECT DISTINCT regexp_replace(trim(entry), '^puma=', '') AS puma_id FROM withheld_pumas),
hs AS (
  SELECT building_id, puma_id, CASE WHEN puma_id IN (SELECT puma_id FROM held) THEN 'test' ELSE 'train' END AS split
  FROM building_catalog WHERE starts_with(dataset, 'sim_'))"""

CORPUS_HOLDOUT_SPLIT_SQL = "WITH " + HOLDOUT_CTE + """
SELECT building_id, puma_id, split FROM hs"""


def calendar_split(spark: SparkSession, root: str) -> DataFrame:
    """Corpus hours labelled validation from 17 December in actual-weather releases, else train."""
    return sp.calendar_split(hourly_corpus(spark, root)).select("building_id", "hour", "split")


CALENDAR_SPLIT_SQL = "WITH " + CORPUS_CTE + """
SELECT building_id, hour,
  CASE WHEN ends_with(dataset, '_actual') AND hour >= make_timestamp(year(hour), 12, 17, 0, 0, 0)
       THEN 'validation' ELSE 'train' END AS split
FROM corpus"""


def window_index(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Training and validation window pointers of each training building (not stored)."""
    corpus = hourly_corpus(spark, root)
    n = corpus.groupBy("building_id", "dataset", "puma_id").agg(F.count(F.lit(1)).alias("n"))
    train = corpus_holdout_split(spark, root).filter(F.col("split") == "train").select("building_id")
    b = n.join(train, "building_id", "left_semi").withColumn("_off", F.pmod(seeded_hash(seed, "building_id"), F.lit(24)))
    typical = F.col("dataset").endswith("_typical")
    h = F.when(typical, F.lit(TYPICAL_HOURS)).otherwise(F.lit(ACTUAL_HOURS))

    def starts(first, last):
        return F.when(last >= first, F.sequence(first.cast("int"), last.cast("int"), F.lit(24)))

    tr_last = F.least(h, F.col("n")) - 193
    va_first = F.lit(ACTUAL_HOURS) + F.col("_off")
    va_last = F.least(F.lit(TYPICAL_HOURS), F.col("n")) - 193
    tr = b.select("dataset", "puma_id", "building_id", F.lit("train").alias("split"),
                  F.explode(starts(F.col("_off"), tr_last)).alias("_s"))
    va = b.filter(F.col("dataset").endswith("_actual")).select(
        "dataset", "puma_id", "building_id", F.lit("validation").alias("split"),
        F.explode(starts(va_first, va_last)).alias("_s"))
    return tr.unionByName(va).select("dataset", "puma_id", "building_id", "split",
                                     (F.col("_s") + 168).cast("int").alias("pointer"))


def build_window_index(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Stores the window index (one folder per split) and returns the stored rows."""
    path = work_path(spark, f"window_index-{seed}", root)
    if not path_exists(spark, path + "/_SUCCESS"):
        window_index(spark, root, seed).write.mode("overwrite").partitionBy("split").parquet(path)
    schema = "dataset string, puma_id string, building_id bigint, pointer int, split string"
    return spark.read.schema(schema).parquet(path).select("dataset", "puma_id", "building_id", "split", "pointer")


INDEX_CTE = CORPUS_CTE + "," + HOLDOUT_CTE + f""",
nb AS (
  SELECT c.building_id, c.dataset, c.puma_id, count(*) AS n, {seeded_hash_sql(SEED, "c.building_id")} % 24 AS off
  FROM corpus c JOIN hs ON hs.building_id = c.building_id AND hs.split = 'train'
  GROUP BY c.building_id, c.dataset, c.puma_id),
idx AS (
  SELECT dataset, puma_id, building_id, 'train' AS split, CAST(s + 168 AS INTEGER) AS pointer
  FROM (SELECT *, unnest(range(off, least(CASE WHEN ends_with(dataset, '_typical') THEN {TYPICAL_HOURS}
                                                ELSE {ACTUAL_HOURS} END, n) - 192, 24)) AS s FROM nb)
  UNION ALL
  SELECT dataset, puma_id, building_id, 'validation', CAST(s + 168 AS INTEGER)
  FROM (SELECT *, unnest(range({ACTUAL_HOURS} + off, least({TYPICAL_HOURS}, n) - 192, 24)) AS s
        FROM nb WHERE ends_with(dataset, '_actual')))"""

BUILD_WINDOW_INDEX_SQL = "WITH " + INDEX_CTE + """
SELECT dataset, puma_id, building_id, split, pointer FROM idx"""


def gather_windows(spark: SparkSession, root: str, context: int = 168, horizon: int = 24) -> DataFrame:
    """Context and target values of every index row, sliced from one sorted array per building."""
    corpus = hourly_corpus(spark, root)
    arrays = corpus.groupBy("building_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("hour", "energy_kwh"))), lambda x: x["energy_kwh"]).alias("_v"))
    idx = build_window_index(spark, root).select("building_id", "split", "pointer")
    j = idx.join(arrays, "building_id")
    p = F.col("pointer")
    ok = (p >= context) & (p + horizon <= F.size("_v"))
    return j.filter(ok).select("building_id", "split", "pointer",
                               F.slice("_v", p - context + 1, F.lit(context)).alias("context"),
                               F.slice("_v", p + 1, F.lit(horizon)).alias("target"))


GATHER_WINDOWS_SQL = "WITH " + INDEX_CTE + """,
arr AS (SELECT building_id, list(energy_kwh ORDER BY hour) AS v FROM corpus GROUP BY building_id)
SELECT i.building_id, i.split, i.pointer, a.v[i.pointer - 167 : i.pointer] AS context,
       a.v[i.pointer + 1 : i.pointer + 24] AS target
FROM idx i JOIN arr a USING (building_id)
WHERE i.pointer >= 168 AND i.pointer + 24 <= len(a.v)"""


def index_lines(index: DataFrame, regions: DataFrame) -> DataFrame:
    """Fixed-width text lines: dataset, region, area, id padded to 6 and pointer to 4, tab-separated."""
    j = index.join(F.broadcast(regions.select("puma_id", "census_region")), "puma_id", "left")
    line = F.concat_ws("\t", F.coalesce("dataset", F.lit("")), F.coalesce("census_region", F.lit("")),
                       F.coalesce("puma_id", F.lit("")), F.format_string("%06d", F.col("building_id")),
                       F.format_string("%04d", F.col("pointer")))
    return j.select("split", line.alias("value"))


def read_index_lines(spark: SparkSession, path: str) -> DataFrame:
    """Parses stored index lines back into rows; the split comes from the folder name."""
    raw = spark.read.schema("value string, split string").text(path)
    parts = F.split("value", "\t")
    return raw.select(F.get(parts, 3).cast("bigint").alias("building_id"), "split",
                      F.get(parts, 4).cast("int").alias("pointer"), F.col("value").alias("line"))


def window_index_text(spark: SparkSession, root: str) -> DataFrame:
    """Writes the index as one text file set per split and reads it back."""
    path = work_path(spark, "window_index_text", root)
    lines = index_lines(build_window_index(spark, root), Tables(spark, root).puma_centroids)
    lines.write.mode("overwrite").partitionBy("split").text(path)
    return read_index_lines(spark, path)


WINDOW_INDEX_TEXT_SQL = "WITH " + INDEX_CTE + """
SELECT i.building_id, i.split, i.pointer,
       concat_ws(chr(9), coalesce(i.dataset, ''), coalesce(p.census_region, ''), coalesce(i.puma_id, ''),
                 printf('%06d', i.building_id), printf('%04d', i.pointer)) AS line
FROM idx i LEFT JOIN puma_centroids p USING (puma_id)"""


def shuffle_shards(spark: SparkSession, root: str, shards: int = 16, token_budget: int = TOKEN_BUDGET,
                   seed: int = SEED) -> DataFrame:
    """About ``token_budget / 24`` training windows spread over seeded shards in seeded order."""
    idx = build_window_index(spark, root).filter(F.col("split") == "train").select("building_id", "pointer")
    return sm.shard_windows(idx, shards, token_budget, seed).select("building_id", "pointer", "shard")


def sample_for_fit(spark: SparkSession, root: str, areas: int = 10, max_rows: int = 1_000_000,
                   seed: int = SEED) -> DataFrame:
    """Ten seeded areas per dataset and region, then at most ``max_rows`` seeded corpus rows."""
    corpus = hourly_corpus(spark, root)
    groups = corpus.select("dataset", "census_region", "puma_id").distinct()
    chosen = sm.sample_per_group(groups, ("dataset", "census_region"), "puma_id", areas, seed)
    rows = matched(corpus, chosen, "dataset", "census_region", "puma_id", how="left_semi")
    rid = F.concat_ws(":", F.col("building_id").cast("string"), F.regexp_replace(F.substring(F.col("hour").cast("string"), 1, 13), "[- ]", ""))
    rows = rows.withColumn("_u", seeded_uniform(seed, rid)).withColumn("_g", F.lit(0))
    capped = sm.smallest_k(rows, ("_g",), "_u", max_rows)
    return capped.select("building_id", "hour", "energy_kwh")


SAMPLE_FOR_FIT_SQL = "WITH " + CORPUS_CTE + f""",
ar AS (SELECT DISTINCT dataset, census_region, puma_id FROM corpus),
ach AS (
  SELECT dataset, puma_id FROM (
    SELECT *, row_number() OVER (PARTITION BY dataset, census_region ORDER BY {seeded_hash_sql(SEED, "puma_id")}) AS r
    FROM ar) WHERE r <= 10),
rws AS (
  SELECT c.*, {seeded_hash_sql(SEED, "CAST(c.building_id AS VARCHAR) || ':' || strftime(c.hour, '%Y%m%d%H')")} AS u
  FROM corpus c JOIN ach ON c.dataset = ach.dataset AND c.puma_id IS NOT DISTINCT FROM ach.puma_id)
SELECT building_id, hour, energy_kwh FROM (SELECT *, row_number() OVER (ORDER BY u) AS r FROM rws) WHERE r <= 1000000"""


def ablation_subset(spark: SparkSession, root: str, n: int = 16, seed: int = SEED) -> DataFrame:
    """``n // 4`` simulated buildings per dataset, area by area in a seeded region and area order."""
    sub = sm.clustered_subset(simulated_buildings(spark, root), n, seed)
    return sub.select("dataset", "building_id", "puma_id")


ABLATION_SUBSET_SQL = f"""
WITH sb AS (
  SELECT b.dataset, b.building_id, b.puma_id, p.census_region FROM building_catalog b
  LEFT JOIN puma_centroids p ON p.puma_id = b.puma_id WHERE starts_with(b.dataset, 'sim_')),
o AS (
  SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY {seeded_hash_sql(SEED, "coalesce(census_region, '')")},
                               census_region, {seeded_hash_sql(SEED, "coalesce(puma_id, '')")}, puma_id, building_id) AS r
  FROM sb)
SELECT dataset, building_id, puma_id FROM o WHERE r <= 16 // 4"""


# ---------------------------------------------------------------------------------------------
# Fitted scalers and the tokenizer
# ---------------------------------------------------------------------------------------------

def _withheld(spark, root):
    return sp.withheld_ids(Tables(spark, root).withheld_pumas)


def latlon_scale_fit(spark: SparkSession, root: str) -> DataFrame:
    """Centre and scale of area coordinates from the four census regions, withheld areas excluded."""
    return sc.latlon_fit(Tables(spark, root).puma_centroids, _withheld(spark, root)).select("coordinate", "centre", "scale")


LATLON_CTE = """
held AS (SELECT DISTINCT regexp_replace(trim(entry), '^puma=', '') AS puma_id FROM withheld_pumas),
reg AS (
  SELECT census_region, avg(latitude) AS am, stddev_samp(latitude) AS asd, avg(longitude) AS om, stddev_samp(longitude) AS osd
  FROM puma_centroids WHERE puma_id NOT IN (SELECT puma_id FROM held) GROUP BY census_region),
fit AS (SELECT avg(am) AS lat_c, avg(asd) AS lat_s, avg(om) AS lon_c, avg(osd) AS lon_s FROM reg)"""

LATLON_SCALE_FIT_SQL = "WITH " + LATLON_CTE + """
SELECT 'latitude' AS coordinate, lat_c AS centre, lat_s AS scale FROM fit
UNION ALL SELECT 'longitude', lon_c, lon_s FROM fit"""


def attach_centroid(spark: SparkSession, root: str) -> DataFrame:
    """Normalized area centroid of every simulated building; an unknown area fails the job."""
    t = Tables(spark, root)
    fit = {r["coordinate"]: r for r in latlon_scale_fit(spark, root).collect()}
    centre = {k: v["centre"] for k, v in fit.items()}
    scale = {k: v["scale"] for k, v in fit.items()}
    sim = t.building_catalog.filter(F.col("dataset").startswith("sim_")).select("building_id", "puma_id")
    return ft.attach_centroid(sim, t.puma_centroids, centre, scale).select("building_id", "puma_id", "lat_z", "lon_z")


ATTACH_CENTROID_SQL = "WITH " + LATLON_CTE + """
SELECT b.building_id, b.puma_id, (p.latitude - f.lat_c) / f.lat_s AS lat_z, (p.longitude - f.lon_c) / f.lon_s AS lon_z
FROM building_catalog b LEFT JOIN puma_centroids p ON p.puma_id = b.puma_id, fit f
WHERE starts_with(b.dataset, 'sim_')"""


def standard_scale_fit(spark: SparkSession, root: str) -> DataFrame:
    """Global mean and population deviation of corpus load and of each weather variable; stored."""
    load = sc.standard_fit(hourly_corpus(spark, root).withColumnRenamed("energy_kwh", "load"), ["load"])
    weather = sc.standard_fit(Tables(spark, root).county_weather, list(wx.VARIABLES))
    out = load.unionByName(weather)
    path = work_path(spark, "standard_scale", root)
    save_params(out, path)
    return spark.read.parquet(path).select("column", "mean", "std")


STANDARD_SCALE_FIT_SQL = "WITH " + CORPUS_CTE + """
SELECT 'load' AS "column", avg(energy_kwh) AS mean, stddev_pop(energy_kwh) AS std FROM corpus
""" + "".join(f"""UNION ALL SELECT '{v}', avg({v}), stddev_pop({v}) FROM county_weather
""" for v in wx.VARIABLES)


def boxcox_params(spark: SparkSession, root: str) -> dict:
    """Box-Cox parameters of the corpus load, fitted once per input and then read back."""
    path = work_path(spark, "boxcox", root)
    if not path_exists(spark, path + "/_SUCCESS"):
        p = sc.boxcox_fit(hourly_corpus(spark, root), "energy_kwh")
        save_params(spark.createDataFrame([(p["lambda"], p["mean"], p["std"])], "lambda double, mean double, std double"),
                    path)
    r = spark.read.parquet(path).first()
    return {"lambda": r["lambda"], "mean": r["mean"], "std": r["std"]}


def boxcox_fit(spark: SparkSession, root: str) -> DataFrame:
    """Maximum-likelihood Box-Cox lambda of corpus load with the transformed mean and deviation."""
    boxcox_params(spark, root)
    return spark.read.parquet(work_path(spark, "boxcox", root)).select("lambda", "mean", "std")


def boxcox_transform(spark: SparkSession, root: str) -> DataFrame:
    """Standardized Box-Cox value of every corpus hour and its inverse (which keeps the shift)."""
    p = boxcox_params(spark, root)
    z = sc.boxcox_transform(F.col("energy_kwh"), p)
    return hourly_corpus(spark, root).select("building_id", "hour", z.alias("z")).withColumn(
        "back", sc.boxcox_inverse(F.col("z"), p))


def unscale_gaussian(spark: SparkSession, root: str, kind: str = "boxcox") -> DataFrame:
    """Stored Gaussian forecasts read as Box-Cox-scale values, brought back to kWh."""
    p = boxcox_params(spark, root)
    g = Tables(spark, root).model_forecasts.filter(F.col("model") == "gauss_avg")
    mu, sigma = sc.unscale_gaussian(F.col("mu"), F.col("sigma"), p, kind)
    return g.select("model", "building_id", "origin_ts", "step", mu.alias("mu_kwh"), sigma.alias("sigma_kwh"))


def quantizer_fit(spark: SparkSession, root: str, k: int = 48) -> DataFrame:
    """One-dimensional k-means codebook of corpus load with close centroids merged; stored."""
    path = work_path(spark, f"codebook-{k}", root)
    if not path_exists(spark, path + "/_SUCCESS"):
        cents, _ = qz.kmeans_1d(hourly_corpus(spark, root), "energy_kwh", k)
        save_params(qz.Codebook(cents).to_frame(spark), path)
    return spark.read.parquet(path).select("centroid", "token", "token_value")


def tokenize_load(spark: SparkSession, root: str) -> DataFrame:
    """Merged token of each corpus hour's nearest stored codebook centroid."""
    book = qz.Codebook.from_table(Tables(spark, root).load_codebook)
    return qz.tokenize(hourly_corpus(spark, root), "energy_kwh", book).select("building_id", "hour", "token")


def detokenize(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of ``tokenize_load`` mapped back to their merged centroid values."""
    book = qz.Codebook.from_table(Tables(spark, root).load_codebook)
    return qz.detokenize(tokenize_load(spark, root), "token", book).select("building_id", "hour", "value")


TOKENS_CTE = """
cbs AS (SELECT value, row_number() OVER (ORDER BY value) AS rn FROM load_codebook),
walk AS (
  SELECT rn, value, value AS first_v, 0 AS grp FROM cbs WHERE rn = 1
  UNION ALL
  SELECT s.rn, s.value,
         CASE WHEN s.value - w.first_v < 0.01 THEN w.first_v ELSE s.value END,
         CASE WHEN s.value - w.first_v < 0.01 THEN w.grp ELSE w.grp + 1 END
  FROM walk w JOIN cbs s ON s.rn = w.rn + 1),
tok AS (SELECT grp AS token, avg(value) AS token_value FROM walk GROUP BY grp),""" + CORPUS_CTE + """,
ctok AS (
  SELECT c.building_id, c.hour,
         (SELECT grp FROM walk ORDER BY abs(walk.value - c.energy_kwh), walk.value DESC LIMIT 1) AS token
  FROM corpus c)"""

TOKENIZE_LOAD_SQL = "WITH RECURSIVE " + TOKENS_CTE + """
SELECT building_id, hour, token FROM ctok"""

DETOKENIZE_SQL = "WITH RECURSIVE " + TOKENS_CTE + """
SELECT c.building_id, c.hour, t.token_value AS value FROM ctok c JOIN tok t USING (token)"""
