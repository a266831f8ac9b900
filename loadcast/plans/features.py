"""Jobs deriving per-hour features and per-building summaries from the clean series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadcast.functions.hashing import seeded_hash_sql
from loadcast.operators import features as ft
from loadcast.operators.joins import expand_by
from loadcast.operators import readings as rd
from loadcast.operators import sampling as sm
from loadcast.operators import scalers as sc
from loadcast.operators import splits as sp
from loadcast.operators import weather as wx
from loadcast.operators import windows as wn
from loadcast.plans.cleaning import GRID_SERIES_CTE, HOURLY_SERIES_CTE, filled_series, hourly_series, real_buildings
from loadcast.sources.tables import Tables

SEED = 0


def _filled(spark, root, buildings=None):
    return filled_series(spark, root, buildings).select("building_id", "year", "hour", "load")


def time_features(spark: SparkSession, root: str) -> DataFrame:
    """Day of year, weekday and hour of every clean hourly row scaled to about [-1, 1]."""
    return ft.time_features(_filled(spark, root)).select("building_id", "hour", "day_of_year", "day_of_week", "hour_of_day")


_LEAP = "((year(hour) % 4 = 0 AND year(hour) % 100 <> 0) OR year(hour) % 400 = 0)"
TIME_CTE = GRID_SERIES_CTE + f""",
tf AS (
  SELECT building_id, year, hour,
    2.0 * dayofyear(hour) / (CASE WHEN {_LEAP} THEN 365.0 ELSE 364.0 END) - 1.0 AS day_of_year,
    2.0 * isodow(hour) - 2.0 AS dw, 2.0 * hour(hour) / 23.0 - 1.0 AS hour_of_day
  FROM filled)"""

TIME_FEATURES_SQL = "WITH " + TIME_CTE + """
SELECT building_id, hour, day_of_year, dw / 6.0 - 1.0 AS day_of_week, hour_of_day FROM tf"""


def restore_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Scaled calendar features turned back into timestamps, using each row's own year."""
    tf = ft.time_features(_filled(spark, root))
    return ft.restore_timestamps(tf, "year").select("building_id", "hour", "ts")


RESTORE_TIMESTAMPS_SQL = "WITH " + TIME_CTE + f"""
SELECT building_id, hour,
  make_timestamp(year, 1, 1, 0, 0, 0)
    + to_days(CAST(round((day_of_year + 1.0) * (CASE WHEN {_LEAP} THEN 365.0 ELSE 364.0 END) / 2.0) AS INTEGER) - 1)
    + to_hours(CAST(round((hour_of_day + 1.0) * 23.0 / 2.0) AS INTEGER)) AS ts
FROM tf"""


def cyclic_features(spark: SparkSession, root: str) -> DataFrame:
    """Sine and cosine of hour (15 degrees per hour) and month (30 degrees per month)."""
    return ft.cyclic_features(_filled(spark, root)).select("building_id", "hour", "hour_x", "hour_y", "month_x", "month_y")


CYCLIC_FEATURES_SQL = "WITH " + GRID_SERIES_CTE + """
SELECT building_id, hour, sin(radians(15.0 * hour(hour))) AS hour_x, cos(radians(15.0 * hour(hour))) AS hour_y,
       sin(radians(30.0 * month(hour))) AS month_x, cos(radians(30.0 * month(hour))) AS month_y
FROM filled"""


def calendar_one_hot(spark: SparkSession, root: str) -> DataFrame:
    """45 calendar flags per hourly row: weekday, hour of day, month and weekend."""
    return ft.calendar_one_hot(_filled(spark, root)).select("building_id", "hour", *ft.ONE_HOT_COLUMNS)


CALENDAR_ONE_HOT_SQL = "WITH " + GRID_SERIES_CTE + "\nSELECT building_id, hour, " + ", ".join(
    [f"CAST(isodow(hour) - 1 = {i} AS INTEGER) AS dow_{i}" for i in range(7)]
    + [f"CAST(hour(hour) = {i} AS INTEGER) AS hod_{i}" for i in range(24)]
    + [f"CAST(month(hour) = {i} AS INTEGER) AS month_{i}" for i in range(1, 13)]
    + ["CAST(isodow(hour) >= 6 AS INTEGER) AS weekend_true", "CAST(isodow(hour) < 6 AS INTEGER) AS weekend_false"]
) + "\nFROM filled"


def real_building_features(spark: SparkSession, root: str) -> DataFrame:
    """Calendar features and site temperature of every clean hour of the real buildings; unknown is 0."""
    t = Tables(spark, root)
    weather = wx.interpolate_weather(t.site_weather.select("site", "ts", "temperature"), "site", variables=("temperature",))
    sites = t.building_catalog.select("building_id", "site")
    rows = _filled(spark, root, real_buildings(spark, root)).select("building_id", "hour", "load").join(sites, "building_id", "left")
    rows = rows.join(weather.select("site", F.col("ts").alias("hour"), "temperature"), ["site", "hour"], "left")
    featured = ft.calendar_one_hot(ft.cyclic_features(rows))
    return featured.select("building_id", "hour", "load", "hour_x", "hour_y", "month_x", "month_y", *ft.ONE_HOT_COLUMNS,
                           F.coalesce("temperature", F.lit(0.0)).alias("temperature"))


def feature_set(spark: SparkSession, root: str, kind: str = "engineered") -> DataFrame:
    """Model input per hour: simulated buildings from the corpus, with their county's weather.

    ``engineered``: load, hour and month cycles, the 45 calendar flags and raw temperature; real
    buildings are included, with their site's temperature.
    ``sequence``: standardized Box-Cox load, scaled calendar fields, normalized area coordinates,
    building type code and standardized temperature.
    """
    from loadcast.plans import corpus as cp
    from loadcast.plans.weather import join_county_weather

    rows = join_county_weather(spark, root).select("building_id", "hour", F.col("energy_kwh").alias("load"),
                                                   "temperature")
    if kind == "engineered":
        return ft.calendar_one_hot(ft.cyclic_features(rows)).unionByName(real_building_features(spark, root))
    if kind != "sequence":
        raise ValueError("kind must be 'engineered' or 'sequence'")
    p = cp.boxcox_params(spark, root)
    scale = {r["column"]: r for r in cp.standard_scale_fit(spark, root).collect()}
    t = scale["temperature"]
    cat = Tables(spark, root).building_catalog
    loc = cp.attach_centroid(spark, root).select("building_id", "lat_z", "lon_z")
    out = (ft.time_features(rows).join(loc, "building_id", "left")
           .transform(lambda d: ft.attach_metadata(d, cat))
           .withColumn("load", sc.boxcox_transform(F.col("load"), p))
           .withColumn("temperature", sc.standard_transform(F.col("temperature"), t["mean"], t["std"])))
    return out.select("building_id", "hour", "load", "day_of_year", "day_of_week", "hour_of_day", "lat_z", "lon_z",
                      "type_code", "temperature")


def attach_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Building type, its 0/1 code and coordinates on every hourly row."""
    return ft.attach_metadata(hourly_series(spark, root), Tables(spark, root).building_catalog).select(
        "building_id", "hour", "building_type", "type_code", "latitude", "longitude")


ATTACH_METADATA_SQL = "WITH " + HOURLY_SERIES_CTE + """
SELECT h.building_id, h.hour, b.building_type,
  CAST(CASE WHEN b.building_type = 'commercial' THEN 1 WHEN b.building_type = 'residential' THEN 0 END AS INTEGER) AS type_code,
  b.latitude, b.longitude
FROM hourly h LEFT JOIN building_catalog b USING (building_id)"""


# Dataset whose buildings the ``to_wide`` job pivots.
WIDE_DATASET = "metro_homes"


def to_wide(spark: SparkSession, root: str, building_ids=None, dataset: str = WIDE_DATASET) -> DataFrame:
    """Hourly load of one dataset's buildings, one column per building (named by id), absent cells 0.

    The ids are the parameter (by default every building of ``dataset``, read from the catalog),
    so the pivot is told its columns and needs no pass to discover them.
    """
    if building_ids is None:
        cat = Tables(spark, root).building_catalog
        building_ids = [r[0] for r in cat.filter(F.col("dataset") == dataset).select("building_id").orderBy("building_id").collect()]
    ids = sorted(int(b) for b in building_ids)
    rows = _filled(spark, root).filter(F.col("building_id").isin(ids))
    wide = rows.groupBy("hour").pivot("building_id", ids).agg(F.first("load"))
    return wide.select("hour", *[F.coalesce(F.col(str(b)), F.lit(0.0)).alias(str(b)) for b in ids])


TO_WIDE_SQL = "WITH " + GRID_SERIES_CTE + f""",
wd AS (SELECT f.hour, f.building_id, f.load FROM filled f JOIN building_catalog b USING (building_id)
       WHERE b.dataset = '{WIDE_DATASET}')
SELECT hour, coalesce(COLUMNS(* EXCLUDE (hour)), 0.0) FROM (PIVOT wd ON building_id USING first(load) GROUP BY hour)"""


def concat_years(spark: SparkSession, root: str) -> DataFrame:
    """Every (building, hour) where any building of its dataset has an hour; absent loads are 0.

    This is the long form of a wide yearly file whose missing building columns read as zero.
    The hours of each dataset are a calendar-bounded set, broadcast after a size check (salted
    beyond it), so each building expands in its own task rather than one task per dataset; the
    real values then replace the zeros through a union and a grouped sum on (building, hour).
    """
    cat = Tables(spark, root).building_catalog.select("building_id", "dataset")
    rows = _filled(spark, root).join(cat, "building_id")
    hours = rows.select("dataset", "hour").distinct()
    grid = expand_by(cat, hours, "dataset").withColumn("load", F.lit(0.0))
    both = rows.select("dataset", "building_id", "hour", "load").unionByName(grid.select("dataset", "building_id", "hour", "load"))
    return both.groupBy("dataset", "building_id", "hour").agg(F.sum("load").alias("load"))


CONCAT_YEARS_SQL = "WITH " + GRID_SERIES_CTE + """,
fd AS (SELECT f.*, b.dataset FROM filled f JOIN building_catalog b USING (building_id)),
dh AS (SELECT DISTINCT dataset, hour FROM fd)
SELECT b.dataset, b.building_id, dh.hour, coalesce(f.load, 0.0) AS load
FROM building_catalog b JOIN dh ON dh.dataset = b.dataset
LEFT JOIN fd f ON f.building_id = b.building_id AND f.hour = dh.hour"""


def series_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per building: rows, windows, first and last hour, load range, and its dataset."""
    f = _filled(spark, root)
    seg = f.groupBy("building_id", "year").agg(F.count(F.lit(1)).alias("n"), F.min("hour").alias("a"),
                                               F.max("hour").alias("b"), F.min("load").alias("lo"), F.max("load").alias("hi"))
    per = seg.groupBy("building_id").agg(
        F.sum("n").alias("rows"), F.sum(wn.window_count(F.col("n"))).cast("bigint").alias("windows"),
        F.min("a").alias("first_hour"), F.max("b").alias("last_hour"), F.min("lo").alias("min_load"),
        F.max("hi").alias("max_load"))
    cat = Tables(spark, root).building_catalog.select("building_id", "dataset")
    return per.join(cat, "building_id", "left").select("dataset", "building_id", "rows", "windows", "first_hour",
                                                       "last_hour", "min_load", "max_load")


SERIES_PROFILE_SQL = "WITH " + GRID_SERIES_CTE + """,
seg AS (SELECT building_id, year, count(*) AS n FROM filled GROUP BY 1, 2),
w AS (SELECT building_id, sum(greatest((n - 192) // 24, 0)) AS windows FROM seg GROUP BY 1),
p AS (SELECT building_id, count(*) AS rows, min(hour) AS first_hour, max(hour) AS last_hour,
             min(load) AS min_load, max(load) AS max_load FROM filled GROUP BY 1)
SELECT b.dataset, p.building_id, p.rows, CAST(w.windows AS BIGINT) AS windows, p.first_hour, p.last_hour, p.min_load, p.max_load
FROM p JOIN w USING (building_id) LEFT JOIN building_catalog b USING (building_id)"""


def dataset_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Buildings per dataset among those with clean hourly rows."""
    return series_profile(spark, root).groupBy("dataset").agg(F.count(F.lit(1)).alias("buildings"))


DATASET_SIZES_SQL = "WITH " + GRID_SERIES_CTE + """
SELECT b.dataset, count(DISTINCT f.building_id) AS buildings
FROM filled f LEFT JOIN building_catalog b USING (building_id) GROUP BY b.dataset"""


def out_of_range_buildings(spark: SparkSession, root: str, limit: float = 5100.0) -> DataFrame:
    """Buildings whose largest hourly value exceeds ``limit`` kWh, with that peak."""
    peak = hourly_series(spark, root).groupBy("building_id").agg(F.max("load").alias("peak"))
    cat = Tables(spark, root).building_catalog.select("building_id", "dataset", "building_name")
    return peak.filter(F.col("peak") > limit).join(cat, "building_id", "left").select(
        "dataset", "building_id", "building_name", "peak")


OUT_OF_RANGE_BUILDINGS_SQL = "WITH " + HOURLY_SERIES_CTE + """
SELECT b.dataset, h.building_id, b.building_name, max(h.load) AS peak
FROM hourly h LEFT JOIN building_catalog b USING (building_id)
GROUP BY b.dataset, h.building_id, b.building_name HAVING max(h.load) > 5100"""


# Building names kept by the ``keep_buildings`` job (a repeated and an unknown name included).
KEPT_NAMES = ("home3", "home13", "home3", "Lakeside_library_8", "no_such_building")


def keep_buildings(spark: SparkSession, root: str, names=KEPT_NAMES) -> DataFrame:
    """Clean hourly rows of the buildings named in an allow-list (exact names)."""
    cat = Tables(spark, root).building_catalog
    allowed = spark.createDataFrame([(n,) for n in dict.fromkeys(names)], "building_name string")
    ids = cat.join(F.broadcast(allowed), "building_name", "left_semi").select("building_id")
    return _filled(spark, root, ids).select("building_id", "hour", "load")


KEEP_BUILDINGS_SQL = "WITH " + GRID_SERIES_CTE + """
SELECT building_id, hour, load FROM filled
WHERE building_id IN (SELECT building_id FROM building_catalog
                      WHERE building_name IN ('home3', 'home13', 'Lakeside_library_8', 'no_such_building'))"""


def _real_filled(spark, root):
    return _filled(spark, root, real_buildings(spark, root))


def eligible_series(spark: SparkSession, root: str, min_rows: int = 5040) -> DataFrame:
    """Real buildings with consecutive years and more than ``min_rows`` clean hourly rows."""
    return sp.eligible_series(_real_filled(spark, root), min_rows=min_rows).select(
        "building_id", "rows", "first_year", "last_year", "eligible")


REAL_FILLED_CTE = GRID_SERIES_CTE + """,
rf AS (SELECT f.* FROM filled f JOIN building_catalog b USING (building_id) WHERE NOT starts_with(b.dataset, 'sim_'))"""

ELIGIBLE_SERIES_SQL = "WITH " + REAL_FILLED_CTE + """
SELECT building_id, count(*) AS rows, CAST(min(year(hour)) AS INTEGER) AS first_year, CAST(max(year(hour)) AS INTEGER) AS last_year,
  (max(year(hour)) - min(year(hour)) + 1 = count(DISTINCT year(hour)) AND count(*) > 5040) AS eligible
FROM rf GROUP BY building_id"""


def chronological_split(spark: SparkSession, root: str) -> DataFrame:
    """Real buildings' hours labelled train, validation or test from each building's first hour."""
    return sp.chronological_split(_real_filled(spark, root)).select("building_id", "hour", "load", "split")


CHRONOLOGICAL_SPLIT_SQL = "WITH " + REAL_FILLED_CTE + """,
t AS (SELECT *, min(hour) OVER (PARTITION BY building_id) AS t0 FROM rf),
t1 AS (SELECT *, min(CASE WHEN hour > t0 + INTERVAL 180 DAY THEN hour END) OVER (PARTITION BY building_id) AS t1 FROM t),
labelled AS (
  SELECT building_id, hour, load,
    CASE WHEN hour <= t0 + INTERVAL 150 DAY THEN 'train'
         WHEN hour <= t0 + INTERVAL 180 DAY THEN 'validation'
         WHEN hour >= t1 AND hour <= t1 + INTERVAL 180 DAY THEN 'test' END AS split
  FROM t1)
SELECT * FROM labelled WHERE split IS NOT NULL"""


def sample_buildings(spark: SparkSession, root: str, n: int = 100, seed: int = SEED) -> DataFrame:
    """Exactly ``n`` eligible buildings per building type (all if fewer), by a seeded hash."""
    el = sp.eligible_series(_real_filled(spark, root)).filter("eligible").select("building_id")
    typed = (Tables(spark, root).building_catalog.filter(F.col("building_type").isNotNull())
             .select("building_id", "building_type").join(el, "building_id", "left_semi"))
    return sm.sample_per_group(typed, ("building_type",), "building_id", n, seed).select("building_id", "building_type")


SAMPLE_BUILDINGS_SQL = "WITH " + REAL_FILLED_CTE + f""",
el AS (SELECT building_id FROM rf GROUP BY building_id
       HAVING max(year(hour)) - min(year(hour)) + 1 = count(DISTINCT year(hour)) AND count(*) > 5040),
ty AS (SELECT b.building_id, b.building_type,
         row_number() OVER (PARTITION BY b.building_type ORDER BY {seeded_hash_sql(SEED, "b.building_id")}) AS r
       FROM building_catalog b JOIN el USING (building_id) WHERE b.building_type IS NOT NULL)
SELECT building_id, building_type FROM ty WHERE r <= 100"""
