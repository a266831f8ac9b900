"""Jobs that turn raw meter readings into clean hourly series, one per building-year.

Each job takes a session and the folder holding the tables and returns a lazy DataFrame. The
``*_SQL`` constants state the same results in DuckDB SQL over views named like the tables; the
tests compare both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadcast.operators import readings as rd
from loadcast.operators import series as sr
from loadcast.operators.joins import checked_broadcast
from loadcast.session import checkpointed, work_path
from loadcast.sources.tables import Tables


# ---------------------------------------------------------------------------------------------
# Shared building blocks
# ---------------------------------------------------------------------------------------------

def hourly_series(spark: SparkSession, root: str, buildings: DataFrame | None = None) -> DataFrame:
    """``building_id, year, hour, load``: energy sums for simulated, means for real buildings.

    ``buildings`` (building_id) restricts the raw readings, before anything is shuffled or cleaned.
    """
    t = Tables(spark, root)
    readings = t.meter_readings
    if buildings is not None:
        readings = readings.join(checked_broadcast(buildings.select("building_id"))[0], "building_id", "left_semi")
    return rd.hourly_load(readings, t.building_catalog)


def real_buildings(spark: SparkSession, root: str) -> DataFrame:
    """Ids of the buildings with real meters."""
    return Tables(spark, root).building_catalog.filter(~F.col("dataset").startswith("sim_")).select("building_id")


def grid_series(spark: SparkSession, root: str, buildings: DataFrame | None = None) -> DataFrame:
    """Hourly series on a regular grid per building-year, gaps as nulls."""
    return sr.regularize(hourly_series(spark, root, buildings))


def filled_series(spark: SparkSession, root: str, buildings: DataFrame | None = None) -> DataFrame:
    """Regular grid with remaining gaps set to 0: the input of windows, features and models."""
    return sr.fill_zero(grid_series(spark, root, buildings))


# DuckDB statement of the same chain, reused by the reference queries below.
CURRENT_READINGS_CTE = """
cur AS (
  SELECT building_id, ts, puma_id, energy_kwh, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY building_id, ts ORDER BY loaded_at DESC) AS rn
    FROM meter_readings) WHERE rn = 1)"""

HOURLY_SERIES_CTE = CURRENT_READINGS_CTE + """,
lab AS (
  SELECT c.building_id, c.energy_kwh, starts_with(b.dataset, 'sim_') AS simulated,
         CASE WHEN starts_with(b.dataset, 'sim_') THEN date_trunc('hour', c.ts - INTERVAL 1 MICROSECOND)
              ELSE date_trunc('hour', c.ts) + INTERVAL 1 HOUR END AS hour
  FROM cur c JOIN building_catalog b USING (building_id)),
hourly AS (
  SELECT building_id, CAST(year(hour) AS INTEGER) AS year, hour,
         CASE WHEN simulated THEN sum(CAST(energy_kwh AS DECIMAL(38, 12)))::DOUBLE
              ELSE sum(CAST(energy_kwh AS DECIMAL(38, 12)))::DOUBLE / count(energy_kwh) END AS load,
         count(energy_kwh) AS n, simulated
  FROM lab GROUP BY building_id, simulated, hour)"""

GRID_SERIES_CTE = HOURLY_SERIES_CTE + """,
bounds AS (SELECT building_id, year, min(hour) AS lo, max(hour) AS hi FROM hourly GROUP BY 1, 2),
steps AS (SELECT building_id, year, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour FROM bounds),
grid AS (
  SELECT s.building_id, s.year, s.hour, h.load
  FROM steps s LEFT JOIN hourly h ON h.building_id = s.building_id AND h.hour = s.hour),
filled AS (SELECT building_id, year, hour, coalesce(load, 0.0) AS load FROM grid)"""


# ---------------------------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------------------------

def dedupe_readings(spark: SparkSession, root: str) -> DataFrame:
    """One current reading per building and timestamp; the latest arrival wins, nulls included."""
    r = Tables(spark, root).meter_readings
    return rd.current_readings(r, values=("puma_id", "energy_kwh")).select(
        "building_id", "ts", "puma_id", "energy_kwh", "loaded_at")


DEDUPE_READINGS_SQL = "WITH " + CURRENT_READINGS_CTE + """
SELECT building_id, ts, puma_id, energy_kwh, loaded_at FROM cur"""


def hourly_energy(spark: SparkSession, root: str) -> DataFrame:
    """Simulated buildings: 15-minute interval-ending readings summed into labelled hours."""
    t = Tables(spark, root)
    return rd.hourly_energy(t.meter_readings, t.building_catalog)


HOURLY_ENERGY_SQL = "WITH " + HOURLY_SERIES_CTE + """
SELECT building_id, hour, load AS energy_kwh FROM hourly WHERE simulated"""


def hourly_mean(spark: SparkSession, root: str) -> DataFrame:
    """Real meters: mean of the non-null readings of each hour, labelled by the hour's end."""
    t = Tables(spark, root)
    return rd.hourly_mean(t.meter_readings, t.building_catalog)


HOURLY_MEAN_SQL = "WITH " + HOURLY_SERIES_CTE + """
SELECT building_id, hour, load, n FROM hourly WHERE NOT simulated"""


def regularize_grid(spark: SparkSession, root: str) -> DataFrame:
    """Every hour from each building-year's first to last hour; hours without data are null."""
    return grid_series(spark, root).select("building_id", "year", "hour", "load")


REGULARIZE_GRID_SQL = "WITH " + GRID_SERIES_CTE + """
SELECT building_id, year, hour, load FROM grid"""


def zeros_to_null(spark: SparkSession, root: str) -> DataFrame:
    """Hourly values of exactly zero treated as missing."""
    return sr.zeros_to_null(hourly_series(spark, root)).select("building_id", "hour", "load")


ZEROS_TO_NULL_SQL = "WITH " + HOURLY_SERIES_CTE + """
SELECT building_id, hour, CASE WHEN load <> 0 THEN load END AS load FROM hourly"""


def coverage_filter(spark: SparkSession, root: str) -> DataFrame:
    """Per building-year: grid rows, missing and zero shares, and whether it passes the gate."""
    return sr.coverage(grid_series(spark, root)).select(
        "building_id", "year", "rows", "missing_share", "zero_share", "kept")


COVERAGE_FILTER_SQL = "WITH " + GRID_SERIES_CTE + """
SELECT building_id, year, count(*) AS rows,
       count(*) FILTER (WHERE load IS NULL) / count(*) AS missing_share,
       count(*) FILTER (WHERE load = 0) / count(*) AS zero_share,
       (count(*) FILTER (WHERE load IS NULL) / count(*) <= 0.1
        AND count(*) FILTER (WHERE load = 0) / count(*) <= 0.1 AND count(*) >= 168) AS kept
FROM grid GROUP BY building_id, year"""


def fill_zero(spark: SparkSession, root: str) -> DataFrame:
    """Grid rows with remaining missing values set to 0."""
    return filled_series(spark, root).select("building_id", "hour", "load")


FILL_ZERO_SQL = "WITH " + GRID_SERIES_CTE + """
SELECT building_id, hour, load FROM filled"""


def interpolate_bounded(spark: SparkSession, root: str) -> DataFrame:
    """Grid gaps filled linearly, at most 168 hours in from either side of each gap."""
    return sr.interpolate_bounded(grid_series(spark, root)).select("building_id", "hour", "load")


INTERPOLATE_BOUNDED_SQL = "WITH " + GRID_SERIES_CTE + """,
pos AS (SELECT *, row_number() OVER (PARTITION BY building_id, year ORDER BY hour) AS i FROM grid),
nb AS (
  SELECT *,
    last_value(CASE WHEN load IS NOT NULL THEN i END IGNORE NULLS) OVER (PARTITION BY building_id, year ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p,
    last_value(load IGNORE NULLS) OVER (PARTITION BY building_id, year ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS vp,
    first_value(CASE WHEN load IS NOT NULL THEN i END IGNORE NULLS) OVER (PARTITION BY building_id, year ORDER BY hour ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS q,
    first_value(load IGNORE NULLS) OVER (PARTITION BY building_id, year ORDER BY hour ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS vq
  FROM pos)
SELECT building_id, hour,
  CASE WHEN load IS NOT NULL THEN load
       WHEN p IS NOT NULL AND q IS NOT NULL AND (i - p <= 168 OR q - i <= 168) THEN vp + (vq - vp) * (i - p) / (q - p)
       WHEN p IS NOT NULL AND q IS NULL AND i - p <= 168 THEN vp
       WHEN p IS NULL AND q IS NOT NULL AND q - i <= 168 THEN vq END AS load
FROM nb"""


def _lags_sql(value: str, half: int, part: str) -> list[str]:
    w = f"OVER (PARTITION BY {part} ORDER BY hour)"
    return ([f"lag({value}, {k}) {w}" for k in range(half, 0, -1)]
            + [f"lead({value}, {k}) {w}" for k in range(1, half + 1)])


_NB = _lags_sql("load", 12, "building_id, year")


def neighbour_distance(spark: SparkSession, root: str) -> DataFrame:
    """Per hour: smallest absolute difference to the 12 hours on either side of the same segment."""
    return sr.neighbour_distance(filled_series(spark, root)).select("building_id", "hour", "distance")


NEIGHBOUR_DISTANCE_SQL = "WITH " + GRID_SERIES_CTE + f"""
SELECT building_id, hour,
  CASE WHEN {_NB[0]} IS NOT NULL AND {_NB[-1]} IS NOT NULL
       THEN least({", ".join(f"abs(load - {x})" for x in _NB)}) END AS distance
FROM filled"""


def daily_range(spark: SparkSession, root: str) -> DataFrame:
    """Per building-year: mean rolling 24-hour maximum minus mean rolling 24-hour minimum."""
    return sr.daily_range(filled_series(spark, root)).select("building_id", "year", "threshold")


_FRAME = "OVER (PARTITION BY building_id, year ORDER BY hour ROWS BETWEEN 12 PRECEDING AND 11 FOLLOWING)"
DAILY_RANGE_SQL = "WITH " + GRID_SERIES_CTE + f""",
roll AS (
  SELECT building_id, year, count(*) {_FRAME} AS k, max(load) {_FRAME} AS mx, min(load) {_FRAME} AS mn
  FROM filled)
SELECT building_id, year, avg(CASE WHEN k = 24 THEN mx END) - avg(CASE WHEN k = 24 THEN mn END) AS threshold
FROM roll GROUP BY building_id, year"""


def replace_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Loads far from all 24 neighbours replaced by the 25-hour rolling median, with the flag.

    The per building-year outlier share is stored next to it (see ``outlier_share``).
    """
    flagged = checkpointed(sr.replace_outliers(filled_series(spark, root)))
    sr.outlier_share(flagged).write.mode("overwrite").parquet(work_path(spark, "outlier_share", root))
    return flagged.select("building_id", "hour", "load", "is_outlier")


def outlier_share(spark: SparkSession, root: str) -> DataFrame:
    """Per building-year: share of clean hours the outlier filter replaced."""
    return sr.outlier_share(sr.replace_outliers(filled_series(spark, root))).select("building_id", "year", "outlier_share")


REPLACE_OUTLIERS_SQL = "WITH " + GRID_SERIES_CTE + f""",
roll AS (
  SELECT building_id, year, hour, load,
    CASE WHEN count(*) {_FRAME} = 24 THEN max(load) {_FRAME} END AS mx,
    CASE WHEN count(*) {_FRAME} = 24 THEN min(load) {_FRAME} END AS mn,
    CASE WHEN {_NB[0]} IS NOT NULL AND {_NB[-1]} IS NOT NULL
         THEN least({", ".join(f"abs(load - {x})" for x in _NB)}) END AS distance,
    list_sort([{", ".join(_NB[:12])}, load, {", ".join(_NB[12:])}])[13] AS med
  FROM filled),
thr AS (SELECT building_id, year, avg(mx) - avg(mn) AS threshold FROM roll GROUP BY 1, 2)
SELECT r.building_id, r.hour,
  CASE WHEN coalesce(r.distance > t.threshold, false) THEN r.med ELSE r.load END AS load,
  coalesce(r.distance > t.threshold, false) AS is_outlier
FROM roll r JOIN thr t USING (building_id, year)"""

OUTLIER_SHARE_SQL = REPLACE_OUTLIERS_SQL.replace(
    "SELECT r.building_id, r.hour,", "SELECT r.building_id, r.year, r.hour,").join(
    ["SELECT building_id, year, avg(CAST(is_outlier AS DOUBLE)) AS outlier_share FROM (", ") GROUP BY building_id, year"])


def order_series(spark: SparkSession, root: str) -> DataFrame:
    """0-based chronological position of each hour within its building-year."""
    return sr.order_series(filled_series(spark, root)).select("building_id", "hour", "pos")


ORDER_SERIES_SQL = "WITH " + GRID_SERIES_CTE + """
SELECT building_id, hour,
  CAST(row_number() OVER (PARTITION BY building_id, year ORDER BY hour) - 1 AS INTEGER) AS pos
FROM filled"""


# Sites and years picked by the ``select_segments`` job.
SELECTED_SITES = ("Harbor_View", "lakeside")
SELECTED_YEARS = (2017,)


def select_segments(spark: SparkSession, root: str, sites=SELECTED_SITES, years=SELECTED_YEARS) -> DataFrame:
    """Hourly rows of buildings at the given sites (any case) within the given years."""
    cat = Tables(spark, root).building_catalog
    want = [s.lower() for s in sites]
    chosen = cat.filter(F.lower("site").isin(want) if want else F.lit(False)).select("building_id", "site")
    hourly = hourly_series(spark, root)
    hourly = hourly.filter(F.col("year").isin(list(years)) if years else F.lit(False))
    return hourly.join(chosen, "building_id").select("building_id", "site", "hour", "load")


SELECT_SEGMENTS_SQL = "WITH " + HOURLY_SERIES_CTE + """
SELECT h.building_id, b.site, h.hour, h.load
FROM hourly h JOIN building_catalog b USING (building_id)
WHERE lower(b.site) IN ('harbor_view', 'lakeside') AND h.year IN (2017)"""


def yearly_csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Clean series written as one CSV folder per building and year, then read back."""
    from loadcast.sources.files import read_yearly_csv, write_yearly_csv

    path = work_path(spark, "yearly_csv", root)
    write_yearly_csv(filled_series(spark, root).select("building_id", "year", "hour", "load"), path)
    return read_yearly_csv(spark, path)


YEARLY_CSV_ROUND_TRIP_SQL = "WITH " + GRID_SERIES_CTE + """
SELECT building_id, year, hour, load FROM filled"""


def _seconds(start: Column, end: Column) -> Column:
    """Seconds between naive stamps, whatever the session's time zone."""
    gap = end - start
    return sum((F.extract(F.lit(unit), gap) * n for unit, n in (("HOUR", 3600), ("MINUTE", 60), ("SECOND", 1))),
               F.extract(F.lit("DAY"), gap) * 86400).cast("double")


def audit_raw_readings(spark: SparkSession, root: str) -> DataFrame:
    """Per meter, before cleaning: repeats, corrections, missing values, usual interval, gaps and delays."""
    t = Tables(spark, root)
    arrivals = t.meter_readings.groupBy("building_id", "ts", "loaded_at").agg(
        F.count(F.lit(1)).alias("rows"), F.min("energy_kwh").alias("low"), F.max("energy_kwh").alias("high"))
    stamps = arrivals.groupBy("building_id", "ts").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("arrivals"), F.max("loaded_at").alias("last"),
        F.max_by("high", "loaded_at").alias("current"), F.min("low").alias("low"), F.max("high").alias("high"))
    before = F.lag("ts").over(Window.partitionBy("building_id").orderBy("ts"))
    meters = stamps.withColumn("step", _seconds(before, F.col("ts"))).groupBy("building_id").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("stamps"), (F.sum("rows") - F.sum("arrivals")).alias("repeated"),
        F.count_if(F.col("arrivals") > 1).alias("corrected"), F.count_if(F.col("current").isNull()).alias("missing"),
        F.mode("step", True).alias("interval_s"), F.max("step").alias("longest_gap_s"),
        F.max(_seconds(F.col("ts"), F.col("last"))).alias("longest_delay_s"), (F.min("low") == F.max("high")).alias("constant"))
    catalog = t.building_catalog.select("building_id", "dataset")
    counts = ("rows", "stamps", "repeated", "corrected", "missing")
    return catalog.join(meters, "building_id", "full").select(
        "dataset", "building_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
        "interval_s", "longest_gap_s", "longest_delay_s", "constant")


AUDIT_RAW_READINGS_SQL = """
WITH st AS (
  SELECT building_id, ts, count(*) AS n, count(DISTINCT loaded_at) AS k, arg_max(coalesce(energy_kwh, -1e300), loaded_at) AS cur,
         max(loaded_at) AS last, min(energy_kwh) AS lo, max(energy_kwh) AS hi FROM meter_readings GROUP BY building_id, ts),
sp AS (SELECT *, epoch(ts - lag(ts) OVER (PARTITION BY building_id ORDER BY ts)) AS step FROM st),
md AS (
  SELECT building_id, step FROM (
    SELECT building_id, step, row_number() OVER (PARTITION BY building_id ORDER BY count(*) DESC, step) AS r
    FROM sp WHERE step IS NOT NULL GROUP BY building_id, step) WHERE r = 1),
m AS (
  SELECT building_id, sum(n) AS rows, count(*) AS stamps, sum(n - k) AS repeated, count(*) FILTER (WHERE k > 1) AS corrected,
         count(*) FILTER (WHERE cur = -1e300) AS missing, max(step) AS gap, max(epoch(last - ts)) AS delay, min(lo) = max(hi) AS constant
  FROM sp GROUP BY building_id)
SELECT b.dataset, building_id, CAST(coalesce(rows, 0) AS BIGINT) AS rows, coalesce(stamps, 0) AS stamps,
  CAST(coalesce(repeated, 0) AS BIGINT) AS repeated, coalesce(corrected, 0) AS corrected, coalesce(missing, 0) AS missing,
  md.step AS interval_s, gap AS longest_gap_s, delay AS longest_delay_s, constant
FROM building_catalog b FULL JOIN m USING (building_id) LEFT JOIN md USING (building_id)"""
