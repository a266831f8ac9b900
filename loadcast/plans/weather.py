"""Jobs on county weather: validation, gap filling, area-to-county lookup and the corpus join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.operators import splits as sp
from loadcast.operators import weather as wx
from loadcast.operators.series import interpolate_linear
from loadcast.plans.cleaning import GRID_SERIES_CTE, filled_series, real_buildings
from loadcast.plans.corpus import CORPUS_CTE, hourly_corpus
from loadcast.session import work_path
from loadcast.sources.files import read_station_csv
from loadcast.sources.tables import Tables

WEATHER_COLS = ("station_id", "ts", *wx.VARIABLES)


def validate_weather(spark: SparkSession, root: str) -> DataFrame:
    """Per station: rows, distinct hours, first hour, repeated hours, late start and validity.

    Rows of invalid stations are also stored apart (quarantined) next to the valid ones.
    """
    weather = Tables(spark, root).county_weather
    report = wx.validate_weather(weather)
    good, bad = wx.quarantine(weather, report)
    base = work_path(spark, "weather_checked", root)
    good.write.mode("overwrite").parquet(f"{base}/valid")
    bad.write.mode("overwrite").parquet(f"{base}/quarantined")
    return report.select("station_id", "rows", "distinct_hours", "first_ts", "repeated", "late_start", "valid")


VALIDATE_WEATHER_SQL = """
SELECT station_id, count(*) AS rows, count(DISTINCT ts) AS distinct_hours, min(ts) AS first_ts,
  count(*) > count(DISTINCT ts) AS repeated,
  min(ts) <> make_timestamp(year(min(ts)), 1, 1, 1, 0, 0) AS late_start,
  NOT (count(*) > count(DISTINCT ts) OR min(ts) <> make_timestamp(year(min(ts)), 1, 1, 1, 0, 0)) AS valid
FROM county_weather GROUP BY station_id"""


def interpolate_weather(spark: SparkSession, root: str) -> DataFrame:
    """Each weather variable filled linearly per station; trailing gaps repeat, leading stay."""
    return wx.interpolate_weather(Tables(spark, root).county_weather).select(*WEATHER_COLS)


def weather_lookup(spark: SparkSession, root: str) -> DataFrame:
    """One county per area: that of its fully covered tract with the smallest tract id."""
    return wx.weather_lookup(Tables(spark, root).tract_lookup).select("puma_id", "county_id")


_ALL_YEARS = " AND ".join(f"weather_file_{y} <> 'No weather file'" for y in wx.WEATHER_YEARS)
LOOKUP_CTE = f"""
lk AS (SELECT puma_id, arg_min(county_id, tract_id) AS county_id FROM tract_lookup WHERE {_ALL_YEARS} GROUP BY puma_id)"""

WEATHER_LOOKUP_SQL = "WITH " + LOOKUP_CTE + """
SELECT puma_id, county_id FROM lk"""


def areas_without_weather(spark: SparkSession, root: str) -> DataFrame:
    """Areas lacking weather in some tract and covered by none, united with the withheld areas."""
    t = Tables(spark, root)
    return wx.areas_without_weather(t.tract_lookup, sp.withheld_ids(t.withheld_pumas)).select("puma_id", "reason")


AREAS_WITHOUT_WEATHER_SQL = f"""
WITH nw AS (SELECT DISTINCT puma_id FROM tract_lookup WHERE NOT ({_ALL_YEARS})
            EXCEPT SELECT DISTINCT puma_id FROM tract_lookup WHERE {_ALL_YEARS}),
held AS (SELECT DISTINCT regexp_replace(trim(entry), '^puma=', '') AS puma_id FROM withheld_pumas)
SELECT puma_id, 'no_weather' AS reason FROM nw
UNION ALL SELECT puma_id, 'withheld' FROM held WHERE puma_id NOT IN (SELECT puma_id FROM nw)"""


def join_county_weather(spark: SparkSession, root: str) -> DataFrame:
    """County weather attached to every corpus hour through its area, aligned by hour of year."""
    t = Tables(spark, root)
    corpus = hourly_corpus(spark, root).select("building_id", "hour", "energy_kwh")
    lookup = wx.weather_lookup(t.tract_lookup)
    out = wx.join_county_weather(corpus, t.building_catalog, lookup, t.county_weather)
    return out.select("building_id", "hour", "energy_kwh", *wx.VARIABLES)


JOIN_COUNTY_WEATHER_SQL = "WITH " + CORPUS_CTE + "," + LOOKUP_CTE + f""",
wk AS (
  SELECT * FROM (
    SELECT station_id, month(ts) AS m, day(ts) AS d, hour(ts) AS h, {", ".join(wx.VARIABLES)},
           row_number() OVER (PARTITION BY station_id, month(ts), day(ts), hour(ts) ORDER BY temperature ASC NULLS LAST) AS rn
    FROM county_weather) WHERE rn = 1)
SELECT c.building_id, c.hour, c.energy_kwh, {", ".join(f"w.{v}" for v in wx.VARIABLES)}
FROM corpus c LEFT JOIN lk ON lk.puma_id = c.puma_id
LEFT JOIN wk w ON w.station_id = lk.county_id AND w.m = month(c.hour) AND w.d = day(c.hour) AND w.h = hour(c.hour)"""


def normalize_weather(weather: DataFrame, offset_hours: int) -> DataFrame:
    """Weather given in kelvin, humidity fractions and UTC restored to Celsius, percent, local time."""
    return wx.normalize_units(weather, offset_hours).select("station_id", "ts", "temperature", "humidity")


def derive_humidity(weather: DataFrame) -> DataFrame:
    """Relative humidity from gap-filled temperature and dew point per station and hour."""
    return wx.derive_humidity(weather).select("station_id", "ts", "humidity")


def area_mean_weather(grid: DataFrame, boxes: DataFrame) -> DataFrame:
    """Unweighted hourly mean temperature of the grid cells inside each site's box."""
    return wx.area_mean_weather(grid, boxes).select("site", "ts", "temperature", "cells")


def join_site_weather(spark: SparkSession, root: str) -> DataFrame:
    """Every hour of the real meters with the temperature and dew point at its site, null where none was taken."""
    t = Tables(spark, root)
    series = filled_series(spark, root, real_buildings(spark, root)).select("building_id", "hour", "load")
    weather = wx.one_row_per_hour(t.site_weather, "site").withColumnRenamed("ts", "hour")
    return series.join(t.building_catalog.select("building_id", "site"), "building_id").join(weather, ["site", "hour"], "left").select(
        "building_id", "site", "hour", "load", "temperature", "dew_point")


JOIN_SITE_WEATHER_SQL = "WITH " + GRID_SERIES_CTE + """
SELECT f.building_id, b.site, f.hour, f.load, w.temperature, w.dew_point
FROM filled f JOIN building_catalog b USING (building_id) LEFT JOIN site_weather w ON w.site = b.site AND w.ts = f.hour
WHERE NOT starts_with(b.dataset, 'sim_')"""


def import_weather_files(spark: SparkSession, county_files: str, site_files: str) -> DataFrame:
    """County and site weather files as one hourly table of temperature and humidity, one row per file row.

    County files hold both. Site files hold the dew point instead: their gaps are filled per site, then
    humidity follows from temperature and dew point.
    """
    county = read_station_csv(spark, county_files, ("temperature", "humidity"))
    site = interpolate_linear(read_station_csv(spark, site_files, ("temperature", "dew_point")), ["station"], "ts",
                              ["temperature", "dew_point"])
    site = site.withColumn("humidity", wx.relative_humidity(F.col("temperature"), F.col("dew_point")))
    columns = ("station", "ts", "temperature", "humidity")
    return county.select(F.lit("county").alias("source"), *columns).unionByName(
        site.select(F.lit("site").alias("source"), *columns))
