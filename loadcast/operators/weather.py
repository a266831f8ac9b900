"""Weather tables: validation, gap filling, unit conversion, area-to-county lookup and joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadcast.operators.joins import checked_broadcast
from loadcast.operators.series import interpolate_linear

VARIABLES = ("temperature", "humidity", "wind_speed", "wind_direction", "global_horizontal",
             "direct_normal", "diffuse_horizontal")
WEATHER_YEARS = (2012, 2015, 2016, 2017, 2018, 2019)
NO_FILE = "No weather file"
# Magnus-type constants of the dew point to relative humidity conversion.
MAGNUS_B = 17.625
MAGNUS_C = 243.04


def validate_weather(weather: DataFrame, station: str = "station_id", ts: str = "ts") -> DataFrame:
    """Per station: rows, distinct hours, first hour, and whether hours repeat or start late.

    A file should start on 1 January 01:00 of its first year.
    """
    rep = weather.groupBy(station).agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(ts).alias("distinct_hours"),
                                       F.min(ts).alias("first_ts"))
    start = F.make_timestamp_ntz(F.year("first_ts"), F.lit(1), F.lit(1), F.lit(1), F.lit(0), F.lit(0))
    return (rep.withColumn("repeated", F.col("rows") > F.col("distinct_hours"))
            .withColumn("late_start", F.col("first_ts") != start)
            .withColumn("valid", ~F.col("repeated") & ~F.col("late_start")))


def quarantine(weather: DataFrame, report: DataFrame, station: str = "station_id"):
    """Splits weather rows into those of valid stations and those of invalid ones."""
    bad = report.filter(~F.col("valid")).select(station)
    return weather.join(bad, station, "left_anti"), weather.join(bad, station, "left_semi")


def one_row_per_hour(weather: DataFrame, station: str = "station_id", ts: str = "ts") -> DataFrame:
    """Repeated hours reduced to one row each."""
    return weather.dropDuplicates([station, ts])


def interpolate_weather(weather: DataFrame, station: str = "station_id", ts: str = "ts",
                        variables=VARIABLES) -> DataFrame:
    """Linear fill by row position per station; trailing nulls repeat, leading nulls stay."""
    return interpolate_linear(one_row_per_hour(weather, station, ts), [station], ts, list(variables))


def weather_lookup(tracts: DataFrame, years=WEATHER_YEARS) -> DataFrame:
    """Per area, the county of its qualifying tract with the smallest ``tract_id``.

    A tract qualifies when it has a weather file in every listed year.
    """
    has_all = F.lit(True)
    for y in years:
        has_all = has_all & (F.col(f"weather_file_{y}") != NO_FILE)
    ok = tracts.filter(has_all)
    return ok.groupBy("puma_id").agg(F.min_by("county_id", "tract_id").alias("county_id"))


def areas_without_weather(tracts: DataFrame, withheld_ids: DataFrame, years=WEATHER_YEARS) -> DataFrame:
    """Areas with a tract lacking weather minus areas with a fully covered tract, plus withheld areas."""
    lacking = F.lit(False)
    for y in years:
        lacking = lacking | (F.col(f"weather_file_{y}") == NO_FILE)
    no_w = tracts.filter(lacking).select("puma_id").distinct()
    covered = tracts.filter(~lacking).select("puma_id").distinct()
    no_w = no_w.join(covered, "puma_id", "left_anti").withColumn("_r", F.lit(1))
    held = withheld_ids.select("puma_id").distinct().withColumn("_r", F.lit(2))
    both = no_w.unionByName(held).groupBy("puma_id").agg(F.min("_r").alias("_r"))
    return both.select("puma_id", F.when(F.col("_r") == 1, "no_weather").otherwise("withheld").alias("reason"))


def hour_of_year_weather(weather: DataFrame, station: str = "station_id", ts: str = "ts",
                         variables=VARIABLES) -> DataFrame:
    """Weather keyed by ``(station, month, day, hour of day)``, the file's year ignored.

    Repeated hours keep the row with the smallest temperature.
    """
    t = F.col(ts)
    keyed = weather.select(station, F.month(t).alias("_m"), F.dayofmonth(t).alias("_d"), F.hour(t).alias("_h"),
                           *variables)
    w = Window.partitionBy(station, "_m", "_d", "_h").orderBy(F.col("temperature").asc_nulls_last())
    return keyed.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def join_county_weather(hours: DataFrame, catalog: DataFrame, lookup: DataFrame, weather: DataFrame,
                        order: str = "hour", variables=VARIABLES) -> DataFrame:
    """Attaches county weather to building hours through the building's area, by hour of year.

    Area to county is a small lookup (broadcast); the weather join is an equi-join on station and
    hour of year, so the hours of one hot area still spread over thousands of join keys.
    """
    area = catalog.select("building_id", "puma_id")
    county = F.broadcast(lookup.select("puma_id", F.col("county_id").alias("station_id")))
    t = F.col(order)
    h = (hours.join(area, "building_id", "left").join(county, "puma_id", "left")
         .withColumn("_m", F.month(t)).withColumn("_d", F.dayofmonth(t)).withColumn("_h", F.hour(t)))
    wx = hour_of_year_weather(weather, variables=variables)
    return h.join(wx, ["station_id", "_m", "_d", "_h"], "left").drop("_m", "_d", "_h")


def normalize_units(weather: DataFrame, offset_hours: int, temperature: str = "temperature",
                    humidity: str = "humidity", ts: str = "ts") -> DataFrame:
    """Kelvin to Celsius, humidity fraction to percent, UTC to local time by a fixed offset."""
    return (weather.withColumn(temperature, F.col(temperature) - 273.15)
            .withColumn(humidity, F.col(humidity) * 100.0)
            .withColumn(ts, F.timestamp_add("HOUR", F.lit(offset_hours), F.col(ts))))


def relative_humidity(t, td):
    """``100 * exp(b*c*(td - t) / ((c + t)(c + td)))`` from temperature and dew point in Celsius."""
    return 100.0 * F.exp(MAGNUS_B * MAGNUS_C * (td - t) / ((MAGNUS_C + t) * (MAGNUS_C + td)))


def derive_humidity(weather: DataFrame, station: str = "station_id", ts: str = "ts",
                    temperature: str = "temperature", dew_point: str = "dew_point") -> DataFrame:
    """Relative humidity after both inputs are gap-filled per station."""
    filled = interpolate_linear(one_row_per_hour(weather, station, ts), [station], ts, [temperature, dew_point])
    return filled.withColumn("humidity", relative_humidity(F.col(temperature), F.col(dew_point)))


def area_mean_weather(grid: DataFrame, boxes: DataFrame, variables=("temperature",), tile: float = 1.0) -> DataFrame:
    """Unweighted hourly mean of the grid cells inside each site's latitude/longitude box, edges included.

    Cells meet the ``boxes`` (site, lat_min, lat_max, lon_min, lon_max) that reach into their ``tile`` of so many
    degrees. So each cell is tested against the boxes nearby only, in a plain equi-join.
    """
    at = lambda c: F.floor(F.col(c) / tile)
    boxes = boxes.withColumn("_lat", F.explode(F.sequence(at("lat_min"), at("lat_max")))).withColumn(
        "_lon", F.explode(F.sequence(at("lon_min"), at("lon_max"))))
    grid = grid.withColumn("_lat", at("latitude")).withColumn("_lon", at("longitude"))
    inside = ((F.col("latitude") >= F.col("lat_min")) & (F.col("latitude") <= F.col("lat_max"))
              & (F.col("longitude") >= F.col("lon_min")) & (F.col("longitude") <= F.col("lon_max")))
    j = grid.join(checked_broadcast(boxes)[0], ["_lat", "_lon"]).where(inside)
    return j.groupBy("site", "ts").agg(*[F.avg(v).alias(v) for v in variables], F.count(F.lit(1)).alias("cells"))
