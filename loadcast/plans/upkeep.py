"""Upkeep of the stored hourly corpus: late and corrected readings change only the areas they belong to."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.operators import readings as rd
from loadcast.operators import series as sr
from loadcast.operators.joins import checked_broadcast
from loadcast.plans.cleaning import HOURLY_SERIES_CTE
from loadcast.plans.corpus import simulated_buildings
from loadcast.session import work_path
from loadcast.sources.tables import Tables
from loadcast.sources.versions import VersionedTable

CUTOFF = dt.datetime(2018, 7, 1)
AREA = ("dataset", "area")
ROWS = "building_id bigint, hour timestamp_ntz, energy_kwh double, census_region string, puma_id string"
#: Changes of an hour's energy up to this many kWh are rounding.
TOLERANCE = 1e-6


def kept_corpus(spark: SparkSession, path: str) -> VersionedTable:
    """The corpus under ``path`` that ``update_corpus`` keeps current. An area without id is called ``none``."""
    return VersionedTable(spark, path, ROWS, AREA)


def update_corpus(table: VersionedTable, readings: DataFrame, catalog: DataFrame, buildings: DataFrame,
                  upto: dt.datetime | None = None) -> int | None:
    """Bring the kept corpus up to date with the ``readings`` that arrived before ``upto`` (default: all).

    Only hours with readings that arrived since the last update are summed again, from all their readings.
    They replace those hours in the stored series. The grid grows if a building's first or last hour moves, and
    hours in between without readings are 0. ``buildings`` has building_id, dataset, census_region and puma_id.

    Returns the number of the commit, or None where nothing new arrived. In how many steps the readings arrive makes no
    difference to the rows. After a stop the same call repeats the update from its start.
    """
    since = table.commits().agg(F.max("upto")).first()[0]
    if upto is None:
        last = readings.agg(F.max("loaded_at")).first()[0]
        upto = last and last + dt.timedelta(microseconds=1)
    if upto is None or since is not None and upto <= since:
        return None
    members, _ = checked_broadcast(buildings.select("building_id"))
    known = readings.where(F.col("loaded_at") < F.lit(upto)).join(members, "building_id", "left_semi")
    buildings = buildings.withColumn("area", F.coalesce("puma_id", F.lit("none")))
    places, _ = checked_broadcast(buildings)
    if since is None:
        merged = rd.hourly_energy(known, catalog)
    else:
        hour = rd.hour_label(F.col("ts"), True)
        touched = known.where(F.col("loaded_at") >= F.lit(since)).select("building_id", hour.alias("_hour")).distinct()
        if touched.isEmpty():
            return None
        areas = touched.select("building_id").distinct().join(places, "building_id").select(*AREA).distinct()
        hours, _ = checked_broadcast(touched)
        fresh = rd.hourly_energy(known.withColumn("_hour", hour).join(hours, ["building_id", "_hour"], "left_semi"), catalog)
        old = table.rows(areas=areas).select("building_id", "hour", "energy_kwh", F.lit(0).alias("_age"))
        merged = old.unionByName(fresh.withColumn("_age", F.lit(1))).groupBy("building_id", "hour").agg(
            F.max_by("energy_kwh", "_age").alias("energy_kwh"))
    grid = sr.fill_zero(sr.regularize(merged, keys=("building_id",), value="energy_kwh"), "energy_kwh")
    rows = grid.join(places, "building_id").select("building_id", "hour", "energy_kwh", "census_region", "puma_id", *AREA)
    return table.replace(rows, F.lit(upto))


def corpus_changes(table: VersionedTable, since: int) -> DataFrame:
    """Hours that are new or have another energy since commit ``since``: puma_id, building_id, hour, old_kwh, new_kwh.

    Areas without a later commit are not read.
    """
    areas = table.commits().where(F.col("version") > since)
    old = table.rows(since, areas).select("building_id", "hour", F.col("energy_kwh").alias("old_kwh"))
    new = table.rows(None, areas).select("puma_id", "building_id", "hour", F.col("energy_kwh").alias("new_kwh"))
    moved = F.col("old_kwh").isNull() | (F.abs(F.col("new_kwh") - F.col("old_kwh")) > TOLERANCE)
    return new.join(old, ["building_id", "hour"], "left").where(moved).select(
        "puma_id", "building_id", "hour", "old_kwh", "new_kwh")


def refresh_corpus(spark: SparkSession, root: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Stores the corpus as of ``cutoff``, brings it up to date with all later arrivals, and returns what changed.

    Readings can arrive up to 60 days late or be corrected. A rerun finds the stored corpus and updates only what is new.
    """
    t = Tables(spark, root)
    table = kept_corpus(spark, work_path(spark, f"kept_corpus-{cutoff:%Y%m%d%H%M%S}", root, follow=False))
    buildings = simulated_buildings(spark, root)
    if not table.versions():
        update_corpus(table, t.meter_readings, t.building_catalog, buildings, cutoff)
    update_corpus(table, t.meter_readings, t.building_catalog, buildings)
    base = table.commits().where(F.col("upto") <= F.lit(cutoff)).agg(F.max("version")).first()[0]
    return corpus_changes(table, base or 0)


def _corpus_cte(readings: str) -> str:
    return f"WITH {HOURLY_SERIES_CTE.replace('FROM meter_readings', f'FROM ({readings})')}" + """,
cb AS (SELECT building_id, min(hour) AS lo, max(hour) AS hi FROM hourly WHERE simulated GROUP BY 1),
cs AS (SELECT building_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour FROM cb)
SELECT building_id, hour, coalesce(load, 0.0) AS kwh FROM cs LEFT JOIN hourly USING (building_id, hour)"""


REFRESH_CORPUS_SQL = f"""WITH old AS ({_corpus_cte(f"SELECT * FROM meter_readings WHERE loaded_at < TIMESTAMP '{CUTOFF}'")}),
new AS ({_corpus_cte("SELECT * FROM meter_readings")})
SELECT b.puma_id, building_id, hour, old.kwh AS old_kwh, new.kwh AS new_kwh
FROM new LEFT JOIN old USING (building_id, hour) JOIN building_catalog b USING (building_id)
WHERE old.kwh IS NULL OR abs(new.kwh - old.kwh) > {TOLERANCE}"""
