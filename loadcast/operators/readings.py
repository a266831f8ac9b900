"""From raw interval readings to one hourly value per building and hour.

Plan shape, for any input size: the building kind comes from a broadcast lookup, so each raw
reading gets its hour label and that hour's year before anything moves. The readings are then
shuffled once on ``(building_id, year)``, into as many partitions as their number asks for. Keeping the current copy of each reading, summing or
averaging each hour and every later window over a building-year all group by supersets of those
keys, so they run inside that one partitioning with no further exchange. A building-year holds at
most 8,784 hours, so a hot building spreads over its years and no task grows with the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Sums of readings run in decimal: exact for decimally stated readings and independent of the
# order rows meet in a partition, so hourly values (and ties between them) do not depend on the
# task layout.
EXACT = "decimal(38,12)"

#: Raw readings that one task groups at a time: some 250 MB, as each keeps about 500 bytes while its copies are sought.
TASK_READINGS = 500_000


def _interval(text: str) -> Column:
    return F.expr(f"INTERVAL {text}")


def exact_sum(col: Column) -> Column:
    return F.sum(col.cast(EXACT)).cast("double")


def exact_mean(col: Column) -> Column:
    return F.sum(col.cast(EXACT)).cast("double") / F.count(col)


def current_readings(readings: DataFrame, keys=("building_id", "ts"), order: str = "loaded_at",
                     values=("energy_kwh",)) -> DataFrame:
    """One row per ``keys``: the values of the row with the greatest ``order``.

    ``max_by`` keeps the latest row's value even when it is null, so a later null re-send
    replaces an earlier number. Rows tied on ``order`` are copies, so the tie cannot disagree.
    """
    aggs = [F.max_by(F.col(v), F.col(order)).alias(v) for v in values]
    return readings.groupBy(*keys).agg(*aggs, F.max(order).alias(order))


def hour_label(ts: Column, interval_ending: Column | bool) -> Column:
    """Hour label of a reading.

    Interval-ending stamps (simulated 15-minute data) belong to ``(h, h + 1h]`` and are labelled
    ``h``; interval-starting stamps (real meters) belong to ``[h, h + 1h)`` and are labelled
    ``h + 1h``. A single tumbling ``window`` keeps ``timestamp_ntz`` and is time-zone free.
    """
    flag = interval_ending if isinstance(interval_ending, Column) else F.lit(interval_ending)
    shifted = F.when(flag, ts - _interval("1 MICROSECOND")).otherwise(ts)
    start = F.window(shifted, "1 hour").start
    return F.when(flag, start).otherwise(start + _interval("1 HOUR"))


def simulated_flags(catalog: DataFrame) -> DataFrame:
    """``building_id`` and whether the building is simulated (its dataset starts with ``sim_``)."""
    return catalog.select("building_id", F.col("dataset").startswith("sim_").alias("simulated"))


def by_building_year(rows: DataFrame, count: int, per_task: int = TASK_READINGS) -> DataFrame:
    """``count`` readings or hours, hash-partitioned on ``(building_id, year)`` with about ``per_task`` in a partition.

    Few rows are left to adaptive execution, which spreads them over all cores.
    """
    parts = -(-count // per_task)
    if parts <= rows.sparkSession.sparkContext.defaultParallelism:
        return rows.repartition("building_id", "year")
    return rows.repartition(parts, "building_id", "year")


def _labelled(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Current readings with the building's kind, hour label and the year of that hour.

    The per-building flags are broadcast after a size check (a catalog beyond the bound is joined
    by a shuffle instead). The labelled readings are hash-partitioned once on
    ``(building_id, year)``; the current copy is kept per ``(building_id, ts)``, grouped together
    with the columns that ``ts`` determines, so that aggregate needs no exchange of its own.
    """
    from loadcast.operators.joins import checked_broadcast

    flags, _ = checked_broadcast(simulated_flags(catalog))
    raw = readings.select("building_id", "ts", "energy_kwh", "loaded_at").join(flags, "building_id")
    raw = raw.withColumn("hour", hour_label(F.col("ts"), F.col("simulated"))).withColumn("year", F.year("hour"))
    return current_readings(by_building_year(raw, readings.count()),
                            keys=("building_id", "year", "simulated", "hour", "ts"))


def hourly_energy(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Simulated buildings: sum of the current 15-minute readings of each labelled hour.

    ``sum`` ignores nulls and is null when every reading of the hour is null; hours without any
    reading produce no row.
    """
    sim = _labelled(readings, catalog).filter("simulated")
    return (sim.groupBy("building_id", "year", "hour").agg(exact_sum(F.col("energy_kwh")).alias("energy_kwh"))
            .drop("year"))


def hourly_mean(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Real meters: mean of the current non-null readings of each hour, labelled by hour end."""
    real = _labelled(readings, catalog).filter(~F.col("simulated"))
    return real.groupBy("building_id", "year", "hour").agg(
        exact_mean(F.col("energy_kwh")).alias("load"), F.count("energy_kwh").alias("n")).drop("year")


def hourly_load(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Both kinds in one pass: ``building_id, year, hour, load``.

    Simulated hours are energy sums and real hours are means, chosen per row, so the raw table is
    scanned and shuffled once for all buildings.
    """
    lab = _labelled(readings, catalog)
    return (lab.groupBy("building_id", "year", "simulated", "hour")
            .agg(exact_sum(F.col("energy_kwh")).alias("_sum"), exact_mean(F.col("energy_kwh")).alias("_avg"))
            .select("building_id", "year", "hour",
                    F.when(F.col("simulated"), F.col("_sum")).otherwise(F.col("_avg")).alias("load")))
