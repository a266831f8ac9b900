"""Per-row features: scaled calendar fields, cyclic encodings, one-hot flags and metadata."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcast.operators.joins import checked_broadcast


def is_leap(year: Column) -> Column:
    return ((year % 4) == 0) & (((year % 100) != 0) | ((year % 400) == 0))


def day_span(ts: Column) -> Column:
    """364, or 365 in a leap year: the divisor of the scaled day of year."""
    return F.when(is_leap(F.year(ts)), F.lit(365.0)).otherwise(F.lit(364.0))


def time_features(df: DataFrame, ts: str = "hour") -> DataFrame:
    """Day of year, weekday (Monday 0) and hour scaled by ``2v/d - 1`` into about [-1, 1].

    The day of year is 1-based over a divisor of 364 (365 in leap years), so 31 December can
    slightly exceed 1.
    """
    t = F.col(ts)
    return (df.withColumn("day_of_year", 2.0 * F.dayofyear(t) / day_span(t) - 1.0)
            .withColumn("day_of_week", 2.0 * F.weekday(t) / 6.0 - 1.0)
            .withColumn("hour_of_day", 2.0 * F.hour(t) / 23.0 - 1.0))


def restore_timestamps(df: DataFrame, year: Column | str = "year") -> DataFrame:
    """Inverts ``time_features`` for a given year: 1 January + (day - 1) days + hours."""
    y = F.col(year) if isinstance(year, str) else year
    d = F.when(is_leap(y), F.lit(365.0)).otherwise(F.lit(364.0))
    v = F.round((F.col("day_of_year") + 1.0) * d / 2.0).cast("int")
    h = F.round((F.col("hour_of_day") + 1.0) * 23.0 / 2.0).cast("int")
    jan1 = F.make_timestamp_ntz(y, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return df.withColumn("ts", F.timestamp_add("HOUR", h, F.timestamp_add("DAY", v - 1, jan1)))


def cyclic_features(df: DataFrame, ts: str = "hour") -> DataFrame:
    """Sine (``_x``) and cosine (``_y``) of 15 degrees per hour and 30 degrees per month."""
    t = F.col(ts)
    ha = F.radians(15.0 * F.hour(t))
    ma = F.radians(30.0 * F.month(t))
    return (df.withColumn("hour_x", F.sin(ha)).withColumn("hour_y", F.cos(ha))
            .withColumn("month_x", F.sin(ma)).withColumn("month_y", F.cos(ma)))


ONE_HOT_COLUMNS = ([f"dow_{i}" for i in range(7)] + [f"hod_{i}" for i in range(24)]
                   + [f"month_{i}" for i in range(1, 13)] + ["weekend_true", "weekend_false"])


def calendar_one_hot(df: DataFrame, ts: str = "hour") -> DataFrame:
    """All 45 calendar flags, whether or not a value occurs in the data."""
    t = F.col(ts)
    wd, hr, mo = F.weekday(t), F.hour(t), F.month(t)
    weekend = wd >= 5
    cols = ([(wd == i).cast("int").alias(f"dow_{i}") for i in range(7)]
            + [(hr == i).cast("int").alias(f"hod_{i}") for i in range(24)]
            + [(mo == i).cast("int").alias(f"month_{i}") for i in range(1, 13)]
            + [weekend.cast("int").alias("weekend_true"), (~weekend).cast("int").alias("weekend_false")])
    return df.select("*", *cols)


def attach_metadata(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Building type, its 0/1 code (commercial 1, residential 0, null unknown) and coordinates.

    The per-building table is broadcast after a size check, so the hourly rows are not shuffled.
    """
    meta = catalog.select("building_id", "building_type",
                          F.when(F.col("building_type") == "commercial", 1)
                          .when(F.col("building_type") == "residential", 0).cast("int").alias("type_code"),
                          "latitude", "longitude")
    side, _ = checked_broadcast(meta)
    return df.join(side, "building_id", "left")


def attach_centroid(buildings: DataFrame, centroids: DataFrame, centre: dict, scale: dict) -> DataFrame:
    """Normalized area centroid per building; a building whose area has no centroid fails the job.

    A building with no area at all (null ``puma_id``) gets null coordinates.

    ``centre`` and ``scale`` map ``latitude``/``longitude`` to the fitted values. The failure is
    raised by ``raise_error`` inside the plan, so it happens on the executors when the row is met.
    """
    c = F.broadcast(centroids.select("puma_id", F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"),
                                     F.lit(True).alias("_found")))
    j = buildings.join(c, "puma_id", "left")
    missing = F.raise_error(F.concat(F.lit("no centroid for area "), F.col("puma_id")))
    ok = F.col("_found").isNotNull()
    no_area = F.col("puma_id").isNull()
    lat = (F.when(ok, (F.col("_lat") - centre["latitude"]) / scale["latitude"])
           .when(no_area, F.lit(None).cast("double")).otherwise(missing.cast("double")))
    lon = (F.when(ok, (F.col("_lon") - centre["longitude"]) / scale["longitude"])
           .when(no_area, F.lit(None).cast("double")).otherwise(missing.cast("double")))
    return j.withColumn("lat_z", lat).withColumn("lon_z", lon).drop("_lat", "_lon", "_found")
