"""File connectors on small invented files (all values below are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

T0 = dt.datetime(2017, 1, 1)


def stamps(n):
    return [T0 + dt.timedelta(hours=i) for i in range(n)]


def test_weather_import_derives_humidity_of_sites_only(spark, scratch):
    from loadcast.plans.weather import import_weather_files

    county = "ts,temperature,humidity\n2018-01-01 01:00:00,5,\n"
    site = "dew_point,ts,temperature\n,2018-01-01 01:00:00,3\n4,2018-01-01 02:00:00,4\n,2018-01-01 03:00:00,4\n"
    for kind, text in (("county", county), ("site", site)):
        os.makedirs(f"{scratch}/{kind}/station=s")
        with open(f"{scratch}/{kind}/station=s/part.csv", "w") as f:
            f.write(text)
    rows = import_weather_files(spark, f"{scratch}/county", f"{scratch}/site").orderBy("source", "ts").collect()
    # a missing county humidity stays missing; a site's dew point is unknown at first and repeats at the end
    assert [(r["source"], r["temperature"], r["humidity"]) for r in rows] == [
        ("county", 5.0, None), ("site", 3.0, None), ("site", 4.0, 100.0), ("site", 4.0, 100.0)]
