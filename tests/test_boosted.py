"""Boosted trees: the hours they learn from, and forecasts that are scored once."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from loadcast.operators import windows as wn

T0 = dt.datetime(2018, 1, 1)
SCHEMA = "building_id long, hour timestamp_ntz, load double"


def test_lag_arrays_leave_out_rows_after_missing_values(spark):
    loads = {1: [float(k) for k in range(9)], 2: [0.0, 1.0, None, 3.0, 4.0, 5.0, 6.0], 3: [7.0], None: [1.0, 2.0, 3.0, 4.0]}
    rows = [(b, T0 + dt.timedelta(hours=k), v) for b, values in loads.items() for k, v in enumerate(values)]
    found = wn.lag_arrays(spark.createDataFrame(rows[::-1], SCHEMA).repartition(3), lags=3)
    assert found.columns == ["building_id", "hour", "load", "lags"]
    expected = {}
    for b, values in loads.items():
        for k, v in enumerate(values):
            before = values[max(k - 3, 0):k][::-1]
            expected[b, T0 + dt.timedelta(hours=k)] = (v, before if len(before) == 3 and None not in before else None)
    assert {(r["building_id"], r["hour"]): (r["load"], r["lags"]) for r in found.collect()} == expected


@pytest.fixture(scope="module")
def series(spark):
    hour = F.timestamp_add("HOUR", F.col("k"), F.lit(T0).cast("timestamp_ntz"))
    return spark.range(1, 41).select(F.col("id").alias("building_id"), F.explode(F.sequence(F.lit(0), F.lit(399))).alias("k")).select(
        "building_id", hour.alias("hour"), (F.col("building_id") * (1.0 + F.col("k") % 24)).alias("load"))
