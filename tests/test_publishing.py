"""Releases that are whole or absent, and models by name that load once per task."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from loadcast.operators.registry import ModelRegistry, persistence_registry, predict_named

T0 = dt.datetime(2018, 3, 1)
WINDOWS = "building_id long, origin_ts timestamp_ntz, context array<double>, target array<double>"


@pytest.fixture(scope="module")
def meters(spark):
    """Made-up series of 200 hours: a gap, an outlier, a building out of range and one with too many gaps."""
    loads = {1: [10.0 + k % 24 for k in range(200)], 2: [6000.0 + k for k in range(200)], 3: [None] * 100 + [1.0] * 100}
    loads[1][50] = None
    loads[1][120] = 900.0
    rows = [(b, 2018, T0 + dt.timedelta(hours=k), x) for b, series in loads.items() for k, x in enumerate(series)]
    catalog = spark.createDataFrame([(b, "homes", "same name") for b in loads], "building_id long, dataset string, building_name string")
    return spark.createDataFrame(rows, "building_id long, year int, hour timestamp_ntz, load double"), catalog


def test_models_load_once_per_task_from_their_file(spark, scratch):
    path = f"{scratch}/weights.bin"
    with open(path, "wb") as f:
        f.write(np.full(24, 3.0).tobytes())
    loads = spark.sparkContext.accumulator(0)

    def load(parameters):
        loads.add(1)
        weights = np.frombuffer(parameters)
        return lambda contexts: contexts[:, -24:] * weights

    registry = ModelRegistry()
    registry.register("scaled", load, path)
    rows = [(b, T0, [float(k) for k in range(168)], [1.0] * 24) for b in range(40)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    try:
        found = predict_named(spark.createDataFrame(rows, WINDOWS).repartition(2), registry, ["scaled"]).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(found) == 40 * 24 and all(r["y_hat"] == 3.0 * (144 + r["step"]) and r["y"] == 1.0 for r in found)
    assert loads.value == 2


def test_unknown_and_repeated_names_fail(spark):
    registry = persistence_registry()
    with pytest.raises(KeyError, match="no_such_model"):
        predict_named(spark.createDataFrame([], WINDOWS), registry, ["persist_day", "no_such_model"])
    with pytest.raises(ValueError):
        registry.register("persist_day", lambda _: None)
