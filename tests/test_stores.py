"""Stored outputs: streaming upsert, batch accumulation, restart-safe corpus and required failures."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loadcast.operators import metrics as mt
from loadcast.operators.accumulate import MetricAccumulator
from loadcast.operators.readings import current_readings
from loadcast.plans import corpus as cp
from loadcast.streaming.upsert import ReadingsUpsert, stream_files

T0 = dt.datetime(2018, 5, 1)
SCHEMA = "building_id long, ts timestamp_ntz, energy_kwh double, loaded_at timestamp_ntz"


def h(k):
    return T0 + dt.timedelta(hours=k)


def test_streaming_upsert_is_batching_and_restart_safe(spark, scratch):
    # Arrivals written as three files: a correction, a null re-send and a reading 60 days late.
    batches = [
        [(1, h(0), 1.0, h(1)), (1, h(1), 2.0, h(1)), (2, h(0), 9.0, h(2))],
        [(1, h(0), 1.5, h(30)), (2, h(0), None, h(31)), (1, h(1), 2.0, h(1))],
        [(3, h(5), 4.0, h(24 * 60)), (1, h(1), 0.5, h(24 * 61))],
    ]
    src = f"{scratch}/source"
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{src}/part={i}")
    table = ReadingsUpsert(spark, f"{scratch}/table")
    schema = spark.read.parquet(src).drop("part").schema
    table.run(stream_files(spark, f"{src}/part=*", schema, max_files_per_trigger=1))
    got = {(r["building_id"], r["ts"]): r["energy_kwh"] for r in table.current().collect()}
    assert got == {(1, h(0)): 1.5, (1, h(1)): 0.5, (2, h(0)): None, (3, h(5)): 4.0}
    table.run(stream_files(spark, f"{src}/part=*", schema, max_files_per_trigger=1))
    assert table.current().count() == 4
    table.compact()
    assert table.snapshot() is not None and table.current().count() == 4
    spark.createDataFrame([(1, h(1), 0.7, h(24 * 62))], SCHEMA).coalesce(1).write.parquet(f"{src}/part=3")
    table.run(stream_files(spark, f"{src}/part=*", schema, max_files_per_trigger=1))
    assert {r["energy_kwh"] for r in table.current().filter("building_id = 1").collect()} == {1.5, 0.7}
    got[(1, h(1))] = 0.7
    batches.append([(1, h(1), 0.7, h(24 * 62))])
    everything = spark.createDataFrame([r for b in batches for r in b], SCHEMA)
    want = {(r["building_id"], r["ts"]): r["energy_kwh"] for r in current_readings(everything).collect()}
    assert got == want


def test_accumulator_counts_copies_across_batches_once(spark, scratch):
    rows = [("m", 1, T0, s, 10.0 + s, 9.0) for s in range(24)] + [("m", 2, T0, 0, 3.0, 4.0)]
    df = spark.createDataFrame(rows, "model string, building_id long, origin_ts timestamp_ntz, step int, y double, y_hat double")
    acc = MetricAccumulator(spark, f"{scratch}/state")
    acc.add(0, df.filter("step < 10"))
    acc.add(1, df)
    acc.add(1, df)
    acc.add(2, df.filter("building_id = 2"))
    got = {tuple(r[:3]): tuple(r[3:]) for r in acc.state().collect()}
    want = {tuple(r[:3]): tuple(r[3:]) for r in mt.metric_state(df).collect()}
    assert got == want


def test_corpus_rerun_neither_rewrites_nor_duplicates(spark, small_root):
    first = cp.build_hourly_corpus(spark, small_root).count()
    again = cp.build_hourly_corpus(spark, small_root)
    assert again.count() == first
    assert again.groupBy("building_id", "hour").count().filter("count > 1").count() == 0


def test_window_index_text_round_trips(spark, small_root):
    idx = cp.build_window_index(spark, small_root).select("building_id", "split", "pointer")
    back = cp.window_index_text(spark, small_root)
    assert sorted(map(tuple, idx.collect())) == sorted(map(tuple, back.select("building_id", "split", "pointer").collect()))
    for r in back.limit(5).collect():
        fields = r["line"].split("\t")
        assert len(fields) == 5 and len(fields[3]) >= 6 and len(fields[4]) == 4


def test_unknown_area_fails_the_job(spark):
    from loadcast.operators.features import attach_centroid

    b = spark.createDataFrame([(1, "A"), (2, "B")], "building_id long, puma_id string")
    c = spark.createDataFrame([("A", 40.0, -90.0)], "puma_id string, latitude double, longitude double")
    with pytest.raises(Exception, match="no centroid"):
        attach_centroid(b, c, {"latitude": 0.0, "longitude": 0.0}, {"latitude": 1.0, "longitude": 1.0}).collect()


def test_holdout_has_no_building_in_both_sets(spark, small_root):
    split = cp.corpus_holdout_split(spark, small_root)
    assert split.groupBy("building_id").agg(F.count_distinct("split").alias("k")).filter("k > 1").count() == 0


def test_half_stored_area_is_replaced_and_finished_ones_are_skipped(spark, scratch):
    from loadcast.sources.sinks import record_finished, unfinished, write_partitions

    rows = spark.createDataFrame([(a, i) for a in ("x", "y", None) for i in range(50)], "area string, n int")
    path = f"{scratch}/areas"
    write_partitions(rows.where("area = 'x'"), path, ["area"])
    record_finished(rows.where("area = 'x'"), path, ["area"])
    write_partitions(rows.where("area IS NULL AND n < 20"), path, ["area"])  # stopped before all was written
    todo = unfinished(spark, rows, path, ["area"])
    assert {r["area"] for r in todo.select("area").distinct().collect()} == {"y", None}
    write_partitions(todo, path, ["area"])
    record_finished(todo, path, ["area"])
    assert sorted(map(tuple, spark.read.parquet(path).select("area", "n").collect()), key=str) == sorted(map(tuple, rows.collect()), key=str)
    assert unfinished(spark, rows, path, ["area"]).count() == 0
