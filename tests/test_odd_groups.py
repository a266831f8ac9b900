"""Null group keys, other time zones, and stored results across sessions and changed inputs."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from loadcast.operators import metrics as mt
from loadcast.operators import sampling as sm
from loadcast.plans import cleaning, features
from loadcast.session import work_path


def test_samples_keep_groups_without_a_key(spark):
    rows = spark.range(600).select("id", F.when(F.col("id") % 3 > 0, F.col("id") % 3).alias("area"))
    got = {r["area"]: r["count"] for r in sm.sample_per_group(rows, ("area",), "id", 5, 0).groupBy("area").count().collect()}
    assert got == {None: 5, 1: 5, 2: 5}


def test_clustered_subset_takes_buildings_without_an_area(spark):
    rows = [(i, "d", None if i < 3 else "north", None if i < 5 else f"a{i % 2}") for i in range(9)]
    df = spark.createDataFrame(rows, "building_id long, dataset string, census_region string, puma_id string")
    assert sm.clustered_subset(df, 400, 0).count() == 9
    assert sm.clustered_subset(df, 16, 0).count() == 4


def test_shards_keep_the_budget(spark):
    index = spark.range(40_000).select(F.col("id").alias("building_id"), F.lit(7).alias("pointer"))
    assert abs(sm.shard_windows(index, 4, 24 * 10_000, 1).count() - 10_000) <= 100
    assert sm.shard_windows(index, 4, 10 ** 9, 1).count() == 40_000


@pytest.mark.parametrize("job", [cleaning.regularize_grid, features.eligible_series])
def test_naive_time_ignores_the_session_zone(spark, small_root, job):
    def rows():
        return sorted(map(str, job(spark, small_root).collect()))

    zone = spark.conf.get("spark.sql.session.timeZone")
    here = rows()
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert rows() == here
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_real_buildings_are_chosen_before_the_first_shuffle(spark, small_root):
    plan = features.eligible_series(spark, small_root)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("LeftSemi") > plan.index("RepartitionByExpression"), "below the repartition of the readings"


def test_work_folder_is_stable_until_the_input_changes(spark, small_root, scratch):
    shutil.copy(os.path.join(small_root, "load_codebook.parquet"), scratch)
    first = work_path(spark, "job", scratch)
    assert first == work_path(spark, "job", scratch)
    assert first.startswith(spark.sparkContext.getConf().get("spark.checkpoint.dir") + "/loadcast/")
    shutil.copy(os.path.join(small_root, "puma_centroids.parquet"), scratch)
    assert first != work_path(spark, "job", scratch)
    assert work_path(spark, "job", scratch, follow=False) == work_path(spark, "job", scratch, follow=False)


def test_loss_names(spark):
    rows = [("p", 1.0, 2.0, None, None), ("g", 1.0, 1.0, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "model string, y double, y_hat double, mu double, sigma double").withColumns({
        "logits": F.lit(None).cast("array<double>"), "y_token": F.lit(None).cast("int"), "building_id": F.lit(1),
        "origin_ts": F.lit("2018-01-01").cast("timestamp_ntz"), "step": F.lit(0)})
    assert {r["model"]: r["loss_kind"] for r in mt.loss_summary(df).collect()} == {"p": "mse", "g": "nll"}


def test_real_features_have_a_row_per_clean_hour(spark, small_root):
    got = features.real_building_features(spark, small_root).cache()
    clean = cleaning.filled_series(spark, small_root, cleaning.real_buildings(spark, small_root))
    assert got.count() == clean.count() == got.select("building_id", "hour").distinct().count()
    assert got.where("temperature != 0").count() > 0
    assert got.where("temperature is null or dow_0 + dow_1 + dow_2 + dow_3 + dow_4 + dow_5 + dow_6 != 1").count() == 0
