"""Operators checked on small hand-built rows against brute-force versions and exact laws."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadcast.functions.hashing import xxh64_int
from loadcast.operators import features as ft
from loadcast.operators import forecast as fc
from loadcast.operators import metrics as mt
from loadcast.operators import readings as rd
from loadcast.operators import sampling as sm
from loadcast.operators import scalers as sc
from loadcast.operators import series as sr
from loadcast.operators import windows as wn

T0 = dt.datetime(2018, 3, 1)


def hours(k):
    return T0 + dt.timedelta(hours=k)


def test_current_reading_keeps_latest_even_when_null(spark):
    rows = [(1, hours(0), 5.0, hours(10)), (1, hours(0), None, hours(20)), (1, hours(0), 5.0, hours(10)),
            (1, hours(1), 2.0, hours(3)), (2, hours(0), 7.0, hours(1))]
    df = spark.createDataFrame(rows, "building_id long, ts timestamp_ntz, energy_kwh double, loaded_at timestamp_ntz")
    got = {(r["building_id"], r["ts"]): r["energy_kwh"] for r in rd.current_readings(df).collect()}
    assert got == {(1, hours(0)): None, (1, hours(1)): 2.0, (2, hours(0)): 7.0}


def test_hour_labels_interval_ending_and_starting(spark):
    stamps = [hours(1), hours(1) + dt.timedelta(minutes=15), hours(1) + dt.timedelta(minutes=37)]
    df = spark.createDataFrame([(s,) for s in stamps], "ts timestamp_ntz")
    ending = [r[0] for r in df.select(rd.hour_label(F.col("ts"), True)).collect()]
    starting = [r[0] for r in df.select(rd.hour_label(F.col("ts"), False)).collect()]
    assert ending == [hours(0), hours(1), hours(1)]
    assert starting == [hours(2), hours(2), hours(2)]


def _series(spark, values, building=1):
    rows = [(building, 2018, hours(i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "building_id long, year int, hour timestamp_ntz, load double")


def _brute_interpolate(v, limit):
    out = list(v)
    known = [i for i, x in enumerate(v) if x is not None]
    for i, x in enumerate(v):
        if x is not None:
            continue
        p = max((k for k in known if k < i), default=None)
        n = min((k for k in known if k > i), default=None)
        near = (p is not None and i - p <= limit) or (n is not None and n - i <= limit)
        if not near:
            continue
        if p is not None and n is not None:
            out[i] = v[p] + (v[n] - v[p]) * (i - p) / (n - p)
        else:
            out[i] = v[p] if p is not None else v[n]
    return out


def test_bounded_interpolation_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    v = [float(x) for x in rng.normal(10, 2, 60)]
    for a, b in ((3, 5), (10, 31), (40, 44)):
        for i in range(a, b):
            v[i] = None
    v[0] = None
    v[-1] = None
    got = sr.interpolate_bounded(_series(spark, v), limit=8).orderBy("hour").collect()
    want = _brute_interpolate(v, 8)
    for r, w in zip(got, want):
        assert (r["load"] is None and w is None) or abs(r["load"] - w) < 1e-12


def test_regularize_fills_gaps_with_nulls(spark):
    rows = [(1, 2018, hours(0), 1.0), (1, 2018, hours(3), None), (1, 2018, hours(4), 4.0)]
    df = spark.createDataFrame(rows, "building_id long, year int, hour timestamp_ntz, load double")
    got = [(r["hour"], r["load"]) for r in sr.regularize(df).orderBy("hour").collect()]
    assert got == [(hours(0), 1.0), (hours(1), None), (hours(2), None), (hours(3), None), (hours(4), 4.0)]


def test_outlier_is_replaced_by_rolling_median(spark):
    v = [10.0 + (i % 3) for i in range(72)]
    v[36] = 500.0
    out = sr.replace_outliers(_series(spark, v)).orderBy("hour").collect()
    flagged = [i for i, r in enumerate(out) if r["is_outlier"]]
    assert flagged == [36]
    window = sorted(v[24:49])
    assert out[36]["load"] == window[12]


def test_window_count_and_positions(spark):
    n = 24 * 11 + 5
    win = wn.sliding_windows(_series(spark, [float(i) for i in range(n)])).orderBy("origin_ts").collect()
    assert len(win) == (n - 192) // 24
    for i, w in enumerate(win):
        o = 168 + 24 * i
        assert w["context"] == [float(x) for x in range(o - 168, o)]
        assert w["target"] == [float(x) for x in range(o, o + 24)]
        assert w["origin_ts"] == hours(o)


def test_long_form_persistence_equals_array_form(spark):
    rng = np.random.default_rng(5)
    s = _series(spark, [float(x) for x in rng.gamma(2, 3, 24 * 12)])
    long_form = fc.persistence_models(fc.persistence_frame(s))
    arrays = fc.persistence_from_windows(wn.sliding_windows(s))
    key = ["model", "building_id", "origin_ts", "step"]
    a = {tuple(r[k] for k in key): (r["y"], r["y_hat"], r["sigma"]) for r in long_form.collect()}
    b = {tuple(r[k] for k in key): (r["y"], r["y_hat"], r["sigma"]) for r in arrays.collect()}
    assert a.keys() == b.keys() and len(a) == 3 * 24 * 4
    for k in a:
        assert np.allclose([x if x is not None else np.nan for x in a[k]],
                           [x if x is not None else np.nan for x in b[k]], equal_nan=True)


def test_ridge_recovers_planted_map(spark):
    rng = np.random.default_rng(0)
    w_true = rng.normal(size=(6, 2))
    x = rng.normal(size=(400, 5))
    y = np.hstack([np.ones((400, 1)), x]) @ w_true
    rows = [(int(i), T0, [float(v) for v in xi], [float(v) for v in yi]) for i, (xi, yi) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "building_id long, origin_ts timestamp_ntz, context array<double>, target array<double>")
    w = fc.fit_ridge(df, n_features=5, n_targets=2, ridge=1e-9)
    assert np.allclose(w, w_true, atol=1e-6)


def test_smallest_k_is_exact(spark):
    rng = np.random.default_rng(6)
    rows = [(int(i % 3), float(u)) for i, u in enumerate(rng.random(3000))] + [(7, 0.5)]
    df = spark.createDataFrame(rows, "g int, u double")
    got = sm.smallest_k(df, ["g"], "u", 25).collect()
    for g in (0, 1, 2):
        want = sorted(u for k, u in rows if k == g)[:25]
        assert sorted(r["u"] for r in got if r["g"] == g) == want
    assert [r["u"] for r in got if r["g"] == 7] == [0.5]


def test_smallest_k_widens_the_cut_of_short_groups(spark):
    # group 1 has all its order values far above the first cut, group 2 is tiny
    rng = np.random.default_rng(9)
    rows = [(0, float(u)) for u in rng.random(2000)] + [(1, 0.9 + i * 1e-5) for i in range(1000)] + [(2, 0.99)]
    df = spark.createDataFrame(rows, "g int, u double")
    got = sm.smallest_k(df, ["g"], "u", 30).collect()
    for g in (0, 1, 2):
        want = sorted(u for k, u in rows if k == g)[:30]
        assert sorted(r["u"] for r in got if r["g"] == g) == want


def test_smallest_k_ranks_null_orders_last(spark):
    rows = [(0, None)] * 3 + [(0, float(u) / 10) for u in range(9)] + [(1, None)] * 5
    df = spark.createDataFrame(rows, "g int, u double")
    got = sm.smallest_k(df, ["g"], "u", 10).collect()
    zero = [r["u"] for r in got if r["g"] == 0]
    assert len(zero) == 10 and sorted(u for u in zero if u is not None) == [u / 10 for u in range(9)]
    assert [r["u"] for r in got if r["g"] == 1] == [None] * 5


def test_smallest_k_without_keys_is_exact(spark):
    rng = np.random.default_rng(10)
    vals = [float(u) for u in rng.random(5000)]
    df = spark.createDataFrame([(u, i) for i, u in enumerate(vals)], "u double, i long")
    got = sm.smallest_k(df, [], "u", 40)
    assert got.columns == ["u", "i"]
    assert sorted(r["u"] for r in got.collect()) == sorted(vals)[:40]


def test_boxcox_round_trip(spark):
    rng = np.random.default_rng(8)
    df = spark.createDataFrame([(float(x),) for x in rng.gamma(2.0, 2.0, 2000)] + [(0.0,)], "x double")
    p = sc.boxcox_fit(df, "x")
    out = df.select("x", sc.boxcox_inverse(sc.boxcox_transform(F.col("x"), p), p).alias("back")).collect()
    for r in out:
        assert abs(r["back"] - (r["x"] + 1e-6)) < 1e-6 * max(1.0, r["x"])


def test_time_features_round_trip(spark):
    stamps = [dt.datetime(2016, 12, 31, 23), dt.datetime(2018, 1, 1, 0), dt.datetime(2018, 7, 4, 13)]
    df = spark.createDataFrame([(s, s.year) for s in stamps], "hour timestamp_ntz, year int")
    out = ft.restore_timestamps(ft.time_features(df), "year").collect()
    assert [r["ts"] for r in out] == stamps


def test_one_hot_has_all_45_columns(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 6, 2, 5),)], "hour timestamp_ntz")
    r = ft.calendar_one_hot(df).first()
    assert all(c in r.asDict() for c in ft.ONE_HOT_COLUMNS) and len(ft.ONE_HOT_COLUMNS) == 45
    assert r["dow_5"] == 1 and r["hod_5"] == 1 and r["month_6"] == 1 and r["weekend_true"] == 1


def test_merged_state_equals_one_pass(spark):
    rng = np.random.default_rng(9)
    rows = [("m", int(b), T0, int(s), float(y), float(y + e))
            for b in range(3) for s in range(24) for y, e in [rng.normal(5, 1, 2)]]
    df = spark.createDataFrame(rows, "model string, building_id long, origin_ts timestamp_ntz, step int, y double, y_hat double")
    one = {tuple(r[:3]): r for r in mt.metric_state(df).collect()}
    half = df.filter("step < 12")
    merged = mt.merge_state(mt.metric_state(half), mt.metric_state(df.subtract(half)))
    for r in merged.collect():
        assert np.allclose(list(r[3:]), list(one[tuple(r[:3])][3:]))


def test_sampled_gaussian_means(spark):
    rows = [("gauss_avg", 1, T0, 0, 10.0, 2.0, None), ("gauss_avg", 1, T0, 1, -3.0, 0.5, None)]
    df = spark.createDataFrame(rows, "model string, building_id long, origin_ts timestamp_ntz, step int, mu double, "
                                     "sigma double, logits array<double>")
    n = 4000
    got = fc.sample_draws(df, n, [0.0, 1.0], seed=3).groupBy("step").agg(F.avg("value").alias("m")).collect()
    for r in got:
        mu, sigma = (10.0, 2.0) if r["step"] == 0 else (-3.0, 0.5)
        assert abs(r["m"] - mu) < 4 * sigma / math.sqrt(n)


def test_expand_by_salted_path_equals_broadcast(spark):
    from loadcast.operators import joins

    big = spark.createDataFrame([(i, "a" if i % 3 else "b") for i in range(200)], "building_id long, dataset string")
    small = spark.createDataFrame([(d, k) for d in "ab" for k in range(50)], "dataset string, hour int")
    cols = ["building_id", "dataset", "hour"]
    wide = sorted(map(tuple, joins.expand_by(big, small, "dataset").select(*cols).collect()))
    salted = sorted(map(tuple, joins.expand_by(big, small, "dataset", max_rows=10).select(*cols).collect()))
    assert len(wide) == 200 * 50 and wide == salted


def test_exclusion_exact_and_pattern(spark):
    from loadcast.operators import results as rs

    res = spark.createDataFrame([("home1",), ("home10",), ("home2",)], "building_id string")
    names = spark.createDataFrame([("home1",)], "building_name string")
    exact = sorted(r[0] for r in rs.exclude_buildings(res, names).collect())
    pattern = sorted(r[0] for r in rs.exclude_buildings(res, names, match="pattern").collect())
    assert exact == ["home10", "home2"] and pattern == ["home2"]


def test_gaussian_head_softplus(spark):
    df = spark.createDataFrame([(1.0, 0.0), (2.0, 50.0), (3.0, -5.0)], "mu double, raw_sigma double")
    got = [r["sigma"] for r in fc.decode_gaussian(df).collect()]
    assert got == pytest.approx([math.log(2.0), 50.0, math.log1p(math.exp(-5.0))])


def test_token_draws_follow_the_softmax_and_keep_rows_without_a_distribution(spark):
    rows = [("tok", 1, T0, 0, None, None, [0.0, 1.0, 2.0]), ("tok", 1, T0, 1, None, None, None), ("gauss", 1, T0, 2, 1.0, None, None)]
    df = spark.createDataFrame(rows, "model string, building_id long, origin_ts timestamp_ntz, step int, mu double, "
                                     "sigma double, logits array<double>")
    got = fc.sample_draws(df, 6000, [5.0, 6.0, 7.0], temperature=2.0, seed=3)
    shares = {tuple(r[:2]): r[2] / 6000 for r in got.groupBy("step", "value").count().collect()}
    weights = np.exp([0.0, 0.5, 1.0])
    for value, share in zip((5.0, 6.0, 7.0), weights / weights.sum()):
        assert shares[0, value] == pytest.approx(share, abs=0.03)
    assert shares[1, None] == shares[2, None] == 1.0


def test_draws_come_from_the_hash_of_key_and_draw(spark):
    rows = spark.range(50).select(F.xxhash64(F.lit(7), "id").alias("seed"), F.col("id").cast("int").alias("n"),
                                  F.xxhash64(F.lit(7), "id", F.col("id").cast("int")).alias("both")).toPandas()
    assert (xxh64_int(rows["seed"].to_numpy().view(np.uint64), rows["n"].to_numpy()).view(np.int64) == rows["both"]).all()


def test_trend_of_contexts_with_gaps_and_of_different_length(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0, 6.0]), (2, None), (3, [4.0, None, 1.0, 1.0, 1.0])], "id int, context array<double>")
    got = {r["id"]: r for r in wn.decompose(df, kernel=3).collect()}
    assert got[1]["trend"] == pytest.approx([4 / 3, 3.0, 14 / 3]) and got[1]["seasonal"] == pytest.approx([-1 / 3, -1.0, 4 / 3])
    assert got[2]["trend"] is None and got[3]["trend"] == [None, None, None, 1.0, 1.0]


def test_readings_are_spread_by_their_number(spark):
    rows = spark.range(1000).select(F.col("id").alias("building_id"), F.lit(2018).alias("year"))
    spread = rd.by_building_year(rows, 1000, per_task=20)
    assert spread.rdd.getNumPartitions() == 50 and spread.count() == 1000


def test_boxcox_scores_equal_the_direct_formula(spark):
    u = np.exp(np.random.default_rng(1).normal(size=3000))
    lams = [-1.0, 0.0, 0.5]
    b = [np.log(u) if lam == 0 else (u ** lam - 1) / lam for lam in lams]
    expected = [(lam - 1) * np.log(u).sum() - len(u) / 2 * np.log(x.var()) for lam, x in zip(lams, b)]
    df = spark.createDataFrame([(float(x),) for x in u], "u double").repartition(5)
    assert sc._boxcox_scores(df, lams) == pytest.approx(expected)
