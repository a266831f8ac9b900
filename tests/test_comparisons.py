"""Comparisons of stored scores on small invented results."""

from __future__ import annotations

from loadcast.operators import results as rs

SCORES = "experiment string, model string, dataset string, building_id string, building_type string, metric string, metric_type string, value double"


def test_model_comparison_is_antisymmetric_and_keeps_unmet_models_out(spark):
    rows = [("e", m, "d", b, None, "cvrmse", "scalar", v) for m, b, v in (
        ("x", "1", 1.0), ("y", "1", 2.0), ("x", "2", 5.0), ("y", "2", 5.0), ("x", "3", 9.0), ("z", "4", 1.0))]
    got = {(r["model"], r["rival"]): (r["buildings"], r["wins"], r["ties"], r["median_difference"])
           for r in rs.model_comparison(spark.createDataFrame(rows, SCORES)).collect()}
    assert got == {("x", "y"): (2, 1, 1, -0.5), ("y", "x"): (2, 0, 1, 0.5)}


def test_experiments_side_by_side(spark):
    rows = [("transfer", "x", "sim_a", "1", "residential", "cvrmse", "scalar", 0.5),
            ("zero_shot", "x", "sim_a", "1", "residential", "cvrmse", "scalar", 0.25),
            ("zero_shot", "x", "sim_a", "2", "residential", "cvrmse", "scalar", 0.75),
            ("other", "x", "sim_a", "2", "residential", "cvrmse", "scalar", 9.0),
            ("zero_shot", "x", "homes", "1", "residential", "crps_3", "scoring_rule", 2.0)]
    got = {r["population"]: r for r in rs.experiments_side_by_side(spark.createDataFrame(rows, SCORES), reps=500).collect()}
    sim, real = got["simulated"], got["real"]
    assert (sim["transfer_median"], sim["transfer_n"], sim["zero_shot_median"], sim["zero_shot_n"]) == (50.0, 1, 50.0, 2)
    assert (sim["zero_shot_lower"], sim["zero_shot_upper"]) == (25.0, 75.0)
    assert (real["metric"], real["transfer_n"], real["transfer_median"], real["zero_shot_median"]) == ("crps", 0, None, 2.0)
