"""Weather cells in boxes against a test of every cell with every box."""

from __future__ import annotations

import random

import pytest

from loadcast.operators.weather import area_mean_weather


@pytest.mark.parametrize("tile", [1.0, 0.3, 25.0])
def test_box_means_equal_brute_force(spark, tile):
    rng = random.Random(4)
    cells = [(t, round(rng.uniform(-5, 5), 1), round(rng.uniform(-5, 5), 1), rng.random()) for t in range(3) for _ in range(200)]
    boxes = [("a", -1.0, 2.0, -0.5, 0.5), ("b", -4.9, 4.9, -4.9, 4.9), ("empty", 2.0, 1.0, 0.0, 1.0), ("edge", 1.0, 1.0, -5.0, 5.0), ("unknown", None, 1.0, 0.0, 1.0)]
    grid = spark.createDataFrame(cells + [(0, None, 1.0, 9.0)], "ts int, latitude double, longitude double, temperature double")
    got = area_mean_weather(grid, spark.createDataFrame(boxes, "site string, lat_min double, lat_max double, lon_min double, lon_max double"), tile=tile)
    assert "NestedLoop" not in got._jdf.queryExecution().toString()
    want = {}
    for site, a, b, c, d in boxes[:-1]:
        for t, lat, lon, x in cells:
            if a <= lat <= b and c <= lon <= d:
                want.setdefault((site, t), []).append(x)
    found = {(r["site"], r["ts"]): r for r in got.collect()}
    assert set(found) == set(want)
    assert all(found[k]["cells"] == len(v) and found[k]["temperature"] == pytest.approx(sum(v) / len(v)) for k, v in want.items())
