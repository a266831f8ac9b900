"""The kept corpus: updates in any number of steps, untouched areas, stops midway and repeated calls."""

from __future__ import annotations

import datetime as dt

import pytest

from loadcast.plans import upkeep

T0 = dt.datetime(2018, 5, 1)
DAY = dt.timedelta(days=1)
READINGS = "building_id long, ts timestamp_ntz, energy_kwh double, loaded_at timestamp_ntz"


def reading(building, quarter, kwh, day):
    """15-minute reading number ``quarter`` of a building, arriving ``day`` days after the start."""
    return building, T0 + dt.timedelta(minutes=15 * quarter), kwh, T0 + day * DAY


#: Made-up readings: day 1 brings the first, then come a correction, a gap with a late hour behind it, an earlier hour, a null re-send.
ROWS = ([reading(b, q, float(b), 1) for b in (1, 2, 3) for q in range(1, 9)]
        + [reading(1, 2, 5.0, 3), reading(1, 2, 5.0, 3), reading(2, 21, 2.5, 4), reading(1, -3, 1.0, 5), reading(2, 3, None, 6)])


@pytest.fixture(scope="module")
def tables(spark):
    catalog = [(1, "sim_a", "P1", "west"), (2, "sim_a", "P2", "west"), (3, "sim_b", None, None)]
    buildings = spark.createDataFrame(catalog, "building_id long, dataset string, puma_id string, census_region string")
    return spark.createDataFrame(ROWS, READINGS), buildings


def kept(table):
    return sorted((r["building_id"], r["hour"], r["energy_kwh"]) for r in table.rows().collect())


def runs(table):
    latest = {}
    for r in sorted(table.commits().collect(), key=lambda r: r["version"]):
        latest[r["area"]] = r["run"]
    return latest


def test_rows_do_not_depend_on_the_steps(spark, tables, scratch):
    readings, buildings = tables
    once = upkeep.kept_corpus(spark, f"{scratch}/once")
    upkeep.update_corpus(once, readings, buildings, buildings)
    steps = upkeep.kept_corpus(spark, f"{scratch}/steps")
    for day in (2, 3.5, 4.5, 5.5, 7):
        assert upkeep.update_corpus(steps, readings, buildings, buildings, T0 + day * DAY)
    assert kept(once) == kept(steps)
    hour = dt.timedelta(hours=1)
    assert (1, T0 - hour, 1.0) in kept(once) and (1, T0, 8.0) in kept(once) and (2, T0, 6.0) in kept(once)
    assert (2, T0 + 3 * hour, 0.0) in kept(once) and (2, T0 + 5 * hour, 2.5) in kept(once)


def test_untouched_areas_keep_their_files_and_nothing_new_changes_nothing(spark, tables, scratch):
    readings, buildings = tables
    table = upkeep.kept_corpus(spark, f"{scratch}/kept")
    first = upkeep.update_corpus(table, readings, buildings, buildings, T0 + 2 * DAY)
    before = runs(table)
    upkeep.update_corpus(table, readings, buildings, buildings, T0 + 3.5 * DAY)
    after = runs(table)
    assert {area for area in after if after[area] != before[area]} == {"P1"}
    changes = [tuple(r) for r in upkeep.corpus_changes(table, first).collect()]
    assert changes == [("P1", 1, T0, 4.0, 8.0)]
    upkeep.update_corpus(table, readings, buildings, buildings)
    now = kept(table), table.versions()
    assert upkeep.update_corpus(table, readings, buildings, buildings) is None
    assert (kept(table), table.versions()) == now


def test_a_stop_before_the_commit_loses_and_doubles_nothing(spark, tables, scratch, monkeypatch):
    readings, buildings = tables
    table = upkeep.kept_corpus(spark, f"{scratch}/stopped")
    upkeep.update_corpus(table, readings, buildings, buildings, T0 + 2 * DAY)
    before = kept(table)
    read = type(spark.read).schema

    def stop(reader, schema):
        if schema == "dataset string, area string":
            raise KeyboardInterrupt
        return read(reader, schema)

    monkeypatch.setattr(type(spark.read), "schema", stop)
    with pytest.raises(KeyboardInterrupt):
        upkeep.update_corpus(table, readings, buildings, buildings)
    monkeypatch.undo()
    assert kept(table) == before
    upkeep.update_corpus(table, readings, buildings, buildings)
    once = upkeep.kept_corpus(spark, f"{scratch}/whole")
    upkeep.update_corpus(once, readings, buildings, buildings)
    assert kept(table) == kept(once)
