"""Stored map tiles and what is derived from them. All stations and readings are made up for the tests."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tessera.plans import climate
from tests.oracle import assert_same

STATIONS = [("1", None, 10.0, 20.0), ("2", "5", -40.5, 100.0), ("3", None, None, 1.0)]


def _tables(spark, readings: list[tuple]) -> str:
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(STATIONS, "stn string, wban string, lat double, lon double").write.parquet(f"{root}/stations.parquet")
    schema = "stn string, wban string, year int, month int, day int, temp_f double, received_at timestamp"
    spark.createDataFrame(readings, schema).coalesce(1).write.parquet(f"{root}/readings.parquet")
    return root


def _reading(station: str, year: int, temp_f: float, received: datetime) -> tuple:
    return station, "5" if station == "2" else None, year, 3, 1, temp_f, received


def _files(root: str) -> dict[str, float]:
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(f"{root}/tiles") for f in names if f.endswith(".parquet")}


EARLY, LATE = datetime(2015, 1, 1), datetime(2015, 7, 1)
BASE = [_reading("1", 1980, 50.0, EARLY), _reading("2", 1980, 10.0, EARLY), _reading("1", 1995, 60.0, EARLY)]


@pytest.mark.parametrize("late, stale", [
    ([_reading("2", 1995, 20.0, LATE)], {("temperatures", 1995), ("deviations", 1995)}),
    ([_reading("1", 1980, 90.0, LATE)], {("temperatures", 1980), ("deviations", 1995)}),
    ([_reading("3", 1995, 20.0, LATE), _reading("1", 1995, 9999.9, LATE)], set()),
])
def test_only_stale_tiles_are_rendered(spark, late, stale):
    tables, root = _tables(spark, BASE + late), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    climate.tile_pyramid(spark, tables, root, received_before="2015-07-01")
    before = _files(root)
    for _ in range(2):  # a second run finds nothing more to do
        done = climate.refresh_tile_pyramid(spark, tables, root)
        assert {(r.layer, r.year): r["count"] for r in done.groupBy("layer", "year").count().collect()} == dict.fromkeys(stale, 85)
    after = _files(root)
    assert before.items() <= after.items() and len(after) == len(before) + 85 * len(stale)
    digest = lambda df: sorted(map(tuple, df.select(*climate.TILE_KEYS, F.xxhash64("pixels")).collect()))
    full = climate.tile_pyramid(spark, tables)
    assert digest(climate.stored_tiles(spark, root)) == digest(full)
    assert sorted(map(tuple, climate.expected_tiles(spark, tables).collect())) == sorted(map(tuple, full.select(*climate.TILE_KEYS).collect()))


def test_pyramid_tiles_equal_single_tiles(spark):
    tables = _tables(spark, BASE)
    tile = climate.tile_pyramid(spark, tables).where("layer = 'deviations' AND year = 1995 AND zoom = 2 AND tile_x = 3 AND tile_y = 1").first()
    pixels = climate.render_grid_tile(spark, tables, "deviations", 1995, (2, 3, 1)).collect()
    packed = {r.px + 256 * r.py: (r.r << 24) + (r.g << 16) + (r.b << 8) + r.a for r in pixels}
    assert [p % 2**32 for p in tile.pixels] == [packed[i] for i in range(65536)]


def test_requests_served_by_a_stored_pyramid(spark):
    tables, root = _tables(spark, BASE), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    requests = [("temperatures", 1980, 0, 0, 0), ("temperatures", 1980, 0, 0, 0), ("temperatures", 1981, 0, 0, 0), ("deviations", 1980, 0, 0, 0),
                ("deviations", 1995, 3, 7, 7), ("deviations", 1995, 3, 8, 7), (" temperatures", 1980, 0, 0, 0)]
    rows = [(i, *r, EARLY) for i, r in enumerate(requests)]
    spark.createDataFrame(rows, "request_id bigint, layer string, year int, zoom int, tile_x int, tile_y int, requested_at timestamp").write.parquet(f"{tables}/tile_requests.parquet")
    climate.tile_pyramid(spark, tables, root)
    for pyramid in (None, root):
        found = climate.tile_requests_served(spark, tables, pyramid)
        assert sorted(map(tuple, found.collect())) == [("deviations", 3, 1995, 1), ("temperatures", 0, 1980, 2)]


def test_world_mean_deviations(spark):
    years = [_reading("1", 1981, 30.0, EARLY), _reading("1", 2015, 70.0, EARLY)]
    rows = {r.year: r for r in climate.world_yearly_temperature(spark, _tables(spark, BASE + years)).collect()}
    assert set(rows) == {1980, 1981, 1995, 2015} and abs(rows[1980].deviation + rows[1981].deviation) < 1e-9
    assert abs(rows[2015].temp_c - (70.0 - 32) / 9 * 5) < 1e-9  # one station gives all cells its value
    without = climate.world_yearly_temperature(spark, _tables(spark, years[1:])).collect()
    assert [r.deviation for r in without] == [None]


@pytest.mark.parametrize("job, sql", [
    (climate.station_coverage, climate.STATION_COVERAGE_SQL), (climate.tile_requests_served, climate.TILE_REQUESTS_SERVED_SQL),
    (climate.world_yearly_temperature, climate.WORLD_YEARLY_TEMPERATURE_SQL),
])
def test_against_sql(spark, sf_small, job, sql):
    assert_same(job(spark, sf_small), sql, sf_small, rel=1e-7, abs_=1e-7)


def test_coverage_counts_all_readings(spark, sf_small):
    rows = climate.station_coverage(spark, sf_small)
    assert rows.agg(F.sum("n_readings")).first()[0] == climate.readings(spark, sf_small).valid.count()
    leap = _tables(spark, [_reading("1", 1980, 50.0, EARLY), _reading("1", 1981, 50.0, EARLY), _reading("9", 1980, 1.0, EARLY)])
    shares = {(r.station_key, r.year): (r.registered, r.share) for r in climate.station_coverage(spark, leap).collect()}
    assert shares["1", 1980] == (True, 1 / 366) and shares["1", 1981] == (True, 1 / 365)
    assert shares["9", 1980] == (False, 1 / 366) and shares["3", 1981] == (True, 0.0)
