"""Stations, readings, interpolation, grids, colours and tiles."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.functions.colors import TEMPERATURE_STOPS, pack_rgba, rgb
from tessera.functions.geo import haversine_m, pairwise_haversine_m
from tessera.operators import climate, spatial, tiles
from tessera.plans import climate as plans
from tessera.sources.climate import parse_readings, parse_stations
from tests.oracle import assert_same

READ = "stn string, wban string, year int, month int, day int, temp_f double, received_at timestamp"


def test_station_keys_and_coordinates(spark):
    rows = [("01", "7", 1.0, 2.0), ("01", None, 1.0, 2.0), (None, "7", 1.0, 2.0), (None, None, 1.0, 2.0),
            ("02", None, 0.0, 10.0), ("03", None, None, 1.0)]
    got = [r.station_key for r in parse_stations(spark.createDataFrame(rows, "stn string, wban string, lat double, lon double")).valid.collect()]
    assert got == ["01~7", "01", "~7", ""]


def test_readings_range_dates_and_units(spark):
    import datetime as dt
    ts = dt.datetime(2020, 1, 1)
    rows = [("1", None, 2015, 1, 1, 32.0, ts), ("1", None, 2015, 1, 2, 212.0, ts), ("1", None, 2015, 1, 3, 9999.9, ts),
            ("1", None, 2015, 2, 30, 50.0, ts), ("1", None, 2016, 2, 29, 50.0, ts), ("1", None, 2015, 13, 1, 50.0, ts)]
    parsed = parse_readings(spark.createDataFrame(rows, READ))
    got = sorted((str(r.reading_date), r.temp_c) for r in parsed.valid.collect())
    assert got == [("2015-01-01", 0.0), ("2015-01-02", 100.0), ("2016-02-29", 10.0)]
    assert parsed.bad_dates.count() == 2 and parsed.out_of_range.count() == 1


def test_two_stations_one_spot(spark):
    located = spark.createDataFrame([("a", "2015-01-01", 1.0, 1.0, 0.0), ("a", "2015-01-02", 1.0, 1.0, 0.0),
                                     ("b", "2015-06-01", 1.0, 1.0, 30.0)],
                                    "station_key string, reading_date string, lat double, lon double, temp_c double")
    located = located.withColumn("reading_date", F.to_date("reading_date"))
    row = climate.location_yearly_average(located).first()
    assert (row.year, row.temp_c) == (2015, 10.0)


def test_latest_daily_merge_is_idempotent(spark):
    import datetime as dt
    b1 = spark.createDataFrame([("k", dt.date(2015, 1, 1), 1.0, dt.datetime(2015, 1, 2)),
                                ("k", dt.date(2015, 1, 1), 5.0, dt.datetime(2015, 1, 3))],
                               "station_key string, reading_date date, temp_c double, received_at timestamp")
    b2 = spark.createDataFrame([("k", dt.date(2015, 1, 1), 9.0, dt.datetime(2015, 1, 2, 12))], b1.schema)
    once = climate.latest_daily(climate.latest_daily(b1).unionByName(climate.latest_daily(b2))).collect()
    assert [(r.temp_c) for r in once] == [5.0]
    twice = climate.latest_daily(climate.latest_daily(b2).unionByName(climate.latest_daily(b1.unionByName(b2)))).collect()
    assert [tuple(r) for r in twice] == [tuple(r) for r in once]


def test_haversine_and_idw(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0)], "a double, b double, c double, d double")
    d = df.select(haversine_m(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).first()[0]
    assert abs(d - 111226.34) < 0.01
    obs = spark.createDataFrame([(2000, 0.0, 1.0, 0.0), (2000, 0.0, 2.0, 9.0)], "year int, lat double, lon double, temp_c double")
    targets = spark.createDataFrame([(2000, 0.0, 0.0), (2000, 0.0, 2.0)], "year int, t_lat double, t_lon double")
    got = {r.t_lon: r.temp_c for r in spatial.idw(targets, obs, ["year", "t_lat", "t_lon"]).collect()}
    assert got[2.0] == 9.0 and 0.0 < got[0.0] < 9.0
    w1, w2 = 1 / 111226.3**3, 1 / (2 * 111226.3) ** 3
    assert math.isclose(got[0.0], 9 * w2 / (w1 + w2), rel_tol=1e-4)


def test_colour_scale_and_pack(spark):
    stops = [(0, (0, 0, 0)), (10, (255, 255, 255))]
    df = spark.createDataFrame([(-1.0,), (5.0,), (11.0,), (float("nan"),)], "v double")
    got = [tuple(r) for r in df.select(*rgb(F.col("v"), stops)).collect()]
    assert got == [(0, 0, 0), (128, 128, 128), (255, 255, 255), (0, 0, 0)]
    packed = df.limit(1).select(pack_rgba(F.lit(255), F.lit(0), F.lit(0), F.lit(127))).first()[0]
    assert packed == (255 << 24 | 127) - 2**32


def test_tile_corner(spark):
    p = tiles.tile_pixels(spark, [(0, 0, 0)]).where("px = 0 AND py = 0").first()
    assert abs(p.lat - 85.0511) < 1e-4 and p.lon == -180.0


def test_bilinear_wraps_east(spark):
    grid = spark.createDataFrame([(lat, lon, float(lon)) for lat in (0, 1) for lon in (179, -180)],
                                 "lat int, lon int, temp_c double")
    pts = spark.createDataFrame([(0.5, 179.5)], "lat double, lon double")
    assert spatial.bilinear(pts, grid).first().value == pytest.approx((179 - 180) / 2)


def test_pyramid_matches_single_tile(spark, sf_small):
    grid = plans.layer_grid(spark, sf_small, "temperatures", 2015).checkpoint()
    layered = grid.select(F.lit("temperatures").alias("layer"), F.lit(2015).alias("year"), "lat", "lon", "value")
    for tile in [(0, 0, 0), (2, 3, 1)]:
        single = {(r.px, r.py): (r.r, r.g, r.b, r.a) for r in tiles.render_grid_tile(grid, tile, TEMPERATURE_STOPS, "value").collect()}
        pix = tiles.pyramid(layered, plans.STOPS, [tile]).first().pixels
        unpacked = {(i % 256, i // 256): ((p >> 24) & 255, (p >> 16) & 255, (p >> 8) & 255, p & 255) for i, p in enumerate(pix)}
        assert unpacked == single


def test_tile_manifest_rules(spark):
    import datetime as dt
    ts = dt.datetime(2026, 1, 1)
    rows = [(1, "temperatures", 2020, 0, 0, 0, ts), (2, "Temperatures", 2000, 0, 0, 0, ts), (3, "deviations", None, 1, 1, 1, ts),
            (4, "deviations", 1960, 3, 7, 0, ts), (5, "deviations", 1990, 1, 2, 0, ts), (6, None, 1990, 0, 0, 0, ts)]
    df = spark.createDataFrame(rows, "request_id bigint, layer string, year int, zoom int, tile_x int, tile_y int, requested_at timestamp")
    manifest, bad = tiles.tile_manifest(df)
    got = {r.request_id: (r.year, r.path, r.caption) for r in manifest.collect()}
    assert got == {1: (2015, "target/temperatures/2015/0/0/0.png", "Temperatures (2015)"),
                   4: (1975, "target/deviations/1975/3/7/0.png", "Deviations (1975)")}
    assert sorted(r.request_id for r in bad.collect()) == [2, 3, 5, 6]


@pytest.mark.parametrize("job, sql", [
    (plans.read_stations, plans.READ_STATIONS_SQL),
    (plans.read_readings, plans.READ_READINGS_SQL),
    (plans.latest_daily_readings, plans.LATEST_DAILY_READINGS_SQL),
    (plans.locate_readings, plans.LOCATE_READINGS_SQL),
    (plans.location_yearly_average, plans.LOCATION_YEARLY_AVERAGE_SQL),
    (plans.distance_join, plans.DISTANCE_JOIN_SQL),
    (plans.idw_interpolate, plans.IDW_INTERPOLATE_SQL),
    (plans.tile_manifest, plans.TILE_MANIFEST_SQL),
])
@pytest.mark.parametrize("where", ["sf_mid", "odd_dir"])
def test_against_sql(spark, request, where, job, sql):
    tables = request.getfixturevalue(where)
    assert_same(job(spark, tables), sql, tables)


@pytest.mark.parametrize("job, sql", [
    (plans.yearly_grid, plans.YEARLY_GRID_SQL),
    (plans.grid_normals, plans.GRID_NORMALS_SQL),
    (plans.grid_deviation, plans.GRID_DEVIATION_SQL),
    (plans.bilinear_resample, plans.BILINEAR_RESAMPLE_SQL),
    (plans.colorize_grid, plans.COLORIZE_GRID_SQL),
    (plans.render_world, plans.RENDER_WORLD_SQL),
])
def test_grids_against_sql(spark, sf_mid, job, sql):
    assert_same(job(spark, sf_mid), sql, sf_mid, rel=1e-7, abs_=1e-7)


def test_locate_without_broadcast_splits_hot_station(spark, sf_mid):
    valid = plans.readings(spark, sf_mid).valid
    st = plans.stations(spark, sf_mid)
    broadcast = climate.locate(valid, st)
    split = climate.locate(valid, st, max_broadcast_rows=0, hot_rows=1000)
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, broadcast.collect()))


def test_interpolation_without_broadcast(spark, sf_small):
    obs = plans.averages(spark, sf_small).where("year = 2010")
    targets = spark.createDataFrame([(2010, float(a), float(b)) for a in range(-80, 90, 20) for b in range(-180, 180, 45)],
                                    "year int, t_lat double, t_lon double")
    keys = ["year", "t_lat", "t_lon"]
    a = {tuple(r[:3]): r.temp_c for r in spatial.idw(targets, obs, keys).collect()}
    b = {tuple(r[:3]): r.temp_c for r in spatial.idw(targets, obs, keys, max_broadcast_rows=7).collect()}
    assert a.keys() == b.keys() and all(math.isclose(a[k], b[k], rel_tol=1e-9) for k in a)
    lo, hi = obs.agg(F.min("temp_c"), F.max("temp_c")).first()
    assert all(lo - 1e-9 <= v <= hi + 1e-9 for v in a.values())


def test_direct_tile_matches_render_tile(spark, sf_small):
    got = plans.tile_pyramid_direct(spark, sf_small, years=[2015], zooms=[0]).collect()
    assert len(got) == 1 and len(got[0].pixels) == 65536
    single = {(r.px, r.py): (r.r, r.g, r.b, r.a) for r in plans.render_tile(spark, sf_small).collect()}
    unpacked = {(i % 256, i // 256): ((p >> 24) & 255, (p >> 16) & 255, (p >> 8) & 255, p & 255)
                for i, p in enumerate(got[0].pixels)}
    assert unpacked == single


def _py_colour(v, stops):
    ordered = sorted(stops, key=lambda s: s[0])
    if math.isnan(v) or v <= ordered[0][0]:
        return ordered[0][1]
    if v >= ordered[-1][0]:
        return ordered[-1][1]
    for (v0, c0), (v1, c1) in zip(ordered, ordered[1:]):
        if v < v1:
            return tuple(int(math.floor(a + (b - a) * (v - v0) / (v1 - v0) + 0.5)) for a, b in zip(c0, c1))


def _py_idw(lat, lon, obs):
    num = den = 0.0
    for olat, olon, t in obs:
        p1, p2 = math.radians(lat), math.radians(olat)
        a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((math.radians(olon) - math.radians(lon)) / 2) ** 2
        d = 2 * 6372800.0 * math.atan2(math.sqrt(min(a, 1.0)), math.sqrt(1 - min(a, 1.0)))
        if d == 0:
            return t
        num += t / d**3
        den += 1 / d**3
    return num / den


def test_render_tile_brute_force(spark, sf_small):
    obs = [(r.lat, r.lon, r.temp_c) for r in plans.averages(spark, sf_small).where("year = 2015").collect()]
    tile = (1, 1, 0)
    got = {(r.px, r.py): (r.r, r.g, r.b, r.a) for r in plans.render_tile(spark, sf_small, tile=tile).collect()}
    z, tx, ty = tile
    for px, py in [(0, 0), (17, 200), (128, 128), (255, 3), (90, 255)]:
        lon = 360 * (tx + px / 256) / 2**z - 180
        lat = math.degrees(math.atan(math.sinh(math.pi * (1 - 2 * (ty + py / 256) / 2**z))))
        want = _py_colour(_py_idw(lat, lon, obs), TEMPERATURE_STOPS)
        r, g, b, a = got[(px, py)]
        assert a == 127 and all(abs(x - y) <= 1 for x, y in zip((r, g, b), want))


def test_sums_of_all_years_over_blocks(spark, monkeypatch):
    """Blocks of observations add up, and a place next to a target still counts."""
    monkeypatch.setattr(spatial, "BLOCK_ROWS", 7)
    places = [(45.0, 90.00000000000001), (-30.5, 170.0), (89.0, -179.0), (12.25, 3.0), (-30.0, -170.0), (45.0, 91.0)]
    rows = [(year, lat, lon, year % 100 + lat / 7) for year in (1999, 2000, 2004) for lat, lon in places[year % 3 :]]
    obs = spark.createDataFrame(rows, "year int, lat double, lon double, temp_c double").checkpoint()
    targets = [(45.0, 90.0), (-30.5, 170.0), (0.0, 180.0)]
    cells = spark.createDataFrame(targets, "t_lat double, t_lon double")
    got = {(r.year, r.t_lat): r for r in spatial.sums_by_year(cells, obs, [3, 2]).collect()}
    assert len(got) == 9
    by_year = cells.crossJoin(obs.select("year").distinct())
    pairs = spatial.pair_distances(by_year, obs).where("distance_m > 0").collect()
    for (year, lat), row in got.items():
        near = [p for p in pairs if (p.year, p.t_lat) == (year, lat)]
        for k, power in enumerate([3, 2]):
            assert row[f"num_{k}"] == pytest.approx(sum(p.o_temp / p.distance_m**power for p in near), rel=1e-9)
            assert row[f"den_{k}"] == pytest.approx(sum(1 / p.distance_m**power for p in near), rel=1e-9)


def test_pairwise_distances(spark):
    """All pairs at once have the distances that each pair has by itself, however close or far apart."""
    first = [(45.0, 90.0), (45.0, 90.00001), (-89.0, -180.0), (0.0, 0.0), (45.02, 90.03)]
    second = [*first, (0.0, 180.0), (89.0, 0.0), (45.3, 90.1)]
    got = pairwise_haversine_m(*np.array(first).T, *np.array(second).T)
    pairs = spark.createDataFrame([(*a, *b) for a in first for b in second], "a double, b double, c double, d double")
    wanted = [row[0] for row in pairs.coalesce(1).select(haversine_m(*map(F.col, "abcd"))).collect()]
    assert got.ravel().tolist() == pytest.approx(wanted, rel=1e-9, abs=1e-6)
    assert (got == 0).sum() == len(first)


def test_places_over_blocks(spark, monkeypatch):
    """A place's years stay together where places are compared a few at a time."""
    obs = spark.createDataFrame([(2000 + k % 2, 10.0 * (k // 2) + 5, 7.0, float(k)) for k in range(10)], "year int, lat double, lon double, temp_c double").checkpoint()
    targets = spark.createDataFrame([(float(k), 30.0) for k in range(7)], "t_lat double, t_lon double")
    sums = lambda: sorted(map(tuple, spatial.sums_by_year(targets, obs).collect()))
    whole = sums()
    monkeypatch.setattr(spatial, "BLOCK_PLACES", 2)
    assert len(whole) == 14 and all(a == pytest.approx(b) for a, b in zip(sums(), whole))


def test_sums_need_no_merge(spark):
    """Observations that fit in a task give finished sums, which aren't moved again."""
    obs = spark.createDataFrame([(2000, 5.0, 7.0, 1.5), (2001, 5.0, 7.0, 2.5), (2001, 6.0, 7.0, 3.5)], "year int, lat double, lon double, temp_c double").checkpoint()
    targets = spark.createDataFrame([(5.0, 7.0), (0.0, 30.0)], "t_lat double, t_lon double")
    sums = spatial.sums_by_year(targets, obs)
    plan = sums._jdf.queryExecution().optimizedPlan().toString()
    assert plan.splitlines()[0].startswith("MapInArrow")
    found = {(r.year, r.t_lat): r for r in sums.collect()}
    assert len(found) == 4 and found[2000, 5.0].den_0 == 0  # a target's own place is left out
    assert found[2001, 5.0].num_0 / found[2001, 5.0].den_0 == pytest.approx(3.5)


def test_left_out_estimates_at_the_same_spot(spark):
    """A neighbour at distance 0 gives its own value, in the years that it has one."""
    near = float(np.nextafter(29.0, 90))
    assert np.radians(near) == np.radians(29.0)
    rows = [(2000, 29.0, 9.0, 1.0), (2000, near, 9.0, 2.0), (2000, 50.0, 9.0, 8.0), (2001, 29.0, 9.0, 3.0), (2001, 50.0, 9.0, 4.0)]
    obs = spark.createDataFrame(rows, "year int, lat double, lon double, temp_c double")
    got = {(r.year, r.temp_c): r.estimate for r in spatial.left_out_estimates(obs, [3]).collect()}
    assert got[2000, 1.0] == 2.0 and got[2000, 2.0] == 1.0 and got[2001, 3.0] == pytest.approx(4.0) and len(got) == 5
