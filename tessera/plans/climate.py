"""Climate jobs: stations and readings to yearly averages, interpolated grids,
normals, deviations, coloured images and map tiles."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.colors import DEVIATION_STOPS, TEMPERATURE_STOPS
from tessera.operators import climate, spatial, tiles
from tessera.session import append_rows, appended_rows, new_output_dir, output_dir, read_table, write_table
from tessera.sources.climate import Readings, parse_readings, parse_stations, station_key

DEFAULT_TARGETS = [(0.0, 0.0), (45.0, 90.0), (-60.0, -120.0)]
DEFAULT_POINTS = [(0.5, 0.5), (47.3, 8.6), (-33.2, 179.5)]
DAILY = "station_key string, reading_date date, temp_c double, received_at timestamp"
NORMALS_SPAN = (1975, 1989)
DEVIATION_YEARS = list(range(1990, 2016))
STOPS = {"temperatures": TEMPERATURE_STOPS, "deviations": DEVIATION_STOPS}

# Valid stations, readings, located readings and yearly averages, as SQL CTEs.
CLIMATE_CTES_SQL = """
st AS (SELECT concat(coalesce(stn, ''), CASE WHEN wban IS NOT NULL THEN '~' || wban ELSE '' END) AS station_key,
              lat, lon FROM stations
       WHERE lat IS NOT NULL AND lon IS NOT NULL AND lat <> 0 AND lon <> 0),
kept AS (SELECT concat(coalesce(stn, ''), CASE WHEN wban IS NOT NULL THEN '~' || wban ELSE '' END) AS station_key,
                try_cast(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS reading_date,
                (temp_f - 32) / 9 * 5 AS temp_c, received_at
         FROM readings WHERE temp_f BETWEEN -500 AND 500),
rd AS (SELECT * FROM kept WHERE reading_date IS NOT NULL),
located AS (SELECT rd.station_key, rd.reading_date, st.lat, st.lon, rd.temp_c
            FROM rd JOIN st USING (station_key)),
averages AS (SELECT year(reading_date)::INT AS year, lat, lon, avg(temp_c) AS temp_c
             FROM located GROUP BY ALL)"""

_DIST_SQL = """2 * 6372800.0 * atan2(sqrt(least(pow(sin((radians(a.lat) - radians(t.t_lat)) / 2), 2)
      + cos(radians(t.t_lat)) * cos(radians(a.lat)) * pow(sin((radians(a.lon) - radians(t.t_lon)) / 2), 2), 1.0)),
    sqrt(1 - least(pow(sin((radians(a.lat) - radians(t.t_lat)) / 2), 2)
      + cos(radians(t.t_lat)) * cos(radians(a.lat)) * pow(sin((radians(a.lon) - radians(t.t_lon)) / 2), 2), 1.0)))"""

_IDW_SQL = """coalesce(max(temp_c) FILTER (WHERE d = 0),
         sum(temp_c / pow(d, 3)) FILTER (WHERE d > 0) / sum(1 / pow(d, 3)) FILTER (WHERE d > 0))"""

READ_STATIONS_SQL = f"WITH {CLIMATE_CTES_SQL} SELECT station_key, lat, lon FROM st"

READ_READINGS_SQL = f"WITH {CLIMATE_CTES_SQL} SELECT station_key, reading_date, temp_c, received_at FROM rd"

LATEST_DAILY_READINGS_SQL = f"""WITH {CLIMATE_CTES_SQL}
SELECT station_key, reading_date, arg_max(temp_c, (received_at, temp_c)) AS temp_c, max(received_at) AS received_at
FROM rd GROUP BY station_key, reading_date"""

LOCATE_READINGS_SQL = f"WITH {CLIMATE_CTES_SQL} SELECT * FROM located"

LOCATION_YEARLY_AVERAGE_SQL = f"WITH {CLIMATE_CTES_SQL} SELECT * FROM averages"

_TARGETS_SQL = "targets AS (SELECT * FROM (VALUES (0.0, 0.0), (45.0, 90.0), (-60.0, -120.0)) v(t_lat, t_lon))"

DISTANCE_JOIN_SQL = f"""WITH {CLIMATE_CTES_SQL}, {_TARGETS_SQL}
SELECT t.t_lat AS target_lat, t.t_lon AS target_lon, a.lat, a.lon, {_DIST_SQL} AS distance_m, a.temp_c
FROM targets t, averages a WHERE a.year = 2000"""

IDW_INTERPOLATE_SQL = f"""WITH {CLIMATE_CTES_SQL}, {_TARGETS_SQL},
pairs AS (SELECT t.t_lat, t.t_lon, a.lat, a.lon, a.temp_c, {_DIST_SQL} AS d FROM targets t, averages a
          WHERE a.year = 2000)
SELECT 2000 AS year, t_lat AS lat, t_lon AS lon, {_IDW_SQL} AS temp_c FROM pairs GROUP BY t_lat, t_lon"""

def _grid_sql(years: str) -> str:
    """SQL CTEs ending in ``grid(year, lat, lon, temp_c)``: the inverse-distance
    estimate at every whole-degree cell for the years selected by ``years``.

    Averages are unique per (year, lat, lon), so at most one observation lies
    at distance 0 from a cell; ``max`` over those rows is that observation.
    """
    return f"""
cells AS (SELECT (90 - i // 360)::INT AS lat, (i % 360 - 180)::INT AS lon FROM range(64800) r(i)),
gc AS (SELECT lat, lon, radians(lat) AS p, radians(lon) AS l, cos(radians(lat)) AS cp FROM cells),
go AS (SELECT year, temp_c, radians(lat) AS p, radians(lon) AS l, cos(radians(lat)) AS cp FROM averages
       WHERE year IN ({years})),
grid_a AS (SELECT go.year, gc.lat, gc.lon, go.temp_c,
             least(pow(sin((go.p - gc.p) / 2), 2) + gc.cp * go.cp * pow(sin((go.l - gc.l) / 2), 2), 1.0) AS a
           FROM gc, go),
grid_d AS (SELECT year, lat, lon, temp_c, 2 * 6372800.0 * atan2(sqrt(a), sqrt(1 - a)) AS d FROM grid_a),
grid AS (SELECT year, lat, lon,
           coalesce(max(temp_c) FILTER (WHERE d = 0),
                    sum(temp_c / (d * d * d)) FILTER (WHERE d > 0) / sum(1 / (d * d * d)) FILTER (WHERE d > 0)) AS temp_c
         FROM grid_d GROUP BY year, lat, lon)"""


YEARLY_GRID_SQL = f"""WITH {CLIMATE_CTES_SQL}, {_grid_sql('SELECT DISTINCT year FROM averages')}
SELECT year, lat, lon, temp_c FROM grid"""

def _temperature_colour_sql(v: str) -> str:
    """SQL for the temperature colour scale of the value expression ``v``, as [r, g, b]."""
    return f"""
CASE WHEN isnan({v}) OR {v} <= -60 THEN [0, 0, 0] WHEN {v} >= 60 THEN [255, 255, 255]
  ELSE (SELECT [floor(c0r + (c1r - c0r) * ({v} - s0) / (s1 - s0) + 0.5)::INT,
                floor(c0g + (c1g - c0g) * ({v} - s0) / (s1 - s0) + 0.5)::INT,
                floor(c0b + (c1b - c0b) * ({v} - s0) / (s1 - s0) + 0.5)::INT]
        FROM (VALUES (-60, -50, 0, 0, 0, 33, 0, 107), (-50, -27, 33, 0, 107, 255, 0, 255),
                     (-27, -15, 255, 0, 255, 0, 0, 255), (-15, 0, 0, 0, 255, 0, 255, 255),
                     (0, 12, 0, 255, 255, 255, 255, 0), (12, 32, 255, 255, 0, 255, 0, 0),
                     (32, 60, 255, 0, 0, 255, 255, 255)) s(s0, s1, c0r, c0g, c0b, c1r, c1g, c1b)
        WHERE {v} >= s0 AND {v} < s1) END"""


COLORIZE_GRID_SQL = f"""WITH {CLIMATE_CTES_SQL}, {_grid_sql('2015')},
coloured AS (SELECT lat, lon, {_temperature_colour_sql('temp_c')} AS c FROM grid)
SELECT lat, lon, c[1] AS r, c[2] AS g, c[3] AS b FROM coloured"""

RENDER_WORLD_SQL = f"""WITH {CLIMATE_CTES_SQL}, {_grid_sql('2015')},
coloured AS (SELECT lon + 180 AS x, 90 - lat AS y,
             {_temperature_colour_sql('temp_c')} AS c FROM grid)
SELECT x::INT AS x, y::INT AS y, c[1] AS r, c[2] AS g, c[3] AS b, 255 AS a FROM coloured"""

GRID_NORMALS_SQL = f"""WITH {CLIMATE_CTES_SQL},
{_grid_sql('SELECT DISTINCT year FROM averages WHERE year BETWEEN 1975 AND 1989')}
SELECT lat, lon, avg(temp_c) AS temp_c FROM grid GROUP BY lat, lon"""

GRID_DEVIATION_SQL = f"""WITH {CLIMATE_CTES_SQL},
{_grid_sql('SELECT DISTINCT year FROM averages WHERE year <= 2015')},
normals AS (SELECT lat, lon, avg(temp_c) AS n FROM grid WHERE year BETWEEN 1975 AND 1989 GROUP BY lat, lon)
SELECT g.year, g.lat, g.lon, g.temp_c - n.n AS deviation FROM grid g JOIN normals n USING (lat, lon)
WHERE g.year BETWEEN 1990 AND 2015"""

BILINEAR_RESAMPLE_SQL = f"""WITH {CLIMATE_CTES_SQL}, {_grid_sql('2015')},
pts AS (SELECT * FROM (VALUES (0.5, 0.5), (47.3, 8.6), (-33.2, 179.5)) v(lat, lon)),
k AS (SELECT lat, lon, ceil(lat)::INT AS clat, floor(lat)::INT AS flat,
             CASE WHEN floor(lon) >= 180 THEN floor(lon) - 360 ELSE floor(lon) END::INT AS flon,
             CASE WHEN ceil(lon) >= 180 THEN ceil(lon) - 360 ELSE ceil(lon) END::INT AS clon,
             lon - floor(lon) AS x, ceil(lat) - lat AS y FROM pts)
SELECT k.lat, k.lon,
  g00.temp_c * (1 - x) * (1 - y) + g10.temp_c * x * (1 - y) + g01.temp_c * (1 - x) * y + g11.temp_c * x * y AS value
FROM k JOIN grid g00 ON g00.lat = k.clat AND g00.lon = k.flon
       JOIN grid g01 ON g01.lat = k.flat AND g01.lon = k.flon
       JOIN grid g10 ON g10.lat = k.clat AND g10.lon = k.clon
       JOIN grid g11 ON g11.lat = k.flat AND g11.lon = k.clon"""

TILE_MANIFEST_SQL = """SELECT request_id, layer, least(greatest(year, 1975), 2015)::INT AS year, zoom, tile_x, tile_y,
  printf('target/%s/%d/%d/%d/%d.png', layer, least(greatest(year, 1975), 2015), zoom, tile_x, tile_y) AS path,
  upper(substring(layer, 1, 1)) || substring(layer, 2) || printf(' (%d)', least(greatest(year, 1975), 2015)) AS caption
FROM tile_requests
WHERE layer IN ('temperatures', 'deviations') AND year IS NOT NULL AND zoom BETWEEN 0 AND 3
  AND tile_x BETWEEN 0 AND (1 << zoom) - 1 AND tile_y BETWEEN 0 AND (1 << zoom) - 1"""


_NORMALS_SQL = "normals AS (SELECT lat, lon, avg(temp_c) AS n FROM grid WHERE year BETWEEN 1975 AND 1989 GROUP BY lat, lon)"

WORLD_YEARLY_TEMPERATURE_SQL = f"""WITH {CLIMATE_CTES_SQL}, {_grid_sql('SELECT DISTINCT year FROM averages')}, {_NORMALS_SQL}
SELECT g.year, sum(g.temp_c * cos(radians(g.lat))) / sum(cos(radians(g.lat))) AS temp_c,
  sum((g.temp_c - n.n) * cos(radians(g.lat))) / sum(cos(radians(g.lat))) AS deviation
FROM grid g LEFT JOIN normals n USING (lat, lon) GROUP BY g.year"""

SUSPECT_READINGS_SQL = f"""WITH {CLIMATE_CTES_SQL}, daily AS ({LATEST_DAILY_READINGS_SQL}),
groups AS (SELECT *, median(temp_c) OVER m AS usual, count(*) OVER m AS n FROM daily WINDOW m AS (PARTITION BY station_key, month(reading_date))),
spreads AS (SELECT *, median(abs(temp_c - usual)) OVER (PARTITION BY station_key, month(reading_date)) AS spread FROM groups)
SELECT station_key, reading_date, temp_c, usual, 0.6745 * (temp_c - usual) / spread AS score
FROM spreads WHERE n >= 10 AND spread > 0 AND abs(0.6745 * (temp_c - usual) / spread) > 3.5"""

INTERPOLATION_ERROR_SQL = f"""WITH {CLIMATE_CTES_SQL},
t AS (SELECT year, lat AS t_lat, lon AS t_lon, temp_c AS observed FROM averages),
pairs AS (SELECT t.*, a.temp_c, {_DIST_SQL} AS d FROM t JOIN averages a ON a.year = t.year AND (a.lat <> t.t_lat OR a.lon <> t.t_lon)),
estimates AS (SELECT year, p AS power, t_lat, t_lon, observed, {_IDW_SQL.replace("pow(d, 3)", "pow(d, p)")} AS estimate
              FROM pairs CROSS JOIN (VALUES (2), (3), (4)) powers(p) GROUP BY ALL)
SELECT year, power, count(*)::BIGINT AS n_locations, avg(abs(estimate - observed)) AS mean_abs_error,
       sqrt(avg((estimate - observed) ** 2)) AS rmse FROM estimates GROUP BY year, power"""

STATION_COVERAGE_SQL = f"""WITH {CLIMATE_CTES_SQL},
listed AS (SELECT DISTINCT concat(coalesce(stn, ''), CASE WHEN wban IS NOT NULL THEN '~' || wban ELSE '' END) AS station_key FROM stations),
keys AS (SELECT station_key FROM listed UNION SELECT station_key FROM rd),
years AS (SELECT DISTINCT year(reading_date)::INT AS year FROM rd),
counts AS (SELECT station_key, year(reading_date)::INT AS year, count(*) AS n, count(DISTINCT reading_date) AS days FROM rd GROUP BY ALL)
SELECT k.station_key, y.year, k.station_key IN (SELECT station_key FROM listed) AS registered, coalesce(c.n, 0)::BIGINT AS n_readings,
  coalesce(c.days, 0)::INT AS days_present, coalesce(c.days, 0) / dayofyear(make_date(y.year, 12, 31)) AS share
FROM keys k CROSS JOIN years y LEFT JOIN counts c ON c.station_key = k.station_key AND c.year = y.year"""

TILE_REQUESTS_SERVED_SQL = f"""WITH {CLIMATE_CTES_SQL}, manifest AS ({TILE_MANIFEST_SQL}),
years AS (SELECT DISTINCT year FROM averages)
SELECT layer, zoom, year, count(*)::BIGINT AS hits FROM manifest
WHERE year IN (SELECT year FROM years)
  AND (layer = 'temperatures' OR year >= 1990 AND EXISTS (SELECT 1 FROM years WHERE year BETWEEN 1975 AND 1989))
GROUP BY ALL"""


def stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_stations(read_table(spark, tables_dir, "stations")).valid


def readings(spark: SparkSession, tables_dir: str) -> Readings:
    return parse_readings(read_table(spark, tables_dir, "readings"))


def averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(year, lat, lon, temp_c)`` from the raw tables."""
    located = climate.locate(readings(spark, tables_dir).valid, stations(spark, tables_dir))
    return climate.location_yearly_average(located)


def read_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations(spark, tables_dir)


def read_readings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid readings; impossible dates quarantined, out-of-range rows counted."""
    parsed = readings(spark, tables_dir)
    out = output_dir(spark, "read_readings", out_dir)
    parsed.bad_dates.write.parquet(f"{out}/quarantine")
    parsed.out_of_range.agg(F.count(F.lit(1)).alias("out_of_range")).write.parquet(f"{out}/dropped")
    return parsed.valid


def latest_daily_readings(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Upsert the readings into the daily table at ``table_dir`` (a fresh one
    by default) and return the table's current rows."""
    parsed = readings(spark, tables_dir)
    root = output_dir(spark, "latest_daily_readings", table_dir)
    parsed.bad_dates.write.parquet(f"{root}/quarantine/{uuid.uuid4().hex}")  # one folder per run
    return upsert_daily(spark, root, parsed.valid)


def upsert_daily(spark: SparkSession, root: str, batch: DataFrame) -> DataFrame:
    """Add the latest readings of ``batch`` to the daily table under ``root``.

    Only the batch is written.  On reading, the latest arrival per station and
    day counts, so a rerun with the same rows changes nothing.
    """
    append_rows(climate.latest_daily(batch), f"{root}/daily")
    return climate.latest_daily(appended_rows(spark, f"{root}/daily", DAILY))


def suspect_readings(
    spark: SparkSession, tables_dir: str, limit: float = 3.5, least: int = 10, out_dir: str | None = None
) -> DataFrame:
    """Set apart daily readings that lie far from their station's usual value for the month.

    Writes all daily readings in two folders, ``suspect=true`` and
    ``suspect=false``, and returns the suspect ones.
    """
    daily = climate.latest_daily(readings(spark, tables_dir).valid)
    out = output_dir(spark, "suspect_readings", out_dir)
    climate.judge_daily(daily, limit, least).write.partitionBy("suspect").parquet(f"{out}/readings")
    judged = spark.read.schema(f"{DAILY}, usual double, score double, suspect boolean").parquet(f"{out}/readings")
    return judged.where("suspect").select("station_key", "reading_date", "temp_c", "usual", "score")


def interpolation_error(spark: SparkSession, tables_dir: str, powers: Sequence[int] = (2, 3, 4)) -> DataFrame:
    """How far estimates are off, per year and distance power, when each location is estimated from all others."""
    estimates = spatial.left_out_estimates(averages(spark, tables_dir), powers)
    error = F.col("estimate") - F.col("temp_c")
    return estimates.groupBy("year", "power").agg(
        F.count("*").alias("n_locations"), F.avg(F.abs(error)).alias("mean_abs_error"), F.sqrt(F.avg(error * error)).alias("rmse")
    )


def locate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return climate.locate(readings(spark, tables_dir).valid, stations(spark, tables_dir))


def location_yearly_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return averages(spark, tables_dir)


def _targets(spark: SparkSession, year: int, targets: Sequence[tuple[float, float]]) -> DataFrame:
    return spark.createDataFrame([(year, float(a), float(b)) for a, b in targets], "year int, t_lat double, t_lon double")


def distance_join(
    spark: SparkSession, tables_dir: str, year: int = 2000, targets: Sequence[tuple[float, float]] = tuple(DEFAULT_TARGETS)
) -> DataFrame:
    """Distance from each target to every observed location of ``year``."""
    obs = averages(spark, tables_dir).where(F.col("year") == year)
    pairs = spatial.pair_distances(_targets(spark, year, targets), obs)
    return pairs.select(
        F.col("t_lat").alias("target_lat"), F.col("t_lon").alias("target_lon"),
        F.col("o_lat").alias("lat"), F.col("o_lon").alias("lon"), "distance_m", F.col("o_temp").alias("temp_c"),
    )


def idw_interpolate(
    spark: SparkSession, tables_dir: str, year: int = 2000, targets: Sequence[tuple[float, float]] = tuple(DEFAULT_TARGETS)
) -> DataFrame:
    """Inverse-distance estimate at each target from the year's observations."""
    obs = averages(spark, tables_dir).where(F.col("year") == year)
    est = spatial.idw(_targets(spark, year, targets), obs, ["year", "t_lat", "t_lon"])
    return est.select("year", F.col("t_lat").alias("lat"), F.col("t_lon").alias("lon"), "temp_c")


def yearly_grid(spark: SparkSession, tables_dir: str, years: Sequence[int] | None = None) -> DataFrame:
    return spatial.yearly_grid(averages(spark, tables_dir), years)


def grid_normals(spark: SparkSession, tables_dir: str, first: int = NORMALS_SPAN[0], last: int = NORMALS_SPAN[1]) -> DataFrame:
    grids = spatial.yearly_grid(averages(spark, tables_dir), list(range(first, last + 1)))
    return spatial.grid_normals(grids, first, last)


def grid_deviation(
    spark: SparkSession, tables_dir: str, years: Sequence[int] = tuple(DEVIATION_YEARS),
    first: int = NORMALS_SPAN[0], last: int = NORMALS_SPAN[1],
) -> DataFrame:
    """Each listed year's grid minus the normals of ``first..last``."""
    span = list(range(first, last + 1))
    grids = spatial.yearly_grid(averages(spark, tables_dir), sorted(set(span) | set(years))).checkpoint(eager=True)
    return spatial.grid_deviation(grids, spatial.grid_normals(grids, first, last), years)


def bilinear_resample(
    spark: SparkSession, tables_dir: str, year: int = 2015, points: Sequence[tuple[float, float]] = tuple(DEFAULT_POINTS)
) -> DataFrame:
    grid = spatial.yearly_grid(averages(spark, tables_dir), [year])
    pts = spark.createDataFrame([(float(a), float(b)) for a, b in points], "lat double, lon double")
    return spatial.bilinear(pts, grid).select("lat", "lon", "value")


def colorize_grid(spark: SparkSession, tables_dir: str, year: int = 2015) -> DataFrame:
    grid = spatial.yearly_grid(averages(spark, tables_dir), [year])
    return tiles.colorize_grid(grid, TEMPERATURE_STOPS)


def render_world(spark: SparkSession, tables_dir: str, year: int = 2015) -> DataFrame:
    return tiles.render_world(averages(spark, tables_dir), year, TEMPERATURE_STOPS)


def render_tile(spark: SparkSession, tables_dir: str, year: int = 2015, tile: tuple[int, int, int] = (0, 0, 0)) -> DataFrame:
    return tiles.render_tile(averages(spark, tables_dir), year, tile, TEMPERATURE_STOPS)


def layer_grid(spark: SparkSession, tables_dir: str, layer: str, year: int) -> DataFrame:
    """``(lat, lon, value)`` of one layer and year."""
    avg = averages(spark, tables_dir)
    if layer == "temperatures":
        return spatial.yearly_grid(avg, [year]).select("lat", "lon", F.col("temp_c").alias("value"))
    if layer == "deviations":
        span = list(range(NORMALS_SPAN[0], NORMALS_SPAN[1] + 1))
        grids = spatial.yearly_grid(avg, sorted(set(span) | {year}))
        dev = spatial.grid_deviation(grids, spatial.grid_normals(grids, *NORMALS_SPAN), [year])
        return dev.select("lat", "lon", F.col("deviation").alias("value"))
    raise ValueError(f"unknown layer {layer!r}")


def render_grid_tile(
    spark: SparkSession, tables_dir: str, layer: str = "temperatures", year: int = 2015,
    tile: tuple[int, int, int] = (0, 0, 0),
) -> DataFrame:
    return tiles.render_grid_tile(layer_grid(spark, tables_dir, layer, year), tile, STOPS[layer], "value")


TILE_KEYS = ["layer", "year", "zoom", "tile_x", "tile_y"]
TILES = "pixels array<int>, as_of timestamp, layer string, year int, zoom int, tile_x int, tile_y int"


def layered_grids(yearly: DataFrame) -> DataFrame:
    """``(layer, year, lat, lon, value)`` of both map layers, from observations averaged by year."""
    grids = spatial.yearly_grid(yearly).checkpoint(eager=True)
    dev = spatial.grid_deviation(grids, spatial.grid_normals(grids, *NORMALS_SPAN), DEVIATION_YEARS)
    return grids.select(F.lit("temperatures").alias("layer"), "year", "lat", "lon", F.col("temp_c").alias("value")).unionByName(
        dev.select(F.lit("deviations").alias("layer"), "year", "lat", "lon", F.col("deviation").alias("value"))
    )


def stored_tiles(spark: SparkSession, root: str) -> DataFrame:
    """The current tiles of the pyramid under ``root``.

    A tile that was rendered again has one file more, and the one that knows
    the later readings counts.
    """
    stored = spark.read.schema(TILES).parquet(f"{root}/tiles")
    newest = stored.groupBy(*TILE_KEYS).agg(F.max("as_of").alias("as_of"))  # reads no pixels; a row per tile
    current = newest.select(*[F.col(c).alias(f"_{c}") for c in newest.columns])
    same = reduce(lambda a, b: a & b, [stored[c].eqNullSafe(F.col(f"_{c}")) for c in newest.columns])
    return stored.join(F.broadcast(current), same, "left_semi").select(*TILE_KEYS, "pixels")


def tile_pyramid(spark: SparkSession, tables_dir: str, out_dir: str | None = None, received_before: str | None = None) -> DataFrame:
    """Raw stations and readings to every tile of zooms 0 to 3, both layers.

    Quarantines impossible dates; writes each tile under
    ``layer/year/zoom/x/y`` and returns the written tiles.  With
    ``received_before`` (a UTC time) later readings are left out.
    """
    out = output_dir(spark, "tile_pyramid", out_dir)
    raw = read_table(spark, tables_dir, "readings")
    parsed = parse_readings(raw.where(F.col("received_at") < _utc(received_before)) if received_before else raw)
    parsed.bad_dates.write.parquet(f"{out}/quarantine")
    located = climate.locate(parsed.valid, stations(spark, tables_dir))
    rendered = tiles.pyramid(layered_grids(climate.location_yearly_average(located)), STOPS)
    as_of = _utc(received_before) if received_before else F.lit(None).cast("timestamp")
    rendered.withColumn("as_of", as_of).write.partitionBy(*TILE_KEYS).parquet(f"{out}/tiles")
    return spark.read.schema(TILES).parquet(f"{out}/tiles").select(*TILE_KEYS, "pixels")


def _utc(time: str) -> Column:
    return F.lit(datetime.fromisoformat(time).replace(tzinfo=timezone.utc))


def refresh_tile_pyramid(spark: SparkSession, tables_dir: str, root: str, since: str = "2015-07-01") -> DataFrame:
    """Bring the pyramid under ``root`` up to date with the readings received at or after ``since`` (UTC).

    A year is stale when one of these readings belongs to it and has a known
    station; a stale year of the normals also changes every deviation.  Only
    stale tiles are rendered and added; files written before stay as they are.
    Returns ``layer, year, zoom, tile_x, tile_y`` of these tiles.
    """
    raw, known = read_table(spark, tables_dir, "readings"), stations(spark, tables_dir)
    late = raw.where(F.col("received_at") >= _utc(since))
    dated = climate.locate(parse_readings(late).valid, known).select(F.year("reading_date").alias("year")).distinct()
    stale = sorted(row["year"] for row in dated.collect())  # calendar years
    if not stale:
        return spark.createDataFrame([], "layer string, year int, zoom int, tile_x int, tile_y int")
    yearly = climate.location_yearly_average(climate.locate(parse_readings(raw).valid, known))
    all_deviations = any(NORMALS_SPAN[0] <= year <= NORMALS_SPAN[1] for year in stale)
    span = range(NORMALS_SPAN[0], NORMALS_SPAN[1] + 1)
    needed = yearly if all_deviations else yearly.where(F.col("year").isin([*stale, *span]))
    changed = F.col("year").isin(stale) | ((F.col("layer") == "deviations") & F.lit(all_deviations))
    fresh = tiles.pyramid(layered_grids(needed).where(changed), STOPS)
    as_of = F.lit(late.agg(F.max("received_at")).first()[0] + timedelta(microseconds=1))
    path = f"{root}/tiles"
    if spark.read.schema(TILES).parquet(path).where(F.col("as_of") == as_of).isEmpty():  # else these readings are in already
        fresh.withColumn("as_of", as_of).write.mode("append").partitionBy(*TILE_KEYS).parquet(path)
    return spark.read.schema(TILES).parquet(path).where(F.col("as_of") == as_of).select(*TILE_KEYS)


def publish_map_tiles(spark: SparkSession, tables_dir: str, out_dir: str | None = None, pyramid_dir: str | None = None) -> DataFrame:
    """Write every tile of both layers as a PNG file at the path that its viewers request, below ``out_dir``.

    Takes the tiles stored under ``pyramid_dir``, or renders them.  Returns one
    row per file, with the mean of each channel as read back from the file.
    """
    out = output_dir(spark, "publish_map_tiles", out_dir)
    rendered = stored_tiles(spark, pyramid_dir) if pyramid_dir else tiles.pyramid(layered_grids(averages(spark, tables_dir)), STOPS)
    published = write_table(tiles.write_tile_files(rendered, out), new_output_dir(spark, "published_tiles"))
    if published.isEmpty():
        return published.select("*", *[F.lit(None).cast("double").alias(f"mean_{c}") for c in "rgba"])
    # A row of keys per tile: bounded by the years and zooms of the map.
    return tiles.tile_file_means(spark, out).join(F.broadcast(published), "path").select(*published.columns, "mean_r", "mean_g", "mean_b", "mean_a")


def expected_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``layer, year, zoom, tile_x, tile_y`` of the tiles that :func:`tile_pyramid` renders, without rendering them."""
    years = sorted(row["year"] for row in averages(spark, tables_dir).select("year").distinct().collect())
    has_normals = any(NORMALS_SPAN[0] <= year <= NORMALS_SPAN[1] for year in years)
    maps = [("temperatures", year) for year in years] + [("deviations", year) for year in years if has_normals and year in DEVIATION_YEARS]
    places = spark.createDataFrame(tiles.pyramid_tiles(), "zoom int, tile_x int, tile_y int")
    return spark.createDataFrame(maps, "layer string, year int").select("*", F.explode(F.array(*[F.lit(z) for z in tiles.ZOOMS])).alias("zoom")).join(places, "zoom").select(*TILE_KEYS)


def tile_requests_served(spark: SparkSession, tables_dir: str, pyramid_dir: str | None = None) -> DataFrame:
    """Requests per ``layer, zoom, year`` for tiles that the pyramid holds.

    Looks the tiles up in the pyramid stored under ``pyramid_dir``, by its
    folders alone; without one, in the list of tiles that it would hold.
    """
    manifest, _ = tiles.tile_manifest(read_table(spark, tables_dir, "tile_requests"))
    held = spark.read.schema(TILES).parquet(f"{pyramid_dir}/tiles").select(*TILE_KEYS).distinct() if pyramid_dir else expected_tiles(spark, tables_dir)
    # Most requests name a few tiles, so they are counted before the tiles are looked up.
    asked = manifest.groupBy(*TILE_KEYS).agg(F.count(F.lit(1)).alias("n"))
    return asked.join(held, TILE_KEYS, "left_semi").groupBy("layer", "zoom", "year").agg(F.sum("n").alias("hits"))


def world_yearly_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(year, temp_c, deviation)``: the world's mean temperature and its distance from normal.

    Each cell of the yearly grid weighs as much as its area, which shrinks
    with the cosine of the latitude.  Without normals deviations are null.
    """
    grids = spatial.yearly_grid(averages(spark, tables_dir)).checkpoint(eager=True)
    normals = spatial.grid_normals(grids, *NORMALS_SPAN).withColumnRenamed("temp_c", "normal")
    area = F.cos(F.radians("lat"))
    mean = lambda value: F.sum(value * area) / F.sum(area)
    with_normals = grids.join(F.broadcast(normals), ["lat", "lon"], "left")  # one row per cell
    return with_normals.groupBy("year").agg(mean(F.col("temp_c")).alias("temp_c"), mean(F.col("temp_c") - F.col("normal")).alias("deviation"))


def station_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid readings and the share of days present, for every station key and every year with readings.

    Keys come from the registry, usable coordinates or not, and from the
    readings; ``registered`` tells whether the registry has a key.
    """
    valid = readings(spark, tables_dir).valid.select("station_key", F.year("reading_date").alias("year"), "reading_date")
    daily = valid.groupBy("station_key", "year", "reading_date").agg(F.count(F.lit(1)).alias("n"))  # evens out stations with most readings
    counts = daily.groupBy("station_key", "year").agg(F.sum("n").alias("n_readings"), F.count(F.lit(1)).cast("int").alias("days_present"))
    counts = write_table(counts, new_output_dir(spark, "station_coverage"))
    years = sorted(row["year"] for row in counts.select("year").distinct().collect())  # calendar years
    listed = read_table(spark, tables_dir, "stations").select(station_key().alias("station_key"), F.lit(True).alias("registered"))
    keys = listed.unionByName(counts.select("station_key", F.lit(False).alias("registered"))).groupBy("station_key").agg(F.max("registered").alias("registered"))
    pairs = keys.withColumn("year", F.explode(F.array(*[F.lit(year) for year in years]).cast("array<int>")))
    days = F.dayofyear(F.make_date(F.col("year"), F.lit(12), F.lit(31)))
    return pairs.join(counts, ["station_key", "year"], "left").na.fill(0, ["n_readings", "days_present"]).select(
        "station_key", "year", "registered", "n_readings", "days_present", (F.col("days_present") / days).alias("share"))


def tile_pyramid_direct(
    spark: SparkSession,
    tables_dir: str,
    years: Sequence[int] | None = None,
    zooms: Sequence[int] = tiles.ZOOMS,
    out_dir: str | None = None,
) -> DataFrame:
    """Temperature tiles interpolated straight from observations, for every
    year with observations (or the given years) and zoom; writes each tile
    under ``year/zoom/x/y`` and returns the written tiles."""
    out = output_dir(spark, "tile_pyramid_direct", out_dir)
    rendered = tiles.pyramid_direct(averages(spark, tables_dir), TEMPERATURE_STOPS, years, zooms)
    rendered.write.partitionBy("year", "zoom", "tile_x", "tile_y").parquet(f"{out}/tiles")
    return spark.read.schema(rendered.schema).parquet(f"{out}/tiles").select("year", "zoom", "tile_x", "tile_y", "pixels")


def tile_manifest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Resolve tile requests; invalid ones are quarantined."""
    manifest, bad = tiles.tile_manifest(read_table(spark, tables_dir, "tile_requests"))
    out = output_dir(spark, "tile_manifest", out_dir)
    bad.write.parquet(f"{out}/quarantine")
    return manifest
