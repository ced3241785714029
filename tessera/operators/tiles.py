"""Map rendering: world images, web-map tiles, tile pyramids and tile requests.

A tile is 256 x 256 pixels; pixel (px, py) of tile (zoom, x, y) shows the
top-left corner of its square, at web-Mercator coordinates.  Single images are
plain DataFrame plans (interpolation or bilinear resampling, then a colour
scale).  The pyramid renders 85 tiles for every layer and year from that
layer-year's grid: the grid is a bounded group (exactly 64,800 cells), so one
grouped task per layer-year resamples all of its tiles with vectorised array
code and emits finished tiles, and no pixel row is ever shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.colors import Stop, pack_rgba, rgb
from tessera.functions.geo import tile_lat, tile_lon
from tessera.operators.spatial import bilinear, idw
from tessera.sources.image_files import png, write_file

TILE_SIZE = 256
ZOOMS = (0, 1, 2, 3)
TILE_ALPHA = 127
WORLD_ALPHA = 255


def pyramid_tiles(zooms: Sequence[int] = ZOOMS) -> list[tuple[int, int, int]]:
    """Every (zoom, x, y) of the given zoom levels: 85 for zooms 0 to 3."""
    return [(z, x, y) for z in zooms for y in range(2**z) for x in range(2**z)]


def tile_pixels(spark: SparkSession, tiles: Sequence[tuple[int, int, int]]) -> DataFrame:
    """``(zoom, tile_x, tile_y, px, py, lat, lon)`` for every pixel of ``tiles``."""
    per_tile = TILE_SIZE * TILE_SIZE
    coords = F.array(*[F.struct(F.lit(z).alias("z"), F.lit(x).alias("x"), F.lit(y).alias("y")) for z, x, y in tiles])
    # Every pixel costs the same (one pass over the observations), so spread
    # them evenly over at least twice as many tasks as there are cores.
    n = max(spark.sparkContext.defaultParallelism * 2, len(tiles) * 4)
    ids = spark.range(0, len(tiles) * per_tile, 1, n)
    t = F.element_at(coords, (F.col("id") / per_tile).cast("int") + 1)
    pix = ids.select(
        t["z"].alias("zoom"), t["x"].alias("tile_x"), t["y"].alias("tile_y"),
        (F.col("id") % TILE_SIZE).cast("int").alias("px"),
        ((F.col("id") % per_tile) / TILE_SIZE).cast("int").alias("py"),
    )
    return pix.select(
        "*",
        tile_lat(F.col("zoom"), F.col("tile_y") + F.col("py") / F.lit(float(TILE_SIZE))).alias("lat"),
        tile_lon(F.col("zoom"), F.col("tile_x") + F.col("px") / F.lit(float(TILE_SIZE))).alias("lon"),
    )


def colour(df: DataFrame, value: str, stops: Sequence[Stop], alpha: int) -> DataFrame:
    r, g, b = rgb(F.col(value), stops)
    return df.withColumn("r", r).withColumn("g", g).withColumn("b", b).withColumn("a", F.lit(alpha))


def colorize_grid(grid: DataFrame, stops: Sequence[Stop], value: str = "temp_c") -> DataFrame:
    """``(lat, lon, r, g, b)`` for every cell of a grid."""
    return colour(grid, value, stops, WORLD_ALPHA).select("lat", "lon", "r", "g", "b")


def render_world(averages: DataFrame, year: int, stops: Sequence[Stop]) -> DataFrame:
    """``(x, y, r, g, b, a)`` of a 360 x 180 image: pixel (x, y) shows
    (90 - y, x - 180), interpolated from the year's observations."""
    spark = averages.sparkSession
    ids = spark.range(0, 360 * 180, 1, spark.sparkContext.defaultParallelism * 2)
    targets = ids.select(
        F.lit(year).alias("year"),
        (F.col("id") % 360).cast("int").alias("x"),
        F.expr("CAST(id DIV 360 AS INT)").alias("y"),
    ).select("*", (F.lit(90.0) - F.col("y")).alias("t_lat"), (F.col("x") - F.lit(180.0)).alias("t_lon"))
    values = idw(targets, averages.where(F.col("year") == year), ["x", "y"])
    return colour(values, "temp_c", stops, WORLD_ALPHA).select("x", "y", "r", "g", "b", "a")


def render_tile(averages: DataFrame, year: int, tile: tuple[int, int, int], stops: Sequence[Stop]) -> DataFrame:
    """``(px, py, r, g, b, a)`` of one tile interpolated from the year's observations."""
    spark = averages.sparkSession
    targets = tile_pixels(spark, [tile]).select(
        F.lit(year).alias("year"), "px", "py", F.col("lat").alias("t_lat"), F.col("lon").alias("t_lon")
    )
    values = idw(targets, averages.where(F.col("year") == year), ["px", "py"])
    return colour(values, "temp_c", stops, TILE_ALPHA).select("px", "py", "r", "g", "b", "a")


def render_grid_tile(grid: DataFrame, tile: tuple[int, int, int], stops: Sequence[Stop], value: str) -> DataFrame:
    """``(px, py, r, g, b, a)`` of one tile resampled bilinearly from a grid."""
    spark = grid.sparkSession
    points = tile_pixels(spark, [tile]).select("px", "py", "lat", "lon")
    values = bilinear(points, grid, value)
    return colour(values, "value", stops, TILE_ALPHA).select("px", "py", "r", "g", "b", "a")


def _tile_axes(spark: SparkSession, tiles: Sequence[tuple[int, int, int]]) -> dict:
    """Latitude per pixel row and longitude per pixel column of each tile,
    computed with the same Spark expressions as single tiles (85 x 512 values)."""
    rows = (
        tile_pixels(spark, tiles)
        .where((F.col("px") == 0) | (F.col("py") == 0))
        .select("zoom", "tile_x", "tile_y", "px", "py", "lat", "lon")
        .collect()
    )
    axes: dict = {t: (np.zeros(TILE_SIZE), np.zeros(TILE_SIZE)) for t in tiles}
    for r in rows:
        lats, lons = axes[(r.zoom, r.tile_x, r.tile_y)]
        if r.px == 0:
            lats[r.py] = r.lat
        if r.py == 0:
            lons[r.px] = r.lon
    return axes


def _np_colour(v: np.ndarray, stops: Sequence[Stop]) -> list[np.ndarray]:
    """The colour scale of :func:`tessera.functions.colors.channel_scale`, in
    the same order of floating-point operations."""
    ordered = sorted(stops, key=lambda s: s[0])
    values = np.array([value for value, _ in ordered], float)
    colours = np.array([colour for _, colour in ordered], float)
    v = np.clip(np.where(np.isnan(v), values[0], v), values[0], values[-1])
    k = np.searchsorted(values[1:-1], v, "right")
    above, width = v - values[k], np.diff(values)[k]
    steps = np.diff(colours, axis=0)
    return [np.floor(colours[k, ch] + steps[k, ch] * above / width + 0.5).astype(np.uint32) for ch in range(3)]


def _np_pack(r: np.ndarray, g: np.ndarray, b: np.ndarray, a: int) -> np.ndarray:
    return ((r << 24) + (g << 16) + (b << 8) + np.uint32(a)).view(np.int32)


def _grid_array(lat: np.ndarray, lon: np.ndarray, value: np.ndarray) -> np.ndarray:
    """A 180 x 360 array: row ``90 - lat`` (lat 90..-89), column ``lon + 180``."""
    grid = np.full((180, 360), np.nan)
    grid[(90 - lat).astype(int), (lon + 180).astype(int)] = value
    return grid


def render_grid_tiles(grid: np.ndarray, tiles: Sequence[tuple[int, int, int]], axes: dict, stops: Sequence[Stop]) -> list[np.ndarray]:
    """Packed RGBA pixels (row-major, ``px + 256 py``) of each tile, resampled
    bilinearly from ``grid`` with the same arithmetic as :func:`render_grid_tile`."""

    def cells(lats, lons):
        lons = np.where(lons >= 180, lons - 360, lons)
        return grid[(90 - lats).astype(int)][:, (lons + 180).astype(int)]

    out = []
    for t in tiles:
        lats, lons = axes[t]  # py is the slow axis
        clat, flat = np.ceil(lats), np.floor(lats)
        flon, clon = np.floor(lons), np.ceil(lons)
        x, y = lons - flon, (clat - lats)[:, None]
        d00, d01 = cells(clat, flon), cells(flat, flon)
        d10, d11 = cells(clat, clon), cells(flat, clon)
        v = d00 * (1 - x) * (1 - y) + d10 * x * (1 - y) + d01 * (1 - x) * y + d11 * x * y
        out.append(_np_pack(*_np_colour(v.ravel(), stops), TILE_ALPHA))
    return out


def pyramid(
    grids: DataFrame,
    stops_by_layer: dict[str, Sequence[Stop]],
    tiles: Sequence[tuple[int, int, int]] | None = None,
) -> DataFrame:
    """``(layer, year, zoom, tile_x, tile_y, pixels)`` for every tile.

    ``grids`` holds ``(layer, year, lat, lon, value)`` with the whole-degree
    cells.  ``pixels`` lists the 65,536 packed RGBA pixels row-major
    (``px + 256 py``).  One grouped task per (layer, year): the group is the
    fixed 64,800-cell grid.
    """
    spark = grids.sparkSession
    tiles = list(tiles or pyramid_tiles())
    axes = _tile_axes(spark, tiles)
    stops = {k: list(v) for k, v in stops_by_layer.items()}

    def render(cells: pa.Table) -> pa.Table:
        layer, year = cells["layer"][0].as_py(), cells["year"][0].as_py()
        grid = _grid_array(*(cells[c].to_numpy() for c in ("lat", "lon", "value")))
        # Joined into one array, so that no pixel becomes a Python object.
        pixels = np.concatenate(render_grid_tiles(grid, tiles, axes, stops[layer]))
        starts = np.arange(0, len(pixels) + 1, TILE_SIZE * TILE_SIZE, dtype=np.int32)
        keys = [np.full(len(tiles), year, np.int32), *np.array(tiles, np.int32).T]
        return pa.Table.from_arrays(
            [pa.array([layer] * len(tiles)), *map(pa.array, keys), pa.ListArray.from_arrays(starts, pixels)],
            ["layer", "year", "zoom", "tile_x", "tile_y", "pixels"],
        )

    schema = "layer string, year int, zoom int, tile_x int, tile_y int, pixels array<int>"
    # A grid is small in bytes but costs ~85 tile renders, so size the
    # partitions by groups, not bytes: an explicit count is not coalesced.
    n = max(spark.sparkContext.defaultParallelism * 2, 64)
    by_group = grids.select("layer", "year", "lat", "lon", "value").repartition(n, "layer", "year")
    return by_group.groupBy("layer", "year").applyInArrow(render, schema)


def pyramid_direct(
    averages: DataFrame,
    stops: Sequence[Stop],
    years: Sequence[int] | None = None,
    zooms: Sequence[int] = ZOOMS,
) -> DataFrame:
    """``(year, zoom, tile_x, tile_y, pixels)``: tiles interpolated straight
    from each year's observations (no grid in between, no distance cut-off).

    Every pixel of every tile and year is a target of the inverse-distance
    estimate, so the cost is pixels x observations; the per-tile arrays are
    assembled from 65,536 indexed pixels per tile, a bounded group.
    """
    spark = averages.sparkSession
    if years is None:
        years = sorted(r[0] for r in averages.select("year").distinct().collect())
    if not years:
        return spark.createDataFrame([], "year int, zoom int, tile_x int, tile_y int, pixels array<int>")
    pix = tile_pixels(spark, pyramid_tiles(zooms))
    targets = pix.select(
        F.explode(F.array(*[F.lit(int(y)) for y in years])).alias("year"),
        "zoom", "tile_x", "tile_y", "px", "py", F.col("lat").alias("t_lat"), F.col("lon").alias("t_lon"),
    )
    keys = ["year", "zoom", "tile_x", "tile_y", "px", "py"]
    values = idw(targets, averages.where(F.col("year").isin([int(y) for y in years])), keys)
    r, g, b = rgb(F.col("temp_c"), stops)
    packed = values.select(
        "year", "zoom", "tile_x", "tile_y",
        F.struct((F.col("px") + F.col("py") * TILE_SIZE).alias("i"), pack_rgba(r, g, b, F.lit(TILE_ALPHA)).alias("p")).alias("_px"),
    )
    return packed.groupBy("year", "zoom", "tile_x", "tile_y").agg(
        F.transform(F.array_sort(F.collect_list("_px")), lambda e: e["p"]).alias("pixels")
    )


# Map layers and the years they cover.
LAYERS = [("temperatures", 1975, 2015), ("deviations", 1975, 2015)]


def tile_file() -> Column:
    """The ``path`` under which viewers request a tile."""
    return F.format_string("target/%s/%d/%d/%d/%d.png", "layer", "year", "zoom", "tile_x", "tile_y").alias("path")


def write_tile_files(tiles: DataFrame, root: str) -> DataFrame:
    """Write every tile as a PNG file below ``root`` when evaluated: ``path`` and the tile's keys.

    A tile's file has the same name and content each time, so a task that runs
    again, or a second publication, leaves no file twice.
    """
    keys = ["path", "layer", "year", "zoom", "tile_x", "tile_y"]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, pixels in zip(batch["path"], batch["pixels"]):
                # Packed with red in the highest byte, which is the order of the bytes in the file.
                rgba = pixels.values.to_numpy().astype(">i4").tobytes()
                write_file(f"{root}/{path.as_py()}", png(TILE_SIZE, TILE_SIZE, rgba))
            yield batch.select(keys)

    return tiles.select(tile_file(), *keys[1:], "pixels").mapInArrow(write, "path string, layer string, year int, zoom int, tile_x int, tile_y int")


def tile_file_means(spark: SparkSession, root: str) -> DataFrame:
    """``path`` and ``mean_r``, ``mean_g``, ``mean_b``, ``mean_a`` of each tile file below ``root``, from the files."""

    def means(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(data.as_buffer(), np.uint8).reshape(-1, 4).mean(axis=0) for data in batch["data"]]
            blue, green, red, alpha = np.array(found).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays([batch["path"], *map(pa.array, (red, green, blue, alpha))], ["path", "mean_r", "mean_g", "mean_b", "mean_a"])

    images = spark.read.format("image").option("recursiveFileLookup", "true").load(f"{root}/target")
    path = F.regexp_extract("image.origin", r"target/[^/]+/\d+/\d+/\d+/\d+\.png$", 0)
    return images.select(path.alias("path"), "image.data").where("path <> ''").mapInArrow(means, "path string, mean_r double, mean_g double, mean_b double, mean_a double")


def tile_manifest(requests: DataFrame, layers: Sequence[tuple[str, int, int]] = tuple(LAYERS)) -> tuple[DataFrame, DataFrame]:
    """Resolve tile requests; returns ``(manifest, quarantine)``.

    Valid requests name a known layer exactly, a year, a zoom 0..3 and a tile
    inside it.  The year is clamped to the layer's span; the path is
    ``target/<layer>/<year>/<zoom>/<x>/<y>.png`` and the caption
    ``Layer (year)``.  The layer table has a handful of rows: broadcast.
    """
    spark = requests.sparkSession
    table = spark.createDataFrame(list(layers), "layer string, first_year int, last_year int")
    joined = requests.join(F.broadcast(table), "layer", "left")
    n = F.when(F.col("zoom").between(0, 3), F.pow(F.lit(2), F.col("zoom")).cast("int"))
    valid = (
        F.col("first_year").isNotNull() & F.col("year").isNotNull()
        & F.col("zoom").between(0, 3)
        & F.col("tile_x").between(0, n - 1) & F.col("tile_y").between(0, n - 1)
    )
    staged = joined.withColumn("_ok", F.coalesce(valid, F.lit(False)))
    year = F.least(F.greatest(F.col("year"), F.col("first_year")), F.col("last_year"))
    good = staged.where("_ok").withColumn("year", year.cast("int"))
    manifest = good.select(
        "request_id", "layer", "year", "zoom", "tile_x", "tile_y",
        tile_file(),
        F.concat(F.upper(F.substring("layer", 1, 1)), F.expr("substring(layer, 2)"),
                 F.format_string(" (%d)", "year")).alias("caption"),
    )
    bad = staged.where(~F.col("_ok")).select(
        "request_id", "layer", "year", "zoom", "tile_x", "tile_y", "requested_at",
        F.when(F.col("first_year").isNull(), "unknown layer")
        .when(F.col("year").isNull(), "no year")
        .otherwise("no such tile").alias("reason"),
    )
    return manifest, bad
