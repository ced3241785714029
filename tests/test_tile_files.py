"""Map tiles published as image files."""

from __future__ import annotations

import os

import numpy as np
import pytest

from tessera.operators import tiles
from tessera.sources.image_files import png, read_image_files

TILE = "layer string, year int, zoom int, tile_x int, tile_y int, pixels array<int>"


def test_files_hold_the_pixels_of_their_tiles(spark, tmp_path):
    random = np.random.default_rng(7)
    rgba = random.integers(0, 256, (2, 65536, 4), dtype=np.uint8)
    pixels = [part.view(">i4").ravel().tolist() for part in rgba]
    rows = [("deviations", 2015, 3, 7, 0, pixels[0]), ("temperatures", 1975, 0, 0, 0, pixels[1])]
    paths = ["target/deviations/2015/3/7/0.png", "target/temperatures/1975/0/0/0.png"]
    for _ in range(2):  # publishing again leaves the same files
        written = tiles.write_tile_files(spark.createDataFrame(rows, TILE), str(tmp_path)).collect()
        assert sorted(tuple(r) for r in written) == sorted((path, *row[:5]) for path, row in zip(paths, rows))
    assert sorted(os.path.relpath(os.path.join(d, f), tmp_path) for d, _, names in os.walk(tmp_path) for f in names if f.endswith(".png")) == paths

    means = {r.path: tuple(r)[1:] for r in tiles.tile_file_means(spark, str(tmp_path)).collect()}
    assert set(means) == set(paths)
    for path, part in zip(paths, rgba):
        assert means[path] == pytest.approx(tuple(part.mean(axis=0)))
        read = read_image_files(spark, f"{tmp_path}/{path}").valid.orderBy("y", "x").select("r", "g", "b", "a").toPandas()
        assert (read.to_numpy() == part).all()


def test_gradients_take_little_room():
    """A smooth picture, made up for the test, is stored by how little its rows differ."""
    y, x = np.mgrid[:256, :256]
    rgba = np.stack([(x * x + 40 * y) // 300, (x * 7 + y * 3) // 11, (x * y) // 256, np.full_like(x, 127)], axis=-1).astype(np.uint8)
    assert len(png(256, 256, rgba.tobytes())) < 40_000
