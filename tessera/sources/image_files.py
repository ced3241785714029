"""Image files: unpacked into one row per pixel, and written."""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.checked import Checked

PIXELS = "image_id string, x int, y int, r int, g int, b int, a int"
#: Pixels handed on at once, so that a large image needs little memory.
CHUNK = 1 << 16


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of blue, green, red and alpha bytes (or fewer channels) to one row per pixel."""
    for batch in batches:
        for k in range(len(batch)):
            width, channels = batch["width"][k].as_py(), batch["nChannels"][k].as_py()
            pixels = np.frombuffer(batch["data"][k].as_buffer(), np.uint8).reshape(-1, channels)
            for at in range(0, len(pixels), CHUNK):
                part = pixels[at : at + CHUNK].astype(np.int32)
                blue, green, red = part[:, :3].T if channels > 1 else (part[:, 0],) * 3
                alpha = part[:, 3] if channels == 4 else np.full(len(part), 255, np.int32)
                place = np.arange(at, at + len(part), dtype=np.int32)
                ids = pa.repeat(batch["image_id"][k], len(part))
                columns = [ids, *map(pa.array, (place % width, place // width, red, green, blue, alpha))]
                yield pa.RecordBatch.from_arrays(columns, ["image_id", "x", "y", "r", "g", "b", "a"])


def read_image_files(spark: SparkSession, path: str) -> Checked:
    """``(image_id, x, y, r, g, b, a)`` for the pixels of all images below ``path``.

    ``image_id`` is the file's name without its suffix, percent-decoded.
    Files that hold no image are set aside with their path.
    """
    images = spark.read.format("image").option("recursiveFileLookup", "true").load(path).select("image.*")
    name = F.regexp_replace(F.substring_index("origin", "/", -1), r"\.[^.]*$", "")
    # The reader gives the path as a URI, in which the name's own percent signs are escaped.
    named = images.select(F.url_decode(F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))).alias("image_id"), "origin", "width", "height", "nChannels", "data")
    found = F.col("height") > 0
    pixels = named.where(found).select("image_id", "width", "nChannels", "data").mapInArrow(_unpack, PIXELS)
    return Checked(pixels, named.where(~found).select(F.col("origin").alias("path"), F.lit("not an image").alias("reason")))


def png(width: int, height: int, rgba: bytes) -> bytes:
    """A PNG file with all four channels, from the bytes of its pixels row by row."""
    chunk = lambda kind, data: struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data))
    # Each row holds its difference from the one above (filter 2), which takes less time and room to compress.
    pixels = np.frombuffer(rgba, np.uint8).reshape(height, 4 * width)
    rows = np.full((height, 1 + 4 * width), 2, np.uint8)
    rows[:, 1:] = pixels
    rows[1:, 1:] -= pixels[:-1]
    header = struct.pack(">IIBBBBB", width, height, 8, 6, 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(rows.tobytes(), 3)) + chunk(b"IEND", b"")


def write_file(path: str, content: bytes) -> None:
    """Write ``content`` at ``path``, a local path or a URI as Spark gives it, with the folders above it."""
    store, path = fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path) if "file:" in path else path)
    store.create_dir(path.rpartition("/")[0])
    with store.open_output_stream(path) as file:
        file.write(content)
