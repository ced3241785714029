"""Image files as a source. All images are made up for the tests."""

from __future__ import annotations

import os
import struct
import tempfile
import zlib
from urllib.parse import quote

import pytest

from tessera.plans.images import load_image_files


def png(width: int, colour_type: int, rows: list[bytes]) -> bytes:
    chunk = lambda kind, data: struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data))
    header = struct.pack(">IIBBBBB", width, len(rows), 8, colour_type, 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(b"".join(b"\0" + r for r in rows))) + chunk(b"IEND", b"")


@pytest.mark.parametrize("image_id", ["Photo", " a+b %2F/ü.x#?", "100%"])
def test_pixels_of_image_files(spark, image_id):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{root}/files")
    files = {quote(image_id, safe="") + ".png": png(2, 6, [bytes([1, 2, 3, 0, 250, 251, 252, 128]), bytes([0, 0, 0, 255, 9, 8, 7, 1])]),
             "plain.png": png(1, 2, [bytes([10, 20, 30])]), "note.txt": b"no image", "cut.png": png(1, 2, [bytes([10, 20, 30])])[:40]}
    for name, content in files.items():
        with open(f"{root}/files/{name}", "wb") as file:
            file.write(content)
    rows = sorted(map(tuple, load_image_files(spark, f"{root}/files", f"{root}/out").collect()))
    assert rows == sorted([(image_id, 0, 0, 1, 2, 3, 0), (image_id, 1, 0, 250, 251, 252, 128), (image_id, 0, 1, 0, 0, 0, 255), (image_id, 1, 1, 9, 8, 7, 1),
                           ("plain", 0, 0, 10, 20, 30, 255)])
    assert {r.path.rpartition("/")[2] for r in spark.read.parquet(f"{root}/out/quarantine").collect()} == {"note.txt", "cut.png"}
