"""Image jobs over the ``image_pixels`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import images as ops
from tessera.session import output_dir, read_table, write_table
from tessera.sources.image_files import read_image_files
from tessera.sources.images import unpack_pixels

# Pixels of complete images with their channels, as a CTE named ``pixels``.
PIXELS_SQL = """
stats AS (SELECT image_id, count(*) AS n, count(DISTINCT (x, y)) AS keys,
                 min(x) AS x0, min(y) AS y0, max(x) AS x1, max(y) AS y1
          FROM image_pixels GROUP BY image_id),
pixels AS (SELECT p.image_id, p.x, p.y, (p.argb >> 16) & 255 AS r, (p.argb >> 8) & 255 AS g,
                  p.argb & 255 AS b, (p.argb >> 24) & 255 AS a
           FROM image_pixels p JOIN stats s USING (image_id)
           WHERE s.x0 >= 0 AND s.y0 >= 0 AND s.n = s.keys AND s.keys = (s.x1 + 1) * (s.y1 + 1))"""

READ_IMAGE_PIXELS_SQL = f"WITH {PIXELS_SQL} SELECT * FROM pixels"

BOX_BLUR_SQL = f"""WITH {PIXELS_SQL}
SELECT p.image_id, p.x, p.y,
  (sum(q.r) // count(*))::INT AS r, (sum(q.g) // count(*))::INT AS g,
  (sum(q.b) // count(*))::INT AS b, (sum(q.a) // count(*))::INT AS a
FROM pixels p JOIN pixels q ON q.image_id = p.image_id
  AND q.x BETWEEN p.x - 3 AND p.x + 3 AND q.y BETWEEN p.y - 3 AND p.y + 3
GROUP BY p.image_id, p.x, p.y"""


def read_image_pixels(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Channels of complete images; pixels of incomplete images quarantined."""
    checked = unpack_pixels(read_table(spark, tables_dir, "image_pixels"))
    out = output_dir(spark, "read_image_pixels", out_dir)
    checked.rejected.write.parquet(f"{out}/quarantine")
    return checked.valid


def box_blur(spark: SparkSession, tables_dir: str, radius: int = 3, out_dir: str | None = None) -> DataFrame:
    """Blur every complete image with a square box of ``radius``; writes the result."""
    checked = unpack_pixels(read_table(spark, tables_dir, "image_pixels"))
    out = output_dir(spark, "box_blur", out_dir)
    return write_table(ops.box_blur(checked.valid, radius), f"{out}/blurred")


def load_image_files(spark: SparkSession, files_dir: str, out_dir: str) -> DataFrame:
    """The pixels of all image files below ``files_dir``, as the image jobs read them; other files are quarantined."""
    checked = read_image_files(spark, files_dir)
    checked.rejected.write.parquet(f"{out_dir}/quarantine")
    return write_table(checked.valid, f"{out_dir}/pixels")
