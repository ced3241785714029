"""Streaming trending list over feed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import posts as ops
from tessera.session import appended_rows, output_dir, read_table
from tessera.sources.feeds import parse_feed_posts
from tessera.streaming.common import append_into, read_stream, run_available, table_pattern

FIRST = "text string, _p struct<author: string, seq: bigint, retweets: int>, batch bigint"


def _first(df: DataFrame) -> DataFrame:
    """First post per text: earliest feed name, then least seq (a min, so any
    arrival order and any batching give the same winner)."""
    return df.groupBy("text").agg(F.min("_p").alias("_p"))


def trending_stream(
    spark: SparkSession, source: str, schema, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Maintain the first-wins post per text among keyword posts; return the ranked list.

    The state store holds one row per text (the current winner).  Each batch
    adds its new winners to the table under ``root``; the least per text is the
    first of all, and the ranking is computed from these when asked for.
    """
    stream = read_stream(spark, source, schema, max_files_per_trigger)
    valid = parse_feed_posts(stream).valid
    keywords = ops.ANDROID_KEYWORDS + ops.APPLE_KEYWORDS
    keyed = valid.where(ops.mentions_any(keywords)).select(
        "text", F.struct(F.col("author"), F.col("seq"), F.col("retweets")).alias("_p")
    )
    writer = _first(keyed).writeStream.outputMode("update").foreachBatch(append_into(f"{root}/table"))
    run_available(writer, f"{root}/checkpoint")
    merged = _first(appended_rows(spark, f"{root}/table", FIRST)).select("text", "_p.author", "_p.seq", "_p.retweets")
    return ops.trending(merged)


def trending_posts_stream_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the ``feed_posts`` table into the trending list."""
    schema = read_table(spark, tables_dir, "feed_posts").schema
    root = output_dir(spark, "trending_posts_stream", out_dir)
    return trending_stream(spark, table_pattern(tables_dir, "feed_posts"), schema, root)
