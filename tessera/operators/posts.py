"""Post sets keyed by text: first-wins de-duplication, merges, filters,
rankings and membership tests.

Every "first row per text" choice is a ``min`` over a struct whose leading
fields are the priority (feed rank, then arrival ``seq``).  ``min`` combines
map-side, so a text repeated millions of times costs one partial row per task,
and the answer does not depend on how the rows are split into batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.ranking import global_position

# Product keywords of the trending report: two lists, matched as
# case-sensitive substrings.
ANDROID_KEYWORDS = ["android", "Android", "galaxy", "Galaxy", "nexus", "Nexus"]
APPLE_KEYWORDS = ["ios", "iOS", "iphone", "iPhone", "ipad", "iPad"]

LENGTH_LIMIT = 140
BANDS = ["green", "orange", "red"]


def _first_by(priority: list[Column], fields: Sequence[str]) -> Column:
    return F.min(F.struct(*priority, *[F.col(f) for f in fields]))


def dedup_first(posts: DataFrame) -> DataFrame:
    """``(text, seq, author, retweets)`` of the earliest post per exact text."""
    best = posts.groupBy("text").agg(
        _first_by([F.col("seq").alias("_seq")], ["author", "retweets"]).alias("_p")
    )
    return best.select("text", F.col("_p._seq").alias("seq"), "_p.author", "_p.retweets")


def union_feeds(posts: DataFrame, feeds: Sequence[str] | None = None) -> DataFrame:
    """One post per text over the listed feeds, the earlier feed winning, then
    the least ``seq``.  Without a list, every feed in ascending name order."""
    if feeds is None:
        rank = F.col("author")
        source = posts
    else:
        order = F.array(*[F.lit(f) for f in feeds])
        rank = F.array_position(order, F.col("author"))
        source = posts.where(F.col("author").isin(list(feeds)))
    best = source.groupBy("text").agg(
        F.min(F.struct(rank.alias("_rank"), F.col("seq").alias("_seq"), "author", "retweets")).alias("_p")
    )
    return best.select("text", "_p.author", F.col("_p._seq").alias("seq"), "_p.retweets")


def filter_posts(posts: DataFrame, predicate: Column | None = None) -> DataFrame:
    """Posts satisfying ``predicate`` (default ``retweets >= 100``); null is false."""
    pred = predicate if predicate is not None else F.col("retweets") >= 100
    return posts.where(F.coalesce(pred, F.lit(False))).select("seq", "author", "text", "retweets")


def mentions_any(keywords: Sequence[str], text: str = "text") -> Column:
    """True when ``text`` contains any keyword as a case-sensitive substring."""
    cond = F.lit(False)
    for k in keywords:
        cond = cond | F.col(text).contains(k)
    return cond


def keyword_posts(posts: DataFrame, keywords: Sequence[str] = tuple(ANDROID_KEYWORDS + APPLE_KEYWORDS)) -> DataFrame:
    return posts.where(mentions_any(keywords)).select("seq", "author", "text", "retweets")


def posts_by_score(merged: DataFrame) -> DataFrame:
    """All posts with ``position`` by retweets descending, ties by text."""
    ranked = global_position(merged, F.desc("retweets"), F.asc("text"))
    return ranked.select(F.col("position").cast("bigint"), "text", "author", "retweets")


def top_post(merged: DataFrame) -> DataFrame:
    """The most shared post, ties by least text; no row for empty input."""
    return merged.orderBy(F.desc("retweets"), F.asc("text")).limit(1).select(
        "text", "author", "seq", "retweets"
    )


def trending(merged: DataFrame, lists: Sequence[Sequence[str]] = (ANDROID_KEYWORDS, APPLE_KEYWORDS)) -> DataFrame:
    """Merged posts mentioning any keyword of the lists, ranked by retweets."""
    keywords = [k for words in lists for k in words]
    ranked = global_position(merged.where(mentions_any(keywords)), F.desc("retweets"), F.asc("text"))
    return ranked.select(F.col("position").cast("bigint"), "text", "author", "seq", "retweets")


def length_band(text: str = "text", limit: int = LENGTH_LIMIT) -> Column:
    """'green' with 15 or more code points to spare, 'orange' with 0 to 14, else 'red'."""
    remaining = F.lit(limit) - F.length(text)
    return F.when(remaining >= 15, "green").when(remaining >= 0, "orange").otherwise("red")


def length_budget(posts: DataFrame, limit: int = LENGTH_LIMIT) -> DataFrame:
    """Posts per remaining-length band, every band present."""
    spark = posts.sparkSession
    counts = posts.groupBy(length_band(limit=limit).alias("band")).agg(F.count(F.lit(1)).alias("n"))
    bands = spark.createDataFrame([(b,) for b in BANDS], "band string")
    return bands.join(F.broadcast(counts), "band", "left").select(
        "band", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_posts")
    )


def remove_by_key(merged: DataFrame, block: DataFrame) -> DataFrame:
    """Rows of ``merged`` whose text is not among the texts of ``block``."""
    return merged.join(block.select("text").distinct(), "text", "left_anti").select("text", "author", "seq", "retweets")


def contains_by_key(probe: DataFrame, others: DataFrame) -> DataFrame:
    """``(seq, text, found)``: whether each probe post's text occurs in ``others``."""
    present = others.select("text").distinct().withColumn("found", F.lit(True))
    return probe.join(present, "text", "left").select(
        "seq", "text", F.coalesce("found", F.lit(False)).alias("found")
    )


def to_json_lines(posts: DataFrame) -> DataFrame:
    """``(seq, line)``: each post as a JSON object with user, text and retweets."""
    return posts.select(
        "seq",
        F.to_json(F.struct(F.col("author").alias("user"), "text", "retweets")).alias("line"),
    )
