"""News-feed post jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import posts as ops
from tessera.session import output_dir, read_table, write_table
from tessera.sources.checked import Checked
from tessera.sources.feeds import parse_feed_posts

# Valid posts in SQL, as a CTE named ``posts`` over the raw ``feed_posts`` table.
VALID_POSTS_SQL = """
parsed AS (SELECT record_id, feed, CASE WHEN json_valid(payload) THEN payload::JSON END AS j
           FROM feed_posts),
fields AS (SELECT record_id, feed, j,
             CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.text') = 'VARCHAR'
                  THEN j->>'$.text' END AS text,
             CASE WHEN json_exists(j, '$.retweets') THEN j->'$.retweets' ELSE j->'$.retweet_count' END AS c
           FROM parsed),
counted AS (SELECT record_id, feed, text,
              CASE WHEN json_type(c) IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN c::DOUBLE
                   WHEN json_type(c) = 'VARCHAR' THEN TRY_CAST(c->>'$' AS DOUBLE) END AS n
            FROM fields),
posts AS (SELECT record_id AS seq, feed AS author, text, TRY_CAST(trunc(n) AS INTEGER) AS retweets
          FROM counted
          WHERE text IS NOT NULL AND n IS NOT NULL AND NOT isnan(n)
            AND TRY_CAST(trunc(n) AS INTEGER) IS NOT NULL)"""

MERGED_SQL = """
merged AS (SELECT text, arg_min(author, (author, seq)) AS author, arg_min(seq, (author, seq)) AS seq, arg_min(retweets, (author, seq)) AS retweets
           FROM posts GROUP BY text)"""

READ_FEED_POSTS_SQL = f"WITH {VALID_POSTS_SQL} SELECT seq, author, text, retweets FROM posts"

DEDUP_FIRST_SQL = f"""WITH {VALID_POSTS_SQL}
SELECT text, min(seq) AS seq, arg_min(author, seq) AS author, arg_min(retweets, seq) AS retweets
FROM posts GROUP BY text"""

UNION_FEEDS_SQL = f"WITH {VALID_POSTS_SQL}, {MERGED_SQL} SELECT text, author, seq, retweets FROM merged"

FILTER_POSTS_SQL = f"""WITH {VALID_POSTS_SQL}
SELECT seq, author, text, retweets FROM posts WHERE retweets >= 100"""

_ALL_KEYWORDS = ops.ANDROID_KEYWORDS + ops.APPLE_KEYWORDS
_KEYWORD_SQL = " OR ".join(f"contains(text, '{k}')" for k in _ALL_KEYWORDS)

KEYWORD_POSTS_SQL = f"""WITH {VALID_POSTS_SQL}
SELECT seq, author, text, retweets FROM posts WHERE {_KEYWORD_SQL}"""

POSTS_BY_SCORE_SQL = f"""WITH {VALID_POSTS_SQL}, {MERGED_SQL}
SELECT row_number() OVER (ORDER BY retweets DESC, text) AS position, text, author, retweets FROM merged"""

TOP_POST_SQL = f"""WITH {VALID_POSTS_SQL}, {MERGED_SQL}
SELECT text, author, seq, retweets FROM merged ORDER BY retweets DESC, text LIMIT 1"""

TRENDING_POSTS_SQL = f"""WITH {VALID_POSTS_SQL}, {MERGED_SQL}
SELECT row_number() OVER (ORDER BY retweets DESC, text) AS position, text, author, seq, retweets
FROM merged WHERE {_KEYWORD_SQL}"""

LENGTH_BUDGET_SQL = f"""WITH {VALID_POSTS_SQL},
banded AS (SELECT CASE WHEN 140 - length(text) >= 15 THEN 'green'
                       WHEN 140 - length(text) >= 0 THEN 'orange' ELSE 'red' END AS band FROM posts),
bands AS (SELECT * FROM (VALUES ('green'), ('orange'), ('red')) t(band))
SELECT b.band, count(x.band)::BIGINT AS n_posts FROM bands b LEFT JOIN banded x USING (band) GROUP BY b.band"""

REMOVE_BY_KEY_SQL = f"""WITH {VALID_POSTS_SQL},
kept AS (SELECT * FROM posts WHERE author <> 'newsdesk_02'),
merged AS (SELECT text, arg_min(author, (author, seq)) AS author, arg_min(seq, (author, seq)) AS seq,
                  arg_min(retweets, (author, seq)) AS retweets FROM kept GROUP BY text)
SELECT text, author, seq, retweets FROM merged
WHERE text NOT IN (SELECT text FROM posts WHERE author = 'newsdesk_02')"""

CONTAINS_BY_KEY_SQL = f"""WITH {VALID_POSTS_SQL}
SELECT p.seq, p.text, p.text IN (SELECT text FROM posts WHERE author <> 'newsdesk_03') AS found
FROM posts p WHERE p.author = 'newsdesk_03'"""


def feed_posts(spark: SparkSession, tables_dir: str) -> Checked:
    return parse_feed_posts(read_table(spark, tables_dir, "feed_posts"))


def valid_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_posts(spark, tables_dir).valid


def read_feed_posts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parsed posts; unparsable records quarantined, counts per feed written."""
    checked = feed_posts(spark, tables_dir)
    out = output_dir(spark, "read_feed_posts", out_dir)
    quarantine = write_table(checked.rejected, f"{out}/quarantine")
    per_feed = Checked(checked.valid.withColumnRenamed("author", "feed"), quarantine)
    per_feed.counts("feed").write.parquet(f"{out}/counts")
    return checked.valid


def write_posts_json(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every valid post as one JSON Lines object and return ``(seq, line)``."""
    out = output_dir(spark, "write_posts_json", out_dir)
    lines = ops.to_json_lines(valid_posts(spark, tables_dir))
    lines.select("line").write.text(f"{out}/json")
    return lines


def dedup_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.dedup_first(valid_posts(spark, tables_dir))


def union_feeds(spark: SparkSession, tables_dir: str, feeds: Sequence[str] | None = None) -> DataFrame:
    return ops.union_feeds(valid_posts(spark, tables_dir), feeds)


def filter_posts(spark: SparkSession, tables_dir: str, predicate: Column | None = None) -> DataFrame:
    return ops.filter_posts(valid_posts(spark, tables_dir), predicate)


def keyword_posts(
    spark: SparkSession, tables_dir: str, keywords: Sequence[str] = tuple(_ALL_KEYWORDS)
) -> DataFrame:
    return ops.keyword_posts(valid_posts(spark, tables_dir), keywords)


def posts_by_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.posts_by_score(union_feeds(spark, tables_dir))


def top_post(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.top_post(union_feeds(spark, tables_dir))


def trending_posts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw records to the ranked list of distinct posts naming either product list.

    Quarantines unparsable records and writes the ranked list.
    """
    checked = feed_posts(spark, tables_dir)
    out = output_dir(spark, "trending_posts", out_dir)
    checked.rejected.write.parquet(f"{out}/quarantine")
    return write_table(ops.trending(ops.union_feeds(checked.valid)), f"{out}/trending")


def length_budget(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.length_budget(valid_posts(spark, tables_dir))


def remove_by_key(spark: SparkSession, tables_dir: str, block_feed: str = "newsdesk_02") -> DataFrame:
    """Merged posts of every other feed, minus texts posted in ``block_feed``."""
    posts = valid_posts(spark, tables_dir)
    others = posts.where(F.col("author") != block_feed)
    return ops.remove_by_key(ops.union_feeds(others), posts.where(F.col("author") == block_feed))


def contains_by_key(spark: SparkSession, tables_dir: str, probe_feed: str = "newsdesk_03") -> DataFrame:
    """Whether each post of ``probe_feed`` has its text in some other feed."""
    posts = valid_posts(spark, tables_dir)
    return ops.contains_by_key(
        posts.where(F.col("author") == probe_feed), posts.where(F.col("author") != probe_feed)
    )
