"""URL filtering by pattern rules that are looked up through their rarest word.

A rule is the start of ``host/path``: ``example.org/es/`` fits that host, its
subdomains and every path that starts so; ``*`` stands for any text.  A general
rule is a whole word of the host, on any site.  Each rule is filed under the
rarest of the words that any fitting URL must hold.  A URL fetches the rules
filed under its own words, and only these run as regular expressions, so the
cost does not grow with the length of the rule list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rules that hold for any site: whole words of spam hosts.
GENERAL_RULES = (
    ("casino", "block"),
    ("pills", "block"),
    ("porn", "block"),
    ("spam", "block"),
    ("torrent", "block"),
    ("viagra", "block"),
)


def rule_table(spark: SparkSession, site_rules: tuple[tuple[str, str], ...], general_rules: tuple[tuple[str, str], ...] = GENERAL_RULES) -> DataFrame:
    """Rules as a table of ``rule``, ``verdict`` and ``is_site``."""
    rows = [F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"), F.lit(is_site).alias("is_site"))
            for is_site, rules in ((True, site_rules), (False, general_rules)) for rule, verdict in rules]
    empty = "array<struct<rule:string,verdict:string,is_site:boolean>>"
    return spark.range(1).select(F.inline(F.array(*rows).cast(empty)))


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _words(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(text, F.lit(r"([A-Za-z0-9]+)"), 1))


def index_rules(rules: DataFrame, urls: DataFrame) -> DataFrame:
    """Each rule with its regular expression and its rarest word among ``urls``.

    Words that touch a ``*`` or the open end may go on in the URL, so they do
    not count.  A rule without any is filed under the empty word, which every
    URL fetches.
    """
    closed = F.regexp_replace("rule", r"[A-Za-z0-9]*\*+[A-Za-z0-9]*|[A-Za-z0-9]+$", "*")
    closed = F.when(F.col("is_site"), closed).otherwise(F.col("rule"))
    split = rules.select("rule", "verdict", "is_site", F.explode_outer(_words(closed)).alias("word"))
    counts = (
        urls.select(F.explode("words").alias("word"))
        .join(F.broadcast(split.select("word").distinct()), "word")
        .groupBy("word").agg(F.count("*").alias("n"))
    )
    site_regex = F.concat(F.lit(r"(?s)^([^/]*\.)?\Q"), F.replace("rule", F.lit("*"), F.lit(r"\E.*\Q")), F.lit(r"\E"))
    word_regex = F.concat(F.lit(r"(?s)^([^/]*[^/a-z0-9])?\Q"), "rule", F.lit(r"\E(?![a-z0-9])"))
    return (
        split.join(counts, "word", "left")
        .groupBy("rule", "verdict", "is_site")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("word", F.lit("")).alias("word")))["word"].alias("word"))
        .withColumn("regex", F.when(F.col("is_site"), site_regex).otherwise(word_regex))
    )


def filter_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per input row: its id, ``host``, ``path``, ``rule``, ``pattern`` and ``verdict``.

    Of the fitting site rules the longest wins and is named in ``rule``;
    without one, the longest fitting general rule wins and is named in
    ``pattern``; without either the URL is allowed.  Of equal rules with both
    verdicts, ``block`` wins.  URLs that are null or lack ``://`` have an empty
    host and path and are allowed.  Equal URLs are judged once.
    """
    parts = pages.select(F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    parts = parts.withColumn("site", F.concat("host", "path"))
    urls = parts.select("site").distinct().withColumn("words", F.concat(_words(F.col("site")), F.array(F.lit(""))))
    best = F.max(F.struct("is_site", F.length("rule").alias("n"), "rule", (F.col("verdict") == "block").alias("blocks")))
    found = (
        urls.select("site", F.explode("words").alias("word"))
        .join(index_rules(rules, urls), "word")
        .where(F.expr("site RLIKE regex"))
        .groupBy("site").agg(best.alias("best"))
    )
    return parts.join(found, "site", "left").select(
        id_col, "host", "path",
        F.when(F.col("best.is_site"), F.col("best.rule")).alias("rule"),
        F.when(F.col("best.blocks"), "block").otherwise("allow").alias("verdict"),
        F.when(~F.col("best.is_site"), F.col("best.rule")).alias("pattern"),
    )
