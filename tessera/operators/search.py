"""Full-text search over articles ``(line_no, text)``: an index of all tokens, and ranked answers from it.

Each posting carries the length of its article, so answering a query reads the
postings of its tokens and nothing else.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import space_tokens
from tessera.operators.ranking import global_position

#: How fast further occurrences of a token stop adding to a score, and how much long articles are marked down.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def _tokens(articles: DataFrame) -> DataFrame:
    return articles.select("line_no", F.filter(space_tokens("text"), lambda t: t != "").alias("tokens"))


def token_index(articles: DataFrame) -> DataFrame:
    """``(token, line_no, n_tokens, length)``: every token of every article, its occurrences and the article's tokens.

    Ordered by token and article, so a search for some tokens skips the other
    files, and a token of most articles is spread over many of them.
    """
    tokens = _tokens(articles).select("line_no", F.size("tokens").cast("bigint").alias("length"), F.explode("tokens").alias("token"))
    postings = tokens.groupBy("token", "line_no", "length").agg(F.count("*").alias("n_tokens"))
    postings = postings.repartitionByRange("token", "line_no").sortWithinPartitions("token", "line_no")
    return postings.select("token", "line_no", "n_tokens", "length")


def index_totals(articles: DataFrame) -> DataFrame:
    """One row: ``n_articles`` and their ``mean_length`` in tokens, empty articles included."""
    return _tokens(articles).agg(F.count("*").alias("n_articles"), F.avg(F.size("tokens")).alias("mean_length"))


def search(index: DataFrame, totals: DataFrame, queries: Sequence[str]) -> DataFrame:
    """``(query, line_no, score, position)`` of every article that holds a token of the query.

    Scores are those of Okapi BM25: rare tokens count for more, and so do
    frequent ones of short articles.  Equal scores are ordered by ``line_no``.
    """
    asked = [(query, token) for query in dict.fromkeys(queries) for token in dict.fromkeys(query.split(" ")) if token]
    wanted = index.where(F.col("token").isin([token for _, token in asked]))
    # Both tables are bounded by the tokens of the queries.
    asked = index.sparkSession.createDataFrame(asked, "query string, token string")
    holding = wanted.groupBy("token").agg(F.count("*").alias("n"))
    rarity = F.log1p((F.col("n_articles") - F.col("n") + 0.5) / (F.col("n") + 0.5))
    asked = asked.join(holding, "token").crossJoin(F.broadcast(totals)).select("query", "token", "mean_length", rarity.alias("rarity"))

    damping = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.col("mean_length"))
    score = F.col("rarity") * (SATURATION + 1) * F.col("n_tokens") / (F.col("n_tokens") + damping)
    found = wanted.join(F.broadcast(asked), "token").groupBy("query", "line_no").agg(F.sum(score).alias("score"))
    # Numbered over all queries first: one query may match most articles.
    ranked = global_position(found, F.asc("query"), F.desc("score"), F.asc("line_no"), name="place")
    first = ranked.groupBy("query").agg(F.min("place").alias("first"))
    return ranked.join(F.broadcast(first), "query").select("query", "line_no", "score", (F.col("place") - F.col("first") + 1).alias("position"))
