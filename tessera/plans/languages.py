"""Programming languages across articles and questions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import text
from tessera.operators.ranking import small_position
from tessera.operators.threads import answered_questions
from tessera.plans.postings import postings
from tessera.plans.text import LANGUAGE_RANKING_SQL, articles

LANGUAGE_REPORT_SQL = f"""WITH written AS ({LANGUAGE_RANKING_SQL}),
terms AS (SELECT * FROM (VALUES {", ".join(f"('{t}', {i})" for i, t in enumerate(text.LANGUAGES))}) t(term, ord)),
posts AS (SELECT DISTINCT * FROM postings WHERE posting_type IN (1, 2) AND id IS NOT NULL AND score IS NOT NULL
          AND (posting_type = 1 OR parent_id IS NOT NULL)),
answers AS (SELECT * FROM posts WHERE posting_type = 2),
best AS (SELECT parent_id, max(score) AS best FROM answers GROUP BY parent_id),
questions AS (SELECT q.tag, b.best, a.score FROM posts q LEFT JOIN best b ON b.parent_id = q.id
              LEFT JOIN answers a ON a.id = q.accepted_answer AND a.parent_id = q.id WHERE q.posting_type = 1),
counts AS (SELECT tag, count(*) AS n, count(best) AS answered, count(score) AS accepted,
                  count(*) FILTER (WHERE score >= best) AS accepted_best FROM questions GROUP BY tag)
SELECT w.term AS language, w.n_articles, w.position AS article_position, coalesce(c.n, 0)::BIGINT AS n_questions,
       (row_number() OVER (ORDER BY coalesce(c.n, 0) DESC, t.ord))::INT AS question_position,
       coalesce(c.answered, 0)::BIGINT AS n_answered, coalesce(c.accepted, 0)::BIGINT AS n_accepted,
       coalesce(c.accepted_best, 0)::BIGINT AS n_accepted_best
FROM written w JOIN terms t USING (term) LEFT JOIN counts c ON c.tag = w.term"""


def language_report(spark: SparkSession, tables_dir: str, languages: Sequence[str] = tuple(text.LANGUAGES)) -> DataFrame:
    """How much each language is written about, asked about and answered.

    One row per listed language: its articles and questions with a position by
    each (ties in list order), and how many of the questions have an answer,
    an accepted answer of their own, and an accepted answer that no other
    answer outscores.
    """
    listed = list(dict.fromkeys(languages))
    written = text.rank_terms(articles(spark, tables_dir).valid, listed)
    asked = answered_questions(postings(spark, tables_dir).valid).where(F.col("tag").isin(listed))
    number = lambda condition: F.count(F.when(condition, 1))
    counts = asked.groupBy("tag").agg(
        F.count(F.lit(1)).alias("n_questions"), number(F.col("best_score").isNotNull()).alias("n_answered"),
        number(F.col("accepted_score").isNotNull()).alias("n_accepted"),
        number(F.col("accepted_score") >= F.col("best_score")).alias("n_accepted_best"))
    order = spark.createDataFrame(list(enumerate(listed)), "ord int, language string")
    joined = order.join(written.withColumnRenamed("term", "language"), "language").join(F.broadcast(counts), F.col("language") == F.col("tag"), "left")
    joined = joined.na.fill(0, ["n_questions", "n_answered", "n_accepted", "n_accepted_best"]).withColumnRenamed("position", "article_position")
    return small_position(joined, F.desc("n_questions"), F.asc("ord")).select(
        "language", "n_articles", "article_position", "n_questions", F.col("position").cast("int").alias("question_position"),
        "n_answered", "n_accepted", "n_accepted_best")
