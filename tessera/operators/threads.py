"""Question and answer threads: roles, pairs and best-answer scores.

Postings are collapsed to one row per id first (rows that share an id are
copies).  The answer side is joined to questions by parent id; one question
may own a large share of all answers, so the pairing join splits hot parents
off to a broadcast join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.joins import DEFAULT_HOT_ROWS, skew_split_join
from tessera.sources.postings import ANSWER, QUESTION

THREAD_COLUMNS = ["posting_type", "id", "parent_id", "score", "tag"]


def unique_postings(valid: DataFrame) -> DataFrame:
    """One posting per id.

    Rows that share an id are copies, so a plain ``distinct`` over the
    columns the thread jobs use collapses them: a hash aggregate whose
    exchange the question and answer branches share, and the scan still
    skips ``accepted_answer``.
    """
    return valid.select(*THREAD_COLUMNS).distinct()


def questions(valid: DataFrame) -> DataFrame:
    return unique_postings(valid).where(F.col("posting_type") == QUESTION).select(
        F.col("id").alias("qid"), "tag"
    )


def answers(valid: DataFrame) -> DataFrame:
    return unique_postings(valid).where(F.col("posting_type") == ANSWER).select(
        F.col("id").alias("aid"), "parent_id", F.col("score").alias("answer_score")
    )


def split_postings(valid: DataFrame) -> DataFrame:
    """``(id, role, parent_id, score, tag)``, one row per posting id."""
    return unique_postings(valid).select(
        "id",
        F.when(F.col("posting_type") == QUESTION, "question").otherwise("answer").alias("role"),
        F.when(F.col("posting_type") == ANSWER, F.col("parent_id")).alias("parent_id"),
        "score",
        "tag",
    )


def question_answer_pairs(valid: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """``(qid, tag, aid, answer_score)`` for every answer of a known question."""
    pairs = skew_split_join(answers(valid), questions(valid), "parent_id", "qid", hot_rows=hot_rows)
    return pairs.select("qid", "tag", "aid", "answer_score")


def question_high_scores(valid: DataFrame) -> DataFrame:
    """``(qid, tag, high_score)``: best answer score per answered question, at least 0.

    Answers are reduced to one row per parent before the join (a max combines
    map-side), so a hot parent costs nothing extra and the join is one-to-one.
    """
    best = answers(valid).groupBy("parent_id").agg(F.max("answer_score").alias("_best"))
    return questions(valid).join(best, F.col("qid") == F.col("parent_id")).select(
        "qid", "tag", F.greatest(F.col("_best"), F.lit(0)).alias("high_score")
    )


def answered_questions(postings: DataFrame) -> DataFrame:
    """``(id, tag, best_score, accepted_score)`` for each question.

    ``best_score`` is the highest of its answers, and ``accepted_score`` that
    of the answer it accepts; an accepted id that names no answer to this very
    question counts for nothing.  Repeated postings count once.
    """
    distinct = postings.select(*THREAD_COLUMNS, "accepted_answer").distinct()
    answers = distinct.where(F.col("posting_type") == ANSWER)
    best = answers.groupBy(F.col("parent_id").alias("_q")).agg(F.max("score").alias("best_score"))
    own = answers.select(F.col("id").alias("_a"), F.col("parent_id").alias("_p"), F.col("score").alias("accepted_score"))
    questions = distinct.where(F.col("posting_type") == QUESTION).select("id", "tag", "accepted_answer")
    scored = questions.join(best, F.col("id") == F.col("_q"), "left")
    accepted = scored.join(own, (F.col("accepted_answer") == F.col("_a")) & (F.col("id") == F.col("_p")), "left")
    return accepted.select("id", "tag", "best_score", "accepted_score")
