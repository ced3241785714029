"""Question and answer postings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.checked import Checked

POSTING_COLUMNS = ["posting_type", "id", "accepted_answer", "parent_id", "score", "tag"]
POSTING_TYPES = {
    "posting_type": "int", "id": "bigint", "accepted_answer": "bigint",
    "parent_id": "bigint", "score": "int", "tag": "string",
}
QUESTION, ANSWER = 1, 2


def parse_postings(raw: DataFrame) -> Checked:
    """Enforce the posting schema and quarantine malformed rows with a reason.

    Valid: type 1 (question) or 2 (answer), id and score present, and an answer
    names its parent.  Values are kept as they are (tags untrimmed), repeats
    kept.  Valid plus quarantined rows equal the input.
    """
    # try_cast: a malformed value becomes null, so its row is quarantined.
    typed = raw.select(*[F.col(c).try_cast(t).alias(c) for c, t in POSTING_TYPES.items()])
    reason = (
        F.when(F.col("posting_type").isNull() | ~F.col("posting_type").isin(QUESTION, ANSWER),
               "unknown posting type")
        .when(F.col("id").isNull(), "missing id")
        .when(F.col("score").isNull(), "missing score")
        .when((F.col("posting_type") == ANSWER) & F.col("parent_id").isNull(), "answer without parent")
    )
    staged = typed.withColumn("reason", reason)
    return Checked(
        staged.where(F.col("reason").isNull()).drop("reason"),
        staged.where(F.col("reason").isNotNull()),
    )
