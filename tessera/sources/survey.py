"""The wide time-use survey: one text column, then numeric columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.checked import Checked


def parse_survey(raw: DataFrame) -> Checked:
    """Type the survey from its own header and quarantine incomplete rows.

    The first column is text and every other column a DOUBLE, whatever the
    names; output columns keep the input's names and order.  A row with a null
    in any column, or a cell that is not a number, goes to the quarantine.
    """
    first, *rest = raw.columns
    typed = raw.select(
        F.col(first).cast("string").alias(first),
        *[F.col(c).try_cast("double").alias(c) for c in rest],
    )
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in typed.columns])
    valid = typed.where(complete)
    rejected = typed.where(~complete).withColumn(
        "reason",
        F.concat_ws(", ", *[F.when(F.col(c).isNull(), F.lit(f"{c} missing")) for c in typed.columns]),
    )
    return Checked(valid, rejected)
