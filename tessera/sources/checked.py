"""The result of validating a raw table."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Checked(NamedTuple):
    """Rows that passed validation and the quarantined rest."""

    valid: DataFrame
    rejected: DataFrame

    def counts(self, *by: str) -> DataFrame:
        """Number of valid and rejected rows, optionally per grouping column.

        One aggregate over the union of both, each of which reads the input.
        """
        tagged = self.valid.select(*by, F.lit("valid").alias("status")).unionByName(
            self.rejected.select(*by, F.lit("rejected").alias("status"))
        )
        return tagged.groupBy(*by, "status").count()
