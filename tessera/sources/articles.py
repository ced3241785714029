"""Article dump lines: ``<page> <title>TITLE</title><text>TEXT</text>  </page>``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.sources.checked import Checked

# Layout of a dump line: a fixed-width prefix before the title, the separator
# between title and text, and a fixed-width suffix after the text.
PREFIX_LEN = 14
SUFFIX_LEN = 16
SEPARATOR = "</title><text>"


def parse_articles(
    lines: DataFrame,
    prefix_len: int = PREFIX_LEN,
    suffix_len: int = SUFFIX_LEN,
    separator: str = SEPARATOR,
) -> Checked:
    """Split ``(line_no, line)`` rows into ``(line_no, title, text)``.

    A line is valid when its first separator starts at code point
    ``prefix_len`` or later and ends at least ``suffix_len`` code points before
    the end.  Nothing is trimmed; an empty title is valid; repeated lines stay
    separate articles.  Everything else, null lines included, is quarantined
    with its ``line_no``.  All positions count code points.
    """
    sep_at = F.instr(F.col("line"), separator) - F.lit(1)  # 0-based, -1 if absent
    n = F.length("line")
    sep_len = len(separator)
    ok: Column = (
        F.col("line").isNotNull()
        & (sep_at >= prefix_len)
        & (sep_at + sep_len <= n - suffix_len)
    )
    staged = lines.select("line_no", "line", sep_at.alias("_sep"), ok.alias("_ok"))
    valid = staged.where("_ok").select(
        "line_no",
        F.substring("line", prefix_len + 1, F.col("_sep") - prefix_len).alias("title"),
        F.expr(
            f"substring(line, _sep + {sep_len + 1}, length(line) - {suffix_len} - _sep - {sep_len})"
        ).alias("text"),
    )
    rejected = staged.where(~F.coalesce(F.col("_ok"), F.lit(False))).select(
        "line_no",
        "line",
        F.when(F.col("line").isNull(), "null line")
        .when(F.col("_sep") < 0, "no separator")
        .otherwise("separator outside the layout")
        .alias("reason"),
    )
    return Checked(valid, rejected)
