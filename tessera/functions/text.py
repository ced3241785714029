"""Tokenising text the way the ranking jobs define a mention."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def space_tokens(text: Column | str) -> Column:
    """Tokens of ``text`` split on the space character U+0020 alone.

    Punctuation, tabs and newlines stay inside tokens, and case is kept, so
    ``Java,`` and ``java`` are not ``Java``.
    """
    return F.split(text, " ")


def mentions(text: Column | str, term: str) -> Column:
    """True when ``text`` has a space-separated token exactly equal to ``term``."""
    return F.array_contains(space_tokens(text), F.lit(term))


def code_points(text: Column | str) -> Column:
    """The code points of ``text`` as one-character strings (no empty element
    for empty text)."""
    return F.split(text, "")
