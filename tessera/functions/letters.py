"""Letter multisets of words, as sorted strings and as count maps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lowered_code_points(word: Column | str) -> Column:
    """The code points of ``word``, each lower-cased on its own."""
    w = F.col(word) if isinstance(word, str) else word
    lowered = F.array_join(F.transform(F.split(w, ""), lambda c: F.lower(c)), "")
    return F.filter(F.split(lowered, ""), lambda c: c != "")


def signature(word: Column | str) -> Column:
    """Lower-cased code points sorted ascending and joined; non-letters stay.

    ``'Mora'``, ``'roam'`` and ``'Amor-'`` give ``'amor'``, ``'amor'`` and ``'-amor'``.
    """
    return F.array_join(F.array_sort(lowered_code_points(word)), "")


def letter_counts(chars: Column) -> Column:
    """``map<string, int>`` of how often each element of ``chars`` occurs."""
    distinct = F.array_distinct(chars)
    return F.map_from_arrays(
        distinct, F.transform(distinct, lambda c: F.size(F.filter(chars, lambda x: x == c)))
    )
