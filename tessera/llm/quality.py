"""Quality rules: a table of thresholds compiled into one projection.

Every measure is a ratio or count over one document, computed by built-in
functions.  A document fails when any measure leaves its range.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.exprs import SPACE, let, words

SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

#: The commonest function words of English, French, German and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "a", "is", "that", "for", "with",
    "le", "la", "les", "de", "des", "et", "un", "une", "que", "du",
    "der", "die", "das", "und", "den", "von", "zu", "ist", "mit", "ein",
    "el", "los", "las", "y", "en", "que", "del", "por", "para", "se",
)


@dataclass(frozen=True)
class Threshold:
    """The range of a measure within which a document is good."""

    measure: str
    least: float | None = None
    most: float | None = None


THRESHOLDS = (
    Threshold("mean_word_chars", least=2, most=20),
    Threshold("symbols_per_word", most=0.2),
    Threshold("stop_word_ratio", least=0.02),
    Threshold("dup_line_ratio", most=0.5),
)


def repeated_words(ws: Column, width: int = WINDOW) -> Column:
    """Words lying in a window of ``width`` words that the same text holds twice or more."""

    def covered(starts: Column) -> Column:
        gaps = F.transform(starts, lambda s, i: F.when(i == 0, width).otherwise(F.least(F.lit(width), s - starts[i - 1])))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)

    def repeated_starts(ordered: Column) -> Column:
        same = lambda i, j: F.get(ordered, i)["hash"].eqNullSafe(F.get(ordered, j)["hash"])
        twice = F.filter(ordered, lambda w, i: same(i, i - 1) | same(i, i + 1))
        return F.sort_array(F.transform(twice, lambda w: w["at"]))

    def count(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(
            let(ordered, lambda o: let(repeated_starts(o), covered))
        )

    starts = F.slice(ws, F.lit(1), F.greatest(F.size(ws) - (width - 1), F.lit(0)))
    return let(F.transform(starts, lambda w, i: F.xxhash64(F.slice(ws, i + 1, F.lit(width)))), count)


def quality(text: Column, thresholds: tuple[Threshold, ...] = THRESHOLDS) -> Column:
    """A struct of the counts, the measures and the verdict on ``text``.

    ``base_failed`` marks texts that are too short or repeat themselves;
    ``kept`` is false for these and for any text that leaves a threshold's range.
    Null and empty texts have no words and fail.
    """
    body = F.coalesce(text, F.lit(""))

    def counts(ws: Column) -> Column:
        lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
        stops = F.filter(ws, lambda w: F.lower(w).isin(*dict.fromkeys(STOP_WORDS)))
        return F.struct(
            F.size(ws).cast("long").alias("n_words"),
            (F.length(body) - F.regexp_count(body, F.lit(SPACE))).cast("long").alias("word_chars"),
            F.regexp_count(body, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.struct(F.size(x).alias("all"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup"))).alias("lines"),
            repeated_words(ws).alias("n_repeat_words"),
            F.size(stops).alias("n_stop_words"),
        )

    def verdict(c: Column) -> Column:
        n = F.greatest(c["n_words"], F.lit(1))
        measures = {
            "mean_word_chars": c["word_chars"] / n,
            "symbols_per_word": c["n_symbols"] / n,
            "stop_word_ratio": (c["n_stop_words"] + 1) / n,  # one more, as short texts may lack them by chance
            "dup_line_ratio": c["lines"]["dup"] / F.greatest(c["lines"]["all"], F.lit(1)),
        }
        failed = (c["n_words"] < MIN_WORDS) | (100 * c["n_repeat_words"] > MAX_REPEAT_PERCENT * c["n_words"])
        within = [measures[t.measure] >= t.least for t in thresholds if t.least is not None]
        within += [measures[t.measure] <= t.most for t in thresholds if t.most is not None]
        return F.struct(
            c["n_words"].alias("n_words"),
            c["word_chars"].alias("word_chars"),
            c["n_symbols"].alias("n_symbols"),
            c["lines"]["dup"].cast("long").alias("n_dup_lines"),
            c["n_repeat_words"].alias("n_repeat_words"),
            failed.alias("base_failed"),
            reduce(lambda a, b: a & b, within, ~failed).alias("kept"),
            *[m.alias(name) for name, m in measures.items()],
        )

    return let(words(text), lambda ws: let(counts(ws), verdict))


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id, the counts, the measures and the verdict."""
    judged = docs.select(F.col(id_col), quality(F.col(text_col)).alias("judged"))
    return judged.select(id_col, "judged.*")


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The input rows whose text passes, with all their columns."""
    return docs.where(quality(F.col(text_col))["kept"])
