"""Chat transcripts turned so that each participant is the assistant once.

For every participant of a dialogue the whole dialogue is written out with that
speaker as ``assistant`` and the others as named users.  The spans that the
assistant speaks are listed, so that training can leave out the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.exprs import let

#: Turns written out in one row. Longer dialogues go on in the next part.
TURNS_PER_PART = 256


def _segment(turn: Column, speaker: Column) -> Column:
    """A turn as seen with ``speaker`` as the assistant: its head, its body and whether it is learned."""
    own = turn["role"].eqNullSafe(speaker)
    name = F.regexp_replace(F.coalesce(turn["role"], F.lit("unknown")), r"[\s<>|]+", "_")
    who = F.when(own, "assistant").when(turn["role"] == "system", "system").otherwise(F.concat(F.lit("user name="), name))
    said = F.replace(F.coalesce(turn["text"], F.lit("")), F.lit("<|"), F.lit("< |"))
    return F.struct(
        F.concat(F.lit("<|im_start|>"), who, F.lit("\n")).alias("head"),
        F.concat(said, F.lit("<|im_end|>")).alias("body"),
        own.alias("learned"),
    )


def _written(segments: Column) -> Column:
    """The joined text, and the start and end of each learned body in it."""
    size = F.transform(segments, lambda s: F.length(s["head"]) + F.length(s["body"]) + 1)
    ends = let(size, lambda n: F.transform(n, lambda _, i: F.aggregate(F.slice(n, F.lit(1), i + 1), F.lit(0), lambda a, b: a + b) - 1))
    spans = F.transform(F.arrays_zip(segments.alias("segment"), ends.alias("end")), lambda x: F.struct(
        (x["end"] - F.length(x["segment"]["body"])).alias("start"), x["end"].alias("end"), x["segment"]["learned"].alias("learned")))
    return F.struct(
        F.array_join(F.transform(segments, lambda s: F.concat(s["head"], s["body"], F.lit("\n"))), "").alias("text"),
        F.transform(F.filter(spans, lambda s: s["learned"]), lambda s: F.struct(s["start"], s["end"])).alias("learned"),
    )


def rotate_perspectives(turns: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """One row per dialogue, participant and part, from ``conv_id, turn, role, text``.

    Returns ``conv_id``, ``speaker``, ``part`` (0 unless the dialogue has more
    than ``turns_per_part`` turns), ``n_turns``, ``text`` and ``learned``, the
    character spans of the speaker's own words with their end marks.

    Turns go by number, then by role and text; rows that are repeated count
    once.  ``system`` is no participant and keeps its role.  Turns without a
    role are said by the user ``unknown``, who is no participant either.  Turns
    without a number come first.  Null texts are empty.  ``<|`` inside a text
    is written ``< |``, so that no speaker can open or close a turn.  A
    dialogue without participants has no row.
    """
    turns = turns.select("conv_id", "turn", "role", "text")
    part = F.coalesce(F.floor(F.col("turn") / turns_per_part), F.lit(0)).alias("part")
    parts = turns.groupBy("conv_id", part).agg(F.sort_array(F.collect_set(F.struct("turn", "role", "text"))).alias("turns"))
    speakers = (
        turns.where(F.col("role") != "system")
        .select(F.col("conv_id").alias("speaker_conv_id"), F.col("role").alias("speaker")).distinct()
    )
    seen = parts.join(speakers, F.col("conv_id").eqNullSafe(F.col("speaker_conv_id")))
    written = let(F.transform("turns", lambda t: _segment(t, F.col("speaker"))), _written)
    return seen.select("conv_id", "speaker", "part", F.size("turns").alias("n_turns"), written.alias("written")).select(
        "conv_id", "speaker", "part", "n_turns", "written.*")
