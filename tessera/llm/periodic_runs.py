"""Finding runs, where a text repeats itself with a fixed period, and keeping one period of each.

Periods are searched by octaves.  For an octave a text is cut into tiles whose
length grows with the period, each around a boundary that overlaps its
neighbours.  Tiles that could lie in a run are dealt out to all tasks and
solved by themselves: Z-functions from the boundary tell for every period of
the octave how far it holds to the right and to the left.  Spark brings the
pieces of each text and period together, and pieces that overlap by a period
or more are one run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.llm.hashing import window_hashes, without_words, word_edges, word_hashes
from tessera.session import new_output_dir, write_table

#: A run has this many words, and this many periods, at least.
LEAST_WORDS = 24
LEAST_PERIODS = 3
#: The distance of boundaries for the shortest periods: a run of ``LEAST_WORDS`` holds two.
FIRST_STEP = 8

_TILE = "struct<at:int,boundary:int,step:int,low:int,high:int,words:array<int>>"


def z_function(values: list[int], count: int) -> list[int]:
    """For each of the first ``count`` places, how many values from there on equal those from the start on."""
    n, left, right = len(values), 0, 0
    z = [n] + [0] * (min(n, count) - 1)
    for i in range(1, len(z)):
        k = min(right - i, z[i - left]) if i < right else 0
        while i + k < n and values[k] == values[i + k]:
            k += 1
        z[i] = k
        if i + k > right:
            left, right = i, i + k
    return z


def octaves(n_words: int) -> Iterator[tuple[int, int, int]]:
    """The distance of boundaries, and the first and last period, of each octave that fits into a text."""
    step, low, high = FIRST_STEP, 1, FIRST_STEP
    while n_words >= max(LEAST_WORDS, LEAST_PERIODS * low):
        yield step, low, high
        step, low, high = high, high, 2 * high


def tiles(hashes: np.ndarray) -> Iterator[dict]:
    """The tiles of a text, given as the hashes of its words, that can lie in a run.

    In a run the ``step`` words from some boundary on, and from one tile to the
    next, occur again a period later.
    """
    width, windows, codes = FIRST_STEP, window_hashes(hashes, FIRST_STEP), None
    ordered = np.sort(windows)
    if not (ordered[1:] == ordered[:-1]).any():  # most texts: a run would repeat some window
        return
    for step, low, high in octaves(len(hashes)):
        if width < step:  # windows twice as long; a chance hit does no harm
            windows, width = windows[:-width] * np.uint64(0x9E3779B97F4A7C15) + windows[width:], step
        n = len(windows)
        starts = np.arange(0, n - low, step)
        padded = np.concatenate([windows, np.zeros(high, np.uint64)])
        later = np.lib.stride_tricks.sliding_window_view(padded, high - low)[starts + low]
        for boundary in starts[(later == windows[starts, None]).any(axis=1)].tolist():
            codes = np.unique(hashes, return_inverse=True)[1].astype(np.int32) if codes is None else codes
            first = max(0, boundary - step)
            yield {"at": first, "boundary": boundary - first, "step": step, "low": low, "high": high, "words": codes[first : boundary + 4 * step]}


def solve(at: int, boundary: int, step: int, low: int, high: int, words: list[int]) -> list[tuple[int, int, int]]:
    """Period, start and end of the pieces of runs around the boundary of a tile.

    A run also holds with each multiple of its period.  These are left out: they
    start and end where it does.
    """
    right = z_function(words[boundary:], high)
    periods = [period for period in range(low, len(right)) if right[period] >= step]
    multiples: set[int] = set()
    for period in range(1, len(right) // 2 + 1) if periods else ():
        if right[period] >= period and period not in multiples:
            multiples.update(range(2 * period, period + right[period] + 1, period))
    periods = [period for period in periods if period not in multiples]
    if not periods:
        return []
    behind = words[: boundary + high - 1][::-1]
    left = z_function([*words[:boundary][::-1], -1, *behind], 2 + len(behind) - low)
    return [(period, at + boundary - left[1 + len(behind) - period], at + boundary + period + right[period]) for period in periods]


def stitch(pieces: DataFrame) -> DataFrame:
    """From ``id``, ``period``, ``start`` and ``end`` of pieces to ``id`` and the array ``runs`` of ``start``, ``length`` and ``period``."""
    along = Window.partitionBy("id", "period").orderBy("start", "end")
    apart = F.coalesce(F.col("start") > F.lag("end").over(along) - F.col("period"), F.lit(True))
    numbered = pieces.withColumn("apart", apart.cast("int")).withColumn("run", F.sum("apart").over(along))
    whole = numbered.groupBy("id", "period", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    length = F.col("end") - F.col("start")
    long_enough = whole.where(length >= F.greatest(F.lit(LEAST_WORDS), LEAST_PERIODS * F.col("period")))
    return long_enough.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("start", length.alias("length"), "period"))).alias("runs"))


def collapse_runs(docs: DataFrame) -> DataFrame:
    """One row per input row: ``text`` with one period of each run, the ``runs`` and, as ``row``, all other columns.

    ``runs`` has ``start``, ``length`` and ``period`` in words, by start and
    period.  A run is as long as it can be with its least period.  All its
    words after the first period go, unless they are no part of it.  White
    space around the kept words stays.  Null texts stay null, and like empty
    and short ones have no runs.  Equal rows are treated alike.
    """
    spark = docs.sparkSession
    whole = docs.select("text", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"))

    def hashes(text: pa.Scalar) -> np.ndarray:
        return word_hashes((text.as_py() or "").encode())

    def periodic(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for k, text in enumerate(batch["text"]):
                if found := list(tiles(hashes(text))):
                    row += 1
                    yield pa.RecordBatch.from_arrays([pa.array([row]), *batch.slice(k, 1).columns, pa.array([found], tile_lists)], ["id", "text", "row", "tiles"])

    def plain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([next(tiles(hashes(text)), None) is None for text in batch["text"]], pa.bool_()))

    def solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *numbers, words = batch["tile"].flatten()
            parts = zip(batch["id"].to_pylist(), *(column.to_pylist() for column in numbers), words)
            rows = [(row_id, *piece) for row_id, *tile, part in parts for piece in solve(*tile, part.values.to_numpy().tolist())]
            columns = zip(*rows) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["id", "period", "start", "end"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, runs in zip(batch["text"].to_pylist(), batch["runs"].to_pylist()):
                gone = np.zeros(len(word_edges(text.encode())), bool)
                for run in runs or ():
                    gone[run["start"] + run["period"] : run["start"] + run["length"]] = True
                texts.append(without_words(text, gone))
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), batch["row"], batch["runs"]], ["text", "row", "runs"])

    number = pa.int32()
    tile_lists = pa.list_(pa.struct([*((name, number) for name in ("at", "boundary", "step", "low", "high")), ("words", pa.list_(number))]))
    with_tiles = StructType().add("id", "long").add("text", "string").add("row", whole.schema["row"].dataType)
    found = write_table(whole.mapInArrow(periodic, f"{_fields(with_tiles)}, tiles array<{_TILE}>"), new_output_dir(spark, "periodic_texts"))
    dealt = found.select("id", F.explode("tiles").alias("tile")).repartition("id", "tile.at", "tile.low")
    runs = stitch(dealt.mapInArrow(solved, "id long, period long, start long, end long"))
    none = F.array().cast(runs.schema["runs"].dataType)
    joined = found.select("id", "text", "row").join(runs, "id", "left").select("text", "row", F.coalesce("runs", none).alias("runs"))
    return whole.mapInArrow(plain, whole.schema).withColumn("runs", none).unionByName(joined.mapInArrow(cut, joined.schema))


def _fields(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
