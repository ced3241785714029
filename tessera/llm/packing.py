"""Packing documents into training sequences that all have the same mixture of sources.

Each source is a queue of tokens.  Deficit round-robin serves the queues: in
every round a queue gains credit in proportion to its share, and sends a token
whenever it has credit for a whole one.  Credit that is left is carried into
the next rounds, sequences and partitions.  Sequences are cut from this stream,
so each holds the target proportions to within a few tokens and none is padded.

How much a queue has sent after some rounds follows from its share alone.  So
every task places its own documents, and only sums for each source are shared.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.word_ids import parts, text_encoder
from tessera.session import new_output_dir, write_table

SEQUENCE = 4096
#: Sources with a queue of their own; the smallest of more sources share one.
MAX_QUEUES = 1000

_CODED = "doc_id long, source string, part int, before long, n_tokens long, ids binary"
_PIECES = "doc_id long, source string, start long, doc_tokens long, sequence_id long, offset long, ids binary"


class RoundRobin:
    """Where the tokens of queues of the sizes ``totals`` land, if each has its share of every sequence."""

    def __init__(self, totals: list[int], shares: list[float], length: int = SEQUENCE):
        self.totals = np.array(totals, np.int64)[:, None]
        self.credit = (np.array(shares, float) / max(shares, default=1))[:, None]
        self.length, self.full = length, int(self.totals.sum()) // length
        rest = int(self.totals.sum()) % length
        # What is left at the end goes into sequences whose lengths are powers of two.
        self.tail = np.cumsum([0, *(1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1)])
        self.last = int(np.max(self.totals / self.credit, initial=0)) + 2

    def sent(self, rounds: np.ndarray) -> np.ndarray:
        """The tokens each queue has sent after so many rounds."""
        return np.minimum(self.totals, np.floor(self.credit * rounds).astype(np.int64))

    def dealt(self, tokens: np.ndarray) -> np.ndarray:
        """The tokens that each queue has among the first so many of all."""
        low, high = np.zeros(len(tokens), np.int64), np.full(len(tokens), self.last)
        while (high - low > 1).any():
            middle = (low + high) // 2
            over = self.sent(middle).sum(axis=0) > tokens
            low, high = np.where(over, low, middle), np.where(over, middle, high)
        before = self.sent(low)
        sends = self.sent(low + 1) - before
        return before + sends * (np.cumsum(sends, axis=0) <= tokens - before.sum(axis=0))

    def place(self, queue: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The place among all tokens of token ``at`` of each ``queue``."""
        credit = self.credit[queue, 0]
        turn = np.ceil((at + 1) / credit).astype(np.int64)
        turn -= np.floor(credit * (turn - 1)) > at
        turn += np.floor(credit * turn) <= at
        before = self.sent(turn - 1)
        sends = np.cumsum(self.sent(turn) - before, axis=0)
        return before.sum(axis=0) + sends[queue, np.arange(len(at))] - 1

    def sequence(self, place: np.ndarray) -> np.ndarray:
        """The sequence of each place."""
        past = place - self.full * self.length
        return np.where(past < 0, place // self.length, self.full + np.searchsorted(self.tail, past, side="right") - 1)

    def first(self, sequence: np.ndarray) -> np.ndarray:
        """The first place of each sequence."""
        return np.minimum(sequence, self.full) * self.length + self.tail[np.clip(sequence - self.full, 0, len(self.tail) - 1)]

    def cut(self, queue: np.ndarray, at: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, ...]:
        """Cuts stretches of queues where sequences end: for each piece its stretch, start in it, sequence and offset there."""
        found = []
        first, last = self.sequence(self.place(queue, at)), self.sequence(self.place(queue, at + size - 1))
        for q in np.unique(queue):
            rows = np.flatnonzero(queue == q)
            n = last[rows] - first[rows] + 2
            held = np.unique(np.repeat(first[rows] - (np.cumsum(n) - n), n) + np.arange(n.sum()))
            dealt = self.dealt(self.first(held))
            edges = dealt[q]
            low, high = np.searchsorted(edges, at[rows], side="right"), np.searchsorted(edges, at[rows] + size[rows])
            n = 1 + high - low
            inner = np.repeat(low - (np.cumsum(n) - n), n) + np.arange(n.sum()) - 1  # the edge before each piece
            row = np.repeat(rows, n)
            start = np.maximum(edges[inner], at[row])
            keep = np.append(start[1:] > start[:-1], True) | np.append(row[1:] != row[:-1], True)
            row, start = row[keep], start[keep]
            window = np.searchsorted(edges, start, side="right") - 1
            before = (dealt[:q, window + 1] - dealt[:q, window]).sum(axis=0)
            found.append((row, start - at[row], held[window], before + start - edges[window]))
        row, start, sequence, offset = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((start, row))
        return row[order], start[order], sequence[order], offset[order]


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, shares: Mapping[str | None, float] | None = None, length: int = SEQUENCE) -> DataFrame:
    """Packs ``docs`` (``doc_id``, ``source``, ``text``) into sequences of ``length`` tokens.

    One row for each piece of a document: ``start`` (its place in the document),
    ``doc_tokens`` (of the whole document), ``sequence_id``, ``offset`` (its
    place there) and ``ids`` (little-endian, 32 bits each).  ``end_id`` follows
    each document; null and empty texts have only this.  ``shares`` are the
    proportions that every sequence should have; sources that are not named
    have the least share named.  A source that runs dry leaves its part to the
    others.  By default sources have the shares that they have of all tokens.
    Null is a source like any other; equal rows are packed each for itself.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, sent = text_encoder(shared.value), TaskContext.get().partitionId(), {}
        for batch in (part for batch in batches for part in parts(batch)):
            coded, sizes = encoder.encode(batch["text"])
            coded = np.insert(coded.astype("<u4"), np.cumsum(sizes), end_id)
            sizes += 1
            before = []
            for source, size in zip(batch["source"].to_pylist(), sizes.tolist()):
                before.append(sent.get(source, 0))
                sent[source] = before[-1] + size
            bounds = pa.py_buffer(np.append(0, 4 * np.cumsum(sizes)).astype(np.int32))
            ids = pa.Array.from_buffers(pa.binary(), len(batch), [None, bounds, pa.py_buffer(coded)])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["source"], pa.array(np.full(len(batch), part, np.int32)), pa.array(before, pa.int64()),
                                              pa.array(sizes), ids], ["doc_id", "source", "part", "before", "n_tokens", "ids"])

    coded = write_table(docs.select("doc_id", "source", "text").mapInArrow(encode, _CODED), new_output_dir(spark, "coded"))
    sizes = write_table(coded.groupBy("source", "part").agg(F.sum("n_tokens").alias("n")), new_output_dir(spark, "queue_sizes"))
    by_source = sizes.groupBy("source").agg(F.sum("n").alias("n"))
    own = [(r["source"], r["n"]) for r in by_source.orderBy(F.desc("n"), "source").limit(MAX_QUEUES).collect()]
    rest = (sizes.agg(F.sum("n")).first()[0] or 0) - sum(n for _, n in own)
    totals = [n for _, n in own] + [rest] * (rest > 0)
    least = min(shares.values()) if shares else None
    robin = RoundRobin(totals, [shares.get(s, least) for s, _ in own] + [least] * (rest > 0) if shares else totals, length)

    # A queue holds its sources part by part.
    queues = spark.createDataFrame([(s, q) for q, (s, _) in enumerate(own)], "name string, queue int")
    queued = sizes.join(F.broadcast(queues), F.col("source").eqNullSafe(F.col("name")), "left").withColumn("queue", F.coalesce("queue", F.lit(len(own))))
    earlier = Window.partitionBy("queue").orderBy("source", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = queued.select(F.col("source").alias("of"), F.col("part").alias("in"), "queue", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    starts = write_table(starts, new_output_dir(spark, "queue_starts"))  # so that Spark knows its size

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            sizes = batch["n_tokens"].to_numpy()
            row, start, sequence, offset = robin.cut(batch["queue"].to_numpy(), batch["at"].to_numpy(), sizes)
            # The pieces lie in the order of the documents, so they are other bounds of the same bytes.
            ids = np.frombuffer(b"".join(x.as_buffer() for x in batch["ids"]), np.uint8)
            bounds = np.append(4 * ((np.cumsum(sizes) - sizes)[row] + start), len(ids)).astype(np.int32)
            pieces = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(bounds), pa.py_buffer(ids)])
            of = pa.array(row)
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(of), batch["source"].take(of), pa.array(start), batch["n_tokens"].take(of),
                                              pa.array(sequence), pa.array(offset), pieces],
                                             ["doc_id", "source", "start", "doc_tokens", "sequence_id", "offset", "ids"])

    placed = coded.join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("in")))
    return placed.select("doc_id", "source", "n_tokens", "queue", (F.col("first") + F.col("before")).alias("at"), "ids").mapInArrow(cut, _PIECES)


def sequences(pieces: DataFrame) -> DataFrame:
    """The sequences that ``pieces`` make up: ``sequence_id``, ``ids`` and ``ends``, where each piece ends, to keep documents apart."""
    part = F.struct("offset", "ids")
    whole = pieces.groupBy("sequence_id").agg(F.array_sort(F.collect_list(part)).alias("parts"))
    ends = F.transform("parts", lambda p: (p["offset"] + F.length(p["ids"]) / 4).cast("int"))
    ids = F.aggregate("parts", F.lit(b""), lambda all_, p: F.concat(all_, p["ids"]))
    return whole.select("sequence_id", ids.alias("ids"), ends.alias("ends"))
