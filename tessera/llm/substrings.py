"""Removing passages that an earlier document has already.

Every window of ``WIDTH`` words is hashed.  Two equal windows pick the same few
words inside them as their mark, so only windows with a mark that several
documents share can repeat.  Spark counts the marks first and then hashes only
those windows, which keeps the shuffle far smaller than the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.llm.hashing import sliding_min, window_hashes, without_words, word_edges, word_hashes
from tessera.session import new_output_dir, write_table

WIDTH = 50
MARK_WORDS = 8


def _windows(text: str | None, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The words' hashes, and the mark of each window: the least hash of ``MARK_WORDS`` words inside it."""
    hashes = word_hashes((text or "").encode())
    if len(hashes) < width:
        return hashes, np.empty(0, np.int64)
    size = min(MARK_WORDS, width)
    return hashes, sliding_min(window_hashes(hashes, size), width - size + 1).view(np.int64)


def _without(text: str, starts: np.ndarray, width: int) -> tuple[str, int, int]:
    """``text`` without the words of the windows at ``starts``; its words before, and how many are gone."""
    n_words = len(word_edges(text.encode()))
    change = np.zeros(n_words + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + width, -1)
    gone = np.cumsum(change[:-1]) > 0
    return without_words(text, gone), n_words, int(gone.sum())


def remove_repeats(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """One row per input row: ``text`` without repeated passages, ``n_words``, ``n_removed`` and, as ``row``, all other columns.

    A word goes if it lies in a window of ``width`` words that also starts in a
    document with a smaller ``doc_id``.  Windows are those of the input, so a
    passage stays whole in the first document that has it.  White space around
    the kept words stays.  Null texts stay null and have no words.  Documents
    without an id, or with equal ids, remove nothing from each other; equal ids
    with different texts are cut each at its own places.
    """
    spark = docs.sparkSession
    digest = F.xxhash64("text").alias("digest")
    whole = docs.select("doc_id", "text", digest, F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"))
    docs = docs.select("doc_id", "text", digest)

    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(_windows(text.as_py(), width)[1]) for text in batch["text"]]
            rows = np.repeat(np.arange(len(found)), list(map(len, found)))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), batch["doc_id"].take(pa.array(rows))], ["mark", "doc_id"])

    def repeatable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, digest, text, shared in zip(batch["doc_id"].to_pylist(), batch["digest"].to_pylist(), batch["text"], batch["marks"]):
                hashes, own = _windows(text.as_py(), width)
                at = np.flatnonzero(np.isin(own, shared.values.to_numpy()))
                found = window_hashes(hashes, width)[at].view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(np.full(len(at), doc_id)), pa.array(np.full(len(at), digest)), pa.array(at, pa.int32())],
                                                 ["window", "doc_id", "digest", "at"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, starts in zip(batch["text"], batch["starts"]):
                if starts.values is None:
                    rows.append((text.as_py(), len(word_edges((text.as_py() or "").encode())), 0))
                else:
                    rows.append(_without(text.as_py(), starts.values.to_numpy().astype(np.int64), width))
            texts, words, gone = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), pa.array(words, pa.int64()), pa.array(gone, pa.int64()), batch["row"]],
                                             ["text", "n_words", "n_removed", "row"])

    held = docs.where("doc_id IS NOT NULL")
    marked = write_table(held.mapInArrow(marks, "mark long, doc_id long"), new_output_dir(spark, "passage_marks"))
    shared = marked.groupBy("mark").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("mark")
    by_doc = marked.join(shared, "mark").groupBy("doc_id").agg(F.collect_set("mark").alias("marks"))
    windows = write_table(held.join(by_doc, "doc_id").mapInArrow(repeatable, "window long, doc_id long, digest long, at int"), new_output_dir(spark, "windows"))
    first = windows.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    repeated = windows.join(first, "window").where("doc_id > first").groupBy("doc_id", "digest").agg(F.collect_set("at").alias("starts"))
    out = StructType().add("text", "string").add("n_words", "long").add("n_removed", "long").add(whole.schema["row"])
    return whole.join(repeated, ["doc_id", "digest"], "left").mapInArrow(cut, out)


def cut_repeats(docs: DataFrame) -> DataFrame:
    """The input rows with all their columns, without repeated passages in ``text``; ``n_chars``, if there, is counted anew."""
    kept = remove_repeats(docs)
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return kept.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])
