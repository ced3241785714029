"""Scoring texts by prediction by partial matching (PPM).

The model counts which byte follows each context of up to ``ORDER`` bytes.  A
byte is predicted from the longest context that knows it.  Each longer context
costs an escape, and its own bytes are excluded below it.  The score of a text
is the sum over its bytes; texts are taken in lower case (A-Z) as words between
single spaces and an end mark.

Counting runs over all training texts in Spark.  What every worker has to hold
is bounded: the trie sent out has the commonest contexts with ``MAX_NODES``
entries or fewer, and the word counts those of the ``MAX_WORDS`` commonest words
or fewer.  Bytes after other contexts are predicted from all counts, dealt out
by context, and joined, as are the counts of other words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.hashing import word_edges, word_hashes
from tessera.session import new_output_dir, write_table

ORDER = 5
MAX_NODES = 1 << 22
MAX_WORDS = 1 << 19
#: Entries predicted from in one task, and the bytes before the predicted one by which they are dealt out.
PART_NODES = 1 << 21
NEAR = 3
#: Bytes of text handled at once.
BLOCK = 1 << 21

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_END = 10
_END_WORD = 0
_WORD = ORDER + 1


def _text_blocks(texts: Iterator[pa.Scalar]) -> Iterator[tuple[int, bytes, np.ndarray]]:
    """Normalised texts in groups: how many texts, their bytes with end marks, and the end of each."""
    parts, size = [], 0
    for text in texts:
        parts.append(b" ".join((text.as_py() or "").encode().translate(_LOWER).split()) + bytes((_END,)))
        size += len(parts[-1])
        if size >= BLOCK:
            yield len(parts), b"".join(parts), np.cumsum(list(map(len, parts)))
            parts, size = [], 0
    if parts:
        yield len(parts), b"".join(parts), np.cumsum(list(map(len, parts)))


def _grams(block: bytes) -> np.ndarray:
    """Each byte with the ``ORDER`` bytes before it; the end mark stands for what lies before the first text."""
    read = np.frombuffer(bytes((_END,)) * ORDER + block, np.uint8)
    out = np.zeros(len(block), np.int64)
    for k in range(ORDER + 1):
        out = (out << 8) | read[k : k + len(block)]
    return out


def _fresh(grams: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The same with no context from the text before: a text starts after end marks only."""
    starts = np.concatenate([[0], ends[:-1]])
    mark = int.from_bytes(bytes((_END,)) * ORDER, "big")
    for k in range(ORDER):
        at = starts + k
        at = at[at < ends]
        keep = (1 << 8 * (k + 1)) - 1
        grams[at] = (grams[at] & keep) | ((mark << 8 * (k + 1)) & ((1 << 8 * (ORDER + 1)) - 1))
    return grams


def count_contexts(texts: DataFrame) -> DataFrame:
    """Counts over ``text``: a row ``level, key, n`` for each entry of the trie and each word.

    ``level`` is the length of the context, and ``key`` its bytes with the byte
    that follows.  For words ``level`` is ``ORDER + 1`` and ``key`` the hash.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n_texts, block, ends in _text_blocks(batch["text"]):
                grams, gram_counts = np.unique(_fresh(_grams(block), ends), return_counts=True)
                words, word_counts = np.unique(word_hashes(block).view(np.int64), return_counts=True)
                keys = np.concatenate([grams, words, [_END_WORD]])
                levels = np.repeat(np.array([ORDER, _WORD], np.int32), [len(grams), len(words) + 1])
                counts = np.concatenate([gram_counts, word_counts, [n_texts]])
                yield pa.RecordBatch.from_arrays([pa.array(levels), pa.array(keys), pa.array(counts)], ["level", "key", "n"])

    full = texts.select("text").mapInArrow(count, "level int, key long, n long").groupBy("level", "key").agg(F.sum("n").alias("n"))
    full = write_table(full, new_output_dir(texts.sparkSession, "context_counts"))
    shorter = F.explode(F.array(*[F.struct(F.lit(k).alias("level"), F.col("key").bitwiseAND((1 << 8 * (k + 1)) - 1).alias("key")) for k in range(ORDER)]))
    below = full.where(F.col("level") == ORDER).select(shorter.alias("node"), "n").groupBy("node").agg(F.sum("n").alias("n"))
    return full.unionByName(below.select("node.*", "n"))


def commonest(counts: DataFrame, most: int) -> Column:
    """A condition that at most ``most`` rows meet: a count of at least some power of two."""
    sizes = dict(map(tuple, counts.groupBy(F.floor(F.log2("n")).cast("int")).count().collect()))
    least, rows = max(sizes, default=0) + 1, 0
    while least > 0 and rows + sizes.get(least - 1, 0) <= most:
        least -= 1
        rows += sizes.get(least, 0)
    return F.col("n") >= 2**least


def common_contexts(nodes: DataFrame, most: int) -> tuple[DataFrame, bool]:
    """The entries of the commonest contexts, ``most`` or fewer, and whether these are all.

    A context is never commoner than its own end, so all that a kept one falls
    back on is kept, too.
    """
    context = F.shiftright("key", 8)
    totals = nodes.groupBy("level", context.alias("context")).agg(F.sum("n").alias("total"), F.count("*").alias("entries"))
    sizes = dict(map(tuple, totals.groupBy(F.floor(F.log2("total")).cast("int")).agg(F.sum("entries")).collect()))
    least, entries = max(sizes, default=0) + 1, 0
    while least > 0 and entries + sizes.get(least - 1, 0) <= most:
        least -= 1
        entries += sizes.get(least, 0)
    if least == 0:
        return nodes, True
    kept = totals.where(F.col("total") >= 2**least).select(F.col("level").alias("of"), "context")
    return nodes.join(kept, (F.col("level") == F.col("of")) & (context == F.col("context")), "left_semi"), False


def _found(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted key stands among the sorted ``keys``, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class Trie:
    """Log probabilities of bytes, from sorted keys and counts for each length of context."""

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray]]):
        self.levels = levels
        self.contexts, self.predicted, self.escaped = [], [], []
        for k, (keys, counts) in enumerate(levels):
            first = np.flatnonzero(np.diff(keys >> 8, prepend=-1)) if len(keys) else np.empty(0, np.int64)
            sums = lambda x: np.add.reduceat(x, first) if len(first) else np.empty(0, np.int64)
            self.contexts.append(keys[first] >> 8)
            self.escaped.append((sums(counts), sums(np.ones_like(counts))))
        # A longer context has escaped before a shorter one is asked, and its bytes are out.
        self.excluded = [(np.zeros_like(c), np.zeros_like(c)) for c in self.contexts]
        for k in range(1, len(levels)):
            keys, _ = levels[k]
            at, there = _found(levels[k - 1][0], keys & ((1 << 8 * k) - 1))
            below = np.where(there, levels[k - 1][1][at] if len(levels[k - 1][1]) else 0, 0)
            first = np.flatnonzero(np.diff(keys >> 8, prepend=-1)) if len(keys) else np.empty(0, np.int64)
            if len(first):
                self.excluded[k] = (np.add.reduceat(below, first), np.add.reduceat(there.astype(np.int64), first))
        self._quick()

    def _quick(self) -> None:
        """The answers for whole contexts, in a table that is read at a hash of the key."""
        keys = self.levels[-1][0]
        self.shift = np.uint64(64 - max(10, int(len(keys)).bit_length() + 1))
        size = 1 << int(np.uint64(64) - self.shift)
        self.slot_keys, self.slot_values = np.full(size, -1, np.int64), np.zeros(size, np.float32)
        slots = self._slots(keys)
        self.slot_keys[slots] = keys
        held = self.slot_keys[slots] == keys
        self.slot_values[slots[held]] = self._predict(keys[held])

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def log10(self, grams: np.ndarray) -> np.ndarray:
        """The log probability of each byte after its context."""
        slots = self._slots(grams)
        out = self.slot_values[slots].astype(np.float64)
        rest = np.flatnonzero(self.slot_keys[slots] != grams)
        out[rest] = self._predict(grams[rest])
        return out

    def _predict(self, grams: np.ndarray) -> np.ndarray:
        out = np.zeros(len(grams))
        left = np.arange(len(grams))
        gone = gone_kinds = np.zeros(len(grams), np.int64)  # counts and bytes that longer contexts exclude
        for k in reversed(range(len(self.levels))):
            keys, counts = self.levels[k]
            asked = grams[left] & ((1 << 8 * (k + 1)) - 1)
            at, known = _found(self.contexts[k], asked >> 8)
            totals, kinds = self.escaped[k]
            total = np.where(known, totals[at], 0) - gone if len(totals) else np.zeros(len(left), np.int64)
            kind = np.where(known, kinds[at], 0) - gone_kinds if len(kinds) else np.zeros(len(left), np.int64)
            there = np.zeros(len(left), bool)
            there_at, there[:] = _found(keys, asked)
            hit = np.flatnonzero(there)
            out[left[hit]] += np.log10(counts[there_at[hit]] / (total[hit] + kind[hit]))
            miss = np.flatnonzero(~there)
            open_ = miss[kind[miss] > 0]
            out[left[open_]] += np.log10(kind[open_] / (total[open_] + kind[open_]))
            sums, kinds_out = self.excluded[k]
            gone = np.where(known, sums[at], 0)[miss] if len(sums) else np.zeros(len(miss), np.int64)
            gone_kinds = np.where(known, kinds_out[at], 0)[miss] if len(sums) else np.zeros(len(miss), np.int64)
            seen = np.where(known, kinds[at], 0)[miss] if len(kinds) else np.zeros(len(miss), np.int64)
            left = left[miss]
        out[left] -= np.log10(np.maximum(256 - seen, 1))
        return out


def _levels(level: np.ndarray, key: np.ndarray, n: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Sorted keys and their counts for each level, words included."""
    order = np.lexsort((key, level))
    level, key, n = level[order], key[order], n[order]
    return [(key[level == k], n[level == k]) for k in range(_WORD + 1)]


def predict_all(grams: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(gram, log10)``: the log probability of each distinct ``gram`` by all ``nodes``.

    Grams and entries meet by the ``NEAR`` bytes before the predicted one.
    Entries of shorter contexts are bounded by the alphabet and go to all.
    """
    spark = grams.sparkSession
    short = nodes.where(F.col("level") < NEAR).toArrow()
    shared = spark.sparkContext.broadcast([short[c].to_numpy() for c in ("level", "key", "n")])
    near = lambda key: F.shiftright(key, 8).bitwiseAND((1 << 8 * NEAR) - 1)
    parts = F.lit(1 + nodes.count() // PART_NODES)
    group = lambda key: F.pmod(F.xxhash64(near(key)), parts).alias("part")

    def predict(asked: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        columns = [np.concatenate([a, known[c].to_numpy()]) for a, c in zip(shared.value, ("level", "key", "n"))]
        wanted = asked["gram"].to_numpy()
        return pd.DataFrame({"gram": wanted, "log10": Trie(_levels(*columns)[:_WORD]).log10(wanted) if len(wanted) else np.empty(0)})

    asked = grams.select("gram", group("gram")).groupBy("part")
    known = nodes.where(F.col("level") >= NEAR).select("level", "key", "n", group("key")).groupBy("part")
    return asked.cogroup(known).applyInPandas(predict, "gram long, log10 double")


def score_documents(docs: DataFrame, held_out: Column, max_nodes: int = MAX_NODES) -> DataFrame:
    """Scores ``docs`` (``doc_id``, ``text``) by a model of those where ``held_out`` is not true.

    One row per input row: ``doc_id``, ``held_out``, ``n_tokens`` (words and one
    end), ``n_known`` (tokens that the training texts have), ``train_tokens``,
    ``base_score`` (by smoothed word frequencies) and ``score`` (by the model),
    both as log10 of the text's probability.  Null texts are empty.  Without
    training texts every byte is equally likely.  ``max_nodes`` bounds what is
    sent to all workers, and changes no score.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    counts = write_table(count_contexts(docs.where("NOT held_out")), new_output_dir(spark, "ppm_model"))
    nodes, words = counts.where(F.col("level") <= ORDER), counts.where(F.col("level") == _WORD)
    n_words, n_kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    is_common = commonest(words, MAX_WORDS)

    def sorted_arrays(table: DataFrame) -> list[tuple[np.ndarray, np.ndarray]]:
        rows = table.toArrow()
        return _levels(*(rows[c].to_numpy() for c in ("level", "key", "n")))

    kept, complete = common_contexts(nodes, max_nodes)
    model = spark.sparkContext.broadcast((sorted_arrays(kept)[:_WORD], sorted_arrays(words.where(is_common))[_WORD]))

    def word_score(n: np.ndarray | float):
        return np.log10((n + 0.5) / (n_words + 0.5 * (n_kinds + 1)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each text, and one for each of its words whose count is not at hand."""
        levels, (keys, key_counts) = model.value
        trie, row, part = Trie(levels), 0, TaskContext.get().partitionId() << 40
        for batch in batches:
            done = 0
            for n_texts, block, ends in _text_blocks(batch["text"]):
                starts = np.concatenate([[0], ends[:-1]])
                grams = _fresh(_grams(block), ends)
                by_byte = trie.log10(grams)
                far, far_text, times = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
                if not complete:
                    at = np.flatnonzero(~_found(trie.contexts[ORDER], grams >> 8)[1])
                    by_byte[at] = 0
                    (far_text, far), times = np.unique(np.stack([np.searchsorted(ends, at, side="right"), grams[at]]), axis=1, return_counts=True)
                scores = np.add.reduceat(by_byte, starts)
                hashes = word_hashes(block).view(np.int64)
                text_of = np.searchsorted(ends, word_edges(block)[:, 1], side="right")
                hashes, text_of = np.append(hashes, np.full(n_texts, _END_WORD)), np.append(text_of, np.arange(n_texts))
                at, there = _found(keys, hashes)
                known = np.bincount(text_of[there], minlength=n_texts)
                base = np.bincount(text_of[there], word_score(key_counts[at[there]]), minlength=n_texts)
                rare, rare_text = hashes[~there], text_of[~there]
                rows, more = part + row + np.arange(n_texts), len(rare) + len(far)
                empty = lambda n, kind: pa.nulls(n, kind)
                padded = lambda values, kind: pa.array(np.append(values, np.zeros(more, kind)))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate([rows, rows[rare_text], rows[far_text]])),
                    pa.concat_arrays([batch["doc_id"].slice(done, n_texts), empty(more, pa.int64())]),
                    pa.concat_arrays([batch["held_out"].slice(done, n_texts), empty(more, pa.bool_())]),
                    pa.concat_arrays([empty(n_texts, pa.int64()), pa.array(rare), empty(len(far), pa.int64())]),
                    pa.concat_arrays([empty(n_texts + len(rare), pa.int64()), pa.array(far)]),
                    pa.array(np.append(np.zeros(n_texts + len(rare), np.int64), times)),
                    padded(np.bincount(text_of, minlength=n_texts), np.int64), padded(known, np.int64), padded(base, float), padded(scores, float)],
                    ["row", "doc_id", "held_out", "word", "gram", "times", "n_tokens", "n_known", "base", "score"])
                row, done = row + n_texts, done + n_texts

    scored = docs.mapInArrow(score, "row long, doc_id long, held_out boolean, word long, gram long, times long, n_tokens long, n_known long, base double, score double")
    if not complete:
        scored = write_table(scored, new_output_dir(spark, "scored_texts"))
        far = predict_all(scored.select("gram").where("gram IS NOT NULL").distinct(), nodes)
        scored = scored.join(far, "gram", "left").withColumn("score", F.col("score") + F.col("times") * F.coalesce("log10", F.lit(0.0)))
    rest = words.where(~is_common).select(F.col("key").alias("word"), "n")
    joined = scored.join(rest, "word", "left")
    own = F.when(F.col("word").isNotNull(), F.log10((F.coalesce("n", F.lit(0)) + 0.5) / (n_words + 0.5 * (n_kinds + 1)))).otherwise(F.col("base"))
    return joined.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"), F.sum("n_tokens").alias("n_tokens"),
        (F.sum("n_known") + F.count("n")).alias("n_known"), F.sum(own).alias("base_score"), F.sum("score").alias("score"),
    ).select("doc_id", "held_out", "n_tokens", "n_known", F.lit(n_words).cast("long").alias("train_tokens"), "base_score", "score")
