"""Finding benchmark items inside documents.

A document's windows are compared with the items of their own length.  Only
windows that share a shingle (a run of five words) with such an item can be
similar.  Their SimHash fingerprints find the items within ``RADIUS`` bits
through a multi-index: of ``RADIUS + 1`` blocks of bits, at least one is equal.
Each pair so found is then measured exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.hashing import plain, window_hashes, word_hashes

SHINGLE = 5
SIMILARITY = 0.8
RADIUS = 15
#: Words of items that are sent to the workers at once. More items take more passes over the documents.
ITEM_WORDS = 2_000_000
#: Words of a document that are fingerprinted at once.
STRETCH = 1 << 14


def fingerprints(words: np.ndarray, size: int) -> np.ndarray:
    """The SimHash of each window of ``size`` words: for each bit, what most of its words have."""
    bits = np.unpackbits(words.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32)
    sums = np.vstack([np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])
    return np.packbits(2 * (sums[size:] - sums[:-size]) > size, axis=1).view(np.uint64).ravel()


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shared shingles as a part of all, each as often as it occurs."""
    keys, side = np.unique(np.concatenate([a, b]), return_inverse=True)
    in_a = np.bincount(side[: len(a)], minlength=len(keys))
    in_b = np.bincount(side[len(a) :], minlength=len(keys))
    return float(np.minimum(in_a, in_b).sum() / np.maximum(in_a, in_b).sum())


class Items:
    """Items of one length, found by their fingerprints."""

    def __init__(self, ids: list[int], words: list[np.ndarray]):
        self.ids, self.size = ids, len(words[0])
        self.width = min(SHINGLE, self.size)
        self.shingles = [window_hashes(w, self.width) for w in words]
        self.prints = np.array([fingerprints(w, self.size)[0] for w in words], np.uint64)
        edges = np.linspace(0, 64, RADIUS + 2).astype(int)
        self.blocks = []
        for low, high in zip(edges, edges[1:]):
            values = self._block(self.prints, low, high)
            order = np.argsort(values, kind="stable")
            self.blocks.append((low, high, order, values[order]))

    @staticmethod
    def _block(prints: np.ndarray, low: int, high: int) -> np.ndarray:
        return (prints >> np.uint64(low)) & np.uint64((1 << int(high - low)) - 1)

    def near(self, prints: np.ndarray) -> np.ndarray:
        """Pairs of a place in ``prints`` and an item whose fingerprints differ in ``RADIUS`` bits at most."""
        found = []
        for low, high, order, values in self.blocks:
            wanted = self._block(prints, low, high)
            first, last = np.searchsorted(values, wanted), np.searchsorted(values, wanted, side="right")
            n = last - first
            at = np.repeat(np.arange(len(prints)), n)
            item = order[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first, n)]
            close = np.bitwise_count(prints[at] ^ self.prints[item]) <= RADIUS
            found.append(at[close] * len(self.ids) + item[close])
        pairs = np.unique(np.concatenate(found))
        return np.stack([pairs // len(self.ids), pairs % len(self.ids)], axis=1)


class Index:
    """Items by length, and the lengths of the items that have each shingle."""

    def __init__(self, items: list[tuple[int, np.ndarray]]):
        sizes: dict[int, tuple[list, list]] = {}
        for item_id, words in items:
            ids, texts = sizes.setdefault(len(words), ([], []))
            ids.append(item_id)
            texts.append(words)
        self.by_size = {size: Items(*x) for size, x in sizes.items()}
        self.known = {}
        for width in {x.width for x in self.by_size.values()}:
            own = [(np.unique(np.concatenate(x.shingles)), size) for size, x in self.by_size.items() if x.width == width]
            keys, of = np.concatenate([k for k, _ in own]), np.concatenate([np.full(len(k), size) for k, size in own])
            order = np.argsort(keys, kind="stable")
            self.known[width] = keys[order], of[order]

    def _starts(self, n_words: int, at: np.ndarray, size: int, width: int) -> Iterator[np.ndarray]:
        """Stretches of neighbouring windows of ``size`` words that hold a shingle at one of the places ``at``."""
        change = np.zeros(n_words + 2, np.int32)
        np.add.at(change, np.maximum(at - (size - width), 0), 1)
        np.add.at(change, at + 1, -1)
        starts = np.flatnonzero(np.cumsum(change)[: max(0, n_words - size + 1)])
        for run in np.split(starts, np.flatnonzero(np.diff(starts) > 1) + 1) if len(starts) else ():
            for k in range(0, len(run), STRETCH):
                yield run[k : k + STRETCH]

    def search(self, words: np.ndarray) -> dict[int, tuple[float, int, int]]:
        """For each item that the document holds: the best similarity, and the window's first word and length."""
        best: dict[int, tuple[float, int, int]] = {}
        for width, (keys, sizes) in self.known.items():
            shingles = window_hashes(words, width)
            at = np.flatnonzero(keys[np.minimum(np.searchsorted(keys, shingles), len(keys) - 1)] == shingles)
            first, last = np.searchsorted(keys, shingles[at]), np.searchsorted(keys, shingles[at], side="right")
            hits = [(p, sizes[k]) for p, a, b in zip(at.tolist(), first.tolist(), last.tolist()) for k in range(a, b)]
            for size in {int(size) for _, size in hits}:
                items = self.by_size[size]
                for run in self._starts(len(words), np.array([p for p, s in hits if s == size]), size, width):
                    prints = fingerprints(words[run[0] : run[-1] + size], size)
                    for offset, item in items.near(prints).tolist():
                        start = int(run[offset])
                        similarity = weighted_similarity(shingles[start : start + size - width + 1], items.shingles[item])
                        if similarity >= SIMILARITY:
                            found = (similarity, -start, size)
                            best[items.ids[item]] = max(found, best.get(items.ids[item], found))
        return {item: (similarity, -start, size) for item, (similarity, start, size) in best.items()}


def _blocks(items: DataFrame) -> Iterator[list[tuple[int | None, np.ndarray]]]:
    """The items' words, in blocks of bounded size."""
    block, size = [], 0
    for row in items.select("item_id", "text").toLocalIterator():
        words = word_hashes(plain(row["text"]))
        if len(words):
            block.append((row["item_id"], words))
            size += len(words)
        if size >= ITEM_WORDS:
            yield block
            block, size = [], 0
    yield block


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row for each document and each benchmark item in it.

    Returns ``doc_id``, ``item_id``, ``similarity`` (``SIMILARITY`` or more),
    and ``start`` and ``n_words`` of the best window, in words.  Texts are
    compared in lower case and without ASCII punctuation.  Items shorter than
    a shingle must occur as they are.  Null and empty texts match nothing.
    Repeated documents have repeated rows; repeated items have one.  Items
    without an id count as one item, whose id is null.
    """
    spark = docs.sparkSession

    def search(block: list[tuple[int, np.ndarray]]) -> DataFrame:
        shared = spark.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = Index(shared.value)
            for batch in batches:
                rows = [(doc_id, item, *found) for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"])
                        for item, found in index.search(word_hashes(plain(text.as_py()))).items()]
                columns = list(zip(*rows)) or [()] * 5
                kinds = (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], ["doc_id", "item_id", "similarity", "start", "n_words"])

        return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, item_id long, similarity double, start long, n_words long")

    return reduce(DataFrame.unionByName, map(search, _blocks(items)))


def drop_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The input rows that hold no benchmark item, with all their columns. Ids play no part, and can be null."""
    spark = docs.sparkSession

    def clean(rows: DataFrame, block: list[tuple[int | None, np.ndarray]]) -> DataFrame:
        shared = spark.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = Index(shared.value)
            for batch in batches:
                yield batch.filter(pa.array([not index.search(word_hashes(plain(text.as_py()))) for text in batch["text"]], pa.bool_()))

        return rows.mapInArrow(run, rows.schema)

    return reduce(clean, _blocks(items), docs)
