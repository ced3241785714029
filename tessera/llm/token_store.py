"""Token ids in one long array, with Elias-Fano coded document bounds.

The store is a Parquet table of blocks in ascending document order.  A block
holds the ids of its documents back to back, and where each document ends as an
Elias-Fano sequence: about two bits and a logarithm of the mean length for each
document, with direct access to any one.  Spark's writer commits the files, so
a lost executor leaves no half of a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.word_ids import parts, text_encoder

#: A block is closed after the document that takes it past this many ids.
BLOCK_IDS = 1 << 20

_BLOCKS = "part int, block int, first long, n_ids long, doc_ids array<long>, ids binary, low_bits int, low binary, high binary"


class EliasFano:
    """A sequence of ascending numbers, coded in its low bits and a unary count of its high bits."""

    def __init__(self, low_bits: int, low: bytes, high: bytes):
        self.low_bits, self.low = low_bits, low
        self.high = np.frombuffer(high, np.uint8)
        self._ones = np.cumsum(np.bitwise_count(self.high), dtype=np.int64)

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        low_bits = max(0, int((int(values[-1]) + 1) // len(values)).bit_length() - 1) if len(values) else 0
        planes = (values[:, None] >> np.arange(low_bits)) & 1
        high = np.zeros((int(values[-1]) >> low_bits) + len(values) if len(values) else 0, np.uint8)
        high[(values >> low_bits) + np.arange(len(values))] = 1
        return cls(low_bits, np.packbits(planes.astype(np.uint8)).tobytes(), np.packbits(high).tobytes())

    def __len__(self) -> int:
        return int(self._ones[-1]) if len(self._ones) else 0

    def __getitem__(self, i: int) -> int:
        """The ``i``-th number: the place of the ``i``-th one among the high bits, then its low bits."""
        at = int(np.searchsorted(self._ones, i + 1))
        before = int(self._ones[at - 1]) if at else 0
        place = 8 * at + int(np.flatnonzero(np.unpackbits(self.high[at : at + 1]))[i - before])
        first, last = i * self.low_bits, (i + 1) * self.low_bits
        bits = np.unpackbits(np.frombuffer(self.low[first // 8 : -(-last // 8)], np.uint8))[first % 8 :][: self.low_bits]
        return ((place - i) << self.low_bits) | sum(int(b) << k for k, b in enumerate(bits))

    def values(self) -> np.ndarray:
        """The whole sequence."""
        n = len(self)
        places = np.flatnonzero(np.unpackbits(self.high))[:n]
        planes = np.unpackbits(np.frombuffer(self.low, np.uint8))[: n * self.low_bits].reshape(n, self.low_bits)
        return ((places - np.arange(n)) << self.low_bits) | (planes.astype(np.int64) << np.arange(self.low_bits)).sum(axis=1)


def write_token_store(docs: DataFrame, path: str, tokenizer: str, end_id: int, partitions: int | None = None) -> DataFrame:
    """Encodes ``docs`` (``doc_id``, ``text``) into a new store at ``path`` and returns its blocks.

    ``tokenizer`` is the content of a tokenizers file.  ``end_id`` follows each
    document.  Null texts are empty.  Documents go in ascending order of their
    ids, null first; equal ids go by text.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = text_encoder(shared.value), TaskContext.get().partitionId()
        block, first, doc_ids, ids, ends = 0, 0, [], bytearray(), []

        def closed() -> pa.RecordBatch:
            bounds = EliasFano.of(np.array(ends))
            row = {"part": part, "block": block, "first": first, "n_ids": len(ids) // 4, "doc_ids": list(doc_ids), "ids": bytes(ids),
                   "low_bits": bounds.low_bits, "low": bounds.low, "high": bounds.high.tobytes()}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in (part for batch in batches for part in parts(batch)):
            coded, sizes = encoder.encode(batch["text"])
            coded, at = memoryview(coded.astype("<u4").tobytes()), 0
            for doc_id, size in zip(batch["doc_id"].to_pylist(), (4 * sizes).tolist()):
                ids += coded[at : at + size]
                ids += end
                at += size
                doc_ids.append(doc_id)
                ends.append(len(ids) // 4)
                if len(ids) >= 4 * BLOCK_IDS:
                    yield closed()
                    block, first = block + 1, first + len(ids) // 4
                    doc_ids, ids, ends = [], bytearray(), []
        if doc_ids:
            yield closed()

    schema = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                        ("ids", pa.binary()), ("low_bits", pa.int32()), ("low", pa.binary()), ("high", pa.binary())])
    docs = docs.select("doc_id", "text")
    ordered = docs.repartitionByRange(partitions or int(spark.conf.get("spark.sql.shuffle.partitions")), "doc_id")
    ordered.sortWithinPartitions("doc_id", "text").mapInArrow(pack, _BLOCKS).write.parquet(path)
    return spark.read.schema(_BLOCKS).parquet(path)


def read_token_store(blocks: DataFrame) -> DataFrame:
    """One row per document of a store: ``doc_id``, ``start`` (the ids before it) and ``ids`` (little-endian, 32 bits each)."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = EliasFano(row["low_bits"], row["low"], row["high"]).values().tolist()
                starts = [0, *ends[:-1]]
                for k in range(0, len(ends), 1000):
                    spans = list(zip(starts[k : k + 1000], ends[k : k + 1000]))
                    yield pa.RecordBatch.from_arrays([
                        pa.array(row["doc_ids"][k : k + 1000], pa.int64()),
                        pa.array([row["before"] + row["first"] + a for a, _ in spans], pa.int64()),
                        pa.array([row["ids"][4 * a : 4 * b] for a, b in spans], pa.binary())], ["doc_id", "start", "ids"])

    # One number for each file part: as few as the tasks that wrote the store.
    sizes = sorted(map(tuple, blocks.groupBy("part").agg(F.sum("n_ids")).collect()))
    totals = np.cumsum([0, *(n for _, n in sizes)]).tolist()
    before = blocks.sparkSession.createDataFrame([(part, total) for (part, _), total in zip(sizes, totals)], "part int, before long")
    return blocks.join(F.broadcast(before), "part").mapInArrow(unpack, "doc_id long, start long, ids binary")
