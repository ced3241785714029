"""Optimal binary prefix codes from a character histogram, and texts packed with them."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def huffman_code_lengths(freqs: list[tuple[str, int]]) -> dict[str, str]:
    """Huffman codes for ``(symbol, count)`` pairs; one symbol gets ``'0'``."""
    if not freqs:
        return {}
    if len(freqs) == 1:
        return {freqs[0][0]: "0"}
    tie = count()
    heap = [(n, next(tie), [sym]) for sym, n in freqs]
    heapq.heapify(heap)
    codes = {sym: "" for sym, _ in freqs}
    while len(heap) > 1:
        n0, _, left = heapq.heappop(heap)
        n1, _, right = heapq.heappop(heap)
        for sym in left:
            codes[sym] = "0" + codes[sym]
        for sym in right:
            codes[sym] = "1" + codes[sym]
        heapq.heappush(heap, (n0 + n1, next(tie), left + right))
    return codes


def prefix_code(freqs: DataFrame) -> DataFrame:
    """``(ch, n, code, total_bits)`` for a histogram ``(ch, n)``.

    The histogram is the aggregate of the whole corpus and has one row per
    distinct code point, so it is bounded by the alphabet; the tree is merged
    on the driver from that summary and handed back as a DataFrame.
    """
    spark = freqs.sparkSession
    rows = [(r["ch"], int(r["n"])) for r in freqs.select("ch", "n").collect()]
    codes = huffman_code_lengths(sorted(rows))
    total = sum(n * len(codes[ch]) for ch, n in rows)
    out = [(ch, n, codes[ch], total) for ch, n in rows]
    return spark.createDataFrame(out, "ch string, n bigint, code string, total_bits bigint").select(
        "ch", "n", "code", F.col("total_bits")
    )


def pack_text(text: str, code: dict[str, str]) -> tuple[bytes, int]:
    """``text`` as the bits of its characters' codes, filled up to whole bytes with zeros, and their number."""
    bits = "".join(map(code.__getitem__, text))
    return int(bits + "0" * (-len(bits) % 8) or "0", 2).to_bytes(-(-len(bits) // 8), "big"), len(bits)


def code_tree(code: dict[str, str]) -> list:
    """The code as nested pairs, with a character at the end of each path."""
    root: list = [None, None]
    for ch, bits in code.items():
        node = root
        for bit in map(int, bits[:-1]):
            node[bit] = node[bit] or [None, None]
            node = node[bit]
        node[int(bits[-1])] = ch
    return root


def unpack_text(packed: bytes, n_bits: int, tree: list) -> str:
    """The text that :func:`pack_text` made ``packed`` from."""
    found, node = [], tree
    for bit in map(int, bin(int.from_bytes(b"\x01" + packed, "big"))[3 : 3 + n_bits]):
        node = node[bit]
        if isinstance(node, str):
            found.append(node)
            node = tree
    return "".join(found)


def _as_dict(code: DataFrame) -> dict[str, str]:
    """A code table on the driver: as many rows as the alphabet has characters."""
    return {row["ch"]: row["code"] for row in code.select("ch", "code").collect()}


def encode_texts(articles: DataFrame, code: DataFrame) -> DataFrame:
    """``(line_no, bits, n_bits)``: each text of ``articles`` packed with ``code``."""
    codes = _as_dict(code)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [pack_text(text, codes) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["line_no"], pa.array([b for b, _ in packed], pa.binary()), pa.array([n for _, n in packed], pa.int64())],
                ["line_no", "bits", "n_bits"])

    return articles.select("line_no", "text").mapInArrow(pack, "line_no bigint, bits binary, n_bits bigint")


def decode_texts(packed: DataFrame, code: DataFrame) -> DataFrame:
    """``(line_no, text, n_bits)``: the texts that :func:`encode_texts` packed."""
    tree = code_tree(_as_dict(code))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [unpack_text(bits, n, tree) for bits, n in zip(batch["bits"].to_pylist(), batch["n_bits"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["line_no"], pa.array(texts, pa.string()), batch["n_bits"]], ["line_no", "text", "n_bits"])

    return packed.select("line_no", "bits", "n_bits").mapInArrow(unpack, "line_no bigint, text string, n_bits bigint")
