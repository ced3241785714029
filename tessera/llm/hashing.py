"""Hashes of words and of word windows, for whole batches of texts at once.

A word hashes to a polynomial over its bytes and a window to a polynomial over
its words (Rabin-Karp), both modulo 2**64.  Running sums give every hash in a
few array operations.  Equal words and windows have equal hashes in any process.
"""

from __future__ import annotations

from functools import cache

import numpy as np

#: Bytes hashed at once, so that memory does not grow with the length of a text.
BLOCK_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15 | 1


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit numbers, so that their order is as good as random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _powers(log_size: int) -> tuple[np.ndarray, np.ndarray]:
    size = 1 << log_size
    inverse = pow(_BASE, -1, 1 << 64)
    up, down = np.empty(size, np.uint64), np.empty(size, np.uint64)
    up[0] = down[0] = 1
    n = 1
    while n < size:
        up[n : 2 * n] = up[:n] * np.uint64(pow(_BASE, n, 1 << 64))
        down[n : 2 * n] = down[:n] * np.uint64(pow(inverse, n, 1 << 64))
        n *= 2
    return up, down


def _spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The polynomial hash of ``values[start:end]`` for each span."""
    up, down = _powers(max(20, int(len(values)).bit_length()))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash for each word (run of anything but ASCII white space)."""
    found, at = [], 0
    while at < len(text):
        end = min(at + BLOCK_BYTES, len(text))
        while end < len(text) and not _SPACE[text[end]]:
            end += 1
        block = np.frombuffer(text, np.uint8, end - at, at)
        edges = np.flatnonzero(np.diff(~_SPACE[block], prepend=False, append=False))
        found.append(_spans(_BYTE_VALUES[block], edges[::2], edges[1::2]))
        at = end
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash for each run of ``width`` words, by the words' hashes."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    starts = np.arange(n)
    return _spans(hashes, starts, starts + width)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each run of ``width`` values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[: len(values) - step], values[step:])
        done += step
    return values


_PLAIN = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))


def plain(text: str | None) -> bytes:
    """``text`` for fuzzy comparison: in lower case, with spaces for ASCII punctuation. Null is empty."""
    return (text or "").lower().encode().translate(_PLAIN)


def word_edges(text: bytes) -> np.ndarray:
    """The start and end of each word in ``text``, one row a word."""
    return np.flatnonzero(np.diff(~_SPACE[np.frombuffer(text, np.uint8)], prepend=False, append=False)).reshape(-1, 2)


def without_words(text: str, gone: np.ndarray) -> str:
    """``text`` without the words marked in ``gone``, each with the white space that follows it."""
    raw = text.encode()
    edges = word_edges(raw)
    cuts = np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(-1, 2)
    kept, at = [], 0
    for first, last in cuts.tolist():
        kept.append(raw[at : edges[first, 0]])
        at = edges[last, 0] if last < len(edges) else len(raw)
    return b"".join([*kept, raw[at:]]).decode()
