"""Byte-level byte-pair encoding by a finite-state transducer, and decoding.

Merging is defined on whole words, but a word's tokens can be found from left
to right: a sequence of tokens is the encoding of its bytes exactly if each two
neighbours are the encoding of theirs.  A state of the transducer holds, for
every place where a token may still be open, the token before that place and
the bytes read since.  Each byte moves it on and yields the last token of all
that was read.  Where no token is open, the tokens so far are put out; so it
looks ahead no further than tokens overlap.  States are built when first met.
"""

from __future__ import annotations

import base64
import codecs
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tessera.llm.memo import Memo

#: Cuts a text into the pieces that are encoded separately.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: What a worker remembers: pieces with their ids, and states with pairs of tokens.
CACHED_PIECES = 200_000
CACHED_STATES = 500_000
#: Ids that are decoded at once.
DECODED = 1 << 16


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    """Tokens and their ranks from the content of a ``.tiktoken`` file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}


def merge(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The encoding by definition: join the neighbours of least rank, leftmost first, until none can be joined."""
    parts, none = [word[i : i + 1] for i in range(len(word))], len(ranks)
    pairs = [ranks.get(a + b, none) for a, b in zip(parts, parts[1:])]
    while pairs and (least := min(pairs)) < none:
        i = pairs.index(least)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
        del pairs[i]
        for k in (i - 1, i):
            if 0 <= k < len(pairs):
                pairs[k] = ranks.get(parts[k] + parts[k + 1], none)
    return [ranks[p] for p in parts]


class State(dict):
    """The moves from a state that have been met, by byte.

    ``read`` holds the bytes since the first place where a token may be open,
    and ``before`` the token before each place in them, or ``CLOSED``.  ``last``
    is the last token of all that was read.
    """

    __slots__ = ("read", "before", "last")


#: Marks a place where no token can be open.
CLOSED = -1


class Transducer:
    """Encodes a piece of text byte by byte."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.beginnings = {token[:i] for token in ranks for i in range(1, len(token))}
        self.fits: dict[tuple[int | None, int], bool] = {}
        self.states: dict[tuple[bytes, tuple], State] = {}
        self.start = self._state(b"", (None,))

    def _state(self, read: bytes, before: tuple) -> State:
        state = self.states.get((read, before))
        if state is None:
            state = self.states[read, before] = State()
            state.read, state.before, state.last = read, before, before[-1]
        return state

    def _fit(self, left: int | None, right: int) -> bool:
        """Whether the two tokens stay as they are when their bytes are encoded together."""
        known = self.fits.get((left, right))
        if known is None:
            pair = [right] if left is None else [left, right]
            known = self.fits[left, right] = merge(b"".join(map(self.tokens.__getitem__, pair)), self.ranks) == pair
        return known

    def _move(self, state: State, byte: int) -> State:
        """The next state."""
        read, found, before = state.read + bytes((byte,)), None, []
        for place, last in enumerate(state.before):
            if last != CLOSED:
                part = read[place:]
                if found is None and (token := self.ranks.get(part)) is not None and self._fit(last, token):
                    found = token
                if part not in self.beginnings:
                    last = CLOSED
            if before or last != CLOSED:
                before.append(last)
        before.append(found)
        move = state[byte] = self._state(read[len(read) + 1 - len(before) :], tuple(before))
        return move

    def _traced(self, found: list[int]) -> list[int]:
        """The tokens that lead to the last one found."""
        out, at = [], len(found)
        while at:
            out.append(found[at - 1])
            at -= len(self.tokens[out[-1]])
        return out[::-1]

    def encode(self, piece: bytes) -> list[int]:
        if len(self.states) + len(self.fits) > CACHED_STATES:
            self.states.clear()
            self.fits.clear()
            self.start = self._state(b"", (None,))
        state, found, out = self.start, [], []
        for byte in piece:
            following = state.get(byte)
            state = self._move(state, byte) if following is None else following
            found.append(state.last)
            if not state.read:
                out += self._traced(found)
                found = []
        return out + self._traced(found)


class Encoder:
    """Encodes whole texts, remembering the ids of the pieces met."""

    def __init__(self, ranks: dict[bytes, int]):
        transducer, self.pieces = Transducer(ranks), regex.compile(SPLIT)
        self.ids = Memo(lambda piece: array("i", transducer.encode(piece.encode())).tobytes(), CACHED_PIECES)

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(self.ids.joined(self.pieces.findall(text)), np.int32)


@lru_cache(maxsize=1)
def _encoder(ranks: bytes) -> Encoder:
    """A worker's encoder, kept from task to task."""
    return Encoder(parse_ranks(ranks))


def decode_stream(ids: Iterable[np.ndarray], tokens: dict[int, bytes]) -> Iterator[str]:
    """The text of a stream of ids. A character whose bytes lie in several tokens comes with the last one."""
    characters = codecs.getincrementaldecoder("utf-8")("replace")
    for block in ids:
        yield characters.decode(b"".join(map(tokens.__getitem__, block.tolist())))
    yield characters.decode(b"", final=True)


def encode_texts(docs: DataFrame, ranks: bytes) -> DataFrame:
    """One row per input row: ``doc_id`` and ``ids``, by the content of a ``.tiktoken`` file. Null texts are empty."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            for k in range(0, len(batch), 500):
                part = batch.slice(k, 500)
                found = [encoder.encode(text.as_py() or "") for text in part["text"]]
                ends = np.cumsum([0, *map(len, found)])
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(found), pa.int32()))
                yield pa.RecordBatch.from_arrays([part["doc_id"], ids], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """One row per input row: ``doc_id``, ``ids`` and the ``text`` that these stand for. Null ids are none."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in parse_ranks(shared.value).items()}
        for part in (batch.slice(k, 500) for batch in batches for k in range(0, len(batch), 500)):
            texts = []
            for row in part["ids"]:
                ids = np.empty(0, np.int32) if row.values is None else row.values.to_numpy()
                texts.append("".join(decode_stream((ids[k : k + DECODED] for k in range(0, len(ids), DECODED)), tokens)))
            yield pa.RecordBatch.from_arrays([part["doc_id"], part["ids"], pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")
