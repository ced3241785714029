"""Token ids of whole batches of texts, with each distinct word encoded once.

Many tokenizers drop white space and encode each word by itself.  For these,
Arrow splits a batch into words and numbers the distinct ones; only words that
a worker does not remember reach the tokenizer.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Strings whose ids a worker remembers, about 100 bytes each while it looks some up.
REMEMBERED = 600_000
#: Bytes of text encoded at once, unless one text is longer.
PART_BYTES = 1 << 22
#: Strings handed to the tokenizer at once.
BATCH = 4096

#: Letters with an apostrophe before them, digits, and other marks.
_PIECES = re.compile(r"'?[^\W\d_]+|\d+|(?:[^\w\s]|[_\x1c-\x1f])+")
#: Shows whether a tokenizer encodes words, and pieces of words, by themselves.
_PROBE = " Say it's one,two 'Til  2024\n\nor\tA_b-c: 7th?! "

#: The ids of some strings, one after another, and how many each string has.
Coded = tuple[np.ndarray, np.ndarray]


def take(coded: Coded, rows: np.ndarray) -> Coded:
    """The ids of the strings at ``rows``, in that order."""
    ids, sizes = coded
    wanted = sizes[rows]
    shift = (np.cumsum(sizes) - sizes)[rows] - (np.cumsum(wanted) - wanted)
    return ids[np.repeat(shift, wanted) + np.arange(wanted.sum())], wanted


class Remembered:
    """The ids of distinct strings, kept in Arrow's and numpy's memory. A full table starts anew with its latest half."""

    def __init__(self, answer: Callable[[pa.Array], Coded], most: int = REMEMBERED):
        self.answer, self.most = answer, most
        self.keys = pa.array([], pa.string())
        self.coded = np.empty(0, np.uint32), np.empty(0, np.int64)

    def __call__(self, keys: pa.Array) -> Coded:
        at = pc.index_in(keys, value_set=self.keys)
        if at.null_count:
            new = keys.filter(pc.is_null(at))
            ids, sizes = self.answer(new)
            at = pc.if_else(pc.is_valid(at), at, pa.array(np.cumsum(at.is_null().to_numpy(zero_copy_only=False)) - 1 + len(self.keys), pa.int32()))
            self.keys = pa.concat_arrays([self.keys, new])
            self.coded = np.concatenate([self.coded[0], ids]), np.concatenate([self.coded[1], sizes])
        found = take(self.coded, at.to_numpy())
        if len(self.keys) > self.most:
            latest = np.arange(len(self.keys) - self.most // 2, len(self.keys))
            self.keys, self.coded = self.keys.take(pa.array(latest)), take(self.coded, latest)
        return found


def in_groups(lists: pa.ListArray, coded: Coded) -> Coded:
    """The ids of lists of strings, by those of all their strings."""
    ids, sizes = coded
    ends = np.concatenate([[0], np.cumsum(sizes)])[lists.offsets.to_numpy() - lists.offsets[0].as_py()]
    return ids, np.diff(ends)


class TextEncoder:
    """Encodes texts with the tokenizer that ``tokenizer``, the content of a tokenizers file, describes.

    The strings of special tokens are ordinary text, and none are added.  A
    tokenizer that looks across white space gets each text as a whole.
    """

    def __init__(self, tokenizer: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer)
        self._tokenizer.encode_special_tokens = True
        whole = self._whole([_PROBE])[0].tolist()
        self.by_word = whole == self._whole(_PROBE.split())[0].tolist()
        by_piece = self.by_word and whole == self._whole(_PIECES.findall(_PROBE.lower()))[0].tolist()
        self._pieces = Remembered(self._whole)
        self._words = Remembered(self._by_piece if by_piece else self._whole)

    def _whole(self, texts: pa.Array | list[str]) -> Coded:
        coded = [(np.empty(0, np.uint32), np.empty(0, np.int64))]
        for k in range(0, len(texts), BATCH):  # arrays take a fraction of the memory of the tokenizer's lists
            some = texts[k : k + BATCH]
            found = [x.ids for x in self._tokenizer.encode_batch_fast(some if isinstance(some, list) else some.to_pylist(), add_special_tokens=False)]
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            coded.append((np.fromiter((i for ids in found for i in ids), np.uint32, sizes.sum()), sizes))
        ids, sizes = zip(*coded)
        return np.concatenate(ids), np.concatenate(sizes)

    def _by_piece(self, words: pa.Array) -> Coded:
        # Accents written as marks of their own, and these two letters, are left to the tokenizer.
        split = lambda word: _PIECES.findall(word.lower()) if is_normalized("NFC", word) and "İ" not in word and "Σ" not in word else [word]
        some = [pa.array(map(split, words[k : k + BATCH].to_pylist()), pa.list_(pa.string())) for k in range(0, len(words), BATCH)]
        return self._distinct(pa.concat_arrays(some), self._pieces)

    @staticmethod
    def _distinct(lists: pa.ListArray, answer: Remembered) -> Coded:
        coded = lists.flatten().dictionary_encode()
        return in_groups(lists, take(answer(coded.dictionary), coded.indices.to_numpy()))

    def encode(self, texts: pa.Array) -> Coded:
        """The ids of all ``texts``, one after another, and how many each text has. Null texts have none."""
        texts = pc.fill_null(texts, "")
        return self._distinct(pc.ascii_split_whitespace(texts), self._words) if self.by_word else self._whole(texts)


@lru_cache(maxsize=1)
def text_encoder(tokenizer: str) -> TextEncoder:
    """The encoder for ``tokenizer``, which a worker keeps from task to task."""
    return TextEncoder(tokenizer)


def parts(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in parts of bounded size, by the length of ``column``."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(batch):
        end = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + PART_BYTES, side="right")))
        yield batch.slice(at, end - at)
        at = end
