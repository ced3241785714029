"""Packing documents into sequences of one mixture. All texts are made up for the tests."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tessera.llm import packing
from tessera.llm.jobs import tokenizer_file
from tessera.llm.word_ids import Remembered, TextEncoder

TEXTS = [None, "", " \n\t ", "Don't STOP,now 2024", "ÉTÉ été été", "ΣΑΣ İi", "a\x01b c d", "<|endoftext|> x", "x" * 3000, "one  two\none"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_batches_are_encoded_as_single_texts(name):
    content = tokenizer_file(name).decode()
    tokenizer = Tokenizer.from_str(content)
    tokenizer.encode_special_tokens = True
    encoder = TextEncoder(content)
    assert encoder.by_word == name.startswith("word")
    for _ in range(2):  # the second time from what is remembered
        ids, sizes = encoder.encode(pa.array(TEXTS, pa.string()))
        found = [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])]
        assert found == [tokenizer.encode(text or "", add_special_tokens=False).ids for text in TEXTS]


def test_a_full_table_starts_anew():
    calls = []

    def answer(keys: pa.Array):
        calls.append(len(keys))
        return np.array([len(k) for k in keys.to_pylist()], np.uint32), np.ones(len(keys), np.int64)

    table = Remembered(answer, most=2)
    for keys in (["a", "bb", "ccc"], ["bb", "d"], ["d", "a", "bb"]):
        assert table(pa.array(keys))[0].tolist() == [len(k) for k in keys]
    assert calls == [3, 2, 2]


def test_round_robin_equals_its_rounds():
    robin = packing.RoundRobin([50, 7, 120], [0.3, 0.1, 0.6], length=16)
    sent, order, turn = [0, 0, 0], [], 0
    while len(order) < 177:
        turn += 1
        for queue in range(3):
            if sent[queue] < min(robin.totals[queue, 0], int(robin.credit[queue, 0] * turn)):
                order.append((queue, sent[queue]))
                sent[queue] += 1
    queues, at = np.array(order).T
    assert robin.place(queues, at).tolist() == list(range(177))
    for n in range(178):
        assert robin.dealt(np.array([n]))[:, 0].tolist() == [sum(q == k for q, _ in order[:n]) for k in range(3)]


def _docs(spark, n=60):
    rows = [(i, f"tall small wide {i} " * (1 + i * 7 % 23), None if i % 9 == 0 else "big" if i % 3 else "small", "x", 1) for i in range(n)]
    return spark.createDataFrame([*rows, rows[5], (None, None, None, "y", 2), (7, "", "big", "y", 3)], "doc_id long, text string, source string, part string, at int")


@pytest.mark.parametrize("shares, queues", [(None, 1000), ({"big": 1.0, "small": 3.0}, 1000), (None, 2)])
def test_every_token_has_one_place(spark, monkeypatch, shares, queues):
    monkeypatch.setattr(packing, "MAX_QUEUES", queues)
    docs, content = _docs(spark), tokenizer_file("word_bpe_49k.json").decode()
    pieces = packing.pack_documents(docs, content, end_id=2, shares=shares, length=64)
    whole = {r.sequence_id: np.frombuffer(r.ids, "<u4") for r in packing.sequences(pieces).collect()}
    texts, mixtures = {}, {}
    for row in pieces.collect():
        ids = np.frombuffer(row.ids, "<u4")
        assert whole[row.sequence_id][row.offset : row.offset + len(ids)].tolist() == ids.tolist()
        texts.setdefault((row.doc_id, row.doc_tokens), []).append((row.start, ids.tolist()))
        mixtures.setdefault(row.sequence_id, Counter())[row.source] += len(ids)
    tokenizer = Tokenizer.from_str(content)
    wanted = Counter()
    for row in docs.collect():
        ids = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 2]
        wanted.update((row.doc_id, len(ids), at, token) for at, token in enumerate(ids))
    assert wanted == Counter((*doc, start + k, token) for doc, parts in texts.items() for start, ids in parts for k, token in enumerate(ids))
    sizes = sorted(map(len, whole.values()))
    assert sum(sizes) == sum(wanted.values()) and all(n == 64 or n & (n - 1) == 0 for n in sizes)
    if shares:  # as long as no source is dry
        assert all(abs(mixtures[s]["small"] - 3 * mixtures[s]["big"]) <= 12 for s in range(3))
    elif queues > 2:
        total = sum(mixtures.values(), Counter())
        assert all(abs(mix[source] - 64 * n / sum(sizes)) <= 3 for s, mix in mixtures.items() if len(whole[s]) == 64 for source, n in total.items())


def test_empty_table(spark):
    pieces = packing.pack_documents(_docs(spark).where("false"), tokenizer_file("word_bpe_49k.json").decode(), end_id=2)
    assert pieces.count() == 0 and packing.sequences(pieces).count() == 0
