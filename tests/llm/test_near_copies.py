"""The exact pass of the search for near copies."""

import random

from tessera.llm import near_copies
from tessera.llm.near_copies import NEXT, pairs_apart


def test_all_texts_of_a_shingle_are_paired(spark):
    """No pair is left out where more texts share a shingle than are compared at a time."""
    n = 3 * NEXT
    texts = [(i, 7, 100, 100) for i in range(n)]
    placed = spark.createDataFrame(texts, "id long, token long, size long, left long")
    # The first five texts are one class already.
    labels = spark.createDataFrame([(i, 0 if i < 5 else i) for i in range(n)], "id long, label long")
    got = [tuple(row) for row in pairs_apart(placed, labels).collect()]
    assert sorted(got) == [(a, b) for a in range(n) for b in range(a + 1, n) if b >= 5]


def test_few_links_lead_to_the_last_comparison(spark, monkeypatch):
    """A similar pair among many texts of one form is found without another round of neighbours."""
    made_up = random.Random(3)
    words = lambda n: [f"w{made_up.randrange(10**9)}" for _ in range(n)]
    form, shared = words(800), words(14)
    texts = [form + words(106) for _ in range(120)] + [form + shared + words(92) for _ in range(2)]
    docs = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(texts)], "doc_id long, text string")
    rounds, found = [], near_copies.neighbours
    monkeypatch.setattr(near_copies, "neighbours", lambda *args: rounds.append(args) or found(*args))
    classes = dict(map(tuple, near_copies.near_copies(docs).collect()))
    assert classes == {i: min(i, 120) for i in range(122)}
    assert len(rounds) == 1
