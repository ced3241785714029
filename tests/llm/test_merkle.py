"""The manifest against a plain tree of digests. All rows are made up for the tests."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tessera.llm import merkle


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*values) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def top(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest(*nodes[k : k + 2]) for k in range(0, len(nodes), 2)]
    return nodes[0]


@pytest.mark.parametrize("height", [2, 10])
def test_manifest(spark, height):
    rows = [(i, None if i % 11 == 0 else f"text é {i}" * (i % 4), ("en", "de", None, "fr")[(i > 20) + (i > 30) + (i > 31)], "x") for i in range(45)]
    rows += [rows[3], (3, "other", "en", "x"), (None, "no id", "en", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, tree string")
    changed = F.when(F.col("doc_id") == 7, "changed").otherwise(F.col("text"))
    found = merkle.verify_copy(docs, ["doc_id", "text"], "lang", {"text": changed}, height).collect()
    parts = {}
    for doc_id, text, lang, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r[:2]))):
        parts.setdefault(lang, []).append(leaf(doc_id, text))
    subroots = {lang: top(nodes) for lang, nodes in parts.items()}
    root = top([subroots[lang] for lang in (None, "de", "en", "fr")])
    assert sorted(r.leaf for r in found) == sorted(x for nodes in parts.values() for x in nodes)
    for row in found:
        assert row.root == root and row.leaf in parts[next(k for k, v in subroots.items() if v == row.subroot)]
        for start, end in ((row.leaf, root), (leaf(7, "changed") if row.doc_id == 7 else row.leaf, row.folded_root)):
            for step in row.proof:
                start = digest(step.before, start, step.after)
            assert start == end
        assert (row.folded_root == root) == (row.doc_id != 7)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert merkle.verify_copy(docs, ["doc_id", "text"], "lang", {}).count() == 0
