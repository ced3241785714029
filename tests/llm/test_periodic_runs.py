"""Runs against a search of all periods. All texts are made up for the tests."""

from __future__ import annotations

import random

from tessera.llm import periodic_runs
from tessera.llm.hashing import word_hashes


def runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Start, length and least period of all runs, by comparing the words at each distance."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                if i + period - start >= max(24, 3 * period):
                    found.setdefault((start, i + period - start), period)
                start = i + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_a_search_of_all_periods(spark):
    draw, texts = random.Random(5), [None, "", " \n", "a " * 23, "a " * 24, "a\n" * 5000, "x y " * 11 + "x", "x y\tz " * 8]
    for _ in range(150):
        words: list[int] = []
        while len(words) < draw.choice([40, 300]):
            cycle = [draw.randrange(draw.choice([2, 9, 99])) for _ in range(draw.choice([1, 2, 7, 8, 9, 16, 31, 40]))]
            words += (cycle * 200)[: draw.randint(10, 150)] if draw.random() < 0.6 else cycle
        texts.append(" ".join(map(str, words)))
    rows = [(i, text, "x", 1) for i, text in enumerate(texts)]
    rows += [(9, texts[9], "x", 1), (9, texts[10], "x", 1), (None, texts[11], "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string, runs int")
    found = {(r.row.doc_id, r.row.runs, len(r.runs), r.text): r for r in periodic_runs.collapse_runs(docs).collect()}
    for doc_id, text, _, _ in rows:
        words = (text or "").split()
        own = runs(words) if len(words) < 5000 else [(0, len(words), 1)]
        gone = {k for start, length, period in own for k in range(start + period, start + length)}
        kept = None if text is None else " ".join(w for k, w in enumerate(words) if k not in gone).split()
        matches = [r for (i, _, _, t), r in found.items() if i == doc_id and (t if t is None else t.split()) == kept]
        assert any([tuple(x) for x in r.runs] == own for r in matches), (doc_id, own)
    assert periodic_runs.collapse_runs(docs).count() == len(rows)


def test_a_tile_tells_each_run_once():
    tile = {"at": 100, "boundary": 8, "step": 8}
    assert periodic_runs.solve(**tile, low=1, high=8, words=[1, 2] * 20) == [(2, 100, 140)]
    assert periodic_runs.solve(**tile, low=8, high=16, words=[1, 2] * 20) == []
    assert periodic_runs.solve(**tile, low=8, high=16, words=[*range(9)] * 4) == [(9, 100, 136)]


def test_texts_that_repeat_no_window_have_no_tiles():
    words = [f"w{k}" for k in range(40)]
    plain, again = (word_hashes(" ".join(text).encode()) for text in (words, words[:8] * 3))
    assert list(periodic_runs.tiles(plain)) == [] and next(periodic_runs.tiles(again))["at"] == 0


def test_empty_table(spark):
    assert periodic_runs.collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
