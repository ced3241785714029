"""The language report and packed texts. All rows are made up for the tests."""

from __future__ import annotations

import tempfile

import pytest

from tessera.operators import coding
from tessera.plans import languages, text
from tests.oracle import assert_same


def _tables(spark, articles: list[str], postings: list[tuple]) -> str:
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = [(i, f"<page> <title>t</title><text>{t}</text>  </page>") for i, t in enumerate(articles)]
    spark.createDataFrame(lines, "line_no bigint, line string").write.parquet(f"{root}/articles.parquet")
    schema = "posting_type int, id bigint, accepted_answer bigint, parent_id bigint, score int, tag string"
    spark.createDataFrame(postings, schema).write.parquet(f"{root}/postings.parquet")
    return root


def test_accepted_answers_must_be_the_questions_own(spark):
    postings = [
        (1, 1, 11, None, 5, "Java"), (2, 11, None, 1, 7, None), (2, 12, None, 1, 7, None),  # accepted, and none is better
        (1, 2, 21, None, 5, "Java"), (2, 21, None, 2, 1, None), (2, 22, None, 2, 2, None),  # a better one than the accepted
        (1, 3, 11, None, 5, "Java"), (2, 31, None, 3, 1, None),  # accepts an answer to another question
        (1, 4, 99, None, 5, "Java"),  # accepts one that does not exist
        (1, 5, None, None, 5, "java"), (1, 6, None, None, 5, None), (1, 7, None, None, 5, "Scala"),
    ]
    tables = _tables(spark, ["Scala x", "Java Scala"], postings + postings[:4])
    found = {r.language: tuple(r)[1:] for r in languages.language_report(spark, tables, ["Perl", "Scala", "Java"]).collect()}
    assert found == {"Java": (1, 2, 4, 1, 3, 2, 1), "Scala": (2, 1, 1, 2, 0, 0, 0), "Perl": (0, 3, 0, 3, 0, 0, 0)}


def test_language_report_equals_sql(spark, sf_mid):
    assert_same(languages.language_report(spark, sf_mid), languages.LANGUAGE_REPORT_SQL, sf_mid)


@pytest.mark.parametrize("texts", [["aab", "", "b\U0001F600 \t é́"], ["zzz", ""], [""], []])
def test_packed_texts_are_restored(spark, texts):
    tables = _tables(spark, texts, [])
    rows = text.compress_articles(spark, tables).orderBy("line_no").collect()
    assert [r.text for r in rows] == texts
    code = {r.ch: r for r in text.prefix_code(spark, tables).collect()}
    assert [r.n_bits for r in rows] == [sum(len(code[ch].code) for ch in t) for t in texts]
    assert {r.total_bits for r in rows} == ({sum(r.n_bits for r in rows)} if texts else set())


def test_articles_are_restored(spark, sf_small):
    packed = text.compress_articles(spark, sf_small)
    assert not packed.select("line_no", "text").exceptAll(text.articles(spark, sf_small).valid.select("line_no", "text")).count()
    assert packed.count() == text.articles(spark, sf_small).valid.count()
    assert packed.first().total_bits == text.prefix_code(spark, sf_small).first().total_bits


def test_packed_bits():
    assert coding.pack_text("aba", {"a": "0", "b": "11"}) == (b"\x60", 4)
