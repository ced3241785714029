"""Word-list jobs over the ``lexicon`` table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import lexicon as ops
from tessera.session import read_table

# Distinct words with their letter signature, as SQL CTEs.
WORDS_SQL = """
words AS (SELECT word FROM lexicon WHERE word IS NOT NULL AND word <> ''),
dict AS (SELECT DISTINCT word,
           array_to_string(list_sort(string_split(lower(word), '')), '') AS signature FROM words)"""

READ_WORD_LIST_SQL = f"WITH {WORDS_SQL} SELECT word FROM words"

ANAGRAM_CLASSES_SQL = f"""WITH {WORDS_SQL}
SELECT signature, list_sort(list(word)) AS words, count(*)::INT AS n_words FROM dict GROUP BY signature"""

ANAGRAM_LOOKUP_SQL = f"""WITH {WORDS_SQL}
SELECT p.word AS probe, d.word FROM dict p JOIN dict d USING (signature)"""

SPELLABLE_WORDS_SQL = f"""WITH {WORDS_SQL},
phrases AS (SELECT * FROM (VALUES ('solka terminvan'), ('bel orra tis')) t(phrase)),
pl AS (SELECT phrase, ch, count(*) AS n FROM
         (SELECT phrase, unnest(string_split(lower(replace(phrase, ' ', '')), '')) AS ch FROM phrases)
       GROUP BY ALL),
wl AS (SELECT word, ch, count(*) AS n FROM
         (SELECT word, unnest(string_split(lower(word), '')) AS ch FROM dict) GROUP BY ALL),
fits AS (SELECT p.phrase, d.word FROM phrases p, dict d
         WHERE NOT EXISTS (SELECT 1 FROM wl WHERE wl.word = d.word AND wl.n >
                             coalesce((SELECT pl.n FROM pl WHERE pl.phrase = p.phrase AND pl.ch = wl.ch), 0)))
SELECT f.phrase, f.word,
       coalesce(string_agg(repeat(pl.ch, (pl.n - coalesce(wl.n, 0))::INT), '' ORDER BY pl.ch), '') AS remainder
FROM fits f JOIN pl ON pl.phrase = f.phrase LEFT JOIN wl ON wl.word = f.word AND wl.ch = pl.ch
GROUP BY f.phrase, f.word"""


def _words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.read_words(read_table(spark, tables_dir, "lexicon"))


def read_word_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _words(spark, tables_dir)


def anagram_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.anagram_classes(_words(spark, tables_dir))


def anagram_lookup(spark: SparkSession, tables_dir: str, probes: Sequence[str] | None = None) -> DataFrame:
    words = _words(spark, tables_dir)
    probe_df = None if probes is None else spark.createDataFrame([(p,) for p in probes], "probe string")
    return ops.anagram_lookup(words, probe_df)


def spellable_words(
    spark: SparkSession, tables_dir: str, phrases: Sequence[str] = tuple(ops.DEFAULT_PHRASES)
) -> DataFrame:
    return ops.spellable_words(_words(spark, tables_dir), phrases)


def sentence_anagrams(
    spark: SparkSession, tables_dir: str, phrases: Sequence[str] = tuple(ops.DEFAULT_PHRASES)
) -> DataFrame:
    return ops.sentence_anagrams(_words(spark, tables_dir), phrases)
