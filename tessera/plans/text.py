"""Article jobs: parsing dump lines, term mentions, rankings and indexes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import coding, search, text
from tessera.session import output_dir, read_table, write_table
from tessera.sources.articles import parse_articles
from tessera.sources.checked import Checked

# Valid articles in SQL, as a CTE named ``valid`` over the raw ``articles`` table.
VALID_ARTICLES_SQL = """
valid AS (
  SELECT line_no,
         substring(line, 15, strpos(line, '</title><text>') - 1 - 14) AS title,
         substring(line, strpos(line, '</title><text>') + 14,
                   length(line) - 16 - (strpos(line, '</title><text>') - 1) - 14) AS text
  FROM articles
  WHERE line IS NOT NULL
    AND strpos(line, '</title><text>') - 1 >= 14
    AND strpos(line, '</title><text>') - 1 + 14 <= length(line) - 16
)"""

_LANG_VALUES = ", ".join(f"('{t}', {i})" for i, t in enumerate(text.LANGUAGES))

DEFAULT_SEARCHES = ("Java Scala", "C# C++ Objective-C", "the history of Python")

# Without the positions: equal scores may be ordered either way.
SEARCH_ARTICLES_SQL = f"""WITH {VALID_ARTICLES_SQL},
tokens AS (SELECT line_no, list_filter(string_split(text, ' '), lambda x: x <> '') AS toks FROM valid),
totals AS (SELECT count(*) AS n_all, avg(len(toks)) AS mean_len FROM tokens),
postings AS (SELECT line_no, len(toks) AS len, unnest(toks) AS tok FROM tokens),
counted AS (SELECT tok, line_no, len, count(*) AS f FROM postings GROUP BY ALL),
held AS (SELECT tok, count(*) AS n FROM counted GROUP BY tok),
asked AS (SELECT q AS query, unnest(list_distinct(string_split(q, ' '))) AS tok
          FROM (VALUES {", ".join(f"('{q}')" for q in DEFAULT_SEARCHES)}) t(q))
SELECT query, line_no, sum(ln(1 + (n_all - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * len / mean_len)) AS score
FROM asked JOIN counted USING (tok) JOIN held USING (tok) CROSS JOIN totals GROUP BY query, line_no"""

READ_ARTICLES_SQL = f"WITH {VALID_ARTICLES_SQL} SELECT line_no, title, text FROM valid"

MENTION_FILTER_SQL = f"""WITH {VALID_ARTICLES_SQL}
SELECT line_no, title, text FROM valid WHERE list_contains(string_split(text, ' '), 'Scala')"""

TERM_DOCUMENT_COUNT_SQL = f"""WITH {VALID_ARTICLES_SQL}
SELECT 'Java' AS term, count(*)::BIGINT AS n_articles FROM valid
WHERE list_contains(string_split(text, ' '), 'Java')"""

TERM_POSTINGS_SQL = f"""WITH {VALID_ARTICLES_SQL},
terms AS (SELECT * FROM (VALUES {_LANG_VALUES}) t(term, ord)),
tokens AS (SELECT line_no, unnest(string_split(text, ' ')) AS tok FROM valid)
SELECT t.term, k.line_no, count(*)::BIGINT AS n_tokens
FROM tokens k JOIN terms t ON k.tok = t.term GROUP BY t.term, k.line_no"""

LANGUAGE_INDEX_SQL = f"""WITH {VALID_ARTICLES_SQL},
terms AS (SELECT * FROM (VALUES {_LANG_VALUES}) t(term, ord))
SELECT t.term, v.line_no FROM valid v JOIN terms t
  ON list_contains(string_split(v.text, ' '), t.term)"""

LANGUAGE_RANKING_SQL = f"""WITH {VALID_ARTICLES_SQL},
terms AS (SELECT * FROM (VALUES {_LANG_VALUES}) t(term, ord)),
hits AS (SELECT t.term, count(*) AS n FROM valid v JOIN terms t
           ON list_contains(string_split(v.text, ' '), t.term) GROUP BY t.term)
SELECT t.term, coalesce(h.n, 0)::BIGINT AS n_articles,
       (row_number() OVER (ORDER BY coalesce(h.n, 0) DESC, t.ord))::INT AS position
FROM terms t LEFT JOIN hits h USING (term)"""

RANKING_MATCHED_TERMS_SQL = f"""WITH {VALID_ARTICLES_SQL},
terms AS (SELECT * FROM (VALUES {_LANG_VALUES}) t(term, ord)),
hits AS (SELECT t.term, count(*)::BIGINT AS n_articles FROM valid v JOIN terms t
           ON list_contains(string_split(v.text, ' '), t.term) GROUP BY t.term)
SELECT term, n_articles, (row_number() OVER (ORDER BY n_articles DESC, term))::INT AS position
FROM hits"""

CHAR_FREQUENCIES_SQL = f"""WITH {VALID_ARTICLES_SQL},
chars AS (SELECT unnest(string_split(text, '')) AS ch FROM valid WHERE text <> ''),
counts AS (SELECT ch, count(*)::BIGINT AS n FROM chars GROUP BY ch)
SELECT ch, n, (row_number() OVER (ORDER BY n, ch))::INT AS position FROM counts"""


def articles(spark: SparkSession, tables_dir: str) -> Checked:
    """Parse the raw ``articles`` table (dump lines) into valid articles and a quarantine."""
    return parse_articles(read_table(spark, tables_dir, "articles"))


def read_articles(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid articles ``(line_no, title, text)``.

    Writes the quarantine of invalid lines and the count of valid and rejected
    lines beside it, and returns the valid rows.
    """
    checked = articles(spark, tables_dir)
    out = output_dir(spark, "read_articles", out_dir)
    checked.rejected.write.parquet(f"{out}/quarantine")
    checked.counts().write.parquet(f"{out}/counts")
    return checked.valid


def mention_filter(spark: SparkSession, tables_dir: str, term: str = "Scala") -> DataFrame:
    """Articles mentioning ``term`` as an exact space-separated token."""
    return text.filter_mentions(articles(spark, tables_dir).valid, term)


def term_document_count(spark: SparkSession, tables_dir: str, term: str = "Java") -> DataFrame:
    """Number of articles mentioning ``term``."""
    return text.count_term_documents(articles(spark, tables_dir).valid, term)


def term_postings(
    spark: SparkSession, tables_dir: str, terms: Sequence[str] = tuple(text.LANGUAGES)
) -> DataFrame:
    """``(term, line_no, n_tokens)`` for every listed term and mentioning article."""
    return text.term_postings(articles(spark, tables_dir).valid, terms)


def language_ranking(
    spark: SparkSession,
    tables_dir: str,
    terms: Sequence[str] = tuple(text.LANGUAGES),
    out_dir: str | None = None,
) -> DataFrame:
    """Rank ``terms`` by mentioning articles, keeping zeros; ties in list order.

    Quarantines invalid dump lines and writes the ranking table.
    """
    checked = articles(spark, tables_dir)
    out = output_dir(spark, "language_ranking", out_dir)
    checked.rejected.write.parquet(f"{out}/quarantine")
    return write_table(text.rank_terms(checked.valid, terms), f"{out}/ranking")


def language_index(
    spark: SparkSession,
    tables_dir: str,
    terms: Sequence[str] = tuple(text.LANGUAGES),
    out_dir: str | None = None,
) -> DataFrame:
    """Write the inverted index ``(term, line_no)`` and return it as stored.

    The long form scales with the data: no term's article list is ever held
    in one buffer.  Stored partitioned by term, so a ranking reads only the
    terms it needs.
    """
    out = output_dir(spark, "language_index", out_dir)
    index = text.mentioned_terms(articles(spark, tables_dir).valid, terms)
    index.write.partitionBy("term").parquet(f"{out}/index")
    return _stored_index(spark, f"{out}/index")


def _stored_index(spark: SparkSession, path: str) -> DataFrame:
    """A stored index, by its schema: it may be empty, and terms such as ``007`` stay text."""
    return spark.read.schema("line_no bigint, term string").parquet(path).select("term", "line_no")


def ranking_from_index(
    spark: SparkSession,
    tables_dir: str,
    terms: Sequence[str] = tuple(text.LANGUAGES),
    index_dir: str | None = None,
) -> DataFrame:
    """Rank the terms of a stored index by distinct articles, ties by term.

    Reads the index at ``index_dir``; without one, builds it first.
    """
    if index_dir is None:
        index = language_index(spark, tables_dir, terms)
    else:
        index = _stored_index(spark, index_dir)
    return text.rank_index(index)


def ranking_matched_terms(
    spark: SparkSession, tables_dir: str, terms: Sequence[str] = tuple(text.LANGUAGES)
) -> DataFrame:
    """Rank the mentioned terms in one pass, omitting terms with no mention."""
    return text.rank_matched_terms(articles(spark, tables_dir).valid, terms)


def char_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of code points over all valid article text, rarest first."""
    return text.char_frequencies(articles(spark, tables_dir).valid)


def prefix_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An optimal binary prefix (Huffman) code for the article characters."""
    return coding.prefix_code(text.char_frequencies(articles(spark, tables_dir).valid))


def compress_articles(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pack all article texts with one optimal prefix code and restore them from what was written.

    Stores the code and the packed bits.  Returns ``line_no``, the restored
    ``text``, its ``n_bits`` without padding and ``total_bits`` of all articles.
    """
    valid = articles(spark, tables_dir).valid
    out = output_dir(spark, "compress_articles", out_dir)
    code = write_table(coding.prefix_code(text.char_frequencies(valid)), f"{out}/code")
    packed = write_table(coding.encode_texts(valid, code), f"{out}/packed")
    total = packed.agg(F.coalesce(F.sum("n_bits"), F.lit(0))).first()[0]
    return coding.decode_texts(packed, code).withColumn("total_bits", F.lit(total).cast("bigint"))


def search_articles(
    spark: SparkSession, tables_dir: str, queries: Sequence[str] = DEFAULT_SEARCHES, out_dir: str | None = None
) -> DataFrame:
    """Index every token of the articles, and answer ``queries`` from the stored index, best matches first.

    Returns ``query``, ``line_no``, ``score`` and ``position`` for each article
    that holds at least one token of the query.
    """
    valid = articles(spark, tables_dir).valid
    out = output_dir(spark, "search_articles", out_dir)
    index = write_table(search.token_index(valid), f"{out}/index")
    totals = write_table(search.index_totals(valid), f"{out}/totals")
    return search.search(index, totals, queries)
