"""Cases that lie outside the usual tables: long searches, odd payloads, terms like numbers."""

from __future__ import annotations

import os
import tempfile

import pytest

from tessera.operators import graph, spatial
from tessera.operators.lexicon import sentence_anagrams
from tessera.plans import text
from tessera.sources.feeds import parse_feed_posts


def test_search_follows_a_long_chain(spark):
    moves = spark.createDataFrame([(i, i + 1, "Right") for i in range(20)] + [(5, 0, "Left")], "src bigint, dst bigint, move string")
    found = graph.shortest_paths(moves, 0).collect()
    assert {r["state"]: (r["hops"], len(r["path"])) for r in found} == {i: (i, i) for i in range(21)}
    assert {tuple(r) for r in graph.reachable_states(moves, 0).collect()} == {(i, i) for i in range(21)}


def test_anagram_of_many_words(spark):
    words = spark.createDataFrame([("a",)], "word string")
    assert [r["words"] for r in sentence_anagrams(words, ["aaaaaa"]).collect()] == [["a"] * 6]


@pytest.mark.parametrize("payload, is_valid", [
    # Made up for the test: corrupted payloads.
    ('{"text": "x", "retweets": 1.0}', True),
    ('{"text": "x", "retweets": "12.5"}', True),
    ('{"text": "x", "retweets": 1.0} garbage', False),
    ('{"text": "x", "retweets": 1.0}}', False),
    ('{"text": "x", "retweets": 1.0}{"text": "y", "retweets": 1.0}', False),
    ('{"text": "x", "retweets": 1.0},"#end"', False),
    ('{"text": "x", "retweets": "12d"}', False),
    ('{"text": "x", "retweets": "0x1p3"}', False),
])
def test_payload_is_one_object_with_a_decimal_count(spark, payload, is_valid):
    checked = parse_feed_posts(spark.createDataFrame([(1, "f", payload)], "record_id bigint, feed string, payload string"))
    assert (checked.valid.count(), checked.rejected.count()) == (int(is_valid), int(not is_valid))


def test_index_keeps_number_like_terms_and_may_be_empty(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    line = "0000000000001 T</title><text>say 007 and 7 today</text>  </page>"
    spark.createDataFrame([(1, line)], "line_no bigint, line string").write.parquet(os.path.join(folder, "articles.parquet"))
    found = text.language_index(spark, folder, ["007", "7"])
    assert {r["term"] for r in found.collect()} == {"007", "7"}
    assert text.language_index(spark, folder, ["absent"]).count() == 0


def test_interpolation_in_chunks_and_at_equal_radians(spark):
    obs = spark.createDataFrame([(2000, 10.0, 10.0, 5.0), (2000, 20.0, 20.0, 1.0), (2000, -5.0, 60.0, 3.0)], "year int, lat double, lon double, temp_c double")
    targets = spark.createDataFrame([(2000, 10.0, 10.0), (2000, 12.0, 30.0)], "year int, t_lat double, t_lon double")
    keys = ["year", "t_lat", "t_lon"]
    whole = {r["t_lat"]: r["temp_c"] for r in spatial.idw(targets, obs, keys).collect()}
    parts = {r["t_lat"]: r["temp_c"] for r in spatial.idw(targets, obs, keys, max_broadcast_rows=1).collect()}
    assert whole[10.0] == 5.0 and parts == pytest.approx(whole)
