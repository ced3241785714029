"""Physical plans: built-in expressions only, pruned scans, broadcast of bounded sides."""

from __future__ import annotations

import pytest

from tessera.plans import climate, images, lexicon, posts, postings, sets, survey, text


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    text.language_ranking, text.term_postings, text.char_frequencies, survey.time_usage_grouped,
    postings.question_answer_pairs, postings.cluster_summary, posts.trending_posts, posts.length_budget,
    sets.set_quantifiers, lexicon.spellable_words, images.box_blur, climate.locate_readings,
    climate.render_tile, climate.tile_manifest,
])
def test_no_python_in_plan(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan, f"{job.__name__} runs Python: {node}"


def test_scan_reads_only_needed_columns(spark, sf_small):
    df = postings.question_high_scores(spark, sf_small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "accepted_answer" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_filters_reach_the_scan(spark, sf_small):
    plan = climate.read_stations(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "DataFilters: [" in plan


def test_stations_are_broadcast(spark, sf_small):
    plan = _plan(climate.locate_readings(spark, sf_small))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
