"""Time-use survey jobs."""

from __future__ import annotations

import pytest

from tessera.operators import survey as ops
from tessera.plans import survey as plans
from tests.oracle import assert_same


def test_classify_first_prefix_wins():
    p, w, o = ops.classify_columns(["case_id", "telfs", "t180101", "t180501", "t180201", "t500101"])
    assert (p, w, o) == (["t180101"], ["t180501"], ["t180201"])


def test_empty_group_sums_to_zero(spark):
    df = spark.createDataFrame([("a", 1.0, 1.0, 30.0, 120.0)], "case_id string, telfs double, tesex double, teage double, t010101 double")
    row = ops.activity_hours(df).first()
    assert (row.primary_needs, row.work, row.other) == (2.0, 0.0, 0.0)


def test_bands(spark):
    rows = [("a", 2.0, 1.0, 14.0), ("b", 3.0, 2.0, 22.0), ("c", 5.0, 1.0, 23.0),
            ("d", 1.0, 2.0, 55.0), ("e", 4.0, 1.0, 56.0)]
    df = spark.createDataFrame(rows, "case_id string, telfs double, tesex double, teage double")
    got = {r.case_id: (r.working, r.sex, r.age) for r in ops.demographic_buckets(df).collect()}
    assert got == {"a": ("working", "male", "elder"), "b": ("not working", "female", "young"),
                   "c": ("not working", "male", "active"), "d": ("working", "female", "active"),
                   "e": ("not working", "male", "elder")}
    assert ops.time_usage_summary(df).count() == 4  # telfs 5 is dropped


@pytest.mark.parametrize("job, sql", [
    (plans.read_survey, plans.READ_SURVEY_SQL),
    (plans.activity_hours, plans.ACTIVITY_HOURS_SQL),
    (plans.demographic_buckets, plans.DEMOGRAPHIC_BUCKETS_SQL),
    (plans.time_usage_summary, plans.TIME_USAGE_SUMMARY_SQL),
    (plans.time_usage_grouped, plans.TIME_USAGE_GROUPED_SQL),
])
@pytest.mark.parametrize("where", ["sf_mid", "odd_dir"])
def test_against_sql(spark, request, where, job, sql):
    tables = request.getfixturevalue(where)
    assert_same(job(spark, tables), sql, tables)


@pytest.mark.parametrize("where", ["sf_mid", "odd_dir"])
def test_three_forms_agree(spark, request, where):
    tables = request.getfixturevalue(where)
    forms = [plans.time_usage_grouped(spark, tables), plans.time_usage_grouped_sql(spark, tables),
             plans.time_usage_grouped_typed(spark, tables)]
    rows = [[tuple(r) for r in f.collect()] for f in forms]
    assert rows[0] == rows[1] == rows[2]


def test_typed_summary_schema(spark, sf_small):
    typed = ops.time_usage_summary_typed(plans.time_usage_summary(spark, sf_small))
    assert [f.name for f in typed.schema] == ["working", "sex", "age", "primary_needs", "work", "other"]


def test_schema_follows_the_header(spark):
    from tessera.sources.survey import parse_survey
    # Columns in an unusual order, numbers given as text: types come from position.
    rows = [("id-1", "7", "1", "30", "1", "60"), ("id-2", "8", None, "30", "2", "0"), ("id-3", "x", "1", "30", "1", "0")]
    raw = spark.createDataFrame(rows, "respondent string, t050101 string, telfs string, teage string, tesex string, t010101 string")
    checked = parse_survey(raw)
    assert [f.dataType.simpleString() for f in checked.valid.schema] == ["string"] + ["double"] * 5
    assert checked.valid.columns == raw.columns
    assert [r.respondent for r in checked.valid.collect()] == ["id-1"]
    assert sorted(r.respondent for r in checked.rejected.collect()) == ["id-2", "id-3"]
