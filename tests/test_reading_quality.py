"""Suspect readings, and how far interpolated maps are off."""

from __future__ import annotations

import datetime as dt

import pytest

from tessera.operators import climate, spatial
from tessera.plans import climate as plans
from tests.oracle import assert_same


def test_suspects_need_enough_readings_and_a_spread(spark):
    day = lambda station, n, temp: (station, dt.date(2000, 1, n), float(temp))
    rows = [day("judged", n, n % 3) for n in range(1, 11)] + [day("judged", 11, 50)]
    rows += [day("few", n, n % 3) for n in range(1, 9)] + [day("few", 9, 50)]
    rows += [day("constant", n, 1) for n in range(1, 12)] + [day("constant", 12, 50)]
    judged = climate.judge_daily(spark.createDataFrame(rows, "station_key string, reading_date date, temp_c double")).collect()
    assert len(judged) == len(rows)
    suspects = [r for r in judged if r.suspect]
    assert [(r.station_key, r.temp_c, r.usual) for r in suspects] == [("judged", 50.0, 1.0)]
    assert suspects[0].score == pytest.approx(0.6745 * 49)


def test_all_daily_readings_are_written_once(spark, sf_small, tmp_path):
    suspects = plans.suspect_readings(spark, sf_small, out_dir=str(tmp_path)).count()
    written = spark.read.parquet(f"{tmp_path}/readings")
    daily = climate.latest_daily(plans.readings(spark, sf_small).valid)
    columns = ["station_key", "reading_date", "temp_c"]
    assert written.where("suspect = 'true'").count() == suspects
    assert written.count() == daily.count() and daily.select(columns).exceptAll(written.select(columns)).isEmpty()


def test_left_out_estimates(spark):
    rows = [(2000, 10.0, 10.0, 1.0), (2000, 20.0, 20.0, 4.0), (2001, 10.0, 10.0, 7.0)]
    obs = spark.createDataFrame(rows, "year int, lat double, lon double, temp_c double")
    got = {(r.year, r.lat, r.power): r.estimate for r in spatial.left_out_estimates(obs, [2, 3]).collect()}
    assert got == {(2000, 10.0, 2): pytest.approx(4), (2000, 10.0, 3): pytest.approx(4), (2000, 20.0, 2): pytest.approx(1), (2000, 20.0, 3): pytest.approx(1)}


@pytest.mark.parametrize("job, sql", [(plans.suspect_readings, plans.SUSPECT_READINGS_SQL), (plans.interpolation_error, plans.INTERPOLATION_ERROR_SQL)])
def test_against_sql(spark, sf_mid, job, sql):
    assert_same(job(spark, sf_mid), sql, sf_mid, rel=1e-7, abs_=1e-7)
