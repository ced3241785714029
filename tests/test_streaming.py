"""Streaming jobs equal their batch forms, also across a stop and restart."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from tessera.operators import climate, posts as post_ops
from tessera.plans import climate as climate_plans
from tessera.plans import posts as post_plans
from tessera.streaming import posts as stream_posts
from tessera.streaming import readings as stream_readings


def _split(spark, tables_dir, name, parts=4):
    """The table written as ``parts`` files, and an empty landing folder."""
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.read.parquet(f"{tables_dir}/{name}.parquet")
    df.repartition(parts).write.parquet(f"{work}/parts")
    files = sorted(f for f in os.listdir(f"{work}/parts") if f.endswith(".parquet"))
    os.makedirs(f"{work}/landing")
    return work, df.schema, files


def _land(work, files):
    for f in files:
        shutil.copy(f"{work}/parts/{f}", f"{work}/landing/{f}")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_live_readings_restart_equals_batch(spark, sf_mid):
    work, schema, files = _split(spark, sf_mid, "readings")
    root = f"{work}/out"
    _land(work, files[:2])
    stream_readings.live_station_readings(spark, f"{work}/landing", schema, root, max_files_per_trigger=1)
    _land(work, files[2:])
    got = stream_readings.live_station_readings(spark, f"{work}/landing", schema, root, max_files_per_trigger=1)
    want = stream_readings.latest_batch(spark.read.parquet(f"{sf_mid}/readings.parquet"))
    assert _rows(got) == _rows(want)
    assert got.count() == got.select("station_key").distinct().count()


def test_ingest_exactly_once(spark, sf_mid):
    work, schema, files = _split(spark, sf_mid, "readings")
    root = f"{work}/out"
    _land(work, files[:1])
    stream_readings.readings_ingest(spark, f"{work}/landing", schema, root)
    _land(work, files[1:])
    got = stream_readings.readings_ingest(spark, f"{work}/landing", schema, root, max_files_per_trigger=2)
    want = climate_plans.readings(spark, sf_mid).valid
    assert _rows(got) == _rows(want)


def test_yearly_average_stream_equals_batch(spark, sf_mid):
    work, schema, files = _split(spark, sf_mid, "readings", parts=3)
    stations = climate_plans.stations(spark, sf_mid)
    root = f"{work}/out"
    _land(work, files[:1])
    stream_readings.yearly_average(spark, f"{work}/landing", schema, stations, root)
    _land(work, files[1:])
    got = {(r.year, r.lat, r.lon): r.temp_c for r in
           stream_readings.yearly_average(spark, f"{work}/landing", schema, stations, root).collect()}
    want = {(r.year, r.lat, r.lon): r.temp_c for r in climate_plans.averages(spark, sf_mid).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_trending_stream_equals_batch(spark, sf_mid):
    work, schema, files = _split(spark, sf_mid, "feed_posts")
    root = f"{work}/out"
    _land(work, files[-2:])  # later records first: arrival order must not matter
    stream_posts.trending_stream(spark, f"{work}/landing", schema, root)
    _land(work, files[:-2])
    got = stream_posts.trending_stream(spark, f"{work}/landing", schema, root, max_files_per_trigger=1)
    want = post_plans.trending_posts(spark, sf_mid)
    assert _rows(got) == _rows(want)


@pytest.mark.parametrize("job", [stream_readings.live_station_readings_job, stream_readings.readings_ingest_job,
                                 stream_readings.yearly_average_job, stream_posts.trending_posts_stream_job])
def test_jobs_on_tables(spark, sf_small, job):
    assert job(spark, sf_small).count() > 0


def test_live_readings_sql(spark, sf_mid):
    from tests.oracle import assert_same
    assert_same(stream_readings.live_station_readings_job(spark, sf_mid), stream_readings.LIVE_STATION_READINGS_SQL, sf_mid)


def test_ingest_batch_replay_is_skipped(spark, sf_small):
    from tessera.streaming.readings import _append_batch, ingested
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"
    batch = spark.read.parquet(f"{sf_small}/readings.parquet")
    write = _append_batch(root)
    write(batch, 0)
    write(batch, 0)  # a replay of the same batch after a restart
    assert ingested(spark, root).count() == climate_plans.readings(spark, sf_small).valid.count()


def test_ingest_batch_is_written_anew_after_a_failed_write(spark, sf_small):
    from tessera.streaming.readings import _append_batch, ingested
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"
    batch = spark.read.parquet(f"{sf_small}/readings.parquet")
    failing = batch.withColumn("temp_f", F.expr("CAST(raise_error('made up for the test') AS DOUBLE)"))
    write = _append_batch(root)
    with pytest.raises(Exception, match="made up for the test"):
        write(failing, 0)
    assert ingested(spark, root).count() == 0
    write(batch, 0)
    assert ingested(spark, root).count() == climate_plans.readings(spark, sf_small).valid.count()
