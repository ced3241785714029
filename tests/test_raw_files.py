"""Loading CSV files. All rows are made up for the tests."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame

from tessera.plans.raw_files import load_raw_files

FILES = {
    "postings/a.csv": '1,10,11,,3,"C++, ""new"""\n2,11,,10,-2,\n2,12,,,5,""\n9,13,,,1," Java "\n',
    "postings/b.csv": '1,14,,,0,""\n1,15,,,0," Java "\n',
    "stations/all.csv": "007018,00001,70.5,-0.25\n,,1.5,2.5\n010010,,,3.5\n,00002,0.0,4.0\n",
    "survey/all.csv": 'tucaseid,"minutes, work",telfs\n"01",1.5,2.0\n02,,1.0\n03,abc,1.0\n',
    "readings/1975.csv": "007018,00001,2,28,50.0,1975-03-01T10:00:00.123456Z\n007018,00001,2,29,50.0,1975-03-01T10:00:00.000000Z\n",
    "readings/year=1976/part-0001.csv": ",,2,29,32.0,1976-03-01T00:00:00.000001Z\n007018,,1,1,9999.9,1976-01-02T00:00:00.000000Z\n",
}


def written(files: dict[str, str]) -> str:
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, content in files.items():
        os.makedirs(os.path.dirname(f"{root}/files/{name}"), exist_ok=True)
        with open(f"{root}/files/{name}", "w") as file:
            file.write(content)
    return root


def counts(report: DataFrame) -> dict[str, tuple[int, int]]:
    return {r.source: (r.n_rows, r.n_loaded) for r in report.collect()}


def test_files_become_typed_tables(spark):
    root = written(FILES)
    report = counts(load_raw_files(spark, f"{root}/files", f"{root}/tables"))
    assert report == {"postings": (6, 4), "stations": (4, 2), "survey": (3, 1), "readings/1975": (2, 1), "readings/1976": (2, 1)}

    table = lambda name: sorted(map(tuple, spark.read.parquet(f"{root}/tables/{name}").collect()), key=str)
    assert table("postings") == [(1, 10, 11, None, 3, 'C++, "new"'), (1, 14, None, None, 0, ""), (1, 15, None, None, 0, " Java "), (2, 11, None, 10, -2, None)]
    assert table("stations") == [("", 1.5, 2.5), ("007018~00001", 70.5, -0.25)]
    survey = spark.read.parquet(f"{root}/tables/survey")
    assert survey.dtypes == [("tucaseid", "string"), ("minutes, work", "double"), ("telfs", "double")] and survey.collect() == [("01", 1.5, 2.0)]
    assert [(r[0], str(r[1]), r[2], str(r[3])) for r in table("readings")] == [
        ("", "1976-02-29", 0.0, "1976-03-01 00:00:00.000001"), ("007018~00001", "1975-02-28", 10.0, "1975-03-01 10:00:00.123456")]


def test_rows_are_counted_while_they_are_written(spark):
    root = written(FILES)
    report = load_raw_files(spark, f"{root}/files", f"{root}/tables")
    assert {file.removeprefix(f"file://{root}/").split("/")[1] for file in report.inputFiles()} == {"readings"}


def test_empty_files_are_reported_with_zeros(spark):
    root = written({**dict.fromkeys(FILES, ""), "survey/all.csv": "tucaseid,telfs\n", "readings/1975.csv": ",,2,30,1.0,\n,,1,1,,\n"})
    report = load_raw_files(spark, f"{root}/files", f"{root}/tables")
    assert counts(report) == {"postings": (0, 0), "stations": (0, 0), "survey": (0, 0), "readings/1975": (2, 0)}
    assert spark.read.parquet(f"{root}/tables/quarantine/readings").count() == 1
    assert spark.read.parquet(f"{root}/tables/postings").count() == 0
