"""Inputs in several files, very long fields, repeated rows and other awkward rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tabmill.operators import requests, runs, split
from tabmill.plans import streams
from tabmill.plans import runs as run_jobs
from tabmill.schema import CSV_HEADER


@pytest.mark.parametrize("files", [1, 3])
def test_stream_equals_batch_over_several_files(spark, sf001, tmp_path, files):
    rows = spark.read.parquet(f"{sf001}/model_runs.parquet")
    rows.unionByName(rows.limit(5)).repartition(files).write.parquet(f"{tmp_path}/model_runs.parquet")
    expected = {tuple(r) for r in run_jobs.latest_run(spark, str(tmp_path)).select("experiment", "run_id").collect()}
    for _ in range(2):  # the second call goes on from the first one's checkpoint
        found = streams.stream_latest_run(spark, str(tmp_path)).select("experiment", "run_id").collect()
        assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def lines(spark, ids):
    """Made-up upload: one valid line for each id, with a very long quoted purpose."""
    header = CSV_HEADER if isinstance(CSV_HEADER, (list, tuple)) else CSV_HEADER.split(",")
    values = {"ID": None, "Gender": "Male", "School_Grade": "9th", "Time_on_Education": '"' + 'a,""b' * 20_000 + '"'}
    found = [("f", 1, ",".join(header))]
    for k, i in enumerate(ids, 2):
        found.append(("f", k, ",".join(i if h == header[0] else values.get(h) or "1" for h in header)))
    return spark.createDataFrame(found, "file_name string, line_no long, line string")


def test_copies_are_sampled_one_by_one(spark):
    rows = spark.range(1200).select(F.when(F.col("id") < 800, F.col("id")).otherwise(-1).alias("v"))
    for seed in range(4):
        found = split.sample_fraction(rows, 0.1, seed)
        assert abs(found.count() - 120) <= 4 * (0.09 * 1200) ** 0.5 + 1
        again = split.sample_fraction(rows.repartition(5), 0.1, seed)
        assert sorted(r.v for r in found.collect()) == sorted(r.v for r in again.collect())
    assert split.sample_n(rows, 10, 1).where("v = -1").count() < 10
    assert split.sample_n(rows, 2000, 1).count() == 1200


def test_request_without_rows_gives_none(spark):
    bodies = ['{"dataframe_split":{"index":[],"columns":["age"],"data":[]}}', '{"inputs":[]}', '{"inputs":{"age":[]}}']
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "request_id long, body string")
    assert requests.explode_rows(requests.parse_bodies(rows)).count() == 0


def test_rows_known_before_a_run(spark):
    day = lambda d, h: dt.datetime(2024, 1, d, h)
    survey = spark.createDataFrame(
        [(1, day(1, 5), 2.0), (1, day(3, 5), 3.0), (2, day(3, 5), None), (3, day(3, 9), float("nan")), (4, day(4, 1), 1.0)],
        "response_id long, ingested_at timestamp, addiction_level double")
    run = lambda name, at: (name, "FINISHED", at, {"n_train": "2", "n_val": "1", "n_test": "x" if name == "b" else "1"})
    found = runs.training_snapshot_asof(spark.createDataFrame(
        [run("a", day(1, 5)), run("b", day(3, 9)), run("b", day(3, 9)), run("c", day(5, 0))],
        "run_id string, status string, start_time timestamp, params map<string,string>"), survey)
    assert {r.run_id: (r.n_rows, r.n_usable, r.n_ids, r.recorded_n) for r in found.collect()} == {
        "a": (0, 0, 0, 4), "b": (3, 2, 2, None), "c": (5, 3, 4, 4)}
