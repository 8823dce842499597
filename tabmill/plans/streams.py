"""Streaming jobs over the input folder: each keeps its checkpoint and state in
the workspace, under a folder derived from the source path, so rerunning a
job resumes from its checkpoint instead of starting over."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabmill.streaming import jobs
from tabmill.workspace import Workspace


def _source(data_dir: str, name: str) -> str:
    """The table itself, be it one file or a folder of part files.  Streams open a single
    file only through a pattern, so the last letter is written as one."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def survey_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    src = _source(data_dir, "survey_csv_lines")
    root = jobs.stream_root(Workspace(spark), "survey_ingest", src)
    return jobs.survey_stream_ingest(spark, src, root)


def stream_latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    src = _source(data_dir, "model_runs")
    root = jobs.stream_root(Workspace(spark), "latest_run", src)
    return jobs.stream_latest_run(spark, src, root)


def request_stream_scoring(spark: SparkSession, data_dir: str, model_path: str) -> DataFrame:
    src = _source(data_dir, "scoring_requests")
    root = jobs.stream_root(Workspace(spark), "request_scoring", f"{src}|{model_path}")
    return jobs.request_stream_scoring(spark, src, root, model_path)
