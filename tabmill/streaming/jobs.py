"""Restartable streams: survey CSV ingest, request scoring, newest run per experiment.

Each stream reads its source with an explicit schema and processes
micro-batches with ``foreachBatch``.  State that must outlive a batch (file
headers seen so far, lines still waiting for their header, keys already
written, the current newest runs) lives in per-batch folders next to the
outputs, so a restart from the checkpoint replays exactly the uncommitted
batch against the state of the batches before it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmill.operators import requests as Q
from tabmill.operators import runs as R
from tabmill.schema import CSV_OUTPUT_COLUMNS, CSV_STRING_COLUMNS
from tabmill.sources import csv_lines as C
from tabmill.streaming.batches import latest_batch, read_batches, write_batch
from tabmill.workspace import Workspace

#: Files that one micro-batch takes up at most.
FILES_PER_BATCH = 1000

LINES_SCHEMA = "file_name string, line_no bigint, line string, uploaded_at timestamp"
REQUESTS_SCHEMA = ("request_id bigint, endpoint string, received_at timestamp, content_type string, body string, "
                   "client struct<app:string,app_version:string>")
RUNS_SCHEMA = ("run_id string, experiment string, model_name string, model_type string, status string, "
               "start_time timestamp, end_time timestamp, metrics map<string,double>, params map<string,string>, "
               "signature string, model_path string, tags array<string>")
SURVEY_SCHEMA = "file_name string, line_no bigint, " + ", ".join(
    f"{c} {'string' if c in CSV_STRING_COLUMNS else ('bigint' if c == 'response_id' else 'double')}"
    for c in CSV_OUTPUT_COLUMNS)
QUARANTINE_SCHEMA = "file_name string, line_no bigint, line string, reason string"


def stream_root(ws: Workspace, name: str, source: str) -> str:
    """A per-source folder for a stream's checkpoint, state and outputs."""
    return ws.path("streams", name, hashlib.sha1(source.encode()).hexdigest()[:12])


def _reader(spark: SparkSession, schema: str, source: str):
    """A file stream over the table ``source``.  Batches are large, as each one reads the
    keys that earlier batches wrote."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", FILES_PER_BATCH).parquet(source)


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def survey_stream_ingest(spark: SparkSession, source: str, root: str) -> DataFrame:
    """Ingest CSV lines as they arrive: typed rows appended, bad lines to
    quarantine.  A file's header may arrive in the same batch as its lines or
    earlier; lines whose header has not arrived wait in a pending set."""
    out, bad_root, headers_root, pending_root = (f"{root}/{p}" for p in ("rows", "quarantine", "headers", "pending"))

    def process(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        batch = batch.dropDuplicates(["file_name", "line_no"])
        new_headers = batch.where(F.col("line_no") == 1)
        write_batch(new_headers, headers_root, batch_id)
        known_headers = read_batches(s, headers_root, LINES_SCHEMA, before=batch_id + 1).drop("batch_id") \
            .dropDuplicates(["file_name"])
        waiting = latest_batch(s, pending_root, LINES_SCHEMA, before=batch_id).drop("batch_id")
        done = (read_batches(s, out, SURVEY_SCHEMA, before=batch_id).select("file_name", "line_no")
                .unionByName(read_batches(s, bad_root, QUARANTINE_SCHEMA, before=batch_id)
                             .select("file_name", "line_no")))
        data = (batch.where(F.col("line_no") > 1).unionByName(waiting)
                .dropDuplicates(["file_name", "line_no"]).join(done, ["file_name", "line_no"], "left_anti"))
        have = data.join(known_headers.select("file_name"), "file_name", "left_semi")
        write_batch(data.join(known_headers.select("file_name"), "file_name", "left_anti"), pending_root, batch_id)
        good, bad = C.ingest(have.unionByName(known_headers.join(have.select("file_name").distinct(), "file_name",
                                                                 "left_semi")))
        write_batch(good, out, batch_id)
        write_batch(bad, bad_root, batch_id)

    src = _reader(spark, LINES_SCHEMA, source)
    _run(src.writeStream.foreachBatch(process), f"{root}/checkpoint")
    return read_batches(spark, out, SURVEY_SCHEMA).drop("batch_id")


def request_stream_scoring(spark: SparkSession, source: str, root: str, model_path: str) -> DataFrame:
    """Score the request log as it arrives: one prediction per request row, a
    request logged twice scored once, bad requests quarantined with a reason."""
    from tabmill.models import pipeline as P
    model, sig = P.load(model_path)
    out, bad_root = f"{root}/predictions", f"{root}/quarantine"
    pred_schema = "request_id bigint, pos int, prediction double"
    bad_schema = "request_id bigint, reason string"

    def process(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        seen = (read_batches(s, out, pred_schema, before=batch_id).select("request_id")
                .unionByName(read_batches(s, bad_root, bad_schema, before=batch_id).select("request_id")))
        fresh = Q.dedup_requests(batch).join(seen, "request_id", "left_anti")
        parsed = Q.parse_bodies(fresh)
        write_batch(parsed.where(~F.col("valid")).select("request_id", "reason"), bad_root, batch_id)
        scored = P.predict(model, Q.explode_rows(parsed), sig).select("request_id", "pos", "prediction")
        write_batch(scored, out, batch_id)

    src = _reader(spark, REQUESTS_SCHEMA, source)
    _run(src.writeStream.foreachBatch(process), f"{root}/checkpoint")
    return read_batches(spark, out, pred_schema).drop("batch_id")


def stream_latest_run(spark: SparkSession, source: str, root: str) -> DataFrame:
    """Keep each experiment's newest run current as run records arrive in any
    order: each batch merges its own newest runs into the current table with
    the same associative pick, so an older late record never wins."""
    state = f"{root}/latest"
    latest_schema = "experiment string, run_id string, start_time timestamp, status string, model_path string"

    def process(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        current = latest_batch(s, state, latest_schema, before=batch_id).drop("batch_id")
        merged = R.latest_run(batch.select("experiment", "run_id", "start_time", "status", "model_path")
                              .unionByName(current))
        write_batch(merged, state, batch_id)

    src = _reader(spark, RUNS_SCHEMA, source)
    _run(src.writeStream.foreachBatch(process), f"{root}/checkpoint")
    last = latest_batch(spark, state, latest_schema, before=1 << 62)
    return last.drop("batch_id")
