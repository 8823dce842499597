"""Uploading CSV files and merging into stored tables."""

import csv
import datetime as dt
import random

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tabmill.plans import survey
from tabmill.sources import csv_files, keyed_tables, tables
from tabmill.workspace import Workspace

SCHEMA = "id bigint, note string, at timestamp, x double"


def odd_notes():
    """Made up for the test: quotes, commas and line breaks of all kinds, long ones included."""
    rng = random.Random(3)
    notes = ["", "NA", "na", " NA ", '"', '""', ",", "\n", "\r", "\r\n", "a\nb", '"\n"', 'x",\n"y', "é ß", "\n" * 5_000,
             ('long "text", with\n lines\n') * 4_000]
    return notes + ["".join(rng.choices('ab ,"\n\r', k=rng.randrange(1, 60))) for _ in range(3_000)]


def test_one_file_is_read_by_several_tasks(spark, tmp_path):
    rows = [(2**63 - 1 - i, note, dt.datetime(2025, 1, 1, 5, microsecond=i), i / 7) for i, note in enumerate(odd_notes())]
    with open(tmp_path / "a.csv", "w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, lineterminator="\n")
        writer.writerow(["X", "ID", "unused", "At", "note"])
        writer.writerows([x, i, "", f"{at.isoformat(' ')}Z", note] for i, note, at, x in rows)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("10000", before):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            found = csv_files.read_csv(spark, str(tmp_path / "a.csv"), SCHEMA)
            assert csv_files._lines(spark, str(tmp_path)).rdd.getNumPartitions() > 10 or size == before
            assert {r["id"]: (r["note"], r["x"]) for r in found.collect()} == {
                i: (None if note in ("", "NA") else note, x) for i, note, _, x in rows}
            assert found.count() == len(rows)
            micros = found.select(F.unix_micros("at") % 1_000_000, F.lit(2**63 - 1) - F.col("id")).collect()
            assert all(r[0] == r[1] for r in micros)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_lines_are_taken_together_within_one_part_of_one_file():
    runs = lambda files, parts: csv_files._runs(pa.array(files, pa.string()), pa.array(parts, pa.int64()))
    assert runs([], []) == [] and runs(["a"] * 4, [0] * 4) == [(0, 4)]
    assert runs(["a", "a", "b", "b", "b"], [0, 0, 0, 9, 9]) == [(0, 2), (2, 3), (3, 5)]


@pytest.mark.parametrize("text", ["id,note,at\n1,a,\n", "id,note,at,x\n1,a\n", "id,note,at,x\nseven,a,,\n"])
def test_unreadable_files_are_errors(spark, tmp_path, text):
    (tmp_path / "a.csv").write_text(text)
    with pytest.raises(PySparkException):
        csv_files.read_csv(spark, str(tmp_path), SCHEMA).collect()


def content(rows):
    return sorted(map(repr, (tuple(r) for r in rows.collect())))


def test_snapshot_equals_merging_the_batches_in_any_order(spark, data_root):
    rows = survey.survey(spark, f"{data_root}/odd")
    expected = content(survey.latest_snapshot(rows))
    assert content(survey.survey_latest_snapshot(spark, f"{data_root}/odd")) == expected
    name = Workspace(spark).table(tables.unique_table_name("snapshot"))
    parts = [rows.where(F.pmod(F.xxhash64("ingested_at"), F.lit(4)) == i) for i in (2, 0, 3, 1)]
    keyed_tables.create_keyed_table(parts[0].limit(0), name, "response_id", buckets=8)
    for part in parts:
        survey.merge_snapshot(part, name)
    assert content(spark.table(name)) == expected


def test_merge_writes_only_touched_partitions_and_fails_whole(spark):
    name = Workspace(spark).table(tables.unique_table_name("keyed"))
    keyed_tables.create_keyed_table(spark.range(100).select("id", F.lit("old").alias("v")), name, "id", buckets=16)
    files = lambda: set(spark.table(name).inputFiles())
    before, earlier = files(), spark.table(name)
    replace = lambda stored, new: stored.join(new, "id", "left_anti").unionByName(new)
    change = spark.range(7, 8).select("id", F.lit("new").alias("v"))
    with pytest.raises(PySparkException):
        keyed_tables.merge_by_key(change.withColumn("v", F.raise_error(F.lit("stop")).cast("string")), name, "id", replace)
    assert files() == before
    keyed_tables.merge_by_key(change, name, "id", replace)
    assert {r["id"]: r["v"] for r in spark.table(name).collect()} == {i: "new" if i == 7 else "old" for i in range(100)}
    assert len(files() & before) == len(before) - 1 and earlier.where("v = 'new'").count() == 0


def merged_by_hand(stored, lines):
    """The stored rows after the uploads, with dictionaries."""
    newest = {}
    for r in sorted(lines, key=lambda r: (r["uploaded_at"], r["file_name"], r["line_no"])):
        if r["reason"] is None and r["response_id"] is not None:
            newest[r["response_id"]] = r.asDict()
    result = {r["response_id"]: r.asDict() for r in stored}
    for i, new in newest.items():
        old = result.get(i, dict.fromkeys(stored[0].asDict()))
        if old["ingested_at"] is None or new["uploaded_at"] >= old["ingested_at"]:
            result[i] = {**old, **{c: v for c, v in new.items() if c in old}, "ingested_at": new["uploaded_at"]}
    return result
