"""Stored tables that changes are merged into by key.

Rows lie in partitions by a hash of their key.  A merge reads and writes only the
partitions that its keys fall into.  The new files get a table entry of their own, which
names the old folders for all other partitions; then the view under the table's name is
replaced, which is a single step in the catalog.  Readers see all of a merge or nothing
of it, and a merge that fails leaves the table as it was.  Earlier states stay readable
under their entries' names until their owner drops them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmill.sources.tables import table_exists, table_location

BUCKET = "key_bucket"
_STATE, _BUCKETS = "keyed.state", "keyed.buckets"


def _in_buckets(rows: DataFrame, key: str, buckets: int) -> DataFrame:
    return rows.withColumn(BUCKET, F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int"))


def _properties(spark: SparkSession, name: str) -> dict[str, str]:
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}


def _locations(spark: SparkSession, state: str) -> dict[int, str]:
    """The folder of each partition."""
    found = {}
    for row in spark.sql(f"SHOW PARTITIONS {state}").collect():
        bucket = int(row["partition"].split("=")[1])
        facts = spark.sql(f"DESCRIBE TABLE EXTENDED {state} PARTITION ({BUCKET} = {bucket})").collect()
        found[bucket] = next(r["data_type"] for r in facts if r["col_name"] == "Location")
    return found


def _publish(rows: DataFrame, name: str, buckets: int, kept: dict[int, str]) -> None:
    """Write ``rows`` and let ``name`` consist of them and the ``kept`` partitions."""
    spark = rows.sparkSession
    state = f"{name}_{uuid.uuid4().hex}"
    path = table_location(spark, state)
    rows.repartition(BUCKET).write.partitionBy(BUCKET).parquet(path)
    written = [r[0] for r in spark.read.schema(rows.schema).parquet(path).select(BUCKET).distinct().collect()]
    folders = {**kept, **{b: f"{path}/{BUCKET}={b}" for b in written}}
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    spark.sql(f"CREATE TABLE {state} ({columns}) USING parquet PARTITIONED BY ({BUCKET}) LOCATION '{path}'")
    if folders:
        spark.sql(f"ALTER TABLE {state} ADD IF NOT EXISTS " + " ".join(
            f"PARTITION ({BUCKET} = {b}) LOCATION '{folder}'" for b, folder in sorted(folders.items())))
    shown = ", ".join(f"`{c}`" for c in rows.columns if c != BUCKET)
    spark.sql(f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ('{_STATE}' = '{state}', '{_BUCKETS}' = '{buckets}') "
              f"AS SELECT {shown} FROM {state}")


def create_keyed_table(rows: DataFrame, name: str, key: str, buckets: int = 64) -> None:
    """Store ``rows`` under ``name``, replacing what was there.  Choose ``buckets`` so that
    one holds what a task can write; a merge touches at most one for each changed key."""
    _publish(_in_buckets(rows, key, buckets), name, buckets, {})


def merge_by_key(changes: DataFrame, name: str, key: str, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
    """Merge ``changes`` into the stored table ``name``.

    ``combine`` gets the stored rows of the touched partitions and the changes, and returns
    the rows that these partitions have from now on, with the table's columns and no other
    keys.  One merge at a time writes to a table.
    """
    spark = changes.sparkSession
    if not table_exists(spark, name):
        raise ValueError(f"{name} does not exist")
    found = _properties(spark, name)
    state, buckets = found[_STATE], int(found[_BUCKETS])
    touched = [r[0] for r in _in_buckets(changes.select(key), key, buckets).select(BUCKET).distinct().collect()]
    if not touched:
        return
    columns = spark.table(name).columns
    stored = spark.table(state).where(F.col(BUCKET).isin(touched)).select(columns)
    merged = _in_buckets(combine(stored, changes).select(columns), key, buckets)
    _publish(merged, name, buckets, {b: f for b, f in _locations(spark, state).items() if b not in touched})
