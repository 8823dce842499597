"""Exactly-once micro-batch sinks for ``foreachBatch`` streams.

Each micro-batch writes its output to its own folder ``<root>/batch_id=<n>``
with overwrite.  Spark replays an uncommitted batch with the same id and the
same input after a restart, so a replay rewrites the same folder: nothing is
lost and nothing is written twice.  Readers see all batches by reading the
root (the batch id becomes a partition column).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")


def read_batches(spark: SparkSession, root: str, schema: str, before: int | None = None) -> DataFrame:
    """All committed batch outputs under ``root`` (optionally only ids below
    ``before``), or an empty frame of ``schema`` when none exist yet."""
    try:
        df = spark.read.schema(schema + ", batch_id bigint").parquet(root)
    except AnalysisException:
        return spark.createDataFrame([], schema + ", batch_id bigint")
    if before is not None:
        df = df.where(df["batch_id"] < before)
    return df


def latest_batch(spark: SparkSession, root: str, schema: str, before: int) -> DataFrame:
    """Output of the newest batch below ``before`` (for state kept as a full
    snapshot per batch)."""
    df = read_batches(spark, root, schema, before)
    ids = [r[0] for r in df.select("batch_id").distinct().collect()]
    if not ids:
        return spark.createDataFrame([], schema + ", batch_id bigint")
    return df.where(df["batch_id"] == max(ids))
