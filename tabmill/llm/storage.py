"""Keep intermediate rows where a lost executor cannot take them along."""

from __future__ import annotations

import gc
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate data, named in ``spark.checkpoint.dir``;
    only where that is unset, a folder inside the warehouse."""
    return (spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
            or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/checkpoints")


def saved(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and go on from a copy in the shared folder.

    Spark deletes the shuffle files of finished steps when the driver has collected their
    DataFrames as garbage.  It is asked to do so here, as a large heap may wait for hours.
    """
    spark = rows.sparkSession
    gc.collect()
    spark._jvm.System.gc()
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    return rows.checkpoint()


def written(rows: DataFrame) -> tuple[DataFrame, str]:
    """Write ``rows`` as Parquet into a new folder and read them again; also returns the folder."""
    path = f"{shared_folder(rows.sparkSession)}/{uuid.uuid4().hex}.parquet"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path), path


def remove_written(spark: SparkSession, path: str) -> None:
    """Remove a folder that :func:`written` made."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
