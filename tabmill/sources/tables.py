"""Table reads and writes: Parquet inputs, catalog tables, CSV files.

Input tables are single Parquet datasets named ``<dir>/<name>.parquet``.  Named
tables live in the session catalog under three-part names
(``spark_catalog.<database>.<table>``), so they sit in the configured
warehouse, which on a cluster is shared storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

CATALOG = "spark_catalog"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def ensure_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {CATALOG}.{database}")


def qualified(database: str, table: str) -> str:
    return f"{CATALOG}.{database}.{table}"


def unique_table_name(prefix: str) -> str:
    """A fresh table name, so repeated jobs never collide."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def table_location(spark: SparkSession, name: str) -> str:
    """Storage folder of a three-part table name inside the warehouse."""
    parts = name.split(".")
    db, table = parts[-2], parts[-1]
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{root}/{db}.db/{table}"


def _current(spark: SparkSession, name: str) -> dict[str, str]:
    """Storage facts of an existing table, such as ``Type`` and ``Location``."""
    return {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}


def register_location(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> None:
    """Let the table ``name`` consist of the files at ``path``.

    An existing table with the same columns changes over in one step.  With other columns
    its entry is made anew; the files of both versions stay.  A table whose files belong to
    the catalog is refused, because they would be deleted with its entry.
    """
    if table_exists(spark, name):
        if _current(spark, name).get("Type") == "MANAGED":
            raise ValueError(f"{name} exists and its files belong to the catalog")
        if spark.table(name).schema == spark.read.format(fmt).load(path).schema:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            spark.catalog.refreshTable(name)
            return
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE TABLE {name} USING {fmt} LOCATION '{path}'")


def overwrite_table(df: DataFrame, name: str) -> None:
    """Create ``name`` or replace its whole content with ``df``.

    The rows go into a new folder, and only when all are written does the table change over
    to it.  If the job fails before, the table is as it was; readers of the earlier content
    can finish.  Folders of earlier contents stay until their owner removes them.
    """
    path = f"{table_location(df.sparkSession, name)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    register_location(df.sparkSession, name, path)


def _add_files(df: DataFrame, folder: str) -> None:
    """Write ``df`` beside the files in ``folder``.  Each writer prepares its files in a hidden
    folder of its own: Spark's writers of one folder delete each other's unfinished files."""
    spark = df.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path
    own = f"{folder}/_{uuid.uuid4().hex}"
    files = path(own).getFileSystem(spark._jsc.hadoopConfiguration())
    try:
        df.write.parquet(own)
        for file in files.listStatus(path(own)):
            name = file.getPath().getName()
            if not name.startswith(("_", ".")) and not files.rename(file.getPath(), path(f"{folder}/{name}")):
                raise OSError(f"{name} could not be moved to {folder}")
    finally:
        files.delete(path(own), True)


def append_table(df: DataFrame, name: str) -> None:
    """Append ``df`` to ``name`` (created on first use).  Several jobs may append at a time."""
    spark = df.sparkSession
    if table_exists(spark, name):
        _add_files(df, _current(spark, name)["Location"])
        spark.catalog.refreshTable(name)
    else:
        path = table_location(spark, name)
        _add_files(df, path)
        register_location(spark, name, path)


def stored_table(spark: SparkSession, name: str, schema: str) -> DataFrame:
    """The table ``name``, which is only ever appended to; empty if nothing was yet.  Its
    rows are found again by a session whose catalog has forgotten the table."""
    if not table_exists(spark, name):
        path = table_location(spark, name)
        try:
            spark.read.schema(schema).parquet(path)
        except AnalysisException:
            return spark.createDataFrame([], schema)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING parquet LOCATION '{path}'")
    spark.catalog.refreshTable(name)  # other sessions may have appended
    return spark.table(name)


def discard_table(spark: SparkSession, name: str) -> None:
    """Remove a table with its files.  Only for a table that the same job made under a
    :func:`unique_table_name`."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    folder = spark._jvm.org.apache.hadoop.fs.Path(table_location(spark, name))
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
             null_value: str = "NA") -> DataFrame:
    """Read headered CSV files.

    Quoted fields may hold commas and doubled quotes; empty fields and
    ``null_value`` read as null.  With a ``schema`` the types are fixed; without
    one they are inferred in an extra pass, which suits exploration only.
    """
    reader = (spark.read.option("header", True).option("escape", '"').option("quote", '"')
              .option("nullValue", null_value).option("mode", "PERMISSIVE"))
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)
