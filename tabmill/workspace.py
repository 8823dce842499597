"""Where jobs keep what they write: catalog tables, models and checkpoints.

Tables go to the session catalog under one database (default ``tabmill``), so
they land in the configured warehouse.  Models and stream checkpoints go under
``tabmill.store.root`` when set, else under the warehouse directory; on a
cluster both are shared storage.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tabmill.sources.tables import ensure_database, qualified


@dataclass
class Workspace:
    spark: SparkSession
    database: str = "tabmill"
    root: str | None = None

    def __post_init__(self):
        if self.root is None:
            self.root = (self.spark.conf.get("tabmill.store.root", None)
                         or self.spark.conf.get("spark.sql.warehouse.dir"))
        self.root = self.root.rstrip("/")
        ensure_database(self.spark, self.database)

    def table(self, name: str) -> str:
        return qualified(self.database, name)

    def path(self, *parts: str) -> str:
        return "/".join([self.root, "tabmill_store", *parts])

    def fresh_path(self, *parts: str) -> str:
        return self.path(*parts, uuid.uuid4().hex[:12])

    @contextmanager
    def scratch_path(self):
        """A new path for the block's intermediate files, which are removed at its end."""
        path = self.fresh_path("scratch")
        try:
            yield path
        finally:
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, as named in ``spark.checkpoint.dir``."""
    d = spark.sparkContext.getCheckpointDir()
    return d or spark.conf.get("spark.checkpoint.dir", None)
