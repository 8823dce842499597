"""Run records and the model-version registry as ordinary tables.

A run row carries metrics, parameters (all as text), the input signature and
the model's storage path; a version row points a model name at a run.  The
alias latest-model is not stored: it is the READY version with the highest
number, so registering a new version moves it.  Models are saved before their
rows are appended, and an append whose run_id is already present is skipped,
so a retried job never records a run twice.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmill.models import pipeline as P
from tabmill.operators.runs import RUN_COLUMNS, lookup_version
from tabmill.sources.tables import append_table, table_exists
from tabmill.workspace import Workspace

RUN_SCHEMA = ("run_id string, experiment string, model_name string, model_type string, status string, "
              "start_time timestamp, end_time timestamp, metrics map<string,double>, "
              "params map<string,string>, signature string, model_path string, tags array<string>")
VERSION_SCHEMA = "model_name string, version int, run_id string, created_at timestamp, status string, source string"


def new_run_id() -> str:
    return uuid.uuid4().hex


def append_run(spark: SparkSession, table: str, record: dict) -> bool:
    """Append ``record`` unless its run_id is already in ``table``.  Returns
    True when a row was written."""
    if table_exists(spark, table) and spark.table(table).where(
            F.col("run_id") == record["run_id"]).limit(1).count() > 0:
        return False
    row = spark.createDataFrame([tuple(record.get(c) for c in RUN_COLUMNS)], RUN_SCHEMA)
    if table_exists(spark, table):
        row = row.select(*spark.table(table).columns)
    append_table(row, table)
    return True


@dataclass
class Registry:
    """Run table and version registry in a workspace."""

    spark: SparkSession
    runs_table: str
    versions_table: str
    experiment: str = "tabmill"

    @classmethod
    def in_workspace(cls, ws: Workspace, prefix: str = "") -> "Registry":
        return cls(ws.spark, ws.table(f"{prefix}model_runs"), ws.table(f"{prefix}model_versions"))

    def runs(self) -> DataFrame:
        return self.spark.table(self.runs_table) if table_exists(self.spark, self.runs_table) \
            else self.spark.createDataFrame([], RUN_SCHEMA)

    def versions(self) -> DataFrame:
        return self.spark.table(self.versions_table) if table_exists(self.spark, self.versions_table) \
            else self.spark.createDataFrame([], VERSION_SCHEMA)

    def record_run(self, run_id: str, model_name: str, model_type: str, metrics: dict, params: dict,
                   sig: str, model_path: str, start: dt.datetime, tags=()) -> bool:
        rec = {"run_id": run_id, "experiment": self.experiment, "model_name": model_name,
               "model_type": model_type, "status": "FINISHED", "start_time": start,
               "end_time": dt.datetime.now(dt.timezone.utc), "metrics": {k: float(v) for k, v in metrics.items()
                                                                        if v is not None},
               "params": {k: str(v) for k, v in params.items()}, "signature": sig, "model_path": model_path,
               "tags": list(tags)}
        return append_run(self.spark, self.runs_table, rec)

    def register(self, model_name: str, run_id: str, source: str) -> int:
        """Append the next version of ``model_name`` (READY); the alias moves to it.

        Version numbers come from max(version) + 1, so one writer per model
        name is assumed.
        """
        v = self.versions()
        existing = v.where((F.col("model_name") == model_name) & (F.col("run_id") == run_id)).select(
            "version").limit(1).collect()
        if existing:
            return existing[0]["version"]
        top = v.where(F.col("model_name") == model_name).agg(F.max("version")).first()[0]
        version = (top or 0) + 1
        row = self.spark.createDataFrame(
            [(model_name, version, run_id, dt.datetime.now(dt.timezone.utc), "READY", source)], VERSION_SCHEMA)
        if table_exists(self.spark, self.versions_table):
            row = row.select(*self.versions().columns)
        append_table(row, self.versions_table)
        return version

    def resolve(self, model_name: str, version: int | None = None, alias: str | None = "latest-model"):
        """(version, source) for an explicit version or the alias; raises when
        it cannot be resolved."""
        rows = lookup_version(self.versions(), model_name, version, None if version is not None else alias) \
            .collect()
        if not rows:
            raise LookupError(f"model {model_name!r} version {version or alias!r} cannot be resolved")
        return rows[0]["version"], rows[0]["source"]

    def load(self, model_name: str, version: int | None = None, alias: str | None = "latest-model"):
        """(version, PipelineModel, signature); a missing model is an error."""
        v, source = self.resolve(model_name, version, alias)
        try:
            model, sig = P.load(source)
        except Exception as e:
            raise LookupError(f"model {model_name!r} version {v} could not be loaded from {source}") from e
        return v, model, sig
