"""Jobs over the run table, the model-version registry and search trials."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabmill.operators import runs as R
from tabmill.sources.tables import append_table, overwrite_table, read_table, table_exists, unique_table_name
from tabmill.workspace import Workspace


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_runs")


def _versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_versions")


def latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.latest_run(_runs(spark, data_dir))


def resolve_version(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.resolve_version(_versions(spark, data_dir))


def promotion_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.promotion_gate(_runs(spark, data_dir), _versions(spark, data_dir))


def run_history_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.run_history_dedup(_runs(spark, data_dir))


def run_metric_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.run_metric_long(_runs(spark, data_dir))


def run_leaderboard(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    return R.run_leaderboard(_runs(spark, data_dir), top)


def registry_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.registry_consistency(_versions(spark, data_dir), _runs(spark, data_dir))


def alias_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.alias_history(_versions(spark, data_dir))


def training_snapshot_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.training_snapshot_asof(_runs(spark, data_dir), read_table(spark, data_dir, "survey_responses"))


def register_if_better(spark: SparkSession, data_dir: str, registry: str | None = None) -> DataFrame:
    """Promotion gate over each model's newest finished run; promoted models get
    a new version row appended to the registry and the alias moves with it.

    The registry defaults to a fresh workspace copy of the given version table,
    so the input stays untouched and a rerun decides on the same state.
    """
    ws = Workspace(spark)
    runs = _runs(spark, data_dir)
    name = registry or ws.table(unique_table_name("model_versions_registry"))
    if not table_exists(spark, name):
        append_table(_versions(spark, data_dir), name)
    # The decisions are written before any version row is appended, so the
    # returned result does not change when the registry grows.
    decided_name = ws.table(unique_table_name("promotion_decisions"))
    overwrite_table(R.register_if_better(runs, spark.table(name)), decided_name)
    decided = spark.table(decided_name)
    apply_promotions(spark, decided, runs, name)
    return decided


def apply_promotions(spark: SparkSession, decisions: DataFrame, runs: DataFrame, registry: str) -> None:
    """Append a READY version row for each promoted model.  The alias
    latest-model follows the highest READY version, so appending moves it."""
    r = R.dedup_runs(runs).select("run_id", "model_path")
    rows = (decisions.where(F.col("promote"))
            .join(r, decisions["challenger_run_id"] == r["run_id"], "left")
            .select("model_name", F.col("new_version").alias("version"),
                    F.col("challenger_run_id").alias("run_id"), F.current_timestamp().alias("created_at"),
                    F.lit("READY").alias("status"), F.col("model_path").alias("source")))
    existing = spark.table(registry)
    append_table(rows.select(*existing.columns), registry)


def best_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's winning candidate by unweighted mean fold score."""
    t = read_table(spark, data_dir, "search_trials")
    per = t.groupBy("run_id", "candidate").agg(
        F.first("metric").alias("metric"),
        F.when(F.count(F.when(F.col("score").isNull(), 1)) == 0, F.avg("score")).alias("mean_score"))
    g = per.groupBy("run_id").agg(
        F.first("metric").alias("metric"), F.countDistinct("candidate").cast("int").alias("n_candidates"),
        F.min_by(F.struct("candidate", "mean_score"),
                 F.struct(F.col("mean_score").isNull(), -F.col("mean_score"), F.col("candidate"))).alias("b"))
    has = F.col("b.mean_score").isNotNull()
    return g.select("run_id", "metric", "n_candidates", F.when(has, F.col("b.candidate")).alias("best_candidate"),
                    F.when(has, F.col("b.mean_score")).alias("best_score"))


def search_trial_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and candidate: fold count, failures, mean/std score, mean fit
    time, rank within the run and the candidate's parameters."""
    t = read_table(spark, data_dir, "search_trials")
    no_fail = F.count(F.when(F.col("score").isNull(), 1)) == 0
    per = t.groupBy("run_id", "candidate").agg(
        F.min_by("params", "fold").alias("params"),
        F.count(F.lit(1)).cast("int").alias("n_folds"),
        F.count(F.when(F.col("score").isNull(), 1)).cast("int").alias("n_failed"),
        F.when(no_fail, F.avg("score")).alias("mean_score"),
        F.when(no_fail, F.stddev_pop("score")).alias("std_score"),
        F.avg("fit_seconds").alias("mean_fit_seconds"))
    w = Window.partitionBy("run_id").orderBy(F.col("mean_score").desc_nulls_last())
    return per.withColumn("rank", F.rank().over(w).cast("int")).select(
        "run_id", "candidate", "params", "n_folds", "n_failed", "mean_score", "std_score",
        "mean_fit_seconds", "rank")


def run_append(spark: SparkSession, data_dir: str, record: dict | None = None,
               table: str | None = None) -> DataFrame:
    """Append one run record to the run table; a retried append is a no-op.

    ``record`` holds the run's fields; the run table defaults to a workspace
    table seeded from the given run export.
    """
    from tabmill.models.registry import append_run
    ws = Workspace(spark)
    name = table or ws.table("model_runs")
    if not table_exists(spark, name):
        append_table(_runs(spark, data_dir), name)
    if record is not None:
        append_run(spark, name, record)
    return spark.table(name)

