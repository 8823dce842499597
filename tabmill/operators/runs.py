"""Queries over the run table and the model-version registry.

Both tables are append-only logs in which a record may be delivered twice.  A
run is identified by ``run_id`` and a registry row by ``(model_name,
version)``; repeats of those keys are copies, so deduplication groups by the
key (map columns cannot be grouping keys, and need not be).  "Newest" and
"best" picks use ``max_by``/``min_by`` aggregates, which combine map-side, so a
single hot experiment or model never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabmill.schema import ALIAS_LATEST

RUN_COLUMNS = ["run_id", "experiment", "model_name", "model_type", "status", "start_time", "end_time",
               "metrics", "params", "signature", "model_path", "tags"]


def dedup_runs(runs: DataFrame) -> DataFrame:
    """One row per run_id (repeated deliveries are identical copies)."""
    return runs.dropDuplicates(["run_id"])


def dedup_versions(versions: DataFrame) -> DataFrame:
    """One row per distinct registry row."""
    return versions.dropDuplicates()


def metric(name: str, col: str = "metrics") -> Column:
    """A metric from the map; a missing key or NaN gives null."""
    v = F.try_element_at(F.col(col), F.lit(name))
    return F.when(~F.isnan(v), v)


def run_history_dedup(runs: DataFrame) -> DataFrame:
    """Each distinct run once, with ``n_copies``, the number of deliveries."""
    return (runs.groupBy("run_id")
                .agg(*[F.first(c).alias(c) for c in RUN_COLUMNS if c != "run_id"],
                     F.count(F.lit(1)).alias("n_copies"))
                .select(*RUN_COLUMNS, "n_copies"))


def latest_run(runs: DataFrame, by: str = "experiment") -> DataFrame:
    """Newest run per ``by`` by start_time, ties to the greater run_id."""
    pick = F.max_by(F.struct("run_id", "start_time", "status", "model_path"),
                    F.struct("start_time", "run_id"))
    return runs.groupBy(by).agg(pick.alias("r")).select(by, "r.run_id", "r.start_time", "r.status",
                                                        "r.model_path")


def resolve_version(versions: DataFrame) -> DataFrame:
    """Alias target per model: the READY version with the highest number, with
    its run_id and source, and the count of distinct versions in any status."""
    v = dedup_versions(versions)
    ready = F.col("status") == "READY"
    g = v.groupBy("model_name").agg(
        F.max_by(F.struct("version", "run_id", "source"), F.when(ready, F.col("version"))).alias("r"),
        F.max(F.when(ready, F.col("version"))).alias("latest_version"),
        F.countDistinct("version").alias("n_versions"))
    return g.where(F.col("latest_version").isNotNull()).select(
        "model_name", F.col("latest_version").cast("int"), "r.run_id", "r.source", "n_versions")


def lookup_version(versions: DataFrame, model_name: str, version: int | None = None,
                   alias: str | None = ALIAS_LATEST) -> DataFrame:
    """The registry row for an explicit ``version``, else for ``alias``."""
    if version is not None:
        v = dedup_versions(versions).where((F.col("model_name") == model_name) & (F.col("version") == version))
        return v.select("model_name", "version", "run_id", "source", "status")
    if alias != ALIAS_LATEST:
        raise ValueError(f"unknown alias {alias!r}")
    return (resolve_version(versions.where(F.col("model_name") == model_name))
            .select("model_name", F.col("latest_version").alias("version"), "run_id", "source",
                    F.lit("READY").alias("status")))


def run_metric_long(runs: DataFrame) -> DataFrame:
    """One row per run and metric key: metric before the first underscore,
    split after it, value as stored."""
    r = dedup_runs(runs)
    e = r.select("run_id", "experiment", "model_name", F.explode("metrics").alias("key", "value"))
    pos = F.instr(F.col("key"), "_")
    return e.select("run_id", "experiment", "model_name",
                    F.when(pos > 0, F.left("key", pos - 1)).otherwise(F.col("key")).alias("metric"),
                    F.when(pos > 0, F.expr("substring(key, instr(key, '_') + 1)")).alias("split"),
                    "value")


def run_leaderboard(runs: DataFrame, top: int = 5) -> DataFrame:
    """Top ``top`` FINISHED runs per experiment by validation RMSE (ties by run_id).

    The per-experiment top-k is a window over the already filtered candidates;
    Spark's window top-k optimisation keeps only ``top`` rows per group before
    the final sort.
    """
    r = dedup_runs(runs).where(F.col("status") == "FINISHED").withColumn("rmse_val", metric("rmse_val"))
    r = r.where(F.col("rmse_val").isNotNull())
    w = Window.partitionBy("experiment").orderBy(F.col("rmse_val").asc(), F.col("run_id").asc())
    ranked = r.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("experiment", F.col("rank").cast("int"), "run_id", "model_type", "rmse_val",
                         F.try_element_at(F.col("metrics"), F.lit("r2_val")).alias("r2_val"))


def promotion_gate(runs: DataFrame, versions: DataFrame) -> DataFrame:
    """Per FINISHED run: would it have beaten the model's latest-model version
    registered strictly before it started?

    Runs and READY versions of a model are merged into one time-ordered event
    log and a running maximum carries the alias holder forward (an as-of join
    without forming run-version pairs).
    """
    r = dedup_runs(runs)
    rv = r.select("run_id", F.col("metrics").alias("inc_metrics"))
    v = dedup_versions(versions).where(F.col("status") == "READY")
    events = (
        r.where(F.col("status") == "FINISHED").select(
            "model_name", F.col("start_time").alias("t"), F.lit(1).alias("kind"), "run_id",
            F.lit(None).cast("int").alias("version"), F.lit(None).cast("string").alias("v_run"),
            metric("rmse_val").alias("challenger_rmse_val"))
        .unionByName(v.select(
            "model_name", F.col("created_at").alias("t"), F.lit(0).alias("kind"),
            F.lit(None).cast("string").alias("run_id"), "version", F.col("run_id").alias("v_run"),
            F.lit(None).cast("double").alias("challenger_rmse_val"))))
    # Versions created at exactly a run's start are not "before" it: order runs first.
    w = (Window.partitionBy("model_name").orderBy(F.col("t"), F.col("kind").desc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    holder = F.max(F.when(F.col("kind") == 0, F.struct("version", "v_run"))).over(w)
    out = (events.withColumn("h", holder).where(F.col("kind") == 1)
           .select("run_id", "model_name", F.col("h.version").alias("incumbent_version"),
                   F.col("h.v_run").alias("inc_run"), "challenger_rmse_val"))
    rv = rv.withColumnRenamed("run_id", "inc_run")
    out = out.join(rv, "inc_run", "left").select(
        "run_id", "model_name", "incumbent_version", "challenger_rmse_val",
        metric("rmse_val", "inc_metrics").alias("incumbent_rmse_val"))
    promote = (F.col("incumbent_version").isNull()
               | (F.col("challenger_rmse_val").isNotNull() & F.col("incumbent_rmse_val").isNotNull()
                  & (F.col("challenger_rmse_val") < F.col("incumbent_rmse_val"))))
    return out.select("run_id", "model_name", F.col("incumbent_version").cast("int"),
                      "challenger_rmse_val", "incumbent_rmse_val", promote.alias("promote"))


def register_if_better(runs: DataFrame, versions: DataFrame) -> DataFrame:
    """Per model with a FINISHED run: should its newest finished run become the
    next version?  Strictly lower validation RMSE than the current alias holder
    wins; no holder means promote; a missing challenger RMSE never promotes."""
    r = dedup_runs(runs)
    v = dedup_versions(versions)
    challengers = (r.where(F.col("status") == "FINISHED").groupBy("model_name").agg(
        F.max_by(F.struct("run_id", "metrics"), F.struct("start_time", "run_id")).alias("c"))
        .select("model_name", F.col("c.run_id").alias("challenger_run_id"),
                metric("rmse_val", "c.metrics").alias("challenger_rmse_val")))
    ready = F.col("status") == "READY"
    inc = v.groupBy("model_name").agg(
        F.max_by(F.col("run_id"), F.when(ready, F.col("version"))).alias("incumbent_run_id"),
        F.max(F.when(ready, F.col("version"))).alias("inc_version"),
        F.max("version").alias("max_version"))
    rm = r.select(F.col("run_id").alias("incumbent_run_id"), metric("rmse_val").alias("incumbent_rmse_val"))
    j = (challengers.join(inc, "model_name", "left")
         .withColumn("incumbent_run_id", F.when(F.col("inc_version").isNotNull(), F.col("incumbent_run_id")))
         .join(rm, "incumbent_run_id", "left"))
    c, i = F.col("challenger_rmse_val"), F.col("incumbent_rmse_val")
    promote = (F.when(c.isNull(), F.lit(False))
               .when(F.col("incumbent_run_id").isNotNull()
                     & (F.col("challenger_run_id") == F.col("incumbent_run_id")), F.lit(False))
               .when(F.col("incumbent_run_id").isNull(), F.lit(True))
               .otherwise(i.isNotNull() & (c < i)))
    return j.select("model_name", "challenger_run_id", "incumbent_run_id", "challenger_rmse_val",
                    "incumbent_rmse_val", promote.alias("promote"),
                    F.when(promote, F.coalesce(F.col("max_version"), F.lit(0)) + 1).cast("int")
                    .alias("new_version"))


def registry_consistency(versions: DataFrame, runs: DataFrame) -> DataFrame:
    """(model_name, version, problem) for every registry inconsistency:
    missing_run, model_mismatch, run_not_finished, conflict and gap."""
    v = dedup_versions(versions)
    r = dedup_runs(runs).select("run_id", F.col("model_name").alias("run_model"), F.col("status").alias("run_status"))
    j = v.join(r, "run_id", "left")
    problems = F.array(
        F.when(F.col("run_model").isNull(), F.lit("missing_run")),
        F.when(F.col("run_model").isNotNull() & (F.col("run_model") != F.col("model_name")), F.lit("model_mismatch")),
        F.when(F.col("run_model").isNotNull() & (F.col("run_status") != "FINISHED"), F.lit("run_not_finished")))
    per_row = j.select("model_name", "version", F.explode(problems).alias("problem")).where(
        F.col("problem").isNotNull())
    conflict = (v.groupBy("model_name", "version").agg(F.count(F.lit(1)).alias("k"))
                 .where(F.col("k") > 1).select("model_name", "version", F.lit("conflict").alias("problem")))
    # A gap sits under a version when the next lower number is absent (and the
    # version is above 1): compare each distinct version with its predecessor.
    distinct_v = v.select("model_name", "version").distinct()
    w = Window.partitionBy("model_name").orderBy("version")
    prev = F.lag("version").over(w)
    gaps = (distinct_v.withColumn("prev", prev)
            .where(F.coalesce(F.col("prev"), F.lit(0)) < F.col("version") - 1)
            .select("model_name", "version", F.lit("gap").alias("problem")))
    return per_row.unionByName(conflict).unionByName(gaps).distinct().select(
        "model_name", F.col("version").cast("int"), "problem")


def alias_history(versions: DataFrame) -> DataFrame:
    """Time ranges during which each READY version held the latest-model alias.

    A version takes the alias at its created_at when its number beats every
    earlier holder's; ``held_until`` is the next taker's created_at.
    """
    v = dedup_versions(versions).where(F.col("status") == "READY")
    w = Window.partitionBy("model_name").orderBy("created_at", "version")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    takers = (v.withColumn("best_before", F.max("version").over(before))
               .where(F.col("best_before").isNull() | (F.col("version") > F.col("best_before"))))
    nxt = F.lead("created_at").over(Window.partitionBy("model_name").orderBy("created_at", "version"))
    return takers.select("model_name", F.col("version").cast("int"), "run_id",
                         F.col("created_at").alias("held_from"), nxt.alias("held_until"))


def training_snapshot_asof(runs: DataFrame, survey: DataFrame, label: str = "addiction_level") -> DataFrame:
    """Per FINISHED run: survey rows ingested strictly before it started.

    Survey rows are first reduced to one row per ingest instant (counts and
    per-instant id sets stay distributed), then runs and instants are merged in
    a time-ordered log with running sums, so no run-row pairs form.
    """
    r = dedup_runs(runs).where(F.col("status") == "FINISHED")
    ok = F.col(label).isNotNull() & ~F.isnan(F.col(label))
    per_t = survey.groupBy("ingested_at").agg(F.count(F.lit(1)).alias("n"),
                                              F.count(F.when(ok, 1)).alias("u"))
    # First ingest instant of each id: an id counts for runs starting after it.
    first_seen = survey.groupBy("response_id").agg(F.min("ingested_at").alias("ingested_at")) \
        .groupBy("ingested_at").agg(F.count(F.lit(1)).alias("ids"))
    survey_events = per_t.join(first_seen, "ingested_at", "full").select(
        F.col("ingested_at").alias("t"), F.lit(0).alias("kind"), F.lit(None).cast("string").alias("run_id"),
        F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("u", F.lit(0)).alias("u"),
        F.coalesce("ids", F.lit(0)).alias("ids"))
    run_events = r.select(F.col("start_time").alias("t"), F.lit(1).alias("kind"), "run_id",
                          F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("u"),
                          F.lit(0).cast("bigint").alias("ids"))
    # Runs sort before survey instants at the same time (strictly before).
    # Sums run within each day and go on from the totals of the days before, so that only
    # one row a day is ordered in a single task.
    events = survey_events.unionByName(run_events).withColumn("day", F.to_date("t"))
    w = (Window.partitionBy("day").orderBy("t", F.col("kind").desc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    counts = {"n": "n_rows", "u": "n_usable", "ids": "n_ids"}
    days = events.groupBy("day").agg(*(F.sum(c).alias(c) for c in counts)).select(
        "day", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in counts))
    ev = (events.select("day", "kind", "run_id", *(F.sum(c).over(w).alias(c) for c in counts)).where(F.col("kind") == 1)
          .join(days, "day").select("run_id", *((F.col(c) + F.col(f"{c}_before")).alias(name) for c, name in counts.items())))
    p = F.col("params")

    def as_int(k: str) -> Column:
        s = F.try_element_at(p, F.lit(k))
        return F.when(s.rlike(r"^\s*[+-]?[0-9]+\s*$"), F.trim(s).try_cast("bigint"))
    recorded = as_int("n_train") + as_int("n_val") + as_int("n_test")
    rr = r.select("run_id", "start_time", recorded.alias("recorded_n"))
    return rr.join(ev.select("run_id", "n_rows", "n_usable", "n_ids"), "run_id").select(
        "run_id", "start_time", F.col("n_rows").cast("bigint"), F.col("n_usable").cast("bigint"),
        F.col("n_ids").cast("bigint"), "recorded_n")
