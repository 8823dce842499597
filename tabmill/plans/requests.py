"""Jobs over the scoring-request log and request bodies built from the survey."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabmill.functions.codes import missing
from tabmill.operators import requests as Q
from tabmill.operators.encode import preprocess
from tabmill.operators.profile import utc_date
from tabmill.plans.survey import latest_snapshot_by_label
from tabmill.schema import LABEL, MODEL_INPUTS
from tabmill.sources.tables import overwrite_table, read_table
from tabmill.workspace import Workspace


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scoring_requests")


def request_body_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layout, validity, row count and failure reason per distinct request;
    invalid requests are written to a quarantine table."""
    ws = Workspace(spark)
    parsed = Q.parse_bodies(Q.dedup_requests(_requests(spark, data_dir)))
    name = ws.table("request_validation")
    overwrite_table(parsed.select("request_id", "endpoint", "received_at", "body", "layout", "valid",
                                  "n_rows", "reason"), name)
    out = spark.table(name)
    overwrite_table(out.where(~F.col("valid")), ws.table("request_quarantine"))
    return out.select("request_id", "layout", "valid", "n_rows", "reason")


def request_rows_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = Q.parse_bodies(Q.dedup_requests(_requests(spark, data_dir)))
    return Q.explode_rows(parsed)


def endpoint_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per endpoint and UTC day: requests, rows of valid bodies, invalid bodies."""
    parsed = Q.parse_bodies(Q.dedup_requests(_requests(spark, data_dir)))
    return parsed.groupBy("endpoint", utc_date("received_at").alias("day")).agg(
        F.countDistinct("request_id").alias("n_requests"),
        F.coalesce(F.sum(F.when(F.col("valid"), F.col("n_rows"))), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count(F.when(~F.col("valid"), 1)).alias("n_invalid"))


def request_label_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request row naming an answer sheet, with that sheet's current label.

    The survey side is first reduced to one row per id (an aggregate), so the
    join is one-to-at-most-one and never multiplies rows.
    """
    parsed = Q.parse_bodies(Q.dedup_requests(_requests(spark, data_dir)))
    rows = Q.explode_rows(parsed).where(F.col("row_ref").isNotNull()).select("request_id", "pos", "row_ref")
    current = latest_snapshot_by_label(read_table(spark, data_dir, "survey_responses")).select(
        F.col("response_id").alias("row_ref"), F.lit(True).alias("matched"), LABEL)
    j = rows.join(current, "row_ref", "left")
    return j.select("request_id", "pos", "row_ref", F.coalesce("matched", F.lit(False)).alias("matched"), LABEL)


def requests_encode(spark: SparkSession, data_dir: str, batch_size: int = 100) -> DataFrame:
    """Split-layout request bodies of the encoded survey rows, batched by
    floor(response_id / batch_size)."""
    s = preprocess(read_table(spark, data_dir, "survey_responses"))
    batch = F.floor(F.col("response_id") / F.lit(batch_size)).cast("bigint")
    return Q.encode_requests(s, batch, ["response_id", "ingested_at"], "response_id", MODEL_INPUTS)


def requests_score(spark: SparkSession, data_dir: str, model_path: str, failed_table: str | None = None) -> DataFrame:
    """Score every logged request with the stored model: one prediction per
    request row in input order; failed requests are written with their reason."""
    from tabmill.models import pipeline as P
    ws = Workspace(spark)
    model, sig = P.load(model_path)
    parsed = Q.parse_bodies(Q.dedup_requests(_requests(spark, data_dir)))
    overwrite_table(parsed.where(~F.col("valid")).select("request_id", "endpoint", "received_at", "reason"),
                    failed_table or ws.table("request_failures"))
    rows = Q.explode_rows(parsed)
    return P.predict(model, rows, sig).select("request_id", "pos", "prediction")


def endpoint_test_scoring(spark: SparkSession, data_dir: str, model_path: str, batch_rows: int = 100,
                          seed: int = 42) -> DataFrame:
    """Send the test split as split-layout request bodies in bounded batches,
    score them as the endpoint would, join the predictions back by (batch,
    position) and report test RMSE and R².  A failed request raises."""
    from tabmill.models import pipeline as P
    from tabmill.models.training import model_frame
    from tabmill.operators.metrics import regression_metrics
    model, sig = P.load(model_path)
    mf = model_frame(read_table(spark, data_dir, "survey_responses"), seed=seed)
    n_test = mf.sizes["test"]
    n_batches = max(1, -(-n_test // batch_rows))
    test = mf.part("test").withColumn(
        "batch_id", F.pmod(F.xxhash64("response_id", "ingested_at"), F.lit(n_batches)).cast("bigint"))
    order = ["response_id", "ingested_at"]
    bodies = Q.encode_requests(test, F.col("batch_id"), order, "response_id", MODEL_INPUTS)
    parsed = Q.parse_bodies(bodies.withColumnRenamed("batch_id", "request_id"))
    preds = P.predict(model, Q.explode_rows(parsed), sig).select(
        F.col("request_id").alias("batch_id"), "pos", "prediction")
    vals = F.array(*[F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")) for c in MODEL_INPUTS])
    w = Window.partitionBy("batch_id").orderBy(*order, "_row")
    labelled = (test.withColumn("_row", vals).withColumn("pos", (F.row_number().over(w) - 1).cast("int"))
                .select("batch_id", "pos", LABEL))
    joined = labelled.join(preds, ["batch_id", "pos"], "inner")
    r = regression_metrics(joined, LABEL, "prediction").first()
    if r["n"] != n_test:
        bad = parsed.where(~F.col("valid")).select("request_id", "reason").first()
        if bad:
            raise RuntimeError(f"request {bad['request_id']} failed: {bad['reason']}")
        raise RuntimeError(f"scored {r['n']} of {n_test} test rows")
    return spark.createDataFrame([("test", r["n"], r["rmse"], r["r2"])], "split string, n bigint, rmse double, r2 double")


def _request_rows(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    """The rows of all valid request bodies; a request logged twice counts once."""
    parsed = Q.parse_bodies(Q.dedup_requests(_requests(spark, data_dir)))
    return Q.explode_rows(parsed, keep=["request_id", *keep])


def served_error_weekly(spark: SparkSession, data_dir: str, model_path: str) -> DataFrame:
    """Per endpoint and week (from Monday, UTC): how far the served model's predictions are
    off where the answer sheet's label is known by now."""
    from tabmill.models import pipeline as P
    model, sig = P.load(model_path)
    scored = P.predict(model, _request_rows(spark, data_dir, "endpoint", "received_at"), sig)
    current = latest_snapshot_by_label(read_table(spark, data_dir, "survey_responses"))
    labels = current.where(~missing(LABEL)).select(F.col("response_id").alias("row_ref"), F.col(LABEL).alias("label"))
    off = F.col("prediction") - F.col("label")
    return (scored.join(labels, "row_ref", "left")
            .groupBy("endpoint", F.trunc(utc_date("received_at"), "week").alias("week_start")).agg(
                F.count("*").alias("n_rows"), F.count("label").alias("n_labelled"),
                F.avg("prediction").alias("mean_prediction"), F.avg("label").alias("mean_label"), F.avg(off).alias("bias"),
                F.sqrt(F.avg(off * off)).alias("rmse")))


def endpoint_update_preview(spark: SparkSession, data_dir: str, served_path: str, new_path: str) -> DataFrame:
    """Per endpoint: how predictions for its logged requests would change with a new model."""
    from tabmill.models import pipeline as P
    (served, served_sig), (new, new_sig) = P.load(served_path), P.load(new_path)
    rows = P.predict(served, _request_rows(spark, data_dir, "endpoint"), served_sig).withColumnRenamed("prediction", "served")
    both = P.predict(new, rows, new_sig)
    change = F.abs(F.col("prediction") - F.col("served"))
    return both.groupBy("endpoint").agg(
        F.count("*").alias("n_rows"), F.avg("served").alias("mean_served"), F.avg("prediction").alias("mean_new"),
        F.avg(change).alias("mean_change"), F.max(change).alias("max_change"))
