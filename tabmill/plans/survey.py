"""Jobs over the survey table: load checks, encoders, splits, samples, profiles
and data-quality reports.  Each job takes the session and the folder holding
the input tables and returns a DataFrame; side outputs are written as tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmill.functions import codes as fc
from tabmill.functions.codes import gender_code, missing, purpose_code
from tabmill.operators import encode, metrics, profile, split
from tabmill.operators.encode import label_encode, preprocess
from tabmill.schema import CATEGORICAL, LABEL, NUMERIC_FEATURES
from tabmill.sources.keyed_tables import create_keyed_table, merge_by_key
from tabmill.sources.tables import (discard_table, overwrite_table, read_table, register_location, table_exists,
                                    unique_table_name)
from tabmill.workspace import Workspace

SURVEY = "survey_responses"
FIRST_YEAR_END = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)


def survey(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SURVEY)


def survey_table_load_check(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Load the survey table by name and confirm it holds rows; fails when it
    is missing or empty."""
    name = table or register_survey(spark, data_dir)
    if not table_exists(spark, name):
        raise ValueError(f"table {name} does not exist")
    n = spark.table(name).count()
    if n == 0:
        raise ValueError(f"table {name} is empty")
    return spark.createDataFrame([(SURVEY if table is None else table, n, n > 0)],
                                 "table_name string, n bigint, ok boolean")


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The survey table read by its three-part catalog name, unchanged.

    The Parquet data is registered as an external catalog table (no copy), then
    read through the catalog.
    """
    name = register_survey(spark, data_dir)
    return spark.table(name)


def register_survey(spark: SparkSession, data_dir: str) -> str:
    """Register the survey Parquet data as ``<db>.survey_responses``; returns the name."""
    ws = Workspace(spark)
    name = ws.table(SURVEY)
    register_location(spark, name, f"{data_dir.rstrip('/')}/{SURVEY}.parquet")
    return name


def table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the first-year rows to a new named table, replace it whole with all
    rows, read it back and compare with the source."""
    ws = Workspace(spark)
    name = ws.table(unique_table_name("survey_overwrite"))
    src = survey(spark, data_dir)
    first = src.where(F.col("ingested_at") < F.lit(FIRST_YEAR_END))
    overwrite_table(first, name)
    n_first = spark.table(name).count()
    overwrite_table(src, name)
    back = spark.table(name)
    n_second = src.count()
    n_read = back.count()
    equal_rows = multiset_equal(back, src)
    schema_equal = [(f.name, f.dataType) for f in back.schema.fields] == [
        (f.name, f.dataType) for f in src.schema.fields]
    discard_table(spark, name)
    return spark.createDataFrame([(n_first, n_second, n_read, equal_rows, schema_equal)],
                                 "n_first bigint, n_second bigint, n_read bigint, equal_rows boolean, "
                                 "schema_equal boolean")


def multiset_equal(a: DataFrame, b: DataFrame) -> bool:
    """True when ``a`` and ``b`` hold the same rows with the same multiplicities.

    Rows are counted per distinct value on both sides (a shuffle of partial
    counts) and compared with a null-safe full join; nothing is collected but
    the final mismatch count.
    """
    cols = b.columns
    ca = a.groupBy(*cols).agg(F.count(F.lit(1)).alias("__na"))
    cb = b.groupBy(*cols).agg(F.count(F.lit(1)).alias("__nb"))
    cond = [ca[c].eqNullSafe(cb[c]) for c in cols]
    j = ca.join(cb, cond, "full")
    return j.where(~F.coalesce(F.col("__na"), F.lit(0)).eqNullSafe(F.coalesce(F.col("__nb"), F.lit(0)))
                   ).limit(1).count() == 0


def encode_with_default(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey(spark, data_dir).select("response_id", "gender", gender_code("gender").alias("gender_encode"))


def encode_or_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey(spark, data_dir).select("response_id", "phone_usage_purpose",
                                          purpose_code("phone_usage_purpose").alias("phone_usage_purpose_encode"))


def digits_to_int(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey(spark, data_dir).select("response_id", "school_grade",
                                          fc.digits_to_int("school_grade").alias("school_grade_encode"))


def strip_suffix_to_int(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey(spark, data_dir).select("response_id", "school_grade",
                                          fc.strip_suffix_to_int("school_grade").alias("grade_number"))


def label_encode_purpose(spark: SparkSession, data_dir: str) -> DataFrame:
    s = survey(spark, data_dir).select("response_id", "phone_usage_purpose")
    return label_encode(s, "phone_usage_purpose", "purpose_label")


def preprocess_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    return preprocess(survey(spark, data_dir))


def feature_label_select(spark: SparkSession, data_dir: str) -> DataFrame:
    return encode.feature_label_select(preprocess(survey(spark, data_dir)))


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total rows and the exact sizes of a 60/20/20 split of them."""
    n = survey(spark, data_dir).count()
    sizes = split.floor_sizes((0.6, 0.2))(n)
    return spark.createDataFrame([("all", n), ("train", sizes[0]), ("val", sizes[1]), ("test", sizes[2])],
                                 "split string, n bigint")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.column_profile(survey(spark, data_dir)).withColumn("position", F.col("position").cast("int"))


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.distinct_values(survey(spark, data_dir), CATEGORICAL)


def histogram(spark: SparkSession, data_dir: str, col: str = "weekend_usage_hours", k: int = 10) -> DataFrame:
    return profile.histogram(survey(spark, data_dir), col, k)


def histogram_all(spark: SparkSession, data_dir: str, k: int = 30) -> DataFrame:
    s = survey(spark, data_dir)
    return profile.histogram_all(s, profile.numeric_columns(s), k)


def survey_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column profile, with the categorical values and histograms written as
    side tables (the notebook's printouts and plots, as tables)."""
    ws = Workspace(spark)
    s = survey(spark, data_dir)
    overwrite_table(profile.distinct_values(s, CATEGORICAL), ws.table("profile_distinct_values"))
    overwrite_table(profile.histogram(s, "weekend_usage_hours", 10), ws.table("profile_histogram"))
    overwrite_table(profile.histogram_all(s, profile.numeric_columns(s), 30), ws.table("profile_histogram_all"))
    return profile.column_profile(s).select(F.col("position").cast("int"), "column_name", "data_type",
                                            "non_missing")


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_distinct_counts(survey(spark, data_dir)).select("column_name", "approx_distinct")


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_quantiles(survey(spark, data_dir), NUMERIC_FEATURES + [LABEL]).select(
        "column_name", "n", "q1", "median", "q3")


def batch_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    s = survey(spark, data_dir)
    cols = [c for c in s.columns if c not in ("response_id", "ingested_at")]
    return profile.null_rates(s, profile.utc_date("ingested_at"), cols)


def rmse(spark: SparkSession, data_dir: str, x: str = "daily_usage_hours") -> DataFrame:
    """Least-squares baseline of the label on one feature, and its RMSE over
    the same rows."""
    rows = metrics.usable(survey(spark, data_dir), LABEL, x)
    n, slope, intercept = metrics.ols_line(rows, LABEL, x)
    if slope is None:
        return spark.createDataFrame([(n, None, None, None)], "n bigint, slope double, intercept double, "
                                                              "rmse double")
    p = metrics.line_prediction(x, slope, intercept)
    r = rows.select(F.sqrt(F.avg((F.col(LABEL) - p) ** 2)).alias("rmse"))
    return r.select(F.lit(n).cast("bigint").alias("n"), F.lit(slope).alias("slope"),
                    F.lit(intercept).alias("intercept"), "rmse")


def split_metrics_report(spark: SparkSession, data_dir: str, x: str = "daily_usage_hours",
                         seed: int = 42) -> DataFrame:
    """Exact 60/20/20 split of usable rows; a line fitted on train, measured on
    each split.  The membership is written as a side table and the report is
    computed from what was written."""
    ws = Workspace(spark)
    rows = metrics.usable(survey(spark, data_dir), LABEL, x)
    parts, _ = split.exact_split(rows, seed=seed)
    name = ws.table("split_membership")
    overwrite_table(parts.select("response_id", "ingested_at", x, LABEL, "split"), name)
    written = spark.table(name)
    _, slope, intercept = metrics.ols_line(written.where(F.col("split") == "train"), LABEL, x)
    scored = written.withColumn("__p", metrics.line_prediction(x, slope, intercept))
    return metrics.regression_metrics(scored, LABEL, "__p", ["split"]).select(
        "split", "n", "mean_label", "rmse", "r2")


def segment_error_report(spark: SparkSession, data_dir: str, x: str = "daily_usage_hours") -> DataFrame:
    """Per school: n, mean label and RMSE of the global least-squares line.

    The aggregation is partial per task before the shuffle, so a school holding
    a tenth of the rows sends one partial row per task, not its rows.
    """
    rows = metrics.usable(survey(spark, data_dir), LABEL, x)
    _, slope, intercept = metrics.ols_line(rows, LABEL, x)
    p = metrics.line_prediction(x, slope, intercept)
    return rows.groupBy("school_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg(LABEL).alias("mean_label"),
        F.sqrt(F.avg((F.col(LABEL) - p) ** 2)).alias("rmse"))


def _ids(df: DataFrame, col: str) -> DataFrame:
    return df.select("response_id", "ingested_at", col)


def weighted_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return _ids(split.weighted_split(survey(spark, data_dir), (0.7, 0.15, 0.15), seed), "split")


def exact_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return _ids(split.exact_split(survey(spark, data_dir), seed)[0], "split")


def holdout_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return _ids(split.holdout_split(survey(spark, data_dir), seed)[0], "split")


def kfold_assign(spark: SparkSession, data_dir: str, seed: int = 42, k: int = 5) -> DataFrame:
    return _ids(split.kfold_assign(survey(spark, data_dir), k, seed), "fold")


def leak_free_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """60/20/20 by answer-sheet id: every row of one id lands in one split."""
    s = survey(spark, data_dir)
    return _ids(split.weighted_split(s, (0.6, 0.2, 0.2), seed, key=["response_id"]), "split")


def sample_fraction(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    return split.sample_fraction(survey(spark, data_dir), fraction, seed)


def sample_n(spark: SparkSession, data_dir: str, n: int = 10, seed: int = 42) -> DataFrame:
    return split.sample_n(survey(spark, data_dir), n, seed)


def head_n(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return split.head_n(survey(spark, data_dir), ["ingested_at", "response_id"], n)


def except_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category combinations seen in the survey but never in its first year."""
    s = survey(spark, data_dir)
    cols = ["school_id", "gender", "school_grade", "phone_usage_purpose"]
    return split.except_distinct(s.select(*cols), s.where(F.col("ingested_at") < F.lit(FIRST_YEAR_END)).select(*cols))


def survey_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids that occur more than once: exact re-uploads versus corrections.

    Distinct rows per id are counted by grouping on every column first (a hot
    id's copies collapse map-side), then per id.
    """
    s = survey(spark, data_dir)
    per_row = s.groupBy(*s.columns).agg(F.count(F.lit(1)).alias("k"))
    g = per_row.groupBy("response_id").agg(
        F.sum("k").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"),
        F.min("ingested_at").alias("first_ingested_at"), F.max("ingested_at").alias("last_ingested_at"))
    return g.where(F.col("n_rows") > 1).select(
        "response_id", F.col("n_rows").cast("bigint"), F.col("n_distinct").cast("bigint"),
        "first_ingested_at", "last_ingested_at", (F.col("n_distinct") > 1).alias("conflicting"))


def invalid_reasons(df: DataFrame) -> DataFrame:
    """Append ``reasons``: the sorted distinct rule codes a row breaks."""
    y = F.col(LABEL)
    nan_any = F.lit(False)
    neg_any = F.lit(False)
    for c in NUMERIC_FEATURES:
        nan_any = nan_any | F.coalesce(F.isnan(F.col(c)), F.lit(False))
        neg_any = neg_any | F.coalesce(F.col(c) < 0, F.lit(False))
    age = F.col("age")
    codes = F.array(
        F.when(missing(LABEL), F.lit("label_missing")),
        F.when(~missing(LABEL) & ((y < 1) | (y > 10)), F.lit("label_range")),
        F.when(nan_any, F.lit("nan_feature")),
        F.when(neg_any, F.lit("negative_value")),
        F.when(age.isNotNull() & ~F.isnan(age) & ((age < 10) | (age > 25)), F.lit("age_range")))
    return df.withColumn("reasons", F.array_sort(F.filter(codes, lambda c: c.isNotNull())))


def survey_invalid_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows unfit for training, with every rule they break; written to a
    quarantine table (training uses only rows with no flag)."""
    ws = Workspace(spark)
    flagged = invalid_reasons(survey(spark, data_dir)).where(F.size("reasons") > 0)
    out = flagged.select("response_id", "ingested_at", "reasons")
    overwrite_table(flagged, ws.table("survey_quarantine"))
    return out


def clean_training_rows(df: DataFrame) -> DataFrame:
    """Rows that break no data-quality rule."""
    return invalid_reasons(df).where(F.size("reasons") == 0).drop("reasons")


def category_code_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw category value with its fixed-map code and row count."""
    d = profile.distinct_values(survey(spark, data_dir), CATEGORICAL)
    v = F.col("value")
    code = (F.when(F.col("column_name") == "gender", gender_code(v))
             .when(F.col("column_name") == "school_grade", fc.digits_to_int(v))
             .otherwise(purpose_code(v)))
    mapped = (F.when(F.col("column_name") == "gender",
                     F.coalesce(v.isin("Female", "Male", "Other"), F.lit(False)))
               .otherwise(code.isNotNull()))
    return d.select("column_name", "value", code.alias("code"), "n", mapped.alias("mapped"))


def grade_parser_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    g = survey(spark, data_dir).groupBy("school_grade").agg(F.count(F.lit(1)).alias("n"))
    d, s = fc.digits_to_int("school_grade"), fc.strip_suffix_to_int("school_grade")
    return g.select("school_grade", d.alias("digits_value"), s.alias("suffix_value"), "n").where(
        ~F.col("digits_value").eqNullSafe(F.col("suffix_value")))


def purpose_code_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    g = survey(spark, data_dir).groupBy("phone_usage_purpose").agg(F.count(F.lit(1)).alias("n"))
    learned = label_encode(g, "phone_usage_purpose", "learned_code")
    return learned.select("phone_usage_purpose", purpose_code("phone_usage_purpose").alias("fixed_code"),
                          "learned_code", "n").where(~F.col("fixed_code").eqNullSafe(F.col("learned_code")))


def _snapshot_order(df: DataFrame):
    y = F.col(LABEL)
    yk = F.when(y.isNull(), F.lit(0)).when(F.isnan(y), F.lit(2)).otherwise(F.lit(1))
    return [F.col("ingested_at"), F.col("submitted_at").isNotNull(),
            F.coalesce(F.col("submitted_at"), F.col("ingested_at")), yk, F.when(yk == 1, y)]


def latest_snapshot(df: DataFrame, on_conflict: str = "resolve") -> DataFrame:
    """One row per response_id: the greatest ingested_at, then submitted_at
    (null lowest), then label (null lowest, NaN above every number).

    Different rows that still tie are a conflict: ``on_conflict="fail"``
    raises; ``"resolve"`` (the default) keeps the greatest row in column order,
    so the result is deterministic.  Either way the pick is a ``max`` over one
    struct per id, combined map-side, so a hot id never gathers its rows in
    one task.
    """
    cols = df.columns
    key = F.struct(*[c.alias(f"_k{i}") for i, c in enumerate(_snapshot_order(df))])
    row = F.struct(*[F.col(c) for c in cols])
    best = df.groupBy("response_id").agg(F.max(F.struct(key.alias("k"), row.alias("r"))).alias("b"))
    if on_conflict == "fail":
        tied = snapshot_ties(df).first()
        if tied:
            raise ValueError(f"conflicting rows tie for response_id {tied['response_id']}")
    elif on_conflict != "resolve":
        raise ValueError(f"unknown on_conflict {on_conflict!r}")
    return best.select("b.r.*")


def snapshot_ties(df: DataFrame) -> DataFrame:
    """Ids whose newest rows differ although upload, submission and label are the same."""
    newest = F.struct(*_snapshot_order(df))
    distinct = df.groupBy("response_id", newest.alias("newest")).agg(
        (F.min(F.xxhash64(*df.columns)) != F.max(F.xxhash64(*df.columns))).alias("tied"))
    return distinct.groupBy("response_id").agg(F.max_by("tied", "newest").alias("tied")).where("tied").select("response_id")


def merge_snapshot(batch: DataFrame, table: str) -> None:
    """Merge a batch of survey rows into the stored snapshot.  After any batches, in any
    order, the table equals the snapshot of all their rows."""
    merge_by_key(batch, table, "response_id", lambda stored, rows: latest_snapshot(stored.unionByName(rows)))


def survey_latest_snapshot(spark: SparkSession, data_dir: str, on_conflict: str = "resolve") -> DataFrame:
    """The current row of every answer sheet: the earlier batches are stored as one, the
    newest batch is merged into them as each week's is.  Ids whose newest rows tie and yet
    differ are written to a table."""
    ws = Workspace(spark)
    rows = survey(spark, data_dir)
    last = rows.agg(F.max("ingested_at")).first()[0]
    name = ws.table("survey_snapshot")
    overwrite_table(snapshot_ties(rows), ws.table("survey_snapshot_ties"))
    create_keyed_table(latest_snapshot(rows.where(F.col("ingested_at") < F.lit(last)), on_conflict), name, "response_id")
    merge_snapshot(rows.where(F.col("ingested_at") >= F.lit(last)), name)
    return spark.table(name)


def latest_snapshot_by_label(df: DataFrame) -> DataFrame:
    """response_id and the label of its current row: greatest ingested_at,
    then greatest label (null lowest, NaN above every number).  One aggregate
    per id, combined map-side."""
    y = F.col(LABEL)
    yk = F.when(y.isNull(), F.lit(0)).when(F.isnan(y), F.lit(2)).otherwise(F.lit(1))
    best = F.max(F.struct(F.col("ingested_at"), yk, F.when(yk == 1, y), y.alias("label")))
    return df.groupBy("response_id").agg(best.alias("b")).select("response_id", F.col("b.label").alias(LABEL))
