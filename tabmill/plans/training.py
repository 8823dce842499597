"""Training jobs: fits, searches, cross-validation, the weekly retrain, and the
jobs that score, save and evaluate stored models."""

from __future__ import annotations

import datetime as dt
import json

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmill.functions.codes import missing
from tabmill.models import pipeline as P
from tabmill.models import search as S
from tabmill.models import training as T
from tabmill.models import trials as R
from tabmill.models.registry import Registry, new_run_id
from tabmill.operators import metrics, split
from tabmill.operators.encode import preprocess
from tabmill.schema import LABEL, MODEL_INPUTS, NUMERIC_FEATURES
from tabmill.sources.tables import overwrite_table, read_table, table_location
from tabmill.workspace import Workspace

SEED = 42
REPORT_SCHEMA = "split string, n bigint, rmse double, r2 double"
RUN_SCHEMA = ("run_id string, model_type string, n_train bigint, n_val bigint, n_test bigint, feature_count int, "
              "rmse_train double, rmse_val double, rmse_test double, r2_train double, r2_val double, "
              "r2_test double, version int")


def _survey(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "survey_responses")


def _prepare(spark: SparkSession, data_dir: str, seed: int = SEED) -> T.ModelFrame:
    ws = Workspace(spark)
    T.ensure_checkpoint_dir(spark, ws.path("checkpoints"))
    return T.model_frame(_survey(spark, data_dir), seed=seed)


def _ordered_report(rows) -> list[tuple]:
    order = {"train": 0, "val": 1, "test": 2}
    return sorted(((r["split"], r["n"], r["rmse"], r["r2"]) for r in rows), key=lambda t: order[t[0]])


def forest_fit(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Seeded forest (20 trees, depth 10, feature fraction 0.7) fitted on the
    training split; n, RMSE and R² on every split."""
    mf = _prepare(spark, data_dir, seed)
    with T.persisted(T.spread(mf.df, sum(mf.sizes.values()))) as frame:
        model = T.fit(P.forest(20, 10, 0.7, 2, seed), frame.where(F.col("split") == "train"))
        rows = T.split_report(model, frame).collect()
    return spark.createDataFrame(_ordered_report(rows), REPORT_SCHEMA)


def boosted_fit(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Seeded boosted trees (20 trees, depth 3, step 0.1, row and feature
    fractions 0.8) on squared error; n, RMSE and R² on every split."""
    mf = _prepare(spark, data_dir, seed)
    with T.persisted(T.spread(mf.df, sum(mf.sizes.values()))) as frame:
        model = T.fit(P.boosted(20, 3, 0.1, 0.8, 0.8, seed=seed), frame.where(F.col("split") == "train"))
        rows = T.split_report(model, frame).collect()
    return spark.createDataFrame(_ordered_report(rows), REPORT_SCHEMA)


def kfold_cv_metrics(spark: SparkSession, data_dir: str, seed: int = SEED, k: int = 5) -> DataFrame:
    """Five-fold cross-validated error of the fixed forest on the training split."""
    mf = _prepare(spark, data_dir, seed)
    folded = T.fold_frame(mf.train, k, seed)
    with T.persisted(T.spread(folded, mf.sizes["train"])) as f:
        res = T.cross_validate(lambda: P.forest(20, 10, 0.7, 2, seed), f, k)
    return spark.createDataFrame([(r["fold"], r["n_fit"], r["n_eval"], r["rmse"], r["r2"]) for r in res],
                                 "fold int, n_fit bigint, n_eval bigint, rmse double, r2 double")


def trials_table(ws: Workspace) -> str:
    """Where this library's own searches record their trials."""
    return ws.table("search_trials_log")


def tune(spark: SparkSession, data_dir: str, mf: T.ModelFrame, kind: str, seed: int = SEED,
         n_candidates: int | None = None, k: int = 5) -> tuple[list[dict], R.Result, PipelineModel]:
    """Search for the best ``forest`` (by R²) or ``boosted`` trees (by RMSE) on the training
    split and refit the winner on all of it.

    Scores and the refitted model are stored as they come, so a search that was interrupted
    or is asked for again only does what is missing.
    """
    if kind not in ("forest", "boosted"):
        raise ValueError(f"unknown model type {kind!r}; use 'boosted' or 'forest'")
    ws = Workspace(spark)
    n_fit = mf.sizes["train"] * (k - 1) // k
    if kind == "forest":
        cands = S.draw(S.FOREST_GRID, n_candidates or 10, seed)
        search = R.Search(cands, lambda c: S.forest_estimator(c, seed), "r2", k)
    else:
        cands = S.draw(S.BOOSTED_GRID, n_candidates or 30, seed)
        search = R.Search(cands, lambda c: S.boosted_estimator(c, n_fit, seed), "rmse", k)
    prepare = PipelineModel(P.build(search.estimator(cands[0])).getStages()[:-1])
    folded = prepare.transform(T.fold_frame(mf.train, k, seed)).select(P.FEATURES, LABEL, "fold")
    first_id = (read_table(spark, data_dir, "search_trials").agg(F.max("trial_id")).first()[0] or 0) + 1
    with T.persisted(folded) as rows:
        result = R.run_search(spark, rows, search, trials_table(ws), first_id)
        path = ws.path("models", f"search_{result.run_id}")
        try:
            return cands, result, PipelineModel.load(path)
        except (PySparkException, Py4JJavaError):  # not refitted yet
            best = search.estimator(cands[result.best]).fit(rows)
    model = PipelineModel([*prepare.stages, best])
    model.write().overwrite().save(path)
    return cands, result, model


def forest_search(spark: SparkSession, data_dir: str, seed: int = SEED, n_candidates: int = 10) -> DataFrame:
    """10 forest candidates from the 180-point grid, each scored by mean 5-fold
    R² on the training split; the best is refitted on the whole split."""
    cands, found, _ = tune(spark, data_dir, _prepare(spark, data_dir, seed), "forest", seed, n_candidates)
    rows = [(i, c["n_estimators"], min(c["max_depth"], P.MAX_TREE_DEPTH), float(c["max_features"]),
             c["min_samples_split"], found.means[i], found.deviations[i], found.ranks[i]) for i, c in enumerate(cands)]
    return spark.createDataFrame(rows, "candidate int, n_estimators int, max_depth int, max_features double, "
                                       "min_samples_split int, mean_r2 double, std_r2 double, rank int")


def boosted_search(spark: SparkSession, data_dir: str, seed: int = SEED, n_candidates: int = 30) -> DataFrame:
    """30 boosted candidates from the 14,580-point grid, each scored by mean
    5-fold RMSE on the training split; the best is refitted on the whole split."""
    cands, found, _ = tune(spark, data_dir, _prepare(spark, data_dir, seed), "boosted", seed, n_candidates)
    error = lambda mean: None if mean is None else -mean
    rows = [(i, c["max_depth"], float(c["learning_rate"]), c["n_estimators"], float(c["gamma"]),
             float(c["subsample"]), float(c["colsample_bytree"]), float(c["reg_alpha"]), float(c["reg_lambda"]),
             error(found.means[i]), found.deviations[i], found.ranks[i]) for i, c in enumerate(cands)]
    return spark.createDataFrame(rows, "candidate int, max_depth int, learning_rate double, n_estimators int, "
                                       "gamma double, subsample double, colsample_bytree double, reg_alpha double, "
                                       "reg_lambda double, mean_rmse double, std_rmse double, rank int")


def search_trials_append(spark: SparkSession, data_dir: str, kind: str = "forest", seed: int = SEED,
                         n_candidates: int | None = None) -> DataFrame:
    """All recorded search trials: those of the given table, unchanged, and those of this
    library's search of ``kind``, which is run first if it hasn't been."""
    _, found, _ = tune(spark, data_dir, _prepare(spark, data_dir, seed), kind, seed, n_candidates)
    own = R.recorded(spark, trials_table(Workspace(spark)), found.run_id)
    return read_table(spark, data_dir, "search_trials").unionByName(own)


def _tune(spark: SparkSession, data_dir: str, mf: T.ModelFrame, model_type: str, seed: int):
    cands, found, best = tune(spark, data_dir, mf, model_type, seed)
    return best, cands[found.best]


def _params(winner: dict, mf: T.ModelFrame, model_type: str, seed: int) -> dict:
    return {**{k: str(v) for k, v in winner.items()}, "n_train": str(mf.sizes["train"]),
            "n_val": str(mf.sizes["val"]), "n_test": str(mf.sizes["test"]), "feature_count": str(len(MODEL_INPUTS)),
            "seed": str(seed), "model_type": model_type}


def train_and_report(spark: SparkSession, data_dir: str, model_type: str = "boosted", seed: int = SEED) -> DataFrame:
    """Split, tune the chosen model type, refit the winner on train, and report
    per-split metrics with the winning parameters and counts."""
    if model_type not in ("boosted", "forest"):
        raise ValueError(f"unknown model type {model_type!r}; use 'boosted' or 'forest'")
    mf = _prepare(spark, data_dir, seed)
    with T.persisted(mf.df) as frame:
        best, winner = _tune(spark, data_dir, mf, model_type, seed)
        rows = T.split_report(best, frame).collect()
    params = _params(winner, mf, model_type, seed)
    return spark.createDataFrame([(*r, params) for r in _ordered_report(rows)],
                                 REPORT_SCHEMA + ", params map<string,string>")


def model_type_comparison(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Tune a forest and boosted trees on the same split; choose the lower
    validation RMSE (ties to boosted)."""
    mf = _prepare(spark, data_dir, seed)
    out = {}
    with T.persisted(mf.df) as frame:
        for kind in ("forest", "boosted"):
            best, _ = _tune(spark, data_dir, mf, kind, seed)
            r = [x for x in T.split_report(best, frame.where(F.col("split") == "val")).collect()][0]
            out[kind] = (r["n"], r["rmse"], r["r2"])
    chosen = "boosted" if out["boosted"][1] <= out["forest"][1] else "forest"
    return spark.createDataFrame([(k, *out[k], k == chosen) for k in ("forest", "boosted")],
                                 "model_type string, n_val bigint, rmse_val double, r2_val double, chosen boolean")


def retrain(spark: SparkSession, data_dir: str, model_type: str, model_name: str, registry: Registry | None = None,
            seed: int = SEED) -> DataFrame:
    """The scheduled training job: encode, split, tune, refit, measure every
    split, save the model with its signature, store the first 10 training rows
    as the input example, record the run and register a new version (which
    moves the latest-model alias)."""
    ws = Workspace(spark)
    reg = registry or Registry.in_workspace(ws)
    start = dt.datetime.now(dt.timezone.utc)
    run_id = new_run_id()
    mf = _prepare(spark, data_dir, seed)
    with T.persisted(mf.df) as frame:
        best, winner = _tune(spark, data_dir, mf, model_type, seed)
        rows = T.split_report(best, frame).collect()
        sig = P.signature(frame)
        path = ws.path("models", run_id)
        P.save(best, path, sig)
        example = split.head_n(frame.where(F.col("split") == "train"), ["ingested_at", "response_id"], 10)
        overwrite_table(example.select(*MODEL_INPUTS), ws.table(f"input_example_{run_id}"))
    m = {r["split"]: r for r in rows}
    metrics_map = {f"{k}_{s}": m[s][k] for s in ("train", "val", "test") for k in ("rmse", "r2")}
    reg.record_run(run_id, model_name, model_type, metrics_map, {**_params(winner, mf, model_type, seed),
                                                                 "run_id": run_id}, sig, path, start)
    version = reg.register(model_name, run_id, path)
    return spark.createDataFrame([(
        run_id, model_type, mf.sizes["train"], mf.sizes["val"], mf.sizes["test"], len(MODEL_INPUTS),
        m["train"]["rmse"], m["val"]["rmse"], m["test"]["rmse"], m["train"]["r2"], m["val"]["r2"],
        m["test"]["r2"], version)], RUN_SCHEMA)


def weekly_retrain_boosted(spark: SparkSession, data_dir: str, model_name: str = "survey.addiction_model") -> DataFrame:
    return retrain(spark, data_dir, "boosted", model_name)


def retrain_forest(spark: SparkSession, data_dir: str, model_name: str = "survey.addiction_model") -> DataFrame:
    return retrain(spark, data_dir, "forest", model_name)


def model_save_load(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Fit a forest on the usable rows, save it with its signature, load it back
    and score every usable row with both copies."""
    ws = Workspace(spark)
    rows = T.model_rows(_survey(spark, data_dir))
    with T.persisted(T.spread(rows, rows.count())) as r:
        model = T.fit(P.forest(20, 10, 0.7, 2, seed), r)
        sig = P.signature(r)
        path = ws.fresh_path("models")
        P.save(model, path, sig)
        loaded, loaded_sig = P.load(path)
        twin = P.predict(loaded, P.predict(model, r).withColumnRenamed("prediction", "p1"), loaded_sig)
        res = twin.agg(F.count(F.lit(1)).alias("n_scored"),
                       F.count(F.when(F.col("p1") == F.col("prediction"), 1)).alias("n_equal")).first()
    ok = [s["name"] for s in json.loads(loaded_sig)["inputs"]] == list(MODEL_INPUTS)
    return spark.createDataFrame([(res["n_scored"], res["n_equal"], loaded_sig, ok)],
                                 "n_scored bigint, n_equal bigint, signature string, signature_ok boolean")


def training_set_materialize(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Write the encoded features and label of each split as a table
    partitioned by split, with the seed and sizes recorded alongside."""
    ws = Workspace(spark)
    mf = T.model_frame(_survey(spark, data_dir), seed=seed)
    name = ws.table("training_set")
    path = table_location(spark, name)
    mf.df.select(*T.KEEP, *MODEL_INPUTS, LABEL, "split").write.mode("overwrite").partitionBy("split").parquet(path)
    # The catalog entry infers the split partitions from the written folders.
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
    meta = spark.createDataFrame([(name, seed, mf.sizes["train"], mf.sizes["val"], mf.sizes["test"],
                                   dt.datetime.now(dt.timezone.utc))],
                                 "table_name string, seed int, n_train bigint, n_val bigint, n_test bigint, "
                                 "written_at timestamp")
    overwrite_table(meta, ws.table("training_set_meta"))
    return spark.read.parquet(path).groupBy("split").agg(F.count(F.lit(1)).alias("n"))


def fold_baseline_scores(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per feature and fold (response_id mod 5): a least-squares line fitted
    outside the fold, its RMSE inside it.

    All 18 x 5 lines come from one aggregation of per-(feature, fold) sums
    (count, Σx, Σy, Σxy, Σx², Σy²); a line outside fold f is the total minus
    fold f's sums, and its squared error inside the fold expands into the
    same sums.  One pass, no per-fold jobs.
    """
    s = _survey(spark, data_dir)
    y = F.col(LABEL)
    fold = F.pmod(F.col("response_id"), F.lit(k)).cast("int")
    long = s.select(fold.alias("fold"), y.alias("y"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("x")) for c in NUMERIC_FEATURES])).alias("f"))
    ok = long.where(~missing("y") & ~missing("f.x"))
    sums = ok.groupBy("f.feature", "fold").agg(
        F.count(F.lit(1)).alias("n"), F.sum("f.x").alias("sx"), F.sum("y").alias("sy"),
        F.sum(F.col("f.x") * F.col("y")).alias("sxy"), F.sum(F.col("f.x") * F.col("f.x")).alias("sxx"),
        F.sum(F.col("y") * F.col("y")).alias("syy"), F.min("f.x").alias("low"), F.max("f.x").alias("high"))
    # Whether a feature varies outside a fold is seen from its range there, not from rounded sums.
    ranges = sums.groupBy("feature").agg(F.collect_list(F.struct("fold", "low", "high")).alias("ranges"))
    feats = spark.createDataFrame([(c, i) for c in NUMERIC_FEATURES for i in range(k)], "feature string, fold int")
    tot = sums.groupBy("feature").agg(*[F.sum(c).alias(f"t_{c}") for c in ("n", "sx", "sy", "sxy", "sxx", "syy")]).join(
        ranges, "feature")
    j = feats.join(sums, ["feature", "fold"], "left").join(tot, "feature", "left").na.fill(0)
    n_fit = F.col("t_n") - F.col("n")
    fx, fy = F.col("t_sx") - F.col("sx"), F.col("t_sy") - F.col("sy")
    fxy, fxx = F.col("t_sxy") - F.col("sxy"), F.col("t_sxx") - F.col("sxx")
    sxx_c = fxx - fx * fx / n_fit
    others = F.filter("ranges", lambda r: r["fold"] != F.col("fold"))
    varies = F.array_min(F.transform(others, lambda r: r["low"])) < F.array_max(F.transform(others, lambda r: r["high"]))
    slope = F.when((n_fit >= 2) & varies & (sxx_c > 0), (fxy - fx * fy / n_fit) / sxx_c)
    intercept = (fy - slope * fx) / n_fit
    # Σ(y - a - b x)² over the fold = Σy² - 2aΣy - 2bΣxy + n a² + 2ab Σx + b² Σx²
    a, b, n_e = intercept, slope, F.col("n")
    sse = (F.col("syy") - 2 * a * F.col("sy") - 2 * b * F.col("sxy") + n_e * a * a + 2 * a * b * F.col("sx")
           + b * b * F.col("sxx"))
    rmse = F.when((n_e > 0) & slope.isNotNull(), F.sqrt(F.greatest(sse, F.lit(0.0)) / n_e))
    return j.select("feature", "fold", n_fit.cast("bigint").alias("n_fit"), n_e.cast("bigint").alias("n_eval"),
                    slope.alias("slope"), intercept.alias("intercept"), rmse.alias("rmse"))


def batch_score(spark: SparkSession, data_dir: str, model_path: str) -> DataFrame:
    """Score every survey row with the model at ``model_path``: response_id,
    ingested_at, prediction (rows with missing inputs still get one)."""
    model, sig = P.load(model_path)
    enc = preprocess(_survey(spark, data_dir))
    return P.predict(model, enc, sig).select("response_id", "ingested_at", "prediction")


def evaluate_stored_model(spark: SparkSession, data_dir: str, registry: Registry, model_name: str,
                          version: int | None = None, alias: str | None = "latest-model",
                          seed: int = SEED) -> DataFrame:
    """Score the test part of a seeded 70/15/15 split of usable rows with a
    registered model (by version or alias) and report exact RMSE and R²."""
    v, model, sig = registry.load(model_name, version, alias)
    rows = preprocess(metrics.usable(_survey(spark, data_dir), LABEL))
    test = split.weighted_split(rows, (0.7, 0.15, 0.15), seed).where(F.col("split") == "test")
    scored = P.predict(model, test, sig)
    r = metrics.regression_metrics(scored, LABEL, P.PREDICTION)
    return r.select(F.lit(model_name).alias("model_name"), F.lit(v).cast("int").alias("version"), "n", "rmse", "r2")


def score_with_alias(spark: SparkSession, data_dir: str, registry: Registry, model_name: str,
                     out_table: str | None = None) -> DataFrame:
    """Resolve latest-model, score every survey row with that version and write
    the predictions with the version used."""
    ws = Workspace(spark)
    v, model, sig = registry.load(model_name, None, "latest-model")
    enc = preprocess(_survey(spark, data_dir))
    out = P.predict(model, enc, sig).select("response_id", "ingested_at", F.lit(v).cast("int").alias("model_version"),
                                            "prediction")
    name = out_table or ws.table("survey_predictions")
    overwrite_table(out, name)
    return spark.table(name)
