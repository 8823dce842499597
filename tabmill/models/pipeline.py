"""Model pipelines: missing-value handling, feature assembly and a tree ensemble.

The whole chain is one ``PipelineModel``, saved and loaded as a unit, so the
inputs a model was trained on and the ones it scores cannot drift apart.
Missing inputs (null or NaN) are replaced by a sentinel far below every real
value inside the pipeline: trees split on order only, so a missing value
behaves as its own lowest category and still gets a prediction.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tabmill.schema import LABEL, MODEL_INPUTS

MISSING_SENTINEL = -1.0e9
MAX_TREE_DEPTH = 30  # deepest tree Spark's tree learners accept
#: Up to this depth, boosting finds a row's tree node faster than it stores it for each level.
SHALLOW_DEPTH = 3
#: Likewise for forests, whose stored nodes take more memory than the rows themselves.
FOREST_SHALLOW_DEPTH = 10
FEATURES = "features"
PREDICTION = "prediction"


def _filled(i: int) -> str:
    return f"__in{i}"


def missing_fill_stage(inputs: Sequence[str]) -> SQLTransformer:
    exprs = ", ".join(
        f"coalesce(nanvl(CAST(`{c}` AS DOUBLE), CAST(NULL AS DOUBLE)), {MISSING_SENTINEL}) AS {_filled(i)}"
        for i, c in enumerate(inputs))
    return SQLTransformer(statement=f"SELECT *, {exprs} FROM __THIS__")


def feature_count(fraction: float, n_features: int) -> str:
    """Features tried per split for a fraction: max(1, floor(f * p)), as a count."""
    return str(max(1, int(fraction * n_features)))


def forest(n_trees: int = 20, max_depth: int = 10, max_features: float = 0.7, min_samples_split: int = 2,
           seed: int = 42, n_features: int = len(MODEL_INPUTS), label: str = LABEL) -> RandomForestRegressor:
    """A random-forest regressor.  ``min_samples_split`` s maps to a minimum of
    ceil(s / 2) rows per child; depth is capped at Spark's limit."""
    return RandomForestRegressor(
        featuresCol=FEATURES, labelCol=label, predictionCol=PREDICTION, numTrees=n_trees,
        maxDepth=min(max_depth, MAX_TREE_DEPTH), featureSubsetStrategy=feature_count(max_features, n_features),
        minInstancesPerNode=max(1, (min_samples_split + 1) // 2), seed=seed, maxBins=32,
        cacheNodeIds=max_depth > FOREST_SHALLOW_DEPTH, maxMemoryInMB=1024)


def boosted(n_trees: int = 20, max_depth: int = 3, learning_rate: float = 0.1, subsample: float = 0.8,
            colsample: float = 0.8, gamma: float = 0.0, n_train: int | None = None, seed: int = 42,
            n_features: int = len(MODEL_INPUTS), label: str = LABEL, checkpoint_interval: int = 10) -> GBTRegressor:
    """Gradient-boosted trees on squared error.

    ``learning_rate`` is the step size.  ``gamma`` (a minimum loss reduction summed over
    a node's rows) becomes Spark's per-row minimum gain ``2 * gamma / n_train``,
    exact at the root.
    """
    min_gain = (2.0 * gamma / n_train) if (gamma and n_train) else 0.0
    return GBTRegressor(
        featuresCol=FEATURES, labelCol=label, predictionCol=PREDICTION, lossType="squared",
        maxIter=n_trees, maxDepth=min(max_depth, MAX_TREE_DEPTH), stepSize=learning_rate, subsamplingRate=subsample,
        featureSubsetStrategy=feature_count(colsample, n_features), minInfoGain=min_gain, seed=seed,
        checkpointInterval=checkpoint_interval, maxBins=32, cacheNodeIds=max_depth > SHALLOW_DEPTH, maxMemoryInMB=1024)


def build(regressor, inputs: Sequence[str] = tuple(MODEL_INPUTS)) -> Pipeline:
    inputs = list(inputs)
    return Pipeline(stages=[
        missing_fill_stage(inputs),
        VectorAssembler(inputCols=[_filled(i) for i in range(len(inputs))], outputCol=FEATURES),
        regressor,
    ])


def signature(df: DataFrame, inputs: Sequence[str] = tuple(MODEL_INPUTS)) -> str:
    """JSON of the input names and SQL types, in order, and a double output."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    return json.dumps({
        "inputs": [{"name": c, "type": fields[c].simpleString()} for c in inputs],
        "outputs": [{"name": PREDICTION, "type": "double"}],
    })


def check_signature(df: DataFrame, sig: str) -> None:
    """Reject scoring input whose columns do not carry the signature's inputs."""
    spec = json.loads(sig)["inputs"]
    fields = {f.name: f.dataType for f in df.schema.fields}
    missing = [s["name"] for s in spec if s["name"] not in fields]
    if missing:
        raise ValueError(f"input lacks model inputs {missing}")
    numeric = (T.DoubleType, T.FloatType, T.IntegerType, T.LongType, T.ShortType)
    wrong = [s["name"] for s in spec if not isinstance(fields[s["name"]], numeric)]
    if wrong:
        raise ValueError(f"inputs {wrong} are not numeric")


def save(model: PipelineModel, path: str, sig: str) -> None:
    """Write the model and its signature next to each other."""
    model.write().overwrite().save(path)
    _write_text(path + "_signature.json", sig)


def _write_text(path: str, text: str) -> None:
    from pyspark.sql import SparkSession
    spark = SparkSession.getActiveSession()
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def load(path: str) -> tuple[PipelineModel, str]:
    from pyspark.sql import SparkSession
    spark = SparkSession.getActiveSession()
    sig = spark.read.text(path + "_signature.json").first()["value"]
    return PipelineModel.load(path), sig


def predict(model: PipelineModel, df: DataFrame, sig: str | None = None) -> DataFrame:
    """``df`` with a ``prediction`` column; helper columns are dropped."""
    if sig is not None:
        check_signature(df, sig)
    out = model.transform(df)
    drop = [c for c in out.columns if c.startswith("__in")] + [FEATURES]
    return out.drop(*drop)
