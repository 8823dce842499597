"""Training data, fitting and per-split evaluation.

The modelling frame is built once: usable rows (label neither null nor NaN),
the three codes appended, an exact seeded 60/20/20 split.  It is persisted for
the many passes a tree learner makes and released afterwards.  Evaluation
scores every split in one ``transform`` and one grouped aggregation.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmill.models import pipeline as P
from tabmill.operators import split
from tabmill.operators.encode import preprocess
from tabmill.operators.metrics import regression_metrics, usable
from tabmill.schema import LABEL, MODEL_INPUTS
from tabmill.workspace import checkpoint_dir

KEEP = ["response_id", "ingested_at"]
#: Rows that one task of a tree learner takes at least, and at most once all cores are busy.
PARTITION_ROWS = 50_000
LARGE_PARTITION_ROWS = 500_000
#: Rows, on average, that the tree learns from by which larger tables are put in order.
GUIDE_ROWS = 100_000


@dataclass
class ModelFrame:
    """The split modelling frame and its exact part sizes."""

    df: DataFrame
    sizes: dict[str, int]

    def part(self, name: str) -> DataFrame:
        return self.df.where(F.col("split") == name)

    @property
    def train(self) -> DataFrame:
        return self.part("train")


def model_rows(survey: DataFrame) -> DataFrame:
    """Encoded usable rows: ids, the 21 inputs and the label."""
    enc = preprocess(usable(survey, LABEL))
    return enc.select(*KEEP, *MODEL_INPUTS, LABEL)


def model_frame(survey: DataFrame, seed: int = 42, fractions=(0.6, 0.2)) -> ModelFrame:
    """Usable rows split exactly into floor(0.6n) train, floor(0.2n) val, rest test."""
    rows = model_rows(survey)
    parts, sizes = split.exact_split(rows, seed=seed, fractions=fractions)
    return ModelFrame(parts, sizes)


def spread(df: DataFrame, n: int) -> DataFrame:
    """``df`` in as many partitions as ``n`` rows keep busy.  A tree learner runs a job for
    each level of its trees, so small data in many tasks mostly waits.  In more than one
    partition, rows that are alike come one after another."""
    count = partitions(df.sparkSession, n)
    dealt = df.repartition(count)
    return dealt if count == 1 else alike_together(dealt, df.sample(min(1.0, GUIDE_ROWS / n), seed=1))


def alike_together(rows: DataFrame, some: DataFrame) -> DataFrame:
    """All ``rows``, within their partitions in the order of the leaves of one small tree
    that is fitted on ``some`` rows.

    Other trees send such neighbours to the same nodes, too.  The statistics of all nodes of
    a forest are larger than a processor's cache; those of the few nodes that are met in a
    row are not.  The order has no other use, so a rough one does.
    """
    tree = DecisionTreeRegressor(featuresCol=P.FEATURES, labelCol=LABEL, predictionCol="__leaf", maxDepth=8, maxBins=32)
    guide = (tree if P.FEATURES in rows.columns else P.build(tree)).fit(some.repartition(1))
    return guide.transform(rows).sortWithinPartitions("__leaf").select(rows.columns)


def partitions(spark: SparkSession, n: int) -> int:
    """How many partitions a tree learner should get ``n`` rows in.

    For each level, every partition sends statistics of all tree nodes, whether it has few
    rows or many.  So beyond two tasks for each core, partitions get larger, not more.
    """
    busy = 2 * spark.sparkContext.defaultParallelism
    return max(1, min(n // PARTITION_ROWS, max(busy, n // LARGE_PARTITION_ROWS)))


@contextmanager
def persisted(df: DataFrame):
    """Keep ``df`` in memory (spilling to disk) for the block, then release it."""
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> None:
    """Boosting checkpoints its lineage; use the cluster's folder when one is
    named, else ``fallback`` (a folder the caller owns)."""
    if not checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(fallback)


def fit(regressor, train: DataFrame) -> PipelineModel:
    return P.build(regressor).fit(train)


def split_report(model: PipelineModel, frame: DataFrame) -> DataFrame:
    """split, n, rmse, r2 from the model's predictions on every split."""
    scored = P.predict(model, frame)
    return regression_metrics(scored, LABEL, P.PREDICTION, ["split"]).select("split", "n", "rmse", "r2")


def fold_frame(train: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """Train rows with an exact 0-based ``fold`` (first m mod k folds one larger)."""
    return split.kfold_assign(train.drop("split"), k=k, seed=seed)


def cross_validate(regressor_for, folded: DataFrame, k: int = 5, parallelism: int = 4) -> list[dict]:
    """Fit on k-1 folds and score the held-out fold, for each fold (fits run
    concurrently as separate Spark jobs).  Returns one dict per fold."""
    def one(i: int) -> dict:
        fit_rows = folded.where(F.col("fold") != i)
        model = fit(regressor_for(), fit_rows)
        scored = P.predict(model, folded.where(F.col("fold") == i))
        m = regression_metrics(scored, LABEL, P.PREDICTION).first()
        return {"fold": i, "n_fit": fit_rows.count(), "n_eval": m["n"], "rmse": m["rmse"], "r2": m["r2"]}
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, k))) as pool:
        return list(pool.map(one, range(k)))
