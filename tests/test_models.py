import itertools

import pytest
from pyspark.sql import functions as F

from tabmill.models import pipeline
from tabmill.models import training as fits
from tabmill.models.training import fold_frame
from tabmill.plans import training
from tabmill.schema import LABEL, MODEL_INPUTS
from tabmill.sources.tables import append_table, unique_table_name


def test_forest_quality_and_sizes(spark, sf001):
    rows = {r["split"]: r for r in training.forest_fit(spark, sf001).collect()}
    n = sum(r["n"] for r in rows.values())
    assert rows["train"]["n"] == int(0.6 * n) and rows["val"]["n"] == (2 * n) // 10
    assert rows["test"]["r2"] >= 0.8


def test_large_tables_get_larger_partitions_before_more(spark):
    busy = 2 * spark.sparkContext.defaultParallelism
    sizes = [fits.partitions(spark, n) for n in (0, 99_999, 100_000, 50_000 * busy, 500_000 * busy, 5_000_000 * busy)]
    assert sizes == [1, 1, 2, busy, busy, 10 * busy]


def test_shallow_boosting_stores_no_nodes_and_grows_the_same_trees(spark, data_root):
    mf = training._prepare(spark, f"{data_root}/sf0.001")
    plain, storing = pipeline.boosted(5, 3), pipeline.boosted(5, 3)
    assert not plain.getCacheNodeIds() and pipeline.boosted(5, 10).getCacheNodeIds()
    storing.set(storing.cacheNodeIds, True)
    with fits.persisted(mf.train) as rows:
        trees = [fits.fit(r, rows).stages[-1].toDebugString.split("\n", 1)[1] for r in (plain, storing)]
    assert trees[0] == trees[1]


def test_forests_store_no_nodes_and_grow_the_same_trees(spark, data_root):
    mf = training._prepare(spark, f"{data_root}/sf0.001")
    plain, storing = pipeline.forest(3, 10), pipeline.forest(3, 10)
    assert not plain.getCacheNodeIds() and pipeline.forest(3, 20).getCacheNodeIds()
    storing.set(storing.cacheNodeIds, True)
    with fits.persisted(mf.train.coalesce(1)) as rows:
        trees = [fits.fit(r, rows).stages[-1].toDebugString.split("\n", 1)[1] for r in (plain, storing)]
    assert trees[0] == trees[1]


def test_large_tables_have_rows_that_are_alike_side_by_side(spark, monkeypatch):
    monkeypatch.setattr(fits, "PARTITION_ROWS", 1000)
    hours = F.col("id") * 7 % 8
    rows = spark.range(4000).select("id", *[(hours if c == MODEL_INPUTS[3] else F.lit(None)).cast("double").alias(c)
                                            for c in MODEL_INPUTS], (hours * hours).cast("double").alias(LABEL))
    found = fits.spread(rows, 4000)
    parts = found.select("id", LABEL).rdd.glom().collect()
    assert found.columns == rows.columns and len(parts) == 4
    assert sorted(r["id"] for part in parts for r in part) == list(range(4000))
    assert all(len(list(itertools.groupby(r[LABEL] for r in part))) == 8 for part in parts)


def test_save_load_round_trip(spark, sf001):
    r = training.model_save_load(spark, sf001).first()
    assert r["n_scored"] == r["n_equal"] and r["signature_ok"]
