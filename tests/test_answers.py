"""Correlations, doubtful labels, explanations and ranges against plain recomputation."""

import math
import random
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from tabmill.operators import correlation
from tabmill.operators.correlation import correlations
from tabmill.plans import survey


def same(a, b):
    return (a is None) == (b is None or math.isnan(b)) and (a is None or math.isclose(a, b, abs_tol=1e-9))


def test_correlations_equal_those_of_complete_pairs(spark):
    rng = random.Random(3)
    odd = lambda value: rng.choice([None, math.nan, math.inf, *[value] * 12])
    given = [(i, odd(x := rng.gauss(0, 1)), odd(math.exp(3 * x)), rng.choice([None, 1, 2, 2, 2]), 0.1,
              1.0 if i < 1 else None) for i in range(3_000)]
    columns = ["a", "b", "c", "same", "rare"]
    rows = spark.createDataFrame(given, "row long, a double, b double, c int, same double, rare double")
    found = {(r["column_a"], r["column_b"]): r for r in correlations(rows.repartition(5), columns).collect()}
    plain = pd.DataFrame(given, columns=["row", *columns]).astype(float).replace(math.inf, math.nan)
    assert list(found) == list(combinations(columns, 2))
    for (a, b), r in found.items():
        both = plain[[a, b]].dropna()
        fixed = len(both) < 2 or both[a].nunique() < 2 or both[b].nunique() < 2
        assert r["n"] == len(both)
        for figure, table in (("pearson", both), ("spearman", both.rank())):
            assert same(r[figure], None if fixed else np.corrcoef(table[a], table[b])[0, 1]), (a, b, figure)


def test_columns_with_very_many_values_correlate_alike(spark, monkeypatch):
    rng = random.Random(4)
    given = [(i, x := rng.choice([None, 0.0, rng.gauss(0, 1)]), rng.choice([None, x, 1.0]), i % 7) for i in range(2_000)]
    rows = spark.createDataFrame(given, "row long, a double, b double, c int").repartition(3)
    by_table = correlations(rows, ["a", "b", "c"]).collect()
    monkeypatch.setattr(correlation, "TABLE_VALUES", 10)
    for r, other in zip(correlations(rows, ["a", "b", "c"]).collect(), by_table):
        assert r["n"] == other["n"] and same(r["pearson"], other["pearson"]) and same(r["spearman"], other["spearman"])


def test_correlations_move_counts_instead_of_rows(spark, monkeypatch):
    """Values that recur are ranked where their rows are."""
    monkeypatch.setattr(correlation, "_with_places", None)
    rows = spark.range(4_000).select(F.col("id").alias("row"), (F.col("id") % 9).alias("a"), (F.col("id") % 5).alias("b"))
    found = correlations(rows, ["a", "b"]).first()
    assert found["n"] == 4_000 and abs(found["spearman"]) < 0.01
