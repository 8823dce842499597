"""Regression error metrics and a least-squares baseline, as one-pass aggregates.

RMSE and R² are computed in the same aggregation: ``sse = sum((y - p)^2)`` and
``sst = n * var_pop(y)`` (Spark's central-moment aggregate is numerically
stable and merges partial results, so a grouped report is one shuffle of
partial sums, never of rows).  Degenerate cases follow the usual library
convention: with a constant label R² is 1.0 for a perfect fit and 0.0
otherwise; with fewer than two rows it is null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabmill.functions.codes import missing


def usable(df: DataFrame, *cols: str) -> DataFrame:
    """Rows where every column in ``cols`` is neither null nor NaN."""
    cond = None
    for c in cols:
        ok = ~missing(c)
        cond = ok if cond is None else cond & ok
    return df.where(cond)


def r2_expr(sse: Column, sst: Column, n: Column) -> Column:
    return (F.when(n < 2, F.lit(None).cast("double"))
            .when(sst == 0, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
            .otherwise(F.lit(1.0) - sse / sst))


def regression_metrics(df: DataFrame, label: str, prediction: str,
                       by: Sequence[str] = ()) -> DataFrame:
    """``n``, ``mean_label``, ``rmse`` and ``r2`` per group of ``by`` (or overall).

    Rows with a missing label or prediction are rejected upstream, so both sums
    always cover the same rows.
    """
    y, p = F.col(label), F.col(prediction)
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.avg(y).alias("mean_label"),
        F.sum((y - p) * (y - p)).alias("_sse"),
        F.var_pop(y).alias("_var"),
    ]
    g = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    n = F.col("n")
    sse = F.col("_sse")
    sst = F.col("_var") * n
    return (g.withColumn("rmse", F.when(n > 0, F.sqrt(sse / n)))
             .withColumn("r2", r2_expr(sse, sst, n))
             .drop("_sse", "_var"))


def ols_line(df: DataFrame, y: str, x: str) -> tuple[int, float | None, float | None]:
    """Count, slope and intercept of the least-squares line of ``y`` on ``x``.

    ``df`` must already hold only usable rows.  Returns three scalars (one
    aggregate row); slope and intercept are null with fewer than two rows or a
    constant ``x``.
    """
    r = df.agg(F.count(F.lit(1)).alias("n"),
               F.regr_slope(F.col(y), F.col(x)).alias("slope"),
               F.regr_intercept(F.col(y), F.col(x)).alias("intercept")).first()
    n = r["n"]
    if n < 2 or r["slope"] is None:
        return n, None, None
    return n, r["slope"], r["intercept"]


def line_prediction(x: str, slope: float | None, intercept: float | None) -> Column:
    """``intercept + slope * x`` as a column (null when the line is undefined)."""
    if slope is None:
        return F.lit(None).cast("double")
    return F.lit(float(intercept)) + F.lit(float(slope)) * F.col(x)
