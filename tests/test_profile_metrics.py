import math

from tabmill.operators import metrics


def _m(spark, ys, ps):
    df = spark.createDataFrame(list(zip([float(y) for y in ys], [float(p) for p in ps])), "y double, p double")
    return metrics.regression_metrics(df, "y", "p").first()


def test_rmse_r2(spark):
    r = _m(spark, [1, 2, 3], [1, 2, 5])
    assert math.isclose(r["rmse"], 1.154701, rel_tol=1e-6)
    assert math.isclose(r["r2"], -1.0)
    assert _m(spark, [1, 1], [1, 1])["r2"] == 1.0
    assert _m(spark, [1, 1], [1, 2])["r2"] == 0.0
    assert _m(spark, [1], [1])["r2"] is None
