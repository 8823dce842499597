from collections import Counter

from tabmill.operators import split


def _rows(spark, n, identical=False):
    data = [(1 if identical else i, "x") for i in range(n)]
    return spark.createDataFrame(data, "id long, v string")


def _sizes(df, col="split"):
    return Counter(r[0] for r in df.select(col).collect())


def test_exact_split_sizes(spark):
    for n, want in [(30, (18, 6, 6)), (7, (4, 1, 2)), (1, (0, 0, 1))]:
        out, sizes = split.exact_split(_rows(spark, n))
        got = _sizes(out)
        assert (got["train"], got["val"], got["test"]) == want
        assert tuple(sizes.values()) == want
    out, _ = split.exact_split(_rows(spark, 10, identical=True))
    got = _sizes(out)
    assert (got["train"], got["val"], got["test"]) == (6, 2, 2)


def test_hot_copy_group_keeps_exact_sizes(spark):
    # A third of the rows are one repeated row: the cut falls inside that group.
    data = [(7, "hot")] * 400 + [(i, "x") for i in range(800)]
    df = spark.createDataFrame(data, "id long, v string").repartition(5)
    out, _ = split.exact_split(df)
    got = _sizes(out)
    assert (got["train"], got["val"], got["test"]) == (720, 240, 240)
    assert out.count() == 1200


def test_holdout_and_kfold_sizes(spark):
    for n, want in [(30, (24, 6)), (7, (5, 2))]:
        got = _sizes(split.holdout_split(_rows(spark, n))[0])
        assert (got["train"], got["test"]) == want
    folds = _sizes(split.kfold_assign(_rows(spark, 12)), "fold")
    assert [folds[i] for i in range(5)] == [3, 3, 2, 2, 2]


def test_split_is_repeatable_across_partitionings_and_seeds(spark):
    df = _rows(spark, 500)
    a = {r["id"]: r["split"] for r in split.exact_split(df.repartition(1))[0].collect()}
    b = {r["id"]: r["split"] for r in split.exact_split(df.repartition(7, "id"))[0].collect()}
    c = {r["id"]: r["split"] for r in split.exact_split(df, seed=7)[0].collect()}
    assert a == b
    assert a != c


def test_weighted_split_thirty_rows(spark):
    df = spark.createDataFrame([(i, "bcdea"[(i - 1) % 5]) for i in range(1, 31)], "id long, value string")
    out = split.weighted_split(df, (0.7, 0.15, 0.15), seed=123)
    assert out.count() == 30
    assert set(_sizes(out)) <= {"train", "val", "test"}


def test_sample_n_and_fraction(spark):
    df = _rows(spark, 1000)
    assert split.sample_n(df, 10).count() == 10
    assert split.sample_n(_rows(spark, 4), 10).count() == 4
    n = split.sample_fraction(df, 0.1).count()
    assert abs(n - 100) <= 4 * (0.09 * 1000) ** 0.5 + 1
    assert split.sample_fraction(df, 1.0).count() == 1000


def test_except_distinct_null_safe(spark):
    left = spark.createDataFrame([(1,), (1,), (2,), (2,), (3,), (None,)], "x int")
    right = spark.createDataFrame([(1,), (None,)], "x int")
    assert sorted(r[0] for r in split.except_distinct(left, right).collect()) == [2, 3]


def test_no_single_partition_exchange(spark):
    out, _ = split.exact_split(_rows(spark, 100))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
