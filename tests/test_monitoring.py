"""Learning curves, importance, drift and backtests against plain recomputation."""

import datetime as dt
import math
import random
from bisect import bisect_left, bisect_right
from tabmill.operators.drift import quantile_shifts
from tabmill.plans import survey


def test_quantile_shifts_are_within_one_percent(spark):
    # Made up for the test: batches of very different sizes, one snapshot within a batch.
    rng = random.Random(2)
    day = lambda d, h=5: dt.datetime(2025, 3, d, h, tzinfo=dt.timezone.utc)
    given = [(day(d, rng.randrange(24)), rng.choice([None, float("nan"), *[rng.gauss(d, 5) for _ in range(30)]]), d % 3)
             for d, n in ((3, 5), (10, 20_000), (17, 3_000), (24, 1)) for _ in range(n)]
    taken = [day(1), day(10, 12), day(11), day(16, 23), day(17, 1), day(17, 0), day(30)]
    found = quantile_shifts(spark.createDataFrame(given, "at timestamp, x double, c int"), ["x", "c"], "at",
                            spark.createDataFrame([(t,) for t in taken], "taken timestamp")).collect()
    assert len(found) == 4 * 2 * 3 and len({(r["batch_date"], r["feature"], r["p"]) for r in found}) == len(found)
    known = lambda column, rows: sorted(r[column] for r in rows if r[column] is not None and not math.isnan(r[column]))
    for r in found:
        column, p = {"x": 1, "c": 2}[r["feature"]], r["p"]
        start = dt.datetime.combine(r["batch_date"], dt.time(), dt.timezone.utc)
        snapshot = max((t for t in taken if t < start), default=None)
        time = r["snapshot_time"]
        assert (time and time.replace(tzinfo=None)) == (snapshot and snapshot.replace(tzinfo=None))
        batch = known(column, [g for g in given if g[0].date() == r["batch_date"]])
        before = known(column, [g for g in given if snapshot and g[0] < snapshot])
        for values, n, value in ((batch, r["n_batch"], r["batch_value"]), (before, r["n_snapshot"], r["snapshot_value"])):
            off = max(1, 0.01 * len(values))
            assert n == len(values) and (value is None) == (not values)
            assert value is None or (value in values and bisect_left(values, value) <= p * n + off
                                     and bisect_right(values, value) >= p * n - off)
        assert r["shift"] == (r["batch_value"] - r["snapshot_value"] if before and batch else None)
