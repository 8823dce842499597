"""How the distribution of columns moves from batch to batch.

Rows are read once.  Each column gets a mergeable quantile sketch for every batch, cut
where a snapshot was taken; a snapshot's sketch is the one before it with the parts in
between merged into it.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabmill.functions.codes import missing
from tabmill.operators.profile import utc_date

#: Size of a sketch.  A quantile's rank is off by well under half a percent of the values.
SKETCH_SIZE = 1000


def quantile_shifts(rows: DataFrame, columns: Sequence[str], at: str, snapshots: DataFrame,
                    points: Sequence[float] = (0.25, 0.5, 0.75)) -> DataFrame:
    """``(batch_date, feature, p, snapshot_time, n_batch, n_snapshot, batch_value,
    snapshot_value, shift)`` for each UTC date of ``at``, column and point.

    ``snapshots`` has times in its column ``taken``.  A batch is compared with the newest
    snapshot from before its date, which holds all rows from before its own time.  Missing
    values don't count; a quantile of no values is null, and so is its shift.  The driver
    sees one date for each batch and one time for each day with snapshots.
    """
    spark = rows.sparkSession
    dates = sorted(r[0] for r in rows.select(utc_date(at)).distinct().collect())
    newest = sorted(r[1] for r in snapshots.groupBy(utc_date("taken")).agg(F.max(F.unix_micros("taken"))).collect())
    start = lambda date: (date - dt.date(1970, 1, 1)).days * 86_400_000_000
    compared = {d: newest[i - 1] for d in dates if (i := bisect_left(newest, start(d)))}
    used = sorted(set(compared.values()))
    # For each date, how many of the snapshots came before it, and which came during it.
    calendar = spark.createDataFrame(
        [(d, i := bisect_left(used, start(d)), used[i:bisect_left(used, start(d) + 86_400_000_000)],
          compared.get(d), bisect_left(used, compared[d]) if d in compared else None) for d in dates],
        "batch_date date, before int, during array<long>, taken long, number int")

    read = rows.select(utc_date(at).alias("batch_date"), F.unix_micros(at).alias("at"), *[
        F.when(~missing(c), F.col(c).cast("double")).alias(c) for c in columns])
    part = F.col("before") + F.size(F.filter("during", lambda t: t <= F.col("at")))
    sketch = lambda c: F.call_function("kll_sketch_agg_double", F.col(c), F.lit(SKETCH_SIZE))
    parts = read.join(F.broadcast(calendar.select("batch_date", "before", "during")), "batch_date").groupBy(
        "batch_date", part.alias("number")).agg(*[F.struct(F.count(c).alias("n"), sketch(c).alias("sketch")).alias(c) for c in columns])
    features = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c)["n"].alias("n"), F.when(
        F.col(c)["n"] > 0, F.col(c)["sketch"]).alias("sketch")) for c in columns])
    parts = parts.select("batch_date", "number", F.explode(features).alias("s")).select("batch_date", "number", "s.*")

    merged = F.call_function("kll_merge_agg_double", F.col("sketch"))
    batches = parts.groupBy("batch_date", "feature").agg(F.sum("n").alias("n_batch"), merged.alias("batch"))
    # A snapshot before which no new rows came still has its row.
    empty = spark.createDataFrame([(i, c) for i in range(len(used)) for c in columns], "number int, feature string")
    between = parts.unionByName(empty, allowMissingColumns=True).groupBy("number", "feature").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"), merged.alias("sketch"))
    so_far = Window.partitionBy("feature").orderBy("number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    snapshot = between.select("number", "feature", F.sum("n").over(so_far).alias("n_snapshot"),
                              merged.over(so_far).alias("snapshot"))

    quantile = lambda name, p: F.when(F.col(f"n_{name}") > 0, F.call_function(
        "kll_sketch_get_quantile_double", F.col(name), F.lit(p)))
    joined = batches.join(calendar.select("batch_date", "taken", "number"), "batch_date").join(
        snapshot, ["number", "feature"], "left").withColumn("n_snapshot", F.coalesce("n_snapshot", F.lit(0)))
    read_off = F.array(*[F.struct(F.lit(p).alias("p"), quantile("batch", p).alias("batch_value"),
                                  quantile("snapshot", p).alias("snapshot_value")) for p in points])
    values = joined.select("*", F.explode(read_off).alias("q")).select(
        "batch_date", "feature", "q.p", F.timestamp_micros("taken").alias("snapshot_time"), "n_batch", "n_snapshot",
        "q.batch_value", "q.snapshot_value")
    return values.withColumn("shift", F.col("batch_value") - F.col("snapshot_value"))
