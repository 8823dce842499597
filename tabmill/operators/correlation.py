"""Correlation of every pair of columns, by value and by rank, without a global sort."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCHEMA = "column_a string, column_b string, n bigint, pearson double, spearman double"
SUMS = "a int, b int, n bigint, xy double, xx double, ranks_xy double, ranks_xx double"
#: With at most so many distinct values, every task holds the ranks of a column's values.
TABLE_VALUES = 5_000
#: Rows whose pairs are multiplied out together.
BLOCK_ROWS = 1_000
#: Parts of a column's range, of about as many distinct values each, that are ranked apart.
RANGES = 200
#: A value that more than one in so many rows hold is frequent; a column has fewer of them than this.
FREQUENT = 1_000


def _places(counts: DataFrame, each: Sequence[str]) -> DataFrame:
    """``(column, value, n, places)``: each value's frequency, and where it stands among the
    rows that know the column *and* the j-th one: rows below it minus rows above it.

    That is twice the distance of its mean rank from the middle rank, so it is exact.
    """
    borders = counts.groupBy("column").agg(
        F.percentile_approx("value", [i / RANGES for i in range(1, RANGES)]).alias("borders"))
    counts = counts.join(F.broadcast(borders), "column").withColumn(
        "range", F.size(F.filter("borders", lambda b: b < F.col("value")))).drop("borders")
    ranges = counts.groupBy("column", "range").agg(*[F.sum(c).alias(c) for c in each])
    column = Window.partitionBy("column")
    lower = column.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("column", "range", *[
        (2 * F.coalesce(F.sum(c).over(lower), F.lit(0)) - F.sum(c).over(column)).alias(f"start_{c}") for c in each])
    upto = Window.partitionBy("column", "range").orderBy("value")
    return counts.join(ranges, ["column", "range"]).select("column", "value", "n", F.array(*[
        F.col(f"start_{c}") + 2 * F.sum(c).over(upto) - F.col(c) for c in each]).alias("places"))


def _with_places(rows: DataFrame, cells: DataFrame, places: DataFrame) -> DataFrame:
    """``rows`` with the places of their values in ``cells``, by column."""
    # Frequent values are few, so they can be sent to every task; the rest have no hot keys.
    is_frequent = F.col("n") * FREQUENT > rows.count()
    frequent = F.broadcast(places.where(is_frequent).drop("n"))
    key = ["column", "value"]
    placed = cells.join(frequent, key).unionByName(
        cells.join(frequent, key, "left_anti").join(places.where(~is_frequent).drop("n"), key))
    return rows.join(placed.groupBy("row").agg(
        F.map_from_entries(F.collect_list(F.struct("column", "places"))).alias("places")), "row", "left")


def _pair_sums(means: np.ndarray, shared) -> callable:
    """Adds up, for each pair of columns, products of the distances from the pair's means and
    products of places.  Columns that ``shared`` has no table for bring their places along."""
    width = len(means)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, total = shared.value, np.zeros((5, width, width))
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                block = batch.slice(start, BLOCK_ROWS)
                x = np.column_stack([block.column(i).to_numpy(zero_copy_only=False) for i in range(width)]).astype(float)
                known = np.isfinite(x)
                places = np.zeros((len(x), width, width))
                for i in range(width):
                    if i in tables:
                        values, table = tables[i]
                        places[known[:, i], i] = table[np.searchsorted(values, x[known[:, i], i])]
                    else:
                        brought = block.column(block.schema.get_field_index(f"places{i}"))
                        places[known[:, i], i] = brought.flatten().to_numpy().reshape(-1, width)
                both = known[:, :, None] & known[:, None, :]
                places *= both
                distance = np.where(both, np.where(known, x, 0.0)[:, :, None] - means, 0.0)
                total += [both.sum(0), *[f.sum(0) for d in (distance, places) for f in (d * d.transpose(0, 2, 1), d * d)]]
        a, b = np.indices((width, width), dtype="int32").reshape(2, -1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c) for c in (a, b, total[0].ravel().astype("int64"), *total[1:].reshape(4, -1))],
            names=["a", "b", "n", "xy", "xx", "ranks_xy", "ranks_xx"])
    return add_up


def correlations(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_a, column_b, n, pearson, spearman)`` for every pair of ``columns``.

    A row counts for a pair if both values are finite numbers; ranks are those among these
    rows, and equal values share their mean rank.  Both figures are null if fewer than two
    rows count or one column has a single value among them.  ``rows`` has a distinct number
    ``row``, the same whenever it is read.

    The frequencies of each column's values give every rank.  One more pass over the rows
    adds up the products; only values of columns with very many different ones are moved.
    """
    spark, width = rows.sparkSession, len(columns)
    values = [F.col(c).cast("double") for c in columns]
    finite = [F.coalesce(F.abs(v) < float("inf"), F.lit(False)) for v in values]  # NaN is above infinity
    cells = rows.select("row", F.array(*[f.cast("int") for f in finite]).alias("known"), F.explode(F.array(*[
        F.struct(F.lit(i).alias("column"), v.alias("value")) for i, v in enumerate(values)])).alias("cell")).select(
        "row", "known", "cell.*").where(F.col("known")[F.col("column")] == 1)
    each = [f"n{j}" for j in range(width)]
    counts = cells.groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(F.col("known")[j]).alias(c) for j, c in enumerate(each)])
    counts.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        met = counts.select("column", "value", F.posexplode(F.array(*each)).alias("other", "n")).where("n > 0")
        means, varies, sizes = np.zeros((width, width)), np.zeros((width, width), dtype=bool), {}
        for r in met.groupBy("column", "other").agg(
                F.count(F.lit(1)).alias("values"), (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("mean"),
                (F.min("value") < F.max("value")).alias("varies")).collect():
            means[r["column"], r["other"]], varies[r["column"], r["other"]] = r["mean"], r["varies"]
            if r["column"] == r["other"]:
                sizes[r["column"]] = r["values"]
        many = [i for i, size in sizes.items() if size > TABLE_VALUES]
        known_values = counts.where(~F.col("column").isin(many)).toPandas().sort_values("value")
        tables = {}
        for i in set(range(width)) - set(many):
            own = known_values[known_values["column"] == i]
            n = own[each].to_numpy("int64")
            tables[i] = own["value"].to_numpy(), (2 * n.cumsum(0) - n - n.sum(0)).astype(float)
        if many:
            rows = _with_places(rows, cells.where(F.col("column").isin(many)).drop("known"),
                                _places(counts.where(F.col("column").isin(many)), each))
        sums = rows.select(*[v.alias(f"value{i}") for i, v in enumerate(values)],
                           *[F.col("places")[i].alias(f"places{i}") for i in many]).mapInArrow(
            _pair_sums(means, spark.sparkContext.broadcast(tables)), SUMS)
        found = {(r["a"], r["b"]): r for r in sums.groupBy("a", "b").agg(
            *[F.sum(c).alias(c) for c in ("n", "xy", "xx", "ranks_xy", "ranks_xx")]).collect()}
    finally:
        counts.unpersist()

    def figures(a: int, b: int) -> tuple:
        if (a, b) not in found:
            return 0, None, None
        one, other = found[a, b], found[b, a]

        def correlation(products: str, squares: str) -> float | None:
            spread = math.sqrt(one[squares]) * math.sqrt(other[squares])
            return one[products] / spread if varies[a, b] and varies[b, a] and spread else None
        return one["n"], correlation("xy", "xx"), correlation("ranks_xy", "ranks_xx")
    return spark.createDataFrame([(columns[a], columns[b], *figures(a, b)) for a, b in combinations(range(width), 2)], SCHEMA)
