"""Repeatable splits and samples.

Every choice is driven by a salted 64-bit hash of the row's values, so the same
seed gives the same membership whatever the partitioning or input order, and a
different seed (or purpose) gives an unrelated one.  Splits with exact sizes use
:mod:`tabmill.operators.ranking`, which locates the rank cuts with a few small
aggregations instead of sorting the table.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabmill.functions.hashing import row_hash, unit_interval
from tabmill.operators.ranking import assign_parts

ORDER = "__order"
COPY = "_copy"


def _names_expr(part: Column, names: Sequence[str]) -> Column:
    expr = None
    for i, name in enumerate(names):
        expr = F.when(part == i, F.lit(name)) if expr is None else expr.when(part == i, F.lit(name))
    return expr


def with_order(df: DataFrame, seed: int, purpose: str, cols: Sequence[str] | None = None) -> DataFrame:
    """Add the shuffle order ``__order``: a hash of ``cols`` (default: all columns)."""
    return df.withColumn(ORDER, row_hash(list(cols or df.columns), purpose, seed))


def floor_sizes(fractions: Sequence[float]):
    """Sizes floor(f * n) for each fraction, the remainder last."""
    fr = [Fraction(str(f)) for f in fractions]

    def sizes(n: int) -> list[int]:
        out = [int(f * n) for f in fr]
        return out + [n - sum(out)]
    return sizes


def exact_split(df: DataFrame, seed: int = 42, fractions: Sequence[float] = (0.6, 0.2),
                names: Sequence[str] = ("train", "val", "test"), col: str = "split",
                purpose: str = "split") -> tuple[DataFrame, dict[str, int]]:
    """Shuffled split with exact sizes floor(0.6n), floor(0.2n) and the rest.

    Every row is kept, identical repeats included.  Returns the frame with a
    ``split`` column and the size of each part.
    """
    ordered = with_order(df, seed, purpose)
    parts, sizes = assign_parts(ordered, ORDER, floor_sizes(fractions), "__part")
    out = parts.withColumn(col, _names_expr(F.col("__part"), names)).drop("__part", ORDER)
    return out, dict(zip(names, sizes))


def holdout_split(df: DataFrame, seed: int = 42, test_fraction: float = 0.2,
                  col: str = "split") -> tuple[DataFrame, dict[str, int]]:
    """Shuffled two-way split with ceil(test_fraction * n) test rows."""
    f = Fraction(str(test_fraction))

    def sizes(n: int) -> list[int]:
        n_test = -((-f * n).__floor__())
        return [n - n_test, n_test]
    ordered = with_order(df, seed, "holdout")
    parts, s = assign_parts(ordered, ORDER, sizes, "__part")
    out = parts.withColumn(col, _names_expr(F.col("__part"), ["train", "test"])).drop("__part", ORDER)
    return out, {"train": s[0], "test": s[1]}


def kfold_assign(df: DataFrame, k: int = 5, seed: int = 42, col: str = "fold") -> DataFrame:
    """Shuffle, then cut into ``k`` contiguous folds numbered from 0; the first
    ``n mod k`` folds get one extra row."""
    def sizes(n: int) -> list[int]:
        q, r = divmod(n, k)
        return [q + 1 if i < r else q for i in range(k)]
    ordered = with_order(df, seed, "fold")
    parts, _ = assign_parts(ordered, ORDER, sizes, col)
    return parts.drop(ORDER)


def weighted_split(df: DataFrame, weights: Sequence[float] = (0.7, 0.15, 0.15), seed: int = 42,
                   names: Sequence[str] = ("train", "val", "test"), key: Sequence[str] | None = None,
                   col: str = "split") -> DataFrame:
    """Disjoint, exhaustive split with shares close to ``weights``.

    Each row lands in one part by a uniform hash of ``key`` (default: all
    columns), so there is no shuffle and no action.  With ``key`` given, all
    rows sharing the key land in the same part.
    """
    total = float(sum(weights))
    u = unit_interval(row_hash(list(key or df.columns), "weighted", seed))
    bounds, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    expr = None
    for name, b in zip(names, bounds):
        expr = F.when(u < F.lit(b), F.lit(name)) if expr is None else expr.when(u < F.lit(b), F.lit(name))
    expr = expr.otherwise(F.lit(names[len(bounds)])) if expr is not None else F.lit(names[0])
    return df.withColumn(col, expr)


def _numbered_copies(df: DataFrame) -> DataFrame:
    """The rows with a number for each copy of equal rows.  Copies are counted map-side and
    written out again in steps, so a row repeated very often is never gathered."""
    per_step = 100_000
    steps = (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(COPY))
             .select("*", F.explode(F.sequence(F.lit(0), F.floor((F.col(COPY) - 1) / per_step))).alias("_step")))
    first = F.col("_step") * per_step
    return steps.select(*df.columns, F.explode(F.sequence(first, F.least(first + per_step, F.col(COPY)) - 1)).alias(COPY))


def sample_fraction(df: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Bernoulli sample without replacement: each row kept with ``fraction``.

    Each copy of a repeated row is drawn for itself.  The result depends only on the rows
    and the seed, not on how they are partitioned.
    """
    if fraction >= 1.0:
        return df
    u = unit_interval(row_hash([*df.columns, COPY], "sample", seed))
    return _numbered_copies(df).where(u < F.lit(float(fraction))).drop(COPY)


def sample_n(df: DataFrame, n: int = 10, seed: int = 42) -> DataFrame:
    """Exactly ``n`` random rows (all rows when fewer): a top-``n`` by hash.

    Spark plans this as ``TakeOrderedAndProject``: each partition keeps its own
    ``n`` best rows, so only ``n`` rows per partition move.
    """
    h = row_hash([*df.columns, COPY], "sample_n", seed)
    return _numbered_copies(df).withColumn(ORDER, h).orderBy(ORDER).limit(n).drop(ORDER, COPY)


def head_n(df: DataFrame, order: Sequence[str], n: int = 10) -> DataFrame:
    """First ``n`` rows by ``order`` ascending (top-``n``, no global sort)."""
    return df.orderBy(*order).limit(n)


def except_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct rows of ``left`` absent from ``right``; nulls compare equal."""
    return left.subtract(right)
