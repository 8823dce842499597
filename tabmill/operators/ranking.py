"""Exact, repeatable rank cuts without a global sort.

A split with exact sizes needs each row's position in a random order.  A global
``row_number`` or a large ``limit`` pulls every row into one task, so instead
rows are ordered by a 64-bit hash and the rank cuts are *located*: a histogram
of the top 16 hash bits (at most 65,536 counts, whatever the data size) tells
which bucket holds each cut; the next pass refines only that bucket by the next
16 bits, and so on.  At most four small aggregations find the exact hash value
at every cut, and the final assignment is a narrow projection: no shuffle of
whole rows, no sort, no single-partition exchange.

Rows with equal hashes are identical rows (the hash covers every value and the
null mask).  When such a group straddles a cut, only the group is numbered,
again by located cuts over a per-row id, so even a group of copies that holds a
third of the table is split across tasks and never gathered in one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BITS = 16
_MASK = (1 << _BITS) - 1


@dataclass(frozen=True)
class Cut:
    """Position ``k`` in the order of ``col``: ``n_less`` rows lie strictly below
    value ``t``; ``t`` is None when ``k`` is past the last row."""

    k: int
    t: int | None
    n_less: int
    n_at: int


def _level_hist(df: DataFrame, col: str, level: int, prefixes: Sequence[int] | None):
    c = F.col(col)
    if level == 0:
        sub = F.shiftright(c, 64 - _BITS)
        grouped = df.groupBy(F.lit(0).alias("p"), sub.alias("s"))
    else:
        prefix = F.shiftright(c, 64 - _BITS * level)
        sub = F.shiftright(c, 64 - _BITS * (level + 1)).bitwiseAND(F.lit(_MASK))
        grouped = df.where(prefix.isin(list(prefixes))).groupBy(prefix.alias("p"), sub.alias("s"))
    rows = grouped.agg(F.count(F.lit(1)).alias("n"), F.min(c).alias("lo"),
                       F.max(c).alias("hi")).collect()
    out: dict[int, list] = {}
    for r in rows:
        out.setdefault(r["p"], []).append((r["s"], r["n"], r["lo"], r["hi"]))
    for v in out.values():
        v.sort()
    return out


def count_and_locate(df: DataFrame, col: str, ks: Sequence[int],
                     hist: list | None = None) -> tuple[int, list[Cut]]:
    """Row count of ``df`` and the exact cut at each 0-based rank in ``ks``.

    ``col`` must be a non-null bigint column.  Each pass collects at most
    65,536 rows per unresolved cut, independent of the table size.
    """
    if hist is None:
        hist = _level_hist(df, col, 0, None).get(0, [])
    n = sum(h[1] for h in hist)
    pending = {}
    done: dict[int, Cut] = {}
    for k in ks:
        if k >= n:
            done[k] = Cut(k, None, n, 0)
        else:
            pending[k] = (None, 0)  # (prefix, rows before the prefix)
    level = 0
    buckets = {None: hist}
    while pending:
        nxt = {}
        for k, (prefix, before) in pending.items():
            acc = before
            for s, cnt, lo, hi in buckets[prefix]:
                if acc + cnt > k:
                    if lo == hi:
                        done[k] = Cut(k, lo, acc, cnt)
                    else:
                        p = s if prefix is None else (prefix << _BITS) | s
                        nxt[k] = (p, acc)
                    break
                acc += cnt
        if not nxt:
            break
        level += 1
        buckets = _level_hist(df, col, level, sorted({p for p, _ in nxt.values()}))
        pending = nxt
    return n, [done[k] for k in ks]


def _after(cut: Cut, order: Column, tie: Column | None) -> Column:
    """True when a row falls at or after the cut."""
    if cut.t is None:
        return F.lit(False)
    if tie is None:
        return order >= F.lit(cut.t)
    return (order > F.lit(cut.t)) | ((order == F.lit(cut.t)) & tie)


def assign_parts(df: DataFrame, order_col: str, size_fn: Callable[[int], Sequence[int]],
                 part_col: str = "part") -> tuple[DataFrame, list[int]]:
    """Number the parts of ``df`` in the order of ``order_col`` with exact sizes.

    ``size_fn(n)`` gives the part sizes for ``n`` rows; they must sum to ``n``.
    Rows sharing one ``order_col`` value that straddle a cut are told apart by a
    per-row id, which is only computed for such groups.
    Returns the frame with an int ``part_col`` and the sizes used.
    """
    hist = _level_hist(df, order_col, 0, None).get(0, [])
    n = sum(h[1] for h in hist)
    sizes = list(size_fn(n))
    if sum(sizes) != n or any(s < 0 for s in sizes):
        raise ValueError(f"part sizes {sizes} do not cover {n} rows")
    ks, acc = [], 0
    for s in sizes[:-1]:
        acc += s
        ks.append(acc)
    _, cuts = count_and_locate(df, order_col, ks, hist)
    straddling = [c for c in cuts if c.t is not None and c.k > c.n_less]
    work = df
    tie_exprs: dict[int, Column] = {}
    if straddling:
        row_id = "__row_id"
        work = df.withColumn(row_id, F.monotonically_increasing_id())
        for c in straddling:
            group = work.where(F.col(order_col) == F.lit(c.t))
            _, (inner,) = count_and_locate(group, row_id, [c.k - c.n_less])
            tie_exprs[c.k] = _after(inner, F.col(row_id), None)
    order = F.col(order_col)
    part = F.lit(0)
    for c in cuts:
        part = part + _after(c, order, tie_exprs.get(c.k)).cast("int")
    out = work.withColumn(part_col, part.cast("int"))
    if straddling:
        out = out.drop("__row_id")
    return out, sizes
