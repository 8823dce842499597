"""Repeatable per-row hashes that do not depend on partitioning or row order.

A row's hash is a 64-bit ``xxhash64`` of a purpose tag, the seed and the row's
values.  Spark's hash skips nulls, so a null mask is hashed too: rows that
differ only in where their nulls sit get different hashes.  Identical rows get
identical hashes, which is what lets splits keep repeats together in the rank
order and still hand out exact counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2**53)


def row_hash(cols: Sequence[str | Column], purpose: str, seed: int) -> Column:
    """Signed 64-bit hash of ``cols`` salted with ``purpose`` and ``seed``."""
    cols = [F.col(c) if isinstance(c, str) else c for c in cols]
    mask = F.concat(*[F.when(c.isNull(), F.lit("1")).otherwise(F.lit("0")) for c in cols])
    return F.xxhash64(F.lit(f"{purpose}:{seed}"), mask, *cols)


def unit_interval(h: Column) -> Column:
    """Map a 64-bit hash to a uniform double in [0, 1) using its top 53 bits."""
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)
