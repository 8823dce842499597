"""Keep costly columns from being computed over and over."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame, kept: Sequence[str], *columns: str | Column) -> DataFrame:
    """The columns ``kept`` of ``df``, and ``columns`` as the output of a generator of one row.

    Catalyst moves neither later filters on such columns below the generator nor their
    expressions above it.  Otherwise a column used for each element of an array could be
    computed anew for every element.
    """
    return df.select(*kept, F.inline(F.array(F.struct(*columns))))
