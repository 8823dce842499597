"""Add up tables of counts that the partitions of a DataFrame made."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

_KIND = "name string, share int, counts binary"
_SCHEMA = pa.schema([("name", pa.string()), ("share", pa.int32()), ("counts", pa.binary())])


def summed_tables(rows: DataFrame, count: Callable[[Iterator[pa.RecordBatch]], dict[str, np.ndarray]],
                  most: int) -> dict[str, np.ndarray]:
    """The sums by name of what ``count`` returns for each partition of ``rows``.

    The tables of one name have equal length.  They are added in two steps, so that no task
    gets those of all partitions; only the sums reach the driver, ``most`` names at most.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        share = TaskContext.get().partitionId() % 1024
        for name, table in count(batches).items():
            yield pa.RecordBatch.from_pydict(
                {"name": [name], "share": [share], "counts": [table.astype(np.int64).tobytes()]}, schema=_SCHEMA)

    def add(key, tables):
        total = sum(np.frombuffer(t.as_buffer(), dtype=np.int64) for c in tables["counts"].chunks for t in c)
        return pa.Table.from_pydict({"name": [key[0].as_py()], "share": [0], "counts": [total.tobytes()]}, schema=_SCHEMA)

    partial = rows.mapInArrow(run, _KIND).groupBy("name", "share").applyInArrow(add, _KIND)
    found = partial.groupBy("name").applyInArrow(add, _KIND).limit(most + 1).collect()
    if len(found) > most:
        raise ValueError(f"more than {most} tables to add up")
    return {row["name"]: np.frombuffer(row["counts"], dtype=np.int64) for row in sorted(found)}
