"""Run a function over the texts of a DataFrame in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

PIECE_BYTES = 1 << 20


def pieces(batch: pa.RecordBatch, column: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``limit`` bytes; one
    longer text is a piece of its own."""
    if not batch.num_rows:
        return
    texts = batch.column(column).cast(pa.large_binary())
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, side="right")) - 1)
        yield batch.slice(row, stop - row)
        row = stop


def keyed(rows: DataFrame, key: str, others: str) -> T.StructType:
    """The schema of a result: the column ``key`` of ``rows``, then ``others``."""
    return T.StructType([rows.schema[key], *T.StructType.fromDDL(others).fields])


def map_texts(rows: DataFrame, column: str, work: Callable[[pa.RecordBatch], pa.RecordBatch],
              schema: str | T.StructType) -> DataFrame:
    """Apply ``work`` to every piece of ``rows`` and return what it gives."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, column):
                yield work(piece)

    return rows.mapInArrow(run, schema)


def ranges(first: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``first[i] .. first[i] + lengths[i] - 1`` of all ``i`` in a row."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - (ends - lengths), lengths)
