"""Pack texts into training sequences of fixed capacity.

Best fit: the longest texts go first, each into the fullest bin that still has room for it.
Bins are ordered by the room they have left, so the search starts at the first bin with
enough room and goes on to the next until one is compatible: no two texts of one source and
no two copies or near copies of one text may share a bin.  A bin carries its sources and copies as bitmaps
of 64 hashed values; two different ones with the same bit are kept apart as well, which costs
a little room but never mixes what has to stay apart.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CAPACITY = 8192
#: Texts that are packed together in one task, on average.
GROUP_TEXTS = 4096


def best_fit(lengths: np.ndarray, sources: np.ndarray, copies: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item, numbered from 0; no item is longer than ``capacity``.

    ``sources`` and ``copies`` hold one bit for each item; items with a common bit in either
    go into different bins.
    """
    count = len(lengths)
    room, number = np.zeros(count, dtype=np.int64), np.zeros(count, dtype=np.int64)
    held = np.zeros((2, count), dtype=np.uint64)  # bitmaps of the open bins, in the order of their room
    bins, opened, total = np.zeros(count, dtype=np.int64), 0, 0
    for item in np.argsort(-lengths, kind="stable"):
        length, bits = lengths[item], (sources[item], copies[item])
        at = int(np.searchsorted(room[:opened], length))
        while at < opened:
            until = min(at + 256, opened)
            free = ((held[0, at:until] & bits[0]) | (held[1, at:until] & bits[1])) == 0
            if free.any():
                at += int(free.argmax())
                break
            at = until
        if at < opened:
            left, own = room[at] - length, number[at]
            marks = held[0, at] | bits[0], held[1, at] | bits[1]
            to = int(np.searchsorted(room[:at], left))
            for row in (room, number, *held):
                row[to + 1:at + 1] = row[to:at].copy()
        else:
            left, own, marks = capacity - length, total, bits
            total += 1
            to = int(np.searchsorted(room[:opened], left))
            for row in (room, number, *held):
                row[to + 1:opened + 1] = row[to:opened].copy()
            opened += 1
        room[to], number[to], held[0, to], held[1, to] = left, own, *marks
        bins[item] = own
    return bins


def pack(rows: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
         capacity: int = CAPACITY, cluster: str | None = None, clusters: DataFrame | None = None) -> DataFrame:
    """``(sequence, n_chars, pieces)``: training sequences of at most ``capacity`` characters.

    ``pieces`` holds ``(key, begin, text)`` of each text or part of one.  A longer text is
    cut into parts of full capacity and a rest; nothing is left out, empty and null texts
    are empty pieces.  Texts with a null source count as one source.  Texts are dealt at
    random into groups of bounded size, so that a large source is spread over all of them.

    ``cluster`` names a column that is equal for copies and near copies.  Without it, or
    where it is null, only equal texts count as copies.  It is a column of ``rows``, or of
    ``clusters``, whose rows meet the texts of the same key as in a left join, but within
    their group, so that texts are moved only once.
    """
    joined = cluster if clusters is None else None
    same = F.coalesce(*([F.col(joined).cast("string")] if joined else []), text, F.lit(""))
    groups = 1 + rows.count() // GROUP_TEXTS
    bit = lambda *values: F.pmod(F.xxhash64(*values), F.lit(64)).cast("int")
    group = F.pmod(F.xxhash64(F.lit("group"), key), F.lit(groups)).alias("group")
    texts = rows.select(
        group, F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"), bit(F.coalesce(source, F.lit(""))).alias("source"),
        bit(same).alias("copies"))
    kind = T.StructType([
        T.StructField("sequence", T.LongType()), T.StructField("n_chars", T.LongType()),
        T.StructField("pieces", T.ArrayType(T.StructType([
            T.StructField(key, rows.schema[key].dataType), T.StructField("begin", T.LongType()),
            T.StructField("text", T.StringType())])))])

    def pack_group(group, found):
        found = found.sort_by("key")
        parts = [(k, begin, t[begin:begin + capacity], s, c)
                 for k, t, s, c in zip(*(found[n].to_pylist() for n in ("key", "text", "source", "copies")))
                 for begin in range(0, max(len(t), 1), capacity)]
        lengths = np.array([len(p[2]) for p in parts])
        bits = [np.uint64(1) << np.array([p[i] for p in parts], dtype=np.uint64) for i in (3, 4)]
        bins = best_fit(lengths, *bits, capacity)
        order = np.argsort(bins, kind="stable")
        held = [[] for _ in range(int(bins.max(initial=-1)) + 1)]
        for i in order:
            held[bins[i]].append({key: parts[i][0], "begin": parts[i][1], "text": parts[i][2]})
        pieces = pa.list_(pa.struct([(key, found["key"].type), ("begin", pa.int64()), ("text", pa.string())]))
        return pa.table({
            "sequence": pa.array(np.arange(len(held)) * groups + group[0].as_py()),  # distinct over all groups
            "n_chars": pa.array(np.bincount(bins, weights=lengths).astype(np.int64)), "pieces": pa.array(held, pieces)})

    def pack_clustered(group, found, known):
        bits = {}
        for k, c in zip(known["key"].to_pylist(), known["copies"].to_pylist()):
            bits.setdefault(k, []).append(c)
        met = [(i, own if c is None else c) for i, (k, own) in enumerate(zip(
            found["key"].to_pylist(), found["copies"].to_pylist())) for c in bits.get(k, [None])]
        rows = found.take(pa.array([i for i, _ in met], pa.int64()))
        at = rows.schema.get_field_index("copies")
        return pack_group(group, rows.set_column(at, "copies", pa.array([c for _, c in met], pa.int32())))

    dealt = texts.groupBy("group")
    if clusters is None:
        return dealt.applyInArrow(pack_group, kind)
    known = clusters.where(F.col(key).isNotNull()).select(group, F.col(key).alias("key"), F.when(
        F.col(cluster).isNotNull(), bit(F.col(cluster).cast("string"))).alias("copies"))
    return dealt.cogroup(known.groupBy("group")).applyInArrow(pack_clustered, kind)
