"""Read CSV files whose quoted fields hold line breaks, with several tasks to a file.

Spark splits a text file into parts of whole lines.  Whether a line begins a record depends
on the quotes before it: an even number of them means that no field is open.  The quotes of
each part are counted first; added up over the parts before, they tell each task whether
its part begins within a field.  Every task then joins the lines of its own records.
Records that reach from one part into the next are put together afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabmill.sources.csv_lines import BOM, tokenize

_PART = "file string, part long, record string, place int"
#: Where a piece of text belongs: a whole record, or the end or the beginning of one.
WHOLE, END, BEGINNING = 0, 1, 2


def _lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"), "value")


def _open_parts(lines: DataFrame) -> set[tuple[str, int]]:
    """The parts that begin within a quoted field.  At most one entry for each part of the
    files, of which the driver keeps a longer list to plan the scan."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    odd = lines.groupBy("file", "part").agg((F.sum(quotes) % 2).alias("odd"))
    before = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    found = odd.select("file", "part", (F.sum("odd").over(before) % 2).alias("open")).where("open = 1")
    return {(r["file"], r["part"]) for r in found.collect()}


def records(spark: SparkSession, path: str) -> DataFrame:
    """``(file, part, record, place)``: every record of the files at ``path`` as text, line
    breaks included.  The record with ``part = 0`` and ``place = -1`` is its file's header."""
    lines = _lines(spark, path)
    open_parts = _open_parts(lines)

    def join(batches: Iterator[pa.RecordBatch], single: bool) -> Iterator[pa.RecordBatch]:
        """Records of one line, other than headers, if ``single``; else all others and the pieces
        of those that are cut."""
        part, waiting, place = None, [], WHOLE  # the lines of an unfinished record
        inside = first = False
        for batch in batches:
            files, parts, lines = (batch.column(name) for name in ("file", "part", "value"))
            odd = pc.count_substring(lines, '"').to_numpy() % 2 == 1
            alone, out = np.zeros(len(lines), dtype=bool), []
            for start, end in _runs(files, parts):
                key = files[start].as_py(), parts[start].as_py()
                if key != part:
                    if waiting:
                        out.append((*part, "\n".join(waiting), END if place == END else BEGINNING))
                    part, waiting = key, []
                    place = END if part in open_parts else WHOLE
                    inside, first = place == END, part[1] == 0
                # Most records are one line.  Only the lines of all others are taken one by one.
                open_after = (np.cumsum(odd[start:end]) + inside) % 2 == 1
                open_before = np.concatenate([[inside or first], open_after[:-1]])
                alone[start:end] = ~(open_before | open_after)
                for i in start + np.flatnonzero(~alone[start:end]):
                    waiting.append("" if single else lines[i].as_py())
                    inside ^= bool(odd[i])
                    if not inside:
                        out.append((*part, "\n".join(waiting), -1 if first else place))
                        waiting, place, first = [], WHOLE, False
            if single:
                chosen = [c.filter(pa.array(alone)) for c in (files, parts, lines)]
                yield pa.RecordBatch.from_arrays(
                    [*chosen, pa.array(np.full(len(chosen[0]), WHOLE, dtype=np.int32))], ["file", "part", "record", "place"])
            else:
                yield _rows(out)
        if waiting and not single:
            yield _rows([(*part, "\n".join(waiting), END if place == END else BEGINNING)])

    one_line = lines.mapInArrow(lambda batches: join(batches, True), _PART)
    found = lines.mapInArrow(lambda batches: join(batches, False), _PART)
    # A record that is cut begins in one part, may fill others, and ends in a later one.
    cut = found.where(F.col("place").isin(END, BEGINNING))
    order = Window.partitionBy("file").orderBy("part", "place")
    begun = F.sum((F.col("place") == BEGINNING).cast("long")).over(order)
    mended = cut.withColumn("number", begun).groupBy("file", "number").agg(
        F.min("part").alias("part"), F.array_sort(F.collect_list(F.struct("part", "place", "record"))).alias("pieces"))
    return one_line.where(F.col("place") == WHOLE).unionByName(
        found.where(~F.col("place").isin(END, BEGINNING))).unionByName(mended.select(
        "file", "part", F.array_join(F.transform("pieces", lambda p: p["record"]), "\n").alias("record"),
        F.lit(WHOLE).alias("place")))


def _runs(files: pa.Array, parts: pa.Array) -> list[tuple[int, int]]:
    """Beginning and end of each run of lines from one part of one file."""
    if not len(files):
        return []
    file, part = files.dictionary_encode().indices.to_numpy(), parts.to_numpy()
    edges = [0, *(1 + np.flatnonzero((file[1:] != file[:-1]) | (part[1:] != part[:-1]))), len(files)]
    return list(zip(edges[:-1], edges[1:]))


def _rows(found: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*found)) or [[]] * 4
    kinds = [pa.string(), pa.int64(), pa.string(), pa.int32()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["file", "part", "record", "place"])


def read_csv(spark: SparkSession, path: str, schema: str, null_values: tuple[str, ...] = ("", "NA")) -> DataFrame:
    """The rows of CSV files with a header, in the columns of ``schema`` (names and SQL types).

    Fields are found by their header's name, whatever its case; each file has its own
    header.  Text comes back unchanged except for ``null_values``, which are null in every
    column.  Numbers and timestamps are cast as SQL casts text.  Empty lines are no records.
    A record with another number of fields than its header is an error, as is a missing
    column.
    """
    columns = T.StructType.fromDDL(schema)
    found = records(spark, path).where("record <> ''")
    header = F.transform(tokenize(F.regexp_replace("record", f"^{BOM}|\r$", "")), F.lower)
    headers = found.where("place = -1").select("file", F.size(header).alias("width"), F.array(
        *[F.array_position(header, F.lit(f.name.lower())).cast("int") for f in columns]).alias("at"))
    missing = F.filter(F.array(*[F.lit(f.name) for f in columns]), lambda name, i: F.col("at")[i] == 0)
    headers = headers.select("file", "width", F.when(F.size(missing) > 0, F.raise_error(
        F.concat(F.col("file"), F.lit(" lacks columns "), F.array_join(missing, ", ")))).otherwise(F.col("at")).alias("at"))
    rows = found.where("place <> -1").select("file", tokenize(F.regexp_replace("record", "\r$", "")).alias("fields"))
    fields = F.when(F.size("fields") == F.col("width"), F.col("fields")).otherwise(F.raise_error(
        F.concat(F.col("file"), F.lit(" has a record with "), F.size("fields"), F.lit(" fields"))))
    located = rows.join(headers, "file").select("at", fields.alias("fields"))
    value = lambda i: F.element_at("fields", F.col("at")[i])
    return located.select(*[F.when(~value(i).isin(*null_values), value(i)).cast(f.dataType).alias(f.name)
                            for i, f in enumerate(columns)])
