"""Scoring request bodies: validate, flatten to typed rows, and build them.

A body is JSON in one of three layouts over the model inputs:

* ``split``:   ``{"dataframe_split": {"index": [...], "columns": [...], "data": [[...], ...]}}``
* ``columns``: ``{"inputs": {"name": [values], ...}}``
* ``rows``:    ``{"inputs": [[...], ...]}`` with values in input order.

Parsing uses ``from_json`` only (JVM-side; a bare ``NaN`` is accepted).
Flattening generates row positions and reads each value by index, the same
way for every layout, so scoring and flattening share one path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabmill.operators.computed import computed_once
from tabmill.schema import MODEL_INPUTS

_SPLIT = "struct<index:array<bigint>,columns:array<string>,data:array<array<double>>>"


def _nan_to_null(v: Column) -> Column:
    return F.when(~F.isnan(v), v)


def parse_bodies(requests: DataFrame, inputs: Sequence[str] = tuple(MODEL_INPUTS)) -> DataFrame:
    """Add ``layout``, ``valid``, ``n_rows``, ``reason``, ``row_refs`` and ``rows``.

    reason is one of not_json, bad_layout, bad_columns, ragged (null when valid).
    """
    inputs = list(inputs)
    want = F.array(*[F.lit(c) for c in sorted(inputs)])
    top = F.from_json(F.col("body"), "map<string,string>")
    is_array = F.from_json(F.col("body"), "array<string>").isNotNull()
    keys = F.array_sort(F.map_keys(top))
    ds_raw = F.try_element_at(top, F.lit("dataframe_split"))
    ds_keys = F.map_keys(F.from_json(ds_raw, "map<string,string>"))
    ds = F.from_json(ds_raw, _SPLIT)
    inp_raw = F.try_element_at(top, F.lit("inputs"))
    as_cols = F.from_json(inp_raw, "map<string,array<double>>")
    as_rows = F.from_json(inp_raw, "array<array<double>>")

    p = requests.select(
        "*", top.alias("_top"), is_array.alias("_arr"), keys.alias("_keys"), ds.alias("_ds"),
        ds_keys.alias("_ds_keys"), as_cols.alias("_cols"), as_rows.alias("_rows"),
        F.trim(inp_raw).startswith("{").alias("_inp_obj"), F.trim(inp_raw).startswith("[").alias("_inp_arr"))
    # Where each input is, found once for a body.
    p = computed_once(
        p, requests.columns, "_top", "_arr", "_keys", "_ds", "_ds_keys", "_cols", "_rows", "_inp_obj", "_inp_arr",
        F.array(*[F.array_position("_ds.columns", F.lit(c)).cast("int") for c in inputs]).alias("_pos"),
        F.array(*[F.try_element_at("_cols", F.lit(c)) for c in inputs]).alias("_by_input"))

    is_split = F.col("_keys") == F.array(F.lit("dataframe_split"))
    is_inputs = F.col("_keys") == F.array(F.lit("inputs"))
    split_shape = (F.col("_ds.columns").isNotNull() & F.col("_ds.data").isNotNull()
                   & F.forall("_ds_keys", lambda k: k.isin("index", "columns", "data")))
    layout = (F.when(is_split & split_shape, F.lit("split"))
               .when(is_inputs & F.col("_inp_obj") & F.col("_cols").isNotNull(), F.lit("columns"))
               .when(is_inputs & F.col("_inp_arr") & F.col("_rows").isNotNull(), F.lit("rows")))
    p = p.withColumn("layout", layout)

    n_in = len(inputs)
    split_cols_ok = ((F.size(F.array_distinct("_ds.columns")) == F.size("_ds.columns"))
                     & (F.array_sort("_ds.columns") == want))
    split_ragged = (F.exists("_ds.data", lambda r: F.size(r) != F.size("_ds.columns"))
                    | (F.col("_ds.index").isNotNull() & (F.size("_ds.index") != F.size("_ds.data"))))
    cols_ok = F.array_sort(F.map_keys("_cols")) == want
    cols_sizes = F.array_distinct(F.transform(F.map_values("_cols"), lambda a: F.size(a)))
    cols_ragged = F.size(cols_sizes) > 1
    row_sizes = F.array_distinct(F.transform("_rows", lambda r: F.size(r)))
    rows_ragged = F.size(row_sizes) > 1
    rows_cols_ok = F.forall(row_sizes, lambda s: s == n_in)

    L = F.col("layout")
    reason = (F.when(F.col("_top").isNull() & ~F.col("_arr"), F.lit("not_json"))
               .when(L.isNull(), F.lit("bad_layout"))
               .when((L == "split") & ~split_cols_ok, F.lit("bad_columns"))
               .when((L == "split") & split_ragged, F.lit("ragged"))
               .when((L == "columns") & ~cols_ok, F.lit("bad_columns"))
               .when((L == "columns") & cols_ragged, F.lit("ragged"))
               .when((L == "rows") & rows_ragged, F.lit("ragged"))
               .when((L == "rows") & ~rows_cols_ok, F.lit("bad_columns")))
    p = p.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())

    n_rows = (F.when(L == "split", F.size("_ds.data"))
               .when(L == "columns", F.size(F.try_element_at(F.map_values("_cols"), F.lit(1))))
               .when(L == "rows", F.size("_rows")))
    p = (p.withColumn("n_rows", F.when(F.col("valid"), n_rows).cast("int"))
          .withColumn("row_refs", F.when(F.col("valid") & (L == "split"), F.col("_ds.index"))))
    return p.drop("_top", "_arr", "_keys", "_ds_keys", "_cols", "_inp_obj", "_inp_arr")


def dedup_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id (a request logged twice is an identical copy)."""
    return requests.dropDuplicates(["request_id"])


def validate_requests(requests: DataFrame) -> DataFrame:
    """request_id, layout, valid, n_rows, reason for every distinct request."""
    p = parse_bodies(dedup_requests(requests))
    return p.select("request_id", "layout", "valid", "n_rows", "reason")


def explode_rows(parsed: DataFrame, inputs: Sequence[str] = tuple(MODEL_INPUTS),
                 keep: Sequence[str] = ("request_id",)) -> DataFrame:
    """One typed row per request row of each valid parsed body, with its
    0-based ``pos`` and the split layout's ``row_ref`` (else null).

    Each body's rows are put into the order of ``inputs`` before they are taken apart, so a
    row carries its own values and not its whole body (null and NaN become null).
    """
    L = F.col("layout")
    rows = (F.when(L == "split", F.transform("_ds.data", lambda r: F.transform("_pos", lambda i: F.get(r, i - 1))))
             .when(L == "columns", F.transform(F.sequence(F.lit(0), F.col("n_rows") - 1),
                                               lambda at: F.transform("_by_input", lambda v: F.get(v, at))))
             .when(L == "rows", F.col("_rows")))
    row = F.transform(rows, lambda r, at: F.struct(F.get("row_refs", at).alias("row_ref"), r.alias("values")))
    e = parsed.select(*keep, F.posexplode(F.when(F.col("n_rows") > 0, row)).alias("pos", "_row"))
    return e.select(*keep, "pos", "_row.row_ref", *[
        _nan_to_null(F.get("_row.values", F.lit(i))).alias(c) for i, c in enumerate(inputs)])


def encode_requests(df: DataFrame, batch: Column, order: Sequence[str],
                    index_col: str, inputs: Sequence[str] = tuple(MODEL_INPUTS)) -> DataFrame:
    """Pack rows into split-layout bodies: batch_id, n_rows, body.

    Rows of one batch are gathered in ``order`` (repeats kept); null and NaN
    values are written as JSON null.  Batches are bounded by the batch key.
    """
    vals = F.array(*[_nan_to_null(F.col(c).cast("double")) for c in inputs])
    g = (df.select(batch.alias("batch_id"), F.struct(*[F.col(c) for c in order], F.col(index_col).alias("_idx"),
                                                     vals.alias("_row")).alias("e"))
           .groupBy("batch_id").agg(F.sort_array(F.collect_list("e")).alias("es")))
    body = F.to_json(F.struct(F.struct(
        F.transform("es", lambda e: e["_idx"]).alias("index"),
        F.array(*[F.lit(c) for c in inputs]).alias("columns"),
        F.transform("es", lambda e: e["_row"]).alias("data")).alias("dataframe_split")),
        {"ignoreNullFields": "false"})
    return g.select("batch_id", F.size("es").cast("int").alias("n_rows"), body.alias("body"))
