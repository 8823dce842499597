"""Find and remove the answers of withdrawn answer sheets, wherever they are stored.

``withdrawn`` tells for a column of ids which ones are withdrawn, for example
``lambda i: i.isin(ids)``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabmill.operators.computed import computed_once
from tabmill.operators.requests import parse_bodies
from tabmill.sources.csv_lines import sheet_ids

Withdrawn = Callable[[Column], Column]
COUNTS = ["n_survey_rows", "n_csv_lines", "n_request_rows"]
_TEXTS = "dataframe_split struct<index:array<string>,columns:array<string>,data:array<array<string>>>"


@dataclass
class Stored:
    """The tables that hold answers: as loaded, as uploaded, and as sent for scoring."""

    survey: DataFrame
    lines: DataFrame
    requests: DataFrame


def _is(withdrawn: Withdrawn, ids: Column) -> Column:
    return F.coalesce(withdrawn(ids), F.lit(False))


def occurrences(stored: Stored, withdrawn: Withdrawn) -> DataFrame:
    """``response_id`` and how often each table names it, for every withdrawn id found.  All
    stored copies count."""
    refs = parse_bodies(stored.requests).select(F.explode("row_refs").alias("response_id"))
    found = None
    for name, ids in zip(COUNTS, (stored.survey.select("response_id"),
                                  sheet_ids(stored.lines).select(F.col("sheet_id").alias("response_id")), refs)):
        part = ids.where(_is(withdrawn, F.col("response_id"))).select(
            "response_id", *[F.lit(int(c == name)).alias(c) for c in COUNTS])
        found = part if found is None else found.unionByName(part)
    return found.groupBy("response_id").agg(*[F.sum(c).alias(c) for c in COUNTS])


def _json_list(values: Column) -> Column:
    return F.concat(F.lit("["), F.array_join(values, ","), F.lit("]"))


def _without(requests: DataFrame, withdrawn: Withdrawn) -> DataFrame:
    """Requests without the withdrawn rows.  Other rows keep their order and values, other
    requests their whole text; requests left without rows go."""
    parsed = parse_bodies(requests.withColumn("_sent", F.from_json("body", _TEXTS)["dataframe_split"]))
    parsed = computed_once(parsed, requests.columns, "row_refs", "_sent")
    refs = F.col("row_refs")
    is_hit = F.coalesce(F.exists(refs, lambda i: _is(withdrawn, i)), F.lit(False))
    kept = F.filter(F.sequence(F.lit(0), F.size(refs) - 1), lambda at: ~_is(withdrawn, F.get(refs, at)))
    # A missing value has no text, and a bare NaN may come back in quotes.
    number = lambda v: F.coalesce(F.replace(v, F.lit('"'), F.lit("")), F.lit("null"))
    row = lambda at: _json_list(F.transform(F.get(F.col("_sent.data"), at), number))
    body = F.concat(
        F.lit('{"dataframe_split":{"index":'), _json_list(F.transform(kept, lambda at: number(F.get(F.col("_sent.index"), at)))),
        F.lit(',"columns":'), F.to_json("_sent.columns"), F.lit(',"data":'), _json_list(F.transform(kept, row)), F.lit("}}"))
    left = F.when(~is_hit, F.array("body")).when(F.size(kept) > 0, F.array(body))
    return parsed.select(*[c for c in requests.columns if c != "body"], F.explode(left).alias("body")).select(requests.columns)


def erased(stored: Stored, withdrawn: Withdrawn) -> Stored:
    """The three tables without the withdrawn answers; all else is unchanged."""
    return Stored(
        stored.survey.where(~_is(withdrawn, F.col("response_id"))),
        sheet_ids(stored.lines).where(~_is(withdrawn, F.col("sheet_id"))).drop("sheet_id"),
        _without(stored.requests, withdrawn))
