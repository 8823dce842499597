"""Erase withdrawn answer sheets from everything that is stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmill.operators.erasure import COUNTS, Stored, Withdrawn, erased, occurrences
from tabmill.sources.tables import overwrite_table, read_table
from tabmill.workspace import Workspace

TABLES = {"survey": "survey_responses", "lines": "survey_csv_lines", "requests": "scoring_requests"}


def erase_stored(spark: SparkSession, stored: Stored, withdrawn: Withdrawn, prefix: str = "kept_") -> DataFrame:
    """Write the three tables without the withdrawn answers, search them again, and return a
    receipt for each id: what was removed from where, and what is left (0).

    The new tables replace those of an earlier run.  Files of earlier contents, and the
    given tables, still hold the answers until you delete them.
    """
    ws = Workspace(spark)
    rest, names = erased(stored, withdrawn), {part: ws.table(prefix + name) for part, name in TABLES.items()}
    removed = occurrences(stored, withdrawn)
    for part, name in names.items():
        overwrite_table(getattr(rest, part), name)
    left = occurrences(Stored(**{part: spark.table(name) for part, name in names.items()}), withdrawn).select(
        "response_id", sum(map(F.col, COUNTS)).alias("n_left"))
    return removed.join(left, "response_id", "left").select(
        "response_id", *COUNTS, F.coalesce("n_left", F.lit(0)).cast("bigint").alias("n_left"))


def survey_erasure(spark: SparkSession, data_dir: str, withdrawn: Withdrawn) -> DataFrame:
    """Erase withdrawn sheets from the survey, the uploaded lines and the request log."""
    return erase_stored(spark, Stored(**{part: read_table(spark, data_dir, name) for part, name in TABLES.items()}), withdrawn)
