"""From raw documents to training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame.  All but the last
return documents with the columns ``doc_id, text, lang, source, n_chars``.  Between stages
the rows are written as Parquet and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmill.llm import jobs, language, near_copies, packing, repeats
from tabmill.llm.storage import remove_written, written
from tabmill.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a language: those without a text or without a letter."""
    whole = docs.select(F.struct(*COLUMNS).alias("document"), "text")
    found = language.identify(whole, language.train(docs), key="document")
    return found.where(F.col("language") != language.UNDETERMINED).select("document.*")


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    kept = jobs.judged(docs, read_table(spark, data_dir, "labels")).where("kept").select("doc_id")
    return docs.select(COLUMNS).join(kept, "doc_id", "left_semi")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of copies and near copies keep the document with the smallest id."""
    first = near_copies.group_near_copies(docs, percent=80, size=5).where("doc_id = component_id").select("doc_id")
    return docs.select(COLUMNS).join(first, "doc_id", "left_semi")


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut out passages that a document with a smaller id already has."""
    kept = repeats.remove_repeats(docs).select("doc_id", "text")
    return (docs.select("doc_id", "lang", "source").join(kept, "doc_id")
            .withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packing.pack(docs)


STAGES = [
    ("language", keep_identified),
    ("quality", keep_good),
    ("near_copies", keep_one_of_each),
    ("repeats", cut_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``.

    Each stage's rows replace those of the stage before in the shared folder; those of the
    last remain there for the result.
    """
    docs, before = read_table(spark, data_dir, "documents"), None
    for _, stage in STAGES:
        docs, path = written(stage(spark, docs, data_dir))
        if before:
            remove_written(spark, before)
        before = path
    return docs
