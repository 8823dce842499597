"""Named tables: replacing, appending and failing in between."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tabmill.plans import survey
from tabmill.sources import tables
from tabmill.workspace import Workspace


@pytest.fixture
def name(spark):
    return Workspace(spark).table(tables.unique_table_name("t"))


def values(rows):
    return sorted(r[0] for r in rows.select("a").collect())


def test_replacing_keeps_the_old_rows_until_all_new_ones_are_written(spark, name):
    rows = spark.range(3).select(F.col("id").alias("a"))
    tables.overwrite_table(rows, name)
    earlier = spark.table(name)
    with pytest.raises(PySparkException):
        tables.overwrite_table(rows.select(F.when(F.col("a") == 2, F.raise_error(F.lit("stop"))).otherwise(F.col("a")).alias("a")), name)
    assert values(spark.table(name)) == [0, 1, 2]
    tables.overwrite_table(spark.table(name).select(F.col("a") + 10).toDF("a"), name)
    assert values(spark.table(name)) == [10, 11, 12] and values(earlier) == [0, 1, 2]
    tables.append_table(rows, name)
    assert values(spark.table(name)) == [0, 1, 2, 10, 11, 12]
    tables.overwrite_table(rows.withColumn("b", F.lit("new")), name)
    assert spark.table(name).columns == ["a", "b"] and values(spark.table(name)) == [0, 1, 2]


def test_appended_rows_are_found_by_a_new_catalog(spark, name):
    assert tables.stored_table(spark, name, "a bigint").count() == 0
    tables.append_table(spark.range(2).toDF("a"), name)
    spark.sql(f"DROP TABLE {name}")
    assert values(tables.stored_table(spark, name, "a bigint")) == [0, 1]


def test_jobs_that_append_at_the_same_time_leave_each_other_alone(spark, name):
    tables.append_table(spark.range(1).toDF("a"), name)

    def fails_late(i):
        if i == 6:
            time.sleep(6)
            raise ValueError("stop")
        return i
    rows = spark.range(1, 11, 5, 2).select(F.udf(fails_late, "bigint")("id").alias("a"))
    with ThreadPoolExecutor(1) as pool:
        slow = pool.submit(tables.append_table, rows, name)
        time.sleep(3)  # one of its two files is ready, but must not be seen before the other
        for i in range(2, 6):
            tables.append_table(spark.range(i, i + 1).toDF("a"), name)
        with pytest.raises(PySparkException):
            slow.result()
    assert values(spark.table(name)) == [0, 2, 3, 4, 5]


def test_tables_owned_by_the_catalog_are_left_alone(spark, name):
    spark.range(2).toDF("a").write.saveAsTable(name)
    with pytest.raises(ValueError):
        tables.overwrite_table(spark.range(3).toDF("a"), name)
    assert values(spark.table(name)) == [0, 1]


def test_survey_table_is_replaced_and_read_by_name(spark, data_root):
    folder = f"{data_root}/odd"
    given = spark.read.parquet(f"{folder}/survey_responses.parquet")
    row = survey.table_overwrite(spark, folder).first()
    assert (row["n_second"], row["n_read"], row["equal_rows"], row["schema_equal"]) == (given.count(), given.count(), True, True)
    assert 0 < row["n_first"] < row["n_second"]
    assert survey.multiset_equal(survey.table_scan(spark, folder), given)
