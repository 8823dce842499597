from pyspark.sql import functions as F

from tabmill.functions.codes import digits_to_int, gender_code, purpose_code, strip_suffix_to_int
from tabmill.operators.encode import feature_label_select, label_encode


def _col(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_grade_parsers(spark):
    values = ["7th", "12th", "10", "123", "Grade 9", "9th-10th", "-1st", "K", "", None, "12th ", "0007th",
              "99999999999th"]
    assert _col(spark, values, digits_to_int) == [7, 12, 10, 123, 9, 910, 1, None, None, None, 12, 7, None]
    assert _col(spark, values, strip_suffix_to_int) == [7, 12, None, 1, None, None, -1, None, None, None, None,
                                                        7, None]


def test_gender_and_purpose(spark):
    assert _col(spark, ["Female", "Male", "Other", "female", None, " Male", "MALE"], gender_code) == \
        [0, 1, 2, 2, 2, 2, 2]
    nbsp = "Social Media"
    assert _col(spark, ["Social Media", "Gaming", "Other", "Music", None, "Gaming ", nbsp, "Browsing",
                        "Education"], purpose_code) == [2, 3, 4, None, None, None, None, 0, 1]


def test_label_encode_sorted_code_points(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(
        ["Browsing", "Education", "Social Media", "Gaming", "Other", None, "Gaming"])], "i int, p string")
    out = {r["i"]: r["c"] for r in label_encode(df, "p", "c").collect()}
    assert [out[i] for i in range(7)] == [0, 1, 4, 2, 3, None, 2]


def test_feature_list_with_label_is_rejected(spark):
    df = spark.createDataFrame([(1.0, 2.0)], "a double, addiction_level double")
    try:
        feature_label_select(df, ["a", "addiction_level"])
    except ValueError:
        return
    raise AssertionError("label in features was accepted")
