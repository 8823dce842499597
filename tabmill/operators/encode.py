"""Table-level encoders: append the model's integer codes, project model inputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabmill.functions.codes import digits_to_int, gender_code, purpose_code
from tabmill.schema import LABEL, MODEL_INPUTS


def preprocess(df: DataFrame) -> DataFrame:
    """Append ``gender_encode``, ``school_grade_encode`` and
    ``phone_usage_purpose_encode``, keeping every other column as it is.

    One projection; Catalyst fuses it with whatever follows.
    """
    return df.withColumns({
        "gender_encode": gender_code("gender"),
        "school_grade_encode": digits_to_int("school_grade"),
        "phone_usage_purpose_encode": purpose_code("phone_usage_purpose"),
    })


def feature_label_select(df: DataFrame, features: Sequence[str] = tuple(MODEL_INPUTS),
                         label: str = LABEL) -> DataFrame:
    """Project the ordered features and then the label.

    A feature list that contains the label would leak the target into the
    inputs, so it is rejected.
    """
    if label in features:
        raise ValueError(f"feature list contains the label {label!r}")
    return df.select(*features, label)


def label_encode(df: DataFrame, col: str, out: str) -> DataFrame:
    """Number the distinct non-null values of ``col`` from 0 in code-point order.

    The distinct values are aggregated first, so only the (small) set of
    categories is ranked; the codes then join back on the value, and AQE
    broadcasts that side when its measured size allows.  Null keeps a null code.
    """
    codes = (df.select(col).where(F.col(col).isNotNull()).distinct()
             .select(col, (F.row_number().over(Window.orderBy(col)) - 1).cast("int").alias(out)))
    return df.join(codes, on=col, how="left").select(*df.columns, out)
