"""Categorical encoders and grade parsers as native column expressions.

Every function here returns a ``Column`` built from Spark SQL built-ins, so the
work stays inside whole-stage code generation; nothing runs in Python per row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabmill.schema import GENDER_CODES, GENDER_DEFAULT, PURPOSE_CODES


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def encode_or_null(c: str | Column, mapping: Mapping[str, int]) -> Column:
    """Exact, case-sensitive lookup; a value outside ``mapping`` (or null) gives null."""
    c = _col(c)
    expr = None
    for value, code in mapping.items():
        expr = (F.when(c == F.lit(value), F.lit(code)) if expr is None
                else expr.when(c == F.lit(value), F.lit(code)))
    return expr.cast("int")


def encode_with_default(c: str | Column, mapping: Mapping[str, int], default: int) -> Column:
    """Exact lookup with a fallback code for every other value, null included."""
    return F.coalesce(encode_or_null(c, mapping), F.lit(default)).cast("int")


def gender_code(c: str | Column = "gender") -> Column:
    """Female 0, Male 1, anything else 2."""
    return encode_with_default(c, GENDER_CODES, GENDER_DEFAULT)


def purpose_code(c: str | Column = "phone_usage_purpose") -> Column:
    """Browsing 0, Education 1, Social Media 2, Gaming 3, Other 4, else null."""
    return encode_or_null(c, PURPOSE_CODES)


def digits_to_int(c: str | Column = "school_grade") -> Column:
    """Delete every character that is not an ASCII digit, then read an int.

    Null when nothing remains or the number exceeds the int range
    (``'9th-10th'`` gives 910, ``'-1st'`` gives 1).
    """
    digits = F.regexp_replace(_col(c), "[^0-9]", "")
    return F.when(F.length(digits) > 0, digits.try_cast("int"))


def strip_suffix_to_int(c: str | Column = "school_grade", n: int = 2) -> Column:
    """Drop the last ``n`` characters, then read an optionally signed int.

    White space around the remainder is ignored; anything else that is not a
    sign and digits within int range gives null, as does a string shorter
    than ``n + 1`` characters.
    """
    c = _col(c)
    head = F.left(c, F.greatest(F.char_length(c) - F.lit(n), F.lit(0)))
    head = F.regexp_replace(head, r"^\s+|\s+$", "")
    return F.when((F.char_length(c) > n) & head.rlike(r"^[+-]?[0-9]+$"), head.try_cast("int"))


def missing(c: str | Column) -> Column:
    """True when a value is null or, for a double, NaN."""
    c = _col(c)
    return c.isNull() | F.isnan(c)


def missing_any_type(c: str | Column, data_type: str) -> Column:
    """``missing`` for floating columns, plain null test for every other type."""
    c = _col(c)
    if data_type in ("double", "float"):
        return c.isNull() | F.isnan(c)
    return c.isNull()
