"""Each job with reference SQL matches it on the sf0.01 tables (run on DuckDB)."""

import math

import duckdb
import pytest

from tabmill.plans import runs, survey
from tabmill.plans import sql as reference_sql

JOBS = {
    "encode_with_default": survey.encode_with_default, "encode_or_null": survey.encode_or_null,
    "digits_to_int": survey.digits_to_int, "strip_suffix_to_int": survey.strip_suffix_to_int,
    "row_counts": survey.row_counts, "distinct_values": survey.distinct_values, "rmse": survey.rmse,
    "segment_error_report": survey.segment_error_report, "except_distinct": survey.except_distinct,
    "head_n": survey.head_n, "latest_run": runs.latest_run, "resolve_version": runs.resolve_version,
    "best_candidate": runs.best_candidate, "survey_duplicate_report": survey.survey_duplicate_report,
    "grade_parser_disagreement": survey.grade_parser_disagreement,
}
TABLES = ["survey_responses", "survey_csv_lines", "model_runs", "model_versions", "search_trials",
          "scoring_requests"]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _exact_key(row):
    """Sort key from the non-float fields, so rounding cannot reorder rows."""
    return repr(tuple(x for x in row if not isinstance(x, float)))


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    return con


def test_every_reference_sql_has_a_job():
    assert set(reference_sql.names()) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, duck, sf001, name):
    got = sorted((tuple(_norm(x) for x in r) for r in JOBS[name](spark, sf001).collect()), key=repr)
    exp = sorted((tuple(_norm(x) for x in r) for r in duck.execute(reference_sql.load(name)).fetchall()), key=repr)
    assert len(got) == len(exp)
    got_by, exp_by = sorted(got, key=_exact_key), sorted(exp, key=_exact_key)
    for a, b in zip(got_by, exp_by):
        assert all(_close(x, y) for x, y in zip(a, b)), (a, b)
