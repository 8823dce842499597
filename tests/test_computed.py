import json

from tabmill.operators.requests import explode_rows, parse_bodies


def _filters(df):
    """The conditions of the plan, by which rows are dropped."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return [line for line in plan.splitlines() if "Filter " in line]


def test_a_filter_on_parsed_bodies_does_not_parse_them_again(spark):
    body = json.dumps({"inputs": {"b": [1.0, 2.0], "a": [3.0, None]}})
    requests = spark.createDataFrame([(1, body), (2, "no body")], "request_id long, body string")
    parsed = parse_bodies(requests, ["a", "b"])
    failed = parsed.where("NOT valid")
    assert not [f for f in _filters(failed) if "from_json" in f]
    assert [tuple(r) for r in failed.select("request_id", "reason").collect()] == [(2, "not_json")]
    rows = explode_rows(parsed, ["a", "b"]).orderBy("pos").collect()
    assert [tuple(r) for r in rows] == [(1, 0, None, 3.0, 1.0), (1, 1, None, None, 2.0)]


LINES = [("f", 1, "ID,Age"), ("f", 2, "7,15"), ("f", 3, "8,old")]
