import datetime as dt

from tabmill.operators import requests as Q
from tabmill.operators import runs as R
from tabmill.schema import MODEL_INPUTS


def _split_body(rows, cols=MODEL_INPUTS, index=True):
    import json
    body = {"columns": list(cols), "data": rows}
    if index:
        body["index"] = list(range(len(rows)))
    return json.dumps({"dataframe_split": body}).replace('"__nan__"', "NaN")


def test_request_layouts_and_failures(spark):
    import json
    # Request bodies below are made up for the test.
    row = [float(i) for i in range(21)]
    rev = dict(zip(MODEL_INPUTS[::-1], [[v] for v in row[::-1]]))
    bodies = [
        (1, _split_body([row, ["__nan__"] + row[1:]])),
        (2, json.dumps({"inputs": rev})),
        (3, json.dumps({"inputs": [row]})),
        (4, "not a json body"),
        (5, '{"dataframe_split":{"columns":["a"'),
        (6, _split_body([row], cols=["phone_purpose"] + MODEL_INPUTS[1:])),
        (7, _split_body([row, row[:20]])),
        (8, '{"other": 1}'),
    ]
    df = spark.createDataFrame(bodies, "request_id long, body string")
    v = {r["request_id"]: r for r in Q.validate_requests(df).collect()}
    assert [v[i]["layout"] for i in (1, 2, 3)] == ["split", "columns", "rows"]
    assert [v[i]["n_rows"] for i in (1, 2, 3)] == [2, 1, 1]
    assert [v[i]["reason"] for i in range(4, 9)] == ["not_json", "not_json", "bad_columns", "ragged",
                                                     "bad_layout"]
    e = Q.explode_rows(Q.parse_bodies(df)).orderBy("request_id", "pos").collect()
    assert [(r["request_id"], r["pos"]) for r in e] == [(1, 0), (1, 1), (2, 0), (3, 0)]
    assert e[1]["age"] is None and e[0]["row_ref"] == 0 and e[2]["row_ref"] is None
    for r in e[2:]:
        assert [r[c] for c in MODEL_INPUTS] == row


def test_promotion_gate_examples(spark):
    t0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    runs = spark.createDataFrame(
        [("inc", "m", "FINISHED", t0, {"rmse_val": 0.5})]
        + [(f"c{i}", "m", "FINISHED", t0 + dt.timedelta(days=10), {"rmse_val": v})
           for i, v in enumerate([0.4, 0.5, 0.6])]
        + [("first", "n", "FINISHED", t0, {"rmse_val": 0.9})],
        "run_id string, model_name string, status string, start_time timestamp, metrics map<string,double>")
    versions = spark.createDataFrame([("m", 1, "inc", t0 + dt.timedelta(days=1), "READY", "s")],
                                     "model_name string, version int, run_id string, created_at timestamp, "
                                     "status string, source string")
    g = {r["run_id"]: r["promote"] for r in R.promotion_gate(runs, versions).collect()}
    assert (g["c0"], g["c1"], g["c2"], g["first"]) == (True, False, False, True)
