"""Predictions for logged requests against labels and against another model's."""

import datetime as dt
import math
from collections import defaultdict

import pytest

from tabmill.models import pipeline, training
from tabmill.plans import requests, survey


@pytest.fixture(scope="module")
def models(spark, data_root, tmp_path_factory):
    rows = training.model_rows(survey.survey(spark, f"{data_root}/sf0.001")).repartition(1).cache()
    paths = []
    for name, learner in (("served", pipeline.forest(3, 4)), ("new", pipeline.boosted(3, 2))):
        paths.append(str(tmp_path_factory.mktemp("models") / name))
        pipeline.save(training.fit(learner, rows), paths[-1], pipeline.signature(rows))
    return paths


def predictions(spark, folder, path):
    return {(r["request_id"], r["pos"]): r["prediction"] for r in requests.requests_score(spark, folder, path).collect()}


def test_weekly_errors_and_changes(spark, data_root, models):
    folder = f"{data_root}/sf0.001"
    served, new = (predictions(spark, folder, m) for m in models)
    logged = {r["request_id"]: r for r in spark.read.parquet(f"{folder}/scoring_requests.parquet").collect()}
    labels = {(r["request_id"], r["pos"]): r["addiction_level"] for r in requests.request_label_join(spark, folder).collect()}
    weeks, endpoints = defaultdict(list), defaultdict(list)
    for (request, pos), p in served.items():
        day = logged[request]["received_at"].date()
        endpoint = logged[request]["endpoint"]
        weeks[endpoint, day - dt.timedelta(days=day.weekday())].append((p, labels.get((request, pos))))
        endpoints[endpoint].append((p, new[request, pos]))
    found = requests.served_error_weekly(spark, folder, models[0]).collect()
    assert {(r["endpoint"], r["week_start"]) for r in found} == weeks.keys() and len(found) == len(weeks)
    for r in found:
        rows = weeks[r["endpoint"], r["week_start"]]
        off = [p - y for p, y in rows if y is not None and not math.isnan(y)]
        assert (r["n_rows"], r["n_labelled"]) == (len(rows), len(off))
        assert math.isclose(r["mean_prediction"], sum(p for p, _ in rows) / len(rows))
        assert (r["rmse"] is None) == (not off)
        assert not off or math.isclose(r["rmse"], math.sqrt(sum(e * e for e in off) / len(off)))
    for r in requests.endpoint_update_preview(spark, folder, *models).collect():
        rows = endpoints[r["endpoint"]]
        assert r["n_rows"] == len(rows) and math.isclose(r["max_change"], max(abs(a - b) for a, b in rows))
        assert math.isclose(r["mean_change"], sum(abs(a - b) for a, b in rows) / len(rows))
    same = requests.endpoint_update_preview(spark, folder, models[0], models[0]).collect()
    assert all(r["mean_change"] == r["max_change"] == 0 for r in same)
