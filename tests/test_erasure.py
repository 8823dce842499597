"""Erasure of withdrawn answer sheets, against plain Python."""

import json
from collections import Counter

from tabmill.operators.erasure import Stored
from tabmill.plans import erasure
from tabmill.schema import MODEL_INPUTS
from tabmill.workspace import Workspace


def test_answers_are_gone_everywhere(spark):
    # All rows are made up for the test.
    survey = [(1, "a"), (2, "b"), (2, "c"), (3, None)]
    lines = [("f", 1, "﻿Age,ID"), ("f", 1, "﻿Age,ID"), ("f", 2, '"1,5", 2 \r'), ("f", 2, '"1,5", 2 \r'), ("f", 3, "2"),
             ("f", 4, "7,2,9"), ("f", 5, "2,1"), ("f", 6, ""), ("f", 7, "2,two"), ("g", 1, "id,Age"), ("g", 2, "2"), ("g", 3, "4,2"),
             ("headless", 2, "2,2")]
    row = lambda x: "[" + ",".join([x, "null", "NaN", *["1.5"] * (len(MODEL_INPUTS) - 3)]) + "]"
    split = lambda ids, rows: ('{"dataframe_split":{"index":[%s],"columns":%s,"data":[%s]}}' % (
        ",".join(map(str, ids)), json.dumps(MODEL_INPUTS), ",".join(rows)))
    mixed, none_left, other = split([5, 2, 1, 2], map(row, "1234")), split([2], [row("1")]), split([5, 1], map(row, "12"))
    nameless = '{"inputs": [%s]}' % row("2")
    requests = [(1, mixed), (1, mixed), (2, none_left), (3, other), (4, nameless), (5, none_left[:-1]), (6, "")]
    stored = Stored(spark.createDataFrame(survey, "response_id long, remarks string"),
                    spark.createDataFrame(lines, "file_name string, line_no long, line string"),
                    spark.createDataFrame(requests, "request_id long, body string"))
    withdrawn = lambda ids: ids.isin(2, 3, 99)
    receipts = erasure.erase_stored(spark, stored, withdrawn, "erasure_test_").collect()
    assert sorted(map(tuple, receipts)) == [(2, 2, 4, 5, 0), (3, 1, 0, 0, 0)]

    table = lambda name: spark.table(Workspace(spark).table("erasure_test_" + name))
    assert table("survey_responses").collect() == [(1, "a")]
    assert Counter(map(tuple, table("survey_csv_lines").collect())) == Counter(
        t for t in lines if t[:2] not in {("f", 2), ("f", 4), ("g", 2)})
    kept = split([5, 1], [row("1"), row("3")])
    left = Counter((i, b.replace(" ", "") if i == 1 else b) for i, b in table("scoring_requests").collect())
    assert left == Counter([(1, kept.replace(" ", ""))] * 2 + requests[3:])

    again = Stored(*map(table, ("survey_responses", "survey_csv_lines", "scoring_requests")))
    assert erasure.erase_stored(spark, again, withdrawn, "erasure_test_").count() == 0
    assert table("scoring_requests").count() == 6
