"""Catching up region by region, and raw documents whose fields change."""

import datetime as dt
import json
from trendlake.plans.schema_drift import register_raw_documents, schema_drift
from trendlake.session import new_run_folder


DOCUMENTS = "feed string, landing_date string, body string"


def test_fields_that_appear_vanish_or_change_type(spark):
    body = json.dumps
    # Documents made up for the test, one of them cut off.
    rows = [("a", "2024-03-01", body({"id": "1", "gone": {"x": 1}, "list": [1, None], "null": None})), ("a", "2024-03-01", '{"id": '), ("a", "2024-03-01", None),
            ("a", "2024-03-03", body({"id": 1, "list": [1, "x"], "new": {}})), ("a", "2024-03-03", body({"id": "1"})),
            ("b", "2024-03-03", body({"other": True})), ("a", "2024-03-04", "[]")]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    folder = new_run_folder(spark, "test-drift")
    raw = register_raw_documents(spark, docs, f"test_raw.documents_{folder[-12:]}", folder)
    found = {(r.feed, r.landing_date[-2:], r.field): (r.change, r.types_before, r.types_after) for r in schema_drift(raw).collect()}
    assert {k: v for k, v in found.items() if k[1] == "03"} == {
        ("a", "03", "id"): ("retyped", ["string"], ["number", "string"]), ("a", "03", "list[]"): ("retyped", ["number"], ["number", "string"]),
        ("a", "03", "gone"): ("removed", ["object"], None), ("a", "03", "gone.x"): ("removed", ["number"], None), ("a", "03", "new"): ("added", None, ["object"])}
    assert {v[0] for k, v in found.items() if k[1] == "04"} == {"removed"} and len(found) == 9
    shown = spark.sql(f"SELECT document:gone.x::int AS x, document:new IS NOT NULL AS new FROM test_raw.documents_{folder[-12:]} WHERE feed = 'a'").collect()
    assert sorted((r.x or 0, r.new) for r in shown) == [(0, False)] * 4 + [(0, True), (1, False)]
