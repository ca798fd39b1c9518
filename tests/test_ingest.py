"""Strict JSON bodies, schema verdicts, request status and routing."""

from __future__ import annotations

from pyspark.sql import functions as F

from clickflow import schemas as S
from clickflow.functions import avro
from clickflow.operators import ingest

BASE = ('{"id": 1, "type": "page_view", "event": {"user_agent": "ua", "ip": "10.0.0.1", '
        '"customer_id": 7, "timestamp": "2024-01-01T00:00:07.179575"}}')


def _event(**changes):
    import json
    e = json.loads(BASE)
    for key, value in changes.items():
        target = e["event"] if key in e["event"] or key in ("page", "query", "product",
                                                             "referrer", "position") else e
        target[key] = value
    return json.dumps(e)


# Bodies made up for the test: (body, status, valid, invalid).
CASES = [
    (f"[{BASE}]", "OK", 1, 0),
    (BASE, "error", 0, 0),
    ("[]", "OK", 0, 0),
    ("[" + BASE.replace("user_agent", "user-agent").replace("customer_id", "customer-id") + "]",
     "OK", 0, 1),
    (f"[{BASE}, 3, null, \"x\", {BASE}]", "OK", 2, 3),
    (f"[{_event(customer_id=None)}]", "OK", 1, 0),
    (f"[{_event(timestamp='junk')}]", "OK", 1, 0),
    ("[" + BASE[:-1] + ', "extra": true}]', "OK", 1, 0),
    (f"[{_event(id='7')}]", "OK", 0, 1),
    ("[" + BASE.replace('"id": 1', '"id": 7.0') + "]", "OK", 0, 1),
    (f"[{_event(id=True)}]", "OK", 0, 1),
    (f"[{_event(id=None)}]", "OK", 0, 1),
    ("[" + BASE.replace('"id": 1', '"id": 9223372036854775808') + "]", "OK", 0, 1),
    (f"[{_event(type=5)}]", "OK", 0, 1),
    ("[1,", "error", 0, 0),
    ("[1] x", "error", 0, 0),
    ("﻿[1]", "error", 0, 0),
    (" \t[]\r\n", "OK", 0, 0),
    ("[NaN]", "error", 0, 0),
    ("", "error", 0, 0),
    ('[{"id": 1, "id": "x", "type": "t", "event": {"user_agent": "u", "ip": "i", '
     '"timestamp": "t"}}]', "OK", 0, 1),
    ('[{"id": "x", "id": 1, "type": "t", "event": {"user_agent": "u", "ip": "i", '
     '"timestamp": "t"}}]', "OK", 1, 0),
    (f"[{_event(position=1.5)}]", "OK", 0, 1),
    (f"[{_event(product='3')}]", "OK", 0, 1),
    ('[{"user_agent": "u", "ip": "i", "timestamp": "t"}]', "OK", 0, 1),
    (f"[[{BASE}]]", "OK", 0, 1),
]


def _requests(spark):
    rows = [(i, body) for i, (body, *_rest) in enumerate(CASES)]
    return (spark.createDataFrame(rows, "request_id long, body string")
            .withColumn("received_at", F.to_timestamp(F.lit("2026-03-02 10:00:00"))))


def test_request_status_cases(spark):
    got = {r.request_id: r for r in ingest.request_status(_requests(spark)).collect()}
    for i, (body, status, valid, invalid) in enumerate(CASES):
        row = got[i]
        assert (row.status, row.valid_count, row.invalid_count) == (status, valid, invalid), body
        assert (row.message is None) == (status == "OK")


def test_elements_agree_with_status(spark):
    elems = ingest.elements(_requests(spark))
    per_request = {r.request_id: (r.v, r.n) for r in elems.groupBy("request_id").agg(
        F.sum(F.col("valid").cast("int")).alias("v"), F.count(F.lit(1)).alias("n")).collect()}
    for i, (_, status, valid, invalid) in enumerate(CASES):
        assert per_request.get(i, (0, 0)) == (valid, valid + invalid)


def test_first_error_names_field(spark):
    body = ("[" + BASE.replace("user_agent", "user-agent") + ","
            + _event(customer_id="abc") + ', {"id": 1, "type": "t", "event": null}]')
    df = spark.createDataFrame([(1, body)], "request_id long, body string")
    errors = [r.error for r in ingest.elements(df).orderBy("pos").collect()]
    assert errors == ["missing:event.user_agent", "type:event.customer_id", "null:event"]


def test_conform_keeps_text_and_defaults(spark):
    body = "[" + BASE[:-2] + ', "page": "  Ünïcode\\u00e9 ", "position": 3}}]'
    df = spark.createDataFrame([(1, body)], "request_id long, body string")
    row = ingest.conformed(ingest.elements(df)).select(*ingest.flat_event_columns()).first()
    assert row.page == "  Ünïcodeé " and row.position == 3 and row.query is None


def test_ingest_routes_and_round_trips(spark):
    raw = S.parse_schema(S.RAW_EVENT_SCHEMA_V1)
    routed = ingest.ingest(_requests(spark), raw, 1)
    rows = routed.collect()
    total = sum(v + n for _, _, v, n in CASES)
    assert len(rows) == total
    per_request = {}
    for r in rows:
        per_request.setdefault(r.request_id, set()).add(r.correlation_id)
        assert (r.topic == "raw") == (r.error is None) == (r.value is not None)
    assert all(len(ids) == 1 for ids in per_request.values())
    assert len({next(iter(ids)) for ids in per_request.values()}) == len(per_request)
    decode = avro.record_decoder({1: S.RAW_EVENT_SCHEMA_V1}, raw)
    back = (routed.where("topic = 'raw'")
            .select(decode(F.substring("value", 6, 1 << 30), F.lit(1).cast("long")).alias("d"))
            .collect())
    assert all(r.d is not None and r.d.event.user_agent in ("ua", "u") for r in back)
