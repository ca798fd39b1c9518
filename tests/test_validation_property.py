"""The Spark verdict against an independent rule check, on generated
elements (numbers of every JSON shape, wrong types, missing and extra keys)."""

from __future__ import annotations

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickflow.operators import ingest

LONG_FIELDS = ("customer_id", "product", "position")
TEXT_FIELDS = ("page", "query", "referrer")
REQUIRED_TEXT = ("user_agent", "ip", "timestamp")

# Literal JSON values, written as text so that 7.0 stays a float and 1e2 an
# exponent form, exactly as a client might send them.
values = st.sampled_from([
    "0", "-1", "7", "7.0", "1e2", "-0", "9223372036854775807", "9223372036854775808",
    "-9223372036854775808", "-9223372036854775809", "true", "false", "null", '"7"', '""',
    '"text"', "[]", "{}", "[1]", '{"a": 1}', "0.5"])
field_names = st.sampled_from(["id", "type", "event", "extra", "Id"])
event_keys = st.sampled_from(list(REQUIRED_TEXT + LONG_FIELDS + TEXT_FIELDS) + ["user-agent", "x"])


def _is_long(text):
    try:
        value = json.loads(text)
    except ValueError:
        return False
    return (isinstance(value, int) and not isinstance(value, bool)
            and -(2 ** 63) <= value < 2 ** 63 and "." not in text and "e" not in text.lower())


def _kind(text):
    value = json.loads(text)
    if isinstance(value, str):
        return "string"
    if isinstance(value, dict):
        return "object"
    return "other"


def expected_valid(top: dict, event: dict | None) -> bool:
    if "id" not in top or not _is_long(top["id"]):
        return False
    if "type" not in top or _kind(top["type"]) != "string":
        return False
    if event is None:
        return False
    for name in REQUIRED_TEXT:
        if name not in event or _kind(event[name]) != "string":
            return False
    for name in LONG_FIELDS:
        if name in event and event[name] != "null" and not _is_long(event[name]):
            return False
    for name in TEXT_FIELDS:
        if name in event and event[name] != "null" and _kind(event[name]) != "string":
            return False
    return True


def render(top: dict, event: dict | None) -> str:
    parts = [f'"{k}": {v}' for k, v in top.items()]
    if event is not None:
        parts.append('"event": {' + ", ".join(f'"{k}": {v}' for k, v in event.items()) + "}")
    return "{" + ", ".join(parts) + "}"


good_text = st.sampled_from(['"ua"', '"10.0.0.1"', '"2026-03-02T10:00:00"'])
elements = st.tuples(
    st.dictionaries(field_names.filter(lambda k: k != "event"), values, max_size=4),
    st.one_of(st.none(),
              st.dictionaries(event_keys, st.one_of(values, good_text), max_size=9),
              st.fixed_dictionaries({k: good_text for k in REQUIRED_TEXT}).flatmap(
                  lambda base: st.dictionaries(event_keys, values, max_size=3).map(
                      lambda extra: {**base, **extra}))),
    st.booleans())


@settings(max_examples=6, deadline=None)
@given(st.lists(elements, min_size=20, max_size=40))
def test_verdicts_follow_the_rules(spark, batch):
    rows, expected = [], []
    for i, (top, event, good_id) in enumerate(batch):
        top = dict(top)
        if good_id:
            top["id"], top["type"] = "1", '"page_view"'
        body = "[" + render(top, event) + "]"
        rows.append((i, body))
        expected.append(event is not None and expected_valid(top, event))
    df = spark.createDataFrame(rows, "request_id long, body string")
    got = {r.request_id: r.valid for r in ingest.elements(df).select("request_id", "valid").collect()}
    assert [got[i] for i in range(len(rows))] == expected


def test_event_that_is_not_an_object(spark):
    bodies = ['[{"id": 1, "type": "t", "event": []}]', '[{"id": 1, "type": "t", "event": "x"}]',
              '[{"id": 1, "type": "t"}]']
    df = spark.createDataFrame(list(enumerate(bodies)), "request_id long, body string")
    errors = {r.request_id: r.error for r in ingest.elements(df).collect()}
    assert errors == {0: "type:event", 1: "type:event", 2: "missing:event"}
    assert ingest.elements(df).where(F.col("valid")).count() == 0
