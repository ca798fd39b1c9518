"""Reports on what clients send and what brings them, over small rows made up
for the tests."""

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from clickflow import schemas as S
from clickflow.functions import headers
from clickflow.operators import ingest, sessions


def test_header_map_keeps_the_last_value_of_each_key(spark):
    rows = [([("a", b"1"), ("A", b"2"), (None, b"3"), ("a", None), ("b", b"")],), ([],), (None,)]
    df = spark.createDataFrame(rows, "h array<struct<key:string,value:binary>>")
    got = [r.m for r in df.select(headers.headers_to_map(F.col("h")).alias("m")).collect()]
    assert got == [{"a": None, "A": "2", "b": ""}, {}, None]


def test_error_classes(spark):
    want = {
        "event.ip is a required field": ("event.ip", "missing"),
        "an event.ip is a required field": (None, "other"),
        "event.ip is a required field\n": (None, "other"),
        "event must not be null": ("event", "null"),
        "'a\nb' (type str) do not match ['null', 'long'] on field event.product": ("event.product", "type"),
        "'x' is not a mapping": ("not_object", "type"),
        "": (None, "other"),
        None: (None, None)}
    df = spark.createDataFrame([(e,) for e in want], "e string")
    got = df.select("e", ingest.error_class(F.col("e")).alias("c")).collect()
    assert {r.e: tuple(r.c) for r in got} == want


def test_unknown_fields(spark):
    day = [dt.datetime(2026, 3, d) for d in (1, 2, 3, 4)]
    bodies = [
        '[{"id": 1e999, "Id": 2, "event": {"ip ": 1, "ip": 2, "user-agent": 3}}, {"Id": 1, "Id": 2}, 3, null]',
        '[{"Id": null, "event": "{\\"text\\": 1}"}, [{"no": 1}]]',
        '[{"event": {"a": 1}, "event": {"b.c": {"deep": 1}}}]',
        '[{"Id": 1}] x']
    requests = spark.createDataFrame(
        [(i, day[i], None, body) for i, body in enumerate(bodies)], S.REQUESTS)
    got = ingest.unknown_fields(requests, S.parse_schema(S.RAW_EVENT_SCHEMA_V1)).collect()
    assert {tuple(r) for r in got} == {
        ("root", "Id", 3, 2, day[0], day[1]), ("event", "ip ", 1, 1, day[0], day[0]),
        ("event", "user-agent", 1, 1, day[0], day[0]), ("event", "b.c", 1, 1, day[2], day[2])}
    assert all(isinstance(json.loads(b), list) for b in bodies[:3])


def test_orders_go_to_the_last_visit(spark):
    rng = random.Random(11)
    start = dt.datetime(2026, 3, 1)
    rows = [(rng.choice([1, 1, 1, 2, 3, 4]), start + dt.timedelta(seconds=rng.randrange(400)),
             rng.random() < 0.4, rng.choice([None, None, None, "b.example", "a.example", "é.example"]))
            for _ in range(300)]
    rows += [(9, start, True, None), (9, start + dt.timedelta(seconds=1), False, "late.example")]
    want = {}
    for customer, at, is_order, _ in rows:
        if is_order:
            visits = [(start - t, h) for c, t, _, h in rows if c == customer and h and t <= at]
            orders, customers = want.setdefault(min(visits)[1] if visits else None, ([], set()))
            orders.append(at)
            customers.add(customer)
    events = spark.createDataFrame(rows, "customer_id long, event_time timestamp, is_order boolean, host string")
    for seconds in (7, 3600):
        got = sessions.last_touch(events, bucket_seconds=seconds).collect()
        assert {r.host: (r.orders, r.customers) for r in got} == {
            host: (len(orders), len(customers)) for host, (orders, customers) in want.items()}
    assert sessions.last_touch(events.limit(0)).collect() == []
