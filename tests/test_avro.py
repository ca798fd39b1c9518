"""Avro encoding against golden bytes, varint extremes, and decoding."""

from __future__ import annotations

import json
import random

from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow import schemas as S
from clickflow.functions import avro

RAW = S.parse_schema(S.RAW_EVENT_SCHEMA_V1)

# Bytes of one event record, as the Avro Java library writes it.
GOLDEN = ("800112706167655F766965770475611031302E302E302E3102F81534323032342D30312D3031"
          "5430303A30303A30372E313739353735000204C3A900000201")

RECORD = {"id": 64, "type": "page_view",
          "event": {"user_agent": "ua", "ip": "10.0.0.1", "customer_id": 1404,
                    "timestamp": "2024-01-01T00:00:07.179575", "page": None,
                    "query": "é", "product": None, "referrer": None, "position": -1}}


def _frame(spark, rows):
    schema = T.StructType([T.StructField("r", S.spark_type(RAW))])
    return spark.createDataFrame([(r,) for r in rows], schema)


def test_golden_record(spark):
    out = avro.with_avro_value(_frame(spark, [RECORD]), F.col("r"), RAW, "b")
    assert out.select(F.hex("b")).first()[0] == GOLDEN


def test_framed_prefix(spark):
    out = avro.with_avro_value(_frame(spark, [RECORD]), F.col("r"), RAW, "b", 258)
    assert out.select(F.hex("b")).first()[0] == "0000000102" + GOLDEN


def test_varint_extremes(spark):
    df = spark.createDataFrame([(0,), (-1,), (1,), (64,), (2 ** 63 - 1,), (-(2 ** 63),)], "n long")
    got = [r[0] for r in df.select(F.hex(F.unhex(avro.long_hex(F.col("n"))))).collect()]
    assert got == ["00", "01", "02", "8001", "FEFFFFFFFFFFFFFFFF01", "FFFFFFFFFFFFFFFFFF01"]


def _random_record(rng):
    def text():
        return "".join(rng.choice(["a", "é", "東", "😀", " ", "\\", '"']) for _ in range(rng.randint(0, 8)))

    def maybe(v):
        return None if rng.random() < 0.3 else v
    return {"id": rng.choice([0, -1, 2 ** 63 - 1, -(2 ** 63), rng.randint(-10 ** 12, 10 ** 12)]),
            "type": text(),
            "event": {"user_agent": text(), "ip": text(), "customer_id": maybe(rng.randint(-5, 10 ** 9)),
                      "timestamp": text(), "page": maybe(text()), "query": maybe(text()),
                      "product": maybe(rng.randint(-(2 ** 40), 2 ** 40)), "referrer": maybe(text()),
                      "position": maybe(rng.randint(-3, 300))}}


def test_round_trip_random_records(spark):
    rng = random.Random(11)
    records = [_random_record(rng) for _ in range(300)]
    encoded = avro.with_avro_value(_frame(spark, records), F.col("r"), RAW, "b")
    decode = avro.record_decoder({1: S.RAW_EVENT_SCHEMA_V1}, RAW)
    back = encoded.select("r", decode(F.col("b"), F.lit(1).cast("long")).alias("d")).collect()
    for row in back:
        assert row.d.asDict(recursive=True) == row.r.asDict(recursive=True)


def test_bad_bodies_decode_to_null(spark):
    good = bytes.fromhex(GOLDEN)
    bodies = [good, good[:-1], good + b"\x00", b"", b"\xff" * 12, None]
    df = spark.createDataFrame([(b,) for b in bodies], "b binary")
    decode = avro.record_decoder({1: S.RAW_EVENT_SCHEMA_V1}, RAW)
    got = [r.d for r in df.select(decode(F.col("b"), F.lit(1).cast("long")).alias("d")).collect()]
    assert got[0] is not None and all(g is None for g in got[1:])


def test_decoder_projects_onto_newer_schema(spark):
    newer = S.parse_schema(S.RAW_EVENT_SCHEMA_V1)
    newer["fields"][2]["type"]["fields"].append(
        {"name": "session_id", "type": ["null", "string"], "default": None})
    df = spark.createDataFrame([(bytes.fromhex(GOLDEN),)], "b binary")
    decode = avro.record_decoder({1: S.RAW_EVENT_SCHEMA_V1}, newer)
    row = df.select(decode(F.col("b"), F.lit(1).cast("long")).alias("d")).first().d
    assert row.event.session_id is None and row.event.customer_id == 1404


def test_frame_and_body_statuses(spark):
    from clickflow.operators import decode as D
    from clickflow.sources.catalog import Resolved
    from clickflow.streaming import jobs
    good = bytes.fromhex("0000000001" + GOLDEN)
    # Messages made up for the test: one sound frame and one of each fault.
    cases = [(good, "ok"), (None, "null_value"), (good[:4], "short"),
             (b"\x01" + good[1:], "bad_magic"), (bytes.fromhex("0000000009") + good[5:],
                                                 "unknown_schema"),
             (good[:-3], "bad_body"), (good + b"\x00", "bad_body")]
    catalog = spark.createDataFrame([(1, S.RAW_SUBJECT, 1, S.RAW_EVENT_SCHEMA_V1)],
                                    "schema_id long, subject string, version int, schema_json string")
    resolved = Resolved(catalog, S.RAW_SUBJECT)
    headers = [("X-Correlation-ID", b"c1")]
    rows = [(v, 0, i, headers) for i, (v, _) in enumerate(cases)]
    rows.append((good, 0, len(cases), []))
    df = spark.createDataFrame(
        rows, "value binary, partition int, offset long, headers array<struct<key:string,value:binary>>"
    ).withColumn("timestamp", F.to_timestamp(F.lit("2026-03-02 10:00:00")))
    got = {r.offset: r.status for r in D.decode(df, resolved).collect()}
    assert [got[i] for i in range(len(cases))] == [s for _, s in cases]
    latest_schema = json.loads(S.RAW_EVENT_SCHEMA_V1)
    latest_schema["fields"].append({"name": "metadata", "type": {
        "type": "record", "name": "Lineage", "fields": [
            {"name": "correlation_id", "type": "string"}, {"name": "timestamp", "type": "string"},
            {"name": "schema_id", "type": "long"}]}})
    latest_catalog = spark.createDataFrame(
        [(2, S.LATEST_SUBJECT, 1, json.dumps(latest_schema))],
        "schema_id long, subject string, version int, schema_json string")
    enriched = jobs.enriched(df, resolved, Resolved(latest_catalog, S.LATEST_SUBJECT))
    reasons = {r.offset: r.reason for r in enriched.collect()}
    assert reasons[0] is None and reasons[len(cases)] == "no_correlation_id"
    assert [reasons[i] for i in range(1, len(cases))] == [s for _, s in cases[1:]]
