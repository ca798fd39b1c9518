"""Schema registration, enriched-topic reports on built rows, and the
learned views' shapes."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from clickflow import schemas as S
from clickflow.operators import registry, reports
from clickflow.plans import catalog_queries


def _catalog(spark):
    rows = [(1, S.RAW_SUBJECT, 1, S.RAW_EVENT_SCHEMA_V1),
            (2, "other.subject", 1, json.dumps({"type": "record", "name": "X",
                                                "fields": [{"name": "a", "type": "long"}]}))]
    return spark.createDataFrame(rows, "schema_id long, subject string, version int, schema_json string")


def test_register_accepts_optional_field(spark):
    catalog = _catalog(spark)
    candidate = registry.with_optional_field(catalog, S.RAW_SUBJECT, "campaign")
    result = registry.register(catalog, S.RAW_SUBJECT, candidate)
    rows = sorted(result.catalog.collect())
    assert result.added and not result.refused
    assert [(r.schema_id, r.subject, r.version) for r in rows] == [
        (1, S.RAW_SUBJECT, 1), (2, "other.subject", 1), (3, S.RAW_SUBJECT, 2)]
    assert json.loads(rows[-1].schema_json)["fields"][2]["type"]["fields"][-1]["name"] == "campaign"


def test_register_refuses_and_skips_equal(spark):
    catalog = _catalog(spark)
    same = json.dumps(json.loads(S.RAW_EVENT_SCHEMA_V1), indent=4)
    equal = registry.register(catalog, S.RAW_SUBJECT, same)
    assert not equal.added and equal.catalog.count() == 2
    bad = json.loads(S.RAW_EVENT_SCHEMA_V1)
    bad["fields"][2]["type"]["fields"].append({"name": "must", "type": "string"})
    bad["fields"][0]["type"] = "string"
    refused = registry.register(catalog, S.RAW_SUBJECT, json.dumps(bad))
    assert not refused.added and refused.catalog.count() == 2
    assert refused.refused == ["id: type changed", "event.must: added without a default"]


def test_schema_register_query(spark, sf001):
    out = catalog_queries.schema_register(spark, sf001).collect()
    assert len(out) == 5
    newest = max(out, key=lambda r: r.schema_id)
    assert newest.subject == S.RAW_SUBJECT and newest.version == 3


def _events(spark, rows):
    return spark.createDataFrame(
        rows, "customer_id long, timestamp string, type string, user_agent string, "
              "ip string, referrer string, correlation_id string, id long")


def test_small_reports(spark):
    # Events made up for the test.
    rows = [
        (1, "2026-03-02T10:00:00", "Page_View", "Mozilla/5.0", " 10.0.0.1 ", "https://A.example/x", "r1", 1),
        (1, "2026-03-02T10:01:00", "page_view ", "ExampleBot/1.0", "10.0.0.1", "http://a.example?q", "r1", 2),
        (None, "2026-03-02T10:02:00", "PAGE_VIEW", "uptime-MONITOR", "", "no-scheme", "r1", 3),
        (None, "2026-03-02T10:03:00", "search", "crawler", "unknown", None, "r2", 4),
        (2, "2026-03-02T11:00:00", "", "Mozilla", "10.0.0.2", "https://b.example:8080/", "r3", 5),
        (3, "2026-03-02T11:00:00", "login", "Mozilla", "10.0.0.3", None, "r3", 6),
    ]
    df = _events(spark, rows)
    variants = {r.event_type: (r.events, r.spellings) for r in reports.event_type_variants(df).collect()}
    assert variants == {"page_view": (3, 3), "search": (1, 1), "": (1, 1), "login": (1, 1)}
    share = reports.synthetic_traffic_share(df).first()
    assert (share.events, share.synthetic) == (6, 3)
    hosts = {(r.host, r.events, r.customers) for r in reports.referrer_domains(df).collect()}
    assert hosts == {("a.example", 2, 1), ("b.example", 1, 1)}
    ips = {r.customer_id: (r.events, r.addresses, r.agents)
           for r in reports.distinct_ips_per_customer(df).collect()}
    assert ips == {1: (2, 1, 2), 2: (1, 1, 1), 3: (1, 1, 1)}
    fill = {(r.correlation_id, r.id): r.customer_id
            for r in reports.request_identity_fill(df).collect()}
    assert fill == {("r1", 3): 1, ("r2", 4): None}


def test_timestamp_families(spark):
    texts = {"2026-03-02T10:00:00.123456": "iso_micro", "2026-03-02T10:00:00.12+05:30": "iso_offset",
             "2026-03-02T10:00:00-03:00": "iso_offset", "2026-03-02T10:00:00.123Z": "iso_z",
             "2026-03-02T10:00:00": "iso_seconds", "2026-03-02 10:00:00": "space",
             "2026-03-02 10:00:00.5": "space", "2026-13-45": "date", "1772000000000": "digits",
             "": "other", " 2026-03-02": "other", "2026-03-02T10:00:00.1234567": "other"}
    df = spark.createDataFrame([(t,) for t in texts], "timestamp string")
    got = {r.timestamp: r.family for r in
           df.select("timestamp", reports.timestamp_family(F.col("timestamp")).alias("family")).collect()}
    assert got == texts
