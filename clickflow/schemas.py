"""Schemas of the clickstream: the topic envelope, the event record and the
mapping from Avro schema text to Spark types."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import types as T

# Subjects of the schema catalog.
RAW_SUBJECT = "web.clickstream.raw.events"
LATEST_SUBJECT = "web.clickstream.latest.events"
# Name of the dead-letter topic the ingest writes to.
INVALID_TOPIC = "web.clickstream.invalid.events"

# Header keys written by the ingest job.
CORRELATION_HEADER = "X-Correlation-ID"
ERROR_HEADER = "X-Error-Message"

# Error status text of a request whose body is not a JSON array.
ARRAY_ERROR_MESSAGE = "Payload must be a JSON array."

HEADER_TYPE = T.ArrayType(
    T.StructType([
        T.StructField("key", T.StringType()),
        T.StructField("value", T.BinaryType()),
    ]))

# The row of a message topic, as Spark's Kafka source produces it.
ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
    T.StructField("headers", HEADER_TYPE),
])

REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("client", T.StringType()),
    T.StructField("body", T.StringType()),
])

CATALOG = T.StructType([
    T.StructField("schema_id", T.LongType()),
    T.StructField("subject", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("schema_json", T.StringType()),
])

# The first version of the raw event record: the rules every collected event
# is checked against.  Nullable fields are unions with null first and a null
# default.
RAW_EVENT_SCHEMA_V1 = json.dumps({
    "type": "record", "name": "ClickEvent", "namespace": "web.clickstream",
    "fields": [
        {"name": "id", "type": "long"},
        {"name": "type", "type": "string"},
        {"name": "event", "type": {
            "type": "record", "name": "EventBody",
            "fields": [
                {"name": "user_agent", "type": "string"},
                {"name": "ip", "type": "string"},
                {"name": "customer_id", "type": ["null", "long"], "default": None},
                {"name": "timestamp", "type": "string"},
                {"name": "page", "type": ["null", "string"], "default": None},
                {"name": "query", "type": ["null", "string"], "default": None},
                {"name": "product", "type": ["null", "long"], "default": None},
                {"name": "referrer", "type": ["null", "string"], "default": None},
                {"name": "position", "type": ["null", "long"], "default": None},
            ]}},
    ]})

#: What an archive needs to know of an event: whose it is and when it happened.
EVENT_KEYS = {
    "type": "record", "name": "EventKeys", "fields": [
        {"name": "event", "type": {"type": "record", "name": "EventKeysBody", "fields": [
            {"name": "customer_id", "type": ["null", "long"]},
            {"name": "timestamp", "type": "string"}]}}]}

_PRIMITIVES = {
    "long": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "bytes": T.BinaryType(),
}


def parse_schema(text: str | dict) -> dict:
    """Parse Avro schema text into a dict and refuse what the engine cannot
    encode or decode (anything beyond records, long, int, string, boolean,
    bytes and two-branch unions with null)."""
    schema = json.loads(text) if isinstance(text, str) else text
    if not isinstance(schema, dict) or schema.get("type") != "record":
        raise ValueError("the top-level Avro schema must be a record")
    _check(schema, "")
    return schema


def _check(avro_type: Any, path: str) -> None:
    if isinstance(avro_type, str):
        if avro_type not in _PRIMITIVES:
            raise ValueError(f"unsupported Avro type {avro_type!r} at {path or '$'}")
    elif isinstance(avro_type, list):
        branches = [b for b in avro_type if b != "null"]
        if len(avro_type) != 2 or len(branches) != 1:
            raise ValueError(f"only [null, T] unions are supported, at {path}")
        _check(branches[0], path)
    elif isinstance(avro_type, dict):
        kind = avro_type.get("type")
        if kind == "record":
            for field in avro_type["fields"]:
                _check(field["type"], f"{path}.{field['name']}" if path else field["name"])
        else:
            _check(kind, path)
    else:
        raise ValueError(f"bad Avro type at {path}")


def unwrap(avro_type: Any) -> tuple[Any, bool, int]:
    """Return (inner type, nullable, index of the null branch) of a field type."""
    if isinstance(avro_type, list):
        inner = [b for b in avro_type if b != "null"][0]
        return inner, True, avro_type.index("null")
    if isinstance(avro_type, dict) and avro_type.get("type") != "record":
        return avro_type["type"], False, -1
    return avro_type, False, -1


def spark_type(avro_type: Any) -> T.DataType:
    """Spark type of an Avro type (nullability is carried by the field)."""
    inner, _, _ = unwrap(avro_type)
    if isinstance(inner, dict):
        return T.StructType([
            T.StructField(f["name"], spark_type(f["type"]), True)
            for f in inner["fields"]])
    return _PRIMITIVES[inner]
