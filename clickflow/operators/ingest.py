"""Ingest: request bodies -> per-element verdicts -> raw messages and dead
letters, plus a status per request.

A request body counts when its whole text is one strict JSON array; any other
body is refused with the array error and emits nothing.  Every element of a
counted body gets exactly one verdict, so a bad element never affects its
neighbours.  Valid elements are typed under the raw event schema and encoded
as framed Avro; invalid ones are kept as JSON text with an error.

Nothing here shuffles: requests are independent, so the whole flow is a chain
of narrow projections that Spark pipelines per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow import schemas as S
from clickflow.functions import avro, headers, validation
from clickflow.functions.strict_json import strict_json_array
from clickflow.sources.tables import spread

RAW_V1 = S.parse_schema(S.RAW_EVENT_SCHEMA_V1)


def correlation_id(request_id: Column, random: bool = False) -> Column:
    """A UUID-shaped id per request, derived from the request id so that a
    replay of the same requests gives the same ids; ``random=True`` draws a
    fresh UUID per row instead (apply it to requests, before the explode, so
    that the elements of a request share it)."""
    if random:
        return F.expr("uuid()")
    h = F.md5(F.concat(F.lit("req-"), request_id.cast("string")))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4),
                       F.substring(h, 13, 4), F.substring(h, 17, 4),
                       F.substring(h, 21, 12))


def with_elements(requests: DataFrame, body: str = "body") -> DataFrame:
    """Add ``elements``: canonical JSON text of each array element, null when
    the body is not one strict JSON array."""
    return spread(requests).withColumn("elements", strict_json_array(F.col(body)))


def elements(requests: DataFrame, schema: dict = RAW_V1) -> DataFrame:
    """One row per element of each counted body, with its verdict.

    Columns: the request columns, ``pos`` (0-based), ``element`` (canonical
    JSON text), ``v`` (the element as a variant), ``error`` (null when valid),
    ``valid``."""
    # Each element is parsed into a variant inside the explode, so the variant
    # is an output of the explode itself: a later filter on the verdict is
    # then evaluated over it rather than copied below it with the parse.
    parsed = F.transform("elements", lambda e: F.struct(e.alias("element"),
                                                        F.try_parse_json(e).alias("v")))
    exploded = (with_elements(requests)
                .select("*", F.posexplode(parsed).alias("pos", "item"))
                .drop("elements")
                .select("*", F.col("pos").cast("int").alias("_pos"), "item.element", "item.v")
                .drop("item", "pos").withColumnRenamed("_pos", "pos"))
    return (validation.with_error(exploded, "v", schema)
            .withColumn("valid", F.col("error").isNull()))


def conformed(elems: DataFrame, schema: dict = RAW_V1) -> DataFrame:
    """Valid elements typed under ``schema`` as column ``event``."""
    return (elems.where("valid")
            .withColumn("event", validation.conform(F.col("v"), schema)))


def flat_event_columns(event: str = "event") -> list[Column]:
    """Top-level and body fields of a typed event as flat columns."""
    return [F.col(f"{event}.id").alias("id"), F.col(f"{event}.type").alias("type")] + [
        F.col(f"{event}.event.{name}").alias(name)
        for name in ("user_agent", "ip", "customer_id", "timestamp", "page",
                     "query", "product", "referrer", "position")]


def request_status(requests: DataFrame, schema: dict = RAW_V1) -> DataFrame:
    """One row per request: status OK for a strict JSON array (even an empty
    one, or one whose elements all fail), else error with the array message;
    counts of valid and invalid elements (0 and 0 for error)."""
    # Elements are exploded with an outer explode, so refused bodies and empty
    # arrays keep one row; the counts are then summed back per request.  All
    # rows of a request come from one input row, so the partial aggregation
    # before the shuffle already reduces them to one row per request.
    exploded = (with_elements(requests)
                .select("request_id", "received_at",
                        F.col("elements").isNotNull().alias("is_array"),
                        F.explode_outer("elements").alias("element"))
                .withColumn("v", F.try_parse_json("element")))
    checked = validation.with_error(exploded, "v", schema)
    counted = checked.groupBy("request_id").agg(
        F.first("received_at").alias("received_at"),
        F.max(F.col("is_array").cast("int")).alias("is_array"),
        F.count(F.when(F.col("element").isNotNull() & F.col("error").isNull(), 1))
        .alias("valid_count"),
        F.count(F.when(F.col("element").isNotNull() & F.col("error").isNotNull(), 1))
        .alias("invalid_count"))
    is_array = F.col("is_array") == 1
    return counted.select(
        "request_id",
        F.when(is_array, F.lit("OK")).otherwise(F.lit("error")).alias("status"),
        F.when(~is_array, F.lit(S.ARRAY_ERROR_MESSAGE)).alias("message"),
        F.col("valid_count").cast("int"), F.col("invalid_count").cast("int"),
        "received_at")


def unknown_fields(requests: DataFrame, schema: dict) -> DataFrame:
    """Keys that clients send and ``schema`` does not name, by the record that
    should hold them: record ('root' or 'event'), field, elements, requests,
    first_received_at and last_received_at.

    Elements count whether valid or not, each key once for each element.  Keys
    are counted within their request before the exchange, so a key that nearly
    all clients send is spread over all tasks."""
    event = next(f for f in schema["fields"] if f["name"] == "event")
    known = {"root": [f["name"] for f in schema["fields"]],
             "event": [f["name"] for f in S.unwrap(event["type"])[0]["fields"]]}

    def unknown(record: str, text: Column) -> Column:
        keys = F.filter(F.json_object_keys(text), lambda key: ~key.isin(known[record]))
        return F.transform(F.coalesce(keys, F.array().cast("array<string>")),
                           lambda key: F.struct(F.lit(record).alias("record"), key.alias("field")))

    inner = F.to_json(F.variant_get(F.try_parse_json("element"), "$.event", "variant"))
    found = (with_elements(requests.select("request_id", "received_at", "body"))
             .select("request_id", "received_at", F.explode("elements").alias("element"))
             .select("request_id", "received_at", F.explode(F.concat(
                 unknown("root", F.col("element")), unknown("event", inner))).alias("key")))
    return (found.groupBy("key.record", "key.field")
            .agg(F.count(F.lit(1)).alias("elements"),
                 F.countDistinct("request_id").alias("requests"),
                 F.min("received_at").alias("first_received_at"),
                 F.max("received_at").alias("last_received_at")))


def error_class(error: Column) -> Column:
    """Struct (field, problem) that a dead letter's error text names.

    problem is missing, null, type or other, and null without a text; field is
    null where the text names none."""
    def named(pattern: str) -> Column:
        return F.regexp_extract(error, pattern, 1)

    def of(field: Column, problem: str | None) -> Column:
        return F.struct(field.cast("string").alias("field"),
                        F.lit(problem).cast("string").alias("problem"))

    missing = named(r"\A(\S+) is a required field\z")
    null = named(r"\A(\S+) must not be null\z")
    wrong = named(r"(?s)\A.* do not match .* on field (\S+)\z")
    return (F.when(error.isNull(), of(F.lit(None), None))
            .when(missing != "", of(missing, "missing"))
            .when(null != "", of(null, "null"))
            .when(wrong != "", of(wrong, "type"))
            .when(error.endswith(" is not a mapping"), of(F.lit("not_object"), "type"))
            .otherwise(of(F.lit(None), "other")))


def ingest(requests: DataFrame, raw_schema: dict, raw_schema_id: int,
           rules: dict | None = None) -> DataFrame:
    """Route every element of every counted body to the raw or invalid topic.

    Columns: request_id, pos, topic ('raw' or 'invalid'), value (framed Avro
    under ``raw_schema`` for raw, null for invalid), correlation_id, error,
    payload (the element as JSON text)."""
    elems = elements(requests, rules or raw_schema).withColumn(
        "event", F.when(F.col("valid"), validation.conform(F.col("v"), raw_schema)))
    encoded = avro.with_avro_value(elems, F.col("event"), raw_schema, "avro_value",
                                   raw_schema_id)
    return encoded.select(
        "request_id", "pos",
        F.when(F.col("valid"), F.lit("raw")).otherwise(F.lit("invalid")).alias("topic"),
        F.when(F.col("valid"), F.col("avro_value")).alias("value"),
        correlation_id(F.col("request_id")).alias("correlation_id"),
        "error",
        F.col("element").alias("payload"))


def raw_envelopes(routed: DataFrame, topic: str) -> DataFrame:
    """Keyless raw messages with the correlation header, in envelope shape."""
    return routed.where(F.col("topic") == "raw").select(
        F.lit(None).cast("binary").alias("key"), "value",
        F.lit(topic).alias("topic"),
        headers.correlation_headers(F.col("correlation_id")).alias("headers"),
        "request_id", "pos")


def dead_letter_envelopes(routed: DataFrame, topic: str) -> DataFrame:
    """Dead letters: the element as UTF-8 JSON with the correlation header
    and then the error header."""
    return routed.where(F.col("topic") == "invalid").select(
        F.lit(None).cast("binary").alias("key"),
        F.encode("payload", "UTF-8").alias("value"),
        F.lit(topic).alias("topic"),
        headers.correlation_headers(F.col("correlation_id"), F.col("error"))
        .alias("headers"),
        "request_id", "pos")
