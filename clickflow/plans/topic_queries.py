"""Queries over the raw and dead-letter topic dumps.  Each takes
``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow import schemas as S
from clickflow.functions import avro, eventtime, frames, headers, validation
from clickflow.functions.strict_json import strict_json
from clickflow.operators import decode as D
from clickflow.operators import ingest, pipeline, uniques
from clickflow.session import cut, work_dir
from clickflow.sources.catalog import Resolved
from clickflow.sources.tables import read_catalog, read_topic

EVENT_COLUMNS = ["id", "type", "user_agent", "ip", "customer_id", "timestamp", "page",
                 "query", "product", "referrer", "position", "session_id"]


def _raw(spark: SparkSession, folder: str) -> Resolved:
    return Resolved(read_catalog(spark, folder), S.RAW_SUBJECT)


def decode_raw_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw message decoded by its writer schema and shown under the
    newest raw schema, with a status for messages that cannot be decoded; those
    also go to a quarantine table."""
    events = cut(D.raw_events(read_topic(spark, folder, "raw_messages"), _raw(spark, folder),
                              keep_bad=True, extra=("value", "headers")))
    pipeline.write_quarantine(events.drop("timestamp").withColumnRenamed("message_time", "timestamp"),
                              work_dir(spark, "undecodable"))
    return events.select("partition", "offset", "status", *EVENT_COLUMNS)


def frame_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Wire frame of each raw message: length, magic byte and schema id."""
    msgs = D.distinct_offsets(read_topic(spark, folder, "raw_messages")
                              .select("partition", "offset", "value"))
    value = F.col("value")
    return msgs.select("partition", "offset",
                       frames.value_length(value).cast("int").alias("length"),
                       frames.magic_byte(value).alias("magic"),
                       frames.frame_schema_id(value).alias("schema_id"))


def correlation_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation id of each raw message (the last header wins) and its
    number of headers."""
    msgs = D.distinct_offsets(read_topic(spark, folder, "raw_messages")
                              .select("partition", "offset", "headers"))
    hs = F.col("headers")
    return msgs.select("partition", "offset",
                       headers.last_header(hs, S.CORRELATION_HEADER).alias("correlation_id"),
                       headers.header_count(hs).alias("header_count"))


def event_day_disagreement(spark: SparkSession, folder: str) -> DataFrame:
    """Decodable raw events whose text day key differs from the UTC date of
    their parsed event time, or whose time does not parse."""
    events = D.raw_events(read_topic(spark, folder, "raw_messages"), _raw(spark, folder),
                          extra=())
    ts = F.col("timestamp")
    out = events.select("partition", "offset", "timestamp",
                        eventtime.day_key(ts).alias("day"),
                        F.date_format(eventtime.event_time(ts), "yyyy-MM-dd").alias("utc_date"))
    return out.where(F.col("utc_date").isNull() | (F.col("day") != F.col("utc_date")))


def raw_daily_unique_users(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct known customers per event day recounted from the raw topic,
    a replay check of the streaming count."""
    events = D.raw_events(read_topic(spark, folder, "raw_messages"), _raw(spark, folder),
                          extra=())
    return uniques.daily_unique_users(events)


def message_header_map(spark: SparkSession, folder: str) -> DataFrame:
    """Headers of each raw message as a map, for lookups by name."""
    msgs = D.distinct_offsets(read_topic(spark, folder, "raw_messages")
                              .select("partition", "offset", "headers"))
    return msgs.select("partition", "offset",
                       headers.headers_to_map(F.col("headers")).alias("headers"))


def schema_version_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Raw messages per UTC message day and writer schema id."""
    msgs = D.distinct_offsets(read_topic(spark, folder, "raw_messages")
                              .select("partition", "offset", "timestamp", "value"))
    value = F.col("value")
    sid = F.when(frames.magic_byte(value) == 0, frames.frame_schema_id(value))
    return (msgs.groupBy(F.to_date("timestamp").alias("day"), sid.alias("schema_id"))
            .agg(F.count(F.lit(1)).alias("messages")))


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Producer retries: byte-equal values with equal headers delivered at
    more than one offset of a partition."""
    msgs = D.distinct_offsets(read_topic(spark, folder, "raw_messages")
                              .select("partition", "offset", "value", "headers"))
    # Values and header lists are compared through SHA-256 digests (of the
    # bytes, and of the headers as JSON with base64 values, which keeps order,
    # repeats and null apart from empty), so the exchange carries digests
    # instead of message bodies.
    header_text = F.to_json(F.col("headers"))
    groups = (msgs.where(F.col("value").isNotNull())
              .groupBy("partition", F.sha2("value", 256).alias("value_digest"),
                       F.sha2(F.coalesce(header_text, F.lit("null")), 256)
                       .alias("headers_digest"))
              .agg(F.min("offset").alias("first_offset"),
                   F.max("offset").alias("last_offset"),
                   F.count(F.lit(1)).alias("copies")))
    return groups.where(F.col("copies") >= 2).select(
        "partition", "first_offset", "last_offset", "copies")


def invalid_rate_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Share of dead letters among all ingest messages per UTC message hour."""
    def hourly(name: str, tag: str) -> DataFrame:
        msgs = D.distinct_offsets(read_topic(spark, folder, name)
                                  .select("partition", "offset", "timestamp"))
        return msgs.select(F.date_trunc("hour", "timestamp").alias("hour"),
                           F.lit(tag).alias("side"))
    both = hourly("raw_messages", "raw").unionByName(hourly("invalid_messages", "invalid"))
    counts = both.groupBy("hour").agg(
        F.count(F.when(F.col("side") == "raw", 1)).alias("raw_count"),
        F.count(F.when(F.col("side") == "invalid", 1)).alias("invalid_count"))
    return counts.withColumn(
        "invalid_share",
        F.col("invalid_count").cast("double") / (F.col("raw_count") + F.col("invalid_count")))


def _delays(spark: SparkSession, folder: str) -> DataFrame:
    events = D.raw_events(read_topic(spark, folder, "raw_messages"), _raw(spark, folder),
                          extra=())
    et = eventtime.event_time(F.col("timestamp"))
    return (events.withColumn("event_time", et).where(F.col("event_time").isNotNull())
            .withColumn("delay_us", F.unix_micros("message_time") - F.unix_micros("event_time")))


def late_events_report(spark: SparkSession, folder: str) -> DataFrame:
    """Raw events that reached the topic more than an hour after their event
    time."""
    late = _delays(spark, folder).where(F.col("delay_us") > 3600 * 1_000_000)
    return late.select("partition", "offset", "customer_id", "event_time", "message_time",
                       F.floor(F.col("delay_us") / 1_000_000).cast("long")
                       .alias("delay_seconds"))


def delivery_delay_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of delivery delay (in
    seconds) per UTC message day, in bounded memory per day."""
    delays = _delays(spark, folder).select(
        F.to_date("message_time").alias("day"),
        (F.col("delay_us") / 1_000_000.0).alias("delay"))
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], 10_000)
    return (delays.groupBy("day").agg(q.alias("q"))
            .select("day", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def request_size_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of events per request in the raw topic, grouped by
    correlation id."""
    msgs = D.distinct_offsets(read_topic(spark, folder, "raw_messages")
                              .select("partition", "offset", "headers"))
    cid = headers.last_header(F.col("headers"), S.CORRELATION_HEADER)
    sizes = (msgs.select(cid.alias("cid")).where(F.col("cid") != "")
             .groupBy("cid").agg(F.count(F.lit(1)).alias("size")))
    return sizes.groupBy("size").agg(F.count(F.lit(1)).alias("requests"),
                                     F.sum("size").alias("messages"))


# ------------------------------------------------------------ dead letters


def _dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    return D.distinct_offsets(read_topic(spark, folder, "invalid_messages"))


def invalid_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Dead letters per UTC message day and error text."""
    msgs = _dead_letters(spark, folder)
    error = headers.last_header(F.col("headers"), S.ERROR_HEADER)
    return (msgs.groupBy(F.to_date("timestamp").alias("day"), error.alias("error"))
            .agg(F.count(F.lit(1)).alias("messages")))


def _payload_verdicts(msgs: DataFrame) -> DataFrame:
    text = F.col("value").cast("string")
    v = F.try_parse_json(strict_json(F.when(F.is_valid_utf8(text), text)))
    return (msgs.withColumn("v", v)
            .withColumn("error", validation.first_error(F.col("v"), ingest.RAW_V1)))


def dead_letter_field_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Dead letters by the first schema field their payload breaks, read from
    the payload itself rather than the free-text error header."""
    checked = _payload_verdicts(_dead_letters(spark, folder).select("partition", "offset", "value"))
    field = F.coalesce(validation.error_field(F.col("error")), F.lit("valid"))
    return checked.groupBy(field.alias("field")).agg(F.count(F.lit(1)).alias("messages"))


def dead_letter_error_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Dead letters by the field and problem that their error text names, beside
    the field that their payload breaks."""
    checked = _payload_verdicts(_dead_letters(spark, folder)
                                .select("partition", "offset", "value", "headers"))
    named = ingest.error_class(headers.last_header(F.col("headers"), S.ERROR_HEADER))
    broken = F.coalesce(validation.error_field(F.col("error")), F.lit("valid"))
    return (checked.select(named.alias("named"), broken.alias("payload_field"))
            .groupBy("named.field", "named.problem", "payload_field")
            .agg(F.count(F.lit(1)).alias("messages")))


def dead_letter_revalidation(spark: SparkSession, folder: str) -> DataFrame:
    """Dead letters that pass the current raw schema, re-encoded as framed
    Avro and published to a raw topic folder."""
    raw = _raw(spark, folder)
    checked = _payload_verdicts(_dead_letters(spark, folder)
                                .select("partition", "offset", "value", "headers"))
    passed = (checked.where(F.col("error").isNull())
              .withColumn("event", validation.conform(F.col("v"), raw.newest)))
    encoded = avro.with_avro_value(passed, F.col("event"), raw.newest, "framed", raw.newest_id)
    mended = cut(encoded.select(
        "partition", "offset",
        headers.last_header(F.col("headers"), S.CORRELATION_HEADER).alias("correlation_id"),
        F.col("framed").alias("value")))
    pipeline.republish(mended, work_dir(spark, "raw_topic"), 0)
    return mended


# ------------------------------------------------------------ reference SQL
# DuckDB statements that state what some of the queries above return, over
# views named after the tables.  Tests compare the Spark plans with them.

FRAME_AUDIT_SQL = """
SELECT DISTINCT partition, "offset",
       CAST(octet_length(value) AS INTEGER) AS length,
       CASE WHEN octet_length(value) >= 1
            THEN CAST('0x' || substr(hex(value), 1, 2) AS INTEGER) END AS magic,
       CASE WHEN octet_length(value) >= 5
            THEN CAST('0x' || substr(hex(value), 3, 8) AS BIGINT) END AS schema_id
FROM raw_messages
"""

CORRELATION_LOOKUP_SQL = """
SELECT DISTINCT partition, "offset",
       decode(list_filter(headers, lambda h: h.key = 'X-Correlation-ID')[-1].value)
           AS correlation_id,
       CAST(coalesce(len(headers), 0) AS INTEGER) AS header_count
FROM raw_messages
"""

SCHEMA_VERSION_MIX_SQL = """
WITH m AS (SELECT DISTINCT partition, "offset", timestamp, value FROM raw_messages)
SELECT CAST(timezone('UTC', timestamp) AS DATE) AS day,
       CASE WHEN octet_length(value) >= 5 AND substr(hex(value), 1, 2) = '00'
            THEN CAST('0x' || substr(hex(value), 3, 8) AS BIGINT) END AS schema_id,
       count(*) AS messages
FROM m GROUP BY ALL
"""

DUPLICATE_DELIVERIES_SQL = """
WITH m AS (SELECT DISTINCT partition, "offset", value, headers FROM raw_messages)
SELECT partition, min("offset") AS first_offset, max("offset") AS last_offset,
       count(*) AS copies
FROM m WHERE value IS NOT NULL
GROUP BY partition, value, headers HAVING count(*) >= 2
"""

INVALID_RATE_HOURLY_SQL = """
WITH r AS (SELECT DISTINCT partition, "offset", timestamp FROM raw_messages),
     i AS (SELECT DISTINCT partition, "offset", timestamp FROM invalid_messages),
     h AS (SELECT date_trunc('hour', timezone('UTC', timestamp)) AS hour, 1 AS raw, 0 AS inv FROM r
           UNION ALL
           SELECT date_trunc('hour', timezone('UTC', timestamp)), 0, 1 FROM i)
SELECT hour, CAST(sum(raw) AS BIGINT) AS raw_count, CAST(sum(inv) AS BIGINT) AS invalid_count,
       CAST(sum(inv) AS DOUBLE) / count(*) AS invalid_share
FROM h GROUP BY hour
"""

REQUEST_SIZE_HISTOGRAM_SQL = """
WITH m AS (SELECT DISTINCT partition, "offset", headers FROM raw_messages),
     c AS (SELECT decode(list_filter(headers, lambda h: h.key = 'X-Correlation-ID')[-1].value)
                  AS cid FROM m),
     s AS (SELECT cid, count(*) AS size FROM c WHERE cid <> '' GROUP BY cid)
SELECT size, count(*) AS requests, CAST(sum(size) AS BIGINT) AS messages FROM s GROUP BY size
"""

INVALID_REASON_COUNTS_SQL = """
WITH m AS (SELECT DISTINCT partition, "offset", timestamp, headers FROM invalid_messages)
SELECT CAST(timezone('UTC', timestamp) AS DATE) AS day,
       decode(list_filter(headers, lambda h: h.key = 'X-Error-Message')[-1].value) AS error,
       count(*) AS messages
FROM m GROUP BY ALL
"""


def late_event_share_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC message hour of the raw topic: decodable events, those with a
    parseable event time, those that arrived more than an hour after it, and
    the late share of the timed ones - to watch offline clients."""
    events = D.raw_events(read_topic(spark, folder, "raw_messages"), _raw(spark, folder),
                          extra=())
    et = eventtime.event_time(F.col("timestamp"))
    delay = F.unix_micros("message_time") - F.unix_micros(et)
    return (events.groupBy(F.date_trunc("hour", "message_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count(et).alias("timed"),
                 F.count(F.when(delay > 3600 * 1_000_000, 1)).alias("late"))
            .withColumn("late_share", F.when(F.col("timed") > 0,
                                             F.col("late") / F.col("timed"))))
