"""Decoding topic messages: frame checks, writer-schema lookup and Avro
bodies, projected onto the newest schema of the subject."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.functions import avro, frames
from clickflow.sources.catalog import Resolved
from clickflow.sources.tables import spread

EVENT_FIELDS = ("user_agent", "ip", "customer_id", "timestamp", "page", "query",
                "product", "referrer", "position", "session_id")


def distinct_offsets(messages: DataFrame) -> DataFrame:
    """One row per (partition, offset): a dump may repeat a stretch of
    offsets, and such rows are identical copies."""
    return messages.dropDuplicates(["partition", "offset"])


def decode(messages: DataFrame, resolved: Resolved, reader: dict | None = None) -> DataFrame:
    """Add ``status`` and ``record`` to a frame of messages.

    status, first that applies: null_value, short, bad_magic, unknown_schema
    (an id the subject does not list), bad_body (not exactly one record of the
    writer schema), else ok.  record is the event under ``reader``, the subject's
    newest schema by default, null unless status is ok."""
    decoder = avro.record_decoder(resolved.writers, reader or resolved.newest)
    value = F.col("value")
    frame_problem = frames.frame_status(value, resolved.ids)
    body = F.when(frame_problem.isNull(), frames.strip_frame(value))
    return (messages
            .withColumn("_frame", frame_problem)
            .withColumn("writer_schema_id", frames.frame_schema_id(value))
            .withColumn("record", decoder(body, F.col("writer_schema_id")))
            .withColumn("status", F.coalesce(
                F.col("_frame"),
                F.when(F.col("record").isNull(), F.lit("bad_body")),
                F.lit("ok")))
            .drop("_frame"))


def event_columns(record: str = "record", with_session: bool = True):
    cols = [F.col(f"{record}.id").alias("id"), F.col(f"{record}.type").alias("type")]
    for name in EVENT_FIELDS:
        if name == "session_id" and not with_session:
            continue
        cols.append(F.col(f"{record}.event.{name}").alias(name))
    return cols


def metadata_columns(record: str = "record"):
    return [F.col(f"{record}.metadata.correlation_id").alias("correlation_id"),
            F.col(f"{record}.metadata.timestamp").alias("meta_timestamp"),
            F.col(f"{record}.metadata.schema_id").alias("meta_schema_id")]


def latest_events(messages: DataFrame, resolved: Resolved, *,
                  distinct: str = "value") -> DataFrame:
    """Decoded enriched events as flat columns.

    ``distinct='value'`` counts each distinct value once (re-emitted copies
    drop out); ``distinct='offset'`` counts each (partition, offset) once.
    Columns: partition, offset, message_time, id, type, the event fields,
    correlation_id, meta_timestamp, meta_schema_id, writer_schema_id.

    Messages are decoded where they are read, before any shuffle, and the
    copies are dropped afterwards: the exchange then carries only the columns
    a report uses plus a 256-bit digest of the value, not the value bytes.
    Copies are byte-equal, so they decode alike and any one of them stands
    for the group."""
    msgs = spread(messages.select("partition", "offset", "timestamp", "value"))
    decoded = decode(msgs, resolved).where(F.col("status") == "ok").select(
        "partition", "offset", F.col("timestamp").alias("message_time"),
        *event_columns(), *metadata_columns(), "writer_schema_id",
        F.sha2(F.col("value"), 256).alias("value_digest"))
    keys = ["value_digest"] if distinct == "value" else ["partition", "offset"]
    return decoded.dropDuplicates(keys).drop("value_digest")


def raw_events(messages: DataFrame, resolved: Resolved, *, keep_bad: bool = False,
               extra=("headers",)) -> DataFrame:
    """Decoded raw events, one per (partition, offset), as flat columns with
    status, message_time and correlation_id.  Only decodable messages unless
    ``keep_bad``.  Decoding happens before the de-duplication shuffle, which
    then moves only the columns a query uses (repeated offsets are copies)."""
    msgs = spread(messages.select("partition", "offset", "timestamp", "value", *extra))
    decoded = decode(msgs, resolved)
    if not keep_bad:
        decoded = decoded.where(F.col("status") == "ok")
    flat = decoded.select(
        "partition", "offset", F.col("timestamp").alias("message_time"), "status",
        *event_columns(), "writer_schema_id", *extra)
    return distinct_offsets(flat)
