"""The flow end to end, writing its topics and side tables.

Each function reads its input (a table or a landing folder), runs the
operators and writes every output the flow publishes: topic folders in
envelope shape, quarantine tables with a reason, status rows.  The batch id
of a run names its output folder (``batch_id=N``) and is overwritten on a
re-run, so a retried run replaces its own output instead of adding to it.
The streaming forms in ``clickflow.streaming.jobs`` call the same per-batch
writers from ``foreachBatch``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow import schemas as S
from clickflow.functions import headers
from clickflow.operators import decode, event_files, ingest
from clickflow.sources import avro_archive
from clickflow.sources.catalog import Resolved
from clickflow.sources.tables import read_messages


def _out(path: str, batch_id: int) -> str:
    return f"{path}/batch_id={batch_id}"


def with_offsets(messages: DataFrame, batch_id: int, first_partition: int = 0) -> DataFrame:
    """Give each written message a topic place of its own: the writing task's
    number as ``partition``, and an ``offset`` that counts on from batch to batch
    (each batch has room for 2^33 messages of a task)."""
    row = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    return messages.select(
        "*", (F.spark_partition_id() + first_partition).cast("int").alias("partition"),
        (row + F.lit(batch_id << 33)).alias("offset"))


def write_ingest_batch(requests: DataFrame, raw: Resolved, raw_topic: str,
                       invalid_topic: str, status_path: str, batch_id: int) -> None:
    """Ingest one batch of request bodies.

    Raw messages (keyless, framed Avro under the newest raw schema, with the
    X-Correlation-ID header) go to ``raw_topic``; each invalid element goes to
    ``invalid_topic`` as UTF-8 JSON with X-Correlation-ID then
    X-Error-Message; one status row per request goes to ``status_path``.  A
    bad element only ever produces its own dead letter."""
    requests = requests.persist()
    try:
        routed = ingest.ingest(requests, raw.newest, raw.newest_id).persist()
        try:
            now = F.current_timestamp()
            (with_offsets(ingest.raw_envelopes(routed, S.RAW_SUBJECT), batch_id)
             .select("key", "value", "topic", "partition", "offset", now.alias("timestamp"),
                     F.lit(0).alias("timestampType"), "headers", "request_id", "pos")
             .write.mode("overwrite").parquet(_out(raw_topic, batch_id)))
            (with_offsets(ingest.dead_letter_envelopes(routed, S.INVALID_TOPIC), batch_id)
             .select("key", "value", "topic", "partition", "offset", now.alias("timestamp"),
                     F.lit(0).alias("timestampType"), "headers", "request_id", "pos")
             .write.mode("overwrite").parquet(_out(invalid_topic, batch_id)))
        finally:
            routed.unpersist()
        (ingest.request_status(requests)
         .write.mode("overwrite").parquet(_out(status_path, batch_id)))
    finally:
        requests.unpersist()


def replay_event_files(lines: DataFrame, landing: str, quarantine: str,
                       batch_id: int = 0, accepted: str | None = None) -> None:
    """Turn event-file lines into request bodies in a landing folder.

    Rejected lines go to ``quarantine`` (file_name, line_no, line, reason),
    beside the accepted lines (file_name, line_no, line, kind) when an
    ``accepted`` folder is given; accepted lines are packed into JSON array
    bodies of 1 to 10 consecutive lines, written with their request number as
    ``request_id``."""
    classified = event_files.classify_lines(lines).persist()
    try:
        (event_files.malformed_lines(classified)
         .write.mode("overwrite").parquet(_out(quarantine, batch_id)))
        if accepted is not None:
            (event_files.accepted_lines(classified)
             .write.mode("overwrite").parquet(_out(accepted, batch_id)))
        packed = event_files.pack_requests(event_files.accepted_lines(classified))
        (event_files.request_bodies(packed)
         .select(F.col("request_no").alias("request_id"),
                 F.current_timestamp().alias("received_at"),
                 F.lit(None).cast("string").alias("client"), "body")
         .write.mode("overwrite").parquet(_out(landing, batch_id)))
    finally:
        classified.unpersist()


def write_quarantine(decoded: DataFrame, path: str, batch_id: int = 0) -> None:
    """Messages whose decode status is not 'ok', kept whole with the status
    as the reason."""
    (decoded.where(F.col("status") != "ok")
     .select("partition", "offset", "timestamp", "value", "headers",
             F.col("status").alias("reason"))
     .write.mode("overwrite").parquet(_out(path, batch_id)))


#: Topic partitions from here on belong to replayed dead letters.
REPLAY_PARTITION = 1 << 20


def republish(revalidated: DataFrame, raw_topic: str, batch_id: int) -> None:
    """Add re-encoded dead letters to the raw topic with their correlation
    header (the same shape the ingest writes).  Replays have partitions of their
    own and folders with negative batch ids, so they never replace a message
    that the ingest wrote."""
    messages = revalidated.select(
        F.lit(None).cast("binary").alias("key"), "value", F.lit(S.RAW_SUBJECT).alias("topic"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
        headers.correlation_headers(F.col("correlation_id")).alias("headers"),
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"))
    (with_offsets(messages, batch_id, REPLAY_PARTITION)
     .write.mode("overwrite").parquet(_out(raw_topic, -1 - batch_id)))


def trace(spark: SparkSession, requests: DataFrame, latest: Resolved, root: str) -> DataFrame:
    """What each stage below ``root`` holds for every request: request_id,
    raw_messages, dead_letters, enriched_messages and archived_records."""
    by_header = headers.last_header(F.col("headers"), S.CORRELATION_HEADER)
    enriched = decode.decode(read_messages(spark, f"{root}/latest").select("value"), latest)
    stages = {
        "raw_messages": read_messages(spark, f"{root}/raw").select(by_header.alias("id")),
        "dead_letters": read_messages(spark, f"{root}/invalid").select(by_header.alias("id")),
        "enriched_messages": enriched.select(F.col("record.metadata.correlation_id").alias("id")),
        "archived_records": avro_archive.read_raw_records(spark, f"{root}/archive")
        .select(by_header.alias("id"))}
    held = reduce(DataFrame.union, [ids.withColumn("stage", F.lit(name))
                                    for name, ids in stages.items()])
    counts = held.groupBy("id").agg(*[F.count_if(F.col("stage") == name).alias(name)
                                      for name in stages])
    return (requests.select("request_id", ingest.correlation_id(F.col("request_id")).alias("id"))
            .join(counts, "id", "left")
            .select("request_id", *[F.coalesce(name, F.lit(0)).alias(name) for name in stages]))
