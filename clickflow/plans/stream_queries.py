"""Streaming queries.  Each starts its stream over a topic dump in
``folder``, keeps state and output in fresh folders under the session's
checkpoint root, runs until the available input is processed, and returns the
published output read back as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow import schemas as S
from clickflow.session import ensure_utc, work_dir
from clickflow.operators import pipeline
from clickflow.sources import avro_archive
from clickflow.sources.catalog import Resolved
from clickflow.sources.tables import (read_catalog, read_messages, read_requests, read_topic,
                                      table_path)
from clickflow.streaming import jobs


def _resolved(spark: SparkSession, folder: str, subject: str) -> Resolved:
    ensure_utc(spark)
    return Resolved(read_catalog(spark, folder), subject)


def topic_replay_from_time(spark: SparkSession, folder: str,
                           start: str = "2026-03-16 00:00:00") -> DataFrame:
    """The raw topic replayed as a stream from message time ``start``, each
    (partition, offset) once, every column unchanged."""
    ensure_utc(spark)
    root = work_dir(spark, "topic_replay")
    run = jobs.replay_from_time(spark, table_path(folder, "raw_messages"), f"{root}/out",
                                f"{root}/checkpoint", start)
    jobs.run_available(run)
    return spark.read.schema(S.ENVELOPE).parquet(f"{root}/out").select(*S.ENVELOPE.names)


def enrich_latest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Raw topic streamed into enriched messages; returns (partition, offset)
    of each enriched raw message with its new framed value."""
    raw = _resolved(spark, folder, S.RAW_SUBJECT)
    latest = _resolved(spark, folder, S.LATEST_SUBJECT)
    root = work_dir(spark, "enrich")
    run = jobs.enrich_stream(spark, table_path(folder, "raw_messages"), f"{root}/latest",
                             f"{root}/quarantine", f"{root}/checkpoint", raw, latest)
    jobs.run_available(run)
    out = spark.read.parquet(f"{root}/latest")
    return out.select(F.col("source_partition").alias("partition"),
                      F.col("source_offset").alias("offset"), "value")


def unique_users_table(spark: SparkSession, folder: str) -> DataFrame:
    """Running distinct known customers per event day over the enriched
    stream; returns the current table (the last published count per day)."""
    latest = _resolved(spark, folder, S.LATEST_SUBJECT)
    root = work_dir(spark, "unique_users")
    run = jobs.unique_users_stream(spark, table_path(folder, "latest_messages"),
                                   f"{root}/updates", None, f"{root}/checkpoint", latest)
    jobs.run_available(run)
    return jobs.current_counts(spark, f"{root}/updates")


def archive_unique_users_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Every published update of the daily count archived as JSON under its
    day folder, hour 00; returns the last archived update of each day."""
    latest = _resolved(spark, folder, S.LATEST_SUBJECT)
    root = work_dir(spark, "unique_users_archive")
    run = jobs.unique_users_stream(spark, table_path(folder, "latest_messages"),
                                   f"{root}/updates", f"{root}/archive",
                                   f"{root}/checkpoint", latest)
    jobs.run_available(run)
    schema = ("TIMESTAMP string, UNIQUE_USERS long, update_batch long, "
              "year string, month string, day string, hour string, batch_id long")
    updates = spark.read.schema(schema).json(f"{root}/archive")
    last = F.max_by(F.struct("UNIQUE_USERS", "year", "month", "day", "hour"), "update_batch")
    return updates.groupBy("TIMESTAMP").agg(last.alias("last")).select("TIMESTAMP", "last.*")


def stream_dedup_event_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched events with repeats of (correlation id, event id) dropped,
    keeping one hour of message time as dedup state."""
    latest = _resolved(spark, folder, S.LATEST_SUBJECT)
    root = work_dir(spark, "dedup_stream")
    run = jobs.dedup_event_ids_stream(spark, table_path(folder, "latest_messages"),
                                      f"{root}/out", f"{root}/checkpoint", latest)
    jobs.run_available(run)
    return spark.read.parquet(f"{root}/out").drop("batch_id")


def hourly_events_by_type_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Events per one-hour event-time window and normalised type, emitted
    as windows close under a two-hour watermark."""
    latest = _resolved(spark, folder, S.LATEST_SUBJECT)
    root = work_dir(spark, "hourly_stream")
    run = jobs.hourly_types_stream(spark, table_path(folder, "latest_messages"),
                                   f"{root}/out", f"{root}/checkpoint", latest)
    jobs.run_available(run)
    schema = "window_start timestamp, window_end timestamp, event_type string, events long"
    return spark.read.schema(schema).parquet(f"{root}/out")


def customer_sessions_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Customer sessions with a 30-minute gap, closed by an event-time
    watermark, as a stream."""
    latest = _resolved(spark, folder, S.LATEST_SUBJECT)
    root = work_dir(spark, "sessions_stream")
    run = jobs.sessions_stream(spark, table_path(folder, "latest_messages"),
                               f"{root}/out", f"{root}/checkpoint", latest)
    jobs.run_available(run)
    schema = ("customer_id long, session_start timestamp, session_window_end timestamp, "
              "first_event timestamp, last_event timestamp, events long")
    return spark.read.schema(schema).parquet(f"{root}/out")


# Reference SQL (DuckDB, over views named after the tables) stating what
# topic_replay_from_time returns with its default start.
TOPIC_REPLAY_FROM_TIME_SQL = """
SELECT DISTINCT key, value, topic, partition, "offset", timezone('UTC', timestamp) AS timestamp,
       "timestampType", headers
FROM raw_messages
WHERE timestamp >= TIMESTAMPTZ '2026-03-16 00:00:00+00'
"""


def archive_topics_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The raw and invalid topics archived as streams; returns the place of every
    archived message and the UTC hour of its event (null for dead letters)."""
    raw = _resolved(spark, folder, S.RAW_SUBJECT)
    root = work_dir(spark, "archive_topics")
    jobs.run_available(jobs.archive_raw_stream(
        spark, table_path(folder, "raw_messages"), f"{root}/raw", f"{root}/raw-progress", raw))
    jobs.run_available(jobs.archive_invalid_stream(
        spark, table_path(folder, "invalid_messages"), f"{root}/invalid",
        f"{root}/invalid-progress"))
    return archived_places(spark, f"{root}/raw", f"{root}/invalid", raw)


def archived_places(spark: SparkSession, raw_archive: str, invalid_archive: str,
                    raw: Resolved) -> DataFrame:
    """source, partition, offset and event_hour of all messages in two archives."""
    hour = F.try_to_timestamp(F.concat_ws("-", *avro_archive.FOLDERS), F.lit("yyyy-MM-dd-HH"))
    events = avro_archive.read_archive(spark, raw_archive, raw.newest).select(
        F.lit("raw").alias("source"), "partition", "offset", hour.alias("event_hour"))
    letters = (avro_archive.read_json_lines(spark, invalid_archive)
               .select(F.from_json("line", "partition int, offset long").alias("at"))
               .select(F.lit("invalid").alias("source"), "at.partition", "at.offset",
                       F.lit(None).cast("timestamp").alias("event_hour")))
    return events.union(letters)


def topic_tail_from_latest(spark: SparkSession, folder: str, start: str = "2026-03-16 00:00:00",
                           stop: str = "2026-03-22 00:00:00") -> DataFrame:
    """Messages that reach the raw topic after a stream has first started at its
    end, at message time ``start``; the stream is down from ``stop`` on and then
    starts again."""
    ensure_utc(spark)
    root = work_dir(spark, "topic_tail")
    messages, at = read_topic(spark, folder, "raw_messages"), F.col("timestamp")
    first, second = (F.to_timestamp(F.lit(t)) for t in (start, stop))

    def follow():
        jobs.run_available(jobs.tail_from_latest(spark, f"{root}/topic", f"{root}/out",
                                                 f"{root}/progress"))

    messages.where(at < first).write.mode("append").parquet(f"{root}/topic")
    follow()
    messages.where((at >= first) & (at < second)).write.mode("append").parquet(f"{root}/topic")
    follow()
    messages.where(at >= second).write.mode("append").parquet(f"{root}/topic")
    follow()
    return read_messages(spark, f"{root}/out").select("partition", "offset", "timestamp", "value")


def request_trace(spark: SparkSession, folder: str) -> DataFrame:
    """All request bodies taken through the whole flow, with what every topic and
    the archive then hold for each request."""
    raw = _resolved(spark, folder, S.RAW_SUBJECT)
    latest = _resolved(spark, folder, S.LATEST_SUBJECT)
    root = work_dir(spark, "request_trace")
    requests = read_requests(spark, folder)
    pipeline.write_ingest_batch(requests, raw, f"{root}/raw", f"{root}/invalid", f"{root}/status", 0)
    for run in (
            jobs.enrich_stream(spark, f"{root}/raw", f"{root}/latest", f"{root}/quarantine",
                               f"{root}/enrich-progress", raw, latest),
            jobs.archive_raw_stream(spark, f"{root}/raw", f"{root}/archive",
                                    f"{root}/archive-progress", raw)):
        jobs.run_available(run)
    jobs.run_available(jobs.unique_users_stream(spark, f"{root}/latest", f"{root}/unique-users", None,
                                                f"{root}/unique-progress", latest))
    return pipeline.trace(spark, requests, latest, root)
