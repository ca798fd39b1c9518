"""Structured Streaming forms of the long-running jobs.

Every job reads a topic folder as a file stream with the envelope schema,
keeps its state in a checkpoint folder, and writes through ``foreachBatch``
into one sub-folder per micro-batch (``batch_id=N``), overwritten when a batch
is replayed - so a restart from the checkpoint neither loses nor repeats
output.  ``run_available`` drives a query over everything present and stops,
which is how a scheduled job or a test runs it; a service would keep the same
query running with a processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickflow import schemas as S
from clickflow.functions import avro, eventtime, headers, text
from clickflow.operators import archive, pipeline
from clickflow.operators import decode as D
from clickflow.sources import avro_archive
from clickflow.sources.catalog import Resolved
from clickflow.streaming import places


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A topic folder of Parquet files read as a stream of envelopes.  A
    single dump file is streamed through its folder with a file-name filter,
    since a file stream watches folders."""
    reader = spark.readStream.schema(S.ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


# How a query is triggered.  The default processes everything available and
# stops (a scheduled job or a test); a service passes, for example,
# {"processingTime": "2 minutes"} so that every micro-batch - and so every
# file it writes - closes at least every two minutes.
AVAILABLE_NOW = {"availableNow": True}


def run_available(query: StreamingQuery) -> None:
    """Wait for a query started with the available-now trigger."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _batch_writer(sink: str, fmt: str = "parquet"):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").format(fmt).save(f"{sink}/batch_id={batch_id}")
    return write


# ------------------------------------------------------------ replay


def _once(stream: DataFrame, checkpoint: str, trigger: dict, write) -> StreamingQuery:
    """Start a query that gives ``write`` every place of a topic once.  The places
    seen are kept beside Spark's own progress, so both restart together."""
    ledger = f"{checkpoint}/places"

    def run(batch: DataFrame, batch_id: int) -> None:
        write(places.unseen(batch, ledger, batch_id), batch_id)
        places.remember(batch, ledger, batch_id)

    return (stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
            .trigger(**trigger).start())


def replay_from_time(spark: SparkSession, source: str, sink: str, checkpoint: str,
                     start: str,
        trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Replay a topic from message time ``start`` on: every (partition,
    offset) once, all columns unchanged, headers included."""
    stream = topic_stream(spark, source).where(F.col("timestamp") >= F.to_timestamp(F.lit(start)))
    return _once(stream, checkpoint, trigger, _batch_writer(sink))


def tail_from_latest(spark: SparkSession, source: str, sink: str, checkpoint: str,
                     trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Follow a topic from its latest messages on: what it holds at the first start
    is skipped, all that arrives later is written once, also what arrives while the
    query is stopped.  The first start is noted before any message is read."""
    places.start_after(spark.read.schema(S.ENVELOPE).parquet(source).select("partition", "offset"),
                       f"{checkpoint}/places")
    return _once(topic_stream(spark, source), checkpoint, trigger, _batch_writer(sink))


# ------------------------------------------------------------ archives

#: Batches of a service that archives: its files close after two minutes.
TWO_MINUTES = {"processingTime": "2 minutes"}


def archive_raw_stream(spark: SparkSession, source: str, path: str, checkpoint: str, raw: Resolved,
                       trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Archive decodable messages as they arrive under the UTC hour of their
    event, and the others in the archive's quarantine.  Every micro-batch closes
    its files and enters them in the archive's log under its own name."""
    avro_archive.write_archive(archive.archive_rows(spark.createDataFrame([], S.ENVELOPE), raw)[0],
                               path, raw.writers, run="begin")
    return _once(topic_stream(spark, source), checkpoint, trigger,
                 lambda batch, batch_id: archive.archive_topic(spark, batch, raw, path,
                                                               run=f"batch-{batch_id}"))


def archive_invalid_stream(spark: SparkSession, source: str, path: str, checkpoint: str,
                           trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Archive dead letters as they arrive, as JSON lines under the UTC hour in
    which they are processed."""
    avro_archive.write_archive(archive.dead_letter_lines(spark.createDataFrame([], S.ENVELOPE)),
                               path, {}, run="begin")
    return _once(topic_stream(spark, source), checkpoint, trigger,
                 lambda batch, batch_id: avro_archive.write_archive(
                     archive.dead_letter_lines(batch), path, {}, run=f"batch-{batch_id}"))


# ------------------------------------------------------------ enrichment


def enriched(stream: DataFrame, raw: Resolved, latest: Resolved) -> DataFrame:
    """Raw messages -> enriched messages (or a quarantine reason).

    Adds ``reason`` (null when the message is enriched) and ``value`` (the
    framed Avro of the event plus metadata under the newest enriched
    schema)."""
    decoded = D.decode(stream, raw)
    cid = headers.last_header(F.col("headers"), S.CORRELATION_HEADER)
    with_meta = (decoded.withColumn("correlation_id", cid)
                 .withColumn("reason", F.when(F.col("status") != "ok", F.col("status"))
                             .when(F.coalesce(F.col("correlation_id"), F.lit("")) == "",
                                   F.lit("no_correlation_id")))
                 .withColumn("out", F.struct(
                     F.col("record.id").alias("id"), F.col("record.type").alias("type"),
                     F.col("record.event").alias("event"),
                     F.struct(F.col("correlation_id").alias("correlation_id"),
                              eventtime.timestamp_text(F.col("timestamp")).alias("timestamp"),
                              F.col("writer_schema_id").alias("schema_id")).alias("metadata"))))
    encoded = avro.with_avro_value(with_meta, F.col("out"), latest.newest, "enriched_value",
                                   latest.newest_id)
    return encoded.drop("out", "record")


def enrich_stream(spark: SparkSession, source: str, sink: str, quarantine: str,
                  checkpoint: str, raw: Resolved, latest: Resolved,
                  latest_topic: str = S.LATEST_SUBJECT,
        trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Stream the raw topic into the enriched topic folder (keyless, no
    headers), quarantining undecodable or uncorrelated messages."""
    def write(messages: DataFrame, batch_id: int) -> None:
        batch = enriched(messages, raw, latest).persist()
        good = batch.where(F.col("reason").isNull()).select(
            F.lit(None).cast("binary").alias("key"),
            F.col("enriched_value").alias("value"), F.lit(latest_topic).alias("topic"),
            F.col("partition").alias("source_partition"),
            F.col("offset").alias("source_offset"),
            F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
            F.lit(None).cast(S.HEADER_TYPE).alias("headers"))
        good = pipeline.with_offsets(good, batch_id)
        good.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")
        bad = batch.where(F.col("reason").isNotNull()).select(
            "partition", "offset", "timestamp", "value", "headers", "reason")
        bad.write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")
        batch.unpersist()

    return _once(topic_stream(spark, source), checkpoint, trigger, write)


# ------------------------------------------------------------ unique users


def unique_users_updates(stream: DataFrame, latest: Resolved) -> DataFrame:
    """Running distinct known customers per event day: one state row per
    (day, customer) pair, so repeats and late events are absorbed, and a
    count per day that only grows."""
    decoded = D.decode(stream.select("value"), latest).where(F.col("status") == "ok")
    pairs = (decoded.select(eventtime.day_key(F.col("record.event.timestamp")).alias("day"),
                            F.col("record.event.customer_id").alias("customer_id"))
             .where(F.col("customer_id").isNotNull())
             .dropDuplicates(["day", "customer_id"]))
    return pairs.groupBy("day").agg(F.count(F.lit(1)).alias("unique_users"))


def unique_users_stream(spark: SparkSession, source: str, sink: str, archive: str | None,
                        checkpoint: str, latest: Resolved,
        trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Publish every change of the daily count as a keyed JSON message
    (key = day, value = {"TIMESTAMP": day, "UNIQUE_USERS": n}); optionally
    archive the updates as JSON under their day folder, hour 00."""
    updates = unique_users_updates(topic_stream(spark, source), latest)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        messages = batch.select(
            "day", "unique_users", F.lit(batch_id).alias("update_batch"),
            F.encode("day", "UTF-8").alias("key"),
            F.encode(F.to_json(F.struct(F.col("day").alias("TIMESTAMP"),
                                        F.col("unique_users").alias("UNIQUE_USERS"))),
                     "UTF-8").alias("value"))
        messages.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")
        if archive is not None:
            day = F.try_to_date(F.col("day"), "yyyy-MM-dd")
            (messages.select(F.col("day").alias("TIMESTAMP"),
                             F.col("unique_users").alias("UNIQUE_USERS"), "update_batch",
                             F.date_format(day, "yyyy").alias("year"),
                             F.date_format(day, "MM").alias("month"),
                             F.date_format(day, "dd").alias("day"),
                             F.when(day.isNotNull(), "00").alias("hour"))
             .write.mode("overwrite").option("maxRecordsPerFile", 1000)
             .partitionBy("year", "month", "day", "hour")
             .json(f"{archive}/batch_id={batch_id}"))
        batch.unpersist()

    return (updates.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger).start())


def current_counts(spark: SparkSession, sink: str) -> DataFrame:
    """The unique-users table: the latest published count per day."""
    updates = spark.read.parquet(sink)
    return (updates.groupBy("day")
            .agg(F.max_by("unique_users", "update_batch").alias("unique_users")))


# ------------------------------------------------------------ other streams


def latest_event_stream(spark: SparkSession, source: str, latest: Resolved) -> DataFrame:
    decoded = D.decode(topic_stream(spark, source), latest).where(F.col("status") == "ok")
    return decoded.select("partition", "offset", F.col("timestamp").alias("message_time"),
                          *D.event_columns(), *D.metadata_columns())


def dedup_event_ids_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                           latest: Resolved, keep: str = "1 hour",
        trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Drop repeated enriched events by (correlation id, event id), keeping
    dedup state for ``keep`` of message time."""
    events = (latest_event_stream(spark, source, latest)
              .withWatermark("message_time", keep)
              .dropDuplicatesWithinWatermark(["correlation_id", "id"]))
    return (events.writeStream.foreachBatch(_batch_writer(sink))
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger).start())


def hourly_types_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                        latest: Resolved, watermark: str = "2 hours",
        trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Events per one-hour event-time window and normalised type; a window
    is emitted once the watermark passes its end."""
    events = (latest_event_stream(spark, source, latest)
              .withColumn("event_time", eventtime.event_time(F.col("timestamp")))
              .where(F.col("event_time").isNotNull())
              .withColumn("event_type", text.event_type(F.col("type"))))
    counts = (events.withWatermark("event_time", watermark)
              .groupBy(F.window("event_time", "1 hour").alias("w"), "event_type")
              .agg(F.count(F.lit(1)).alias("events"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "event_type", "events"))
    return (counts.writeStream.outputMode("append").foreachBatch(_batch_writer(sink))
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger).start())


def sessions_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                    latest: Resolved, gap: str = "30 minutes",
                    watermark: str = "2 hours",
        trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Customer sessions with an inactivity gap, closed and emitted when the
    event-time watermark passes their end."""
    events = (latest_event_stream(spark, source, latest)
              .where(F.col("customer_id").isNotNull())
              .withColumn("event_time", eventtime.event_time(F.col("timestamp")))
              .where(F.col("event_time").isNotNull()))
    sessions = (events.withWatermark("event_time", watermark)
                .groupBy("customer_id", F.session_window("event_time", gap).alias("s"))
                .agg(F.count(F.lit(1)).alias("events"),
                     F.min("event_time").alias("first_event"),
                     F.max("event_time").alias("last_event"))
                .select("customer_id", F.col("s.start").alias("session_start"),
                        F.col("s.end").alias("session_window_end"),
                        "first_event", "last_event", "events"))
    return (sessions.writeStream.outputMode("append").foreachBatch(_batch_writer(sink))
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger).start())


# ------------------------------------------------------------ ingest


def ingest_stream(spark: SparkSession, landing: str, raw_topic: str, invalid_topic: str,
                  status_path: str, checkpoint: str, raw: Resolved,
        trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Ingest request bodies as they land: each micro-batch writes its raw
    messages, dead letters and status rows (see
    ``pipeline.write_ingest_batch``)."""
    bodies = spark.readStream.schema(S.REQUESTS).parquet(landing)

    def write(batch: DataFrame, batch_id: int) -> None:
        pipeline.write_ingest_batch(batch, raw, raw_topic, invalid_topic, status_path,
                                    batch_id)

    return (bodies.writeStream.foreachBatch(write)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger).start())
