"""Archives read back equal and streams equal their batch results, also
across a restart."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter

from pyspark.sql import functions as F

from clickflow import schemas as S
from clickflow.plans import latest_queries, topic_queries
from clickflow.sources.catalog import Resolved
from clickflow.sources.tables import read_catalog, read_topic
from clickflow.streaming import jobs


def _files_per_folder(path):
    counts = Counter()
    for name in glob.glob(f"{path}/year=*/month=*/day=*/hour=*/*.avro"):
        counts[os.path.dirname(name)] += 1
    return counts


def _split_dump(spark, folder, name, target, parts):
    df = read_topic(spark, folder, name)
    for i in range(parts):
        (df.where(F.pmod(F.col("offset"), F.lit(parts)) == i)
         .coalesce(1).write.mode("overwrite").parquet(f"{target}/part{i}"))
    return [f"{target}/part{i}" for i in range(parts)]


def test_unique_users_stream_equals_batch_across_restart(spark, sf001, scratch):
    latest = Resolved(read_catalog(spark, sf001), S.LATEST_SUBJECT)
    parts = _split_dump(spark, sf001, "latest_messages", f"{scratch}/parts", 3)
    topic = f"{scratch}/topic"
    for i, part in enumerate(parts):
        spark.read.parquet(part).write.mode("append").parquet(topic)
        run = jobs.unique_users_stream(spark, topic, f"{scratch}/updates", None,
                                       f"{scratch}/checkpoint", latest)
        jobs.run_available(run)
    got = {r.day: r.unique_users for r in jobs.current_counts(spark, f"{scratch}/updates").collect()}
    expected = {r.day: r.unique_users
                for r in latest_queries.daily_unique_users(spark, sf001).collect()}
    assert got == expected
    updates = spark.read.parquet(f"{scratch}/updates")
    monotone = (updates.groupBy("day").agg(F.collect_list(F.struct("update_batch", "unique_users")))
                .collect())
    for _, history in monotone:
        counts = [u for _, u in sorted(history)]
        assert counts == sorted(counts)


def test_enrich_stream_restart_equals_one_run(spark, sf001, scratch):
    raw = Resolved(read_catalog(spark, sf001), S.RAW_SUBJECT)
    latest = Resolved(read_catalog(spark, sf001), S.LATEST_SUBJECT)
    parts = _split_dump(spark, sf001, "raw_messages", f"{scratch}/parts", 2)
    topic = f"{scratch}/topic"
    for part in parts:
        spark.read.parquet(part).write.mode("append").parquet(topic)
        jobs.run_available(jobs.enrich_stream(spark, topic, f"{scratch}/a", f"{scratch}/qa",
                                              f"{scratch}/ca", raw, latest))
    jobs.run_available(jobs.enrich_stream(spark, topic, f"{scratch}/b", f"{scratch}/qb",
                                          f"{scratch}/cb", raw, latest))
    cols = ["source_partition", "source_offset", "value"]
    a = sorted(spark.read.parquet(f"{scratch}/a").select(*cols).collect())
    b = sorted(spark.read.parquet(f"{scratch}/b").select(*cols).collect())
    assert a == b and len(a) > 0
    assert len({(r[0], r[1]) for r in a}) == len(a)
    # Each enriched value decodes to its raw event plus lineage metadata.
    from clickflow.functions import avro as A
    decode = A.record_decoder(latest.writers, latest.newest)
    enriched = (spark.read.parquet(f"{scratch}/a")
                .select(F.col("source_partition").alias("partition"),
                        F.col("source_offset").alias("offset"),
                        decode(F.substring("value", 6, 1 << 30),
                               F.lit(latest.newest_id).cast("long")).alias("e")))
    raw_rows = topic_queries.decode_raw_messages(spark, sf001).where("status = 'ok'")
    msgs = read_topic(spark, sf001, "raw_messages").dropDuplicates(["partition", "offset"])
    joined = (enriched.join(raw_rows, ["partition", "offset"])
              .join(msgs.select("partition", "offset", F.col("timestamp").alias("message_time"),
                                "value"), ["partition", "offset"]).collect())
    assert len(joined) == len(a)
    for row in joined:
        e = row.e
        assert e is not None
        assert (e.id, e.type, e.event.user_agent, e.event.customer_id, e.event.timestamp,
                e.event.session_id) == (row.id, row.type, row.user_agent, row.customer_id,
                                        row.timestamp, row.session_id)
        assert e.metadata.schema_id == int.from_bytes(bytes(row.value)[1:5], "big")
        text = row.message_time.strftime("%Y-%m-%d %H:%M:%S")
        if row.message_time.microsecond:
            text += "." + f"{row.message_time.microsecond:06d}".rstrip("0")
        assert e.metadata.timestamp == text


def test_open_streams_are_consistent_with_batch(spark, sf001):
    from clickflow.plans import stream_queries
    dedup = stream_queries.stream_dedup_event_ids(spark, sf001)
    events = latest_queries.latest(spark, sf001, distinct="offset")
    assert dedup.count() <= events.count()
    assert dedup.count() >= events.select("correlation_id", "id").distinct().count()
    hourly = {(r.window_start, r.event_type): r.events
              for r in stream_queries.hourly_events_by_type_stream(spark, sf001).collect()}
    from clickflow.operators import reports
    # The stream counts every message it reads; compare with the batch count
    # over messages, not over distinct values.
    batch = {(r.hour, r.event_type): r.events
             for r in reports.hourly_events_by_type(events).collect()}
    assert hourly and all(key in batch and n <= batch[key] for key, n in hourly.items())
    sessions = stream_queries.customer_sessions_stream(spark, sf001).collect()
    assert sessions and all(r.first_event <= r.last_event and r.events >= 1 for r in sessions)


def _latest_messages(spark, resolved, pairs, start_offset):
    """Enriched messages for (day, customer) pairs, framed and encoded like
    the enrichment job writes them (made up for the test)."""
    from clickflow.functions import avro as A
    rows = []
    for i, (day, customer) in enumerate(pairs):
        rows.append((start_offset + i, {
            "id": start_offset + i, "type": "page_view",
            "event": {"user_agent": "ua", "ip": "10.0.0.1", "customer_id": customer,
                      "timestamp": f"{day}T10:00:00", "page": None, "query": None,
                      "product": None, "referrer": None, "position": None, "session_id": None},
            "metadata": {"correlation_id": "c", "timestamp": "2024-01-01 00:00:00",
                         "schema_id": 1}}))
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("offset", T.LongType()),
                           T.StructField("r", S.spark_type(resolved.newest))])
    df = A.with_avro_value(spark.createDataFrame(rows, schema), F.col("r"), resolved.newest,
                           "value", resolved.newest_id)
    return df.select(F.lit(None).cast("binary").alias("key"), "value",
                     F.lit("latest").alias("topic"), F.lit(0).alias("partition"), "offset",
                     F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
                     F.lit(None).cast(S.HEADER_TYPE).alias("headers"))


def test_unique_users_stream_batches_and_restart(spark, sf001, scratch):
    latest = Resolved(read_catalog(spark, sf001), S.LATEST_SUBJECT)
    batches = [[("2024-01-01", 1), ("2024-01-01", 1), ("2024-01-01", 2)],
               [("2024-01-01", 2), ("2024-01-09", 1), ("2024-01-10", None)],
               [("2024-01-01", 3), ("2024-01-09", 1)]]
    expected = [{"2024-01-01": 2}, {"2024-01-01": 2, "2024-01-09": 1},
                {"2024-01-01": 3, "2024-01-09": 1}]
    topic, offset = f"{scratch}/topic", 0
    for batch, counts in zip(batches, expected):
        _latest_messages(spark, latest, batch, offset).coalesce(1).write.mode("append").parquet(topic)
        offset += len(batch)
        # Each batch runs as a fresh query on the same checkpoint: a restart.
        jobs.run_available(jobs.unique_users_stream(spark, topic, f"{scratch}/updates", None,
                                                    f"{scratch}/cp", latest))
        current = {r.day: r.unique_users
                   for r in jobs.current_counts(spark, f"{scratch}/updates").collect()}
        assert current == counts
    messages = spark.read.parquet(f"{scratch}/updates").where("day = '2024-01-01'")
    values = sorted(json_row["UNIQUE_USERS"] for json_row in
                    (__import__("json").loads(bytes(r.value).decode()) for r in messages.collect()))
    assert values == sorted(values) and values[-1] == 3
