"""The flow end to end: event files -> landing bodies -> ingest (as a
stream) -> topics, compared with the batch queries."""

from __future__ import annotations

from pyspark.sql import functions as F

from clickflow import schemas as S
from clickflow.functions import avro
from clickflow.operators import pipeline
from clickflow.sources.catalog import Resolved
from clickflow.sources.tables import read_catalog


def _count(spark, path):
    return spark.read.parquet(path).count()


def test_dead_letter_revalidation_round_trip(spark, sf001):
    from clickflow.plans import topic_queries
    raw = Resolved(read_catalog(spark, sf001), S.RAW_SUBJECT)
    out = topic_queries.dead_letter_revalidation(spark, sf001)
    decode = avro.record_decoder(raw.writers, raw.newest)
    back = out.select("partition", "offset", "value",
                      decode(F.substring("value", 6, 1 << 30),
                             F.lit(raw.newest_id).cast("long")).alias("e")).collect()
    assert back
    letters = {(r.partition, r.offset): r for r in
               spark.read.parquet(f"{sf001}/invalid_messages.parquet").collect()}
    import json
    for row in back:
        assert bytes(row.value)[:5] == bytes.fromhex(f"00{raw.newest_id:08x}")
        payload = json.loads(bytes(letters[(row.partition, row.offset)].value).decode("utf-8"))
        assert row.e.id == payload["id"] and row.e.event.ip == payload["event"]["ip"]


def test_a_replay_leaves_ingested_messages_alone(spark, scratch):
    row = spark.createDataFrame([(b"x", "c", 0, 7)],
                                "value binary, correlation_id string, partition int, offset long")
    for _ in range(2):
        pipeline.republish(row, f"{scratch}/raw", 0)
    pipeline.with_offsets(row.drop("partition", "offset"), 0).write.parquet(f"{scratch}/raw/batch_id=0")
    found = spark.read.parquet(f"{scratch}/raw")
    assert found.count() == found.select("partition", "offset").distinct().count() == 2
