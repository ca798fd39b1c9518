"""Incremental tables equal their batch results, and re-applying a batch
changes nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from clickflow import schemas as S
from clickflow.functions import eventtime
from clickflow.operators import merge
from clickflow.plans import latest_queries, merge_queries
from clickflow.sources.catalog import Resolved
from clickflow.sources.tables import read_catalog


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_unique_users_merge_equals_batch(spark, sf001):
    merged = merge_queries.unique_users_merge(spark, sf001)
    batch = latest_queries.daily_unique_users(spark, sf001)
    assert _rows(merged, ["day", "unique_users"]) == _rows(batch, ["day", "unique_users"])


def test_profiles_equal_batch_and_reapply_is_idempotent(spark, sf001, scratch):
    merged = merge_queries.customer_first_last_seen(spark, sf001)
    events = (latest_queries.latest(spark, sf001)
              .where(F.col("customer_id").isNotNull())
              .withColumn("day", eventtime.calendar_day(F.col("timestamp")))
              .where(F.col("day").isNotNull()))
    batch = events.groupBy("customer_id").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.countDistinct("day").alias("active_days"), F.count(F.lit(1)).alias("events"))
    cols = ["customer_id", "first_day", "last_day", "active_days", "events"]
    assert _rows(merged, cols) == _rows(batch, cols)

    resolved = Resolved(read_catalog(spark, sf001), S.LATEST_SUBJECT)
    batches = list(merge_queries._batches(spark, sf001, resolved))[:2]
    state, previous = f"{scratch}/state", None
    for i, b in enumerate(batches + batches[-1:]):
        target = f"{scratch}/t{i}"
        merge.merge_daily_uniques(spark, b, state, previous, target)
        previous = target
    once = _rows(spark.read.parquet(f"{scratch}/t1"), ["day", "unique_users"])
    twice = _rows(spark.read.parquet(f"{scratch}/t2"), ["day", "unique_users"])
    assert once == twice


def test_a_batch_reads_the_state_of_its_days(spark, scratch):
    def events(*days):
        return spark.createDataFrame([(7, f"2026-03-{d:02d}", f"{d}".encode()) for d in days],
                                     "customer_id long, day string, value binary").withColumn(
            "day", F.to_date("day"))

    merge.merge_customer_profiles(spark, events(*range(1, 21)), f"{scratch}/s", None, f"{scratch}/0")
    merge.merge_customer_profiles(spark, events(3, 21), f"{scratch}/s", f"{scratch}/0", f"{scratch}/1")
    row = spark.read.parquet(f"{scratch}/1").first()
    assert (str(row.first_day), str(row.last_day), row.active_days, row.events) == (
        "2026-03-01", "2026-03-21", 21, 21)
    keys = events(3).withColumn("bucket", merge._bucket("day"))
    assert merge._known(spark, keys, f"{scratch}/s").count() < 5
