"""Incrementally maintained tables: the enriched topic is merged one UTC
message day at a time, in date order, into persisted tables under a fresh
folder of the session's checkpoint root.  The list of message days is read
first (one row per day)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow import schemas as S
from clickflow.functions import eventtime
from clickflow.operators import decode as D
from clickflow.operators import merge
from clickflow.session import checkpoint_root, work_dir
from clickflow.sources.catalog import Resolved
from clickflow.sources.tables import read_catalog, read_topic


def _batches(spark: SparkSession, folder: str, resolved: Resolved):
    """Decoded events split by UTC message day, in date order.  The topic is
    decoded once into the checkpoint folder (value, customer, event time text
    and message day); each batch then reads its day from there."""
    msgs = read_topic(spark, folder, "latest_messages").select("timestamp", "value")
    decoded = D.decode(msgs, resolved).where(F.col("status") == "ok").select(
        "value", F.col("record.event.customer_id").alias("customer_id"),
        F.col("record.event.timestamp").alias("timestamp"),
        F.to_date("timestamp").alias("message_day"))
    checkpoint_root(spark)
    decoded = decoded.checkpoint(eager=True)
    dates = [r.d for r in decoded.select(F.col("message_day").alias("d")).distinct()
             .orderBy("d").collect()]
    for d in dates:
        yield decoded.where(F.col("message_day") == F.lit(d)).drop("message_day")


def unique_users_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The daily unique-user table after merging every message day."""
    resolved = Resolved(read_catalog(spark, folder), S.LATEST_SUBJECT)
    root = work_dir(spark, "unique_users_merge")
    previous = None
    for i, batch in enumerate(_batches(spark, folder, resolved)):
        target = f"{root}/table/v{i:05d}"
        merge.merge_daily_uniques(spark, batch, f"{root}/state", previous, target)
        previous = target
    if previous is None:
        return spark.createDataFrame([], "day string, unique_users long")
    return spark.read.parquet(previous)


def customer_first_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Per-customer first and last active day, active days and events after
    merging every message day."""
    resolved = Resolved(read_catalog(spark, folder), S.LATEST_SUBJECT)
    root = work_dir(spark, "customer_profiles")
    previous = None
    for i, batch in enumerate(_batches(spark, folder, resolved)):
        events = batch.withColumn("day", eventtime.calendar_day(F.col("timestamp")))
        target = f"{root}/table/v{i:05d}"
        merge.merge_customer_profiles(spark, events, f"{root}/state", previous, target)
        previous = target
    if previous is None:
        return spark.createDataFrame(
            [], "customer_id long, first_day date, last_day date, active_days long, events long")
    return spark.read.parquet(previous)
