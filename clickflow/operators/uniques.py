"""Distinct known customers per event day: exact, approximate, rolling and
sketch-merged forms.

The day is the first ten characters of ``event.timestamp`` as text.  Exact
counts are planned by Spark as two aggregations - first on (day, customer),
then on day - so a day that holds most of the traffic is spread over all
tasks by its customers before it is counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.functions import eventtime

# Sketch size of the per-day HyperLogLog summaries (2**16 registers, about
# 0.4% standard error).
HLL_LG_K = 16


def known(events: DataFrame) -> DataFrame:
    """Events with a customer; every event type counts."""
    return events.where(F.col("customer_id").isNotNull())


def with_day(events: DataFrame, ts: str = "timestamp") -> DataFrame:
    return events.withColumn("day", eventtime.day_key(F.col(ts)))


def daily_unique_users(events: DataFrame) -> DataFrame:
    """One row per day with a known customer: day, unique_users (exact)."""
    return (with_day(known(events)).groupBy("day")
            .agg(F.countDistinct("customer_id").alias("unique_users")))


def daily_unique_users_approx(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """The same count estimated with HyperLogLog++ in fixed memory per day."""
    return (with_day(known(events)).groupBy("day")
            .agg(F.approx_count_distinct("customer_id", rsd).alias("unique_users")))


def calendar_days(events: DataFrame) -> DataFrame:
    """Known events whose day key is a real calendar date, as ``day``."""
    return (known(events).withColumn("day", eventtime.calendar_day(F.col("timestamp")))
            .where(F.col("day").isNotNull()))


def daily_sketches(events: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """One mergeable HyperLogLog sketch of customers per calendar day."""
    return (calendar_days(events).groupBy("day")
            .agg(F.hll_sketch_agg("customer_id", lg_k).alias("sketch")))


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """Estimates per month (yyyy-MM) and for 'all', merged from per-day
    sketches without rescanning events."""
    months = (sketches.groupBy(F.date_format("day", "yyyy-MM").alias("period"))
              .agg(F.hll_union_agg("sketch", True).alias("sketch")))
    overall = sketches.agg(F.hll_union_agg("sketch", True).alias("sketch")).select(
        F.lit("all").alias("period"), "sketch")
    return months.unionByName(overall).select(
        "period", F.hll_sketch_estimate("sketch").cast("long").alias("unique_users"))


def rolling_unique_users(events: DataFrame, days: int = 7) -> DataFrame:
    """For each calendar day with a known event: distinct customers over the
    trailing ``days`` days (users_7d) and on the day alone (users_1d).

    Each distinct (day, customer) pair is fanned out to the ``days`` windows
    it belongs to - a fixed factor, independent of the data - and counted
    once per window."""
    pairs = calendar_days(events).select("day", "customer_id").distinct()
    present = pairs.select("day").distinct()
    fanned = pairs.select(
        F.explode(F.sequence(F.col("day"), F.date_add("day", days - 1))).alias("target"),
        "customer_id", (F.col("day")).alias("source"))
    windowed = (fanned.join(present.withColumnRenamed("day", "target"), "target", "left_semi")
                .groupBy("target")
                .agg(F.countDistinct("customer_id").alias("users_7d"),
                     F.countDistinct(F.when(F.col("source") == F.col("target"),
                                            F.col("customer_id"))).alias("users_1d")))
    return windowed.select(F.col("target").alias("day"), "users_7d", "users_1d")
