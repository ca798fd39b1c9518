"""Incremental tables maintained batch by batch.

Each table keeps exact state beside it: the set of keys already counted, which
never holds a key twice.  Merging a batch finds the keys the state lacks and folds
just those into the result table.  Re-applying a batch finds nothing new and leaves
the table unchanged.  The result table (one row per day or per customer) is written
as a new version per batch.

The state is kept in buckets of event days.  A batch brings events of few days, so
it reads few buckets, however long the state has grown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Number of hash buckets of days the state is partitioned into.
STATE_BUCKETS = 128


def _bucket(col: str):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(STATE_BUCKETS)).cast("int")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def _known(spark: SparkSession, keys: DataFrame, state: str) -> DataFrame | None:
    """The state's rows in the buckets that ``keys`` touch."""
    if not _exists(spark, state):
        return None
    touched = [row.bucket for row in keys.select("bucket").distinct().collect()]
    return spark.read.parquet(state).where(F.col("bucket").isin(touched))


def _append(fresh: DataFrame, state: str) -> None:
    # One file per touched bucket and batch keeps the state's file count small.
    fresh.repartition("bucket").write.mode("append").partitionBy("bucket").parquet(state)


def merge_daily_uniques(spark: SparkSession, batch: DataFrame, state: str,
                        previous: str | None, target: str) -> None:
    """Merge one batch of decoded events into the daily unique-user table.

    State: distinct (day, customer_id) pairs.  Only pairs the state lacks are
    new, so each day's count grows by its number of new pairs; re-applying a batch finds no new pair and changes nothing."""
    pairs = (batch.where(F.col("customer_id").isNotNull())
             .select(F.substring("timestamp", 1, 10).alias("day"), "customer_id"))
    fresh = pairs.distinct().withColumn("bucket", _bucket("day"))
    known = _known(spark, fresh, state)
    if known is not None:
        fresh = fresh.join(known, ["day", "customer_id", "bucket"], "left_anti")
    fresh = fresh.persist()
    added = fresh.groupBy("day").agg(F.count(F.lit(1)).alias("added"))
    if previous is not None and _exists(spark, previous):
        table = (spark.read.parquet(previous).join(added, "day", "full")
                 .select("day", (F.coalesce("unique_users", F.lit(0))
                                 + F.coalesce("added", F.lit(0))).alias("unique_users")))
    else:
        table = added.select("day", F.col("added").alias("unique_users"))
    # The new table version is written before the state grows, so both see
    # the same unseen keys; a batch that fails in between is simply re-run.
    table.write.mode("overwrite").parquet(target)
    _append(fresh, state)
    fresh.unpersist()


def merge_customer_profiles(spark: SparkSession, batch: DataFrame, state: str,
                            previous: str | None, target: str) -> None:
    """Merge one batch of decoded events into per-customer profiles (first
    and last active day, active days, events).

    State: distinct (customer_id, day, value hash) rows, so a message value counted
    in an earlier batch is not counted again.  A profile grows by the batch's unseen
    rows and unseen active days."""
    rows = (batch.where(F.col("customer_id").isNotNull() & F.col("day").isNotNull())
            .select("customer_id", "day", F.unhex(F.sha2(F.col("value"), 256)).alias("value_hash"),
                    _bucket("day").alias("bucket"), F.lit(False).alias("known")))
    known = _known(spark, rows, state)
    if known is not None:
        rows = rows.union(known.select("customer_id", "day", "value_hash", "bucket",
                                       F.lit(True).alias("known")))
    marked = (rows.groupBy("customer_id", "day", "value_hash", "bucket")
              .agg(F.max("known").alias("known")).persist())
    fresh = marked.where(~F.col("known")).drop("known")
    delta = (marked.groupBy("customer_id", "day")
             .agg(F.count_if(~F.col("known")).alias("events"), F.max("known").alias("known"))
             .where("events > 0").groupBy("customer_id")
             .agg(F.min("day").alias("d_first"), F.max("day").alias("d_last"),
                  F.sum("events").alias("d_events"), F.count_if(~F.col("known")).alias("new_days")))
    if previous is not None and _exists(spark, previous):
        old = spark.read.parquet(previous)
        table = old.join(delta, "customer_id", "full").select(
            "customer_id",
            F.least("first_day", "d_first").alias("first_day"),
            F.greatest("last_day", "d_last").alias("last_day"),
            (F.coalesce("active_days", F.lit(0)) + F.coalesce("new_days", F.lit(0)))
            .alias("active_days"),
            (F.coalesce("events", F.lit(0)) + F.coalesce("d_events", F.lit(0)))
            .alias("events"))
    else:
        table = delta.select("customer_id", F.col("d_first").alias("first_day"),
                             F.col("d_last").alias("last_day"),
                             F.coalesce("new_days", F.lit(0)).alias("active_days"),
                             F.col("d_events").alias("events"))
    # The new table version is written before the state grows, so both see
    # the same unseen rows; a batch that fails in between is simply re-run.
    table.write.mode("overwrite").parquet(target)
    _append(fresh, state)
    marked.unpersist()
