"""Which places of a topic a stream has seen, as merged ranges of offsets.

A dump may hold a stretch of offsets twice, also in different micro-batches.  To
take every (partition, offset) once, a stream keeps one small table for each batch:
the ranges of all offsets seen up to then.  Its size follows the gaps between
offsets and not the number of messages, and a batch that is run again starts from
the table of the batch before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.sources.files import exists

#: Offsets of a partition are dealt to stretches of 2 ** 20, each with ranges of
#: its own, so that one busy partition is spread over many tasks.
STRETCH = 20
RANGES = "partition int, stretch long, first long, last long"


def _stretch(offset: Column) -> Column:
    return F.shiftright(offset, STRETCH)


def merged(ranges: DataFrame) -> DataFrame:
    """Ranges that touch or overlap become one."""
    before = (Window.partitionBy("partition", "stretch").orderBy("first", "last")
              .rowsBetween(Window.unboundedPreceding, -1))
    so_far = Window.partitionBy("partition", "stretch").orderBy("first", "last")
    reached = F.max("last").over(before)
    apart = F.when(F.col("first") > reached + 1, 1).otherwise(0)
    return (ranges.select("partition", "stretch", "first", "last", apart.alias("apart"))
            .withColumn("run", F.sum("apart").over(so_far.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("partition", "stretch", "run")
            .agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run"))


def seen_before(spark: SparkSession, ledger: str, batch_id: int) -> DataFrame:
    """Ranges seen before a batch."""
    table = f"{ledger}/upto={batch_id - 1}"
    if exists(spark, table):
        return spark.read.schema(RANGES).parquet(table)
    return spark.createDataFrame([], RANGES)


def remember(messages: DataFrame, ledger: str, batch_id: int) -> None:
    """Add the places of a batch to those seen before it."""
    new = messages.select("partition", _stretch(F.col("offset")).alias("stretch"),
                          F.col("offset").alias("first"), F.col("offset").alias("last")).distinct()
    (merged(new.union(seen_before(messages.sparkSession, ledger, batch_id)))
     .write.mode("overwrite").parquet(f"{ledger}/upto={batch_id}"))


def unseen(messages: DataFrame, ledger: str, batch_id: int) -> DataFrame:
    """The messages of a batch at places not seen before, each place once."""
    seen = seen_before(messages.sparkSession, ledger, batch_id).withColumnRenamed("partition", "p")
    return (messages.dropDuplicates(["partition", "offset"])
            .join(seen, (F.col("partition") == F.col("p"))
                  & (_stretch(F.col("offset")) == F.col("stretch"))
                  & F.col("offset").between(F.col("first"), F.col("last")), "left_anti"))


def start_after(messages: DataFrame, ledger: str) -> None:
    """Let a stream begin behind ``messages``, what its topic holds now, unless it
    has begun before."""
    if not exists(messages.sparkSession, f"{ledger}/upto=-1"):
        remember(messages, ledger, -1)
