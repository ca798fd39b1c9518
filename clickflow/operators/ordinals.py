"""Distributed row numbering within groups, without a window that sorts a
whole group (or the whole table) in one task.

Rows are range-partitioned on (group, order), so a large group is split over
many tasks and small groups share one.  Each task numbers its rows per group;
a table with one row per (task, group) - its size is bounded by the number of
tasks plus the number of groups - gives every task the count of earlier rows
of each group, which is added to the local numbers.  The range-partitioned
rows are checkpointed first so that both passes see the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.session import checkpoint_root


def ordinal_within(df: DataFrame, group: list[str], order: list[str], out: str = "ordinal",
                   partitions: int | None = None) -> DataFrame:
    """Add ``out``: the 0-based position of each row within its ``group`` by
    ``order`` (ties broken arbitrarily but consistently)."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*group, *order]
    ranged = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
              .withColumn("_task", F.spark_partition_id()))
    ranged = ranged.checkpoint(eager=True)
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_task", *group).orderBy(*order)) - 1)
    counts = ranged.groupBy("_task", *group).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_task").rowsBetween(
        Window.unboundedPreceding, -1) if group else \
        Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_base", F.coalesce(F.sum("_n").over(before), F.lit(0))) \
        .drop("_n")
    # Group keys may be null (an unparsed hour, say), so match them null-safely.
    renamed = offsets.select(*[F.col(c).alias(f"_o_{c}") for c in ["_task", *group]], "_base")
    cond = [local[c].eqNullSafe(renamed[f"_o_{c}"]) for c in ["_task", *group]]
    return (local.join(renamed, cond)
            .withColumn(out, (F.col("_base") + F.col("_local")).cast("long"))
            .drop("_task", "_local", "_base", *[f"_o_{c}" for c in ["_task", *group]]))
