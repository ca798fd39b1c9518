"""Session settings and shared work folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    All clocks in the clickstream (event time, message time, processing time)
    are read and written as UTC; timestamp-to-text casts follow the session
    zone, so the zone is fixed before any plan is built.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder the cluster names in ``spark.checkpoint.dir``.

    The folder must be visible to every executor.  When the setting is absent
    and the session runs in local mode (tests, a laptop), a fresh folder is
    made and registered; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="clickflow-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/clickflow/{name}-{uuid.uuid4().hex[:12]}"


def cut(df: DataFrame) -> DataFrame:
    """``df`` written as a table below the checkpoint root and read again, so that
    later plans start from it.

    A checkpoint keeps Spark's estimate of its size, which every join multiplies:
    over the rounds of a loop the numbers grow until planning takes longer than
    the work.  A table's size is known."""
    spark = df.sparkSession
    path = work_dir(spark, "step")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
