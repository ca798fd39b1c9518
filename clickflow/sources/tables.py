"""Readers for the clickstream tables of a data folder.

Each table is a Parquet file or folder ``<folder>/<name>.parquet``.  Readers
declare the schema instead of inferring it, so the scan plans only the
columns a query uses and never samples data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow import schemas as S
from clickflow.session import ensure_utc


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema=None) -> DataFrame:
    ensure_utc(spark)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def read_topic(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A topic dump with the envelope schema (Spark's Kafka row)."""
    return read_table(spark, folder, name, S.ENVELOPE)


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """A topic folder that a job of this library writes, with the envelope schema."""
    return spark.read.schema(S.ENVELOPE).parquet(path).select(*S.ENVELOPE.names)


def read_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "collect_requests", S.REQUESTS)


def read_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "schema_catalog", S.CATALOG)


def read_event_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "event_lines").select(
        F.col("file_name").cast("string"), F.col("line_no").cast("long"),
        F.col("line").cast("string"))


def spread(df: DataFrame) -> DataFrame:
    """Spread a batch frame over all cores before per-row Python work when it
    arrives in fewer partitions than the cluster has cores (a small file with
    one row group, say).  Large inputs already have more splits than cores and
    pass through untouched, so no shuffle is added at scale."""
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
