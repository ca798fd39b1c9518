"""Files that tasks write and read themselves, in any store.

Archives and binary formats that Spark has no writer for go through
``pyarrow.fs``.  The address is completed on Spark's driver with the cluster's
default file system, so a path without a scheme means the same place to Spark
and to every task.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with scheme and host, as Hadoop's configuration completes it."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return target.getFileSystem(conf).makeQualified(target).toString()


def filesystem(path: str):
    """The ``pyarrow.fs`` file system of a path, and the path within it."""
    from pyarrow import fs
    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a table written by Spark is there and complete."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(done)
