"""Tables that list the files which tasks have written."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def file_tasks(files: DataFrame) -> DataFrame:
    """A list of files with a task for each, by its number in the column
    ``part``.  Spark would otherwise merge so few rows into one task, which then
    had to read all files."""
    last = files.agg(F.max("part")).first()[0]
    return files.repartitionById((last or 0) + 1, F.col("part").cast("int"))
