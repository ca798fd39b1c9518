"""Heavy hitters in bounded memory (Misra-Gries frequent-items summaries).

Each task folds its rows into a summary of at most ``k`` counters; every
counter underestimates its item by at most (rows seen) / k.  Summaries add up:
the sum of an item's counters over all tasks underestimates its true count by
at most N / k.  So per-task memory is fixed by ``k`` and the merge handles at
most ``k`` rows per task, whatever the number of distinct items.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ship this module's code with the tasks, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _shrink(counts: pd.Series, k: int) -> pd.Series:
    """Keep at most k counters: subtract the (k+1)-th largest count from
    all and drop the ones that fall to zero or below."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    counts = counts - cut
    return counts[counts > 0]


def summarize(items: DataFrame, item: str, k: int) -> DataFrame:
    """Per-task frequent-item summaries of column ``item``: rows (item,
    count) with at most ``k`` rows per task."""
    def fold(batches):
        summary = pd.Series(dtype="int64")
        for batch in batches:
            values = batch[item].dropna()
            if values.empty:
                continue
            summary = summary.add(values.value_counts(), fill_value=0).astype("int64")
            summary = _shrink(summary, k)
        if len(summary):
            yield pd.DataFrame({item: summary.index.astype("int64"),
                                "count": summary.values.astype("int64")})
    schema = f"{item} long, count long"
    return items.select(item).mapInPandas(fold, schema)


def heavy_hitters(items: DataFrame, item: str, support: float = 0.01,
                  error: float = 0.001) -> DataFrame:
    """Items holding at least ``support`` of the N non-null rows.

    Estimates fall short of true counts by at most ``error * N``, so an item
    is reported when its estimate reaches ``(support - error) * N``: every item
    with ``support`` of the rows is found, none under ``support - error`` is,
    and each reported count is within ``error * N``.  Returns (item, events)."""
    k = int(1 / error)
    n = items.where(F.col(item).isNotNull()).select(F.count(F.lit(1))).scalar()
    merged = (summarize(items, item, k).groupBy(item)
              .agg(F.sum("count").alias("estimate")))
    threshold = F.lit(support) * n - F.lit(error) * n
    return merged.where(F.col("estimate") >= threshold).select(
        item, F.col("estimate").alias("events"))
