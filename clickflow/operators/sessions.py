"""Per-customer sequences: the previous event, sessions, page moves.

A customer's events must be seen in time order, but one customer (a
monitoring account, say) may own a large share of all events, and a window
partitioned by customer alone would sort all of them in one task.  So events
are cut into time buckets: windows run per (customer, bucket), each bucket's
last event is found by an aggregation, and a window over those small
per-bucket rows hands it to the next bucket.  The result equals an ordering
over the whole customer history, while no task sorts more than one bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.session import checkpoint_root

# Width of the time buckets, in seconds.
BUCKET_SECONDS = 3600


def _narrow(df: DataFrame) -> DataFrame:
    """Materialise the few columns the sequence jobs need, in the cluster's
    checkpoint folder: the jobs below read them four times (windows, bucket
    summaries and the joins back), and decoding the topic once is cheaper
    than four times.  It also cuts the lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def with_previous(events: DataFrame, key: str, order: list[str], carry: list[str],
                  bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Add ``prev_<c>`` for every column in ``carry``: its value on the
    previous event of the same ``key`` in ``order`` (whose first column must
    be ``t``, event time in microseconds).  Null on a key's first event."""
    bucketed = events.withColumn(
        "bucket", F.floor(F.col("t") / (bucket_seconds * 1_000_000)))
    in_bucket = Window.partitionBy(key, "bucket").orderBy(*order)
    ranked = bucketed.withColumn("_rn", F.row_number().over(in_bucket))
    for c in carry:
        ranked = ranked.withColumn(f"_lag_{c}", F.lag(c).over(in_bucket))
    last = (bucketed.groupBy(key, "bucket")
            .agg(F.max_by(F.struct(*carry), F.struct(*order)).alias("_last")))
    handed = last.withColumn(
        "_from_before", F.lag("_last").over(Window.partitionBy(key).orderBy("bucket"))
    ).drop("_last")
    joined = ranked.join(handed, [key, "bucket"])
    for c in carry:
        joined = joined.withColumn(
            f"prev_{c}",
            F.when(F.col("_rn") == 1, F.col(f"_from_before.{c}"))
            .otherwise(F.col(f"_lag_{c}")))
    return joined.drop("_rn", "_from_before", *[f"_lag_{c}" for c in carry])


def sessionize(events: DataFrame, key: str = "customer_id", time_col: str = "event_time",
               gap_seconds: int = 1800, bucket_seconds: int = BUCKET_SECONDS,
               flags: tuple[str, ...] = ()) -> DataFrame:
    """One row per session: key, session_start, session_end, events.  A
    session starts at a key's first event and wherever the gap to the
    previous event exceeds ``gap_seconds`` (an equal gap stays in).  Each
    boolean column named in ``flags`` is carried along and reported per
    session as true when any of its events has it."""
    timed = _narrow(events.select(key, time_col, *flags)
                    .withColumn("t", F.unix_micros(time_col)))
    prev = with_previous(timed, key, ["t"], ["t"], bucket_seconds)
    start = F.col("prev_t").isNull() | (F.col("t") - F.col("prev_t") > gap_seconds * 1_000_000)
    flagged = prev.withColumn("start", start.cast("int"))
    per_bucket = flagged.groupBy(key, "bucket").agg(F.sum("start").alias("starts"))
    offsets = per_bucket.withColumn(
        "offset",
        F.coalesce(F.sum("starts").over(
            Window.partitionBy(key).orderBy("bucket")
            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("starts")
    running = Window.partitionBy(key, "bucket").orderBy("t").rowsBetween(
        Window.unboundedPreceding, 0)
    numbered = (flagged.join(offsets, [key, "bucket"])
                .withColumn("session", F.col("offset") + F.sum("start").over(running)))
    return (numbered.groupBy(key, "session")
            .agg(F.min(time_col).alias("session_start"), F.max(time_col).alias("session_end"),
                 F.count(F.lit(1)).alias("events"),
                 *[F.max(F.col(f).cast("int")).cast("boolean").alias(f) for f in flags])
            .drop("session"))


def page_moves(events: DataFrame, gap_seconds: int = 1800,
               bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Weighted edges (src, dst, weight) between consecutive pages of each
    customer (ordered by event time, id, correlation id) that differ and are
    at most ``gap_seconds`` apart."""
    timed = _narrow(events.select("customer_id", "event_time", "id", "correlation_id", "page")
                    .withColumn("t", F.unix_micros("event_time")))
    prev = with_previous(timed, "customer_id", ["t", "id", "correlation_id"],
                         ["t", "page"], bucket_seconds)
    moves = prev.where(F.col("prev_page").isNotNull()
                       & (F.col("prev_page") != F.col("page"))
                       & (F.col("t") - F.col("prev_t") <= gap_seconds * 1_000_000))
    return (moves.groupBy(F.col("prev_page").alias("src"), F.col("page").alias("dst"))
            .agg(F.count(F.lit(1)).alias("weight")))


def last_touch(events: DataFrame, key: str = "customer_id", time_col: str = "event_time",
               bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Credit every order to the host that last brought its customer.

    ``events`` has ``key``, ``time_col``, the boolean ``is_order`` and ``host``,
    null where the event came from no other site.  An order takes the latest host
    at or before its time, of several at one time the first in byte order, and
    null without one.  Returns host, orders and customers (distinct)."""
    moments = _narrow(
        events.where(F.col("is_order") | F.col("host").isNotNull())
        .groupBy(key, F.unix_micros(time_col).alias("t"))
        .agg(F.min("host").alias("host"), F.count(F.when(F.col("is_order"), 1)).alias("orders"))
        .withColumn("bucket", F.floor(F.col("t") / (bucket_seconds * 1_000_000))))
    so_far = (Window.partitionBy(key, "bucket").orderBy("t")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    buckets_before = (Window.partitionBy(key).orderBy("bucket")
                      .rowsBetween(Window.unboundedPreceding, -1))
    latest = F.max_by("host", F.when(F.col("host").isNotNull(), F.col("t")))
    handed = (moments.groupBy(key, "bucket").agg(latest.alias("latest"))
              .select(key, "bucket",
                      F.last("latest", ignorenulls=True).over(buckets_before).alias("earlier")))
    credited = (moments.withColumn("host", F.last("host", ignorenulls=True).over(so_far))
                .where("orders > 0").join(handed, [key, "bucket"])
                .withColumn("host", F.coalesce("host", "earlier")))
    return credited.groupBy("host").agg(F.sum("orders").alias("orders"),
                                        F.countDistinct(key).alias("customers"))
