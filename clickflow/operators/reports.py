"""Reports over decoded clickstream events.

Every report is a declarative aggregation.  Counts per key use Spark's
partial (map-side) aggregation, so a hot key - the monitoring account, a busy
day, a popular page - is collapsed inside each task before the shuffle.
Top-k per group uses a ranking window with a ``<= k`` filter, which Spark
turns into a per-task group limit ahead of the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions import eventtime, text
from clickflow.operators.uniques import calendar_days


def normalized_type(events: DataFrame) -> DataFrame:
    return events.withColumn("event_type", text.event_type(F.col("type")))


def top_per_group(counts: DataFrame, group: str, order, k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order`` (a list of sort
    columns), numbered 1..k."""
    w = Window.partitionBy(group).orderBy(*order)
    return (counts.withColumn(rank, F.row_number().over(w))
            .where(F.col(rank) <= k).withColumn(rank, F.col(rank).cast("int")))


def top_customers(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with most events and their share of all events
    (anonymous ones included in the total)."""
    per_customer = events.groupBy("customer_id").agg(F.count(F.lit(1)).alias("events"))
    total = per_customer.select(F.sum("events")).scalar()
    counts = per_customer.where(F.col("customer_id").isNotNull())
    top = counts.orderBy(F.col("events").desc(), F.col("customer_id").asc()).limit(k)
    w = Window.orderBy(F.col("events").desc(), F.col("customer_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "customer_id",
                      "events", (F.col("events") / total).alias("share"))


def hourly_events_by_type(events: DataFrame) -> DataFrame:
    """Events per UTC event hour and normalised type; events without an
    event time are left out."""
    timed = events.withColumn("event_time", eventtime.event_time(F.col("timestamp")))
    return (normalized_type(timed).where(F.col("event_time").isNotNull())
            .groupBy(F.date_trunc("hour", "event_time").alias("hour"), "event_type")
            .agg(F.count(F.lit(1)).alias("events")))


def top_pages_daily(events: DataFrame, k: int = 10) -> DataFrame:
    views = (normalized_type(events)
             .where((F.col("event_type") == "page_view") & F.col("page").isNotNull())
             .groupBy(eventtime.day_key(F.col("timestamp")).alias("day"), "page")
             .agg(F.count(F.lit(1)).alias("views")))
    top = top_per_group(views, "day", [F.col("views").desc(), F.col("page").asc()], k)
    return top.select("day", "rank", "page", "views")


def top_search_terms(events: DataFrame, k: int = 20) -> DataFrame:
    terms = (events.where(F.col("query").isNotNull())
             .select(eventtime.day_key(F.col("timestamp")).alias("day"),
                     text.search_term(F.col("query")).alias("term"))
             .where(F.col("term").isNotNull())
             .groupBy("day", "term").agg(F.count(F.lit(1)).alias("searches")))
    top = top_per_group(terms, "day", [F.col("searches").desc(), F.col("term").asc()], k)
    return top.select("day", "rank", "term", "searches")


def position_click_counts(events: DataFrame) -> DataFrame:
    clicks = (normalized_type(events)
              .where((F.col("event_type") == "product_click") & F.col("position").isNotNull()))
    per_position = (clicks.groupBy("position")
                    .agg(F.count(F.lit(1)).alias("clicks"),
                         F.countDistinct("product").alias("distinct_products")))
    total = per_position.select(F.sum("clicks")).scalar()
    return per_position.select("position", "clicks", (F.col("clicks") / total).alias("share"),
                               "distinct_products")


def conversion_funnel_daily(events: DataFrame) -> DataFrame:
    """Per day: distinct known customers who viewed, added to cart, ordered,
    and who both viewed and ordered."""
    t = F.col("event_type")
    per_customer = (normalized_type(events).where(F.col("customer_id").isNotNull())
                    .groupBy(eventtime.day_key(F.col("timestamp")).alias("day"), "customer_id")
                    .agg(F.max((t == "page_view").cast("int")).alias("v"),
                         F.max((t == "add_to_cart").cast("int")).alias("c"),
                         F.max((t == "placed_order").cast("int")).alias("b")))
    return per_customer.groupBy("day").agg(
        F.sum("v").cast("long").alias("viewers"), F.sum("c").cast("long").alias("carters"),
        F.sum("b").cast("long").alias("buyers"),
        F.sum(F.col("v") * F.col("b")).cast("long").alias("view_to_buy"))


def retention_cohorts(events: DataFrame) -> DataFrame:
    """Customers grouped by first active day; for each later day offset, how
    many of them are active."""
    pairs = calendar_days(events).select("customer_id", "day").distinct()
    cohorts = pairs.groupBy("customer_id").agg(F.min("day").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (pairs.join(cohorts, "customer_id")
              .groupBy("cohort", F.datediff("day", "cohort").cast("int").alias("n"))
              .agg(F.count(F.lit(1)).alias("active")))
    return active.join(sizes, "cohort").select("cohort", "n", "active", "cohort_size")


def customer_daily_activity(events: DataFrame) -> DataFrame:
    return (normalized_type(events).where(F.col("customer_id").isNotNull())
            .groupBy("customer_id", eventtime.day_key(F.col("timestamp")).alias("day"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.countDistinct("event_type").alias("types"),
                 F.countDistinct("correlation_id").alias("requests")))


def synthetic_traffic_share(events: DataFrame) -> DataFrame:
    synthetic = text.is_synthetic_agent(F.col("user_agent"))
    return (events.groupBy(eventtime.day_key(F.col("timestamp")).alias("day"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count(F.when(synthetic, 1)).alias("synthetic"))
            .withColumn("share", F.col("synthetic") / F.col("events")))


def distinct_ips_per_customer(events: DataFrame) -> DataFrame:
    address = F.trim(F.col("ip"), F.lit(" \t\n\r\f\u000b"))
    return (events.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.countDistinct(F.when(address != "", address)).alias("addresses"),
                 F.countDistinct("user_agent").alias("agents")))


def event_type_variants(events: DataFrame) -> DataFrame:
    return (normalized_type(events).groupBy("event_type")
            .agg(F.count(F.lit(1)).alias("events"), F.countDistinct("type").alias("spellings")))


# Shape families of timestamp text, tried in this order; d is an ASCII digit.
TIMESTAMP_FAMILIES = [
    ("iso_micro", r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}\z"),
    ("iso_offset", r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?[+-]\d{2}:\d{2}\z"),
    ("iso_z", r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z\z"),
    ("iso_seconds", r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\z"),
    ("space", r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"),
    ("date", r"^\d{4}-\d{2}-\d{2}\z"),
    ("digits", r"^\d+\z"),
]


def timestamp_family(ts):
    family = F.lit("other")
    for name, pattern in reversed(TIMESTAMP_FAMILIES):
        family = F.when(ts.rlike(pattern.replace(r"\d", "[0-9]")), F.lit(name)).otherwise(family)
    return F.when(ts.isNotNull(), family).otherwise(F.lit("other"))


def timestamp_format_audit(events: DataFrame) -> DataFrame:
    return (events.groupBy(timestamp_family(F.col("timestamp")).alias("family"))
            .agg(F.count(F.lit(1)).alias("events")))


def referrer_domains(events: DataFrame) -> DataFrame:
    host = text.referrer_host(F.col("referrer"))
    return (events.select(eventtime.day_key(F.col("timestamp")).alias("day"),
                          host.alias("host"), "customer_id")
            .where(F.col("host").isNotNull())
            .groupBy("day", "host")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.countDistinct("customer_id").alias("customers")))


def high_rate_customers(events: DataFrame, limit: int = 20) -> DataFrame:
    timed = (events.where(F.col("customer_id").isNotNull())
             .withColumn("event_time", eventtime.event_time(F.col("timestamp")))
             .where(F.col("event_time").isNotNull()))
    return (timed.groupBy("customer_id", F.date_trunc("hour", "event_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("events"))
            .where(F.col("events") > limit))


def request_identity_fill(events: DataFrame) -> DataFrame:
    """Anonymous events get the customer id that the other events of the same
    request carry, when exactly one distinct id exists."""
    per_request = (events.groupBy("correlation_id")
                   .agg(F.countDistinct("customer_id").alias("n"),
                        F.min("customer_id").alias("only")))
    anonymous = (events.where(F.col("customer_id").isNull())
                 .select("correlation_id", "id").distinct())
    return (anonymous.join(per_request, "correlation_id", "left")
            .select("correlation_id", "id",
                    F.when(F.col("n") == 1, F.col("only")).alias("customer_id")))


def enrichment_lag_daily(events: DataFrame) -> DataFrame:
    """Time from the raw message (metadata.timestamp) to its enriched copy
    (message time), per UTC day of the enriched message."""
    shape = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
    raw_time = F.when(F.col("meta_timestamp").rlike(shape),
                      eventtime.event_time(F.col("meta_timestamp")))
    lag = (F.unix_micros("message_time") - F.unix_micros(raw_time)) / 1000.0
    return (events.withColumn("lag", lag)
            .groupBy(F.to_date("message_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.max("lag").alias("max_lag_ms"), F.avg("lag").alias("mean_lag_ms")))
