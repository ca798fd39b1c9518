"""Queries over the enriched ("latest") topic dump.  Each takes
``(spark, folder)`` and returns a DataFrame.

Unless a query says otherwise, each distinct message value counts once, so
the copies the enrichment job re-emitted after a restart drop out, and each
value is decoded with the catalog schema its frame names and shown under the
newest enriched schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow import schemas as S
from clickflow.functions import eventtime, text
from clickflow.operators import decode as D
from clickflow.operators import graphs, heavy_hitters, reports, sessions, uniques
from clickflow.session import work_dir
from clickflow.sources.catalog import Resolved
from clickflow.sources.tables import read_catalog, read_topic

VIEW_COLUMNS = ["partition", "offset", "id", "type", "user_agent", "ip", "customer_id",
                "timestamp", "page", "query", "product", "referrer", "position",
                "session_id", "correlation_id", "meta_timestamp", "meta_schema_id"]


def latest(spark: SparkSession, folder: str, distinct: str = "value") -> DataFrame:
    """Decoded enriched events (see ``decode.latest_events``)."""
    resolved = Resolved(read_catalog(spark, folder), S.LATEST_SUBJECT)
    return D.latest_events(read_topic(spark, folder, "latest_messages"), resolved,
                           distinct=distinct)


def latest_events_view(spark: SparkSession, folder: str, name: str = "latest_events") -> DataFrame:
    """A typed view of the enriched topic with every field of its newest
    registered schema, registered under ``name`` (re-declaring replaces it)."""
    view = latest(spark, folder, distinct="offset").select(*VIEW_COLUMNS)
    spark.catalog.dropTempView(name)
    view.createOrReplaceTempView(name)
    return spark.table(name)


def latest_events_subset(spark: SparkSession, folder: str,
                         name: str = "latest_events_subset") -> DataFrame:
    """A narrow view of the enriched topic: customer id and event time text."""
    view = latest(spark, folder, distinct="offset").select(
        "partition", "offset", "customer_id", "timestamp")
    view.createOrReplaceTempView(name)
    return spark.table(name)


def daily_unique_users(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct known customers per event day over the enriched topic
    (exact, batch)."""
    return uniques.daily_unique_users(latest(spark, folder))


def daily_unique_users_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct known customers per event day, estimated in fixed memory per
    day."""
    return uniques.daily_unique_users_approx(latest(spark, folder))


def rolling_7d_unique_users(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct known customers over the trailing seven event days (and on the
    day alone), for each calendar day with events."""
    return uniques.rolling_unique_users(latest(spark, folder))


def top_customers_by_events(spark: SparkSession, folder: str) -> DataFrame:
    """The ten customers with the most events and their share of all events, to
    expose hot keys."""
    return reports.top_customers(latest(spark, folder))


def customer_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions of known customers split by more than 30 minutes of
    inactivity."""
    events = (latest(spark, folder).where(F.col("customer_id").isNotNull())
              .withColumn("event_time", eventtime.event_time(F.col("timestamp")))
              .where(F.col("event_time").isNotNull()))
    return sessions.sessionize(events)


def hourly_events_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Events per UTC event hour and normalised event type."""
    return reports.hourly_events_by_type(latest(spark, folder))


def top_pages_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most viewed pages of each event day."""
    return reports.top_pages_daily(latest(spark, folder))


def top_search_terms(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most frequent normalised search terms of each event day."""
    return reports.top_search_terms(latest(spark, folder))


def position_click_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Product clicks by list position, with their share and distinct products."""
    return reports.position_click_counts(latest(spark, folder))


def conversion_funnel_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per event day, known customers who viewed, added to cart, ordered, and
    viewed and ordered."""
    return reports.conversion_funnel_daily(latest(spark, folder))


def retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Known customers grouped by first active day, with how many are active on
    each later day."""
    return reports.retention_cohorts(latest(spark, folder))


def customer_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Events, distinct event types and distinct requests per known customer and
    event day."""
    return reports.customer_daily_activity(latest(spark, folder))


def synthetic_traffic_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of events per event day sent by crawlers and monitors, judged by
    user agent."""
    return reports.synthetic_traffic_share(latest(spark, folder))


def distinct_ips_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct client addresses and user agents per known customer, to spot
    shared or automated accounts."""
    return reports.distinct_ips_per_customer(latest(spark, folder))


def event_type_variants(spark: SparkSession, folder: str) -> DataFrame:
    """How event type spellings collapse after normalisation, with event counts."""
    return reports.event_type_variants(latest(spark, folder))


def timestamp_format_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Event timestamp texts classified by shape, to size parsing problems."""
    return reports.timestamp_format_audit(latest(spark, folder))


def referrer_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Events and distinct customers per referring host and event day."""
    return reports.referrer_domains(latest(spark, folder))


def high_rate_customers(spark: SparkSession, folder: str, limit: int = 20) -> DataFrame:
    """Known customers with more than ``limit`` events in one UTC event hour."""
    return reports.high_rate_customers(latest(spark, folder), limit)


def request_identity_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Anonymous events given the one customer id the rest of their request
    carries, if any."""
    return reports.request_identity_fill(latest(spark, folder))


def enrichment_lag_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Raw-to-enriched delay per UTC day of the enriched message; each
    (partition, offset) counts once."""
    return reports.enrichment_lag_daily(latest(spark, folder, distinct="offset"))


def dedup_latest_events(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct value, from its first (partition, offset)."""
    msgs = read_topic(spark, folder, "latest_messages")
    first = F.min(F.struct("partition", "offset", "timestamp"))
    return (msgs.groupBy("value").agg(first.alias("f"))
            .select("f.partition", "f.offset", "f.timestamp", "value"))


def top_products_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Heavy-hitter products among clicks and cart adds, in bounded memory."""
    events = reports.normalized_type(latest(spark, folder))
    kept = events.where(F.col("event_type").isin("product_click", "add_to_cart")
                        & F.col("product").isNotNull())
    return heavy_hitters.heavy_hitters(kept, "product", support=0.01, error=0.001)


def monthly_unique_users_sketch(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct known customers per month and overall, merged from per-day
    HyperLogLog sketches that are persisted (one row per day) first."""
    sketches = uniques.daily_sketches(latest(spark, folder))
    path = work_dir(spark, "daily_sketches")
    sketches.write.mode("overwrite").parquet(path)
    return uniques.merge_sketches(spark.read.parquet(path))


def page_transition_rank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of pages over the graph of customers' consecutive page
    moves."""
    events = (latest(spark, folder)
              .where(F.col("customer_id").isNotNull() & F.col("page").isNotNull())
              .withColumn("event_time", eventtime.event_time(F.col("timestamp")))
              .where(F.col("event_time").isNotNull()))
    return graphs.pagerank(sessions.page_moves(events))


def customer_ip_components(spark: SparkSession, folder: str) -> DataFrame:
    """Known customers grouped into components linked by shared addresses."""
    events = latest(spark, folder).where(F.col("customer_id").isNotNull())
    address = F.trim(F.col("ip"), F.lit(" \t\n\r\f\u000b"))
    links = (events.select("customer_id", address.alias("address"))
             .where((F.col("address") != "") & (F.lower("address") != "unknown")))
    comps = graphs.connected_components(links)
    customers = events.select("customer_id").distinct()
    return (customers.join(comps, "customer_id", "left")
            .select("customer_id",
                    F.coalesce("component", "customer_id").alias("component"),
                    F.coalesce("size", F.lit(1)).cast("long").alias("size")))


# Reference SQL (DuckDB, over views named after the tables) stating what
# dedup_latest_events returns.
DEDUP_LATEST_EVENTS_SQL = """
SELECT partition, "offset", timezone('UTC', timestamp) AS timestamp, value
FROM (SELECT *, row_number() OVER (PARTITION BY value ORDER BY partition, "offset") AS rn
      FROM latest_messages)
WHERE rn = 1
"""


def session_conversion_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day of session start: sessions of known customers (30-minute
    inactivity gap), how many contain a placed order, and that share."""
    events = (reports.normalized_type(latest(spark, folder))
              .where(F.col("customer_id").isNotNull())
              .withColumn("event_time", eventtime.event_time(F.col("timestamp")))
              .where(F.col("event_time").isNotNull())
              .withColumn("ordered", F.col("event_type") == "placed_order"))
    found = sessions.sessionize(events, flags=("ordered",))
    return (found.groupBy(F.to_date("session_start").alias("day"))
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.count(F.when(F.col("ordered"), 1)).alias("converting"))
            .withColumn("conversion", F.col("converting") / F.col("sessions")))


def order_referrer_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Orders of known customers by the site that last brought the customer to
    the shop."""
    events = latest(spark, folder).where(F.col("customer_id").isNotNull()).select(
        "customer_id", eventtime.event_time(F.col("timestamp")).alias("event_time"),
        F.coalesce(text.event_type(F.col("type")) == "placed_order", F.lit(False))
        .alias("is_order"), text.referrer_host(F.col("referrer")).alias("host"))
    return sessions.last_touch(events.where(F.col("event_time").isNotNull()))
