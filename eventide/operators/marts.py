"""Staging views and marts over the serving tables.

Aggregations run partial (map-side) before their shuffle; the customer
dimension aggregates orders per customer first and joins the summary, which
is already hash-partitioned on ``customer_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from eventide.functions import times


def stg_events(events_realtime: DataFrame) -> DataFrame:
    """Serving events with id and occurrence time, plus producer latency."""
    return (events_realtime
            .where(F.col("event_id").isNotNull() & F.col("occurred_at").isNotNull())
            .withColumn("producer_latency_ms",
                        times.millis_between(F.col("occurred_at"), F.col("ingested_at"))))


def stg_orders(orders_current: DataFrame) -> DataFrame:
    return orders_current.select(F.col("id").alias("order_id"), "customer_id",
                                 F.col("status").alias("order_status"), "amount")


def stg_customers(customers_current: DataFrame) -> DataFrame:
    return customers_current.select(F.col("id").alias("customer_id"), "email", "full_name",
                                    F.col("status").alias("customer_status"))


def fct_event_hourly(stg: DataFrame) -> DataFrame:
    """Per hour, producer and event type: count, mean latency, last ingest."""
    return (stg.groupBy(times.hour_of_wall_clock(F.col("occurred_at")).alias("event_hour"),
                        "producer", "event_type")
            .agg(F.count(F.lit(1)).alias("event_count"),
                 F.avg("producer_latency_ms").alias("avg_producer_latency_ms"),
                 F.max("ingested_at").alias("last_ingested_at")))


def order_summary(stg_orders_df: DataFrame) -> DataFrame:
    """Per customer id: order count, summed amount, highest order id."""
    return (stg_orders_df.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.sum("amount").cast("decimal(22,2)").alias("lifetime_value"),
                 F.max("order_id").alias("latest_order_id")))


def dim_customer_orders(stg_customers_df: DataFrame, summary: DataFrame) -> DataFrame:
    """Current customers with their order summary; no orders gives 0, 0.00
    and a null latest id. Orders of customers not current drop out."""
    return (stg_customers_df.join(summary, "customer_id", "left")
            .select("customer_id", "email", "full_name", "customer_status",
                    F.coalesce("order_count", F.lit(0).cast("bigint")).alias("order_count"),
                    F.coalesce("lifetime_value", F.lit(0).cast("decimal(22,2)"))
                    .alias("lifetime_value"),
                    "latest_order_id"))


def events_by_producer(events_realtime: DataFrame, since=None) -> DataFrame:
    """Event count per producer, optionally only events since an instant."""
    df = events_realtime
    if since is not None:
        df = df.where(F.col("occurred_at") >= F.lit(since).cast("timestamp_ntz"))
    return df.groupBy("producer").agg(F.count(F.lit(1)).alias("event_count"))


def producer_latency_quantiles(stg: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p95/p99 latency per hour and producer.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches across the shuffle, so no group is ever gathered in one place;
    its rank error is at most n / accuracy.
    """
    q = F.percentile_approx("producer_latency_ms", [0.5, 0.95, 0.99], accuracy)
    return (stg.where(F.col("producer_latency_ms").isNotNull())
            .groupBy(times.hour_of_wall_clock(F.col("occurred_at")).alias("event_hour"),
                     "producer")
            .agg(F.count(F.lit(1)).alias("samples"), q.alias("q"))
            .select("event_hour", "producer", "samples",
                    F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                    F.col("q")[2].alias("p99")))
