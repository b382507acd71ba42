"""Change-capture jobs: decode, snapshot, current state, counts and
reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.operators import cdc, cdc_history, marts, reports
from eventide.plans import common
from eventide.plans.common import open_tables

MAX_DRIFT = 10


def cdc_decode_orders(spark: SparkSession, folder: str) -> DataFrame:
    return cdc.decode_changes(open_tables(spark, folder).change_records, cdc.ORDERS)


def cdc_decode_customers(spark: SparkSession, folder: str) -> DataFrame:
    return cdc.decode_changes(open_tables(spark, folder).change_records, cdc.CUSTOMERS)


def cdc_snapshot_orders(spark: SparkSession, folder: str) -> DataFrame:
    return cdc.snapshot_as_changes(open_tables(spark, folder).source_orders, cdc.ORDERS)


def cdc_snapshot_customers(spark: SparkSession, folder: str) -> DataFrame:
    return cdc.snapshot_as_changes(open_tables(spark, folder).source_customers, cdc.CUSTOMERS)


def orders_current(spark: SparkSession, folder: str) -> DataFrame:
    return common.orders_current(open_tables(spark, folder))


def customers_current(spark: SparkSession, folder: str) -> DataFrame:
    return common.customers_current(open_tables(spark, folder))


def stg_orders(spark: SparkSession, folder: str) -> DataFrame:
    return marts.stg_orders(orders_current(spark, folder))


def stg_customers(spark: SparkSession, folder: str) -> DataFrame:
    return marts.stg_customers(customers_current(spark, folder))


def order_summary(spark: SparkSession, folder: str) -> DataFrame:
    return marts.order_summary(stg_orders(spark, folder))


def dim_customer_orders(spark: SparkSession, folder: str) -> DataFrame:
    return marts.dim_customer_orders(stg_customers(spark, folder), order_summary(spark, folder))


def cdc_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    return cdc.change_counts(open_tables(spark, folder).change_records)


def order_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return cdc.status_transitions(open_tables(spark, folder).change_records)


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the source and serving tables, in one aggregate each."""
    t = open_tables(spark, folder)
    named = {"source_orders": t.source_orders, "source_customers": t.source_customers,
             "orders_current": common.orders_current(t),
             "customers_current": common.customers_current(t),
             "events_realtime": common.events_realtime(t)}
    return count_rows(named)


def count_rows(named: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in named.items():
        part = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        out = part if out is None else out.unionByName(part)
    return out


def reconcile(pairs: dict[str, tuple[DataFrame, DataFrame]], max_delta: int = MAX_DRIFT) -> DataFrame:
    """Per pair: source and serving counts, their absolute difference and
    whether it is within the allowed drift."""
    out = None
    for name, (source, serving) in pairs.items():
        sides = (source.select(F.lit(1).alias("s"), F.lit(0).alias("v"))
                 .unionByName(serving.select(F.lit(0).alias("s"), F.lit(1).alias("v"))))
        part = sides.agg(F.lit(name).alias("table_name"),
                         F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("source_count"),
                         F.coalesce(F.sum("v"), F.lit(0)).cast("bigint").alias("serving_count"))
        out = part if out is None else out.unionByName(part)
    delta = F.abs(F.col("source_count") - F.col("serving_count"))
    return out.withColumn("delta", delta).withColumn("passed", delta <= max_delta)


def cdc_reconcile(spark: SparkSession, folder: str, max_delta: int = MAX_DRIFT) -> DataFrame:
    t = open_tables(spark, folder)
    return reconcile({"orders": (t.source_orders, common.orders_current(t)),
                      "customers": (t.source_customers, common.customers_current(t))}, max_delta)


def reconcile_passed(results: DataFrame) -> bool:
    """The run passes only when every pair passes."""
    return results.where(~F.col("passed")).limit(1).count() == 0


def cdc_capture_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Delay from source commit to the change topic, per table and hour."""
    return reports.capture_lag(open_tables(spark, folder).change_records)


def customers_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every customer, with the period it was valid."""
    t = open_tables(spark, folder)
    return cdc_history.row_versions(t.source_customers, t.change_records, cdc.CUSTOMERS)


def order_book_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and their value per status at the end of each day."""
    t = open_tables(spark, folder)
    return cdc_history.daily_book(t.source_orders, t.change_records, cdc.ORDERS)


def cdc_lost_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Changes of either table that contradict the log before them."""
    t = open_tables(spark, folder)
    return cdc_history.lost_changes(t.source_orders, t.change_records, cdc.ORDERS).unionByName(
        cdc_history.lost_changes(t.source_customers, t.change_records, cdc.CUSTOMERS))
