"""Inputs shared by the jobs: raw tables and the serving tables derived
from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators import cdc, events, marts
from eventide.session import pin_utc
from eventide.sources.tables import Tables

DEFAULT_NOW = "2026-03-09T00:05:00Z"
DEFAULT_AT = "2026-03-09T00:00:00Z"


def open_tables(spark: SparkSession, folder: str) -> Tables:
    pin_utc(spark)
    return Tables(spark, folder)


def events_realtime(t: Tables) -> DataFrame:
    return events.events_realtime(t.topic_records)


def history_rows(t: Tables) -> DataFrame:
    return events.history_rows(t.topic_records)


def order_changes(t: Tables) -> DataFrame:
    return (cdc.snapshot_as_changes(t.source_orders, cdc.ORDERS)
            .unionByName(cdc.decode_changes(t.change_records, cdc.ORDERS)))


def customer_changes(t: Tables) -> DataFrame:
    return (cdc.snapshot_as_changes(t.source_customers, cdc.CUSTOMERS)
            .unionByName(cdc.decode_changes(t.change_records, cdc.CUSTOMERS)))


def orders_current(t: Tables) -> DataFrame:
    return cdc.apply_changes(order_changes(t), cdc.ORDERS)


def customers_current(t: Tables) -> DataFrame:
    return cdc.apply_changes(customer_changes(t), cdc.CUSTOMERS)


def serving_tables(t: Tables) -> dict[str, DataFrame]:
    return {"events_realtime": events_realtime(t), "orders_current": orders_current(t),
            "customers_current": customers_current(t)}


def models(t: Tables, serving: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Serving tables plus the five models built on them."""
    s = dict(serving or serving_tables(t))
    s["stg_events"] = marts.stg_events(s["events_realtime"])
    s["stg_orders"] = marts.stg_orders(s["orders_current"])
    s["stg_customers"] = marts.stg_customers(s["customers_current"])
    s["fct_event_hourly"] = marts.fct_event_hourly(s["stg_events"])
    s["dim_customer_orders"] = marts.dim_customer_orders(
        s["stg_customers"], marts.order_summary(s["stg_orders"]))
    return s


def register_views(spark: SparkSession, folder: str) -> list[str]:
    """Expose the serving tables and the five models as temporary views, so
    they can be queried with ``spark.sql`` under their usual names."""
    views = models(open_tables(spark, folder))
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return sorted(views)
