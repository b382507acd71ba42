"""Change application, marts and the keyed table's batch laws."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from eventide.operators import cdc, marts
from eventide.schemas import TOPIC_RECORD

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _order(i, status="created", amount="10.00", customer=1):
    return {"id": i, "customer_id": customer, "status": status, "amount": amount,
            "created_at": 0, "updated_at": 0}


def _changes(spark, ops):
    """ops: list of (offset, op, row); made-up change messages."""
    rows = []
    for off, op, row in ops:
        env = {"before": row if op in ("u", "d") else None,
               "after": row if op != "d" else None, "op": op, "ts_ms": 1}
        rows.append((cdc.ORDERS_TOPIC, 0, off, json.dumps({"id": row["id"]}), json.dumps(env), T0))
    return spark.createDataFrame(rows, TOPIC_RECORD)


def test_insert_update_delete_cases(spark):
    log = _changes(spark, [
        (1, "c", _order(1)), (2, "u", _order(1, "paid")), (3, "d", _order(1, "paid")),
        (4, "c", _order(2)), (5, "d", _order(2)), (6, "c", _order(2, "shipped")),
        (7, "d", _order(3)),
        (8, "c", _order(4)), (9, "c", _order(4)),
    ])
    state = cdc.apply_changes(cdc.decode_changes(log, cdc.ORDERS), cdc.ORDERS).collect()
    got = {r.id: r.status for r in state}
    assert got == {2: "shipped", 4: "created"}
    assert {r.id: r.amount for r in state}[2] == Decimal("10.00")


def test_snapshot_comes_first(spark):
    snap = spark.createDataFrame([(5, 1, "created", Decimal("1.00"))],
                                 "id bigint, customer_id bigint, status string, amount decimal(12,2)")
    log = _changes(spark, [(0, "u", _order(5, "paid"))])
    changes = cdc.snapshot_as_changes(snap, cdc.ORDERS).unionByName(cdc.decode_changes(log, cdc.ORDERS))
    assert cdc.apply_changes(changes, cdc.ORDERS).first().status == "paid"


def test_dimension_cases(spark):
    customers = spark.createDataFrame([(1, "a@x", "A", "active"), (2, "b@x", "B", "trial")],
                                      "id bigint, email string, full_name string, status string")
    orders = spark.createDataFrame([(1, 1, "paid", Decimal("10.00")), (2, 1, "cancelled", Decimal("5.00")),
                                    (3, 9, "paid", Decimal("1.00"))],
                                   "id bigint, customer_id bigint, status string, amount decimal(12,2)")
    dim = {r.customer_id: r for r in marts.dim_customer_orders(
        marts.stg_customers(customers), marts.order_summary(marts.stg_orders(orders))).collect()}
    assert (dim[1].order_count, dim[1].lifetime_value, dim[1].latest_order_id) == (2, Decimal("15.00"), 2)
    assert (dim[2].order_count, dim[2].lifetime_value, dim[2].latest_order_id) == (0, Decimal("0.00"), None)
    assert set(dim) == {1, 2}


def _serving(spark, events_rows):
    ev = spark.createDataFrame(events_rows, (
        "event_id string, event_type string, event_version int, producer string, "
        "occurred_at timestamp_ntz, ingested_at timestamp_ntz, correlation_id string, "
        "partition_key string, payload_json string, source_topic string, kafka_partition int, "
        "kafka_offset bigint"))
    orders = spark.createDataFrame([(1, 1, "paid", Decimal("2.00"))],
                                   "id bigint, customer_id bigint, status string, amount decimal(12,2)")
    customers = spark.createDataFrame([(1, "a@x", "A", "active")],
                                      "id bigint, email string, full_name string, status string")
    return {"events_realtime": ev, "orders_current": orders, "customers_current": customers}


def _event(i, occurred, ingested, producer="php-generator"):
    return (f"e{i}", "t", 1, producer, occurred, ingested, "c", "1", "{}", "app.php.events.v1", 0, i)


def test_refresh_runs_scan_when_all_tests_pass(spark):
    from eventide.plans.marts import refresh_marts
    t = dt.datetime(2026, 3, 9, 0, 1)
    report = {r.name: r.status for r in refresh_marts(
        spark, _serving(spark, [_event(1, t, t), _event(2, t, t)]), "2026-03-09T00:05:00Z").collect()}
    assert len(report) == 33
    assert set(report.values()) == {"pass"}


def test_refresh_skips_downstream_of_a_failure(spark):
    from eventide.plans.marts import refresh_marts
    t = dt.datetime(2026, 3, 9, 0, 1)
    report = {r.name: r.status for r in refresh_marts(
        spark, _serving(spark, [_event(1, t, None), _event(2, t, t, "unknown")]),
        "2026-03-09T00:05:00Z").collect()}
    assert report["not_null(stg_events.producer_latency_ms)"] == "fail"
    assert report["accepted_values(stg_events.producer)"] == "fail"
    assert report["not_null(fct_event_hourly.event_hour)"] == "skipped"
    assert report["unique(dim_customer_orders.email)"] == "pass"
    assert {s for n, s in report.items() if ": " in n} == {"skipped"}
