"""Checks, tests, reconciliation and monitoring queries on small inputs."""

from __future__ import annotations

import datetime as dt

import pytest

from eventide.operators import metrics, quality
from eventide.plans.cdc import reconcile

UTC = dt.timezone.utc


def test_duplicate_count_counts_values(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), ("b",), (None,), (None,)], "v string")
    assert quality.duplicate_count(df, "v").first()[0] == 1


def test_freshness_boundary(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 9, 0, 0),)], "occurred_at timestamp_ntz")
    assert quality.freshness(df, "occurred_at", "2026-03-09T00:15:00Z").first().passed is False
    assert quality.freshness(df, "occurred_at", "2026-03-09T00:14:59.999Z").first().passed is True
    empty = df.where("false")
    r = quality.freshness(empty, "occurred_at", "2026-03-09T00:15:00Z").first()
    assert r.newest is None and r.age_seconds is None and r.passed is False


def test_scan_passes_and_fails(spark):
    good_events = spark.createDataFrame(
        [("e1", dt.datetime(2026, 3, 9, 0, 1), "php-generator")],
        "event_id string, occurred_at timestamp_ntz, producer string")
    bad_events = spark.createDataFrame(
        [("e1", dt.datetime(2026, 3, 8), "unknown"), ("e1", None, None)],
        "event_id string, occurred_at timestamp_ntz, producer string")
    orders = spark.createDataFrame([(1, "paid", 1.0)], "id bigint, status string, amount double")
    customers = spark.createDataFrame([(1, "a@x", "active")], "id bigint, email string, status string")
    now = "2026-03-09T00:05:00Z"
    good = quality.scan({"events_realtime": good_events, "orders_current": orders,
                         "customers_current": customers}, now)
    assert {r.outcome for r in good.collect()} == {"pass"} and good.count() == 16
    bad = {(r.table_name, r.check_name): r.outcome for r in quality.scan(
        {"events_realtime": bad_events, "orders_current": orders, "customers_current": customers},
        now).collect()}
    assert bad[("events_realtime", "duplicate_count(event_id) = 0")] == "fail"
    assert bad[("events_realtime", "missing_count(occurred_at) = 0")] == "fail"
    assert bad[("events_realtime", "freshness(occurred_at) < 15m")] == "fail"
    assert bad[("events_realtime", "invalid_count(producer) = 0")] == "fail"
    assert bad[("orders_current", "row_count > 0")] == "pass"


@pytest.mark.parametrize("extra,passed", [(10, True), (11, False)])
def test_reconcile_drift(spark, extra, passed):
    src = spark.range(100)
    dst = spark.range(100 + extra)
    r = reconcile({"orders": (src, dst)}).first()
    assert (r.delta, r.passed) == (extra, passed)


def _samples(spark, rows):
    return spark.createDataFrame(rows, "metric string, labels map<string,string>, ts timestamp, value double")


def test_counter_rate_with_reset(spark):
    t0 = dt.datetime(2026, 3, 9, 0, 0, 0, tzinfo=UTC)
    lab = {"topic": "a", "partition": "0"}
    rows = [("kafka_topic_partition_current_offset", lab, t0 + dt.timedelta(seconds=s), v)
            for s, v in [(0, 10.0), (15, 40.0), (30, 20.0)]]
    rows.append(("kafka_topic_partition_current_offset", {"partition": "0", "topic": "a"},
                 t0 + dt.timedelta(seconds=30), 5.0))  # same series, keys in another order
    out = {r.ts.replace(tzinfo=None): r.records_per_second
           for r in metrics.counter_rate(_samples(spark, rows)).collect()}
    assert out[dt.datetime(2026, 3, 9, 0, 1)] == pytest.approx(50 / 30)


def test_healthy_targets_lookback(spark):
    at = dt.datetime(2026, 3, 9, tzinfo=UTC)
    rows = [("up", {"job": "a", "instance": "1"}, at - dt.timedelta(seconds=10), 1.0),
            ("up", {"job": "a", "instance": "1"}, at - dt.timedelta(seconds=40), 0.0),
            ("up", {"job": "a", "instance": "2"}, at - dt.timedelta(seconds=10), float("nan")),
            ("up", {"job": "a", "instance": "2"}, at - dt.timedelta(seconds=20), 1.0),
            ("up", {"job": "b", "instance": "3"}, at - dt.timedelta(minutes=5), 1.0)]
    r = metrics.healthy_targets(_samples(spark, rows), "2026-03-09T00:00:00Z").first()
    assert (r.healthy, r.series_seen) == (2.0, 2)
