"""Sessions, sales drift and recovered events against plain versions, on made-up rows."""

import datetime as dt
import json
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import event, records
from eventide.functions import times
from eventide.operators import cdc, cdc_history, checkouts, events, recovery, reports, sessions

START = dt.datetime(2026, 3, 2, 23, 0)


def written(at):
    return at.isoformat(timespec="milliseconds") + "Z"


def test_sessions_over_slices(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng, values, own = random.Random(2), [], defaultdict(list)
    for n in range(600):
        user = rng.choice(["a", "a", "a", "A", "b", None])
        at = START + dt.timedelta(minutes=10 * rng.randrange(2000))
        payload = {"user_id": user} | ({"action": rng.choice(["view", "login"])} if rng.random() < .8 else {})
        values.append(event(n, occurred_at=written(at), payload=payload))
        if user:
            own[user].append((at, values[-1]["event_id"], payload.get("action")))
    values += [event(700, event_type="User.activity"), event(701, payload={}), values[5]]
    rng.shuffle(values)
    want = set()
    for user, steps in own.items():
        runs = []
        for step in sorted(steps, key=lambda s: s[:2]):
            if not runs or step[0] - runs[-1][-1][0] >= dt.timedelta(minutes=30):
                runs.append([])
            runs[-1].append(step)
        want |= {(user, r[0][0], r[-1][0], len(r), tuple(s[2] for s in r)) for r in runs}
    try:
        got = sessions.user_sessions(events.last_writes(records(spark, values))).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(got) == len(want)
    assert {(*r[:4], tuple(r.actions)) for r in got} == want


def test_drift_between_checkouts_and_orders(spark):
    sale = lambda n, customer, amount: event(n, event_type="order.checkout", occurred_at=written(START),
                                             payload={"customer_id": customer, "amount": amount})
    sales = records(spark, [sale(1, "1", "5.00"), sale(2, "1", "2.50"), sale(3, "x", "1"), sale(4, "2", "?"), sale(4, "2", "?")])
    ms = int(START.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    order = lambda i, customer, op="c", hours=0: json.dumps({
        "op": op, "after": {"id": i, "customer_id": customer, "status": "created", "amount": "7.50"},
        "source": {"ts_ms": ms + 3_600_000 * hours}})
    log = records(spark, [order(1, 1), order(1, 1), order(2, 3, hours=1), order(3, None), order(1, 1, "u")],
                  topic=cdc.ORDERS_TOPIC)
    changes = cdc_history.distinct_changes(cdc_history.timed_changes(log, cdc.ORDERS))
    rows = checkouts.daily_drift(checkouts.checkouts(events.last_writes(sales)), changes).collect()
    money = lambda *texts: tuple(map(Decimal, texts))
    first, second = START.date(), START.date() + dt.timedelta(days=1)
    assert {(r.day, r.customer_id): (r.checkouts, r.orders, r.checkout_amount, r.order_amount, r.amount_delta)
            for r in rows} == {
        (first, 1): (2, 1, *money("7.50", "7.50", "0.00")), (first, 2): (1, 0, *money("0.00", "0.00", "0.00")),
        (second, 3): (0, 1, *money("0.00", "7.50", "-7.50")), (first, None): (1, 1, *money("1.00", "7.50", "-6.50"))}
    assert len(rows) == 4


@pytest.mark.parametrize("text, instant", [
    ("2026-03-02T01:30:00+02:00", "2026-03-01 23:30:00"), ("2026-03-02t01:30:00.98765z", "2026-03-02 01:30:00.987"),
    ("2026-12-31T23:59:60Z", "2027-01-01 00:00:00"), ("2026-03-02T01:30:59.5-23:59", "2026-03-03 01:29:59.5"),
    ("1969-12-31T23:59:59.9999-00:00", "1969-12-31 23:59:59.999"), ("2026-02-30T00:00:00Z", None), ("soon", None)])
def test_any_form_of_time(spark, text, instant):
    row = spark.createDataFrame([(text,)], "t string").select(
        times.parse_rfc3339_millis(F.col("t")).cast("timestamp_ntz").alias("t")).first()
    assert row.t == (instant and dt.datetime.fromisoformat(instant))


def test_dropped_events_are_recovered(spark):
    other = "2026-03-02T14:00:00+02:00"
    values = [event(1), event(1, occurred_at=other), event(2, occurred_at=other, partition_key="old"),
              event(2, occurred_at=other, ingested_at=other), event(3, occurred_at=other, producer="?"), "junk", None,
              event(4, occurred_at="never"), event(5, occurred_at=other)]
    rows = records(spark, values)
    serving = events.events_realtime(rows)
    found = recovery.dropped_events(rows, serving)
    assert found.columns == serving.columns
    got = {r.event_id[-1]: r for r in found.collect()}
    assert sorted(got) == ["2", "5"] and got["2"].kafka_offset == 4 and got["2"].partition_key == "7"
    assert got["2"].occurred_at == got["2"].ingested_at == dt.datetime(2026, 3, 2, 12)


def test_reports_skip_changes_followed_by_other_text(spark):
    change = json.dumps({"op": "u", "ts_ms": 0, "before": {"id": 1, "status": "a"}, "after": {"id": 1, "status": "b"}})
    log = records(spark, [change, change + " junk"], topic=cdc.ORDERS_TOPIC)
    assert {r.op: r.changes for r in cdc.change_counts(log).collect()} == {"u": 1, "invalid": 1}
    assert [r.transitions for r in cdc.status_transitions(log).collect()] == [1]
    assert [r.changes for r in reports.capture_lag(log).collect()] == [1]
