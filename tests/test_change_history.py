"""Versions, daily order books and lost changes against plain walks through
made-up change logs whose clocks run backwards now and then."""

import datetime as dt
import json
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from eventide.operators import cdc, cdc_history, checkouts
from eventide.operators.sequences import carried, in_slices
from eventide.schemas import TOPIC_RECORD

DAY0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


@pytest.fixture
def many_slices(spark):
    """Small slices, so that keys reach over several of them."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield spark
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def order_log(rng, ids=6, changes=400):
    """A snapshot and a log of orders; id 1 has half of all changes."""
    source = [(i, i % 3, "created", Decimal(i), DAY0) for i in range(1, 4)]
    log, at = [], DAY0
    image = lambda i, status, amount: {"id": i, "customer_id": i % 3, "status": status, "amount": amount}
    for offset in range(changes):
        i = 1 if rng.random() < .5 else rng.randint(1, ids)
        at += dt.timedelta(hours=rng.choice([-30, 0, 1, 2]) if rng.random() < .3 else 1)
        op = rng.choice("cuud")
        before = None if op == "c" or rng.random() < .1 and op == "u" else image(i, rng.choice(["paid", "created"]), "1.50")
        after = None if op == "d" else image(i, rng.choice(["paid", "created", None]), rng.choice(["1.50", "2.00", None]))
        value = {"before": before, "after": after, "op": op, "source": {"ts_ms": int(at.timestamp() * 1000)}}
        if rng.random() < .1:
            value["source"] = {}
        for _ in range(rng.choice([1, 1, 1, 2])):
            log.append((cdc.ORDERS_TOPIC, 0, len(log), f'{{"id":{i}}}', json.dumps(value), at))
    return source, log


def frames(spark, source, log):
    return (spark.createDataFrame(source, "id long, customer_id long, status string, amount decimal(12,2), updated_at timestamp"),
            spark.createDataFrame(log, TOPIC_RECORD).repartition(5))


def walk(source, log):
    """Per id: (op, time, before, row, offset) in log order, the snapshot first."""
    made = lambda r: None if r is None else (r["id"], r["customer_id"], r["status"], r["amount"] and Decimal(r["amount"]))
    steps = defaultdict(list)
    for *row, at in source:
        steps[row[0]].append(("r", at, None, tuple(row), -1))
    for _, _, offset, _, value, at in log:
        v = json.loads(value)
        ms = v["source"].get("ts_ms")
        at = at if ms is None else DAY0 + dt.timedelta(milliseconds=ms - int(DAY0.timestamp() * 1000))
        row = made(v["before"] if v["op"] == "d" else v["after"])
        steps[row[0]].append((v["op"], at, made(v["before"]), row, offset))
    return steps


def versions_of(steps):
    found = []
    for i, own in steps.items():
        state, n = None, 0
        for op, at, _, row, _ in own:
            new = None if op == "d" else row
            if new == state:
                continue
            if state is not None:
                found[-1] = (*found[-1][:-1], at)
            if new is not None:
                n += 1
                found.append((i, n, *new[1:], at, None))
            state = new
    return found


def utc(value):
    return value and value.astimezone(dt.timezone.utc)


def test_versions(many_slices):
    source, log = order_log(random.Random(1))
    got = cdc_history.row_versions(*frames(many_slices, source, log), cdc.ORDERS)
    rows = [(r.id, r.version, r.customer_id, r.status, r.amount, utc(r.valid_from), utc(r.valid_to)) for r in got.collect()]
    key = lambda r: r[:2]
    assert sorted(rows, key=key) == sorted(versions_of(walk(source, log)), key=key)
    current = cdc.apply_changes(cdc.snapshot_as_changes(frames(many_slices, source, log)[0], cdc.ORDERS).unionByName(
        cdc.decode_changes(frames(many_slices, source, log)[1], cdc.ORDERS)), cdc.ORDERS)
    assert sorted(r[:1] for r in current.collect()) == sorted(r[:1] for r in got.where("is_current").select("id").collect())


def test_daily_book(spark):
    source, log = order_log(random.Random(2))
    steps = walk(source, log)
    times = [s[1] for own in steps.values() for s in own if s[0] != "r"]
    want, day = {}, min(times).date()
    while day <= max(times).date():
        for own in steps.values():
            op, _, _, row, _ = [s for s in own if s[0] == "r" or s[1].date() <= day][-1:][0] if any(
                s[0] == "r" or s[1].date() <= day for s in own) else ("d", 0, 0, 0, 0)
            if op != "d":
                count, total = want.get((day, row[2]), (0, None))
                want[day, row[2]] = count + 1, total if row[3] is None else (total or 0) + row[3]
        day += dt.timedelta(days=1)
    got = cdc_history.daily_book(*frames(spark, source, log), cdc.ORDERS)
    assert {(r.day, r.status): (r.orders, r.total_amount) for r in got.collect()} == want
    assert dict(got.dtypes)["total_amount"] == "decimal(22,2)"


def test_lost_changes(many_slices):
    source, log = order_log(random.Random(3))
    steps, seen, want = walk(source, log), set(), {}
    first = {}
    for *_, offset, key, value, _ in log:
        first.setdefault((key, value), offset)
    for own in steps.values():
        state = None
        for op, _, before, row, offset in own:
            if offset >= 0 and first[log[offset][3], log[offset][4]] != offset:
                continue
            if op == "c" and state:
                want[offset] = "unexpected_row"
            elif op in "ud" and not state:
                want[offset] = "missing_row"
            elif op in "ud" and before and before != state:
                want[offset] = "stale_image"
            state = None if op == "d" else row
    got = cdc_history.lost_changes(*frames(many_slices, source, log), cdc.ORDERS).collect()
    assert {r.kafka_offset: r.finding for r in got} == want and len(set(want.values())) == 3


def test_clean_log_has_no_findings(spark):
    row = {"id": 9, "customer_id": 1, "status": "created", "amount": "2.50"}
    values = [{"before": None, "after": row, "op": "c"}, {"before": row, "after": row | {"amount": "3"}, "op": "u"},
              {"before": row | {"amount": "3.00"}, "after": None, "op": "d"}]
    log = [(cdc.ORDERS_TOPIC, 0, i, "k", json.dumps(v), DAY0) for i, v in enumerate(values)]
    assert cdc_history.lost_changes(*frames(spark, [], log), cdc.ORDERS).isEmpty()


def test_checkouts_take_the_version_of_their_time(many_slices):
    """Random periods, some of them overlapping or empty, and one busy customer."""
    spark, rng = many_slices, random.Random(4)
    minute = lambda m: DAY0 + dt.timedelta(minutes=m)
    versions, sales = [], []
    for i in range(1, 9):
        at = rng.randint(0, 50)
        for v in range(1, rng.randint(2, 9)):
            end = at + rng.randint(-10, 30)
            versions.append((i, v, f"s{v}", minute(at), minute(end)))
            at = end + rng.choice([0, 0, 5, -8])
        versions[-1] = (*versions[-1][:-1], rng.choice([None, versions[-1][-1]]))
    for n in range(600):
        sales.append((f"e{n}", rng.choice([None, 1, 1, 1, *range(1, 12)]), minute(rng.randint(-5, 200)).replace(tzinfo=None)))
    table = spark.createDataFrame(versions, "id long, version int, status string, valid_from timestamp, valid_to timestamp")
    asked = spark.createDataFrame(sales, "event_id string, customer_id long, occurred_at timestamp_ntz")
    got = {r.event_id: (r.customer_version, r.customer_status) for r in checkouts.with_customers(asked, table).collect()}
    for event_id, customer, at in sales:
        at = at.replace(tzinfo=dt.timezone.utc)
        fits = [(v, s) for i, v, s, a, b in versions if i == customer and a <= at and (b is None or at < b)]
        assert got.pop(event_id) == max(fits, default=(None, None))
    assert not got


def test_checkout_at_the_moment_of_a_change(spark):
    ten = DAY0.replace(hour=10)
    versions = spark.createDataFrame([(1, 1, "trial", DAY0, ten), (1, 2, "active", ten, None)],
                                     "id long, version int, status string, valid_from timestamp, valid_to timestamp")
    sales = spark.createDataFrame([("a", 1, dt.datetime(2026, 3, 2, 9, 59)), ("b", 1, dt.datetime(2026, 3, 2, 10))],
                                  "event_id string, customer_id long, occurred_at timestamp_ntz")
    got = checkouts.with_customers(sales, versions).collect()
    assert {r.event_id: r.customer_status for r in got} == {"a": "trial", "b": "active"}


def test_carried_values(many_slices):
    rows = [(k, n, n % 3 or None) for k in ("a", None, "b") for n in range(50)]
    df = in_slices(many_slices.createDataFrame(rows, "k string, n int, v int"), ["k"], ["n"])
    got = carried(df, ["k"], ["n"], last={"l": F.col("v")}, most={"m": F.col("n")}, total={"t": F.col("n")}).collect()
    assert df.select("_slice").distinct().count() > 3 and len(got) == len(rows)
    for r in got:
        assert (r.m, r.t) == (r.n - 1 if r.n else None, sum(range(r.n)))
        assert r.l == next((n % 3 for n in range(r.n - 1, -1, -1) if n % 3), None)
