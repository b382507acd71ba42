"""Outages of scrape targets and the flow of events, on made-up rows."""

import datetime as dt
import random

from helpers import event, records
from eventide.operators import events, metrics, reports

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def outages(spark, samples):
    rows = [("up", {"job": job, "instance": "i"} if job else {"instance": "i"}, T0 + dt.timedelta(seconds=s), float(v))
            for job, s, v in samples]
    df = spark.createDataFrame(rows, "metric string, labels map<string,string>, ts timestamp, value double")
    second = lambda t: t and int((t.astimezone(dt.timezone.utc) - T0).total_seconds())
    return sorted((r.job or "", second(r.started_at), second(r.ended_at), r.failed_scrapes)
                  for r in metrics.target_outages(df).collect())


def test_outages(spark):
    assert outages(spark, [("a", 15 * i, v) for i, v in enumerate([1, 0, 0, 1, 0])]) == [("a", 15, 45, 2), ("a", 60, None, 1)]


def test_outages_of_many_targets_over_slices(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(5)
    samples = [(job, s, rng.choice([0, 0, 1, float("nan"), 2])) for job in ("a", None, "b") for s in range(200)
               for _ in range(rng.choice([0, 1, 1, 2]))]
    want = []
    for job in ("a", None, "b"):
        best = {}
        for j, s, v in samples:
            if j == job and v == v:
                best[s] = max(v, best.get(s, v))
        run = None
        for s in sorted(best):
            if best[s] != 1:
                run = (run[0], run[1] + 1) if run else (s, 1)
            elif run:
                want.append((job or "", run[0], s, run[1]))
                run = None
        if run:
            want.append((job or "", run[0], None, run[1]))
    try:
        assert outages(spark, samples) == sorted(want, key=lambda r: (r[0], r[1]))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_silent_hours_and_sums(spark):
    python = records(spark, [event(1), event(1), "junk", "{}", None, event(2, occurred_at="yesterday")])
    late = records(spark, [event(3), event(1)], topic="app.php.events.v1", start=50).selectExpr(
        "topic", "partition", "offset", "key", "value", "record_ts + interval 3 hours as record_ts")
    both = python.unionByName(late)
    rows = {(r.topic, r.hour.astimezone(dt.timezone.utc).hour): tuple(r)[2:] for r in reports.event_flow(both).collect()}
    assert len(rows) == 8
    assert rows["app.python.events.v1", 12] == (6, 4, 2, 0)
    assert rows["app.php.events.v1", 15] == (2, 2, 2, 2)
    assert rows["app.php.events.v1", 13] == (0, 0, 0, 0)
    assert sum(r[3] for r in rows.values()) == events.events_realtime(both).count()
