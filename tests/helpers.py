"""Small builders for hand-made topic records."""

from __future__ import annotations

import datetime as dt
import json

from eventide.schemas import TOPIC_RECORD

T0 = dt.datetime(2026, 3, 2, 12, 0, tzinfo=dt.timezone.utc)


def event(n: int, **override) -> dict:
    """A valid event (made-up values for the tests)."""
    base = {
        "event_id": f"00000000-0000-4000-8000-{n:012d}",
        "event_type": "user.activity",
        "event_version": 1,
        "producer": "python-generator",
        "occurred_at": "2026-03-02T12:00:00.123Z",
        "ingested_at": "2026-03-02T12:00:00.456Z",
        "correlation_id": f"11111111-0000-4000-8000-{n:012d}",
        "partition_key": "7",
        "payload": {"action": "view", "user_id": "u-1"},
    }
    base.update(override)
    return base


def records(spark, values, topic="app.python.events.v1", partition=0, start=1):
    rows = []
    for i, v in enumerate(values):
        text = v if (v is None or isinstance(v, str)) else json.dumps(v)
        rows.append((topic, partition, start + i, "k", text, T0 + dt.timedelta(seconds=i)))
    return spark.createDataFrame(rows, TOPIC_RECORD)
