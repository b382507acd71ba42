"""Event decoding, acceptance, projections, upsert and encoding."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from helpers import event, records
from eventide.operators import events as ev
from eventide.session import pin_utc


def _decode(spark, values):
    pin_utc(spark)
    return {r.kafka_offset: r for r in ev.decode_events(records(spark, values)).collect()}


def test_lenient_decoding(spark):
    out = _decode(spark, [
        event(1),
        event(2, event_version="1"),
        event(3, event_version=2.0),
        event(4, occurred_at="2026-03-02T14:00:00.123+02:00"),
        event(5, occurred_at="2026-03-02T12:00:00.123456Z"),
        event(6, occurred_at="2026-03-02T12:00:00Z"),
        event(7, event_type=42, payload={"n": 1, "o": {"a": True}, "z": None}),
        "{oops", None, "[1,2,3]", "null",
    ])
    assert out[1].event_version == 1 and out[2].event_version == 1
    assert out[3].event_version is None
    assert out[4].occurred_at is None
    assert out[5].occurred_at == dt.datetime(2026, 3, 2, 12, 0, 0, 123000)
    assert out[6].occurred_at == dt.datetime(2026, 3, 2, 12, 0, 0)
    assert out[7].event_type == "42"
    assert out[7].payload == {"n": "1", "o": '{"a":true}', "z": None}
    for bad in (8, 9, 10, 11):
        assert out[bad].event_id is None and out[bad].payload is None
        assert out[bad].source_topic == "app.python.events.v1"


def test_filter_keeps_empty_id_and_bad_producer(spark):
    df = ev.accepted_events(ev.decode_events(records(spark, [
        event(1, event_id=""), event(2, producer="unknown"), event(3, occurred_at=None),
        {k: v for k, v in event(4).items() if k != "event_id"}])))
    assert sorted(r.kafka_offset for r in df.collect()) == [1, 2]


def test_last_write_wins_whole_row(spark):
    pin_utc(spark)
    same = event(1)
    later = dict(same, event_type=None, payload={"b": "2"})
    rows = ev.events_realtime(records(spark, [same, later])).collect()
    assert len(rows) == 1
    assert rows[0].kafka_offset == 2 and rows[0].event_type is None
    assert rows[0].payload_json == '{"b":"2"}'
    history = ev.history_rows(records(spark, [same, later])).collect()
    assert len(history) == 2


def test_event_date_is_utc_day(spark):
    pin_utc(spark)
    rows = ev.history_rows(records(spark, [event(1, occurred_at="2026-01-01T23:59:59.999Z")])).collect()
    assert rows[0].event_date == dt.date(2026, 1, 1)


def test_serving_payload_sorted_json(spark):
    pin_utc(spark)
    rows = ev.events_realtime(records(spark, [event(1, payload={"z": "1", "a": "é\n"})])).collect()
    assert rows[0].payload_json == '{"a":"\\u00e9\\n","z":"1"}'
    assert rows[0].occurred_at == dt.datetime(2026, 3, 2, 12, 0, 0, 123000)


def _python_encode(r) -> str:
    def t(ts):
        return None if ts is None else ts.strftime("%Y-%m-%dT%H:%M:%S.") + f"{ts.microsecond // 1000:03d}Z"
    obj = {"event_id": r.event_id, "event_type": r.event_type, "event_version": r.event_version,
           "producer": r.producer, "occurred_at": t(r.occurred_at), "ingested_at": t(r.ingested_at),
           "correlation_id": r.correlation_id, "partition_key": r.partition_key,
           "payload": None if r.payload_json is None else json.loads(r.payload_json)}
    return json.dumps(obj, separators=(",", ":"), ensure_ascii=True, sort_keys=False)


def test_encode_matches_strict_ascii_json(spark, sf):
    pin_utc(spark)
    # made-up strings with quotes, controls, DEL, accents and a character above U+FFFF
    odd = [event(1, event_type='a"b\\c/\x01\x1f\x0b\x7f', payload={"m": "é 😀  ", "k": "\\u001F"}),
           event(2, partition_key=None)]
    from eventide.sources.tables import read_table
    serving = ev.events_realtime(records(spark, odd)).unionByName(
        ev.events_realtime(read_table(spark, sf, "topic_records")))
    encoded = ev.encode_events(serving).join(serving, "event_id").collect()
    assert encoded
    for r in encoded:
        assert r.value == _python_encode(r), r.event_id
        assert r.key == r.partition_key


def test_encode_round_trips_through_decode(spark, sf):
    from eventide.sources.tables import read_table
    pin_utc(spark)
    serving = ev.events_realtime(read_table(spark, sf, "topic_records"))
    enc = ev.encode_events(serving).select(
        F.col("topic"), F.lit(0).alias("partition"), F.lit(1).cast("bigint").alias("offset"),
        "key", "value", F.current_timestamp().alias("record_ts"), F.col("event_id").alias("eid"))
    back = ev.to_serving(ev.decode_events(enc, keep=["eid"]))
    cols = ["event_id", "event_type", "event_version", "producer", "occurred_at", "ingested_at",
            "correlation_id", "partition_key", "payload_json"]
    diff = back.select(*cols).exceptAll(serving.select(*cols))
    assert diff.count() == 0
