"""Texts that only begin like JSON objects, repeated keys, and table names that
a guarded statement may not read. All values are made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from eventide.functions import times
from eventide.operators import  events, sqlguard

EVENT = {"event_id": "6f9619ff-8b86-4d11-b42d-00c04fc964ff", "event_type": "a", "event_version": 1,
         "producer": "python", "occurred_at": "2026-03-02T00:00:00Z", "ingested_at": "2026-03-02T00:00:01Z",
         "correlation_id": "6f9619ff-8b86-4d11-b42d-00c04fc964ff", "partition_key": "1", "payload": {"a": "1"}}


def records(spark, values):
    rows = [("app.python.events.v1", 0, i, "k", v, None) for i, v in enumerate(values)]
    return spark.createDataFrame(
        rows, "topic string, partition int, offset long, key string, value string, record_ts timestamp")


def test_last_value_of_a_repeated_key_counts(spark):
    value = json.dumps(EVENT).replace('{"a": "1"}', '{"a": "1", "b": "2", "a": "3"}')
    serving = events.to_serving(events.decode_events(records(spark, [value]))).first()
    payload = next(v for v in serving if str(v).startswith("{"))
    assert json.loads(payload) == {"a": "3", "b": "2"}


def test_a_time_ends_with_its_text(spark):
    df = spark.createDataFrame([("2026-03-02T00:00:00Z",), ("2026-03-02T00:00:00Z\n",)], "t string")
    assert [r[0] is not None for r in df.select(times.parse_utc_millis(F.col("t"))).collect()] == [True, False]


def test_guarded_statements_read_registered_tables_only(spark):
    spark.range(2).write.mode("overwrite").saveAsTable("made_up_salaries")
    session = sqlguard.guarded_session(spark, {"a": spark.range(3), "b": spark.range(2)})
    assert sqlguard.run_sql(session, "select count(*) as n from a join b using (id)").first().n == 2
    assert sqlguard.run_sql(session, "with c as (select * from a) select count(*) as n from c").first().n == 3
    for sql in ("select * from made_up_salaries", "select * from default.made_up_salaries",
                "select * from a where id in (select id from made_up_salaries)"):
        with pytest.raises(ValueError, match="unknown_table"):
            sqlguard.run_sql(session, sql)
    spark.sql("drop table made_up_salaries")
