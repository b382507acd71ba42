"""Appends, rewrites and repeated batches of a growing table."""

import datetime as dt
import json

from pyspark.sql import functions as F

from eventide.operators import cdc
from eventide.schemas import TOPIC_RECORD
from eventide.session import new_run_dir
from eventide.streaming.audit import AuditJob, audited_changes

SCHEMA = "source_topic string, kafka_partition int, kafka_offset long, note string, day date"


def rows(spark, first, last):
    return spark.range(first, last).select(
        F.lit("t").alias("source_topic"), F.lit(0).alias("kafka_partition"), F.col("id").alias("kafka_offset"),
        F.sha2(F.col("id").cast("string"), 256).alias("note"),
        F.date_add(F.lit("2026-03-02").cast("date"), (F.col("id") % 3).cast("int")).alias("day"))


def offsets(table, spark):
    return sorted(r.kafka_offset for r in table.read(spark).collect())


def test_audit_after_restarts_equals_one_run(spark):
    root, log = new_run_dir(spark, "audit"), []
    at = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    for n in range(40):
        value = {"before": None, "after": {"id": n % 10, "extra": [n % 10], "none": None}, "op": "c"}
        if n % 4:
            value["source"] = {"ts_ms": 1772409600000 + n % 10 * 40_000_000}
        text = json.dumps(value) if n % 7 else "not JSON"
        log.append((cdc.ORDERS_TOPIC, n % 2, n, str(n % 10), text, at))
    job = AuditJob(f"{root}/in", f"{root}/table", f"{root}/checkpoint", {"maxFilesPerTrigger": 1})
    for start in range(0, 40, 10):
        spark.createDataFrame(log[start:start + 10], TOPIC_RECORD).coalesce(1).write.mode("append").parquet(job.source)
        if start != 10:
            job.run_available(spark)
    def shown(df):
        return sorted(map(str, df.select("change_id", "op", "source_ts", "after", "kafka_offset").collect()))
    once = audited_changes(spark.createDataFrame(log, TOPIC_RECORD))
    assert shown(job.changes(spark)) == shown(once)
    assert once.count() == len({(r[3], r[4]) for r in log if r[4] != "not JSON"})
    first = once.orderBy("kafka_offset").first()
    assert first.after == {"id": "1", "extra": "[1]", "none": None} and first.before is None
