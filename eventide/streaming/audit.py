"""The audit job: every captured change, kept for good.

Change topics are read as a stream from the earliest offset and appended to a
table that only grows. A message delivered again, in the same batch, a later one
or after a restart, adds nothing: its id is made from its topic, key and value,
and is looked up among the changes of the same day.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from eventide.functions.jsonparse import json_object_as, last_value_per_key
from eventide.operators.cdc import CUSTOMERS, OPS, ORDERS
from eventide.operators.keyed import parsed_once
from eventide.schemas import CUSTOMERS_TOPIC, ORDERS_TOPIC
from eventide.sinks.growing import GrowingTable
from eventide.sources.topics import read_topic_stream

FLUSH_INTERVAL = "1 minute"
AUDIT_SCHEMA = """change_id string, table_name string, op string, source_ts timestamp, before map<string,string>,
    after map<string,string>, source_topic string, kafka_partition int, kafka_offset bigint"""
ENVELOPE = "before map<string,string>, after map<string,string>, op string, source struct<ts_ms: bigint>"


def audited_changes(records: DataFrame) -> DataFrame:
    """One row per distinct change message, at its first delivery. Records that
    hold no change are left out."""
    envelope = json_object_as(F.col("value"), StructType.fromDDL(ENVELOPE))
    key = F.coalesce(F.concat(F.length("key"), F.lit(":"), "key"), F.lit("-"))
    change_id = F.sha2(F.concat_ws("\n", "topic", key, "value"), 256)
    table_name = (F.when(F.col("topic") == ORDERS_TOPIC, ORDERS.name)
                  .when(F.col("topic") == CUSTOMERS_TOPIC, CUSTOMERS.name))
    rows = (records.withColumn("change_id", change_id).withColumn("table_name", table_name)
            .where("table_name is not null")
            .select(parsed_once(envelope, "change_id", "table_name", "topic", "partition", "offset"))
            .where(F.col("e.op").isin(OPS))
            .select("change_id", "table_name", F.col("e.op").alias("op"),
                    F.timestamp_millis("e.source.ts_ms").alias("source_ts"),
                    last_value_per_key(F.col("e.before")).alias("before"),
                    last_value_per_key(F.col("e.after")).alias("after"),
                    F.col("topic").alias("source_topic"), F.col("partition").alias("kafka_partition"),
                    F.col("offset").alias("kafka_offset")))
    first = F.min_by(F.struct(*rows.columns[1:]), F.struct("kafka_offset", "kafka_partition"))
    return rows.groupBy("change_id").agg(first.alias("c")).select("change_id", "c.*")


@dataclass
class AuditJob:
    source: str
    path: str
    checkpoint: str
    options: dict | None = None

    @property
    def table(self) -> GrowingTable:
        return GrowingTable(self.path, AUDIT_SCHEMA + ", change_date date", "change_date")

    def keep(self, batch: DataFrame, number: int) -> None:
        """Append the changes of a batch that the table doesn't have yet."""
        changes = audited_changes(batch).withColumn("change_date", F.to_date("source_ts")).persist()
        try:
            days = [r.change_date for r in changes.select("change_date").distinct().collect()]  # calendar days
            same_days = F.col("change_date").isin([d for d in days if d])
            if None in days:
                same_days = same_days | F.col("change_date").isNull()
            known = self.table.read(batch.sparkSession).where(same_days).select("change_id")
            self.table.append(changes.join(known, "change_id", "left_anti"), number)
        finally:
            changes.unpersist()

    def start(self, spark: SparkSession, trigger: dict | None = None):
        topics = "|".join(re.escape(t) for t in (ORDERS_TOPIC, CUSTOMERS_TOPIC))
        return (read_topic_stream(spark, self.source, topics, self.options).writeStream.queryName("change_audit")
                .option("checkpointLocation", self.checkpoint).foreachBatch(self.keep)
                .trigger(**(trigger or {"processingTime": FLUSH_INTERVAL})).start())

    def run_available(self, spark: SparkSession) -> None:
        self.start(spark, {"availableNow": True}).awaitTermination()

    def changes(self, spark: SparkSession) -> DataFrame:
        return self.table.read(spark).drop("change_date")
