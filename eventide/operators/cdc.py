"""Change data capture: decode change envelopes, form the initial snapshot
and apply a changelog to current state.

Changes of one key stay in one topic partition, so log order is offset order.
``r``, ``c`` and ``u`` write the ``after`` image; ``d`` carries the
``before`` image and removes the key. The latest change per key wins; delete
markers are kept until the very end so that a replayed older change can
never revive a deleted row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F, types as T

from eventide.functions.jsonparse import json_object_as
from eventide.operators.keyed import latest_per_key, parsed_once
from eventide.schemas import CUSTOMER_ROW, CUSTOMERS_TOPIC, ORDER_ROW, ORDERS_TOPIC, change_envelope

CHANGE_ORDER = ["kafka_offset", "kafka_partition"]
OPS = ["r", "c", "u", "d"]


class CapturedTable:
    """How one source table appears in the change stream."""

    def __init__(self, name: str, topic: str, row: T.StructType, columns: list[str],
                 casts: dict[str, str] | None = None, keys: tuple[str, ...] = ("id",)):
        self.name = name
        self.topic = topic
        self.row = row
        self.columns = columns
        self.casts = casts or {}
        self.keys = list(keys)

    def image_columns(self, image):
        out = []
        for c in self.columns:
            col = image[c]
            if c in self.casts:
                col = col.try_cast(self.casts[c])
            out.append(col.alias(c))
        return out


ORDERS = CapturedTable("orders", ORDERS_TOPIC, ORDER_ROW,
                       ["id", "customer_id", "status", "amount"], {"amount": "decimal(12,2)"})
CUSTOMERS = CapturedTable("customers", CUSTOMERS_TOPIC, CUSTOMER_ROW,
                          ["id", "email", "full_name", "status"])


def decode_changes(records: DataFrame, table: CapturedTable) -> DataFrame:
    """Change records of one table -> ``(op, <columns>, kafka_partition,
    kafka_offset)``. Unparsable messages, unknown ops and missing images are
    skipped; only declared columns are kept."""
    env = json_object_as(F.col("value"), change_envelope(table.row))
    parsed = (records.where(F.col("topic") == table.topic)
              .select(parsed_once(env, "partition", "offset")))
    image = F.when(F.col("e.op") == "d", F.col("e.before")).otherwise(F.col("e.after"))
    return (parsed.where(F.col("e.op").isin(OPS))
            .select(F.col("e.op").alias("op"), image.alias("img"), "partition", "offset")
            .where(F.col("img").isNotNull())
            .select("op", *table.image_columns(F.col("img")),
                    F.col("partition").alias("kafka_partition"),
                    F.col("offset").alias("kafka_offset")))


def snapshot_as_changes(source: DataFrame, table: CapturedTable) -> DataFrame:
    """A full source table as ``r`` changes positioned before every log
    offset (partition null, offset -1)."""
    return source.select(F.lit("r").alias("op"),
                         *[F.col(c) for c in table.columns],
                         F.lit(None).cast("int").alias("kafka_partition"),
                         F.lit(-1).cast("bigint").alias("kafka_offset"))


def latest_changes(changes: DataFrame, table: CapturedTable) -> DataFrame:
    """The last change per key in log order, delete markers included."""
    return latest_per_key(changes, table.keys, CHANGE_ORDER)


def current_state(latest: DataFrame, table: CapturedTable) -> DataFrame:
    """Rows present after applying the latest change per key."""
    return latest.where(F.col("op") != "d").select(*table.columns)


def apply_changes(changes: DataFrame, table: CapturedTable,
                  base: DataFrame | None = None) -> DataFrame:
    """Current state of a table from its changes (and an optional base of
    earlier latest changes, delete markers included)."""
    if base is not None:
        changes = base.unionByName(changes)
    return current_state(latest_changes(changes, table), table)


def _digest(value):
    """SHA-256 of a message: identical messages share it, so deduplication
    can shuffle 32 bytes instead of the message text."""
    return F.unhex(F.sha2(value, 256))


def change_counts(records: DataFrame) -> DataFrame:
    """Hourly captured changes per table and op; undecodable ones are
    ``invalid`` and dated by broker time. Identical messages (topic, key and
    value) count once: each is parsed where it is read and only its digest
    and parsed fields travel through the shuffle."""
    env = json_object_as(F.col("value"), T.StructType([T.StructField("op", T.StringType()),
                                                       T.StructField("ts_ms", T.LongType())]))
    table_name = (F.when(F.col("topic") == ORDERS_TOPIC, F.lit(ORDERS.name))
                  .when(F.col("topic") == CUSTOMERS_TOPIC, F.lit(CUSTOMERS.name)))
    parsed = (records.where(F.col("topic").isin(ORDERS_TOPIC, CUSTOMERS_TOPIC))
              .select("topic", "key", _digest(F.col("value")).alias("digest"), "record_ts",
                      env.alias("e")))
    distinct = (parsed.groupBy("topic", "key", "digest")
                .agg(F.first("e").alias("e"), F.min("record_ts").alias("record_ts")))
    op = F.col("e.op")
    valid = op.isNotNull()
    return (distinct.select(table_name.alias("table_name"), "e", "record_ts")
            .select("table_name",
                    F.when(valid, op).otherwise(F.lit("invalid")).alias("op"),
                    F.date_trunc("hour", F.when(valid, F.timestamp_millis(F.col("e.ts_ms")))
                                 .otherwise(F.col("record_ts"))).alias("change_hour"))
            .groupBy("table_name", "op", "change_hour")
            .agg(F.count(F.lit(1)).alias("changes")))


def status_transitions(records: DataFrame) -> DataFrame:
    """Order status moves seen in update messages, before -> after. Identical
    (key, value) pairs count once; only digests and statuses are shuffled."""
    env = json_object_as(F.col("value"), change_envelope(ORDER_ROW))
    updates = (records.where(F.col("topic") == ORDERS_TOPIC)
               .select("key", _digest(F.col("value")).alias("digest"), parsed_once(env))
               .where(F.col("e.op") == "u")
               .select("key", "digest", F.col("e.before.status").alias("from_status"),
                       F.col("e.after.status").alias("to_status"))
               .dropDuplicates(["key", "digest"]))
    return (updates.groupBy("from_status", "to_status")
            .agg(F.count(F.lit(1)).alias("transitions")))
