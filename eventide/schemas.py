"""Declared schemas. Nothing is inferred: change messages carry no schema and
the event envelope is a closed contract."""

from pyspark.sql import types as T

STR = T.StringType()

# Topic record as read from a broker or its file export.
TOPIC_RECORD = T.StructType([
    T.StructField("topic", STR),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", STR),
    T.StructField("value", STR),
    T.StructField("record_ts", T.TimestampType()),
])

# The nine envelope fields of an event, decoded leniently: every scalar is read
# as text (numbers keep their JSON text) and typed afterwards.
EVENT_FIELDS = ["event_id", "event_type", "event_version", "producer", "occurred_at",
                "ingested_at", "correlation_id", "partition_key", "payload"]

RAW_EVENT = T.StructType(
    [T.StructField(f, STR) for f in EVENT_FIELDS[:-1]]
    + [T.StructField("payload", T.MapType(STR, STR))])

DECODED_COLUMNS = ["event_id", "event_type", "event_version", "producer", "occurred_at",
                   "ingested_at", "correlation_id", "partition_key", "payload",
                   "source_topic", "kafka_partition", "kafka_offset"]

SERVING_COLUMNS = ["event_id", "event_type", "event_version", "producer", "occurred_at",
                   "ingested_at", "correlation_id", "partition_key", "payload_json",
                   "source_topic", "kafka_partition", "kafka_offset"]

HISTORY_COLUMNS = DECODED_COLUMNS + ["event_date"]

# Position of a record in the log; the highest position of a key wins.
EVENT_ORDER = ["kafka_offset", "kafka_partition", "source_topic"]

# Row images of the two captured tables (declared columns only).
ORDER_ROW = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("status", STR),
    T.StructField("amount", STR),
])
CUSTOMER_ROW = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("email", STR),
    T.StructField("full_name", STR),
    T.StructField("status", STR),
])


def change_envelope(row: T.StructType) -> T.StructType:
    """Debezium-style change envelope around a row image."""
    return T.StructType([
        T.StructField("before", row),
        T.StructField("after", row),
        T.StructField("op", STR),
        T.StructField("ts_ms", T.LongType()),
    ])


EVENT_TOPICS = r"app[.](python|php)[.]events[.]v1"
# The topics that pattern names, for filters a Parquet scan can push down.
EVENT_TOPIC_NAMES = ["app.python.events.v1", "app.php.events.v1"]
ORDERS_TOPIC = "cdc.mysql.inventory.orders"
CUSTOMERS_TOPIC = "cdc.postgres.public.customers"

# Producers and statuses the platform accepts.
PRODUCERS = ["python-generator", "php-generator"]
ORDER_STATUSES = ["created", "paid", "shipped", "cancelled"]
CUSTOMER_STATUSES = ["active", "trial", "inactive", "suspended"]
