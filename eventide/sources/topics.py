"""Topic records: ``(topic, partition, offset, key, value, record_ts)``.

Batch jobs read a file export of the topics; streaming jobs read a broker or
an arriving folder of files. Either way a pattern selects topics, matched
against the whole topic name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from eventide.schemas import EVENT_TOPIC_NAMES, EVENT_TOPICS, TOPIC_RECORD

# Patterns whose matching topics are known names: an equality filter on them
# reaches the scan (row-group statistics, topic partition pruning).
KNOWN_TOPICS = {EVENT_TOPICS: EVENT_TOPIC_NAMES}

RECORD_COLUMNS = ["key", "value", "topic", "partition", "offset"]


def topic_matches(topic: Column, pattern: str) -> Column:
    """Whole-name, case-sensitive match of a topic against a regex."""
    return topic.rlike(f"^(?:{pattern})$")


def select_topics(records: DataFrame, pattern: str = EVENT_TOPICS) -> DataFrame:
    """Records of every topic matching the pattern, repeats included."""
    cond = topic_matches(F.col("topic"), pattern)
    if pattern in KNOWN_TOPICS:
        cond = F.col("topic").isin(KNOWN_TOPICS[pattern]) & cond
    return records.where(cond)


def scan_topics(sources: list[DataFrame], pattern: str = EVENT_TOPICS) -> DataFrame:
    """Union of topic exports, filtered by pattern: key, value, topic,
    partition and offset copied unchanged."""
    out = None
    for df in sources:
        part = select_topics(df, pattern).select(*RECORD_COLUMNS)
        out = part if out is None else out.unionByName(part)
    return out


def read_topic_stream(spark: SparkSession, source: str, pattern: str = EVENT_TOPICS,
                      options: dict | None = None) -> DataFrame:
    """Streaming topic records from the earliest offset.

    ``source`` is either ``kafka://host:port[,host:port]`` for a broker, read
    with ``subscribePattern``, or a folder receiving Parquet exports of topic
    records. Options pass through to the reader (e.g. ``maxFilesPerTrigger``
    or ``maxOffsetsPerTrigger``).
    """
    options = dict(options or {})
    if source.startswith("kafka://"):
        # a hot key fills one topic partition; ask for at least one task per
        # core so that partition is read by several tasks
        options.setdefault("minPartitions", str(spark.sparkContext.defaultParallelism))
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", source[len("kafka://"):])
                  .option("subscribePattern", f"^(?:{pattern})$")
                  .option("startingOffsets", "earliest")
                  .option("failOnDataLoss", "true"))
        for k, v in options.items():
            reader = reader.option(k, v)
        raw = reader.load()
        return raw.select(
            F.col("topic"), F.col("partition"), F.col("offset"),
            F.col("key").cast("string").alias("key"),
            F.col("value").cast("string").alias("value"),
            F.col("timestamp").alias("record_ts"))
    reader = spark.readStream.schema(TOPIC_RECORD)
    for k, v in options.items():
        reader = reader.option(k, v)
    return select_topics(reader.parquet(source), pattern)
