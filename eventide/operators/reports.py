"""Operational reports over the raw topics, history and request logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F, types as T

from eventide.functions import times
from eventide.functions.jsonparse import json_object_as
from eventide.operators import events, sqlguard
from eventide.operators.keyed import latest_per_key
from eventide.schemas import EVENT_ORDER, EVENT_TOPIC_NAMES
from eventide.session import stage


def offset_progress(records: list[DataFrame]) -> DataFrame:
    """Per topic partition: records, offset range and offsets missing."""
    out = None
    for df in records:
        part = df.select("topic", "partition", "offset")
        out = part if out is None else out.unionByName(part)
    return (out.groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("records"), F.min("offset").alias("min_offset"),
                 F.max("offset").alias("max_offset"),
                 F.count_distinct("offset").alias("distinct_offsets"))
            .select("topic", "partition", "records", "min_offset", "max_offset",
                    (F.col("max_offset") - F.col("min_offset") + 1 - F.col("distinct_offsets"))
                    .alias("missing_offsets")))


def duplicate_deliveries(history: DataFrame) -> DataFrame:
    """Per topic and day: history rows, distinct event ids and the excess."""
    return (history.groupBy("source_topic", "event_date")
            .agg(F.count(F.lit(1)).alias("history_rows"),
                 F.count_distinct("event_id").alias("distinct_event_ids"))
            .withColumn("extra_rows", F.col("history_rows") - F.col("distinct_event_ids")))


def sql_request_audit(requests: DataFrame) -> DataFrame:
    """Daily submitted SQL per client and screening outcome."""
    screened = sqlguard.screen_sql(requests, "sql_text")
    outcome = F.when(F.col("accepted"), F.lit("accepted")).otherwise(F.col("reason"))
    return (screened.groupBy(times.utc_date(F.col("submitted_at")).alias("submitted_date"),
                             "client", outcome.alias("outcome"))
            .agg(F.count(F.lit(1)).alias("requests")))


def stream_watermarks(rows: DataFrame, delay_seconds: int = 10, ranges: int | None = None) -> DataFrame:
    """Per distinct ``record_ts``: the watermark a stream would hold before
    that arrival, i.e. the greatest ``occurred_at`` among strictly earlier
    arrivals minus the delay (null when nothing arrived earlier).

    Distinct arrival times are range-partitioned (balanced, since they are
    distinct), tagged with their range and written to the shared folder
    once; each range computes a running maximum, and a tiny prefix over
    range maxima carries the maximum across ranges.
    """
    spark = rows.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    per_ts = rows.groupBy("record_ts").agg(F.max("occurred_at").alias("m"))
    ranged = stage(spark, per_ts.repartitionByRange(ranges, "record_ts")
                   .withColumn("part", F.spark_partition_id()), "arrival-ranges")
    local = ranged.withColumn("local_prev", F.max("m").over(
        Window.partitionBy("part").orderBy("record_ts")
        .rowsBetween(Window.unboundedPreceding, -1)))
    part_max = ranged.groupBy("part").agg(F.max("m").alias("pm"))
    prefix = part_max.withColumn("before", F.max("pm").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))).select("part", "before")
    wm = F.greatest("local_prev", "before") - F.expr(f"INTERVAL {delay_seconds} SECONDS")
    return (local.join(F.broadcast(prefix), "part")
            .select("record_ts", wm.alias("watermark")))


def late_events_hourly(accepted_with_arrival: DataFrame, delay_seconds: int = 10) -> DataFrame:
    """Per hour and producer: events, those behind the watermark, and the
    greatest lateness. Input: accepted events with their ``record_ts``."""
    wm = stream_watermarks(accepted_with_arrival, delay_seconds)
    joined = accepted_with_arrival.join(wm, "record_ts")
    late = F.col("watermark").isNotNull() & (F.col("occurred_at") < F.col("watermark"))
    lateness = times.seconds_between(F.col("occurred_at"), F.col("watermark"))
    return (joined.groupBy(times.hour_of(F.col("occurred_at")).alias("event_hour"), "producer")
            .agg(F.count(F.lit(1)).alias("events"), F.count_if(late).cast("bigint").alias("late_events"),
                 F.max(F.when(late, lateness)).alias("max_lateness_seconds")))


def violation_summary(validated: DataFrame) -> DataFrame:
    """Per UTC day of arrival, topic and violation code: records with it.
    Input: ``contract.validate_events`` output (with ``record_ts``)."""
    return (validated.select(times.utc_date(F.col("record_ts")).alias("day"), "topic",
                             F.explode("violations").alias("code"))
            .groupBy("day", "topic", "code").agg(F.count(F.lit(1)).alias("records")))


def capture_lag(records: DataFrame) -> DataFrame:
    """Per captured table and hour of the source change: changes and the
    delay from source commit (``ts_ms``) to broker arrival (``record_ts``),
    mean, approximate p95 and maximum, in seconds. Undecodable messages and
    messages without ``ts_ms`` are left out."""
    from eventide.operators.cdc import CUSTOMERS, CUSTOMERS_TOPIC, ORDERS, ORDERS_TOPIC
    from eventide.operators.keyed import parsed_once
    env = json_object_as(F.col("value"), T.StructType([T.StructField("op", T.StringType()),
                                                       T.StructField("ts_ms", T.LongType())]))
    table_name = (F.when(F.col("topic") == ORDERS_TOPIC, F.lit(ORDERS.name))
                  .when(F.col("topic") == CUSTOMERS_TOPIC, F.lit(CUSTOMERS.name)))
    changed = F.timestamp_millis(F.col("e.ts_ms"))
    lag = (F.unix_micros("record_ts") - F.col("e.ts_ms") * 1000) / 1e6
    return (records.where(F.col("topic").isin(ORDERS_TOPIC, CUSTOMERS_TOPIC))
            .select(table_name.alias("table_name"), "record_ts", "value")
            .select(parsed_once(env, "table_name", "record_ts"))
            .where(F.col("e.ts_ms").isNotNull())
            .select("table_name", F.date_trunc("hour", changed).alias("change_hour"), lag.alias("lag"))
            .groupBy("table_name", "change_hour")
            .agg(F.count(F.lit(1)).alias("changes"), F.avg("lag").alias("avg_lag_seconds"),
                 F.percentile_approx("lag", 0.95, 10000).alias("p95_lag_seconds"),
                 F.max("lag").alias("max_lag_seconds")))


def payload_key_profile(history: DataFrame) -> DataFrame:
    """Per event type and payload key: events carrying the key, the share of
    that type's events, and how many of them hold a null value. The payload
    is the envelope's open part, so this is where producer schemas drift."""
    per_type = history.groupBy("event_type").agg(F.count(F.lit(1)).alias("type_events"))
    keys = (history.where(F.col("payload").isNotNull())
            .select("event_type", F.explode("payload").alias("payload_key", "payload_value"))
            .groupBy("event_type", "payload_key")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_if(F.col("payload_value").isNull()).cast("bigint").alias("null_values")))
    return (keys.join(per_type, keys["event_type"].eqNullSafe(per_type["event_type"]))
            .select(keys["event_type"], "payload_key", "events",
                    (F.col("events") / F.col("type_events")).alias("share"), "null_values"))


def event_flow(records: DataFrame, topics: list[str] = EVENT_TOPIC_NAMES) -> DataFrame:
    """Per topic and hour of arrival, how many records there are, are objects, are
    accepted, and stand in the serving table. Hours without records between the
    first and the last of all ``topics`` count zero."""
    read = events.decode_events(records.where(F.col("topic").isin(topics)), keep=["record_ts"], readable="decoded")
    accepted = F.col("event_id").isNotNull() & F.col("occurred_at").isNotNull()
    flow = stage(records.sparkSession, read.select(
        *EVENT_ORDER, times.hour_of(F.col("record_ts")).alias("hour"), "decoded", accepted.alias("accepted"),
        F.when(accepted, F.col("event_id")).alias("event_id")), "event-flow")
    served = latest_per_key(flow.where("accepted"), ["event_id"], EVENT_ORDER)
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    counted = flow.select(F.col("source_topic").alias("topic"), "hour", one.alias("records"),
                          F.col("decoded").cast("bigint").alias("decoded"),
                          F.col("accepted").cast("bigint").alias("accepted"), none.alias("serving_rows"))
    winners = served.select(F.col("source_topic").alias("topic"), "hour", *[none.alias(c) for c in (
        "records", "decoded", "accepted")], one.alias("serving_rows"))
    span = flow.agg(F.min("hour").alias("first"), F.max("hour").alias("last")).where("first is not null")
    silent = span.select(F.explode(F.array(*map(F.lit, topics))).alias("topic"),
                         F.sequence("first", "last", F.expr("interval 1 hour")).alias("hours")).select(
        "topic", F.explode("hours").alias("hour"), *[none.alias(c) for c in counted.columns[2:]])
    return (counted.unionByName(winners).unionByName(silent).groupBy("topic", "hour")
            .agg(*[F.sum(c).alias(c) for c in counted.columns[2:]]))
