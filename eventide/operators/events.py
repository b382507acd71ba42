"""Event decoding, acceptance, projection, upsert and encoding.

Reading is lenient: a value that is null, not JSON or not an object yields
all-null event fields, and no input ever fails the job. Validation against
the contract is a separate, opt-in operator (``operators.contract``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from eventide.functions.jsonparse import json_object_as, last_value_per_key
from eventide.functions import jsonfmt, times
from eventide.operators.keyed import latest_per_key, parsed_once
from eventide.schemas import (DECODED_COLUMNS, EVENT_ORDER, EVENT_TOPICS, RAW_EVENT,
                              SERVING_COLUMNS)
from eventide.sources.topics import select_topics

_INTEGER_TEXT = r"^-?[0-9]+\z"


def decode_events(records: DataFrame, pattern: str = EVENT_TOPICS,
                  keep: list[str] = (), readable: str | None = None,
                  read_time: Callable[[Column], Column] = times.parse_utc_millis) -> DataFrame:
    """Topic records -> typed events with their log position.

    Strings are kept exactly and a number in a string field keeps its JSON
    text. ``event_version`` is the integer, also when quoted. Times accept
    only ``YYYY-MM-DDTHH:MM:SS[.fraction]Z`` and are cut to milliseconds.
    Payload values are their string, the JSON text of another value, or null.
    ``keep`` names record columns (such as ``record_ts``) to carry along, and
    ``readable`` a column to add that tells whether the value was an object.
    ``read_time`` reads times written in other forms.
    """
    raw = json_object_as(F.col("value"), RAW_EVENT)
    extra = [F.col("e").isNotNull().alias(readable)] if readable else []
    return (select_topics(records, pattern)
            .select(parsed_once(raw, "topic", "partition", "offset", *keep))
            .select(
                F.col("e.event_id").alias("event_id"),
                F.col("e.event_type").alias("event_type"),
                F.when(F.col("e.event_version").rlike(_INTEGER_TEXT),
                       F.col("e.event_version").try_cast("int")).alias("event_version"),
                F.col("e.producer").alias("producer"),
                read_time(F.col("e.occurred_at")).alias("occurred_at"),
                read_time(F.col("e.ingested_at")).alias("ingested_at"),
                F.col("e.correlation_id").alias("correlation_id"),
                F.col("e.partition_key").alias("partition_key"),
                last_value_per_key(F.col("e.payload")).alias("payload"),
                F.col("topic").alias("source_topic"),
                F.col("partition").alias("kafka_partition"),
                F.col("offset").alias("kafka_offset"), *keep, *extra))


def accepted_events(events: DataFrame) -> DataFrame:
    """Events having both an id and an occurrence time (an empty id counts)."""
    return events.where(F.col("event_id").isNotNull() & F.col("occurred_at").isNotNull())


def to_serving(events: DataFrame) -> DataFrame:
    """The twelve serving columns: UTC wall clocks and payload as sorted JSON."""
    return events.select(
        "event_id", "event_type", "event_version", "producer",
        times.wall_clock(F.col("occurred_at")).alias("occurred_at"),
        times.wall_clock(F.col("ingested_at")).alias("ingested_at"),
        "correlation_id", "partition_key",
        jsonfmt.json_string_map(F.col("payload")).alias("payload_json"),
        "source_topic", "kafka_partition", "kafka_offset")


def to_history(events: DataFrame) -> DataFrame:
    """The decoded columns plus the UTC ``event_date`` partition column."""
    return events.select(*DECODED_COLUMNS,
                         times.utc_date(F.col("occurred_at")).alias("event_date"))


def upsert_events(serving_rows: DataFrame) -> DataFrame:
    """One row per ``event_id``: the highest (offset, partition, topic) wins."""
    return latest_per_key(serving_rows, ["event_id"], EVENT_ORDER).select(*SERVING_COLUMNS)


def serving_from_history(history: DataFrame) -> DataFrame:
    """Rebuild serving rows from history: last write per id, then shaped."""
    return to_serving(latest_per_key(history, ["event_id"], EVENT_ORDER))


def last_writes(records: DataFrame) -> DataFrame:
    """The serving table's events with their payload still a map."""
    return latest_per_key(accepted_events(decode_events(records)), ["event_id"], EVENT_ORDER)


def events_realtime(records: DataFrame) -> DataFrame:
    """Topic records -> the serving table's rows (decode, accept, keep the
    last write per id, project). The winner is chosen before projecting, so
    payload JSON is rendered once per event id, not once per delivery."""
    return to_serving(last_writes(records))


def history_rows(records: DataFrame) -> DataFrame:
    """Topic records -> the rows history receives, repeats included."""
    return to_history(accepted_events(decode_events(records)))


def encode_events(serving: DataFrame) -> DataFrame:
    """Serving rows -> compact ASCII JSON records keyed by partition key.

    The nine envelope fields are written in contract order by one JSON
    writer call (nulls kept); times as UTC with milliseconds and 'Z'; the
    payload as its object with ascending keys. One pass then rewrites the
    text to strict ASCII escapes.
    """
    def instant(c):
        return F.date_format(F.col(c), times.ISO_MILLIS_Z).alias(c)

    payload = F.from_json(F.col("payload_json"), "map<string,string>")
    envelope = F.struct(
        "event_id", "event_type", "event_version", "producer", instant("occurred_at"),
        instant("ingested_at"), "correlation_id", "partition_key",
        F.map_from_entries(F.array_sort(F.map_entries(payload))).alias("payload"))
    value = jsonfmt.ascii_json(F.to_json(envelope, {"ignoreNullFields": "false"}))
    return serving.select("event_id", F.col("source_topic").alias("topic"),
                          F.col("partition_key").alias("key"), value.alias("value"))


__all__ = ["decode_events", "accepted_events", "to_serving", "to_history", "upsert_events",
           "serving_from_history", "last_writes", "events_realtime", "history_rows", "encode_events"]
