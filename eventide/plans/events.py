"""Event jobs: scan, decode, accept, project, upsert, append, encode,
validate and report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators import cdc, cdc_history, checkouts, contract, events, recovery, reports, sessions
from eventide.plans.cdc import customers_history
from eventide.plans.common import events_realtime, history_rows, open_tables
from eventide.schemas import EVENT_TOPICS
from eventide.session import new_run_dir, stage
from eventide.sinks.history import HistoryTable
from eventide.sinks.keyed import KeyedTable
from eventide.sinks.quarantine import write_quarantine
from eventide.sources.topics import scan_topics


def topic_scan(spark: SparkSession, folder: str, pattern: str = EVENT_TOPICS) -> DataFrame:
    """Records of every topic matching the pattern, from the start of both
    topic exports."""
    t = open_tables(spark, folder)
    return scan_topics([t.topic_records, t.change_records], pattern)


def event_decode(spark: SparkSession, folder: str) -> DataFrame:
    return events.decode_events(open_tables(spark, folder).topic_records)


def event_filter(spark: SparkSession, folder: str) -> DataFrame:
    return events.accepted_events(event_decode(spark, folder))


def serving_projection(spark: SparkSession, folder: str) -> DataFrame:
    return events.to_serving(event_filter(spark, folder))


def history_projection(spark: SparkSession, folder: str) -> DataFrame:
    return events.to_history(event_filter(spark, folder))


def events_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the serving table (one batch) and returns it read back."""
    t = open_tables(spark, folder)
    table = KeyedTable.for_events(new_run_dir(spark, "serving"))
    table.write_batch(events.to_serving(events.accepted_events(events.decode_events(t.topic_records))), 0)
    return table.current(spark)


def history_append(spark: SparkSession, folder: str) -> DataFrame:
    """Appends every accepted event to day-partitioned history; returns the
    history read back."""
    t = open_tables(spark, folder)
    history = HistoryTable(new_run_dir(spark, "history"))
    history.append(history_rows(t))
    return history.read(spark)


def event_encode(spark: SparkSession, folder: str) -> DataFrame:
    return events.encode_events(events_realtime(open_tables(spark, folder)))


def contract_validate(spark: SparkSession, folder: str) -> DataFrame:
    v = contract.validate_events(open_tables(spark, folder).topic_records)
    return v.select("topic", "partition", "offset", "valid", "violations")


def event_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Writes rejected records to the quarantine sink and returns them."""
    validated = contract.validate_events(open_tables(spark, folder).topic_records)
    _, rejected = contract.split_invalid(validated)
    path = new_run_dir(spark, "quarantine")
    write_quarantine(rejected, path)
    return spark.read.parquet(path)


def serving_rebuild_from_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuilds the serving table from the history and writes it fresh."""
    t = open_tables(spark, folder)
    history = HistoryTable(new_run_dir(spark, "history"))
    history.append(history_rows(t))
    rebuilt = events.serving_from_history(history.read(spark))
    table = KeyedTable.for_events(new_run_dir(spark, "serving-rebuilt"))
    table.write_batch(rebuilt, 0)
    return table.current(spark)


def history_compaction(spark: SparkSession, folder: str,
                       target_bytes: int = 128 * 1024 * 1024) -> DataFrame:
    """Appends history, compacts every day partition, returns the compacted
    history."""
    t = open_tables(spark, folder)
    history = HistoryTable(new_run_dir(spark, "history"))
    history.append(history_rows(t))
    history.compact(spark, target_bytes)
    return history.read(spark)


def duplicate_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.duplicate_deliveries(history_rows(open_tables(spark, folder)))


def late_events_hourly(spark: SparkSession, folder: str, delay_seconds: int = 10) -> DataFrame:
    """Accepted events with their broker arrival time, against the watermark
    a stream would have held when each arrived."""
    t = open_tables(spark, folder)
    accepted = events.accepted_events(events.decode_events(t.topic_records, keep=["record_ts"]))
    return reports.late_events_hourly(accepted, delay_seconds)


def topic_offset_progress(spark: SparkSession, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return reports.offset_progress([t.topic_records, t.change_records])


def contract_violation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Which contract rules each event topic breaks, per day of arrival."""
    t = open_tables(spark, folder)
    return reports.violation_summary(contract.validate_events(t.topic_records))


def payload_key_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Payload keys per event type over the accepted history."""
    return reports.payload_key_profile(history_rows(open_tables(spark, folder)))


def checkout_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Checkouts with the customer's version and status when they occurred."""
    t = open_tables(spark, folder)
    sales = checkouts.checkouts(events.last_writes(t.topic_records))
    return checkouts.with_customers(sales, customers_history(spark, folder)).select(
        "event_id", "occurred_at", "customer_id", "amount", "currency", "customer_version", "customer_status")


def event_flow_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Events per hour at each step from topic to serving table."""
    return reports.event_flow(open_tables(spark, folder).topic_records)


def user_sessions(spark: SparkSession, folder: str, gap_seconds: int = sessions.GAP_SECONDS) -> DataFrame:
    """Sessions of each user, with what the user did in them."""
    return sessions.user_sessions(events.last_writes(open_tables(spark, folder).topic_records), gap_seconds)


def checkout_order_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Reported checkouts against recorded orders, per day and customer."""
    t = open_tables(spark, folder)
    changes = cdc_history.distinct_changes(cdc_history.timed_changes(t.change_records, cdc.ORDERS))
    return checkouts.daily_drift(checkouts.checkouts(events.last_writes(t.topic_records)), changes)


def dropped_event_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Adds valid events that ingest dropped to the serving table; returns them."""
    t = open_tables(spark, folder)
    table = KeyedTable.for_events(new_run_dir(spark, "serving"))
    table.write_batch(events.to_serving(events.accepted_events(events.decode_events(t.topic_records))), 0)
    dropped = stage(spark, recovery.dropped_events(t.topic_records, table.current(spark)), "recovered-events")
    table.write_batch(dropped, 1)
    return dropped
