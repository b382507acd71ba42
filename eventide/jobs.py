"""Catalogue of the ready-made jobs by name, for the command line and for
schedulers that start jobs by name."""

from __future__ import annotations

from eventide.operators.quality import scan_failed
from eventide.plans import answers, cdc, events, marts, metrics, quality, retrieval

JOBS = {
    "topic_scan": events.topic_scan, "event_decode": events.event_decode,
    "event_filter": events.event_filter, "serving_projection": events.serving_projection,
    "history_projection": events.history_projection, "events_upsert": events.events_upsert,
    "history_append": events.history_append, "event_encode": events.event_encode,
    "contract_validate": events.contract_validate, "event_quarantine": events.event_quarantine,
    "serving_rebuild_from_history": events.serving_rebuild_from_history,
    "history_compaction": events.history_compaction,
    "duplicate_delivery_report": events.duplicate_delivery_report,
    "late_events_hourly": events.late_events_hourly,
    "topic_offset_progress": events.topic_offset_progress,
    "contract_violation_summary": events.contract_violation_summary,
    "payload_key_profile": events.payload_key_profile,
    "cdc_decode_orders": cdc.cdc_decode_orders, "cdc_decode_customers": cdc.cdc_decode_customers,
    "cdc_snapshot_orders": cdc.cdc_snapshot_orders,
    "cdc_snapshot_customers": cdc.cdc_snapshot_customers,
    "orders_current": cdc.orders_current, "customers_current": cdc.customers_current,
    "stg_orders": cdc.stg_orders, "stg_customers": cdc.stg_customers,
    "order_summary": cdc.order_summary, "dim_customer_orders": cdc.dim_customer_orders,
    "cdc_change_counts": cdc.cdc_change_counts,
    "order_status_transitions": cdc.order_status_transitions, "table_counts": cdc.table_counts,
    "cdc_reconcile": cdc.cdc_reconcile, "cdc_capture_lag": cdc.cdc_capture_lag,
    "stg_events": marts.stg_events, "fct_event_hourly": marts.fct_event_hourly,
    "events_by_producer": marts.events_by_producer,
    "producer_latency_quantiles": marts.producer_latency_quantiles,
    "model_materialize": marts.model_materialize, "mart_refresh": marts.mart_refresh,
    "check_row_count": quality.check_row_count, "check_missing": quality.check_missing,
    "check_duplicates": quality.check_duplicates,
    "check_valid_values": quality.check_valid_values,
    "check_valid_min": quality.check_valid_min, "check_freshness": quality.check_freshness,
    "serving_freshness_by_producer": quality.serving_freshness_by_producer,
    "quality_scan": quality.quality_scan, "scan_results": quality.scan_results,
    "test_not_null": quality.test_not_null, "test_unique": quality.test_unique,
    "test_accepted_values": quality.test_accepted_values,
    "healthy_targets": metrics.healthy_targets,
    "target_availability": metrics.target_availability,
    "topic_record_rate": metrics.topic_record_rate,
    "target_uptime_daily": metrics.target_uptime_daily,
    "corpus_scan": retrieval.corpus_scan, "source_kind": retrieval.source_kind,
    "text_chunk": retrieval.text_chunk, "chunk_identity": retrieval.chunk_identity,
    "text_embed": retrieval.text_embed, "index_stats": retrieval.index_stats,
    "index_rebuild": retrieval.index_rebuild, "index_change_set": retrieval.index_change_set,
    "vector_topk": retrieval.vector_topk, "vector_topk_approx": retrieval.vector_topk_approx,
    "topk_recall_report": retrieval.topk_recall_report,
    "context_assemble": retrieval.context_assemble,
    "question_intake": answers.question_intake, "plan_route": answers.plan_route,
    "sql_screen": answers.sql_screen, "sql_request_audit": answers.sql_request_audit,
    "guarded_query": answers.guarded_query, "sql_table_access": answers.sql_table_access,
    "customers_history": cdc.customers_history, "order_book_daily": cdc.order_book_daily,
    "cdc_lost_changes": cdc.cdc_lost_changes, "checkout_enrichment": events.checkout_enrichment,
    "event_flow_hourly": events.event_flow_hourly, "target_outages": metrics.target_outages,
    "user_sessions": events.user_sessions, "checkout_order_drift": events.checkout_order_drift,
    "dropped_event_recovery": events.dropped_event_recovery,
    "question_search": retrieval.question_search,
}

# Jobs that judge the data, and whether their result is a pass.
PASSED = {
    "quality_scan": lambda result: not scan_failed(result),
    "scan_results": lambda result: not scan_failed(result),
    "mart_refresh": marts.refresh_passed,
    "cdc_reconcile": cdc.reconcile_passed,
}
