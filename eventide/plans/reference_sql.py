"""Reference SQL for jobs whose result plain SQL can state.

Each statement runs on DuckDB over the same input tables, registered as
views under their names, and is the independent statement of what a job
returns; the tests compare the job's output with it as a multiset.
"""

from __future__ import annotations

# Accepted-or-not decoding of event records, shared by the event statements.
DECODED_EVENTS = r"""
raw AS (
  SELECT topic, "partition", "offset", record_ts,
         CASE WHEN json_type(TRY_CAST(value AS JSON)) = 'OBJECT' THEN TRY_CAST(value AS JSON) END AS j
  FROM topic_records
  WHERE regexp_full_match(topic, 'app[.](python|php)[.]events[.]v1')
),
txt AS (
  SELECT *,
    CASE json_type(j, '$.event_id') WHEN 'VARCHAR' THEN json_extract_string(j, '$.event_id')
         WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.event_id')::VARCHAR END AS t_event_id,
    CASE json_type(j, '$.event_type') WHEN 'VARCHAR' THEN json_extract_string(j, '$.event_type')
         WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.event_type')::VARCHAR END AS t_event_type,
    CASE json_type(j, '$.event_version') WHEN 'VARCHAR' THEN json_extract_string(j, '$.event_version')
         WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.event_version')::VARCHAR END AS t_event_version,
    CASE json_type(j, '$.producer') WHEN 'VARCHAR' THEN json_extract_string(j, '$.producer')
         WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.producer')::VARCHAR END AS t_producer,
    CASE json_type(j, '$.occurred_at') WHEN 'VARCHAR' THEN json_extract_string(j, '$.occurred_at')
         WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.occurred_at')::VARCHAR END AS t_occurred_at,
    CASE json_type(j, '$.ingested_at') WHEN 'VARCHAR' THEN json_extract_string(j, '$.ingested_at')
         WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.ingested_at')::VARCHAR END AS t_ingested_at,
    CASE json_type(j, '$.correlation_id') WHEN 'VARCHAR' THEN json_extract_string(j, '$.correlation_id')
         WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.correlation_id')::VARCHAR END AS t_correlation_id,
    CASE json_type(j, '$.partition_key') WHEN 'VARCHAR' THEN json_extract_string(j, '$.partition_key')
         WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.partition_key')::VARCHAR END AS t_partition_key,
    CASE WHEN json_type(j, '$.payload') = 'OBJECT' THEN json_extract(j, '$.payload') END AS t_payload
  FROM raw
),
decoded AS (
  SELECT
    t_event_id AS event_id, t_event_type AS event_type,
    CASE WHEN regexp_full_match(t_event_version, '-?[0-9]+') THEN TRY_CAST(t_event_version AS INTEGER) END
      AS event_version,
    t_producer AS producer,
    CASE WHEN regexp_full_match(t_occurred_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}([.]\d+)?Z') THEN
      try_strptime(substr(t_occurred_at, 1, 19), '%Y-%m-%dT%H:%M:%S')
      + to_milliseconds(CAST(rpad(coalesce(regexp_extract(t_occurred_at, '[.](\d+)', 1), ''), 3, '0') AS INTEGER))
    END AS occurred_at,
    CASE WHEN regexp_full_match(t_ingested_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}([.]\d+)?Z') THEN
      try_strptime(substr(t_ingested_at, 1, 19), '%Y-%m-%dT%H:%M:%S')
      + to_milliseconds(CAST(rpad(coalesce(regexp_extract(t_ingested_at, '[.](\d+)', 1), ''), 3, '0') AS INTEGER))
    END AS ingested_at,
    t_correlation_id AS correlation_id, t_partition_key AS partition_key,
    CASE WHEN t_payload IS NOT NULL THEN map_from_entries(list_transform(json_keys(t_payload), lambda k: {
      'key': k,
      'value': CASE json_type(t_payload, '$."' || k || '"') WHEN 'VARCHAR'
                    THEN json_extract_string(t_payload, '$."' || k || '"')
                    WHEN 'NULL' THEN NULL
                    ELSE json_extract(t_payload, '$."' || k || '"')::VARCHAR END})) END AS payload,
    topic AS source_topic, "partition" AS kafka_partition, "offset" AS kafka_offset, record_ts
  FROM txt
),
accepted AS (SELECT * FROM decoded WHERE event_id IS NOT NULL AND occurred_at IS NOT NULL),
serving AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id
                                 ORDER BY kafka_offset DESC, kafka_partition DESC, source_topic DESC) AS rn
    FROM accepted) WHERE rn = 1
),
stg AS (
  SELECT *, CAST(date_diff('millisecond', occurred_at, ingested_at) AS BIGINT) AS producer_latency_ms
  FROM serving
)
"""

CAPTURED = r"""
orders_raw AS (
  SELECT CASE WHEN json_type(TRY_CAST(value AS JSON)) = 'OBJECT' THEN TRY_CAST(value AS JSON) END AS v,
         "partition" AS kafka_partition, "offset" AS kafka_offset
  FROM change_records WHERE topic = 'cdc.mysql.inventory.orders'
),
orders_log AS (
  SELECT json_extract_string(v, '$.op') AS op,
         CASE WHEN json_extract_string(v, '$.op') = 'd' THEN json_extract(v, '$.before') ELSE json_extract(v, '$.after') END AS img,
         kafka_partition, kafka_offset
  FROM orders_raw WHERE json_extract_string(v, '$.op') IN ('r', 'c', 'u', 'd')
),
orders_changes AS (
  SELECT op, TRY_CAST(json_extract(img, '$.id') AS BIGINT) AS id,
         TRY_CAST(json_extract(img, '$.customer_id') AS BIGINT) AS customer_id,
         json_extract_string(img, '$.status') AS status,
         TRY_CAST(json_extract_string(img, '$.amount') AS DECIMAL(12,2)) AS amount,
         kafka_partition, kafka_offset
  FROM orders_log WHERE json_type(img) = 'OBJECT'
),
orders_all AS (
  SELECT 'r' AS op, id, customer_id, status, amount, NULL::INTEGER AS kafka_partition,
         -1::BIGINT AS kafka_offset FROM source_orders
  UNION ALL SELECT * FROM orders_changes
),
orders_current AS (
  SELECT id, customer_id, status, amount FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY kafka_offset DESC, kafka_partition DESC NULLS LAST) AS rn
    FROM orders_all) WHERE rn = 1 AND op <> 'd'
),
customers_raw AS (
  SELECT CASE WHEN json_type(TRY_CAST(value AS JSON)) = 'OBJECT' THEN TRY_CAST(value AS JSON) END AS v,
         "partition" AS kafka_partition, "offset" AS kafka_offset
  FROM change_records WHERE topic = 'cdc.postgres.public.customers'
),
customers_log AS (
  SELECT json_extract_string(v, '$.op') AS op,
         CASE WHEN json_extract_string(v, '$.op') = 'd' THEN json_extract(v, '$.before') ELSE json_extract(v, '$.after') END AS img,
         kafka_partition, kafka_offset
  FROM customers_raw WHERE json_extract_string(v, '$.op') IN ('r', 'c', 'u', 'd')
),
customers_changes AS (
  SELECT op, TRY_CAST(json_extract(img, '$.id') AS BIGINT) AS id,
         json_extract_string(img, '$.email') AS email,
         json_extract_string(img, '$.full_name') AS full_name,
         json_extract_string(img, '$.status') AS status, kafka_partition, kafka_offset
  FROM customers_log WHERE json_type(img) = 'OBJECT'
),
customers_all AS (
  SELECT 'r' AS op, id, email, full_name, status, NULL::INTEGER AS kafka_partition,
         -1::BIGINT AS kafka_offset FROM source_customers
  UNION ALL SELECT * FROM customers_changes
),
customers_current AS (
  SELECT id, email, full_name, status FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY kafka_offset DESC, kafka_partition DESC NULLS LAST) AS rn
    FROM customers_all) WHERE rn = 1 AND op <> 'd'
),
order_summary AS (
  SELECT customer_id, count(*) AS order_count, CAST(sum(amount) AS DECIMAL(22,2)) AS lifetime_value,
         max(id) AS latest_order_id
  FROM orders_current GROUP BY customer_id
),
dim AS (
  SELECT c.id AS customer_id, c.email, c.full_name, c.status AS customer_status,
         coalesce(s.order_count, 0) AS order_count,
         coalesce(s.lifetime_value, 0)::DECIMAL(22,2) AS lifetime_value, s.latest_order_id
  FROM customers_current c LEFT JOIN order_summary s ON s.customer_id = c.id
)
"""

SAMPLES = r"""
clean AS (
  SELECT metric, list_sort(map_entries(labels)) AS series, ts, max(value) AS value,
         any_value(labels) AS labels
  FROM metric_samples WHERE NOT (value::VARCHAR ILIKE 'nan')
  GROUP BY metric, series, ts
)
"""

# Decoded times are UTC wall clocks; as instants they are read in UTC.
INSTANTS = ("timezone('UTC', occurred_at) AS occurred_at, "
            "timezone('UTC', ingested_at) AS ingested_at")

REFERENCE_SQL: dict[str, str] = {
    "event_decode": f"""WITH {DECODED_EVENTS}
        SELECT * EXCLUDE (record_ts) REPLACE ({INSTANTS}) FROM decoded""",
    "event_filter": f"""WITH {DECODED_EVENTS}
        SELECT * EXCLUDE (record_ts) REPLACE ({INSTANTS}) FROM accepted""",
    "history_projection": f"""WITH {DECODED_EVENTS}
        SELECT * EXCLUDE (record_ts) REPLACE ({INSTANTS}), CAST(occurred_at AS DATE) AS event_date
        FROM accepted""",
    "events_upsert": f"""WITH {DECODED_EVENTS}
        SELECT event_id, event_type, event_version, producer, occurred_at, ingested_at,
               correlation_id, partition_key, source_topic, kafka_partition, kafka_offset
        FROM serving""",
    "stg_events": f"""WITH {DECODED_EVENTS}
        SELECT event_id, event_type, event_version, producer, occurred_at, ingested_at,
               correlation_id, partition_key, source_topic, kafka_partition, kafka_offset,
               producer_latency_ms FROM stg""",
    "fct_event_hourly": f"""WITH {DECODED_EVENTS}
        SELECT date_trunc('hour', occurred_at) AS event_hour, producer, event_type,
               count(*) AS event_count, avg(producer_latency_ms) AS avg_producer_latency_ms,
               max(ingested_at) AS last_ingested_at
        FROM stg GROUP BY ALL""",
    "events_by_producer": f"""WITH {DECODED_EVENTS}
        SELECT producer, count(*) AS event_count FROM serving GROUP BY producer""",
    "duplicate_delivery_report": f"""WITH {DECODED_EVENTS}
        SELECT source_topic, CAST(occurred_at AS DATE) AS event_date, count(*) AS history_rows,
               count(DISTINCT event_id) AS distinct_event_ids,
               count(*) - count(DISTINCT event_id) AS extra_rows
        FROM accepted GROUP BY ALL""",
    "late_events_hourly": f"""WITH {DECODED_EVENTS},
        wm AS (
          SELECT *, max(occurred_at) OVER (ORDER BY record_ts
                  RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP)
                  - INTERVAL 10 SECOND AS watermark
          FROM accepted)
        SELECT timezone('UTC', date_trunc('hour', occurred_at)) AS event_hour, producer,
               count(*) AS events,
               count(*) FILTER (WHERE occurred_at < watermark) AS late_events,
               max(epoch(watermark) - epoch(occurred_at)) FILTER (WHERE occurred_at < watermark)
                 AS max_lateness_seconds
        FROM wm GROUP BY ALL""",
    "topic_offset_progress": """
        WITH u AS (SELECT topic, "partition", "offset" FROM topic_records
                   UNION ALL SELECT topic, "partition", "offset" FROM change_records)
        SELECT topic, "partition" AS partition, count(*) AS records, min("offset") AS min_offset,
               max("offset") AS max_offset,
               max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing_offsets
        FROM u GROUP BY ALL""",
    "topic_scan": """
        SELECT key, value, topic, "partition" AS partition, "offset" AS offset FROM topic_records
        WHERE regexp_full_match(topic, 'app[.](python|php)[.]events[.]v1')
        UNION ALL
        SELECT key, value, topic, "partition", "offset" FROM change_records
        WHERE regexp_full_match(topic, 'app[.](python|php)[.]events[.]v1')""",
    "cdc_decode_orders": f"WITH {CAPTURED} SELECT * FROM orders_changes",
    "cdc_decode_customers": f"WITH {CAPTURED} SELECT * FROM customers_changes",
    "orders_current": f"WITH {CAPTURED} SELECT * FROM orders_current",
    "customers_current": f"WITH {CAPTURED} SELECT * FROM customers_current",
    "stg_orders": f"""WITH {CAPTURED} SELECT id AS order_id, customer_id, status AS order_status,
        amount FROM orders_current""",
    "stg_customers": f"""WITH {CAPTURED} SELECT id AS customer_id, email, full_name,
        status AS customer_status FROM customers_current""",
    "order_summary": f"WITH {CAPTURED} SELECT * FROM order_summary",
    "dim_customer_orders": f"WITH {CAPTURED} SELECT * FROM dim",
    "cdc_reconcile": f"""WITH {CAPTURED},
        pairs AS (
          SELECT 'orders' AS table_name, (SELECT count(*) FROM source_orders) AS source_count,
                 (SELECT count(*) FROM orders_current) AS serving_count
          UNION ALL
          SELECT 'customers', (SELECT count(*) FROM source_customers),
                 (SELECT count(*) FROM customers_current))
        SELECT *, abs(source_count - serving_count) AS delta,
               abs(source_count - serving_count) <= 10 AS passed FROM pairs""",
    "cdc_change_counts": """
        WITH d AS (SELECT topic, key, value, min(record_ts) AS record_ts FROM change_records
                   WHERE topic IN ('cdc.mysql.inventory.orders', 'cdc.postgres.public.customers')
                   GROUP BY topic, key, value),
        dv AS (SELECT *, CASE WHEN json_type(TRY_CAST(value AS JSON)) = 'OBJECT'
                              THEN TRY_CAST(value AS JSON) END AS v FROM d),
        p AS (SELECT CASE topic WHEN 'cdc.mysql.inventory.orders' THEN 'orders' ELSE 'customers' END
                       AS table_name,
                     json_extract_string(v, '$.op') AS op0,
                     TRY_CAST(json_extract(v, '$.ts_ms') AS BIGINT) AS ts_ms,
                     record_ts FROM dv)
        SELECT table_name, coalesce(op0, 'invalid') AS op,
               timezone('UTC', date_trunc('hour', timezone('UTC',
                 CASE WHEN op0 IS NULL THEN record_ts ELSE make_timestamptz(ts_ms * 1000) END)))
                 AS change_hour,
               count(*) AS changes
        FROM p GROUP BY ALL""",
    "order_status_transitions": """
        WITH d AS (SELECT DISTINCT key, value FROM change_records
                   WHERE topic = 'cdc.mysql.inventory.orders'),
        v AS (SELECT CASE WHEN json_type(TRY_CAST(value AS JSON)) = 'OBJECT'
                          THEN TRY_CAST(value AS JSON) END AS v FROM d)
        SELECT json_extract_string(v, '$.before.status') AS from_status,
               json_extract_string(v, '$.after.status') AS to_status, count(*) AS transitions
        FROM v WHERE json_extract_string(v, '$.op') = 'u' GROUP BY ALL""",
    "check_valid_min": f"""WITH {CAPTURED}
        SELECT 'orders_current' AS table_name, 'amount' AS column_name,
               count(*) FILTER (WHERE amount < 0) AS invalid_count,
               count(*) FILTER (WHERE amount < 0) = 0 AS passed FROM orders_current""",
    "check_freshness": f"""WITH {DECODED_EVENTS}
        SELECT 'events_realtime' AS table_name, max(occurred_at) AS newest,
               epoch(TIMESTAMPTZ '2026-03-09 00:05:00+00') - epoch(max(occurred_at)) AS age_seconds,
               coalesce(epoch(TIMESTAMPTZ '2026-03-09 00:05:00+00') - epoch(max(occurred_at)) < 900, false)
                 AS passed
        FROM serving""",
    "test_accepted_values": f"""WITH {DECODED_EVENTS}
        SELECT producer AS value, count(*) AS occurrences FROM stg
        WHERE producer IS NOT NULL AND producer NOT IN ('python-generator', 'php-generator')
        GROUP BY producer""",
    "healthy_targets": f"""WITH {SAMPLES},
        w AS (SELECT series, arg_max(value, ts) AS value FROM clean
              WHERE metric = 'up' AND ts > TIMESTAMPTZ '2026-03-09 00:00:00+00' - INTERVAL 5 MINUTE
                AND ts <= TIMESTAMPTZ '2026-03-09 00:00:00+00' GROUP BY series)
        SELECT sum(value) AS healthy, count(*) AS series_seen FROM w""",
    "target_availability": f"""WITH {SAMPLES}
        SELECT labels['job'] AS job, labels['instance'] AS instance,
               make_timestamptz((epoch_us(ts) // 3600000000) * 3600000000) AS window_start,
               arg_max(value, ts) AS up
        FROM clean WHERE metric = 'up'
        GROUP BY series, labels['job'], labels['instance'], window_start""",
    "target_uptime_daily": f"""WITH {SAMPLES}
        SELECT labels['job'] AS job, labels['instance'] AS instance,
               CAST(timezone('UTC', ts) AS DATE) AS day,
               count(DISTINCT ts) AS samples, avg(CASE WHEN value = 1 THEN 1.0 ELSE 0.0 END) AS up_ratio
        FROM clean WHERE metric = 'up' GROUP BY ALL""",
    "topic_record_rate": f"""WITH {SAMPLES},
        s AS (SELECT series, labels['topic'] AS topic, ts, value,
                     lag(value) OVER (PARTITION BY series ORDER BY ts) AS prev,
                     lag(ts) OVER (PARTITION BY series ORDER BY ts) AS prev_ts
              FROM clean WHERE metric = 'kafka_topic_partition_current_offset'),
        inst AS (SELECT DISTINCT make_timestamptz(((epoch_us(ts) + 59999999) // 60000000) * 60000000
                                                   + i * 60000000) AS t
                 FROM s, range(0, 5) r(i)),
        win AS (SELECT inst.t, s.series, s.topic, s.ts, s.value, s.prev, s.prev_ts
                FROM inst JOIN s ON s.ts > inst.t - INTERVAL 5 MINUTE AND s.ts <= inst.t),
        per AS (SELECT t, series, any_value(topic) AS topic, count(*) AS n,
                       sum(CASE WHEN prev_ts > t - INTERVAL 5 MINUTE
                                THEN CASE WHEN value >= prev THEN value - prev ELSE value END END) AS inc,
                       epoch(max(ts)) - epoch(min(ts)) AS span
                FROM win GROUP BY t, series)
        SELECT topic, t AS ts, sum(inc / span) AS records_per_second FROM per WHERE n >= 2
        GROUP BY topic, t""",
    "question_intake": """
        SELECT question_id,
               coalesce(length(question) BETWEEN 3 AND 2000, false)
                 AND (max_sources IS NULL OR max_sources BETWEEN 1 AND 12) AS accepted,
               CASE WHEN coalesce(length(question) BETWEEN 3 AND 2000, false)
                         AND (max_sources IS NULL OR max_sources BETWEEN 1 AND 12)
                    THEN coalesce(max_sources, 6) END AS max_sources_used,
               CASE WHEN NOT coalesce(length(question) BETWEEN 3 AND 2000, false) THEN 'question_length'
                    WHEN NOT (max_sources IS NULL OR max_sources BETWEEN 1 AND 12) THEN 'max_sources' END
                 AS reason
        FROM questions""",
    "sql_request_audit": None,
    "serving_freshness_by_producer": f"""WITH {DECODED_EVENTS}
        SELECT producer, max(occurred_at) AS newest,
               epoch(TIMESTAMPTZ '2026-03-09 00:05:00+00') - epoch(max(occurred_at)) AS age_seconds,
               coalesce(epoch(TIMESTAMPTZ '2026-03-09 00:05:00+00') - epoch(max(occurred_at)) < 900, false)
                 AS passed
        FROM serving GROUP BY producer""",
    "payload_key_profile": f"""WITH {DECODED_EVENTS},
        per_type AS (SELECT event_type, count(*) AS type_events FROM accepted GROUP BY event_type),
        k AS (SELECT event_type, unnest(map_keys(payload)) AS payload_key,
                     unnest(map_values(payload)) AS payload_value
              FROM accepted WHERE payload IS NOT NULL)
        SELECT k.event_type, payload_key, count(*) AS events, count(*) / any_value(p.type_events) AS share,
               count(*) FILTER (WHERE payload_value IS NULL) AS null_values
        FROM k JOIN per_type p ON k.event_type IS NOT DISTINCT FROM p.event_type
        GROUP BY k.event_type, payload_key""",
    "cdc_capture_lag": """
        WITH v AS (
          SELECT CASE topic WHEN 'cdc.mysql.inventory.orders' THEN 'orders' ELSE 'customers' END AS table_name,
                 record_ts,
                 TRY_CAST(json_extract(CASE WHEN json_type(TRY_CAST(value AS JSON)) = 'OBJECT'
                                            THEN TRY_CAST(value AS JSON) END, '$.ts_ms') AS BIGINT) AS ts_ms
          FROM change_records
          WHERE topic IN ('cdc.mysql.inventory.orders', 'cdc.postgres.public.customers'))
        SELECT table_name,
               timezone('UTC', date_trunc('hour', timezone('UTC', make_timestamptz(ts_ms * 1000))))
                 AS change_hour,
               count(*) AS changes, avg((epoch_us(record_ts) - ts_ms * 1000) / 1e6) AS avg_lag_seconds,
               max((epoch_us(record_ts) - ts_ms * 1000) / 1e6) AS max_lag_seconds
        FROM v WHERE ts_ms IS NOT NULL GROUP BY ALL""",
}

REFERENCE_SQL = {k: v for k, v in REFERENCE_SQL.items() if v}


def all_queries() -> dict[str, str]:
    return dict(REFERENCE_SQL)
