"""DuckDB reference queries for the expected results of the ingest plans."""

from orderlake.plans.shared_sql import (
    HOUR_COLUMNS_SQL,
    MEMBER_MESSAGES,
    ORDER_COLUMNS_SQL,
    ORDER_MESSAGES,
    RAW_MEMBERS,
    RAW_ORDERS,
    TOTALS_SQL,
    extract_json_integer,
    extract_json_object,
)

INGEST_ORDERS = f"SELECT {ORDER_COLUMNS_SQL}, {HOUR_COLUMNS_SQL} FROM {ORDER_MESSAGES}"

INGEST_MEMBERS = f"SELECT order_owner, membership, event_ts FROM {MEMBER_MESSAGES}"

INGEST_BOTH_TOPICS = f"""
SELECT topic, order_owner, count(*) AS row_count,
       min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM (SELECT 'order' AS topic, order_owner, event_ts FROM {ORDER_MESSAGES}
      UNION ALL SELECT 'member', order_owner, event_ts FROM {MEMBER_MESSAGES})
GROUP BY ALL
"""

CONCURRENT_APPENDS = f"""
SELECT (partition_no & 3)::INTEGER AS writer_no, {HOUR_COLUMNS_SQL}, {TOTALS_SQL}
FROM {ORDER_MESSAGES} GROUP BY ALL
"""

QUARANTINE_ORDER_MESSAGES = f"""
SELECT partition_no, offset_no,
       CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
            WHEN doc IS NULL THEN 'unreadable'
            WHEN order_id IS NULL THEN 'no_order_id'
            WHEN coalesce(order_owner, '') = '' THEN 'no_owner'
            WHEN order_value IS NULL THEN 'no_value'
            WHEN event_ts IS NULL THEN 'no_time'
            WHEN {extract_json_integer("key_doc", "order_id")} <> order_id THEN 'key_mismatch'
       END AS reason
FROM (SELECT *, {extract_json_object("msg_key")} AS key_doc FROM {ORDER_MESSAGES})
WHERE reason IS NOT NULL
"""

QUARANTINE_MEMBER_MESSAGES = f"""
SELECT * FROM (
    SELECT partition_no, offset_no,
           CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
                WHEN doc IS NULL THEN 'unreadable'
                WHEN coalesce(order_owner, '') = '' THEN 'no_owner'
                WHEN event_ts IS NULL THEN 'no_time'
                WHEN membership IS NULL THEN 'no_tier'
                WHEN tier_rank IS NULL THEN 'unknown_tier'
           END AS reason,
           membership
    FROM {MEMBER_MESSAGES} LEFT JOIN membership_tiers USING (membership))
WHERE reason IS NOT NULL
"""

STREAM_DEDUP_ORDERS = f"""
SELECT DISTINCT {ORDER_COLUMNS_SQL} FROM {ORDER_MESSAGES} WHERE order_id IS NOT NULL AND event_ts IS NOT NULL
"""

STREAM_ENRICH_FROM_TABLE = f"""
WITH last_known AS (
    SELECT order_owner, membership FROM {RAW_MEMBERS} WHERE event_ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_owner ORDER BY event_ts DESC, membership NULLS LAST) = 1)
SELECT partition_no, offset_no, {ORDER_COLUMNS_SQL}, membership
FROM {ORDER_MESSAGES} LEFT JOIN last_known USING (order_owner)
"""

REPLAY_MISSING_ORDERS = f"""
SELECT {ORDER_COLUMNS_SQL}, {HOUR_COLUMNS_SQL} FROM {ORDER_MESSAGES} sent
WHERE NOT (order_id IS NULL AND order_owner IS NULL AND order_value IS NULL AND event_ts IS NULL)
  AND NOT EXISTS (
    SELECT 1 FROM {RAW_ORDERS} kept
    WHERE kept.order_id IS NOT DISTINCT FROM sent.order_id
      AND kept.order_owner IS NOT DISTINCT FROM sent.order_owner
      AND kept.order_value IS NOT DISTINCT FROM sent.order_value
      AND kept.event_ts IS NOT DISTINCT FROM sent.event_ts)
QUALIFY row_number() OVER (PARTITION BY {ORDER_COLUMNS_SQL} ORDER BY broker_ts) = 1
"""

DEDUP_RAW_ORDERS = f"""
SELECT {ORDER_COLUMNS_SQL}, {HOUR_COLUMNS_SQL}, commit_ts, count(*) OVER (PARTITION BY {ORDER_COLUMNS_SQL}) AS copies
FROM {RAW_ORDERS}
QUALIFY row_number() OVER (PARTITION BY {ORDER_COLUMNS_SQL} ORDER BY commit_ts, {HOUR_COLUMNS_SQL}) = 1
"""

# Expected payload values of the exported messages.
ORDERS_IN_EPOCH_MILLIS = """
SELECT order_id, order_owner, order_value, (time - (time % 1000 + 1000) % 1000) // 1000 AS epoch_ms
FROM (SELECT *, epoch_us(event_ts) AS time FROM raw_orders)
"""

WIDEN_ORDER_SCHEMA = f"""
SELECT {ORDER_COLUMNS_SQL}, if(broker_ts >= '2023-01-04 12:00', doc ->> '$.channel', NULL) AS channel, {HOUR_COLUMNS_SQL}
FROM {ORDER_MESSAGES}
"""
