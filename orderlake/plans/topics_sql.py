"""DuckDB reference queries for the expected results of the topic plans."""

from orderlake.plans.shared_sql import (
    BOTH_TOPICS,
    ORDER_MESSAGES,
    ORDER_RECORDS,
    extract_json_integer,
)

MESSAGE_SCHEMA_DRIFT = f"""
SELECT topic, field.key AS field_name,
       CASE field.type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'fraction'
                       WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
                       ELSE lower(field.type) END AS json_type,
       CASE topic WHEN 'order'
            THEN field.key IN ('order_id', 'order_owner', 'order_value', 'timestamp')
            ELSE field.key IN ('order_owner', 'membership', 'timestamp') END AS declared,
       count(*) AS message_count, min(broker_ts) AS first_seen, max(broker_ts) AS last_seen
FROM {BOTH_TOPICS} records, json_each(records.doc) field
GROUP BY ALL
"""

NORMALIZE_EPOCH_UNITS = f"""
SELECT partition_no, offset_no, epoch_value,
       CASE WHEN epoch_value < 0 THEN 'unknown'
            WHEN epoch_value < 100_000_000_000 THEN 'seconds'
            WHEN epoch_value < 100_000_000_000_000 THEN 'millis'
            WHEN epoch_value < 100_000_000_000_000_000 THEN 'micros'
            ELSE 'unknown' END AS epoch_unit,
       make_timestamp(epoch_value * CASE epoch_unit
           WHEN 'seconds' THEN 1_000_000 WHEN 'millis' THEN 1_000 WHEN 'micros' THEN 1
       END) AS event_ts
FROM (SELECT *, {extract_json_integer("doc", "timestamp")} AS epoch_value FROM {ORDER_RECORDS})
"""

TOPIC_OFFSET_GAPS = f"""
SELECT topic, partition_no, lag(offset_no) OVER w + 1 AS first_missing,
       offset_no - 1 AS last_missing, offset_no - lag(offset_no) OVER w - 1 AS missing_count,
       lag(broker_ts) OVER w AS before_ts, broker_ts AS after_ts
FROM {BOTH_TOPICS}
WINDOW w AS (PARTITION BY topic, partition_no ORDER BY offset_no)
QUALIFY missing_count > 0
"""

INGEST_BACKLOG = f"""
WITH RECURSIVE minutes AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY topic ORDER BY minute_start) AS n
    FROM (SELECT topic, date_trunc('minute', broker_ts) AS minute_start, count(*) AS arrived
          FROM {BOTH_TOPICS} GROUP BY ALL)),
queue AS (
    SELECT topic, batch_cap, minute_start, arrived, greatest(arrived - batch_cap, 0) AS backlog, n
    FROM (SELECT *, unnest([10, 1000, 100000]) AS batch_cap FROM minutes WHERE n = 1)
    UNION ALL
    SELECT m.topic, batch_cap, m.minute_start, m.arrived,
           greatest(m.arrived - batch_cap + greatest(
               backlog - batch_cap * (date_diff('minute', q.minute_start, m.minute_start) - 1), 0
           ), 0),
           m.n
    FROM queue q JOIN minutes m ON m.topic = q.topic AND m.n = q.n + 1)
SELECT * EXCLUDE (n) FROM queue
"""

BROKER_PARTITION_LOAD = f"""
SELECT topic, partition_no, count(*) AS message_count,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS message_bytes,
       max(in_minute) AS peak_per_minute, count(*) / max(in_topic) AS message_share
FROM (SELECT *, count(*) OVER (PARTITION BY topic) AS in_topic,
             count(*) OVER (PARTITION BY topic, partition_no, date_trunc('minute', broker_ts))
                 AS in_minute
      FROM {BOTH_TOPICS})
GROUP BY ALL
"""

# Exact counts that the heavy-hitter summary approximates.
MESSAGES_PER_OWNER = f"""
SELECT order_owner, count(*) AS messages FROM {ORDER_MESSAGES}
WHERE order_owner IS NOT NULL GROUP BY ALL
"""
