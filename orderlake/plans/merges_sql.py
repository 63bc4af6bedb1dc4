"""DuckDB reference queries for the expected results of the merge plans."""

from orderlake.plans.shared_sql import (
    CURATED,
    ENRICHED_COLUMNS_SQL,
    HOUR_COLUMNS_SQL,
    ORDER_COLUMNS_SQL,
    PROCESSED,
    RAW_MEMBERS,
    RAW_ORDERS,
    newest,
    build_join_query,
    build_upsert_query,
)

_SOURCE = f"(SELECT {ENRICHED_COLUMNS_SQL} FROM {newest(CURATED)})"

UPSERT_PROCESSED = f"SELECT * FROM {build_upsert_query(_SOURCE)}"

UPSERT_SUCCESSIVE_RUNS = f"""
WITH last_word AS (
    SELECT * FROM {newest(CURATED, "order_id, commit_ts::DATE")}
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY commit_ts DESC) = 1
         OR order_id IS NULL)
SELECT * FROM {build_upsert_query("last_word")}
"""

UPSERT_NEWEST_WINS = f"""
WITH known AS (SELECT {ENRICHED_COLUMNS_SQL} FROM {PROCESSED} UNION ALL SELECT {ENRICHED_COLUMNS_SQL} FROM {CURATED})
SELECT * FROM {newest("known")} WHERE order_id IS NOT NULL
"""

CREATE_AND_LOAD_PROCESSED = f"SELECT * FROM {_SOURCE}"

REBUILD_PROCESSED = f"SELECT * FROM {newest(build_join_query(RAW_ORDERS, RAW_MEMBERS))}"

LATEST_PER_ORDER = f"""
SELECT {ORDER_COLUMNS_SQL}, {HOUR_COLUMNS_SQL} FROM {RAW_ORDERS}
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY event_ts DESC NULLS LAST, order_owner NULLS LAST, order_value NULLS LAST, {HOUR_COLUMNS_SQL}) = 1
"""

MERGE_CHANGE_FEED = f"""
WITH altered AS (
    SELECT stored, source FROM (SELECT {ENRICHED_COLUMNS_SQL} FROM {PROCESSED}) stored
    JOIN {_SOURCE} source ON stored.order_id = source.order_id
    WHERE stored IS DISTINCT FROM source)
SELECT 'insert' AS change_type, * FROM {_SOURCE} ANTI JOIN {PROCESSED} USING (order_id)
UNION ALL SELECT 'update_before', unnest(stored) FROM altered
UNION ALL SELECT 'update_after', unnest(source) FROM altered
"""

MERGE_PARTITION_IMPACT = f"""
SELECT {HOUR_COLUMNS_SQL}, count(*) FILTER (role = 'before') AS rows_before,
       count(*) FILTER (role = 'out') AS rows_out, count(*) FILTER (role = 'in') AS rows_in,
       count(*) FILTER (role = 'after') AS rows_after
FROM (SELECT 'before' AS role, {HOUR_COLUMNS_SQL} FROM {PROCESSED}
      UNION ALL SELECT 'out', {HOUR_COLUMNS_SQL} FROM {PROCESSED} SEMI JOIN {_SOURCE} USING (order_id)
      UNION ALL SELECT 'in', {HOUR_COLUMNS_SQL}
                FROM {_SOURCE} LEFT JOIN (SELECT order_id FROM {PROCESSED}) USING (order_id)
      UNION ALL SELECT 'after', {HOUR_COLUMNS_SQL} FROM {build_upsert_query(_SOURCE)})
GROUP BY ALL
"""

STALE_OVERWRITE_AUDIT = f"""
SELECT order_id, stored_ts, max(event_ts) AS incoming_ts, count(*) AS incoming_rows,
       min(commit_ts) AS first_commit_ts
FROM {CURATED}
JOIN (SELECT order_id, max(event_ts) AS stored_ts FROM {PROCESSED} GROUP BY ALL) USING (order_id)
GROUP BY ALL HAVING incoming_ts < stored_ts
"""

AMBIGUOUS_LATEST_ORDERS = f"""
SELECT order_id, event_ts, count(*) AS tied_rows,
       count(DISTINCT [membership]) AS membership_count,
       count(DISTINCT [order_owner]) AS owner_count, count(DISTINCT [order_value]) AS value_count
FROM (SELECT * FROM {CURATED} WHERE order_id IS NOT NULL
      QUALIFY event_ts = max(event_ts) OVER (PARTITION BY order_id))
GROUP BY ALL HAVING greatest(membership_count, owner_count, value_count) > 1
"""
