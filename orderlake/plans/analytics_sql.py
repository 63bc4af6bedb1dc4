"""DuckDB reference queries for the expected results of the analytics plans."""

from orderlake.plans.shared_sql import (
    CURATED,
    ENRICHED_COLUMNS_SQL,
    HOUR_COLUMNS_SQL,
    MEMBER_MESSAGES,
    ORDER_COLUMNS_SQL,
    PROCESSED,
    RAW_MEMBERS,
    RAW_ORDERS,
    TOTALS_SQL,
    newest,
)

_HAS_OWNER_AND_EVENT_TS = "order_owner IS NOT NULL AND event_ts IS NOT NULL"
_ORDER_TABLES = {
    "raw_orders": f"(SELECT {ORDER_COLUMNS_SQL}, {HOUR_COLUMNS_SQL} FROM {RAW_ORDERS})",
    "curated_orders": f"(SELECT {ENRICHED_COLUMNS_SQL} FROM {CURATED})",
    "processed_orders": PROCESSED,
}

REVISIONS = f"""(
    SELECT order_id, event_ts, min(order_value) AS order_value FROM {RAW_ORDERS}
    WHERE order_id IS NOT NULL AND order_value IS NOT NULL AND event_ts IS NOT NULL
    GROUP BY ALL)"""

TABLE_HEALTH_CHECK = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, count(*) AS row_count,
           count(*) - count(order_id) AS null_ids, count(*) - count(order_owner) AS null_owners,
           count(*) - count(order_value) AS null_values, count(*) - count(event_ts) AS null_times,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table_sql})) AS repeated_rows,
           (SELECT count(order_id)
            FROM (SELECT order_id FROM {table_sql} GROUP BY 1 HAVING count(*) > 1)) AS repeated_ids,
           count(*) FILTER (strlen(order_owner) > 20) AS wide_owners,
           min(event_ts) AS first_ts, max(event_ts) AS last_ts
    FROM {table_sql}
    """ for name, table_sql in _ORDER_TABLES.items())

TIER_VALUE_ROLLUP = f"""
SELECT ['day_tier', 'day', 'tier', 'total'][grouping(event_date, membership) + 1] AS grain,
       event_date, membership, {TOTALS_SQL}, avg(order_value) AS value_mean
FROM (SELECT *, event_ts::DATE AS event_date FROM {PROCESSED})
GROUP BY CUBE (event_date, membership)
"""

TOP_OWNERS_PER_TIER = f"""
SELECT membership,
       (row_number() OVER (PARTITION BY membership ORDER BY value_sum DESC, order_owner))::INTEGER
           AS owner_rank,
       order_owner, value_sum, row_count
FROM (SELECT membership, order_owner, {TOTALS_SQL}
      FROM {PROCESSED} JOIN membership_tiers USING (membership)
      WHERE order_value IS NOT NULL GROUP BY ALL)
QUALIFY owner_rank <= 10
"""

ORDER_BOOK_DAILY = f"""
SELECT book_date, count(*) AS order_count, count(*) FILTER (opened = book_date) AS new_orders,
       sum(standing_value)::BIGINT AS book_value
FROM (SELECT book_date, order_id, min(event_ts)::DATE AS opened,
             arg_max(order_value, event_ts) AS standing_value
      FROM (SELECT DISTINCT event_ts::DATE AS book_date FROM {REVISIONS})
      JOIN {REVISIONS} ON event_ts::DATE <= book_date
      GROUP BY ALL)
GROUP BY book_date
"""

ORDER_VALUE_JUMPS = f"""
SELECT *, lag(event_ts) OVER w AS previous_ts, lag(order_value) OVER w AS previous_value,
       order_value::BIGINT - lag(order_value) OVER w AS value_change
FROM {REVISIONS} WINDOW w AS (PARTITION BY order_id ORDER BY event_ts)
QUALIFY abs(value_change) > 800
"""

ORDER_VERSION_HISTORY = f"""
WITH known AS (SELECT {ENRICHED_COLUMNS_SQL} FROM {PROCESSED} UNION ALL SELECT {ENRICHED_COLUMNS_SQL} FROM {CURATED})
SELECT order_id, event_ts AS valid_from, lead(event_ts) OVER w AS valid_to,
       row_number() OVER w AS version_no, order_owner, order_value, membership
FROM {newest("known", "order_id, event_ts")} WHERE order_id IS NOT NULL
WINDOW w AS (PARTITION BY order_id ORDER BY event_ts)
"""

LINKED_OWNER_GROUPS = """
WITH RECURSIVE named AS (
    SELECT DISTINCT order_id, order_owner FROM raw_orders WHERE order_owner <> ''),
links AS MATERIALIZED (
    SELECT DISTINCT a.order_owner AS linked, b.order_owner AS other
    FROM named a JOIN named b USING (order_id)),
reach AS (
    SELECT order_owner, order_owner AS linked FROM named
    UNION SELECT order_owner, other FROM reach JOIN links USING (linked))
SELECT order_owner, min(linked) AS group_owner, count(*) AS group_size FROM reach GROUP BY ALL
"""

MEMBERSHIP_PERIODS = f"""
WITH announced AS (
    SELECT order_owner, event_ts, min(membership) AS membership
    FROM {RAW_MEMBERS} m WHERE {_HAS_OWNER_AND_EVENT_TS} AND m.membership IS NOT NULL GROUP BY ALL),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY order_owner ORDER BY event_ts)
            - row_number() OVER (PARTITION BY order_owner, membership ORDER BY event_ts) AS run
    FROM announced)
SELECT order_owner, min(event_ts) AS valid_from,
       lead(min(event_ts)) OVER (PARTITION BY order_owner ORDER BY min(event_ts)) AS valid_to,
       membership, count(*) AS event_count
FROM runs GROUP BY order_owner, membership, run
"""

TIER_TRANSITIONS = f"""
WITH announced AS (
    SELECT order_owner, event_ts, min(membership) AS to_tier,
           arg_min(tier_rank, membership) AS to_rank
    FROM {RAW_MEMBERS} JOIN membership_tiers USING (membership) WHERE {_HAS_OWNER_AND_EVENT_TS} GROUP BY ALL)
SELECT from_tier, to_tier,
       CASE sign(to_rank - from_rank) WHEN 1 THEN 'up' WHEN 0 THEN 'same' ELSE 'down' END
           AS direction,
       count(*) AS transition_count, count(DISTINCT order_owner) AS owner_count
FROM (SELECT *, lag(to_tier) OVER w AS from_tier, lag(to_rank) OVER w AS from_rank
      FROM announced WINDOW w AS (PARTITION BY order_owner ORDER BY event_ts))
WHERE from_tier IS NOT NULL GROUP BY ALL
"""

THIN_MEMBER_EVENTS = f"""
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT order_owner, event_ts, membership, row_number() OVER (
        PARTITION BY order_owner ORDER BY event_ts, membership NULLS LAST) AS n
    FROM {RAW_MEMBERS} WHERE {_HAS_OWNER_AND_EVENT_TS}),
last_kept AS (
    SELECT * FROM numbered WHERE n = 1
    UNION ALL
    SELECT e.order_owner,
           CASE WHEN e.membership IS DISTINCT FROM k.membership
                  OR e.event_ts >= k.event_ts + INTERVAL 1 HOUR THEN e.event_ts ELSE k.event_ts END,
           e.membership, e.n
    FROM last_kept k JOIN numbered e ON e.order_owner = k.order_owner AND e.n = k.n + 1)
SELECT order_owner, event_ts, membership, count(*) - 1 AS dropped_rows FROM last_kept GROUP BY ALL
"""

UPSERT_CURRENT_MEMBERSHIP = f"""
SELECT * FROM (SELECT order_owner, membership, event_ts FROM {RAW_MEMBERS}
               UNION ALL SELECT order_owner, membership, event_ts FROM {MEMBER_MESSAGES})
WHERE {_HAS_OWNER_AND_EVENT_TS}
QUALIFY row_number() OVER (
    PARTITION BY order_owner ORDER BY event_ts DESC, membership NULLS LAST) = 1
"""

STREAM_HOURLY_OWNER_VALUES = f"""
SELECT order_owner, date_trunc('hour', event_ts) AS hour_start, {TOTALS_SQL},
       first(order_value ORDER BY event_ts, order_value) AS open_value,
       first(order_value ORDER BY event_ts DESC, order_value) AS close_value,
       min(order_value) AS low_value, max(order_value) AS high_value
FROM {RAW_ORDERS} WHERE {_HAS_OWNER_AND_EVENT_TS} AND order_value IS NOT NULL GROUP BY ALL
"""

STREAM_MEMBERSHIP_COVERAGE = f"""
WITH instants AS (
    SELECT order_owner, event_ts, count(*) AS copies,
           event_ts > lag(event_ts) OVER (PARTITION BY order_owner ORDER BY event_ts)
                      + INTERVAL 1 HOUR AS after_gap
    FROM {RAW_MEMBERS} WHERE {_HAS_OWNER_AND_EVENT_TS} GROUP BY order_owner, event_ts)
SELECT order_owner, min(event_ts) AS span_start, max(event_ts) + INTERVAL 1 HOUR AS span_end,
       sum(copies)::BIGINT AS row_count
FROM (SELECT *, count(*) FILTER (after_gap) OVER (
          PARTITION BY order_owner ORDER BY event_ts) AS span FROM instants)
GROUP BY order_owner, span
"""

STREAM_TIER_TOTALS = f"""
SELECT membership, count(*) AS order_count, sum(order_value)::BIGINT AS value_sum
FROM (SELECT * FROM {CURATED} WHERE order_id IS NOT NULL QUALIFY row_number() OVER (
          PARTITION BY order_id
          ORDER BY event_ts DESC, membership NULLS LAST, order_value NULLS LAST) = 1)
GROUP BY ALL
"""

# Exact counts for validating the hourly sketch estimates.
DISTINCT_ORDERS_AND_OWNERS = """
SELECT coalesce(ingest_date, 'all') AS period_name, count(*) AS row_count,
       count(DISTINCT order_id) AS order_count, count(DISTINCT order_owner) AS owner_count
FROM (SELECT *, concat_ws('-', ingest_year, ingest_month, ingest_day) AS ingest_date
      FROM raw_orders)
GROUP BY ROLLUP (ingest_date)
"""
