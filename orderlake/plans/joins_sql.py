"""DuckDB reference queries for the expected results of the join plans."""

from orderlake.plans.shared_sql import (
    CURATED,
    CURATED_RECENT,
    ENRICHED_COLUMNS_SQL,
    HOUR_COLUMNS_SQL,
    ORDER_COLUMNS_SQL,
    RAW_MEMBERS,
    RAW_ORDERS,
    build_join_condition,
    build_join_query,
)

_NUMBERED_ORDERS = f"(SELECT *, row_number() OVER () AS row_no FROM {RAW_ORDERS})"
_RAW_TABLES_UNION = f"""(
    SELECT 'raw_orders' AS table_name, order_owner, event_ts, commit_ts FROM {RAW_ORDERS}
    UNION ALL SELECT 'raw_members', order_owner, event_ts, commit_ts FROM {RAW_MEMBERS})"""

JOIN_ORDERS_TO_MEMBERS = f"SELECT * FROM {build_join_query(RAW_ORDERS, RAW_MEMBERS)}"

JOIN_DROP_LATE_ROWS = f"""
WITH days AS (
    SELECT commit_ts::DATE AS delivered,
           max(event_ts) FILTER (table_name = 'raw_orders') - INTERVAL 2 HOUR AS by_orders,
           max(event_ts) FILTER (table_name = 'raw_members') - INTERVAL 3 HOUR AS by_members
    FROM {_RAW_TABLES_UNION} WHERE order_owner IS NOT NULL GROUP BY ALL),
cutoffs AS (
    SELECT delivered, max(by_orders) OVER w AS by_orders, max(by_members) OVER w AS by_members
    FROM days WINDOW w AS (ORDER BY delivered ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
timely_orders AS (
    SELECT * FROM {RAW_ORDERS} JOIN cutoffs ON commit_ts::DATE = delivered
    WHERE (event_ts <= by_orders AND event_ts <= by_members) IS NOT TRUE),
timely_members AS (
    SELECT * FROM {RAW_MEMBERS} JOIN cutoffs ON commit_ts::DATE = delivered
    WHERE (event_ts <= by_orders AND event_ts <= by_members) IS NOT TRUE)
SELECT * FROM {build_join_query("timely_orders", "timely_members")}
"""

JOIN_KEEP_UNMATCHED = f"""
SELECT order_id, o.order_owner, order_value, o.event_ts, membership, {HOUR_COLUMNS_SQL},
       m.event_ts IS NOT NULL AS is_matched
FROM {RAW_ORDERS} o LEFT JOIN {RAW_MEMBERS} m ON {build_join_condition()}
"""

BACKFILL_CURATED = f"""
SELECT {ENRICHED_COLUMNS_SQL} FROM {CURATED} ANTI JOIN {RAW_ORDERS} USING ({HOUR_COLUMNS_SQL})
UNION ALL {JOIN_ORDERS_TO_MEMBERS}
"""

INTERVAL_JOIN_BATCH = JOIN_ORDERS_TO_MEMBERS

RECONCILE_CURATED = f"""
WITH expected AS (SELECT {ENRICHED_COLUMNS_SQL} FROM {build_join_query(RAW_ORDERS, RAW_MEMBERS)}),
stored AS (SELECT {ENRICHED_COLUMNS_SQL} FROM {CURATED} UNION ALL SELECT {ENRICHED_COLUMNS_SQL} FROM {CURATED_RECENT})
SELECT {HOUR_COLUMNS_SQL}, count(*) FILTER (role = 'expected') AS expected_pairs,
       count(*) FILTER (role = 'stored') AS stored_pairs,
       count(*) FILTER (role = 'missing') AS missing_pairs,
       count(*) FILTER (role = 'surplus') AS surplus_pairs
FROM (SELECT 'raw' AS role, {HOUR_COLUMNS_SQL} FROM raw_orders
      UNION ALL SELECT 'expected', {HOUR_COLUMNS_SQL} FROM expected
      UNION ALL SELECT 'stored', {HOUR_COLUMNS_SQL} FROM stored
      UNION ALL SELECT 'missing', {HOUR_COLUMNS_SQL} FROM (FROM expected EXCEPT ALL FROM stored)
      UNION ALL SELECT 'surplus', {HOUR_COLUMNS_SQL} FROM (FROM stored EXCEPT ALL FROM expected))
GROUP BY {HOUR_COLUMNS_SQL} HAVING bool_or(role = 'raw')
"""

JOIN_DAY_RANGE = f"""
SELECT order_id, o.order_owner, order_value, o.event_ts, membership,
       count(*) AS pair_count, max(m.event_ts) AS last_member_ts
FROM {RAW_ORDERS} o JOIN {RAW_MEMBERS} m ON {build_join_condition(24)}
GROUP BY ALL
"""

MEMBERSHIP_AS_OF_ORDER = f"""
SELECT order_id, o.order_owner, order_value, o.event_ts, membership, m.event_ts AS member_ts
FROM {_NUMBERED_ORDERS} o
LEFT JOIN {RAW_MEMBERS} m ON o.order_owner = m.order_owner AND m.event_ts <= o.event_ts
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY m.event_ts DESC, membership NULLS LAST) = 1
"""

UNMATCHED_ORDER_REASONS = f"""
SELECT {ORDER_COLUMNS_SQL},
       CASE WHEN order_owner IS NULL THEN 'no_owner' WHEN event_ts IS NULL THEN 'no_time'
            WHEN first_ts IS NULL THEN 'unknown_owner' WHEN first_ts > event_ts THEN 'too_early'
            ELSE 'lapsed' END AS reason
FROM (SELECT * FROM {RAW_ORDERS} o ANTI JOIN {RAW_MEMBERS} m ON {build_join_condition()})
LEFT JOIN (SELECT order_owner, min(event_ts) AS first_ts FROM {RAW_MEMBERS} GROUP BY ALL)
USING (order_owner)
"""

JOIN_FANOUT_BY_RANGE = f"""
SELECT range_hours, match_count, count(*) AS order_rows, sum(order_value)::BIGINT AS value_sum
FROM (SELECT range_hours, row_no, order_value, count(m.event_ts) AS match_count
      FROM (SELECT *, unnest([1, 3, 24]) AS range_hours FROM {_NUMBERED_ORDERS}) o
      LEFT JOIN {RAW_MEMBERS} m ON {build_join_condition("range_hours")}
      GROUP BY ALL)
GROUP BY ALL
"""

OWNER_SKEW_REPORT = f"""
SELECT *, coalesce(pair_count / nullif(sum(pair_count) OVER (), 0), 0)::DOUBLE AS pair_share
FROM (SELECT order_owner,
             count(*) FILTER (table_name = 'raw_orders') AS order_rows,
             count(*) FILTER (table_name = 'raw_members') AS member_rows,
             count(*) FILTER (table_name = 'pairs') AS pair_count
      FROM (SELECT table_name, order_owner FROM {_RAW_TABLES_UNION}
            UNION ALL SELECT 'pairs', order_owner FROM {build_join_query(RAW_ORDERS, RAW_MEMBERS)})
      GROUP BY ALL)
"""

LATENESS_LOSS_PROFILE = f"""
WITH lags AS (
    SELECT table_name, event_ts,
           max(event_ts) OVER (
               PARTITION BY table_name ORDER BY epoch_us(commit_ts)
               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front
    FROM {_RAW_TABLES_UNION} WHERE event_ts IS NOT NULL)
SELECT table_name, allowed_hours, count(event_ts) AS timed_rows,
       count(*) FILTER (event_ts + to_hours(allowed_hours) <= front) AS late_rows
FROM (SELECT *, unnest([1, 2, 3, 6, 12, 24]) AS allowed_hours
      FROM (SELECT unnest(['raw_orders', 'raw_members']) AS table_name))
LEFT JOIN lags USING (table_name)
GROUP BY ALL
"""

# Exact sorted delays for validating the approximate percentiles.
INGEST_DELAYS = f"""
SELECT table_name, commit_ts::DATE AS commit_date,
       list_sort(list(floor((epoch_us(commit_ts) - epoch_us(event_ts)) / 1000)::BIGINT)) AS delays
FROM {_RAW_TABLES_UNION} WHERE event_ts IS NOT NULL GROUP BY ALL
"""
