"""DuckDB reference queries for the expected results of the maintenance plans."""

from orderlake.plans.shared_sql import (
    CURATED,
    DATA_FILES,
    ENRICHED_COLUMNS_SQL,
    HOUR_COLUMNS_SQL,
    ORDER_COLUMNS_SQL,
    RAW_MEMBERS,
    RAW_ORDERS,
    RESTATED,
    TOTALS_SQL,
    newest,
    build_join_query,
)

COMPACT_UNDER_STREAM = (
    f"SELECT {HOUR_COLUMNS_SQL}, {TOTALS_SQL} FROM {RAW_ORDERS} GROUP BY ALL"
)

PARTITION_FILTER_SCAN = f"SELECT {ORDER_COLUMNS_SQL}, {HOUR_COLUMNS_SQL} FROM {RAW_ORDERS} WHERE ingest_year = '22'"

REPLACE_WHERE_DAY = f"""
SELECT {ORDER_COLUMNS_SQL}, {HOUR_COLUMNS_SQL} FROM {RAW_ORDERS} WHERE ingest_year || ingest_month || ingest_day <> '221229'
UNION ALL
SELECT {ORDER_COLUMNS_SQL}, {HOUR_COLUMNS_SQL} FROM {RESTATED} WHERE ingest_year || ingest_month || ingest_day = '221229'
"""

STREAM_FROM_PRESENT_ROWS = f"""
{REPLACE_WHERE_DAY}
UNION ALL
SELECT {ORDER_COLUMNS_SQL}, {HOUR_COLUMNS_SQL} FROM {RAW_ORDERS}
WHERE ingest_year || ingest_month || ingest_day = '221229' AND commit_ts >= '2023-01-01'
"""

PROPAGATE_RESTATED_DAY = f"""
WITH earlier AS {newest(build_join_query(RAW_ORDERS, RAW_MEMBERS))},
later AS {newest(build_join_query(f"({REPLACE_WHERE_DAY})", RAW_MEMBERS))},
versions AS (SELECT *, 'deleted' AS alone FROM earlier UNION ALL SELECT *, 'inserted' FROM later)
SELECT {ENRICHED_COLUMNS_SQL},
       CASE WHEN count(*) OVER (PARTITION BY order_id) = 1 THEN alone
            WHEN count(*) OVER (PARTITION BY {ENRICHED_COLUMNS_SQL}) = 1 THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM versions QUALIFY alone = max(alone) OVER (PARTITION BY order_id)
"""

DELETE_OWNER_ROWS = """
SELECT table_name, order_owner, count(*) AS rows_before, count(*) FILTER (stays) AS rows_after,
       (sum(order_value) FILTER (stays))::BIGINT AS value_sum
FROM (SELECT *, order_owner IS NULL OR strlen(order_owner) > length(order_owner)
                OR lower(trim(order_owner, ' '))
                   NOT IN ('quorvane mart & depot', 'prynurtevisk bakery') AS stays
      FROM (SELECT 'raw_orders' AS table_name, order_owner, order_value FROM raw_orders
            UNION ALL SELECT 'raw_members', order_owner, NULL FROM raw_members
            UNION ALL SELECT 'curated_orders', order_owner, order_value FROM curated_orders
            UNION ALL SELECT 'processed_orders', order_owner, order_value FROM processed_orders))
GROUP BY table_name, order_owner
"""

OVERWRITE_RESTATED_PARTITIONS = f"""
SELECT {HOUR_COLUMNS_SQL}, restated.row_count IS NOT NULL AS overwritten,
       coalesce(stored.row_count, 0) AS rows_before,
       coalesce(restated.row_count, stored.row_count) AS rows_after,
       CASE WHEN overwritten THEN restated.value_sum ELSE stored.value_sum END AS value_sum
FROM (SELECT {HOUR_COLUMNS_SQL}, {TOTALS_SQL} FROM {RAW_ORDERS} GROUP BY ALL) stored
FULL JOIN (SELECT {HOUR_COLUMNS_SQL}, {TOTALS_SQL} FROM {RESTATED} GROUP BY ALL) restated USING ({HOUR_COLUMNS_SQL})
"""

REPARTITION_BY_EVENT_TIME = f"""
SELECT home[1] AS event_year, home[2] AS event_month, home[3] AS event_day, home[4] AS event_hour,
       count(*) AS row_count, count(*) FILTER (home <> origin) AS moved_rows,
       count(DISTINCT origin) AS source_partitions
FROM (SELECT [{HOUR_COLUMNS_SQL}] AS origin,
             coalesce(string_split(strftime(event_ts, '%y %m %d %H'), ' '), origin) AS home
      FROM {RAW_ORDERS})
GROUP BY ALL
"""

SMALL_FILE_REPORT = f"""
SELECT folder, count(*) FILTER (live) AS live_files,
       coalesce(sum(size_bytes) FILTER (live), 0)::BIGINT AS live_bytes,
       count(*) FILTER (live AND size_bytes < 134217728) AS small_files,
       coalesce(sum(size_bytes) FILTER (NOT live), 0)::BIGINT AS dead_bytes,
       greatest(ceil(live_bytes / 1073741824), sign(live_files))::BIGINT AS target_files,
       small_files >= 2 AND live_files > target_files AS needs_compaction
FROM {DATA_FILES} GROUP BY folder
"""

RECLAIMABLE_STORAGE = f"""
WITH aged AS (
    SELECT *, unnest([24, 168, 720]) AS retention_hours,
           (SELECT epoch_us(greatest(max(added_ts), max(removed_ts))) FROM lake_files)
               - epoch_us(removed_ts) AS age,
           string_split(split_part(folder || '/=', '=', 1), '/')[:-2] AS above_partitions
    FROM {DATA_FILES})
SELECT coalesce(array_to_string(above_partitions, '/'), '') AS table_path, retention_hours,
       count(*) FILTER (age >= retention_hours * 3_600_000_000) AS expired_files,
       coalesce(sum(size_bytes) FILTER (age >= retention_hours * 3_600_000_000), 0)::BIGINT
           AS expired_bytes,
       sum(size_bytes)::BIGINT AS stored_bytes
FROM aged GROUP BY ALL
"""

# Totals that compaction must preserve. File counts are implementation-dependent.
RAW_ORDER_TOTALS = f"""
SELECT {HOUR_COLUMNS_SQL}, {TOTALS_SQL}, min(event_ts) AS first_ts, max(event_ts) AS last_ts,
       ingest_year = '22' AS selected
FROM {RAW_ORDERS} GROUP BY ALL
"""
CURATED_TOTALS = f"SELECT {HOUR_COLUMNS_SQL}, {TOTALS_SQL} FROM {CURATED} GROUP BY ALL"

# Files that a compaction plan must assign to a group.
COMPACTION_CANDIDATES = f"""
SELECT file_path, folder, size_bytes FROM {DATA_FILES} WHERE live AND size_bytes < 134217728
QUALIFY count(*) OVER (PARTITION BY folder) >= 2
"""
