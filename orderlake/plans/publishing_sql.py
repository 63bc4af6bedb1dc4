"""DuckDB reference queries for the expected results of the publishing plans."""

from orderlake.plans.shared_sql import (
    CURATED,
    DATA_FILES,
    ENRICHED_COLUMNS_SQL,
    HOUR_COLUMNS_SQL,
    ORDER_COLUMNS_SQL,
    PROCESSED,
    TOTALS_SQL,
    newest,
    build_upsert_query,
)

_PARTITION_PATH = f"printf('year=%s/month=%s/day=%s/hour=%s', {HOUR_COLUMNS_SQL})"

TABLE_SCAN = f"SELECT {ENRICHED_COLUMNS_SQL} FROM {PROCESSED}"

READ_THROUGH_MANIFEST = (
    f"SELECT {ENRICHED_COLUMNS_SQL}, count(*) OVER () AS table_rows FROM {PROCESSED}"
)

MANIFESTS_FOLLOW_CHANGES = f"""
SELECT stage, {HOUR_COLUMNS_SQL}, {TOTALS_SQL}, max(event_ts) AS last_ts
FROM (SELECT unnest(['load', 'overwrite']) AS stage, {ENRICHED_COLUMNS_SQL} FROM {PROCESSED}
      UNION ALL SELECT unnest(['merge', 'compact']), * FROM {build_upsert_query(newest(CURATED))})
GROUP BY ALL
"""

EXTERNAL_TABLE_SELECT = "SELECT order_id, order_value FROM processed_orders"

ADD_PARTITION_SELECT = f"SELECT {ORDER_COLUMNS_SQL}, {HOUR_COLUMNS_SQL} FROM {PROCESSED} WHERE concat({HOUR_COLUMNS_SQL}) = '22031505'"

REPAIR_PARTITIONS = f"""
SELECT {HOUR_COLUMNS_SQL}, count(*) AS row_count, folder IS NULL AS newly_added
FROM {PROCESSED} LEFT JOIN catalog_partitions ON folder = 'processed/' || {_PARTITION_PATH}
GROUP BY ALL
"""

REFRESH_STALE_MANIFESTS = f"""
WITH folders AS (
    SELECT folder,
           CASE WHEN manifest_ts IS NULL THEN 'missing'
                WHEN bool_or(added_ts > manifest_ts OR removed_ts > manifest_ts) THEN 'stale'
           END AS reason
    FROM {DATA_FILES} LEFT JOIN catalog_partitions USING (folder)
    WHERE prefix(file_path, 'processed/') GROUP BY folder, manifest_ts)
SELECT folder, file_path, reason
FROM folders LEFT JOIN (SELECT * FROM {DATA_FILES} WHERE live) USING (folder)
WHERE reason IS NOT NULL
"""

PARTITION_CATALOG_DRIFT = f"""
SELECT folder, 'add' AS catalog_action, count(*) AS live_files,
       sum(size_bytes)::BIGINT AS live_bytes
FROM {DATA_FILES} ANTI JOIN catalog_partitions USING (folder)
WHERE live
  AND folder GLOB 'processed/year=[0-9][0-9]/month=[0-9][0-9]/day=[0-9][0-9]/hour=[0-9][0-9]'
GROUP BY folder
UNION ALL
SELECT folder, 'drop', 0, 0
FROM catalog_partitions ANTI JOIN (SELECT * FROM {DATA_FILES} WHERE live) USING (folder)
"""

# Expected totals across the files listed in each manifest.
MANIFEST_TOTALS = f"""
SELECT {_PARTITION_PATH} AS partition_path, {TOTALS_SQL} FROM {PROCESSED} GROUP BY ALL
"""
