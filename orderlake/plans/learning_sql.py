"""DuckDB reference queries for the expected examples and features of the ML plans."""

from orderlake.plans.analytics_sql import REVISIONS
from orderlake.plans.shared_sql import CURATED

HELD_OUT_REVISIONS = f"""
SELECT order_id, event_ts, lag(order_value) OVER w AS previous_value, order_value AS actual_value
FROM {REVISIONS} WINDOW w AS (PARTITION BY order_id ORDER BY event_ts)
QUALIFY row_number() OVER w >= 3 AND lead(event_ts) OVER w IS NULL
"""

TIER_EXAMPLES = f"""
SELECT *, event_ts > max(event_ts) OVER () - INTERVAL 24 HOUR AS held_out
FROM (SELECT DISTINCT order_id, event_ts, order_value, membership
      FROM {CURATED} JOIN membership_tiers USING (membership)
      WHERE order_id IS NOT NULL AND order_value IS NOT NULL)
"""

OWNER_FEATURES = """
SELECT order_owner, ln(count(*)) AS log_rows, avg(ln(order_value)) AS mean_log_value
FROM raw_orders WHERE order_owner IS NOT NULL AND order_value > 0 GROUP BY ALL
"""
