"""DuckDB reference queries for the expected results of the end-to-end plans."""

from orderlake.plans.shared_sql import (
    CURATED,
    HOUR_COLUMNS_SQL,
    MEMBER_MESSAGES,
    ORDER_MESSAGES,
    TOTALS_SQL,
    newest,
    build_join_query,
    build_upsert_query,
)


def _within_watermark(messages_sql: str, delay_hours: int) -> str:
    max_event_ts = "max(event_ts) OVER (ORDER BY broker_ts)"
    return f"(SELECT * FROM {messages_sql} QUALIFY event_ts + to_hours({delay_hours}) > {max_event_ts})"


_LATEST_MATCHES = newest(build_join_query(ORDER_MESSAGES, MEMBER_MESSAGES))

TOPICS_TO_PROCESSED_BATCH = f"SELECT * FROM {_LATEST_MATCHES}"

TOPICS_TO_PROCESSED_STREAM = f"SELECT * FROM {build_upsert_query(_LATEST_MATCHES)}"

HOURLY_REFRESH = f"""
SELECT {HOUR_COLUMNS_SQL}, {TOTALS_SQL}, max(event_ts) AS last_ts FROM {build_upsert_query(newest(CURATED))} GROUP BY ALL
"""

WAREHOUSE_OVER_PROCESSED = f"SELECT order_id, order_value, {HOUR_COLUMNS_SQL} FROM {build_upsert_query(newest(CURATED))}"

# Upper bound: every pair a live run may merge. Which rows it drops as late depends on timing.
MESSAGE_PAIRS = f"SELECT * FROM {build_join_query(ORDER_MESSAGES, MEMBER_MESSAGES)}"

# Lower bound: the pairs a live run must produce regardless of timing.
ON_TIME_MESSAGE_PAIRS = f"""
SELECT * FROM {build_join_query(_within_watermark(ORDER_MESSAGES, 2), _within_watermark(MEMBER_MESSAGES, 3))}
"""
