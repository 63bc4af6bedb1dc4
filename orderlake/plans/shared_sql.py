"""Shared DuckDB SQL fragments for building the plans' reference queries.

The SQL is deliberately naive (plain joins, whole-key windows, recursion) so that it validates the
Spark jobs independently of their implementation. Input timestamps are converted to naive UTC.
"""

HOUR_COLUMNS_SQL = "ingest_year, ingest_month, ingest_day, ingest_hour"
ORDER_COLUMNS_SQL = "order_id, order_owner, order_value, event_ts"
ENRICHED_COLUMNS_SQL = f"{ORDER_COLUMNS_SQL}, membership, {HOUR_COLUMNS_SQL}"
TOTALS_SQL = "count(*) AS row_count, sum(order_value)::BIGINT AS value_sum"


def select_in_utc(table: str, *timestamp_columns: str) -> str:
    """Build a subquery over ``table`` that converts ``timestamp_columns`` to timezone-naive UTC."""
    replacements = ", ".join(
        f"make_timestamp(epoch_us({column})) AS {column}"
        for column in timestamp_columns
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


def extract_json_object(column: str) -> str:
    """Build SQL that decodes a binary column, or yields null if it is not a single JSON object."""
    decoded = f"try(decode({column}))"
    return f"CASE WHEN try(json_type({decoded})) = 'OBJECT' THEN {decoded} END"


def extract_json_integer(
    document: str, field_name: str, sql_type: str = "BIGINT"
) -> str:
    """Build SQL that extracts a JSON field if it is an integer that fits ``sql_type``, else null."""
    return (
        f"CASE WHEN json_type({document}, '$.{field_name}') IN ('BIGINT', 'UBIGINT')"
        f" THEN try_cast({document} ->> '$.{field_name}' AS {sql_type}) END"
    )


def build_join_condition(window_hours: int | str = 1) -> str:
    """Build the interval join condition between order ``o`` and membership event ``m``."""
    return (
        "o.order_owner = m.order_owner"
        f" AND o.event_ts BETWEEN m.event_ts AND m.event_ts + to_hours({window_hours})"
    )


def build_join_query(orders: str, members: str) -> str:
    """Build a subquery that joins ``orders`` and ``members`` into curated rows."""
    return f"""(
        SELECT order_id, o.order_owner, order_value, o.event_ts, membership, {HOUR_COLUMNS_SQL}
        FROM {orders} o JOIN {members} m ON {build_join_condition()})"""


def newest(source: str, keys: str = "order_id") -> str:
    """Build a subquery that selects the latest enriched row per key from ``source``."""
    return f"""(
        SELECT * FROM {source} QUALIFY row_number() OVER (
            PARTITION BY {keys}
            ORDER BY event_ts DESC, membership NULLS LAST, order_owner NULLS LAST,
                     order_value NULLS LAST, {HOUR_COLUMNS_SQL}) = 1)"""


def build_upsert_query(source: str) -> str:
    """Build a subquery for the result of upserting ``source`` into the processed table."""
    return f"""(
        WITH source AS (SELECT {ENRICHED_COLUMNS_SQL} FROM {source})
        SELECT {ENRICHED_COLUMNS_SQL} FROM {PROCESSED} ANTI JOIN source USING (order_id)
        UNION ALL SELECT source.* FROM source JOIN {PROCESSED} p ON source.order_id = p.order_id
        UNION ALL SELECT * FROM source ANTI JOIN {PROCESSED} USING (order_id))"""


RAW_ORDERS = select_in_utc("raw_orders", "event_ts", "commit_ts")
RAW_MEMBERS = select_in_utc("raw_members", "event_ts", "commit_ts")
CURATED = select_in_utc("curated_orders", "event_ts", "commit_ts")
CURATED_RECENT = select_in_utc("curated_recent", "event_ts", "commit_ts")
PROCESSED = select_in_utc("processed_orders", "event_ts")
RESTATED = select_in_utc("restated_orders", "event_ts")

ORDER_RECORDS = f"""(
    SELECT *, {extract_json_object("msg_value")} AS doc FROM {select_in_utc("order_topic", "broker_ts")})"""
MEMBER_RECORDS = f"""(
    SELECT *, {extract_json_object("msg_value")} AS doc FROM {select_in_utc("member_topic", "broker_ts")})"""
BOTH_TOPICS = f"""(
    SELECT 'order' AS topic, * FROM {ORDER_RECORDS}
    UNION ALL SELECT 'member', * FROM {MEMBER_RECORDS})"""

_MILLIS = extract_json_integer("doc", "timestamp")
_EVENT_TS = (
    f"epoch_ms(CASE WHEN {_MILLIS} BETWEEN 0 AND 253402300799999 THEN {_MILLIS} END)"
)
ORDER_MESSAGES = f"""(
    SELECT *,
           {extract_json_integer("doc", "order_id")} AS order_id,
           doc ->> '$.order_owner' AS order_owner,
           {extract_json_integer("doc", "order_value", "INTEGER")} AS order_value,
           {_EVENT_TS} AS event_ts,
           strftime(broker_ts, '%y') AS ingest_year, strftime(broker_ts, '%m') AS ingest_month,
           strftime(broker_ts, '%d') AS ingest_day, strftime(broker_ts, '%H') AS ingest_hour
    FROM {ORDER_RECORDS})"""
MEMBER_MESSAGES = f"""(
    SELECT *, doc ->> '$.order_owner' AS order_owner, doc ->> '$.membership' AS membership,
           {_EVENT_TS} AS event_ts
    FROM {MEMBER_RECORDS})"""

DATA_FILES = """(
    SELECT *, coalesce(array_to_string(string_split(file_path, '/')[:-2], '/'), '') AS folder,
           removed_ts IS NULL AS live
    FROM lake_files
    WHERE suffix(file_path, '.parquet')
      AND NOT contains('/' || file_path, '/_') AND NOT contains('/' || file_path, '/.'))"""
