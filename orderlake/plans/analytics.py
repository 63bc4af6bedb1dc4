"""Batch and streaming analytics plans for orders and memberships."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators.thinning import throttle_member_events
from orderlake.plans.staging import union_with_label, create_workspace
from orderlake.reports import memberships, orders, profiles
from orderlake.schemas import ENRICHED_COLUMNS, MEMBER_COLUMNS
from orderlake.sources.exports import ExportReader
from orderlake.streaming import summaries
from orderlake.streaming.runner import await_queries
from orderlake.streaming.tier_totals import read_tier_totals, start_tier_totals

ORDER_TABLES = ("raw_orders", "curated_orders", "processed_orders")
TOP_OWNERS = 10


def table_health_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each order table for nulls, duplicates, and owner names too long for the warehouse."""
    exports = ExportReader(spark, data_dir)
    metrics_by_table = {
        name: profiles.compute_quality_metrics(exports[name]) for name in ORDER_TABLES
    }
    return union_with_label("table_name", metrics_by_table)


def approx_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a sketch per ingest hour and estimate distinct orders and owners from the sketches."""
    exports, lake = create_workspace(spark, data_dir)
    sketches_df = lake.save(
        "hourly_sketches", profiles.build_hourly_sketches(exports["raw_orders"])
    )
    return profiles.estimate_distinct_counts(sketches_df)


def tier_value_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate processed orders by day and tier, with subtotals and a grand total."""
    return orders.roll_up_order_values(
        ExportReader(spark, data_dir)["processed_orders"]
    )


def top_owners_per_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten owners by total order value in each known tier."""
    exports = ExportReader(spark, data_dir)
    return orders.get_top_owners(
        exports["processed_orders"], exports["membership_tiers"], TOP_OWNERS
    )


def order_book_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return end-of-day snapshots of the order count and total order value."""
    return orders.build_daily_order_book(ExportReader(spark, data_dir)["raw_orders"])


def order_value_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find revisions that change an order's value by more than the jump threshold."""
    return orders.find_value_jumps(ExportReader(spark, data_dir)["raw_orders"])


def order_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save every revision of each order with its validity interval (SCD Type 2)."""
    exports, lake = create_workspace(spark, data_dir)
    revisions_df = exports["processed_orders"].union(
        exports["curated_orders"].select(*ENRICHED_COLUMNS)
    )
    return lake.save("order_history", orders.build_version_history(revisions_df))


def linked_owner_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group owner names linked by shared order IDs: spelling variants and transferred accounts."""
    return orders.group_linked_owners(ExportReader(spark, data_dir)["raw_orders"])


def membership_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the periods during which each owner's tier was unchanged."""
    exports, lake = create_workspace(spark, data_dir)
    return lake.save(
        "membership_periods", memberships.build_tier_periods(exports["raw_members"])
    )


def tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count upgrades, downgrades and renewals between the known tiers."""
    exports = ExportReader(spark, data_dir)
    return memberships.count_tier_transitions(
        exports["raw_members"], exports["membership_tiers"]
    )


def thin_member_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce join fan-out by dropping events that repeat an owner's tier within one hour."""
    return throttle_member_events(ExportReader(spark, data_dir)["raw_members"])


def upsert_current_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each owner's current membership from the member topic."""
    exports, lake = create_workspace(spark, data_dir)
    records_df = exports.stream_in_batches("member_topic")
    await_queries(
        summaries.start_current_memberships(records_df, exports["raw_members"], lake)
    )
    return lake.table(summaries.CURRENT_MEMBERSHIPS).read().select(*MEMBER_COLUMNS)


def stream_hourly_owner_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly order value aggregates per owner from the raw order stream."""
    exports, lake = create_workspace(spark, data_dir)
    await_queries(
        summaries.start_hourly_values(exports.stream_in_batches("raw_orders"), lake)
    )
    return (
        lake.table(summaries.HOURLY_VALUES)
        .read()
        .drop("open_ts", "close_ts", "event_date")
    )


def stream_membership_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the continuous intervals in which an owner's orders would match a membership event."""
    exports, lake = create_workspace(spark, data_dir)
    await_queries(
        summaries.start_coverage(exports.stream_in_batches("raw_members"), lake)
    )
    return lake.table(summaries.COVERAGE).read().drop("end_date")


def stream_tier_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain per-tier totals over the latest revision of each order."""
    exports, lake = create_workspace(spark, data_dir)
    await_queries(start_tier_totals(exports.stream_in_batches("curated_orders"), lake))
    return read_tier_totals(lake)
