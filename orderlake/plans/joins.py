"""Plans that join orders to membership events or report diagnostics for that join."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from orderlake.functions.clock import DAY
from orderlake.operators.interval_join import (
    count_matches_by_tier,
    matching_pairs,
    with_last_membership,
)
from orderlake.operators.replace import backfill_pairs
from orderlake.plans.staging import (
    RAW_TABLES,
    iter_commit_day_filters,
    union_with_label,
    load,
    build_raw_join_rules,
    store,
    create_workspace,
)
from orderlake.reports import lateness, matching
from orderlake.schemas import MEMBER_SCHEMA, ORDER_COLUMNS, RAW_ORDER_SCHEMA
from orderlake.sources.exports import ExportReader
from orderlake.sources.lake import Lake
from orderlake.sources.table import Table, TableSpec
from orderlake.streaming.ingest import raw_member_rows
from orderlake.streaming.join import (
    CURATED_WITH_UNMATCHED,
    MembershipJoin,
    join_raw_tables,
)

CANDIDATE_RANGE_HOURS = (1, 3, 24)
CANDIDATE_LATENESS_HOURS = (1, 2, 3, 6, 12, 24)
DELAY_PERCENTILES = (50, 90, 95, 99)


def join_orders_to_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stream-stream join over the raw tables' backlog and return the curated table."""
    exports, lake = create_workspace(spark, data_dir)
    members_df = raw_member_rows(exports["raw_members"])
    load({lake.raw_orders: exports["raw_orders"], lake.raw_members: members_df})
    join_raw_tables(spark, lake.root, build_raw_join_rules(exports))
    return lake.curated.read()


def join_drop_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming join once per commit date, so rows behind the watermark are dropped."""
    exports, lake = create_workspace(spark, data_dir)
    input_tables = _create_input_tables(exports, lake)
    join = MembershipJoin(
        *input_tables,
        lake.curated,
        lake.checkpoint("join"),
        build_raw_join_rules(exports)
    )
    for day_filter in iter_commit_day_filters(*input_tables.values()):
        load({table: df.where(day_filter) for table, df in input_tables.items()})
        join.drain(sweep=False)
    return lake.curated.read()


def join_keep_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a streaming left outer join of the raw tables to completion, keeping unmatched orders."""
    exports, lake = create_workspace(spark, data_dir)
    input_tables = _create_input_tables(exports, lake)
    target = lake.table(CURATED_WITH_UNMATCHED)
    load(input_tables)
    rules = replace(build_raw_join_rules(exports), keep_unmatched=True)
    MembershipJoin(*input_tables, target, lake.checkpoint("outer_join"), rules).finish()
    return target.read()


def backfill_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the curated partitions covered by the raw tables using a batch join."""
    exports, lake = create_workspace(spark, data_dir)
    store(lake.curated, exports["curated_orders"])
    backfill_pairs(lake.curated, exports["raw_orders"], exports["raw_members"])
    return lake.curated.read()


def interval_join_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-join orders to membership events in the preceding hour without saving the result."""
    return matching_pairs(*_read_raw_tables(spark, data_dir))


def reconcile_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the curated table against the join of the raw tables, per ingest hour."""
    exports = ExportReader(spark, data_dir)
    curated_df = exports["curated_orders"].union(exports["curated_recent"])
    return matching.reconcile_join_output(
        *_read_raw_tables(spark, data_dir), curated_df
    )


def join_day_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each order's matching membership events per tier over a 24-hour lookback."""
    orders_df, members_df = _read_raw_tables(spark, data_dir)
    return count_matches_by_tier(orders_df.select(*ORDER_COLUMNS), members_df, DAY)


def membership_as_of_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each order to its owner's latest membership at or before the order time."""
    orders_df, members_df = _read_raw_tables(spark, data_dir)
    return with_last_membership(orders_df.select(*ORDER_COLUMNS), members_df)


def unmatched_order_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that the inner join silently drops, with the reason for each."""
    return matching.find_unmatched_orders(*_read_raw_tables(spark, data_dir))


def join_fanout_by_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the unmatched order count and fan-out for each candidate join range."""
    return matching.compute_fanout_by_range(
        *_read_raw_tables(spark, data_dir), CANDIDATE_RANGE_HOURS
    )


def owner_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each owner's share of the join's input and output."""
    return matching.compute_owner_skew(*_read_raw_tables(spark, data_dir))


def lateness_loss_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each raw table that would be late under each candidate watermark delay."""
    exports = ExportReader(spark, data_dir)
    delay_hours = CANDIDATE_LATENESS_HOURS
    return union_with_label(
        "table_name",
        {
            name: lateness.count_late_rows(exports[name], delay_hours)
            for name in RAW_TABLES
        },
    )


def approx_ingest_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily median and tail ingest latency (event time to commit time) per raw table."""
    exports = ExportReader(spark, data_dir)
    return union_with_label(
        "table_name",
        {
            name: lateness.estimate_delay_percentiles(exports[name], DELAY_PERCENTILES)
            for name in RAW_TABLES
        },
    )


def _read_raw_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    exports = ExportReader(spark, data_dir)
    return exports["raw_orders"], exports["raw_members"]


def _create_input_tables(exports: ExportReader, lake: Lake) -> dict[Table, DataFrame]:
    """Create empty order and member tables, each mapped to the DataFrame to load into it."""
    return {
        lake.table(TableSpec("inbox/order", RAW_ORDER_SCHEMA)): exports["raw_orders"],
        lake.table(TableSpec("inbox/member", MEMBER_SCHEMA)): exports["raw_members"],
    }
