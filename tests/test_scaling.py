"""Scalability tests: hot keys are spread across tasks, and scans read only what is needed."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    spark_partition_id,
    substring,
    timestamp_seconds,
    when,
)

from orderlake.functions.clock import DAY
from orderlake.operators.interval_join import (
    count_matches_by_tier,
    with_last_membership,
)
from orderlake.operators.latest import get_latest_per_key
from orderlake.operators.merge import cached, find_matched_ids, upserted
from orderlake.operators.skew import HotKeys, lookup_join
from orderlake.operators.timeline import previous_row, scan_by_event_time
from orderlake.plans import analytics, joins, merges, topics
from orderlake.reports.memberships import build_tier_periods
from orderlake.session import override_conf
from orderlake.sources.exports import ExportReader
from orderlake.sources.parquet import write_partitioned
from tests.support import get_physical_plan

ROW_COUNT = 60_000
NO_COALESCE_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
# AQE size thresholds, scaled down from hundreds of megabytes to suit the test data.
SMALL_PARTITIONS_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.shuffle.partitions": "32",
}


def make_skewed_events(
    spark, hot_key: str | None = "hot", hot_seconds_fn=col
) -> DataFrame:
    """Build events one second apart by default, a third of them owned by ``hot_key``."""
    is_hot = col("id") % 3 == 0
    epoch_seconds = when(is_hot, hot_seconds_fn("id")).otherwise(col("id"))
    return spark.range(ROW_COUNT, numPartitions=16).select(
        "id",
        when(is_hot, hot_key)
        .otherwise((col("id") % 1000).cast("string"))
        .alias("order_owner"),
        timestamp_seconds(epoch_seconds).alias("event_ts"),
    )


def get_max_task_share(df: DataFrame) -> float:
    """Return the largest fraction of rows produced by a single task in the final stage."""
    partition_ids = df.withColumn("task", spark_partition_id()).toPandas()["task"]
    return partition_ids.value_counts(normalize=True).max()


def count_shuffles_with_column(column: str, node) -> int:
    """Count the shuffles that include ``column`` in a physical plan node and its descendants."""
    children = (node.children().apply(i) for i in range(node.children().size()))
    shuffles_column = (
        node.nodeName() == "Exchange" and column in node.schema().fieldNames()
    )
    return shuffles_column + sum(
        count_shuffles_with_column(column, child) for child in children
    )


def test_hot_keys_are_split_in_proportion_to_row_share(spark, as_if_large):
    assert HotKeys.of("order_owner", make_skewed_events(spark)).lanes == {"hot": 6}
    assert HotKeys.of("order_owner", make_skewed_events(spark, None)).lanes == {None: 6}


def test_small_table_has_no_hot_keys(spark):
    assert HotKeys.of("order_owner", make_skewed_events(spark)).lanes == {}


def test_latest_per_key_applies_group_limit_before_shuffle(spark):
    post_shuffle, pre_shuffle = get_physical_plan(
        get_latest_per_key(make_skewed_events(spark), ["order_owner"])
    ).split("Exchange")
    assert "WindowGroupLimit" in pre_shuffle
    assert "WindowGroupLimit" in post_shuffle


def test_event_time_scan_distributes_hot_key_across_tasks(spark, as_if_large):
    with override_conf(spark, NO_COALESCE_CONF):
        events = make_skewed_events(spark)
        scanned = scan_by_event_time(
            events, HotKeys.of("order_owner", events), last=previous_row("id")
        )
        assert get_max_task_share(scanned) < 0.1


@pytest.mark.parametrize(
    ("owner", "second"),
    [("hot", col), (None, col), ("hot", lambda _: lit(5)), (None, lambda _: lit(None))],
    ids=["hot owner", "no owner", "copies", "rows of nulls"],
)
def test_as_of_join_handles_skew_on_both_sides(spark, as_if_large, owner, second):
    with override_conf(spark, NO_COALESCE_CONF):
        orders = make_skewed_events(spark, owner, second)
        joined = with_last_membership(
            orders, orders.withColumn("membership", lit("Jade"))
        )
        assert get_max_task_share(joined) < 0.1


def test_counts_by_tier_shuffle_orders_once(spark, data_dir):
    with override_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        tier_counts = joins.join_day_range(spark, str(data_dir / "sf0.001"))
        plan = tier_counts._jdf.queryExecution().executedPlan().initialPlan()
    assert count_shuffles_with_column("order_id", plan) == 1


def test_counts_by_tier_handle_skew_on_both_sides_in_one_bucket(spark, as_if_large):
    with override_conf(spark, NO_COALESCE_CONF):
        orders = make_skewed_events(spark)
        tier_counts = count_matches_by_tier(
            orders, orders.withColumn("membership", lit("Jade")), DAY
        )
        assert get_max_task_share(tier_counts) < 0.1


def test_lookup_join_enables_aqe_skew_join(spark, as_if_large):
    with override_conf(spark, SMALL_PARTITIONS_CONF):
        events = make_skewed_events(spark)
        counts = events.groupBy("order_owner").count()
        plain_join_df = events.join(counts, "order_owner")
        lookup_join_df = lookup_join(events, counts, ["order_owner"])
        assert sorted(plain_join_df.collect()) == sorted(lookup_join_df.collect())
        assert "skew=true" not in get_physical_plan(plain_join_df)
        assert "skew=true" in get_physical_plan(lookup_join_df)


def test_lookup_join_matches_int_and_long_keys(spark):
    int_ids = spark.range(3).selectExpr("int(id) AS id")
    long_ids = spark.range(0, 2**40, 2**39 + 1)
    assert lookup_join(int_ids, long_ids, ["id"]).count() == 1
    assert lookup_join(long_ids, int_ids, ["id"]).count() == 1


def test_upsert_uses_skew_join_for_null_ids(spark, as_if_large):
    with override_conf(spark, SMALL_PARTITIONS_CONF):
        target = make_skewed_events(spark, None).select(
            col("order_owner").alias("order_id"), "event_ts"
        )
        with cached(
            target.groupBy("order_id").agg(F.max("event_ts").alias("event_ts"))
        ) as source:
            source.count()
            merged = upserted(target, source, find_matched_ids(target, source))
            assert len(merged.collect()) == ROW_COUNT + 1
            assert "skew=true" in get_physical_plan(merged)


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path):
    with override_conf(spark, SMALL_PARTITIONS_CONF):
        df = make_skewed_events(spark).withColumn(
            "part", substring("order_owner", 1, 1)
        )
        write_partitioned(df, str(tmp_path / "table"), ["part"])
    assert len(list(tmp_path.glob("table/part=h/*.parquet"))) > 4


@pytest.mark.parametrize(
    ("plan", "unread", "shuffles"),
    [
        (merges.latest_per_order, "commit_ts", 1),
        (analytics.order_value_jumps, "order_owner", 2),
        (joins.membership_as_of_order, "ingest_", 2),
        (topics.ingest_backlog, "msg_value", 2),
    ],
)
def test_plans_prune_unused_columns_and_avoid_extra_shuffles(
    spark, data_dir, plan, unread, shuffles
):
    physical_plan = get_physical_plan(plan(spark, str(data_dir / "sf0.001")))
    assert unread not in physical_plan
    assert physical_plan.count("Exchange hashpartitioning") == shuffles


def test_chained_scans_with_hot_keys_do_not_recompute_first_scan(
    spark, data_dir, as_if_large
):
    periods = build_tier_periods(
        ExportReader(spark, str(data_dir / "sf0.001"))["raw_members"]
    )
    assert get_physical_plan(periods).count("FileScan") == 2
