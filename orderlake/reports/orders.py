"""Business reports on order values, revisions and owners."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    grouping,
    isnull,
    lag,
    lit,
    row_number,
    try_divide,
    when,
)

from orderlake.functions.clock import utc_date
from orderlake.functions.numbers import sum_or_zero
from orderlake.operators.components import find_connected_components
from orderlake.operators.latest import get_latest_per_key, get_order_revisions
from orderlake.operators.skew import HotKeys, lookup_join
from orderlake.operators.timeline import (
    next_row,
    previous_row,
    scan_by_event_time,
    sum_before,
)

# Maximum change in order value expected from a single normal revision.
VALUE_JUMP_THRESHOLD = 800


def roll_up_order_values(orders: DataFrame) -> DataFrame:
    """Aggregate row counts and order values by day and tier, by day, by tier, and overall.

    The ``grain`` column identifies the aggregation level.
    """
    day_col, tier_col = "event_date", "membership"
    partial_aggs = orders.groupBy(utc_date("event_ts").alias(day_col), tier_col).agg(
        count("*").alias("rows"),
        count("order_value").alias("values"),
        F.sum("order_value").alias("amount"),
    )
    metrics = [
        sum_or_zero("rows").alias("row_count"),
        F.sum("amount").alias("value_sum"),
        try_divide(F.sum("amount"), F.sum("values")).alias("value_mean"),
    ]
    grain = when(grouping(day_col) == 1, "tier").when(grouping(tier_col) == 1, "day")
    subtotals = partial_aggs.groupingSets(
        [[day_col, tier_col], [day_col], [tier_col]], day_col, tier_col
    ).agg(grain.otherwise("day_tier").alias("grain"), *metrics)
    # Unlike a grouping set, a global aggregate returns a row even for empty input.
    grand_total = partial_aggs.agg(lit("total").alias("grain"), *metrics)
    return subtotals.unionByName(grand_total, allowMissingColumns=True).select(
        "grain", day_col, tier_col, "row_count", "value_sum", "value_mean"
    )


def get_top_owners(orders: DataFrame, tiers: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` owners by total order value in each known tier."""
    totals = (
        orders.dropna(subset="order_value")
        .join(tiers, "membership", "left_semi")
        .groupBy("membership", "order_owner")
        .agg(F.sum("order_value").alias("value_sum"), count("*").alias("row_count"))
    )
    # Spark pushes the rank limit down, so a tier's window only receives each task's top rows.
    rank_window = Window.partitionBy("membership").orderBy(
        desc("value_sum"), "order_owner"
    )
    rank = row_number().over(rank_window).alias("owner_rank")
    ranked = totals.select("membership", rank, "order_owner", "value_sum", "row_count")
    return ranked.where(col("owner_rank") <= top_n)


def build_daily_order_book(orders: DataFrame) -> DataFrame:
    """Compute the end-of-day order count and total value, using each order's latest revision.

    Each order contributes the delta in its closing value on the days it has a revision, and the
    book value is the running sum of those deltas. Both windows see at most one row per day.
    """
    dated_orders = (
        orders.select("order_id", "order_value", "event_ts")
        .dropna()
        .withColumn("book_date", utc_date("event_ts"))
    )
    closing_values = get_latest_per_key(
        dated_orders, ["order_id", "book_date"], "order_value"
    )
    prev_value = lag("order_value").over(
        Window.partitionBy("order_id").orderBy("book_date")
    )
    daily_deltas = (
        closing_values.withColumn("earlier", prev_value)
        .groupBy("book_date")
        .agg(
            count_if(isnull("earlier")).alias("new_orders"),
            (F.sum("order_value") - sum_or_zero("earlier")).alias("change"),
        )
    )
    running_window = Window.orderBy("book_date")
    return daily_deltas.select(
        "book_date",
        F.sum("new_orders").over(running_window).alias("order_count"),
        "new_orders",
        F.sum("change").over(running_window).alias("book_value"),
    )


def find_value_jumps(
    orders: DataFrame, threshold: int = VALUE_JUMP_THRESHOLD
) -> DataFrame:
    """Find revisions that change an order's value by more than ``threshold``."""
    hot_keys = HotKeys.of("order_id", orders)
    revisions = scan_by_event_time(
        get_order_revisions(orders),
        hot_keys,
        last=previous_row("event_ts", "order_value"),
    )
    value_change = col("order_value").cast("bigint") - col("last.order_value")
    return revisions.where(F.abs(value_change) > threshold).select(
        "order_id",
        "event_ts",
        "order_value",
        col("last.event_ts").alias("previous_ts"),
        col("last.order_value").alias("previous_value"),
        value_change.alias("value_change"),
    )


def build_version_history(orders: DataFrame) -> DataFrame:
    """Build an SCD Type 2 order history with a version number and validity period per revision."""
    value_cols = ["membership", "order_owner", "order_value"]
    valid_orders = orders.dropna(subset=["order_id", "event_ts"]).select(
        "order_id", "event_ts", *value_cols
    )
    versions = scan_by_event_time(
        get_latest_per_key(valid_orders, ["order_id", "event_ts"], *value_cols),
        HotKeys.of("order_id", orders),
        successor=next_row("event_ts"),
        earlier=sum_before(lit(1)),
    )
    return versions.select(
        "order_id",
        col("event_ts").alias("valid_from"),
        col("successor.event_ts").alias("valid_to"),
        (col("earlier") + 1).alias("version_no"),
        "order_owner",
        "order_value",
        "membership",
    )


def group_linked_owners(orders: DataFrame) -> DataFrame:
    """Group owner names into connected components linked by shared order ids.

    Each owner is returned with the minimum name in its component and the component's size.
    """
    orders_with_owner = orders.where(col("order_owner") != "").select(
        "order_id", "order_owner"
    )
    id_owner_pairs = orders_with_owner.dropna(subset="order_id").distinct()
    # Linking an id's owners to its minimum owner connects them without generating every pair.
    shared_ids = (
        id_owner_pairs.groupBy("order_id")
        .agg(F.min("order_owner").alias("root"), F.max("order_owner").alias("greatest"))
        .where(col("root") != col("greatest"))
    )
    edges = (
        lookup_join(id_owner_pairs, shared_ids, ["order_id"])
        .where(col("order_owner") != col("root"))
        .select(col("order_owner").alias("node"), "root")
    )
    components = find_connected_components(edges)
    group_sizes = components.groupBy(col("root").alias("group_owner")).agg(
        (count("*") + 1).alias("group_size")
    )
    owner_groups = (
        orders_with_owner.select("order_owner")
        .distinct()
        .join(
            components.withColumnRenamed("node", "order_owner"), "order_owner", "left"
        )
        .withColumn("group_owner", coalesce("root", "order_owner"))
    )
    with_sizes = lookup_join(owner_groups, group_sizes, ["group_owner"], "left").fillna(
        1, ["group_size"]
    )
    return with_sizes.select("order_owner", "group_owner", "group_size")
