"""Tests for upserting the curated stream into the processed table."""

import pytest

from orderlake.operators.merge import build_id_range_filter, upsert_orders
from orderlake.plans.staging import store
from orderlake.schemas import ENRICHED_ORDER_SCHEMA
from orderlake.session import override_conf
from orderlake.sources.table import Table
from tests.support import make_enriched_order, make_df, count_scanned_rows


@pytest.fixture
def add(spark):
    return lambda table, *rows: store(
        table, make_df(spark, ENRICHED_ORDER_SCHEMA, rows)
    )


def test_small_upsert_scans_and_rewrites_fraction_of_large_table(spark, lake):
    rows = [
        make_enriched_order(n * 7919 % 20_000, f"{10 + n % 10}:00")
        for n in range(20_000)
    ]
    with override_conf(spark, {"parquet.page.row.count.limit": "100"}):
        upsert_orders(lake.processed, make_df(spark, ENRICHED_ORDER_SCHEMA, rows))
    snapshot_before = lake.processed.snapshot()
    batch_df = make_df(
        spark,
        ENRICHED_ORDER_SCHEMA,
        [make_enriched_order(n, "23:00") for n in (0, 19_990, None)],
    )
    assert (
        count_scanned_rows(
            snapshot_before.read().where(build_id_range_filter(batch_df))
        )
        <= len(rows) / 10
    )

    upsert_orders(lake.processed, batch_df)
    assert lake.processed.snapshot().since(snapshot_before).read().count() == 2001


def test_id_range_filter_includes_min_and_max_long(spark):
    ids = make_df(spark, "order_id long", [(-(2**63),), (-1,), (5,), (2**63 - 1,)])
    assert ids.where(build_id_range_filter(ids)).count() == 4
