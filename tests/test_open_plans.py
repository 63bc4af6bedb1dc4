"""Invariant tests for plans whose output is only partially specified."""

import json
from statistics import median

import numpy as np
import pytest

from orderlake.models.next_value import StepModel
from orderlake.models.segments import SegmentModel
from orderlake.models.tiers import TierModel
from orderlake.plans import (
    ingest,
    learning,
    staging,
)
from orderlake.sources.lake import Lake
from tests.support import assert_rows_equal, collect_rows


@pytest.fixture
def lakes(monkeypatch) -> list[str]:
    """Record the root path of each lake that a plan creates."""
    roots = []

    def spy_lake(spark, root: str) -> Lake:
        roots.append(root)
        return Lake(spark, root)

    monkeypatch.setattr(staging, "Lake", spy_lake)
    return roots


def test_export_writes_messages_as_bytes(spark, data_dir, lakes):
    result_df = ingest.export_order_messages(spark, str(data_dir / "sf0.001"))
    expected = [
        (k.encode(), v.encode())
        for k, v in collect_rows(result_df, "msg_key", "msg_value")
    ]
    assert_rows_equal(
        spark.read.parquet(f"{lakes[0]}/order_messages"), expected, "key", "value"
    )


@pytest.mark.parametrize(
    ("plan", "kind", "folder"),
    [
        (learning.next_value_model, StepModel, "next_value"),
        (learning.tier_classifier, TierModel, "tiers"),
        (learning.label_unmatched_orders, TierModel, "tiers"),
        (learning.owner_segments, SegmentModel, "segments"),
    ],
)
def test_learning_plans_save_fitted_model(
    spark, data_dir, lakes, monkeypatch, plan, kind, folder
):
    fitted_models, original_fit = [], kind.fit

    def spy_fit(df):
        fitted_models.append(original_fit(df))
        return fitted_models[-1]

    monkeypatch.setattr(kind, "fit", spy_fit)
    plan(spark, str(data_dir / "sf0.001"))
    assert [kind.load(spark, f"{lakes[0]}/models/{folder}")] == fitted_models


def test_prediction_error_is_within_tolerance_of_previous_value_baseline(
    spark, data_dir
):
    result_df = learning.next_value_model(spark, str(data_dir / "sf0.01"))
    rows = collect_rows(result_df, "actual_value", "previous_value", "predicted_value")
    assert len(rows) >= 500
    median_error = median(abs(actual - predicted) for actual, _, predicted in rows)
    assert median_error <= 1.05 * median(
        abs(actual - previous) for actual, previous, _ in rows
    )


def test_segment_inertia_is_within_tolerance_of_median_split_baseline(spark, data_dir):
    segments_pdf = learning.owner_segments(spark, str(data_dir / "sf0.01")).toPandas()
    points = segments_pdf[["log_rows", "mean_log_value"]].to_numpy()
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def compute_inertia(labels: np.ndarray) -> float:
        clusters = [points[labels == label] for label in set(labels)]
        return sum(
            ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters
        )

    assert len(segments_pdf) >= 100
    quadrants = (points > np.median(points, axis=0)) @ [2, 1]
    assert compute_inertia(
        segments_pdf["segment_no"].to_numpy()
    ) <= 1.05 * compute_inertia(quadrants)
