"""Tests that models learn known patterns, do not leak held-out data, and can be saved and loaded."""

from random import Random

import pytest
from pyspark.sql.functions import col

from orderlake.models.next_value import (
    StepModel,
    compute_prediction_errors,
    build_step_examples,
)
from orderlake.models.segments import SegmentModel
from orderlake.models.tiers import TierModel, compute_accuracy
from orderlake.schemas import RAW_ORDER_SCHEMA
from tests.support import assert_rows_equal, make_df, make_raw_order, collect_rows

POINTS_SCHEMA = "log_rows double, mean_log_value double"
EXAMPLES_SCHEMA = "order_value int, membership string"


def predict_held_out(spark, last_step: int):
    """Predict held-out values for orders that increase by 300 three times, then by ``last_step``."""
    values = [0, 300, 600, 900, 900 + last_step]
    orders = [
        make_raw_order(n, f"1{i}:00", value=v)
        for n in range(250)
        for i, v in enumerate(values)
    ]
    orders += [
        make_raw_order(-n, f"1{i}:00", value=300 * i)
        for n in range(1, 251)
        for i in range(7)
    ]
    examples_df = build_step_examples(make_df(spark, RAW_ORDER_SCHEMA, orders))
    model = StepModel.fit(examples_df.where(~col("held_out")))
    return model.predict(examples_df.where("held_out AND order_id >= 0"))


def test_step_model_learns_constant_increase(spark):
    errors = compute_prediction_errors(predict_held_out(spark, 300))
    assert errors == {"examples": 250, "model_error": 0, "previous_value_error": 300}


def test_held_out_values_do_not_leak_into_predictions(spark):
    assert_rows_equal(
        predict_held_out(spark, -5000), [(1200,)] * 250, "predicted_value"
    )


def test_step_model_learns_steps_of_any_size(spark):
    schema = "situation string, previous_value int, actual_value int"
    examples_df = make_df(
        spark, schema, [("steady", 0, 5000), ("wide", 2**31 - 1, -(2**31))] * 200
    )
    assert StepModel.fit(examples_df).steps == {"steady": 5000, "wide": 1 - 2**32}


@pytest.mark.parametrize("offset", [0, 10**9])
def test_tier_model_learns_tiers_from_order_value(spark, offset):
    rng = Random(1)
    values = [rng.randrange(-1000, 99_000) for _ in range(2000)]
    rows = [(offset + value, "Flint" if value < 29_000 else "Opal") for value in values]
    model = TierModel.fit(make_df(spark, EXAMPLES_SCHEMA, rows[:1500]))
    assert (
        compute_accuracy(model.predict(make_df(spark, EXAMPLES_SCHEMA, rows[1500:])))[
            "accuracy"
        ]
        > 0.95
    )


def test_tier_model_predicts_null_without_training_data(spark):
    model = TierModel.fit(make_df(spark, EXAMPLES_SCHEMA, []))
    assert_rows_equal(
        model.predict(make_df(spark, EXAMPLES_SCHEMA, [(5, "Jade")])),
        [(5, "Jade", None)],
    )


@pytest.mark.parametrize(
    ("points", "segments"),
    [
        ([(1.0, 1.0)] * 100, 1),
        ([(1.0, 1.0)] * 97 + [(2.0, 1.0), (3.0, 1.0), (9.0, 1.0)], 4),
        ([(float(n % 4), float(n % 4)) for n in range(100)], 4),
    ],
    ids=["one point", "three outliers", "a diagonal"],
)
def test_up_to_four_distinct_points_get_separate_segments(spark, points, segments):
    owners_df = make_df(spark, POINTS_SCHEMA, points)
    assignments = set(collect_rows(SegmentModel.fit(owners_df).assign(owners_df)))
    assert len(assignments) == len({row[-1] for row in assignments}) == segments


@pytest.mark.parametrize(
    "model",
    [
        StepModel({"short:1": 2.5}),
        TierModel([0, 9], ["Flint", "Opal"]),
        SegmentModel([1.0, 2.0], [0.5, 0.0], [[0.1, 0.0]]),
    ],
)
def test_model_save_load_round_trip(spark, tmp_path, model):
    model.save(spark, str(tmp_path), {"examples": 1})
    assert type(model).load(spark, str(tmp_path)) == model
    assert (tmp_path / "evaluation.json").exists()
