"""Plans that train a model, save it under the lake's ``models`` directory, and run inference."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from orderlake.functions.clock import DAY, to_micros
from orderlake.models.next_value import (
    StepModel,
    compute_prediction_errors,
    build_step_examples,
)
from orderlake.models.segments import SegmentModel, build_owner_features
from orderlake.models.tiers import TierModel, compute_accuracy, build_tier_examples
from orderlake.plans.staging import create_workspace
from orderlake.reports.matching import find_unmatched_orders
from orderlake.sources.scratch import materialize

log = logging.getLogger(__name__)


def next_value_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the value of each order's latest revision, which is held out from training."""
    exports, lake = create_workspace(spark, data_dir)
    examples_df = materialize(
        build_step_examples(exports["raw_orders"]), "step-examples"
    )
    model = StepModel.fit(examples_df.where(~col("held_out")))
    predictions_df = model.predict(examples_df.where("held_out")).drop(
        "situation", "held_out"
    )
    metrics = compute_prediction_errors(predictions_df)
    model.save(spark, f"{lake.root}/models/next_value", metrics)
    log.info("next-value model saved below %s: %s", lake.root, metrics)
    return predictions_df


def tier_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict tiers from order values for the last 24 hours of orders, training on earlier ones."""
    exports, lake = create_workspace(spark, data_dir)
    examples_df = build_tier_examples(
        exports["curated_orders"], exports["membership_tiers"]
    )
    examples_df = materialize(examples_df, "tier-examples")
    event_micros = unix_micros("event_ts")
    max_event_micros = examples_df.agg(F.max(event_micros)).first()[0] or 0
    is_held_out = event_micros > max_event_micros - to_micros(DAY)
    model = TierModel.fit(examples_df.where(~is_held_out))
    predictions_df = model.predict(examples_df.where(is_held_out))
    metrics = compute_accuracy(predictions_df)
    model.save(spark, f"{lake.root}/models/tiers", metrics)
    log.info("tier model saved below %s: %s", lake.root, metrics)
    return predictions_df


def label_unmatched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a tier for each unmatched order using a model trained on all curated rows."""
    exports, lake = create_workspace(spark, data_dir)
    model = TierModel.fit(
        build_tier_examples(exports["curated_orders"], exports["membership_tiers"])
    )
    model.save(spark, f"{lake.root}/models/tiers")
    return model.predict(
        find_unmatched_orders(exports["raw_orders"], exports["raw_members"])
    )


def owner_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster owners into four segments by order frequency and value."""
    exports, lake = create_workspace(spark, data_dir)
    features_df = materialize(
        build_owner_features(exports["raw_orders"]), "owner-features"
    )
    model = SegmentModel.fit(features_df)
    model.save(spark, f"{lake.root}/models/segments")
    return model.assign(features_df)
