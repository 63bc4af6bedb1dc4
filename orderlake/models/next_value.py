"""Predict an order's next value from its revision history.

Short-lived orders tend to follow their initial trend, while standing orders revert to the mean.
Revisions are therefore bucketed by ``situation``: the previous value's deviation from the order's
running mean, and whether the history is long. The model predicts the median step (change in value)
per bucket. Unlike the mean, the median is robust to values that senders misreport by 100x.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    count,
    isnull,
    least,
    lit,
    percentile_approx,
    signum,
    try_divide,
    when,
)

from orderlake.models.store import JsonModelMixin
from orderlake.operators.latest import get_order_revisions
from orderlake.operators.skew import HotKeys
from orderlake.operators.timeline import (
    next_row,
    previous_row,
    scan_by_event_time,
    sum_before,
)
from orderlake.reports.orders import VALUE_JUMP_THRESHOLD

_LONG_HISTORY = 16
_TREND_BIN_WIDTH = VALUE_JUMP_THRESHOLD // 4
_MAX_TREND_BIN = 3
_MIN_EXAMPLES = 200


def build_step_examples(orders: DataFrame) -> DataFrame:
    """Return every revision after an order's first, with its ``previous_value`` and ``situation``.

    ``held_out`` marks the latest revision of each order that has at least three.
    """
    revisions = scan_by_event_time(
        get_order_revisions(orders),
        HotKeys.of("order_id", orders),
        last=previous_row("order_value"),
        successor=next_row("event_ts"),
        earlier=sum_before(lit(1)),
        earlier_total=sum_before(col("order_value")),
    )
    prior_count = col("earlier")
    deviation = col("last.order_value") - try_divide("earlier_total", prior_count)
    trend_bin = signum(deviation) * least(
        ceil(F.abs(deviation) / _TREND_BIN_WIDTH), lit(_MAX_TREND_BIN)
    )
    history_bin = when(prior_count >= _LONG_HISTORY, "long").otherwise("short")
    return revisions.where(prior_count > 0).select(
        "order_id",
        "event_ts",
        col("last.order_value").alias("previous_value"),
        col("order_value").alias("actual_value"),
        concat_ws(":", history_bin, trend_bin.cast("int")).alias("situation"),
        (isnull("successor") & (prior_count >= 2)).alias("held_out"),
    )


@dataclass(frozen=True)
class StepModel(JsonModelMixin):
    """The predicted step per ``situation`` bucket. Unknown buckets predict no change."""

    steps: dict[str, float]

    @classmethod
    def fit(cls, examples: DataFrame) -> "StepModel":
        """Fit median steps, keeping those with enough examples that beat the no-change baseline."""
        step = col("actual_value").cast("bigint") - col("previous_value")
        steps = examples.select("situation", step.cast("double").alias("step"))

        def median(value: Column) -> Column:
            return percentile_approx(value, 0.5)

        median_steps = steps.groupBy("situation").agg(median(col("step")))
        predicted_step = cls(dict(median_steps.collect()))._step()
        gain = median(F.abs("step")) - median(F.abs(col("step") - predicted_step))
        selected_steps = (
            steps.groupBy("situation", predicted_step.alias("guess"))
            .agg(count("*").alias("examples"), gain.alias("gain"))
            .where((col("examples") >= _MIN_EXAMPLES) & (col("gain") > 0))
        )
        return cls({row.situation: row.guess for row in selected_steps.collect()})

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add a ``predicted_value`` column."""
        return examples.withColumn(
            "predicted_value", col("previous_value") + self._step()
        )

    def _step(self) -> Column:
        step = lit(0.0)
        for situation, expected in self.steps.items():
            step = when(col("situation") == situation, expected).otherwise(step)
        return step


def compute_prediction_errors(predictions: DataFrame) -> dict[str, float | None]:
    """Compute the median absolute error of the model and of the previous-value baseline."""

    def median_abs_error(column: str) -> Column:
        return percentile_approx(
            F.abs(col(column).cast("double") - col("actual_value")), 0.5
        )

    summary = predictions.agg(
        count("*").alias("examples"),
        median_abs_error("predicted_value").alias("model_error"),
        median_abs_error("previous_value").alias("previous_value_error"),
    )
    return summary.first().asDict()
