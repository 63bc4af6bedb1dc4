"""Predict a membership tier from order value, for orders whose owner has no known tier."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    isnotnull,
    lit,
    mode,
    percentile_approx,
    when,
)

from orderlake.models.store import JsonModelMixin

NUM_BANDS = 10
# The relative rank error of each quantile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000


def build_tier_examples(curated: DataFrame, tiers: DataFrame) -> DataFrame:
    """Return the distinct revisions that have a known tier and no null fields."""
    columns = ["order_id", "event_ts", "order_value", "membership"]
    labelled = curated.join(tiers, "membership", "left_semi")
    return labelled.select(*columns).dropna().distinct()


@dataclass(frozen=True)
class TierModel(JsonModelMixin):
    """A classifier that predicts the most frequent tier in each equal-frequency value band."""

    lower_bounds: list[int]
    tiers: list[str]

    @classmethod
    def fit(cls, examples: DataFrame, num_bands: int = NUM_BANDS) -> "TierModel":
        """Bin order values by quantile and find the most frequent tier in each band."""
        value = col("order_value")
        probabilities = [i / num_bands for i in range(num_bands)]
        quantiles = examples.agg(
            percentile_approx(value, probabilities, _PERCENTILE_ACCURACY)
        ).first()[0]
        bounds = sorted(set(quantiles or []))
        band = sum(((value >= bound).cast("int") for bound in bounds[1:]), lit(0))
        modal_tier = mode("membership", deterministic=True)
        band_tiers = sorted(
            examples.groupBy(band.alias("band")).agg(modal_tier).collect()
        )
        return cls([bounds[i] for i, _ in band_tiers], [tier for _, tier in band_tiers])

    def predict(self, orders: DataFrame) -> DataFrame:
        """Add ``predicted_tier``; null if the value is null or the model had no training data."""
        tier = lit(self.tiers[0] if self.tiers else None).cast("string")
        for bound, name in zip(self.lower_bounds[1:], self.tiers[1:], strict=True):
            tier = when(col("order_value") >= bound, name).otherwise(tier)
        return orders.withColumn("predicted_tier", when(isnotnull("order_value"), tier))


def compute_accuracy(predictions: DataFrame) -> dict[str, float | None]:
    """Return the number of examples and the fraction whose tier was predicted correctly."""
    is_correct = col("predicted_tier").eqNullSafe(col("membership")).cast("int")
    summary = predictions.agg(
        count("*").alias("examples"), avg(is_correct).alias("accuracy")
    )
    return summary.first().asDict()
