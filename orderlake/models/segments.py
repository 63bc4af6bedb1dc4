"""Cluster owners into four segments by order frequency and value.

Uses k-means, initialized from the four quadrants of a median split on both features. No iteration
increases the sum of squared distances, so the result is never worse than that split, and no random
seed is needed. MLlib's ``KMeans`` does not accept initial centroids.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    lit,
    log,
    percentile_approx,
    stddev_pop,
    struct,
    var_pop,
)

from orderlake.models.store import JsonModelMixin

FEATURES = ("log_rows", "mean_log_value")
NUM_SEGMENTS = 4
# Convergence tolerance: stop once an iteration reduces the cost by no more than this fraction.
_MIN_GAIN = 0.005
# A standard deviation below this is floating-point noise in a constant feature.
_MIN_SPREAD = 1e-12


def build_owner_features(orders: DataFrame) -> DataFrame:
    """Compute each owner's log order count and mean log value, over positive-value orders."""
    positive_orders = orders.where(col("order_value") > 0).dropna(subset="order_owner")
    # Decimal sums are exact, so owners with the same values get identical features.
    log_total = F.sum(log("order_value").cast("decimal(20, 18)")).cast("double")
    return positive_orders.groupBy("order_owner").agg(
        log(F.count("*")).alias("log_rows"),
        (log_total / F.count("*")).alias("mean_log_value"),
    )


@dataclass(frozen=True)
class SegmentModel(JsonModelMixin):
    """Feature scaling parameters and the segment centroids in standardized feature space."""

    means: list[float]
    spreads: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(cls, owners: DataFrame) -> "SegmentModel":
        """Fit k-means. Each iteration aggregates ``owners``, so materialize or cache it first."""
        count, means, stddevs, medians = owners.agg(
            F.count("*"),
            array(*map(avg, FEATURES)),
            array(*map(stddev_pop, FEATURES)),
            array(*(percentile_approx(name, 0.5) for name in FEATURES)),
        ).first()
        if not count:
            return cls([0.0, 0.0], [0.0, 0.0], [[0.0, 0.0]])

        above_median = [
            col(name) > median for name, median in zip(FEATURES, medians, strict=True)
        ]
        model, cost = cls(means, stddevs, [])._centred_on(owners, array(*above_median))
        while True:
            filled_model = model._filled(owners)
            prev_cost = cost
            model, cost = filled_model._centred_on(owners, filled_model._nearest())
            if prev_cost - cost <= _MIN_GAIN * prev_cost:
                return model._with_all_used(owners)

    def assign(self, owners: DataFrame) -> DataFrame:
        """Add ``segment_no``, the index of the nearest centroid."""
        return owners.withColumn("segment_no", self._nearest())

    def _scaled(self) -> list[Column]:
        return [
            (col(name) - mean) / stddev if stddev > _MIN_SPREAD else lit(0.0)
            for name, mean, stddev in zip(
                FEATURES, self.means, self.spreads, strict=True
            )
        ]

    def _distances(self) -> Column:
        x, y = self._scaled()
        return array(*((x - cx) ** 2 + (y - cy) ** 2 for cx, cy in self.centres))

    def _nearest(self) -> Column:
        distances = self._distances()
        return (array_position(distances, array_min(distances)) - 1).cast("int")

    def _centred_on(
        self, owners: DataFrame, cluster: Column
    ) -> tuple["SegmentModel", float]:
        """Return a model with the cluster means as centroids, and its sum of squared distances."""
        x, y = self._scaled()
        cost = (var_pop(x) + var_pop(y)) * F.count("*")
        clusters = (
            owners.groupBy(cluster.alias("group")).agg(avg(x), avg(y), cost).collect()
        )
        centroids = sorted([cx, cy] for _, cx, cy, _ in clusters)
        return replace(self, centres=centroids), sum(row[-1] for row in clusters)

    def _filled(self, owners: DataFrame) -> "SegmentModel":
        """Initialize each missing centroid at the point farthest from the existing centroids."""
        model = self
        while len(model.centres) < NUM_SEGMENTS:
            candidate = struct(array_min(model._distances()), array(*model._scaled()))
            distance, point = owners.agg(F.max(candidate)).first()[0]
            if distance <= _MIN_SPREAD**2:
                break
            model = replace(model, centres=[*model.centres, point])
        return model

    def _with_all_used(self, owners: DataFrame) -> "SegmentModel":
        """Reinitialize empty clusters. A cluster centred on a data point is never empty."""
        model = self._filled(owners)
        used = {
            index for (index,) in owners.select(model._nearest()).distinct().collect()
        }
        if len(used) == len(model.centres):
            return model
        return replace(model, centres=[model.centres[i] for i in used])._with_all_used(
            owners
        )
