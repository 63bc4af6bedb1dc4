"""Registry of plan functions, keyed by name."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from orderlake.plans import (
    analytics,
    ingest,
    joins,
    learning,
    maintenance,
    merges,
    publishing,
    topics,
)

Plan = Callable[[SparkSession, str], DataFrame]

_MODULES = (ingest, joins, merges, maintenance, publishing, topics, analytics, learning)

# Every public function defined in these modules is registered as a plan.
PLANS: dict[str, Plan] = {
    name: function
    for module in _MODULES
    for name, function in getmembers(module, isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
