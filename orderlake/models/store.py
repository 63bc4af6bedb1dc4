"""JSON persistence for fitted models, which are small frozen dataclasses."""

import json
from dataclasses import asdict
from typing import Self

from pyspark.sql import SparkSession

from orderlake.sources.storage import Folder


class JsonModelMixin:
    """Persist a JSON-serializable dataclass as ``model.json`` on any Hadoop file system."""

    def save(
        self, spark: SparkSession, location: str, metrics: dict | None = None
    ) -> None:
        """Write the model and, if provided, its evaluation metrics to ``location``."""
        folder = Folder(spark, location)
        folder.put("model.json", json.dumps(asdict(self), indent=2))
        if metrics is not None:
            folder.put("evaluation.json", json.dumps(metrics, indent=2))

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> Self:
        """Load a model written by :meth:`save`."""
        return cls(**json.loads(Folder(spark, location).read("model.json")))
