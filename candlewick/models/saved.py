"""Save and load fitted models as small JSON files."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import SparkSession

from candlewick.files import read_text, write_text


@dataclass(frozen=True)
class SavedModel:
    """Base class for JSON-serialisable models whose fields are numbers and lists of numbers."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a JSON file."""
        write_text(spark, path, json.dumps(asdict(self), indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``."""
        return cls(**json.loads(read_text(spark, path)))
