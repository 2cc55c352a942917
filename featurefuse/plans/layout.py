"""Output paths for a build's feature tables, models and reports."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession

from featurefuse.runtime import files

MERGED_FEATURES = "merged_features"
IMAGE_FEATURES = "image_features"
AUDIO_FEATURES = "audio_features"

_CUSTOMER_TABLE_METADATA_FILE = "customer_table.json"


class FeatureTablePaths(NamedTuple):
    """Paths of the three feature tables used for training."""

    merged: str
    faces: str
    voices: str


@dataclass(frozen=True)
class Workspace:
    """An output directory containing ``features/``, ``models/`` and ``reports/``."""

    root: str

    def table(self, name: str) -> str:
        """Return the path of a feature table."""
        return files.join_path(self.root, "features", name)

    def model(self, name: str) -> str:
        """Return the directory of a saved model."""
        return files.join_path(self.root, "models", name)

    def report(self, name: str) -> str:
        """Return the path of a report."""
        return files.join_path(self.root, "reports", name)

    @property
    def metrics(self) -> str:
        """Path of the JSON report containing the models' test metrics."""
        return self.report("metrics.json")

    @property
    def feature_tables(self) -> FeatureTablePaths:
        """Paths of the feature tables in this workspace."""
        return FeatureTablePaths(
            *map(self.table, (MERGED_FEATURES, IMAGE_FEATURES, AUDIO_FEATURES))
        )

    def note_customer_table(self, spark: SparkSession, path: str) -> None:
        """Record the path of the merged table used for training, so scoring reads the same table."""
        table_path, default_path = (
            files.qualify_path(spark, p) for p in (path, self.table(MERGED_FEATURES))
        )
        files.write_json(
            spark,
            self.model(_CUSTOMER_TABLE_METADATA_FILE),
            {"elsewhere": None if table_path == default_path else table_path},
        )

    def customer_table(self, spark: SparkSession) -> str:
        """Return the merged table path recorded by :meth:`note_customer_table`."""
        metadata = files.read_json(
            spark,
            self.model(_CUSTOMER_TABLE_METADATA_FILE),
            "the note of the models' customer table",
        )
        return metadata["elsewhere"] or self.table(MERGED_FEATURES)
