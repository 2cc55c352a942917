"""MLlib random forest classes that avoid creating a Python wrapper for every tree.

When PySpark creates a forest model it lists the model's parameters, which evaluates the cached
``trees`` attribute. That costs about 100 JVM calls per tree and takes longer than fitting on
thousands of rows. Overriding ``trees`` as a plain property avoids the evaluation.
"""

from __future__ import annotations

from typing import Any

import numpy as np
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame, SparkSession

from featurefuse.models.trees import Trees
from featurefuse.operators.matrices import as_matrix
from featurefuse.runtime import files
from featurefuse.runtime.scratch import temporary_folder


class ForestModel(RandomForestClassificationModel):
    """A single MLlib random forest, saved in MLlib's native format."""

    @property
    def trees(self) -> list[DecisionTreeClassificationModel]:
        """The decision trees, wrapped lazily on access."""
        return super().trees


class ForestLearner(RandomForestClassifier):
    """Estimator that fits a :class:`ForestModel`."""

    def _create_model(self, java_model: Any) -> ForestModel:
        # Copy the model to drop its training summary. A binary classification summary references
        # the session, which would have to be serialized to the executors during scoring.
        return ForestModel(java_model.copy(java_model.extractParamMap()))


def fit_trees(learner: ForestLearner, examples: DataFrame, labels: list[str]) -> Trees:
    """Fit a forest and extract its nodes from MLlib's saved model data."""
    spark = examples.sparkSession
    with temporary_folder(spark, "trees") as temp_dir:
        learner.fit(examples).write().session(spark).save(temp_dir)
        return read_trees(spark, temp_dir, labels)


def read_trees(
    spark: SparkSession,
    folder: str,
    labels: list[str],
    bin_edges: list[list[float]] | None = None,
) -> Trees:
    """Read a saved MLlib forest. Pass ``bin_edges`` if it was trained on bin indices."""
    for subdir in ("metadata", "data"):
        files.require_exists(
            spark, files.join_path(folder, subdir), "a trained model's trees"
        )
    (width,) = spark.read.json(
        files.join_path(folder, "metadata"), "numFeatures int"
    ).first()
    nodes_df = spark.read.parquet(files.join_path(folder, "data")).select(
        "treeID", "nodeData.*"
    )
    threshold_expr = "zeroifnull(get(split.leftCategoriesOrThreshold, 0)) AS threshold"
    nodes = (
        nodes_df.selectExpr("*", "split.featureIndex", threshold_expr)
        .drop("split")
        .toArrow()
    )
    nodes = nodes.sort_by([("treeID", "ascending"), ("id", "ascending")])
    node_indices = np.arange(len(nodes))
    features = nodes["featureIndex"].to_numpy().clip(0)
    root_indices = node_indices - nodes["id"].to_numpy()
    thresholds = nodes["threshold"].to_numpy()
    if bin_edges:
        thresholds = np.array(bin_edges)[features, thresholds.astype(int)]
    children = np.array([nodes["leftChild"], nodes["rightChild"]])
    is_leaf = children[0] < 0
    weights = as_matrix(nodes["impurityStats"])[is_leaf, : len(labels)]
    totals = weights.sum(axis=1, keepdims=True)
    return Trees(
        np.array(labels),
        np.unique(root_indices),
        features,
        thresholds,
        np.where(is_leaf, node_indices, root_indices + children).astype(np.int32),
        weights / np.where(totals > 0, totals, 1),
        is_leaf.cumsum(dtype=np.int32) - 1,
        width,
    )
