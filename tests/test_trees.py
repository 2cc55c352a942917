"""Tests that array-backed trees match the predictions of their source MLlib forests."""

from dataclasses import asdict

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector

from featurefuse.models import mllib
from featurefuse.models.forest import Forest, ForestSettings
from featurefuse.runtime import files
from tests.comparison import assert_rows_equal
from tests.test_forest import SCHEMA, make_blobs

LABELS = ["a", "b", "c"]


@pytest.fixture(scope="module")
def saved(spark, table, tmp_path_factory):
    """Return a forest loaded from MLlib format, its training rows and their MLlib probabilities."""
    df = table(SCHEMA, make_blobs(701, 0))
    model_dir = tmp_path_factory.mktemp("model")
    train_df = df.select("id", (df.id % 3).alias("label"), array_to_vector(df.features))
    train_df = train_df.toDF("id", "label", "features")
    model = mllib.ForestLearner(numTrees=5, maxDepth=4, seed=1).fit(train_df)
    model.write().session(spark).save(str(model_dir / "grove-0"))
    settings = asdict(ForestSettings(trees=5, max_depth=4))
    manifest = {"settings": settings, "labels": LABELS, "edges": None, "groves": 1}
    files.write_json(spark, str(model_dir / "model.json"), manifest)
    scored_rows = sorted(
        model.transform(train_df).select("id", "probability").collect()
    )
    return (
        Forest.load(spark, str(model_dir)),
        df,
        np.array([probability for _, probability in scored_rows]),
    )


def test_forest_loaded_from_mllib_format_matches_mllib_scores(saved):
    forest, df, probabilities = saved
    expected = zip(
        range(len(probabilities)),
        np.array(LABELS)[probabilities.argmax(1)],
        probabilities.max(1),
    )
    assert_rows_equal(forest.score(df).drop("label"), expected, tolerance=1e-12)


def test_shallow_trees_use_vectorized_traversal_for_large_batches(saved, monkeypatch):
    forest, _, probabilities = saved
    (trees,), vectors = forest.groves, np.array(
        [features for *_, features in make_blobs(701, 0)]
    )
    per_row_votes = np.vstack([trees.votes(vector[None]) for vector in vectors])
    monkeypatch.setattr(type(trees), "_walk", None)
    assert np.array_equal(trees.votes(vectors), per_row_votes)
    assert trees.probabilities(vectors) == pytest.approx(probabilities, abs=1e-12)
