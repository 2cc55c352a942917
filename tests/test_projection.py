"""Tests that the distributed PCA used by the product model matches a full SVD."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from featurefuse.models import product
from featurefuse.models.projection import Projection
from featurefuse.operators import audio
from featurefuse.plans import features
from featurefuse.queries import files, models
from tests.comparison import assert_rows_equal, collect_rows


def standardize(matrix):
    stds = matrix.std(axis=0)
    return (matrix - matrix.mean(axis=0)) * (stds >= 1e-6) / np.maximum(stds, 1e-6)


def assert_principal_components(scores, matrix):
    """Assert that scores are centred, uncorrelated and match the top component variances."""
    singular_values = np.linalg.svd(standardize(matrix), compute_uv=False)
    variances = np.pad(singular_values**2 / len(matrix), (0, 16))[:16]
    np.testing.assert_allclose(scores.mean(axis=0), 0, atol=1e-6)
    np.testing.assert_allclose(
        np.cov(scores.T, bias=True), np.diag(variances), 0.02, 1e-6
    )


@pytest.mark.parametrize(
    "shape", [(900, 500), (7, 300), (60, 5)], ids=["flat", "few", "narrow"]
)
def test_components_match_full_svd(spark, shape):
    matrix = np.random.default_rng(0).normal(1e4, 1, shape) * np.geomspace(
        1e-3, 1e3, shape[1]
    )
    matrix[:, 1] = 5
    df = spark.createDataFrame(pa.table({"features": list(matrix)})).repartition(3)
    projection = Projection.fit(df, shape[1])
    assert_principal_components(
        np.array([scores for (scores,) in collect_rows(projection.apply(df))]), matrix
    )
    assert projection.rank == min(16, shape[0] - 1, shape[1] - 1)
    expected_gram = np.diag(np.arange(16) < projection.rank)
    np.testing.assert_allclose(
        projection.directions.T @ projection.directions, expected_gram, atol=1e-9
    )


@pytest.mark.parametrize("rows", [[], [([1.0, 2.0],)], [([1.0, 2.0],)] * 3])
def test_zero_variance_training_data_gives_zero_scores(table, rows):
    projection = Projection.fit(table("features array<float>", rows), 2)
    assert_rows_equal(
        projection.apply(table("features array<float>", [([7.0, 8.0],)])),
        [([0.0] * 16,)],
    )


def test_media_projection_projects_every_feature_row(spark, tiny_dir):
    photos, recordings = files.load_corpora(spark, tiny_dir)
    features_by_modality = {
        "image": features.image_features(photos).select("features"),
        "audio": features.audio_features(recordings).select(audio.feature_vector()),
    }
    result_df = models.media_projection(spark, tiny_dir)
    for modality, features_df in features_by_modality.items():
        scores = collect_rows(
            result_df.filter(F.col("modality") == modality).select("scores")
        )
        assert_principal_components(
            np.squeeze(scores), np.squeeze(collect_rows(features_df))
        )


def test_packed_and_array_vectors_give_same_projection(table):
    vectors = np.random.default_rng(0).normal(5, 1, (60, 6)).astype(np.float32)
    array_df = table(
        "features array<float>", [(vector.tolist(),) for vector in vectors]
    )
    packed_df = table("features binary", [(vector.tobytes(),) for vector in vectors])
    scores = (
        Projection.fit(packed_df, 6, 3).apply(packed_df).toArrow()["scores"].to_pylist()
    )
    assert np.allclose(
        scores, Projection.fit(array_df, 6, 3).scores(vectors), rtol=0, atol=1e-9
    )
