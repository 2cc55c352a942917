"""Tests for the member cluster router, the per-cluster forests and their use in sign-ins."""

import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from featurefuse.errors import DataError
from featurefuse.models.forest import Forest, ForestSettings, _find_bin_edges
from featurefuse.models.identity import load_identity_model
from featurefuse.models.routing import RoutedForest
from featurefuse.models.trees import Trees
from featurefuse.runtime.session import temporary_settings
from tests.comparison import assert_rows_equal, collect_rows
from tests.test_forest import SCHEMA, make_blobs

WIDTH = 40
SETTINGS = ForestSettings(trees=30, max_depth=10, max_bins=16)


def make_enrolment_rows(spark, num_members, rows_per_member, seed, strangers=0):
    """Return synthetic rows around one centroid per member, plus one row per unauthorized user."""
    centroids = (
        np.random.default_rng(0)
        .normal(size=(num_members, WIDTH))
        .repeat(rows_per_member, axis=0)
    )
    rng = np.random.default_rng(seed)
    vectors = [*rng.normal(centroids, 0.1), *rng.normal(size=(strangers, WIDTH))]
    labels = [f"m{n // rows_per_member}" for n in range(len(centroids))] + [
        "unauthorized"
    ] * strangers
    columns = {"id": range(len(labels)), "label": labels, "features": vectors}
    return spark.createDataFrame(pa.table(columns))


@pytest.fixture(scope="module")
def routed(spark):
    return RoutedForest.fit(
        make_enrolment_rows(spark, 150, 8, seed=1, strangers=400), WIDTH, SETTINGS, 20
    )


@pytest.mark.parametrize("edge_rows", [None, 500])
def test_serialized_trees_match_mllib_predictions(spark, table, edge_rows):
    settings = replace(SETTINGS, trees=7, max_depth=4, edge_rows=edge_rows)
    forest = Forest.fit(table(SCHEMA, make_blobs(900, 0)), 4, settings)
    test_rows = make_blobs(200, 1)
    trees = Trees.from_bytes(Trees.of(spark, forest).to_bytes())
    probabilities = trees.probabilities(
        np.array([features for *_, features in test_rows])
    )
    expected = zip(
        range(200),
        trees.labels[probabilities.argmax(axis=1)],
        probabilities.max(axis=1),
    )
    assert_rows_equal(
        forest.score(table(SCHEMA, test_rows)).drop("label"), expected, tolerance=1e-6
    )


def test_accepts_members_and_rejects_unseen_unauthorized_users(spark, routed):
    assert np.bincount(routed.router.clusters).max() <= 20 and len(routed.labels) == 151
    scored = routed.score(
        make_enrolment_rows(spark, 150, 2, seed=2, strangers=200), "label"
    ).toPandas()
    is_accepted = (scored["confidence"] >= 0.55) & (
        scored["predicted"] != "unauthorized"
    )
    is_member = scored["label"] != "unauthorized"
    is_correct = scored["predicted"] == scored["label"]
    assert (is_accepted & is_correct)[is_member].mean() > 0.97 and not is_accepted[
        ~is_correct
    ].any()
    assert (scored["p_true"] == scored["confidence"])[is_correct].all()
    assert scored["confidence"].between(scored["p_true"], 1).all()


def test_loaded_model_matches_original_and_raises_on_missing_forest(
    spark, routed, tmp_path
):
    test_df = make_enrolment_rows(spark, 150, 1, seed=3).withColumn(
        "label", F.expr("nullif(label, 'm0')")
    )
    routed.save(spark, str(tmp_path))
    loaded = load_identity_model(spark, str(tmp_path))
    assert_rows_equal(
        loaded.score(test_df, "label"),
        collect_rows(routed.score(test_df, "label")),
        tolerance=1e-12,
    )
    assert_rows_equal(
        loaded.score(test_df, "label").where("p_true IS NULL").select("predicted"),
        [("m0",)],
    )
    assert loaded.score(test_df.limit(0)).columns == [
        "id",
        "label",
        "predicted",
        "confidence",
    ]

    (tmp_path / next(tmp_path.glob("v1-*")) / "forests" / "0.npz").unlink()
    unaffected_labels = [
        label
        for label, cluster in zip(loaded.labels, loaded.router.clusters)
        if cluster == 1
    ]
    assert (
        loaded.score(test_df.where(F.col("label").isin(unaffected_labels)))
        .toArrow()
        .num_rows
        > 10
    )
    with pytest.raises(PythonException, match="forest cannot be read"):
        loaded.score(test_df).collect()


def test_skewed_cluster_is_scored_across_multiple_partitions(spark, routed):
    with temporary_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}
    ):
        scored_df = routed.score(
            make_enrolment_rows(spark, 1, 4000, seed=4).repartition(8)
        )
        partitions = (
            scored_df.select("predicted", F.spark_partition_id()).distinct().collect()
        )
    assert {row.predicted for row in partitions} == {"m0"} and len(partitions) > 1


def test_fit_accepts_single_member_and_rejects_empty_input(spark, table):
    single_member_df = table(SCHEMA, [(1, "a", [0.0]), (2, None, [5.0])])
    scored_df = RoutedForest.fit(single_member_df, 1, SETTINGS, 2).score(
        single_member_df
    )
    assert_rows_equal(scored_df.select("predicted", "confidence"), [("a", 1.0)] * 2)
    with pytest.raises(DataError, match="not 0"):
        RoutedForest.fit(table(SCHEMA, []), 1, SETTINGS, 2)


def test_bin_edges_of_wide_vectors_are_computed_without_copying_sample(spark):
    vectors = np.random.default_rng(0).random((400, 4000), np.float32)
    df = spark.createDataFrame(pa.table({"key": range(400), "features": list(vectors)}))
    tracemalloc.start()
    try:
        edges = _find_bin_edges(df, 400, replace(SETTINGS, max_bins=3, edge_rows=400))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert edges == np.quantile(vectors, np.arange(1, 3) / 3, axis=0).T.tolist()
    assert peak_bytes < 2 * vectors.nbytes
