"""Tests for random forest accuracy, determinism and persistence."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from featurefuse.errors import DataError, MissingInputError
from featurefuse.models import product
from featurefuse.models.forest import Forest, ForestSettings, _downsample_large_classes
from featurefuse.models.identity import VOICE
from featurefuse.plans.options import Options
from tests.comparison import assert_rows_equal, collect_rows

SCHEMA = "id int, label string, features array<double>"
SETTINGS = ForestSettings(trees=11, max_depth=6, groves=2)


def make_blobs(n_rows, seed):
    """Generate three well-separated classes, with about 5% of the rows labelled 'rare'."""
    rng = np.random.default_rng(seed)
    centres = {"a": 0.2, "B": 0.5, "rare": 0.8}
    labels = rng.choice(list(centres), n_rows, p=[0.5, 0.45, 0.05]).tolist()
    return [
        (row_id, label, rng.normal(centres[label], 0.06, 4).clip(0, 1).tolist())
        for row_id, label in enumerate(labels)
    ]


@pytest.mark.parametrize(
    "settings",
    [
        SETTINGS,
        replace(SETTINGS, partitions=3, edge_rows=500),
        replace(SETTINGS, rows_per_class=200),
    ],
)
def test_classifies_held_out_rows_regardless_of_training_row_order(
    spark, table, tmp_path, settings
):
    train_rows = make_blobs(1500, 0)
    test_df = table(SCHEMA, make_blobs(200, 1))
    forest = Forest.fit(table(SCHEMA, train_rows), 4, settings)
    assert forest.labels == ["B", "a", "rare"]
    assert [subforest.getNumTrees for subforest in forest.groves] == [6, 5]

    scored_rows = collect_rows(forest.score(test_df, "label"))
    assert (
        np.mean([label == predicted for _, label, predicted, _, _ in scored_rows])
        > 0.95
    )
    for _, label, predicted, confidence, p_true in scored_rows:
        assert 1 / 3 <= confidence <= 1 and (
            p_true == confidence if label == predicted else p_true <= confidence
        )

    Forest.fit(table(SCHEMA, train_rows[::-1]).repartition(3), 4, settings).save(
        spark, str(tmp_path)
    )
    assert_rows_equal(
        Forest.load(spark, str(tmp_path)).score(test_df, "label"),
        scored_rows,
        tolerance=0,
    )


@pytest.mark.parametrize("rows_per_class", [None, 1000])
def test_predicts_minority_class_under_extreme_imbalance(spark, rows_per_class):
    class_id = F.when(F.col("id") < 4, 3).otherwise(F.col("id") % 3)
    features = F.array(*[class_id + F.rand(seed) / 2 for seed in range(9)]).alias(
        "features"
    )
    df = spark.range(121_000).select(
        "id", class_id.cast("string").alias("label"), features
    )
    forest = Forest.fit(
        df, 9, replace(VOICE.settings, trees=20, rows_per_class=rows_per_class)
    )
    scored_df = forest.score(df.filter("id < 4"))
    assert_rows_equal(
        scored_df.selectExpr("predicted", "confidence > 0.55"), [("3", True)] * 4
    )


def test_downsamples_only_classes_above_row_limit(spark):
    label = F.when(F.col("id") < 400, "small").when(F.col("id") < 2000, "middling")
    keyed_df = spark.range(50_000).select(
        label.otherwise("huge").alias("label"), F.xxhash64("id")
    )
    sampled_df = _downsample_large_classes(
        keyed_df.toDF("label", "key"), replace(SETTINGS, rows_per_class=400)
    )
    class_sizes = dict(collect_rows(sampled_df.groupBy("label").count()))
    assert class_sizes.pop("small") == 400
    assert class_sizes == pytest.approx({"middling": 400, "huge": 400}, rel=0.15)


def test_options_override_forest_settings():
    assert Options().forest(product.FOREST_SETTINGS) == product.FOREST_SETTINGS
    assert not Options(rows_per_class=0).forest(product.FOREST_SETTINGS).rows_per_class
    assert Options(rows_per_class=50).forest(VOICE.settings).rows_per_class == 50
    assert Options(max_bins=64).forest(VOICE.settings).max_bins == 64


@pytest.mark.parametrize("settings", [SETTINGS, replace(SETTINGS, rows_per_class=300)])
def test_classes_are_equally_likely_with_uninformative_features(table, settings):
    df = table(
        SCHEMA, [(n, "rare" if n < 100 else "common", [0.0]) for n in range(2000)]
    )
    scored_df = Forest.fit(df, 1, settings).score(df.filter("id = 0"), "label")
    assert scored_df.first().p_true == pytest.approx(0.5, abs=0.05)


def test_supports_large_number_of_classes(spark):
    df = spark.range(10_001).selectExpr(
        "string(id) AS label", "array(double(id)) AS features"
    )
    forest = Forest.fit(df, 1, ForestSettings(trees=2, max_depth=1))
    assert len(forest.labels) == 10_001
    assert forest.score(df.limit(1)).first().predicted in forest.labels


def test_single_class_unseen_label_and_empty_input(table):
    forest = Forest.fit(table(SCHEMA, [(1, "a", [0.0]), (2, "a", [1.0])]), 1, SETTINGS)
    assert_rows_equal(
        forest.score(table(SCHEMA, [(3, "new", [2.0])]), "label"),
        [(3, "new", "a", 1.0, 0.0)],
    )
    with pytest.raises(DataError):
        Forest.fit(table(SCHEMA, []), 1, SETTINGS)


def test_binary_classifier_scores_after_session_uses_observation(spark, table):
    observation = Observation()
    spark.range(1).observe(observation, F.count("*")).collect()
    assert observation.get
    df = table(SCHEMA, [(n, "ab"[n % 2], [float(n % 2)]) for n in range(20)])
    scored_df = Forest.fit(df, 1, SETTINGS).score(df)
    assert_rows_equal(
        scored_df.select("label", "predicted").distinct(), [("a", "a"), ("b", "b")]
    )


def test_load_raises_for_missing_or_incomplete_model(spark, table, tmp_path):
    model_dir = str(tmp_path)
    forest = Forest.fit(table(SCHEMA, make_blobs(30, 0)), 4, SETTINGS)
    with pytest.raises(MissingInputError, match="Cannot find a trained model"):
        Forest.load(spark, model_dir)

    forest.save(spark, model_dir)
    next(tmp_path.glob("v1-*/grove-0/data")).rename(tmp_path / "elsewhere")
    with pytest.raises(MissingInputError, match="trees"):
        Forest.load(spark, model_dir)


def test_interrupted_save_preserves_previous_model(spark, table, tmp_path):
    def interrupt(_):
        raise InterruptedError

    old_model, new_model = (
        Forest.fit(table(SCHEMA, [(1, label, [0.0])]), 1, SETTINGS) for label in "ab"
    )
    model_dir = str(tmp_path)
    df = table(SCHEMA, [(1, "c", [0.0])])
    old_model.save(spark, model_dir)
    with pytest.raises(InterruptedError):
        new_model.save(spark, model_dir, interrupt)
    assert Forest.load(spark, model_dir).score(df).first().predicted == "a"
    new_model.save(spark, model_dir)
    assert Forest.load(spark, model_dir).score(df).first().predicted == "b"
