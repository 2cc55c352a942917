"""Incremental updates to a routed model retrain only changed clusters and match a full retrain."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from featurefuse.models.forest import Forest
from featurefuse.models.identity import VOICE, load_holdout
from featurefuse.models.routing import RoutedForest
from featurefuse.operators import splits
from featurefuse.plans import enrolment
from featurefuse.plans.layout import Workspace
from featurefuse.plans.options import Options
from tests.comparison import assert_rows_equal, collect_rows
from tests.test_routing import SETTINGS, WIDTH, make_enrolment_rows

RECOGNISER = replace(
    VOICE,
    width=WIDTH,
    vector=lambda: F.col("features"),
    settings=replace(SETTINGS, trees=10),
)
OPTIONS = Options(members_per_cluster=4)


def make_feature_table(spark, excluded_members):
    df = make_enrolment_rows(spark, 13, 10, seed=1).where(
        ~F.col("label").isin(excluded_members)
    )
    key_exprs = (
        "string(id) AS source_path",
        "'original' AS augmentation",
        "label AS member_id",
    )
    return df.selectExpr(*key_exprs, "features")


def refit(previous_model, df):
    return RoutedForest.fit(
        splits.filter_train_rows(df), WIDTH, RECOGNISER.settings, 4, previous_model
    )


@pytest.fixture(scope="module")
def update(spark, tmp_path_factory):
    """Enrol twelve members to fill three clusters, then enrol a thirteenth."""
    workspace = Workspace(str(tmp_path_factory.mktemp("workspace")))
    enrolment.enrol(RECOGNISER, make_feature_table(spark, ["m5"]), workspace, OPTIONS)
    return enrolment.enrol(
        RECOGNISER, make_feature_table(spark, []).repartition(3), workspace, OPTIONS
    )


def test_new_member_splits_and_retrains_only_one_full_cluster(spark, update):
    members = update.report().toPandas().set_index("member_id")
    assert (
        list(members.index[members["is_new"]]) == ["m5"] and members["retrained"]["m5"]
    )
    cluster_sizes = members.groupby(["retrained", "cluster"]).size()
    assert sorted(cluster_sizes[True]) == [2, 3] and list(cluster_sizes[False]) == [
        4,
        4,
    ]
    assert (members["n_train"] + members["n_test"] == 10).all()
    assert members["n_right"].sum() == members["n_test"].sum() > 10
    saved_model = RoutedForest.load(spark, update.trained.folder)
    scored_df = saved_model.score(make_enrolment_rows(spark, 13, 3, seed=2))
    assert scored_df.where("predicted = label AND confidence >= 0.55").count() == 39


def test_saved_holdout_reproduces_train_test_split(spark, update):
    split_df = RECOGNISER.split(
        make_feature_table(spark, []), load_holdout(spark, update.trained.folder)
    )
    assert_rows_equal(split_df, collect_rows(update.trained.rows))


def test_reused_forests_match_full_retrain(spark, update):
    model = update.trained.model
    test_df = make_enrolment_rows(spark, 13, 2, seed=3, strangers=50)
    retrained = refit(replace(model, fingerprints=[]), update.trained.rows)
    assert_rows_equal(
        model.score(test_df), collect_rows(retrained.score(test_df)), tolerance=1e-9
    )


def test_removing_member_drops_label_and_refits_one_forest(spark, update, monkeypatch):
    fit_calls, original_fit = [], Forest.fit
    monkeypatch.setattr(
        Forest, "fit", lambda *args: fit_calls.append(args) or original_fit(*args)
    )
    model = refit(update.trained.model, update.trained.rows.where("label != 'm0'"))
    assert len(fit_calls) == 1 and len(model.labels) == 12
    assert (
        model.score(make_enrolment_rows(spark, 1, 5, seed=4))
        .where("predicted = 'm0'")
        .isEmpty()
    )


def test_hash_split_keeps_groups_together_and_is_independent_of_other_labels(spark):
    label_expr = "CASE WHEN id < 2000 THEN string(id DIV 1000) WHEN id < 2100 THEN string(id) END"
    df = spark.range(2110).selectExpr(
        "id", "id DIV 2 AS file", f"{label_expr} AS label"
    )
    split_df = splits.hash_split(df, "label", "file")
    split_pdf = split_df.toPandas()
    assert (
        len(split_pdf) == 2100
        and split_pdf.groupby("file")["split"].nunique().max() == 1
    )
    assert 300 < (split_pdf["split"] == "test").sum() < 500
    assert set(split_pdf["split"][split_pdf["id"] >= 2000]) == {"train"}
    single_label_df = splits.hash_split(df.where("label = '0'"), "label", "file")
    assert_rows_equal(single_label_df, collect_rows(split_df.where("label = '0'")))
