"""Incrementally update a routed face or voice model as members join, leave and add media.

Only clusters whose training rows have changed are retrained. A run takes a few passes over the
feature table, and the number of forest fits scales with the changes rather than the member count.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurefuse.models.identity import Holdout, Recogniser, save_identity_model
from featurefuse.models.routing import ROUTER_FILE, RoutedForest
from featurefuse.operators import splits
from featurefuse.operators.encoding import LABEL
from featurefuse.operators.joins import balanced_join
from featurefuse.operators.roles import MEMBER_ID_COLUMN
from featurefuse.plans.layout import Workspace
from featurefuse.plans.options import DEFAULT_OPTIONS, Options
from featurefuse.plans.training import TrainingResult
from featurefuse.runtime import files, versions
from featurefuse.runtime.scratch import create_local_df
from featurefuse.sources import tables

MEMBERS_PER_CLUSTER = 50


class EnrolmentResult(NamedTuple):
    """The newly saved model and the previous version it was updated from, if any."""

    trained: TrainingResult
    earlier: RoutedForest | None

    def report(self) -> DataFrame:
        """Write and return a per-member report, alongside those of :meth:`TrainingResult.report`.

        Each row has the member's ``cluster``, whether the member is new, whether the cluster was
        ``retrained``, and the counts of training rows, test rows and correct test predictions.
        """
        model = self.trained.model
        spark = self.trained.rows.sparkSession
        previous_fingerprints = (
            set(self.earlier.fingerprints) if self.earlier else set()
        )
        cluster_fingerprints = enumerate(model.fingerprints)
        cluster_statuses = [
            {"cluster": cluster, "retrained": fingerprint not in previous_fingerprints}
            for cluster, fingerprint in cluster_fingerprints
        ]
        members = model.router.members(spark).select(LABEL, "cluster")
        previous_members = (
            self.earlier.router.members(spark) if self.earlier else members.limit(0)
        )
        is_test = F.col(splits.SPLIT) == splits.TEST
        counts = (
            F.count_if(~is_test).alias("n_train"),
            F.count_if(is_test).alias("n_test"),
            F.count_if(is_test & (F.col("predicted") == F.col(LABEL))).alias("n_right"),
        )
        lookups = (
            (previous_members.select(LABEL, F.lit(False).alias("is_new")), LABEL),
            (
                create_local_df(
                    spark, cluster_statuses, "cluster int, retrained boolean"
                ),
                "cluster",
            ),
            (self.trained.report().groupBy(LABEL).agg(*counts), LABEL),
        )
        for lookup_df, join_key in lookups:
            members = balanced_join(members, lookup_df, join_key, "left")
        report_df = members.fillna({"is_new": True}).withColumnRenamed(
            LABEL, MEMBER_ID_COLUMN
        )
        path = self.trained.workspace.report(f"{self.trained.name}_enrolment")
        return tables.write_table(report_df, path)


def enrol(
    recogniser: Recogniser,
    features: DataFrame,
    workspace: Workspace,
    options: Options = DEFAULT_OPTIONS,
) -> EnrolmentResult:
    """Train and save a routed model for exactly the members in ``features``.

    Unchanged clusters are reused from the workspace's routed model; if there is none, all clusters
    are trained. About 20% of the files are held out, independently of other members, so adding a
    member does not change the training rows of existing members.
    """
    spark = features.sparkSession
    model_dir = workspace.model(recogniser.name)
    previous_model = _load_routed_model(spark, model_dir)
    split_df = recogniser.split(features, Holdout.STABLE_FILES)
    model = RoutedForest.fit(
        splits.filter_train_rows(split_df),
        recogniser.width,
        options.forest(recogniser.settings),
        options.members_per_cluster or MEMBERS_PER_CLUSTER,
        previous_model,
    )
    save_identity_model(spark, model, model_dir, Holdout.STABLE_FILES)
    return EnrolmentResult(
        TrainingResult(recogniser.name, model, split_df, workspace), previous_model
    )


def _load_routed_model(spark: SparkSession, model_dir: str) -> RoutedForest | None:
    version_path = versions.resolve_published_path(spark, model_dir)
    is_routed = files.exists(spark, files.join_path(version_path, ROUTER_FILE))
    return RoutedForest.load(spark, version_path) if is_routed else None
