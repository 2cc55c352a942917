"""Two-stage recognition at scale: route each row to a cluster, then score it with that forest.

In a single forest, every node stores a count per member and every tree needs a leaf per member, so
model size is quadratic in the number of members. This module groups similar members into clusters
of bounded size and trains one forest per cluster, each stored as a file. Scoring shuffles rows by
cluster and loads each forest on demand, so neither a task nor the driver ever holds all of them.

A model can be updated incrementally from a previous one. Existing members stay in their clusters,
and a cluster's forest is reused if the fingerprint of its training rows and settings is unchanged.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featurefuse import jvm
from featurefuse.errors import DataError, MissingInputError
from featurefuse.functions.columns import col_by_name
from featurefuse.models.forest import Forest, ForestSettings
from featurefuse.models.projection import Projection
from featurefuse.models.trees import Trees
from featurefuse.operators.encoding import LABEL
from featurefuse.operators.joins import balanced_join
from featurefuse.operators.matrices import (
    as_matrix,
    map_matrices,
    iter_matrices,
    vector_statistic,
)
from featurefuse.runtime import files, versions
from featurefuse.runtime.concurrency import run_concurrently
from featurefuse.runtime.scratch import (
    new_scratch_path,
    materialize_small,
    temporary_folder,
)
from featurefuse.sources import tables

ROUTER_FILE = "router.json"
ROUTING_COMPONENTS = 32
# The router takes 256 bytes per member and is broadcast to every executor.
MAX_MEMBERS = 500_000
MAX_CONCURRENT_FITS = 64

_FINGERPRINTS_FILE = "fingerprints.json"
_DISTANCES_PER_BATCH = 2**22
# Floor on the within-member standard deviation, as a fraction of the overall standard deviation.
_MIN_SPREAD = 1e-3
_PREDICTION_SCHEMA = "predicted string, confidence double, p_true double"


@dataclass(frozen=True)
class Router:
    """Nearest-centroid router holding each member's cluster and centroid, sorted by label.

    The projection is scaled so that the within-member standard deviation is about 1 per component.
    """

    projection: Projection
    labels: list[str]
    clusters: np.ndarray
    centres: np.ndarray

    @classmethod
    def fit(cls, train_df: DataFrame, width: int, members_per_cluster: int) -> Router:
        """Compute each member's centroid from all their rows and cluster nearby centroids."""
        labelled_df = train_df.select(LABEL, "features").dropna(subset=LABEL)
        projection = Projection.fit(labelled_df, width, min(width, ROUTING_COMPONENTS))
        moments = _member_moments(labelled_df, projection)
        within_var = (
            as_matrix(moments["variance"]).mean(axis=0)
            + _MIN_SPREAD**2 * projection.variances
        )
        within_std = np.sqrt(np.where(within_var > 0, within_var, 1))
        centroids = as_matrix(moments["centre"]) / within_std
        clusters = _split_oversized_clusters(
            centroids, np.zeros(len(centroids), int), members_per_cluster
        )
        scaled_projection = replace(
            projection, directions=projection.directions / within_std
        )
        return cls(scaled_projection, moments[LABEL].to_pylist(), clusters, centroids)

    def updated(self, train_df: DataFrame, members_per_cluster: int) -> Router:
        """Return a router for exactly the members in ``train_df``, reusing the current projection.

        Existing members keep their grouping. New members join the cluster their centroid is routed
        to, and oversized clusters are then split.
        """
        labelled_df = train_df.select(LABEL, "features").dropna(subset=LABEL)
        moments = _member_moments(labelled_df, self.projection)
        centroids = as_matrix(moments["centre"])
        indices = (
            pc.index_in(moments[LABEL], pa.array(self.labels)).fill_null(-1).to_numpy()
        )
        assignments = self.clusters[indices]
        is_new = indices < 0
        if is_new.any():
            assignments[is_new], _ = self._nearest(centroids[is_new])
        clusters = _split_oversized_clusters(
            centroids, assignments, members_per_cluster
        )
        return Router(self.projection, moments[LABEL].to_pylist(), clusters, centroids)

    def route(self, df: DataFrame) -> DataFrame:
        """Add the ``_cluster`` of each row's nearest centroid and that cluster's ``_probability``."""
        router_bc = df.sparkSession.sparkContext.broadcast(replace(self, labels=[]))

        def route_batch(vectors: np.ndarray) -> list[np.ndarray]:
            return router_bc.value._nearest(router_bc.value.projection.scores(vectors))

        output_types = {"_cluster": pa.int32(), "_probability": pa.float64()}
        return map_matrices(df, route_batch, output_types, drop=())

    def members(self, spark: SparkSession) -> DataFrame:
        """Return each member's ``label``, ``cluster`` and ``centre``."""
        columns = {
            LABEL: self.labels,
            "cluster": self.clusters,
            "centre": list(self.centres),
        }
        return spark.createDataFrame(pa.table(columns))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the projection and the members table."""
        tables.write_table(self.members(spark), files.join_path(folder, "members"))
        self.projection.save(spark, files.join_path(folder, ROUTER_FILE))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Router:
        """Load a saved router, raising a descriptive error if an artifact is missing."""
        projection = Projection.load(spark, files.join_path(folder, ROUTER_FILE))
        members = (
            tables.read_table(spark, files.join_path(folder, "members"))
            .toArrow()
            .sort_by(LABEL)
        )
        labels = members[LABEL].to_pylist()
        clusters = members["cluster"].to_numpy()
        return cls(projection, labels, clusters, as_matrix(members["centre"]))

    def _nearest(self, scores: np.ndarray) -> list[np.ndarray]:
        """Return the cluster of each row's nearest centroid and that cluster's probability.

        Each member is modelled as a Gaussian around their centroid, with equal priors.
        """
        offsets = np.square(self.centres).sum(axis=1) / 2
        results = []
        batch_size = math.ceil(_DISTANCES_PER_BATCH / len(self.centres))
        for start in range(0, len(scores), batch_size):
            logits = scores[start : start + batch_size] @ self.centres.T - offsets
            clusters = self.clusters[logits.argmax(axis=1)]
            likelihoods = np.exp(logits - logits.max(axis=1, keepdims=True))
            cluster_likelihoods = (
                likelihoods * (self.clusters == clusters[:, None])
            ).sum(axis=1)
            results.append((clusters, cluster_likelihoods / likelihoods.sum(axis=1)))
        return list(map(np.concatenate, zip(*results)))


@dataclass(frozen=True)
class RoutedForest:
    """A router and a directory of per-cluster forests, used like a :class:`Forest`.

    ``fingerprints`` holds a hash of each cluster's training rows and settings.
    """

    router: Router
    forests: str
    fingerprints: list[str]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        width: int,
        settings: ForestSettings,
        members_per_cluster: int,
        previous_model: RoutedForest | None = None,
    ) -> RoutedForest:
        """Train one forest per cluster with ``settings`` to predict ``label`` from ``width`` features.

        If ``previous_model`` is given, reuse its projection, its clusters and every forest whose
        fingerprint is unchanged. The previous model is not modified.
        """
        if members_per_cluster < 2:
            raise ValueError("A cluster needs room for at least two members")
        spark, settings = train_df.sparkSession, replace(settings, groves=1)
        if previous_model:
            router = previous_model.router.updated(train_df, members_per_cluster)
            indexed_digests = enumerate(previous_model.fingerprints)
            reusable_paths = {
                digest: _forest_path(previous_model.forests, i)
                for i, digest in indexed_digests
            }
        else:
            router, reusable_paths = (
                Router.fit(train_df, width, members_per_cluster),
                {},
            )
        forests_dir = files.qualify_path(spark, new_scratch_path(spark, "forests"))
        with temporary_folder(spark, "lessons") as temp_dir:
            assigned_df = _assign_training_rows(
                train_df, router, members_per_cluster // 2
            )
            rebalanced_df = assigned_df.hint("rebalance", "cluster")
            tables.parquet_writer(rebalanced_df, temp_dir).parquet(
                temp_dir, partitionBy="cluster"
            )
            fingerprints = _compute_fingerprints(
                spark.read.schema(rebalanced_df.schema).parquet(temp_dir), settings
            )

            def fit_cluster(cluster: int) -> None:
                path = _forest_path(forests_dir, cluster)
                if fingerprints[cluster] in reusable_paths:
                    files.copy(spark, reusable_paths[fingerprints[cluster]], path)
                    return
                partition_path = files.join_path(temp_dir, f"cluster={cluster}")
                cluster_df = spark.read.schema(train_df.schema).parquet(partition_path)
                trees = Trees.of(spark, Forest.fit(cluster_df, width, settings))
                files.write_bytes(spark, path, trees.to_bytes())

            fit_jobs = [
                partial(fit_cluster, cluster)
                for cluster in range(router.clusters.max() + 1)
            ]
            max_workers = min(
                spark.sparkContext.defaultParallelism, MAX_CONCURRENT_FITS
            )
            run_concurrently(spark, *fit_jobs, at_once=max_workers)
        return cls(router, forests_dir, fingerprints)

    @property
    def labels(self) -> list[str]:
        """All member labels, in sorted order."""
        return self.router.labels

    def score(self, df: DataFrame, truth: str | None = None) -> DataFrame:
        """Score rows like :meth:`Forest.score`, scaling probabilities by the cluster probability.

        Labels unknown to the selected cluster's forest have probability 0.
        """
        # Rebalancing splits skewed clusters that have too many rows for one task.
        routed_df = self.router.route(df).hint("rebalance", "_cluster")
        sorted_df = routed_df.sortWithinPartitions("_cluster")
        flagged_df = sorted_df.mapInArrow(
            _flag_cluster_starts, sorted_df.withColumn("_opens", F.lit(True)).schema
        )
        path = F.concat(
            F.lit(f"{self.forests}/"), F.col("_cluster").cast("string"), F.lit(".npz")
        )
        forest_file = F.when(F.col("_opens"), jvm.read_file(df.sparkSession, path))
        passthrough_fields = [field for field in df.schema if field.name != "features"]
        predict = partial(_predict, [field.name for field in passthrough_fields], truth)
        schema = StructType(
            [*passthrough_fields, *StructType.fromDDL(_PREDICTION_SCHEMA)]
        )
        scored_df = flagged_df.withColumn("_forest", forest_file).mapInArrow(
            predict, schema
        )
        return scored_df if truth else scored_df.drop("p_true")

    def save(
        self, spark: SparkSession, folder: str, *extra_writers: Callable[[str], object]
    ) -> None:
        """Save a new version of the model, calling ``extra_writers`` as in :meth:`Forest.save`."""
        with versions.staged_version(spark, folder) as version_dir:
            self.router.save(spark, version_dir)
            files.copy(spark, self.forests, files.join_path(version_dir, "forests"))
            files.write_json(
                spark,
                files.join_path(version_dir, _FINGERPRINTS_FILE),
                self.fingerprints,
            )
            for writer in extra_writers:
                writer(version_dir)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> RoutedForest:
        """Load the router and fingerprints, raising an error if a required artifact is missing."""
        version_dir = versions.resolve_published_path(spark, folder)
        forests_dir = files.qualify_path(spark, files.join_path(version_dir, "forests"))
        files.require_exists(spark, forests_dir, "a trained model's forests")
        path = files.join_path(version_dir, _FINGERPRINTS_FILE)
        fingerprints = (
            files.read_json(spark, path, "fingerprints")
            if files.exists(spark, path)
            else []
        )
        return cls(Router.load(spark, version_dir), forests_dir, fingerprints)


def _forest_path(forests_dir: str, cluster: int) -> str:
    return files.join_path(forests_dir, f"{cluster}.npz")


def _compute_fingerprints(
    assigned_df: DataFrame, settings: ForestSettings
) -> list[str]:
    """Hash the settings and training rows of each cluster, independently of row order."""
    row_hash = F.xxhash64(*map(col_by_name, assigned_df.drop("cluster").columns))
    checksum = F.sum(row_hash.cast("decimal(38, 0)"))
    totals = sorted(
        assigned_df.groupBy("cluster").agg(F.count("*"), checksum).collect()
    )
    return [
        hashlib.sha256(repr((settings, *row[1:])).encode()).hexdigest()
        for row in totals
    ]


def _member_moments(df: DataFrame, projection: Projection) -> pa.Table:
    """Return the ``centre`` and ``variance`` of each member's projected rows, sorted by label."""
    metrics = {"centre": Summarizer.mean, "variance": Summarizer.variance}
    agg_exprs = [
        vector_statistic(metric, "scores").alias(name)
        for name, metric in metrics.items()
    ]
    moments_df = materialize_small(projection.apply(df).groupBy(LABEL).agg(*agg_exprs))
    if not 0 < (count := moments_df.count()) <= MAX_MEMBERS:
        raise DataError(f"A router takes 1 to {MAX_MEMBERS} members, not {count}")
    return moments_df.toArrow().sort_by(LABEL)


def _split_oversized_clusters(
    centroids: np.ndarray, assignments: np.ndarray, max_size: int
) -> np.ndarray:
    """Split clusters with more than ``max_size`` members and renumber all clusters from 0."""
    order = assignments.argsort(kind="stable")
    clusters = np.empty(len(assignments), np.int32)
    groups = np.split(order, np.flatnonzero(np.diff(assignments[order])) + 1)
    parts = (
        part
        for members in groups
        for part in _bisect_members(centroids, members, max_size)
    )
    for cluster_id, part in enumerate(parts):
        clusters[part] = cluster_id
    return clusters


def _bisect_members(
    centroids: np.ndarray, members: np.ndarray, max_size: int
) -> Iterator[np.ndarray]:
    """Recursively split members along their principal axis until no part exceeds ``max_size``."""
    n_clusters = math.ceil(len(members) / max_size)
    if n_clusters == 1:
        yield members
        return
    centred = centroids[members] - centroids[members].mean(axis=0)
    main_axis = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -1]
    ordered = members[
        (centred @ main_axis * np.copysign(1, main_axis.sum())).argsort(kind="stable")
    ]
    for part in np.split(ordered, [len(members) * (n_clusters // 2) // n_clusters]):
        yield from _bisect_members(centroids, part, max_size)


def _assign_training_rows(
    train_df: DataFrame, router: Router, max_extra_labels: int
) -> DataFrame:
    """Assign each row to its member's ``cluster``, and copy frequently misrouted rows.

    A misrouted row is also assigned to the cluster it was routed to if its label is among the
    ``max_extra_labels`` most often misrouted there. This trains each forest on the non-members and
    neighbouring members it will receive during scoring.
    """
    lookup_df = router.members(train_df.sparkSession).select(
        LABEL, F.col("cluster").alias("_home")
    )
    routed_df = balanced_join(router.route(train_df), lookup_df, LABEL)
    misroute_counts_df = (
        routed_df.filter("_cluster != _home").groupBy("_cluster", LABEL).count()
    )
    rank = F.row_number().over(
        Window.partitionBy("_cluster").orderBy(F.desc("count"), LABEL)
    )
    join_key = F.struct("_cluster", LABEL).alias("_visit")
    ranked_df = misroute_counts_df.select(
        join_key, F.col("_cluster").alias("_host"), rank.alias("_rank")
    )
    top_misroutes_df = materialize_small(
        ranked_df.filter(F.col("_rank") <= max_extra_labels)
    )
    joined_df = balanced_join(
        routed_df.select("*", join_key), top_misroutes_df, "_visit", "left"
    )
    cluster = F.explode(F.array_compact(F.array("_home", "_host"))).alias("cluster")
    return joined_df.select(*train_df.columns, cluster)


def _flag_cluster_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Flag the first row of each run of same-cluster rows within a partition."""
    previous_cluster = -1
    for batch in filter(len, batches):
        clusters = batch["_cluster"].to_numpy()
        yield batch.append_column(
            "_opens", pa.array(np.diff(clusters, prepend=previous_cluster) != 0)
        )
        previous_cluster = clusters[-1]


def _predict(
    kept: list[str], truth: str | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, vectors in iter_matrices(batches):
        starts = np.flatnonzero(np.diff(batch["_cluster"].to_numpy(), prepend=-1))
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            cluster_rows = batch[start:stop]
            if forest_file := cluster_rows["_forest"][0].as_py():
                if forest_file["error"]:
                    raise MissingInputError(
                        f"A trained model's forest {forest_file['error']}"
                    )
                trees = Trees.from_bytes(forest_file["content"])
            conditional_probs = trees.probabilities(vectors[start:stop])
            probs = conditional_probs * cluster_rows["_probability"].to_numpy()[:, None]
            true_labels = (
                cluster_rows[truth]
                if truth
                else pa.nulls(len(cluster_rows), pa.string())
            )
            label_indices = (
                pc.index_in(true_labels, pa.array(trees.labels))
                .fill_null(-1)
                .to_numpy()
            )
            p_true = probs[np.arange(len(cluster_rows)), label_indices] * (
                label_indices >= 0
            )
            results = {
                "predicted": trees.labels[probs.argmax(axis=1)],
                "confidence": probs.max(axis=1),
                "p_true": pa.array(p_true, mask=np.asarray(true_labels.is_null())),
            }
            yield pa.record_batch({name: cluster_rows[name] for name in kept} | results)
