"""A class-balanced random forest with string labels.

All trees sample from the same training rows and the full feature set, with one weight per class.
The fitted model depends only on the rows and the settings, not on row order or cluster size.

Dense feature arrays are trained with :mod:`featurefuse.models.growing`, because MLlib would cache
four bytes per value and send a count for every label and open node from every partition. Sparse
vectors, which may have any length, are trained with MLlib. To use idle cores, that path splits the
trees into subforests (``groves``), which are fitted on the same table and whose votes are summed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StructType

from featurefuse.errors import DataError
from featurefuse.functions.columns import col_by_name
from featurefuse.models import growing, mllib
from featurefuse.models.trees import Trees
from featurefuse.operators.encoding import LABEL, class_weights, sparse_vector
from featurefuse.operators.joins import balanced_join
from featurefuse.operators.matrices import (
    as_matrix,
    limit_arrow_batch_size,
    iter_matrices,
    row_hash,
    iter_sparse_matrices,
)
from featurefuse.operators.splits import CLASS_ROWS, count_rows_per_class
from featurefuse.runtime import files, versions
from featurefuse.runtime.concurrency import run_concurrently
from featurefuse.runtime.scratch import (
    create_local_df,
    materialize_small,
    temporary_tables,
)
from featurefuse.runtime.shipping import ship_package

BinEdges = list[list[float]]

_MANIFEST_FILE = "model.json"
_VALUES_PER_PARTITION = 2**25
_HISTOGRAM_MB = 64
_COLUMNS_PER_BATCH = 256
_VOTES_PER_BATCH = 2**16
_BALANCED_EDGE_ROWS = 10_000
_PREDICTION_SCHEMA = "predicted string, confidence double, p_true double"


@dataclass(frozen=True)
class ForestSettings:
    """Random forest training settings.

    Attributes:
        trees: Total number of trees.
        max_depth: Maximum tree depth, at most 30. Each extra level can double the training time.
        max_bins: Number of quantile bins per feature used when searching for splits.
        split_features: Number of candidate features per split, as MLlib's ``featureSubsetStrategy``.
        groves: Number of subforests to divide the trees into; MLlib fits them concurrently.
        rows_per_class: If set, larger classes are uniformly downsampled to about this many rows,
            which bounds the training cost. Smaller classes are kept in full.
        edge_rows: If set, bin edges are computed once for all subforests from a sample of about this
            many rows. Otherwise they come from a class-balanced sample of about 10,000 rows.
        partitions: Number of partitions for the training rows; derived from their size by default.
    """

    trees: int
    max_depth: int
    max_bins: int = 32
    split_features: str = "sqrt"
    groves: int = 1
    rows_per_class: int | None = None
    edge_rows: int | None = None
    partitions: int | None = None
    seed: int = 42


@dataclass(frozen=True)
class Forest:
    """A fitted forest. Reads ``features`` as an array, an MLlib vector or a sparse vector struct."""

    settings: ForestSettings
    labels: list[str]
    edges: BinEdges | None
    groves: list[ForestModel]

    @classmethod
    def fit(
        cls, training_df: DataFrame, width: int, settings: ForestSettings
    ) -> Forest:
        """Train a forest to predict ``label`` from ``width`` features, with balanced class weights.

        Rows are sampled and partitioned by a hash of all columns, so include additional columns
        that distinguish duplicate rows.
        """
        limit_arrow_batch_size(training_df.sparkSession)
        key = row_hash(training_df).alias("key")
        keyed = _downsample_large_classes(
            training_df.select(LABEL, "features", key), settings
        )
        with temporary_tables(training_df.sparkSession) as materialize:
            return cls._fit(
                materialize(keyed) if settings.rows_per_class else keyed,
                width,
                settings,
            )

    @classmethod
    def _fit(cls, keyed: DataFrame, width: int, settings: ForestSettings) -> Forest:
        spark = keyed.sparkSession
        classes = sorted(class_weights(keyed).collect())
        if not classes:
            raise DataError("Training needs at least one labelled row")
        n_rows = sum(row.class_rows for row in classes)
        labels = [row.label for row in classes]
        indexed_classes = [
            {"index": index, **row.asDict()} for index, row in enumerate(classes)
        ]
        # Single-precision weights sum exactly in double precision, regardless of task completion order.
        classes_df = create_local_df(
            spark, indexed_classes, "label string, index int, weight float"
        )
        weighted = balanced_join(keyed, classes_df, LABEL)
        if not isinstance(keyed.schema["features"].dataType, (ArrayType, BinaryType)):
            # MLlib stores each row's features plus its bootstrap count for each tree in a subforest.
            n_values = n_rows * (width + settings.trees / settings.groves)
            partitions = settings.partitions or math.ceil(
                n_values / _VALUES_PER_PARTITION
            )
            return cls(
                settings,
                labels,
                None,
                _fit_mllib_subforests(weighted, labels, partitions, settings),
            )

        find_edges = _find_bin_edges if settings.edge_rows else _find_balanced_bin_edges
        edges = find_edges(weighted, n_rows, settings)
        context = growing.TrainingContext(
            edges=np.array(edges),
            labels=np.array(labels),
            weights=np.array([row.weight for row in classes]),
            trees=settings.trees,
            max_depth=settings.max_depth,
            choices=_resolve_features_per_split(width, settings),
            seed=settings.seed % 2**64,
        )
        subforests = growing.grow_trees(
            weighted, n_rows, context, settings.groves, settings.partitions
        )
        return cls(settings, labels, edges, subforests)

    def score(self, df: DataFrame, label_col: str | None = None) -> DataFrame:
        """Replace ``features`` with the most probable label, ``predicted``, and its ``confidence``.

        Ties resolve to the lowest label. If ``label_col`` is given, also add ``p_true``, the
        probability of the true label: 0 for labels unseen in training and null for null labels.
        """
        passthrough_cols = [name for name in df.columns if name != "features"]
        is_vector = isinstance(df.schema["features"].dataType, VectorUDT)
        input_df = df.select(
            *(
                col_by_name(name).alias(f"_{i}")
                for i, name in enumerate(passthrough_cols)
            ),
            (col_by_name(label_col) if label_col else F.lit(None))
            .cast("string")
            .alias("truth"),
            (
                vector_to_array(F.col("features")).alias("features")
                if is_vector
                else "features"
            ),
        )
        is_sparse = isinstance(input_df.schema["features"].dataType, StructType)
        prediction_schema = StructType.fromDDL(_PREDICTION_SCHEMA)
        ship_package(df.sparkSession)
        limit_arrow_batch_size(df.sparkSession)
        scored_df = input_df.mapInArrow(
            partial(_predict, self.groves, self.labels, is_sparse),
            StructType([*input_df.schema[: len(passthrough_cols)], *prediction_schema]),
        ).toDF(
            *passthrough_cols,
            *prediction_schema.names[:2],
            "p_true" if label_col else "_p_true",
        )
        return scored_df.drop("_p_true")

    def save(
        self, spark: SparkSession, folder: str, *extra_writers: Callable[[str], object]
    ) -> None:
        """Write the trees and the label mapping as a new model version in ``folder``.

        Each of ``extra_writers`` receives the version's folder and writes additional artifacts. The
        previous version stays active until all writes finish, so an interrupted save has no effect.
        """
        manifest = {
            **vars(self),
            "settings": asdict(self.settings),
            "groves": len(self.groves),
        }
        with versions.staged_version(spark, folder) as version_dir:
            writers = [
                partial(
                    files.write_bytes,
                    spark,
                    _subforest_path(version_dir, index),
                    subforest.to_bytes(),
                )
                for index, subforest in enumerate(self.groves)
            ]
            run_concurrently(
                spark,
                *writers,
                *(partial(writer, version_dir) for writer in extra_writers),
            )
            files.write_json(
                spark, files.join_path(version_dir, _MANIFEST_FILE), manifest
            )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Forest:
        """Load a saved forest, raising a descriptive error if an artifact is missing."""
        version_dir = versions.resolve_published_path(spark, folder)
        manifest = files.read_json(
            spark, files.join_path(version_dir, _MANIFEST_FILE), "a trained model"
        )

        def read_subforest(index: int) -> Trees:
            path = _subforest_path(version_dir, index)
            files.require_exists(spark, path, "a trained model's trees")
            if files.is_file(spark, path):
                return Trees.from_bytes(files.read_bytes(spark, path))
            return mllib.read_trees(
                spark, path.rpartition("/")[0], manifest["labels"], manifest["edges"]
            )

        subforests = run_concurrently(
            spark,
            *[partial(read_subforest, index) for index in range(manifest["groves"])],
        )
        return cls(
            ForestSettings(**manifest["settings"]),
            manifest["labels"],
            manifest["edges"],
            subforests,
        )


def _subforest_path(folder: str, index: int) -> str:
    """Return the path of a subforest's node file. In MLlib-format models, this path is a table."""
    return files.join_path(folder, f"grove-{index}", "data")


def _predict(
    groves: list[Trees],
    labels: list[str],
    is_sparse: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    label_array = pa.array(labels, pa.string())
    matrices = iter_matrices(batches)
    if is_sparse:
        used_features = np.unique(
            np.concatenate([subforest.features for subforest in groves])
        )
        groves = [
            replace(subforest, features=used_features.searchsorted(subforest.features))
            for subforest in groves
        ]
        matrices = iter_sparse_matrices(batches, used_features)
    chunk_size = math.ceil(_VOTES_PER_BATCH / len(labels))
    for batch, vectors in matrices:
        for start in range(0, len(batch), chunk_size):
            chunk = batch[start : start + chunk_size]
            votes = sum(
                subforest.votes(vectors[start : start + chunk_size])
                for subforest in groves
            )
            probabilities = votes / votes.cumsum(axis=1)[:, -1:]
            true_idx = pc.index_in(chunk["truth"], label_array).fill_null(-1).to_numpy()
            p_true = probabilities[np.arange(len(chunk)), true_idx] * (true_idx >= 0)
            predictions = {
                "predicted": label_array.take(votes.argmax(axis=1)),
                "confidence": probabilities.max(axis=1),
                "p_true": pa.array(p_true, mask=np.asarray(chunk["truth"].is_null())),
            }
            yield pa.record_batch(
                {name: chunk[name] for name in chunk.schema.names[:-2]} | predictions
            )


def _downsample_large_classes(keyed: DataFrame, settings: ForestSettings) -> DataFrame:
    """Downsample each class to about ``rows_per_class`` rows, keeping smaller classes in full."""
    if not settings.rows_per_class:
        return keyed
    with_class_sizes = balanced_join(
        keyed, materialize_small(count_rows_per_class(keyed, LABEL)), LABEL
    )
    hash_bucket = F.pmod(F.xxhash64("key", F.lit(settings.seed)), F.col(CLASS_ROWS))
    return with_class_sizes.filter(hash_bucket < settings.rows_per_class).drop(
        CLASS_ROWS
    )


def _find_bin_edges(
    keyed: DataFrame, n_rows: int, settings: ForestSettings
) -> BinEdges:
    """Compute quantile bin edges for each feature from a sample of rows."""
    sample_df = keyed.filter(F.col("key") % math.ceil(n_rows / settings.edge_rows) == 0)
    batches = filter(len, sample_df.select("features").toArrow()["features"].chunks)
    matrices = [as_matrix(batch) for batch in batches]
    edges = []
    quantiles = np.arange(1, settings.max_bins) / settings.max_bins
    # Forests for many clusters are fitted concurrently, so copy only a few columns at a time.
    for start in range(0, matrices[0].shape[1], _COLUMNS_PER_BATCH):
        columns = np.vstack(
            [matrix[:, start : start + _COLUMNS_PER_BATCH] for matrix in matrices]
        )
        edges += np.quantile(columns, quantiles, axis=0).T.tolist()
    return edges


def _find_balanced_bin_edges(
    weighted: DataFrame, n_rows: int, settings: ForestSettings
) -> BinEdges:
    """Compute bin edges at midpoints between values, with roughly equal class weight per bin."""
    sample_prob = F.least(F.col("weight") * (_BALANCED_EDGE_ROWS / n_rows), F.lit(1.0))
    if n_rows <= _BALANCED_EDGE_ROWS:
        sample_prob = F.lit(1.0)
    sample_df = weighted.filter(F.pmod("key", F.lit(2**32)) < sample_prob * 2**32)
    reweighted_df = sample_df.select(
        "key", "features", (F.col("weight") / sample_prob).alias("mass")
    )
    sorted_sample = reweighted_df.toArrow().sort_by("key")
    sample_weights = sorted_sample["mass"].to_numpy()
    edges = []
    edge_ranks = np.arange(1, settings.max_bins)
    for column in as_matrix(sorted_sample["features"]).T:
        values, inverse = np.unique(column.astype(float), return_inverse=True)
        cum_weights = np.bincount(inverse, sample_weights).cumsum()
        midpoints = (cum_weights[:-1] + cum_weights[1:]) / 2
        nearest_idx = midpoints.searchsorted(
            cum_weights[-1] * edge_ranks / settings.max_bins
        )
        lower_idx = nearest_idx if len(values) > settings.max_bins else edge_ranks - 1
        lower_idx = lower_idx.clip(max=max(0, len(values) - 2))
        edges.append(
            ((values[lower_idx] + values.take(lower_idx + 1, mode="clip")) / 2).tolist()
        )
    return edges


def _resolve_features_per_split(width: int, settings: ForestSettings) -> int:
    """Resolve ``split_features`` (a strategy name, count or fraction) to a feature count."""
    strategy = settings.split_features.lower()
    counts = {"all": width, "sqrt": math.sqrt(width), "log2": math.log2(width)}
    counts |= {
        "onethird": width / 3,
        "auto": counts["sqrt" if settings.trees > 1 else "all"],
    }
    if strategy not in counts:
        counts[strategy] = (
            int(strategy) if strategy.isdigit() else float(strategy) * width
        )
    return min(width, max(1, math.ceil(counts[strategy])))


def _fit_mllib_subforests(
    weighted: DataFrame, labels: list[str], partitions: int, settings: ForestSettings
) -> list[Trees]:
    """Shuffle the rows once, then fit MLlib subforests with enough concurrency to use all cores."""
    spark = weighted.sparkSession
    if isinstance(weighted.schema["features"].dataType, StructType):
        weighted = weighted.withColumn("features", sparse_vector(F.col("features")))
    partitioned_df = (
        weighted.repartition(partitions, "key").sortWithinPartitions("key").persist()
    )
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": max(2, len(labels))}}
    training_df = partitioned_df.withMetadata("index", label_metadata)
    fit_jobs = [
        partial(mllib.fit_trees, learner, training_df, labels)
        for learner in _build_learners(settings)
    ]
    max_concurrency = math.ceil(spark.sparkContext.defaultParallelism / partitions)
    try:
        return run_concurrently(spark, *fit_jobs, at_once=max_concurrency)
    finally:
        partitioned_df.unpersist()


def _build_learners(settings: ForestSettings) -> list[mllib.ForestLearner]:
    return [
        mllib.ForestLearner(
            numTrees=len(range(index, settings.trees, settings.groves)),
            maxDepth=settings.max_depth,
            maxBins=settings.max_bins,
            maxMemoryInMB=_HISTOGRAM_MB,
            featureSubsetStrategy=settings.split_features,
            impurity="entropy",
            labelCol="index",
            weightCol="weight",
            probabilityCol="",
            predictionCol="",
            seed=settings.seed + index,
        )
        for index in range(min(settings.groves, settings.trees))
    ]
