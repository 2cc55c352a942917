"""Product quantisation with one byte per subvector (Jégou, Douze and Schmid, 2011).

Each subspace has a codebook, trained on all vectors with Lloyd's algorithm (k-means). The k-d trees
for each batch of vectors are built once. In each iteration, tasks traverse them against the
codebook trees and emit one partial sum per centroid, so no vectors are shuffled. All arithmetic is
on integers, so results are exactly reproducible.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurefuse.errors import DataError, StorageError
from featurefuse.llm.batches import map_partitions, map_slices, with_arrow_columns
from featurefuse.llm.box_trees import KDTree, sum_by_centroid, find_nearest_centroids
from featurefuse.llm.tables import repartition_if_small
from featurefuse.llm.vectors import filter_complete_vectors, pad_vectors
from featurefuse.operators.joins import balanced_join
from featurefuse.runtime import files
from featurefuse.runtime.scratch import materialize, materialize_small, temporary_folder
from featurefuse.sources.tables import write_table

MAX_CODEBOOK_ENTRIES = 256


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids, stored in ``entries`` and indexed by subspace, centroid and dimension."""

    entries: np.ndarray

    def cut(self, vectors: pa.ListArray) -> list[np.ndarray]:
        """Split vectors into one matrix per subspace, zero-padding short vectors."""
        parts, _, width = self.entries.shape
        matrix = pad_vectors(vectors, parts * width)
        if matrix.shape[1] > parts * width or not self.entries.size:
            raise DataError(
                f"These codebooks do not cover vectors of length {matrix.shape[1]}"
            )
        return np.split(matrix, parts, axis=1)

    def trees(self) -> list[KDTree]:
        """Build a k-d tree over the centroids of each subspace."""
        return [
            KDTree(codebook, leaf_points=1)
            for codebook in self.entries
            if len(codebook)
        ]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the codebooks as JSON so that other jobs can encode and decode with them.

        Codes are only valid with their own codebooks, so different ones are never overwritten.
        """
        if not files.exists(spark, path):
            payload = {
                "shape": self.entries.shape,
                "entries": self.entries.ravel().tolist(),
            }
            files.write_json(spark, path, payload)
        elif not np.array_equal(self.load(spark, path).entries, self.entries):
            raise StorageError(
                f"Will not replace {path}: stored codes may need those codebooks"
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Codebooks:
        """Load saved codebooks, raising a descriptive error if none exist."""
        payload = files.read_json(spark, path, "codebooks")
        return cls(np.array(payload["entries"], np.int64).reshape(payload["shape"]))


def train_codebooks(
    vectors: DataFrame,
    parts: int = 4,
    entries: int = MAX_CODEBOOK_ENTRIES,
    rounds: int = 4,
) -> Codebooks:
    """Train a codebook for each of ``parts`` equal, contiguous slices of the integer ``vector``.

    Centroids are initialized from the vectors with the smallest ``vec_id``, so there are never more
    centroids than vectors. Each iteration assigns every subvector to its nearest centroid, with
    ties broken by lower index, and updates each non-empty cluster's centroid to its floored mean.

    Vectors are zero-padded to the maximum length, rounded up to a multiple of ``parts``. Rows are
    deduplicated by ``vec_id`` and skipped if the id, the vector or any of its elements is null.
    Other columns are ignored, and empty input produces empty codebooks.
    """
    if not 0 < entries <= MAX_CODEBOOK_ENTRIES:
        raise ValueError(
            f"A byte can name between 1 and {MAX_CODEBOOK_ENTRIES} entries"
        )
    valid_df = filter_complete_vectors(vectors).select("vec_id", "vector")
    max_length = valid_df.agg(F.max(F.size("vector"))).first()[0]
    if max_length is None:
        return Codebooks(np.empty((parts, 0, 1), np.int64))
    width = max(1, math.ceil(max_length / parts))
    seeds = (
        valid_df.orderBy("vec_id").limit(entries).toArrow()["vector"].combine_chunks()
    )
    codebooks = Codebooks(
        np.array(np.split(pad_vectors(seeds, parts * width), parts, axis=1))
    )
    with temporary_folder(vectors.sparkSession, "trees") as temp_dir:
        trees_df = write_table(_build_trees(valid_df, codebooks), temp_dir)
        for _ in range(rounds):
            codebooks = _run_lloyd_iteration(trees_df, codebooks)
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add ``code``, one nearest-centroid index byte per subvector, and the squared ``error``.

    Rows are filtered as in :func:`train_codebooks`, and ties are broken by lower index. Existing
    columns are preserved unless an output column has the same name. The job fails if the error
    overflows a long or a vector has more dimensions than the codebooks cover.
    """
    centroid_trees = codebooks.trees()

    def encode_batch(batch: pa.ListArray) -> list:
        codes, errors = [], np.zeros(len(batch), object)
        for points, codebook, centroid_tree in zip(
            codebooks.cut(batch), codebooks.entries, centroid_trees
        ):
            point_tree = KDTree(points)
            codes.append(find_nearest_centroids(point_tree, centroid_tree))
            upcast_points = points.astype(
                np.result_type(point_tree.leaves, centroid_tree.leaves)
            )
            errors += np.square(upcast_points - codebook[codes[-1]]).sum(axis=1)
        if errors.max() >= 2**63:
            raise DataError(
                "A vector's squared error does not fit a long; use a smaller scale"
            )
        return [[code.tobytes() for code in np.array(codes, np.uint8).T], errors]

    valid_df = repartition_if_small(filter_complete_vectors(vectors))
    return with_arrow_columns(
        valid_df, [F.col("vector")], encode_batch, "code binary, error long"
    )


def decode_vectors(encoded_df: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add ``decoded``, the concatenation of the centroids referenced by each row's ``code``.

    The value is null if the code is null or invalid for these codebooks. Returns one row per input
    row and preserves existing columns, except that an existing ``decoded`` is replaced.
    """
    parts, n_entries, _ = codebooks.entries.shape

    def decode(code: bytes | None) -> np.ndarray | None:
        is_valid = code is not None and len(code) == parts and max(code) < n_entries
        return codebooks.entries[range(parts), list(code)].ravel() if is_valid else None

    def decode_batch(codes: pa.Array) -> list:
        return [list(map(decode, codes.to_pylist()))]

    return with_arrow_columns(
        encoded_df, [F.col("code")], decode_batch, "decoded array<long>"
    )


def with_label_errors(encoded_df: DataFrame) -> DataFrame:
    """Add or replace ``label_error``, the total ``error`` per ``label``. Nulls form one group."""
    keyed_df = materialize(
        encoded_df.drop("label_error").withColumn("label", F.struct("label")), "codes"
    )
    totals = materialize_small(
        keyed_df.groupBy("label").agg(F.sum("error").alias("label_error"))
    )
    return balanced_join(keyed_df, totals, "label").withColumn(
        "label", F.col("label.label")
    )


def _build_trees(valid_df: DataFrame, codebooks: Codebooks) -> DataFrame:
    def build_batch_trees(batch: pa.ListArray) -> list:
        trees = [pickle.dumps(KDTree(points)) for points in codebooks.cut(batch)]
        return [range(len(trees)), trees]

    return map_slices(
        repartition_if_small(valid_df.select("vector")),
        build_batch_trees,
        "part int, tree binary",
    )


def _run_lloyd_iteration(trees_df: DataFrame, codebooks: Codebooks) -> Codebooks:
    centroid_trees, (parts, n_entries, width) = (
        codebooks.trees(),
        codebooks.entries.shape,
    )

    def aggregate_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        totals = np.zeros((parts, n_entries, width + 1), object)
        for part, tree in rows:
            totals[part] += sum_by_centroid(pickle.loads(tree), centroid_trees[part])
        return (
            (flat_index, total) for flat_index, total in enumerate(totals.flat) if total
        )

    partial_sums = map_partitions(
        trees_df, aggregate_partition, "cell int, total decimal(38,0)"
    )
    totals = np.zeros((parts, n_entries, width + 1), object)
    for flat_index, total in partial_sums.groupBy("cell").agg(F.sum("total")).collect():
        totals.flat[flat_index] = int(total)
    sums, counts = totals[..., :-1], totals[..., -1:]
    new_centroids = np.where(
        counts > 0, sums // np.maximum(counts, 1), codebooks.entries
    )
    return Codebooks(new_centroids.astype(np.int64))
