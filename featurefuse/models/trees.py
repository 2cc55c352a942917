"""Fitted decision trees as NumPy arrays, for compact serialization and vectorized scoring."""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass, fields
from functools import cached_property
from typing import TYPE_CHECKING

import numpy as np
from pyspark.sql import SparkSession

if TYPE_CHECKING:
    from featurefuse.models.forest import Forest

_TRAVERSALS_PER_BATCH = 2**14
_BITS_PER_BATCH = 2**22
# Maximum depth and minimum row count at which bitset evaluation is faster than per-row traversal.
_SIEVED_DEPTH, _SIEVED_ROWS = 10, 512


@dataclass(frozen=True)
class Trees:
    """Flattened nodes of all trees over ``width`` features, each with a split and two ``children``.

    A leaf is its own child, and its ``outcomes`` entry indexes a row of class probabilities in
    ``shares``. Leaves can share a row, since most leaves of deep trees contain a single label.
    """

    labels: np.ndarray
    roots: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    shares: np.ndarray
    outcomes: np.ndarray
    width: int

    @classmethod
    def of(cls, spark: SparkSession, forest: Forest) -> Trees:
        """Return the trees of a forest that has exactly one sub-forest in ``groves``."""
        (trees,) = forest.groves
        return trees

    @property
    def getNumTrees(self) -> int:
        """The number of trees, named to match the MLlib API."""
        return len(self.roots)

    @property
    def numFeatures(self) -> int:
        """The feature vector length, named to match the MLlib API."""
        return int(self.width)

    @cached_property
    def depth(self) -> int:
        """The maximum number of splits between a root and a leaf."""
        nodes, depth = self.roots, 0
        while len(internal_nodes := nodes[self.children[0, nodes] != nodes]):
            nodes = self.children[:, internal_nodes].ravel()
            depth = depth + 1
        return depth

    def to_bytes(self) -> bytes:
        """Serialize the arrays in NumPy's compressed ``.npz`` format."""
        buffer = io.BytesIO()
        np.savez_compressed(
            buffer, **{f.name: getattr(self, f.name) for f in fields(self)}
        )
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, packed: bytes) -> Trees:
        """Deserialize :meth:`to_bytes` output. Legacy files have one ``shares`` row per node."""
        arrays = dict(np.load(io.BytesIO(packed)))
        arrays.setdefault("outcomes", np.arange(len(arrays["shares"])))
        arrays.setdefault("width", arrays["features"].max() + 1)
        return cls(**arrays)

    def votes(self, vectors: np.ndarray) -> np.ndarray:
        """Return the probability of each label (column) for each vector (row), summed over trees."""
        votes = np.zeros((len(vectors), len(self.labels)))
        use_bitsets = self.depth <= _SIEVED_DEPTH and len(vectors) >= _SIEVED_ROWS
        for outcomes in (self._sieve if use_bitsets else self._walk)(vectors):
            votes += self.shares.take(outcomes, axis=0)
        return votes

    def probabilities(self, vectors: np.ndarray) -> np.ndarray:
        """Return the probability of each label (column) for each vector (row)."""
        votes = self.votes(vectors)
        return votes / votes.sum(axis=1, keepdims=True)

    def _walk(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the rows' leaf outcomes for each tree by traversing from root to leaf."""
        values = vectors.ravel()
        row_offsets = np.arange(len(vectors)) * vectors.shape[1]
        batch_size = math.ceil(_TRAVERSALS_PER_BATCH / max(1, len(vectors)))
        for start in range(0, len(self.roots), batch_size):
            nodes = self.roots[start : start + batch_size, None]
            for _ in range(self.depth):
                go_right = values.take(
                    row_offsets + self.features.take(nodes)
                ) > self.thresholds.take(nodes)
                nodes = self.children.take(
                    nodes + go_right * len(self.features)
                ).astype(np.intp)
            yield from self.outcomes.take(nodes)

    def _sieve(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the same outcomes as :meth:`_walk`, tracking the rows at each node as a bitset."""
        feature_thresholds, levels, outcomes = self._levels
        split_masks = np.vstack(
            [
                np.packbits(vectors[:, i].copy() > t, axis=1)
                for i, t in feature_thresholds
            ]
        )
        batch_size = math.ceil(_BITS_PER_BATCH / (len(vectors) << self.depth))
        for start in range(0, len(self.roots), batch_size):
            leaf_outcomes = outcomes[start : start + batch_size]
            node_masks = np.full(
                (len(leaf_outcomes), 1, split_masks.shape[1]), 255, np.uint8
            )
            leaf_indices = np.zeros((len(leaf_outcomes), len(vectors)), np.uint16)
            for depth, level in enumerate(levels):
                right_masks = node_masks & split_masks.take(
                    level[start : start + batch_size], axis=0
                )
                go_right = np.unpackbits(
                    np.bitwise_or.reduce(right_masks, axis=1), 1, len(vectors)
                )
                leaf_indices += go_right * np.uint16(1 << depth)
                node_masks = np.hstack([node_masks ^ right_masks, right_masks])
            yield from map(np.take, leaf_outcomes, leaf_indices)

    @cached_property
    def _levels(self) -> tuple[list[tuple], list[np.ndarray], np.ndarray]:
        """The thresholds per feature, the nodes' split indices per level, and the leaf outcomes.

        Leaves are repeated down to the last level. Bit n of a leaf index is the branch at depth n.
        """
        # Complex numbers sort lexicographically like pairs, and much faster than matrix rows.
        splits = (
            np.column_stack([self.features, self.thresholds])
            .astype(float)
            .view(complex)
        )
        unique_splits, split_indices = np.unique_inverse(splits.ravel())
        features, starts = np.unique(unique_splits.real.astype(int), return_index=True)
        nodes, levels = self.roots[:, None], []
        for _ in range(self.depth):
            levels.append(split_indices.take(nodes))
            nodes = np.hstack(self.children[:, nodes])
        feature_thresholds = list(
            zip(features, np.split(unique_splits.imag[:, None], starts[1:]))
        )
        return feature_thresholds, levels, self.outcomes[nodes]
