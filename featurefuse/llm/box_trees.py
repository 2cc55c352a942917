"""Exact nearest-centroid assignment using a dual-tree traversal of two k-d trees.

One tree holds a block of integer points and the other a codebook's centroids (Curtin, 2017). Node
pairs are pruned using distance bounds between their bounding boxes. A node with only one candidate
centroid left is assigned to it in bulk, using its cached count and sum (Pelleg and Moore, 1999).
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

# Pruning is less effective in higher dimensions, so larger leaves are needed to amortize its cost.
LEAF_POINTS_PER_DIMENSION = 16


class KDTree:
    """A complete k-d tree. The root is node 1, and node i has children 2i and 2i + 1.

    Each node stores its bounding box (``low`` and ``high``) and its ``totals``: the sum of its
    points followed by their count. Leaves are padded with copies of the last point, which are
    excluded from the totals.
    """

    def __init__(self, points: np.ndarray, leaf_points: int | None = None) -> None:
        self.n_points, n_dims = points.shape
        points = points.astype(_distance_dtype(points))
        leaf_points = leaf_points or LEAF_POINTS_PER_DIMENSION * n_dims
        self.depth = (math.ceil(self.n_points / leaf_points) - 1).bit_length()
        self.n_leaves = 2**self.depth
        indices = np.arange(math.ceil(self.n_points / self.n_leaves) * self.n_leaves)
        for level in range(self.depth):
            indices = indices.reshape(2**level, -1)
            node_points = points.take(indices, axis=0, mode="clip")
            split_dims = np.ptp(node_points, axis=1).argmax(axis=1)
            order = node_points[np.arange(len(indices)), :, split_dims].argsort(
                axis=1, kind="stable"
            )
            indices = np.take_along_axis(indices, order, axis=1)
        indices = indices.reshape(self.n_leaves, -1)
        self.rows, self.is_real = (
            indices.clip(max=self.n_points - 1),
            indices < self.n_points,
        )
        self.leaves = points[self.rows]
        self.low = _aggregate_bottom_up(self.leaves.min(axis=1), np.minimum)
        self.high = _aggregate_bottom_up(self.leaves.max(axis=1), np.maximum)
        self.totals = _aggregate_bottom_up(
            self.counted(slice(None)).sum(axis=1), np.add
        )

    def counted(self, leaves: np.ndarray | slice) -> np.ndarray:
        """Return the points in ``leaves`` with a count of 1 appended. Padding rows are all zeros."""
        mask = self.is_real[leaves][..., None].astype(np.int64)
        return np.concatenate([self.leaves[leaves] * mask, mask], axis=2)


class Assignment(NamedTuple):
    """Centroid indices: ``owners`` for entire ``nodes``, ``chosen`` per point in other ``leaves``."""

    nodes: np.ndarray
    owners: np.ndarray
    leaves: np.ndarray
    chosen: np.ndarray


def assign_to_centroids(points: KDTree, centroids: KDTree) -> Assignment:
    """Assign each point to its nearest centroid, breaking ties by lowest index.

    ``centroids`` must have one point per leaf.
    """
    nodes = np.ones(1, np.int64)
    candidates = np.ones(1, np.int64)
    centroid_depth = 0
    node_assignments = [np.empty((2, 0), np.int64)]
    # Descend the centroid tree twice as fast, so nodes high in the point tree can be assigned in bulk.
    for step in range(1 + max(points.depth, math.ceil(centroids.depth / 2))):
        if 0 < step <= points.depth:
            nodes = _children(nodes)
            candidates = candidates.repeat(2)
        while centroid_depth < min(2 * step, centroids.depth):
            nodes = nodes.repeat(2)
            candidates = _children(candidates)
            centroid_depth = centroid_depth + 1
        nodes, candidates = _prune_candidates(
            points, nodes, centroids, candidates, centroid_depth == centroids.depth
        )
        if centroid_depth == centroids.depth:
            resolved = np.bincount(nodes)[nodes] == 1
            node_assignments.append(
                [
                    nodes[resolved],
                    centroids.rows[candidates[resolved] - centroids.n_leaves, 0],
                ]
            )
            nodes = nodes[~resolved]
            candidates = candidates[~resolved]

    centroid_ids = centroids.rows[candidates - centroids.n_leaves, 0]
    order = np.lexsort((centroid_ids, nodes))
    leaves, starts = np.unique(nodes[order] - points.n_leaves, return_index=True)
    labels = np.empty((len(leaves), points.rows.shape[1]), np.int64)
    for i, (leaf, pairs) in enumerate(zip(leaves, np.split(order, starts[1:]))):
        centers = centroids.low[candidates[pairs]]
        relative_dists = np.einsum(
            "ik,kj->ij", points.leaves[leaf], np.ascontiguousarray(-2 * centers.T)
        )
        relative_dists += _squared_norms(centers)
        labels[i] = centroid_ids[pairs][relative_dists.argmin(axis=1)]
    return Assignment(*np.hstack(node_assignments), leaves, labels)


def find_nearest_centroids(points: KDTree, centroids: KDTree) -> np.ndarray:
    """Return the index of each point's nearest centroid, in input order."""
    assignment = assign_to_centroids(points, centroids)
    node_labels = np.full(2 * points.n_leaves, -1)
    node_labels[assignment.nodes] = assignment.owners
    for level in range(points.depth):
        parents = node_labels[2**level : 2 * 2**level]
        children = node_labels[2 * 2**level : 4 * 2**level]
        np.maximum(children, parents.repeat(2), out=children)
    point_labels = node_labels[points.n_leaves :, None].repeat(
        points.rows.shape[1], axis=1
    )
    point_labels[assignment.leaves] = assignment.chosen
    nearest = np.empty(points.n_points, np.int64)
    nearest[points.rows] = point_labels
    return nearest


def sum_by_centroid(points: KDTree, centroids: KDTree) -> np.ndarray:
    """Return one row per centroid: the sum of its assigned points followed by their count."""
    assignment = assign_to_centroids(points, centroids)
    totals = np.zeros((centroids.n_points, points.totals.shape[1]), points.totals.dtype)
    np.add.at(totals, assignment.owners, points.totals[assignment.nodes])
    np.add.at(totals, assignment.chosen, points.counted(assignment.leaves))
    return totals


def _prune_candidates(
    points: KDTree,
    nodes: np.ndarray,
    centroids: KDTree,
    candidates: np.ndarray,
    at_leaf_level: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Keep pairs whose candidate may contain the nearest centroid of some point in the node."""
    low, high = points.low[nodes], points.high[nodes]
    gap_above = low - centroids.high[candidates]
    gap_below = centroids.low[candidates] - high
    min_sq_dist = _squared_norms(np.maximum(np.maximum(gap_above, gap_below), 0))
    max_sq_dist = _squared_norms(np.minimum(gap_above, gap_below))
    order = np.lexsort((max_sq_dist.argsort(kind="stable").argsort(), nodes))
    best = order[nodes[order].searchsorted(nodes)]
    keep = min_sq_dist <= max_sq_dist[best]
    if at_leaf_level:
        # A centroid that is farther than the best candidate even at its most favorable corner of
        # the bounding box is dominated throughout the box.
        centers = centroids.low[candidates]
        centroid_ids = centroids.rows[candidates - centroids.n_leaves, 0]
        corner = np.where(centers > centers[best], high, low)
        sq_dist_diff = _squared_norms(corner - centers) - _squared_norms(
            corner - centers[best]
        )
        wins_tie = (sq_dist_diff == 0) & (centroid_ids < centroid_ids[best])
        keep &= (sq_dist_diff < 0) | wins_tie | (best == np.arange(len(nodes)))
    return nodes[keep], candidates[keep]


def _distance_dtype(points: np.ndarray) -> type:
    """Return the narrowest of int32, int64 and object that can hold the squared distances."""
    max_abs = max(int(points.max()), -int(points.min()))
    max_sq_dist = points.shape[1] * (2 * max_abs) ** 2
    return next(
        (dtype for dtype in (np.int32, np.int64) if max_sq_dist <= np.iinfo(dtype).max),
        object,
    )


def _aggregate_bottom_up(leaf_values: np.ndarray, merge: np.ufunc) -> np.ndarray:
    """Aggregate leaf values into one value per node. The unused index 0 repeats the root's value."""
    levels = [leaf_values]
    while len(levels[-1]) > 1:
        levels.append(merge(levels[-1][::2], levels[-1][1::2]))
    return np.concatenate([levels[-1], *reversed(levels)])


def _children(nodes: np.ndarray) -> np.ndarray:
    return (2 * nodes[:, None] + [0, 1]).ravel()


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
