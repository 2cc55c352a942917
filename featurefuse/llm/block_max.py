"""Exact top-k search over sparse vectors using a block-max inverted index (Ding and Suel, 2011).

Indexed vectors are partitioned into blocks. Each term's posting list is split into one segment per
block, which stores its maximum weight. These maxima give an upper bound on a query's score within
a block. Blocks are scored in descending order of upper bound, and pruned when they can no longer
reach the k-th best score (Mallia et al., 2024).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BLOCK_VECTORS = 64
# Scores are rounded to this many decimals so that ties do not depend on summation order.
DECIMALS = 12

_CELLS_AT_ONCE = 2**21
_BATCH_GROWTH_FACTOR = 4


class SparseMatrix(NamedTuple):
    """The positive entries of a matrix in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def take(self, indices: np.ndarray | slice) -> SparseMatrix:
        """Select or reorder entries."""
        return SparseMatrix(*(field[indices] for field in self))

    def largest(self, k: int) -> SparseMatrix:
        """Return the top ``k`` entries per row, sorted by descending value and then by column."""
        ranked = self.take(np.lexsort((self.columns, -self.values, self.rows)))
        return ranked.take(_positions_within_rows(ranked.rows) < k)

    @classmethod
    def join(cls, *matrices: SparseMatrix) -> SparseMatrix:
        """Concatenate the entries of zero or more matrices."""
        empty = cls(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        return cls(*map(np.concatenate, zip(empty, *matrices)))


class BlockMaxIndex:
    """An inverted index over the rows of a matrix whose columns are terms."""

    def __init__(
        self, vectors: SparseMatrix, n_terms: int, block_size: int = BLOCK_VECTORS
    ) -> None:
        # Cluster vectors into blocks by their highest-weight term to keep most upper bounds low.
        top_terms = vectors.largest(1)
        order = top_terms.rows[np.lexsort((top_terms.values, top_terms.columns))]
        block_ids = np.zeros(vectors.rows.max(initial=0) + 1, np.int64)
        block_ids[order] = np.arange(len(order)) // block_size
        self._n_blocks = int(block_ids.max()) + 1

        segment_ids = vectors.columns * self._n_blocks + block_ids[vectors.rows]
        postings = segment_ids.argsort(kind="stable")
        self._holders = vectors.rows[postings]
        self._weights = vectors.values[postings]
        segments, starts = np.unique(segment_ids[postings], return_index=True)
        self._blocks = segments % self._n_blocks
        self._maxima = np.maximum.reduceat(self._weights, starts)
        self._postings_from = np.append(starts, len(postings))
        self._segments_from = segments.searchsorted(
            np.arange(n_terms + 1) * self._n_blocks
        )

    def vectors(self) -> SparseMatrix:
        """Reconstruct the indexed matrix."""
        posting_counts = np.diff(self._postings_from[self._segments_from])
        matrix = SparseMatrix(
            self._holders,
            np.arange(len(posting_counts)).repeat(posting_counts),
            self._weights,
        )
        return matrix.take(matrix.rows.argsort(kind="stable"))

    def search(self, queries: SparseMatrix, k: int) -> tuple[SparseMatrix, int]:
        """Return each query's top ``k`` positive inner products, and the number of postings read.

        The result has one row per query and one column per indexed vector. Each query's entries are
        sorted by descending score, with ties broken by the lower vector index.
        """
        posting_counts = np.diff(self._postings_from[self._segments_from])[
            queries.columns
        ]
        query_ids, starts, query_idx = np.unique(
            queries.rows, return_index=True, return_inverse=True
        )
        costs = np.bincount(query_idx, posting_counts) + self._n_blocks
        _, batch_starts = np.unique(
            (costs.cumsum() - costs) // _CELLS_AT_ONCE, return_index=True
        )
        results, n_read = [], 0
        for offset, indices in zip(
            batch_starts, np.split(np.arange(len(query_idx)), starts[batch_starts[1:]])
        ):
            top_k, n_batch_read = self._search(
                queries.take(indices)._replace(rows=query_idx[indices] - offset), k
            )
            results.append(top_k._replace(rows=query_ids[top_k.rows + offset]))
            n_read += n_batch_read
        return SparseMatrix.join(*results), n_read

    def _search(self, queries: SparseMatrix, k: int) -> tuple[SparseMatrix, int]:
        """Search queries numbered from 0, scoring blocks in exponentially growing batches."""
        n_queries = queries.rows[-1] + 1
        entry_idx, segments = _expand_ranges(self._segments_from, queries.columns)
        query_idx = queries.rows[entry_idx]
        weights = queries.values[entry_idx]
        query_block_idx = query_idx * self._n_blocks + self._blocks[segments]
        bounds = np.bincount(
            query_block_idx,
            weights * self._maxima[segments],
            n_queries * self._n_blocks,
        )
        bounds = bounds.reshape(n_queries, -1)
        block_ranks = (-bounds).argsort(axis=1).argsort(axis=1)

        top_k = SparseMatrix.join()
        thresholds = np.zeros((n_queries, 1))
        n_read = 0
        start_rank = 0
        while start_rank < self._n_blocks:
            in_batch = (block_ranks >= start_rank) & (
                block_ranks <= start_rank * _BATCH_GROWTH_FACTOR
            )
            selected = np.flatnonzero(
                (in_batch & (bounds + 10**-DECIMALS >= thresholds)).ravel()[
                    query_block_idx
                ]
            )
            range_idx, postings = _expand_ranges(
                self._postings_from, segments[selected]
            )
            pair_keys = query_idx[selected][range_idx] << 32 | self._holders[postings]
            pairs, pair_idx = np.unique(pair_keys, return_inverse=True)
            scores = np.bincount(
                pair_idx, weights[selected][range_idx] * self._weights[postings]
            )
            scored = SparseMatrix(
                pairs >> 32, pairs & 0xFFFFFFFF, scores.round(DECIMALS)
            )
            candidates = scored.take(scored.values >= thresholds[scored.rows, 0])
            top_k = SparseMatrix.join(top_k, candidates).largest(k)
            kth_best = top_k.take(_positions_within_rows(top_k.rows) == k - 1)
            thresholds[kth_best.rows, 0] = kth_best.values
            n_read = n_read + len(postings)
            start_rank = start_rank * _BATCH_GROWTH_FACTOR + 1
        return top_k, n_read


def _positions_within_rows(rows: np.ndarray) -> np.ndarray:
    return np.arange(len(rows)) - rows.searchsorted(rows)


def _expand_ranges(
    offsets: np.ndarray, selected: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten the selected ranges into arrays of (position in ``selected``, element index)."""
    lengths = offsets[selected + 1] - offsets[selected]
    range_idx = np.arange(len(selected)).repeat(lengths)
    return (
        range_idx,
        np.arange(len(range_idx))
        + (offsets[selected + 1] - lengths.cumsum())[range_idx],
    )
