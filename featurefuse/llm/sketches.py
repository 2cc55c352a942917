"""Shingling, and per-tile comparison of shingle sets and their bottom-k sketches."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate

import numpy as np
from pyspark.sql import Column

from featurefuse.llm.components import merge_groups
from featurefuse.llm.words import hash_windows, hash_words


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    Two texts are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``threshold``. A sketch holds the ``sketch_size`` smallest shingle
    hashes. The false negative rate is below ``miss_rate`` for pairs exactly at the threshold, and
    much lower for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketch_size: int = 64
    miss_rate: float = 1e-7

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.min_overlap < 1:
            raise ValueError(
                "The threshold must lie in (0, 1]; a low one needs a larger sketch"
            )

    @cached_property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), for exact integer comparisons."""
        return Fraction(self.threshold).limit_denominator().as_integer_ratio()

    @cached_property
    def min_overlap(self) -> int:
        """The minimum number of shared values in a full union sketch for a candidate pair."""
        k, p = self.sketch_size, self.threshold
        cdf = accumulate(math.comb(k, n) * p**n * (1 - p) ** (k - n) for n in range(k))
        return sum(probability <= self.miss_rate for probability in cdf)

    def reached[Counts: (np.ndarray, Column)](
        self, intersection: Counts, union: Counts
    ) -> Counts:
        """Return whether ``intersection / union`` meets the threshold, element-wise."""
        return intersection * self.ratio[1] >= union * self.ratio[0]

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct shingle hashes of a text after ASCII lowercasing."""
        word_hashes = hash_words(text.lower())
        if not len(word_hashes):
            return np.empty(0, np.int64)
        hashes = np.sort(
            hash_windows(word_hashes, min(len(word_hashes), self.shingle_words))
        )
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]


def find_candidates(
    config: SimilarityConfig,
    is_left: Sequence[bool],
    is_right: Sequence[bool],
    groups: Sequence[int],
    sizes: Sequence[int],
    sketches: Sequence[np.ndarray],
) -> np.ndarray:
    """Return the indices of rows whose sketch is similar to that of a row in another group."""
    tile = _TileSketches(config, sizes, np.concatenate(sketches))
    is_candidate = np.zeros(len(groups), bool)
    for row, others in _iter_candidate_pairs(is_left, is_right, np.array(groups)):
        matches = tile.close_to(
            row, others[~is_candidate[others]] if is_candidate[row] else others
        )
        is_candidate[matches] = True
        is_candidate[row] |= len(matches) > 0
    return np.flatnonzero(is_candidate)


def verify_candidates(
    config: SimilarityConfig,
    is_left: Sequence[bool],
    is_right: Sequence[bool],
    groups: Sequence[int],
    texts: Sequence[bytes],
) -> set[tuple[int, int]]:
    """Return a minimal set of edges connecting the groups that contain near duplicates."""
    shingle_sets = [config.shingles(text) for text in texts]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    labels = np.array(groups)
    bitsets = _build_shingle_bitsets(shingle_sets, sizes)
    for row, others in _iter_candidate_pairs(is_left, is_right, labels):
        nonzero = np.flatnonzero(bitsets[row])
        intersection = np.bitwise_count(
            bitsets[others[:, None], nonzero] & bitsets[row, nonzero]
        ).sum(1, np.int64)
        union = sizes[row] + sizes[others] - intersection
        merge_groups(labels, row, others[config.reached(intersection, union)])
    return {(old, new) for old, new in zip(groups, labels.tolist()) if old != new}


class _TileSketches:
    """The sketches of one tile, dictionary-encoded so that lookups use array indexing."""

    def __init__(
        self, config: SimilarityConfig, sizes: Sequence[int], values: np.ndarray
    ) -> None:
        self._similarity = config
        self._sizes = np.asarray(sizes)
        self._slots = np.arange(config.sketch_size, dtype=np.int16)
        self._filled = self._slots < self._sizes[:, None]
        distinct, codes = np.unique(values, return_inverse=True)
        self._numbers = np.full(self._filled.shape, len(distinct))
        self._numbers[self._filled] = codes
        self._slot_of = np.full(len(distinct) + 1, -1, np.int16)

    def close_to(self, row: int, others: np.ndarray) -> np.ndarray:
        """Filter ``others`` to possible matches for ``row`` by set size and estimated similarity.

        The k smallest values across two sketches are a uniform sample of the union of their sets.
        The fraction of that sample present in both sketches estimates the Jaccard similarity, and
        is exact when the union has fewer than k shingles.
        """
        config = self._similarity
        size = self._sizes[row]
        sizes = self._sizes[others]
        others = others[
            config.reached(np.minimum(size, sizes), np.maximum(size, sizes))
        ]
        if not len(others):
            return others
        row_codes = self._numbers[row, self._filled[row]]
        self._slot_of[row_codes] = self._slots[: len(row_codes)]
        row_slots = self._slot_of[self._numbers[others]]
        self._slot_of[row_codes] = -1
        in_both = row_slots >= 0
        union_ranks = (
            row_slots + self._slots + 1 - in_both.cumsum(axis=1, dtype=np.int16)
        )
        overlap = (in_both & (union_ranks < config.sketch_size)).sum(axis=1)
        is_definite_match = config.reached(
            overlap, size + self._sizes[others] - overlap
        )
        return others[is_definite_match | (overlap >= config.min_overlap)]


def _iter_candidate_pairs(
    is_left: Sequence[bool], is_right: Sequence[bool], labels: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each left row with the right rows that have a different label, each pair only once."""
    unvisited = np.array(is_right)
    for row in np.flatnonzero(is_left):
        unvisited[row] = False
        if len(others := np.flatnonzero(unvisited & (labels != labels[row]))):
            yield row, others


def _build_shingle_bitsets(
    shingle_sets: Sequence[np.ndarray], sizes: np.ndarray
) -> np.ndarray:
    """Encode each set as a bitset of shared shingles; unique ones cannot be in an intersection."""
    _, codes, counts = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    shared_mask = is_shared[codes]
    rows = np.repeat(np.arange(len(shingle_sets)), sizes)[shared_mask]
    columns = (is_shared.cumsum() - 1)[codes[shared_mask]]
    bitsets = np.zeros((len(shingle_sets), is_shared.sum() // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitsets, (rows, columns // 64), np.uint64(1) << (columns % 64).astype(np.uint64)
    )
    return bitsets
