"""Histogram-based random forest training on dense vectors, with one Spark job per tree level.

All rows are written once, with bit-packed bin indices, and are never cached. In each job, tasks
build histograms for the open (still splittable) nodes of a subset of trees. These are shuffled by
tree and summed, and only the chosen splits are collected. A node has histograms only for the labels
that reach it, and rows are clustered by label, so few tasks emit counts for the same node and label.
Counts are integers, so the trees do not depend on row order or partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from featurefuse import jvm
from featurefuse.models.trees import Trees
from featurefuse.operators.matrices import iter_matrices
from featurefuse.runtime.scratch import temporary_folder
from featurefuse.runtime.shipping import ship_package
from featurefuse.sources import tables

_BLOCK_VALUES, _BLOCK_ROWS = 2**19, 2**8
# Per-task limits on the bytes of buffered rows and on the histogram counts they produce per tree.
_HELD_BYTES, _HELD_COUNTS = 2**26, 2**24
_COUNTS_PER_TASK, _WEIGHED_PER_TASK = 2**22, 2**24
_ROW_GROUP_BYTES = 2**20
_CELLS_AT_ONCE = 2**14
# Above this fraction of non-empty bins, a dense lookup is faster than selecting the non-empty ones.
_DENSE_SHARE = 0.25
_SPARSE_BIN_THRESHOLD = 8
_TREE_LAYOUT_TASKS = 2
_MIN_GAIN = 1e-10
# Maps a uniform 16-bit value to a row's bootstrap count, which is Poisson with mean 1.
_POISSON_TABLE = np.searchsorted(
    np.cumsum([1 / (math.e * math.factorial(n)) for n in range(12)]),
    np.arange(2**16) / 2**16,
).astype(np.uint8)
_INT_LIST = pa.list_(pa.int32())
_TREE_LAYOUT_SCHEMA = pa.schema(
    dict.fromkeys(["team", "tree", "n_open"], pa.int32())
    | dict.fromkeys(["features", "cuts", "lefts", "slots", "candidates"], pa.binary())
)
_SPLITS_SCHEMA = pa.schema(
    {"tree": pa.int32()}
    | dict.fromkeys(
        ["parents", "features", "cuts", "open", "leaves", "labels"], _INT_LIST
    )
    | {"weights": pa.list_(pa.float64())}
)


@dataclass(frozen=True)
class TrainingContext:
    """Parameters shared by all training tasks, including bin ``edges`` and class weights.

    Each split is selected from ``choices`` candidate features by information gain.
    """

    edges: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    trees: int
    max_depth: int
    choices: int
    seed: int

    @property
    def width(self) -> int:
        """The number of features."""
        return len(self.edges)

    @property
    def bins(self) -> int:
        """The number of bins per feature."""
        return self.edges.shape[1] + 1

    @property
    def bits(self) -> int:
        """The number of bits per bin index. A power of two, so no index crosses a word boundary."""
        return next(bits for bits in (1, 2, 4, 8, 16, 32) if self.bins <= 2**bits)

    @property
    def block_rows(self) -> int:
        """The maximum number of rows packed at a time."""
        return min(_BLOCK_ROWS, math.ceil(_BLOCK_VALUES / self.width))

    @property
    def held_rows(self) -> int:
        """The maximum number of rows a task buffers while building histograms."""
        row_bytes = self.width * self.bits / 8 + self.trees
        return math.ceil(
            min(
                _HELD_BYTES / max(row_bytes, 256),
                _HELD_COUNTS / self.choices / self.bins,
            )
        )

    @cached_property
    def _salts(self) -> np.ndarray:
        seeds = (
            np.random.SeedSequence([self.seed, tree]) for tree in range(self.trees)
        )
        return np.column_stack([seed.generate_state(3, np.uint64) for seed in seeds])

    def draws(self, tree: int | np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Return each row's bootstrap count for a tree. A single-tree forest uses every row once."""
        if self.trees == 1:
            return np.ones(keys.shape, np.uint8)
        salt, multiplier_1, multiplier_2 = self._salts[:, tree]
        hashed = (keys.view(np.uint64) ^ salt) * (multiplier_1 | 1)
        return _POISSON_TABLE.take(
            ((hashed ^ hashed >> 32) * (multiplier_2 | 1) >> 48).view(np.int64)
        )

    def candidates(self, tree: int, depth: int, n_nodes: int) -> np.ndarray:
        """Sample distinct candidate features for each open node, using Floyd's algorithm."""
        upper_bounds = np.arange(self.width - self.choices, self.width)
        rng = np.random.default_rng([self.seed, tree, depth + 1])
        samples = rng.integers(upper_bounds[:, None] + 1, size=(self.choices, n_nodes))
        samples = np.ascontiguousarray(samples.T)
        index_bits = self.choices.bit_length()
        pending = np.arange(n_nodes)
        while len(pending):
            sorted_keys = np.sort(
                samples[pending] << index_bits | np.arange(self.choices)
            )
            node_idx, prev_idx = np.nonzero(np.diff(sorted_keys >> index_bits) == 0)
            duplicate_idx = sorted_keys[node_idx, prev_idx + 1] % 2**index_bits
            samples[pending[node_idx], duplicate_idx] = upper_bounds[duplicate_idx]
            pending = np.unique(pending[node_idx])
        return samples


class _PartialTree(NamedTuple):
    """A partially built tree. ``lefts`` is each node's left child or 0; the right one is next."""

    features: np.ndarray
    cuts: np.ndarray
    lefts: np.ndarray
    open: np.ndarray

    def extended(self, splits: dict[str, np.ndarray]) -> _PartialTree:
        parents = splits["parents"]
        new_nodes = np.zeros(2 * len(parents), np.int32)
        features, cuts, lefts = (
            np.concatenate([values, new_nodes]) for values in self[:3]
        )
        features[parents], cuts[parents] = splits["features"], splits["cuts"]
        lefts[parents] = np.arange(len(self.lefts), len(lefts), 2)
        return _PartialTree(features, cuts, lefts, splits["open"])


def grow_trees(
    rows: DataFrame,
    n_rows: int,
    growth: TrainingContext,
    groves: int,
    partitions: int | None = None,
) -> list[Trees]:
    """Train trees to predict the label ``index`` from ``features``, bootstrapping rows by ``key``."""
    spark = rows.sparkSession
    sc = rows.sparkSession.sparkContext
    ship_package(spark)
    estimated_tasks = math.ceil(
        n_rows * growth.trees * growth.choices / _COUNTS_PER_TASK
    )
    n_tasks = min(sc.defaultParallelism, estimated_tasks)
    n_partitions = max(
        2, partitions or max(n_tasks, math.ceil(n_rows / growth.held_rows))
    )
    histogram_args = (
        len(growth.labels),
        growth.choices,
        growth.bins,
        growth.bits,
        growth.held_rows,
    )
    gain_args = growth.weights.astype(float).tobytes(), growth.choices, growth.bins
    partial_trees = [_PartialTree(*np.zeros((4, 1), np.int32))] * growth.trees
    leaves: list[list[tuple]] = [[] for _ in partial_trees]
    tree_ids_df = spark.range(
        growth.trees, numPartitions=min(n_tasks, _TREE_LAYOUT_TASKS)
    )
    binned_df = rows.select("key", "index", "features").mapInArrow(
        partial(_pack_rows, growth), "index int, draws binary, ranges binary"
    )
    with temporary_folder(spark, "ranges") as folder:
        clustered_df = _write_clustered_by_label(binned_df, folder).coalesce(
            n_partitions
        )
        # A small table has too few partitions to use all cores, so also parallelize over tree groups.
        teams = min(
            growth.trees, max(1, n_tasks // clustered_df.rdd.getNumPartitions())
        )
        replicated_df = reduce(
            DataFrame.union,
            (clustered_df.withColumn("team", F.lit(n)) for n in range(teams)),
        )
        for depth in range(max(1, growth.max_depth)):
            active_trees = {
                tree: state
                for tree, state in enumerate(partial_trees)
                if len(state.open)
            }
            if not active_trees:
                break
            # The first levels have so few nodes that task startup costs more than evaluating splits.
            n_pairs = sum(len(state.open) for state in active_trees.values()) * len(
                growth.labels
            )
            n_split_tasks = min(
                n_tasks, 2 + n_pairs * growth.choices * growth.bins // _WEIGHED_PER_TASK
            )
            broadcast_trees = sc.broadcast(active_trees)
            try:
                build_layouts = partial(
                    _build_tree_layouts, growth, broadcast_trees, depth, teams
                )
                layouts_df = tree_ids_df.mapInArrow(
                    build_layouts, from_arrow_schema(_TREE_LAYOUT_SCHEMA)
                )
                with jvm.range_counts(
                    replicated_df, layouts_df, *histogram_args
                ) as counts:
                    counts_by_tree = counts.repartition(
                        n_split_tasks, "tree"
                    ).sortWithinPartitions("tree")
                    best_counts = jvm.leading_counts(counts_by_tree, *gain_args)
                    choose_splits = partial(
                        _choose_splits, growth, broadcast_trees, depth
                    )
                    splits = best_counts.mapInArrow(
                        choose_splits, from_arrow_schema(_SPLITS_SCHEMA)
                    ).toArrow()
            finally:
                broadcast_trees.destroy()
            for tree, state in active_trees.items():
                partial_trees[tree] = state._replace(open=state.open[:0])
            for i, tree in enumerate(splits["tree"].to_pylist()):
                tree_splits = {
                    name: np.array(splits[name][i].values)
                    for name in _SPLITS_SCHEMA.names[1:]
                }
                partial_trees[tree] = partial_trees[tree].extended(tree_splits)
                leaves[tree].append(
                    (
                        tree_splits["leaves"],
                        tree_splits["labels"],
                        tree_splits["weights"],
                    )
                )
    return [
        _assemble_trees(growth, partial_trees[offset::groves], leaves[offset::groves])
        for offset in range(min(groves, growth.trees))
    ]


def _write_clustered_by_label(binned_df: DataFrame, folder: str) -> DataFrame:
    """Write rows clustered by label and read them back. Rebalancing splits skewed labels."""
    clustered_df = binned_df.hint("rebalance", "index").sortWithinPartitions("index")
    # Tasks read whole row groups, so small row groups distribute the rows evenly.
    writer = tables.parquet_writer(clustered_df, folder).option(
        "parquet.block.size", _ROW_GROUP_BYTES
    )
    writer.parquet(folder)
    return binned_df.sparkSession.read.schema(binned_df.schema).parquet(folder)


def _bin_features(
    growth: TrainingContext, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each feature value with its bin index, and serialize each row's indices as bytes."""
    edges = growth.edges.T.copy()
    for batch, vectors in iter_matrices(batches):
        bin_indices = np.zeros(vectors.shape, np.min_scalar_type(len(edges)))
        for edge in edges:
            bin_indices += vectors > edge
        packed = pa.array([row.tobytes() for row in bin_indices], pa.binary())
        yield batch.drop_columns("features").append_column("ranges", packed)


def _blocks(
    growth: TrainingContext, batches: Iterable[pa.RecordBatch]
) -> Iterator[list[np.ndarray]]:
    """Yield blocks of keys, label indices and bin indices. Each block overwrites the previous one."""
    block_size, n_filled, dtype = (
        growth.block_rows,
        0,
        np.min_scalar_type(growth.bins - 1),
    )
    block = [
        *np.empty((2, block_size), np.int64),
        np.empty((block_size, growth.width), dtype),
    ]
    for batch in batches:
        while len(batch):
            chunk = batch[: block_size - n_filled]
            batch = batch[block_size - n_filled :]
            _, offsets, data = chunk["ranges"].buffers()
            start = np.frombuffer(offsets, np.int32)[chunk["ranges"].offset]
            bin_indices = np.frombuffer(data, dtype, len(chunk) * growth.width, start)
            columns = chunk["key"], chunk["index"], bin_indices.reshape(len(chunk), -1)
            for target, values in zip(block, columns):
                target[n_filled : n_filled + len(chunk)] = values
            n_filled = (n_filled + len(chunk)) % block_size
            if not n_filled:
                yield block
    if n_filled:
        yield [values[:n_filled] for values in block]


def _pack_rows(
    growth: TrainingContext, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each row as one bootstrap count byte per tree, plus its bit-packed bin indices."""
    for keys, labels, bin_indices in _blocks(growth, _bin_features(growth, batches)):
        padded = np.pad(bin_indices, [(0, 0), (0, -growth.width % 32)])
        bins_per_word = 8 * bin_indices.itemsize // growth.bits
        packed = sum(
            padded[:, i::bins_per_word] * 2 ** (i * growth.bits)
            for i in range(bins_per_word)
        )
        bootstrap_counts = growth.draws(np.arange(growth.trees), keys[:, None])
        binary_columns = (
            [row.tobytes() for row in values] for values in (bootstrap_counts, packed)
        )
        yield pa.record_batch(
            [labels.astype(np.int32), *binary_columns], ["index", "draws", "ranges"]
        )


def _build_tree_layouts(
    growth: TrainingContext,
    shared: Broadcast,
    depth: int,
    teams: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Serialize trees for the histogram tasks. A node's slot is its index among open nodes, or -1."""
    for tree in (tree for batch in batches for tree in batch["id"].to_pylist()):
        if partial_tree := shared.value.get(tree):
            slots, n_open = np.full(len(partial_tree.lefts), -1, np.int32), len(
                partial_tree.open
            )
            slots[partial_tree.open] = np.arange(n_open)
            node_buffers = (values.tobytes() for values in (*partial_tree[:3], slots))
            candidates = growth.candidates(tree, depth, n_open).astype(np.int32)
            compressed = pa.compress(candidates.data, "zstd", asbytes=True)
            row = tree % teams, tree, n_open, *node_buffers, compressed
            yield pa.record_batch(
                [[value] for value in row], schema=_TREE_LAYOUT_SCHEMA
            )


def _choose_splits(
    growth: TrainingContext,
    shared: Broadcast,
    depth: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split each tree's open nodes on their best candidate features."""
    for row in (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    ):
        tree = row["tree"]
        splits = _split(
            growth,
            tree,
            shared.value[tree],
            depth,
            *_resolve_best_candidates(growth, row),
        )
        yield pa.record_batch(
            [[tree], *([values.tolist()] for values in splits)], schema=_SPLITS_SCHEMA
        )


def _resolve_best_candidates(
    growth: TrainingContext, row: dict
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a tree's (node, label) pairs, histograms and best candidates, resolving near ties."""
    pairs, counts, best_candidates = (
        np.frombuffer(row[name], np.int64).copy()
        for name in ("pairs", "counts", "leaders")
    )
    counts = counts.reshape(-1, 1, growth.bins)
    slots, labels = np.divmod(pairs, len(growth.labels))
    if len(unresolved := np.flatnonzero(best_candidates[slots] < 0)):
        shape = len(unresolved), growth.choices, growth.bins
        decompressed = pa.decompress(
            row["rivals"], math.prod(shape) * counts.itemsize, "zstd"
        )
        candidate_counts = np.frombuffer(decompressed, np.int64).reshape(shape)
        nodes, inverse = np.unique_inverse(slots[unresolved])
        gains = _compute_gains_batched(
            inverse,
            growth.weights[labels[unresolved]],
            candidate_counts[:, 0].sum(axis=1),
            candidate_counts,
        )
        best_candidates[nodes] = gains.argmax(axis=1) // growth.bins
        counts[unresolved, 0] = candidate_counts[
            np.arange(len(unresolved)), best_candidates[slots[unresolved]]
        ]
    return pairs, counts, best_candidates


def _split(
    growth: TrainingContext,
    tree: int,
    partial_tree: _PartialTree,
    depth: int,
    pairs: np.ndarray,
    counts: np.ndarray,
    candidate_offset: np.ndarray | int = 0,
) -> list[np.ndarray]:
    """Return the best splits, the children that stay open, and the label weights of new leaves.

    ``candidate_offset`` is the number of each node's candidates that precede those in ``counts``.
    """
    slots, labels = np.divmod(pairs, len(growth.labels))
    weights = growth.weights[labels]
    totals = counts[:, 0].sum(axis=1)
    gains = _compute_gains_batched(slots, weights, totals, counts)
    best_idx = gains.argmax(axis=1)
    node_weights = np.bincount(slots, totals * weights)
    is_split = (gains.max(axis=1) > _MIN_GAIN * node_weights) & (
        depth < growth.max_depth
    )
    candidate_idx, cuts = np.divmod(best_idx, growth.bins)
    features = growth.candidates(tree, depth, len(gains))[
        is_split, (candidate_offset + candidate_idx)[is_split]
    ]

    # An unsplit node is treated as its own left child, so it keeps all of its rows.
    left_children = np.where(
        is_split,
        len(partial_tree.lefts) + 2 * (is_split.cumsum() - 1),
        partial_tree.open,
    )
    goes_left = ~is_split[slots, None] | (np.arange(growth.bins) <= cuts[slots, None])
    left_counts = (counts[np.arange(len(pairs)), candidate_idx[slots]] * goes_left).sum(
        axis=1
    )
    child_weights = (
        np.column_stack([left_counts, totals - left_counts]) * weights[:, None]
    )
    pair_idx, side = child_weights.nonzero()
    nodes = left_children[slots[pair_idx]] + side
    _, inverse, n_labels = np.unique(nodes, return_inverse=True, return_counts=True)
    is_open = (
        is_split[slots[pair_idx]]
        & (n_labels[inverse] > 1)
        & (depth + 1 < growth.max_depth)
    )
    leaf_columns = (
        values[~is_open]
        for values in (nodes, labels[pair_idx], child_weights[pair_idx, side])
    )
    return [
        partial_tree.open[is_split],
        features,
        cuts[is_split],
        np.unique(nodes[is_open]),
        *leaf_columns,
    ]


def _compute_gains_batched(
    slots: np.ndarray, weights: np.ndarray, whole: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Run :func:`_gains` on a few nodes at a time, as it allocates many ``counts``-sized arrays."""
    starts = np.unique(
        slots.searchsorted(slots[:: math.ceil(_CELLS_AT_ONCE / counts[0].size)])
    )
    chunks = map(slice, starts, [*starts[1:], None])
    return np.vstack(
        [
            _gains(
                slots[chunk] - slots[chunk.start],
                weights[chunk],
                whole[chunk],
                counts[chunk],
            )
            for chunk in chunks
        ]
    )


def _gains(
    slots: np.ndarray, weights: np.ndarray, whole: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return the information gain of a split after each bin of each feature, one row per node."""
    n_bins = counts.shape[2]
    n_nonzero = np.count_nonzero(counts)
    is_dense = n_nonzero > max(counts.size * _DENSE_SHARE, whole.sum())
    deltas = (_dense_bin_deltas if is_dense else _sparse_bin_deltas)(
        slots, weights, whole, counts
    )
    bin_weights, entropy_deltas = (values.reshape(-1, n_bins) for values in deltas)
    nonempty = np.flatnonzero(bin_weights > 0)
    cum_weights = _cumulative_sum(bin_weights)
    gains = np.zeros(bin_weights.size)
    left_weights = cum_weights.take(nonempty)
    total_weights = cum_weights[:, -1]
    histogram_idx = nonempty // n_bins
    partial_gains = _x_log_x(total_weights).take(histogram_idx) + _cumulative_sum(
        entropy_deltas
    ).take(nonempty)
    gains[nonempty] = (
        partial_gains
        - _x_log_x(left_weights)
        - _x_log_x(total_weights.take(histogram_idx) - left_weights)
    )
    return gains.reshape(slots[-1] + 1, -1)


def _dense_bin_deltas(
    slots: np.ndarray, weights: np.ndarray, whole: np.ndarray, counts: np.ndarray
) -> list[np.ndarray]:
    """Return the weight of each bin in each node, and the bin's change to the label entropy terms.

    A label with n samples in a node has only n + 1 possible splits, so their terms are precomputed.
    """
    n_splits = whole + 1
    offsets = n_splits.cumsum() - n_splits
    repeated_weights = weights.repeat(n_splits)
    left_counts = np.arange(len(repeated_weights)) - offsets.repeat(n_splits)
    term_table = _x_log_x(left_counts * repeated_weights) + _x_log_x(
        (whole.repeat(n_splits) - left_counts) * repeated_weights
    )
    split_terms = term_table.take(_cumulative_sum(counts) + offsets[:, None, None])
    prev_terms = np.roll(split_terms, 1)
    prev_terms[:, :, 0] = term_table[offsets, None]
    node_bounds = list(pairwise(slots.searchsorted(np.arange(slots[-1] + 2)).tolist()))
    return [
        np.array([np.add.reduce(values[start:stop]) for start, stop in node_bounds])
        for values in (counts * weights[:, None, None], split_terms - prev_terms)
    ]


def _sparse_bin_deltas(
    slots: np.ndarray, weights: np.ndarray, whole: np.ndarray, counts: np.ndarray
) -> list[np.ndarray]:
    """Compute the same values as :func:`_dense_bin_deltas`, evaluating only non-empty bins."""
    _, n_candidates, n_bins = counts.shape
    nonempty = np.flatnonzero(counts != 0)
    bin_counts = counts.take(nonempty)
    histogram_idx = nonempty // n_bins
    pair_idx = histogram_idx // n_candidates
    histogram_totals = whole.repeat(n_candidates)
    left_counts = bin_counts.cumsum() - (
        histogram_totals.cumsum() - histogram_totals
    ).take(histogram_idx)
    weight = weights.take(pair_idx)
    total = whole.take(pair_idx)
    split_terms = _x_log_x(left_counts * weight) + _x_log_x(
        (total - left_counts) * weight
    )
    prev_terms = np.where(
        left_counts == bin_counts,
        _x_log_x(whole * weights).take(pair_idx),
        np.roll(split_terms, 1),
    )

    n_nodes = slots[-1] + 1
    node_stride = n_candidates * n_bins
    output_idx = nonempty + (slots.take(pair_idx) - pair_idx) * node_stride
    return [
        np.bincount(output_idx, values, n_nodes * node_stride)
        for values in (bin_counts * weight, split_terms - prev_terms)
    ]


def _cumulative_sum(values: np.ndarray) -> np.ndarray:
    """Return the cumulative sum along the last axis. NumPy's ``cumsum`` is slow on short axes."""
    if values.shape[-1] > _SPARSE_BIN_THRESHOLD:
        return values.cumsum(axis=-1)
    sums = values.copy()
    for i in range(1, values.shape[-1]):
        sums[..., i] += sums[..., i - 1]
    return sums


def _x_log_x(values: np.ndarray) -> np.ndarray:
    return values * np.log(values + (values == 0))


def _assemble_trees(
    growth: TrainingContext,
    partial_trees: list[_PartialTree],
    leaves: list[list[tuple]],
) -> Trees:
    """Concatenate finished trees with global node IDs. A tree that sampled no rows casts no vote."""
    node_counts = [len(partial_tree.lefts) for partial_tree in partial_trees]
    roots = np.cumsum([0, *node_counts[:-1]], dtype=np.int32)
    features, cuts, lefts, _ = map(np.concatenate, zip(*partial_trees))
    left_children = lefts + roots.repeat(node_counts)
    node_ids = np.arange(len(lefts), dtype=np.int32)
    children = np.where(lefts > 0, [left_children, left_children + 1], node_ids)

    outcomes = np.zeros(len(lefts), np.int32)
    distributions = [np.zeros(len(growth.labels))]
    outcome_by_label = {}
    for root, levels in zip(roots, leaves):
        if not levels:
            continue
        nodes, labels, weights = map(np.concatenate, zip(*levels))
        is_pure = np.bincount(nodes)[nodes] == 1
        for label in np.unique(labels[is_pure]):
            if outcome_by_label.setdefault(label, len(distributions)) == len(
                distributions
            ):
                distributions.append(np.arange(len(growth.labels)) == label)
            outcomes[root + nodes[is_pure & (labels == label)]] = outcome_by_label[
                label
            ]
        impure_nodes, inverse = np.unique_inverse(nodes[~is_pure])
        leaf_weights = np.zeros((len(impure_nodes), len(growth.labels)))
        leaf_weights[inverse, labels[~is_pure]] = weights[~is_pure]
        outcomes[root + impure_nodes] = len(distributions) + np.arange(
            len(impure_nodes)
        )
        distributions.extend(leaf_weights / leaf_weights.sum(axis=1, keepdims=True))
    arrays = (
        roots,
        features,
        growth.edges[features, cuts],
        children,
        np.array(distributions),
        outcomes,
    )
    return Trees(growth.labels, *arrays, growth.width)
