"""Tests for level-wise tree training from histograms aggregated over all rows."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from featurefuse.models import growing, mllib
from featurefuse.models.forest import Forest, ForestSettings
from tests.test_forest import SCHEMA, make_blobs


def make_growth(width, num_bins, class_weights, num_candidates):
    labels = np.arange(len(class_weights)).astype(str)
    return growing.TrainingContext(
        np.zeros((width, num_bins - 1)),
        labels,
        np.array(class_weights),
        9,
        5,
        num_candidates,
        42,
    )


def entropy(class_counts):
    class_counts = class_counts[class_counts > 0]
    return (
        -(class_counts * np.log(class_counts / class_counts.sum())).sum()
        if len(class_counts)
        else 0
    )


def test_fit_on_array_features_uses_all_rows_without_caching(table, monkeypatch):
    rows = make_blobs(600, 0)
    train_df = table(SCHEMA, rows).repartition(3)
    monkeypatch.setattr(type(train_df), "persist", None)
    monkeypatch.setattr(mllib.ForestLearner, "fit", None)
    forest = Forest.fit(train_df, 4, ForestSettings(trees=1, max_depth=1, partitions=3))
    (stump,), vectors = forest.groves, np.array([features for *_, features in rows])
    labels = np.array([forest.labels.index(label) for _, label, _ in rows])
    right_mask = vectors[:, stump.features[0]] > stump.thresholds[0]
    for mask in (right_mask, ~right_mask):
        weighted_counts = np.bincount(labels[mask], minlength=3) / np.bincount(labels)
        assert stump.probabilities(vectors[mask])[0] == pytest.approx(
            weighted_counts / weighted_counts.sum()
        )


def test_blocks_respect_size_limit_and_preserve_all_rows(monkeypatch):
    monkeypatch.setattr(growing, "_BLOCK_VALUES", 8)
    binned_rows = [bytes([n, n + 1]) for n in range(11)]
    batch = pa.record_batch(
        {"key": range(11), "index": range(11), "ranges": binned_rows}
    )
    blocks = growing._blocks(make_growth(2, 16, [1.0], 1), [batch[:3], batch[3:]])
    rows_per_block = [[row.tobytes() for row in values] for *_, values in blocks]
    assert rows_per_block == [binned_rows[:4], binned_rows[4:8], binned_rows[8:]]


def test_trees_sample_rows_and_features_independently():
    context = make_growth(20, 2, [1.0], 7)
    keys = np.random.default_rng(0).integers(2**62, size=50_000)
    first_counts, second_counts = (context.draws(tree_id, keys) for tree_id in (0, 1))
    assert (first_counts.mean(), first_counts.var()) == pytest.approx((1, 1), abs=0.03)
    assert abs(np.corrcoef(first_counts, second_counts)[0, 1]) < 0.02
    candidates = context.candidates(0, 3, 4000)
    assert {len(set(node_candidates)) for node_candidates in candidates} == {7}
    assert np.bincount(candidates.ravel()) == pytest.approx([1400] * 20, rel=0.1)


@pytest.mark.parametrize("bins", [3, 64])
def test_each_node_selects_minimum_entropy_split(bins):
    context = make_growth(6, bins, [0.5, 1.0, 7.0], 4)
    rng = np.random.default_rng(1)
    counts = rng.multinomial(rng.integers(1, 9, (15, 1)), [1 / bins] * bins, (15, 4))
    partial_tree = growing._PartialTree(*np.zeros((3, 5), np.int32), np.arange(5))
    parents, features, split_bins, *_ = growing._split(
        context, 0, partial_tree, 2, np.arange(15), counts
    )
    assert parents.tolist() == list(range(5))
    for node, candidates in enumerate(context.candidates(0, 2, 5).tolist()):
        weighted_counts = (
            counts[3 * node : 3 * node + 3] * context.weights[:, None, None]
        )
        entropy_by_split = {
            (feature, split_bin): sum(
                entropy(child.sum(1))
                for child in np.hsplit(weighted_counts[:, i], [split_bin + 1])
            )
            for i, feature in enumerate(candidates)
            for split_bin in range(bins - 1)
        }
        assert entropy_by_split[features[node], split_bins[node]] == pytest.approx(
            min(entropy_by_split.values())
        )


def test_split_skips_logarithms_for_empty_bins(monkeypatch):
    input_sizes = []
    original_x_log_x = growing._x_log_x
    monkeypatch.setattr(
        growing, "_x_log_x", lambda x: input_sizes.append(x.size) or original_x_log_x(x)
    )
    counts = np.zeros((2, 1, 256), np.int64)
    counts[0, 0, 10] = counts[1, 0, 200] = 3
    root = growing._PartialTree(*np.zeros((4, 1), np.int32))
    splits = growing._split(
        make_growth(1, 256, [1.0, 1.0], 1), 0, root, 0, np.arange(2), counts
    )
    assert splits[2].tolist() == [10] and sum(input_sizes) < 30


@pytest.mark.parametrize("bins", [2, 3, 9, 300])
def test_leaves_count_all_bootstrap_samples_when_tasks_process_rows_in_batches(
    table, monkeypatch, bins
):
    monkeypatch.setattr(growing, "_HELD_BYTES", 256 * 1100)
    monkeypatch.setattr(growing, "_COUNTS_PER_TASK", 1)
    rng = np.random.default_rng(bins)
    keys = rng.integers(2**62, size=3000)
    vectors = rng.random((3000, 37))
    labels = (vectors[:, 36] + vectors[:, 15] > 0.7).astype(int)
    edges = np.tile(np.arange(1, bins) / bins, (37, 1))
    context = replace(
        make_growth(37, bins, [1.0, 1.0], 30), edges=edges, trees=3, max_depth=2
    )
    rows = list(zip(keys.tolist(), labels.tolist(), vectors.tolist()))
    train_df = table("key long, index int, features array<double>", rows)
    for tree_id, tree in enumerate(
        growing.grow_trees(train_df, len(keys), context, context.trees)
    ):
        assert tree.features[0] in (15, 36)
        leaf_probabilities, leaf_ids = np.unique(
            tree.votes(vectors), axis=0, return_inverse=True
        )
        class_counts = np.zeros(leaf_probabilities.shape)
        np.add.at(class_counts, (leaf_ids, labels), context.draws(tree_id, keys))
        assert leaf_probabilities == pytest.approx(
            class_counts / class_counts.sum(axis=1, keepdims=True)
        )


def test_three_bins_are_packed_into_two_bits():
    context = replace(make_growth(64, 3, [1.0], 1), edges=np.tile([0.5, 1.5], (64, 1)))
    batch = pa.record_batch(
        {"key": [7], "index": [0], "features": [[2.0, 0.0, 1.0, 2.0] * 16]}
    )
    (packed,) = growing._pack_rows(context, [batch])
    assert packed["ranges"].to_pylist() == [bytes([0b10_01_00_10] * 16)]


def test_split_evaluates_many_nodes_in_chunks(monkeypatch):
    context = make_growth(100, 3, [1.0, 2.0], 90)
    counts = np.random.default_rng(0).multinomial(9, [1 / 3] * 3, (1000, 90))
    partial_tree = growing._PartialTree(*np.zeros((3, 500), np.int32), np.arange(500))
    chunk_sizes, original_gains = [], growing._gains
    monkeypatch.setattr(
        growing,
        "_gains",
        lambda *args: chunk_sizes.append(args[-1].size) or original_gains(*args),
    )
    chunked_splits = growing._split(
        context, 0, partial_tree, 2, np.arange(1000), counts
    )
    assert max(chunk_sizes) < counts.size / 10
    monkeypatch.setattr(growing, "_CELLS_AT_ONCE", counts.size)
    unchunked_splits = growing._split(
        context, 0, partial_tree, 2, np.arange(1000), counts
    )
    assert all(map(np.array_equal, chunked_splits, unchunked_splits))


@pytest.mark.parametrize("bins", [3, 12])
def test_gains_reuse_per_label_entropy_terms_across_features(monkeypatch, bins):
    rng = np.random.default_rng(0)
    input_sizes = []
    original_x_log_x = growing._x_log_x
    counts = rng.multinomial(rng.integers(1, 40, (60, 1)), [1 / bins] * bins, (60, 90))
    gain_args = np.arange(60) // 20, rng.random(60), counts[:, 0].sum(axis=1), counts
    monkeypatch.setattr(
        growing, "_x_log_x", lambda x: input_sizes.append(x.size) or original_x_log_x(x)
    )
    gains = growing._gains(*gain_args)
    assert sum(input_sizes) < counts.size / 2
    monkeypatch.setattr(growing, "_DENSE_SHARE", 1)
    assert np.array_equal(growing._gains(*gain_args), gains)
