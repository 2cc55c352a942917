"""Tests that pruning split candidates in the JVM sends fewer counts to Python and yields the same splits."""

from dataclasses import replace

import numpy as np
import pytest

from featurefuse import jvm
from featurefuse.models import growing
from tests.test_growing import make_growth


@pytest.mark.parametrize("bins", [3, 8])
@pytest.mark.parametrize("is_tied", [False, True])
def test_python_evaluates_all_candidates_only_for_near_ties(
    table, monkeypatch, bins, is_tied
):
    rng = np.random.default_rng(bins)
    keys = rng.integers(2**62, size=2000)
    bin_indices = rng.integers(bins, size=(2000, 12))
    labels = (bin_indices[:, 5] > 0) * rng.integers(1, 3, len(keys))
    if is_tied:
        bin_indices[:, 9] = bins - 1 - bin_indices[:, 5]
    edges = np.tile(np.arange(bins - 1) + 0.5, (12, 1))
    context = replace(
        make_growth(12, bins, [0.3, 1.0, 7.0], 12), edges=edges, max_depth=1
    )
    captured_rows = []
    original_leading_counts = jvm.leading_counts

    def spy_leading_counts(*args):
        counts_df = original_leading_counts(*args)
        captured_rows.extend(counts_df.toArrow().to_pylist())
        return counts_df

    monkeypatch.setattr(jvm, "leading_counts", spy_leading_counts)
    rows = list(zip(keys.tolist(), labels.tolist(), bin_indices.astype(float).tolist()))
    train_df = table("key long, index int, features array<double>", rows)
    trees = growing.grow_trees(train_df, len(keys), context, context.trees)

    assert sorted(row["tree"] for row in captured_rows) == list(range(context.trees))
    root = growing._PartialTree(*np.zeros((4, 1), np.int32))
    for row in captured_rows:
        tree_id = row["tree"]
        counts = np.zeros((3, 12, bins), np.int64)
        histogram_indices = (
            labels[:, None],
            np.arange(12),
            bin_indices[:, context.candidates(tree_id, 0, 1)[0]],
        )
        np.add.at(counts, histogram_indices, context.draws(tree_id, keys)[:, None])
        _, (feature,), (split_bin,), *_ = growing._split(
            context, tree_id, root, 0, np.arange(3), counts
        )
        assert (trees[tree_id].features[0], trees[tree_id].thresholds[0]) == (
            feature,
            split_bin + 0.5,
        )
        assert len(row["counts"]) == counts[:, 0].nbytes
        assert (np.frombuffer(row["leaders"], np.int64) < 0).tolist() == [is_tied]
