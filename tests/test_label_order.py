"""Tests that rows are co-located by label, so few tasks emit counts for each label."""

from contextlib import contextmanager

import numpy as np

from featurefuse import jvm
from featurefuse.models.forest import Forest, ForestSettings
from tests.test_forest import SCHEMA, make_blobs


def test_each_label_is_counted_by_one_task_regardless_of_input_partitioning(
    table, no_coalescing, monkeypatch
):
    emitted_pairs = []
    original_range_counts = jvm.range_counts

    @contextmanager
    def spy_range_counts(*args):
        with original_range_counts(*args) as counts_df:
            emitted_pairs.extend(
                np.frombuffer(row.pairs, np.int64) for row in counts_df.collect()
            )
            yield counts_df

    monkeypatch.setattr(jvm, "range_counts", spy_range_counts)
    shuffled_df = table(SCHEMA, make_blobs(600, 0)).repartition(4)
    Forest.fit(shuffled_df, 4, ForestSettings(trees=1, max_depth=1, partitions=4))
    assert sorted(np.concatenate(emitted_pairs)) == [0, 1, 2]
