"""Tests that binary-packed and array face vectors produce identical models."""

from dataclasses import asdict

import numpy as np

from featurefuse.models.forest import Forest, ForestSettings
from featurefuse.operators.matrices import row_hash
from featurefuse.queries.files import load_corpora


def make_tables_in_both_layouts(table, vectors):
    schema = "id int, label string, features {}, split string"
    encoders = {"array<float>": np.ndarray.tolist, "binary": np.ndarray.tobytes}
    indexed_vectors = list(enumerate(np.float32(vectors)))
    return [
        table(
            schema.format(data_type),
            [(i, str(x[0] > 0), encode(x), "train") for i, x in indexed_vectors],
        )
        for data_type, encode in encoders.items()
    ]


def test_packing_preserves_row_hash(table):
    dfs = make_tables_in_both_layouts(
        table, [[-0.0, 0.0], [np.nan, -np.inf], [1.5, 1e-40]]
    )
    array_hashes, packed_hashes = (
        sorted(map(tuple, df.select(row_hash(df)).collect())) for df in dfs
    )
    assert array_hashes == packed_hashes


def test_packed_and_array_vectors_produce_identical_trees(table):
    dfs = make_tables_in_both_layouts(
        table, np.random.default_rng(0).normal(size=(300, 20))
    )
    settings = ForestSettings(trees=5, max_depth=2, max_bins=3, edge_rows=100)
    np.testing.assert_equal(
        *(asdict(Forest.fit(df, 20, settings).groves[0]) for df in dfs)
    )
