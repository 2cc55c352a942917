"""Tests for embedding deduplication against double-precision cosine similarity."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from featurefuse.llm.similar_vectors import (
    cosine_upper_bounds,
    find_near_duplicate_vectors,
    quantize,
)
from tests.comparison import assert_rows_equal
from tests.llm.samples import reference_connected_components

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@pytest.mark.parametrize("width", [2, 64, 2000])
def test_cosine_upper_bound_is_valid_and_tight(width):
    vectors = normalize_rows(np.random.default_rng(width).standard_normal((300, width)))
    slack = (
        cosine_upper_bounds(quantize(vectors), quantize(vectors)) - vectors @ vectors.T
    )
    assert 0 <= slack.min() and slack.max() < 0.03


def test_tiling_skewed_label_finds_all_pairs_near_threshold(table, no_broadcast):
    rng = np.random.default_rng(0)
    centroids = normalize_rows(rng.standard_normal((12, 16)))
    matrix = centroids[rng.integers(12, size=500)] + 0.055 * rng.standard_normal(
        (500, 16)
    )
    matrix[::5] = matrix[0]
    labels = rng.choice(3, 500, p=[0.8, 0.1, 0.1])
    adjacency = (normalize_rows(matrix) @ normalize_rows(matrix).T >= 0.98) & (
        labels[:, None] == labels
    )
    roots = reference_connected_components(range(500), np.argwhere(adjacency).tolist())
    assert 50 < len(set(roots.values())) < 350

    vectors_df = table(
        VECTOR_SCHEMA, list(zip(range(500), matrix.tolist(), labels.tolist()))
    )
    expected = [
        (k, int(adjacency[k].sum()) - 1, root, root == k) for k, root in roots.items()
    ]
    assert_rows_equal(find_near_duplicate_vectors(vectors_df, block_rows=70), expected)


def test_invalid_vectors_have_no_matches(table):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [(12, [3.0, 4.0], None), (13, [3.0, 4.0], None), (14, [3.0, 4.0, 0.0], 1)]
    rows += [(20, [3.0, 4.0], 1), (20, [3.0, 4.0], 1), (21, [3e200, 4e200], 1)]
    rows += [(None, [3.0, 4.0], 1)]
    conflicting_cols = dict.fromkeys(
        ["digest", "scope", "n_links", "kept"], F.lit("mine")
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in range(15)]
    result_df = find_near_duplicate_vectors(
        table(VECTOR_SCHEMA, rows).withColumns(conflicting_cols)
    )
    assert_rows_equal(result_df, [*singletons, (20, 1, 20, True), (21, 1, 20, False)])


def test_compares_all_vectors_without_blocking_key(table):
    vectors_df = table(
        VECTOR_SCHEMA, [(1, [1.0, 0.0], 1), (2, [4.0, 3.0], None), (3, [0.0, 1.0], 2)]
    )
    result_df = find_near_duplicate_vectors(vectors_df, threshold=0.8, within=None)
    assert_rows_equal(result_df, [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)])


def test_empty_input_returns_no_rows(table):
    assert find_near_duplicate_vectors(table(VECTOR_SCHEMA, [])).isEmpty()
