"""Tests for top-k search over sorted lists against brute-force scoring of all pairs."""

import math

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from featurefuse.llm import queries, search
from featurefuse.llm.vectors import quantize
from tests.comparison import assert_rows_equal

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(vectors, query_vectors, k, exclude_self=True):
    for query_id, query in query_vectors:
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id or not exclude_self
        ]
        for rank, (score, vec_id) in enumerate(sorted(scored)[:k], 1):
            yield query_id, rank, vec_id, -score


@pytest.mark.parametrize(
    "largest", [1, 100, 2**29], ids=["ties", "usual", "beyond doubles"]
)
def test_sharded_search_matches_brute_force(table, largest):
    matrix = np.random.default_rng(0).integers(-largest, largest + 1, (400, 6))
    matrix[::3] = matrix[0]
    vectors = list(enumerate(matrix.tolist(), -20))
    result_df = search.top_k_search(
        table(VECTOR_SCHEMA, vectors),
        table(VECTOR_SCHEMA, vectors[::7]),
        shard_rows=90,
        block_rows=20,
    )
    assert_rows_equal(result_df, brute_force_top_k(vectors, vectors[::7], 5))


def test_scan_stops_early_when_no_unseen_row_can_reach_top_k():
    matrix = np.random.default_rng(1).integers(-5, 6, (1000, 8)).astype(float)
    matrix[[17, 400]], matrix[[3, 999]] = 100, -100
    top_rows, n_read = search.SortedLists(matrix).best_rows(
        np.array([[1.0] * 8, [-1.0] * 8]), 2
    )
    assert top_rows.tolist() == [[17, 400], [3, 999]]
    assert n_read.max() <= 500


@pytest.mark.parametrize("exclude_self", [True, False])
def test_handles_edge_case_vectors(table, exclude_self):
    valid_rows = [(1, [2, 3]), (2, [4]), (3, []), (4, [0, 0, 9])]
    ignored_rows = [(1, [2, 3]), (None, [9, 9]), (5, None), (6, [1, None])]
    conflicting_cols = dict.fromkeys(
        ["score", "shard", "block", "query_id"], F.lit("mine")
    )
    vectors_df = table(VECTOR_SCHEMA, valid_rows + ignored_rows).withColumns(
        conflicting_cols
    )
    result_df = search.top_k_search(vectors_df, vectors_df, exclude_self=exclude_self)
    assert_rows_equal(
        result_df, brute_force_top_k(valid_rows, valid_rows, 5, exclude_self)
    )


def test_query_includes_vectors_of_any_norm(spark, table, tmp_path):
    rows = [(0, [1.0, 0.0]), (1, [1e7, 0.0]), (2, [0.5, 0.0]), (50, [0.0, 1e7])]
    embeddings_df = table("vec_id long, embedding array<float>", rows)
    embeddings_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    quantized = [(vec_id, [int(256 * x) for x in vector]) for vec_id, vector in rows]
    assert_rows_equal(
        queries.nearest_neighbors(spark, str(tmp_path)),
        brute_force_top_k(quantized, quantized[::3], 5),
    )


def test_long_overflow_raises_only_for_returned_values(table):
    vectors = [(0, [2**40, 0]), (1, [3, 0]), (2, [-(2**40), 0])]
    inputs = table(VECTOR_SCHEMA, vectors), table(VECTOR_SCHEMA, vectors[:1])
    assert_rows_equal(
        search.top_k_search(*inputs, k=1, shard_rows=1), [(0, 1, 1, 3 * 2**40)]
    )
    with pytest.raises(PySparkException, match="score of 2 for 0 does not fit"):
        search.top_k_search(*inputs, k=2).collect()
    with pytest.raises(PySparkException, match="does not fit a long"):
        inputs[0].select(quantize(F.col("vector"), 2**30)).collect()


def test_empty_vectors_or_queries_return_no_rows(table):
    single_df = table(VECTOR_SCHEMA, [(1, [1])])
    empty_df = table(VECTOR_SCHEMA, [])
    assert all(
        search.top_k_search(*inputs).isEmpty()
        for inputs in [(single_df, empty_df), (empty_df, single_df)]
    )


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(table):
    df = table(
        "embedding array<float>", [([0.5, -0.001, math.nan, -math.inf, None],), (None,)]
    )
    quantized_df = df.select(quantize(F.col("embedding"), 256))
    assert_rows_equal(quantized_df, [([128, -1, None, None, None],), (None,)])
