"""Exact near-duplicate detection for embeddings, using tiled int8 products with error bounds.

Exact duplicates are removed before comparison. The remaining vectors of each label are
hash-partitioned into blocks, and each pair of blocks is compared in one tile. A tile outputs a link
count and a group per vector rather than the matching pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurefuse.functions.columns import col_by_name
from featurefuse.llm.components import connected_components, merge_groups
from featurefuse.llm.tables import deduplicate_by_key, checkpoint_tables
from featurefuse.llm.tiles import all_block_ids, assign_block, replicate_to_tiles
from featurefuse.operators.joins import balanced_join
from featurefuse.runtime.scratch import materialize, materialize_small
from featurefuse.runtime.shipping import ship_package

BLOCK_ROWS = 4096

_BATCH_ROWS = 128
_QUANTIZATION_LEVELS = 127
# Much larger than any floating-point error in computing the bound itself.
_TOLERANCE = 1e-9


class QuantizedVectors(NamedTuple):
    """Unit vectors approximated as ``scales`` times int8 ``codes``, with L2 residual ``errors``."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray


def find_near_duplicate_vectors(
    vectors_df: DataFrame,
    threshold: float = 0.98,
    within: str | None = "label",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Link ``embedding`` vectors whose float64 cosine similarity is at least ``threshold``.

    Vectors are compared only if they have the same dimension and the same non-null value in the
    ``within`` column. If ``within`` is ``None``, all vectors of the same dimension are compared.
    Vectors that are null, empty or zero, or that contain a null or non-finite element, are never
    linked. Exact duplicates are always linked.

    Returns one row per id: ``vec_id``, ``n_links`` (the number of direct neighbors),
    ``component_id`` (the smallest id in the connected component) and ``kept``.

    Rows with a null id are dropped, duplicate ids count once, other columns are ignored, and empty
    input produces empty output.
    """
    embedding = F.col("embedding")
    label = col_by_name(within) if within else F.lit(0)
    scope = F.struct(label.alias("label"), F.size(embedding).alias("width"))
    is_finite = F.forall(embedding, lambda x: F.abs(x) < math.inf)
    is_valid = label.isNotNull() & is_finite & F.exists(embedding, lambda x: x != 0)
    digest = F.array(*(F.xxhash64(F.lit(seed), scope, embedding) for seed in range(2)))
    hashed_df = deduplicate_by_key(vectors_df, "vec_id").select(
        "vec_id",
        scope.alias("scope"),
        embedding,
        F.when(is_valid, digest).alias("digest"),
    )
    with checkpoint_tables(vectors_df.sparkSession) as checkpoint:
        distinct_df = checkpoint(_drop_exact_duplicates(hashed_df))
        matches_df = checkpoint(_compare_blocks(distinct_df, threshold, block_rows))
        roots_df = connected_components(
            matches_df.select("vec_id", "group"), checkpoint
        ).toDF("vec_id", "root")
        link_counts_df = matches_df.groupBy("vec_id").agg(
            F.sum("n_links").alias("n_links")
        )
        joined_df = distinct_df.join(link_counts_df, "vec_id", "left").join(
            roots_df, "vec_id", "left"
        )
        components_df = joined_df.select(
            "digest",
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("root", "vec_id").alias("root"),
        )
        component_id = F.coalesce("root", "vec_id")
        result_df = hashed_df.join(components_df, "digest", "left").select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            (component_id == F.col("vec_id")).alias("kept"),
        )
        return materialize(result_df, "vector-groups")


def quantize(unit_vectors: np.ndarray) -> QuantizedVectors:
    """Quantize unit vectors to int8 with a per-vector scale."""
    scales = np.abs(unit_vectors).max(axis=1) / _QUANTIZATION_LEVELS
    codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
    return QuantizedVectors(
        codes, scales, np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1)
    )


def cosine_upper_bounds(left: QuantizedVectors, right: QuantizedVectors) -> np.ndarray:
    """Return an upper bound on the cosine similarity of each (left, right) pair.

    For unit vectors a and b with quantization errors e and f, a.b - (a - e).(b - f) equals
    a.f + e.b - e.f, which is at most |e| + |f| + |e||f| by the Cauchy-Schwarz inequality.
    """
    # Sums of int8 products are exact in floating point as long as they fit in the mantissa.
    dtype = (
        np.float32
        if left.codes.shape[1] * _QUANTIZATION_LEVELS**2 < 2**24
        else np.float64
    )
    products = left.codes.astype(dtype) @ right.codes.astype(dtype).T
    margins = np.outer(1 + left.errors, 1 + right.errors) - (1 - _TOLERANCE)
    return products * np.outer(left.scales, right.scales) + margins


def _drop_exact_duplicates(hashed_df: DataFrame) -> DataFrame:
    return (
        hashed_df.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("vec_id"),
            F.count("*").alias("copies"),
            F.first("scope").alias("scope"),
            F.first("embedding").alias("embedding"),
        )
    )


def _compare_blocks(
    distinct_df: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """Return each vector's link count and local group for every tile in which it has links."""
    block_counts_df = distinct_df.groupBy("scope").agg(
        F.ceil(F.count("*") / block_rows).alias("blocks")
    )
    joined_df = balanced_join(
        distinct_df.drop("digest"), materialize_small(block_counts_df), "scope"
    )
    n_blocks = F.col("blocks")
    tiled_df = replicate_to_tiles(
        joined_df, "scope", assign_block("vec_id", n_blocks), all_block_ids(n_blocks)
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        ids = tile["vec_id"].to_numpy()
        copies = tile["copies"].to_numpy()
        groups = ids.copy()
        n_links = np.zeros(len(ids), np.int64)
        for row, neighbors in _iter_similar_pairs(tile, threshold):
            n_links[row] += copies[neighbors].sum()
            n_links[neighbors] += copies[row]
            merge_groups(groups, row, neighbors)
        return pa.table({"vec_id": ids, "n_links": n_links, "group": groups}).filter(
            n_links > 0
        )

    ship_package(distinct_df.sparkSession)
    return tiled_df.groupBy("tile").applyInArrow(
        compare_tile, "vec_id long, n_links long, group long"
    )


def _iter_similar_pairs(
    tile: pa.Table, threshold: float
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the tile's left rows with their matching right rows, emitting each pair once."""
    matrix = tile["embedding"].combine_chunks().flatten().to_numpy().astype(float)
    matrix = matrix.reshape(tile.num_rows, -1)
    # Scaling by a power of two preserves cosines and avoids overflow and underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    norms = np.linalg.norm(matrix, axis=1)
    unit_vectors = matrix / norms[:, None]
    left, right = (np.flatnonzero(tile[side].to_numpy()) for side in ("left", "right"))
    quantized_right = quantize(unit_vectors[right])
    is_diagonal = np.array_equal(left, right)
    for start in range(0, len(left), _BATCH_ROWS):
        batch = left[start : start + _BATCH_ROWS]
        is_candidate = (
            cosine_upper_bounds(quantize(unit_vectors[batch]), quantized_right)
            >= threshold
        )
        if is_diagonal:
            is_candidate &= batch[:, None] < right
        for i in np.flatnonzero(is_candidate.any(axis=1)):
            row, candidates = batch[i], right[is_candidate[i]]
            cosines = (
                matrix[candidates] @ matrix[row] / (norms[candidates] * norms[row])
            )
            yield row, candidates[cosines >= threshold]
