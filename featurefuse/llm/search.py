"""Exact top-k inner-product search using the NRA algorithm (Fagin, Lotem and Naor, 2001).

Vectors are hash-partitioned into shards and queries into blocks, and each (shard, block) pair is
processed in one task. Within a task, each dimension is a sorted list that is scanned sequentially,
with no random access. Neither side is broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from featurefuse.llm.tiles import all_block_ids, assign_block
from featurefuse.llm.vectors import filter_complete_vectors, pad_vectors
from featurefuse.runtime.shipping import ship_package

SHARD_ROWS = 8192
BLOCK_ROWS = 8192

_QUERY_BATCH_SIZE = 128
# A score outside the range of a long is stored as 0, with overflow set to 1 (above) or -1 (below).
_HITS_SCHEMA = pa.schema(
    dict.fromkeys(["query_id", "vec_id", "score", "overflow"], pa.int64())
)


def top_k_search(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    k: int = 5,
    exclude_self: bool = True,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the top ``k`` matches per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and one integer array ``vector`` per id. The score is the inner
    product, with the shorter vector zero-padded. Ties are broken by the smaller id, and all rows
    are returned if there are fewer than ``k``. With ``exclude_self``, a query never matches its own
    id. Vectors that are null or contain a null are skipped. Scores are exact at any magnitude, and
    the job fails only if a score in the result overflows a long.

    Rows with a null id are dropped, duplicate ids count once, other columns are ignored, and empty
    input produces empty output.
    """
    vectors_df = filter_complete_vectors(vectors_df).select("vec_id", "vector")
    queries_df = filter_complete_vectors(queries_df).selectExpr(
        "vec_id AS query_id", "vector AS query"
    )
    n_shards = F.lit(max(1, math.ceil(vectors_df.count() / shard_rows)))
    n_blocks = F.lit(max(1, math.ceil(queries_df.count() / block_rows)))
    sharded_df = vectors_df.withColumn("shard", assign_block("vec_id", n_shards))
    blocked_df = queries_df.withColumn("block", assign_block("query_id", n_blocks))
    left = sharded_df.withColumn("block", F.explode(all_block_ids(n_blocks))).groupBy(
        "shard", "block"
    )
    right = blocked_df.withColumn("shard", F.explode(all_block_ids(n_shards))).groupBy(
        "shard", "block"
    )

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _search_shard(shard, block, k + exclude_self), _HITS_SCHEMA
        )

    ship_package(vectors_df.sparkSession)
    hits_df = left.cogroup(right).applyInArrow(search, from_arrow_schema(_HITS_SCHEMA))
    if exclude_self:
        hits_df = hits_df.where("query_id != vec_id")
    window = Window.partitionBy("query_id").orderBy(
        F.desc("overflow"), F.desc("score"), "vec_id"
    )
    top_k_df = hits_df.withColumn("rank", F.row_number().over(window)).where(
        F.col("rank") <= k
    )
    message = F.format_string(
        "The score of %d for %d does not fit a long", "vec_id", "query_id"
    )
    score = F.when(F.col("overflow") == 0, F.col("score")).otherwise(
        F.raise_error(message)
    )
    return top_k_df.select("query_id", "rank", "vec_id", score.alias("score"))


class SortedLists:
    """Per-dimension index of a matrix: each column's values, ascending, with their row indices."""

    def __init__(self, matrix: np.ndarray) -> None:
        self._owners = matrix.argsort(axis=0)
        self._values = np.take_along_axis(matrix, self._owners, axis=0)

    def best_rows(self, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` rows, unordered, and the number of entries read per list.

        Weights can be positive or negative, so the lists are scanned inwards from both ends. Any
        unread value lies between the last two values read, which gives a lower and an upper bound
        on each row's score. A query terminates once only ``k`` rows have an upper bound at or above
        its ``k``-th highest lower bound.
        """
        n_rows, n_lists = self._values.shape
        top_k = np.empty((len(weights), k), np.int64)
        n_read = np.empty(len(weights), np.int64)
        known = np.zeros_like(self._values)
        unread = np.ones_like(self._values)
        queries = np.arange(len(weights))
        rows = np.arange(n_rows)
        depth = 0
        while len(queries):
            next_depth = depth + math.ceil((n_rows - 2 * depth) / 4)
            for chunk in (
                slice(depth, next_depth),
                slice(n_rows - next_depth, n_rows - depth),
            ):
                cells = self._owners[chunk], np.arange(n_lists)
                known[cells], unread[cells] = self._values[chunk], 0
            depth = next_depth
            # Scale scores by the row count so that the row index can act as a tiebreaker.
            scaled = weights[queries] * n_rows
            bounds = (
                scaled * self._values[depth - 1],
                scaled * self._values[n_rows - depth],
            )
            partial = scaled @ known[rows].T - rows
            missing = unread[rows].T
            lower = partial + np.minimum(*bounds) @ missing
            upper = partial + np.maximum(*bounds) @ missing
            candidates = upper >= np.partition(lower, -k, axis=1)[:, [-k]]
            done = candidates.sum(axis=1) == k
            top_k[queries[done]] = rows[candidates[done].nonzero()[1]].reshape(-1, k)
            n_read[queries[done]] = min(n_rows, 2 * depth)
            queries = queries[~done]
            rows = rows[candidates[~done].any(axis=0)]
        return top_k, n_read


def _search_shard(shard: pa.Table, block: pa.Table, k: int) -> Iterator[pa.RecordBatch]:
    if not shard.num_rows or not block.num_rows:
        return
    shard, k = shard.sort_by("vec_id"), min(k, shard.num_rows)
    matrix, weights = _to_exact_matrices(shard["vector"], block["query"])
    sorted_lists = SortedLists(matrix)
    vec_ids = shard["vec_id"].to_numpy()
    query_ids = block["query_id"].to_numpy()
    for start in range(0, len(weights), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        top_k, _ = sorted_lists.best_rows(weights[batch], k)
        scores = (matrix[top_k] * weights[batch, None]).sum(axis=2).ravel()
        overflow = (scores >= 2**63).astype(np.int64) - (scores < -(2**63))
        int64_scores = np.where(overflow, 0, scores).astype(np.int64)
        columns = [
            query_ids[batch].repeat(k),
            vec_ids[top_k].ravel(),
            int64_scores,
            overflow,
        ]
        yield pa.record_batch(columns, schema=_HITS_SCHEMA)


def _to_exact_matrices(
    vectors: pa.ChunkedArray, queries: pa.ChunkedArray
) -> list[np.ndarray]:
    """Convert both inputs to matrices: doubles if all score bounds stay exact, else Python ints."""
    matrix = pad_vectors(vectors.combine_chunks())
    weights = pad_vectors(queries.combine_chunks())
    n_dims = min(matrix.shape[1], weights.shape[1])
    magnitudes = (
        max(int(array.max()), -int(array.min())) for array in (matrix, weights)
    )
    dtype = float if math.prod(magnitudes) * n_dims * len(matrix) < 2**52 else object
    return [array[:, :n_dims].astype(dtype) for array in (matrix, weights)]
