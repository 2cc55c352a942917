"""Helpers for quantizing embeddings to integer vectors and stacking them into matrices."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurefuse.llm.tables import deduplicate_by_key


def quantize(embedding: Column, scale: int) -> Column:
    """Quantize each component x to floor(scale * x). Non-finite components become null.

    A finite value that overflows a long fails the job, since Spark would silently clamp it.
    """

    def quantize_component(x: Column) -> Column:
        overflow_error = F.raise_error(
            F.format_string(f"{scale} times %s does not fit a long", x)
        )
        in_range = F.abs(scale * x) < 2.0**63
        return F.when(in_range, F.floor(scale * x)).when(
            F.abs(x) < math.inf, overflow_error
        )

    return F.transform(embedding.cast("array<double>"), quantize_component)


def filter_complete_vectors(df: DataFrame) -> DataFrame:
    """Deduplicate by ``vec_id``, then drop rows whose ``vector`` is null or contains a null."""
    deduped_df = deduplicate_by_key(df, "vec_id").withColumn(
        "vector", F.col("vector").cast("array<long>")
    )
    return deduped_df.filter(F.forall("vector", F.isnotnull))


def pad_vectors(vectors: pa.ListArray, width: int = 1) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded to the longest vector or ``width`` if greater."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(width, lengths.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
