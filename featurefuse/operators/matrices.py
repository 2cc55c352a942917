"""Vectorized NumPy operations on Arrow batches of the ``features`` column, run in Spark tasks."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import BinaryType, StructType

from featurefuse import jvm
from featurefuse.functions.columns import col_by_name
from featurefuse.runtime.session import set_default_conf
from featurefuse.runtime.shipping import ship_package

_VALUES_PER_BATCH = 2**21
_BATCH_BYTES = 4 * 1024 * 1024


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size for wide rows, since the JVM and Python both hold batch copies."""
    set_default_conf(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(_BATCH_BYTES)
    )


def iter_matrices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Split batches into chunks of bounded size, yielding each with its ``features`` matrix."""
    for batch in filter(len, batches):
        matrix = as_matrix(batch["features"])
        chunk_size = math.ceil(_VALUES_PER_BATCH / max(1, matrix.shape[1]))
        for start in range(0, len(batch), chunk_size):
            yield batch[start : start + chunk_size], matrix[start : start + chunk_size]


def iter_sparse_matrices(
    batches: Iterable[pa.RecordBatch], feature_indices: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Like :func:`iter_matrices` for sparse vectors, with a column per ascending feature index."""
    chunk_size = math.ceil(_VALUES_PER_BATCH / len(feature_indices))
    index_lookup = pa.array(feature_indices, pa.int32())
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            chunk = batch[start : start + chunk_size]
            indices, values = (
                chunk["features"].field(name) for name in ("indices", "values")
            )
            col_indices = (
                pc.index_in(indices.flatten(), index_lookup).fill_null(-1).to_numpy()
            )
            row_indices = np.arange(len(chunk)).repeat(indices.value_lengths())
            is_selected = col_indices >= 0
            matrix = np.zeros((len(chunk), len(feature_indices)))
            matrix[row_indices[is_selected], col_indices[is_selected]] = np.asarray(
                values.flatten()
            )[is_selected]
            yield chunk, matrix


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """View one or more lists of equal length as the rows of a matrix.

    Vectors may also be *packed* as raw float32 bytes, which the JVM copies in bulk instead of
    converting element by element.
    """
    if vectors.type in (pa.binary(), pa.large_binary()):
        combined = (
            vectors.combine_chunks()
            if isinstance(vectors, pa.ChunkedArray)
            else vectors
        )
        _, offsets_buffer, data_buffer = combined.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int32 if combined.type == pa.binary() else np.int64
        )
        start, stop = offsets[
            [combined.offset, combined.offset + len(combined)]
        ].tolist()
        return np.frombuffer(data_buffer[start:stop], np.float32).reshape(
            len(combined), -1
        )
    return np.asarray(pc.list_flatten(vectors)).reshape(len(vectors), -1)


def is_packed(df: DataFrame) -> bool:
    """Return whether the DataFrame has a ``features`` column packed as raw float bytes."""
    return "features" in df.columns and isinstance(
        df.schema["features"].dataType, BinaryType
    )


def row_hash(df: DataFrame) -> Column:
    """Hash all columns of a row.

    Packed and unpacked ``features`` give the same hash if only string columns follow them.
    """
    columns = [col_by_name(name) for name in df.columns]
    if not is_packed(df):
        return F.xxhash64(*columns)
    features_index = df.columns.index("features")
    remaining_cols = columns[features_index], *(
        column.cast("string") for column in columns[features_index + 1 :]
    )
    prefix_hash = F.xxhash64(F.lit(None), *columns[:features_index])
    return reduce(
        partial(jvm.update_hash, df.sparkSession), remaining_cols, prefix_hash
    )


def map_matrices(
    df: DataFrame,
    func: Callable[[np.ndarray], Sequence[np.ndarray]],
    outputs: Mapping[str, pa.DataType],
    drop: Sequence[str] = ("features",),
) -> DataFrame:
    """Replace the ``drop`` columns with ``outputs``. ``func`` returns one array per output."""
    passthrough_cols = [name for name in df.columns if name not in drop]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk, matrix in iter_matrices(batches):
            output_arrays = map(_to_arrow, func(matrix), outputs.values())
            yield pa.record_batch(
                [*chunk.select(passthrough_cols).columns, *output_arrays],
                [*passthrough_cols, *outputs],
            )

    ship_package(df.sparkSession)
    fields = [
        *(df.schema[name] for name in passthrough_cols),
        *from_arrow_schema(pa.schema(outputs)),
    ]
    return df.mapInArrow(process_partition, StructType(fields))


def sum_over_rows(
    df: DataFrame, func: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum the matrices that ``func`` returns for each chunk of a non-empty DataFrame.

    Each task emits one partial sum, and these are reduced in parallel by matrix row. Only the
    total is collected to the driver.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(func(matrix) for _, matrix in iter_matrices(batches))
        if np.ndim(total):
            values = _to_arrow(total, pa.list_(pa.float64()))
            yield pa.record_batch({"row": np.arange(len(total)), "values": values})

    ship_package(df.sparkSession)
    partial_sums = df.select("features").mapInArrow(
        sum_partition, "row long, values array<double>"
    )
    totals = partial_sums.groupBy("row").agg(
        vector_statistic(Summarizer.sum, "values").alias("values")
    )
    return as_matrix(totals.toArrow().sort_by("row")["values"])


def vector_statistic(statistic: Callable[[Column], Column], name: str) -> Column:
    """Aggregate an array column element-wise with an MLlib ``Summarizer`` function."""
    return vector_to_array(statistic(array_to_vector(F.col(name))))


def _to_arrow(values: np.ndarray, arrow_type: pa.DataType) -> pa.Array:
    if values.ndim == 1:
        return pa.array(values, arrow_type)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(
        offsets, pa.array(values.ravel(), arrow_type.value_type)
    )
