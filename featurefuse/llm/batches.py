"""Run NumPy and tokenizer code inside Spark tasks, on size-bounded Arrow batches."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from featurefuse.runtime.shipping import ship_package

SLICE_BYTES = 2 * 1024 * 1024

_BYTES_PER_SCALAR = 32


def split_batches[Rows: (pa.Array, pa.RecordBatch)](
    batches: Iterable[Rows], max_bytes: int = SLICE_BYTES
) -> Iterator[Rows]:
    """Recursively halve batches until each slice fits in ``max_bytes`` or is a single row."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > max_bytes:
            yield from split_batches(
                [batch[: len(batch) // 2], batch[len(batch) // 2 :]], max_bytes
            )
        elif len(batch):
            yield batch


def with_arrow_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    func: Callable[..., Sequence[Any]],
    schema: str,
) -> DataFrame:
    """Add or replace the columns in ``schema``. Only ``inputs`` are sent to the Python workers.

    ``func`` takes one Arrow array per input and returns one sequence of values per output column.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in split_batches(batches):
            yield _to_record_batch(
                func(*batch.flatten()), arrow_schema
            ).to_struct_array()

    ship_package(df.sparkSession)
    # Mark as nondeterministic so the optimizer does not re-evaluate the UDF in a filter on its result.
    udf = F.arrow_udf(process_batches, spark_schema).asNondeterministic()
    temp_col = "_computed" + "_" * max(map(len, df.columns))
    input_struct = F.struct(
        *(column.alias(f"input{i}") for i, column in enumerate(inputs))
    )
    result_df = df.withColumn(temp_col, udf(input_struct))
    return result_df.withColumns(
        {name: F.col(temp_col)[name] for name in spark_schema.names}
    ).drop(temp_col)


def map_slices(
    df: DataFrame,
    func: Callable[..., Sequence[Any]],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map each batch slice to new columns by calling ``func`` with one Arrow array per column."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, max_bytes):
            yield _to_record_batch(func(*batch.columns), arrow_schema)

    ship_package(df.sparkSession)
    return df.mapInArrow(process_batches, spark_schema)


def map_partitions(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``func`` as tuples, with array values as NumPy arrays."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in split_batches(batches)
            for row in zip(*map(_cells, batch.columns))
        )
        for results in batch_rows(func(rows)):
            yield _to_record_batch(list(zip(*results)), arrow_schema)

    ship_package(df.sparkSession)
    return df.mapInArrow(process_batches, spark_schema)


def map_groups(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Group by the first column, and call ``func`` with each group's key and remaining columns.

    The caller must bound the group size. For many small groups, this is much cheaper than
    ``applyInArrow``.
    """

    def process_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, group in itertools.groupby(rows, itemgetter(0)):
            _, *columns = zip(*group)
            yield from func(key, *columns)

    key_col = df.columns[0]
    return map_partitions(
        df.repartition(key_col).sortWithinPartitions(key_col), process_partition, schema
    )


def batch_rows(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Group a stream of rows into batches of approximately ``SLICE_BYTES``."""
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += sum(map(_estimate_bytes, row))
        if batch_bytes >= SLICE_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def compute_offsets(parts: Sequence[Any]) -> np.ndarray:
    """Return the start offset of each part when concatenated, followed by the total length."""
    return np.cumsum([0, *map(len, parts)])


def _cells(column: pa.Array) -> list:
    return column.to_numpy(zero_copy_only=False).tolist()


def _estimate_bytes(value: Any) -> int:
    return (
        len(value)
        if isinstance(value, bytes)
        else getattr(value, "nbytes", _BYTES_PER_SCALAR)
    )


def _to_record_batch(columns: Sequence[Any], schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
