"""Apply a NumPy function to each row's media on the executors, using ``mapInArrow``."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from featurefuse.errors import UnreadableMediaError
from featurefuse.functions.columns import col_by_name
from featurefuse.runtime.shipping import ship_package
from featurefuse.sources.corpus import handle_decode_errors
from featurefuse.sources.tables import ERROR_COLUMN

FLOATS = pa.list_(pa.float32())
DOUBLES = pa.list_(pa.float64())

_BYTES_PER_BATCH = 2 * 1024 * 1024
_BYTES_PER_SCALAR = 16
# Exceptions that decoders raise on corrupt input. Anything else is a job error and fails the task.
_DECODE_ERRORS = (
    ValueError,
    LookupError,
    ArithmeticError,
    EOFError,
    OSError,
    RuntimeError,
    struct.error,
    zlib.error,
)


def map_rows(
    df: DataFrame,
    input_cols: Sequence[str],
    row_fn: Callable[..., Iterable[tuple]],
    output_types: Mapping[str, pa.DataType],
    drop_cols: Sequence[str],
) -> DataFrame:
    """Apply ``row_fn`` to each row's ``input_cols`` and emit one row per tuple that it yields.

    The result has the original columns except ``drop_cols``, followed by those in ``output_types``.
    Output is flushed in batches of a few megabytes, regardless of how much an input row expands.
    """
    passthrough_cols = [name for name in df.columns if name not in drop_cols]
    types = list(output_types.values())
    names = [*passthrough_cols, *output_types]

    def build_batch(batch: pa.RecordBatch, results: list[tuple]) -> pa.RecordBatch:
        row_indices, *columns = zip(*results)
        passthrough_arrays = [
            batch.column(name).take(np.array(row_indices)) for name in passthrough_cols
        ]
        return pa.RecordBatch.from_arrays(
            [*passthrough_arrays, *map(_to_arrow, columns, types)], names
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results, buffered_bytes = [], 0
            for row_index, values in enumerate(
                zip(*(_cells(batch.column(name)) for name in input_cols))
            ):
                for result in row_fn(*values):
                    results.append((row_index, *result))
                    buffered_bytes += sum(
                        getattr(value, "nbytes", _BYTES_PER_SCALAR) for value in result
                    )
                    if buffered_bytes >= _BYTES_PER_BATCH:
                        yield build_batch(batch, results)
                        results, buffered_bytes = [], 0
            if results:
                yield build_batch(batch, results)

    ship_package(df.sparkSession)
    schema = StructType(
        [
            *(df.schema[name] for name in passthrough_cols),
            *from_arrow_schema(pa.schema(output_types)),
        ]
    )
    return df.select(
        *map(col_by_name, dict.fromkeys([*passthrough_cols, *input_cols]))
    ).mapInArrow(process_batches, schema)


def map_files(
    files_df: DataFrame,
    decode: Callable[[bytes], Any],
    media_fn: Callable[[str, Any], Iterable[tuple]],
    output_types: Mapping[str, pa.DataType],
    strict: bool,
) -> DataFrame:
    """Decode and process each file's ``content`` in one step, to avoid transferring decoded media.

    A file that cannot be decoded produces one row with null outputs and an ``error``, or fails the
    job if ``strict`` is set.
    """

    def process_file(path: str, content: memoryview | None) -> Iterable[tuple]:
        try:
            if not content:
                raise UnreadableMediaError("no content")
            media = decode(bytes(content))
        except _DECODE_ERRORS as error:
            is_known_error = isinstance(error, UnreadableMediaError)
            reason = str(error) if is_known_error else f"damaged: {error!r}"
            return [(*[None] * len(output_types), reason)]
        return ((*result, None) for result in media_fn(path, media))

    input_cols = ["source_path", "content"]
    result_types = {**output_types, ERROR_COLUMN: pa.string()}
    return handle_decode_errors(
        map_rows(files_df, input_cols, process_file, result_types, ["content"]), strict
    )


def _cells(column: pa.Array) -> Iterator[Any]:
    """Yield a column's values. Binary and list values are views; null list elements become NaN."""
    if pa.types.is_binary(column.type):
        return (
            memoryview(cell.as_buffer()) if cell.is_valid else None for cell in column
        )
    if not pa.types.is_list(column.type):
        return (cell.as_py() for cell in column)
    values = column.values.to_numpy(zero_copy_only=False)
    offsets = column.offsets.to_pylist()
    return (values[start:end] for start, end in zip(offsets, offsets[1:]))


def _to_arrow(values: Sequence[Any], arrow_type: pa.DataType) -> pa.Array:
    if pa.types.is_binary(arrow_type):
        values = [None if value is None else value.tobytes() for value in values]
    if not pa.types.is_list(arrow_type):
        return pa.array(values, arrow_type)
    empty = np.empty(0, arrow_type.value_type.to_pandas_dtype())
    rows = [empty if value is None else value for value in values]
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, rows)], dtype=np.int32),
        np.concatenate(rows, dtype=empty.dtype),
        mask=pa.array([value is None for value in values]),
    )
