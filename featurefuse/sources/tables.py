"""Parquet table I/O: batch reads, streaming reads and writes with a rejects side output."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

from featurefuse import jvm
from featurefuse.errors import StorageError
from featurefuse.runtime import files
from featurefuse.runtime.session import set_default_conf
from featurefuse.sources import schemas

ERROR_COLUMN = "error"
STREAM_BATCH_BYTES = 256 * 1024**3

# Partition column that separates accepted from rejected rows in a table that stores both.
_STATUS_PARTITION_COLUMN = "triage"
_NON_TABLE_ENTRY_PATTERN = (
    rf"(?!(part-.*|{_STATUS_PARTITION_COLUMN}=.*|_SUCCESS|_temporary|\..*\.crc)\z).*"
)
# Rows with media or vectors are large. Small row groups bound writer and reader memory usage.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 8 * 1024 * 1024,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
}


class ValidationResult(NamedTuple):
    """A job's accepted and rejected rows. Rejected rows include an ``error`` column."""

    accepted: DataFrame
    rejected: DataFrame


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in a data directory."""
    return files.join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a Parquet file or directory, raising a descriptive error if it is missing.

    For tables written by :func:`write_with_rejects`, only the accepted rows are returned.
    """
    files.require_exists(spark, path, "an input table")
    df = (spark.read.schema(schema) if schema else spark.read).parquet(path)
    if ERROR_COLUMN in df.columns and _STATUS_PARTITION_COLUMN in df.columns:
        return df.filter(F.col(_STATUS_PARTITION_COLUMN) == "accepted").drop(
            ERROR_COLUMN, _STATUS_PARTITION_COLUMN
        )
    return df


def stream_table(
    spark: SparkSession,
    path: str,
    schema: str,
    bytes_per_batch: int = STREAM_BATCH_BYTES,
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream.

    A backlog is processed in size-bounded micro-batches, so a restart reprocesses at most one.
    """
    files.require_exists(spark, path, "an input table")
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    # The file source requires a directory or a glob, so pass a single file as a glob.
    return reader.parquet(
        f"{path[:-1]}[{path[-1]}]" if files.is_file(spark, path) else path
    )


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from a data directory using its declared schema."""
    return read_table(spark, table_path(data_dir, name), schemas.TABLE_SCHEMAS[name])


def load_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream the named table from a data directory using its declared schema."""
    return stream_table(spark, table_path(data_dir, name), schemas.TABLE_SCHEMAS[name])


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a Parquet table rather than a directory of other files."""
    entry = path.rstrip("/")
    while entry and not entry.endswith(".parquet") and not files.is_file(spark, entry):
        entry = files.exists(spark, entry) and jvm.find_entry(
            spark, entry, r".*\.parquet|.*=.*"
        )
    return bool(entry) and entry.endswith(".parquet")


def safe_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer that overwrites ``path`` only if it is a table that ``df`` does not read."""
    spark = df.sparkSession
    if not files.exists(spark, path):
        return df.write
    if files.is_file(spark, path) or jvm.find_entry(
        spark, path, _NON_TABLE_ENTRY_PATTERN
    ):
        raise StorageError(
            f"Will not replace {path}: it holds something other than a Spark table"
        )
    output_prefix = (
        re.sub("^[^/]*:(//[^/]*)?", "", files.qualify_path(spark, path)) + "/"
    )
    if any(
        unquote(urlsplit(input_uri).path).startswith(output_prefix)
        for input_uri in df.inputFiles()
    ):
        raise StorageError(
            f"Will not replace {path}: the new table is computed from it"
        )
    return df.write.mode("overwrite")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table, overwriting any previous one, and return the rows read back."""
    parquet_writer(df, path).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def parquet_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return a :func:`safe_overwrite_writer`, with small row groups for array or binary data."""
    has_large_rows = any(
        isinstance(field.dataType, (ArrayType, BinaryType)) for field in df.schema
    )
    return safe_overwrite_writer(df, path).options(
        **_LARGE_ROW_PARQUET_OPTIONS if has_large_rows else {}
    )


def rejects_path(path: str) -> str:
    """Return the default path of the rejects table for the table at ``path``."""
    return f"{path.rstrip('/')}_rejects"


def split_rejects(df: DataFrame, reject_cols: Sequence[str]) -> ValidationResult:
    """Split rows on whether ``error`` is set. Rejects keep only ``reject_cols`` and ``error``."""
    has_error = F.col(ERROR_COLUMN).isNotNull()
    return ValidationResult(
        df.filter(~has_error).drop(ERROR_COLUMN),
        df.filter(has_error).select(*reject_cols, ERROR_COLUMN),
    )


def write_with_rejects(
    df: DataFrame,
    path: str,
    reject_cols: Sequence[str],
    rejected_path: str | None = None,
) -> ValidationResult:
    """Write all rows in one pass, partitioned into ``triage=accepted`` and ``triage=rejected``.

    The ``reject_cols`` and ``error`` of rejected rows are also written to ``rejected_path``, which
    defaults to a sibling of the table.
    """
    spark = df.sparkSession
    # With one open writer per output partition, tasks avoid sorting large rows before the write.
    set_default_conf(spark, "spark.sql.maxConcurrentOutputFileWriters", "3")
    status = F.when(F.isnull(ERROR_COLUMN), "accepted").otherwise("rejected")
    tagged_df = df.withColumn(_STATUS_PARTITION_COLUMN, status)
    parquet_writer(tagged_df, path).parquet(path, partitionBy=_STATUS_PARTITION_COLUMN)
    accepted_path = files.join_path(path, f"{_STATUS_PARTITION_COLUMN}=accepted")
    if not files.exists(spark, accepted_path):
        df.limit(0).write.parquet(accepted_path)
    failed_df = (
        spark.read.schema(tagged_df.schema)
        .parquet(path)
        .filter(F.col(_STATUS_PARTITION_COLUMN) == "rejected")
    )
    rejected_df = write_table(
        failed_df.select(*reject_cols, ERROR_COLUMN),
        rejected_path or rejects_path(path),
    )
    return ValidationResult(
        spark.read.schema(df.schema).parquet(accepted_path).drop(ERROR_COLUMN),
        rejected_df,
    )
