"""File corpora, with one row per file: ``source_path``, ``modified_at`` and ``content``.

A corpus is either a directory tree or a Parquet table with those columns. Prefer the table at
scale, because listing millions of small files is slow. In a media corpus, the name of a file's
parent directory is its member ID.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurefuse import jvm
from featurefuse.errors import MissingInputError
from featurefuse.functions import paths
from featurefuse.runtime import files
from featurefuse.runtime.scratch import create_local_df, materialize
from featurefuse.runtime.sizing import get_shuffle_partitions
from featurefuse.sources import tables

# Extra columns present when a corpus is read from a directory tree.
SIZE, READ_ERROR = "n_bytes", "read_error"

_FILE_BYTES_PER_TASK = 128 * 1024 * 1024
_MAX_CELL_BYTES = 2**31 - 2**20
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


@dataclass(frozen=True)
class Modality:
    """A media type and its file extensions."""

    name: str
    extensions: tuple[str, ...]


# Supported image and audio file extensions, in lowercase.
IMAGE = Modality("image", ("jpg", "jpeg", "png"))
AUDIO = Modality("audio", ("wav", "mp3", "flac", "ogg"))


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a corpus from a Parquet table, a directory tree or a single file."""
    files.require_exists(spark, path, "a folder or table of files")
    if tables.is_parquet(spark, path):
        return tables.read_table(spark, path)
    return with_content(list_files_recursive(spark, path))


def list_files_recursive(spark: SparkSession, root: str) -> DataFrame:
    """List all files under ``root`` as ``source_path``, ``modified_at``, ``uri`` and ``size``.

    Executors page through directories breadth-first without opening any files. Spark's file
    sources are not used because they skip empty files and names that start with a dot or an
    underscore, which many cameras produce.
    """
    dirs_df = create_local_df(
        spark, [{"uri": files.qualify_path(spark, root)}], "uri string"
    )
    level_dfs, num_dirs = [], 1
    while num_dirs:
        partitioned_df = dirs_df.repartition(
            min(num_dirs, get_shuffle_partitions(spark))
        )
        level_dfs.append(materialize(jvm.list_folders(partitioned_df), "listing"))
        dirs_df = level_dfs[-1].filter("is_folder")
        num_dirs = dirs_df.count()
    modified_at = F.convert_timezone(
        None, F.lit("UTC"), F.timestamp_millis("modified_millis")
    )
    files_df = reduce(DataFrame.union, level_dfs).filter("NOT is_folder")
    path = _relative_source_path(spark, root, F.col("uri"))
    return files_df.select(
        path.alias("source_path"), modified_at.alias("modified_at"), "uri", "size"
    )


def stream_file_listing(spark: SparkSession, root: str) -> DataFrame:
    """Stream the :func:`list_files_recursive` columns for new files, without opening them.

    Each file is listed once, so it must be complete when it appears. Names that start with a dot
    or an underscore are ignored, so producers can upload under such a name and then rename.
    """
    files.require_exists(spark, root, "a folder to follow")
    options = {
        "recursiveFileLookup": True,
        "maxBytesPerTrigger": tables.STREAM_BATCH_BYTES,
    }
    # By default, Spark ignores files that are more than a week older than the newest one.
    options["maxFileAge"] = "36500d"
    files_df = spark.readStream.load(root, "binaryFile", _BINARY_FILE_SCHEMA, **options)
    return files_df.select(
        _relative_source_path(spark, root, F.col("path")).alias("source_path"),
        F.convert_timezone(None, F.lit("UTC"), "modificationTime").alias("modified_at"),
        F.col("path").alias("uri"),
        F.col("length").alias("size"),
    )


def _relative_source_path(spark: SparkSession, root: str, uri: Column) -> Column:
    """Return the path relative to the parent of ``root``, so it is stable if the tree moves."""
    return F.substr(uri, F.lit(files.qualify_path(spark, root).rindex("/") + 2))


def with_content(listing_df: DataFrame) -> DataFrame:
    """Convert a :func:`list_files_recursive` listing to a corpus with ``content`` and ``n_bytes``.

    Files are opened only if their content is used. Unreadable files have null content and a
    ``read_error``.
    """
    spark = listing_df.sparkSession
    num_files, total_bytes = listing_df.agg(
        F.count("*"), F.zeroifnull(F.sum("size"))
    ).first()
    within_limit = F.col("size") <= _MAX_CELL_BYTES
    size_error = F.expr(
        "struct(binary(NULL) AS content, 'exceeds the 2 GB of a cell' AS error)"
    )
    read_result = F.when(within_limit, jvm.read_file(spark, F.col("uri"))).otherwise(
        size_error
    )
    return listing_df.repartition(
        estimate_read_tasks(spark, num_files, total_bytes), "uri"
    ).select(
        "source_path",
        "modified_at",
        read_result["content"].alias("content"),
        F.col("size").alias(SIZE),
        read_result["error"].alias(READ_ERROR),
    )


def estimate_read_tasks(spark: SparkSession, num_splits: int, total_bytes: int) -> int:
    """Return the task count for reading ``num_splits`` files or byte ranges of ``total_bytes``."""
    return max(
        1,
        min(num_splits, get_shuffle_partitions(spark)),
        math.ceil(total_bytes / _FILE_BYTES_PER_TASK),
    )


def file_size(corpus_df: DataFrame) -> Column:
    """Return the ``n_bytes`` column, computing it from ``content`` if it is absent."""
    return (
        F.col(SIZE)
        if SIZE in corpus_df.columns
        else F.length("content").cast("long").alias(SIZE)
    )


def select_decoder_input(
    corpus_df: DataFrame, *metadata_cols: Column | str
) -> DataFrame:
    """Select the given metadata columns, ``content`` and, if present, ``read_error``."""
    return corpus_df.select(
        *metadata_cols, "content", *{READ_ERROR}.intersection(corpus_df.columns)
    )


def handle_decode_errors(decoded_df: DataFrame, strict: bool) -> DataFrame:
    """Merge read errors into the decoder's ``error`` column. If ``strict``, fail on any error."""
    if READ_ERROR in decoded_df.columns:
        error = F.coalesce(READ_ERROR, tables.ERROR_COLUMN)
        decoded_df = decoded_df.withColumn(tables.ERROR_COLUMN, error).drop(READ_ERROR)
    if not strict:
        return decoded_df
    message = F.format_string(
        "Cannot decode %s: %s", "source_path", tables.ERROR_COLUMN
    )
    return decoded_df.filter(
        F.assert_true(F.isnull(tables.ERROR_COLUMN), message).isNull()
    )


def filter_media_files(corpus_df: DataFrame, modality: Modality) -> DataFrame:
    """Filter to files with one of the modality's extensions and add a ``member_id`` column."""
    path = F.col("source_path")
    media_df = corpus_df.filter(paths.extension(path).isin(*modality.extensions))
    return media_df.select(
        paths.parent_folder(path).alias("member_id"), *corpus_df.columns
    )


def require_media(corpus_df: DataFrame, modality: Modality) -> DataFrame:
    """Apply :func:`filter_media_files`, raising ``MissingInputError`` if no files match."""
    media_df = filter_media_files(corpus_df, modality)
    if media_df.isEmpty():
        raise MissingInputError(
            f"The corpus has no {modality.name} file ({', '.join(modality.extensions)})"
        )
    return media_df
