"""Utilities for small files on any Hadoop-compatible file system (local, HDFS, object stores)."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession

from featurefuse.errors import MissingInputError, StorageError


def join_path(base_path: str, *segments: str) -> str:
    """Append segments to a path or URI."""
    return "/".join([base_path.rstrip("/"), *segments])


def resolve(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI for a path, with special characters escaped."""
    fs, hadoop_path = resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def require_exists(spark: SparkSession, path: str, what: str) -> None:
    """Raise ``MissingInputError``, describing the input as ``what``, if ``path`` does not exist."""
    if not exists(spark, path):
        raise MissingInputError(f"Cannot find {what} at {path}")


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file rather than a directory."""
    fs, hadoop_path = resolve(spark, path)
    return fs.isFile(hadoop_path)


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a small file, or a directory of small files, to a path that does not exist yet."""
    file_util = spark._jvm.org.apache.hadoop.fs.FileUtil
    hadoop_conf = spark._jsc.hadoopConfiguration()
    if not file_util.copy(
        *resolve(spark, source), *resolve(spark, target), False, False, hadoop_conf
    ):
        raise StorageError(f"Cannot copy {source} to {target}")


def write_bytes(spark: SparkSession, path: str, payload: bytes) -> None:
    """Write bytes to a small file, overwriting it if it exists."""
    fs, hadoop_path = resolve(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(payload)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory as bytes."""
    fs, hadoop_path = resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document, such as fitted parameters or a metrics report."""
    write_bytes(spark, path, json.dumps(document, indent=2).encode())


def read_json(spark: SparkSession, path: str, what: str) -> Any:
    """Read a JSON document written by :func:`write_json`.

    A file truncated by an interrupted write is treated as missing.
    """
    require_exists(spark, path, what)
    try:
        return json.loads(read_bytes(spark, path))
    except json.JSONDecodeError as error:
        raise MissingInputError(f"Found only a part of {what} at {path}") from error
