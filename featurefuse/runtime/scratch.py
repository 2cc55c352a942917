"""Scratch storage for intermediate tables on the cluster's shared file system.

Each application writes to its own uniquely named directory under ``spark.checkpoint.dir``, so the
data survives executor loss. The directory is deleted when the application exits.
"""

from __future__ import annotations

import itertools
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from featurefuse.errors import StorageError
from featurefuse.runtime import files
from featurefuse.runtime.session import is_local_mode

Materializer = Callable[[DataFrame], DataFrame]

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_IN_MEMORY_ROWS = 10_000

_APPLICATION_FOLDER = f"featurefuse-{uuid.uuid4().hex}"
_scoped_materializer: ContextVar[Materializer | None] = ContextVar(
    "scoped_store", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the temp directory only in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if is_local_mode(spark):
        return f"file://{tempfile.gettempdir()}"
    raise StorageError(
        f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
    )


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path that stays valid until the application exits."""
    app_dir = files.join_path(get_scratch_root(spark), _APPLICATION_FOLDER)
    fs, hadoop_path = files.resolve(spark, app_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return files.join_path(app_dir, f"{purpose}-{uuid.uuid4().hex[:12]}")


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a unique scratch path and delete it recursively on exit."""
    temp_dir = new_scratch_path(spark, purpose)
    try:
        yield temp_dir
    finally:
        fs, hadoop_path = files.resolve(spark, temp_dir)
        fs.delete(hadoop_path, True)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a variant of :func:`materialize` whose tables are deleted on exit."""
    counter = itertools.count()
    with temporary_folder(spark, "work") as temp_dir:
        yield lambda df: _write_and_reload(
            df, files.join_path(temp_dir, str(next(counter)))
        )


@contextmanager
def scoped_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that this thread materialized within the block.

    This keeps streaming queries from accumulating scratch data.
    """
    with temporary_tables(spark) as materializer:
        token = _scoped_materializer.set(materializer)
        try:
            yield
        finally:
            _scoped_materializer.reset(token)


def materialize(df: DataFrame, purpose: str = "table") -> DataFrame:
    """Write a DataFrame to scratch storage and read it back.

    This computes it once, truncates its lineage and gives the optimizer a known size.
    """
    materializer = _scoped_materializer.get()
    return (
        materializer(df)
        if materializer
        else _write_and_reload(df, new_scratch_path(df.sparkSession, purpose))
    )


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_small(df: DataFrame, max_rows: int = MAX_IN_MEMORY_ROWS) -> DataFrame:
    """Materialize a DataFrame that is expected to be small, such as one row per class.

    Up to ``max_rows`` rows are collected to the driver. Larger results are written to scratch
    storage instead.
    """
    arrow_table = df.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows:
        return materialize(df)
    return df.sparkSession.createDataFrame(arrow_table, df.schema)


def create_local_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows and a DDL schema string."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(spark_schema)), spark_schema
    )
