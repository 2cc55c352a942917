"""Shared fixtures: the SparkSession, test data directories and DataFrame factories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from featurefuse.runtime.scratch import create_local_df
from featurefuse.runtime.session import (
    ROCKSDB_STATE_STORE_SETTINGS,
    build_session,
    temporary_settings,
)
from featurefuse.sources import schemas, tables

# Tests run many short queries, which the JVM's optimizing JIT compiler would only slow down.
JVM_OPTIONS = (
    "-Xms1500m -Xmn500m -XX:+UseParallelGC",
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.buffer.pageSize": "1m",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        **ROCKSDB_STATE_STORE_SETTINGS,
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


def _get_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def table(spark: SparkSession) -> Callable[[str, Sequence[tuple]], DataFrame]:
    """Return a factory that builds a DataFrame from a DDL schema and row tuples."""

    def create_df(schema: str, rows: Sequence[tuple]) -> DataFrame:
        column_names = StructType.fromDDL(schema).names
        return create_local_df(
            spark, [dict(zip(column_names, row)) for row in rows], schema
        )

    return create_df


@pytest.fixture
def no_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins."""
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def no_coalescing(spark: SparkSession) -> Iterator[None]:
    """Disable adaptive coalescing of shuffle partitions to simulate a large input."""
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture(scope="session")
def data_folder(
    table: Callable, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., str]:
    """Return a factory that writes rows by table name to a new directory and returns its path."""

    def create_data_dir(**rows_by_table: Sequence[tuple]) -> str:
        output_dir = str(tmp_path_factory.mktemp("data"))
        for name, rows in rows_by_table.items():
            table(schemas.TABLE_SCHEMAS[name], rows).write.parquet(
                tables.table_path(output_dir, name)
            )
        return output_dir

    return create_data_dir
