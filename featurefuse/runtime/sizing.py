"""Size estimates used to choose join strategies and partition counts."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from featurefuse.runtime.session import is_local_mode

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and triggers no job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Tell whether a table is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles that adaptive query execution cannot coalesce.

    In local mode the count is capped at the number of cores, since more tasks only add overhead.
    """
    num_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))
    if is_local_mode(spark):
        return min(num_partitions, spark.sparkContext.defaultParallelism)
    return num_partitions


def _estimate_source_bytes(df: DataFrame) -> int:
    """Sum the sizes of the plan's leaf nodes, since joins inflate the whole-plan estimate."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def _has_explicit_repartition(df: DataFrame) -> bool:
    """Return whether the analyzed plan contains an explicit repartition."""
    patterns = df.sparkSession._jvm.org.apache.spark.sql.catalyst.trees.TreePattern
    return (
        df._jdf.queryExecution()
        .analyzed()
        .containsPattern(patterns.REPARTITION_OPERATION())
    )


def suggest_partition_count(
    df: DataFrame, bytes_per_task: int, costly: bool = True
) -> int | None:
    """Return a partition count that spreads a small input over idle cores, or None if unneeded.

    Large inputs are never shuffled just for parallelism. If per-row work is ``costly`` relative to
    a shuffle, an input is large once every core gets a full file split. Otherwise one small split,
    or one file of any size, per core is enough. A DataFrame that was already repartitioned, such
    as the file contents read from a short listing, is left unchanged.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    sql_conf = spark._jconf
    split_bytes = (
        sql_conf.filesMaxPartitionBytes() if costly else sql_conf.filesOpenCostInBytes()
    )
    source_bytes = _estimate_source_bytes(df)
    if (
        not bytes_per_task < source_bytes < num_cores * split_bytes
        or _has_explicit_repartition(df)
    ):
        return None
    num_partitions = min(num_cores, math.ceil(source_bytes / bytes_per_task))
    return num_partitions if costly or len(df.inputFiles()) < num_partitions else None


def ensure_parallelism(
    df: DataFrame, bytes_per_task: int, costly: bool = True
) -> DataFrame:
    """Repartition a batch DataFrame if it has too few file splits to keep the cores busy."""
    num_partitions = not df.isStreaming and suggest_partition_count(
        df, bytes_per_task, costly
    )
    return df.repartition(num_partitions) if num_partitions else df
