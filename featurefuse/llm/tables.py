"""Shared DataFrame helpers for corpus operators: deduplication, checkpoints and aggregation."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurefuse.functions.columns import col_by_name
from featurefuse.runtime.scratch import Materializer, temporary_tables
from featurefuse.runtime.session import temporary_settings
from featurefuse.runtime.sizing import ensure_parallelism

_TEXT_BYTES_PER_TASK = 1024 * 1024
# A step's shuffle files are never read again once its result is materialized.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def sanitized_text(col_name: str = "text") -> Column:
    """Return a text column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(
        F.coalesce(col_by_name(col_name).cast("string"), F.lit(""))
    )


def text_bytes(col_name: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return sanitized_text(col_name).cast("binary")


def repartition_if_small(docs: DataFrame) -> DataFrame:
    """Repartition a corpus whose input files are too small to use all cores."""
    return ensure_parallelism(docs, _TEXT_BYTES_PER_TASK, costly=False)


def deduplicate_by_key(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Keep one row per non-null key.

    Among rows with the same key, the one whose JSON representation sorts first is kept. Only the
    key column is shuffled unless there are duplicates.
    """
    keyed_df = df.filter(F.isnotnull(key)).withColumn(key, F.col(key).cast("long"))
    if not keyed_df.groupBy(key).count().filter("count > 1").count():
        return keyed_df
    row = F.struct(*map(col_by_name, keyed_df.columns))
    return (
        keyed_df.groupBy(key)
        .agg(F.min_by(row, F.to_json(row)).alias("row"))
        .select("row.*")
    )


@contextmanager
def checkpoint_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that checkpoints a DataFrame to the cluster's shared directory.

    Checkpoints survive executor loss and truncate lineage. They are deleted when the context exits,
    so any DataFrame used afterwards must not depend on them.
    """
    with temporary_tables(spark) as checkpoint, temporary_settings(
        spark, _SHUFFLE_CLEANUP_CONF
    ):
        yield checkpoint


def join_by_id(
    docs: DataFrame, annotations_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join wide document rows with narrow annotations on ``doc_id`` using a shuffle hash join.

    The narrow side grows with the corpus, so it is not broadcast. Each task builds a hash table
    from its partition of that side and streams the wide rows, which a sort-merge join would have to
    sort and spill.
    """
    return docs.join(annotations_df.hint("shuffle_hash"), "doc_id", how)


def with_group_aggregates(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Add per-key aggregates to each row with a non-null key.

    Unlike a window function, this never sends all rows for a key to one task: partial aggregation
    runs map-side, and adaptive query execution splits skewed join partitions.
    """
    return df.join(summary(df, key, *aggregates), key)


def summary(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate by key, for joining with a table that may be skewed on that key.

    Spark applies its skew join optimization only when both inputs are plain shuffles. Deriving the
    key from an aggregate forces a new shuffle, so the join does not run in the aggregation's stage.
    """
    grouped = df.groupBy(F.col(key).alias("_group"))
    return grouped.agg(F.first(key).alias(key), *aggregates).drop("_group")
