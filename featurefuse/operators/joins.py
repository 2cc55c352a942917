"""An equi-join that handles data skew by broadcasting or salting."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from featurefuse.functions.columns import col_by_name
from featurefuse.runtime.scratch import materialize_small
from featurefuse.runtime.sizing import (
    estimate_size_bytes,
    fits_broadcast,
    get_shuffle_partitions,
)

ROWS_PER_SALT_BUCKET = 50_000
MAX_SALTED_KEYS = 1_000


def balanced_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: Literal["inner", "left"] = "inner",
    rows_per_bucket: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Join on ``key``, returning the left columns followed by the right non-key columns.

    The smaller side is broadcast if it is within the session's broadcast threshold. Otherwise the
    most skewed keys are salted: for each key, the larger side is split into salt buckets and the
    smaller side is replicated to every bucket. All other keys join as usual. Null keys never match.
    """
    if (
        how == "inner"
        and fits_broadcast(left)
        and estimate_size_bytes(left) < estimate_size_bytes(right)
    ):
        joined = F.broadcast(left).join(right, key)
    elif fits_broadcast(right):
        joined = left.join(F.broadcast(right), key, how)
    else:
        skewed_keys = _find_skewed_keys(left, right, key, rows_per_bucket)
        if how == "left":
            # Always split the left side: a replicated left row would produce an unmatched row
            # in every bucket that has no matching right row.
            skewed_keys = skewed_keys.withColumn("_cut_side", F.lit("left"))
        salted_left = _with_salt(left, "left", skewed_keys, key)
        joined = salted_left.join(
            _with_salt(right, "right", skewed_keys, key), [key, "_salt"], how
        )
    columns = left.columns + [name for name in right.columns if name != key]
    return joined.select(*map(col_by_name, columns))


def _find_skewed_keys(
    left: DataFrame, right: DataFrame, key: str, rows_per_bucket: int
) -> DataFrame:
    """Return the keys with the most joined rows, each with its side to split and bucket count."""
    left_keys = left.select(
        col_by_name(key).alias("_hot"), F.lit(True).alias("_on_left")
    )
    right_keys = right.filter(F.isnotnull(col_by_name(key))).select(
        col_by_name(key), F.lit(False)
    )
    n_left = F.count_if("_on_left")
    n_right = F.count_if(~F.col("_on_left"))
    rows_per_key = F.greatest(n_left.cast("double") * n_right, n_left, n_right)
    larger_side = F.when(n_left >= n_right, "left").otherwise("right")
    max_buckets = 4 * get_shuffle_partitions(left.sparkSession)
    return materialize_small(
        left_keys.union(right_keys)
        .groupBy("_hot")
        .agg(
            F.ceil(rows_per_key / rows_per_bucket).alias("_pieces"),
            larger_side.alias("_cut_side"),
        )
        .filter("_pieces > 1")
        .orderBy(F.desc("_pieces"))
        .limit(MAX_SALTED_KEYS)
        .withColumn("_pieces", F.least("_pieces", F.lit(max_buckets)).cast("int"))
    )


def _with_salt(df: DataFrame, side: str, skewed_keys: DataFrame, key: str) -> DataFrame:
    """Add ``_salt``. Skewed rows get one salt on the split side and every salt on the other."""
    # Hashing the row content keeps salts deterministic across task retries. Including the
    # partition id spreads exact duplicates across buckets.
    hash_cols = [
        col_by_name(field.name)
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
    ]
    salt_bucket = F.pmod(F.hash(*hash_cols, F.spark_partition_id()), "_pieces")
    salts = (
        F.when(F.isnull("_pieces"), F.lit([0]))
        .when(F.col("_cut_side") == side, F.array(salt_bucket))
        .when(F.isnotnull(col_by_name(key)), F.expr("sequence(0, _pieces - 1)"))
    )
    with_skew_info = df.join(
        F.broadcast(skewed_keys), F.equal_null(col_by_name(key), "_hot"), "left"
    )
    return with_skew_info.select(
        *map(col_by_name, df.columns), F.explode(salts).alias("_salt")
    )
