"""Aggregate face and voice features per member and join them to customer records."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from featurefuse import jvm
from featurefuse.functions.columns import col_by_name
from featurefuse.functions.text import UNKNOWN, normalize_id
from featurefuse.operators import audio, roles
from featurefuse.operators.joins import balanced_join
from featurefuse.operators.matrices import vector_statistic
from featurefuse.operators.roles import MEMBER_ID_COLUMN
from featurefuse.runtime.concurrency import run_concurrently
from featurefuse.runtime.scratch import materialize
from featurefuse.sources.corpus import IMAGE, filter_media_files

_MEMBERS_PER_BATCH = 512


def ensure_member_key(df: DataFrame) -> DataFrame:
    """Ensure a string ``member_id`` column exists, falling back to an ID column, then 'unknown'."""
    source_col = roles.find_first_matching_column(
        df.columns, MEMBER_ID_COLUMN, "|".join(roles.MEMBER_KEY_NAMES)
    )
    return df.withColumn(
        MEMBER_ID_COLUMN,
        col_by_name(source_col).cast("string") if source_col else F.lit(UNKNOWN),
    )


def member_means(features_df: DataFrame, output_col: str) -> DataFrame:
    """Average each member's ``features`` vectors into ``output_col``.

    Rows are pre-aggregated map-side, so only one partial sum per member and task is shuffled.
    """
    keyed_df = ensure_member_key(features_df)
    if not isinstance(features_df.schema["features"].dataType, BinaryType):
        mean = vector_statistic(Summarizer.mean, "features")
        return keyed_df.groupBy(MEMBER_ID_COLUMN).agg(
            F.count("*").alias("n_rows"), mean.alias(output_col)
        )
    partial_sums_df = jvm.sum_packed_vectors(
        keyed_df.select(MEMBER_ID_COLUMN, "features"), _MEMBERS_PER_BATCH
    )
    total = vector_statistic(Summarizer.sum, "total").alias("total")
    totals_df = partial_sums_df.groupBy(F.col("key").alias(MEMBER_ID_COLUMN)).agg(
        F.sum("n_rows").alias("n_rows"), total
    )
    return totals_df.select(
        MEMBER_ID_COLUMN,
        "n_rows",
        F.expr("transform(total, x -> x / n_rows)").alias(output_col),
    )


def member_image_means(image_features_df: DataFrame) -> DataFrame:
    """Average face features per member, as ``img_features``."""
    return member_means(image_features_df, "img_features")


def member_audio_means(audio_features_df: DataFrame) -> DataFrame:
    """Average voice features per member, as ``aud_features``."""
    return member_means(
        audio_features_df.select(MEMBER_ID_COLUMN, audio.feature_vector()),
        "aud_features",
    )


def fuse(merged_df: DataFrame, *member_dfs: DataFrame) -> DataFrame:
    """Left join customer rows to DataFrames with one row per member, preserving the row count.

    The member DataFrames are materialized first so the broadcast decision uses their actual size.
    """
    materialize_fns = [
        partial(materialize, df.drop("n_rows"), "member-means") for df in member_dfs
    ]
    fused_df = ensure_member_key(merged_df)
    for materialized_df in run_concurrently(merged_df.sparkSession, *materialize_fns):
        fused_df = balanced_join(fused_df, materialized_df, MEMBER_ID_COLUMN, "left")
    return fused_df


def known_members(profiles_df: DataFrame, photos_df: DataFrame) -> DataFrame:
    """Return the distinct IDs of members with a profile or a folder of enrolment photos."""
    customer_ids_df = profiles_df.select(
        normalize_id(
            col_by_name(roles.find_customer_id_column(profiles_df.columns))
        ).alias(MEMBER_ID_COLUMN)
    )
    return (
        customer_ids_df.union(
            filter_media_files(photos_df, IMAGE).select(MEMBER_ID_COLUMN)
        )
        .distinct()
        .dropna()
    )


def get_first_row_per_member(
    merged_df: DataFrame,
    members_df: DataFrame,
    order_by: Sequence[str] | None = None,
    fallback: bool = True,
) -> DataFrame:
    """Return each member's first merged row as the struct ``row``, with a ``used_fallback`` flag.

    Rows are sorted by ``order_by`` (default: ``transaction_id``, then the other columns), nulls
    last. Members with no matching rows get the first row of ``merged_df`` overall, or are dropped
    if ``fallback`` is False.
    """
    sort_cols = order_by or roles.get_sort_columns(merged_df.columns)
    sort_key = F.struct(
        *[
            part
            for name in sort_cols
            for part in (F.isnull(col_by_name(name)), col_by_name(name))
        ]
    )
    sortable_row = F.struct(
        sort_key.alias("order"),
        F.struct(*map(col_by_name, merged_df.columns)).alias("row"),
    )
    member_ids_df = members_df.select(MEMBER_ID_COLUMN)
    member_rows_df = balanced_join(
        merged_df, member_ids_df.distinct(), MEMBER_ID_COLUMN
    )
    first_rows_df = member_rows_df.groupBy(MEMBER_ID_COLUMN).agg(
        F.min(sortable_row).alias("first")
    )
    first_row = F.col("first")
    if fallback:
        fallback_df = merged_df.orderBy(
            *(col_by_name(name).asc_nulls_last() for name in sort_cols)
        ).limit(1)
        first_row = F.coalesce(first_row, fallback_df.select(sortable_row).scalar())
    joined_df = member_ids_df.join(
        first_rows_df, MEMBER_ID_COLUMN, "left" if fallback else "inner"
    )
    return joined_df.select(
        MEMBER_ID_COLUMN,
        F.isnull("first").alias("used_fallback"),
        first_row["row"].alias("row"),
    )
