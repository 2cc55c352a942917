"""Join customer profiles with purchases, with or without a shared key column."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from featurefuse.errors import DataError
from featurefuse.functions.columns import col_by_name, quote_identifier, string_columns
from featurefuse.functions.text import normalize_id
from featurefuse.operators import roles
from featurefuse.operators.cleaning import FeatureRecipe
from featurefuse.operators.joins import balanced_join
from featurefuse.operators.roles import MEMBER_ID_COLUMN
from featurefuse.runtime.scratch import materialize
from featurefuse.runtime.sizing import fits_broadcast, ensure_parallelism

# Suffixes that disambiguate column names present in both profiles and purchases.
PROFILE_SUFFIX, PURCHASE_SUFFIX = "_social", "_tx"

_BYTES_PER_TASK = 128 * 1024


class AlignedTables(NamedTuple):
    """Profiles and purchases that have exactly one column name in common: ``key``."""

    profiles: DataFrame
    purchases: DataFrame
    key: str

    def join(self) -> DataFrame:
        """Inner join profiles and purchases on the key, keeping duplicates."""
        purchases = self.purchases
        if fits_broadcast(self.profiles):
            purchases = ensure_parallelism(purchases, _BYTES_PER_TASK, costly=False)
        return balanced_join(self.profiles, purchases, self.key)


def _member_id(df: DataFrame) -> Column:
    id_col = roles.find_customer_id_column(df.columns)
    if isinstance(df.schema[id_col].dataType, IntegralType):
        # Integer ids only need their sign stripped, so skip the regex normalization.
        return F.substring_index(col_by_name(id_col).cast("string"), "-", -1)
    return normalize_id(col_by_name(id_col))


def align_tables(
    profiles: DataFrame, purchases: DataFrame, key: str | None = None
) -> AlignedTables:
    """Choose the join key and rename the other conflicting columns.

    A shared column is used unless it is a string on one side only. Otherwise, each side's customer
    id is normalized into ``member_id``.
    """
    if key:
        roles.require_columns(profiles.columns, [key], "profiles")
        roles.require_columns(purchases.columns, [key], "purchases")
    key_names = (
        (key, key) if key else roles.find_join_key(profiles.columns, purchases.columns)
    )
    if key_names and _is_text(profiles, key_names[0]) == _is_text(
        purchases, key_names[1]
    ):
        key = key_names[0]
        # Spark would match NaN with NaN, so those keys are dropped along with the nulls.
        profiles = profiles.dropna(subset=quote_identifier(key))
        purchases = purchases.withColumnRenamed(key_names[1], key)
    else:
        key = MEMBER_ID_COLUMN
        profiles = profiles.withColumn(MEMBER_ID_COLUMN, _member_id(profiles))
        purchases = purchases.withColumn(MEMBER_ID_COLUMN, _member_id(purchases))
    conflicting_cols = roles.find_conflicting_columns(
        profiles.columns, purchases.columns
    ) - {key}
    return AlignedTables(
        _with_suffix(profiles, conflicting_cols, PROFILE_SUFFIX),
        _with_suffix(purchases, conflicting_cols, PURCHASE_SUFFIX),
        key,
    )


def _is_text(df: DataFrame, name: str) -> bool:
    return name in string_columns(df)


def _with_suffix(df: DataFrame, names: set[str], suffix: str) -> DataFrame:
    return df.toDF(*[name + suffix if name in names else name for name in df.columns])


def fit_merge(
    profiles: DataFrame,
    purchases: DataFrame,
    key: str | None = None,
    date_formats: Sequence[str] = (),
) -> tuple[DataFrame, FeatureRecipe]:
    """Return the joined rows and the recipe fitted on them. Raise ``DataError`` if no rows match.

    Medians are computed after the join, so each customer is weighted by their joined row count.
    """
    aligned = align_tables(profiles, purchases, key)
    joined = aligned.join()
    if not (fits_broadcast(aligned.profiles) or fits_broadcast(aligned.purchases)):
        # The result is read several times, so materialize it to avoid reshuffling both tables.
        joined = materialize(joined, "joined")
    recipe = FeatureRecipe.fit(joined, [aligned.key], date_formats)
    if not recipe.n_rows:
        raise DataError(f"No profile matches any purchase on {aligned.key}")
    return joined, recipe


def customer_features(
    profiles: DataFrame,
    purchases: DataFrame,
    key: str | None = None,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Join purchases with customer profiles, clean the result and add calendar features."""
    joined, recipe = fit_merge(profiles, purchases, key, date_formats)
    return recipe.apply(joined)


def merge_coverage(profiles: DataFrame, purchases: DataFrame) -> DataFrame:
    """Report the match status and join fan-out of each normalized id, without running the join."""
    profile_counts = (
        profiles.groupBy(col_by_name(roles.find_customer_id_column(profiles.columns)))
        .agg(F.count("*").alias("profile_rows"))
        .select(_member_id(profiles).alias(MEMBER_ID_COLUMN), "profile_rows")
    )
    purchase_ids = purchases.select(_member_id(purchases).alias(MEMBER_ID_COLUMN))
    combined = profile_counts.unionByName(purchase_ids, allowMissingColumns=True)
    has_id = F.col(MEMBER_ID_COLUMN).isNotNull()
    counts = combined.groupBy(MEMBER_ID_COLUMN).agg(
        F.zeroifnull(F.sum("profile_rows")).alias("profile_rows"),
        F.count_if(F.isnull("profile_rows")).alias("transaction_rows"),
        F.count_if(has_id & F.isnotnull("profile_rows")).alias("spellings"),
    )
    n_profiles = F.col("profile_rows")
    n_purchases = F.col("transaction_rows")
    status = (
        F.when(~has_id, "no_id")
        .when(n_purchases == 0, "profile_only")
        .when(n_profiles == 0, "transaction_only")
        .otherwise("matched")
    )
    merged_rows = (
        F.when(has_id, n_profiles * n_purchases).otherwise(0).alias("merged_rows")
    )
    return counts.select(
        MEMBER_ID_COLUMN,
        n_profiles,
        n_purchases,
        merged_rows,
        "spellings",
        status.alias("status"),
    )
