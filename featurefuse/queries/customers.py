"""Queries that clean and merge the customer tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurefuse.functions import text
from featurefuse.functions.columns import as_double, string_columns
from featurefuse.operators import cleaning, fusion, merging
from featurefuse.plans import features
from featurefuse.queries import sql_fragments as sql
from featurefuse.runtime.scratch import new_scratch_path
from featurefuse.sources.csv_exports import exports_under
from featurefuse.sources.tables import load

_PROFILE_TEXT_COLUMNS = ("social_media_platform", "review_sentiment")
_PROFILE_NUMERIC_COLUMNS = ("engagement_score", "purchase_interest_score")
_LEGACY_NUMERIC_COLUMNS = (
    *_PROFILE_NUMERIC_COLUMNS,
    "lifetime_visits",
    "referral_score",
)
_LEGACY_DATE_COLUMNS = ("signup_date", "last_seen_time")


def load_raw_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the profile and purchase tables from ``data_dir``."""
    return load(spark, data_dir, "social_profiles"), load(
        spark, data_dir, "customer_transactions"
    )


def _load_legacy_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "legacy_profiles"), load(
        spark, data_dir, "customer_transactions"
    )


def normalize_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the profiles' customer IDs to a canonical format."""
    raw_id = F.col("customer_id_new")
    profiles = load(spark, data_dir, "social_profiles")
    return profiles.select(raw_id, text.normalize_id(raw_id).alias("member_id"))


NORMALIZE_ID_SQL = f"""
SELECT customer_id_new, {sql.member_id("customer_id_new")} AS member_id FROM social_profiles
"""


def clean_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the profiles' string columns and mark blank values as unknown."""
    profiles = load(spark, data_dir, "social_profiles")
    return cleaning.clean_strings(profiles.select(string_columns(profiles)))


CLEAN_STRINGS_SQL = f"""
SELECT {sql.clean_text("customer_id_new")} AS customer_id_new,
       {sql.clean_text("social_media_platform")} AS social_media_platform,
       {sql.clean_text("review_sentiment")} AS review_sentiment
FROM social_profiles
"""


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the legacy profiles' date columns and add year, month, day and weekday for each."""
    legacy_profiles = load(spark, data_dir, "legacy_profiles")
    date_columns = cleaning.find_date_columns(legacy_profiles)
    return cleaning.add_date_parts(
        legacy_profiles.select("user_id", *date_columns), date_columns
    )


DATE_PARTS_SQL = f"""
SELECT user_id, signup_date, last_seen_time,
       {", ".join(f"({v})::INT AS {k}" for k, v in sql.date_part_expressions(*_LEGACY_DATE_COLUMNS).items())}
FROM legacy_profiles
"""


def fill_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the purchases' numeric columns with exact medians."""
    numeric_columns = ["customer_id_legacy", "purchase_amount", "customer_rating"]
    purchases = load(spark, data_dir, "customer_transactions")
    return cleaning.fill_median(
        purchases.select("transaction_id", *numeric_columns), numeric_columns
    )


FILL_MEDIAN_SQL = f"""
SELECT transaction_id,
       {sql.filled("customer_id_legacy")} AS customer_id_legacy,
       {sql.filled("purchase_amount")} AS purchase_amount,
       {sql.filled("customer_rating")} AS customer_rating
FROM customer_transactions
"""


def fill_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing amounts and ratings with approximate medians, and flag the imputed values."""
    flagged_df = load(spark, data_dir, "customer_transactions").select(
        "transaction_id",
        "purchase_amount",
        as_double("purchase_amount").isNull().alias("amount_filled"),
        "customer_rating",
        as_double("customer_rating").isNull().alias("rating_filled"),
    )
    return cleaning.fill_median(
        flagged_df, ["purchase_amount", "customer_rating"], exact=False
    )


def drop_empty_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the legacy profile columns in which every value is missing."""
    return cleaning.drop_empty_columns(load(spark, data_dir, "legacy_profiles"))


DROP_EMPTY_COLUMNS_SQL = f"""
SELECT * EXCLUDE (referral_score) REPLACE (
    {sql.to_double("purchase_interest_score")} AS purchase_interest_score,
    {sql.to_double("customer_rating")} AS customer_rating
)
FROM legacy_profiles
"""


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add date features, impute medians and clean strings in the legacy profiles, without a join."""
    return cleaning.engineer_features(load(spark, data_dir, "legacy_profiles"))


ENGINEER_FEATURES_SQL = sql.engineered(
    "FROM legacy_profiles",
    _PROFILE_TEXT_COLUMNS,
    (*_LEGACY_NUMERIC_COLUMNS, "customer_rating"),
    _LEGACY_DATE_COLUMNS,
)


def ensure_member_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the member key derived for each legacy profile and each purchase."""

    def load_member_keys(table_name: str, id_column: str) -> DataFrame:
        keyed_df = fusion.ensure_member_key(load(spark, data_dir, table_name))
        return keyed_df.select(
            F.lit(table_name).alias("table_name"),
            F.col(id_column).alias("row_id"),
            "member_id",
        )

    profile_keys_df = load_member_keys("legacy_profiles", "user_id")
    return profile_keys_df.union(
        load_member_keys("customer_transactions", "transaction_id")
    )


ENSURE_MEMBER_KEY_SQL = """
SELECT 'legacy_profiles' AS table_name, user_id AS row_id, user_id::VARCHAR AS member_id
FROM legacy_profiles
UNION ALL
SELECT 'customer_transactions', transaction_id, 'unknown' FROM customer_transactions
"""


def join_normalized_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join profiles to purchases on normalized customer ID, without imputation or string cleaning."""
    return merging.align_tables(*load_raw_tables(spark, data_dir)).join()


JOIN_NORMALIZED_ID_SQL = f"""
SELECT p.*, t.* EXCLUDE (member_id)
FROM (SELECT *, {sql.member_id("customer_id_new")} AS member_id FROM social_profiles) p
JOIN (SELECT *, {sql.member_id("customer_id_legacy")} AS member_id FROM customer_transactions) t
USING (member_id)
"""


def join_shared_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join legacy profiles to purchases on their shared key, without imputation or string cleaning."""
    return merging.align_tables(*_load_legacy_tables(spark, data_dir)).join()


JOIN_SHARED_KEY_SQL = """
SELECT p.* RENAME (customer_rating AS customer_rating_social),
       t.* EXCLUDE (customer_id_legacy) RENAME (customer_rating AS customer_rating_tx)
FROM legacy_profiles p JOIN customer_transactions t USING (customer_id_legacy)
"""


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the merged table by joining purchases to profiles, cleaning and adding date features."""
    output_path = new_scratch_path(spark, "merged")
    return features.build_customer_features(
        *load_raw_tables(spark, data_dir), output_path
    )


CUSTOMER_FEATURES_SQL = sql.engineered(
    JOIN_NORMALIZED_ID_SQL,
    ("customer_id_new", *_PROFILE_TEXT_COLUMNS, "product_category"),
    (*_PROFILE_NUMERIC_COLUMNS, "purchase_amount", "customer_rating"),
    ("purchase_date",),
)


def customer_features_shared_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the merged table from the legacy profiles, which share a join key with the purchases."""
    output_path = new_scratch_path(spark, "merged")
    return features.build_customer_features(
        *_load_legacy_tables(spark, data_dir), output_path
    )


CUSTOMER_FEATURES_SHARED_KEY_SQL = sql.engineered(
    JOIN_SHARED_KEY_SQL,
    (*_PROFILE_TEXT_COLUMNS, "product_category"),
    (
        *_LEGACY_NUMERIC_COLUMNS,
        "customer_rating_social",
        "purchase_amount",
        "customer_rating_tx",
    ),
    (*_LEGACY_DATE_COLUMNS, "purchase_date"),
)


def customer_features_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the merged table from raw CSV exports, write it as CSV and read it back."""
    exports = load(spark, data_dir, "csv_files")
    return features.build_customer_features_from_csv(
        exports_under(exports, "raw/profiles/"),
        exports_under(exports, "raw/transactions/"),
        new_scratch_path(spark, "merged-csv"),
    )


def merge_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report matched rows, unmatched rows and join fan-out per customer."""
    return merging.merge_coverage(*load_raw_tables(spark, data_dir))


MERGE_COVERAGE_SQL = f"""
WITH p AS (
    SELECT {sql.member_id("customer_id_new")} AS id, count(*) AS n,
           count(DISTINCT customer_id_new) AS spellings
    FROM social_profiles GROUP BY id
), t AS (
    SELECT {sql.member_id("customer_id_legacy")} AS id, count(*) AS n
    FROM customer_transactions GROUP BY id
)
SELECT coalesce(p.id, t.id) AS member_id,
       coalesce(p.n, 0) AS profile_rows,
       coalesce(t.n, 0) AS transaction_rows,
       if(member_id IS NULL, 0, profile_rows * transaction_rows) AS merged_rows,
       coalesce(p.spellings, 0) AS spellings,
       CASE WHEN member_id IS NULL THEN 'no_id' WHEN t.n IS NULL THEN 'profile_only'
            WHEN p.n IS NULL THEN 'transaction_only' ELSE 'matched' END AS status
FROM p FULL JOIN t ON p.id IS NOT DISTINCT FROM t.id
"""
