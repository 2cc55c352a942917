"""Preprocessing queries: train/test splits, encoding, class weights, imputation and vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featurefuse.operators import cleaning, encoding, quantiles, splits
from featurefuse.operators.encoding import LABEL
from featurefuse.queries import sql_fragments as sql
from featurefuse.queries.customers import customer_features
from featurefuse.runtime.concurrency import run_concurrently
from featurefuse.runtime.scratch import new_scratch_path
from featurefuse.sources.tables import load, write_table

_SCORE_COLUMNS = ["engagement_score", "purchase_interest_score"]
_CATEGORICAL_COLUMNS = ["social_media_platform", "review_sentiment"]

_LABELLED_SQL = f"""
SELECT transaction_id, {sql.clean_text("product_category")} AS label
FROM customer_transactions WHERE product_category IS NOT NULL
"""
_CLEAN_COLUMNS_SQL = ", ".join(
    [f"{sql.to_double(name)} AS {name}" for name in _SCORE_COLUMNS]
    + [f"{sql.clean_text(name)} AS {name}" for name in _CATEGORICAL_COLUMNS]
)
_PROFILES_SQL = f"""
WITH training AS (SELECT {_CLEAN_COLUMNS_SQL} FROM social_profiles),
     accounts AS (SELECT user_id, {_CLEAN_COLUMNS_SQL} FROM legacy_profiles)
"""
_MEDIAN_FILLS_SQL = ", ".join(
    f"coalesce({name}, (SELECT median({name}) FROM training)) AS {name}"
    for name in _SCORE_COLUMNS
)
_MODE_FILLS_SQL = ", ".join(f"""coalesce({name}, (
        SELECT {name} AS x FROM training WHERE x IS NOT NULL
        GROUP BY x ORDER BY count(*) DESC, x LIMIT 1
    )) AS {name}""" for name in _CATEGORICAL_COLUMNS)


def _one_hot_sql(name: str) -> str:
    categories = f"(SELECT list_sort(list_distinct(list({name}))) FROM training)"
    return (
        f"list_transform({categories}, lambda x: (x IS NOT DISTINCT FROM {name})::INT)"
    )


def _load_labelled_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return encoding.with_product_label(load(spark, data_dir, "customer_transactions"))


def _load_profiles_and_accounts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the profiles to fit on and the legacy accounts to transform, with strings cleaned."""
    profiles_df = load(spark, data_dir, "social_profiles")
    accounts_df = load(spark, data_dir, "legacy_profiles")
    return cleaning.clean_strings(profiles_df), cleaning.clean_strings(accounts_df)


def select_features_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each purchase into its product label, numeric features and categorical features."""
    purchases_df = load(spark, data_dir, "customer_transactions")
    return encoding.split_features_and_label(purchases_df, keep=["transaction_id"])


SELECT_FEATURES_LABEL_SQL = f"""
SELECT transaction_id, product_category AS label,
       [customer_id_legacy, transaction_id, purchase_amount, {sql.to_double("customer_rating")}]
           AS numeric_values,
       [purchase_date] AS categorical_values
FROM customer_transactions
"""


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split labelled purchases 80/20 with exact stratification, reporting single-row classes."""
    labelled_df = _load_labelled_purchases(spark, data_dir).select(
        "transaction_id", LABEL
    )
    return splits.stratified_split(
        labelled_df, LABEL, report=new_scratch_path(spark, "single-row-labels")
    )


def grouped_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the merged rows to train and test tables; return each purchase's split assignment."""
    merged_df = encoding.with_product_label(customer_features(spark, data_dir))
    assignments_df, split_df = splits.grouped_split(merged_df, LABEL, "transaction_id")
    run_concurrently(
        spark,
        lambda: write_table(
            splits.filter_train_rows(split_df), new_scratch_path(spark, "train")
        ),
        lambda: write_table(
            splits.filter_test_rows(split_df), new_scratch_path(spark, "test")
        ),
    )
    return assignments_df


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode product labels as indices, save the mapping, and decode using the saved mapping."""
    labelled_df = _load_labelled_purchases(spark, data_dir).select(
        "transaction_id", LABEL
    )
    mapping_df = encoding.label_mapping(labelled_df)
    saved_mapping_df = write_table(mapping_df, new_scratch_path(spark, "label-mapping"))
    return encoding.decode_labels(
        encoding.encode_labels(labelled_df, mapping_df), saved_mapping_df, "decoded"
    )


LABEL_ENCODE_SQL = f"""
SELECT *, (dense_rank() OVER (ORDER BY label) - 1)::INT AS label_index, label AS decoded
FROM ({_LABELLED_SQL})
"""


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced class weights so each product class contributes equally to training."""
    return encoding.class_weights(_load_labelled_purchases(spark, data_dir))


CLASS_WEIGHTS_SQL = f"""
SELECT label, count(*) AS class_rows, sum(count(*)) OVER () / count(*) OVER () / count(*) AS weight
FROM ({_LABELLED_SQL}) GROUP BY label
"""


def impute_median_fitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing scores in the legacy accounts with medians fitted on the profiles."""
    train_df, accounts_df = _load_profiles_and_accounts(spark, data_dir)
    medians = quantiles.medians(train_df, _SCORE_COLUMNS)
    return cleaning.fill_numeric_nulls(
        accounts_df.select("user_id", *_SCORE_COLUMNS), medians
    )


IMPUTE_MEDIAN_FITTED_SQL = (
    f"{_PROFILES_SQL} SELECT user_id, {_MEDIAN_FILLS_SQL} FROM accounts"
)


def impute_mode_fitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing categories in the legacy accounts with modes fitted on the profiles."""
    train_df, accounts_df = _load_profiles_and_accounts(spark, data_dir)
    modes = encoding.modes(train_df, _CATEGORICAL_COLUMNS)
    return encoding.fill_text_nulls(
        accounts_df.select("user_id", *_CATEGORICAL_COLUMNS), modes
    )


IMPUTE_MODE_FITTED_SQL = (
    f"{_PROFILES_SQL} SELECT user_id, {_MODE_FILLS_SQL} FROM accounts"
)


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the legacy accounts' platform using the categories seen in the profiles."""
    train_df, accounts_df = _load_profiles_and_accounts(spark, data_dir)
    column = "social_media_platform"
    return encoding.one_hot_encode(
        train_df, accounts_df.select("user_id", column), column
    )


ONE_HOT_SQL = f"""{_PROFILES_SQL}
SELECT user_id, social_media_platform, {_one_hot_sql("social_media_platform")} AS indicators
FROM accounts
"""


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the preprocessor on the profiles and transform legacy accounts into sparse vectors."""
    train_df, accounts_df = _load_profiles_and_accounts(spark, data_dir)
    preprocessor = encoding.FeaturePreprocessor.fit(
        train_df, _SCORE_COLUMNS, _CATEGORICAL_COLUMNS
    )
    return preprocessor.sparse(accounts_df).select(
        "user_id", "size", "indices", "entries"
    )


ASSEMBLE_FEATURES_SQL = f"""{_PROFILES_SQL}, vectors AS (
    SELECT user_id, [{", ".join(_SCORE_COLUMNS)}] || {" || ".join(map(_one_hot_sql, _CATEGORICAL_COLUMNS))} AS v
    FROM (SELECT user_id, {_MEDIAN_FILLS_SQL}, {_MODE_FILLS_SQL} FROM accounts)
)
SELECT user_id, len(v)::INT AS size,
       list_filter(range(len(v)), lambda i: v[i + 1] <> 0)::INT[] AS indices,
       list_filter(v, lambda x: x <> 0) AS entries
FROM vectors
"""
