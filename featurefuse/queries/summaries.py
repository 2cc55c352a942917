"""Data quality and exploratory analysis queries for the two raw customer tables."""

from __future__ import annotations

from collections.abc import Callable
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from featurefuse.errors import SchemaError
from featurefuse.operators import exploration, profiling, roles
from featurefuse.queries import sql_fragments as sql
from featurefuse.sources.tables import load

_PROFILES = "social_profiles"
_PURCHASES = "customer_transactions"
_COLUMN_TYPES = {
    _PROFILES: {
        "customer_id_new": "string",
        "social_media_platform": "string",
        "engagement_score": "bigint",
        "purchase_interest_score": "double",
        "review_sentiment": "string",
    },
    _PURCHASES: {
        "customer_id_legacy": "bigint",
        "transaction_id": "bigint",
        "purchase_amount": "bigint",
        "purchase_date": "string",
        "product_category": "string",
        "customer_rating": "double",
    },
}
_COLUMNS = [
    (table, *column)
    for table, types in _COLUMN_TYPES.items()
    for column in types.items()
]


def _summarize_raw_tables(
    summary_fn: Callable[[DataFrame], DataFrame], spark: SparkSession, data_dir: str
) -> DataFrame:
    return profiling.summarize_tables(
        summary_fn, {name: load(spark, data_dir, name) for name in _COLUMN_TYPES}
    )


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of each raw table in a deterministic order."""
    return _summarize_raw_tables(profiling.preview, spark, data_dir)


TABLE_PREVIEW_SQL = f"""
(SELECT '{_PROFILES}' AS table_name,
        row_number() OVER (ORDER BY {", ".join(_COLUMN_TYPES[_PROFILES])})::INT AS position, *
 FROM (SELECT * REPLACE ({sql.to_double("purchase_interest_score")} AS purchase_interest_score)
       FROM {_PROFILES})
 QUALIFY position <= 5)
UNION ALL BY NAME
(SELECT '{_PURCHASES}' AS table_name, row_number() OVER (ORDER BY transaction_id)::INT AS position,
        * REPLACE ({sql.to_double("customer_rating")} AS customer_rating)
 FROM {_PURCHASES}
 QUALIFY position <= 5)
"""


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each table's shape and duplicate row count, and each column's type and null count."""
    return _summarize_raw_tables(profiling.quality_report, spark, data_dir)


def _nan_to_null_sql(table: str) -> str:
    double_columns = [
        name for name, dtype in _COLUMN_TYPES[table].items() if dtype == "double"
    ]
    replacements = ", ".join(
        f"{sql.to_double(name)} AS {name}" for name in double_columns
    )
    return f"SELECT * REPLACE ({replacements}) FROM {table}"


QUALITY_REPORT_SQL = sql.union_all(f"""
    WITH plain AS ({_nan_to_null_sql(table)})
    SELECT '{table}' AS table_name, '{name}' AS column_name, '{dtype}' AS data_type,
           count(*) - count({name}) AS null_count, count(*) AS row_count,
           {len(_COLUMN_TYPES[table])} AS column_count,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM plain)) AS duplicate_rows
    FROM plain
    """ for table, name, dtype in _COLUMNS)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize both tables' numeric columns, with exact quartiles."""
    return _summarize_raw_tables(profiling.describe_numeric, spark, data_dir)


DESCRIBE_NUMERIC_SQL = sql.union_all(f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, count(x) AS n, avg(x) AS mean,
           stddev_samp(x - low) AS std, min(x) AS min_value, quantile_cont(x, 0.25) AS q1,
           median(x) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
    FROM (SELECT {sql.to_double(name)} AS x, min(x) OVER () AS low FROM {table})
    """ for table, name, dtype in _COLUMNS if dtype != "string")


def describe_numeric_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize both tables' numeric columns in one pass, with approximate quartiles."""
    return _summarize_raw_tables(profiling.describe_numeric_approx, spark, data_dir)


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize both tables' string columns: non-null count, distinct count and mode."""
    return _summarize_raw_tables(profiling.describe_categorical, spark, data_dir)


DESCRIBE_CATEGORICAL_SQL = sql.union_all(f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, coalesce(sum(k), 0)::BIGINT AS n,
           count(*) AS n_distinct, first(x ORDER BY k DESC, x) AS top_value, max(k) AS top_count
    FROM (SELECT {name} AS x, count(*) AS k FROM {table} WHERE x IS NOT NULL GROUP BY x)
    """ for table, name, dtype in _COLUMNS if dtype == "string")


def distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each string column's cardinality to check if it is too high to one-hot encode."""
    return _summarize_raw_tables(profiling.distinct_counts_approx, spark, data_dir)


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-width histogram of engagement scores with a data-driven bin count."""
    return exploration.histogram(load(spark, data_dir, _PROFILES), "engagement_score")


HISTOGRAM_SQL = """
WITH scores AS (
    SELECT engagement_score::DOUBLE AS x FROM social_profiles WHERE x IS NOT NULL
), grid AS (
    SELECT min(x) AS low, max(x) - min(x) AS span,
           nullif(quantile_cont(x, 0.75) - quantile_cont(x, 0.25), 0) AS iqr,
           greatest(ceil(log2(count(*)) + 1), ceil(span * cbrt(count(*)) / (2 * iqr)))::INT AS k
    FROM scores
), placed AS (
    SELECT least(floor((x - low) * k / span), k - 1) AS bin, count(*) AS n
    FROM scores, grid GROUP BY bin
)
SELECT bin::INT AS bin, low + bin * span / k AS lo, low + (bin + 1) * span / k AS hi,
       coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(k)) AS bin FROM grid) LEFT JOIN placed USING (bin)
"""


def density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a Gaussian kernel density estimate (KDE) of engagement scores on a grid."""
    return exploration.density_curve(
        load(spark, data_dir, _PROFILES), "engagement_score"
    )


DENSITY_CURVE_SQL = """
WITH scores AS (
    SELECT engagement_score::DOUBLE AS v FROM social_profiles WHERE v IS NOT NULL
), grid AS (
    SELECT unnest(range(200))::INT AS point, min(v) AS low, max(v) AS high,
           stddev_samp(v) * pow(count(*), -0.2) AS h
    FROM scores HAVING low < high
), curve AS (
    SELECT point, low + point * (high - low) / 199 AS x,
           (SELECT avg(exp(-pow((low + point * (high - low) / 199 - v) / h, 2) / 2)) FROM scores)
           / (h * sqrt(2 * pi())) AS estimate
    FROM grid
)
SELECT point, x, if(estimate < 1e-12, 0, estimate) AS density FROM curve
"""


def box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for purchase amounts: quartiles, whiskers and outlier count."""
    return exploration.box_summary(load(spark, data_dir, _PURCHASES), "purchase_amount")


BOX_SUMMARY_SQL = """
WITH amounts AS (
    SELECT purchase_amount::DOUBLE AS x, quantile_cont(x, 0.25) OVER () AS q1,
           median(x) OVER () AS median, quantile_cont(x, 0.75) OVER () AS q3,
           x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM customer_transactions
)
SELECT q1, median, q3, min(x) FILTER (inside) AS whisker_low,
       max(x) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS outliers
FROM amounts GROUP BY ALL
"""


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases with outlier amounts, along with the overall box plot statistics."""
    amounts_df = load(spark, data_dir, _PURCHASES).select(
        "transaction_id", "purchase_amount"
    )
    outliers_df, _ = exploration.box_outliers(amounts_df, "purchase_amount")
    return outliers_df


BOX_OUTLIERS_SQL = f"""
SELECT transaction_id, purchase_amount, if(purchase_amount < q1, 'low', 'high') AS side,
       box.* EXCLUDE (outliers)
FROM customer_transactions JOIN ({BOX_SUMMARY_SQL}) box
ON purchase_amount NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation for every pair of numeric purchase columns."""
    return exploration.correlation_matrix(load(spark, data_dir, _PURCHASES))


CORRELATION_MATRIX_SQL = sql.union_all(
    f"""
    SELECT '{a}' AS column_a, '{b}' AS column_b, count(x + y) AS n, {sql.to_double("corr(x, y)")} AS r
    FROM (SELECT {sql.to_double(a)} AS x, {sql.to_double(b)} AS y FROM customer_transactions)
    """
    for a, b in product(
        [
            name
            for name, dtype in _COLUMN_TYPES[_PURCHASES].items()
            if dtype != "string"
        ],
        repeat=2,
    )
)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count profiles per social media platform."""
    profiles_df = load(spark, data_dir, _PROFILES)
    if not (platform_column := roles.find_platform_column(profiles_df.columns)):
        raise SchemaError("The profiles have no platform column")
    return exploration.value_counts(profiles_df, platform_column)


VALUE_COUNTS_SQL = """
SELECT row_number() OVER (ORDER BY n DESC, value NULLS LAST)::INT AS position, *
FROM (SELECT social_media_platform AS value, count(*) AS n FROM social_profiles GROUP BY value)
"""


def top_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 12 most frequent values of the product target to show the class balance."""
    purchases_df = load(spark, data_dir, _PURCHASES)
    return exploration.top_values(
        purchases_df, roles.find_target_column(purchases_df.columns)
    )


TOP_CLASSES_SQL = """
SELECT row_number() OVER (ORDER BY n DESC, value NULLS LAST)::INT AS position, *
FROM (SELECT product_category AS value, count(*) AS n FROM customer_transactions GROUP BY value)
QUALIFY position <= 12
"""


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases per calendar month."""
    return exploration.monthly_counts(load(spark, data_dir, _PURCHASES))


MONTHLY_TREND_SQL = f"""
SELECT strftime({sql.parse_date("purchase_date")}, '%Y-%m') AS month, count(*) AS n
FROM customer_transactions GROUP BY month
"""


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the statistics for all six exploration panels in one run."""
    profiles_df = load(spark, data_dir, _PROFILES)
    purchases_df = load(spark, data_dir, _PURCHASES)
    return exploration.exploration_report(profiles_df, purchases_df)


EXPLORATION_REPORT_SQL = sql.union_all(
    [
        "SELECT 'engagement' AS panel, bin::VARCHAR AS item, n::DOUBLE AS value "
        f"FROM ({HISTOGRAM_SQL})",
        f"SELECT 'amount', * FROM (UNPIVOT ({BOX_SUMMARY_SQL}) ON COLUMNS(*))",
        f"SELECT 'correlation', column_a || '|' || column_b, r FROM ({CORRELATION_MATRIX_SQL})",
        f"SELECT 'classes', value, n FROM ({TOP_CLASSES_SQL})",
        f"SELECT 'platforms', value, n FROM ({VALUE_COUNTS_SQL})",
        f"SELECT 'months', month, n FROM ({MONTHLY_TREND_SQL})",
    ]
)
