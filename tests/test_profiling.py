"""Tests for profiling and exploration statistics on empty, constant and extreme-valued columns."""

import numpy as np
import pytest

from featurefuse.operators import exploration, profiling
from featurefuse.queries import customers, summaries
from tests.comparison import assert_rows_equal, collect_rows, run_sql

NAN = float("nan")


def test_empty_table_returns_one_summary_row_per_column(table):
    empty_df = table("x double, t string", [])
    assert_rows_equal(
        profiling.quality_report(empty_df),
        [("x", "double", 0, 0, 2, 0), ("t", "string", 0, 0, 2, 0)],
    )
    assert_rows_equal(profiling.describe_numeric(empty_df), [("x", 0, *[None] * 7)])
    assert_rows_equal(
        profiling.describe_numeric_approx(empty_df), [("x", 0, *[None] * 5)]
    )
    assert_rows_equal(
        profiling.describe_categorical(empty_df), [("t", 0, 0, None, None)]
    )
    assert_rows_equal(profiling.distinct_counts_approx(empty_df), [("t", 0, 0)])
    assert_rows_equal(exploration.correlation_matrix(empty_df), [("x", "x", 0, None)])
    assert_rows_equal(exploration.box_summary(empty_df, "x"), [(*[None] * 5, 0)])
    assert_rows_equal(exploration.box_outliers(empty_df, "x")[0], [])
    assert_rows_equal(exploration.histogram(empty_df, "x"), [])
    assert_rows_equal(exploration.density_curve(empty_df, "x"), [])
    assert_rows_equal(exploration.value_counts(empty_df, "t"), [])


def test_duplicate_count_treats_null_and_nan_as_equal(table):
    df = table(
        "x double, t string", [(NAN, "a"), (None, "a"), (None, "a"), (None, "a ")]
    )
    assert_rows_equal(
        profiling.quality_report(df),
        [("x", "double", 4, 4, 2, 2), ("t", "string", 0, 4, 2, 2)],
    )


def test_preview_returns_first_rows_in_ascending_order(table):
    preview_df = profiling.preview(table("x int", [(None,), (30,), (10,), (20,)]), 2)
    assert_rows_equal(preview_df.select("position", "x"), [(1, 10), (2, 20)])


def test_exploration_handles_constant_column(table):
    df = table("x double, y int", [(0.1, n) for n in range(7)])
    assert_rows_equal(exploration.histogram(df, "x"), [(0, -0.4, 0.6, 7)])
    assert_rows_equal(exploration.density_curve(df, "x"), [])
    assert_rows_equal(
        exploration.correlation_matrix(df).where("r IS NOT NULL"), [("y", "y", 7, 1.0)]
    )
    outliers_df, box_stats = exploration.box_outliers(df, "x")
    assert outliers_df.isEmpty() and box_stats == (0.1, 0.1, 0.1, 0.1, 0.1, 0)


def test_std_and_correlation_keep_precision_for_large_ids(table):
    df = table("id bigint, y int", [(2**62 + n, n * n) for n in range(10)])
    assert profiling.describe_numeric(df).first()["std"] == pytest.approx(
        np.std(range(10), ddof=1)
    )
    r = (
        exploration.correlation_matrix(df)
        .where("column_a = 'y' AND column_b = 'id'")
        .first()
        .r
    )
    assert r == pytest.approx(np.corrcoef(range(10), np.arange(10) ** 2)[0, 1])


def test_histogram_keeps_empty_bins_and_includes_max_in_last_bin(table):
    df = table("x int", [(0,), (1,), (9,), (None,)])
    assert_rows_equal(
        exploration.histogram(df, "x", 3),
        [(0, 0.0, 3.0, 2), (1, 3.0, 6.0, 0), (2, 6.0, 9.0, 1)],
    )


def test_value_on_iqr_fence_is_not_an_outlier(table):
    outliers_df, box_stats = exploration.box_outliers(
        table("x int", [(-4,), (0,), (1,), (2,), (5,)]), "x"
    )
    assert box_stats == (0, 1, 2, 0, 5, 1)
    assert_rows_equal(outliers_df.select("x", "side"), [(-4, "low")])


def test_tied_counts_are_ordered_by_value_with_null_last(table):
    df = table("t string", [(None,), ("b",), ("B",), ("z",), ("z",)])
    expected = [(1, "z", 2), (2, "B", 1), (3, "b", 1), (4, None, 1)]
    assert_rows_equal(exploration.value_counts(df, "t"), expected)
    assert_rows_equal(exploration.top_values(df, "t"), expected)
    assert_rows_equal(exploration.top_values(df, "t", 2), expected[:2])


def test_exploration_report_skips_panels_with_missing_columns(table):
    profiles_df = table("engagement_score int", [(1,)])
    purchases_df = table("purchase_amount int", [(2,)])
    panels_df = (
        exploration.exploration_report(profiles_df, purchases_df)
        .select("panel")
        .distinct()
    )
    assert_rows_equal(panels_df, [("engagement",), ("amount",), ("correlation",)])


def read_column_values(data_dir, table_name, column):
    values = run_sql(f"SELECT {column}::DOUBLE FROM {table_name}", data_dir)[
        0
    ].to_numpy()
    return values[~np.isnan(values)]


def assert_rank_within_tolerance(values, estimate, p):
    assert (values < estimate).sum() <= (p + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (p - 0.001) * len(values) - 1


def test_approx_quartiles_are_within_rank_tolerance(spark, data_dir):
    for table_name, column, n, minimum, *quartiles, maximum in collect_rows(
        summaries.describe_numeric_approx(spark, data_dir)
    ):
        values = read_column_values(data_dir, table_name, column)
        assert (n, minimum, maximum) == (len(values), values.min(), values.max())
        for estimate, p in zip(quartiles, (0.25, 0.5, 0.75)):
            assert_rank_within_tolerance(values, estimate, p)


def test_approx_median_imputes_only_missing_values(spark, data_dir):
    imputed = customers.fill_median_approx(spark, data_dir).toPandas()
    for column, flag_column in (
        ("purchase_amount", "amount_filled"),
        ("customer_rating", "rating_filled"),
    ):
        values = read_column_values(data_dir, "customer_transactions", column)
        assert sorted(imputed[column][~imputed[flag_column]]) == sorted(values)
        (estimate,) = imputed[column][imputed[flag_column]].unique()
        assert_rank_within_tolerance(values, estimate, 0.5)


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    exact = {
        row[:2]: row[2:4]
        for row in collect_rows(run_sql(summaries.DESCRIBE_CATEGORICAL_SQL, data_dir))
    }
    estimates = {
        row[:2]: row[2:]
        for row in collect_rows(summaries.distinct_counts_approx(spark, data_dir))
    }
    assert estimates == {
        k: (n, pytest.approx(d, rel=0.05, abs=2)) for k, (n, d) in exact.items()
    }
