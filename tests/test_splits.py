"""Tests that train/test splits have exact proportions and are independent of input order."""

import math
from collections import Counter

import numpy as np
import pytest

from featurefuse.operators import splits
from featurefuse.queries import preparation
from featurefuse.queries.customers import CUSTOMER_FEATURES_SQL
from tests.comparison import assert_matches_sql, assert_rows_equal, collect_rows

SCHEMA = "id bigint, label string"


def assert_largest_remainder_shares(split_df):
    counts = Counter(collect_rows(split_df.select("label", "split")))
    class_sizes = Counter(label for label, _ in counts.elements())
    n = class_sizes.total()
    n_test = math.ceil(class_sizes.total() / 5)
    extra_rows = {
        label: counts[label, "test"] - size * n_test // n
        for label, size in class_sizes.items()
    }
    assert sum(counts[label, "test"] for label in class_sizes) == n_test
    assert set(extra_rows.values()) <= {0, 1}
    remainders_rounded_up = [
        class_sizes[label] * n_test % n for label in class_sizes if extra_rows[label]
    ]
    remainders_rounded_down = [
        class_sizes[label] * n_test % n
        for label in class_sizes
        if not extra_rows[label]
    ]
    assert min(remainders_rounded_up, default=n) >= max(
        remainders_rounded_down, default=0
    )


def test_purchase_split_is_exact_and_uncorrelated_with_id(spark, data_dir):
    split_df = preparation.stratified_split(spark, data_dir)
    assert_largest_remainder_shares(split_df)
    ids, is_test = zip(
        *collect_rows(split_df.selectExpr("transaction_id", "split = 'test'"))
    )
    assert abs(np.corrcoef(ids, is_test)[0, 1]) < 0.05


def test_split_depends_on_seed_but_not_row_order(table):
    rows = [(n % 400, "abc"[n % 400 % 3]) for n in range(1000)]
    baseline = collect_rows(splits.stratified_split(table(SCHEMA, rows), "label"))
    assert_rows_equal(
        splits.stratified_split(table(SCHEMA, rows[::-1]).repartition(3), "label"),
        baseline,
    )
    reseeded_df = splits.stratified_split(table(SCHEMA, rows), "label", seed=7)
    assert Counter(collect_rows(reseeded_df)) != Counter(baseline)


def test_split_preserves_heavily_duplicated_rows(table, no_broadcast, caplog):
    rows = (
        [(1, "copies")] * 120_001 + [(None, "nulls")] * 9 + [(2, "single"), (3, None)]
    )
    split_df = splits.stratified_split(table(SCHEMA, rows), "label")
    assert_largest_remainder_shares(split_df)
    assert_rows_equal(
        split_df.groupBy("id", "label", "class_rows").count(),
        [(1, "copies", 120_001, 120_001), (None, "nulls", 9, 9), (2, "single", 1, 1)],
    )
    assert "1 labels have a single row" in caplog.text


def test_report_lists_all_singleton_labels(spark, table, tmp_path):
    singletons = [(i, f"only {i}") for i in range(25)]
    df = table(SCHEMA, [*singletons, (30, "pair"), (31, "pair"), (32, None)])
    splits.stratified_split(df, "label", ["id"], report=str(tmp_path))
    assert_rows_equal(
        spark.read.parquet(str(tmp_path)), [(label,) for _, label in singletons]
    )


def test_duplicates_do_not_bias_sampling_within_class(table):
    rows = [(0, "a")] * 5000 + [(i, "a") for i in range(1, 1001)]
    test_df = splits.filter_test_rows(
        splits.stratified_split(table(SCHEMA, rows), "label")
    )
    assert test_df.filter("id > 0").count() == pytest.approx(200, abs=45)


def test_split_handles_tiny_inputs_and_rejects_invalid_test_share(table):
    assert_rows_equal(splits.stratified_split(table(SCHEMA, []), "label"), [])
    assert_rows_equal(
        splits.stratified_split(table(SCHEMA, [(1, "a")]), "label"),
        [(1, "a", 1, "test")],
    )
    with pytest.raises(ValueError, match="test_share"):
        splits.stratified_split(table(SCHEMA, []), "label", test_share=1)


def test_grouped_split_assigns_each_group_to_one_split(table):
    rows = [
        (group, "ab"[group % 2]) for group in range(51) for _ in range(1 + group % 4)
    ]
    groups_df, split_df = splits.grouped_split(table(SCHEMA, rows), "label", "id")
    assert_largest_remainder_shares(groups_df)
    group_counts_df = split_df.groupBy("id", "label", "split").count()
    assert_rows_equal(
        group_counts_df,
        collect_rows(groups_df.select("id", "label", "split", "n_rows")),
    )


def test_merged_rows_are_split_by_purchase(spark, tiny_dir):
    purchases_df = preparation.grouped_split(spark, tiny_dir)
    assert_largest_remainder_shares(purchases_df)
    group_sizes_sql = f"""
        SELECT transaction_id, product_category AS label, count(*) AS n_rows
        FROM ({CUSTOMER_FEATURES_SQL}) WHERE label IS NOT NULL GROUP BY ALL
    """
    assert_matches_sql(purchases_df.drop("split"), group_sizes_sql, tiny_dir)


def test_duplicates_are_numbered_in_single_scan(spark, table, monkeypatch):
    monkeypatch.setattr(splits, "_COPIES_PER_CHUNK", 4)
    duplicate_counts = [1, 4, 5, 11]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = table(
        "amount double, label string",
        [(float(n), "a") for n in duplicate_counts for _ in range(n)],
    )
    split_df = splits.stratified_split_without_key(
        df.mapInArrow(count_rows, df.schema), "label"
    )
    numbered_rows = sorted(map(tuple, split_df.select("amount", splits.COPY).collect()))
    assert numbered_rows == [(n, i + 1) for n in duplicate_counts for i in range(n)]
    assert rows_read.value == sum(duplicate_counts)
