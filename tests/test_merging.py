"""Tests for join key inference, merging and feature engineering on small tables."""

from datetime import date

import pytest

from featurefuse.errors import DataError, SchemaError
from featurefuse.operators import cleaning, fusion, merging, roles
from tests.comparison import assert_rows_equal

NAN = float("nan")


def test_column_role_inference_follows_priority_order():
    left_columns = ["x", "ID", "User_Id"]
    right_columns = ["x", "id", "user_id"]
    assert roles.find_join_key(left_columns, right_columns) == ("User_Id", "user_id")
    assert roles.find_join_key(["a", "b", "c"], ["c", "b"]) == ("b", "b")
    assert roles.find_join_key(["a"], ["b"]) is None
    assert (
        roles.find_customer_id_column(["order_id", "id_of_customer", "Client_ID"])
        == "Client_ID"
    )
    assert (
        roles.find_customer_id_column(["order_id", "id_of_customer"])
        == "id_of_customer"
    )
    assert roles.find_customer_id_column(["width", "order_id"]) == "order_id"
    assert roles.find_target_column(["product_category", "Item"]) == "Item"
    for find_column in (roles.find_customer_id_column, roles.find_target_column):
        with pytest.raises(SchemaError):
            find_column(["width"])


def test_join_fans_out_duplicate_keys_and_suffixes_conflicting_columns(table):
    profiles_df = table("score int, Customer_Id bigint", [(1, 7), (2, 7), (3, None)])
    purchases_df = table(
        "customer_id int, score int", [(7, 10), (7, 20), (7, 20), (None, 30)]
    )
    merged_df = merging.customer_features(profiles_df, purchases_df)
    assert merged_df.columns == ["score_social", "Customer_Id", "score_tx"]
    assert_rows_equal(
        merged_df, [(a, 7, b) for a in (1.0, 2.0) for b in (10.0, 20.0, 20.0)]
    )


def test_join_key_is_normalized_when_one_side_is_string(table):
    profiles_df = table("customer_id string", [("A007",), ("guest",)])
    merged_df = merging.customer_features(
        profiles_df, table("customer_id bigint", [(7,), (-7,), (8,)])
    )
    assert merged_df.columns == ["customer_id_social", "member_id", "customer_id_tx"]
    assert_rows_equal(merged_df, [("A007", "7", 7), ("A007", "7", -7)])


def test_median_imputation_uses_joined_rows_and_skips_id_columns(table):
    profiles_df = table("user_id int", [(1,), (1,), (1,), (2,), (3,)])
    purchases_df = table(
        "user_id int, order_id int, rating double",
        [
            (1, 5, 4.0),
            (2, 6, 1.0),
            (3, None, NAN),
            (9, 7, 0.0),
        ],
    )
    assert_rows_equal(
        merging.customer_features(profiles_df, purchases_df).filter("user_id = 3"),
        [(3, None, 4.0)],
    )


def test_raises_when_join_has_no_matches(table):
    with pytest.raises(DataError, match="No profile matches"):
        merging.customer_features(
            table("id double", [(1.0,), (NAN,)]), table("id double", [(NAN,)])
        )


def test_detects_date_columns_by_name_and_content(table):
    rows = [
        (1, " 2024-01-01 ", "happy", 3, date(2024, 1, 7)),
        (2, "07/01/2024", " ", None, None),
    ]
    df = table(
        "id int, Order_DATE string, sentiment string, lifetime int, due_date date", rows
    )
    assert cleaning.find_date_columns(df) == ["Order_DATE", "due_date"]
    features_df = cleaning.engineer_features(df, date_formats=["dd/MM/yyyy"])
    assert len(features_df.columns) == 5 + 2 * 4
    assert_rows_equal(
        features_df.select(
            "id", "sentiment", "lifetime", "Order_DATE_dow", "due_date_dow"
        ),
        [(1, "happy", 3.0, 0.0, 6.0), (2, "unknown", 3.0, 6.0, 6.0)],
    )


def test_drop_empty_columns_keeps_columns_with_any_value(table):
    df = table(
        "a double, b double, c string, d string",
        [(NAN, NAN, "", None), (None, 1.0, None, None)],
    )
    result_df = cleaning.drop_empty_columns(df)
    assert result_df.columns == ["b", "c"]
    assert_rows_equal(result_df, [(None, ""), (1.0, None)])


def test_member_key_falls_back_to_first_id_column_in_schema_order(table):
    def get_member_key(schema):
        return fusion.ensure_member_key(table(schema, [(1, 2)])).first().member_id

    assert get_member_key("user_id int, member_id int") == "2"
    assert get_member_key("ID int, customer_id int") == "1"
    assert get_member_key("customer_id_legacy int, order_id int") == "unknown"
