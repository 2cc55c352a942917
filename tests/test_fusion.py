"""Tests for per-member means, feature fusion and per-member row selection."""

import numpy as np

from featurefuse.operators import fusion
from featurefuse.queries import members, voices
from featurefuse.queries.customers import CUSTOMER_FEATURES_SQL
from tests.comparison import assert_rows_equal, collect_rows


def reference_means(features_df):
    vectors_by_member = {}
    for member_id, vector in collect_rows(features_df.select("member_id", "features")):
        vectors_by_member.setdefault(member_id, []).append(vector)
    return {
        member_id: (len(vectors), np.mean(vectors, axis=0).tolist())
        for member_id, vectors in vectors_by_member.items()
    }


def test_fuse_joins_each_modality_independently_on_exact_key(table, no_broadcast):
    merged_df = table("user_id int", [(11,), (7,), (7,), (None,)])
    image_df = table(
        "member_id string, img array<double>", [("member_11", [1.0]), ("7", [2.0])]
    )
    audio_df = table("member_id string, aud array<double>", [("11", [3.0])])
    assert_rows_equal(
        fusion.fuse(merged_df, image_df, audio_df),
        [
            (11, "11", None, [3.0]),
            (7, "7", [2.0], None),
            (7, "7", [2.0], None),
            (None,) * 4,
        ],
    )


def test_first_row_per_member_does_not_mix_values_across_rows(table):
    rows = [("a", None, 5, 1), ("a", "x", 5, None), ("a", "a", 6, 2), ("b", "z", 4, 3)]
    merged_df = table(
        "member_id string, note string, transaction_id int, amount int", rows
    )
    members_df = table("member_id string", [("a",), ("new",)])
    expected = [("a", False, *rows[1]), ("new", True, *rows[3])]
    for fallback, expected_rows in ((True, expected), (False, expected[:1])):
        result_df = fusion.get_first_row_per_member(
            merged_df, members_df, fallback=fallback
        )
        assert_rows_equal(
            result_df.select("member_id", "used_fallback", "row.*").toDF(*"abcdef"),
            expected_rows,
        )
