"""Tests for sign-in decisions and classifier metrics on handwritten cases."""

import math

from featurefuse.operators import gates, metrics
from featurefuse.sources import schemas
from tests.comparison import assert_rows_equal

NAN = float("nan")


def test_authorization_requires_both_face_and_voice_checks(table):
    cases = [
        ("ann", 0.55, "ann", 0.55, "authorized"),
        ("ann", 0.549, "ann", 0.9, "denied_face"),
        ("Unauthorized", 0.99, "Unauthorized", 0.99, "denied_face"),
        ("ann", NAN, "ann", 0.9, "denied_face"),
        (None, None, "ann", 0.9, "denied_face"),
        ("ann", 0.9, "Ann", 0.9, "denied_voice"),
        ("ann", 0.9, "ann", 0.549, "denied_voice"),
        ("ann", 0.9, "ann", NAN, "denied_voice"),
        ("ann", 0.9, None, None, "denied_voice"),
    ]
    schema = (
        "threshold double, face_member string, face_confidence double, voice_member string, "
        "voice_confidence double, expected string"
    )
    decisions_df = gates.add_decision(table(schema, [(0.55, *case) for case in cases]))
    assert_rows_equal(decisions_df.filter("decision <> expected"), [])
    assert_rows_equal(
        decisions_df.filter("decision = 'denied_face' AND voice_member IS NOT NULL"), []
    )


def test_product_is_returned_only_when_authorized(table, no_broadcast):
    predictions_df = table(
        "source_path string, predicted string, confidence double", [("a", "ann", 0.7)]
    )
    products_df = table(
        "member_id string, product string, used_fallback boolean",
        [("ann", "Toys", False)],
    )
    attempts = [
        (1, None, "a", "a", NAN),
        (2, None, "a", "a", 0.8),
        (3, None, "a", "?", None),
        (4, None, None, "a", 0.0),
    ]
    decisions_df = gates.decide_attempts(
        table(schemas.ATTEMPTS_SCHEMA, attempts),
        predictions_df,
        predictions_df,
        products_df,
        0.6,
    )
    assert_rows_equal(
        decisions_df.drop("attempted_at", "face_image", "voice_audio"),
        [
            (1, 0.6, True, True, "ann", 0.7, "ann", 0.7, "authorized", "Toys", False),
            (2, 0.8, True, True, "ann", 0.7, None, None, "denied_face", None, None),
            (3, 0.6, True, False, "ann", 0.7, None, None, "denied_voice", None, None),
            (4, 0.0, False, True, None, None, None, None, "denied_face", None, None),
        ],
    )


def test_threshold_sweep_returns_all_thresholds_for_empty_log(table):
    sweep_df = gates.threshold_sweep(table(schemas.RECOGNITION_LOG_SCHEMA, []))
    assert_rows_equal(
        sweep_df, [(percent, 0, 0, 0, 0, 0) for percent in range(0, 101, 5)]
    )


def test_metrics_match_hand_computed_values(table):
    rows = [
        (1, "a", "a", 0.8),
        (1, "a", "b", 0.4),
        (1, "b", "b", 0.7),
        (1, "b", "b", 0.9),
    ]
    rows += [(2, "a", "c", None), (2, "a", "a", 1.0), (3, "a", "b", 0.0)]
    predictions_df = table(
        "run int, label string, predicted string, p_true double", rows
    )
    assert_rows_equal(
        metrics.summary(predictions_df, ["run"]),
        [
            (1, 4, 0.75, (2 / 3 + 4 / 5) / 2, -math.log(0.8 * 0.4 * 0.7 * 0.9) / 4),
            (2, 2, 0.5, 2 / 3, None),
            (3, 1, 0.0, 0.0, 52 * math.log(2)),
        ],
    )
