"""Tests for queries on small synthetic datasets with hand-computed expected results."""

import math

import numpy as np
import pytest

from featurefuse.operators import drift, verification
from featurefuse.plans import diagnostics
from featurefuse.queries import (
    customers,
    decisions,
    files,
    members,
    preparation,
    summaries,
    voices,
)
from tests.comparison import assert_rows_equal, collect_rows
from tests.media import make_noise_image, encode_png, encode_wav

NAN = math.nan
PHOTO = encode_png(make_noise_image(2, 2))
RECORDING = encode_wav([0] * 80)


@pytest.fixture(scope="module")
def folder(data_folder):
    ann_scores = [("ann", 0.75), ("bob", 0.25)]
    bob_scores = [("ann", 0.4), ("bob", 0.6)]
    return data_folder(
        social_profiles=[
            ("A01", "web", 0, NAN, None),
            ("a1", "web", 2, 1.0, None),
            ("A2", "app", None, 1.0, None),
        ],
        customer_transactions=[
            (1, 14, 5, "x", " Toys ", NAN),
            (1, 11, None, None, "Toys", 2.0),
            (1, 12, 7, "y", "books", 3.0),
            (3, 13, 8, "z", None, 4.0),
        ],
        face_files=[
            ("1/b.PNG", None, PHOTO),
            ("1/a.jpg", None, b""),
            ("2/c.txt", None, b""),
        ],
        voice_files=[("x/1/d.wav", None, RECORDING), ("3/e.ogg", None, None)],
        recognition_log=[
            (1, None, "v1", "ann", None, ann_scores, ann_scores),
            (1, None, "v1", "ann", None, ann_scores, ann_scores),
            (2, None, "v1", "ann", 0.7, bob_scores, bob_scores),
            (3, None, "v1", "bob", None, [("Unauthorized", 1.0)], None),
            (4, None, "v1", None, NAN, [], ann_scores),
        ],
    )


def test_merge_coverage(spark, folder):
    result_df = customers.merge_coverage(spark, folder)
    assert_rows_equal(
        result_df.select("member_id", "merged_rows"), [("1", 6), ("2", 0), ("3", 0)]
    )


def test_labels_are_cleaned_encoded_and_weighted(spark, folder):
    assert_rows_equal(
        preparation.class_weights(spark, folder), [("Toys", 2, 0.75), ("books", 1, 1.5)]
    )
    encoded_df = preparation.label_encode(spark, folder).select(
        "transaction_id", "label_index"
    )
    assert_rows_equal(encoded_df, [(14, 0), (11, 0), (12, 1)])


def test_features_are_separated_from_label(spark, folder):
    result_df = preparation.select_features_label(spark, folder).where(
        "transaction_id IN (13, 14)"
    )
    assert_rows_equal(
        result_df,
        [(14, " Toys ", [1, 14, 5, None], ["x"]), (13, None, [3, 13, 8, 4], ["z"])],
    )


def test_media_inventory_preview_and_enrolment_coverage(spark, folder):
    counts = [
        ("member", "image", "1", 2),
        ("member", "audio", "1", 1),
        ("member", "audio", "3", 1),
    ]
    totals = [("modality", "image", None, 2), ("modality", "audio", None, 2)]
    assert_rows_equal(
        files.media_inventory(spark, folder),
        [*counts, *totals, ("total", None, None, 4)],
    )
    preview_df = files.preview_rows(spark, folder).select("position", "file_name")
    assert_rows_equal(
        preview_df, [(1, "a.jpg"), (2, "b.PNG"), (1, "e.ogg"), (2, "d.wav")]
    )
    coverage_df = members.enrolment_coverage(spark, folder)
    assert_rows_equal(coverage_df, [("1", 2, 1, 6, True), ("3", 0, 1, 0, False)])


def test_unreadable_media_are_listed(spark, folder):
    expected = [("image", "1/a.jpg", "1", 0), ("audio", "3/e.ogg", "3", None)]
    assert_rows_equal(
        files.unreadable_media(spark, folder),
        [(*row, "no content") for row in expected],
    )


def test_preview_orders_by_code_point_and_shows_nan_as_null(spark, folder):
    result_df = summaries.table_preview(spark, folder).where("position IN (1, 3)")
    assert_rows_equal(
        result_df.select(
            "position", "customer_id_new", "purchase_interest_score", "transaction_id"
        ),
        [
            (1, "A01", None, None),
            (3, "a1", 1.0, None),
            (1, None, None, 11),
            (3, None, None, 13),
        ],
    )


def test_density_curve_matches_gaussian_kde_of_two_scores(spark, folder):
    bandwidth = math.sqrt(2) * 2**-0.2

    def gaussian_kernel(distance):
        return math.exp(-((distance / bandwidth) ** 2) / 2) / (
            bandwidth * math.sqrt(2 * math.pi)
        )

    grid = enumerate(np.linspace(0, 2, 200))
    expected = [
        (i, x, (gaussian_kernel(x) + gaussian_kernel(2 - x)) / 2) for i, x in grid
    ]
    assert_rows_equal(summaries.density_curve(spark, folder), expected)


def test_face_gate_reports_rejection_reasons(spark, folder):
    result_df = decisions.face_gate(spark, folder).select(
        "check_id", "threshold", "reason"
    )
    rejections = [
        (2, 0.7, "low_confidence"),
        (3, 0.55, "stranger"),
        (4, 0.55, "no_score"),
    ]
    assert_rows_equal(result_df, [(1, 0.55, None), *rejections])


def test_confusion_matrix_counts_each_audited_check_once(spark, folder):
    result_df = decisions.confusion_matrix(spark, folder).where("modality = 'face'")
    expected = [("ann", "ann", 1), ("ann", "bob", 1), ("bob", "Unauthorized", 1)]
    assert_rows_equal(result_df.select("label", "predicted", "n"), expected)


def test_higher_threshold_trades_false_accepts_for_false_rejects(spark, folder):
    result_df = decisions.threshold_sweep(spark, folder).where(
        "threshold_pct IN (60, 75, 80)"
    )
    assert_rows_equal(
        result_df, [(60, 2, 0, 2, 1, 1), (75, 3, 0, 1, 0, 2), (80, 4, 0, 0, 0, 3)]
    )


def test_error_rates_across_score_ranges(table, no_coalescing):
    scores = {
        "mixed": ([0.5, 0.9], [0.1, 0.2, 0.5, 0.7]),
        "tied": ([0.5], [0.5]),
        "one": ([1], []),
    }
    trials = [
        (group, p, is_genuine)
        for group, scores_by_class in scores.items()
        for is_genuine, class_scores in zip((True, False), scores_by_class)
        for p in class_scores
    ]
    result_df = verification.compute_error_rates(
        table("g string, p double, is_genuine boolean", trials), ["g"]
    )
    expected = [
        ("mixed", 2, 4, 0.7, 0.25, 0.5, 0.375, 6.5 / 8),
        ("tied", 1, 1, *[None] * 4, 0.5),
    ]
    assert_rows_equal(result_df, expected)


def test_drift_is_normalized_by_enrolled_std(table):
    enrolled_df = table("features array<double>", [([1.0, 5.0],), ([5.0, 5.0],)])
    captured_df = table("features array<double>", [([2.0, 6.0],)])
    assert_rows_equal(
        drift.feature_drift(enrolled_df, captured_df, ["a", "b"]),
        [
            (0, "a", 2, 3.0, 2.0, 1, 2.0, 0.0, -0.5),
            (1, "b", 2, 5.0, 0.0, 1, 6.0, 0.0, None),
        ],
    )
    no_captures_df = drift.feature_drift(
        enrolled_df, captured_df.limit(0), ["a", "b"]
    ).where("position = 0")
    assert_rows_equal(no_captures_df, [(0, "a", 2, 3.0, 2.0, 0, None, None, None)])


def test_drift_and_densities_match_voice_feature_table(spark, tiny_dir):
    voice_features = voices.build_voice_feature_table(spark, tiny_dir).toPandas()
    durations = voice_features.query("augmentation == 'original'")["duration_sec"]
    report = (
        members.capture_feature_drift(spark, tiny_dir).toPandas().set_index("feature")
    )
    assert report["modality"].value_counts().to_dict() == {"image": 8196, "audio": 69}
    duration_stats = report.loc[
        "duration_sec", ["position", "n_enrolled", "mean_enrolled", "std_enrolled"]
    ]
    assert duration_stats.tolist() == pytest.approx(
        [68, len(durations), durations.mean(), durations.std(ddof=0)]
    )

    density_rows = collect_rows(voices.audio_feature_density(spark, tiny_dir))
    assert len(density_rows) == 5 * 200
    for feature, _, n, bandwidth, x, density in density_rows:
        assert (n, bandwidth) == pytest.approx(
            (len(voice_features), voice_features[feature].std() * n**-0.2)
        )
        kernels = np.exp(
            -(((x - voice_features[feature]) / bandwidth) ** 2) / 2
        ) / math.sqrt(2 * math.pi)
        assert density == pytest.approx(kernels.mean() / bandwidth)


def test_audio_profile_skips_missing_feature_columns(table, tmp_path):
    features_df = table("member_id string, rms_mean double", [("a", 1.0), ("a", 2.0)])
    reports = diagnostics.profile_audio_features(features_df, str(tmp_path))
    for name in ("histograms", "densities"):
        assert_rows_equal(reports[name].select("feature").distinct(), [("rms_mean",)])
