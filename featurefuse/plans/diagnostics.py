"""Diagnostic reports: input profiling before training, and model and sign-in audits after it."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurefuse.models.identity import FACE, VOICE
from featurefuse.operators import (
    audio,
    drift,
    exploration,
    gates,
    images,
    inventory,
    merging,
    metrics,
    profiling,
    verification,
)
from featurefuse.operators.roles import MEMBER_ID_COLUMN
from featurefuse.plans.options import DEFAULT_OPTIONS, Options
from featurefuse.runtime import files
from featurefuse.runtime.concurrency import run_concurrently
from featurefuse.sources import tables
from featurefuse.sources.corpus import (
    AUDIO,
    IMAGE,
    Modality,
    select_decoder_input,
    file_size,
    filter_media_files,
)
from featurefuse.sources.csv_sinks import FEATURE_PREFIX
from featurefuse.sources.reports import parse_reports, write_reports

# The voice features whose distributions are profiled.
KEY_AUDIO_FEATURES = (
    "mfcc_1_mean",
    "rolloff_mean",
    "centroid_mean",
    "rms_mean",
    "duration_sec",
)


def profile_audio_features(
    features: DataFrame, output_dir: str
) -> dict[str, DataFrame]:
    """Write ``histograms``, ``densities`` and ``rows_per_member`` under ``output_dir``.

    Key features that are missing from the table are skipped.
    """
    feature_cols = [name for name in KEY_AUDIO_FEATURES if name in features.columns]
    reports = {
        "histograms": lambda: exploration.histograms(features, feature_cols, "sturges"),
        "densities": lambda: exploration.density_curves(features, feature_cols),
        "rows_per_member": lambda: features.groupBy(MEMBER_ID_COLUMN).agg(
            F.count("*").alias("n_rows")
        ),
    }
    return _write_all_reports(features.sparkSession, reports, output_dir)


def profile_raw_tables(
    profiles: DataFrame, purchases: DataFrame, output_dir: str
) -> dict[str, DataFrame]:
    """Write all validation and exploration reports for the two raw tables under ``output_dir``."""
    raw_tables = {"profiles": profiles, "purchases": purchases}
    reports = {
        "profiles_preview": lambda: profiling.preview(profiles),
        "purchases_preview": lambda: profiling.preview(purchases),
        "quality": lambda: profiling.summarize_tables(
            profiling.quality_report, raw_tables
        ),
        "numeric_columns": lambda: profiling.summarize_tables(
            profiling.describe_numeric, raw_tables
        ),
        "text_columns": lambda: profiling.summarize_tables(
            profiling.describe_categorical, raw_tables
        ),
        "merge_coverage": lambda: merging.merge_coverage(profiles, purchases),
        "panels": lambda: exploration.exploration_report(profiles, purchases),
    }
    return _write_all_reports(profiles.sparkSession, reports, output_dir)


def profile_corpora(
    photos: DataFrame, recordings: DataFrame, output_dir: str
) -> dict[str, DataFrame]:
    """Write the file ``listing``, ``counts`` and ``preview`` reports for both corpora."""
    listing_df = inventory.list_media_files(photos, recordings)
    reports = {
        "listing": lambda: listing_df,
        "counts": lambda: inventory.count_files(listing_df),
        "preview": lambda: inventory.select_preview_files(photos, recordings),
    }
    return _write_all_reports(photos.sparkSession, reports, output_dir)


def find_unreadable_media(
    photos: DataFrame, recordings: DataFrame, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the media files that fail to decode, with their member, size and ``reason``."""

    def find_decode_failures(
        corpus: DataFrame, modality: Modality, load_fn: Callable
    ) -> DataFrame:
        media_df = filter_media_files(corpus, modality)
        decoded_df = load_fn(
            select_decoder_input(
                media_df, "source_path", MEMBER_ID_COLUMN, file_size(media_df)
            )
        )
        rejected_df = tables.split_rejects(
            decoded_df, ["source_path", MEMBER_ID_COLUMN, "n_bytes"]
        ).rejected
        return rejected_df.select(F.lit(modality.name).alias("modality"), "*")

    image_failures = find_decode_failures(
        photos, IMAGE, partial(images.load_images, decoder=options.image_decoder)
    )
    audio_failures = find_decode_failures(
        recordings, AUDIO, partial(audio.load_clips, decoder=options.audio_decoder)
    )
    return image_failures.union(audio_failures).withColumnRenamed(
        tables.ERROR_COLUMN, "reason"
    )


def select_unaugmented_features(
    face_table: DataFrame, voice_table: DataFrame
) -> list[DataFrame]:
    """Return the ``features`` of the unaugmented rows of both stored feature tables."""
    feature_tables = (FACE, face_table), (VOICE, voice_table)
    return [
        df.filter("augmentation = 'original'").select(recogniser.vector())
        for recogniser, df in feature_tables
    ]


def compute_capture_drift(
    enrolled_faces: DataFrame,
    enrolled_voices: DataFrame,
    frames: DataFrame,
    clips: DataFrame,
) -> DataFrame:
    """Compute feature drift between captured media and the unaugmented enrolment ``features``."""
    face_feature_names = [f"{FEATURE_PREFIX}{index}" for index in range(FACE.width)]
    face_drift = drift.feature_drift(
        enrolled_faces, FACE.extract(frames), face_feature_names
    )
    voice_drift = drift.feature_drift(
        enrolled_voices, VOICE.extract(clips), audio.FEATURE_NAMES
    )
    labelled_face_drift = face_drift.select(F.lit(IMAGE.name).alias("modality"), "*")
    return labelled_face_drift.union(voice_drift.select(F.lit(AUDIO.name), "*"))


def audit_sign_ins(log_df: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Write gate decisions, recogniser metrics and a threshold sweep for a recognition log."""
    predictions = metrics.extract_logged_predictions(log_df)
    trials = verification.extract_trials(log_df)
    reports = {
        "decisions": lambda: gates.apply_gates(log_df),
        "face_gate": lambda: gates.apply_face_gate(log_df),
        "thresholds": lambda: gates.threshold_sweep(log_df),
        "metrics": lambda: metrics.summary(predictions, metrics.PER_RECOGNISER),
        "members": lambda: metrics.classification_report(
            predictions, metrics.PER_RECOGNISER
        ),
        "error_rates": lambda: verification.compute_error_rates(
            trials, metrics.PER_RECOGNISER
        ),
    }
    return _write_all_reports(log_df.sparkSession, reports, output_dir)


def collect_reports(report_files: DataFrame, output_path: str) -> DataFrame:
    """Return one row per run and model, write them as nested JSON, and record unreadable reports."""
    parsed_df, unreadable_df = parse_reports(report_files)
    run_concurrently(
        report_files.sparkSession,
        lambda: write_reports(parsed_df, output_path),
        lambda: tables.write_table(unreadable_df, tables.rejects_path(output_path)),
    )
    return parsed_df


def _write_all_reports(
    spark: SparkSession, reports: Mapping[str, Callable[[], DataFrame]], output_dir: str
) -> dict[str, DataFrame]:
    def write_report(name: str) -> DataFrame:
        return tables.write_table(reports[name](), files.join_path(output_dir, name))

    return dict(
        zip(
            reports,
            run_concurrently(spark, *[partial(write_report, name) for name in reports]),
        )
    )
