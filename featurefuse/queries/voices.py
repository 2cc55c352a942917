"""Decoding, augmentation and feature extraction for enrolment recordings and microphone clips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featurefuse.operators import audio
from featurefuse.plans import diagnostics, features, refresh
from featurefuse.runtime.scratch import new_scratch_path
from featurefuse.sources.tables import load

BACKFILL_CUTOFF = "2025-01-01 00:00:00"

_LABEL_COLUMNS = ("member_id", "source_path", "augmentation")
_VALID_CLIPS_SQL = """
SELECT *, len(samples) AS n FROM voice_captures
WHERE sample_rate > 0 AND n > 0 AND n = len(list_filter(samples, lambda x: isfinite(x)))
"""


def build_voice_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the voice feature table and return it with its 69 named feature columns."""
    output_path = new_scratch_path(spark, "audio-features")
    return features.build_audio_features(
        load(spark, data_dir, "voice_files"), output_path
    ).accepted


def audio_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the recording corpus into mono signals, reporting undecodable files separately."""
    output_path = new_scratch_path(spark, "clips")
    return features.decode_recordings(
        load(spark, data_dir, "voice_files"), output_path
    ).accepted


def audio_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the voice feature table: 69 features for each of a recording's four variants."""
    return build_voice_feature_table(spark, data_dir).select(
        *_LABEL_COLUMNS, "duration_sec", audio.feature_vector()
    )


def audio_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a voice feature store up to a cutoff date, then incrementally load the rest."""
    recordings_df = load(spark, data_dir, "voice_files")
    store_path = new_scratch_path(spark, "audio-store")
    refresh.refresh_audio_features(
        recordings_df, store_path, modified_before=BACKFILL_CUTOFF
    )
    features_df = refresh.refresh_audio_features(recordings_df, store_path).accepted
    return features_df.select(
        *_LABEL_COLUMNS, "loaded_in", "duration_sec", audio.feature_vector()
    )


def audio_feature_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of five key voice features as a pre-training check."""
    output_path = new_scratch_path(spark, "audio-diagnostics")
    return diagnostics.profile_audio_features(
        build_voice_feature_table(spark, data_dir), output_path
    )["histograms"]


def audio_feature_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute density estimates of five key voice features as a pre-training check."""
    output_path = new_scratch_path(spark, "audio-diagnostics")
    return diagnostics.profile_audio_features(
        build_voice_feature_table(spark, data_dir), output_path
    )["densities"]


def audio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the voice model's input feature vector for every microphone clip."""
    return audio.features(load(spark, data_dir, "voice_captures"))


def audio_add_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add deterministic, low-amplitude Gaussian noise to every clip."""
    return audio.add_noise(load(spark, data_dir, "voice_captures"))


def audio_time_stretch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time-stretch every clip to 0.9x speed, preserving pitch."""
    return audio.time_stretch(load(spark, data_dir, "voice_captures"))


def audio_pitch_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pitch-shift every clip up two semitones, preserving duration."""
    return audio.pitch_shift(load(spark, data_dir, "voice_captures"))


def audio_augment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand every clip into its four training variants."""
    return audio.augment(load(spark, data_dir, "voice_captures")).select(
        "source_path",
        "augmentation",
        "sample_rate",
        "n_samples",
        audio.duration(),
        "samples",
    )


def audio_mfcc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 13 mel-frequency cepstral coefficients (MFCCs) for every frame of every clip."""
    return audio.mfcc(load(spark, data_dir, "voice_captures"))


def audio_rolloff_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spectral roll-off and centroid of every frame of every clip."""
    return audio.rolloff_centroid(load(spark, data_dir, "voice_captures"))


def audio_spectrogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every clip's spectrogram in decibels relative to its peak."""
    return audio.spectrogram(load(spark, data_dir, "voice_captures"))


def audio_zcr_rms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the zero-crossing rate and RMS energy of every frame of every clip."""
    return audio.zcr_rms(load(spark, data_dir, "voice_captures"))


AUDIO_ZCR_RMS_SQL = f"""
WITH numbered AS (
    SELECT source_path, samples, unnest(range(1 + n // 512))::INT AS frame
    FROM ({_VALID_CLIPS_SQL})
), frames AS (
    SELECT source_path, frame,
           samples[greatest(512 * frame - 1023, 1):512 * frame + 1024]::DOUBLE[] AS x
    FROM numbered
)
SELECT source_path, frame,
       len(list_filter(list_zip(x, x[2:]), lambda p: (p[1] < -1e-10) <> (p[2] < -1e-10)))
           / 2048 AS zcr,
       sqrt(list_dot_product(x, x) / 2048) AS rms
FROM frames
"""


def series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each clip's duration and the mean, standard deviation, min and max of its samples."""
    return audio.summarize_signals(load(spark, data_dir, "voice_captures"))


SERIES_SUMMARY_SQL = f"""
SELECT source_path, n::INT AS n_samples, n / sample_rate AS duration_sec, avg(x) AS signal_mean,
       stddev_pop(x) AS signal_std, min(x) AS signal_min, max(x) AS signal_max
FROM (SELECT source_path, n, sample_rate, unnest(samples)::DOUBLE AS x FROM ({_VALID_CLIPS_SQL}))
GROUP BY source_path, n, sample_rate
"""


def audio_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every clip's peak amplitude envelope for waveform plots."""
    return audio.envelope(load(spark, data_dir, "voice_captures"))


AUDIO_ENVELOPE_SQL = f"""
WITH instants AS (
    SELECT source_path, greatest(1, n // 11025)::INT AS block_size,
           unnest(samples) AS x, unnest(range(n)) AS t
    FROM ({_VALID_CLIPS_SQL})
), blocks AS (
    SELECT source_path, block_size, t // block_size AS block, max(abs(x)) AS peak
    FROM instants GROUP BY ALL HAVING count(*) = block_size
)
SELECT source_path, block_size, list(peak ORDER BY block) AS envelope FROM blocks GROUP BY ALL
"""
