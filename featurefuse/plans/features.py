"""Jobs that build the three feature tables. Each overwrites any existing table at ``out``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from featurefuse.operators import audio, fusion, images, merging
from featurefuse.operators.roles import MEMBER_ID_COLUMN
from featurefuse.runtime import files
from featurefuse.runtime.concurrency import run_concurrently
from featurefuse.sources import csv_exports, csv_sinks, schemas, tables
from featurefuse.sources.corpus import (
    AUDIO,
    IMAGE,
    Modality,
    select_decoder_input,
    require_media,
)

FILE_METADATA_COLUMNS = (MEMBER_ID_COLUMN, "source_path")


def build_customer_features(
    profiles: DataFrame,
    purchases: DataFrame,
    out: str,
    join_key: str | None = None,
    date_formats: Sequence[str] = (),
    as_csv: bool = False,
) -> DataFrame:
    """Merge profiles with purchases, write Parquet or CSV, and return the stored rows."""
    merged_df = merging.customer_features(profiles, purchases, join_key, date_formats)
    return (
        csv_sinks.write_csv(merged_df, out)
        if as_csv
        else tables.write_table(merged_df, out)
    )


def build_customer_features_from_csv(
    profile_records: DataFrame,
    purchase_records: DataFrame,
    out: str,
    join_key: str | None = None,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Merge raw CSV records into a CSV directory, quarantining invalid records alongside it."""

    def parse_records(records: DataFrame, schema: str, table_name: str) -> DataFrame:
        quarantine_path = files.join_path(tables.rejects_path(out), table_name)
        return csv_exports.read_typed(records, schema, quarantine_path).drop(
            csv_exports.EXPORT_PATH
        )

    profiles, purchases = run_concurrently(
        profile_records.sparkSession,
        lambda: parse_records(profile_records, schemas.PROFILES_SCHEMA, "profiles"),
        lambda: parse_records(purchase_records, schemas.PURCHASES_SCHEMA, "purchases"),
    )
    return build_customer_features(
        profiles, purchases, out, join_key, date_formats, as_csv=True
    )


def _select_enrolment_files(corpus: DataFrame, modality: Modality) -> DataFrame:
    """Return the member, path and content of a corpus's media files; raise if there are none."""
    return select_decoder_input(require_media(corpus, modality), *FILE_METADATA_COLUMNS)


def decode_photos(
    photos: DataFrame,
    out: str,
    strict: bool = False,
    decoder: images.Decoder | None = None,
    upright: bool = False,
) -> tables.ValidationResult:
    """Write each photo's decoded pixels, and record unreadable photos in a rejects table."""
    decoded_df = images.load_images(
        _select_enrolment_files(photos, IMAGE), strict, decoder, upright
    )
    return tables.write_with_rejects(decoded_df, out, FILE_METADATA_COLUMNS)


def decode_recordings(
    recordings: DataFrame,
    out: str,
    strict: bool = False,
    decoder: audio.Decoder | None = None,
) -> tables.ValidationResult:
    """Write each recording's mono signal, and record unreadable files in a rejects table."""
    decoded_df = audio.load_clips(
        _select_enrolment_files(recordings, AUDIO), strict, decoder
    )
    return tables.write_with_rejects(decoded_df, out, FILE_METADATA_COLUMNS)


def build_image_features(
    photos: DataFrame,
    out: str,
    strict: bool = False,
    decoder: images.Decoder | None = None,
    upright: bool = False,
    packed: bool = False,
) -> tables.ValidationResult:
    """Write four feature rows per photo, and record unreadable photos in a rejects table."""
    files_df = _select_enrolment_files(photos, IMAGE)
    features_df = images.augmented_features(files_df, strict, decoder, upright, packed)
    return tables.write_with_rejects(features_df, out, FILE_METADATA_COLUMNS)


def build_audio_features(
    recordings: DataFrame,
    out: str,
    strict: bool = False,
    decoder: audio.Decoder | None = None,
) -> tables.ValidationResult:
    """Write four feature rows per recording, and record unreadable files in a rejects table."""
    features_df = audio.extract_augmented_features(
        _select_enrolment_files(recordings, AUDIO), strict, decoder
    )
    return tables.write_with_rejects(features_df, out, FILE_METADATA_COLUMNS)


def build_fused_table(
    merged_df: DataFrame, face_table: DataFrame, voice_table: DataFrame, out: str
) -> DataFrame:
    """Write the merged rows joined with each member's full mean face and voice vectors."""
    member_means = fusion.member_image_means(face_table), fusion.member_audio_means(
        voice_table
    )
    return tables.write_table(fusion.fuse(merged_df, *member_means), out)


def image_features(photos: DataFrame, packed: bool = False) -> DataFrame:
    """Compute the face feature table for one-off use, without writing it."""
    features_df = images.augmented_features(
        _select_enrolment_files(photos, IMAGE), packed=packed
    )
    return tables.split_rejects(features_df, ()).accepted


def audio_features(recordings: DataFrame) -> DataFrame:
    """Compute the voice feature table for one-off use, without writing it."""
    return tables.split_rejects(
        audio.extract_augmented_features(_select_enrolment_files(recordings, AUDIO)), ()
    ).accepted


def extract_unaugmented_features(
    photos: DataFrame, recordings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the ``features`` of all readable photos and recordings, without augmentation."""
    frames = images.load_images(_select_enrolment_files(photos, IMAGE))
    clips = audio.load_clips(_select_enrolment_files(recordings, AUDIO))
    return images.features(frames), audio.features(clips)
