"""Per-member queries across the customer tables and both media corpora."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurefuse.functions import series
from featurefuse.operators import fusion, inventory, merging
from featurefuse.plans import diagnostics, features
from featurefuse.queries.customers import (
    CUSTOMER_FEATURES_SQL,
    NORMALIZE_ID_SQL,
    load_raw_tables,
)
from featurefuse.queries.files import MEDIA_SCAN_SQL, captures, load_corpora
from featurefuse.runtime.concurrency import run_concurrently
from featurefuse.sources.tables import load

_OUTPUT_COLUMNS = (
    "transaction_id",
    "customer_id_new",
    "social_media_platform",
    "engagement_score",
    "purchase_interest_score",
    "review_sentiment",
    "purchase_amount",
    "purchase_date",
    "customer_rating",
)


def member_image_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each member's face features over all their photos and augmentations."""
    return fusion.member_image_means(
        features.image_features(load(spark, data_dir, "face_files"))
    )


def member_audio_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each member's voice features over all their recordings and augmentations."""
    means_df = fusion.member_audio_means(
        features.audio_features(load(spark, data_dir, "voice_files"))
    )
    duration = F.element_at("aud_features", -1).alias("aud_duration_sec")
    return means_df.select("member_id", "n_rows", duration, "aud_features")


def capture_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift between the enrolment media and the sign-in captures."""
    enrolment_features = features.extract_unaugmented_features(
        *load_corpora(spark, data_dir)
    )
    return diagnostics.compute_capture_drift(
        *enrolment_features, *captures(spark, data_dir)
    )


def fused_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each member's mean face and voice vectors and their summary columns to the merged table."""
    merged, faces, voices = run_concurrently(
        spark,
        lambda: merging.customer_features(*load_raw_tables(spark, data_dir)),
        lambda: member_image_means(spark, data_dir),
        lambda: member_audio_means(spark, data_dir),
    )
    face_vector = F.col("img_features")
    voice_vector = F.col("aud_features")
    return fusion.fuse(
        merged,
        faces.withColumns(
            {
                "img_size": F.array_size(face_vector),
                "img_sum": series.total(face_vector),
            }
        ),
        voices.select(
            "member_id",
            voice_vector,
            F.size(voice_vector).alias("aud_size"),
            "aud_duration_sec",
        ),
    )


def fuse_modalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return :func:`fused_rows` without the feature vector columns."""
    return fused_rows(spark, data_dir).drop("img_features", "aud_features")


def member_row_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the merged row used as the product model's input for each known member."""
    profiles, purchases = load_raw_tables(spark, data_dir)
    members = fusion.known_members(profiles, load(spark, data_dir, "face_files"))
    merged = merging.customer_features(profiles, purchases).select(
        "member_id", *_OUTPUT_COLUMNS
    )
    return fusion.get_first_row_per_member(merged, members, _OUTPUT_COLUMNS[:6]).select(
        "member_id",
        "used_fallback",
        F.col("row.member_id").alias("row_member_id"),
        *[f"row.{name}" for name in _OUTPUT_COLUMNS],
    )


MEMBER_ROW_LOOKUP_SQL = f"""
WITH merged AS (
    SELECT *, row_number() OVER (ORDER BY {", ".join(_OUTPUT_COLUMNS[:6])}) AS place
    FROM ({CUSTOMER_FEATURES_SQL})
), members AS (
    SELECT member_id FROM ({NORMALIZE_ID_SQL}) WHERE member_id IS NOT NULL
    UNION
    SELECT member_id FROM ({MEDIA_SCAN_SQL}) WHERE modality = 'image'
), chosen AS (
    SELECT member_id, min(place) AS own FROM members LEFT JOIN merged USING (member_id) GROUP BY ALL
)
SELECT chosen.member_id, own IS NULL AS used_fallback, merged.member_id AS row_member_id,
       {", ".join(_OUTPUT_COLUMNS)}
FROM chosen JOIN merged ON place = coalesce(own, 1)
"""


def enrolment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each enrolled member has face, voice and customer data."""
    merge_coverage_df = merging.merge_coverage(*load_raw_tables(spark, data_dir))
    return inventory.enrolment_coverage(
        inventory.list_media_files(*load_corpora(spark, data_dir)), merge_coverage_df
    )


ENROLMENT_COVERAGE_SQL = f"""
WITH enrolled AS (
    SELECT member_id, count(*) FILTER (modality = 'image') AS image_files,
           count(*) FILTER (modality = 'audio') AS audio_files
    FROM ({MEDIA_SCAN_SQL}) GROUP BY member_id
)
SELECT member_id, image_files, audio_files, count(transaction_id) AS merged_rows,
       least(image_files, audio_files, count(transaction_id)) > 0 AS complete
FROM enrolled LEFT JOIN ({CUSTOMER_FEATURES_SQL}) USING (member_id)
GROUP BY member_id, image_files, audio_files
"""
