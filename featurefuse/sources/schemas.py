"""Explicit input table schemas. Streaming reads require them, and batch reads skip inference."""

from __future__ import annotations

_PROFILE_FIELDS = (
    "social_media_platform string, engagement_score bigint, purchase_interest_score double, "
    "review_sentiment string"
)
_SCORES_TYPE = "array<struct<label: string, p: double>>"

PROFILES_SCHEMA = f"customer_id_new string, {_PROFILE_FIELDS}"
PURCHASES_SCHEMA = (
    "customer_id_legacy bigint, transaction_id bigint, purchase_amount bigint, "
    "purchase_date string, product_category string, customer_rating double"
)
LEGACY_PROFILES_SCHEMA = (
    f"user_id bigint, customer_id_legacy bigint, {_PROFILE_FIELDS}, customer_rating double, "
    "signup_date string, last_seen_time string, lifetime_visits bigint, referral_score double"
)
TEXT_FILES_SCHEMA = "source_path string, modified_at timestamp_ntz, content string"
BINARY_FILES_SCHEMA = "source_path string, modified_at timestamp_ntz, content binary"
FRAMES_SCHEMA = "source_path string, height int, width int, pixels binary"
CLIPS_SCHEMA = "source_path string, sample_rate int, samples array<float>"
ATTEMPTS_SCHEMA = (
    "attempt_id bigint, attempted_at timestamp_ntz, face_image string, voice_audio string, "
    "threshold double"
)
RECOGNITION_LOG_SCHEMA = (
    "check_id bigint, checked_at timestamp_ntz, model_version string, true_member string, "
    f"threshold double, face_scores {_SCORES_TYPE}, voice_scores {_SCORES_TYPE}"
)

# Schemas by table name. Each table is stored in the data directory as <name>.parquet.
TABLE_SCHEMAS = {
    "social_profiles": PROFILES_SCHEMA,
    "customer_transactions": PURCHASES_SCHEMA,
    "legacy_profiles": LEGACY_PROFILES_SCHEMA,
    "csv_files": TEXT_FILES_SCHEMA,
    "face_files": BINARY_FILES_SCHEMA,
    "voice_files": BINARY_FILES_SCHEMA,
    "face_captures": FRAMES_SCHEMA,
    "voice_captures": CLIPS_SCHEMA,
    "auth_attempts": ATTEMPTS_SCHEMA,
    "recognition_log": RECOGNITION_LOG_SCHEMA,
    "metric_files": TEXT_FILES_SCHEMA,
}
