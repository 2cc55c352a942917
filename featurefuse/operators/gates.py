"""Two-stage sign-in verification: face, then voice. Missing data results in a denial."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurefuse.functions.columns import as_double
from featurefuse.functions.scores import top_prediction
from featurefuse.functions.text import ascii_lower
from featurefuse.operators.joins import balanced_join
from featurefuse.operators.roles import MEMBER_ID_COLUMN
from featurefuse.runtime.sizing import ensure_parallelism

# Minimum confidence for attempts that do not specify a threshold.
DEFAULT_THRESHOLD = 0.55
# Class label for anyone who is not enrolled.
UNAUTHORIZED_LABEL = "unauthorized"
DENIED_FACE = "denied_face"
DENIED_VOICE = "denied_voice"
AUTHORIZED = "authorized"
SWEEP_PERCENTS = tuple(range(0, 101, 5))
LOG_BYTES_PER_TASK = 512 * 1024


def _resolve_threshold(default: float) -> Column:
    return F.coalesce(as_double("threshold"), F.lit(float(default))).alias("threshold")


def is_unauthorized(member_col: str) -> Column:
    """Check whether a column equals the unauthorized label, ignoring case."""
    return ascii_lower(F.col(member_col)) == UNAUTHORIZED_LABEL


def face_denial_reason() -> Column:
    """Return the first reason to deny a face, or null if it passes. The threshold is inclusive."""
    confidence = as_double("face_confidence")
    return (
        F.when(F.isnull("face_member") | confidence.isNull(), "no_score")
        .when(is_unauthorized("face_member"), "stranger")
        .when(confidence < F.col("threshold"), "low_confidence")
    )


def add_decision(identities: DataFrame) -> DataFrame:
    """Add the ``decision`` to rows with a threshold and both modalities' member and confidence.

    The voice is not evaluated after a face denial, so its columns are set to null in that case.
    """
    face_passes = face_denial_reason().isNull()
    same_member = F.col("voice_member") == F.col("face_member")
    voice_passes = same_member & (as_double("voice_confidence") >= F.col("threshold"))
    decision = (
        F.when(~face_passes, DENIED_FACE)
        .when(voice_passes, AUTHORIZED)
        .otherwise(DENIED_VOICE)
    )
    masked_voice_cols = {
        name: F.when(face_passes, F.col(name))
        for name in ("voice_member", "voice_confidence")
    }
    return identities.withColumns({**masked_voice_cols, "decision": decision})


def extract_logged_identities(
    log: DataFrame, default_threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Replace the score lists of a recognition log or stream with their top predictions.

    Duplicate rows are kept.
    """
    top_predictions = {
        modality: top_prediction(f"{modality}_scores") for modality in ("face", "voice")
    }
    predictions = ensure_parallelism(log, LOG_BYTES_PER_TASK, costly=False).withColumns(
        top_predictions
    )
    identity_cols = {
        f"{modality}_{name}": F.col(modality)[field]
        for modality in top_predictions
        for name, field in (("member", "label"), ("confidence", "p"))
    }
    resolved = predictions.withColumns(
        {"threshold": _resolve_threshold(default_threshold), **identity_cols}
    )
    return resolved.drop("face", "voice", "face_scores", "voice_scores")


def apply_face_gate(
    log: DataFrame, default_threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Apply the face gate to each logged check, adding ``passed`` and the denial ``reason``."""
    identities = extract_logged_identities(log, default_threshold)
    faces = identities.select(
        "check_id", "threshold", "face_member", "face_confidence"
    ).distinct()
    return faces.withColumns(
        {"passed": face_denial_reason().isNull(), "reason": face_denial_reason()}
    )


def apply_gates(
    log: DataFrame, default_threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Apply the face and voice gates to each logged check."""
    decisions = add_decision(extract_logged_identities(log, default_threshold))
    return decisions.select(
        "check_id",
        "face_member",
        "face_confidence",
        "voice_member",
        "voice_confidence",
        "decision",
    ).distinct()


def threshold_sweep(
    log: DataFrame, percents: Sequence[int] = SWEEP_PERCENTS
) -> DataFrame:
    """Count the decisions, false accepts and false rejects at each candidate threshold.

    Confidences are first rounded down to the highest threshold they meet. This does not change
    any decision, and reduces the checks to at most a few thousand groups to evaluate.
    """
    thresholds = F.lit([percent / 100 for percent in percents])

    def floor_to_threshold(name: str) -> Column:
        return F.array_max(F.filter(thresholds, lambda t: t <= F.col(name)))

    face_member = F.col("face_member")
    true_member = F.col("true_member")
    group_cols = {
        "face_level": F.when(
            ~is_unauthorized("face_member"), floor_to_threshold("face_confidence")
        ),
        "voice_level": F.when(
            F.col("voice_member") == face_member, floor_to_threshold("voice_confidence")
        ),
        "mistaken": true_member != face_member,
        "entitled": ~is_unauthorized("true_member"),
    }
    checks = (
        extract_logged_identities(log)
        .withColumns(group_cols)
        .select("check_id", *group_cols)
        .distinct()
    )
    zero_count_row = log.sparkSession.range(1).selectExpr("id AS count")
    group_counts = (
        checks.groupBy(*group_cols)
        .count()
        .unionByName(zero_count_row, allowMissingColumns=True)
    )

    threshold = F.col("threshold_pct") / 100
    face_passes = (F.col("face_level") >= threshold).eqNullSafe(True)
    is_authorized = face_passes & (F.col("voice_level") >= threshold).eqNullSafe(True)
    outcomes = {
        DENIED_FACE: ~face_passes,
        DENIED_VOICE: face_passes & ~is_authorized,
        AUTHORIZED: is_authorized,
        "wrongly_authorized": is_authorized & F.col("mistaken"),
        "wrongly_denied": ~is_authorized & F.col("entitled"),
    }
    return (
        group_counts.withColumn("threshold_pct", F.explode(F.lit(list(percents))))
        .groupBy("threshold_pct")
        .agg(
            *[
                F.sum(F.when(v, F.col("count")).otherwise(0)).alias(k)
                for k, v in outcomes.items()
            ]
        )
    )


def filter_face_gate_passed(
    attempts: DataFrame, faces: DataFrame, default_threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Keep the attempts that pass the face gate and therefore need voice verification."""
    resolved = attempts.withColumn("threshold", _resolve_threshold(default_threshold))
    return _join_identity(resolved, "face", "face_image", faces).filter(
        face_denial_reason().isNull()
    )


def decide_attempts(
    attempts: DataFrame,
    faces: DataFrame,
    voices: DataFrame,
    products: DataFrame,
    default_threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Decide each attempt from its face and voice predictions, adding a product only if authorized.

    ``faces`` and ``voices`` hold ``source_path``, ``predicted`` and ``confidence`` of the usable
    captures; ``products`` holds each member's ``product`` and ``used_fallback``.
    """
    enriched = attempts.withColumn("threshold", _resolve_threshold(default_threshold))
    enriched = _join_identity(enriched, "face", "face_image", faces)
    enriched = _join_identity(enriched, "voice", "voice_audio", voices)
    member_products = products.select(
        F.col(MEMBER_ID_COLUMN).alias("face_member"), "product", "used_fallback"
    )
    is_authorized = F.col("decision") == AUTHORIZED
    return add_decision(
        balanced_join(enriched, member_products, "face_member", "left")
    ).select(
        *attempts.columns,
        "face_readable",
        "voice_readable",
        "face_member",
        "face_confidence",
        "voice_member",
        "voice_confidence",
        "decision",
        *[
            F.when(is_authorized, F.col(name)).alias(name)
            for name in ("product", "used_fallback")
        ],
    )


def _join_identity(
    attempts: DataFrame, modality: str, path_col: str, predictions: DataFrame
) -> DataFrame:
    renamed = predictions.select(
        F.col("source_path").alias(path_col),
        F.lit(True).alias(f"{modality}_readable"),
        F.col("predicted").alias(f"{modality}_member"),
        F.col("confidence").alias(f"{modality}_confidence"),
    )
    return balanced_join(attempts, renamed, path_col, "left").fillna(
        False, f"{modality}_readable"
    )
