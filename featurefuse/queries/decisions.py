"""Queries that audit past sign-ins using the class probabilities logged by the recognisers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featurefuse.operators import gates, metrics, verification
from featurefuse.queries import sql_fragments as sql
from featurefuse.sources.tables import load

_LOG_SQL = f"""
WITH checks AS (
    SELECT DISTINCT ON (check_id) * FROM recognition_log
), entries AS (
    SELECT check_id, 'face' AS modality, unnest(face_scores, recursive := true) FROM checks
    UNION ALL
    SELECT check_id, 'voice', unnest(voice_scores, recursive := true) FROM checks
), leaders AS (
    SELECT check_id, modality, model_version, true_member,
           first(label ORDER BY p DESC, label) AS member, max(p) AS confidence,
           max(p) FILTER (label = true_member) AS p_true
    FROM entries JOIN checks USING (check_id)
    WHERE label IS NOT NULL AND NOT isnan(p) GROUP BY ALL
), audited AS (
    FROM leaders WHERE true_member IS NOT NULL
), identities AS (
    SELECT c.check_id, checked_at, c.true_member,
           coalesce({sql.to_double("c.threshold")}, 0.55) AS threshold,
           f.member AS face_member, f.confidence AS face_confidence,
           v.member AS heard_member, v.confidence AS heard_confidence
    FROM checks c
    LEFT JOIN leaders f ON f.check_id = c.check_id AND f.modality = 'face'
    LEFT JOIN leaders v ON v.check_id = c.check_id AND v.modality = 'voice'
)
"""
_DECISION_SQL = """
CASE WHEN face_member IS NULL OR lower(face_member) = 'unauthorized' OR face_confidence < threshold
          THEN 'denied_face'
     WHEN heard_member = face_member AND heard_confidence >= threshold THEN 'authorized'
     ELSE 'denied_voice' END
"""


def _load_logged_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.extract_logged_predictions(load(spark, data_dir, "recognition_log"))


def class_f1_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-member F1 for each logged recogniser, to show which members it misclassifies."""
    return metrics.classification_report(
        _load_logged_predictions(spark, data_dir), metrics.PER_RECOGNISER
    )


CLASS_F1_REPORT_SQL = f"""{_LOG_SQL}
SELECT modality, model_version, label, count(*) FILTER (label = true_member) AS support,
       count(*) FILTER (label = member) AS n_predicted,
       count(*) FILTER (member = true_member) AS n_right,
       2 * n_right / (support + n_predicted) AS f1
FROM (SELECT *, unnest(list_distinct([true_member, member])) AS label FROM audited)
GROUP BY modality, model_version, label
"""


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, weighted F1 and log loss for each logged face and voice recogniser."""
    return metrics.summary(
        _load_logged_predictions(spark, data_dir), metrics.PER_RECOGNISER
    )


CLASSIFICATION_METRICS_SQL = f"""{_LOG_SQL}
SELECT a.modality, a.model_version, count(*) AS n, avg((member = true_member)::INT) AS accuracy,
       avg(f1) AS f1_weighted,
       if(count(p_true) = n, avg(-ln(greatest(p_true, 2.220446049250313e-16))), NULL) AS loss
FROM audited a JOIN ({CLASS_F1_REPORT_SQL}) r
ON (a.modality, a.model_version, true_member) = (r.modality, r.model_version, r.label)
GROUP BY a.modality, a.model_version
"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged recogniser's confusion matrix, to identify easily confused members."""
    return metrics.confusion(
        _load_logged_predictions(spark, data_dir), metrics.PER_RECOGNISER
    )


CONFUSION_MATRIX_SQL = f"""{_LOG_SQL}
SELECT modality, model_version, true_member AS label, member AS predicted, count(*) AS n
FROM audited GROUP BY ALL
"""


def face_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the face gate to each logged sign-in and report the reason for any denial."""
    return gates.apply_face_gate(load(spark, data_dir, "recognition_log"))


FACE_GATE_SQL = f"""{_LOG_SQL}
SELECT check_id, threshold, face_member, face_confidence, reason IS NULL AS passed, reason
FROM (
    SELECT *, CASE WHEN face_member IS NULL THEN 'no_score'
                   WHEN lower(face_member) = 'unauthorized' THEN 'stranger'
                   WHEN face_confidence < threshold THEN 'low_confidence' END AS reason
    FROM identities
)
"""


def gate_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the face gate and then the voice gate to each logged sign-in."""
    return gates.apply_gates(load(spark, data_dir, "recognition_log"))


GATE_DECISIONS_SQL = f"""{_LOG_SQL}
SELECT check_id, face_member, face_confidence,
       if(decision = 'denied_face', NULL, heard_member) AS voice_member,
       if(decision = 'denied_face', NULL, heard_confidence) AS voice_confidence, decision
FROM (SELECT *, {_DECISION_SQL} AS decision FROM identities)
"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all logged sign-ins at 21 thresholds, counting false accepts and false rejects."""
    return gates.threshold_sweep(load(spark, data_dir, "recognition_log"))


THRESHOLD_SWEEP_SQL = f"""{_LOG_SQL}, replayed AS (
    SELECT * EXCLUDE (threshold), unnest(range(0, 101, 5))::INT AS threshold_pct FROM identities
), decided AS (
    SELECT *, threshold_pct / 100 AS threshold, {_DECISION_SQL} AS decision FROM replayed
)
SELECT threshold_pct,
       count(*) FILTER (decision = 'denied_face') AS denied_face,
       count(*) FILTER (decision = 'denied_voice') AS denied_voice,
       count(*) FILTER (decision = 'authorized') AS authorized,
       count(*) FILTER (decision = 'authorized' AND true_member <> face_member)
           AS wrongly_authorized,
       count(*) FILTER (decision <> 'authorized' AND lower(true_member) <> 'unauthorized')
           AS wrongly_denied
FROM decided GROUP BY threshold_pct
"""


def verification_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the verification equal error rate (EER) and ROC AUC for each logged recogniser."""
    trials = verification.extract_trials(load(spark, data_dir, "recognition_log"))
    return verification.compute_error_rates(trials, metrics.PER_RECOGNISER)


VERIFICATION_ERROR_RATES_SQL = f"""{_LOG_SQL}, trials AS (
    SELECT modality, model_version, p, label = true_member AS genuine
    FROM entries JOIN checks USING (check_id)
    WHERE true_member IS NOT NULL AND NOT isnan(p) AND lower(label) <> 'unauthorized'
), rates AS (
    SELECT *, count(*) FILTER (genuine) OVER whole AS n_genuine,
           count(*) FILTER (NOT genuine) OVER whole AS n_impostor,
           (count(*) FILTER (NOT genuine) OVER admitted) / n_impostor AS far,
           (n_genuine - count(*) FILTER (genuine) OVER admitted) / n_genuine AS frr,
           (rank() OVER rising + count(*) OVER rising) / 2 AS midrank
    FROM trials
    WINDOW whole AS (PARTITION BY modality, model_version),
           admitted AS (PARTITION BY modality, model_version ORDER BY p DESC),
           rising AS (PARTITION BY modality, model_version ORDER BY p)
)
SELECT modality, model_version, n_genuine, n_impostor, min(p) FILTER (far <= frr) AS threshold,
       arg_min(far, p) FILTER (far <= frr) AS far, arg_min(frr, p) FILTER (far <= frr) AS frr,
       arg_min((far + frr) / 2, p) FILTER (far <= frr) AS eer,
       (sum(midrank) FILTER (genuine) / n_genuine - (n_genuine + 1) / 2) / n_impostor AS auc
FROM rates WHERE n_genuine > 0 AND n_impostor > 0
GROUP BY modality, model_version, n_genuine, n_impostor
"""
