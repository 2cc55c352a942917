"""Classification metrics computed from rows with ``label``, ``predicted`` and ``p_true``."""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurefuse.functions.scores import top_prediction, label_probability
from featurefuse.operators.gates import LOG_BYTES_PER_TASK
from featurefuse.runtime.sizing import ensure_parallelism

MIN_PROBABILITY = sys.float_info.epsilon
PER_RECOGNISER = ("modality", "model_version")


def _count_per_label(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Build a confusion matrix, then aggregate each cell under its true and predicted labels."""
    log_loss = -F.log(F.greatest("p_true", F.lit(MIN_PROBABILITY)))
    confusion_matrix = predictions.groupBy(
        *group_cols, F.col("label").alias("truth"), "predicted"
    ).agg(
        F.count("*").alias("n"),
        F.count("p_true").alias("n_scored"),
        F.sum(log_loss).alias("surprise"),
    )
    is_true_label = F.col("label") == F.col("truth")
    is_predicted_label = F.col("label") == F.col("predicted")
    conditional_sums = {
        "support": (is_true_label, "n"),
        "n_predicted": (is_predicted_label, "n"),
        "n_right": (is_true_label & is_predicted_label, "n"),
        "n_scored": (is_true_label, "n_scored"),
        "surprise": (is_true_label, "surprise"),
    }
    return (
        confusion_matrix.withColumn(
            "label", F.explode(F.array_distinct(F.array("truth", "predicted")))
        )
        .groupBy(*group_cols, "label")
        .agg(
            *[
                F.sum(F.when(cond, F.col(c)).otherwise(0)).alias(k)
                for k, (cond, c) in conditional_sums.items()
            ]
        )
        .withColumn(
            "f1", 2 * F.col("n_right") / (F.col("support") + F.col("n_predicted"))
        )
    )


def classification_report(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Report support, prediction count, true positives and F1 for each true or predicted label."""
    return _count_per_label(predictions, group_cols).drop("n_scored", "surprise")


def summary(predictions: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Report accuracy, support-weighted F1 and log loss. A null ``p_true`` makes the loss null."""
    n = F.zeroifnull(F.sum("support"))
    return (
        _count_per_label(predictions, group_cols)
        .groupBy(*group_cols)
        .agg(
            n.alias("n"),
            F.try_divide(F.sum("n_right"), n).alias("accuracy"),
            F.try_divide(F.sum(F.col("f1") * F.col("support")), n).alias("f1_weighted"),
            F.when(F.sum("n_scored") == n, F.sum("surprise") / n).alias("loss"),
        )
    )


def confusion(predictions: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the confusion matrix as a row count per true and predicted label."""
    return predictions.groupBy(*group_cols, "label", "predicted").agg(
        F.count("*").alias("n")
    )


def extract_logged_predictions(log: DataFrame) -> DataFrame:
    """Convert a recognition log to one prediction per labelled check and scored modality."""
    unpivoted_scores = F.stack(
        F.lit(2), F.lit("face"), "face_scores", F.lit("voice"), "voice_scores"
    )
    labelled = ensure_parallelism(
        log.filter(F.isnotnull("true_member")), LOG_BYTES_PER_TASK, costly=False
    )
    predictions = labelled.select(
        "*", unpivoted_scores.alias("modality", "scores")
    ).select(
        "check_id",
        "modality",
        "model_version",
        F.col("true_member").alias("label"),
        F.explode(F.array_compact(F.array(top_prediction("scores")["label"]))).alias(
            "predicted"
        ),
        label_probability("scores", "true_member").alias("p_true"),
    )
    return predictions.distinct()
