"""Identity verification metrics for recognisers: equal error rate (EER) and ROC AUC."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurefuse.functions.columns import as_double
from featurefuse.operators import gates
from featurefuse.operators.metrics import PER_RECOGNISER
from featurefuse.runtime.scratch import materialize

_TRIAL_TYPES = ("genuine", "impostor")


def extract_trials(log_df: DataFrame) -> DataFrame:
    """Return one genuine or impostor trial per member probability ``p`` in each audited check."""
    stacked_scores = F.stack(
        F.lit(2), F.lit("face"), "face_scores", F.lit("voice"), "voice_scores"
    )
    checks = log_df.filter(F.isnotnull("true_member")).dropDuplicates(["check_id"])
    scores = checks.select("*", stacked_scores.alias("modality", "scores")).select(
        "*", F.inline("scores")
    )
    member_scores = scores.filter(
        as_double("p").isNotNull() & ~gates.is_unauthorized("label")
    )
    return member_scores.select(
        *PER_RECOGNISER, "p", F.expr("label = true_member AS is_genuine")
    )


def compute_error_rates(trials: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute crossover error rates and ``auc`` for each group that has both trial types.

    ``far`` (false acceptance rate) is the fraction of impostor trials at or above a threshold, and
    ``frr`` (false rejection rate) is the fraction of genuine trials below it. ``threshold`` is the
    lowest score at which ``far <= frr``, and ``eer`` is their mean at that score; all four are null
    if no such score exists. Ties count as 0.5 in ``auc``. All metrics are exact.
    """
    n_genuine, n_impostor = (
        F.col(f"n_{trial_type}").cast("decimal(19)") for trial_type in _TRIAL_TYPES
    )
    false_accepts = F.expr("n_impostor - impostor_below")
    false_rejects = F.col("genuine_below")
    rates = F.struct(
        F.col("p").alias("threshold"),
        (false_accepts / F.col("n_impostor")).alias("far"),
        (false_rejects / F.col("n_genuine")).alias("frr"),
    )
    crossover = F.min(
        F.when(false_accepts * n_genuine <= false_rejects * n_impostor, rates)
    )
    u_statistic = F.sum(F.expr("genuine * (impostor_below + impostor / 2)"))
    grouped = _with_cumulative_counts(trials, group_cols).groupBy(
        *group_cols, "n_genuine", "n_impostor"
    )
    return grouped.agg(
        crossover.alias("crossing"), u_statistic.alias("wins")
    ).selectExpr(
        *group_cols,
        "n_genuine",
        "n_impostor",
        "crossing.*",
        "(crossing.far + crossing.frr) / 2 AS eer",
        "wins / n_genuine / n_impostor AS auc",
    )


def _with_cumulative_counts(trials: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count each trial type at each distinct score, below that score, and in the whole group.

    Groups are few and large, so they are range-partitioned into roughly equal parts. The running
    count within each partition is then offset by the totals of the preceding partitions.
    """
    counts = trials.groupBy(*group_cols, "p").agg(
        F.count_if("is_genuine").alias("genuine"),
        F.count_if(~F.col("is_genuine")).alias("impostor"),
    )
    partitioned_df = counts.repartitionByRange(*group_cols, "p").withColumn(
        "range", F.spark_partition_id()
    )
    scores = materialize(partitioned_df, "scores")
    range_totals = scores.groupBy(*group_cols, "range").agg(
        *(F.sum(trial_type).alias(trial_type) for trial_type in _TRIAL_TYPES)
    )
    group_window = Window.partitionBy(*group_cols)
    range_window = Window.partitionBy(*group_cols, "range").orderBy("p")
    for trial_type in _TRIAL_TYPES:
        offset = F.sum(trial_type).over(group_window.orderBy("range")) - F.col(
            trial_type
        )
        range_totals = range_totals.withColumns(
            {
                f"n_{trial_type}": F.sum(trial_type).over(group_window),
                f"{trial_type}_below": offset,
            }
        )
    range_offsets = range_totals.filter("n_genuine > 0 AND n_impostor > 0").drop(
        *_TRIAL_TYPES
    )
    counts_below = {
        f"{trial_type}_below": F.col(f"{trial_type}_below")
        + F.sum(trial_type).over(range_window)
        - F.col(trial_type)
        for trial_type in _TRIAL_TYPES
    }
    return scores.join(range_offsets, [*group_cols, "range"]).withColumns(counts_below)
