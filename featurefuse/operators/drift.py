"""Feature drift between a model's training vectors and those captured at sign-in."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurefuse.runtime.scratch import create_local_df

# Features with a standard deviation below this are treated as constant and get a null shift.
MIN_DEVIATION = 1e-6


def feature_drift(
    enrolled_df: DataFrame, captured_df: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Compare the ``features`` vectors of two DataFrames, dimension by dimension.

    Reports the count, mean and population standard deviation of each dataset; the last two are
    null for an empty dataset. ``shift`` is the difference in means (captured minus enrolled)
    divided by the enrolled standard deviation.
    """
    feature_rows = [
        {"position": i, "feature": name} for i, name in enumerate(feature_names)
    ]
    report_df = create_local_df(
        enrolled_df.sparkSession, feature_rows, "position int, feature string"
    )
    for dataset, vectors_df in (("enrolled", enrolled_df), ("captured", captured_df)):
        report_df = report_df.join(
            _compute_moments(vectors_df, dataset), "position", "left"
        ).fillna(0, f"n_{dataset}")
    shift = F.expr("(mean_captured - mean_enrolled) / std_enrolled")
    return report_df.withColumn(
        "shift", F.when(F.col("std_enrolled") >= MIN_DEVIATION, shift)
    )


def _compute_moments(vectors_df: DataFrame, dataset: str) -> DataFrame:
    """Compute per-feature count, mean and stddev, shuffling only one partial aggregate per task."""
    metrics = Summarizer.metrics("count", "mean", "std").summary(
        array_to_vector(F.col("features"))
    )
    # Group by a literal so that empty input yields no rows instead of an error.
    summary_df = (
        vectors_df.groupBy(F.lit(dataset))
        .agg(metrics.alias("summary"))
        .select("summary.*")
    )
    mean_std_pairs = F.arrays_zip(
        *(vector_to_array(F.col(name)).alias(name) for name in ("mean", "std"))
    )
    return summary_df.select(
        "count", F.posexplode(mean_std_pairs).alias("position", "sample")
    ).selectExpr(
        "position",
        f"count AS n_{dataset}",
        f"sample.mean AS mean_{dataset}",
        f"sample.std * sqrt(1 - 1 / count) AS std_{dataset}",
    )
