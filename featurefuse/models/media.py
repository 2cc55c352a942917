"""Reduce each member's face and voice features to a few PCA scores for the product model.

The full mean vectors would add over 8,000 columns, with the same values on all of a member's rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurefuse.models.identity import FACE, VOICE
from featurefuse.models.projection import Projection
from featurefuse.operators import fusion
from featurefuse.operators.roles import MEMBER_ID_COLUMN
from featurefuse.runtime import files, versions
from featurefuse.runtime.concurrency import run_concurrently
from featurefuse.runtime.scratch import temporary_folder
from featurefuse.sources import tables

# Column name prefixes for the face and voice scores.
FACE_PREFIX, VOICE_PREFIX = "img_", "aud_"


@dataclass(frozen=True)
class MediaProjections:
    """One fitted projection per modality."""

    face: Projection
    voice: Projection

    @classmethod
    def fit(cls, face_df: DataFrame, voice_df: DataFrame) -> MediaProjections:
        """Fit both projections on materialized tables with a ``features`` column."""
        inputs = (face_df, FACE.width), (voice_df, VOICE.width)
        return cls(
            *run_concurrently(
                face_df.sparkSession, *[partial(Projection.fit, *x) for x in inputs]
            )
        )

    def member_scores(self, face_means: DataFrame, voice_means: DataFrame) -> DataFrame:
        """Return one row per member and one column per score, with nulls for a missing modality."""

        def project(
            projection: Projection, means_df: DataFrame, prefix: str
        ) -> DataFrame:
            # Round off noise from summation order so that a rerun trains the same model.
            rounded = [F.round(F.col("scores")[i], 4) for i in range(projection.rank)]
            score_cols = [
                score.alias(f"{prefix}{i}") for i, score in enumerate(rounded)
            ]
            return projection.apply(means_df).select(MEMBER_ID_COLUMN, *score_cols)

        face_df = project(self.face, face_means, FACE_PREFIX)
        return face_df.join(
            project(self.voice, voice_means, VOICE_PREFIX), MEMBER_ID_COLUMN, "full"
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save both projections. The previous version stays published until the write completes."""
        with versions.staged_version(spark, folder) as version_dir:
            for name, projection in vars(self).items():
                projection.save(spark, files.join_path(version_dir, f"{name}.json"))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> MediaProjections:
        """Load saved projections, raising a descriptive error if either is missing."""
        version_dir = versions.resolve_published_path(spark, folder)
        paths = (
            files.join_path(version_dir, f"{name}.json") for name in ("face", "voice")
        )
        return cls(*(Projection.load(spark, path) for path in paths))


@contextmanager
def materialize_member_means(
    face_table: DataFrame, voice_table: DataFrame
) -> Iterator[list[DataFrame]]:
    """Yield temporary tables of each member's mean face and voice ``features``, deleted on exit."""
    spark = face_table.sparkSession
    with temporary_folder(spark, "member-means") as temp_dir:

        def write_means(df: DataFrame, name: str) -> DataFrame:
            means_df = fusion.member_means(df, "features")
            float_df = means_df.select(
                MEMBER_ID_COLUMN, F.col("features").cast("array<float>")
            )
            return tables.write_table(float_df, files.join_path(temp_dir, name))

        inputs = (face_table, "face"), (
            voice_table.withColumn("features", VOICE.vector()),
            "voice",
        )
        yield run_concurrently(spark, *(partial(write_means, *args) for args in inputs))
