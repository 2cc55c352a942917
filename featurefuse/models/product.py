"""The model that predicts a product category from profile, purchase, face and voice features."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurefuse.errors import DataError
from featurefuse.functions.columns import numeric_columns
from featurefuse.models.forest import Forest, ForestSettings
from featurefuse.models.media import MediaProjections, materialize_member_means
from featurefuse.operators import fusion, roles, splits
from featurefuse.operators.encoding import (
    LABEL,
    FeaturePreprocessor,
    with_product_label,
)
from featurefuse.operators.joins import balanced_join
from featurefuse.operators.roles import MEMBER_ID_COLUMN
from featurefuse.runtime import files, versions
from featurefuse.runtime.concurrency import run_concurrently
from featurefuse.runtime.scratch import materialize, materialize_small
from featurefuse.runtime.sizing import ensure_parallelism
from featurefuse.sources import tables

MODEL_NAME = "product_recommendation"
FOREST_SETTINGS = ForestSettings(
    trees=400, max_depth=7, split_features="onethird", groves=8, rows_per_class=1000
)

_SCORING_TASK_BYTES = 32 * 1024


def split(merged_df: DataFrame, target: str | None = None) -> DataFrame:
    """Label the merged rows that have a product and assign a deterministic 20% holdout."""
    target = roles.find_target_column(merged_df.columns, target)
    labelled_df = with_product_label(fusion.ensure_member_key(merged_df), target).drop(
        target
    )
    return splits.stratified_split_without_key(labelled_df, LABEL).drop(
        splits.CLASS_ROWS
    )


def raw_date_columns(columns: list[str]) -> list[str]:
    """Return the columns from which calendar features were derived."""
    return [name for name in columns if f"{name}_year" in columns]


def feature_columns(columns: list[str]) -> list[str]:
    """Return all columns except the label, split metadata, raw dates and IDs."""
    excluded = (
        LABEL,
        splits.SPLIT,
        splits.COPY,
        *raw_date_columns(columns),
        *roles.find_id_columns(columns),
    )
    return [name for name in columns if name not in excluded]


@dataclass(frozen=True)
class ProductModel:
    """A fitted product model and the artifacts needed to score the merged customer table."""

    projections: MediaProjections
    member_media: DataFrame
    preparation: FeaturePreprocessor
    forest: Forest

    @classmethod
    def fit(
        cls,
        merged_df: DataFrame,
        image_features: DataFrame,
        audio_features: DataFrame,
        target: str | None = None,
        settings: ForestSettings = FOREST_SETTINGS,
        projections: MediaProjections | None = None,
    ) -> tuple[ProductModel, DataFrame]:
        """Hold out 20% of the labelled merged rows and train the product classifier on the rest.

        Returns the model and the labelled rows with their ``label`` and ``split``. IDs, raw dates
        and columns with no training values are excluded from the features. Each member's full mean
        vectors are reduced with ``projections``, which by default are fitted on those means.
        """

        def project_media() -> tuple[MediaProjections, DataFrame]:
            with materialize_member_means(image_features, audio_features) as means:
                media_projections = projections or MediaProjections.fit(*means)
                return media_projections, materialize_small(
                    media_projections.member_scores(*means)
                )

        split_df, (media_projections, media_df) = run_concurrently(
            merged_df.sparkSession, lambda: split(merged_df, target), project_media
        )
        train_df = balanced_join(
            splits.filter_train_rows(split_df), media_df, MEMBER_ID_COLUMN, "left"
        )
        feature_cols = feature_columns(train_df.columns)
        numeric_cols = [
            name for name in numeric_columns(train_df) if name in feature_cols
        ]
        categorical_cols = [name for name in feature_cols if name not in numeric_cols]
        preprocessor = FeaturePreprocessor.fit(train_df, numeric_cols, categorical_cols)
        if not preprocessor.size:
            raise DataError(
                "There are no training values from which to learn the product"
            )
        forest = Forest.fit(preprocessor.cells(train_df), preprocessor.size, settings)
        return cls(media_projections, media_df, preprocessor, forest), split_df.drop(
            splits.COPY
        )

    @property
    def labels(self) -> list[str]:
        """The product names that the model can predict."""
        return self.forest.labels

    def score(self, df: DataFrame, label_col: str | None = None) -> DataFrame:
        """Add ``predicted`` and ``confidence`` to merged rows, as :meth:`Forest.score` does."""
        return self.score_fused(
            self.fuse(ensure_parallelism(df, _SCORING_TASK_BYTES)), label_col
        )

    def fuse(self, df: DataFrame) -> DataFrame:
        """Left join each member's face and voice scores onto the merged rows."""
        return balanced_join(
            fusion.ensure_member_key(df), self.member_media, MEMBER_ID_COLUMN, "left"
        )

    def score_fused(
        self, fused_df: DataFrame, label_col: str | None = None
    ) -> DataFrame:
        """Score the output of :meth:`fuse`, dropping the face and voice score columns."""
        score_cols = self.member_media.drop(MEMBER_ID_COLUMN).columns
        return self.forest.score(
            self.preparation.cells(fused_df).drop(*score_cols), label_col
        )

    def recommend(
        self, merged_df: DataFrame, members_df: DataFrame, fallback: bool = True
    ) -> DataFrame:
        """Predict a ``product`` for each member from their first merged row, kept as ``row``."""
        first_df = fusion.get_first_row_per_member(
            fusion.ensure_member_key(merged_df), members_df, fallback=fallback
        )
        input_df = materialize(first_df, "member-rows")
        scored_df = self.score(
            input_df.select(F.struct(*input_df.columns).alias("_chosen"), "row.*")
        )
        return scored_df.select(
            "_chosen.*", F.col("predicted").alias("product"), "confidence"
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save a new version of the model with its projections, preprocessor and label mapping."""
        self.forest.save(
            spark,
            folder,
            lambda path: self.projections.save(
                spark, files.join_path(path, "projections")
            ),
            lambda path: tables.write_table(
                self.member_media, files.join_path(path, "member_media")
            ),
            lambda path: self.preparation.save(files.join_path(path, "preparation")),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ProductModel:
        """Load a saved model, raising a descriptive error if an artifact is missing."""
        version_dir = versions.resolve_published_path(spark, folder)
        forest = Forest.load(spark, version_dir)
        return cls(
            MediaProjections.load(spark, files.join_path(version_dir, "projections")),
            tables.read_table(spark, files.join_path(version_dir, "member_media")),
            FeaturePreprocessor.load(
                spark, files.join_path(version_dir, "preparation")
            ),
            forest,
        )
