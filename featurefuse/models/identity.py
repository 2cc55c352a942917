"""Face and voice classifiers that predict which member a sample belongs to."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from enum import StrEnum, auto
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurefuse.functions.paths import parent_folder
from featurefuse.kernels import pixels
from featurefuse.models.forest import Forest, ForestSettings
from featurefuse.models.routing import ROUTER_FILE, RoutedForest
from featurefuse.operators import audio, images, roles, splits
from featurefuse.operators.encoding import LABEL
from featurefuse.operators.matrices import limit_arrow_batch_size
from featurefuse.operators.roles import MEMBER_ID_COLUMN
from featurefuse.runtime import files, versions

IdentityModel = Forest | RoutedForest

_ROW_KEY = ["source_path", "augmentation"]
_HOLDOUT_FILE = "holdout.json"


class Holdout(StrEnum):
    """Strategy for holding out rows of a feature table from training.

    Attributes:
        ROWS: Hold out exactly 20% of the rows.
        FILES: Hold out exactly 20% of the files, including all their augmentations.
        STABLE_FILES: Hold out about 20% of the files by hash, independently of other members.
        NONE: Train on all rows.
    """

    ROWS = auto()
    FILES = auto()
    STABLE_FILES = auto()
    NONE = auto()


@dataclass(frozen=True)
class Recogniser:
    """Training and scoring configuration for one modality.

    ``vector`` selects the feature vector from a stored feature table, and ``extract`` computes it
    for sign-in captures. ``extract_packed`` returns the features as bytes, which suits long vectors
    that are only used for scoring.
    """

    name: str
    width: int
    vector: Callable[[], Column]
    extract: Callable[[DataFrame], DataFrame]
    settings: ForestSettings
    extract_packed: Callable[[DataFrame], DataFrame] | None = None

    def labelled(self, features_df: DataFrame) -> DataFrame:
        """Select the key columns, ``label`` and ``features`` array from a stored feature table."""
        roles.require_columns(
            features_df.columns, [MEMBER_ID_COLUMN, *_ROW_KEY], f"{self.name} features"
        )
        limit_arrow_batch_size(features_df.sparkSession)
        label = F.col(MEMBER_ID_COLUMN).cast("string").alias(LABEL)
        return features_df.select(*_ROW_KEY, MEMBER_ID_COLUMN, label, self.vector())

    def split(
        self, features_df: DataFrame, holdout: Holdout = Holdout.ROWS
    ) -> DataFrame:
        """Assign a deterministic ``split`` to each labelled row of a feature table."""
        labelled_df = self.labelled(features_df)
        match Holdout(holdout):
            case Holdout.ROWS:
                return splits.stratified_split(labelled_df, LABEL, _ROW_KEY).drop(
                    splits.CLASS_ROWS
                )
            case Holdout.FILES:
                return splits.grouped_split(labelled_df, LABEL, "source_path").rows
            case Holdout.STABLE_FILES:
                return splits.hash_split(labelled_df, LABEL, "source_path")
            case Holdout.NONE:
                return labelled_df.dropna(subset=LABEL).withColumn(
                    splits.SPLIT, F.lit(splits.TRAIN)
                )

    def learn(
        self,
        train_df: DataFrame,
        settings: ForestSettings,
        members_per_cluster: int | None = None,
    ) -> IdentityModel:
        """Fit a single forest, or one forest per cluster if ``members_per_cluster`` is set."""
        if members_per_cluster:
            return RoutedForest.fit(train_df, self.width, settings, members_per_cluster)
        return Forest.fit(train_df, self.width, settings)

    def identify(self, model: IdentityModel, captures_df: DataFrame) -> DataFrame:
        """Predict the most probable member for each valid capture, using only its media."""
        scored_df = model.score((self.extract_packed or self.extract)(captures_df))
        folder = parent_folder(F.col("source_path")).alias("folder")
        return scored_df.select("source_path", folder, "predicted", "confidence")


# All non-members share one class, which needs much deeper trees than the member classes do.
FACE = Recogniser(
    name="facial_recognition",
    width=pixels.FEATURE_SIZE,
    vector=lambda: F.col("features"),
    extract=images.features,
    settings=ForestSettings(
        trees=300, max_depth=10, max_bins=3, groves=4, edge_rows=1000
    ),
    extract_packed=partial(images.features, packed=True),
)
VOICE = Recogniser(
    name="voice_verification",
    width=len(audio.FEATURE_NAMES),
    vector=audio.feature_vector,
    extract=audio.features,
    settings=ForestSettings(trees=300, max_depth=10, max_bins=8, groves=6),
)


def save_identity_model(
    spark: SparkSession, model: IdentityModel, folder: str, holdout: Holdout
) -> None:
    """Publish a face or voice model along with the holdout strategy used to train it."""

    def write_holdout(version_dir: str) -> None:
        files.write_json(spark, files.join_path(version_dir, _HOLDOUT_FILE), holdout)

    model.save(spark, folder, write_holdout)


def load_holdout(spark: SparkSession, folder: str) -> Holdout:
    """Load a saved model's holdout strategy, defaulting to ``Holdout.ROWS`` if none was saved."""
    path = files.join_path(
        versions.resolve_published_path(spark, folder), _HOLDOUT_FILE
    )
    if not files.exists(spark, path):
        return Holdout.ROWS
    return Holdout(files.read_json(spark, path, "a trained model's holdout"))


def load_identity_model(spark: SparkSession, folder: str) -> IdentityModel:
    """Load a single or routed face or voice model, raising a descriptive error if it is missing."""
    version_dir = versions.resolve_published_path(spark, folder)
    is_routed = files.exists(spark, files.join_path(version_dir, ROUTER_FILE))
    return (RoutedForest if is_routed else Forest).load(spark, version_dir)


def aggregate_per_file(predictions_df: DataFrame) -> DataFrame:
    """Return each file's original prediction and its count of correctly classified variants."""
    is_original = F.col("augmentation") == "original"
    return predictions_df.groupBy("source_path", MEMBER_ID_COLUMN, splits.SPLIT).agg(
        F.max(F.when(is_original, F.col("predicted"))).alias("predicted"),
        F.max(F.when(is_original, F.col("confidence"))).alias("confidence"),
        F.count_if(F.col("predicted") == F.col(LABEL))
        .cast("int")
        .alias("variants_right"),
    )
