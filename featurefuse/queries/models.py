"""Queries that train the face, voice and product models and score data with them.

A data directory contains no models, so each query first trains and saves the ones it needs.
Intermediate media feature tables are deleted afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurefuse.models import identity
from featurefuse.models.forest import Forest
from featurefuse.models.identity import FACE, VOICE, Recogniser
from featurefuse.models.product import ProductModel
from featurefuse.operators import fusion
from featurefuse.operators.joins import balanced_join
from featurefuse.plans import (
    build,
    features,
    importance,
    projections,
    scoring,
    training,
    tuning,
)
from featurefuse.plans.layout import AUDIO_FEATURES, IMAGE_FEATURES, Workspace
from featurefuse.plans.options import DEFAULT_OPTIONS, Options
from featurefuse.plans.training import TrainingResult
from featurefuse.queries.customers import (
    customer_features,
    customer_features_from_csv,
    load_raw_tables,
)
from featurefuse.queries.files import captures, load_corpora
from featurefuse.runtime.concurrency import run_concurrently
from featurefuse.runtime.scratch import new_scratch_path, temporary_folder
from featurefuse.sources.tables import load

_PREDICTION_COLUMNS = ("predicted", "confidence", "p_true")
_RESULT_COLUMNS = ("split", *_PREDICTION_COLUMNS)
_CONFIDENCE_TOLERANCE = 1e-9
_ROUTED_OPTIONS = Options(members_per_cluster=6)
_PACKED_OPTIONS = Options(packed_faces=True)
# Maps each recogniser to (corpus name, feature table name, feature table builder).
_ENROLMENT_SPECS = {
    FACE: (
        "face_files",
        IMAGE_FEATURES,
        partial(features.build_image_features, packed=True),
    ),
    VOICE: ("voice_files", AUDIO_FEATURES, features.build_audio_features),
}


def _load_raw_inputs(spark: SparkSession, data_dir: str) -> build.RawInputs:
    return build.RawInputs(
        *load_raw_tables(spark, data_dir), *load_corpora(spark, data_dir)
    )


def _create_workspace(spark: SparkSession) -> Workspace:
    return Workspace(new_scratch_path(spark, "workspace"))


@contextmanager
def _feature_workspace(spark: SparkSession, data_dir: str) -> Iterator[Workspace]:
    with temporary_folder(spark, "workspace") as folder:
        build.build_features(
            _load_raw_inputs(spark, data_dir),
            Workspace(folder),
            options=_PACKED_OPTIONS,
        )
        yield Workspace(folder)


@contextmanager
def trained_workspace(spark: SparkSession, data_dir: str) -> Iterator[Workspace]:
    """Yield a temporary workspace containing the feature tables and all three trained models."""
    with _feature_workspace(spark, data_dir) as workspace:
        run_concurrently(
            spark,
            *training.build_training_steps(spark, workspace.feature_tables, workspace),
        )
        yield workspace


def _build_feature_table(
    recogniser: Recogniser, spark: SparkSession, data_dir: str, folder: str
) -> DataFrame:
    corpus_name, table_name, build_table = _ENROLMENT_SPECS[recogniser]
    return build_table(
        load(spark, data_dir, corpus_name), Workspace(folder).table(table_name)
    ).accepted


@contextmanager
def _trained_identity_model(
    recogniser: Recogniser,
    spark: SparkSession,
    data_dir: str,
    by_file: bool = False,
    options: Options = DEFAULT_OPTIONS,
) -> Iterator[TrainingResult]:
    with temporary_folder(spark, "workspace") as folder:
        features_df = _build_feature_table(recogniser, spark, data_dir, folder)
        yield training.train_identity_model(
            recogniser, features_df, _create_workspace(spark), by_file, options
        )


def _train_recommender(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, TrainingResult]:
    """Train the product model and return the merged customer table and the training result.

    Media features are read only once, so they are not materialized.
    """
    merged_df, (photos_df, recordings_df) = customer_features(
        spark, data_dir
    ), load_corpora(spark, data_dir)
    media_dfs = features.image_features(
        photos_df, packed=True
    ), features.audio_features(recordings_df)
    return merged_df, training.train_product(
        merged_df, *media_dfs, _create_workspace(spark)
    )


def train_face_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save the face model; return its prediction for every feature row."""
    with _trained_identity_model(FACE, spark, data_dir) as result:
        return result.report().select(
            "source_path", "augmentation", "member_id", *_RESULT_COLUMNS
        )


def train_voice_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save the voice model; return its prediction for every feature row."""
    with _trained_identity_model(VOICE, spark, data_dir) as result:
        return result.report().select(
            "source_path", "augmentation", "member_id", *_RESULT_COLUMNS
        )


def train_product_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save the product model; return its prediction for every labelled row."""
    _, result = _train_recommender(spark, data_dir)
    predictions_df = result.report()
    return predictions_df.select(
        "transaction_id", "member_id", "label", *_RESULT_COLUMNS
    )


def identity_holdout_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the face and voice models on whole files that were held out of training."""

    def evaluate(recogniser: Recogniser, modality: str) -> DataFrame:
        with _trained_identity_model(
            recogniser, spark, data_dir, by_file=True
        ) as result:
            per_file_df = identity.aggregate_per_file(result.report())
        return per_file_df.select(F.lit(modality).alias("modality"), "*")

    tasks = partial(evaluate, FACE, "image"), partial(evaluate, VOICE, "audio")
    face_df, voice_df = run_concurrently(spark, *tasks)
    return face_df.union(voice_df)


def train_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save all models from stored feature tables; return one row per model."""
    with _feature_workspace(spark, data_dir) as workspace:
        return training.train_all(
            spark, workspace.feature_tables, _create_workspace(spark)
        )


def build_and_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from raw inputs to the metrics report; return one row per feature table."""
    inputs = _load_raw_inputs(spark, data_dir)
    return build.build_and_train(
        inputs, _create_workspace(spark), options=_PACKED_OPTIONS
    )


def identify_faces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the member in each camera frame, with a confidence score."""
    with _trained_identity_model(FACE, spark, data_dir) as result:
        model = Forest.load(spark, result.folder)
    return FACE.identify(model, load(spark, data_dir, "face_captures"))


def identify_voices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the member speaking in each microphone clip, with a confidence score."""
    with _trained_identity_model(VOICE, spark, data_dir) as result:
        model = Forest.load(spark, result.folder)
    return VOICE.identify(model, load(spark, data_dir, "voice_captures"))


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the voice model's predictions for each clip before and after a save/load cycle."""
    with _trained_identity_model(VOICE, spark, data_dir) as result:
        models = {"before": result.model, "after": Forest.load(spark, result.folder)}
    clips_df = load(spark, data_dir, "voice_captures")
    df = VOICE.extract(clips_df).withColumnRenamed("features", "vector")
    for stage, model in models.items():
        renames = {"predicted": f"label_{stage}", "confidence": f"confidence_{stage}"}
        df = model.score(df.withColumn("features", F.col("vector"))).withColumnsRenamed(
            renames
        )
    confidence_diff = F.abs(F.col("confidence_after") - F.col("confidence_before"))
    is_match = (F.col("label_before") == F.col("label_after")) & (
        confidence_diff <= _CONFIDENCE_TOLERANCE
    )
    return df.drop("vector").withColumn("same", is_match)


def recommend_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict one product category for each member with a profile or enrolment photos."""
    profiles_df = load(spark, data_dir, "social_profiles")
    photos_df = load(spark, data_dir, "face_files")
    merged_df, result = _train_recommender(spark, data_dir)
    model = ProductModel.load(spark, result.folder)
    recommendations_df = model.recommend(
        merged_df, fusion.known_members(profiles_df, photos_df)
    )
    return recommendations_df.select(
        "member_id", "row.transaction_id", "used_fallback", "product", "confidence"
    )


def score_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authenticate each sign-in attempt by face, then voice; recommend only if both agree."""
    attempts_df = load(spark, data_dir, "auth_attempts")
    output_path = new_scratch_path(spark, "decisions")
    with trained_workspace(spark, data_dir) as workspace:
        return scoring.score_attempts(
            attempts_df, *captures(spark, data_dir), workspace, output_path
        )


def signin_rehearsal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate sign-ins from enrolment files: genuine voices should pass and impostors fail."""
    output_path = new_scratch_path(spark, "rehearsal")
    with trained_workspace(spark, data_dir) as workspace:
        return scoring.rehearse(*load_corpora(spark, data_dir), workspace, output_path)


def score_new_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the product category of the unseen purchases in the CSV exports."""
    (_, result), new_purchases_df = run_concurrently(
        spark,
        lambda: _train_recommender(spark, data_dir),
        lambda: customer_features_from_csv(spark, data_dir),
    )
    scored_df = scoring.score_purchases(
        new_purchases_df, result.workspace, new_scratch_path(spark, "predictions")
    )
    return scored_df.select(
        "transaction_id", "member_id", "label", *_PREDICTION_COLUMNS
    )


def media_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce each face and voice vector to 16 principal components using saved PCA projections."""
    with temporary_folder(spark, "workspace") as folder:
        photos_df = load(spark, data_dir, "face_files")
        table_path = Workspace(folder).table(IMAGE_FEATURES)
        face_df, voice_df = run_concurrently(
            spark,
            lambda: features.build_image_features(
                photos_df, table_path, packed=True
            ).accepted,
            partial(_build_feature_table, VOICE, spark, data_dir, folder),
        )
        return projections.project_media(
            face_df, voice_df, new_scratch_path(spark, "projections")
        )


def tune_voice_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the voice model's depth and bin count by cross-validation and save the best model."""
    with temporary_folder(spark, "workspace") as folder:
        features_df = _build_feature_table(VOICE, spark, data_dir, folder)
        return tuning.tune_recogniser(VOICE, features_df, _create_workspace(spark))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute permutation importance (accuracy drop) per feature group for each saved model."""
    with trained_workspace(spark, data_dir) as workspace:
        return importance.feature_importance(spark, workspace.feature_tables, workspace)


def train_routed_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train face and voice models that route to member clusters; return all predictions."""

    def evaluate(recogniser: Recogniser, modality: str) -> DataFrame:
        with _trained_identity_model(
            recogniser, spark, data_dir, options=_ROUTED_OPTIONS
        ) as result:
            clusters_df = result.model.router.members(spark).select("label", "cluster")
            predictions_df = balanced_join(
                result.report(), clusters_df, "label", "left"
            )
        key_columns = "source_path", "augmentation", "member_id", "cluster"
        return predictions_df.select(
            F.lit(modality).alias("modality"), *key_columns, *_RESULT_COLUMNS
        )

    tasks = partial(evaluate, FACE, "image"), partial(evaluate, VOICE, "audio")
    return DataFrame.union(*run_concurrently(spark, *tasks))
