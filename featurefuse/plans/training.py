"""Train, evaluate and save the face, voice and product models."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurefuse.models import product
from featurefuse.models.identity import (
    FACE,
    VOICE,
    Holdout,
    IdentityModel,
    Recogniser,
    load_identity_model,
    save_identity_model,
)
from featurefuse.models.media import MediaProjections
from featurefuse.operators import metrics, roles, splits
from featurefuse.operators.encoding import LABEL
from featurefuse.operators.joins import balanced_join
from featurefuse.plans.layout import FeatureTablePaths, Workspace
from featurefuse.plans.options import DEFAULT_OPTIONS, Options
from featurefuse.runtime import files
from featurefuse.runtime.concurrency import run_concurrently
from featurefuse.runtime.scratch import create_local_df, temporary_tables
from featurefuse.sources import inputs, tables
from featurefuse.sources.reports import METRICS

_SUMMARY_SCHEMA = (
    "model string, n_rows bigint, n_labels bigint, n_test bigint, "
    "accuracy double, f1_weighted double, loss double"
)


@dataclass(frozen=True)
class TrainingResult:
    """A saved model and its labelled dataset, including the train/test ``split`` column."""

    name: str
    model: IdentityModel | product.ProductModel
    rows: DataFrame
    workspace: Workspace

    @property
    def folder(self) -> str:
        """Directory of the saved model."""
        return self.workspace.model(self.name)

    def evaluate(self) -> dict:
        """Score the test split and return its metrics with the dataset's row and label counts."""
        predictions = self.model.score(splits.filter_test_rows(self.rows), LABEL)
        counts_df = self.rows.agg(
            F.count("*").alias("n_rows"), F.count_distinct(LABEL).alias("n_labels")
        )
        # Materialize the scores, otherwise every stage of the plan would have to ship the trees.
        with temporary_tables(self.rows.sparkSession) as materialize:
            scores_df = materialize(predictions.select(LABEL, "predicted", "p_true"))
            test_metrics = evaluate_predictions(scores_df, self.model.labels)
        return {"model": self.name, **counts_df.first().asDict(), **test_metrics}

    def report(self) -> DataFrame:
        """Write predictions for all rows along with the test metrics, and return the predictions."""
        scored_df = self.model.score(self.rows, LABEL)
        predictions = tables.write_table(
            scored_df, self.workspace.report(f"{self.name}_predictions")
        )
        metrics_by_model = {
            self.name: evaluate_predictions(
                splits.filter_test_rows(predictions), self.model.labels
            )
        }
        write_metrics(
            scored_df.sparkSession,
            self.workspace.report(f"{self.name}.json"),
            metrics_by_model,
        )
        return predictions


def evaluate_predictions(predictions: DataFrame, labels: Sequence[str]) -> dict:
    """Return metrics for test predictions. Log loss is null if any label was unseen in training."""
    label_rows = [{LABEL: label, "is_trained": True} for label in labels]
    trained_labels_df = create_local_df(
        predictions.sparkSession, label_rows, "label string, is_trained boolean"
    )
    flagged_df = balanced_join(predictions, trained_labels_df, LABEL, "left")
    summary_df = metrics.summary(
        flagged_df.withColumn("p_true", F.expr("if(is_trained, p_true, NULL)"))
    )
    return summary_df.withColumnRenamed("n", "n_test").first().asDict()


def write_metrics(
    spark: SparkSession, path: str, metrics_by_model: Mapping[str, Mapping]
) -> None:
    """Write accuracy, weighted F1 and log loss as JSON nested by model."""
    report = {
        model: {name: values[name] for name in METRICS}
        for model, values in metrics_by_model.items()
    }
    files.write_json(spark, path, report)


def train_identity_model(
    recogniser: Recogniser,
    features: DataFrame,
    workspace: Workspace,
    by_file: bool = False,
    options: Options = DEFAULT_OPTIONS,
) -> TrainingResult:
    """Train and save the face or the voice model from its feature table."""
    holdout = Holdout.FILES if by_file else Holdout.ROWS
    split_df = recogniser.split(features, holdout)
    settings = options.forest(recogniser.settings)
    model = recogniser.learn(
        splits.filter_train_rows(split_df), settings, options.members_per_cluster
    )
    save_identity_model(
        features.sparkSession, model, workspace.model(recogniser.name), holdout
    )
    return TrainingResult(recogniser.name, model, split_df, workspace)


def train_product(
    merged: DataFrame,
    faces: DataFrame,
    voices: DataFrame,
    workspace: Workspace,
    options: Options = DEFAULT_OPTIONS,
) -> TrainingResult:
    """Train and save the product model from the three feature tables."""
    spark = merged.sparkSession
    settings = options.forest(product.FOREST_SETTINGS)
    projections = (
        MediaProjections.load(spark, options.projections)
        if options.projections
        else None
    )
    model, split_df = product.ProductModel.fit(
        merged, faces, voices, options.target, settings, projections
    )
    model.save(spark, workspace.model(product.MODEL_NAME))
    return TrainingResult(product.MODEL_NAME, model, split_df, workspace)


def load_models(
    spark: SparkSession, workspace: Workspace
) -> tuple[IdentityModel, IdentityModel, product.ProductModel]:
    """Load the face, voice and product models, raising a descriptive error if one is missing."""
    face_model, voice_model, product_model = run_concurrently(
        spark,
        lambda: load_identity_model(spark, workspace.model(FACE.name)),
        lambda: load_identity_model(spark, workspace.model(VOICE.name)),
        lambda: product.ProductModel.load(spark, workspace.model(product.MODEL_NAME)),
    )
    return face_model, voice_model, product_model


def read_feature_tables(
    spark: SparkSession,
    table_paths: FeatureTablePaths,
    options: Options = DEFAULT_OPTIONS,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the merged, face and voice tables, and validate that each has its label column."""
    merged = inputs.read_tabular(spark, table_paths.merged)
    faces = inputs.read_image_features(spark, table_paths.faces)
    voices = inputs.read_tabular(spark, table_paths.voices)
    roles.find_target_column(merged.columns, options.target)
    roles.require_columns(faces.columns, [roles.MEMBER_ID_COLUMN], "face features")
    roles.require_columns(voices.columns, [roles.MEMBER_ID_COLUMN], "voice features")
    return merged, faces, voices


def build_training_steps(
    spark: SparkSession,
    table_paths: FeatureTablePaths,
    workspace: Workspace,
    options: Options = DEFAULT_OPTIONS,
) -> list[Callable[[], TrainingResult]]:
    """Validate the three feature tables and return one independent training step per model."""
    merged, faces, voices = read_feature_tables(spark, table_paths, options)
    workspace.note_customer_table(spark, table_paths.merged)
    return [
        partial(train_identity_model, FACE, faces, workspace, options=options),
        partial(train_identity_model, VOICE, voices, workspace, options=options),
        partial(train_product, merged, faces, voices, workspace, options=options),
    ]


def train_all(
    spark: SparkSession,
    table_paths: FeatureTablePaths,
    workspace: Workspace,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Train, evaluate and save all three models from stored tables, and write the metrics report."""
    steps = build_training_steps(spark, table_paths, workspace, options)
    results = run_concurrently(
        spark, *[lambda train=train: train().evaluate() for train in steps]
    )
    write_metrics(
        spark, workspace.metrics, {result["model"]: result for result in results}
    )
    return create_local_df(spark, results, _SUMMARY_SCHEMA)
