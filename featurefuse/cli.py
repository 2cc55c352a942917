"""Build customer, face and voice features, train models and score sign-in attempts on Spark."""

from __future__ import annotations

import argparse
import dataclasses
import pkgutil
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from featurefuse.errors import FeatureFuseError
from featurefuse.kernels.pixels import FEATURE_SIZE
from featurefuse.models.identity import FACE, VOICE
from featurefuse.operators import merging
from featurefuse.operators.gates import DEFAULT_THRESHOLD
from featurefuse.plans import (
    build,
    diagnostics,
    enrolment,
    features,
    importance,
    projections,
    refresh,
    scoring,
    training,
    tuning,
)
from featurefuse.plans.layout import FeatureTablePaths, Workspace
from featurefuse.plans.options import Options
from featurefuse.runtime import files
from featurefuse.runtime.session import build_session
from featurefuse.sources import csv_exports, csv_sinks, inputs, schemas, tables
from featurefuse.sources.captures import CaptureIndex, Captures, read_captures
from featurefuse.sources.corpus import read_files, stream_file_listing
from featurefuse.streaming import jobs

Command = Callable[[SparkSession, Namespace], None]

_RECOGNIZERS = {
    "face": (FACE, inputs.read_image_features),
    "voice": (VOICE, inputs.read_tabular),
}
_CAPTURE_SCHEMAS = {
    "frames": schemas.FRAMES_SCHEMA,
    "clips": schemas.CLIPS_SCHEMA,
    "files": schemas.BINARY_FILES_SCHEMA,
}
_PATH_OPTIONS = {
    "--profiles": "customer profiles, as Parquet or CSV",
    "--purchases": "purchases, as Parquet or CSV",
    "--photos": "enrolment photos, as a folder tree or a Parquet table of files",
    "--recordings": "enrolment recordings, as a folder tree or a Parquet table of files",
    "--merged": "the merged customer table",
    "--image-features": "the face feature table",
    "--audio-features": "the voice feature table",
    "--attempts": "sign-in attempts, as Parquet or CSV",
    "--frames": "the attempts' camera frames, photo files, or an index of either",
    "--clips": "the attempts' microphone clips, recording files, or an index of either",
    "--captures": "camera frames, microphone clips, or their files",
    "--features": "the face or the voice feature table",
    "--log": "the recognition log, as Parquet",
    "--reports": "JSON metric reports, as a folder tree or a Parquet table of files",
    "--inbox": "the folder in which CSV files arrive",
    "--source": "the folder in which Parquet files arrive",
    "--workspace": "the folder of feature tables, models and reports",
    "--out": "where to write the result",
}
_CONFIG_OPTIONS = {
    "--key": {"help": "the column to join on, instead of a guess"},
    "--date-format": {
        "action": "append",
        "dest": "date_formats",
        "default": [],
        "help": "a further date pattern to accept; in a merge, 'infer' finds each column's own",
    },
    "--quarantine": {
        "help": "where to put bad CSV records, which otherwise stop the job"
    },
    "--profiles-schema": {
        "help": "the profiles' columns and types, instead of inferring them"
    },
    "--purchases-schema": {
        "help": "the purchases' columns and types, instead of inferring them"
    },
    "--schema": {
        "default": schemas.PURCHASES_SCHEMA,
        "help": "the columns and types, if not purchases",
    },
    "--single-line": {
        "action": "store_false",
        "dest": "multiline",
        "help": "no CSV field holds a line end, so large files are read only once",
    },
    "--target": {"help": "the column that names the product, instead of a guess"},
    "--as-csv": {"action": "store_true", "help": "write CSV instead of Parquet"},
    "--export-csv": {"help": "where to write a CSV copy as well"},
    "--strict": {
        "action": "store_true",
        "help": "stop on a file that cannot be decoded",
    },
    "--image-decoder": {
        "type": pkgutil.resolve_name,
        "help": "your own, as module:function",
    },
    "--audio-decoder": {
        "type": pkgutil.resolve_name,
        "help": "your own, as module:function",
    },
    "--buckets": {
        "type": int,
        "default": refresh.DEFAULT_NUM_BUCKETS,
        "help": "the parts of a new store",
    },
    "--modified-before": {
        "help": "leave files modified from this UTC time on for a later run"
    },
    "--resume": {
        "action": "store_true",
        "help": "keep the tables that the last run finished",
    },
    "--max-depth": {
        "type": int,
        "help": "the levels of a tree: more is slower and more accurate",
    },
    "--max-bins": {
        "type": int,
        "help": "how many ranges of a feature the splits can tell apart",
    },
    "--members-per-cluster": {
        "type": int,
        "help": "route to one small forest per so many members",
    },
    "--projections": {
        "help": "the output of project-media, for the product model to use"
    },
    "--upright": {
        "action": "store_true",
        "help": "turn photos as their Exif orientation says",
    },
    "--model": {
        "required": True,
        "choices": ["face", "voice"],
        "help": "which recogniser",
    },
    "--depths": {
        "type": int,
        "nargs": "+",
        "default": tuning.DEPTHS,
        "help": "the depths to try",
    },
    "--bins": {
        "type": int,
        "nargs": "+",
        "default": tuning.BINS,
        "help": "the bin counts to try",
    },
    "--folds": {
        "type": int,
        "default": tuning.FOLDS,
        "help": "the parts to deal files into",
    },
    "--rows-per-class": {
        "type": int,
        "help": "sample larger classes down to this; 0 takes all",
    },
    "--partitions": {
        "type": int,
        "help": "how many tasks share a model's training rows",
    },
    "--threshold": {
        "type": float,
        "default": DEFAULT_THRESHOLD,
        "help": "the default confidence",
    },
    "--append": {
        "action": "store_true",
        "help": "add new paths instead of replacing the index",
    },
    "--kind": {
        "required": True,
        "choices": _CAPTURE_SCHEMAS,
        "help": "what the captures are",
    },
    "--capture-wait": {
        "type": float,
        "help": "the seconds an attempt may wait for its captures",
    },
    "--packed-faces": {
        "action": "store_true",
        "help": "store face vectors as bytes, not arrays",
    },
    "--follow-models": {
        "action": "store_true",
        "help": "take up new models without a restart",
    },
    "--interval": {"help": "keep running, with a batch this often, such as '1 minute'"},
}
_CSV_OPTIONS = "--profiles-schema --purchases-schema --single-line --quarantine"
_RAW_TABLE_OPTIONS = f"--profiles --purchases {_CSV_OPTIONS}"
_DECODER_OPTIONS = "--image-decoder --audio-decoder"
_FOREST_OPTIONS = "--rows-per-class --partitions --members-per-cluster"
_TRAINING_OPTIONS = f"--target --projections --max-depth --max-bins {_FOREST_OPTIONS}"
_SIGN_IN_OPTIONS = (
    f"--frames --clips --workspace --out --threshold --upright {_DECODER_OPTIONS}"
)
_COMMANDS: dict[str, tuple[Command, list[str]]] = {}


def _register_command(name: str, options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, options.split()
        return handler

    return register


def _build_options(args: Namespace) -> Options:
    field_names = {field.name for field in dataclasses.fields(Options)}
    return Options(
        **{name: value for name, value in vars(args).items() if name in field_names}
    )


def _run_streaming_job(
    spark: SparkSession,
    args: Namespace,
    job: Callable,
    schema: str,
    *static_inputs: object,
) -> None:
    stream = tables.stream_table(spark, args.source, schema)
    job(
        stream, *static_inputs, args.out, args.interval, _build_options(args)
    ).awaitTermination()


def _read_customer_tables(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    def read(name: str, path: str, schema: str | None) -> DataFrame:
        quarantine_path = args.quarantine and files.join_path(args.quarantine, name)
        return inputs.read_tabular(spark, path, quarantine_path, schema, args.multiline)

    profiles = read("profiles", args.profiles, args.profiles_schema)
    return profiles, read("purchases", args.purchases, args.purchases_schema)


def _read_media_features(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    image_features = inputs.read_image_features(spark, args.image_features)
    return image_features, inputs.read_tabular(spark, args.audio_features)


def _read_media_files(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    return read_files(spark, args.photos), read_files(spark, args.recordings)


def _read_captures(spark: SparkSession, args: Namespace) -> tuple[Captures, Captures]:
    return read_captures(spark, args.frames), read_captures(spark, args.clips)


def _print_counts(result: tables.ValidationResult) -> None:
    print(f"{result.accepted.count()} rows; {result.rejected.count()} files set aside")


@_register_command("profile", f"{_RAW_TABLE_OPTIONS} --out")
def _profile(spark: SparkSession, args: Namespace) -> None:
    """Write data quality, summary and exploratory reports for the raw customer tables."""
    diagnostics.profile_raw_tables(*_read_customer_tables(spark, args), args.out)[
        "quality"
    ].show(100)


@_register_command("merge", f"{_RAW_TABLE_OPTIONS} --out --key --date-format --as-csv")
def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge profiles with purchases into a cleaned table with calendar features."""
    merged_df = features.build_customer_features(
        *_read_customer_tables(spark, args),
        args.out,
        args.key,
        args.date_formats,
        args.as_csv,
    )
    print(f"{merged_df.count()} merged rows")


@_register_command(
    "merge-exports", "--profiles --purchases --out --key --date-format --single-line"
)
def _merge_exports(spark: SparkSession, args: Namespace) -> None:
    """Merge CSV exports with the standard schema and write CSV, quarantining malformed records."""
    folders = args.profiles, args.purchases
    exports = [
        csv_exports.records_of_folder(spark, folder, args.multiline)
        for folder in folders
    ]
    merged_df = features.build_customer_features_from_csv(
        *exports, args.out, args.key, args.date_formats
    )
    print(f"{merged_df.count()} merged rows")


@_register_command("inventory", "--photos --recordings --out")
def _inventory(spark: SparkSession, args: Namespace) -> None:
    """List and count the enrolment files of each member."""
    diagnostics.profile_corpora(*_read_media_files(spark, args), args.out)[
        "counts"
    ].show(100)


@_register_command("unreadable", f"--photos --recordings --out {_DECODER_OPTIONS}")
def _list_unreadable(spark: SparkSession, args: Namespace) -> None:
    """List the enrolment files that cannot be decoded, with the reason."""
    unreadable_df = diagnostics.find_unreadable_media(
        *_read_media_files(spark, args), _build_options(args)
    )
    tables.write_table(unreadable_df, args.out).groupBy(
        "modality", "reason"
    ).count().show(100, False)


@_register_command("decode-photos", "--photos --out --strict --image-decoder --upright")
def _decode_photos(spark: SparkSession, args: Namespace) -> None:
    """Decode photos into a pixel table and quarantine the unreadable files."""
    decode_args = args.strict, args.image_decoder, args.upright
    _print_counts(
        features.decode_photos(read_files(spark, args.photos), args.out, *decode_args)
    )


@_register_command(
    "image-features", "--photos --out --strict --image-decoder --upright --export-csv"
)
def _extract_image_features(spark: SparkSession, args: Namespace) -> None:
    """Build the augmented face feature table from enrolment photos."""
    decode_args = args.strict, args.image_decoder, args.upright
    result = features.build_image_features(
        read_files(spark, args.photos), args.out, *decode_args
    )
    if args.export_csv:
        csv_sinks.write_wide_csv(result.accepted, args.export_csv, FEATURE_SIZE)
    _print_counts(result)


@_register_command(
    "audio-features", "--recordings --out --strict --audio-decoder --export-csv"
)
def _extract_audio_features(spark: SparkSession, args: Namespace) -> None:
    """Build the augmented voice feature table from enrolment recordings."""
    recordings = read_files(spark, args.recordings)
    result = features.build_audio_features(
        recordings, args.out, args.strict, args.audio_decoder
    )
    if args.export_csv:
        csv_sinks.write_csv(result.accepted, args.export_csv)
    _print_counts(result)


@_register_command(
    "refresh-audio", "--recordings --out --modified-before --audio-decoder --buckets"
)
def _refresh_audio(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a voice feature store with new, changed and deleted recordings."""
    recordings = read_files(spark, args.recordings)
    refresh_args = args.modified_before, args.audio_decoder, args.buckets
    _print_counts(refresh.refresh_audio_features(recordings, args.out, *refresh_args))


@_register_command("check-audio", "--audio-features --out")
def _check_audio(spark: SparkSession, args: Namespace) -> None:
    """Write the distributions of key voice features and the row count per member."""
    audio_features = inputs.read_tabular(spark, args.audio_features)
    diagnostics.profile_audio_features(audio_features, args.out)[
        "rows_per_member"
    ].show(100)


@_register_command("fuse", "--merged --image-features --audio-features --out")
def _fuse(spark: SparkSession, args: Namespace) -> None:
    """Join each member's mean face and voice vectors to the merged customer table."""
    merged_df = inputs.read_tabular(spark, args.merged)
    features.build_fused_table(merged_df, *_read_media_features(spark, args), args.out)


@_register_command("project-media", "--image-features --audio-features --out")
def _project_media(spark: SparkSession, args: Namespace) -> None:
    """Reduce the face and voice vectors with PCA and save the projections."""
    projections.project_media(*_read_media_features(spark, args), args.out)


@_register_command(
    "tune", f"--model --features --workspace --depths --bins --folds {_FOREST_OPTIONS}"
)
def _tune(spark: SparkSession, args: Namespace) -> None:
    """Tune a recognizer's tree depth and bin count by cross-validation and save the best model."""
    modality, read_features = _RECOGNIZERS[args.model]
    tuning_args = (
        Workspace(args.workspace),
        args.depths,
        args.bins,
        args.folds,
        _build_options(args),
    )
    cv_results = tuning.tune_recogniser(
        modality, read_features(spark, args.features), *tuning_args
    )
    cv_results.select("max_depth", "max_bins", "loss", "chosen").distinct().orderBy(
        "loss"
    ).show()


@_register_command(
    "enrol", f"--model --features --workspace --max-depth --max-bins {_FOREST_OPTIONS}"
)
def _enrol(spark: SparkSession, args: Namespace) -> None:
    """Update a routed recognizer with the current members, retraining only changed clusters."""
    modality, read_features = _RECOGNIZERS[args.model]
    enrol_args = Workspace(args.workspace), _build_options(args)
    report = enrolment.enrol(
        modality, read_features(spark, args.features), *enrol_args
    ).report()
    report.groupBy("is_new", "retrained").count().show()


@_register_command(
    "importance",
    "--merged --image-features --audio-features --workspace --target --out",
)
def _report_feature_importance(spark: SparkSession, args: Namespace) -> None:
    """Report the feature importances of the saved models, given their training tables."""
    table_paths = FeatureTablePaths(
        args.merged, args.image_features, args.audio_features
    )
    report = importance.feature_importance(
        spark, table_paths, Workspace(args.workspace), _build_options(args)
    )
    tables.write_table(report, args.out).orderBy("model", "importance").show(100, False)


@_register_command(
    "train",
    f"--merged --image-features --audio-features --workspace {_TRAINING_OPTIONS}",
)
def _train(spark: SparkSession, args: Namespace) -> None:
    """Train, evaluate and save the face, voice and product models."""
    table_paths = FeatureTablePaths(
        args.merged, args.image_features, args.audio_features
    )
    summary = training.train_all(
        spark, table_paths, Workspace(args.workspace), _build_options(args)
    )
    summary.show(truncate=False)


@_register_command(
    "build",
    f"{_RAW_TABLE_OPTIONS} --photos --recordings --workspace --resume --key --date-format "
    f"--upright --packed-faces {_DECODER_OPTIONS} {_TRAINING_OPTIONS}",
)
def _build(spark: SparkSession, args: Namespace) -> None:
    """Build all feature tables from the raw inputs, then train all models."""
    raw_inputs = build.RawInputs(
        *_read_customer_tables(spark, args), *_read_media_files(spark, args)
    )
    summary = build.build_and_train(
        raw_inputs, Workspace(args.workspace), args.resume, _build_options(args)
    )
    summary.show(truncate=False)


@_register_command("index-captures", "--captures --out --append")
def _index_captures(spark: SparkSession, args: Namespace) -> None:
    """Index captures by path, so that scoring a small batch of attempts avoids a full scan."""
    write_index = CaptureIndex.append if args.append else CaptureIndex.build
    write_index(read_files(spark, args.captures), args.out)


@_register_command("score", f"--attempts {_SIGN_IN_OPTIONS}")
def _score(spark: SparkSession, args: Namespace) -> None:
    """Score a table of sign-in attempts and write the decisions."""
    attempts = inputs.read_tabular(spark, args.attempts)
    workspace = Workspace(args.workspace)
    frames, clips = _read_captures(spark, args)
    decisions = scoring.score_attempts(
        attempts, frames, clips, workspace, args.out, _build_options(args)
    )
    decisions.groupBy("decision").count().show()


@_register_command(
    "rehearse",
    f"--photos --recordings --workspace --out --threshold --upright {_DECODER_OPTIONS}",
)
def _simulate_sign_ins(spark: SparkSession, args: Namespace) -> None:
    """Simulate sign-ins by pairing each enrolment photo with a genuine and an impostor voice."""
    workspace = Workspace(args.workspace)
    decisions = scoring.rehearse(
        *_read_media_files(spark, args), workspace, args.out, _build_options(args)
    )
    decisions.groupBy("trial", "decision").count().show()


@_register_command(
    "score-purchases",
    f"{_RAW_TABLE_OPTIONS} --workspace --out --key --date-format --target",
)
def _score_purchases(spark: SparkSession, args: Namespace) -> None:
    """Predict the product for new purchases and evaluate the saved model on them."""
    merged_df = merging.customer_features(
        *_read_customer_tables(spark, args), args.key, args.date_formats
    )
    scoring.score_purchases(
        merged_df, Workspace(args.workspace), args.out, _build_options(args)
    )


@_register_command("drift", "--image-features --audio-features --frames --clips --out")
def _report_drift(spark: SparkSession, args: Namespace) -> None:
    """Report per-feature drift between the enrolment media and decoded sign-in captures."""
    baseline = diagnostics.select_unaugmented_features(
        *_read_media_features(spark, args)
    )
    captures = read_files(spark, args.frames), read_files(spark, args.clips)
    tables.write_table(
        diagnostics.compute_capture_drift(*baseline, *captures), args.out
    )


@_register_command("audit", "--log --out")
def _audit(spark: SparkSession, args: Namespace) -> None:
    """Replay logged sign-ins and report decisions, recognizer metrics and a threshold sweep."""
    diagnostics.audit_sign_ins(tables.read_table(spark, args.log), args.out)[
        "metrics"
    ].show(100)


@_register_command("collect-reports", "--reports --out")
def _collect_reports(spark: SparkSession, args: Namespace) -> None:
    """Combine the metric reports of multiple training runs."""
    diagnostics.collect_reports(read_files(spark, args.reports), args.out).show(
        100, False
    )


@_register_command("stream-exports", "--inbox --schema --single-line --out --interval")
def _stream_exports(spark: SparkSession, args: Namespace) -> None:
    """Ingest each incoming CSV export once into a typed table, quarantining malformed records."""
    file_stream = stream_file_listing(spark, args.inbox)
    query = jobs.load_exports(
        file_stream, args.schema, args.out, args.interval, args.multiline
    )
    query.awaitTermination()


@_register_command("stream-captures", "--source --kind --out --interval")
def _stream_captures(spark: SparkSession, args: Namespace) -> None:
    """Add captures to an index as they arrive, for stream-score to find."""
    stream = tables.stream_table(spark, args.source, _CAPTURE_SCHEMAS[args.kind])
    jobs.index_captures(stream, args.out, args.interval).awaitTermination()


@_register_command(
    "stream-score",
    f"--source {_SIGN_IN_OPTIONS} --capture-wait --follow-models --interval",
)
def _stream_score(spark: SparkSession, args: Namespace) -> None:
    """Score sign-in attempts as they arrive."""
    static_inputs = *_read_captures(spark, args), Workspace(args.workspace)
    _run_streaming_job(
        spark, args, jobs.score_attempts, schemas.ATTEMPTS_SCHEMA, *static_inputs
    )


@_register_command(
    "stream-merge",
    f"--source {_RAW_TABLE_OPTIONS} --out --key --date-format --interval",
)
def _stream_merge(spark: SparkSession, args: Namespace) -> None:
    """Enrich incoming purchases, using fixed imputation values from the historical --purchases."""
    schema = args.purchases_schema or schemas.PURCHASES_SCHEMA
    _run_streaming_job(
        spark, args, jobs.customer_features, schema, *_read_customer_tables(spark, args)
    )


@_register_command(
    "stream-image-features", "--source --out --image-decoder --upright --interval"
)
def _stream_image_features(spark: SparkSession, args: Namespace) -> None:
    """Append to the face feature table as photos arrive."""
    _run_streaming_job(spark, args, jobs.image_features, schemas.BINARY_FILES_SCHEMA)


@_register_command("stream-monthly-trend", "--source --out --date-format --interval")
def _stream_monthly_trend(spark: SparkSession, args: Namespace) -> None:
    """Keep the monthly purchase counts up to date."""
    _run_streaming_job(spark, args, jobs.monthly_trend, schemas.PURCHASES_SCHEMA)


@_register_command("stream-outcomes", "--source --out --threshold --interval")
def _stream_outcomes(spark: SparkSession, args: Namespace) -> None:
    """Keep the daily counts of authorized and denied sign-ins up to date."""
    _run_streaming_job(spark, args, jobs.gate_outcomes, schemas.RECOGNITION_LOG_SCHEMA)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="featurefuse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            kwargs = _CONFIG_OPTIONS.get(option) or {
                "required": True,
                "help": _PATH_OPTIONS[option],
            }
            subparser.add_argument(option, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except FeatureFuseError as error:
        print(f"featurefuse: {error}", file=sys.stderr)
        return 1
    return 0
