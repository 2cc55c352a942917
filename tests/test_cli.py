"""End-to-end tests for the command-line interface."""

import pytest

from featurefuse import cli
from featurefuse.sources.tables import table_path
from tests.comparison import assert_rows_equal


def run(command, **options):
    args = [f"--{name.replace('_', '-')}={value}" for name, value in options.items()]
    return cli.main([*command.split(), *args])


def test_pipeline_runs_end_to_end_with_csv_exports(spark, tiny_dir, tmp_path):
    raw_inputs = {
        "profiles": table_path(tiny_dir, "social_profiles"),
        "purchases": table_path(tiny_dir, "customer_transactions"),
    }
    photos = table_path(tiny_dir, "face_files")
    recordings = table_path(tiny_dir, "voice_files")
    merged_dir = tmp_path / "merged"
    image_csv = tmp_path / "faces"
    audio_csv = tmp_path / "voices"
    exit_codes = [
        run("profile", **raw_inputs, out=tmp_path / "profile"),
        run(
            "inventory",
            photos=photos,
            recordings=recordings,
            out=tmp_path / "inventory",
        ),
        run(
            "unreadable",
            photos=photos,
            recordings=recordings,
            out=tmp_path / "unreadable",
        ),
        run(
            "audit", log=table_path(tiny_dir, "recognition_log"), out=tmp_path / "audit"
        ),
        run(
            "collect-reports",
            reports=table_path(tiny_dir, "metric_files"),
            out=tmp_path / "runs",
        ),
        run("merge", **raw_inputs, out=merged_dir),
        run(
            "image-features",
            photos=photos,
            out=tmp_path / "image",
            export_csv=image_csv,
        ),
        run(
            "audio-features",
            recordings=recordings,
            out=tmp_path / "audio",
            export_csv=audio_csv,
        ),
        run("refresh-audio", recordings=recordings, out=tmp_path / "store", buckets=2),
        run(
            "drift",
            image_features=tmp_path / "image",
            audio_features=tmp_path / "audio",
            frames=table_path(tiny_dir, "face_captures"),
            clips=table_path(tiny_dir, "voice_captures"),
            out=tmp_path / "drift",
        ),
        run("check-audio", audio_features=tmp_path / "audio", out=tmp_path / "check"),
        run(
            "fuse",
            merged=merged_dir,
            image_features=image_csv,
            audio_features=audio_csv,
            out=tmp_path / "fused",
        ),
    ]
    assert not any(exit_codes)
    fused_df = spark.read.parquet(str(tmp_path / "fused")).filter("member_id = '701'")
    assert_rows_equal(
        fused_df.selectExpr("size(img_features)", "size(aud_features)").distinct(),
        [(8196, 69)],
    )


def test_missing_input_exits_with_error_message(spark, tmp_path, capsys):
    assert run("image-features", photos=tmp_path / "nowhere", out=tmp_path / "out") == 1
    assert "nowhere" in capsys.readouterr().err


def test_help_lists_commands(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert "stream-score" in capsys.readouterr().out
