"""Tests for incremental refresh of the voice feature store."""

from datetime import datetime

import pytest

from featurefuse.plans import refresh
from featurefuse.queries import voices
from featurefuse.sources import schemas
from featurefuse.sources.tables import load
from tests.comparison import assert_rows_equal, collect_rows
from tests.media import encode_wav

EARLY = datetime(2024, 1, 1)
LATE = datetime(2024, 6, 1)
SHORT = encode_wav([100] * 80)
LONG = encode_wav([100] * 160)
# Synthetic file that cannot be decoded.
CORRUPT_FILE = ("a/junk.wav", EARLY, b"junk")
FILES_BEFORE = [
    ("a/same.wav", EARLY, SHORT),
    ("a/changed.wav", LATE, SHORT),
    ("a/gone.wav", EARLY, SHORT),
    CORRUPT_FILE,
]
FILES_AFTER = [
    ("a/same.wav", EARLY, LONG),
    ("a/changed.wav", EARLY, LONG),
    ("b/new.wav", LATE, LONG),
    CORRUPT_FILE,
]


def select_original_rows(store):
    assert store.accepted.count() == 12
    return store.accepted.filter("augmentation = 'original'").select(
        "source_path", "loaded_in", "duration_sec"
    )


def test_refresh_extracts_only_changed_files_after_interrupted_run(
    spark, table, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    store_path = str(tmp_path)
    updated_df = table(schemas.BINARY_FILES_SCHEMA, FILES_AFTER)
    initial_rows = collect_rows(
        select_original_rows(
            refresh.refresh_audio_features(
                table(schemas.BINARY_FILES_SCHEMA, FILES_BEFORE), store_path
            )
        )
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh.files, "write_json", raise_interrupted)
        refresh.refresh_audio_features(updated_df, store_path)
    assert_rows_equal(
        select_original_rows(refresh.read_store(spark, store_path)), initial_rows
    )

    for _ in range(2):
        store = refresh.refresh_audio_features(updated_df, store_path)
        assert_rows_equal(
            select_original_rows(store),
            [
                ("a/same.wav", 1, 0.01),
                ("a/changed.wav", 2, 0.02),
                ("b/new.wav", 2, 0.02),
            ],
        )
        assert_rows_equal(
            store.rejected.select("source_path", "loaded_in"), [("a/junk.wav", 1)]
        )
        assert refresh.get_last_run_number(spark, store_path) == 2

    pruned_store = refresh.refresh_audio_features(
        table(schemas.BINARY_FILES_SCHEMA, FILES_AFTER[:1]), store_path
    )
    assert (pruned_store.accepted.count(), pruned_store.rejected.count()) == (4, 0)


def test_incremental_refresh_matches_full_build(spark, tiny_dir):
    refreshed_df = voices.audio_feature_refresh(spark, tiny_dir)
    assert_rows_equal(
        refreshed_df.drop("loaded_in"),
        collect_rows(voices.audio_feature_table(spark, tiny_dir)),
        0,
    )
    joined_df = refreshed_df.join(load(spark, tiny_dir, "voice_files"), "source_path")
    assert_rows_equal(
        joined_df.selectExpr("loaded_in", "year(modified_at) < 2025").distinct(),
        [(1, True), (2, False)],
    )


def test_refresh_rewrites_only_changed_buckets(spark, table, tmp_path):
    def refresh_and_list_files(rows):
        corpus_df = table(schemas.BINARY_FILES_SCHEMA, rows)
        accepted_df = refresh.refresh_audio_features(
            corpus_df, str(tmp_path), buckets=4
        ).accepted
        assert accepted_df.count() == 4 * len(rows)
        return set(accepted_df.inputFiles())

    rows = [(f"a/{i}.wav", EARLY, SHORT) for i in range(20)]
    before = refresh_and_list_files(rows[1:])
    after = refresh_and_list_files(rows)
    assert len({path.split("/")[-2] for path in after & before}) == 3
