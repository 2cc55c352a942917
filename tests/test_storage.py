"""Tests for scratch storage locations, overwrite protection and partition sizing."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from featurefuse.errors import MissingInputError, StorageError
from featurefuse.runtime import scratch, sizing
from featurefuse.sources import tables


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert not scratch.materialize_small(spark.range(5), max_rows=5).inputFiles()
    materialized_df = scratch.materialize_small(spark.range(6), max_rows=5)
    assert materialized_df.count() == 6 and materialized_df.inputFiles()
    assert all(checkpoint_dir in path for path in materialized_df.inputFiles())

    with scratch.temporary_folder(spark, "test") as temp_dir:
        tables.write_table(spark.range(1), temp_dir)
    assert not Path(temp_dir).exists()


def test_non_local_session_requires_checkpoint_dir():
    def make_fake_session(master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(sparkContext=context, conf={})

    assert scratch.get_scratch_root(make_fake_session("local[2]")).startswith(
        "file:///"
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(StorageError, match="spark.checkpoint.dir"):
            scratch.get_scratch_root(make_fake_session(master))


def test_write_table_overwrites_only_tables(spark, tmp_path):
    tables.write_table(spark.range(3), str(tmp_path))
    assert tables.write_table(spark.range(2), str(tmp_path)).count() == 2

    notes_path = tmp_path / "notes.txt"
    notes_path.write_text("keep me")
    for target in (tmp_path, notes_path):
        with pytest.raises(StorageError, match="Will not replace"):
            tables.write_table(spark.range(1), str(target))
    assert notes_path.read_text() == "keep me"


def test_write_table_refuses_to_overwrite_its_source(spark, tmp_path):
    source_df = tables.write_table(spark.range(3), str(tmp_path / "my table"))
    with pytest.raises(StorageError, match="Will not replace"):
        tables.write_table(source_df.filter("id > 0"), str(tmp_path / "my table"))
    assert source_df.count() == 3


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingInputError, match="social_profiles"):
        tables.load(spark, str(tmp_path), "social_profiles")


def test_repartitioning_is_suggested_only_for_small_inputs(spark):
    parallelism = spark.sparkContext.defaultParallelism
    assert sizing.suggest_partition_count(spark.range(10), 1024) is None
    assert sizing.suggest_partition_count(spark.range(10**5), 1024) == parallelism
    assert sizing.suggest_partition_count(spark.range(10**10), 1024) is None
    assert (
        sizing.suggest_partition_count(spark.range(10**5).repartition(2, "id"), 1024)
        is None
    )
    assert sizing.fits_broadcast(spark.range(10)) and not sizing.fits_broadcast(
        spark.range(10**10)
    )
