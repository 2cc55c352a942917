"""Tests for listing and reading directory trees, and for looking up captures in an index."""

import re

import pytest
from pyspark.sql import functions as F
from featurefuse.operators import inventory
from featurefuse.plans import diagnostics, features
from featurefuse.sources import corpus, tables
from tests.comparison import assert_rows_equal
from tests.media import make_noise_image, encode_png


def test_lists_large_directory_with_sizes_without_reading_files(spark, tmp_path):
    (tmp_path / "ann").mkdir()
    for i in range(5000):
        (tmp_path / "ann" / f"{i}.png").write_bytes(b"x" * (i % 3))
    files_df = corpus.read_files(spark, str(tmp_path))
    inventory_df = inventory.list_media_files(files_df, files_df)
    assert (
        "readfile" not in inventory_df._jdf.queryExecution().optimizedPlan().toString()
    )
    counts_df = inventory_df.groupBy("member_id", "n_bytes").count()
    assert_rows_equal(counts_df, [("ann", 0, 1667), ("ann", 1, 1667), ("ann", 2, 1666)])


def test_unreadable_files_are_rejected_with_reason(spark, tmp_path):
    root = tmp_path / "media"
    root.mkdir()
    for name in ("good.png", "gone.png", "gone.wav", "huge.wav"):
        (root / name).write_bytes(encode_png(make_noise_image(2, 2)))
    with (root / "huge.wav").open("r+b") as sparse_file:
        sparse_file.truncate(2**31)
    files_df = corpus.read_files(spark, str(root))
    for name in ("gone.png", "gone.wav", "huge.wav"):
        (root / name).unlink()

    unreadable_df = diagnostics.find_unreadable_media(files_df, files_df)
    expected = [
        (f"media/gone.{extension}", "cannot be read") for extension in ("png", "wav")
    ]
    expected.append(("media/huge.wav", "exceeds the 2 GB of a cell"))
    assert_rows_equal(
        unreadable_df.select("source_path", F.substring_index("reason", ":", 1)),
        expected,
    )
    accepted_df, rejected_df = features.build_image_features(
        files_df, str(tmp_path / "out")
    )
    assert (accepted_df.count(), rejected_df.count()) == (4, 1)


def test_detects_parquet_directories(spark, tmp_path):
    df = spark.range(2).selectExpr("id AS a", "id AS b", "id")
    df.write.parquet(str(tmp_path / "nested"), partitionBy=["a", "b"])
    df.write.partitionBy("a").csv(str(tmp_path / "text"))
    results = [
        tables.is_parquet(spark, str(tmp_path / name))
        for name in ("nested", "text", "none")
    ]
    assert results == [True, False, False]


@pytest.fixture(scope="module")
def frames(spark, tmp_path_factory):
    pixels_expr = "unhex(array_join(transform(sequence(1, 48), n -> sha2(id || '/' || n, 512)), ''))"
    df = spark.range(5000).selectExpr(
        "'camera/' || id AS source_path", f"{pixels_expr} AS pixels"
    )
    return tables.write_table(df, str(tmp_path_factory.mktemp("frames")))


def count_scanned_rows(df):
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()
