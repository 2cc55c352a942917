"""Tests for reading and writing CSV. All malformed records are synthetic."""

import bz2
import csv
import gzip
import io
import random
import re

import numpy as np
import pytest
from pyspark.errors import PySparkException
from featurefuse.queries import files
from featurefuse.runtime.concurrency import run_concurrently
from featurefuse.sources import csv_sinks
from featurefuse.sources.tables import load
from tests.comparison import assert_rows_equal

SCHEMA = "id bigint, note string, rating double"
DIRTY_CSV = (
    '\ufeffid,note,rating\r\n1,"a,""b""\nc", 2.5 \r\n\r\n"NA", kept ,"null"\r\n3\r\n'
    '4,x,1,\r\n"1,250",x,1\r\n5.0,x,1\r\n6,x,1d\r\n9223372036854775808,x,1\r\n+7,12" disc,1e1'
)
ACCEPTED_ROWS = [
    (1, 'a,"b"\nc', 2.5),
    (None, " kept ", None),
    (3, None, None),
    (7, '12" disc', 10.0),
]
REJECTED_ROWS = [
    ("4,x,1,", None, "surplus_fields"),
    ('"1,250",x,1', "id", "bad_number"),
    ("5.0,x,1", "id", "bad_number"),
    ("6,x,1d", "rating", "bad_number"),
    ("9223372036854775808,x,1", "id", "bad_number"),
]


def test_write_csv_round_trips_special_characters(table, tmp_path):
    notes = [
        'a,"b"',
        "two\nlines",
        "cr\r\nlf",
        " padded ",
        "back\\",
        '\\"',
        "NA",
        "#1",
        "星",
        None,
    ]
    rows = [(i, note, 0.1 + i) for i, note in enumerate(notes)]
    assert_rows_equal(
        csv_sinks.write_csv(table(SCHEMA, rows), str(tmp_path / "out")),
        rows,
        tolerance=0,
    )


@pytest.mark.parametrize("path", [' a,"b"\n.png', "a\r\nb.png"])
def test_wide_csv_is_standard_csv_and_overwrites_previous_output(
    spark, table, tmp_path, path
):
    values = np.float32([0, 1e-9, 1 / 3]).tolist()
    rows = [("007", path, "flip", values), ("", "#c.png", "original", values[::-1])]
    features_df = table(
        "member_id string, source_path string, augmentation string, features array<float>",
        rows,
    )
    for _ in range(2):
        csv_sinks.write_wide_csv(features_df.coalesce(1), str(tmp_path), 3)
    assert_rows_equal(csv_sinks.read_wide_csv(spark, str(tmp_path)), rows, tolerance=0)

    (part,) = tmp_path.glob("part-*.csv")
    header, *records = csv.reader(io.StringIO(part.read_bytes().decode(), ""))
    assert header == [
        "member_id",
        "source_path",
        "augmentation",
        "img_f_0",
        "img_f_1",
        "img_f_2",
    ]
    assert [
        (*record[:3], np.float32(record[3:]).tolist()) for record in records
    ] == rows


def test_failed_export_commits_no_part_files(spark, tmp_path):
    df = spark.range(0, 40, 1, 4).selectExpr(
        "'1' AS member_id", "string(id) AS source_path", "'flip' AS augmentation", "id"
    )
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        failing_df = df.selectExpr("*", "array(float(1 / (39 - id))) AS features")
        csv_sinks.write_wide_csv(failing_df, str(tmp_path / "stopped"), 1)
    assert not list(tmp_path.glob("stopped/part-*"))
    valid_df = df.selectExpr("*", "array(float(id)) AS features")
    run_concurrently(
        spark, lambda: csv_sinks.write_wide_csv(valid_df, str(tmp_path / "whole"), 1)
    )
    parts = list(tmp_path.glob("whole/part-*"))
    assert [part.suffix for part in parts] == [".csv"] * 4
    assert all(part.read_text().count("member_id") == 1 for part in parts)


def test_compressed_export_is_lossless_and_under_half_the_size(spark, table, tmp_path):
    vectors = np.random.default_rng(0).random((40, 500), np.float32).tolist()
    rows = [("007", f'{n},"\n.png', "flip", vector) for n, vector in enumerate(vectors)]
    rows.append(("007", "gap.png", "flip", [None, *vectors[0][1:]]))
    schema = "member_id string, source_path string, augmentation string, features array<float>"
    sizes = []
    for compress in (False, True):
        csv_sinks.write_wide_csv(table(schema, rows), str(tmp_path), 500, compress)
        sizes.append(sum(part.stat().st_size for part in tmp_path.glob("part-*")))
    assert sizes[1] < sizes[0] / 2
    assert {part.name[-8:] for part in tmp_path.glob("part-*")} == {".csv.zst"}
    assert_rows_equal(csv_sinks.read_wide_csv(spark, str(tmp_path)), rows, tolerance=0)
