"""Tests for image jobs, checked against per-pixel reference implementations."""

import math
import os
import random
from datetime import datetime
from fractions import Fraction

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from featurefuse.errors import MissingInputError
from featurefuse.operators import images
from featurefuse.plans import features
from featurefuse.sources import schemas, tables
from featurefuse.sources.corpus import read_files
from tests.comparison import assert_rows_equal, collect_rows
from tests.media import make_noise_image, encode_png

IMAGES = {
    "dot": make_noise_image(1, 1),
    "small": make_noise_image(9, 14),
    "tall": make_noise_image(150, 5),
    "flat": np.full((4, 4, 3), (10, 200, 255), np.uint8),
}
INVALID_IMAGE_ROWS = [
    ("short", 2, 2, b"abc"),
    ("null", 1, 1, None),
    ("sizeless", None, 1, b"abc"),
    ("negative", -1, -1, b"abc"),
]


@pytest.fixture(scope="module")
def frames(data_folder):
    valid_rows = [
        (name, *image.shape[:2], image.tobytes()) for name, image in IMAGES.items()
    ]
    return data_folder(face_captures=valid_rows + INVALID_IMAGE_ROWS)


def sample(image, x, y):
    """Sample a pixel using bilinear interpolation with zero padding, rounding half up."""
    total = np.zeros(3)
    for row in (math.floor(y), math.floor(y) + 1):
        for column in (math.floor(x), math.floor(x) + 1):
            if 0 <= row < image.shape[0] and 0 <= column < image.shape[1]:
                total += (
                    float((1 - abs(x - column)) * (1 - abs(y - row)))
                    * image[row, column]
                )
    return np.floor(total + 0.5)


def reference_grayscale(image):
    def luma(blue, green, red):
        return [(9798 * red + 19235 * green + 3735 * blue + 16384) // 32768] * 3

    return np.uint8([[luma(*pixel) for pixel in row] for row in image.tolist()])


def reference_rotate(image):
    cy, cx = image.shape[0] // 2, image.shape[1] // 2
    cos = math.cos(math.pi / 12)
    sin = math.sin(math.pi / 12)
    rotated = [
        sample(
            image,
            cx + (x - cx) * cos - (y - cy) * sin,
            cy + (x - cx) * sin + (y - cy) * cos,
        )
        for y, x in np.ndindex(image.shape[:2])
    ]
    return np.uint8(rotated).reshape(image.shape)


def reference_resize(image):
    ys, xs = (
        [
            float(
                min(max(Fraction(2 * d + 1, 256) * size - Fraction(1, 2), 0), size - 1)
            )
            for d in range(128)
        ]
        for size in image.shape[:2]
    )
    return np.uint8([[sample(image, x, y) for x in xs] for y in ys])


def reference_histogram(image):
    return [
        float(np.mean(image[..., c] // 8 == b)) for c in range(3) for b in range(32)
    ]


def reference_hog(image):
    gray = reference_resize(reference_grayscale(image))[..., 0].tolist()
    cells = np.zeros((16, 16, 9))
    for y, x in np.ndindex(128, 128):
        gx = gray[y][x + 1] - gray[y][x - 1] if 0 < x < 127 else 0
        gy = gray[y + 1][x] - gray[y - 1][x] if 0 < y < 127 else 0
        angle = math.degrees(math.atan2(gy, gx)) % 180
        cells[y // 8, x // 8, int(angle // 20)] += math.hypot(gx, gy) / 64
    descriptor = []
    for row, column in np.ndindex(15, 15):
        block = cells[row : row + 2, column : column + 2].ravel()
        block = np.minimum(block / math.sqrt(block @ block + 1e-10), 0.2)
        descriptor += (block / math.sqrt(block @ block + 1e-10)).tolist()
    return descriptor


REFERENCE_AUGMENTATIONS = {
    "original": np.copy,
    "rotate15": reference_rotate,
    "flip": np.fliplr,
    "grayscale": reference_grayscale,
}


def to_frame_tuple(image):
    return *image.shape[:2], image.tobytes()


def test_builds_feature_table_from_directory(spark, tmp_path):
    image = IMAGES["small"]
    content = encode_png(image[..., ::-1])
    # The truncated image is synthetic test data.
    content_by_path = {
        "ann/a b+%20.JPG": content,
        "x/Bob/cut.png": content[:60],
        "ann/a.png.bak": content,
    }
    for name, data in content_by_path.items():
        (tmp_path / "my photos" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "my photos" / name).write_bytes(data)

    corpus_df = read_files(spark, str(tmp_path / "my photos"))
    for _ in range(2):
        accepted_df, rejected_df = features.build_image_features(
            corpus_df, str(tmp_path / "out")
        )
    expected = [
        (
            "ann",
            "my photos/ann/a b+%20.JPG",
            name,
            reference_histogram(augment(image)) + reference_hog(augment(image)),
        )
        for name, augment in REFERENCE_AUGMENTATIONS.items()
    ]
    assert_rows_equal(accepted_df, expected, 1e-7)
    assert_rows_equal(
        rejected_df, [("Bob", "my photos/x/Bob/cut.png", "PNG is cut off")]
    )


def test_directory_source_matches_binary_files_table(spark, table, tmp_path):
    content = encode_png(IMAGES["small"])
    names = ["701/a.png", "701/_DSC0001.png", "_guest/b.png", "701/.old/[1] 5%.png"]
    content_by_path = {f"images/{name}": content for name in names} | {
        "images/701/empty.png": b""
    }
    for name, data in content_by_path.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(data)
        os.utime(tmp_path / name, (86_400, 86_400))
    rows = [
        (name, datetime(1970, 1, 2), data) for name, data in content_by_path.items()
    ]
    corpus_df = read_files(spark, str(tmp_path / "images"))
    assert corpus_df.dtypes[:3] == table(schemas.BINARY_FILES_SCHEMA, rows).dtypes
    assert_rows_equal(corpus_df, [(*row, len(row[2]), None) for row in rows])

    accepted_df, rejected_df = features.decode_photos(corpus_df, str(tmp_path / "out"))
    assert_rows_equal(
        accepted_df.select("member_id"), [("701",), ("701",), ("_guest",), (".old",)]
    )
    assert_rows_equal(rejected_df, [("701", "images/701/empty.png", "no content")])
    assert_rows_equal(
        tables.read_table(spark, str(tmp_path / "out")), collect_rows(accepted_df)
    )


def test_raises_when_corpus_has_no_images(table, tmp_path):
    with pytest.raises(MissingInputError, match="no image file"):
        features.build_image_features(
            table(schemas.BINARY_FILES_SCHEMA, [("a/b.txt", None, b"")]), str(tmp_path)
        )


def test_strict_mode_error_includes_unreadable_file_path(table):
    corpus_df = table(schemas.BINARY_FILES_SCHEMA, [("a/b.png", None, None)])
    with pytest.raises(SparkRuntimeException, match="Cannot decode a/b.png"):
        images.load_images(corpus_df, strict=True).count()


def test_corrupt_files_do_not_fail_job(spark, table, tiny_dir):
    # Generate synthetic corrupt files by overwriting a random byte in copies of corpus files.
    rng, corrupt_rows = random.Random(0), []
    contents = collect_rows(
        tables.load(spark, tiny_dir, "face_files")
        .select("content")
        .filter("content > X''")
    )
    for i in range(600):
        content = bytearray(rng.choice(contents)[0])
        content[rng.randrange(min(len(content), 250))] = rng.randrange(256)
        corrupt_rows.append((f"a/{i}.jpg", None, bytes(content)))
    loaded_df = images.load_images(table(schemas.BINARY_FILES_SCHEMA, corrupt_rows))
    assert (
        loaded_df.filter(
            "error IS NOT NULL OR length(pixels) = 3 * height * width"
        ).count()
        == 600
    )
