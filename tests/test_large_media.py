"""Tests that chunked processing of large media uses bounded memory and matches unchunked results.

All images and recordings in this module are synthetic.
"""

import struct
import tracemalloc
import zlib
from functools import partial

import numpy as np
import pytest

from featurefuse.kernels import pixels, segments, signals, wav
from featurefuse.kernels.segments import Signal
from featurefuse.operators import audio, images
from featurefuse.sources import schemas
from tests.comparison import assert_rows_equal, collect_rows
from tests.media import (
    ORIENTATION_TRANSFORMS,
    make_noise_image,
    encode_png,
    build_png_chunk,
    make_sine_wave,
    encode_wav,
    add_exif,
)
from tests.test_decoding import encode_jpeg_with_imageio, decode_with_imageio


def measure_peak_memory_mb(func):
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1] / 2**20
    finally:
        tracemalloc.stop()


@pytest.fixture(scope="module")
def photos(spark, table):
    image = make_noise_image(45, 70)
    decoded = decode_with_imageio(spark, encode_png(image))
    jpegs = [
        encode_jpeg_with_imageio(spark, decoded, mode)
        for mode in ("plain", "progressive")
    ]
    contents = {
        f"{orientation}.jpg": add_exif(
            jpegs[orientation % 2], orientation, orientation > 4
        )
        for orientation in range(10)
    }
    contents |= {
        "plain.png": encode_png(image),
        "laced.png": encode_png(image, interlaced=True),
    }
    contents |= {"cut.jpg": jpegs[0][:-300], "cut turned.jpg": contents["4.jpg"][:-300]}
    contents |= {
        "untagged.jpg": jpegs[0],
        "bad tag.jpg": add_exif(jpegs[0], 6, offset=2**31),
    }
    return table(
        schemas.BINARY_FILES_SCHEMA,
        [(name, None, data) for name, data in contents.items()],
    )


def test_load_images_applies_exif_orientation(photos):
    expected = []
    for name, _, height, width, data, error in collect_rows(images.load_images(photos)):
        orientation = int(name[0]) if name[0] in "12345678" else 1
        if error:
            expected.append((name, None, None, None, None, None, "JPEG is cut off"))
        else:
            oriented = ORIENTATION_TRANSFORMS[orientation](
                np.frombuffer(data, np.uint8).reshape(height, width, 3)
            )
            expected.append(
                (name, None, orientation, *oriented.shape[:2], oriented.tobytes(), None)
            )
    assert sum(row[-1] is None for row in expected) == 14
    assert_rows_equal(images.load_images(photos, upright=True), expected)


@pytest.mark.parametrize("job", [images.load_images, images.augmented_features])
@pytest.mark.parametrize("upright", [False, True])
def test_banded_decoding_matches_full_image_decoding(photos, monkeypatch, job, upright):
    expected = collect_rows(job(photos, upright=upright))
    monkeypatch.setattr(images, "BAND_PIXELS", 500)
    assert_rows_equal(job(photos, upright=upright), expected, tolerance=0)


def test_banded_transforms_match_full_image_transforms(monkeypatch):
    image = make_noise_image(61, 47)
    transforms = [*images.AUGMENTATIONS.values(), pixels.features]
    expected = [transform(image) for transform in transforms]
    monkeypatch.setattr(pixels, "_BAND_PIXELS", 100)
    np.testing.assert_equal([transform(image) for transform in transforms], expected)


def test_12_megapixel_image_has_bounded_peak_memory():
    data = make_noise_image(3000, 4000).tobytes()
    assert (
        measure_peak_memory_mb(
            lambda: list(images._BandAssembler()(0, 1, 3000, 4000, data, None))
        )
        < 110
    )


def test_108_megapixel_image_produces_all_four_augmentations(table):
    height, width = 9000, 12_000
    scanline = b"\0" + b"\0" * (width // 32) + b"\xff" * (3 * width // 32)
    header = struct.pack(">IIBBBBB", width, height, 1, 0, 0, 0, 0)
    chunks = (
        (b"IHDR", header),
        (b"IDAT", zlib.compress(scanline * height)),
        (b"IEND", b""),
    )
    content = b"\x89PNG\r\n\x1a\n" + b"".join(
        build_png_chunk(*chunk) for chunk in chunks
    )
    features_df = images.augmented_features(
        table(schemas.BINARY_FILES_SCHEMA, [("a/b.png", None, content)])
    )
    black_fractions = dict(
        collect_rows(features_df.selectExpr("augmentation", "features[0]"))
    )
    assert 0.25 < black_fractions.pop("rotate15") < 0.35
    assert black_fractions == {"original": 0.25, "flip": 0.25, "grayscale": 0.25}


def extract_variant_features(content):
    sample_rate, signal = audio.decode_recording(content)
    return [
        audio._compute_feature_vector(variant, sample_rate)
        for _, variant in audio._generate_variants(signal, "a.wav", 42)
    ]


@pytest.mark.parametrize("length", [1, 1535, 1536, 20_000])
def test_segmented_audio_features_match_unsegmented(monkeypatch, length):
    # Only the end is loud, so earlier segments depend on a floor determined by the last segment.
    amplitude = np.where(np.arange(length) > length - 700, 2**22, 3)
    content = encode_wav(
        np.random.default_rng(length).uniform(-1, 1, length) * amplitude, width=3
    )
    expected = extract_variant_features(content)
    for module, name, value in [
        (wav, "SEGMENT", 777),
        (signals, "_FRAMES_PER_BLOCK", 3),
        (signals, "_KEPT_SAMPLES", 0),
        (signals, "_RESAMPLED_AT_ONCE", 1000),
    ]:
        monkeypatch.setattr(module, name, value)
    np.testing.assert_allclose(
        extract_variant_features(content), expected, rtol=1e-6, atol=1e-6
    )


def test_peak_memory_does_not_grow_with_recording_length():
    one_second_wav = encode_wav(make_sine_wave(440, 8000) * 2**15)

    def make_recording(seconds):
        chunk_sizes = [
            struct.pack("<I", 16_000 * seconds + header_size) for header_size in (36, 0)
        ]
        return (
            one_second_wav[:4]
            + chunk_sizes[0]
            + one_second_wav[8:40]
            + chunk_sizes[1]
            + one_second_wav[44:] * seconds
        )

    short_peak_mb, long_peak_mb = (
        measure_peak_memory_mb(partial(extract_variant_features, make_recording(n)))
        for n in (140, 420)
    )
    assert long_peak_mb < 1.1 * short_peak_mb < 80


def test_signal_reader_zero_pads_out_of_bounds_reads(monkeypatch):
    monkeypatch.setattr(segments, "SEGMENT", 2)
    read = Signal.of(np.float32([1, 2, 3, 4, 5, 6, 7])).reader()
    spans = [(-3, -1), (-1, 3), (0, 1), (6, 9), (8, 9)]
    assert [read(*span).tolist() for span in spans] == [
        [0, 0],
        [0, 1, 2, 3],
        [1],
        [7, 0, 0],
        [0],
    ]
