"""Test the media decoders against independent encoders. All corrupt files are synthetic."""

import itertools
import struct

import numpy as np
import pytest

from featurefuse.kernels import wav
from featurefuse.operators import images
from tests.comparison import collect_rows
from tests.media import make_noise_image, encode_png, build_png_chunk, encode_wav

JPEG_METADATA_FORMAT = "javax_imageio_jpeg_image_1.0"
# Colour type, channels and bit depth.
PNG_FORMATS = [
    (0, 1, 1),
    (0, 1, 4),
    (0, 1, 8),
    (2, 3, 8),
    (2, 3, 16),
    (3, 1, 2),
    (3, 1, 8),
    (4, 2, 8),
    (6, 4, 8),
]


@pytest.fixture(scope="module")
def decode(table):
    """Return a function that decodes each image to a pixel array, or an error message on failure."""

    def decode_images(contents):
        files_df = table("source_path int, content binary", list(enumerate(contents)))
        return [
            error
            or np.frombuffer(pixels, np.uint8).reshape(height, width, 3).astype(int)
            for _, height, width, pixels, error in sorted(
                collect_rows(images.load_images(files_df))
            )
        ]

    return decode_images


def test_decodes_png_colour_types_bit_depths_and_interlacing(decode):
    contents = []
    expected = []
    palette = make_noise_image(1, 256)[0]
    for (colour_type, channels, depth), shape, interlaced in itertools.product(
        PNG_FORMATS, [(1, 1), (13, 11)], [False, True]
    ):
        samples = np.random.default_rng(depth).integers(0, 2**depth, (*shape, channels))
        scaled = samples >> 8 if depth == 16 else samples * 255 // (2**depth - 1)
        rgb = scaled[..., [0, 1, 2] if channels > 2 else [0] * 3]
        expected.append(
            (palette[samples[..., 0]] if colour_type == 3 else rgb)[..., ::-1]
        )
        palette_bytes = palette[: 2**depth].tobytes() if colour_type == 3 else b""
        contents.append(
            encode_png(samples, colour_type, depth, palette_bytes, interlaced)
        )
    np.testing.assert_equal(decode(contents), expected)


def decode_with_imageio(spark, content):
    jvm = spark._jvm
    return jvm.javax.imageio.ImageIO.read(jvm.java.io.ByteArrayInputStream(content))


def encode_with_imageio(spark, image, image_format):
    """Encode an image with the JVM's ImageIO."""
    buffer = spark._jvm.java.io.ByteArrayOutputStream()
    spark._jvm.javax.imageio.ImageIO.write(image, image_format, buffer)
    return bytes(buffer.toByteArray())


def encode_jpeg_with_imageio(spark, image, mode):
    """Encode a JPEG in 'plain' (baseline), 'progressive' or 'restarts' (restart markers) mode."""
    image_io = spark._jvm.javax.imageio
    buffer = spark._jvm.java.io.ByteArrayOutputStream()
    writer = image_io.ImageIO.getImageWritersByFormatName("jpeg").next()
    params = image_io.plugins.jpeg.JPEGImageWriteParam(None)
    metadata = None
    if mode == "progressive":
        params.setProgressiveMode(image_io.ImageWriteParam.MODE_DEFAULT)
    if mode == "restarts":
        metadata = writer.getDefaultImageMetadata(
            image_io.ImageTypeSpecifier(image), params
        )
        tree = metadata.getAsTree(JPEG_METADATA_FORMAT)
        marker = image_io.metadata.IIOMetadataNode("dri")
        marker.setAttribute("interval", "5")
        tree.getLastChild().appendChild(marker)
        metadata.setFromTree(JPEG_METADATA_FORMAT, tree)
    stream = image_io.ImageIO.createImageOutputStream(buffer)
    writer.setOutput(stream)
    writer.write(None, image_io.IIOImage(image, None, metadata), params)
    stream.close()
    return bytes(buffer.toByteArray())


@pytest.mark.parametrize("colour, channels", [(0, 1), (2, 3)])
def test_decodes_baseline_progressive_and_restart_marker_jpegs(
    spark, decode, colour, channels
):
    y, x = np.mgrid[:37, :53]
    rgb = np.dstack([30 + 3 * x, 200 - 2 * y, 90 + x + y])[..., :channels]
    image = decode_with_imageio(spark, encode_png(rgb, colour))
    markers = {"plain": 0xC0, "progressive": 0xC2, "restarts": 0xD1}
    contents = [encode_jpeg_with_imageio(spark, image, mode) for mode in markers]
    assert all(
        bytes([0xFF, marker]) in data
        for marker, data in zip(markers.values(), contents)
    )
    for pixels in decode(contents):
        assert np.abs(pixels - rgb[..., ::-1]).mean() < 2


def test_converts_cmyk_jpeg_to_bgr(spark, decode):
    jvm = spark._jvm
    buffer = spark._jvm.java.io.ByteArrayOutputStream()
    raster = jvm.java.awt.image.Raster.createInterleavedRaster(0, 1, 1, 4, None)
    # CMYK JPEGs store inverted channel values, so 255 means no ink.
    for band, value in enumerate([250, 100, 0, 153]):
        raster.setSample(0, 0, band, value)
    writer = jvm.javax.imageio.ImageIO.getImageWritersByFormatName("jpeg").next()
    stream = jvm.javax.imageio.ImageIO.createImageOutputStream(buffer)
    writer.setOutput(stream)
    writer.write(jvm.javax.imageio.IIOImage(raster, None, None))
    stream.close()
    np.testing.assert_allclose(
        decode([bytes(buffer.toByteArray())])[0], [[[0, 60, 150]]], atol=2
    )


def test_ignores_gamma_and_icc_profile(spark, decode):
    png = encode_png(make_noise_image(16, 16))
    jpeg = encode_with_imageio(spark, decode_with_imageio(spark, png), "jpeg")
    awt_color = spark._jvm.java.awt.color
    linear_profile = bytes(
        awt_color.ICC_Profile.getInstance(awt_color.ColorSpace.CS_LINEAR_RGB).getData()
    )
    icc_segment = (
        b"\xff\xe2"
        + struct.pack(">H", len(linear_profile) + 16)
        + b"ICC_PROFILE\0\1\1"
        + linear_profile
    )
    with_gamma = (
        png[:33] + build_png_chunk(b"gAMA", struct.pack(">I", 100_000)) + png[33:]
    )
    with_profile = jpeg[:20] + icc_segment + jpeg[20:]
    np.testing.assert_equal(decode([with_gamma, with_profile]), decode([png, jpeg]))


def test_rejects_truncated_images(spark, decode):
    png = encode_png(make_noise_image(20, 20))
    originals = png, encode_with_imageio(spark, decode_with_imageio(spark, png), "jpeg")
    truncated = [
        data[:length]
        for data in originals
        for length in (3, 20, len(data) // 2, -20, -1)
    ]
    assert all(isinstance(result, str) for result in decode(truncated))


def test_rejects_unsupported_formats_and_implausible_dimensions(spark, decode):
    png = encode_png(make_noise_image(2, 2))
    oversized_header = build_png_chunk(
        b"IHDR", struct.pack(">IIBBBBB", 20_000, 20_000, 8, 2, 0, 0, 0)
    )
    contents = [
        encode_with_imageio(spark, decode_with_imageio(spark, png), "gif"),
        png[:8] + oversized_header + png[33:],
    ]
    assert decode(contents) == [
        "neither PNG nor JPEG",
        "too few bytes for 20000 x 20000 pixels",
    ]


@pytest.mark.parametrize("width", [1, 2, 3, 4])
def test_wav_channels_are_scaled_and_averaged(width):
    full_scale = 2 ** (8 * width - 1)
    sample_rate, signal = wav.decode(
        encode_wav(
            [[-full_scale, -full_scale], [full_scale // 2, 0], [1, -1]], 22050, width
        )
    )
    assert (sample_rate, signal.whole().tolist()) == (22050, [-1, 0.25, 0])
