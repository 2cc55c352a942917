"""Encoders and generators for synthetic test images and audio."""

from __future__ import annotations

import io
import struct
import wave
import zlib

import numpy as np

# Adam7 pass number for each pixel in an 8 x 8 tile of an interlaced PNG.
_ADAM7_PASSES = (
    "16462646",
    "77777777",
    "56565656",
    "77777777",
    "36463646",
    "77777777",
    "56565656",
    "77777777",
)
# The transform a viewer applies to the stored image for each Exif orientation.
ORIENTATION_TRANSFORMS = {
    1: lambda image: image,
    2: np.fliplr,
    3: lambda image: np.rot90(image, 2),
    4: np.flipud,
    5: lambda image: image.swapaxes(0, 1),
    6: lambda image: np.rot90(image, -1),
    7: lambda image: np.rot90(image.swapaxes(0, 1), 2),
    8: np.rot90,
}


def add_exif(
    jpeg: bytes, orientation: int, big_endian: bool = False, offset: int = 8
) -> bytes:
    """Insert an Exif segment with width and orientation tags after a JPEG's JFIF header."""
    order_mark, endian = (b"MM", ">") if big_endian else (b"II", "<")
    entries = (0x0100, 3, 1, 5, 0), (0x0112, 3, 1, orientation, 0)
    ifd = b"".join(struct.pack(f"{endian}HHIHH", *entry) for entry in entries)
    payload = (
        b"Exif\0\0"
        + order_mark
        + struct.pack(f"{endian}HIH", 42, offset, 2)
        + ifd
        + bytes(4)
    )
    return (
        jpeg[:20]
        + b"\xff\xe1"
        + struct.pack(">H", len(payload) + 2)
        + payload
        + jpeg[20:]
    )


def build_png_chunk(chunk_type: bytes, payload: bytes) -> bytes:
    """Build a PNG chunk: length, type, payload and CRC."""
    checksum = struct.pack(">I", zlib.crc32(chunk_type + payload))
    return struct.pack(">I", len(payload)) + chunk_type + payload + checksum


def _apply_row_filters(scanlines: list[bytes], bytes_per_pixel: int) -> bytes:
    """Filter the scanlines, cycling through the five PNG filter types."""
    out = bytearray()
    previous = bytes(len(scanlines[0]))
    for y, line in enumerate(scanlines):
        out.append(y % 5)
        for i, value in enumerate(line):
            left, up_left = (
                (line[i - bytes_per_pixel], previous[i - bytes_per_pixel])
                if i >= bytes_per_pixel
                else (0, 0)
            )
            up = previous[i]
            paeth = min(
                (left, up, up_left),
                key=lambda candidate: abs(left + up - up_left - candidate),
            )
            out.append((value - (0, left, up, (left + up) // 2, paeth)[y % 5]) % 256)
        previous = line
    return bytes(out)


def encode_png(
    samples: np.ndarray,
    colour_type: int = 2,
    bit_depth: int = 8,
    palette: bytes = b"",
    interlaced: bool = False,
) -> bytes:
    """Encode an array of shape (height, width, channels) as a PNG."""
    height, width, channels = samples.shape
    data = b""
    for pass_id in "1234567" if interlaced else [None]:
        scanlines = []
        for y in range(height):
            columns = [
                x
                for x in range(width)
                if pass_id in (None, _ADAM7_PASSES[y % 8][x % 8])
            ]
            bits = "".join(
                f"{value:0{bit_depth}b}" for value in samples[y, columns].ravel()
            )
            if bits:
                scanlines.append(np.packbits([int(bit) for bit in bits]).tobytes())
        data += (
            _apply_row_filters(scanlines, max(1, channels * bit_depth // 8))
            if scanlines
            else b""
        )
    header = struct.pack(
        ">IIBBBBB", width, height, bit_depth, colour_type, 0, 0, interlaced
    )
    compressed = zlib.compress(data)
    chunks = [
        (b"IHDR", header),
        (b"PLTE", palette),
        (b"IDAT", compressed[:5]),
        (b"IDAT", compressed[5:]),
    ]
    body = b"".join(
        build_png_chunk(chunk_type, payload)
        for chunk_type, payload in chunks
        if payload
    )
    return b"\x89PNG\r\n\x1a\n" + body + build_png_chunk(b"IEND", b"")


def make_noise_image(height: int, width: int, seed: int = 0) -> np.ndarray:
    """Return an image of random BGR pixels."""
    return np.random.default_rng(seed).integers(
        0, 256, (height, width, 3), dtype=np.uint8
    )


def encode_wav(samples: np.ndarray, sample_rate: int = 8000, width: int = 2) -> bytes:
    """Encode signed integer samples of shape (frames, channels) as a PCM WAV file."""
    samples = np.asarray(samples, np.int64)
    buffer = io.BytesIO()
    with wave.open(buffer, "wb") as writer:
        writer.setparams(
            (
                samples.shape[1] if samples.ndim > 1 else 1,
                width,
                sample_rate,
                0,
                "NONE",
                "",
            )
        )
        pcm = (samples.ravel() + (128 if width == 1 else 0)).tolist()
        writer.writeframes(
            b"".join(v.to_bytes(width, "little", signed=width > 1) for v in pcm)
        )
    return buffer.getvalue()


def make_sine_wave(
    frequency: float, length: int, sample_rate: int = 8000, amplitude: float = 0.5
) -> np.ndarray:
    """Return a sine wave."""
    return (
        amplitude * np.sin(2 * np.pi * frequency * np.arange(length) / sample_rate)
    ).astype(np.float32)
