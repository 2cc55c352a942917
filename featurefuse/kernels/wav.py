"""Decode integer PCM WAV bytes into a mono signal."""

from __future__ import annotations

import io
import wave
from collections.abc import Iterator

import numpy as np

from featurefuse.errors import UnreadableMediaError
from featurefuse.kernels.segments import SEGMENT, Signal


def decode(content: bytes) -> tuple[int, Signal]:
    """Return the native sample rate and the signal, averaged to mono and scaled to [-1, 1]."""
    try:
        with wave.open(io.BytesIO(content)) as reader:
            channels, width, rate, *_ = reader.getparams()
            # Count the samples, because a truncated file has fewer than its header declares.
            length = sum(map(len, _read_segments(reader))) // (channels * width)
    except (wave.Error, EOFError) as error:
        raise UnreadableMediaError(f"not PCM WAV: {str(error) or 'cut off'}") from error
    if width > 4 or rate >= 2**31:
        raise UnreadableMediaError("WAV declares an impossible sample size or rate")

    def iter_segments() -> Iterator[np.ndarray]:
        with wave.open(io.BytesIO(content)) as reader:
            yield from (
                _pcm_to_mono(data, channels, width) for data in _read_segments(reader)
            )

    return rate, Signal(length, iter_segments)


def _read_segments(reader: wave.Wave_read) -> Iterator[bytes]:
    return iter(lambda: reader.readframes(SEGMENT), b"")


def _pcm_to_mono(data: bytes, channels: int, width: int) -> np.ndarray:
    raw = np.frombuffer(data, np.uint8, len(data) - len(data) % (channels * width))
    # Copy samples of any width into the high bytes of 32-bit integers. 8-bit PCM is unsigned.
    widened = np.zeros((raw.size // width, 4), np.uint8)
    widened[:, 4 - width :] = raw.reshape(-1, width) ^ (128 if width == 1 else 0)
    return (widened.view("<i4").reshape(-1, channels).mean(axis=1) / 2**31).astype(
        np.float32
    )
