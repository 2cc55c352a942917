"""Frame-level features and audio effects for a single mono signal.

Signals are analyzed in overlapping blocks with a fixed number of frames, and effects are streamed
segment by segment, so memory use does not grow with signal length. Levels that are relative to the
global peak take an extra first pass to find that peak.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np

from featurefuse.kernels.segments import Signal

# Analysis parameters shared by all frame-level features; frame and hop length are in samples.
FRAME_LENGTH = 2048
HOP_LENGTH = 512
MEL_BANDS = 128
MFCC_COUNT = 13
DYNAMIC_RANGE_DB = 80.0
ROLLOFF_FRACTION = 0.85

# Default strengths of the three data augmentations.
NOISE_STDDEV = 0.005
STRETCH_RATE = 0.9
PITCH_SEMITONES = 2.0

_FRAMES_PER_BLOCK = 256
# For signals up to this length, first-pass results are cached instead of recomputed.
_KEPT_SAMPLES = 2**20
_SINC_TAPS = 32
_SINC_PHASES = 1024
_RESAMPLED_AT_ONCE = 2**14
_EPSILON = 1e-6
_HANN = 0.5 - 0.5 * np.cos(2 * np.pi * np.arange(FRAME_LENGTH) / FRAME_LENGTH)
_HANN_SQUARED = _HANN**2
_DCT = np.cos(
    np.pi * np.outer(np.arange(MEL_BANDS) + 0.5, np.arange(MFCC_COUNT)) / MEL_BANDS
)
_DCT *= np.sqrt(np.where(np.arange(MFCC_COUNT) == 0, 1, 2) / MEL_BANDS)


class FrameBlock(NamedTuple):
    """The samples spanned by consecutive frames. ``inside`` selects those that are not padding."""

    samples: np.ndarray
    inside: slice


@dataclass(frozen=True)
class _CachedSignal(Signal):
    """A short in-memory signal with cached STFT magnitudes (``sizes``) and phases (``turns``)."""

    sizes: np.ndarray
    turns: np.ndarray


def cache_spectra(signal: Signal) -> Signal:
    """Materialize a signal and cache its STFT for reuse, if its frames fit in one block."""
    if 1 + signal.length // HOP_LENGTH > _FRAMES_PER_BLOCK:
        return signal
    materialized = Signal.of(signal.whole())
    # Include an extra frame: time stretching interpolates between the last frame and the next.
    magnitude_phase = _stft_magnitude_phase(
        materialized.reader()(*_sample_range(0, signal.length // HOP_LENGTH + 1))
    )
    return _CachedSignal(materialized.length, materialized.play, *magnitude_phase)


def iter_frame_blocks(signal: Signal) -> Iterator[FrameBlock]:
    """Yield blocks of frames centered on each hop, zero-padded at the signal boundaries."""
    read = signal.reader()
    n_frames = 1 + signal.length // HOP_LENGTH
    for first_frame in range(0, n_frames, _FRAMES_PER_BLOCK):
        start, stop = _sample_range(
            first_frame, min(first_frame + _FRAMES_PER_BLOCK, n_frames) - 1
        )
        yield FrameBlock(
            read(start, stop), slice(max(-start, 0), signal.length - start)
        )


def _sample_range(first_frame: int, last_frame: int) -> tuple[int, int]:
    return (
        first_frame * HOP_LENGTH - FRAME_LENGTH // 2,
        last_frame * HOP_LENGTH + FRAME_LENGTH // 2,
    )


def _sliding_windows(
    values: np.ndarray, size: int = FRAME_LENGTH, hop: int = HOP_LENGTH
) -> np.ndarray:
    shape = (1 + (len(values) - size) // hop, size)
    stride = values.itemsize
    return np.ndarray(
        shape,
        values.dtype,
        np.ascontiguousarray(values),
        strides=(hop * stride, stride),
    )


def _spectra(samples: np.ndarray) -> np.ndarray:
    return np.fft.rfft(_sliding_windows(samples) * _HANN)


def _analyze_for_two_passes[Result](
    signal: Signal, analyze: Callable[[FrameBlock], Result]
) -> tuple[Iterable[Result], Iterable[Result]]:
    if signal.length > _KEPT_SAMPLES:
        return map(analyze, iter_frame_blocks(signal)), map(
            analyze, iter_frame_blocks(signal)
        )
    results = list(map(analyze, iter_frame_blocks(signal)))
    return results, results


def spectrogram(signal: Signal) -> Iterator[np.ndarray]:
    """Yield each frame's magnitude spectrum in dB relative to the signal's global peak."""
    first_pass, second_pass = _analyze_for_two_passes(
        signal, lambda block: np.abs(_spectra(block.samples))
    )
    peak = max(1e-5, max(magnitudes.max() for magnitudes in first_pass))
    for magnitudes in second_pass:
        levels_db = np.maximum(
            20 * np.log10(np.maximum(magnitudes, 1e-5) / peak), -DYNAMIC_RANGE_DB
        )
        yield from np.where(levels_db > -_EPSILON, 0, levels_db).astype(np.float32)


@lru_cache(maxsize=16)
def _mel_filters(rate: int) -> np.ndarray:
    """Return equal-area triangular mel filters, linearly spaced below 1 kHz and log-spaced above."""
    nyquist, log_step = rate / 2, np.log(6.4) / 27
    max_mel = (
        nyquist * 3 / 200 if nyquist < 1000 else 15 + np.log(nyquist / 1000) / log_step
    )
    mels = np.linspace(0, max_mel, MEL_BANDS + 2)
    edges = np.where(mels < 15, mels * 200 / 3, 1000 * np.exp((mels - 15) * log_step))
    low = edges[:-2]
    center = edges[1:-1]
    high = edges[2:]
    freqs = _fft_frequencies(rate)[:, None]
    weights = np.minimum(
        (freqs - low) / (center - low), (high - freqs) / (high - center)
    )
    return np.maximum(weights, 0) * 2 / (high - low)


def _fft_frequencies(rate: int) -> np.ndarray:
    return np.arange(FRAME_LENGTH // 2 + 1) * (rate / FRAME_LENGTH)


def extract_frame_features(signal: Signal, rate: int) -> Iterator[np.ndarray]:
    """Yield blocks with one row per frame: MFCCs, spectral roll-off and centroid, ZCR and RMS."""
    freqs = _fft_frequencies(rate)

    def analyze(block: FrameBlock) -> tuple[np.ndarray, ...]:
        if isinstance(signal, _CachedSignal):
            magnitudes = signal.sizes[:-1]
        else:
            magnitudes = np.abs(_spectra(block.samples))
        cumulative = magnitudes.cumsum(axis=1)
        total = cumulative[:, -1]
        rolloff = freqs[
            (cumulative >= ROLLOFF_FRACTION * total[:, None]).argmax(axis=1)
        ]
        centroid = magnitudes @ freqs / np.where(total > 0, total, 1)
        mel_db = 10 * np.log10(np.maximum(magnitudes**2 @ _mel_filters(rate), 1e-10))
        return mel_db, rolloff, centroid, zero_crossing_rate(block), rms(block)

    first_pass, second_pass = _analyze_for_two_passes(signal, analyze)
    floor_db = max(mel_db.max() for mel_db, *_ in first_pass) - DYNAMIC_RANGE_DB
    for mel_db, *other_features in second_pass:
        mfcc = np.maximum(mel_db, floor_db) @ _DCT
        yield np.column_stack(
            [np.where(np.abs(mfcc) < _EPSILON, 0, mfcc), *other_features]
        )


def zero_crossing_rate(block: FrameBlock) -> np.ndarray:
    """Return each frame's sign changes per sample. Zero counts as positive."""
    is_negative = block.samples[block.inside].astype(np.float64) < -1e-10
    crossings = np.zeros(len(block.samples), np.uint16)
    crossings[block.inside][1:] = is_negative[1:] != is_negative[:-1]
    return (
        _sliding_windows(crossings)[:, 1:].sum(axis=1, dtype=np.uint16) / FRAME_LENGTH
    )


def rms(block: FrameBlock) -> np.ndarray:
    """Return each frame's root mean square."""
    return np.sqrt(
        _sliding_windows(np.square(block.samples, dtype=np.float64)).sum(axis=1)
        / FRAME_LENGTH
    )


def add_noise(signal: Signal, key: str, stddev: float = NOISE_STDDEV) -> Signal:
    """Add Gaussian noise seeded only by ``key``, so that task retries are deterministic."""
    seed = int.from_bytes(hashlib.sha256(key.encode()).digest(), "big")

    def iter_segments() -> Iterator[np.ndarray]:
        rng = np.random.default_rng(seed)
        for samples in signal.play():
            yield (samples + rng.normal(0, stddev, len(samples))).astype(np.float32)

    return Signal(signal.length, iter_segments)


def time_stretch(signal: Signal, rate: float = STRETCH_RATE) -> Signal:
    """Scale the speed by ``rate``, preserving pitch (Flanagan and Golden's phase vocoder)."""
    length = max(1, round(signal.length / rate))
    n_frames = 1 + length // HOP_LENGTH

    def iter_segments() -> Iterator[np.ndarray]:
        # Overlap-add sums of the frames and their squared windows that carry into the next block.
        carry = np.zeros((2, FRAME_LENGTH))
        start = -FRAME_LENGTH // 2
        for frames in _iter_vocoder_frames(signal, rate, n_frames):
            sums = np.hstack([carry, np.zeros((2, len(frames) * HOP_LENGTH))])
            for index, frame in enumerate(frames):
                sums[0, index * HOP_LENGTH : index * HOP_LENGTH + FRAME_LENGTH] += frame
                sums[
                    1, index * HOP_LENGTH : index * HOP_LENGTH + FRAME_LENGTH
                ] += _HANN_SQUARED
            stop = start + len(frames) * HOP_LENGTH
            is_last = stop + FRAME_LENGTH // 2 > length
            completed = sums[:, max(-start, 0) : (length if is_last else stop) - start]
            yield (completed[0] / completed[1]).astype(np.float32)
            carry, start = sums[:, -FRAME_LENGTH:], stop

    return Signal(length, iter_segments)


def _iter_vocoder_frames(
    signal: Signal, rate: float, n_frames: int
) -> Iterator[np.ndarray]:
    """Yield blocks of windowed, phase-coherent frames that step through the signal at ``rate``."""
    read, phase_acc = signal.reader(), None
    for start in range(0, n_frames, _FRAMES_PER_BLOCK):
        positions = np.arange(start, min(start + _FRAMES_PER_BLOCK, n_frames)) * rate
        fraction, source_frames = np.modf(positions[:, None])
        first_frame = int(source_frames[0, 0])
        last_frame = int(source_frames[-1, 0])
        if isinstance(signal, _CachedSignal) and last_frame + 1 < len(signal.sizes):
            magnitudes = signal.sizes[first_frame:]
            phases = signal.turns[first_frame:]
        else:
            magnitudes, phases = _stft_magnitude_phase(
                read(*_sample_range(first_frame, last_frame + 1))
            )
        idx = source_frames[:, 0].astype(np.intp) - first_frame
        initial_phase = phases[:1] if phase_acc is None else phase_acc[-1:]
        phase_acc = np.concatenate(
            [initial_phase, phases[idx + 1] * phases[idx].conj()]
        ).cumprod(axis=0)
        interpolated = (1 - fraction) * magnitudes[idx] + fraction * magnitudes[idx + 1]
        yield np.fft.irfft(interpolated * phase_acc[:-1]) * _HANN


def _stft_magnitude_phase(samples: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the magnitude of each STFT bin, and its phase as a unit complex number."""
    spectra = _spectra(samples)
    magnitudes = np.abs(spectra)
    return magnitudes, np.divide(
        spectra, magnitudes, out=np.ones_like(spectra), where=magnitudes > 0
    )


def pitch_shift(signal: Signal, semitones: float = PITCH_SEMITONES) -> Signal:
    """Shift the pitch by ``semitones``: time-stretch, then resample to the original length."""
    rate = 2 ** (-semitones / 12)
    stretched = time_stretch(signal, rate)

    def iter_segments() -> Iterator[np.ndarray]:
        read = stretched.reader()
        filters = _sinc_filters(min(rate, 1))
        for start in range(0, signal.length, _RESAMPLED_AT_ONCE):
            output_idx = np.arange(
                start, min(start + _RESAMPLED_AT_ONCE, signal.length)
            )
            source_idx, remainder = np.divmod(
                output_idx * stretched.length, signal.length
            )
            samples = read(
                source_idx[0] + 1 - _SINC_TAPS // 2,
                source_idx[-1] + 1 + _SINC_TAPS // 2,
            )
            windows = _sliding_windows(samples, _SINC_TAPS, 1)[
                source_idx - source_idx[0]
            ]
            yield np.einsum(
                "ij,ij->i",
                windows,
                filters.take(remainder * _SINC_PHASES // signal.length, 0),
            )

    return Signal(signal.length, iter_segments)


@lru_cache(maxsize=4)
def _sinc_filters(cutoff: float) -> np.ndarray:
    """Return a polyphase windowed-sinc low-pass filter bank. ``cutoff`` is a fraction of Nyquist."""
    fractions = np.arange(_SINC_PHASES)[:, None] / _SINC_PHASES
    offsets = np.arange(1 - _SINC_TAPS // 2, 1 + _SINC_TAPS // 2) - fractions
    filters = np.sinc(cutoff * offsets) * np.cos(np.pi * offsets / _SINC_TAPS) ** 2
    return (filters / filters.sum(axis=1, keepdims=True)).astype(np.float32)
