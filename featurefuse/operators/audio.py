"""Feature extraction and augmentation for DataFrames of audio files and microphone clips.

A *clip* is a row with ``source_path``, ``sample_rate`` and mono ``samples``. Clips that are empty,
lack a positive sample rate, or contain a null or non-finite sample are skipped. Analysis uses a
frame length of 2,048 samples and a hop length of 512. All other columns are passed through.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurefuse.errors import UnreadableMediaError
from featurefuse.functions import series
from featurefuse.kernels import signals, wav
from featurefuse.kernels.segments import Signal, SummaryStats
from featurefuse.operators.rowwise import DOUBLES, FLOATS, map_files, map_rows
from featurefuse.runtime.sizing import ensure_parallelism

Decoder = Callable[[bytes], tuple[int, np.ndarray]]

NOISE_SEED = 42
ENVELOPE_POINTS = 11_025

# Feature vector layout: four statistics for each frame-level feature, followed by the duration.
SERIES_NAMES = (
    *(f"mfcc_{i + 1}" for i in range(signals.MFCC_COUNT)),
    "rolloff",
    "centroid",
    "zcr",
    "rms",
)
STATISTICS = ("mean", "std", "min", "max")
FEATURE_NAMES = (
    *(f"{name}_{stat}" for name in SERIES_NAMES for stat in STATISTICS),
    "duration_sec",
)

_CLIP_FIELDS = {"sample_rate": pa.int32(), "n_samples": pa.int32(), "samples": FLOATS}
_VARIANT_FIELDS = {"augmentation": pa.string()}
_FRAME_FIELDS = {"frame": pa.int32()}
_SPECTRAL_SHAPE_INDICES = [SERIES_NAMES.index(name) for name in ("rolloff", "centroid")]
# Input bytes per task needed to amortize task overhead, for spectral (heavy) and other (light) work.
_HEAVY_TASK_BYTES = 128 * 1024
_LIGHT_TASK_BYTES = 512 * 1024


def decode_recording(
    content: bytes, fallback: Decoder | None = None
) -> tuple[int, Signal]:
    """Decode PCM WAV to a sample rate and mono signal, using ``fallback`` for other formats."""
    try:
        sample_rate, signal = wav.decode(content)
    except UnreadableMediaError:
        if fallback is None:
            raise
        sample_rate, samples = fallback(content)
        signal = Signal.of(
            np.asarray(samples if np.isfinite(samples).all() else [], np.float32)
        )
    if sample_rate <= 0 or not signal.length:
        raise UnreadableMediaError("no usable samples")
    return sample_rate, signal


def load_clips(
    files: DataFrame, strict: bool = False, decoder: Decoder | None = None
) -> DataFrame:
    """Decode audio files into clips. Decode failures set ``error``, or fail the job if ``strict``.

    ``decoder`` handles formats other than PCM WAV, mapping bytes to a sample rate and mono samples.
    """
    return _map_recordings(
        files, lambda _, clip: [_to_clip_row(*clip)], _CLIP_FIELDS, strict, decoder
    )


def extract_augmented_features(
    files: DataFrame,
    strict: bool = False,
    decoder: Decoder | None = None,
    seed: int = NOISE_SEED,
) -> DataFrame:
    """Return one row of feature columns per audio file and ``augmentation``, or an ``error`` row.

    WAV files are decoded, augmented and summarized in segments, so memory usage beyond the raw
    file bytes does not grow with the length of the recording.
    """

    def extract_rows(path: str, clip: tuple[int, Signal]) -> Iterator[tuple]:
        sample_rate, signal = clip
        return (
            (name, _compute_feature_vector(variant, sample_rate))
            for name, variant in _generate_variants(signal, path, seed)
        )

    output_fields = {**_VARIANT_FIELDS, "features": DOUBLES}
    vectors_df = _map_recordings(files, extract_rows, output_fields, strict, decoder)
    feature_exprs = [
        f"features[{index}] AS {name}" for index, name in enumerate(FEATURE_NAMES)
    ]
    return vectors_df.selectExpr("*", *feature_exprs).drop("features")


def feature_vector() -> Column:
    """Assemble the voice feature columns into a single ``features`` array."""
    return F.expr(f"array({', '.join(FEATURE_NAMES)})").alias("features")


def features(clips: DataFrame, only: str | None = None) -> DataFrame:
    """Compute the ``features`` vector that the voice model scores for each clip.

    If ``only`` names a boolean column, unflagged clips are still validated but get null features.
    """

    def extract_rows(
        _: str, sample_rate: int, signal: Signal, is_selected: bool = True
    ) -> list[tuple]:
        return [
            (_compute_feature_vector(signal, sample_rate) if is_selected else None,)
        ]

    return _map_clips(
        clips, extract_rows, {"features": DOUBLES}, *[only] if only else []
    )


def add_noise(
    clips: DataFrame, stddev: float = signals.NOISE_STDDEV, seed: int = NOISE_SEED
) -> DataFrame:
    """Add deterministic Gaussian noise, seeded by ``seed`` and the clip's path."""
    return _transform_clips(
        clips, lambda path, x: signals.add_noise(x, f"{seed}:{path}", stddev)
    )


def time_stretch(clips: DataFrame, rate: float = signals.STRETCH_RATE) -> DataFrame:
    """Change each clip's speed by a factor of ``rate``, preserving its pitch."""
    return _transform_clips(clips, lambda _, x: signals.time_stretch(x, rate))


def pitch_shift(
    clips: DataFrame, semitones: float = signals.PITCH_SEMITONES
) -> DataFrame:
    """Shift each clip's pitch by ``semitones``, preserving its duration."""
    return _transform_clips(clips, lambda _, x: signals.pitch_shift(x, semitones))


def augment(clips: DataFrame, seed: int = NOISE_SEED) -> DataFrame:
    """Expand each clip into its training variants, each derived from the original signal."""
    return _map_clips(
        clips,
        lambda path, rate, x: (
            (name, *_to_clip_row(rate, y))
            for name, y in _generate_variants(x, path, seed)
        ),
        {**_VARIANT_FIELDS, **_CLIP_FIELDS},
    )


def mfcc(clips: DataFrame) -> DataFrame:
    """Return the 13 mel-frequency cepstral coefficients (MFCCs) of each frame."""
    return _map_clips(
        clips,
        lambda _, rate, x: (
            (i, row[: signals.MFCC_COUNT]) for i, row in _enumerate_frames(x, rate)
        ),
        {**_FRAME_FIELDS, "mfcc": DOUBLES},
    )


def rolloff_centroid(clips: DataFrame) -> DataFrame:
    """Return the spectral roll-off and centroid of each frame, in Hz."""
    return _map_clips(
        clips,
        lambda _, rate, x: (
            (i, *row[_SPECTRAL_SHAPE_INDICES]) for i, row in _enumerate_frames(x, rate)
        ),
        {**_FRAME_FIELDS, "rolloff": pa.float64(), "centroid": pa.float64()},
    )


def zcr_rms(clips: DataFrame) -> DataFrame:
    """Return the zero-crossing rate and the root mean square of each frame."""

    def extract_rows(_: str, sample_rate: int, signal: Signal) -> Iterator[tuple]:
        blocks = signals.iter_frame_blocks(signal)
        block_metrics = (
            zip(signals.zero_crossing_rate(block), signals.rms(block))
            for block in blocks
        )
        return (
            (i, *metrics)
            for i, metrics in enumerate(chain.from_iterable(block_metrics))
        )

    return _map_clips(
        clips, extract_rows, {**_FRAME_FIELDS, "zcr": pa.float64(), "rms": pa.float64()}
    )


def spectrogram(clips: DataFrame) -> DataFrame:
    """Return each frame's spectrum in dB relative to the clip's peak."""
    return _map_clips(
        clips,
        lambda _, rate, x: enumerate(signals.spectrogram(x)),
        {**_FRAME_FIELDS, "db": FLOATS},
    )


def duration() -> Column:
    """Return a clip's length in seconds, as ``duration_sec``."""
    return (F.array_size("samples") / F.col("sample_rate")).alias("duration_sec")


def filter_valid_clips(clips: DataFrame) -> DataFrame:
    """Keep non-empty clips with a positive sample rate and only finite samples."""
    # The first check also rejects NaN, which sorts above infinity. The second also rejects nulls,
    # because array_contains returns null when there is no match and the array contains a null.
    all_finite = "array_max(samples) < float('inf') AND NOT array_contains(samples, float('-inf'))"
    return ensure_parallelism(
        _filter_nonempty_clips(clips).filter(all_finite),
        _LIGHT_TASK_BYTES,
        costly=False,
    )


def summarize_signals(clips: DataFrame) -> DataFrame:
    """Compute each clip's length, mean, population standard deviation, minimum and maximum."""
    samples = F.col("samples")
    summary_df = filter_valid_clips(clips).select(
        "*",
        F.array_size(samples).alias("n_samples"),
        duration(),
        series.mean(samples).alias("signal_mean"),
    )
    return summary_df.select(
        "*",
        series.population_stddev(samples, F.col("signal_mean")).alias("signal_std"),
        F.array_min(samples).cast("double").alias("signal_min"),
        F.array_max(samples).cast("double").alias("signal_max"),
    ).drop("sample_rate", "samples")


def envelope(clips: DataFrame, num_points: int = ENVELOPE_POINTS) -> DataFrame:
    """Downsample each clip to about ``num_points`` block peaks for plotting its waveform."""
    block_size = F.greatest(
        F.lit(1), (F.array_size("samples") / num_points).cast("int")
    )
    valid_df = filter_valid_clips(clips).withColumn("block_size", block_size)
    peaks = series.block_peaks(F.col("samples"), F.col("block_size"))
    return valid_df.withColumn("envelope", peaks).drop("sample_rate", "samples")


def _to_clip_row(sample_rate: int, signal: Signal) -> tuple:
    return sample_rate, signal.length, signal.whole()


def _generate_variants(
    signal: Signal, path: str, seed: int
) -> Iterator[tuple[str, Signal]]:
    signal = signals.cache_spectra(signal)
    yield "original", signal
    yield "noise", signals.add_noise(signal, f"{seed}:{path}")
    yield "stretch", signals.time_stretch(signal)
    yield "pitch+2", signals.pitch_shift(signal)


def _compute_feature_vector(signal: Signal, sample_rate: int) -> np.ndarray:
    stats = reduce(
        SummaryStats.merge,
        map(SummaryStats.of, signals.extract_frame_features(signal, sample_rate)),
    )
    stats_matrix = np.column_stack(
        [stats.mean, np.sqrt(stats.variance), stats.low, stats.high]
    )
    return np.append(stats_matrix, signal.length / sample_rate)


def _enumerate_frames(
    signal: Signal, sample_rate: int
) -> Iterator[tuple[int, np.ndarray]]:
    return enumerate(
        chain.from_iterable(signals.extract_frame_features(signal, sample_rate))
    )


def _filter_nonempty_clips(clips: DataFrame) -> DataFrame:
    return clips.filter((F.col("sample_rate") > 0) & (F.array_size("samples") > 0))


def _transform_clips(
    clips: DataFrame, transform_fn: Callable[[str, Signal], Signal]
) -> DataFrame:
    return _map_clips(
        clips,
        lambda path, rate, x: [_to_clip_row(rate, transform_fn(path, x))],
        _CLIP_FIELDS,
    )


def _map_recordings(
    files: DataFrame,
    flat_map_fn: Callable[[str, tuple[int, Signal]], Iterable[tuple]],
    output_fields: Mapping[str, pa.DataType],
    strict: bool,
    decoder: Decoder | None,
) -> DataFrame:
    decode = partial(decode_recording, fallback=decoder)
    return map_files(
        ensure_parallelism(files, _HEAVY_TASK_BYTES),
        decode,
        flat_map_fn,
        output_fields,
        strict,
    )


def _map_clips(
    clips: DataFrame,
    flat_map_fn: Callable[..., Iterable[tuple]],
    output_fields: Mapping[str, pa.DataType],
    *extra_cols: str,
) -> DataFrame:
    def process_clip(
        path: str, sample_rate: int, samples: np.ndarray, *extra_args: object
    ) -> Iterable[tuple]:
        all_finite = np.isfinite(samples).all()
        return (
            flat_map_fn(path, sample_rate, Signal.of(samples), *extra_args)
            if all_finite
            else ()
        )

    input_cols = ["source_path", "sample_rate", "samples", *extra_cols]
    return map_rows(
        ensure_parallelism(_filter_nonempty_clips(clips), _HEAVY_TASK_BYTES),
        input_cols,
        process_clip,
        output_fields,
        list(_CLIP_FIELDS),
    )
