"""Decoding, augmentation and feature extraction for DataFrames of photos and camera frames.

A *frame* is a row with ``height``, ``width`` and ``pixels``: 8-bit BGR values in row-major order,
starting at the top left. Frames whose byte length does not match their dimensions are skipped.
All other columns are passed through.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurefuse import jvm
from featurefuse.kernels import pixels
from featurefuse.operators.rowwise import FLOATS, map_files, map_rows
from featurefuse.runtime.sizing import ensure_parallelism
from featurefuse.sources.corpus import handle_decode_errors
from featurefuse.sources.tables import ERROR_COLUMN

Decoder = Callable[[bytes], np.ndarray]

# Training augmentations, keyed by their value in the ``augmentation`` column.
AUGMENTATIONS = {
    "original": np.asarray,
    "rotate15": pixels.rotate,
    "flip": pixels.flip,
    "grayscale": pixels.grayscale,
}
# Maximum pixels per decoded band of an image. Each band re-reads the file from the start.
BAND_PIXELS = 2**24

_FRAME_FIELDS = {"height": pa.int32(), "width": pa.int32(), "pixels": pa.binary()}
_VARIANT_FIELDS = {"augmentation": pa.string()}
# Target input bytes per task, for CPU-heavy work such as gradients and for lighter work.
_HEAVY_TASK_BYTES = 96 * 1024
_LIGHT_TASK_BYTES = 1024 * 1024


def load_images(
    files: DataFrame,
    strict: bool = False,
    decoder: Decoder | None = None,
    upright: bool = False,
) -> DataFrame:
    """Decode image files to frames. An unreadable file gets an ``error``, or fails a strict job.

    The JVM decodes PNG and JPEG, detecting the format from the magic bytes. With ``upright`` it
    applies each image's Exif orientation and adds an ``orientation`` column. A custom ``decoder``
    from bytes to BGR pixels replaces the JVM decoder, and must handle orientation itself.
    """
    partitioned = ensure_parallelism(files, _HEAVY_TASK_BYTES)
    if decoder:
        return map_files(
            partitioned,
            decoder,
            lambda _, image: [_frame(image)],
            _FRAME_FIELDS,
            strict,
        )
    # Wrap the decoder in a generator so that filtering on its output does not re-evaluate it.
    frames = partitioned.select(
        "*", F.inline(F.array(_decode(files, upright, F.lit(None))))
    )
    checked = handle_decode_errors(frames.drop("content", "bands"), strict)
    return checked if upright else checked.drop("orientation")


def augmented_features(
    files: DataFrame,
    strict: bool = False,
    decoder: Decoder | None = None,
    upright: bool = False,
    packed: bool = False,
) -> DataFrame:
    """Return one row of ``features`` per image file and ``augmentation``, or an ``error`` row.

    Large images are streamed from the JVM to the Python worker in bands, so no single row holds
    the whole image. ``packed`` stores features as raw float bytes, which is cheaper when only
    NumPy will read them.
    """
    if decoder:
        bands = load_images(files, strict, decoder).selectExpr(
            "*", "0 AS band", "1 AS bands"
        )
    else:
        bands = handle_decode_errors(
            _load_bands(ensure_parallelism(files, _HEAVY_TASK_BYTES), upright), strict
        )
    inputs = ["band", "bands", *_FRAME_FIELDS, ERROR_COLUMN]
    outputs = {
        **_VARIANT_FIELDS,
        "features": pa.binary() if packed else FLOATS,
        ERROR_COLUMN: pa.string(),
    }
    return map_rows(bands, inputs, _BandAssembler(), outputs, inputs)


def _decode(files: DataFrame, upright: bool, band: Column) -> Column:
    return jvm.decode_image(
        files.sparkSession, F.col("content"), upright, BAND_PIXELS, band
    )


def _load_bands(files: DataFrame, upright: bool) -> DataFrame:
    """Explode each file into consecutive rows, one per ``band``. Band 0 provides the band count."""
    with_first_band = files.withColumn(
        "_first", F.explode(F.array(_decode(files, upright, F.lit(0))))
    )
    with_band_index = with_first_band.withColumn(
        "band", F.expr("explode(sequence(0, _first.bands - 1))")
    )
    band = F.col("band")
    decoded = F.when(band == 0, F.col("_first")).otherwise(
        _decode(files, upright, band)
    )
    bands = with_band_index.select("*", F.inline(F.array(decoded)))
    return bands.withColumn("bands", F.col("_first.bands")).drop(
        "content", "_first", "orientation"
    )


class _BandAssembler:
    """Buffers each image's consecutive bands and extracts its features after the last one."""

    def __call__(
        self,
        band: int,
        n_bands: int,
        height: int,
        width: int,
        data: memoryview,
        error: str | None,
    ) -> Iterable[tuple]:
        if band == 0:
            self._pixels, self._error = bytearray(), None
        self._error = self._error or error
        self._pixels += data or b""
        if band < n_bands - 1:
            return ()
        if self._error:
            return [(None, None, self._error)]
        return _variant_features(
            np.frombuffer(self._pixels, np.uint8).reshape(height, width, 3)
        )


def _variant_features(image: np.ndarray) -> Iterator[tuple]:
    original_histogram = pixels.color_histogram(image)
    original_hog = pixels.hog(image)

    def extract_features(name: str, variant: np.ndarray) -> tuple:
        # HOG is computed from luma, which is the same for the grayscale variant and the original.
        variant_hog = (
            original_hog if name in ("original", "grayscale") else pixels.hog(variant)
        )
        variant_histogram = (
            original_histogram
            if name in ("original", "flip")
            else pixels.color_histogram(variant)
        )
        return name, np.concatenate([variant_histogram, variant_hog]), None

    return (
        extract_features(name, transform(image))
        for name, transform in AUGMENTATIONS.items()
    )


def filter_valid_frames(frames: DataFrame) -> DataFrame:
    """Keep the frames that have positive dimensions and exactly three bytes per pixel."""
    height, width = F.col("height"), F.col("width")
    has_expected_length = F.length("pixels") == height.cast("double") * width * 3
    return frames.filter((height > 0) & (width > 0) & has_expected_length)


def grayscale(frames: DataFrame) -> DataFrame:
    """Convert each frame to grayscale, writing the luma to all three channels."""
    return _transform_frames(frames, pixels.grayscale)


def flip(frames: DataFrame) -> DataFrame:
    """Flip each frame horizontally."""
    return _transform_frames(frames, pixels.flip)


def rotate(frames: DataFrame, degrees: float = pixels.ROTATION_DEGREES) -> DataFrame:
    """Rotate each frame counter-clockwise, keeping its dimensions."""
    return _transform_frames(frames, partial(pixels.rotate, degrees=degrees))


def resize(
    frames: DataFrame,
    height: int = pixels.HOG_IMAGE_SIZE,
    width: int = pixels.HOG_IMAGE_SIZE,
) -> DataFrame:
    """Resize each frame to the given dimensions without preserving its aspect ratio."""
    return _transform_frames(
        frames, partial(pixels.resize, height=height, width=width), _HEAVY_TASK_BYTES
    )


def augment(frames: DataFrame) -> DataFrame:
    """Expand each frame into one row per augmentation, each applied to the original."""
    return _map_frames(
        frames,
        lambda image: (
            (name, *_frame(transform(image)))
            for name, transform in AUGMENTATIONS.items()
        ),
        {**_VARIANT_FIELDS, **_FRAME_FIELDS},
    )


def color_histogram(frames: DataFrame) -> DataFrame:
    """Compute each frame's color ``histogram``, with 32 bins per BGR channel."""
    return _map_frames(
        frames, lambda image: [(pixels.color_histogram(image),)], {"histogram": FLOATS}
    )


def hog(frames: DataFrame) -> DataFrame:
    """Compute each frame's histogram of oriented gradients, ``hog``."""
    return _map_frames(
        frames, lambda image: [(pixels.hog(image),)], {"hog": FLOATS}, _HEAVY_TASK_BYTES
    )


def features(frames: DataFrame, packed: bool = False) -> DataFrame:
    """Extract each frame's ``features`` for the face model, as raw bytes if ``packed``."""
    outputs = {"features": pa.binary() if packed else FLOATS}
    return _map_frames(
        frames, lambda image: [(pixels.features(image),)], outputs, _HEAVY_TASK_BYTES
    )


def _frame(image: np.ndarray) -> tuple:
    return *image.shape[:2], image


def _transform_frames(
    frames: DataFrame,
    transform: Callable[[np.ndarray], np.ndarray],
    bytes_per_task: int = _LIGHT_TASK_BYTES,
) -> DataFrame:
    return _map_frames(
        frames, lambda image: [_frame(transform(image))], _FRAME_FIELDS, bytes_per_task
    )


def _map_frames(
    frames: DataFrame,
    func: Callable[[np.ndarray], Iterable[tuple]],
    outputs: Mapping[str, pa.DataType],
    bytes_per_task: int = _LIGHT_TASK_BYTES,
) -> DataFrame:
    def process_frame(height: int, width: int, data: memoryview) -> Iterable[tuple]:
        return func(np.frombuffer(data, np.uint8).reshape(height, width, 3))

    return map_rows(
        ensure_parallelism(filter_valid_frames(frames), bytes_per_task),
        list(_FRAME_FIELDS),
        process_frame,
        outputs,
        list(_FRAME_FIELDS),
    )
