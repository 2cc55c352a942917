"""Transforms and feature descriptors for a single image, a height x width x 3 uint8 BGR array.

Intermediate arrays with dtypes wider than uint8 are allocated for one band of rows at a time, so
peak memory for a large image stays close to the size of the input plus the output.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np

# Fixed-point luma weights in BGR order, scaled by 32768.
LUMA_WEIGHTS = np.array([3735, 19235, 9798], np.int32)
# Rotation angle for data augmentation, and the number of histogram bins per channel.
ROTATION_DEGREES = 15.0
COLOR_BINS = 32

# Histogram of oriented gradients (HOG) parameters (Dalal and Triggs, 2005). Blocks are 2 x 2 cells.
HOG_IMAGE_SIZE = 128
HOG_CELL_SIZE = 8
HOG_ORIENTATIONS = 9
HOG_CLIP_THRESHOLD = 0.2

_CELLS_PER_SIDE = HOG_IMAGE_SIZE // HOG_CELL_SIZE
_BLOCK_ORIGINS = np.arange(_CELLS_PER_SIDE**2).reshape(
    _CELLS_PER_SIDE, _CELLS_PER_SIDE
)[:-1, :-1, None]
_BLOCK_CELLS = _BLOCK_ORIGINS + np.array([0, 1, _CELLS_PER_SIDE, _CELLS_PER_SIDE + 1])
HISTOGRAM_SIZE = 3 * COLOR_BINS
FEATURE_SIZE = HISTOGRAM_SIZE + (_CELLS_PER_SIDE - 1) ** 2 * 4 * HOG_ORIENTATIONS

_BAND_PIXELS = 2**16
# For images up to this size, rotation source coordinates are cached and reused for the same shape.
_MAX_CACHED_PIXELS = 2**12


def _iter_row_bands(image: np.ndarray) -> Iterator[slice]:
    rows_per_band = math.ceil(_BAND_PIXELS / image.shape[1])
    return (
        slice(start, start + rows_per_band)
        for start in range(0, len(image), rows_per_band)
    )


def to_grayscale(image: np.ndarray) -> np.ndarray:
    """Convert an image to single-channel grayscale."""
    luma = np.empty(image.shape[:2], np.uint8)
    for band in _iter_row_bands(image):
        luma[band] = (image[band] @ LUMA_WEIGHTS + 16384) >> 15
    return luma


def grayscale(image: np.ndarray) -> np.ndarray:
    """Convert an image to grayscale, replicating the luma across all three channels."""
    return np.repeat(to_grayscale(image)[..., None], 3, axis=2)


def flip(image: np.ndarray) -> np.ndarray:
    """Flip an image horizontally."""
    return image[:, ::-1]


def rotate(image: np.ndarray, degrees: float = ROTATION_DEGREES) -> np.ndarray:
    """Rotate counter-clockwise about the center pixel, with bilinear sampling and black padding."""
    height, width, _ = image.shape
    get_coords = (
        _cached_rotation_source_coords
        if height * width <= _MAX_CACHED_PIXELS
        else _rotation_source_coords
    )
    source = image.reshape(-1, 3)
    rotated = np.empty(image.shape, np.uint8)
    for band in _iter_row_bands(image):
        rows, columns = get_coords(height, width, degrees, band)
        upper, lower = (
            row_weight
            * sum(
                col_weight * source.take(row * width + col, axis=0)
                for col, col_weight in columns
            )
            for row, row_weight in rows
        )
        # The epsilon ensures exact halves round up despite floating-point error.
        rotated[band] = upper + lower + (0.5 + 1e-9)
    return rotated


def _rotation_source_coords(
    height: int, width: int, degrees: float, band: slice
) -> tuple[list, list]:
    """Return the weighted source rows and columns for each pixel in a band of the rotated image."""
    cos = math.cos(math.radians(degrees))
    sin = math.sin(math.radians(degrees))
    dx = np.arange(width) - width // 2
    dy = np.arange(height)[band, None] - height // 2
    rows = _either_side(height // 2 + dx * sin + dy * cos, height)
    return rows, _either_side(width // 2 + dx * cos - dy * sin, width)


_cached_rotation_source_coords = lru_cache(maxsize=64)(_rotation_source_coords)


def _either_side(
    position: np.ndarray, size: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each position's two neighboring indices and their weights (0 if out of bounds)."""
    lower, neighbors = np.floor(position), []
    for index, weight in (
        (lower, 1 - (position - lower)),
        (lower + 1, position - lower),
    ):
        clipped = index.clip(0, size - 1)
        neighbors.append(
            (clipped.astype(np.intp), (weight * (clipped == index))[..., None])
        )
    return neighbors


@lru_cache(maxsize=256)
def _interpolation_coords(
    source: int, target: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the lower and upper source index for each target index, and the upper one's weight."""
    position = np.clip((np.arange(target) + 0.5) * source / target - 0.5, 0, source - 1)
    lower = position.astype(np.intp)
    return (
        lower,
        np.minimum(lower + 1, source - 1),
        (position - lower).astype(np.float32),
    )


def resize(
    image: np.ndarray, height: int = HOG_IMAGE_SIZE, width: int = HOG_IMAGE_SIZE
) -> np.ndarray:
    """Resize a 1- or 3-channel image bilinearly, without antialiasing. Round the result half up."""
    if image.shape[:2] == (height, width):
        return image
    for axis, target in ((1, width), (0, height)):
        lower, upper, weight = _interpolation_coords(image.shape[axis], target)
        weight = weight.reshape(-1, *[1] * (image.ndim - 1 - axis))
        image = (
            image.take(lower, axis) * (1 - weight) + image.take(upper, axis) * weight
        )
    return (image + 0.5).astype(np.uint8)


def color_histogram(image: np.ndarray) -> np.ndarray:
    """Return the normalized intensity histogram of each channel, concatenated in BGR order."""
    channel_offsets = np.arange(0, HISTOGRAM_SIZE, COLOR_BINS, dtype=np.uint8)
    counts = 0
    for band in _iter_row_bands(image):
        bin_indices = image[band] // (256 // COLOR_BINS) + channel_offsets
        counts += np.bincount(bin_indices.ravel(), minlength=HISTOGRAM_SIZE)
    return (counts / (image.size // 3 + 1e-8)).astype(np.float32)


@cache
def _build_gradient_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build lookup tables for HOG.

    Returns the scaled magnitude and orientation bin of every 8-bit gradient, and the offset of each
    pixel's cell in the flattened histogram.
    """
    gy, gx = np.mgrid[-255:256, -255:256].reshape(2, -1)
    bins = np.degrees(np.arctan2(gy, gx)) % 180 // (180 / HOG_ORIENTATIONS)
    cell = np.arange(HOG_IMAGE_SIZE) // HOG_CELL_SIZE
    cell_offsets = (cell[:, None] * _CELLS_PER_SIDE + cell).ravel() * HOG_ORIENTATIONS
    return (
        np.hypot(gy, gx) / HOG_CELL_SIZE**2,
        bins.astype(np.uint8),
        cell_offsets.astype(np.uint16),
    )


def hog(image: np.ndarray) -> np.ndarray:
    """Return the HOG descriptor, ordered by block row, block column, cell row, cell column, bin."""
    gray = resize(to_grayscale(image)).astype(np.int32).ravel()
    gradient = np.empty_like(gray)
    np.subtract(gray[2:], gray[:-2], out=gradient[1:-1])
    gradient[::HOG_IMAGE_SIZE] = gradient[HOG_IMAGE_SIZE - 1 :: HOG_IMAGE_SIZE] = 0
    gradient[HOG_IMAGE_SIZE:-HOG_IMAGE_SIZE] += (
        gray[2 * HOG_IMAGE_SIZE :] - gray[: -2 * HOG_IMAGE_SIZE]
    ) * 511
    lookup_idx = (gradient + (255 * 511 + 255)).astype(np.intp)

    magnitudes, bins, cell_offsets = _build_gradient_tables()
    bin_indices = cell_offsets + bins.take(lookup_idx, mode="wrap")
    weights = magnitudes.take(lookup_idx, mode="wrap")
    cells = np.bincount(
        bin_indices, weights, _CELLS_PER_SIDE**2 * HOG_ORIENTATIONS
    ).reshape(-1, HOG_ORIENTATIONS)
    blocks = cells.take(_BLOCK_CELLS, axis=0).reshape(
        _CELLS_PER_SIDE - 1, _CELLS_PER_SIDE - 1, -1
    )
    return (
        _l2_normalize(np.minimum(_l2_normalize(blocks), HOG_CLIP_THRESHOLD))
        .astype(np.float32)
        .ravel()
    )


def _l2_normalize(blocks: np.ndarray) -> np.ndarray:
    return blocks / np.sqrt(np.einsum("ijk,ijk->ij", blocks, blocks) + 1e-10)[..., None]


def features(image: np.ndarray) -> np.ndarray:
    """Return the face feature vector: the color histogram followed by the HOG descriptor."""
    return np.concatenate([color_histogram(image), hog(image)])
