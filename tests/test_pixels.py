"""Tests that image augmentations avoid redundant computation."""

import numpy as np

from featurefuse.kernels import pixels
from featurefuse.operators import images


def test_rotation_coords_are_cached_by_shape_and_flip_reuses_color_histogram(
    monkeypatch,
):
    first_image, second_image = np.random.default_rng(0).integers(
        256, size=(2, 37, 23, 3), dtype=np.uint8
    )
    expected = [
        pixels.features(augment(second_image))
        for augment in images.AUGMENTATIONS.values()
    ]
    list(images._variant_features(first_image))
    histogram_calls = []
    original_histogram = pixels.color_histogram
    monkeypatch.setattr(
        pixels,
        "color_histogram",
        lambda x: histogram_calls.append(1) or original_histogram(x),
    )
    monkeypatch.setattr(pixels, "_either_side", None)
    assert np.array_equal(
        [vector for _, vector, _ in images._variant_features(second_image)], expected
    )
    assert len(histogram_calls) == 3


def test_rotation_coords_are_not_cached_for_large_images():
    pixels._cached_rotation_source_coords.cache_clear()
    pixels.rotate(np.zeros((100, 100, 3), np.uint8))
    assert pixels._cached_rotation_source_coords.cache_info().currsize == 0
