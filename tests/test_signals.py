"""Tests that audio effects reuse samples and spectra instead of recomputing them."""

import numpy as np
import pytest

from featurefuse.kernels import signals
from featurefuse.kernels.segments import Signal
from featurefuse.operators import audio


def test_time_stretch_computes_spectra_once_for_short_clip(monkeypatch):
    spectra_calls = []
    original_spectra = signals._spectra
    monkeypatch.setattr(
        signals,
        "_spectra",
        lambda x: spectra_calls.append(len(x)) or original_spectra(x),
    )
    samples = np.random.default_rng(0).normal(size=3000).astype(np.float32)
    assert np.allclose(
        signals.time_stretch(Signal.of(samples), 1.0).whole(), samples, atol=1e-5
    )
    assert len(spectra_calls) == 1


def test_short_clip_variants_reuse_samples_and_spectra(monkeypatch):
    spectra_calls = []
    sample_reads = []
    original_spectra = signals._spectra
    monkeypatch.setattr(
        signals,
        "_spectra",
        lambda x: spectra_calls.append(len(x)) or original_spectra(x),
    )
    samples = np.random.default_rng(0).normal(size=3000).astype(np.float32)
    clip = Signal(len(samples), lambda: sample_reads.append(1) or [samples])
    vectors = [
        audio._compute_feature_vector(variant, 8000)
        for _, variant in audio._generate_variants(clip, "a.wav", 1)
    ]
    assert len(sample_reads) == 1 and len(spectra_calls) == len(vectors)


@pytest.mark.parametrize("length", [1, 511, 512, 3000, 2**17 - 1, 2**17])
def test_caching_spectra_does_not_change_features(length):
    clip = Signal.of(
        np.random.default_rng(length).normal(size=length).astype(np.float32)
    )
    effects = (
        signals.time_stretch,
        signals.pitch_shift,
        lambda x: signals.time_stretch(x, 1.7),
    )
    for effect in (lambda x: x, *effects):
        cached, uncached = (
            audio._compute_feature_vector(effect(x), 8000)
            for x in (signals.cache_spectra(clip), clip)
        )
        assert np.array_equal(cached, uncached)
