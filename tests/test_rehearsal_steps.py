"""Tests that a rehearsal avoids per-element face vector conversion and needless waits on models."""

import numpy as np

from featurefuse.models.forest import Forest, ForestSettings
from featurefuse.models.identity import FACE
from featurefuse.operators.matrices import is_packed
from tests.comparison import assert_rows_equal, collect_rows


def test_face_identification_uses_packed_vectors_and_matches_array_scores(
    table, monkeypatch
):
    # The frames are synthetic random noise.
    noise = np.random.default_rng(0).integers(256, size=(12, 9 * 7 * 3), dtype=np.uint8)
    rows = [
        (f"{n % 2}/{n}.png", str(n % 2), 9, 7, pixels.tobytes())
        for n, pixels in enumerate(noise)
    ]
    frames_df = table(
        "source_path string, label string, height int, width int, pixels binary", rows
    )
    settings = ForestSettings(trees=5, max_depth=1, max_bins=3, edge_rows=100)
    forest = Forest.fit(FACE.extract(frames_df), FACE.width, settings)
    expected = collect_rows(forest.score(FACE.extract(frames_df)).drop("label"))
    packed_flags, original_score = [], Forest.score

    def score_spy(model, df):
        packed_flags.append(is_packed(df))
        return original_score(model, df)

    monkeypatch.setattr(Forest, "score", score_spy)
    assert_rows_equal(
        FACE.identify(forest, frames_df).drop("folder"), expected, tolerance=0
    )
    assert packed_flags == [True]
