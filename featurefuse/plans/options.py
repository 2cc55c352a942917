"""Options that override the jobs' inferred and default settings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from featurefuse.models.forest import ForestSettings
from featurefuse.operators import audio, gates, images

_FOREST_PARAM_NAMES = ("max_depth", "max_bins", "rows_per_class", "partitions")


@dataclass(frozen=True)
class Options:
    """Configuration shared by feature building, training and scoring to keep them consistent.

    Attributes:
        key: Join key for profiles and purchases.
        date_formats: Spark datetime patterns to accept in addition to ISO dates. For a merge,
            include 'infer' to infer each column's format from its values.
        target: Target column of the product model.
        image_decoder: Image decoder to use instead of the JVM's PNG and JPEG codecs.
        upright: Whether to apply Exif orientation to photos, at both enrolment and sign-in.
        audio_decoder: Decoder for recordings that are not PCM WAV.
        threshold: Confidence threshold for sign-in attempts that do not specify one.
        capture_wait: Maximum seconds a streamed attempt waits for its captures to be indexed.
        follow_models: Whether a running sign-in stream loads newly published models.
        max_depth: Maximum tree depth, overriding each model's default.
        max_bins: Maximum number of bins per feature for tree splits.
        members_per_cluster: If set, faces and voices are routed to clusters of this many members,
            with one forest per cluster. Suitable for hundreds of members or more.
        projections: Directory of saved media projections for the product model to use.
        rows_per_class: Approximate row count that larger classes are downsampled to, overriding
            each model's default. Set to 0 to train on all rows.
        partitions: Number of partitions for a model's training data.
        packed_faces: Whether a build stores each face vector as packed binary floats. This yields
            the same models as arrays do, using far less time and memory.
    """

    key: str | None = None
    date_formats: Sequence[str] = ()
    target: str | None = None
    image_decoder: images.Decoder | None = None
    audio_decoder: audio.Decoder | None = None
    threshold: float = gates.DEFAULT_THRESHOLD
    max_depth: int | None = None
    rows_per_class: int | None = None
    partitions: int | None = None
    max_bins: int | None = None
    members_per_cluster: int | None = None
    projections: str | None = None
    upright: bool = False
    capture_wait: float | None = None
    follow_models: bool = False
    packed_faces: bool = False

    def forest(self, settings: ForestSettings) -> ForestSettings:
        """Return a copy of ``settings`` with the training overrides applied."""
        overrides = {name: getattr(self, name) for name in _FOREST_PARAM_NAMES}
        return replace(
            settings, **{k: v for k, v in overrides.items() if v is not None}
        )


DEFAULT_OPTIONS = Options()
