"""Mono signals streamed in segments, so that memory use is independent of signal length."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

SEGMENT = 2**17


@dataclass(frozen=True)
class Signal:
    """A stream of ``length`` float32 samples. Each ``play`` call yields segments from the start."""

    length: int
    play: Callable[[], Iterable[np.ndarray]]

    @classmethod
    def of(cls, samples: np.ndarray) -> Signal:
        """Create a signal from an in-memory array."""
        starts = range(0, len(samples), SEGMENT)
        return cls(
            len(samples), lambda: (samples[start : start + SEGMENT] for start in starts)
        )

    def whole(self) -> np.ndarray:
        """Materialize all samples as a single array."""
        return np.concatenate(list(self.play()))

    def reader(self) -> Callable[[int, int], np.ndarray]:
        """Return a ``read(start, stop)`` function that zero-pads samples outside the signal.

        Ranges may overlap, but ``start`` must not decrease between calls.
        """
        segments, buffer, offset = iter(self.play()), np.empty(0, np.float32), 0

        def read(start: int, stop: int) -> np.ndarray:
            nonlocal buffer, offset
            while offset + len(buffer) < min(stop, self.length):
                n_consumed = min(max(start - offset, 0), len(buffer))
                buffer, offset = (
                    np.concatenate([buffer[n_consumed:], next(segments)]),
                    offset + n_consumed,
                )
            samples = np.zeros(stop - start, np.float32)
            available = buffer[max(start - offset, 0) : max(stop - offset, 0)]
            samples[max(offset - start, 0) :][: len(available)] = available
            return samples

        return read


class SummaryStats(NamedTuple):
    """Per-column summary statistics that can be merged across segments (Chan et al., 1979)."""

    n_rows: int
    mean: np.ndarray
    variance: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray) -> SummaryStats:
        """Compute the statistics of one or more rows."""
        return cls(len(rows), rows.mean(0), rows.var(0), rows.min(0), rows.max(0))

    def merge(self, other: SummaryStats) -> SummaryStats:
        """Return the combined statistics of both sets of rows."""
        weight = other.n_rows / (self.n_rows + other.n_rows)
        delta = other.mean - self.mean
        return SummaryStats(
            self.n_rows + other.n_rows,
            self.mean + weight * delta,
            (1 - weight) * (self.variance + weight * delta**2)
            + weight * other.variance,
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
        )
