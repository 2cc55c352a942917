"""Exact quantiles without sorting or shuffling the rows.

Spark's exact ``percentile`` collects every distinct value of a column in a single task. Instead,
each pass here builds a bounded-size histogram with map-side aggregation, and the next pass refines
only the buckets that contain a target rank. Scores, amounts and date parts resolve in the first
pass; each additional pass narrows a range by a factor of 4,096.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurefuse.functions.columns import as_double

QUARTILES = (0.25, 0.5, 0.75)
SKETCH_ACCURACY = 10_000

# First-pass buckets per natural-log unit. Integers up to this value each get their own bucket.
_LOG_BUCKETS = 2048
_LINEAR_BUCKETS = 4096


@dataclass(frozen=True)
class Distribution:
    """A column's value and missing counts, plus its min, max and quantiles if it has values."""

    count: int
    missing: int
    minimum: float | None
    maximum: float | None
    quantiles: tuple[float | None, ...]


class _ValueRange(NamedTuple):
    """An inclusive range ``[low, high]`` of a column, and the number of values below it."""

    column: str
    low: float
    high: float
    below: int


class _Buckets(NamedTuple):
    """The count, min and max of each bucket in ascending order, plus the missing-value count."""

    sizes: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    missing: int

    def narrow(self, column: str, rank: int, rank_offset: int = 0) -> _ValueRange:
        """Return the tightest known range containing the value at a 0-based rank."""
        ends = rank_offset + self.sizes.cumsum()
        idx = ends.searchsorted(rank, side="right")
        start = int(ends[idx] - self.sizes[idx])
        low = self.lows[idx]
        high = self.highs[idx]
        if rank == start:
            high = low
        elif rank == ends[idx] - 1:
            low = high
        return _ValueRange(column, float(low), float(high), start)


def distributions(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float] = QUARTILES
) -> dict[str, Distribution]:
    """Summarise several numeric columns in shared passes. Null and NaN count as missing.

    Quantile p is the linearly interpolated value at position p * (n - 1) of the sorted values.
    """
    if not columns:
        return {}
    log_scale = F.signum("value") * F.log1p(F.abs("value")) * _LOG_BUCKETS
    coarse_buckets = dict(
        zip(
            columns,
            _count_buckets(df, [as_double(name) for name in columns], log_scale),
        )
    )
    positions = {
        name: [p * (int(buckets.sizes.sum()) - 1) for p in probabilities]
        for name, buckets in coarse_buckets.items()
        if buckets.sizes.size
    }
    ranges = {
        (name, rank): coarse_buckets[name].narrow(name, rank)
        for name, column_positions in positions.items()
        for position in column_positions
        for rank in (math.floor(position), math.ceil(position))
    }
    while unresolved := sorted(
        {span for span in ranges.values() if span.low < span.high}
    ):
        refined = dict(zip(unresolved, _refine_ranges(df, unresolved)))
        ranges = {
            (name, rank): (
                refined[span].narrow(name, rank, span.below)
                if span in refined
                else span
            )
            for (name, rank), span in ranges.items()
        }

    def build_distribution(name: str) -> Distribution:
        sizes, lows, highs, missing = coarse_buckets[name]
        if not sizes.size:
            return Distribution(0, missing, None, None, (None,) * len(probabilities))
        quantiles = tuple(
            _interpolate(
                ranges[name, math.floor(pos)].low,
                ranges[name, math.ceil(pos)].low,
                pos % 1,
            )
            for pos in positions[name]
        )
        return Distribution(
            int(sizes.sum()), missing, float(lows[0]), float(highs[-1]), quantiles
        )

    return {name: build_distribution(name) for name in columns}


def medians(
    df: DataFrame, columns: Sequence[str], exact: bool = True
) -> dict[str, float | None]:
    """Return each column's median, approximated in one pass (0.01% rank error) unless ``exact``."""
    if exact or not columns:
        column_stats = distributions(df, columns, [0.5])
        return {name: stats.quantiles[0] for name, stats in column_stats.items()}
    approx_medians = [
        F.percentile_approx(as_double(name), 0.5, SKETCH_ACCURACY) for name in columns
    ]
    return dict(zip(columns, df.agg(*approx_medians).first()))


def _interpolate(low: float, high: float, fraction: float) -> float:
    return low if low == high or math.isinf(low) else low + (high - low) * fraction


def _refine_ranges(df: DataFrame, ranges: Sequence[_ValueRange]) -> list[_Buckets]:
    in_range = [
        F.when(as_double(r.column).between(r.low, r.high), as_double(r.column))
        for r in ranges
    ]
    low = F.get(F.lit([r.low for r in ranges]), "series")
    width = F.get(F.lit([r.high - r.low for r in ranges]), "series")
    filtered_df = df.filter(F.coalesce(*in_range).isNotNull())
    return _count_buckets(
        filtered_df, in_range, (F.col("value") - low) / width * _LINEAR_BUCKETS
    )


def _count_buckets(
    df: DataFrame, series: Sequence[Column], scale: Column
) -> list[_Buckets]:
    """Count each series in buckets of ``floor(scale)``; ``scale`` must increase with ``value``."""
    counts = (
        df.select(F.posexplode(F.array(*series)).alias("series", "value"))
        .groupBy("series", F.floor(scale).alias("bucket"))
        .agg(
            F.count("*").alias("size"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .drop("bucket")
        .toArrow()
        .sort_by("low")
    )
    series_ids, sizes, lows, highs = (column.to_numpy() for column in counts.columns)
    is_missing = np.isnan(lows)
    return [
        _Buckets(
            sizes[mask & ~is_missing],
            lows[mask & ~is_missing],
            highs[mask & ~is_missing],
            int(sizes[mask & is_missing].sum()),
        )
        for mask in (series_ids == index for index in range(len(series)))
    ]
