"""Statistics over numeric array columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(series: Column) -> Column:
    """Sum the values in double precision."""
    return F.aggregate(series, F.lit(0.0), lambda acc, x: acc + x)


def mean(series: Column) -> Column:
    """Return the mean, or null for an empty series."""
    return F.try_divide(total(series), F.array_size(series))


def population_stddev(series: Column, series_mean: Column) -> Column:
    """Return the population standard deviation, given the precomputed mean."""
    sum_of_squares = F.aggregate(
        series, F.lit(0.0), lambda acc, x: acc + (x - series_mean) * (x - series_mean)
    )
    return F.sqrt(F.try_divide(sum_of_squares, F.array_size(series)))


def block_peaks(series: Column, block_size: Column) -> Column:
    """Return the largest absolute value of each complete block."""

    def max_abs(block_index: Column) -> Column:
        values = F.slice(series, block_index * block_size + 1, block_size)
        return F.greatest(F.abs(F.array_max(values)), F.abs(F.array_min(values)))

    block_indices = F.sequence(
        F.lit(0), (F.array_size(series) / block_size).cast("int") - 1
    )
    abs_values = F.transform(series, lambda x: F.abs(x))
    return F.when(block_size == 1, abs_values).otherwise(
        F.transform(block_indices, max_abs)
    )
