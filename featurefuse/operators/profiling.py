"""Data profiling. Summaries have one row per column, even for an empty table."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from featurefuse.errors import SchemaError
from featurefuse.functions.columns import (
    col_by_name,
    nan_to_null,
    as_double,
    numeric_columns,
    string_columns,
)
from featurefuse.operators import quantiles, roles
from featurefuse.operators.ranking import with_index
from featurefuse.runtime.concurrency import run_concurrently

QUARTILE_NAMES = ("q1", "median", "q3")
PREVIEW_ROWS = 5

_SKETCH_BITS = 14


def summarize_tables(
    summarize: Callable[[DataFrame], DataFrame], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Summarize several tables concurrently and union the results with a ``table_name`` column."""
    spark = next(iter(tables.values())).sparkSession
    results = run_concurrently(
        spark, *[partial(summarize, df) for df in tables.values()]
    )
    labelled = [
        df.select(F.lit(name).alias("table_name"), "*")
        for name, df in zip(tables, results)
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), labelled)


def preview(df: DataFrame, count: int = PREVIEW_ROWS) -> DataFrame:
    """Return a table's first rows with their ``position``, in a deterministic order.

    Rows are sorted by ``transaction_id`` if present, then by all columns, with nulls and NaN last.
    """
    sort_order = [
        col_by_name(name).asc_nulls_last()
        for name in roles.get_sort_columns(df.columns)
    ]
    first_rows = with_index(
        nan_to_null(df).orderBy(*sort_order).limit(count), sort_order, "_index"
    )
    position = (F.col("_index") + 1).cast("int").alias("position")
    return first_rows.select(position, *map(col_by_name, df.columns))


def quality_report(df: DataFrame) -> DataFrame:
    """Report each column's type and null count, with the table's shape and duplicate row count."""
    distinct_rows = (
        nan_to_null(df)
        .groupBy(*map(col_by_name, df.columns))
        .agg(F.count("*").alias("_copies"))
    )
    n_rows = F.zeroifnull(F.sum("_copies"))
    table_stats = {
        "row_count": n_rows,
        "column_count": F.lit(len(df.columns)),
        "duplicate_rows": n_rows - F.count("*"),
    }

    def build_stats(name: str) -> dict[str, Column]:
        null_count = F.zeroifnull(
            F.sum(F.when(col_by_name(name).isNull(), F.col("_copies")))
        )
        return {
            "data_type": F.lit(dict(df.dtypes)[name]),
            "null_count": null_count,
            **table_stats,
        }

    return _aggregate_per_column(distinct_rows, df.columns, build_stats)


def centre_column(df: DataFrame, name: str, centre: float | None) -> Column:
    """Subtract roughly ``centre`` before casting to double, so large ids keep their precision."""
    if centre is None or not math.isfinite(centre):
        return as_double(name)
    shifted = as_double(name) - float(centre)
    if isinstance(df.schema[name].dataType, IntegralType) and abs(centre) < 2**63:
        return F.coalesce(
            F.try_subtract(col_by_name(name), F.lit(int(centre)).cast("long")), shifted
        )
    return shifted


def describe_numeric(df: DataFrame) -> DataFrame:
    """Report each numeric column's count, mean, sample stddev, min, max and exact quartiles."""
    distributions = quantiles.distributions(df, numeric_columns(df))

    def build_stats(name: str) -> dict[str, Column]:
        value = as_double(name)
        quartiles = distributions[name].quantiles
        return {
            "n": F.count(value),
            "mean": F.avg(value),
            "std": F.stddev_samp(centre_column(df, name, quartiles[1])),
            "min_value": F.min(value),
            **{
                label: F.lit(q).cast("double")
                for label, q in zip(QUARTILE_NAMES, quartiles)
            },
            "max_value": F.max(value),
        }

    return _aggregate_per_column(df, list(distributions), build_stats)


def describe_numeric_approx(df: DataFrame) -> DataFrame:
    """Report each numeric column's count, min, max and approximate quartiles in a single pass."""

    def build_stats(name: str) -> dict[str, Column]:
        value = as_double(name)
        approx_quartiles = F.percentile_approx(
            value, quantiles.QUARTILES, quantiles.SKETCH_ACCURACY
        )
        return {
            "n": F.count(value),
            "min_value": F.min(value),
            **{
                label: approx_quartiles[index]
                for index, label in enumerate(QUARTILE_NAMES)
            },
            "max_value": F.max(value),
        }

    return _aggregate_per_column(df, numeric_columns(df), build_stats)


def value_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each non-null ``value``, cast to string, per ``column`` (an index into ``columns``)."""
    values = F.array(*[col_by_name(name).cast("string") for name in columns]).cast(
        "array<string>"
    )
    unpivoted = df.select(F.posexplode(values).alias("column", "value"))
    return (
        unpivoted.filter(F.isnotnull("value"))
        .groupBy("column", "value")
        .agg(F.count("*").alias("n"))
    )


def summarize_frequencies(frequencies: DataFrame) -> DataFrame:
    """Aggregate :func:`value_frequencies` to one row per column, breaking ties by lowest value."""
    return frequencies.groupBy("column").agg(
        F.sum("n").alias("n"),
        F.count("*").alias("n_distinct"),
        F.min_by("value", F.struct(-F.col("n"), "value")).alias("top_value"),
        F.max("n").alias("top_count"),
    )


def describe_categorical(df: DataFrame) -> DataFrame:
    """Report each string column's count, exact distinct count and most frequent value."""
    names = string_columns(df)

    def build_stats(name: str) -> dict[str, Column]:
        matches_column = F.col("column") == names.index(name)
        counts = {
            c: F.zeroifnull(F.max(F.when(matches_column, F.col(c))))
            for c in ("n", "n_distinct")
        }
        return counts | {
            c: F.max(F.when(matches_column, F.col(c)))
            for c in ("top_value", "top_count")
        }

    return _aggregate_per_column(
        summarize_frequencies(value_frequencies(df, names)), names, build_stats
    )


def distinct_counts_approx(df: DataFrame) -> DataFrame:
    """Estimate each string column's distinct count to about 1%, shuffling only HLL sketches."""

    def build_stats(name: str) -> dict[str, Column]:
        # The HLL sketch ignores empty strings, so hash the values first.
        hashed = F.when(col_by_name(name).isNotNull(), F.xxhash64(col_by_name(name)))
        estimate = F.hll_sketch_estimate(F.hll_sketch_agg(hashed, _SKETCH_BITS))
        return {"n": F.count(col_by_name(name)), "n_distinct": estimate}

    return _aggregate_per_column(df, string_columns(df), build_stats)


def _aggregate_per_column(
    df: DataFrame, names: Sequence[str], build_stats: Callable[[str], dict[str, Column]]
) -> DataFrame:
    """Compute all columns' statistics in one aggregation, then explode to one row per column."""
    if not names:
        raise SchemaError("The table has no column of the kind to summarize")
    stat_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            *[v.alias(k) for k, v in build_stats(name).items()],
        )
        for name in names
    ]
    return df.agg(F.array(*stat_structs).alias("rows")).select(F.inline_outer("rows"))
