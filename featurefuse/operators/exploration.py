"""Statistics for exploratory data analysis: distributions, outliers, correlations and counts."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurefuse.functions.columns import col_by_name, as_double, numeric_columns
from featurefuse.functions.dates import parse_year_month
from featurefuse.operators import roles
from featurefuse.operators.joins import balanced_join
from featurefuse.operators.profiling import QUARTILE_NAMES, centre_column
from featurefuse.operators.quantiles import QUARTILES, Distribution, distributions
from featurefuse.operators.ranking import with_index
from featurefuse.runtime.concurrency import run_concurrently
from featurefuse.runtime.scratch import create_local_df, materialize_small

DENSITY_POINTS = 200
FENCE_FACTOR = 1.5
TOP_CLASSES = 12

_NEGLIGIBLE_DENSITY = 1e-12


def _sturges_bins(values: Distribution) -> int:
    return math.ceil(math.log2(values.count) + 1)


def _automatic_bins(values: Distribution) -> int:
    """Return the larger of the Sturges and Freedman-Diaconis bin counts."""
    q1, _, q3 = values.quantiles
    scaled_range = (values.maximum - values.minimum) * np.cbrt(values.count)
    return max(
        _sturges_bins(values),
        math.ceil(scaled_range / (2 * (q3 - q1))) if q3 > q1 else 0,
    )


_BIN_RULES = {"auto": _automatic_bins, "sturges": _sturges_bins}


class _BinGrid(NamedTuple):
    """A column's ``n_bins`` equal-width bins, covering ``low`` to ``low + span``."""

    column: str
    low: float
    span: float
    n_bins: int

    @classmethod
    def over(cls, column: str, values: Distribution, bins: int | str) -> _BinGrid:
        span = values.maximum - values.minimum
        if not span:
            return cls(column, values.minimum - 0.5, 1.0, 1)
        n_bins = _BIN_RULES[bins](values) if isinstance(bins, str) else bins
        return cls(column, values.minimum, span, n_bins)

    def bin(self) -> Column:
        bin_index = F.floor(
            (as_double(self.column) - self.low) * self.n_bins / self.span
        )
        return F.when(bin_index >= self.n_bins, self.n_bins - 1).otherwise(bin_index)


def histograms(
    df: DataFrame, columns: Sequence[str], bins: int | str = "auto"
) -> DataFrame:
    """Compute an equal-width histogram per column, including empty bins.

    ``bins`` is a bin count, 'sturges' or 'auto'. The last bin includes its upper edge. A constant
    column gets one bin of width 1.
    """
    spark = df.sparkSession
    stats = distributions(df, columns, QUARTILES if bins == "auto" else ())
    grids = [
        _BinGrid.over(name, dist, bins) for name, dist in stats.items() if dist.count
    ]
    if not grids:
        return create_local_df(
            spark, [], "feature string, bin int, lo double, hi double, n bigint"
        )

    bin_indices = F.posexplode(F.array(*[grid.bin() for grid in grids])).alias(
        "grid", "bin"
    )
    binned_df = df.select(bin_indices, F.lit(1).alias("n")).dropna()
    for index, grid in enumerate(grids):
        binned_df = binned_df.union(
            spark.range(grid.n_bins).select(F.lit(index), "id", F.lit(0))
        )
    counts_df = binned_df.groupBy("grid", "bin").agg(F.sum("n").alias("n"))

    column, low, span, n_bins = (
        F.get(F.lit(list(field)), "grid") for field in zip(*grids)
    )
    return counts_df.select(
        column.alias("feature"),
        F.col("bin").cast("int"),
        (low + F.col("bin") * span / n_bins).alias("lo"),
        (low + (F.col("bin") + 1) * span / n_bins).alias("hi"),
        "n",
    )


def histogram(df: DataFrame, column: str, bins: int | str = "auto") -> DataFrame:
    """Return :func:`histograms` for one column."""
    return histograms(df, [column], bins).drop("feature")


def density_curves(
    df: DataFrame, columns: Sequence[str], num_points: int = DENSITY_POINTS
) -> DataFrame:
    """Compute a Gaussian kernel density estimate over each column's range, using Scott's bandwidth.

    Values are pre-aggregated into counts, so each distinct value is evaluated against the grid only
    once. Columns with fewer than two distinct values are omitted.
    """
    value_array = F.array(*map(as_double, columns)).cast("array<double>")
    values_df = df.select(F.posexplode(value_array).alias("column", "value")).dropna()
    bandwidth = F.stddev_samp("value") * F.pow(F.count("*"), -0.2)
    agg_exprs = F.count("*"), bandwidth, F.min("value"), F.max("value")
    grids_df = (
        values_df.groupBy("column")
        .agg(*agg_exprs)
        .toDF("column", "n", "bandwidth", "low", "high")
    )
    counts_df = values_df.groupBy("column", "value").count()
    joined_df = balanced_join(
        counts_df, materialize_small(grids_df.filter("low < high")), "column"
    )

    distance = F.expr("(x - value) / bandwidth")
    kernel_sum = F.sum(F.col("count") * F.exp(-distance * distance / 2))
    density = kernel_sum / (F.expr("n * bandwidth") * math.sqrt(2 * math.pi))
    feature = F.get(F.lit(list(columns)), "column").cast("string").alias("feature")
    return (
        joined_df.withColumn(
            "point", F.explode(F.sequence(F.lit(0), F.lit(num_points - 1)))
        )
        .withColumn("x", F.expr(f"low + point * (high - low) / {num_points - 1}"))
        .groupBy(feature, "point", "n", "bandwidth", "x")
        .agg(
            F.when(density < _NEGLIGIBLE_DENSITY, 0).otherwise(density).alias("density")
        )
    )


def density_curve(
    df: DataFrame, column: str, num_points: int = DENSITY_POINTS
) -> DataFrame:
    """Return the ``point``, ``x`` and ``density`` of :func:`density_curves` for one column."""
    return density_curves(df, [column], num_points).select("point", "x", "density")


class BoxPlotStats(NamedTuple):
    """Box plot statistics. Whiskers are the most extreme values within the Tukey fences."""

    q1: float | None
    median: float | None
    q3: float | None
    whisker_low: float | None
    whisker_high: float | None
    outliers: int


def box_summary(df: DataFrame, column: str) -> DataFrame:
    """Return the :class:`BoxPlotStats` fields as a single row, even if there are no outliers."""
    quartiles = distributions(df, [column])[column].quantiles
    q1, median, q3 = (
        F.lit(q).cast("double").alias(name)
        for name, q in zip(QUARTILE_NAMES, quartiles)
    )
    value = as_double(column)
    within_fences = value.between(
        q1 - FENCE_FACTOR * (q3 - q1), q3 + FENCE_FACTOR * (q3 - q1)
    )
    return df.agg(
        q1,
        median,
        q3,
        F.min(F.when(within_fences, value)).alias("whisker_low"),
        F.max(F.when(within_fences, value)).alias("whisker_high"),
        F.count_if(~within_fences).alias("outliers"),
    )


def box_outliers(df: DataFrame, column: str) -> tuple[DataFrame, BoxPlotStats]:
    """Return the outlier rows, with ``side`` and box plot columns, and the :class:`BoxPlotStats`."""
    stats = BoxPlotStats(*box_summary(df, column).first())
    is_low = as_double(column) < F.lit(stats.whisker_low)
    is_high = as_double(column) > F.lit(stats.whisker_high)
    stat_exprs = {
        name: F.lit(value).cast("double")
        for name, value in zip(BoxPlotStats._fields[:5], stats)
    }
    side = F.when(is_low, "low").otherwise("high")
    return df.filter(is_low | is_high).withColumns({"side": side, **stat_exprs}), stats


def correlation_matrix(df: DataFrame) -> DataFrame:
    """Compute Pearson's r for each ordered pair of numeric columns, using pairwise-complete rows."""
    numeric_cols = numeric_columns(df)
    offsets = df.agg(*[F.min(as_double(name)) for name in numeric_cols]).first()
    centred_df = df.select(
        *[
            centre_column(df, name, offset).alias(name)
            for name, offset in zip(numeric_cols, offsets)
        ]
    )
    pairs = list(combinations_with_replacement(numeric_cols, 2))
    pair_values = F.array(
        *[
            F.struct(col_by_name(a).alias("x"), col_by_name(b).alias("y"))
            for a, b in pairs
        ]
    )
    points_df = centred_df.select(
        F.posexplode(pair_values).alias("pair", "point")
    ).select("pair", "point.*")

    x = F.when(F.isnotnull("y"), F.col("x"))
    y = F.when(F.isnotnull("x"), F.col("y"))
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    upper_triangle_df = (
        points_df.union(
            df.sparkSession.range(len(pairs)).selectExpr("int(id)", "NULL", "NULL")
        )
        .groupBy("pair")
        .agg(F.count(x).alias("n"), F.when(has_variance, r).alias("r"))
    )
    a, b = (F.get(F.lit(list(names)), "pair") for names in zip(*pairs))
    symmetric_pairs = [
        F.struct(p.alias("column_a"), q.alias("column_b")) for p, q in ((a, b), (b, a))
    ]
    clamped_r = F.when((a == b) | (F.abs("r") > 1), F.signum("r")).otherwise(F.col("r"))
    return upper_triangle_df.select(
        F.inline(F.array_distinct(F.array(*symmetric_pairs))), "n", clamped_r.alias("r")
    )


def _count_values(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(col_by_name(column).cast("string").alias("value")).agg(
        F.count("*").alias("n")
    )


def _frequency_order() -> list[Column]:
    return [F.desc("n"), F.asc_nulls_last("value")]


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Count each distinct value of a column, including null, ranked by descending frequency."""
    ranked_df = with_index(_count_values(df, column), _frequency_order(), "index")
    return ranked_df.select(
        (F.col("index") + 1).cast("int").alias("position"), "value", "n"
    )


def top_values(df: DataFrame, column: str, k: int = TOP_CLASSES) -> DataFrame:
    """Return the top ``k`` rows of :func:`value_counts` without ranking the rest."""
    top_df = _count_values(df, column).orderBy(*_frequency_order()).limit(k)
    entries = F.sort_array(
        F.collect_list(F.struct(-F.col("n"), F.isnull("value"), "value", "n"))
    )
    ranked_df = top_df.agg(entries.alias("entries")).select(F.posexplode("entries"))
    return ranked_df.select((F.col("pos") + 1).alias("position"), "col.value", "col.n")


def monthly_counts(
    df: DataFrame, column: str = "purchase_date", date_formats: Sequence[str] = ()
) -> DataFrame:
    """Count batch or streaming rows per calendar month; invalid dates are grouped under null."""
    month = parse_year_month(col_by_name(column).cast("string"), date_formats)
    return df.groupBy(month.alias("month")).agg(F.count("*").alias("n"))


def exploration_report(profiles_df: DataFrame, purchases_df: DataFrame) -> DataFrame:
    """Compute up to six panels of ``item`` and ``value``, skipping those missing an optional column."""
    roles.require_columns(profiles_df.columns, ["engagement_score"], "profiles")
    roles.require_columns(purchases_df.columns, ["purchase_amount"], "purchases")
    panel_builders: dict[str, Callable[[], DataFrame]] = {
        "engagement": lambda: histogram(profiles_df, "engagement_score").select(
            "bin", "n"
        ),
        "amount": lambda: box_summary(purchases_df, "purchase_amount").unpivot(
            [], None, "k", "v"
        ),
        "correlation": lambda: correlation_matrix(purchases_df).select(
            F.concat_ws("|", "column_a", "column_b"), "r"
        ),
    }
    if product_col := roles.find_first_matching_column(
        purchases_df.columns, *roles.PRODUCT_COLUMN_NAMES
    ):
        panel_builders["classes"] = lambda: top_values(purchases_df, product_col).drop(
            "position"
        )
    if platform_col := roles.find_platform_column(profiles_df.columns):
        panel_builders["platforms"] = lambda: _count_values(profiles_df, platform_col)
    if "purchase_date" in purchases_df.columns:
        panel_builders["months"] = lambda: monthly_counts(purchases_df)

    panel_dfs = [
        panel_df.toDF("item", "value").select(
            F.lit(name).alias("panel"),
            F.col("item").cast("string"),
            F.col("value").cast("double"),
        )
        for name, panel_df in zip(
            panel_builders,
            run_concurrently(profiles_df.sparkSession, *panel_builders.values()),
        )
    ]
    return reduce(DataFrame.union, panel_dfs)
