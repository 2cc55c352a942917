"""Data cleaning: calendar features, median imputation, string trimming and empty column removal."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, TimestampNTZType, TimestampType

from featurefuse.functions.columns import (
    col_by_name,
    nan_to_null,
    as_double,
    numeric_columns,
    string_columns,
)
from featurefuse.functions.dates import (
    CALENDAR_PARTS,
    extract_date_string,
    parse_date,
    parse_date_strict,
)
from featurefuse.functions.text import clean_text
from featurefuse.operators import quantiles, roles
from featurefuse.operators.date_formats import infer_formats

# Pass this sentinel as a date format to infer each column's format from its values.
INFER = "infer"

_DATE_COMPATIBLE_TYPES = (StringType, DateType, TimestampType, TimestampNTZType)


def clean_strings(df: DataFrame) -> DataFrame:
    """Trim all string columns and replace blank values with 'unknown'."""
    return df.withColumns({name: clean_text(name) for name in string_columns(df)})


def _date_candidates(df: DataFrame) -> list[str]:
    return roles.find_date_candidates(
        [f.name for f in df.schema if isinstance(f.dataType, _DATE_COMPATIBLE_TYPES)]
    )


def _parse_date_column(
    df: DataFrame, name: str, formats: Sequence[str], column_format: str | None = None
) -> Column:
    if column_format:
        return parse_date_strict(extract_date_string(col_by_name(name)), column_format)
    return (
        parse_date(col_by_name(name), formats)
        if name in string_columns(df)
        else F.to_date(col_by_name(name))
    )


def find_date_columns(df: DataFrame, formats: Sequence[str] = ()) -> list[str]:
    """Return the columns that have a date-like name and contain at least one valid date."""
    candidates = _date_candidates(df)
    counts = (
        df.agg(
            *[F.count(_parse_date_column(df, name, formats)) for name in candidates]
        ).first()
        if candidates
        else ()
    )
    return [name for name, count in zip(candidates, counts) if count]


def add_date_parts(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    formats: Sequence[str] = (),
    column_formats: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add ``_year``, ``_month``, ``_day`` and ``_dow`` per date column; null for invalid dates.

    A column listed in ``column_formats`` is parsed using only the format given there.
    """
    date_cols = find_date_columns(df, formats) if columns is None else columns
    overrides = column_formats or {}
    parsed_dates = {
        f"_day_{i}": _parse_date_column(df, name, formats, overrides.get(name))
        for i, name in enumerate(date_cols)
    }
    date_parts = {
        f"{name}_{suffix}": extract_part(parsed_col)
        for name, parsed_col in zip(date_cols, parsed_dates)
        for suffix, extract_part in CALENDAR_PARTS.items()
    }
    return df.withColumns(parsed_dates).withColumns(date_parts).drop(*parsed_dates)


def fill_numeric_nulls(
    df: DataFrame, fill_values: Mapping[str, float | None]
) -> DataFrame:
    """Cast the given columns to double and replace null and NaN with their fill values."""
    return df.withColumns(
        {name: F.coalesce(as_double(name), F.lit(v)) for name, v in fill_values.items()}
    )


def fill_median(
    df: DataFrame, columns: Sequence[str] | None = None, exact: bool = True
) -> DataFrame:
    """Impute missing values with the column median, by default in all numeric columns."""
    numeric_cols = numeric_columns(df) if columns is None else columns
    return fill_numeric_nulls(df, quantiles.medians(df, numeric_cols, exact))


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Drop columns that contain only null or NaN, and convert NaN to null in the rest."""
    normalized_df = nan_to_null(df)
    counts = normalized_df.agg(
        *[F.count(col_by_name(name)) for name in df.columns]
    ).first()
    return normalized_df.select(
        *[col_by_name(name) for name, count in zip(df.columns, counts) if count]
    )


@dataclass(frozen=True)
class FeatureRecipe:
    """Feature engineering parameters, fitted once so they can be applied to a batch or a stream."""

    n_rows: int
    date_columns: list[str]
    medians: dict[str, float | None]
    date_formats: list[str] = field(default_factory=list)
    inferred_formats: dict[str, str] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        key_cols: Collection[str] = (),
        date_formats: Sequence[str] = (),
    ) -> FeatureRecipe:
        """Compute the row count, date columns and exact medians, usually in a single pass.

        ID columns and ``key_cols`` are never imputed, because a median ID is meaningless.
        If ``date_formats`` includes ``INFER``, an extra pass first infers each column's format.
        """
        inferred_formats = infer_formats(df) if INFER in date_formats else {}
        formats = [fmt for fmt in date_formats if fmt != INFER]
        excluded_cols = {*key_cols, *roles.find_id_columns(df.columns)}
        measure_cols = [
            name for name in numeric_columns(df) if name not in excluded_cols
        ]
        candidate_parts = {
            name: [f"{name}_{suffix}" for suffix in CALENDAR_PARTS]
            for name in _date_candidates(df)
        }
        stats = quantiles.distributions(
            add_date_parts(df, list(candidate_parts), formats, inferred_formats),
            sum(candidate_parts.values(), measure_cols),
            [0.5],
        )
        date_parts = {
            name: part_cols
            for name, part_cols in candidate_parts.items()
            if stats[part_cols[0]].count
        }
        medians = {
            name: stats[name].quantiles[0]
            for name in sum(date_parts.values(), measure_cols)
        }
        n_rows = (
            max(d.count + d.missing for d in stats.values()) if stats else df.count()
        )
        return cls(n_rows, list(date_parts), medians, formats, inferred_formats)

    def apply(self, df: DataFrame) -> DataFrame:
        """Add calendar features, impute missing values and clean strings, all row-wise."""
        enriched_df = add_date_parts(
            df, self.date_columns, self.date_formats, self.inferred_formats
        )
        return clean_strings(fill_numeric_nulls(enriched_df, self.medians))


def engineer_features(df: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Fit a :class:`FeatureRecipe` on ``df`` and apply it to the same DataFrame."""
    return FeatureRecipe.fit(df, date_formats=date_formats).apply(df)
