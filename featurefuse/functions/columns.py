"""Helpers for selecting columns by name and type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

# Low bits of monotonically_increasing_id() that hold the row number; the rest hold the partition id.
PARTITION_ROW_BITS = 33


def quote_identifier(name: str) -> str:
    """Quote a column name for SQL, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def col_by_name(name: str) -> Column:
    """Select a column by its exact name."""
    return F.expr(quote_identifier(name))


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns in schema order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def string_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def as_double(name: str) -> Column:
    """Cast a numeric column to double, replacing NaN with null."""
    return F.expr(f"nanvl(double({quote_identifier(name)}), NULL)")


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns, preserving their types."""
    return df.withColumns(
        {
            field.name: F.nanvl(col_by_name(field.name), F.lit(None))
            for field in df.schema
            if isinstance(field.dataType, (FloatType, DoubleType))
        }
    )
