"""Date format inference for string columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurefuse.functions.columns import col_by_name, string_columns
from featurefuse.functions.dates import (
    CALENDAR_PARTS,
    extract_date_string,
    parse_date_strict,
)
from featurefuse.operators import roles

# Candidate formats in priority order: ties go to the earlier format.
DATE_FORMATS = (
    "yyyy-MM-dd",
    "yyyy/MM/dd",
    "MM/dd/yyyy",
    "dd/MM/yyyy",
    "MM-dd-yyyy",
    "dd-MM-yyyy",
    "dd.MM.yyyy",
)


def infer_formats(df: DataFrame) -> dict[str, str]:
    """Map each string column with a date-like name to the format that parses the most values.

    Columns with no parseable values are omitted. A single pass counts the distinct date strings,
    and the candidate formats are tested only against those.
    """
    candidates = roles.find_date_candidates(string_columns(df))
    date_strings = F.array(
        *(extract_date_string(col_by_name(name)) for name in candidates)
    ).cast("array<string>")
    exploded_df = df.select(F.posexplode(date_strings).alias("column", "text"))
    match_counts = [
        F.when(F.isnotnull(parse_date_strict(F.col("text"), fmt)), F.col("count"))
        for fmt in DATE_FORMATS
    ]
    grouped = exploded_df.groupBy("column", "text").count().groupBy("column")
    rows = grouped.agg(
        *(F.zeroifnull(F.sum(count)) for count in match_counts)
    ).collect()
    return {
        candidates[i]: DATE_FORMATS[counts.index(max(counts))]
        for i, *counts in sorted(rows)
        if any(counts)
    }


def infer_calendar_features(df: DataFrame, key_col: str) -> DataFrame:
    """Return the ``date_format`` and calendar features for each ``key_col`` value and date column.

    The features are null for values that do not match the column's inferred format.
    """
    date_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(fmt).alias("date_format"),
            parse_date_strict(extract_date_string(col_by_name(name)), fmt).alias(
                "_day"
            ),
        )
        for name, fmt in infer_formats(df).items()
    ]
    array_type = "array<struct<column_name: string, date_format: string, _day: date>>"
    dates_df = df.select(
        col_by_name(key_col), F.inline(F.array(*date_structs).cast(array_type))
    )
    return dates_df.withColumns(
        {name: extract_part("_day") for name, extract_part in CALENDAR_PARTS.items()}
    ).drop("_day")
