"""DuckDB SQL fragments shared by several queries."""

from __future__ import annotations

from collections.abc import Iterable

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
_TIME_PATTERN = r"([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
_DATE_PART_TEMPLATES = {
    "year": "year({})",
    "month": "month({})",
    "day": "day({})",
    "dow": "isodow({}) - 1",
}


def union_all(selects: Iterable[str]) -> str:
    """Combine SELECT statements with UNION ALL."""
    return "\nUNION ALL\n".join(f"({select})" for select in selects)


def trim_whitespace(expr: str) -> str:
    """Trim leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def clean_text(expr: str) -> str:
    """Trim whitespace and replace blank strings with 'unknown'."""
    return f"CASE {trim_whitespace(expr)} WHEN '' THEN 'unknown' ELSE {trim_whitespace(expr)} END"


def to_double(column: str) -> str:
    """Cast to double, converting NaN to null."""
    return f"if(isnan(({column})::DOUBLE), NULL, ({column})::DOUBLE)"


def filled(column: str) -> str:
    """Impute null and NaN values with the column median."""
    return f"coalesce({to_double(column)}, median({to_double(column)}) OVER ())"


def parse_date(expr: str) -> str:
    """Parse a yyyy-MM-dd string with an optional time as a date, or null if it is invalid."""
    return (
        rf"CASE WHEN regexp_full_match({trim_whitespace(expr)}, '\d{{4}}-\d\d-\d\d{_TIME_PATTERN}') "
        f"THEN try_cast(left({trim_whitespace(expr)}, 10) AS DATE) END"
    )


def date_part_expressions(*columns: str) -> dict[str, str]:
    """Map each ``<column>_<date part>`` feature name to its SQL expression."""
    return {
        f"{column}_{part}": template.format(parse_date(column))
        for column in columns
        for part, template in _DATE_PART_TEMPLATES.items()
    }


def member_id(column: str) -> str:
    """Normalize a customer id."""
    digits = f"coalesce(nullif(regexp_extract({column}::VARCHAR, '[0-9]+'), ''), {column}::VARCHAR)"
    return f"CASE ltrim({digits}, '0') WHEN '' THEN '0' ELSE ltrim({digits}, '0') END"


def engineered(
    query: str,
    text_columns: Iterable[str],
    numeric_columns: Iterable[str],
    date_columns: Iterable[str],
) -> str:
    """Wrap a query to clean text columns, impute numeric columns and add date part features."""
    replacements = [
        f"{clean_text(name)} AS {name}" for name in [*text_columns, *date_columns]
    ]
    replacements += [f"{filled(name)} AS {name}" for name in numeric_columns]
    date_features = [
        f"{filled(expr)} AS {name}"
        for name, expr in date_part_expressions(*date_columns).items()
    ]
    return f"SELECT * REPLACE ({', '.join(replacements)}), {', '.join(date_features)} FROM ({query})"
