"""Date parsing for dirty strings, independent of the session time zone."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from featurefuse.functions.text import WHITESPACE

# Calendar features keyed by column suffix. Day of week starts at Monday = 0.
CALENDAR_PARTS = {
    "year": F.year,
    "month": F.month,
    "day": F.dayofmonth,
    "dow": F.weekday,
}

_WHITESPACE_PATTERN = f"[{WHITESPACE}]*+"
_TIME_PATTERN = r"(?:[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
_ISO_DATE_PATTERN = rf"\A{_WHITESPACE_PATTERN}((?!0000)\d{{4}}-\d\d-\d\d){_TIME_PATTERN}{_WHITESPACE_PATTERN}\z"
_ANY_DATE_PATTERN = (
    rf"\A{_WHITESPACE_PATTERN}([-/.\d]{{10}}){_TIME_PATTERN}{_WHITESPACE_PATTERN}\z"
)


def parse_date(text: Column, formats: Sequence[str] = ()) -> Column:
    """Parse a yyyy-MM-dd date, allowing whitespace padding and a trailing time; null if invalid.

    ``formats`` lists fallback Spark datetime patterns to try in order, such as 'dd/MM/yyyy'.
    """
    iso_date = F.regexp_extract(text, _ISO_DATE_PATTERN, 1).try_cast("date")
    fallbacks = [
        F.try_to_timestamp(F.trim(text), F.lit(fmt)).cast("date") for fmt in formats
    ]
    return F.coalesce(iso_date, *fallbacks)


def extract_date_string(text: Column) -> Column:
    """Extract a date-like substring without padding or time, or an empty string if none matches."""
    return F.regexp_extract(text, _ANY_DATE_PATTERN, 1)


def parse_date_strict(text: Column, fmt: str) -> Column:
    """Parse a date that exactly matches a format such as 'dd/MM/yyyy'; null if invalid."""
    fields = re.findall("yyyy|MM|dd", fmt)
    pattern = re.sub("MM|dd", "([0-9]{2})", re.escape(fmt)).replace(
        "yyyy", "((?!0000)[0-9]{4})"
    )
    iso_replacement = "-".join(
        f"${fields.index(field) + 1}" for field in ("yyyy", "MM", "dd")
    )
    return F.regexp_replace(
        text, rf"(?s)\A(?:{pattern}\z|.*)", iso_replacement
    ).try_cast("date")


def parse_year_month(text: Column, formats: Sequence[str] = ()) -> Column:
    """Return the month of a date string as yyyy-MM, or null if it cannot be parsed."""
    return F.substring(parse_date(text, formats).cast("string"), 1, 7)
