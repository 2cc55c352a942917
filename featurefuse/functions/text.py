"""Normalization of free text and customer ids."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from featurefuse.functions.columns import quote_identifier

# The characters that have Unicode's White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
UNKNOWN = "unknown"

_ID_DIGITS_PATTERN = "[1-9][0-9]*|0(?![0-9])"


def clean_text(name: str) -> Column:
    """Trim Unicode whitespace and replace blank values with 'unknown'. Nulls are preserved."""
    text = f"string({quote_identifier(name)})"
    trimmed = f"btrim({text}, '{WHITESPACE}')"
    # Fast path: trimming a character set is slow, and most values start and end in printable ASCII.
    is_trimmed = f"least({text}, right({text}, 1)) >= '!' AND greatest({text}, right({text}, 1)) < '~'"
    return F.expr(
        f"CASE WHEN {is_trimmed} THEN {text} WHEN {trimmed} = '' THEN '{UNKNOWN}' ELSE {trimmed} END"
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only. Spark's ``lower`` takes seconds to load its tables per JVM."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_id(identifier: Column) -> Column:
    """Extract an id's first run of digits without leading zeros: 'CUST-0042-2' becomes '42'.

    An id without digits is returned unchanged, and an empty id becomes '0'.
    """
    text = identifier.cast("string")
    digits = F.regexp_substr(text, F.lit(_ID_DIGITS_PATTERN))
    return F.coalesce(digits, F.when(text == "", "0"), text)
