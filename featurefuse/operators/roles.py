"""Infer column roles from column names. Callers can override the join key and the target."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from featurefuse.errors import SchemaError

MEMBER_ID_COLUMN = "member_id"

# Candidate join key names, in priority order.
SHARED_KEY_NAMES = ("customer_id", "user_id", "client_id", "id", "profile_id")
# Candidate customer ID column names, in priority order; the last two are regular expressions.
CUSTOMER_ID_PATTERNS = (
    "customer_id",
    "customerid",
    "user_id",
    "client_id",
    "id",
    "(?=.*customer).*id.*",
    "(.*_)?id(_.*)?",
)
# Fallback column names for the member key, all with equal priority.
MEMBER_KEY_NAMES = ("customer_id", "user_id", "id")
# Candidate target column names for the product model, in priority order.
PRODUCT_COLUMN_NAMES = (
    "product",
    "product_name",
    "purchased_product",
    "item",
    "target",
    "product_category",
)


def find_matching_columns(columns: Iterable[str], *patterns: str) -> list[str]:
    """Return the columns that fully match a pattern (case-insensitive), in pattern order."""
    names = list(columns)
    return [
        name
        for pattern in patterns
        for name in names
        if re.fullmatch(pattern, name, re.I)
    ]


def find_first_matching_column(columns: Iterable[str], *patterns: str) -> str | None:
    """Return the first result of :func:`find_matching_columns`, or None if nothing matches."""
    return next(iter(find_matching_columns(columns, *patterns)), None)


def find_join_key(left: Sequence[str], right: Sequence[str]) -> tuple[str, str] | None:
    """Return the (left, right) join key names: a known key name, else the first common column."""
    known_keys = [
        (find_first_matching_column(left, key), find_first_matching_column(right, key))
        for key in SHARED_KEY_NAMES
    ]
    common_columns = [(name, name) for name in left if name in right]
    return next((pair for pair in known_keys + common_columns if all(pair)), None)


def find_customer_id_column(columns: Sequence[str]) -> str:
    """Return the customer ID column, or raise ``SchemaError`` if there is none."""
    if match := find_first_matching_column(columns, *CUSTOMER_ID_PATTERNS):
        return match
    raise SchemaError(f"No customer id column among: {', '.join(columns)}")


def find_target_column(columns: Sequence[str], chosen: str | None = None) -> str:
    """Infer the product target column, or validate and return ``chosen`` if it is given."""
    if chosen:
        require_columns(columns, [chosen], "merged rows")
        return chosen
    if match := find_first_matching_column(columns, *PRODUCT_COLUMN_NAMES):
        return match
    raise SchemaError(
        f"No product target column; name one of: {', '.join(PRODUCT_COLUMN_NAMES)}"
    )


def find_platform_column(columns: Sequence[str]) -> str | None:
    """Return the social platform column, or None if there is none."""
    return find_first_matching_column(columns, ".*platform.*")


def find_id_columns(columns: Sequence[str]) -> list[str]:
    """Return the columns whose names mark them as identifiers."""
    return find_matching_columns(columns, "customerid|(.*_)?id(_.*)?")


def get_sort_columns(columns: Sequence[str]) -> list[str]:
    """Return the sort key columns: ``transaction_id`` first, then all the others."""
    return sorted(columns, key=lambda name: name != "transaction_id")


def find_date_candidates(columns: Sequence[str]) -> list[str]:
    """Return the columns whose names suggest a date; their values still need to be checked."""
    return find_matching_columns(columns, ".*(date|time).*")


def require_columns(
    columns: Sequence[str], required: Sequence[str], table_name: str
) -> None:
    """Raise ``SchemaError`` if any of the ``required`` columns is missing."""
    if missing := [name for name in required if name not in columns]:
        raise SchemaError(f"The {table_name} lack the column {', '.join(missing)}")


def find_conflicting_columns(left: Sequence[str], right: Sequence[str]) -> set[str]:
    """Return the column names that collide case-insensitively, as spelled on each side."""
    common = {name.lower() for name in left} & {name.lower() for name in right}
    return {name for name in [*left, *right] if name.lower() in common}
