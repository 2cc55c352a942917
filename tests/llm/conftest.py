"""Fixtures for small document DataFrames and the edge cases every corpus operator must handle."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurefuse.llm import recipe
from tests.llm.samples import CONFLICTING_COLUMN_NAMES, DOCUMENTS_SCHEMA, EDGE_CASE_ROWS


@pytest.fixture(scope="session")
def documents(table: Callable) -> Callable[[Sequence[str | None]], DataFrame]:
    """Return a factory that builds a multi-partition DataFrame from texts, with IDs from 0."""
    return lambda texts: table(
        "doc_id long, text string", list(enumerate(texts))
    ).repartition(3)


@pytest.fixture(scope="session")
def odd_documents(table: Callable) -> DataFrame:
    return table(DOCUMENTS_SCHEMA, EDGE_CASE_ROWS).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("mine"))
    )


@pytest.fixture(scope="session")
def no_documents(table: Callable) -> DataFrame:
    return table(DOCUMENTS_SCHEMA, [])


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return recipe.vocabulary_path(recipe.TOKENIZER_FILE)
