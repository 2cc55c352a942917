"""Table readers and settings shared by the built-in queries and the corpus pipeline."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from featurefuse.errors import MissingInputError
from featurefuse.sources.tables import read_table, table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

SOURCE_WEIGHTS = (5, 2, 1)
WORD_BUDGET = 1.5
MAX_REPEATS = 2

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from ``data_dir``."""
    return read_table(spark, table_path(data_dir, "documents"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table from ``data_dir``: ``vec_id``, ``embedding`` and ``label``."""
    return read_table(spark, table_path(data_dir, "embeddings"))


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the toxicity labels (``doc_id``, ``toxic``), which cover a subset of the documents."""
    return read_table(spark, table_path(data_dir, "labels"))


def vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory or not Path(directory, filename).is_file():
        raise MissingInputError(
            f"Cannot find {filename}: set TOKENIZER_DIR to the folder that has it"
        )
    return str(Path(directory, filename))
