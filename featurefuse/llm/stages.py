"""Corpus pipeline stages. Each takes a SparkSession, the documents and their data directory.

Every stage but the last returns the same columns as ``read_documents`` and drops any others. Edge
cases are handled by each stage's underlying operator, so null and duplicate ids are removed at the
deduplication stage. Long texts are not truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurefuse.llm import bpe, language, minhash, mixing, pii, recipe
from featurefuse.llm.tables import text_bytes


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose language is ambiguous or unknown.

    The model is trained on the labelled documents, and unlabelled ones get the predicted label. If
    there is no training data, only texts without letters are dropped, including null and empty
    ones.
    """
    docs = docs.select(*recipe.DOCUMENT_COLUMNS)
    model = language.train_language_model(docs)
    if not model.trees:
        return docs.filter(language.has_letter())
    identified_df = language.identify_languages(docs, model).filter(
        language.is_identified()
    )
    return identified_df.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        *docs.columns
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the smallest id in each group of near duplicates (Jaccard >= 0.8 on 5-word shingles).

    Null and empty texts never match and are kept. Rows with a null id are dropped, and duplicate
    ids count once.
    """
    return minhash.drop_near_duplicates(docs.select(*recipe.DOCUMENT_COLUMNS))


def mask_pii(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``.

    A null text stays null, with a null count. All rows are kept, including duplicates and those
    with a null id.
    """
    redacted_df = pii.redact_pii(docs.select(*recipe.DOCUMENT_COLUMNS))
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample sources to their target weights. Each document appears zero, one or two times.

    A null source is treated as its own source, and a null text has zero words. Rows with a null id
    are dropped, and duplicate ids count once. An upsampled document has the same id in both rows.
    """
    docs = docs.select(*recipe.DOCUMENT_COLUMNS)
    plan = mixing.plan_mix(
        docs, recipe.SOURCE_WEIGHTS, recipe.WORD_BUDGET, recipe.MAX_REPEATS
    )
    return mixing.apply_mix(docs, plan)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and flag whether the ids decode back to the text.

    A null or empty text produces no token ids.
    """
    encoded_df = bpe.encode_texts(
        docs, recipe.vocabulary_path(recipe.RANK_FILE), decode=True
    )
    round_trips = (F.col("decoded") == text_bytes()).alias("round_trips")
    return encoded_df.select(
        "doc_id", "lang", "source", "n_tokens", "token_ids", round_trips
    )
