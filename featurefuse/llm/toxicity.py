"""k-nearest-neighbour toxicity scoring that returns the neighbours as evidence.

Texts are represented as TF-IDF vectors over the words and word prefixes associated with toxic
examples, plus one feature for the total word count. With the full vocabulary, neighbours would
match on topic rather than tone. The top k examples by exact cosine similarity cast a
distance-weighted vote, which Platt scaling calibrates to a probability.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featurefuse.errors import DataError
from featurefuse.llm.batches import map_slices, with_arrow_columns
from featurefuse.llm.block_max import BlockMaxIndex, SparseMatrix
from featurefuse.llm.minhash import drop_near_duplicates
from featurefuse.llm.tables import (
    deduplicate_by_key,
    repartition_if_small,
    sanitized_text,
    checkpoint_tables,
)
from featurefuse.llm.terms import (
    COUNT_BATCH_BYTES,
    Terms,
    count_document_frequencies,
    split_terms,
    count_pairs,
)
from featurefuse.runtime import files, versions
from featurefuse.runtime.scratch import Materializer
from featurefuse.sources.tables import read_table, write_table

MAX_POSTINGS = 5_000_000
# Longer words are also counted under their prefixes of these lengths, so that inflections match.
STEM_LENGTHS = (4, 6, 8)
# Added to every cosine distance so that even an exact match cannot dominate the vote.
DISTANCE_OFFSET = 0.25

_NON_ASCII_SEPARATORS = r"[^\p{L}\p{M}\x00-\x7F]+"
_NEWTON_STEPS = 50
_L2_PENALTY = 1e-3
_VOTING_FILE = "voting.json"
# Schemas of the saved model's tables. Each table is sorted by its columns, in this order, on load.
_TABLE_SCHEMAS = {
    "terms": "number long, term string, idf double",
    "examples": "doc_id long, toxic int",
    "postings": "doc_id long, number long, weight double",
}
_SCORE_SCHEMA = (
    "score double, vote double, terms array<string>, "
    "neighbours array<struct<doc_id: long, toxic: int, cosine: double>>"
)


@dataclass(frozen=True)
class ToxicitySettings:
    """Settings for example sampling, feature selection and k-NN voting.

    Attributes:
        examples_per_label: Maximum examples per label; larger classes are uniformly downsampled.
            This bounds the size of the collected and broadcast index. Calibration corrects for
            the sampling.
        neighbours: Number of nearest neighbours that vote on a text.
        min_evidence: Minimum G statistic for a term; 15.14 corresponds to a p-value of 0.0001.
        min_lift: Minimum ratio of a term's occurrence rate in toxic examples to that in clean ones.
        distinct_examples: Whether to drop near-duplicate examples. Otherwise every word of a
            heavily duplicated toxic page looks toxic.
    """

    examples_per_label: int = 15_000
    neighbours: int = 15
    min_evidence: float = 15.14
    min_lift: float = 4.0
    distinct_examples: bool = True


@dataclass(frozen=True)
class TermWeights:
    """The discriminative ``terms`` in byte order and their inverse document frequencies.

    The last ``idf`` entry is for the total word count feature.
    """

    terms: pa.StringArray
    idf: np.ndarray

    def vectors(self, texts: pa.StringArray) -> SparseMatrix:
        """Return L2-normalized TF-IDF vectors, with each term weighted by (1 + ln tf) * idf.

        Texts with no discriminative terms have no entries in the result.
        """
        counts = _count_vocabulary_terms(texts, self.terms)
        rows, columns, tf = counts.take(np.bincount(counts.rows)[counts.rows] > 1)
        weights = (1 + np.log(tf)) * self.idf[columns]
        return SparseMatrix(
            rows, columns, weights / np.sqrt(np.bincount(rows, weights**2))[rows]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """An index of labelled examples, sorted by ``ids``, and the Platt scaling parameters."""

    weights: TermWeights
    index: BlockMaxIndex
    ids: np.ndarray
    labels: np.ndarray
    neighbours: int
    slope: float = 0.0
    intercept: float = 0.0

    def judge(self, texts: pa.StringArray) -> list:
        """Return the score, vote, terms and neighbours of each text."""
        vectors = self.weights.vectors(texts)
        nearest, _ = self.index.search(vectors, self.neighbours)
        votes = _compute_weighted_votes(nearest, self.labels, len(texts))
        term_vectors = vectors.take(vectors.columns < len(self.weights.terms))
        terms = self.weights.terms.take(
            term_vectors.largest(len(self.weights.terms)).columns
        )
        evidence = pa.StructArray.from_arrays(
            [self.ids[nearest.columns], self.labels[nearest.columns], nearest.values],
            ["doc_id", "toxic", "cosine"],
        )
        row_bounds = np.arange(len(texts) + 1)
        return [
            _sigmoid(self.slope * votes + self.intercept),
            votes,
            pa.ListArray.from_arrays(term_vectors.rows.searchsorted(row_bounds), terms),
            pa.ListArray.from_arrays(nearest.rows.searchsorted(row_bounds), evidence),
        ]

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Publish the model as Parquet tables, keeping the previous version live until complete.

        The tables contain the examples' ids, labels and term weights, but not their text.
        """
        idf = self.weights.idf
        postings = self.index.vectors()
        terms = pa.concat_arrays(
            [self.weights.terms, pa.nulls(1, self.weights.terms.type)]
        )
        table_columns = (
            [np.arange(len(idf)), terms, idf],
            [self.ids, self.labels],
            [self.ids[postings.rows], postings.columns, postings.values],
        )
        params = {
            "neighbours": self.neighbours,
            "slope": self.slope,
            "intercept": self.intercept,
        }
        with versions.staged_version(spark, model_dir) as version_dir:
            for (name, ddl), columns in zip(_TABLE_SCHEMAS.items(), table_columns):
                schema = StructType.fromDDL(ddl)
                df = spark.createDataFrame(pa.table(columns, schema.names), schema)
                write_table(df, files.join_path(version_dir, name))
            files.write_json(spark, files.join_path(version_dir, _VOTING_FILE), params)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> ToxicityModel:
        """Load a saved model and rebuild its index, raising a descriptive error if none exists."""
        version_dir = versions.resolve_published_path(spark, model_dir)
        params = files.read_json(
            spark, files.join_path(version_dir, _VOTING_FILE), "a toxicity model"
        )
        tables = (
            read_table(spark, files.join_path(version_dir, name))
            for name in _TABLE_SCHEMAS
        )
        terms, examples, postings = (
            table.orderBy(table.columns).toArrow() for table in tables
        )
        weights = TermWeights(
            terms["term"].combine_chunks()[:-1], terms["idf"].to_numpy()
        )
        ids, labels = (column.to_numpy() for column in examples.columns)
        doc_ids, term_ids, values = (column.to_numpy() for column in postings.columns)
        index = BlockMaxIndex(
            SparseMatrix(ids.searchsorted(doc_ids), term_ids, values), len(terms)
        )
        return cls(weights, index, ids, labels, **params)


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    A term that appears in d of the D rows of ``docs`` has an IDF of 1 + ln((1 + D) / (1 + d)).
    Calibration is fitted on the examples' leave-one-out votes (Platt, 1999).

    Labels that are null, are neither 0 nor 1, or match no document are ignored, as are other
    columns. Examples are deduplicated by ``doc_id`` and null text is treated as empty. With no
    examples, every text scores 0.5.
    """
    with checkpoint_tables(docs.sparkSession) as checkpoint:
        examples, sampling_rates = _sample_examples(docs, labels, settings, checkpoint)
        label_table = examples.select("doc_id", "toxic").toArrow().sort_by("doc_id")
        ids = label_table["doc_id"].to_numpy()
        toxic = label_table["toxic"].to_numpy()
        terms = _select_discriminative_terms(
            examples, np.bincount(toxic, minlength=2).tolist(), settings, checkpoint
        )
        weights = TermWeights(terms, _compute_idf(docs, terms))
        index = BlockMaxIndex(
            _vectorize_examples(examples, weights, ids), len(weights.idf)
        )
        model = ToxicityModel(weights, index, ids, toxic, settings.neighbours)
        votes = _leave_one_out_votes(examples, model)
    slope, intercept = _fit_platt_scaling(votes, toxic, 1 / sampling_rates[toxic])
    return replace(model, slope=slope, intercept=intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the full text is toxic, and the supporting evidence.

    ``neighbours`` lists the nearest examples by descending similarity, with ties broken by smaller
    id. ``vote`` is the weighted fraction of them labelled toxic, and ``terms`` lists the text's
    discriminative terms by descending weight. A text with no such terms, including null or empty
    text, has no neighbours and a vote of 0.

    Returns one row per input row, including duplicates and rows with a null id; empty input gives
    empty output. Existing columns are preserved unless an output column has the same name.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    return with_arrow_columns(
        repartition_if_small(docs),
        [sanitized_text()],
        lambda texts: model_bc.value.judge(texts),
        _SCORE_SCHEMA,
    )


def _sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings,
    checkpoint: Materializer,
) -> tuple[DataFrame, np.ndarray]:
    """Return the sampled examples and the sampling rate of each label."""
    valid_labels = labels.filter(F.col("toxic").isin(0, 1)).select(
        "doc_id", F.col("toxic").cast("int")
    )
    texts = docs.select(F.col("doc_id").cast("long"), sanitized_text().alias("text"))
    labelled = checkpoint(
        deduplicate_by_key(valid_labels).join(texts.select("doc_id"), "doc_id", "semi")
    )
    class_sizes = dict(labelled.groupBy("toxic").count().collect())
    limit = settings.examples_per_label
    clean, toxic = (
        labelled.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(limit)
        for label in (0, 1)
    )
    sampled = checkpoint(texts.join(F.broadcast(clean.union(toxic)), "doc_id"))
    examples = (
        drop_near_duplicates(sampled)
        if settings.distinct_examples
        else deduplicate_by_key(sampled)
    )
    return checkpoint(examples), np.array(
        [limit / max(limit, class_sizes.get(label, 0)) for label in (0, 1)]
    )


def _select_discriminative_terms(
    examples: DataFrame,
    class_sizes: list[int],
    settings: ToxicitySettings,
    checkpoint: Materializer,
) -> pa.StringArray:
    """Select terms using Dunning's log-likelihood ratio test on per-label document frequencies."""
    partial_counts = map_slices(
        repartition_if_small(examples.select("toxic", "text")),
        lambda toxic, texts: count_document_frequencies(
            toxic, _add_stems(_split_words(texts))
        ),
        "toxic int, term string, n long",
        COUNT_BATCH_BYTES,
    )
    term_counts = partial_counts.groupBy("term").agg(
        F.sum(F.expr("n * (1 - toxic)")).alias("clean"),
        F.sum(F.expr("n * toxic")).alias("toxic"),
    )
    doc_freqs = F.col("clean"), F.col("toxic")
    per_class_ll = sum(
        _log_likelihood(freq, size) for freq, size in zip(doc_freqs, class_sizes)
    )
    g_statistic = F.abs(
        2 * (per_class_ll - _log_likelihood(sum(doc_freqs), sum(class_sizes)))
    )
    clean_rate, toxic_rate = (
        freq / max(size, 1) for freq, size in zip(doc_freqs, class_sizes)
    )
    has_min_lift = toxic_rate >= settings.min_lift * clean_rate
    selected = checkpoint(
        term_counts.filter((g_statistic >= settings.min_evidence) & has_min_lift)
    )
    if selected.agg(F.zeroifnull(F.sum(sum(doc_freqs)))).first()[0] > MAX_POSTINGS:
        raise DataError(
            f"The index needs over {MAX_POSTINGS} postings; lower examples_per_label"
        )
    return selected.select("term").toArrow()["term"].combine_chunks().sort()


def _log_likelihood(hits: Column, trials: int) -> Column:
    """Return the binomial log-likelihood of ``hits`` in ``trials`` at the observed rate."""
    return sum(
        n * F.log(F.greatest(n, F.lit(1)) / max(trials, 1))
        for n in (hits, trials - hits)
    )


def _compute_idf(docs: DataFrame, terms: pa.StringArray) -> np.ndarray:
    def count_doc_freqs(texts: pa.StringArray) -> tuple:
        return np.unique(
            _count_vocabulary_terms(texts, terms).columns, return_counts=True
        )

    texts = repartition_if_small(docs.select(sanitized_text().alias("text")))
    partial_counts = map_slices(texts, count_doc_freqs, "term int, n long")
    counts = partial_counts.groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    doc_freqs = np.bincount(
        counts["term"].to_numpy(), counts["n"].to_numpy(), len(terms) + 1
    )
    return 1 + np.log((1 + docs.count()) / (1 + doc_freqs))


def _vectorize_examples(
    examples: DataFrame, weights: TermWeights, ids: np.ndarray
) -> SparseMatrix:
    def vectorize(batch_ids: pa.Array, texts: pa.StringArray) -> SparseMatrix:
        vectors = weights.vectors(texts)
        return vectors._replace(
            rows=ids.searchsorted(batch_ids.to_numpy()[vectors.rows])
        )

    schema = "example long, term long, weight double"
    postings = map_slices(
        repartition_if_small(examples.select("doc_id", "text")), vectorize, schema
    ).toArrow()
    sorted_postings = postings.sort_by(
        [("example", "ascending"), ("term", "ascending")]
    )
    return SparseMatrix(*(column.to_numpy() for column in sorted_postings.columns))


def _leave_one_out_votes(examples: DataFrame, model: ToxicityModel) -> np.ndarray:
    """Return the leave-one-out vote for each example, ordered by ``doc_id``."""
    model_bc = examples.sparkSession.sparkContext.broadcast(model)

    def compute_votes(ids: pa.Array, texts: pa.StringArray) -> list:
        knn = model_bc.value
        nearest, _ = knn.index.search(knn.weights.vectors(texts), knn.neighbours + 1)
        others = nearest.take(knn.ids[nearest.columns] != ids.to_numpy()[nearest.rows])
        return [
            ids,
            _compute_weighted_votes(
                others.largest(knn.neighbours), knn.labels, len(ids)
            ),
        ]

    texts = repartition_if_small(examples.select("doc_id", "text"))
    votes = map_slices(texts, compute_votes, "doc_id long, vote double").toArrow()
    return votes.sort_by("doc_id")["vote"].to_numpy()


def _split_words(texts: pa.StringArray) -> Terms:
    """Split texts into lowercase runs of Unicode letters and marks."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATORS, " "
    )
    return split_terms(normalized.cast(pa.binary()))


def _add_stems(words: Terms) -> Terms:
    """Add each word's ``STEM_LENGTHS`` prefixes as extra terms, marked with a trailing hyphen."""
    rows = [words.owners]
    term_ids = [words.which]
    vocabs = [words.distinct.cast(pa.string())]
    lengths = pc.utf8_length(vocabs[0]).to_numpy()[words.which]
    for length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(vocabs[0], 0, length).dictionary_encode()
        longer = np.flatnonzero(lengths > length)
        rows.append(words.owners[longer])
        term_ids.append(
            stems.indices.to_numpy()[words.which[longer]] + sum(map(len, vocabs))
        )
        vocabs.append(pc.binary_join_element_wise(stems.dictionary, "-", ""))
    return Terms(
        np.concatenate(rows), np.concatenate(term_ids), pa.concat_arrays(vocabs)
    )


def _count_vocabulary_terms(
    texts: pa.StringArray, terms: pa.StringArray
) -> SparseMatrix:
    """Count the given terms in each text, with the total word count in an extra last column."""
    words = _split_words(texts)
    tokens = _add_stems(words)
    columns = pc.index_in(tokens.distinct, terms).fill_null(-1).to_numpy()[tokens.which]
    in_vocab = np.flatnonzero(columns >= 0)
    word_count_columns = np.full(len(words.owners), len(terms))
    rows = np.append(tokens.owners[in_vocab], words.owners)
    return SparseMatrix(
        *count_pairs(rows, np.append(columns[in_vocab], word_count_columns))
    )


def _compute_weighted_votes(
    nearest: SparseMatrix, labels: np.ndarray, n_texts: int
) -> np.ndarray:
    weights = nearest.values / (1 - nearest.values + DISTANCE_OFFSET)
    toxic_weight = np.bincount(nearest.rows, weights * labels[nearest.columns], n_texts)
    return toxic_weight / np.maximum(
        np.bincount(nearest.rows, weights, n_texts), np.finfo(float).tiny
    )


def _fit_platt_scaling(
    votes: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept with Newton's method, using Platt's smoothed targets."""
    n_clean, n_toxic = np.bincount(labels, minlength=2)
    targets = np.where(labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    features = np.column_stack([votes, np.ones(len(votes))])
    coefs = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(features @ coefs)
        gradient = features.T @ (weights * (probs - targets)) + _L2_PENALTY * coefs
        hessian = features.T * (
            weights * probs * (1 - probs)
        ) @ features + _L2_PENALTY * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefs -= step / max(1, np.abs(step).max() / 2)
    if coefs[0] < 0 and votes.any():
        # A negative slope would invert the votes, so fall back to the base rate for all texts.
        return _fit_platt_scaling(np.zeros_like(votes), labels, weights)
    return float(coefs[0]), float(coefs[1])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
