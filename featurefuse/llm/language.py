"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts with next-byte counts. A byte is encoded in the longest
context in which it was observed, after escaping from every longer one (method C with exclusion;
Moffat, 1990). Counts are fixed during scoring, and the language with the shortest code length is
predicted.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurefuse.llm.batches import compute_offsets, map_slices, with_arrow_columns
from featurefuse.llm.tables import repartition_if_small, text_bytes, sanitized_text
from featurefuse.operators.joins import balanced_join
from featurefuse.runtime.scratch import materialize_small

UNDETERMINED = "und"
DEFAULT_ORDER = 3
MAX_ORDER = 6
ROWS_PER_LANGUAGE = 1_000_000
MIN_SCORE = 0.65
# A prediction is only plausible if the model encodes the text in fewer bits than its raw bytes.
MAX_BITS_PER_BYTE = 8.0

# This byte never occurs in UTF-8, so it is safe to use as start-of-text padding.
_START_PADDING = b"\xff"
_ROOT = 1
_GRAMS_AT_ONCE = 2**22


class ContextTree:
    """Static PPM statistics for one language, stored as code lengths in bits.

    A node is a context plus the following byte, packed into an integer with a leading 1 sentinel.
    """

    def __init__(self, nodes: np.ndarray, counts: np.ndarray) -> None:
        sort_order = nodes.argsort()
        self._nodes = nodes[sort_order]
        counts = counts[sort_order]
        self._contexts, first_indices, context_indices, escape_counts = np.unique_all(
            self._nodes >> 8
        )
        totals = np.bincount(context_indices, counts) + escape_counts
        self._byte_bits = np.log2(totals[context_indices] / counts)

        # An escape excludes the bytes seen in its context, raising the probability of the rest in
        # the next shorter context. Escaping the root falls back to a count of 1 for all 256 bytes.
        lengths = np.log2(self._nodes).astype(np.int64) // 8
        suffix_indices = self._nodes.searchsorted(
            _ngram_suffixes(self._nodes, np.maximum(lengths - 1, 1))
        )
        excluded_counts = np.bincount(
            context_indices, np.where(lengths > 1, counts[suffix_indices], 1)
        )
        backoff_totals = np.where(
            self._contexts == _ROOT,
            256,
            totals[context_indices[suffix_indices[first_indices]]],
        )
        self._escape_bits = np.log2(
            totals / escape_counts * (backoff_totals - excluded_counts) / backoff_totals
        )

    def __len__(self) -> int:
        return len(self._nodes)

    def code_lengths(self, ngrams: np.ndarray, order: int) -> np.ndarray:
        """Return the bits needed for each n-gram's last byte, given ``order`` bytes of context."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for length in range(order + 1, 0, -1):
            nodes = _ngram_suffixes(ngrams[pending], length)
            found, byte_bits = _lookup_sorted(self._nodes, self._byte_bits, nodes)
            bits[pending] += byte_bits
            pending = pending[~found]
            bits[pending] += _lookup_sorted(
                self._contexts, self._escape_bits, nodes[~found] >> 8
            )[1]
        bits[pending] += 8
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, in code point order, for contexts of up to ``order`` bytes."""

    trees: Mapping[str, ContextTree]
    order: int

    def code_lengths(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return code lengths in bits, with one row per text and one column per language."""
        offsets = compute_offsets(texts)
        bits = np.zeros((len(texts), len(self.trees)))
        for ngrams in _iter_packed_ngrams(texts, self.order):
            encoded = pa.array(ngrams).dictionary_encode()
            unique_ngrams = encoded.dictionary.to_numpy()
            indices = encoded.indices.to_numpy().astype(np.intp)
            starts = offsets.clip(0, len(ngrams))
            batch_rows = np.flatnonzero(np.diff(starts))
            for lang_index, tree in enumerate(self.trees.values()):
                byte_bits = tree.code_lengths(unique_ngrams, self.order).take(indices)
                bits[batch_rows, lang_index] += np.add.reduceat(
                    byte_bits, starts[batch_rows]
                )
            offsets -= len(ngrams)
        return bits


def train_language_model(
    docs: DataFrame,
    order: int = DEFAULT_ORDER,
    rows_per_language: int = ROWS_PER_LANGUAGE,
) -> LanguageModel:
    """Train an unpruned PPM model on the full text of documents with a non-null ``lang``.

    Languages with more than ``rows_per_language`` rows are uniformly downsampled to roughly that
    many, which bounds the tree size. Each language is trained independently, and languages with
    only null or empty texts are skipped. Duplicate rows are all counted, other columns are ignored,
    and empty input gives an empty model.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must lie between 0 and {MAX_ORDER}")
    node_counts = _count_nodes(
        _sample_training_texts(docs, rows_per_language), order
    ).toArrow()
    by_lang = (
        node_counts.group_by("lang")
        .aggregate([("node", "list"), ("n", "list")])
        .sort_by("lang")
    )
    trees = {
        lang.as_py(): ContextTree(nodes.values.to_numpy(), counts.values.to_numpy())
        for lang, nodes, counts in zip(
            by_lang["lang"], by_lang["node_list"], by_lang["n_list"]
        )
    }
    return LanguageModel(trees, order)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``bits_per_byte``, computed only from the full text.

    The score is the posterior probability under uniform priors. Ties are broken by language in code
    point order. If the text is null or has no letters, or the model is empty, the prediction is
    ``und`` with score 0 and null ``bits_per_byte``.

    Returns one row per input row, including duplicates and rows without an id; empty input gives
    empty output. Existing columns are preserved unless an output column has the same name.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(model)

    def predict_batch(text_array: pa.Array) -> list:
        texts = text_array.to_pylist()
        languages = np.array([*model_broadcast.value.trees], object)
        if not len(languages):
            return [[value] * len(texts) for value in (UNDETERMINED, 0.0, None)]
        bits = model_broadcast.value.code_lengths(texts)
        sizes = np.diff(compute_offsets(texts))
        min_bits = bits.min(axis=1)
        return [
            np.where(sizes > 0, languages[bits.argmin(axis=1)], UNDETERMINED),
            (sizes > 0) / np.exp2(min_bits[:, None] - bits).sum(axis=1),
            pa.array(min_bits / np.maximum(sizes, 1), mask=sizes == 0),
        ]

    scorable_text = F.when(has_letter(), text_bytes()).otherwise(F.lit(b""))
    schema = "lang_pred string, score double, bits_per_byte double"
    return with_arrow_columns(
        repartition_if_small(docs), [scorable_text], predict_batch, schema
    )


def is_identified(
    min_score: float = MIN_SCORE, max_bits_per_byte: float = MAX_BITS_PER_BYTE
) -> Column:
    """Return whether a prediction from :func:`identify_languages` is confident and plausible.

    The score is relative to the trained languages, so it can be high for text in an unknown
    language. The code length threshold catches those cases. Always false for ``und``.
    """
    is_plausible = F.coalesce(F.col("bits_per_byte") < max_bits_per_byte, F.lit(False))
    return (F.col("score") >= min_score) & is_plausible


def has_letter() -> Column:
    """Return whether ``text`` contains a letter in any script."""
    return sanitized_text().rlike(r"\p{L}")


def _sample_training_texts(docs: DataFrame, rows_per_language: int) -> DataFrame:
    sample_key = F.xxhash64(text_bytes(), *{"doc_id"}.intersection(docs.columns)).alias(
        "key"
    )
    labelled = docs.filter("lang IS NOT NULL").select(
        F.col("lang").cast("string"), text_bytes().alias("text"), sample_key
    )
    with_counts = balanced_join(
        labelled, materialize_small(labelled.groupBy("lang").count()), "lang", "left"
    )
    return with_counts.filter(F.pmod("key", "count") < rows_per_language).select(
        "lang", "text"
    )


def _count_nodes(labelled: DataFrame, order: int) -> DataFrame:
    """Count the highest-order n-grams per task, then aggregate by suffix for the lower orders."""

    def count_ngrams(labels: pa.Array, texts: pa.Array) -> list:
        langs, counts = [], []
        for lang in labels.unique():
            for ngrams in _iter_packed_ngrams(
                texts.filter(pc.equal(labels, lang)).to_pylist(), order
            ):
                counts.append(pc.value_counts(ngrams))
                langs.append(pa.repeat(lang, len(counts[-1])))
        return [pa.concat_arrays(langs), *pa.concat_arrays(counts).flatten()]

    partial_counts = map_slices(
        repartition_if_small(labelled), count_ngrams, "lang string, gram long, n long"
    )
    ngram_counts = partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    suffixes = [
        F.col("gram") % 256**length + 256**length for length in range(1, order + 2)
    ]
    nodes = ngram_counts.select(
        "lang", F.explode(F.array(*suffixes)).alias("node"), "n"
    )
    return nodes.groupBy("lang", "node").agg(F.sum("n").alias("n"))


def _iter_packed_ngrams(texts: Sequence[bytes], order: int) -> Iterator[np.ndarray]:
    """Yield each byte of the texts, packed into an integer with its ``order`` preceding bytes.

    The n-grams are yielded in batches of bounded size, regardless of text length.
    """
    padded = _START_PADDING * 7 + (_START_PADDING * order).join(texts) + _START_PADDING
    windows = np.ndarray(len(padded) - 7, ">i8", padded, strides=1)
    is_text = np.frombuffer(padded, np.uint8)[7:] != _START_PADDING[0]
    for start in range(0, len(windows), _GRAMS_AT_ONCE):
        batch = slice(start, start + _GRAMS_AT_ONCE)
        yield windows[batch].astype(np.int64)[is_text[batch]] & (256 ** (order + 1) - 1)


def _ngram_suffixes(ngrams: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    return ngrams & (256**length - 1) | 256**length


def _lookup_sorted(
    keys: np.ndarray, values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up ``queries`` in sorted ``keys``; return a match mask and the values (0 if missing)."""
    indices = np.minimum(keys.searchsorted(queries), len(keys) - 1)
    found = keys[indices] == queries
    return found, values[indices] * found
