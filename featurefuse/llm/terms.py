"""Vectorized term extraction and counting. A term is a run of ASCII letters or non-ASCII text."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from featurefuse.llm.batches import compute_offsets
from featurefuse.llm.words import find_true_runs

TERM_PATTERN = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
# Counting terms in larger batches leaves fewer partial counts to shuffle.
COUNT_BATCH_BYTES = 16 * 1024 * 1024

_SEPARATORS = bytes(
    byte for byte in range(128) if chr(byte) not in string.ascii_letters
)
_IS_TERM_BYTE = bytes(byte not in _SEPARATORS for byte in range(256))
_LOWER_CASE = bytes(range(256)).lower()


class Terms(NamedTuple):
    """Dictionary-encoded term occurrences for a batch of texts.

    For each occurrence, ``owners`` is the index of its text and ``which`` is its index into the
    ``distinct`` terms.
    """

    owners: np.ndarray
    which: np.ndarray
    distinct: pa.BinaryArray


def split_terms(text_array: pa.BinaryArray) -> Terms:
    """Extract all matches of ``TERM_PATTERN`` from UTF-8 texts, lowercasing ASCII letters."""
    texts = text_array.to_pylist()
    joined = b" ".join(texts)
    starts, ends = find_true_runs(np.frombuffer(joined.translate(_IS_TERM_BYTE), bool))
    offsets = np.append(0, (ends - starts).cumsum()).astype(np.int32)
    buffers = [
        None,
        *map(pa.py_buffer, (offsets, joined.translate(_LOWER_CASE, _SEPARATORS))),
    ]
    encoded = pa.Array.from_buffers(
        pa.binary(), len(starts), buffers
    ).dictionary_encode()
    n_terms = np.diff(
        starts.searchsorted(compute_offsets(texts) + np.arange(len(texts) + 1))
    )
    return Terms(
        np.arange(len(texts)).repeat(n_terms),
        encoded.indices.to_numpy(),
        encoded.dictionary,
    )


def count_pairs(
    rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted, distinct (row, column) pairs of 31-bit integers and their counts."""
    pairs, counts = np.unique(rows.astype(np.int64) << 32 | columns, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def count_document_frequencies(keys: pa.Array, terms: Terms) -> list:
    """Compute each term's document frequency per key. Returns key, term and count arrays."""
    encoded_keys = keys.dictionary_encode()
    doc_indices, doc_term_ids, _ = count_pairs(terms.owners, terms.which)
    key_ids, term_ids, doc_freqs = count_pairs(
        encoded_keys.indices.to_numpy()[doc_indices], doc_term_ids
    )
    return [
        encoded_keys.dictionary.take(key_ids),
        terms.distinct.take(term_ids),
        doc_freqs,
    ]
