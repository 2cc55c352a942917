"""Word tokenization on ASCII whitespace, and 64-bit hashing of words and word n-grams."""

from __future__ import annotations

from functools import cache

import numpy as np
from xxhash import xxh3_64_intdigest

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def hash_words(text: bytes) -> np.ndarray:
    """Hash each word in UTF-8 encoded text."""
    words = text.split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_windows(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` word hashes. Requires at least one full window."""
    return np.correlate(word_hashes, _hash_multipliers(width), "valid").view(np.int64)


def find_word_spans(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end offsets of each word, in code points."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return find_true_runs(
        (code_points != 0x20) & ((code_points < 0x09) | (code_points > 0x0D))
    )


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    boundaries = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]])))
    return boundaries[::2], boundaries[1::2]


@cache
def _hash_multipliers(width: int) -> np.ndarray:
    return np.array(
        [xxh3_64_intdigest(b"", seed) | 1 for seed in range(width)], np.uint64
    )
